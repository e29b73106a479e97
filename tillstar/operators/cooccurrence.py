"""Exact co-occurrence counts and frequent itemsets for grouped items, such as products in baskets."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import (
    join_buckets,
    join_with_key_counts,
    join_dimension,
    join_summary,
)
from tillstar.operators.ranking import top_n
from tillstar.sources.scratch import materialize

BLOCK_SIZE = 512
_MASK_BITS = 62


def count_cooccurrences(
    df: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    min_count: int = 1,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return item pairs `a` < `b` that co-occur in at least `min_count` groups, with the count in `together`.

    `df` must have one row per group and item, with no nulls. Group sizes are computed first, and only
    groups of up to `block_size` items are collected into a single array. Larger groups are handled in two ways:

    - The `min_count - 1` largest generate no pairs. They cannot bring a pair to `min_count` on their
      own, so they only increment the counts of pairs found elsewhere, using a bitmask per item.
    - The rest are split into blocks, and the block pairs are distributed across all tasks.
    """
    df = df.select(*group_cols, F.col(item_col).alias("item"))
    large_groups = materialize(
        df.groupBy(*group_cols)
        .agg(F.count("*").alias("size"))
        .filter(f"size > {block_size}")
    )
    if large_groups.isEmpty():
        return _count_pairs(_pairs_in_small_groups(df, group_cols)).filter(
            f"together >= {min_count}"
        )

    top_groups = top_n(
        large_groups,
        [F.desc("size"), *group_cols],
        min(min_count - 1, _MASK_BITS),
        "bit",
    ).drop("size")
    small_group_rows = join_with_key_counts(
        df, large_groups, group_cols, "size", "left_anti"
    )
    large_group_rows = materialize(
        join_with_key_counts(df, large_groups, group_cols, "size").join(
            F.broadcast(top_groups), list(group_cols), "left"
        )
    )
    pairs = _pairs_in_small_groups(small_group_rows, group_cols).unionByName(
        _pairs_by_blocks(large_group_rows.filter("bit IS NULL"), group_cols, block_size)
    )
    masks = (
        large_group_rows.filter("bit IS NOT NULL")
        .groupBy("item")
        .agg(F.expr("bit_or(shiftleft(1L, bit))"))
    )
    pair_counts = join_summary(
        _count_pairs(pairs), masks.toDF("a", "mask_a"), ["a"], "left"
    )
    pair_counts = join_summary(pair_counts, masks.toDF("b", "mask_b"), ["b"], "left")
    total_expr = "together + coalesce(bit_count(mask_a & mask_b), 0) AS together"
    return pair_counts.selectExpr("a", "b", total_expr).filter(
        f"together >= {min_count}"
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.count("*").alias("together"))


def _collect_sorted_items(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Collect sorted `items` for groups known to be small. Repartitions first, as partial aggregation cannot shrink lists."""
    return (
        df.repartition(*group_cols)
        .groupBy(*group_cols)
        .agg(F.expr("sort_array(collect_list(item)) AS items"))
    )


def _pairs_in_small_groups(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return (
        _collect_sorted_items(df, group_cols)
        .selectExpr("items", "posexplode(items) AS (place, a)")
        .selectExpr("a", "explode(slice(items, place + 2, size(items))) AS b")
    )


def _pairs_by_blocks(
    df: DataFrame, group_cols: Sequence[str], block_size: int
) -> DataFrame:
    blocks = (
        df.withColumn("blocks", F.ceil(F.col("size") / block_size))
        .groupBy(*group_cols, "blocks", F.expr("pmod(xxhash64(item), blocks) AS block"))
        .agg(F.collect_list("item").alias("items"))
    )
    left = blocks.selectExpr(
        *group_cols,
        "block AS i",
        "explode(sequence(block, blocks - 1)) AS j",
        "items AS xs",
    )
    right = blocks.selectExpr(
        *group_cols, "explode(sequence(0, block)) AS i", "block AS j", "items AS ys"
    )
    return (
        join_buckets(left, right, [*group_cols, "i", "j"])
        .selectExpr("i", "j", "explode(xs) AS x", "ys")
        .selectExpr("i", "j", "x", "explode(ys) AS y")
        .filter("i < j OR x < y")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
    )


def with_item_counts(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """Add `count_a` and `count_b` to `pairs` from a two-column DataFrame of (item, count)."""
    for side in ("a", "b"):
        pairs = join_summary(pairs, counts.toDF(side, f"count_{side}"), [side])
    return pairs


def find_frequent_itemsets(
    df: DataFrame, group_cols: Sequence[str], item_col: str, min_count: int
) -> DataFrame:
    """Return all sorted itemsets of two or more `items` whose support count (`together`) is at least `min_count`.

    Itemsets are extended one item at a time from the frequent pairs. Each has a `tail` of candidate
    extensions: the group's later items that form a frequent pair with every member. This avoids
    enumerating every subset of a group. Rows with the same itemset and tail merge into one weighted row.

    Tails contain only frequent items. When `min_count` is a fixed fraction of the groups, there are at
    most (mean group size / fraction) frequent items, regardless of data volume.
    """
    pairs = materialize(count_cooccurrences(df, group_cols, item_col, min_count))
    adjacency = materialize(_build_adjacency_lists(pairs))

    def extend_itemsets(itemsets: DataFrame) -> DataFrame:
        return join_dimension(
            itemsets.selectExpr("*", "explode(tail) AS item"), adjacency, "item"
        ).selectExpr(
            "array_append(items, item) AS items",
            "array_intersect(partners, tail) AS tail",
            "together",
        )

    def sum_support(itemsets: DataFrame, *columns: str) -> DataFrame:
        return itemsets.groupBy(*columns).agg(F.sum("together").alias("together"))

    frequent_rows = join_dimension(
        df.select(*group_cols, F.col(item_col).alias("item")),
        adjacency.select("item"),
        "item",
    )
    groups = _collect_sorted_items(frequent_rows, group_cols).filter("size(items) > 2")
    frontier = extend_itemsets(
        extend_itemsets(
            groups.selectExpr(
                "slice(items, 1, 0) AS items", "items AS tail", "1L AS together"
            )
        )
    )
    itemsets_by_level = [pairs.selectExpr("array(a, b) AS items", "together")]
    while not itemsets_by_level[-1].isEmpty():
        candidates = materialize(
            sum_support(extend_itemsets(frontier), "items", "tail")
        )
        itemsets_by_level.append(
            materialize(
                sum_support(candidates, "items").filter(f"together >= {min_count}")
            )
        )
        frontier = join_dimension(
            candidates, itemsets_by_level[-1].select("items"), "items", "left_semi"
        )
    return reduce(DataFrame.unionByName, itemsets_by_level).withColumn(
        "items", F.sort_array("items")
    )


def _build_adjacency_lists(pairs: DataFrame) -> DataFrame:
    """Return each item's `partners`: the neighbours that follow it in ascending degree order.

    Degree ordering keeps the lists short: an item that pairs with everything sorts last and gets an empty list.
    """
    symmetric_pairs = pairs.selectExpr("stack(2, a, b, b, a) AS (a, b)")
    return (
        with_item_counts(symmetric_pairs, symmetric_pairs.groupBy("a").count())
        .groupBy(F.col("a").alias("item"))
        .agg(
            F.expr(
                "collect_list(b) FILTER (WHERE count_a < count_b OR count_a = count_b AND a < b) AS partners"
            )
        )
    )
