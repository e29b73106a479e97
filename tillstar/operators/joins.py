"""Skew-aware many-to-one joins.

Tables are broadcast only after a size check, and each join has a way to split a hot key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.sizing import fits_broadcast, get_shuffle_partitions

# Maximum number of keys to salt. Any less frequent key accounts for only a tiny fraction of the rows.
HOT_KEYS = 1000
_SAMPLE_SHARE = 0.01


def join_dimension(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join facts to a single dimension table. See `join_dimensions`."""
    return join_dimensions(facts, {key: dimension}, how)


def join_dimensions(
    facts: DataFrame,
    dimensions: Mapping[str, DataFrame],
    how: str = "inner",
    sample: Callable[[float], DataFrame] | None = None,
) -> DataFrame:
    """Join row-level facts to materialized dimensions, given as a mapping of join key to table.

    Dimensions that pass the size check are broadcast. The rest are shuffle-joined first, while the
    rows are still narrow, salting the hot keys found by sampling. If the facts are expensive to
    compute, pass `sample`, a function that returns a given fraction of their keys more cheaply.
    """
    shuffle_keys = [
        key for key, dimension in dimensions.items() if not fits_broadcast(dimension)
    ]
    sample = sample or partial(facts.sample, seed=0)
    hot_hashes = _hot_keys(sample(_SAMPLE_SHARE), shuffle_keys) if shuffle_keys else []
    for key in shuffle_keys:
        facts = _join_salted(facts, dimensions[key], [key], how, hot_hashes)
    for key in dimensions:
        if key not in shuffle_keys:
            facts = facts.join(F.broadcast(dimensions[key]), key, how)
    return facts


def join_with_key_counts(
    rows: DataFrame,
    key_counts: DataFrame,
    keys: Sequence[str],
    count: str,
    how: str = "inner",
) -> DataFrame:
    """Join rows to a materialized table of key frequencies, stored in the column named by `count`.

    Works like `join_dimensions`, but finds hot keys from the counts instead of by sampling.
    """
    if fits_broadcast(key_counts):
        return rows.join(F.broadcast(key_counts), list(keys), how)
    return _join_salted(
        rows,
        key_counts,
        keys,
        how,
        _get_hot_key_hashes(key_counts, F.xxhash64(*keys), count),
    )


def shuffle_join_with_key_counts(
    rows: DataFrame, key_counts: DataFrame, keys: Sequence[str], count: str
) -> DataFrame:
    """Join like `join_with_key_counts` but never broadcast, for when both sides have similar row counts."""
    return _join_salted(
        rows,
        key_counts.hint("merge"),
        keys,
        "inner",
        _get_hot_key_hashes(key_counts, F.xxhash64(*keys), count),
    )


def _get_hot_key_hashes(
    key_counts: DataFrame, key_hash: Column, count: str
) -> list[int]:
    """Return the hashes of the most frequent keys, for use in `_join_salted`."""
    # Collecting rows would fetch every partition's top keys to the driver. Aggregating merges them on an executor.
    return (
        key_counts.orderBy(F.desc(count))
        .limit(HOT_KEYS)
        .agg(F.collect_list(key_hash))
        .first()[0]
    )


def _hot_keys(sample: DataFrame, keys: Sequence[str]) -> list[int]:
    hashes = sample.select(F.explode(F.array(*map(F.xxhash64, keys))).alias("hash"))
    return _get_hot_key_hashes(
        hashes.groupBy("hash").count().filter("count >= 10"), F.col("hash"), "count"
    )


def _join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_hashes: Sequence[int],
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the keys whose `xxhash64` is in `hot_hashes`.

    A hot row's salt is derived from its source partition ID, and the lookup's hot rows are replicated
    for every salt. Unlike a row hash, this spreads even exact duplicates; unlike a random salt,
    it is stable across task retries.
    """
    n_salts = get_shuffle_partitions(rows)
    is_hot = (
        f"xxhash64({', '.join(keys)}) IN ({', '.join(f'{value}L' for value in hot_hashes)})"
        if hot_hashes
        else "false"
    )
    rows = rows.selectExpr(
        "*", f"if({is_hot}, spark_partition_id() % {n_salts}, 0) AS _salt"
    )
    lookup = lookup.selectExpr(
        "*", f"explode(if({is_hot}, sequence(0, {n_salts - 1}), array(0))) AS _salt"
    )
    return rows.join(lookup, [*keys, "_salt"], how).drop("_salt")


def sum_by_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    by: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Inner-join facts to a dimension and sum `measures`, grouping by columns from either side.

    If the dimension is too large to broadcast, the facts are pre-aggregated per key, so only
    subtotals are shuffled and hot keys do not skew the join.
    """
    dimension_cols = [name for name in by if name != key and name not in facts.columns]
    dimension = dimension.select(key, *dimension_cols)
    sums = [F.sum(name).alias(name) for name in measures]
    if fits_broadcast(dimension):
        dimension = F.broadcast(dimension)
    else:
        facts = facts.groupBy(
            key, *[name for name in by if name not in (key, *dimension_cols)]
        ).agg(*sums)
    return facts.join(dimension, key).groupBy(*by).agg(*sums)


def join_buckets(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition and sort-merge join bounded-size buckets whose output is far larger than their input.

    Based on input size alone, Spark would broadcast one side or coalesce the work into a few tasks.
    """
    left, right = (
        side.repartition(get_shuffle_partitions(side), *keys) for side in (left, right)
    )
    return left.join(right.hint("merge"), list(keys))


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join pre-aggregated rows to a per-group summary using null-safe key equality.

    Null-safe keys also force Spark to reshuffle the summary instead of reusing the aggregation's
    partitioning, which adaptive query execution requires in order to split a skewed group.
    """
    key_aliases = {key: f"_summary_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(summary.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )
