"""Jaccard similarity joins that avoid comparing all pairs: exact (prefix filtering) and approximate (MinHash LSH)."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import (
    join_buckets,
    join_with_key_counts,
    join_dimension,
    join_summary,
)
from tillstar.operators.key_filter import KeyFilter
from tillstar.operators.ranking import running_totals
from tillstar.operators.sizing import fits_broadcast, estimate_num_partitions
from tillstar.sources.scratch import materialize

BUCKET_SIZE = 1024

# Prefixes are extended so that similar sets must share this many prefix items, rather than just one.
_EXPECTED_COLLISIONS = 3

# Performance tuning only: the number of 64-bit words per sketch, and the largest set hashed in a single task.
_SKETCH_WORDS = 4
_LARGE_SET_THRESHOLD = 100_000


def similar_sets(
    rows: DataFrame,
    owner: str,
    item: str,
    threshold: Fraction,
    min_size: int = 1,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Find owner pairs `a` < `b` whose item sets have a Jaccard similarity of at least `threshold`.

    The result includes the sizes of the intersection (`shared`) and the union (`either`).

    `rows` must be unique by owner and item. Uses prefix filtering with a positional filter
    (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008): with each set's
    items sorted by ascending frequency, similar sets must overlap in their prefixes. Candidates thus
    come from rare items, and an item present in every set generates almost none. Candidates
    are then verified by counting rows; no set is ever collected.
    """
    ranked_items = materialize(
        _rank_items_by_frequency(
            rows.selectExpr(f"{owner} AS owner", f"{item} AS item"), min_size
        )
    )
    candidates = _prefix_filter_candidates(ranked_items, threshold, bucket_size)
    items_a = ranked_items.selectExpr("owner AS a", "item", "place")
    suffix_items = join_summary(candidates, items_a, ["a"]).filter("place >= place_a")
    # The last matching prefix item is included again, so that every candidate keeps a row after the semi join.
    return (
        join_summary(
            suffix_items,
            ranked_items.selectExpr("owner AS b", "item"),
            ["b", "item"],
            "left_semi",
        )
        .groupBy("a", "b", "sizes", "met")
        .agg(F.expr("met + count(*) - 1 AS shared"))
        .selectExpr(
            "least(a, b) AS a",
            "greatest(a, b) AS b",
            "shared",
            "sizes - shared AS either",
        )
        .filter(f"shared >= {_ceil_fraction_sql(threshold, 'either')}")
    )


def probably_similar_sets(
    rows: DataFrame,
    owner: str,
    item: str,
    threshold: Fraction,
    min_size: int = 1,
    miss: float = 0.01,
    band_rows: int = 5,
) -> DataFrame:
    """Approximate `similar_sets` using MinHash LSH.

    The reported counts are exact, but a pair right at the threshold is missed with probability `miss`.
    Use this when every item has many owners, as in a fixed catalogue, so that none is rare enough
    for prefix filtering. See `minhash_candidates` for `band_rows`.
    """
    set_items = materialize(rows.selectExpr(f"{owner} AS owner", f"{item} AS item"))
    set_sizes = materialize(
        set_items.groupBy("owner")
        .agg(F.count("*").alias("size"))
        .filter(f"size >= {min_size}")
    )
    set_items = materialize(
        join_with_key_counts(set_items, set_sizes, ["owner"], "size")
    )
    candidates = materialize(minhash_candidates(set_items, threshold, miss, band_rows))
    items_a = join_summary(
        candidates, set_items.selectExpr("owner AS a", "item"), ["a"]
    )
    return (
        join_summary(
            items_a,
            set_items.selectExpr("owner AS b", "item"),
            ["b", "item"],
            "left_semi",
        )
        .groupBy("a", "b", "sizes")
        .agg(F.expr("count(*) AS shared"))
        .selectExpr(
            "least(a, b) AS a",
            "greatest(a, b) AS b",
            "shared",
            "sizes - shared AS either",
        )
        .filter(f"shared >= {_ceil_fraction_sql(threshold, 'either')}")
    )


def minhash_candidates(
    set_items: DataFrame,
    threshold: Fraction,
    miss: float,
    band_rows: int,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return candidate pairs of a smaller set `a` and a larger set `b` that collide in a MinHash band.

    `set_items` must have the columns `owner`, `item` and `size`.

    Sets with similarity s collide in a band with probability s ** band_rows, regardless of item frequency.
    More rows per band thus reduce false positives geometrically, at the cost of more bands. False positives
    caused by frequent items are pruned in the bucket join if their bit sketches prove them too dissimilar.
    """
    num_bands = (
        1
        if threshold == 1
        else math.ceil(math.log(miss) / math.log1p(-float(threshold**band_rows)))
    )
    minhashes = (
        F.min(F.xxhash64("hash", F.col("band") * band_rows + row))
        for row in range(band_rows)
    )

    def assign_buckets(rows: DataFrame) -> DataFrame:
        return (
            rows.sortWithinPartitions("owner")
            .select("owner", F.xxhash64("item").alias("hash"))
            .withColumn("band", F.expr(f"explode(sequence(0, {num_bands - 1}))"))
            .groupBy("owner", "band")
            .agg(F.xxhash64("band", *minhashes).alias("bucket"))
            .drop("band")
        )

    hashed_items = set_items.withColumn(
        "bit", F.pmod(F.hash("item"), 64 * _SKETCH_WORDS)
    )
    sketch_words = [
        f"bit_or(if(bit DIV 64 = {n}, shiftleft(1L, bit % 64), 0L))"
        for n in range(_SKETCH_WORDS)
    ]
    sketches = materialize(
        hashed_items.groupBy("owner", "size").agg(
            F.array(*map(F.expr, sketch_words)).alias("sketch")
        )
    )
    num_partitions = estimate_num_partitions(set_items, sketches.count() * num_bands)
    is_large = F.col("size") > _LARGE_SET_THRESHOLD
    # Partition by owner so that the MinHash aggregation needs no further shuffle. Only very large sets are split.
    small_sets = set_items.filter(~is_large).repartition(num_partitions, "owner")
    large_sets = set_items.filter(is_large).repartition("owner", "item")
    signatures = materialize(
        assign_buckets(small_sets).union(assign_buckets(large_sets))
    )

    partitioned_buckets = signatures.select("bucket").repartition(
        num_partitions, "bucket"
    )
    shared_buckets = materialize(
        partitioned_buckets.groupBy("bucket")
        .agg(F.count("*").alias("owners"))
        .filter("owners > 1")
    )
    signatures = (
        signatures
        if fits_broadcast(shared_buckets)
        else KeyFilter(shared_buckets, ["bucket"]).candidates(signatures)
    )
    bucket_members = materialize(
        join_with_key_counts(signatures, shared_buckets, ["bucket"], "owners").join(
            sketches, "owner"
        )
    )
    num_salts = f"ceil(owners / {bucket_size})"

    def build_join_side(side: str, salt: str) -> DataFrame:
        side_columns = (
            f"owner AS {side}",
            f"size AS size_{side}",
            f"sketch AS sketch_{side}",
        )
        return bucket_members.selectExpr("bucket", f"{salt} AS salt", *side_columns)

    smaller = build_join_side("a", f"pmod(xxhash64(owner), {num_salts})")
    larger = build_join_side("b", f"explode(sequence(0, {num_salts} - 1))")
    return (
        join_buckets(larger, smaller, ["bucket", "salt"])
        .filter(f"{_size_filter_sql(threshold)} AND {_sketch_filter_sql(threshold)}")
        .selectExpr("a", "b", "size_a + size_b AS sizes")
        .distinct()
    )


def _sketch_filter_sql(threshold: Fraction) -> str:
    """Build a SQL predicate that prunes pairs by the Hamming distance between their sketches.

    It has no false negatives, since each differing bit implies an item that is in only one of the sets.
    """
    hamming_distance = " + ".join(
        f"bit_count(sketch_a[{n}] ^ sketch_b[{n}])" for n in range(_SKETCH_WORDS)
    )
    return f"{hamming_distance} <= size_a + size_b - 2 * ({_ceil_fraction_sql(threshold / (1 + threshold), 'size_a + size_b')})"


def _size_filter_sql(threshold: Fraction) -> str:
    """Build a SQL predicate that keeps each pair once (smaller set as `a`) if its sizes can meet the threshold."""
    return f"(size_a < size_b OR size_a = size_b AND a < b) AND size_a >= {_ceil_fraction_sql(threshold, 'size_b')}"


def _ceil_fraction_sql(fraction: Fraction, expr: str) -> str:
    """Build SQL for ceil(fraction * expr) using integer arithmetic."""
    return f"(({expr}) * {fraction.numerator} + {fraction.denominator - 1}) DIV {fraction.denominator}"


def _rank_items_by_frequency(rows: DataFrame, min_size: int) -> DataFrame:
    """Add each item's frequency (`owners`), its rank in its set, rarest first (`place`), and the set's `size`."""
    rows = materialize(rows)
    counted_items = join_dimension(
        rows,
        materialize(rows.groupBy("item").agg(F.count("*").alias("owners"))),
        "item",
    )
    ranked_items = running_totals(
        counted_items.withColumn("n", F.lit(1)), ["owners", "item"], ["n"], by=["owner"]
    )
    return ranked_items.filter(f"n_total >= {min_size}").selectExpr(
        "owner", "item", "owners", "n_before + 1 AS place", "n_total AS size"
    )


def _prefix_filter_candidates(
    ranked_items: DataFrame, threshold: Fraction, bucket_size: int
) -> DataFrame:
    """Return pairs of a smaller set `a` and a larger set `b` that pass the prefix and positional filters."""
    overlap_ratio = threshold / (1 + threshold)
    required_overlap = _ceil_fraction_sql(overlap_ratio, "sizes")
    # Salt frequent items to limit skew, so that no task joins more than one bucket of an item's owners.
    num_salts = f"ceil(owners / {bucket_size})"

    def select_prefixes(side: str, min_overlap: Fraction, salt: str) -> DataFrame:
        return ranked_items.filter(
            f"place <= size - {_ceil_fraction_sql(min_overlap, 'size')} + {_EXPECTED_COLLISIONS}"
        ).selectExpr(
            "item",
            f"{salt} AS salt",
            f"owner AS {side}",
            f"size AS size_{side}",
            f"place AS place_{side}",
        )

    smaller = select_prefixes(
        "a", 2 * overlap_ratio, f"pmod(xxhash64(owner), {num_salts})"
    )
    larger = select_prefixes("b", threshold, f"explode(sequence(0, {num_salts} - 1))")
    return (
        join_buckets(larger, smaller, ["item", "salt"])
        .filter(_size_filter_sql(threshold))
        .groupBy("a", "b", "size_a", "size_b")
        .agg(
            F.expr("count(*) AS met"),
            F.expr("max(place_a) AS place_a"),
            F.expr("max(place_b) AS place_b"),
        )
        .withColumn("sizes", F.expr("size_a + size_b"))
        .filter(f"met >= least({_EXPECTED_COLLISIONS}, {required_overlap})")
        .filter(
            f"met + least(size_a - place_a, size_b - place_b) >= {required_overlap}"
        )
        .select("a", "b", "sizes", "met", "place_a")
    )
