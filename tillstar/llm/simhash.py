"""Near-duplicate text detection using SimHash fingerprints and multi-index hashing.

If two fingerprints are within Hamming distance `d`, at least one of their `m` segments is within `d // m`
(Norouzi, Punjani and Fleet, 2012). Each segment value therefore probes the segment index within that
radius, and only the resulting candidates are compared in full. The search has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillstar.llm.batches import map_batches, map_texts, spans
from tillstar.llm.links import EDGES_SCHEMA, with_component_min, build_star_edge_batch
from tillstar.operators.joins import join_with_key_counts, shuffle_join_with_key_counts
from tillstar.operators.ranking import top_n_per_group
from tillstar.operators.sizing import get_shuffle_partitions
from tillstar.sources.scratch import materialize

BITS = 64
HASH_SEED = 42
_SHINGLES_AT_ONCE = 2**15
_COMPARISONS_AT_ONCE = 2**19
_COMPARISONS_FOR_A_GRID = 2**11
_LINKS_AT_ONCE = 2**18


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash as a signed long: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than `shingle_words`
    words forms a single shingle. Null and blank texts have fingerprint 0.
    """
    return map_texts(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_size: int = 512,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum id in its connected component.

    Texts are connected if their fingerprints differ in at most `max_distance` bits, so all null and
    blank texts form one component. Texts are never truncated, and duplicate rows are preserved.
    Rows with a null id are matched, but null is ignored when choosing the minimum id. Other columns
    are ignored, and empty input produces empty output.
    `block_size` is the target number of fingerprints per block of a skewed bucket; it does not affect the result.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    components = _compute_component_min(
        fingerprints, F.col("doc_id"), max_distance, block_size
    )
    return shuffle_join_with_key_counts(
        fingerprints, components, ["fingerprint"], "copies"
    ).selectExpr("doc_id", "fingerprint", "least AS component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_size: int = 512,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by `find_near_duplicate_groups`.

    The row with the lowest `doc_id` is kept, nulls last. Ties are broken by a hash of the text.
    """
    row_key = F.concat_ws(":", "doc_id", F.xxhash64("text")).alias("identity")
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", row_key)
    fingerprints = docs.select(
        sort_key.alias("standing"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    components = _compute_component_min(
        fingerprints, F.col("standing"), max_distance, block_size
    )
    canonical_keys = components.filter("own = least").select("own.identity")
    # The deduplication and the semi join use the same key, so the texts are shuffled only once.
    deduped = top_n_per_group(
        docs.select(row_key, F.struct("*").alias("row")),
        ["identity"],
        ["identity"],
        1,
        "copy",
    )
    return deduped.join(canonical_keys.hint("merge"), "identity", "left_semi").select(
        "row.*"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return pa.array(
        [_compute_fingerprint(text, shingle_words) for text in encoded], pa.int64()
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _compute_component_min(
    df: DataFrame, value: Column, max_distance: int, block_size: int
) -> DataFrame:
    """Return each distinct fingerprint's row count (`copies`), minimum value (`own`) and component minimum (`least`)."""
    distinct = materialize(
        df.groupBy("fingerprint").agg(
            F.count("*").alias("copies"), F.min(value).alias("own")
        )
    )
    edges = hamming_links(distinct, max_distance, block_size)
    components = with_component_min(
        distinct.withColumnRenamed("fingerprint", "node"), edges
    )
    return materialize(components.withColumnRenamed("node", "fingerprint"))


def hamming_links(distinct: DataFrame, max_distance: int, block_size: int) -> DataFrame:
    """Return edges (`a` < `b`) that connect all `fingerprint` values within Hamming distance `max_distance`."""
    n_segments = max(2, max_distance // 2 + 1)
    index = _build_segment_index(distinct, n_segments, block_size)

    keys = index.select("segment", "value", "block", "size")
    masks = F.array(
        *(
            F.lit(_build_hamming_masks(bits, max_distance // n_segments)).cast(
                "array<long>"
            )
            for bits in _split_bit_ranges(n_segments)
        )
    )
    probes = (
        keys.select("*", F.explode(masks[F.col("segment")]).alias("flip"))
        .selectExpr(
            "segment",
            "value AS origin",
            "block AS origin_block",
            "value ^ flip AS value",
        )
        .filter("value <= origin")
    )
    # Force sort-merge joins: Spark estimates sizes from the index files and would broadcast the exploded probes.
    matches = probes.join(keys.hint("merge"), ["segment", "value"]).filter(
        "value < origin OR block < origin_block OR block = origin_block AND size > 1"
    )

    candidate_blocks = index.select(
        "segment", "value", "block", F.col("members").alias("found")
    )
    query_blocks = index.selectExpr(
        "segment", "value AS origin", "block AS origin_block", "members AS asking"
    )
    block_pairs = (
        matches.join(query_blocks.hint("merge"), ["segment", "origin", "origin_block"])
        .repartition(get_shuffle_partitions(index), "segment", "value", "block")
        .join(candidate_blocks.hint("merge"), ["segment", "value", "block"])
    )
    return map_batches(
        block_pairs.select("asking", "found"),
        partial(_verify_candidates, max_distance=max_distance),
        EDGES_SCHEMA,
    )


def _split_bit_ranges(n_segments: int) -> list[range]:
    return [
        range(BITS * i // n_segments, BITS * (i + 1) // n_segments)
        for i in range(n_segments)
    ]


def _build_hamming_masks(bits: range, radius: int) -> list[int]:
    """Return all XOR masks that flip at most `radius` bits of a segment."""
    bit_subsets = (
        flipped
        for count in range(radius + 1)
        for flipped in combinations(range(len(bits)), count)
    )
    return [sum(1 << bit for bit in flipped) for flipped in bit_subsets]


def _build_segment_index(
    distinct: DataFrame, n_segments: int, block_size: int
) -> DataFrame:
    """Bucket fingerprints by `segment` and `value`, salting skewed buckets into blocks of about `block_size`."""
    values = (
        F.shiftrightunsigned("fingerprint", bits.start).bitwiseAND(2 ** len(bits) - 1)
        for bits in _split_bit_ranges(n_segments)
    )
    entries = distinct.select(
        "fingerprint", F.posexplode(F.array(*values)).alias("segment", "value")
    )
    skewed_keys = materialize(
        entries.groupBy("segment", "value").count().filter(F.col("count") > block_size)
    )
    salt = F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("count") / block_size))
    return materialize(
        join_with_key_counts(
            entries, skewed_keys, ["segment", "value"], "count", "left"
        )
        .groupBy("segment", "value", F.zeroifnull(salt).alias("block"))
        .agg(F.collect_list("fingerprint").alias("members"), F.count("*").alias("size"))
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare all fingerprints in each block pair, and yield only the edges needed to connect the matches."""
    edge_buffer, n_buffered = [], 0
    for left, right in chain.from_iterable(map(_iter_candidate_pairs, batches)):
        match_indices = np.nonzero(
            np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        )
        if match_indices[0].size:
            edge_buffer.append(
                [side[match_indices] for side in np.broadcast_arrays(left, right)]
            )
            n_buffered += match_indices[0].size
        if n_buffered >= _LINKS_AT_ONCE:
            yield build_star_edge_batch(*np.hstack(edge_buffer))
            edge_buffer, n_buffered = [], 0
    if edge_buffer:
        yield build_star_edge_batch(*np.hstack(edge_buffer))


def _iter_candidate_pairs(
    meetings: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fingerprints to compare: column and row vectors for a large block pair, flat arrays for many small ones."""
    queries, candidates = (column.values.to_numpy() for column in meetings.columns)
    query_offsets, candidate_offsets = (
        column.offsets.to_numpy().astype(np.int64) for column in meetings.columns
    )
    candidate_counts = np.diff(candidate_offsets)
    pair_counts = np.diff(query_offsets) * candidate_counts
    large_rows = np.flatnonzero(pair_counts >= _COMPARISONS_FOR_A_GRID)
    for row in large_rows:
        yield queries[query_offsets[row] : query_offsets[row + 1], None], candidates[
            candidate_offsets[row] : candidate_offsets[row + 1]
        ]
    pair_counts[large_rows] = 0
    for start, end in spans(pair_counts, _COMPARISONS_AT_ONCE):
        sizes = pair_counts[start:end]
        row = np.repeat(np.arange(start, end), sizes)
        query_idx, candidate_idx = np.divmod(
            np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes),
            candidate_counts[row],
        )
        yield queries[query_offsets[row] + query_idx], candidates[
            candidate_offsets[row] + candidate_idx
        ]
