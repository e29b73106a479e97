"""Find near-duplicate embeddings using LSH on binary codes, then verify them against the full vectors.

Identical vectors are deduplicated first, and members of a dense cluster are linked without comparison.
Each label's codes are bucketed by bands of sign bits, with wider bands for larger labels, and buckets
that are still oversized are split into tiles. Within each tile, confidence bounds prune nearly all
pairs. Full vectors are fetched only for the remaining candidate pairs, which are compared exactly.
Each tile emits a match count and a component root per vector, never the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.batches import (
    map_batches,
    split_batches_by_column,
    repartition_and_group,
    to_matrix,
)
from tillstar.llm.binary_codes import CODES_SCHEMA, BinaryCodes, bands_needed
from tillstar.llm.crowds import NO_CLUSTER, DenseClusters
from tillstar.llm.links import with_component_min, compute_star_edges
from tillstar.llm.vectors import cast_embedding, is_valid_vector, normalize_rows
from tillstar.operators.joins import join_with_key_counts
from tillstar.sources.scratch import materialize

_CODE_COLUMNS = ["crowd", "signs", "factor", "levels", "step"]
_DIGEST_COLUMNS = ["digest", "second_digest"]
_BUCKET_KEYS = ["family", "width", "band", "value"]
_TILE_KEYS = [*_BUCKET_KEYS, "low", "high"]
_BUCKET_SCHEMA = "family long, width long, band long, value long"
_ENCODED_SCHEMA = f"node long, family long, width long, dimension int, copies long, crowd long, {CODES_SCHEMA}"
_MAX_VALUES_PER_BATCH = 2**21


def find_near_duplicate_vectors(
    embeddings_df: DataFrame,
    threshold: float = 0.93,
    false_negative_rate: float = 1e-4,
    bucket_size: int = 1024,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each input row.

    Rows are linked if they share a `label` and the cosine similarity of their `embedding` is at least
    `threshold`. Pairs below the threshold are never linked. A pair exactly at the threshold is missed
    with probability below `false_negative_rate` at any input size, and more similar pairs far less often.
    `component_id` is the minimum ID in the row's connected component, and `kept` flags rows with that ID.

    A row has no links if its label is null, or its vector is null, zero or contains a null or
    non-finite value. Vectors of different dimensions are not compared. Duplicate rows are all returned
    and linked like any other exact match. A null ID never identifies a component and is never kept.
    Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1 or not 0 < false_negative_rate < 1:
        raise ValueError(
            "the threshold and the probability of a miss must lie between 0 and 1"
        )
    df = embeddings_df.select(
        "vec_id", "label", cast_embedding(embeddings_df).alias("embedding")
    )
    is_comparable = F.col("label").isNotNull() & is_valid_vector("embedding")
    digests = {
        name: F.xxhash64(F.lit(name), "label", "embedding") for name in _DIGEST_COLUMNS
    }
    distinct_df = materialize(
        df.filter(is_comparable)
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("own"), F.count("*").alias("copies"))
        .withColumns(
            {
                **digests,
                "dimension": F.size("embedding"),
                "node": F.monotonically_increasing_id(),
            }
        )
    )

    matches_df = materialize(
        _LshSearch(threshold, false_negative_rate, bucket_size).run(distinct_df)
    )
    match_counts_df = matches_df.groupBy("node").agg(
        F.sum("partners").alias("partners")
    )
    components_df = with_component_min(
        distinct_df,
        matches_df.filter("root < node").selectExpr("root AS a", "node AS b"),
    )
    results_df = components_df.join(match_counts_df, "node", "left").select(
        *_DIGEST_COLUMNS, "copies", "least", "partners"
    )
    members_df = (
        df.filter(is_comparable).withColumns(digests).select("vec_id", *_DIGEST_COLUMNS)
    )
    return (
        join_with_key_counts(
            members_df, materialize(results_df), _DIGEST_COLUMNS, "copies"
        )
        .selectExpr(
            "vec_id",
            "copies - 1 + zeroifnull(partners) AS n_links",
            "least AS component_id",
        )
        .unionByName(
            df.filter(~is_comparable).selectExpr(
                "vec_id", "0L AS n_links", "vec_id AS component_id"
            )
        )
        .withColumn("kept", F.expr("coalesce(vec_id = component_id, false)"))
    )


@dataclass(frozen=True)
class _LshSearch:
    """LSH similarity search within each (label, dimension) group, identified by the `family` column.

    The false negative budget `miss` is split evenly between banding and confidence-bound pruning.
    """

    threshold: float
    miss: float
    bucket_size: int

    def run(self, distinct_df: DataFrame) -> DataFrame:
        """Return each linked `node` with its matching row count (`partners`) and `root`, per tile or cluster."""
        counts_df = distinct_df.groupBy("label", "dimension").count()
        groups_df = materialize(
            counts_df.withColumn("family", F.monotonically_increasing_id())
        )
        with_counts_df = join_with_key_counts(
            distinct_df, groups_df, ["label", "dimension"], "count"
        )
        band_width = F.greatest(
            F.ceil(F.log2(F.col("count") / self.bucket_size)), F.lit(0)
        )
        vectors_df = with_counts_df.select(
            "node",
            "family",
            band_width.alias("width"),
            "dimension",
            "copies",
            "embedding",
        )
        encode = partial(
            _encode, crowds=DenseClusters.among(distinct_df, self.threshold)
        )
        encoded_df = materialize(map_batches(vectors_df, encode, _ENCODED_SCHEMA))

        def select_candidates(tile: pa.Table) -> pa.Table:
            return tile.take(np.unique(self._undecided_pairs(tile))).select(
                [*_TILE_KEYS, "part", "node"]
            )

        def verify_candidates(tile: pa.Table) -> pa.Table:
            return self._confirm(tile)

        tiles = repartition_and_group(self._tiles(encoded_df), *_TILE_KEYS)
        candidates_df = tiles.applyInArrow(
            select_candidates,
            f"{_BUCKET_SCHEMA}, low long, high long, part long, node long",
        )
        candidate_vectors_df = (
            materialize(candidates_df)
            .join(encoded_df.select("node", *_CODE_COLUMNS), "node")
            .join(distinct_df.select("node", "copies", "embedding"), "node")
        )
        verified_df = repartition_and_group(
            candidate_vectors_df, *_TILE_KEYS
        ).applyInArrow(verify_candidates, "node long, partners long, root long")
        return verified_df.unionByName(_link_within_clusters(encoded_df))

    def _tiles(self, encoded_df: DataFrame) -> DataFrame:
        """Replicate each code to its LSH buckets and to every tile that includes its sub-bucket (`part`).

        Oversized buckets are salted into sub-buckets, separately for each dense cluster and for the
        unclustered vectors. Every pair of sub-buckets forms a tile, unless both are in the same cluster.
        """
        bucketed_df = map_batches(
            encoded_df,
            self._deal,
            f"{_BUCKET_SCHEMA}, node long, crowd long, {CODES_SCHEMA}",
        )
        return (
            join_with_key_counts(
                bucketed_df,
                self._overfull_buckets(encoded_df),
                _BUCKET_KEYS,
                "count",
                "left",
            )
            .withColumn("own", F.expr(f"if(parts IS NULL, {NO_CLUSTER}, crowd)"))
            .withColumn("parts", F.expr(f"coalesce(parts, map({NO_CLUSTER}L, 1L))"))
            .withColumn(
                "part", F.expr("shiftleft(own, 32) + pmod(xxhash64(node), parts[own])")
            )
            .selectExpr("*", "explode(parts) AS (other_crowd, other_parts)")
            .filter(f"other_crowd != own OR own = {NO_CLUSTER}")
            .withColumn("other", F.expr("explode(sequence(0, other_parts - 1))"))
            .withColumn("other", F.expr("shiftleft(other_crowd, 32) + other"))
            .withColumns(
                {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
            )
            .select(*_TILE_KEYS, "part", "node", *_CODE_COLUMNS)
        )

    def _overfull_buckets(self, encoded_df: DataFrame) -> DataFrame:
        """Return oversized buckets with their row `count` and number of sub-buckets per cluster (`parts`)."""
        part_counts = F.expr(
            f"map_from_entries(collect_list(struct(crowd, ceil(size / {self.bucket_size})))) AS parts"
        )
        return materialize(
            map_batches(
                encoded_df,
                self._count_dealt,
                f"{_BUCKET_SCHEMA}, crowd long, count_all long",
            )
            .groupBy(*_BUCKET_KEYS, "crowd")
            .agg(F.sum("count_all").alias("size"))
            .groupBy(*_BUCKET_KEYS)
            .agg(F.sum("size").alias("count"), part_counts)
            .filter(F.col("count") > 1.5 * self.bucket_size)
        )

    def _deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_column(
            split_batches_by_column(batches, "dimension"), "width"
        ):
            codes = BinaryCodes.unpack(batch)
            band_width = batch["width"][0].as_py()
            for band in range(
                bands_needed(
                    codes.signs.shape[1], band_width, self.threshold, self.miss / 2
                )
            ):
                banded = batch.append_column("band", np.full(len(batch), band))
                yield banded.append_column(
                    "value", codes.band_values(band, band_width)
                ).select([*_BUCKET_KEYS, "node", *_CODE_COLUMNS])

    def _count_dealt(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in self._deal(batches):
            groups = pa.table(batch).group_by(
                [*_BUCKET_KEYS, "crowd"], use_threads=False
            )
            yield from groups.aggregate([([], "count_all")]).to_batches()

    def _undecided_pairs(self, tile: pa.Table) -> np.ndarray:
        """Return indices of pairs whose upper bound meets the threshold, excluding collisions in earlier bands."""
        band_width, band, low_part, high_part = (
            tile[name][0].as_py() for name in ("width", "band", "low", "high")
        )
        codes = BinaryCodes.unpack(tile)
        nodes = tile["node"].to_numpy()
        low_idx, high_idx = (
            np.flatnonzero(tile["part"].to_numpy() == part)
            for part in (low_part, high_part)
        )
        margins = math.sqrt(2 * math.log(2 / self.miss)) * codes[low_idx].deviations(
            codes[high_idx], self.threshold
        )
        is_candidate = (
            codes[low_idx].estimates(codes[high_idx]) + margins >= self.threshold
        )
        cluster_ids = tile["crowd"].to_numpy()
        is_candidate &= (cluster_ids[low_idx, None] != cluster_ids[high_idx]) | (
            cluster_ids[high_idx] == NO_CLUSTER
        )
        if low_part == high_part:
            is_candidate &= nodes[:, None] < nodes
        row_idx, col_idx = np.nonzero(is_candidate)
        pairs = np.array([low_idx[row_idx], high_idx[col_idx]])
        for prev_band in range(band):
            band_hashes = codes.band_values(prev_band, band_width)
            pairs = pairs[:, band_hashes[pairs[0]] != band_hashes[pairs[1]]]
        return pairs

    def _confirm(self, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        pairs = self._undecided_pairs(tile)
        left, right = pairs[
            :,
            _compute_cosine_similarities(
                normalize_rows(to_matrix(tile["embedding"])), pairs
            )
            >= self.threshold,
        ]
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        match_counts = np.bincount(left, copies[right], len(tile)) + np.bincount(
            right, copies[left], len(tile)
        )
        root_idx, member_idx = compute_star_edges(left, right)
        roots = nodes.copy()
        roots[member_idx] = nodes[root_idx]
        return pa.table(
            {"node": nodes, "partners": match_counts.astype(np.int64), "root": roots}
        ).filter(match_counts > 0)


def _link_within_clusters(encoded_df: DataFrame) -> DataFrame:
    members_df = encoded_df.filter(F.col("crowd") != NO_CLUSTER).select(
        "family", "crowd", "node", "copies"
    )
    totals_df = members_df.groupBy("family", "crowd").agg(
        F.sum("copies").alias("total"), F.min("node").alias("root")
    )
    joined_df = join_with_key_counts(
        members_df, materialize(totals_df), ["family", "crowd"], "total"
    )
    return joined_df.selectExpr("node", "total - copies AS partners", "root")


def _encode(
    batches: Iterator[pa.RecordBatch], crowds: DenseClusters
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_column(batches, "dimension"):
        for start in range(0, len(batch), 1024):
            chunk = batch.slice(start, 1024)
            keys = {
                name: chunk[name]
                for name in ("node", "family", "width", "dimension", "copies")
            }
            vectors = to_matrix(chunk["embedding"])
            yield pa.record_batch(
                {**keys, "crowd": crowds.of(vectors), **BinaryCodes.of(vectors).pack()}
            )


def _compute_cosine_similarities(
    unit_vectors: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Compute the exact cosine similarity of each pair.

    Among near-duplicates most pairs survive pruning, so one matrix product is cheaper than gathering each pair.
    """
    if pairs.shape[1] * unit_vectors.shape[1] > _MAX_VALUES_PER_BATCH:
        return (unit_vectors @ unit_vectors.T)[pairs[0], pairs[1]]
    return np.einsum("ij,ij->i", unit_vectors[pairs[0]], unit_vectors[pairs[1]])
