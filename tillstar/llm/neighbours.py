"""Approximate nearest neighbour search using random-projection forests.

A top-level tree, built from a sample, partitions the vector space into regions. Each region is split into
one or more shards of bounded size, each indexed by its own forest. A query is routed to its nearest
regions, where it traverses all trees of a forest best-first using a single priority queue. The
candidates in the visited leaves are then ranked by exact distance.

The number of regions and leaves to visit is calibrated against brute-force search, so clustered data is
cheap to search and unclustered data still reaches the target recall.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.batches import (
    map_batches,
    split_batches_by_column,
    repartition_and_group,
    to_matrix,
)
from tillstar.llm.learning import sample_by_hash
from tillstar.llm.projection_trees import Forest
from tillstar.llm.vectors import cast_embedding, is_valid_vector
from tillstar.operators.joins import join_with_key_counts
from tillstar.operators.ranking import top_n_per_group
from tillstar.sources.scratch import materialize

_REGION_KEYS = ["dimension", "region"]
_REGION_ASSIGNMENT_SCHEMA = "vec_id long, embedding {}, dimension int, region long"
_MIN_SAMPLES_PER_REGION = 8


@dataclass(frozen=True)
class RegionPartitioner:
    """Assigns vectors to regions using one top-level tree per sampled dimension. Other dimensions get a single region."""

    trees: dict[int, Forest]

    def nearest(self, vector: np.ndarray) -> Iterator[int]:
        tree = self.trees.get(len(vector))
        return (leaf for _, leaf in tree.leaves_near(vector)) if tree else iter([0])

    def place(self, vectors: DataFrame, num_probes: int = 1) -> DataFrame:
        """Assign each vector to its `num_probes` nearest regions, returning one row per assignment."""
        broadcast_partitioner = vectors.sparkSession.sparkContext.broadcast(self)
        schema = _REGION_ASSIGNMENT_SCHEMA.format(dict(vectors.dtypes)["embedding"])
        return map_batches(
            vectors,
            lambda batches: broadcast_partitioner.value._place(batches, num_probes),
            schema,
        )

    def _place(
        self, batches: Iterator[pa.RecordBatch], num_probes: int
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_column(batches, "dimension"):
            matrix = to_matrix(batch["embedding"]).astype(np.float64)
            if num_probes == 1 and (tree := self.trees.get(matrix.shape[1])):
                assignments = [tree.leaves_of(matrix)]
            else:
                assignments = np.array(
                    [
                        list(islice(self.nearest(vector), num_probes))
                        for vector in matrix
                    ]
                ).T
            yield from (
                batch.append_column("region", pa.array(regions))
                for regions in assignments
            )


@dataclass(frozen=True)
class Index:
    """ANN index that searches `probes` regions per query. `shards` holds each shard's `forest`, `visits` and measured `recall`."""

    regions: RegionPartitioner
    probes: int
    shards: DataFrame


def build_index(
    embeddings: DataFrame,
    k: int = 10,
    target_recall: float = 0.97,
    trees: int = 32,
    leaf_size: int = 96,
    shard_rows: int = 32_768,
    sample_rows: int = 8192,
    num_calibration_queries: int = 100,
) -> Index:
    """Build an index tuned to reach `target_recall` on a query's `k` nearest neighbours.

    The top-level tree is built from at most `sample_rows` vectors, and `num_calibration_queries` queries
    tune the search breadth. Each task holds at most about `shard_rows` vectors. Rows with a null id and
    vectors that are null, zero or contain null or non-finite values are dropped. Rows are deduplicated,
    extra columns are ignored, and empty input produces an empty index.
    """
    vectors = _filter_valid_vectors(embeddings)
    partitioner = _fit_region_partitioner(vectors, shard_rows, sample_rows)
    assigned_df = materialize(partitioner.place(vectors.distinct()))
    num_probes = _estimate_num_probes(
        partitioner, assigned_df, k, target_recall ** (1 / 3), num_calibration_queries
    )

    def build_shard(table: pa.Table) -> pa.Table:
        rng = np.random.default_rng(
            [table[name][0].as_py() for name in ("region", "shard")]
        )
        forest = Forest.grow(
            table["vec_id"].to_numpy(),
            to_matrix(table["embedding"]),
            trees,
            leaf_size,
            rng,
        )
        visits, measured_recall = forest.visits_needed(
            k, target_recall ** (2 / 3), num_calibration_queries, rng
        )
        shard_key = {name: table[name][:1] for name in (*_REGION_KEYS, "shard")}
        return pa.table(
            {
                **shard_key,
                "visits": [visits],
                "recall": [measured_recall],
                "forest": [forest.to_bytes()],
            }
        )

    with_counts_df = join_with_key_counts(
        assigned_df,
        materialize(assigned_df.groupBy(_REGION_KEYS).count()),
        _REGION_KEYS,
        "count",
    )
    shard_groups = repartition_and_group(
        with_counts_df.withColumn(
            "shard", _assign_hash_partition(F.ceil(F.col("count") / shard_rows))
        ),
        *_REGION_KEYS,
        "shard",
    )
    schema = "dimension int, region long, shard long, visits long, recall double, forest binary"
    return Index(
        partitioner,
        num_probes,
        materialize(shard_groups.applyInArrow(build_shard, schema)),
    )


def search(
    index: Index, queries: DataFrame, k: int = 10, block_rows: int = 4096
) -> DataFrame:
    """Return each query's `k` approximate nearest neighbours as `query_id`, 1-based `rank`, `vec_id` and `score`.

    `score` is the double-precision Euclidean distance, with ties broken by lower id. Results exclude the query's
    own id and vectors of other dimensions; if fewer than `k` remain, all are returned. Queries are
    validated as in `build_index`; distinct queries with the same id share one result list.
    """

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(query_block) and len(shard):
            forest = Forest.from_bytes(shard["forest"][0].as_py())
            visits = shard["visits"][0].as_py()
            for query_id, query in zip(
                query_block["vec_id"].to_numpy(), to_matrix(query_block["embedding"])
            ):
                ids, distances = forest.nearest(
                    query.astype(np.float64), k, visits, but=query_id
                )
                results.append((np.full(len(ids), query_id), ids, distances))
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            names=["query_id", "vec_id", "score"],
        )

    routed_df = materialize(
        index.regions.place(_filter_valid_vectors(queries).distinct(), index.probes)
    )
    last_shards_df = index.shards.groupBy(_REGION_KEYS).agg(
        F.max("shard").alias("last_shard")
    )
    region_stats_df = materialize(
        routed_df.groupBy(_REGION_KEYS).count().join(last_shards_df, _REGION_KEYS)
    )
    num_blocks = F.ceil(F.col("count") / block_rows)
    routed_df, shards_df = (
        join_with_key_counts(df, region_stats_df, _REGION_KEYS, "count")
        for df in (routed_df, index.shards)
    )
    routed_df = routed_df.withColumn(
        "block", _assign_hash_partition(num_blocks)
    ).withColumn("shard", F.expr("explode(sequence(0, last_shard))"))
    shards_df = shards_df.withColumn(
        "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    cogroup_keys = [*_REGION_KEYS, "shard", "block"]
    left, right = (
        repartition_and_group(df.drop("count", "last_shard"), *cogroup_keys)
        for df in (routed_df, shards_df)
    )
    candidates_df = left.cogroup(right).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    ranked_df = top_n_per_group(
        candidates_df, ["query_id"], ["score", "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        F.col("vec_id").cast("long"), cast_embedding(df).alias("embedding")
    )
    valid_df = vectors.filter(
        F.col("vec_id").isNotNull() & is_valid_vector("embedding")
    )
    return valid_df.withColumn("dimension", F.size("embedding"))


def _fit_region_partitioner(
    vectors: DataFrame, shard_rows: int, sample_rows: int
) -> RegionPartitioner:
    num_vectors, trees = vectors.count(), {}
    sample = (
        sample_by_hash(
            vectors, num_vectors, sample_rows, F.struct("vec_id", "embedding")
        )
        .toArrow()
        .combine_chunks()
    )
    samples_per_region = max(
        _MIN_SAMPLES_PER_REGION, len(sample) * shard_rows // max(num_vectors, 1)
    )
    for batch in split_batches_by_column(sample.to_batches(), "dimension"):
        matrix = to_matrix(batch["embedding"])
        trees[matrix.shape[1]] = Forest.grow(
            batch["vec_id"].to_numpy(),
            matrix,
            1,
            samples_per_region,
            np.random.default_rng(0),
        )
    return RegionPartitioner(trees)


def _estimate_num_probes(
    partitioner: RegionPartitioner,
    assigned_df: DataFrame,
    k: int,
    target_recall: float,
    num_queries: int,
) -> int:
    """Estimate how many regions to probe for `target_recall`, using the exact neighbours of sampled queries over all rows."""
    split_trees = {
        dimension: tree
        for dimension, tree in partitioner.trees.items()
        if tree.cuts.size > 1
    }
    if not split_trees:
        return 1
    rng = np.random.default_rng(0)
    queries_by_dim = {
        dimension: rng.permutation(tree.vectors)[:num_queries].astype(np.float64)
        for dimension, tree in split_trees.items()
    }

    def find_exact_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_column(batches, "dimension"):
            matrix = to_matrix(batch["embedding"]).astype(np.float64)
            distance_scores = (
                np.einsum("ij,ij->i", matrix, matrix)
                - 2 * queries_by_dim[matrix.shape[1]] @ matrix.T
            )
            nearest_indices = np.argsort(distance_scores, axis=1)[:, : k + 1]
            query_indices = np.arange(len(nearest_indices)).repeat(
                nearest_indices.shape[1]
            )
            candidates = (
                batch.select(_REGION_KEYS)
                .take(nearest_indices.ravel())
                .append_column("trial", query_indices)
            )
            yield candidates.append_column(
                "farness", distance_scores[query_indices, nearest_indices.ravel()]
            )

    schema = "dimension int, region long, trial long, farness double"
    candidates_df = map_batches(
        assigned_df.filter(F.col("dimension").isin(*queries_by_dim)),
        find_exact_neighbours,
        schema,
    )
    neighbours_df = top_n_per_group(
        candidates_df, ["dimension", "trial"], ["farness"], k + 1, "place"
    ).filter("place > 1")
    required_probes = []
    for dimension, query_index, neighbour_regions in (
        neighbours_df.groupBy("dimension", "trial")
        .agg(F.collect_list("region"))
        .collect()
    ):
        probe_order = list(partitioner.nearest(queries_by_dim[dimension][query_index]))
        required_probes += [
            probe_order.index(region) + 1 for region in neighbour_regions
        ]
    return max(2, int(np.quantile(required_probes, target_recall, method="higher")))


def _assign_hash_partition(num_partitions: Column) -> Column:
    return F.pmod(F.xxhash64("embedding", "vec_id"), num_partitions)
