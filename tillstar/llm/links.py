"""Connected components from per-task edge lists, without materializing a component's full edge set."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.batches import map_batches
from tillstar.operators.components import connected_components
from tillstar.operators.joins import shuffle_join_with_key_counts
from tillstar.sources.scratch import materialize

EDGES_SCHEMA = "a long, b long"
EDGES_PER_TASK = 1_000_000


def compute_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Link each component's minimum node to its other nodes, preserving connectivity with fewer edges than nodes."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root_mask = roots != np.arange(len(nodes))
    return nodes[roots[non_root_mask]], nodes[non_root_mask]


def build_star_edge_batch(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(list(compute_star_edges(src, dst)), names=["a", "b"])


def linked_groups(edges: DataFrame, links_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Return each `node` with its `component`, the minimum reachable node, given edges with `a` < `b`.

    Each task first reduces its own edges to star graphs, which eliminates most of the distributed iterations.
    """
    materialized_df = materialize(edges)
    num_partitions = max(1, math.ceil(materialized_df.count() / links_per_task))

    def compact_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            if sum(map(len, buffer)) >= links_per_task:
                yield _merge_edge_batches(buffer)
                buffer = []
            buffer.append(batch)
        if buffer:
            yield _merge_edge_batches(buffer)

    return connected_components(
        materialize(
            map_batches(
                materialized_df.coalesce(num_partitions), compact_edges, EDGES_SCHEMA
            )
        )
    )


def with_component_min(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `least`, the minimum `own` in each node's component. `nodes` must be materialized, with one row per `node`."""
    # Avoid broadcast joins: each table may have a row per node, and a broadcast takes many times its on-disk size.
    components_df = materialize(
        nodes.select("node", "own").join(linked_groups(edges).hint("merge"), "node")
    )
    stats_df = materialize(
        components_df.groupBy("component").agg(
            F.min("own").alias("least"), F.count("*").alias("size")
        )
    )
    node_min_df = shuffle_join_with_key_counts(
        components_df, stats_df, ["component"], "size"
    ).select("node", "least")
    return nodes.join(node_min_df.hint("merge"), "node", "left").withColumn(
        "least", F.coalesce("least", "own")
    )


def _merge_edge_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return build_star_edge_batch(
        *(column.to_numpy() for column in pa.Table.from_batches(batches).columns)
    )
