"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import join_summary
from tillstar.sources.scratch import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each `node` in the edges `a` < `b` to its `component`, identified by the component's minimum node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Long chains shrink geometrically, and a node's neighbours are
    only ever reduced to their minimum, never collected.
    """
    edges = pairs.selectExpr("a AS low", "b AS high")
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        if edges.filter("moved").isEmpty():
            break
    members = edges.selectExpr("high AS node", "low AS component")
    return members.unionByName(
        edges.selectExpr("low AS node", "low AS component").distinct()
    )


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    """Return each node's minimum lower neighbour. Never broadcast, as any iteration can yield a row per node."""
    return (
        edges.groupBy("high").agg(F.min("low")).toDF(node_col, "lowest").hint("merge")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's minimum lower neighbour, if it has one."""
    return join_summary(
        edges, _min_neighbours(edges, "low"), ["low"], "left"
    ).selectExpr("coalesce(lowest, low) AS low", "high", "lowest IS NOT NULL AS moved")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the minimum of those neighbours."""
    return (
        join_summary(edges, _min_neighbours(edges, "high"), ["high"])
        .selectExpr(
            "lowest",
            "if(low = lowest, high, low) AS high",
            "moved OR low != lowest AS moved",
        )
        .groupBy(F.col("lowest").alias("low"), "high")
        .agg(F.max("moved").alias("moved"))
    )
