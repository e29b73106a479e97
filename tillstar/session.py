"""SparkSession setup and helpers for running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings do not affect results.
RECOMMENDED_SETTINGS = {
    # Let AQE split skewed partitions in joins and writes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Reuse the codegen cache across loads and streaming micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings: local mode if `cores` is set, else the submitted master."""
    builder = SparkSession.builder.appName("tillstar").config(map=RECOMMENDED_SETTINGS)
    if cores is not None:
        local_settings = {
            "spark.master": f"local[{cores}]",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.files.openCostInBytes": "1m",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "2000",
            "spark.ui.showConsoleProgress": "false",
        }
        builder = builder.config(map=local_settings)
    return builder.config(map=dict(settings or {})).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently, so that small jobs do not leave the cluster idle.

    Waits for all actions, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, items: Collection[Item], action: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Apply `action` to each item using `run_concurrently` and return the results keyed by item."""
    return dict(
        zip(items, run_concurrently(spark, [partial(action, item) for item in items]))
    )
