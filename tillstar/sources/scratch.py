"""Scratch files that survive executor loss and are deleted no later than application exit."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.files import Location, TemporaryFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode may fall back to the system temp directory."""
    folder = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def _get_scratch_folder(spark: SparkSession) -> Location:
    if step_uri := _step_folder.get():
        return Location(spark, step_uri)
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = TemporaryFolder(
            Location(spark, checkpoint_dir), "tillstar"
        ).uri
    return Location(spark, _application_folders[cache_key])


def new_scratch_location(spark: SparkSession, prefix: str) -> Location:
    """Return a unique path under this application's scratch folder."""
    return _get_scratch_folder(spark) / f"{prefix}-{uuid.uuid4().hex}"


def step_folder(spark: SparkSession) -> closing[TemporaryFolder]:
    """Create a scratch folder that is deleted when the `with` block exits."""
    return closing(TemporaryFolder(_get_scratch_folder(spark), "step"))


@contextmanager
def working_in(folder: Location) -> Iterator[None]:
    token = _step_folder.set(folder.uri)
    try:
        yield
    finally:
        _step_folder.reset(token)


@contextmanager
def scratch_step(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch files on exit. DataFrames that read them must not be used afterwards."""
    with step_folder(spark) as folder, working_in(folder):
        yield


def copy_to_memory(summary_df: DataFrame) -> DataFrame:
    """Copy a small DataFrame, such as one row per batch, to driver memory so it outlives its scratch files."""
    return summary_df.sparkSession.createDataFrame(
        summary_df.toArrow(), summary_df.schema
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to Parquet in the scratch folder and reading it back.

    This truncates the lineage, enables column pruning downstream, and gives Spark accurate size
    statistics for deciding whether to broadcast it.
    """
    spark = df.sparkSession
    folder = new_scratch_location(spark, "rows").uri
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
