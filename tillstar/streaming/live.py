"""The feed stream reader, and the base class that starts and resumes streaming tables."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampType
from pyspark.sql.streaming import StreamingQuery

from tillstar.schema import ARRIVAL_TIME_COLUMN, INT, BATCH_COLUMN, TEXT, TableSpec
from tillstar.sources.files import Location
from tillstar.sources.scratch import scratch_step


def feed_schema(spec: TableSpec) -> StructType:
    """Return a feed's schema: its fields as strings, followed by the batch number and arrival time."""
    fields = [StructField(name, TEXT) for name in spec.feed_columns]
    return StructType(
        [
            *fields,
            StructField(BATCH_COLUMN, INT),
            StructField(ARRIVAL_TIME_COLUMN, TimestampType()),
        ]
    )


def read_feed_stream(
    spark: SparkSession,
    landing_dir: str,
    spec: TableSpec,
    file_format: str = "parquet",
    **options: object,
) -> DataFrame:
    """Read the files in a landing directory as a stream. Limit the batch size with `maxBytesPerTrigger`."""
    return spark.readStream.load(landing_dir, file_format, feed_schema(spec), **options)


class StreamingTable(ABC):
    """A table maintained from one or more feeds. `folder` holds its checkpoint and backing tables."""

    def __init__(self, folder: Location):
        self.folder = folder

    def prepare(self, *feeds: DataFrame) -> DataFrame:
        """Return the single stream whose micro-batches are passed to `apply`."""
        (feed_df,) = feeds
        return feed_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch from `prepare`. Must be idempotent, as the batch is retried after a failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def start(self, *feeds: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume with trigger interval `every`, e.g. '5 minutes'. If unset, process available data and stop."""

        def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_step(self.folder.spark):
                self.apply(batch_df, batch_id)

        return (
            self.prepare(*feeds)
            .writeStream.option("checkpointLocation", (self.folder / "checkpoint").uri)
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(apply_batch)
            .start()
        )
