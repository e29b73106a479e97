"""Replay recorded feeds through a streaming table, for backfills or testing."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.schema import ARRIVAL_TIME_COLUMN, TableSpec
from tillstar.streaming.live import StreamingTable, feed_schema, read_feed_stream

# A time range usually covers only a few source files. Cap the file size so cleaning is not limited to as few tasks.
_ROWS_PER_FILE = 50_000


def replay(
    table: StreamingTable, feeds: Mapping[TableSpec, DataFrame], batches: int = 3
) -> DataFrame:
    """Replay the feeds in equal intervals of arrival time, and return the table's final contents.

    The query stops after each interval, so every batch but the first resumes from the checkpoint.
    """
    landing_dirs = {spec: (table.folder / "inbox" / spec.feed).uri for spec in feeds}
    for start, end in pairwise(
        _compute_batch_boundaries(list(feeds.values()), batches)
    ):
        arrival_filter = f"{ARRIVAL_TIME_COLUMN} >= timestamp_micros({start}) AND {ARRIVAL_TIME_COLUMN} < timestamp_micros({end})"
        for spec, feed_df in feeds.items():
            batch_df = feed_df.filter(arrival_filter).to(feed_schema(spec))
            batch_df.write.mode("append").option(
                "maxRecordsPerFile", _ROWS_PER_FILE
            ).parquet(landing_dirs[spec])
        streams = [
            read_feed_stream(table.folder.spark, landing_dir, spec)
            for spec, landing_dir in landing_dirs.items()
        ]
        table.start(*streams).awaitTermination()
    return table.read()


def _compute_batch_boundaries(feeds: list[DataFrame], batches: int) -> list[int]:
    """Return the interval boundaries, in microseconds since the Unix epoch."""
    times_df = reduce(
        DataFrame.union,
        [df.select(F.unix_micros(ARRIVAL_TIME_COLUMN).alias("time")) for df in feeds],
    )
    min_time, max_time = times_df.selectExpr(
        "zeroifnull(min(time))", "zeroifnull(max(time))"
    ).first()
    return [
        min_time + (max_time + 1 - min_time) * i // batches for i in range(batches + 1)
    ]
