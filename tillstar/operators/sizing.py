"""Size estimates for choosing join strategies and partition counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROWS_PER_TASK = 1_000_000


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a table is its total file size. Does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if fits_broadcast(df) else df


def estimate_num_partitions(df: DataFrame, num_rows: int) -> int:
    """Return a partition count that uses every core and lets each task sort or group its part of `num_rows` in memory."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism, num_rows // _ROWS_PER_TASK + 1
    )
