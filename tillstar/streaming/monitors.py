"""Data quality and inactivity monitors for the sales feed, based on arrival time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.functions.cleaning import clean_text
from tillstar.functions.measures import safe_divide, row_count
from tillstar.operators.joins import join_dimension
from tillstar.operators.screening import (
    INCOMPLETE,
    ORPHANED,
    OVER_LIMIT,
    VALID,
    check_references,
)
from tillstar.schema import ARRIVAL_TIME_COLUMN, SALES
from tillstar.sources.files import Location
from tillstar.sources.scratch import materialize
from tillstar.sources.star import StarSchema
from tillstar.sources.tables import Table, hash_partition_expr
from tillstar.streaming.live import StreamingTable


class FeedQualityMonitor(StreamingTable):
    """Total and invalid row counts per UTC hour.

    Each batch is validated against the dimensions as of processing time and added to the stored
    counts. The batch ID is committed with them, so a retried batch is not double-counted.
    """

    _VERDICTS = {
        "incomplete": INCOMPLETE,
        "over_limit": OVER_LIMIT,
        "orphaned": ORPHANED,
        "valid_rows": VALID,
    }

    def __init__(self, folder: Location, star: StarSchema):
        super().__init__(folder)
        self.star = star
        counts_ddl = ", ".join(
            f"{name} bigint" for name in ["rows_read", *self._VERDICTS]
        )
        self.hours = Table(
            folder / "hours",
            StructType.fromDDL(f"hour_start timestamp, {counts_ddl}"),
            ["hour_start"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.hours.marks.get("batch") == batch_id:
            return
        count_exprs = [
            F.expr(f"count_if(verdict = '{verdict}') AS {name}")
            for name, verdict in self._VERDICTS.items()
        ]
        increments_df = (
            check_references(batch_df, SALES, self.star.known_keys(SALES))
            .groupBy(F.window(ARRIVAL_TIME_COLUMN, "1 hour").start.alias("hour_start"))
            .agg(row_count("rows_read"), *count_exprs)
        )
        totals_df = (
            increments_df.unionByName(self.hours.read())
            .groupBy("hour_start")
            .sum()
            .toDF(*increments_df.columns)
        )
        self.hours.overwrite(totals_df, marks={"batch": batch_id})

    def read(self) -> DataFrame:
        return self.hours.read().withColumn(
            "bad_share", safe_divide("rows_read - valid_rows", "rows_read")
        )


class StoreInactivityMonitor(StreamingTable):
    """Gaps of more than `hours` between consecutive arrivals from a store.

    Such a gap cannot fit inside a tumbling window of that length, so storing only each window's first
    and last arrival gives exact results, and a late row can still shorten, split or remove a gap.
    A store is tracked only once it is in the dimension, which bounds state to one row per store and window.
    """

    def __init__(
        self, folder: Location, star: StarSchema, hours: int = 72, buckets: int = 16
    ):
        super().__init__(folder)
        self.star = star
        self.hours = hours
        bucket_expr = hash_partition_expr("magasin_id", buckets)
        spans_ddl = "magasin_id string, window_start timestamp, first_seen timestamp, last_seen timestamp"
        self.spans = Table(
            folder / "spans",
            StructType.fromDDL(spans_ddl),
            ["magasin_id", "window_start"],
            bucket_expr,
        )
        gaps_schema = StructType.fromDDL(
            "magasin_id string, silent_from timestamp, resumed_at timestamp"
        )
        self.silences = Table(
            folder / "silences", gaps_schema, ["magasin_id", "silent_from"], bucket_expr
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        arrivals_df = batch_df.select(
            clean_text("magasin_id").alias("magasin_id"),
            F.window(ARRIVAL_TIME_COLUMN, f"{self.hours} hours").start.alias(
                "window_start"
            ),
            *[
                F.col(ARRIVAL_TIME_COLUMN).alias(name)
                for name in ("first_seen", "last_seen")
            ],
        )
        spans_df = materialize(self._widest(arrivals_df))
        spans_df = materialize(
            join_dimension(
                spans_df,
                self.star.stores.select("magasin_id"),
                "magasin_id",
                "left_semi",
            )
        )
        if not (buckets := self.spans.partitions_of(spans_df)):
            return
        self.spans.upsert(self._widest(self.spans.read(buckets).unionByName(spans_df)))

        previous_arrival = F.lag("last_seen").over(
            Window.partitionBy("magasin_id").orderBy("window_start")
        )
        gaps_df = self.spans.read(buckets).withColumns(
            {"silent_from": previous_arrival, "resumed_at": F.col("first_seen")}
        )
        gap_micros = F.unix_micros("resumed_at") - F.unix_micros("silent_from")
        self.silences.overwrite(
            gaps_df.filter(gap_micros > self.hours * 3600 * 10**6), buckets
        )

    def _widest(self, spans_df: DataFrame) -> DataFrame:
        bounds = (
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        return spans_df.groupBy(self.spans.key).agg(*bounds)

    def read(self) -> DataFrame:
        return self.silences.read()
