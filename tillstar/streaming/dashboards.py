"""Streaming sales metrics that do not double-count duplicates or corrections."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from tillstar.functions.measures import MONEY_TYPE, money_sum, row_count, unit_sum
from tillstar.operators.joins import join_summary
from tillstar.operators.key_filter import KeyFilter
from tillstar.operators.ranking import top_n_per_group
from tillstar.operators.screening import valid_rows
from tillstar.operators.sizing import estimate_num_partitions
from tillstar.schema import ARRIVAL_TIME_COLUMN, SALES
from tillstar.sources.files import Location
from tillstar.sources.scratch import materialize
from tillstar.sources.star import StarSchema
from tillstar.sources.tables import BY_DAY, Table
from tillstar.streaming.live import StreamingTable
from tillstar.streaming.upserts import precedence


class DailyStoreRevenue(StreamingTable):
    """Sales rows, baskets, units and revenue per store and day.

    Totals for each store and day in a batch are recomputed from the latest version of each sale, so
    corrections replace earlier values and reprocessing a batch is idempotent.
    """

    def __init__(self, folder: Location, star: StarSchema):
        super().__init__(folder)
        self.star = star
        self.sales = Table(
            folder / "sales",
            SALES.schema.add(ARRIVAL_TIME_COLUMN, TimestampType()),
            SALES.key,
            BY_DAY,
        )
        totals_ddl = f"magasin_id string, date_id date, sales_rows bigint, baskets bigint, units bigint, revenue {MONEY_TYPE}"
        self.totals = Table(
            folder / "totals",
            StructType.fromDDL(totals_ddl),
            ["magasin_id", "date_id"],
            BY_DAY,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = materialize(valid_rows(batch_df, SALES, self.star.known_keys(SALES)))
        date_partitions = self.sales.upsert_greatest(valid_df, precedence(SALES))
        group_cols = self.totals.key
        totals_df = (
            join_summary(
                self.sales.read(date_partitions),
                valid_df.select(group_cols).distinct(),
                group_cols,
                "left_semi",
            )
            .groupBy(*group_cols, "client_id")
            .agg(row_count(), unit_sum(), money_sum())
            .groupBy(*group_cols)
            .agg(
                unit_sum("sales_rows", "sales_rows"),
                row_count("baskets"),
                unit_sum("units"),
                money_sum("revenue"),
            )
        )
        self.totals.upsert(totals_df)

    def read(self) -> DataFrame:
        return self.totals.read()


class TrendingProducts(StreamingTable):
    """The top products by purchase count in each sliding window of `days` days, based on sale date."""

    def __init__(
        self, folder: Location, star: StarSchema, days: int = 7, count: int = 10
    ):
        super().__init__(folder)
        self.star = star
        self.days = days
        self.count = count
        self.seen = Table(
            folder / "seen", SALES.schema[: len(SALES.key)], SALES.key, BY_DAY
        )
        counts_schema = StructType.fromDDL(
            "window_start date, produit_id string, purchases bigint"
        )
        self.counts = Table(
            folder / "counts",
            counts_schema,
            ["window_start", "produit_id"],
            "window_start",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        keys_df = materialize(
            valid_rows(batch_df, SALES, self.star.known_keys(SALES))
            .select(*SALES.key)
            .distinct()
        )
        new_keys_df = materialize(
            KeyFilter(materialize(self.seen.candidates(keys_df)), SALES.key).without(
                keys_df
            )
        )
        if new_keys_df.isEmpty():
            return
        # Commit the counts before the keys, so a retried batch finds either the same new keys or none.
        if self.counts.marks.get("batch") != batch_id:
            self._add_to_windows(new_keys_df, batch_id)
        self.seen.upsert(new_keys_df)

    def _add_to_windows(self, new_keys_df: DataFrame, batch_id: int) -> None:
        """Rewrite the windows that contain the new sales. One shuffle both aggregates and clusters the counts."""
        daily_df = materialize(
            new_keys_df.groupBy("date_id", "produit_id").agg(row_count("purchases"))
        )
        increments_df = daily_df.selectExpr(
            "*", f"explode(sequence(0, {self.days - 1})) AS back"
        ).selectExpr(
            "date_sub(date_id, back) AS window_start", "produit_id", "purchases"
        )
        window_partitions = self.counts.partitions_of(increments_df)
        existing_df = self.counts.read(window_partitions)
        num_tasks = estimate_num_partitions(
            daily_df, existing_df.count() + self.days * daily_df.count()
        )
        # Salt by product hash to maintain parallelism when there are only a few windows.
        salt = F.pmod(
            F.xxhash64("produit_id"), ceil(2 * num_tasks / len(window_partitions))
        )
        salted_df = (
            existing_df.unionByName(increments_df)
            .withColumn("piece", salt)
            .repartition(num_tasks, "window_start", "piece")
        )
        totals_df = salted_df.groupBy(*self.counts.key, "piece").agg(
            unit_sum("purchases", "purchases")
        )
        self.counts.overwrite(
            totals_df, window_partitions, {"batch": batch_id}, arranged=True
        )

    def read(self) -> DataFrame:
        order_by = [F.desc("purchases"), "produit_id"]
        top_products_df = top_n_per_group(
            self.counts.read(), ["window_start"], order_by, self.count, "window_rank"
        )
        return top_products_df.select(
            "window_start", "window_rank", "produit_id", "purchases"
        )
