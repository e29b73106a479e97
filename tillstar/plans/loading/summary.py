"""A monthly store summary table, updated incrementally as sales batches are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.functions.measures import MONEY_TYPE
from tillstar.operators.rollups import store_months
from tillstar.plans.loading.load import load
from tillstar.plans.loading.lots import Digests, get_pending_lots
from tillstar.schema import SALES
from tillstar.sources.csv_feeds import Source, read_feed
from tillstar.sources.scratch import scratch_step
from tillstar.sources.tables import Table
from tillstar.sources.warehouse import Warehouse

_KEY = ["magasin_id", "month_start"]


class MonthlySummary:
    """Sales row count, units and revenue per store and month, plus the baseline revenue at creation."""

    def __init__(self, warehouse: Warehouse):
        schema = StructType.fromDDL(
            "magasin_id string, month_start date, sales_rows bigint, units bigint,"
            f" revenue {MONEY_TYPE}, opening_revenue {MONEY_TYPE}"
        )
        self.warehouse = warehouse
        self.table = Table(
            warehouse.root / "summaries" / "store_months", schema, _KEY, "month_start"
        )

    def create(self) -> bool:
        """Create the summary from the current sales table if it does not already exist."""
        return self.table.create(
            store_months(self.warehouse.sales).withColumn(
                "opening_revenue", F.col("revenue")
            )
        )

    def apply(self, feed: Source) -> list[int]:
        """Load the feed's pending batches, recompute only the affected months and return the batch IDs.

        The batches are checkpointed together with the recomputed months. If the job fails before
        then, they are reloaded on the next run, which is safe because the sales load is idempotent.
        """
        self.create()
        applied = dict(self.table.marks.get("lots", []))
        with scratch_step(self.warehouse.spark):
            feed_df = read_feed(self.warehouse.spark, feed, SALES)
            pending_df, pending = get_pending_lots(
                feed_df, SALES, applied, self.warehouse.audit(SALES).next_lot()
            )
            if pending:
                affected_partitions = load(self.warehouse, SALES, pending_df).partitions
                self._restate(
                    {_partition_month_start(part) for part in affected_partitions},
                    {**applied, **pending},
                )
        return list(pending)

    def read(self) -> DataFrame:
        """Return the summary with `revenue_change`, each month's difference from its baseline revenue."""
        revenue_change = F.expr(
            f"CAST(revenue - zeroifnull(opening_revenue) AS {MONEY_TYPE})"
        )
        return (
            self.table.read()
            .withColumn("revenue_change", revenue_change)
            .drop("opening_revenue")
        )

    def _restate(self, months: set[str], batch_digests: Digests) -> None:
        sales = self.warehouse.table(SALES)
        updated = store_months(
            sales.read(
                [
                    part
                    for part in sales.partitions()
                    if _partition_month_start(part) in months
                ]
            )
        )
        baseline = self.table.read(months).select(*_KEY, "opening_revenue")
        self.table.overwrite(
            updated.join(baseline, _KEY, "left"),
            months,
            marks={"lots": list(batch_digests.items())},
        )


def _partition_month_start(partition: str) -> str:
    """Return the first day of a sales partition's month. Partitions are named by their start date."""
    return f"{partition[:-2]}01"
