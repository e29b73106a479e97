"""Streaming upserts into warehouse tables, as an alternative to batch loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import TimestampType

from tillstar.operators.screening import check_references, filter_valid
from tillstar.schema import ARRIVAL_TIME_COLUMN, SALES, TableSpec
from tillstar.session import run_concurrently
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import Table
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming.live import StreamingTable


def precedence(spec: TableSpec) -> list[str]:
    """Return the ordering expressions for deduplication: latest arrival, with ties broken by greater values.

    Sales break ties by amount first. Nulls sort as the greatest value.
    """
    if spec.name == SALES.name:
        return [ARRIVAL_TIME_COLUMN, "montant", "quantite"]
    return [
        ARRIVAL_TIME_COLUMN,
        *[expr for name in spec.attributes for expr in (f"{name} IS NULL", name)],
    ]


class StreamingUpsert(StreamingTable):
    """Upserts a feed's valid rows into its warehouse table, and quarantines invalid rows.

    A stream has no complete load batches, so duplicate keys are resolved by `precedence` rather than
    rejected. To support this, the table's files store each row's arrival time, which is hidden from
    other readers. Pre-existing rows have no arrival time, so any streamed row supersedes them.
    """

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        super().__init__(warehouse.root / "streams" / spec.feed)
        self.warehouse = warehouse
        self.spec = spec
        base_table = warehouse.table(spec)
        self.table = Table(
            base_table.location,
            spec.schema.add(ARRIVAL_TIME_COLUMN, TimestampType()),
            spec.key,
            base_table.partitioning,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Re-read the dimensions for each batch so that a long-running stream picks up changes.
        checked_df = materialize(
            check_references(batch_df, self.spec, self.warehouse.known_keys(self.spec))
        )
        audit = self.warehouse.audit(self.spec)
        run_id = f"batch-{batch_id:010}"
        write_tasks = [
            lambda: self.table.upsert_greatest(
                filter_valid(checked_df), precedence(self.spec)
            )
        ]
        if not audit.rejected(run_id).exists():
            write_tasks.append(lambda: audit.quarantine(run_id, checked_df))
        run_concurrently(self.warehouse.spark, write_tasks)

    def read(self) -> DataFrame:
        return self.warehouse.read(self.spec)
