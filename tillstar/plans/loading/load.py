"""Load one feed: validate it, quarantine the invalid rows, then upsert and archive the valid ones.

A feed may contain many lots. The result is the same as loading them one by one in ascending order,
but they are validated in one pass and merged in one write, so the cost of a backlog depends on its
row count rather than its number of lots.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.screening import filter_valid, validate_feed
from tillstar.schema import BATCH_COLUMN, TableSpec
from tillstar.session import run_concurrently
from tillstar.sources.audit import AuditTrail, new_run_id
from tillstar.sources.csv_feeds import Source, read_batched_feed
from tillstar.sources.files import StagedWrite
from tillstar.sources.scratch import scratch_step
from tillstar.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class LotCounts(NamedTuple):
    lot: int
    rows_read: int
    rows_rejected: int
    rows_loaded: int


@dataclass(frozen=True)
class LoadReport:
    """Result of a load: the run ID that names its audit directories, per-lot counts and affected partitions."""

    run: str
    lots: list[LotCounts]
    partitions: list[str] = field(default_factory=list)


def count_rows_per_delivery(
    validated: DataFrame, delivery_column: str = BATCH_COLUMN
) -> DataFrame:
    """Count rows read, rejected and loaded per delivery. Inserts and updates both count as loaded."""
    return validated.groupBy(delivery_column).agg(
        F.expr("count(*) AS rows_read"),
        F.expr("count(reasons) AS rows_rejected"),
        F.expr("count_if(reasons IS NULL) AS rows_loaded"),
    )


def collect_lot_counts(validated: DataFrame) -> list[LotCounts]:
    return sorted(
        LotCounts(*row) for row in count_rows_per_delivery(validated).collect()
    )


def merge(warehouse: Warehouse, spec: TableSpec, validated: DataFrame) -> LoadReport:
    """Start a run: quarantine the rejected rows and upsert the accepted ones."""
    run_id = new_run_id()
    lot_counts, _, partitions = run_concurrently(
        warehouse.spark,
        [
            lambda: collect_lot_counts(validated),
            lambda: warehouse.audit(spec).quarantine(run_id, validated),
            lambda: warehouse.table(spec).upsert(
                filter_valid(validated), latest_by=BATCH_COLUMN
            ),
        ],
    )
    return LoadReport(run_id, lot_counts, partitions)


def finish(
    report: LoadReport,
    audit: AuditTrail,
    validated: DataFrame,
    staged_write: StagedWrite,
) -> LoadReport:
    """Stage the counts and archive of a merged run. Committing them marks the run as complete."""
    audit.record_counts(report.run, LotCounts._fields, report.lots, staged_write)
    audit.archive(
        report.run,
        filter_valid(validated),
        [counts.lot for counts in report.lots],
        staged_write,
    )
    return report


def log_counts(spec: TableSpec, report: LoadReport) -> None:
    for counts in report.lots:
        log.info("%s lot %d: %d rows read, %d rejected, %d loaded", spec.feed, *counts)


def load(warehouse: Warehouse, spec: TableSpec, feed: Source) -> LoadReport:
    """Load a feed from a DataFrame or from CSV files with a header (a path or `CsvFiles`).

    Rows that are incomplete, violate a constraint or have an unknown foreign key are rejected, as
    are all valid rows that share a key within a lot. The remaining rows are upserted. If any step
    fails, the table is rolled back and the audit trail retains at most the rejected rows.

    Raises:
        MissingColumnsError: the feed lacks required columns. Nothing has been written.
    """
    audit = warehouse.audit(spec)
    with scratch_step(warehouse.spark), warehouse.table(
        spec
    ).restored_on_error(), StagedWrite() as staged_write:
        validated = validate_feed(
            read_batched_feed(feed, audit), spec, warehouse.known_keys(spec)
        )
        report = finish(
            merge(warehouse, spec, validated), audit, validated, staged_write
        )
    log_counts(spec, report)
    return report
