"""Replay orphan sales that reference a late-arriving date, product, customer or store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillstar.operators.screening import (
    DUPLICATED,
    ORPHANED,
    raw_columns,
    check_references,
    filter_valid,
    validate_feed,
)
from tillstar.operators.sizing import broadcast_if_small
from tillstar.plans.loading.archive import get_active_lots
from tillstar.schema import INT, BATCH_COLUMN, SALES, TEXT
from tillstar.sources.audit import new_run_id
from tillstar.sources.scratch import materialize
from tillstar.sources.star import StarSchema
from tillstar.sources.tables import Table
from tillstar.sources.warehouse import Warehouse


def find_orphans(feed: DataFrame, star: StarSchema) -> DataFrame:
    """Return the raw feed rows whose only validation error is an unknown foreign key."""
    checked = check_references(feed, SALES, star.known_keys(SALES))
    return checked.filter(F.col("verdict") == ORPHANED).select(
        BATCH_COLUMN, *raw_columns(SALES)
    )


def read_quarantined_orphans(warehouse: Warehouse, run_id: str) -> DataFrame:
    """Read the rows that a sales load run rejected for an unknown foreign key."""
    rejected = warehouse.audit(SALES).read_rejected(run_id)
    return rejected.filter("startswith(reasons, 'unknown:')").drop("reasons")


def held_sales_table(warehouse: Warehouse) -> Table:
    """Return the table of raw rows that a replay could not load, with their latest rejection reasons."""
    string_fields = [
        StructField(name, TEXT) for name in [*SALES.feed_columns, "reasons"]
    ]
    return Table(
        warehouse.root / "held" / SALES.feed,
        StructType([StructField(BATCH_COLUMN, INT), *string_fields]),
        [],
        BATCH_COLUMN,
    )


def replay_orphans(warehouse: Warehouse, orphans: DataFrame) -> DataFrame:
    """Revalidate orphans against the current dimensions and load those that now pass.

    Returns each row's lot, cleaned values and `status`: 'orphan' (still unmatched), 'duplicate' (within
    its lot), 'superseded' (by a later lot, either in this replay or loaded since) or 'loaded'.
    Orphans and duplicates overwrite their lots' partitions in `held_sales_table`, and the other rows
    are archived only once, so the replay is idempotent.
    """
    validated = validate_feed(orphans, SALES, warehouse.known_keys(SALES))
    recovered = materialize(
        _with_archive_status(
            warehouse,
            materialize(filter_valid(validated).select(BATCH_COLUMN, *SALES.columns)),
        )
    )
    rejected = validated.filter("reasons IS NOT NULL")

    sales_table = warehouse.table(SALES)
    held_table = held_sales_table(warehouse)
    with sales_table.restored_on_error(), held_table.restored_on_error():
        held_table.overwrite(
            rejected.select(BATCH_COLUMN, *raw_columns(SALES), "reasons"),
            held_table.partitions_of(validated),
        )
        if not (
            unarchived := recovered.filter("NOT archived").drop("archived")
        ).isEmpty():
            sales_table.upsert(unarchived.filter("status = 'loaded'"))
            warehouse.audit(SALES).archive(new_run_id(), unarchived.drop("status"))

    status_expr = f"if(verdict = '{DUPLICATED}', 'duplicate', 'orphan') AS status"
    return rejected.selectExpr(BATCH_COLUMN, *SALES.columns, status_expr).unionByName(
        recovered.drop("archived")
    )


def _with_archive_status(warehouse: Warehouse, recovered: DataFrame) -> DataFrame:
    """Add `status` and an `archived` flag for keys already archived in that lot. A key has at most one row per lot."""
    key_columns = list(SALES.key)
    first_lot = recovered.agg(F.min(BATCH_COLUMN)).first()[0]
    candidate_lots = [
        entry
        for entry in get_active_lots(warehouse, SALES)
        if first_lot is not None and entry.lot >= first_lot
    ]
    archived_matches = (
        warehouse.audit(SALES)
        .read_archived(candidate_lots)
        .join(broadcast_if_small(recovered), key_columns, "left_semi")
    )
    lots_by_key = (
        archived_matches.selectExpr(
            *key_columns, BATCH_COLUMN, f"{BATCH_COLUMN} AS archived_lot"
        )
        .unionByName(
            recovered.select(*key_columns, BATCH_COLUMN), allowMissingColumns=True
        )
        .groupBy(key_columns)
        .agg(
            F.max(BATCH_COLUMN).alias("last_lot"),
            F.collect_set("archived_lot").alias("archived_lots"),
        )
    )
    return recovered.join(lots_by_key, key_columns).selectExpr(
        *recovered.columns,
        f"if({BATCH_COLUMN} < last_lot, 'superseded', 'loaded') AS status",
        f"array_contains(archived_lots, {BATCH_COLUMN}) AS archived",
    )
