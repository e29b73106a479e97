"""All-or-nothing loading: as in a database transaction, a constraint violation fails the whole lot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.measures import MONEY_TYPE, money_sum, row_count
from tillstar.operators.merging import with_previous_values
from tillstar.operators.screening import (
    DUPLICATED,
    OVER_LIMIT,
    filter_valid,
    validate_feed,
)
from tillstar.schema import BATCH_COLUMN, SALES, TableSpec
from tillstar.sources.audit import new_run_id
from tillstar.sources.csv_feeds import Source, read_batched_feed
from tillstar.sources.scratch import copy_to_memory, scratch_step
from tillstar.sources.warehouse import Warehouse

LOADED = "loaded"


def lot_outcomes(validated: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each lot's row counts and `outcome`: LOADED, or the first constraint it violates.

    Rows that are incomplete, orphaned or have an unknown customer category are rejected without
    failing the lot. However, a sale with a missing or unparseable customer ID fails its lot, because
    it makes the whole delivery suspect.
    """
    outcome = F.expr(f"""
        CASE WHEN {spec.name == SALES.name} AND any(contains(reasons, 'missing:client_id')) THEN 'bad_customer_id'
             WHEN any(verdict = '{OVER_LIMIT}' AND unknown = '' AND NOT contains(reasons, 'categorie_client'))
                 THEN 'broken_limit'
             WHEN any(verdict = '{DUPLICATED}') THEN 'repeated_key'
             ELSE '{LOADED}'
        END""")
    rows_loaded = F.when(
        outcome == LOADED, F.expr("count_if(reasons IS NULL)")
    ).otherwise(0)
    return validated.groupBy(BATCH_COLUMN).agg(
        outcome.alias("outcome"),
        row_count("rows_read"),
        rows_loaded.alias("rows_loaded"),
    )


def load_strict(warehouse: Warehouse, spec: TableSpec, feed: Source) -> DataFrame:
    """Load the lots that violate no constraints.

    A failed lot's rejected rows are quarantined, but none of its rows are loaded or archived.
    Returns the `lot_outcomes`; for sales, also the table's row count and revenue after each lot.
    """
    table = warehouse.table(spec)
    audit = warehouse.audit(spec)
    run_id = new_run_id()
    with scratch_step(warehouse.spark), table.restored_on_error():
        validated = validate_feed(
            read_batched_feed(feed, audit), spec, warehouse.known_keys(spec)
        )
        outcomes = copy_to_memory(lot_outcomes(validated, spec))
        accepted_lots = [
            row.lot for row in outcomes.filter(F.col("outcome") == LOADED).collect()
        ]
        accepted = filter_valid(validated).filter(
            F.col(BATCH_COLUMN).isin(accepted_lots)
        )
        if spec.name == SALES.name:
            outcomes = copy_to_memory(
                _with_table_totals(outcomes, accepted, table.read())
            )
        audit.quarantine(run_id, validated)
        if accepted_lots:
            table.upsert(accepted, latest_by=BATCH_COLUMN)
            audit.archive(run_id, accepted, accepted_lots)
    return outcomes


def _with_table_totals(
    outcomes: DataFrame, accepted: DataFrame, stored: DataFrame
) -> DataFrame:
    """Add the table's running totals after each lot, computed from per-lot deltas in a single scan."""
    deltas = (
        with_previous_values(accepted, stored, SALES)
        .groupBy(BATCH_COLUMN)
        .agg(
            F.expr("count_if(previous IS NULL) AS new_rows"),
            money_sum("montant - zeroifnull(previous.montant)", "new_revenue"),
        )
    )
    opening_totals = stored.agg(F.struct(row_count("rows"), money_sum())).scalar()
    cumulative_window = Window.orderBy(BATCH_COLUMN)
    return (
        outcomes.join(deltas, BATCH_COLUMN, "left")
        .fillna(0)
        .withColumn("opening", opening_totals)
        .select(
            *[BATCH_COLUMN, "outcome", "rows_read", "rows_loaded"],
            (F.col("opening.rows") + F.sum("new_rows").over(cumulative_window)).alias(
                "table_rows"
            ),
            (F.col("opening.revenue") + F.sum("new_revenue").over(cumulative_window))
            .cast(MONEY_TYPE)
            .alias("table_revenue"),
        )
    )
