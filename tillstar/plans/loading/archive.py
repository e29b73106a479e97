"""Roll back lots (load batches) and reconcile tables using the archive of accepted rows.

Both operations are lot-based, so they only apply to tables that are not also loaded from streams
or file backlogs.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import month_start
from tillstar.functions.measures import money_sum, row_count, unit_sum
from tillstar.operators.joins import join_summary
from tillstar.operators.key_filter import KeyFilter
from tillstar.operators.merging import keep_max_per_key
from tillstar.operators.ranking import with_row_number
from tillstar.operators.sizing import estimate_num_partitions
from tillstar.schema import BATCH_COLUMN, SALES, TableSpec
from tillstar.sources.audit import ArchivedBatch, new_run_id
from tillstar.sources.files import StagedWrite, Location
from tillstar.sources.scratch import copy_to_memory, materialize, scratch_step
from tillstar.sources.tables import BY_DAY
from tillstar.sources.warehouse import Warehouse

_RETRACTED = "retracted_lots"

# Maps each reconciliation name to the archived lots it excludes.
Scopes = Mapping[str, Collection[ArchivedBatch]]


def get_active_lots(warehouse: Warehouse, spec: TableSpec) -> list[ArchivedBatch]:
    """Return the archived lots that have not been retracted."""
    retracted = {
        ArchivedBatch(*entry)
        for entry in warehouse.table(spec).marks.get(_RETRACTED, [])
    }
    return [
        entry
        for entry in warehouse.audit(spec).archived_lots()
        if entry not in retracted
    ]


def retract_lot(
    warehouse: Warehouse, spec: TableSpec, opening: DataFrame, lot: int
) -> DataFrame:
    """Roll back a lot as if it had never been loaded. `opening` is the snapshot before the first archived lot.

    Returns each key of the lot with its `action` ('kept' if superseded by a higher lot, 'restored'
    or 'deleted') and the `source_lot` of its values, null for the opening snapshot. This result is
    saved in the audit trail under `retractions`, and the lot's archive is retained. The retraction
    is committed atomically with the row changes, so a failure changes nothing and retries are
    idempotent. The lot number can be reused for a corrected delivery.
    """
    table = warehouse.table(spec)
    audit = warehouse.audit(spec)
    key = list(spec.key)
    active_lots = get_active_lots(warehouse, spec)
    lots_to_retract = [entry for entry in active_lots if entry.lot == lot]
    if not lots_to_retract:
        return table.read([]).selectExpr(
            *key, "string(NULL) AS action", "int(NULL) AS source_lot"
        )

    report_dir = audit.folder / "retractions" / new_run_id()
    with scratch_step(
        warehouse.spark
    ), table.restored_on_error(), StagedWrite() as staging:
        keys = materialize(audit.read_archived(lots_to_retract).select(key).distinct())
        remaining_rows = audit.read_archived(
            entry for entry in active_lots if entry.lot != lot
        )
        versions = remaining_rows.unionByName(
            opening.select(spec.columns), allowMissingColumns=True
        )
        if table.stored_partitioning == BY_DAY:
            versions = _filter_by_dates(versions, table.partitions_of(keys))
        latest = keep_max_per_key(
            KeyFilter(keys, key, like=versions).matching(versions),
            key,
            [BATCH_COLUMN, "run"],
        )
        matched = latest.selectExpr(
            *spec.columns,
            f"if({BATCH_COLUMN} > {lot}, 'kept', 'restored') AS action",
            BATCH_COLUMN,
        )
        actions = materialize(
            keys.join(matched, key, "left").fillna("deleted", ["action"])
        )

        actions.selectExpr(
            *key, "action", f"{BATCH_COLUMN} AS source_lot"
        ).write.parquet(staging.of(report_dir).uri)
        metadata = {_RETRACTED: [*table.marks.get(_RETRACTED, []), *lots_to_retract]}
        table.upsert(
            actions.filter("action != 'kept'"),
            marks=metadata,
            deleted="action = 'deleted'",
        )
    return warehouse.spark.read.parquet(report_dir.uri)


def _filter_by_dates(sales: DataFrame, dates: Collection[str]) -> DataFrame:
    """Filter sales to the given dates. Unlike a join, an IN list lets scans skip partitions, row groups and fields."""
    date_literals = ", ".join(f"DATE'{day}'" for day in dates)
    return sales.filter(f"{BY_DAY} IN ({date_literals})" if dates else "false")


@dataclass(frozen=True)
class Reconciliation:
    """Reconciliation results. `months` holds monthly opening, archived, replaced and closing row counts and revenue."""

    months: DataFrame
    mismatches: DataFrame


def reconcile_sales(
    opening: DataFrame,
    archived: DataFrame,
    closing: DataFrame,
    target: Location,
    exclusions: Scopes | None = None,
) -> Reconciliation:
    """Reconcile the sales table with its opening snapshot plus the archived lots, writing results to a new directory.

    `archived` comes from `AuditTrail.read_archived`. The expected row for a key comes from its highest
    lot, falling back to the opening snapshot. Every key that is missing, unexpected or has different
    values is reported with `expected` and `found` structs.

    Pass `exclusions` to run several reconciliations in one pass, each excluding some archived
    lots. The results then start with a `scope` column holding the reconciliation name.
    """
    scopes, drop_columns = (exclusions, []) if exclusions else ({"full": []}, ["scope"])

    def write_results(staging_dir: Location) -> None:
        versions = materialize(archived.select(*SALES.columns, BATCH_COLUMN, "run"))
        inflows = materialize(_monthly_inflows(opening, versions))
        mismatch = F.when(
            F.expr("NOT expected <=> found"), F.struct(*SALES.key, "expected", "found")
        ).alias("mismatch")
        # Aggregate matching keys immediately; only mismatched keys keep individual rows.
        grouped = _compare_keys(opening, versions, closing, inflows, scopes).groupBy(
            "scope", month_start(), mismatch
        )
        subtotals = materialize(
            grouped.agg(
                F.count("found").alias("closing_rows"), money_sum("found.montant")
            )
        )
        mismatches = subtotals.filter("mismatch IS NOT NULL").select(
            "scope", "mismatch.*"
        )
        mismatches.drop(*drop_columns).write.parquet((staging_dir / "mismatches").uri)
        _month_totals(inflows, subtotals, scopes).drop(*drop_columns).write.parquet(
            (staging_dir / "months").uri
        )

    with scratch_step(target.spark):
        target.create(write_results)
    return Reconciliation(
        *(
            target.spark.read.parquet((target / name).uri)
            for name in ("months", "mismatches")
        )
    )


def _monthly_inflows(opening: DataFrame, archived: DataFrame) -> DataFrame:
    """Aggregate monthly `sales_rows` and `revenue` for the opening snapshot and each lot (flagged `is_archived`)."""
    combined = archived.withColumn("is_archived", F.lit(True)).unionByName(
        opening.selectExpr(*SALES.columns, "false AS is_archived"),
        allowMissingColumns=True,
    )
    return combined.groupBy(month_start(), "is_archived", BATCH_COLUMN, "run").agg(
        row_count(), money_sum()
    )


def _compare_keys(
    opening: DataFrame,
    archived: DataFrame,
    closing: DataFrame,
    inflows: DataFrame,
    scopes: Scopes,
) -> DataFrame:
    """Return the `expected` and `found` values per scope and sales key, null on the side missing the key.

    Only numeric values are aggregated. A struct or string would force sort aggregation instead of hash aggregation.
    """
    lots = copy_to_memory(
        with_row_number(
            inflows.filter("is_archived").select(BATCH_COLUMN, "run").distinct(),
            [BATCH_COLUMN, "run"],
            "precedence",
        )
    )
    ranks = {
        ArchivedBatch(row[BATCH_COLUMN], row.run): row.precedence
        for row in lots.collect()
    }
    combined = (
        join_summary(archived, F.broadcast(lots), [BATCH_COLUMN, "run"])
        .select(*SALES.columns, "precedence")
        .unionByName(opening.selectExpr(*SALES.columns, "0 AS precedence"))
        .unionByName(closing.select(*SALES.columns), allowMissingColumns=True)
    )

    def build_expected(excluded: Collection[ArchivedBatch]) -> Column:
        rank = F.when(
            ~F.col("precedence").isin([ranks[lot] for lot in excluded if lot in ranks]),
            F.col("precedence"),
        )
        values = [F.max_by(name, rank).alias(name) for name in SALES.attributes]
        return F.when(F.bool_or(rank.isNotNull()), F.struct(values))

    # Resolve duplicate keys in the table by highest quantity, then highest amount. Nulls sort lowest.
    sort_key = "nvl(quantite, -3e9BD) * 1e11BD + nvl(montant, -1e10BD)"
    found = F.expr(f"""
        CASE WHEN bool_or(precedence IS NULL) THEN struct(
            max(quantite) FILTER (WHERE precedence IS NULL) AS quantite,
            max_by(montant, {sort_key}) FILTER (WHERE precedence IS NULL) AS montant)
        END AS found""")
    scope_columns = {scope: f"expected_{index}" for index, scope in enumerate(scopes)}
    # Each scope adds aggregation state per key, so scale the partition count by the number of scopes.
    num_partitions = len(scopes) * estimate_num_partitions(
        combined, inflows.agg(unit_sum("sales_rows")).first()[0] + closing.count()
    )
    # Each key has one row per side and lot, so map-side aggregation would not reduce the shuffle.
    by_key = (
        combined.repartition(num_partitions, *SALES.key)
        .groupBy(*SALES.key)
        .agg(
            found,
            *(
                build_expected(scopes[scope]).alias(column)
                for scope, column in scope_columns.items()
            ),
        )
    )
    value_columns = [
        F.col(column).alias(scope) for scope, column in scope_columns.items()
    ]
    by_scope = by_key.unpivot([*SALES.key, "found"], value_columns, "scope", "expected")
    return by_scope.filter("expected IS NOT NULL OR found IS NOT NULL")


def _month_totals(
    inflows: DataFrame, subtotals: DataFrame, scopes: Scopes
) -> DataFrame:
    """Compute totals per scope and month, where replaced = opening + archived - the expected row of each key."""
    partial_totals = subtotals.selectExpr(
        "scope",
        "month_start",
        "-if(mismatch IS NULL, closing_rows, int(mismatch.expected IS NOT NULL)) AS replaced_rows",
        "-if(mismatch IS NULL, revenue, mismatch.expected.montant) AS replaced_revenue",
        "closing_rows",
        "revenue AS closing_revenue",
        "int(mismatch IS NOT NULL) AS mismatched_keys",
    )
    for scope, excluded in scopes.items():
        scope_inflows = inflows.withColumn("scope", F.lit(scope))
        for lot, run_id in excluded:
            scope_inflows = scope_inflows.filter(
                ~(F.col(BATCH_COLUMN).eqNullSafe(lot) & F.col("run").eqNullSafe(run_id))
            )
        scope_inflows = scope_inflows.selectExpr(
            "scope",
            "month_start",
            "if(is_archived, 0, sales_rows) AS opening_rows",
            "if(is_archived, 0, revenue) AS opening_revenue",
            "if(is_archived, sales_rows, 0) AS archived_rows",
            "if(is_archived, revenue, 0) AS archived_revenue",
            "sales_rows AS replaced_rows",
            "revenue AS replaced_revenue",
        )
        partial_totals = partial_totals.unionByName(
            scope_inflows, allowMissingColumns=True
        )
    aggregates = [
        sum_fn(f"{side}_{measure}", f"{side}_{measure}")
        for side in ("opening", "archived", "replaced", "closing")
        for measure, sum_fn in (("rows", unit_sum), ("revenue", money_sum))
    ]
    return partial_totals.groupBy("scope", "month_start").agg(
        *aggregates, unit_sum("mismatched_keys", "mismatched_keys")
    )
