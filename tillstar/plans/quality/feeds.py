"""Read-only data quality reports for the feeds."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import to_utc_date
from tillstar.functions.measures import money_sum, row_count, unit_sum
from tillstar.operators import screening
from tillstar.operators.merging import with_previous_values
from tillstar.operators.ranking import percentiles, value_counts
from tillstar.operators.screening import (
    accepted_rows,
    check_references,
    validate_feed,
    valid_rows,
)
from tillstar.schema import ARRIVAL_TIME_COLUMN, BATCH_COLUMN, SALES, TableSpec
from tillstar.sources.star import StarSchema


def load_summary(
    feed: DataFrame, star: StarSchema, spec: TableSpec = SALES
) -> DataFrame:
    """Dry-run a load and count each batch's rejected (by reason), inserted, updated and unchanged rows."""
    reject_reasons = [
        screening.INCOMPLETE,
        screening.OVER_LIMIT,
        screening.ORPHANED,
        screening.DUPLICATED,
    ]
    validated = validate_feed(feed, spec, star.known_keys(spec))
    is_valid = F.col("verdict") == screening.VALID
    change_type = f"""
        CASE WHEN previous IS NULL THEN 'inserted'
             WHEN previous = struct({", ".join(spec.attributes)}) THEN 'unchanged'
             ELSE 'updated'
        END AS verdict"""
    accepted = with_previous_values(
        validated.filter(is_valid), star.read(spec), spec
    ).selectExpr(BATCH_COLUMN, change_type)
    counts = [
        F.expr(f"count_if(verdict = '{v}') AS {v}")
        for v in [*reject_reasons, "inserted", "updated", "unchanged"]
    ]
    outcomes = (
        validated.filter(~is_valid)
        .select(BATCH_COLUMN, "verdict")
        .unionByName(accepted)
    )
    return outcomes.groupBy(BATCH_COLUMN).agg(row_count("rows_read"), *counts)


def missing_references(feed: DataFrame, star: StarSchema) -> DataFrame:
    """List unmatched foreign keys in well-formed sales, with the row count and revenue each one blocks."""
    stack_args = ", ".join(f"'{name}', string({name})" for name in SALES.key)
    return (
        check_references(feed, SALES, star.known_keys(SALES))
        .filter(F.col("verdict") == screening.ORPHANED)
        .selectExpr(
            "*", f"stack({len(SALES.key)}, {stack_args}) AS (column_name, missing_key)"
        )
        .filter("contains(unknown, concat(':', column_name))")
        .groupBy("column_name", "missing_key")
        .agg(
            row_count("blocked_rows"),
            money_sum(name="blocked_revenue"),
            F.expr("count_if(NOT contains(unknown, ',')) AS sole_cause_rows"),
            F.min(BATCH_COLUMN).alias("first_lot"),
        )
    )


def duplicate_sales_keys(feed: DataFrame) -> DataFrame:
    """Find duplicate keys among each batch's well-formed sales. `versions` is 1 for exact duplicates."""
    key = [BATCH_COLUMN, *SALES.key]
    versions = (
        valid_rows(feed, SALES, {})
        .groupBy(*key, *SALES.attributes)
        .agg(row_count("copies"))
    )
    return (
        versions.groupBy(*key)
        .agg(
            unit_sum("copies", "copies"),
            row_count("versions"),
            F.min("montant").alias("min_montant"),
            F.max("montant").alias("max_montant"),
        )
        .filter("copies > 1")
    )


def column_profile(feeds: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Count missing, unparseable, over-limit and distinct valid values per feed, batch and column."""
    group_key = ["feed", BATCH_COLUMN, "column_name"]
    fields = reduce(
        DataFrame.unionByName,
        [_unpivot_fields(feed, spec) for spec, feed in feeds.items()],
    )
    return (
        fields.groupBy(*group_key, "fault", "value")
        .agg(row_count("n"), F.max("length").alias("length"))
        .groupBy(*group_key)
        .agg(
            unit_sum("n", "row_count"),
            *[
                unit_sum(f"if(fault = '{name}', n, 0)", f"{name}_rows")
                for name in ("missing", "unreadable", "limit")
            ],
            F.count("value").alias("distinct_values"),
            F.max("length").alias("max_length"),
        )
    )


def _unpivot_fields(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Unpivot to one row per field, with its raw length and either its validation error or cleaned string value."""
    field_structs = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.when(screening.is_missing(field), "missing")
            .when(screening.is_missing_or_unparseable(field), "unreadable")
            .when(screening.is_over_limit(field), "limit")
            .alias("fault"),
            F.expr(f"string({field.name}) AS value"),
            F.expr(f"length(_sent_{field.name}) AS length"),
        )
        for field in spec.feed_fields
    ]
    fields = screening.parse_fields(feed, spec).select(
        F.lit(spec.feed).alias("feed"), BATCH_COLUMN, F.inline(F.array(field_structs))
    )
    return fields.withColumn("value", F.expr("CASE WHEN fault IS NULL THEN value END"))


def arrival_delay_stats(feed: DataFrame, star: StarSchema) -> DataFrame:
    """Compute each store's median, p95 and maximum delay in days from a sale to its first valid arrival."""
    delays = (
        valid_rows(feed, SALES, star.known_keys(SALES))
        .groupBy(*SALES.key)
        .agg(
            F.datediff(to_utc_date(f"min({ARRIVAL_TIME_COLUMN})"), "date_id").alias(
                "delay"
            )
        )
    )
    return (
        value_counts(delays, ["magasin_id"], "delay", few_values=True)
        .groupBy("magasin_id")
        .agg(
            unit_sum("n", "sales_rows"),
            unit_sum("if(delay > 0, n, 0)", "late_rows"),
            *percentiles(
                "delay", {"median_delay": 50, "p95_delay": 95, "max_delay": 100}
            ),
        )
    )


def sales_corrections(feed: DataFrame, star: StarSchema) -> DataFrame:
    """Summarize updates to existing sales per store and batch, with the change in units and revenue.

    Upserts keep no history of these changes, but a store that often restates its sales should be investigated.
    """
    versions = with_previous_values(
        accepted_rows(feed, SALES, star.known_keys(SALES)), star.sales, SALES
    )
    return (
        versions.filter("previous != struct(quantite, montant)")
        .withColumn("change", F.expr("montant - zeroifnull(previous.montant)"))
        .groupBy("magasin_id", BATCH_COLUMN)
        .agg(
            row_count("corrected_rows"),
            unit_sum("bigint(quantite) - zeroifnull(previous.quantite)", "unit_change"),
            money_sum("greatest(change, 0)", "revenue_added"),
            money_sum("greatest(-change, 0)", "revenue_withdrawn"),
            F.min("date_id").alias("oldest_sale"),
        )
    )
