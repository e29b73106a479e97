"""Data quality checks for the stored tables, needed because Parquet does not enforce constraints."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.cleaning import violates_constraints, clean_text
from tillstar.functions.dates import explode_date_range, month_name, month_start
from tillstar.functions.measures import LIST_VALUE_TYPE, row_count
from tillstar.operators.joins import join_dimensions
from tillstar.schema import (
    CALENDAR,
    CUSTOMERS,
    PRODUCTS,
    SALES,
    STORES,
    TABLES,
    TEXT,
    Field,
    TableSpec,
)
from tillstar.sources.star import StarSchema


def _aggregate_column_metrics(
    df: DataFrame,
    spec: TableSpec,
    table_name: str,
    build_metrics: Callable[[Field], list[Column]],
) -> DataFrame:
    """Compute metrics for all columns in one pass, then unpivot the result to one row per column."""
    structs = [
        F.struct(F.lit(field.name).alias("column_name"), *build_metrics(field))
        for field in spec.fields
    ]
    return df.agg(F.array(structs).alias("columns")).select(
        F.lit(table_name).alias("table_name"), F.inline("columns")
    )


def describe_tables(star: StarSchema) -> DataFrame:
    """Return the position, data type, row count and null count of each column in the five tables, as read."""

    def describe_table(spec: TableSpec) -> DataFrame:
        df = star.read(spec)
        dtypes = dict(df.dtypes)

        def build_metrics(field: Field) -> list[Column]:
            return [
                F.expr(f"{list(dtypes).index(field.name) + 1} AS column_pos"),
                F.expr(f"'{dtypes[field.name]}' AS data_type"),
                row_count("row_count"),
                F.expr(f"count_if({field.name} IS NULL) AS null_count"),
            ]

        return _aggregate_column_metrics(df, spec, spec.name, build_metrics)

    return reduce(DataFrame.unionByName, map(describe_table, TABLES))


def audit_tables(star: StarSchema) -> DataFrame:
    """Count nulls, placeholders such as 'nan', constraint violations and orphaned foreign keys per column."""

    def audit_table(spec: TableSpec) -> DataFrame:
        key_lookups = {
            key: keys.selectExpr(key, f"true AS known_{key}")
            for key, keys in star.known_keys(spec).items()
        }
        df = join_dimensions(star.read(spec), key_lookups, "left")

        def build_metrics(field: Field) -> list[Column]:
            name, zero = field.name, F.expr("0L")
            placeholder_count = (
                F.count(name) - F.count(clean_text(name))
                if field.type == TEXT
                else zero
            )
            orphan_count = (
                F.expr(f"count_if(known_{name} IS NULL)")
                if name in key_lookups
                else zero
            )
            return [
                row_count("row_count"),
                F.expr(f"count_if({name} IS NULL) AS null_rows"),
                placeholder_count.alias("placeholder_rows"),
                F.count_if(violates_constraints(field, name)).alias("limit_rows"),
                orphan_count.alias("orphan_rows"),
            ]

        return _aggregate_column_metrics(df, spec, spec.extract, build_metrics)

    return reduce(DataFrame.unionByName, map(audit_table, TABLES))


def count_repeated_keys(star: StarSchema) -> dict[str, int]:
    """Return the number of duplicated primary keys per table, omitting tables with no duplicates."""

    def find_duplicate_keys(spec: TableSpec) -> DataFrame:
        return (
            star.read(spec)
            .groupBy(*spec.key)
            .count()
            .filter("count > 1")
            .select(F.lit(spec.extract).alias("name"))
        )

    return dict(
        reduce(DataFrame.unionByName, map(find_duplicate_keys, TABLES))
        .groupBy("name")
        .count()
        .collect()
    )


def repair_calendar(calendar: DataFrame) -> DataFrame:
    """Rebuild the calendar for full years, deriving attributes from the date and flagging added or fixed rows."""
    date_spine = (
        calendar.selectExpr(
            "min(year(date_id)) AS first_year", "max(year(date_id)) AS last_year"
        )
        .selectExpr("explode(sequence(first_year, last_year)) AS year")
        .select(
            explode_date_range(
                "make_date(year, 1, 1)", "make_date(year, 12, 31)"
            ).alias("date_id")
        )
    )
    derived_cols = {
        "jour": F.dayofmonth("date_id"),
        "semaine": F.weekofyear("date_id"),
        "mois": month_name(),
        "annee": F.year("date_id"),
        "mois_num": F.month("date_id"),
    }
    mismatch_sql = ", ".join(
        f"if({name} <=> stored.{name}, NULL, '{name}')" for name in derived_cols
    )
    return (
        date_spine.withColumns(derived_cols)
        .join(
            calendar.select("date_id", F.struct(*derived_cols).alias("stored")),
            "date_id",
            "left",
        )
        .withColumn(
            "wrong_columns",
            F.expr(
                f"if(stored IS NULL, NULL, nullif(concat_ws(',', {mismatch_sql}), ''))"
            ),
        )
        .selectExpr(
            *CALENDAR.columns,
            "CASE WHEN stored IS NULL THEN 'added' WHEN wrong_columns IS NULL THEN 'ok' ELSE 'fixed' END AS status",
            "wrong_columns",
        )
    )


def compute_control_totals(star: StarSchema) -> DataFrame:
    """Return a row count and the sum of one numeric column per table (per month for sales) to reconcile a copy."""
    sum_cols = {
        SALES: "montant",
        PRODUCTS: "prix_ht",
        CUSTOMERS: "age",
        CALENDAR: "semaine",
        STORES: "surface_m2",
    }

    def compute_totals(spec: TableSpec) -> DataFrame:
        total = (
            F.zeroifnull(F.sum(sum_cols[spec]))
            .cast(LIST_VALUE_TYPE)
            .alias("control_total")
        )
        totals = (
            star.read(spec)
            .groupBy([month_start()] if spec is SALES else [])
            .agg(row_count("row_count"), total)
        )
        return totals.select(F.lit(spec.name).alias("table_name"), "*")

    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(compute_totals, sum_cols),
    )
