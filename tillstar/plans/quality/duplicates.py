"""Detection of inconsistent labels and likely duplicate records in dimension tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.cleaning import clean_text
from tillstar.functions.measures import row_count
from tillstar.operators.joins import join_summary
from tillstar.schema import CALENDAR, CUSTOMERS, PRODUCTS, STORES
from tillstar.sources.star import StarSchema

# The text columns that reports group by.
_LABELS = {
    CALENDAR: ["mois"],
    PRODUCTS: ["designation", "categorie", "fournisseur"],
    CUSTOMERS: ["ville", "categorie_client"],
    STORES: ["ville", "region"],
}


def _normalize_text(column_name: str) -> Column:
    return F.lower(clean_text(column_name))


def label_variants(star: StarSchema) -> DataFrame:
    """Find labels that differ from the most common spelling only in case or whitespace, splitting report groups."""
    label_dfs = [
        star.read(spec)
        .unpivot([], columns, "column_name", "stored_value")
        .withColumn("table_name", F.lit(spec.extract))
        for spec, columns in _LABELS.items()
    ]
    label_key = ["table_name", "column_name", "folded"]
    spelling_counts = (
        reduce(DataFrame.unionByName, label_dfs)
        .groupBy("table_name", "column_name", "stored_value")
        .agg(row_count("row_count"))
        .withColumn("folded", _normalize_text("stored_value"))
        .filter("folded IS NOT NULL")
    )
    most_common = F.expr("min_by(stored_value, struct(-row_count, stored_value))")
    canonical_labels = spelling_counts.groupBy(label_key).agg(
        most_common.alias("usual_value")
    )
    variants = join_summary(spelling_counts, canonical_labels, label_key).filter(
        "stored_value != usual_value"
    )
    return variants.select(
        "table_name", "column_name", "stored_value", "usual_value", "row_count"
    )


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Find customers with the same name and town (case-insensitive), along with the lowest ID in each group.

    These are candidates for review, not confirmed duplicates. Rows with a missing name or town are excluded.
    """
    match_key = ["name", "town"]
    normalized = customers.withColumns(
        {"name": _normalize_text("nom"), "town": _normalize_text("ville")}
    ).dropna(subset=match_key)
    groups = normalized.groupBy(match_key).agg(
        F.min("client_id").alias("first_client_id"),
        row_count("accounts"),
        F.expr("min(age) <=> max(age) AS ages_agree"),
    )
    return join_summary(normalized, groups.filter("accounts > 1"), match_key).select(
        "client_id", "nom", "ville", "first_client_id", "accounts", "ages_agree"
    )
