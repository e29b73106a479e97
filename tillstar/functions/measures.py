"""Business measures and groupings shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(22,2)"
LIST_VALUE_TYPE = "decimal(38,4)"


def money_sum(amount: str = "montant", name: str = "revenue") -> Column:
    """Sum an amount as an exact decimal, treating nulls as 0."""
    return F.expr(f"CAST(coalesce(sum({amount}), 0) AS {MONEY_TYPE}) AS {name}")


def unit_sum(quantity: str = "quantite", name: str = "units") -> Column:
    """Sum an integer quantity, treating nulls as 0."""
    return F.expr(f"coalesce(sum({quantity}), 0) AS {name}")


def row_count(name: str = "sales_rows") -> Column:
    return F.expr(f"count(*) AS {name}")


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions without rounding. Return null if the denominator is 0."""
    return F.expr(f"try_divide(double({numerator}), double({denominator}))")


def age_band(age_col: str = "age") -> Column:
    """Bucket ages into the reporting bands. Null ages fall into the senior band."""
    return F.expr(f"""
        CASE WHEN {age_col} < 25 THEN 'Jeunes (<25)'
             WHEN {age_col} <= 40 THEN 'Adultes (25-40)'
             ELSE 'Seniors (40+)'
        END""")
