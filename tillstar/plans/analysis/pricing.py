"""Price outlier analysis: markdowns and data entry errors.

The catalogue holds only current prices, so each sale is compared with a reference price: the lower
median of the unit prices paid for that product in that year, in cents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.measures import (
    MONEY_TYPE,
    money_sum,
    safe_divide,
    row_count,
    unit_sum,
)
from tillstar.operators.joins import join_dimension, sum_by_dimension
from tillstar.operators.ranking import percentiles, value_counts
from tillstar.schema import SALES
from tillstar.sources.scratch import materialize


def _with_usual_price(sales: DataFrame) -> DataFrame:
    """Return sales with positive measures, adding the actual (`paid`) and median (`usual`) unit price in whole cents."""
    priced_sales = sales.filter("quantite > 0 AND montant > 0").selectExpr(
        "*", "year(date_id) AS annee", "bigint(montant * 100) DIV quantite AS paid"
    )
    median_prices = (
        value_counts(priced_sales, ["produit_id", "annee"], "paid")
        .groupBy("produit_id", "annee")
        .agg(*percentiles("paid", {"usual": 50}))
        .groupBy("produit_id")
        .agg(F.expr("map_from_entries(collect_list(struct(annee, usual))) AS usual"))
    )
    joined = join_dimension(
        priced_sales, materialize(median_prices), "produit_id"
    ).withColumn("usual", F.expr("usual[annee]"))
    return joined.filter("usual > 0")


def suspect_amounts(sales: DataFrame, factor: int = 5) -> DataFrame:
    """Find sales with a unit price above `factor` times the reference price or below 1 / `factor` of it.

    `likely_montant` is the amount scaled by the power of ten that best matches the reference price.
    """
    outliers = _with_usual_price(sales).filter(
        f"paid > {factor} * usual OR {factor} * paid < usual"
    )
    decimal_shift = "round(log10(double(montant) * 100 / quantite / usual))"
    return outliers.selectExpr(
        *SALES.columns,
        f"CAST(usual * 0.01 AS {MONEY_TYPE}) AS usual_unit_price",
        f"CAST(montant * CAST(pow(10, -{decimal_shift}) AS decimal(25, 10)) AS {MONEY_TYPE}) AS likely_montant",
    )


def markdown_uplift(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute unit and revenue uplift per category and markdown depth.

    A markdown is a sale at least 15% below the reference price; depths are rounded to the nearest 10%.
    The baseline is the same product's average sale at regular price (within 15% of the reference price).
    """
    depth_sql = "if(20 * paid <= 17 * usual, int((20 * (usual - paid) + usual) DIV (2 * usual)) * 10, 0) AS markdown_pct"
    totals_by_depth = materialize(
        _with_usual_price(sales)
        .filter("20 * paid < 23 * usual")
        .groupBy("produit_id", F.expr(depth_sql))
        .agg(row_count(), unit_sum(), money_sum())
    )
    baseline = totals_by_depth.filter("markdown_pct = 0").select(
        "produit_id",
        safe_divide("units", "sales_rows").alias("mean_units"),
        safe_divide("revenue", "sales_rows").alias("mean_paid"),
    )
    markdowns = (
        totals_by_depth.filter("markdown_pct > 0")
        .join(baseline, "produit_id")
        .selectExpr(
            "*",
            "sales_rows * mean_units AS regular_units",
            "sales_rows * mean_paid AS regular_revenue",
        )
    )
    measures = ["sales_rows", "units", "revenue", "regular_units", "regular_revenue"]
    return sum_by_dimension(
        markdowns, products, "produit_id", ["categorie", "markdown_pct"], measures
    ).select(
        *["categorie", "markdown_pct", "sales_rows", "units"],
        F.col("revenue").cast(MONEY_TYPE),
        (safe_divide("units", "regular_units") - 1).alias("unit_uplift"),
        (safe_divide("revenue", "regular_revenue") - 1).alias("revenue_uplift"),
    )
