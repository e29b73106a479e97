"""Base sales aggregations that most analyses build on.

Nulls count as 0. Each is a plain aggregation, so hot keys are partially aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import month_start
from tillstar.functions.measures import MONEY_TYPE, money_sum, row_count, unit_sum
from tillstar.schema import VISIT_KEY
from tillstar.sources.scratch import materialize


def latest_day(df: DataFrame, date_column: str = "date_id") -> Column:
    """Return the latest date in `df` as a scalar subquery."""
    return df.select(F.max(date_column)).scalar()


def baskets(sales: DataFrame) -> DataFrame:
    """Aggregate `revenue` and `units` per visit."""
    return sales.groupBy(*VISIT_KEY).agg(money_sum(), unit_sum())


def daily_store_revenue(sales: DataFrame) -> DataFrame:
    """Aggregate `revenue` per store and day with sales."""
    return sales.groupBy("magasin_id", "date_id").agg(money_sum())


def store_months(sales: DataFrame) -> DataFrame:
    """Aggregate `sales_rows`, `units` and `revenue` per store and month with sales."""
    return sales.groupBy("magasin_id", month_start()).agg(
        row_count(), unit_sum(), money_sum()
    )


def catalogue_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return the `revenue` of every product in the catalogue, with 0 for unsold products."""
    product_revenue = products.join(
        sales.groupBy("produit_id").agg(money_sum()), "produit_id", "left"
    )
    return product_revenue.select(
        "produit_id", F.zeroifnull("revenue").cast(MONEY_TYPE).alias("revenue")
    )


def buyers(sales: DataFrame) -> DataFrame:
    """Return each buyer's `recency_days` (relative to the latest sales date), `visits` and `revenue`."""
    totals = materialize(
        baskets(sales)
        .groupBy("client_id")
        .agg(
            F.max("date_id").alias("date_id"), row_count("visits"), money_sum("revenue")
        )
    )
    recency = F.datediff(latest_day(totals), "date_id").alias("recency_days")
    return totals.select("client_id", recency, "visits", "revenue")
