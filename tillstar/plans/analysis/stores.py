"""Store performance analyses.

Window functions run over daily or monthly store aggregates, so partition size is bounded by the
date range even when sales are skewed towards one store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import explode_date_range, month_start
from tillstar.functions.measures import (
    LIST_VALUE_TYPE,
    MONEY_TYPE,
    money_sum,
    safe_divide,
    row_count,
)
from tillstar.operators.cooccurrence import count_cooccurrences, with_item_counts
from tillstar.operators.joins import join_dimension
from tillstar.operators.rollups import daily_store_revenue, store_months
from tillstar.sources.scratch import materialize


def revenue_trend(sales: DataFrame) -> DataFrame:
    """Compute 7-day, 28-day and year-to-date revenue for every day from a store's first sale to its last."""
    store_window = Window.partitionBy("magasin_id").orderBy("date_id")
    daily_revenue = (
        daily_store_revenue(sales)
        .withColumns(
            {
                "sold_on": F.col("date_id"),
                "next_sale": F.lead("date_id").over(store_window),
            }
        )
        .withColumn(
            "date_id",
            explode_date_range("sold_on", "coalesce(date_sub(next_sale, 1), sold_on)"),
        )
        .selectExpr(
            "magasin_id", "date_id", "if(date_id = sold_on, revenue, 0) AS revenue"
        )
    )
    windows = {
        "revenue_7d": store_window.rowsBetween(-6, 0),
        "revenue_28d": store_window.rowsBetween(-27, 0),
        "revenue_ytd": Window.partitionBy("magasin_id", F.year("date_id")).orderBy(
            "date_id"
        ),
    }
    return daily_revenue.withColumns(
        {name: F.sum("revenue").over(w).cast(MONEY_TYPE) for name, w in windows.items()}
    )


def like_for_like_growth(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute year-over-year growth per region and month, for stores with sales in both periods."""
    yoy_window = Window.partitionBy("magasin_id", F.month("month_start")).orderBy(
        F.year("month_start")
    )
    comparable = (
        store_months(sales)
        .withColumn("previous", F.max("revenue").over(yoy_window.rangeBetween(-1, -1)))
        .filter("previous IS NOT NULL")
    )
    return (
        comparable.join(stores.select("magasin_id", "region"), "magasin_id")
        .groupBy("region", "month_start")
        .agg(
            row_count("stores"),
            money_sum("revenue"),
            money_sum("previous", "previous_revenue"),
        )
        .withColumn(
            "growth", safe_divide("revenue - previous_revenue", "previous_revenue")
        )
    )


def revenue_per_square_metre(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute each store's yearly revenue per square metre and its ratio to the regional figure."""
    yearly_revenue = (
        daily_store_revenue(sales)
        .groupBy("magasin_id", F.year("date_id").alias("annee"))
        .agg(money_sum("revenue"), row_count("selling_days"))
    )
    areas = stores.selectExpr(
        "magasin_id", "region", "CASE WHEN surface_m2 > 0 THEN surface_m2 END AS area"
    )
    region_window = Window.partitionBy("region", "annee")
    sales_density = yearly_revenue.join(areas, "magasin_id").withColumns(
        {
            "revenue_per_m2": safe_divide("revenue", "area"),
            "region_revenue": F.sum(F.when(F.isnotnull("area"), F.col("revenue"))).over(
                region_window
            ),
            "region_area": F.sum("area").over(region_window),
        }
    )
    index = F.try_divide(
        "revenue_per_m2", safe_divide("region_revenue", "region_area")
    ).alias("region_index")
    return sales_density.select(
        "magasin_id",
        "annee",
        "region",
        "revenue",
        "selling_days",
        "revenue_per_m2",
        index,
    )


def sales_gaps(sales: DataFrame, min_days: int = 7) -> DataFrame:
    """Find gaps of at least `min_days` between a store's consecutive selling days.

    `chain_selling_days` distinguishes a store closure from a missing feed: other stores still
    have sales during a closure, but not when the feed was never loaded.
    """
    store_days = sales.select("magasin_id", "date_id").distinct()
    day_number = F.row_number().over(Window.orderBy("date_id"))
    trading_days = (
        store_days.groupBy("date_id")
        .agg(row_count())
        .select("date_id", day_number.alias("nth_day"))
    )
    store_window = Window.partitionBy("magasin_id").orderBy("date_id")
    previous_sale_date = F.lag("date_id").over(store_window)
    gaps = store_days.join(trading_days, "date_id").select(
        "magasin_id",
        F.date_add(previous_sale_date, 1).alias("gap_start"),
        F.date_sub("date_id", 1).alias("gap_end"),
        (F.datediff("date_id", previous_sale_date) - 1).alias("gap_days"),
        (F.col("nth_day") - F.lag("nth_day").over(store_window) - 1).alias(
            "chain_selling_days"
        ),
    )
    return gaps.filter(F.col("gap_days") >= min_days)


def revenue_anomalies(
    sales: DataFrame, mad_threshold: int = 5, min_samples: int = 8
) -> DataFrame:
    """Detect daily revenue outliers per store and weekday using the median absolute deviation (MAD)."""
    weekday_window = Window.partitionBy("magasin_id", "weekday")

    def lower_median(column: str) -> Column:
        return F.max(
            F.when(F.col("place") * 2 <= F.col("peers") + 1, F.col(column))
        ).over(weekday_window)

    daily_stats = (
        daily_store_revenue(sales)
        .withColumn("weekday", F.weekday("date_id"))
        .withColumn("peers", F.count("*").over(weekday_window))
        .withColumn("place", F.row_number().over(weekday_window.orderBy("revenue")))
        .withColumn("median_revenue", lower_median("revenue"))
        .withColumn(
            "distance", F.expr("abs(revenue - median_revenue)").cast(MONEY_TYPE)
        )
        .withColumn("place", F.row_number().over(weekday_window.orderBy("distance")))
        .withColumn("median_deviation", lower_median("distance"))
    )
    return daily_stats.filter(
        f"peers >= {min_samples} AND median_deviation > 0 AND distance > {mad_threshold} * median_deviation"
    ).select(
        *["magasin_id", "date_id", "revenue", "median_revenue", "median_deviation"],
        F.expr("if(revenue > median_revenue, 'high', 'low') AS direction"),
    )


def list_price_gap(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compare amounts paid with list value per store and month, counting sales that differ by over 10%."""
    prices = products.filter("prix_ht > 0").select("produit_id", "prix_ht")
    return (
        join_dimension(
            sales.dropna(subset=["quantite", "montant"]), prices, "produit_id"
        )
        .withColumn("listed", F.col("quantite") * F.col("prix_ht"))
        .groupBy("magasin_id", month_start())
        .agg(
            row_count("priced_rows"),
            money_sum(),
            F.sum("listed").cast(LIST_VALUE_TYPE).alias("list_value"),
            safe_divide("sum(montant)", "sum(listed)").alias("paid_ratio"),
            F.expr("count_if(montant < 0.9 * listed) AS below_rows"),
            F.expr("count_if(montant > 1.1 * listed) AS above_rows"),
        )
    )


def customer_overlap(sales: DataFrame) -> DataFrame:
    """Compute the shared customer count and Jaccard similarity for each store pair with customers in common."""
    store_customers = materialize(sales.select("client_id", "magasin_id").distinct())
    pair_counts = count_cooccurrences(store_customers, ["client_id"], "magasin_id")
    return with_item_counts(
        pair_counts, store_customers.groupBy("magasin_id").count()
    ).select(
        F.col("a").alias("magasin_a"),
        F.col("b").alias("magasin_b"),
        F.col("count_a").alias("customers_a"),
        F.col("count_b").alias("customers_b"),
        F.col("together").alias("shared_customers"),
        safe_divide("together", "count_a + count_b - together").alias("jaccard"),
    )


def assortment_gaps(
    sales: DataFrame, stores: DataFrame, lookback_days: int = 365
) -> DataFrame:
    """Find products a store did not sell in the last `lookback_days` but most active stores in its region did.

    `missed_revenue` assumes the product would have the same revenue share as in the stores that
    sell it. Only products sold by most stores qualify, so there are fewer gaps than store-product
    pairs with sales.
    """
    cutoff = sales.agg(F.date_sub(F.max("date_id"), lookback_days)).first()[0]
    recent_sales = sales.filter(F.col("date_id") > F.lit(cutoff))
    regions = stores.filter("region IS NOT NULL").select("magasin_id", "region")
    store_products = materialize(
        recent_sales.groupBy("magasin_id", "produit_id").agg(money_sum())
    )
    active_stores = materialize(
        store_products.groupBy("magasin_id")
        .agg(money_sum("revenue", "turnover"))
        .join(regions, "magasin_id")
    )
    core_products = (
        join_dimension(
            store_products,
            active_stores.selectExpr(
                "*", "count(*) OVER (PARTITION BY region) AS peers"
            ),
            "magasin_id",
        )
        .groupBy("region", "produit_id", F.col("peers").alias("region_stores"))
        .agg(
            row_count("selling_stores"),
            safe_divide("sum(revenue)", "sum(turnover)").alias("share"),
        )
        .filter("2 * selling_stores > region_stores AND selling_stores < region_stores")
    )
    return (
        join_dimension(core_products, active_stores, "region")
        .join(store_products, ["magasin_id", "produit_id"], "left_anti")
        .withColumn("missed_revenue", F.expr("share * turnover"))
        .select(
            "magasin_id",
            "produit_id",
            "region",
            "selling_stores",
            "region_stores",
            "missed_revenue",
        )
    )
