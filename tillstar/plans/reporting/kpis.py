"""Management KPIs. Periods are derived directly from the sale date, and null measures are treated as 0."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import month_start
from tillstar.functions.measures import (
    MONEY_TYPE,
    money_sum,
    safe_divide,
    row_count,
    unit_sum,
)
from tillstar.operators.joins import join_summary, sum_by_dimension
from tillstar.operators.ranking import top_n, top_n_per_group
from tillstar.operators.rollups import baskets, catalogue_revenue
from tillstar.schema import VISIT_KEY


def sales_by_grain(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate revenue and units by day, by month and overall, each with or without store and category.

    Sales are aggregated once at the finest grain; the other eleven grains are rolled up from that result.
    """
    dim_cols = ["magasin_id", "categorie"]
    dim_sets = [dim_cols, ["magasin_id"], ["categorie"], []]
    daily = sum_by_dimension(
        sales, products, "produit_id", ["date_id", *dim_cols], ["montant", "quantite"]
    )
    monthly = daily.groupBy(month_start(), *dim_cols).agg(
        money_sum(name="montant"), unit_sum(name="quantite")
    )

    def roll_up(
        df: DataFrame, grain: str, period_col: str, grouping_sets: list[list[str]]
    ) -> DataFrame:
        totals = df.groupingSets(grouping_sets, period_col, *dim_cols).agg(
            F.expr(f"if(grouping({period_col}) = 0, '{grain}', 'all') AS time_grain"),
            F.expr("grouping(magasin_id) = 0 AS by_store"),
            F.expr("grouping(categorie) = 0 AS by_category"),
            money_sum(),
            unit_sum(),
        )
        period_start = F.col(period_col).alias("period_start")
        return totals.select(
            "time_grain",
            "by_store",
            "by_category",
            period_start,
            *dim_cols,
            "revenue",
            "units",
        )

    daily_totals = roll_up(
        daily, "day", "date_id", [["date_id", *cols] for cols in dim_sets]
    )
    coarser_totals = roll_up(
        monthly,
        "month",
        "month_start",
        [["month_start", *cols] for cols in dim_sets] + dim_sets,
    )
    return daily_totals.unionByName(coarser_totals)


def purchase_frequency(sales: DataFrame) -> DataFrame:
    """Return each customer's total visits and average visits per month with a purchase."""
    monthly = (
        sales.select(*VISIT_KEY)
        .distinct()
        .groupBy("client_id", month_start())
        .agg(row_count("visits"))
    )
    totals = monthly.groupBy("client_id").agg(
        unit_sum("visits", "visits"), row_count("active_months")
    )
    return totals.withColumn("visits_per_month", safe_divide("visits", "active_months"))


def average_basket(sales: DataFrame) -> DataFrame:
    """Return average revenue per visit, overall and for each store, customer and month."""
    grains = {"store": "magasin_id", "customer": "client_id", "month": "month_start"}
    grain_label = F.coalesce(
        *[F.when(F.grouping(key) == 0, name) for name, key in grains.items()],
        F.lit("all"),
    )
    totals = (
        baskets(sales)
        .select("*", month_start())
        .groupingSets([[], *[[key] for key in grains.values()]], *grains.values())
        .agg(grain_label.alias("grain"), row_count("baskets"), money_sum("revenue"))
    )
    avg_basket = safe_divide("revenue", "baskets").alias("avg_basket")
    return totals.select("grain", *grains.values(), "baskets", "revenue", avg_basket)


def revenue_growth(sales: DataFrame) -> DataFrame:
    """Return monthly revenue with 1- and 12-month growth. Growth is null if the comparison month is missing."""
    monthly = sales.groupBy(month_start()).agg(money_sum())
    monthly = monthly.selectExpr(
        "year(month_start) AS annee", "month(month_start) AS mois_num", "revenue"
    )
    month_window = Window.orderBy(F.expr("12 * annee + mois_num"))
    for offset in (1, 12):
        # Use a range frame: `lag` would pick the wrong period when a month has no sales.
        prior_revenue = F.max("revenue").over(
            month_window.rangeBetween(-offset, -offset)
        )
        growth = safe_divide("revenue - earlier", "earlier")
        monthly = (
            monthly.withColumn("earlier", prior_revenue)
            .withColumn(f"growth_{offset}m", growth)
            .drop("earlier")
        )
    return monthly


def product_performance(
    sales: DataFrame, products: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top and bottom `n` products by revenue, including products with no sales."""
    revenue = catalogue_revenue(sales, products)
    best, worst = (
        top_n(revenue, [order, "produit_id"], n, "side_rank").select(
            F.lit(side).alias("side"), "*"
        )
        for side, order in (("best", F.desc("revenue")), ("worst", F.asc("revenue")))
    )
    return best.unionByName(worst)


def store_performance(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Rank stores by revenue, excluding stores with no sales. Ties share a rank."""
    revenue = (
        sales.groupBy("magasin_id")
        .agg(money_sum())
        .join(stores.select("magasin_id"), "magasin_id")
    )
    return revenue.withColumn(
        "revenue_rank", F.rank().over(Window.orderBy(F.desc("revenue")))
    )


def monthly_top_products(
    sales: DataFrame, products: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top `n` product names by revenue for each month, with their share of monthly revenue."""
    dated_sales = sales.select("produit_id", "montant", month_start())
    product_revenue = sum_by_dimension(
        dated_sales, products, "produit_id", ["month_start", "designation"], ["montant"]
    )
    product_revenue = product_revenue.withColumn(
        "revenue", F.zeroifnull("montant").cast(MONEY_TYPE)
    )
    monthly_totals = product_revenue.groupBy("month_start").agg(
        money_sum(name="month_revenue")
    )
    top_products = top_n_per_group(
        product_revenue,
        ["month_start"],
        [F.desc("revenue"), "designation"],
        n,
        "month_rank",
    )
    return join_summary(top_products, monthly_totals, ["month_start"]).select(
        "month_start",
        "month_rank",
        "designation",
        "revenue",
        safe_divide("revenue", "month_revenue").alias("share"),
    )


def best_sales_days(sales: DataFrame, n: int = 3) -> DataFrame:
    """Return the top `n` days by revenue for each store and year, with daily customer counts."""
    daily = (
        baskets(sales)
        .groupBy("magasin_id", "date_id")
        .agg(money_sum("revenue"), row_count("customers"))
    )
    daily = daily.withColumn("annee", F.year("date_id"))
    top_days = top_n_per_group(
        daily, ["magasin_id", "annee"], [F.desc("revenue"), "date_id"], n, "day_rank"
    )
    return top_days.select(
        "magasin_id", "annee", "day_rank", "date_id", "revenue", "customers"
    )


def weekly_region_revenue(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Return revenue, units and visits per region and ISO week.

    Weeks are keyed by their Monday start date, because the calendar's (annee, semaine) splits a week that
    spans a year boundary and can group days from early January and late December of the same year.
    """
    visits = baskets(sales).withColumns(
        {"week_start": F.trunc("date_id", "week"), "visits": F.lit(1)}
    )
    weekly = sum_by_dimension(
        visits,
        stores,
        "magasin_id",
        ["region", "week_start"],
        ["revenue", "units", "visits"],
    )
    return weekly.selectExpr(
        "region",
        "week_start",
        "extract(YEAROFWEEK FROM week_start) AS iso_year",
        "weekofyear(week_start) AS iso_week",
        f"CAST(revenue AS {MONEY_TYPE}) AS revenue",
        "units",
        "visits",
    )
