"""Monthly demand forecast per product: an exponentially weighted level times a category seasonal factor.

Most products sell too rarely to estimate their own seasonality, so it is estimated per category. The
model counts purchases rather than units, so that a single bulk order is not mistaken for a trend.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import month_start, calendar_months_between
from tillstar.functions.measures import row_count, unit_sum
from tillstar.operators.joins import join_summary
from tillstar.sources.scratch import materialize

# Exponential decay factor: the weight of each month relative to the next.
_DECAY = 0.8

# Prior strengths, in purchases, that shrink a category's seasonal factors toward 1 and a product's
# units per purchase toward the global mean.
_SEASON_PRIOR = 25
_QUANTITY_PRIOR = 10


def monthly_product_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return `purchases`, `units` and `categorie` per product and month with sales, including unknown products."""
    monthly_sales = sales.groupBy("produit_id", month_start()).agg(
        row_count("purchases"), unit_sum()
    )
    return materialize(
        monthly_sales.join(
            products.select("produit_id", "categorie"), "produit_id", "left"
        )
    )


def last_month(monthly_sales: DataFrame) -> Column:
    """Return the latest `month_start` as a literal column."""
    return F.lit(monthly_sales.agg(F.max("month_start")).first()[0]).cast("date")


def forecast_demand(
    monthly_sales: DataFrame, start: Column, horizon_months: int
) -> DataFrame:
    """Forecast each product's mean monthly `purchases` and `units_per_purchase` for `horizon_months` from `start`.

    `monthly_sales` is the output of `monthly_product_sales`. Only months before `start` are used for fitting.
    """
    history = (
        monthly_sales.withColumn("start", start)
        .filter("month_start < start")
        .withColumn(
            "weight",
            F.pow(F.lit(_DECAY), calendar_months_between("start", "month_start")),
        )
    )
    seasonality = materialize(_category_seasonal_factors(history))
    mean_quantity = history.select(F.expr("sum(units) / sum(purchases)")).scalar()
    product_stats = history.groupBy("produit_id", "categorie").agg(
        F.min("month_start").alias("month_start"),
        F.expr("sum(weight * purchases) AS recent"),
        unit_sum("purchases", "purchases"),
        unit_sum("units"),
    )
    smoothed_quantity = (F.col("units") + _QUANTITY_PRIOR * mean_quantity) / (
        F.col("purchases") + _QUANTITY_PRIOR
    )
    forecast_months = (
        join_summary(
            product_stats,
            seasonality.select("categorie", "month_start", "exposure"),
            ["categorie", "month_start"],
        )
        .withColumn("units_per_purchase", F.greatest(smoothed_quantity, F.lit(0.0)))
        .withColumn("step", F.explode(F.lit(list(range(horizon_months)))))
        .withColumn("month_start", F.add_months(start, F.col("step")))
        .withColumn("month", F.month("month_start"))
    )
    seasonal_factors = seasonality.groupBy("categorie", "month").agg(
        F.max("season").alias("season")
    )
    purchases_expr = (
        "zeroifnull(try_divide(recent, exposure)) * coalesce(season, 1) AS purchases"
    )
    return join_summary(
        forecast_months, seasonal_factors, ["categorie", "month"], "left"
    ).selectExpr("produit_id", "month_start", purchases_expr, "units_per_purchase")


def _category_seasonal_factors(history: DataFrame) -> DataFrame:
    """Compute the `season` factor and `exposure` per category for every month in which the chain had sales.

    The exposure is the weighted sum of the factors from that month onward: the expected weighted
    purchases of a product with level 1 launched in that month.
    """
    trading_months = history.select(
        F.collect_set(F.struct("month_start", "weight"))
    ).scalar()
    category_window = Window.partitionBy("categorie")
    month_window = Window.partitionBy("categorie", "month")
    observed = F.sum("purchases").over(month_window) + _SEASON_PRIOR
    baseline = (
        F.avg("purchases").over(category_window) * F.count("*").over(month_window)
        + _SEASON_PRIOR
    )
    return (
        history.groupBy("categorie", "month_start")
        .agg(unit_sum("purchases", "purchases"))
        .groupBy("categorie")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(month_start, purchases))) AS sold"
            )
        )
        .withColumn("months", trading_months)
        .selectExpr("categorie", "sold", "inline(months)")
        .withColumns(
            {
                "purchases": F.expr("zeroifnull(sold[month_start])"),
                "month": F.month("month_start"),
            }
        )
        .withColumn("season", observed / baseline)
        .withColumn(
            "exposure",
            F.sum(F.expr("weight * season")).over(
                category_window.orderBy(F.desc("month_start"))
            ),
        )
        .select("categorie", "month_start", "month", "season", "exposure")
    )


def forecast_units(
    sales: DataFrame,
    products: DataFrame,
    horizon_months: int = 3,
    holdout_months: int = 0,
) -> DataFrame:
    """Return each product's monthly `forecast_units` and `actual_units` over `horizon_months`.

    The forecast starts after the last month of sales, or `holdout_months` earlier for backtesting.
    It estimates the median, which for Poisson counts is about a third of a purchase below the mean.
    """
    monthly_sales = monthly_product_sales(sales, products)
    forecast = forecast_demand(
        monthly_sales,
        F.add_months(last_month(monthly_sales), 1 - holdout_months),
        horizon_months,
    )
    actual = monthly_sales.select("produit_id", "month_start", "units")
    return forecast.join(actual, ["produit_id", "month_start"], "left").selectExpr(
        "produit_id",
        "month_start",
        "zeroifnull(units) AS actual_units",
        "round(units_per_purchase * greatest(purchases - 1 / 3, 0), 6) AS forecast_units",
    )
