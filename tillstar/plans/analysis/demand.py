"""Demand analysis: seasonality, category correlation, stock targets and baseline demand.

Averages are computed over trading days (dates with at least one sale in any store), so that periods
with no loaded data are not treated as zero demand.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import month_start
from tillstar.functions.measures import safe_divide, row_count, unit_sum
from tillstar.operators.joins import join_summary, sum_by_dimension
from tillstar.sources.scratch import materialize

# Sums of squares use exact integer arithmetic, so that a constant series has a variance of exactly 0.
_EXACT_INTEGER_TYPE = "decimal(38,0)"


def _trading_days(sales: DataFrame) -> DataFrame:
    return sales.select("date_id").distinct()


def category_correlation(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of daily units sold for each pair of categories.

    Sales are aggregated to one row per category and day before the self-join.
    """
    categorized = products.filter("categorie IS NOT NULL")
    daily = sum_by_dimension(
        sales, categorized, "produit_id", ["date_id", "categorie"], ["quantite"]
    )
    daily = materialize(
        daily.selectExpr(
            "date_id",
            "categorie",
            f"CAST(zeroifnull(quantite) AS {_EXACT_INTEGER_TYPE}) AS x",
        )
    )
    # A null-date row per category ensures two categories join even if they never sold on the same day.
    moments = daily.groupBy("categorie").agg(
        F.expr("sum(x) AS total"), F.expr("sum(x * x) AS squares")
    )
    series = daily.unionByName(moments, allowMissingColumns=True)
    left, right = (
        series.toDF("date_id", *[f"{name}_{side}" for name in series.columns[1:]])
        for side in "ab"
    )
    pairs = (
        join_summary(left, right.hint("merge"), ["date_id"])
        .filter("categorie_a < categorie_b")
        .groupBy("categorie_a", "categorie_b")
        .agg(
            F.expr("zeroifnull(sum(x_a * x_b)) AS products"),
            *[
                F.max(name).alias(name)
                for name in ("total_a", "total_b", "squares_a", "squares_b")
            ],
        )
        .withColumn("day_count", _trading_days(sales).select(F.count("*")).scalar())
    )
    variance_product = " * ".join(
        f"double(day_count * squares_{side} - total_{side} * total_{side})"
        for side in "ab"
    )
    correlation = safe_divide(
        "day_count * products - total_a * total_b", f"sqrt({variance_product})"
    )
    return pairs.select(
        "categorie_a", "categorie_b", "day_count", correlation.alias("correlation")
    )


def seasonal_index(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each category's units per trading day by calendar month, relative to its overall daily average."""
    days_per_month = (
        _trading_days(sales)
        .groupBy(F.month("date_id").alias("mois_num"))
        .agg(row_count("trading_days"))
    )
    sales_with_month = sales.withColumn("month", F.month("date_id"))
    category_window = Window.partitionBy("categorie")
    avg_daily_units = F.sum("units").over(category_window) / F.sum("trading_days").over(
        category_window
    )
    return (
        sum_by_dimension(
            sales_with_month,
            products,
            "produit_id",
            ["categorie", "month"],
            ["quantite"],
        )
        .groupBy("categorie")
        .agg(F.expr("map_from_entries(collect_list(struct(month, quantite))) AS sold"))
        .withColumn(
            "months", days_per_month.select(F.collect_list(F.struct("*"))).scalar()
        )
        .selectExpr("categorie", "sold", "inline(months)")
        .selectExpr(
            "categorie",
            "mois_num",
            "trading_days",
            "zeroifnull(sold[mois_num]) AS units",
        )
        .withColumn(
            "seasonal_index",
            F.try_divide(safe_divide("units", "trading_days"), avg_daily_units),
        )
    )


def stock_targets(
    sales: DataFrame, cover_days: int = 7, safety_factor: float = 1.65
) -> DataFrame:
    """Compute target stock per product and calendar month: `cover_days` of demand plus safety stock.

    Demand is measured over the trading days from a product's first sale to its last. Zero-sales
    days are included using cumulative trading-day counts, without generating rows for them.
    """
    daily = sales.groupBy("produit_id", "date_id").agg(unit_sum())
    product_stats = (
        daily.groupBy("produit_id", F.month("date_id").alias("month"))
        .agg(
            F.min("date_id").alias("first_day"),
            F.max("date_id").alias("last_day"),
            F.expr(f"CAST(sum(units) AS {_EXACT_INTEGER_TYPE}) AS total"),
            F.expr(f"sum(CAST(units AS {_EXACT_INTEGER_TYPE}) * units) AS squares"),
        )
        .groupBy("produit_id")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.expr(
                "map_from_entries(collect_list(struct(month, struct(total, squares)))) AS sold"
            ),
        )
    )
    counts_sql = ", ".join(
        f"count_if(month(date_id) = {month}) OVER (ORDER BY date_id)"
        for month in range(1, 13)
    )
    cumulative_days = _trading_days(sales).selectExpr(
        "date_id", f"array({counts_sql}) AS days"
    )
    product_stats = join_summary(
        product_stats, cumulative_days.toDF("first_day", "through_first"), ["first_day"]
    )
    product_stats = join_summary(
        product_stats, cumulative_days.toDF("last_day", "through_last"), ["last_day"]
    )
    monthly_stats = product_stats.selectExpr(
        "*", "posexplode(sequence(1, 12)) AS (i, mois_num)"
    ).selectExpr(
        "produit_id",
        "mois_num",
        "through_last[i] - through_first[i] + int(month(first_day) = mois_num) AS day_count",
        "zeroifnull(sold[mois_num].total) AS total",
        "zeroifnull(sold[mois_num].squares) AS squares",
    )
    mean = safe_divide("total", "day_count")
    stddev = safe_divide("sqrt(day_count * squares - total * total)", "day_count")
    target = cover_days * mean + safety_factor * stddev * math.sqrt(cover_days)
    metrics = {"mean_units": mean, "sd_units": stddev, "target_units": target}
    return (
        monthly_stats.filter("day_count > 0")
        .withColumns(metrics)
        .drop("total", "squares")
    )


def baseline_demand(
    sales: DataFrame, products: DataFrame, iterations: int = 10
) -> DataFrame:
    """Estimate each product's monthly demand, adjusted for category seasonality and trend.

    Fits units = baseline(product) * index(category, month) by iterative proportional fitting. The
    baseline is the product's units divided by its exposure, the sum of the monthly indexes from its
    first sale to its last. Products in a category with the same first and last month have the same
    exposure, so the fit iterates over distinct spans, whose count is bounded by the date range.
    """
    monthly = (
        sales.filter("quantite > 0")
        .groupBy("produit_id", month_start())
        .agg(unit_sum())
    )
    monthly = materialize(
        monthly.join(products.select("produit_id", "categorie"), "produit_id")
    )
    product_spans = monthly.groupBy("categorie", "produit_id").agg(
        F.min("month_start").alias("since"),
        F.max("month_start").alias("until"),
        unit_sum("units"),
    )

    def collect_totals(df: DataFrame, output_col: str, *keys: str) -> DataFrame:
        totals = df.groupBy("categorie", *keys).agg(unit_sum("units"))
        return totals.groupBy("categorie").agg(
            F.sort_array(F.collect_list(F.struct(*keys, "units"))).alias(output_col)
        )

    spans = collect_totals(product_spans, "spans", "since", "until")
    months = collect_totals(monthly, "months", "month_start")
    exposures = (
        join_summary(spans, months, ["categorie"])
        .select("categorie", "months", F.inline(_fitted_spans(iterations)))
        .withColumn(
            "month_count",
            F.expr("size(filter(months, m -> m.month_start BETWEEN since AND until))"),
        )
        .drop("months", "units")
    )
    return join_summary(
        product_spans, exposures, ["categorie", "since", "until"]
    ).select(
        "produit_id",
        "month_count",
        "units",
        safe_divide("units", "exposure").alias("baseline"),
    )


def _fitted_spans(iterations: int) -> Column:
    """Return a category's `spans` array with each span's `exposure` from the final iteration."""

    def update_exposures(indexes: Column) -> Column:
        def compute_exposure(span: Column) -> Column:
            span_months = F.filter(
                indexes, lambda month: month.month_start.between(span.since, span.until)
            )
            return F.aggregate(
                span_months, F.lit(0.0), lambda acc, month: acc + month["index"]
            )

        return F.transform(
            "spans", lambda span: span.withField("exposure", compute_exposure(span))
        )

    def update_indexes(spans: Column) -> Column:
        def sum_baselines(month: Column) -> Column:
            active_spans = F.filter(
                spans, lambda span: month.month_start.between(span.since, span.until)
            )
            return F.aggregate(
                active_spans,
                F.lit(0.0),
                lambda acc, span: acc + span.units / span.exposure,
            )

        return F.transform(
            "months",
            lambda month: month.withField("index", month.units / sum_baselines(month)),
        )

    def apply_indexes(indexes: Column) -> Column:
        # Passing the indexes through a lambda computes them once instead of once per span.
        return F.transform(F.array(indexes), update_exposures)[0]

    initial_indexes = F.transform(
        "months", lambda month: month.withField("index", F.lit(1.0))
    )
    return F.aggregate(
        F.array_repeat(F.lit(0), iterations - 1),
        apply_indexes(initial_indexes),
        lambda spans, _: apply_indexes(update_indexes(spans)),
    )
