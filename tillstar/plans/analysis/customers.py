"""Customer segmentation, spend and retention analyses.

Windows partitioned by customer have one row per month, so their size is bounded by the date range.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import month_start, calendar_months_between
from tillstar.functions.measures import (
    MONEY_TYPE,
    age_band,
    money_sum,
    safe_divide,
    row_count,
    unit_sum,
)
from tillstar.operators.joins import (
    join_dimension,
    join_dimensions,
    join_summary,
    sum_by_dimension,
)
from tillstar.operators.ranking import percentiles, value_counts
from tillstar.operators.rollups import baskets, buyers, latest_day
from tillstar.operators.similarity import probably_similar_sets, similar_sets
from tillstar.schema import VISIT_KEY
from tillstar.sources.audit import CSV_OPTIONS
from tillstar.sources.files import Location
from tillstar.sources.scratch import materialize


def segment_category_spend(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate buyers and revenue by customer category, age band and product category."""
    segment_columns = ["categorie_client", "tranche_age"]
    customer_segments = customers.withColumn("tranche_age", age_band())
    customer_spend = sum_by_dimension(
        sales, products, "produit_id", ["client_id", "categorie"], ["montant"]
    )
    customer_spend = customer_spend.withColumn("buyers", F.lit(1))
    segment_spend = sum_by_dimension(
        customer_spend,
        customer_segments,
        "client_id",
        [*segment_columns, "categorie"],
        ["buyers", "montant"],
    )
    segment_spend = segment_spend.withColumn(
        "revenue", F.zeroifnull("montant").cast(MONEY_TYPE)
    )
    return segment_spend.withColumn(
        "whole", F.sum("revenue").over(Window.partitionBy(*segment_columns))
    ).select(
        *segment_columns,
        "categorie",
        "buyers",
        "revenue",
        safe_divide("revenue", "whole").alias("share"),
    )


def rfm_scores(sales: DataFrame, num_quantiles: int = 5) -> DataFrame:
    """Score each buyer on recency, frequency and monetary value by the fraction of buyers who rank lower.

    Ties get the same score. The distribution is only used to find the minimum value for each
    score; those few thresholds are then applied to the customers without a join.
    """
    customers = buyers(sales)
    metrics = {"r_score": "-recency_days", "f_score": "visits", "m_score": "revenue"}
    metric_values = customers.selectExpr(
        *[
            f"CAST({metric} AS {MONEY_TYPE}) AS {name}"
            for name, metric in metrics.items()
        ]
    )
    thresholds = (
        value_counts(
            metric_values.unpivot([], None, "name", "value"), ["name"], "value"
        )
        .groupBy("name", F.expr(f"1 + {num_quantiles} * n_before DIV n_total AS score"))
        .agg(F.min("value").alias("lowest"))
        .collect()
    )

    def build_score_column(name: str) -> Column:
        eligible_scores = [
            F.when(F.expr(metrics[name]) >= row.lowest, row.score)
            for row in thresholds
            if row.name == name
        ]
        return F.array_max(F.array(F.lit(1), *eligible_scores))

    return customers.withColumns({name: build_score_column(name) for name in metrics})


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention for each first-purchase cohort, including months with no activity."""
    cohort_activity = (
        sales.groupBy("client_id", month_start())
        .agg(money_sum())
        .withColumn(
            "cohort_month", F.min("month_start").over(Window.partitionBy("client_id"))
        )
        .groupBy("cohort_month", "month_start")
        .agg(row_count("active"), money_sum("revenue"))
    )
    cohort_window = Window.partitionBy("cohort_month")
    end_month_exclusive = F.add_months(
        F.max("month_start").over(Window.partitionBy()), 1
    )
    cohort_months = (
        cohort_activity.withColumn(
            "next_active",
            F.coalesce(
                F.lead("month_start").over(cohort_window.orderBy("month_start")),
                end_month_exclusive,
            ),
        )
        .withColumn(
            "cohort_size", F.first("active").over(cohort_window.orderBy("month_start"))
        )
        .withColumn("age", calendar_months_between("month_start", "cohort_month"))
        .withColumn(
            "months_since",
            F.explode(
                F.sequence(
                    "age", calendar_months_between("next_active", "cohort_month") - 1
                )
            ),
        )
        .withColumn("active_customers", F.expr("if(months_since = age, active, 0)"))
        .withColumn("revenue", F.expr("if(months_since = age, revenue, 0)"))
        .withColumn(
            "spent", F.sum("revenue").over(cohort_window.orderBy("months_since"))
        )
    )
    return cohort_months.select(
        *["cohort_month", "months_since", "cohort_size", "active_customers"],
        safe_divide("active_customers", "cohort_size").alias("retention"),
        "revenue",
        safe_divide("spent", "cohort_size").alias("value_per_customer"),
    )


def lifecycle(sales: DataFrame) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers per month, including months with no sales."""
    previous_active_month = F.lag("month_start").over(
        Window.partitionBy("client_id").orderBy("month_start")
    )
    count_exprs = {
        "active_customers": "count(*)",
        "new_customers": "count_if(away IS NULL)",
        "retained": "count_if(away = 1)",
        "reactivated": "count_if(away > 1)",
    }
    monthly_counts = (
        sales.select("client_id", month_start())
        .distinct()
        .withColumn("seen_before", previous_active_month)
        .withColumn("away", calendar_months_between("month_start", "seen_before"))
        .groupBy("month_start")
        .agg(*[F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()])
    )
    month_window = Window.orderBy("month_start")
    return (
        monthly_counts.withColumn(
            "next_active", F.lead("month_start").over(month_window)
        )
        .withColumn(
            "empty_after",
            F.zeroifnull(calendar_months_between("next_active", "month_start") - 1),
        )
        .withColumn("step", F.expr("explode(sequence(0, empty_after))"))
        .selectExpr(
            "add_months(month_start, step) AS month_start",
            *[f"if(step = 0, {name}, 0) AS {name}" for name in count_exprs],
        )
        .withColumn(
            "lapsed",
            F.lag("active_customers", default=0).over(month_window) - F.col("retained"),
        )
    )


def basket_value_percentiles(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute exact percentiles of basket value per customer category and year."""
    group_columns = ["categorie_client", "annee"]
    dimensions = {"client_id": customers.select("client_id", "categorie_client")}
    basket_values = join_dimensions(
        baskets(sales),
        dimensions,
        sample=lambda fraction: sales.sample(fraction, seed=0),
    )
    return (
        value_counts(
            basket_values.withColumn("annee", F.year("date_id")),
            group_columns,
            "revenue",
        )
        .groupBy(*group_columns)
        .agg(
            unit_sum("n", "baskets"),
            *percentiles(
                "revenue",
                {"p25": 25, "p50": 50, "p75": 75, "p99": 99, "max_value": 100},
            ),
        )
    )


def find_lookalike_customers(
    sales: DataFrame,
    min_products: int = 20,
    min_jaccard: Fraction = Fraction(1, 2),
    exact: bool = False,
) -> DataFrame:
    """Find pairs of customers with similar product sets, among those who bought at least `min_products` products.

    By default, up to 1% of pairs may be missed. `exact` finds them all, but its cost is quadratic in
    the number of buyers per product.
    """
    customer_products = sales.select("client_id", "produit_id").distinct()
    similarity_join = similar_sets if exact else probably_similar_sets
    return similarity_join(
        customer_products, "client_id", "produit_id", min_jaccard, min_products
    ).selectExpr(
        "a AS client_a",
        "b AS client_b",
        "shared AS shared_products",
        "shared / either AS jaccard",
    )


def winback_audience(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    min_purchase_days: int = 3,
    inactive_days: int = 180,
) -> DataFrame:
    """Return lapsed repeat customers with their most visited store and highest-spend category."""
    lapsed_customers = (
        sales.groupBy("client_id", "date_id")
        .agg(money_sum())
        .groupBy("client_id")
        .agg(
            row_count("dates"),
            F.max("date_id").alias("last_purchase"),
            money_sum("revenue"),
        )
        .filter(
            (F.col("dates") >= min_purchase_days)
            & (F.datediff(latest_day(sales), "last_purchase") > inactive_days)
        )
    )
    audience = materialize(
        lapsed_customers.join(customers.select("client_id", "nom"), "client_id")
    )
    audience_sales = join_dimension(
        sales, audience.select("client_id"), "client_id", "left_semi"
    )
    home_stores = (
        audience_sales.select(*VISIT_KEY)
        .distinct()
        .groupBy("client_id", "magasin_id")
        .agg(row_count("dates"))
        .groupBy("client_id")
        .agg(F.expr("min_by(magasin_id, struct(-dates, magasin_id)) AS home_store"))
    )
    categorized_products = products.filter("categorie IS NOT NULL")
    favourite_categories = (
        sum_by_dimension(
            audience_sales,
            categorized_products,
            "produit_id",
            ["client_id", "categorie"],
            ["montant"],
        )
        .groupBy("client_id")
        .agg(
            F.expr(
                "min_by(categorie, struct(-zeroifnull(montant), categorie)) AS favourite_category"
            )
        )
    )
    preferences = home_stores.join(favourite_categories, "client_id", "left")
    return join_summary(audience, preferences, ["client_id"]).select(
        "client_id",
        "nom",
        "last_purchase",
        "revenue",
        "home_store",
        "favourite_category",
    )


def export_audience(audience: DataFrame, target: Location) -> DataFrame:
    """Write a campaign audience as CSV with a header, and return exactly the rows written."""
    audience = materialize(audience)
    target.create(lambda staging: audience.write.csv(staging.uri, **CSV_OPTIONS))
    return audience
