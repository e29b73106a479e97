"""Analysis of product revenue and its drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.measures import (
    MONEY_TYPE,
    money_sum,
    safe_divide,
    row_count,
    unit_sum,
)
from tillstar.operators.joins import join_summary, sum_by_dimension
from tillstar.operators.ranking import percentiles, running_totals, value_counts
from tillstar.operators.rollups import catalogue_revenue
from tillstar.sources.scratch import materialize


def _yearly_product_sales(sales: DataFrame) -> DataFrame:
    return sales.groupBy("produit_id", F.year("date_id").alias("annee")).agg(
        money_sum(), unit_sum()
    )


def abc_classes(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Rank and classify products by cumulative revenue: A for the first 80%, B for the next 15%, C for the rest."""
    revenue = catalogue_revenue(sales, products).withColumn("products", F.lit(1))
    ranked = running_totals(
        revenue, [F.desc("revenue"), "produit_id"], ["products", "revenue"]
    )
    return ranked.select(
        "produit_id",
        "revenue",
        F.expr("products_before + 1 AS row_pos"),
        safe_divide("revenue_before + revenue", "revenue_total").alias(
            "cumulative_share"
        ),
        F.expr("""
            CASE WHEN revenue_before * 100 < revenue_total * 80 THEN 'A'
                 WHEN revenue_before * 100 < revenue_total * 95 THEN 'B'
                 ELSE 'C'
            END AS abc_class"""),
    )


def supplier_share(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each supplier's revenue, share and rank per category and year. Ties share a rank."""
    group_keys = ["annee", "categorie"]
    yearly_sales = _yearly_product_sales(sales).withColumn("products", F.lit(1))
    suppliers = sum_by_dimension(
        yearly_sales,
        products,
        "produit_id",
        [*group_keys, "fournisseur"],
        ["products", "revenue"],
    )
    suppliers = materialize(
        suppliers.withColumn("revenue", F.col("revenue").cast(MONEY_TYPE))
    )
    revenue_groups = suppliers.groupBy(*group_keys, "revenue").agg(
        row_count("rivals"), money_sum("revenue", "earned")
    )
    ranked = running_totals(
        revenue_groups, [F.desc("revenue")], ["rivals", "earned"], by=group_keys
    )
    return join_summary(suppliers, ranked, [*group_keys, "revenue"]).select(
        *suppliers.columns,
        safe_divide("revenue", "earned_total").alias("share"),
        F.expr("int(rivals_before + 1) AS supplier_rank"),
    )


def price_volume_bridge(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Decompose each category's year-over-year revenue change into price, volume and assortment effects.

    Products sold in both years yield a Laspeyres volume index and a Paasche price index, which multiply
    to their revenue growth factor. Revenue from new and discontinued products is reported separately.
    """
    yearly_sales = _yearly_product_sales(
        sales.filter("quantite > 0 AND montant IS NOT NULL")
    )
    # Emit each row twice: once for its own year and once as the base period for the next year.
    year_over_year = (
        yearly_sales.selectExpr("*", "explode(array(0, 1)) AS ahead")
        .groupBy("produit_id", F.expr("annee + ahead AS annee"))
        .agg(
            F.expr("max(revenue) FILTER (WHERE ahead = 0) AS this_revenue"),
            F.expr("max(units) FILTER (WHERE ahead = 0) AS this_units"),
            F.expr("max(revenue) FILTER (WHERE ahead = 1) AS last_revenue"),
            F.expr("max(units) FILTER (WHERE ahead = 1) AS last_units"),
        )
    )
    return (
        year_over_year.join(products.select("produit_id", "categorie"), "produit_id")
        .groupBy("categorie", "annee")
        .agg(
            money_sum("if(this_units IS NULL, 0, last_revenue)", "kept_previous"),
            money_sum("if(last_units IS NULL, 0, this_revenue)", "kept_current"),
            money_sum("if(last_units IS NULL, this_revenue, 0)", "new_revenue"),
            money_sum("if(this_units IS NULL, last_revenue, 0)", "dropped_revenue"),
            F.expr(
                "coalesce(sum(this_units * double(last_revenue) / last_units), 0) AS at_old_prices"
            ),
            F.expr("count(this_units) > 0 AND count(last_units) > 0 AS sold_in_both"),
        )
        .filter("sold_in_both")
        .withColumn("volume_index", safe_divide("at_old_prices", "kept_previous"))
        .withColumn("price_index", safe_divide("kept_current", "at_old_prices"))
        .drop("at_old_prices", "sold_in_both")
    )


def price_elasticity(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate elasticity per category by regressing log quantity on log unit price with product fixed effects.

    Demeaning by product controls for price level differences between products. The centred sums
    are derived from each product's variance and covariance, so they need only one pass over the sales.
    """
    product_stats = (
        sales.filter("quantite > 0 AND montant > 0")
        .selectExpr(
            "produit_id", "ln(double(montant) / quantite) AS x", "ln(quantite) AS y"
        )
        .groupBy("produit_id")
        .agg(
            row_count(),
            F.lit(1).alias("products"),
            F.expr("count(*) * covar_pop(x, y) AS xy"),
            F.expr("count(*) * var_pop(x) AS xx"),
        )
    )
    sums = sum_by_dimension(
        product_stats,
        products,
        "produit_id",
        ["categorie"],
        ["sales_rows", "products", "xy", "xx"],
    )
    return sums.withColumn(
        "elasticity", F.expr("CASE WHEN xx >= 1e-9 THEN xy / xx END")
    ).drop("xy", "xx")


def repurchase(sales: DataFrame) -> DataFrame:
    """Compute repeat buyer counts and days between purchases for each product.

    Each (product, customer) window partition is bounded by the number of days times the number of stores.
    """
    purchase_window = Window.partitionBy("produit_id", "client_id").orderBy("date_id")
    purchases = (
        sales.withColumn("nth", F.dense_rank().over(purchase_window))
        .withColumn(
            "gap", F.datediff("date_id", F.lag("date_id").over(purchase_window))
        )
        .filter("gap IS DISTINCT FROM 0")
    )
    buyer_counts = [
        F.expr("count_if(nth = 1) AS firsts"),
        F.expr("count_if(nth = 2) AS seconds"),
    ]
    return (
        value_counts(
            purchases, ["produit_id"], "gap", few_values=True, also=buyer_counts
        )
        .groupBy("produit_id")
        .agg(
            unit_sum("firsts", "buyers"),
            unit_sum("seconds", "repeat_buyers"),
            unit_sum("n", "gaps"),
            safe_divide("sum(n * gap)", "sum(n)").alias("mean_gap_days"),
            *percentiles("gap", {"median_gap_days": 50}),
        )
    )
