"""Market basket analysis. A product appears at most once per visit, since both are part of the sales key."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.measures import safe_divide, row_count
from tillstar.operators.components import connected_components
from tillstar.operators.cooccurrence import (
    count_cooccurrences,
    find_frequent_itemsets,
    with_item_counts,
)
from tillstar.operators.joins import join_summary
from tillstar.operators.sizing import fits_broadcast
from tillstar.schema import VISIT_KEY
from tillstar.sources.scratch import materialize


def visits_per_product(sales: DataFrame) -> DataFrame:
    """Count the `visits` that include each product sold."""
    return materialize(sales.groupBy("produit_id").agg(row_count("visits")))


def _drop_infrequent_products(
    sales: DataFrame, visit_counts: DataFrame, min_visits: int
) -> DataFrame:
    """Prune products with too few visits to form a frequent pair, if this can be done with a broadcast join."""
    frequent_products = visit_counts.filter(F.col("visits") >= min_visits)
    if not fits_broadcast(frequent_products):
        frequent_products = materialize(frequent_products)
    return (
        sales.join(F.broadcast(frequent_products), "produit_id", "left_semi")
        if fits_broadcast(frequent_products)
        else sales
    )


def count_product_pairs(
    sales: DataFrame, visit_counts: DataFrame, min_visits: int
) -> DataFrame:
    """Return product pairs `a` < `b` that co-occur in at least `min_visits` visits.

    Includes the co-occurrence count (`together`) and each product's count from `visits_per_product`.
    """
    filtered_sales = _drop_infrequent_products(sales, visit_counts, min_visits)
    return with_item_counts(
        count_cooccurrences(filtered_sales, VISIT_KEY, "produit_id", min_visits),
        visit_counts,
    )


def product_pairs(sales: DataFrame, min_visits: int = 5) -> DataFrame:
    """Compute confidence and lift for product pairs that co-occur in at least `min_visits` visits."""
    total_visits = sales.select(*VISIT_KEY).distinct().select(F.count("*")).scalar()
    pairs = count_product_pairs(sales, visits_per_product(sales), min_visits)
    return pairs.withColumn("all_visits", total_visits).select(
        F.col("a").alias("produit_a"),
        F.col("b").alias("produit_b"),
        F.col("together").alias("pair_visits"),
        safe_divide("together", "count_a").alias("confidence_ab"),
        safe_divide("together", "count_b").alias("confidence_ba"),
        safe_divide("double(together) * all_visits", "double(count_a) * count_b").alias(
            "lift"
        ),
    )


def frequent_product_sets(
    sales: DataFrame, min_visits: int = 10, min_support: Fraction = Fraction(1, 2000)
) -> DataFrame:
    """Find frequent itemsets of two or more products that meet both `min_visits` and `min_support`."""
    total_visits = sales.select(*VISIT_KEY).distinct().count()
    min_count = max(min_visits, math.ceil(total_visits * min_support))
    filtered_sales = _drop_infrequent_products(
        sales, visits_per_product(sales), min_count
    )
    return find_frequent_itemsets(
        filtered_sales, VISIT_KEY, "produit_id", min_count
    ).select(
        F.col("items").alias("products"),
        F.size("items").alias("set_size"),
        F.col("together").alias("visits"),
        safe_divide("together", str(total_visits)).alias("support"),
    )


def product_families(
    sales: DataFrame, min_visits: int = 3, min_percent: int = 10
) -> DataFrame:
    """Assign each product sold to a family: its connected component in the co-purchase graph.

    Two products are linked if they co-occur in at least `min_visits` visits and `min_percent` of each one's visits.
    """
    visit_counts = visits_per_product(sales)
    edge_condition = f"together * 100 >= {min_percent} * greatest(count_a, count_b)"
    edges = materialize(
        count_product_pairs(sales, visit_counts, min_visits)
        .filter(edge_condition)
        .select("a", "b")
    )
    components = connected_components(edges).toDF("produit_id", "family_id")
    family_sizes = components.groupBy("family_id").agg(row_count("family_size"))
    degrees = (
        edges.selectExpr("explode(array(a, b)) AS produit_id")
        .groupBy("produit_id")
        .agg(row_count("links"))
    )
    linked_products = join_summary(components, family_sizes, ["family_id"]).join(
        degrees, "produit_id"
    )
    return visit_counts.join(linked_products, "produit_id", "left").selectExpr(
        "produit_id",
        "coalesce(family_id, produit_id) AS family_id",
        "coalesce(family_size, 1) AS family_size",
        "coalesce(links, 0) AS links",
    )
