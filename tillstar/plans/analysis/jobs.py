"""Entry points for analysis jobs that read from a warehouse or a directory of Parquet extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans.analysis import (
    baskets,
    customers,
    demand,
    estimates,
    experiments,
    inventory,
    pricing,
    products,
    stores,
)
from tillstar.sources.dataset import Dataset, open_star_schema
from tillstar.sources.scratch import new_scratch_location


def store_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per store, with rolling and year-to-date totals."""
    return stores.revenue_trend(open_star_schema(spark, data_dir).sales)


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regional growth, excluding store openings and closures."""
    star = open_star_schema(spark, data_dir)
    return stores.like_for_like_growth(star.sales, star.stores)


def revenue_per_square_metre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's revenue per square metre with that of its region."""
    star = open_star_schema(spark, data_dir)
    return stores.revenue_per_square_metre(star.sales, star.stores)


def store_sales_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of seven or more days in which a store had no sales."""
    return stores.sales_gaps(open_star_schema(spark, data_dir).sales)


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a store's revenue was unusually high or low."""
    return stores.revenue_anomalies(open_star_schema(spark, data_dir).sales)


def list_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare amounts paid with list prices, by store and month."""
    star = open_star_schema(spark, data_dir)
    return stores.list_price_gap(star.sales, star.products)


def store_customer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure customer overlap between stores."""
    return stores.customer_overlap(open_star_schema(spark, data_dir).sales)


def assortment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products a store does not sell but most stores in its region do, and estimate the lost sales."""
    star = open_star_schema(spark, data_dir)
    return stores.assortment_gaps(star.sales, star.stores)


def suspect_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sale amounts that look like data entry errors, and suggest a correction for each."""
    return pricing.suspect_amounts(open_star_schema(spark, data_dir).sales)


def markdown_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unit and revenue uplift per category and markdown depth."""
    star = open_star_schema(spark, data_dir)
    return pricing.markdown_uplift(star.sales, star.products)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes."""
    star = open_star_schema(spark, data_dir)
    return products.abc_classes(star.sales, star.products)


def supplier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each supplier's share of revenue per category and year."""
    star = open_star_schema(spark, data_dir)
    return products.supplier_share(star.sales, star.products)


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's year-over-year revenue change into price, volume and assortment effects."""
    star = open_star_schema(spark, data_dir)
    return products.price_volume_bridge(star.sales, star.products)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each category."""
    star = open_star_schema(spark, data_dir)
    return products.price_elasticity(star.sales, star.products)


def product_repurchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repeat buyer counts and repurchase intervals per product."""
    return products.repurchase(open_star_schema(spark, data_dir).sales)


def category_demand_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of daily demand for each pair of categories."""
    star = open_star_schema(spark, data_dir)
    return demand.category_correlation(star.sales, star.products)


def category_seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonal index per category and calendar month."""
    star = open_star_schema(spark, data_dir)
    return demand.seasonal_index(star.sales, star.products)


def seasonal_stock_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute target stock per product and calendar month: one week of cover plus safety stock."""
    return demand.stock_targets(open_star_schema(spark, data_dir).sales)


def product_baseline_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate baseline demand per product, adjusted to be comparable across selling periods."""
    star = open_star_schema(spark, data_dir)
    return demand.baseline_demand(star.sales, star.products)


def segment_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by customer segment and product category."""
    star = open_star_schema(spark, data_dir)
    return customers.segment_category_spend(star.sales, star.customers, star.products)


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer by recency, frequency and monetary (RFM) quintile."""
    return customers.rfm_scores(open_star_schema(spark, data_dir).sales)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative value for each monthly acquisition cohort."""
    return customers.cohort_retention(open_star_schema(spark, data_dir).sales)


def customer_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track month-over-month acquisition and churn in the active customer base."""
    return customers.lifecycle(open_star_schema(spark, data_dir).sales)


def basket_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and extremes of basket value, by customer category and year."""
    star = open_star_schema(spark, data_dir)
    return customers.basket_value_percentiles(star.sales, star.customers)


def lookalike_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who bought at least 20 distinct products and whose product sets overlap by at least 50%."""
    return customers.find_lookalike_customers(open_star_schema(spark, data_dir).sales)


def winback_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the regular customers who have been inactive for more than 180 days."""
    star = open_star_schema(spark, data_dir)
    audience = customers.winback_audience(star.sales, star.customers, star.products)
    return customers.export_audience(audience, new_scratch_location(spark, "audience"))


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute association rules for product pairs."""
    return baskets.product_pairs(open_star_schema(spark, data_dir).sales)


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets from baskets."""
    return baskets.frequent_product_sets(open_star_schema(spark, data_dir).sales)


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group related products into families for shelf placement."""
    return baskets.product_families(open_star_schema(spark, data_dir).sales)


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write HyperLogLog sketches per store and month, and use them to estimate distinct customers at four grains."""
    sales = open_star_schema(spark, data_dir).sales
    sketches = estimates.write_customer_sketches(
        sales, new_scratch_location(spark, "sketches")
    )
    return estimates.distinct_customers(sketches.read())


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of basket value per store."""
    return estimates.basket_quantiles(open_star_schema(spark, data_dir).sales)


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that account for approximately 0.5% or more of a year's sales rows."""
    return estimates.frequent_products(open_star_schema(spark, data_dir).sales)


def sample_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 10% sample of visits and extrapolate yearly revenue from it."""
    sales = open_star_schema(spark, data_dir).sales
    sample = estimates.write_visit_sample(sales, new_scratch_location(spark, "sample"))
    return estimates.estimate_revenue_from_sample(sales, sample.read())


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stock value, days of cover, dead stock and out-of-stock counts per store and category."""
    data = Dataset(spark, data_dir)
    return inventory.stock_cover(data.stock, data.sales, data.products)


def plan_stock_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan transfers of surplus stock to understocked stores in the same region."""
    data = Dataset(spark, data_dir)
    return inventory.plan_transfers(data.stock, data.sales, data.stores)


def store_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores by yearly gross margin."""
    data = Dataset(spark, data_dir)
    return inventory.store_profitability(data.sales, data.stock, data.stores)


def campaign_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost and incremental revenue over the control group for each past campaign and offer."""
    data = Dataset(spark, data_dir)
    return experiments.campaign_results(data.mailings, data.offers)
