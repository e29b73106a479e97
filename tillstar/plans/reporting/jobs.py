"""Report, KPI and export jobs that run against a warehouse or a directory of Parquet extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans.reporting import kpis, publishing, reports
from tillstar.sources.dataset import open_star_schema
from tillstar.sources.scratch import new_scratch_location


def top_product_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten (product name, month) pairs by revenue."""
    star = open_star_schema(spark, data_dir)
    return reports.top_product_months(star.sales, star.products, star.calendar)


def customer_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per category and age band."""
    return reports.customer_mix(open_star_schema(spark, data_dir).customers)


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by total store revenue."""
    star = open_star_schema(spark, data_dir)
    return reports.revenue_by_region(star.sales, star.stores)


def category_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold per category and month name, with months in alphabetical order."""
    star = open_star_schema(spark, data_dir)
    return reports.category_seasonality(star.sales, star.products, star.calendar)


def category_seasonality_calendar_order(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return units sold per category and month name, from January to December."""
    star = open_star_schema(spark, data_dir)
    return reports.category_seasonality_calendar_order(
        star.sales, star.products, star.calendar
    )


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue in chronological order."""
    star = open_star_schema(spark, data_dir)
    return reports.monthly_revenue(star.sales, star.calendar)


def purchases_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product categories by sales row count."""
    star = open_star_schema(spark, data_dir)
    return reports.purchases_by_category(star.sales, star.products)


def revenue_by_day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank days of the month by revenue."""
    star = open_star_schema(spark, data_dir)
    return reports.revenue_by_day_of_month(star.sales, star.calendar)


def store_list_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores by sales value at current list prices."""
    star = open_star_schema(spark, data_dir)
    return reports.store_list_revenue(star.sales, star.products, star.stores)


def export_sales_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export denormalized sales partitioned by month and read the export back."""
    return publishing.export_wide_sales(
        open_star_schema(spark, data_dir), new_scratch_location(spark, "export")
    )


def sales_by_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and units at twelve grains of time, store and category."""
    star = open_star_schema(spark, data_dir)
    return kpis.sales_by_grain(star.sales, star.products)


def purchase_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's average visits per active month."""
    return kpis.purchase_frequency(open_star_schema(spark, data_dir).sales)


def average_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average revenue per visit, overall and for each store, customer and month."""
    return kpis.average_basket(open_star_schema(spark, data_dir).sales)


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-on-month and year-on-year revenue growth."""
    return kpis.revenue_growth(open_star_schema(spark, data_dir).sales)


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten products by revenue."""
    star = open_star_schema(spark, data_dir)
    return kpis.product_performance(star.sales, star.products)


def store_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's revenue and rank."""
    star = open_star_schema(spark, data_dir)
    return kpis.store_performance(star.sales, star.stores)


def monthly_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten product names by revenue for each month."""
    star = open_star_schema(spark, data_dir)
    return kpis.monthly_top_products(star.sales, star.products)


def best_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three days by revenue for each store and year."""
    return kpis.best_sales_days(open_star_schema(spark, data_dir).sales)


def weekly_region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, units and visits per region and ISO week."""
    star = open_star_schema(spark, data_dir)
    return kpis.weekly_region_revenue(star.sales, star.stores)
