"""Publish reports and exports for dashboards."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import month_start
from tillstar.functions.measures import age_band, row_count
from tillstar.operators.joins import join_dimension, join_dimensions
from tillstar.operators.sizing import fits_broadcast, estimate_num_partitions
from tillstar.plans.reporting import reports
from tillstar.schema import SALES
from tillstar.session import run_concurrently
from tillstar.sources.audit import new_run_id
from tillstar.sources.files import Location
from tillstar.sources.published import publish, write_by_month
from tillstar.sources.scratch import materialize, scratch_step
from tillstar.sources.star import StarSchema


def wide_sales(star: StarSchema) -> DataFrame:
    """Inner join sales to all four dimensions, range-partitioning by month, product and customer.

    Broadcastable dimensions are joined after repartitioning so that their columns are never shuffled.
    """
    dimensions = {
        "date_id": star.calendar.select("date_id", "annee", "mois"),
        "client_id": star.customers.selectExpr(
            "client_id", "categorie_client", "age", "ville AS client_ville"
        ),
        "produit_id": star.products,
        "magasin_id": star.stores.selectExpr(
            "magasin_id", "region", "ville AS magasin_ville"
        ),
    }
    sales = star.sales
    broadcast_dims = {key: df for key, df in dimensions.items() if fits_broadcast(df)}
    joined = join_dimensions(
        sales, {key: df for key, df in dimensions.items() if key not in broadcast_dims}
    )
    partitioned = joined.repartitionByRange(
        estimate_num_partitions(sales, sales.count()),
        month_start(),
        "produit_id",
        "client_id",
    )
    return join_dimensions(partitioned, broadcast_dims).select(
        *SALES.columns,
        *["annee", "mois", "designation", "categorie", "fournisseur"],
        (F.col("quantite") * F.col("prix_ht")).alias("list_value"),
        *[
            "categorie_client",
            age_band().alias("tranche_age"),
            "client_ville",
            "region",
            "magasin_ville",
        ],
    )


def export_wide_sales(star: StarSchema, target: Location) -> DataFrame:
    """Publish `wide_sales` as plain Parquet partitioned by month, replacing any previous export, and read it back."""
    publish(
        target,
        lambda output_dir: write_by_month(wide_sales(star), output_dir, arranged=True),
    )
    return target.spark.read.parquet(target.uri).drop("month_start")


def _aggregate_by_product_and_month(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Pre-aggregate sales by product and month, setting `date_id` to the month's earliest date in the calendar.

    Dates that are missing or duplicated in the calendar keep their own `date_id`, so a downstream join
    drops or duplicates the same sales as it would without pre-aggregation.
    """
    unique_dates = calendar.withColumn(
        "copies", F.count("*").over(Window.partitionBy("date_id"))
    ).filter("copies = 1")
    first_day = F.min("date_id").over(Window.partitionBy("annee", "mois", "mois_num"))
    dated_sales = join_dimension(
        sales,
        unique_dates.select("date_id", first_day.alias("first_day")),
        "date_id",
        "left",
    )
    grouped = dated_sales.groupBy(
        "produit_id", F.coalesce("first_day", "date_id").alias("date_id")
    )
    return grouped.agg(
        *[F.sum(name).alias(name) for name in SALES.attributes], row_count()
    )


def _aggregate_by_store_or_day(sales: DataFrame) -> DataFrame:
    """Pre-aggregate revenue per store and per day. The unused key is null, so each join matches one grouping set."""
    grouped = sales.groupingSets([["magasin_id"], ["date_id"]], "magasin_id", "date_id")
    return grouped.agg(F.sum("montant").alias("montant"))


def build_standard_reports(
    star: StarSchema, share_subtotals: bool = False
) -> dict[str, DataFrame]:
    """Build the seven published reports from a single snapshot of the tables, keyed by report name.

    When computing all of them, set `share_subtotals` to materialize pre-aggregated sales to scratch files
    and avoid rescanning the fact table for each report.
    """
    snapshot = star.snapshot()
    by_product = snapshot.sales
    by_store_or_day = snapshot.sales
    count_col = None
    if share_subtotals:
        by_product = materialize(
            _aggregate_by_product_and_month(snapshot.sales, snapshot.calendar)
        )
        count_col = "sales_rows"
        by_store_or_day = materialize(_aggregate_by_store_or_day(snapshot.sales))
    return {
        "top_product_months": reports.top_product_months(
            by_product, snapshot.products, snapshot.calendar
        ),
        "customer_mix": reports.customer_mix(snapshot.customers),
        "revenue_by_region": reports.revenue_by_region(
            by_store_or_day, snapshot.stores
        ),
        "category_seasonality": reports.category_seasonality(
            by_product, snapshot.products, snapshot.calendar
        ),
        "monthly_revenue": reports.monthly_revenue(by_store_or_day, snapshot.calendar),
        "purchases_by_category": reports.purchases_by_category(
            by_product, snapshot.products, count_col
        ),
        "revenue_by_day_of_month": reports.revenue_by_day_of_month(
            by_store_or_day, snapshot.calendar
        ),
    }


def create_report_views(star: StarSchema) -> None:
    """Register the five tables and seven reports as temporary views for `spark.sql`."""
    snapshot = star.snapshot()
    snapshot.create_views()
    for name, report in build_standard_reports(snapshot).items():
        report.createOrReplaceTempView(name)


def publish_reports(star: StarSchema, folder: Location) -> Location:
    """Atomically write a new version of the reports under `folder` and return its location."""

    def write_reports(staging_dir: Location) -> None:
        reports_by_name = build_standard_reports(star, share_subtotals=True)
        writes = [
            partial(report.write.parquet, (staging_dir / name).uri)
            for name, report in reports_by_name.items()
        ]
        run_concurrently(folder.spark, writes)

    version_dir = folder / new_run_id()
    with scratch_step(folder.spark):
        version_dir.create(write_reports)
    return version_dir
