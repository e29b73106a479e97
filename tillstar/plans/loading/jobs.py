"""Load jobs that run against a directory of Parquet extracts.

The input directory is never modified. Each job loads its feeds into a scratch copy of the stored
tables. For a persistent load, call the underlying functions with your own `Warehouse`.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import month_start
from tillstar.functions.measures import money_sum, row_count, unit_sum
from tillstar.operators.joins import join_dimensions
from tillstar.operators.rollups import store_months
from tillstar.plans.loading import archive, backlog, history, orphans
from tillstar.plans.loading.load import load
from tillstar.plans.loading.refresh import refresh
from tillstar.plans.loading.resumable import MERGED, ResumableLoad
from tillstar.plans.loading.strict import load_strict
from tillstar.plans.loading.summary import MonthlySummary
from tillstar.plans.loading.to_database import load_into_database, migrate
from tillstar.plans.quality.tables import compute_control_totals, describe_tables
from tillstar.plans.reporting.publishing import publish_reports
from tillstar.schema import (
    CALENDAR,
    CUSTOMERS,
    DIMENSIONS,
    PRODUCTS,
    SALES,
    STORES,
    TableSpec,
)
from tillstar.session import run_concurrently
from tillstar.sources.audit import AuditTrail
from tillstar.sources.csv_feeds import get_batch_ids
from tillstar.sources.database import Database
from tillstar.sources.dataset import Dataset
from tillstar.sources.published import PublishedStarSchema
from tillstar.sources.scratch import materialize, new_scratch_location
from tillstar.sources.warehouse import Warehouse


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the five tables, rerun the idempotent creation, and describe the tables."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch_copy(spark, dataset)
    warehouse.create(dataset)
    return describe_tables(warehouse)


def _load_into_warehouse_copy(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch_copy(spark, dataset, (spec, *spec.references))
    load(warehouse, spec, dataset.feed(spec))
    return warehouse.read(spec)


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer feed and return the updated table."""
    return _load_into_warehouse_copy(spark, data_dir, CUSTOMERS)


def load_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the store feed and return the updated table."""
    return _load_into_warehouse_copy(spark, data_dir, STORES)


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product feed and return the updated table."""
    return _load_into_warehouse_copy(spark, data_dir, PRODUCTS)


def load_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the calendar feed and return the updated table."""
    return _load_into_warehouse_copy(spark, data_dir, CALENDAR)


def load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales feed, validating it against the stored dimensions, and return the updated table."""
    return _load_into_warehouse_copy(spark, data_dir, SALES)


def load_sales_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales feed, failing a whole lot on a constraint violation, and return each lot's outcome."""
    dataset = Dataset(spark, data_dir)
    return load_strict(
        Warehouse.scratch_copy(spark, dataset), SALES, dataset.feed(SALES)
    )


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all five feeds and return row counts per feed and lot."""
    dataset = Dataset(spark, data_dir)
    return refresh(Warehouse.scratch_copy(spark, dataset), dataset.feeds())


def feeds_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all five feeds, publish the seven reports, and read back `top_product_months`."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch_copy(spark, dataset)
    refresh(warehouse, dataset.feeds())
    reports_dir = publish_reports(warehouse, warehouse.root / "reports")
    return spark.read.parquet((reports_dir / "top_product_months").uri)


def resume_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart: interrupt the sales load between its last merge and archive, then resume it.

    Returns the table's monthly totals with the number of archived rows per month.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch_copy(spark, dataset)
    feed = dataset.feed(SALES)
    lots = get_batch_ids(feed)
    for progress in ResumableLoad(
        warehouse, SALES, lots_per_step=max(len(lots) - 1, 1)
    ).steps(feed):
        if progress.reached == MERGED and lots[-1] in progress.lots:
            break

    reopened = Warehouse(spark, warehouse.root.uri)
    ResumableLoad(reopened, SALES).run(feed)
    monthly_totals = reopened.sales.groupBy(month_start()).agg(
        row_count(), unit_sum(), money_sum()
    )
    archived_counts = (
        reopened.audit(SALES)
        .read_processed()
        .groupBy(month_start())
        .agg(row_count("archived_rows"))
    )
    return monthly_totals.join(archived_counts, "month_start", "left").fillna(
        0, ["archived_rows"]
    )


def load_sales_to_database(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Copy the tables to a SQL database, load the sales feed into it, and aggregate sales by store and month.

    Without a JDBC `url` this uses an embedded database, which only a local session can reach.
    """
    dataset = Dataset(spark, data_dir)
    database = Database(spark, url, properties) if url else Database.embedded(spark)
    database.create(dataset, enforced=False)
    load_into_database(
        database, dataset.feeds((SALES,)), new_scratch_location(spark, "audit")
    )
    return store_months(database.sales)


def load_feeds_to_database(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Migrate the tables to a SQL database with enforced constraints, load all five feeds, and aggregate sales.

    Without a JDBC `url` this uses an embedded database, which only a local session can reach.
    """
    dataset = Dataset(spark, data_dir)
    audit_root = new_scratch_location(spark, "audit")
    database = Database(spark, url, properties) if url else Database.embedded(spark)
    migrate(database, dataset, audit_root)
    load_into_database(database, dataset.feeds(), audit_root)
    group_columns = {
        CALENDAR: "annee",
        STORES: "region",
        PRODUCTS: "categorie",
        CUSTOMERS: "categorie_client",
    }
    dimensions = {
        spec.key[0]: materialize(database.read(spec).select(*spec.key, name))
        for spec, name in group_columns.items()
    }
    sales = join_dimensions(materialize(database.sales), dimensions)
    return sales.groupBy(*group_columns.values()).agg(
        row_count(), unit_sum(), money_sum()
    )


def publish_open_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish table snapshots for external tools before and after loading all feeds; return their control totals."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch_copy(spark, dataset)
    published = PublishedStarSchema(new_scratch_location(spark, "published"))

    def publish_snapshot(edition: int) -> DataFrame:
        published.replace_with(warehouse)
        return materialize(
            compute_control_totals(published).select(
                F.lit(edition).alias("edition"), "*"
            )
        )

    initial_totals = publish_snapshot(1)
    refresh(warehouse, dataset.feeds())
    return initial_totals.unionByName(publish_snapshot(2))


def retract_sales_lot(spark: SparkSession, data_dir: str, lot: int = 3) -> DataFrame:
    """Load the sales feed, roll back one lot, and return the action taken for each sale in that lot."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch_copy(spark, dataset)
    load(warehouse, SALES, dataset.feed(SALES))
    actions = archive.retract_lot(warehouse, SALES, dataset.sales, lot)
    table = warehouse.table(SALES)
    actions_with_values = actions.join(
        table.candidates(actions), list(SALES.key), "left"
    )
    return actions_with_values.select(
        *SALES.key, "action", *SALES.attributes, "source_lot"
    )


def reconcile_sales_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales feed, then reconcile the table against its archive, both with and without the last lot."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch_copy(spark, dataset)
    load(warehouse, SALES, dataset.feed(SALES))
    lots = archive.get_active_lots(warehouse, SALES)
    closing_sales = warehouse.sales
    archived = warehouse.audit(SALES).read_archived(lots)
    target = new_scratch_location(spark, "reconciliation")
    excluded_lots_by_scope = {"full": [], "gap": lots[-1:]}
    return archive.reconcile_sales(
        dataset.sales, archived, closing_sales, target, excluded_lots_by_scope
    ).months


def read_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lines of the sales files into raw fields, regardless of each file's column order."""
    audit = AuditTrail(new_scratch_location(spark, "audit"), SALES)
    return backlog.read_files(spark, Dataset(spark, data_dir).lines(SALES), audit)


def load_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales files and return each loaded sale with its source file and line number."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch_copy(spark, dataset)
    lineage = backlog.load_files(warehouse, SALES, dataset.lines(SALES)).origins
    table = warehouse.table(SALES)
    return table.read(table.partitions_of(lineage)).join(lineage, list(SALES.key))


def replay_orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four dimension feeds, then replay sales whose foreign keys were missing from the stored dimensions."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch_copy(spark, dataset)
    orphan_sales = materialize(orphans.find_orphans(dataset.feed(SALES), dataset))
    run_concurrently(
        spark,
        [
            partial(load, warehouse, spec, feed)
            for spec, feed in dataset.feeds(DIMENSIONS).items()
        ],
    )
    return orphans.replay_orphans(warehouse, orphan_sales)


def customer_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer value that the feed inserts or updates, per lot."""
    dataset = Dataset(spark, data_dir)
    return history.build_change_log(
        dataset.feed(CUSTOMERS), dataset.customers, CUSTOMERS
    )


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product dimension's SCD Type 2 history and read it back."""
    dataset = Dataset(spark, data_dir)
    location = new_scratch_location(spark, "history")
    return history.update_history(
        location, PRODUCTS, dataset.products, dataset.feed(PRODUCTS)
    ).read()


def sales_at_dated_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value incoming sales at the list price in effect on each sale date."""
    dataset = Dataset(spark, data_dir)
    return history.sales_at_dated_price(
        dataset.feed(SALES), dataset.feed(PRODUCTS), dataset
    )


def maintain_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stored sales, update the summary from the feed, and read it back."""
    dataset = Dataset(spark, data_dir)
    summary = MonthlySummary(Warehouse.scratch_copy(spark, dataset))
    summary.apply(dataset.feed(SALES))
    return summary.read()
