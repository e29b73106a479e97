"""Data quality jobs over a directory of Parquet extracts. Output files are written to the scratch directory."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.screening import accepted_rows, validate_feed
from tillstar.plans.quality import duplicates, feeds, tables
from tillstar.schema import CALENDAR, DIMENSIONS, BATCH_COLUMN, SALES, TableSpec
from tillstar.session import run_concurrently
from tillstar.sources.audit import AuditTrail, new_run_id
from tillstar.sources.csv_feeds import check_headers, get_batch_ids
from tillstar.sources.dataset import Dataset, open_star_schema
from tillstar.sources.scratch import new_scratch_location
from tillstar.sources.tables import Table

log = logging.getLogger(__name__)


def _quarantine(data: Dataset, spec: TableSpec) -> DataFrame:
    audit = AuditTrail(new_scratch_location(data.spark, "audit"), spec)
    run_id = new_run_id()
    audit.quarantine(
        run_id, validate_feed(data.feed(spec), spec, data.known_keys(spec))
    )
    return audit.read_rejected(run_id)


def rejected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales that a load would reject to CSV, and read them back with their rejection reasons."""
    return _quarantine(Dataset(spark, data_dir), SALES)


def rejected_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected rows from the four dimension feeds to CSV, and list their raw keys and rejection reasons."""
    data = Dataset(spark, data_dir)
    rejected_dfs = run_concurrently(
        spark, [partial(_quarantine, data, spec) for spec in DIMENSIONS]
    )
    report_dfs = [
        df.selectExpr(
            f"'{spec.feed}' AS feed",
            BATCH_COLUMN,
            f"{spec.key[0]} AS raw_key",
            "reasons",
        )
        for spec, df in zip(DIMENSIONS, rejected_dfs)
    ]
    return reduce(DataFrame.unionByName, report_dfs)


def processed_sales_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each batch's accepted sales to CSV as they would be stored, and read them back with typed columns."""
    data = Dataset(spark, data_dir)
    feed = data.feed(SALES)
    audit = AuditTrail(new_scratch_location(spark, "audit"), SALES)
    run_id = new_run_id()
    audit.archive(
        run_id, accepted_rows(feed, SALES, data.known_keys(SALES)), get_batch_ids(feed)
    )
    return audit.read_processed(run_id)


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each sales file can be loaded, along with its missing and extra columns."""
    return check_headers(Dataset(spark, data_dir).lines(SALES), SALES)


def sales_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each sales batch by load outcome."""
    data = Dataset(spark, data_dir)
    return feeds.load_summary(data.feed(SALES), data)


def missing_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing dimension keys that block sales from loading."""
    data = Dataset(spark, data_dir)
    return feeds.missing_references(data.feed(SALES), data)


def duplicate_sales_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate sales keys within each batch and whether their values conflict."""
    return feeds.duplicate_sales_keys(Dataset(spark, data_dir).feed(SALES))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile invalid values by feed, batch and column."""
    return feeds.column_profile(Dataset(spark, data_dir).feeds())


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales arrival delays per store."""
    data = Dataset(spark, data_dir)
    return feeds.arrival_delay_stats(data.feed(SALES), data)


def audit_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues for every stored column. Tables with duplicate keys are logged as errors."""
    star = open_star_schema(spark, data_dir).snapshot()
    for table, duplicate_count in tables.count_repeated_keys(star).items():
        log.error("%s holds %d keys more than once", table, duplicate_count)
    return tables.audit_tables(star)


def repair_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a corrected, gap-free calendar, and read it back with each day's status."""
    repaired = tables.repair_calendar(open_star_schema(spark, data_dir).calendar)
    table = Table(
        new_scratch_location(spark, "calendar"), repaired.schema, CALENDAR.key
    )
    table.overwrite(repaired)
    return table.read()


def sales_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize corrections to earlier sales per store and batch."""
    data = Dataset(spark, data_dir)
    return feeds.sales_corrections(data.feed(SALES), data)


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List spelling variants of categories, regions and other labels, each with its most common spelling."""
    return duplicates.label_variants(open_star_schema(spark, data_dir))


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customer accounts that may belong to the same person."""
    return duplicates.duplicate_customers(open_star_schema(spark, data_dir).customers)
