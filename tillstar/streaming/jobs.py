"""Jobs that run the streaming tables over recorded feeds in a directory of Parquet extracts.

Each job replays the feeds as a stream into the scratch directory, restarting the query between
batches. In production, pass the same classes a `read_feed_stream` and a dedicated directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.schema import CUSTOMERS, SALES, TableSpec
from tillstar.sources.dataset import Dataset
from tillstar.sources.scratch import new_scratch_location
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming.dashboards import DailyStoreRevenue, TrendingProducts
from tillstar.streaming.matching import SalesAwaitingCustomer
from tillstar.streaming.monitors import FeedQualityMonitor, StoreInactivityMonitor
from tillstar.streaming.replay import replay
from tillstar.streaming.upserts import StreamingUpsert


def _upsert_into_copy(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch_copy(spark, dataset, (spec, *spec.references))
    return replay(StreamingUpsert(warehouse, spec), dataset.feeds((spec,)))


def stream_sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales table after upserting its feed, keeping the latest arrival for each sale."""
    return _upsert_into_copy(spark, data_dir, SALES)


def stream_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer table after upserting its feed, keeping the latest record for each customer."""
    return _upsert_into_copy(spark, data_dir, CUSTOMERS)


def stream_daily_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals per store and day after streaming the entire feed."""
    dataset = Dataset(spark, data_dir)
    return replay(
        DailyStoreRevenue(new_scratch_location(spark, "revenue"), dataset),
        dataset.feeds((SALES,)),
    )


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by purchase count in each seven-day sliding window."""
    dataset = Dataset(spark, data_dir)
    return replay(
        TrendingProducts(new_scratch_location(spark, "trending"), dataset),
        dataset.feeds((SALES,)),
    )


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of invalid sales rows per arrival hour."""
    dataset = Dataset(spark, data_dir)
    return replay(
        FeedQualityMonitor(new_scratch_location(spark, "quality"), dataset),
        dataset.feeds((SALES,)),
    )


def stream_store_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods of more than 72 hours in which no data arrived from a store."""
    dataset = Dataset(spark, data_dir)
    return replay(
        StoreInactivityMonitor(new_scratch_location(spark, "silences"), dataset),
        dataset.feeds((SALES,)),
    )


def stream_sales_await_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales to unknown customers, and whether the customer record arrived within thirty days."""
    dataset = Dataset(spark, data_dir)
    return replay(
        SalesAwaitingCustomer(new_scratch_location(spark, "awaiting"), dataset),
        dataset.feeds((SALES, CUSTOMERS)),
    )
