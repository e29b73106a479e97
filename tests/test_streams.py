"""Tests that streaming results do not depend on arrival order, micro-batch boundaries or crashes."""

from collections.abc import Iterable
from itertools import count, product

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_matches_sql, connect
from tests.odd_tables import make_arrival_time, create_df
from tillstar import CUSTOMERS, SALES, Warehouse
from tillstar.plans.loading.load import load
from tillstar.plans.quality.sql import with_feeds
from tillstar.sources.files import Location
from tillstar.sources.tables import Table
from tillstar.streaming import sql
from tillstar.streaming.dashboards import DailyStoreRevenue, TrendingProducts
from tillstar.streaming.live import feed_schema, read_feed_stream
from tillstar.streaming.matching import SalesAwaitingCustomer
from tillstar.streaming.monitors import FeedQualityMonitor, StoreInactivityMonitor
from tillstar.streaming.upserts import StreamingUpsert


def ingest_feeds(live_table, feeds: dict) -> None:
    """Append rows to each feed's input directory and run the stream until all available data is processed."""
    streams = []
    for spec, feed_df in feeds.items():
        inbox = (live_table.folder / "inbox" / spec.feed).uri
        if feed_df is not None:
            feed_df.write.mode("append").parquet(inbox)
        streams.append(read_feed_stream(live_table.folder.spark, inbox, spec))
    live_table.start(*streams).awaitTermination()


def ingest_out_of_order_with_crash(live_table, feeds: dict, monkeypatch) -> None:
    """Ingest two out-of-order micro-batches, crash the second right after its first table commit, then restart."""
    original_publish = Table._publish

    def publish_then_crash(*args) -> None:
        original_publish(*args)
        raise OSError("power cut")

    ingest_feeds(
        live_table,
        {
            spec: feed_df.filter("pmod(hash(*), 2) = 0")
            for spec, feed_df in feeds.items()
        },
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Table, "_publish", publish_then_crash)
        ingest_feeds(
            live_table,
            {
                spec: feed_df.filter("pmod(hash(*), 2) = 1")
                for spec, feed_df in feeds.items()
            },
        )
    ingest_feeds(live_table, dict.fromkeys(feeds))


@pytest.mark.parametrize(
    ("kind", "specs", "statement"),
    [
        pytest.param(
            DailyStoreRevenue, (SALES,), sql.STREAM_DAILY_STORE_REVENUE, id="revenue"
        ),
        pytest.param(
            TrendingProducts, (SALES,), sql.STREAM_TRENDING_PRODUCTS, id="trending"
        ),
        pytest.param(
            FeedQualityMonitor, (SALES,), sql.STREAM_FEED_QUALITY, id="quality"
        ),
        pytest.param(
            StoreInactivityMonitor, (SALES,), sql.STREAM_STORE_SILENCES, id="silences"
        ),
        pytest.param(
            SalesAwaitingCustomer,
            (SALES, CUSTOMERS),
            sql.STREAM_SALES_AWAIT_CUSTOMER,
            id="awaiting",
        ),
    ],
)
def test_live_tables_match_reference_sql(
    spark, odd, odd_dir, tmp_path, monkeypatch, kind, specs, statement
):
    live_table = kind(Location(spark, tmp_path), odd)
    ingest_out_of_order_with_crash(live_table, odd.feeds(specs), monkeypatch)
    assert_matches_sql(live_table.read(), statement, odd_dir)


@pytest.mark.parametrize(
    ("spec", "statement"),
    [
        pytest.param(SALES, sql.STREAM_SALES_UPSERT, id="sales"),
        pytest.param(CUSTOMERS, sql.STREAM_CUSTOMER_UPSERT, id="customers"),
    ],
)
def test_upserted_and_quarantined_rows_match_reference_sql(
    spark, odd, odd_dir, monkeypatch, spec, statement
):
    warehouse = Warehouse.scratch_copy(spark, odd, (spec, *spec.references))
    ingest_out_of_order_with_crash(
        StreamingUpsert(warehouse, spec), odd.feeds((spec,)), monkeypatch
    )
    assert_matches_sql(warehouse.read(spec), statement, odd_dir)
    with connect(odd_dir) as connection:
        rejected_sql = f"{with_feeds(spec.feed)} SELECT lot, reasons FROM triaged_{spec.feed} WHERE reasons != 'duplicate'"
        expected = sorted(connection.sql(rejected_sql).fetchall())
    assert (
        sorted(
            (row.lot, row.reasons)
            for row in warehouse.audit(spec).read_rejected().collect()
        )
        == expected
    )


@pytest.mark.parametrize(
    ("kind", "specs", "most_folders"),
    [
        pytest.param(
            lambda _, warehouse: StreamingUpsert(warehouse, SALES),
            (SALES,),
            1,
            id="sales",
        ),
        pytest.param(
            lambda _, warehouse: StreamingUpsert(warehouse, CUSTOMERS),
            (CUSTOMERS,),
            1,
            id="customers",
        ),
        pytest.param(DailyStoreRevenue, (SALES,), 2, id="revenue"),
        pytest.param(TrendingProducts, (SALES,), 8, id="trending"),
        pytest.param(StoreInactivityMonitor, (SALES,), 2, id="silences"),
        pytest.param(SalesAwaitingCustomer, (SALES, CUSTOMERS), 2, id="awaiting"),
    ],
)
def test_micro_batch_writes_only_affected_partitions(
    spark, warehouse, tmp_path, kind, specs, most_folders
):
    live_table = kind(Location(spark, tmp_path / "live"), warehouse)
    batch_ids = count()

    def apply_and_count_written_partitions(
        sale_keys: list[tuple], customer_ids: Iterable
    ) -> int:
        batch_id = next(batch_ids)
        existing_dirs = set(tmp_path.rglob("write=*/*=*"))
        customer_rows = [(str(key), "Eve", "30", None, "VIP") for key in customer_ids]
        rows_by_spec = {
            SALES: [(*key, "1", "1") for key in sale_keys],
            CUSTOMERS: customer_rows,
        }
        feeds = (
            create_df(
                spark,
                [
                    (*row, 1, make_arrival_time(100 * batch_id))
                    for row in rows_by_spec[spec]
                ],
                feed_schema(spec),
            )
            for spec in specs
        )
        live_table.apply(live_table.prepare(*feeds), batch_id)
        return len(set(tmp_path.rglob("write=*/*=*")) - existing_dirs)

    days = ["2021-01-05", "2021-02-05", "2021-03-05"]
    apply_and_count_written_partitions(
        list(product(days, "7", "123456", ["S1", "S2"])), range(7, 40)
    )
    assert (
        1
        <= apply_and_count_written_partitions([("2021-02-05", "007", "1", "S1")], [3])
        <= most_folders
    )
    assert (
        apply_and_count_written_partitions([("never", "7", "1", "junk")], ["nobody"])
        == 0
    )


def test_late_row_splits_or_removes_inactivity_gap(spark, tiny, tmp_path):
    monitor = StoreInactivityMonitor(Location(spark, tmp_path), tiny)

    def ingest_and_get_gap_hours(*arrival_hours: float) -> list[int]:
        events = [
            (None, None, None, " S1", None, None, 1, make_arrival_time(hour))
            for hour in arrival_hours
        ]
        ingest_feeds(monitor, {SALES: create_df(spark, events, feed_schema(SALES))})
        durations_df = monitor.read().selectExpr(
            "timestampdiff(HOUR, silent_from, resumed_at)"
        )
        return sorted(row[0] for row in durations_df.collect())

    assert ingest_and_get_gap_hours(0, 200, 344) == [144, 200]
    assert ingest_and_get_gap_hours(80, 272) == [80, 120]


def test_unmatched_sale_is_matched_when_customer_arrives_in_time(spark, tiny, tmp_path):
    live_table = SalesAwaitingCustomer(Location(spark, tmp_path), tiny)
    sale_rows = [
        ("2021-01-05", "7", customer_id, "S1", "1", "1", 1, make_arrival_time(0))
        for customer_id in "1345"
    ]
    customer_rows = [
        (key, "Eve", "30", None, "VIP", 1, make_arrival_time(hours))
        for key, hours in {"3": 0, "4": 720, "5": 720.001}.items()
    ]

    ingest_feeds(
        live_table,
        {
            SALES: create_df(spark, sale_rows, feed_schema(SALES)),
            CUSTOMERS: create_df(spark, [], feed_schema(CUSTOMERS)),
        },
    )
    assert live_table.unmatched().count() == 3
    ingest_feeds(
        live_table,
        {
            SALES: None,
            CUSTOMERS: create_df(spark, customer_rows, feed_schema(CUSTOMERS)),
        },
    )
    assert {row.client_id: row.status for row in live_table.read().collect()} == {
        3: "ready",
        4: "waited",
        5: "unmatched",
    }
    assert [row.client_id for row in live_table.unmatched().collect()] == [5]


def test_running_stream_picks_up_newly_loaded_customers(spark, warehouse, tmp_path):
    inbox = str(tmp_path / "inbox")
    sale_df = create_df(
        spark,
        [("2021-03-05", "7", "3", "S1", "1", "1", 1, make_arrival_time(0))],
        feed_schema(SALES),
    )
    sale_df.write.parquet(inbox)
    query = StreamingUpsert(warehouse, SALES).start(
        read_feed_stream(spark, inbox, SALES), every="1 second"
    )
    try:
        query.processAllAvailable()
        assert warehouse.sales.count() == 2
        load(
            warehouse,
            CUSTOMERS,
            create_df(
                spark,
                [("3", "Eve", "30", None, "VIP", 1, make_arrival_time(0))],
                feed_schema(CUSTOMERS),
            ),
        )
        sale_df.write.mode("append").parquet(inbox)
        query.processAllAvailable()
    finally:
        query.stop()
    assert warehouse.sales.count() == 3
