"""Tests for the shuffle and I/O volume of loads, exports and streams whose inputs are too large to broadcast."""

import uuid
from collections import Counter
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter

from tillstar import Warehouse
from tillstar.operators.screening import validate_feed
from tillstar.plans.loading.archive import reconcile_sales, retract_lot
from tillstar.plans.loading.load import load
from tillstar.plans.reporting.publishing import export_wide_sales, publish_reports
from tillstar.schema import CUSTOMERS, SALES, TABLES
from tillstar.sources.audit import ArchivedBatch
from tillstar.sources.files import Location
from tillstar.sources.published import PublishedStarSchema
from tillstar.sources.scratch import materialize
from tillstar.sources.star import Snapshot
from tillstar.streaming.dashboards import TrendingProducts
from tillstar.streaming.replay import replay
from tillstar.streaming.upserts import StreamingUpsert

STORED_ROW_COUNT = 20_000
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextmanager
def traffic(spark):
    """Yield a Counter that is populated on exit with the stage metrics of the jobs run in the block.

    Row counts: `read`, `wrote` and `shuffled`. Byte counts: `bytes` (shuffle writes) and `fetched` (results sent to the driver).
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    for stage in map(
        status_store.lastStageAttempt, filter(tracker.getStageInfo, stage_ids)
    ):
        metrics.update(
            shuffled=stage.shuffleWriteRecords(),
            wrote=stage.outputRecords(),
            bytes=stage.shuffleWriteBytes(),
        )
        metrics.update(fetched=stage.resultSize(), read=stage.inputRecords())


@pytest.fixture
def sales(spark, tiny):
    """The two sales from the `tiny` dataset, replicated across many customers."""
    customers_df = spark.range(STORED_ROW_COUNT // 2).toDF("client_id")
    return materialize(
        tiny.sales.drop("client_id").crossJoin(customers_df).select(SALES.columns)
    )


def test_reconcile_writes_no_rows_for_matching_keys(spark, sales, tmp_path):
    archived_df = sales.filter("client_id = 1").selectExpr(
        "*", "1 AS lot", "'first' AS run"
    )
    with traffic(spark) as metrics:
        result = reconcile_sales(
            sales,
            archived_df,
            sales.filter("client_id != 5"),
            Location(spark, tmp_path / "findings"),
        )
    assert [(row.client_id, row.found) for row in result.mismatches.collect()] == [
        (5, None)
    ] * 2
    assert (
        result.months.select(
            "opening_rows", "replaced_rows", "mismatched_keys"
        ).collect()
        == [(10_000, 1, 1)] * 2
    )
    assert 0 < metrics["wrote"] < 20


def test_reconcile_avoids_sort_aggregate_with_duplicate_or_null_keys(
    spark, tmp_path, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    def create_sales_df(*rows):
        df = spark.createDataFrame(
            rows, "client_id long, quantite int, amount int, lot int, run string"
        )
        key_exprs = (
            "DATE'2021-03-04' AS date_id",
            "'P' AS produit_id",
            "'M' AS magasin_id",
        )
        return df.selectExpr(
            "*", *key_exprs, "CAST(amount AS decimal(12, 2)) AS montant"
        )

    opening_df = create_sales_df(
        (1, 1, 10, 0, ""),
        (1, 1, 10, 0, ""),
        (None, None, None, 0, ""),
        (2, 2, 5, 0, ""),
        (3, 1, 7, 0, ""),
    )
    archived_df = create_sales_df(
        (1, 9, 90, 1, "c"), (1, None, 30, 2, "b"), (1, 4, 40, 2, "a")
    )
    duplicate_key_rows = [
        (2, 1, 99, 0, ""),
        (2, 2, None, 0, ""),
        (2, 2, 6, 0, ""),
        (2, None, 100, 0, ""),
    ]
    closing_df = create_sales_df(
        (1, None, 30, 0, ""),
        (None, None, None, 0, ""),
        (4, None, None, 0, ""),
        *duplicate_key_rows,
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    result = reconcile_sales(
        opening_df, archived_df, closing_df, Location(spark, tmp_path / "findings")
    )
    mismatches = sorted(
        result.mismatches.select("client_id", "expected", "found").collect()
    )
    assert mismatches == [
        (2, (2, 5), (2, 6)),
        (3, (1, 7), None),
        (4, None, (None, None)),
    ]
    assert result.months.drop("month_start").collect() == [
        (5, 32, 3, 160, 4, 150, 4, 36, 3)
    ]
    assert plans and "SortAggregate" not in "".join(plans)


def test_reconcile_scans_each_input_at_most_twice(spark, sales, tmp_path):
    archived_df = materialize(
        sales.filter("client_id = 1").selectExpr("*", "1 AS lot", "'first' AS run")
    )
    with traffic(spark) as unscoped_metrics:
        reconcile_sales(sales, archived_df, sales, Location(spark, tmp_path / "alone"))
    assert 0 < unscoped_metrics["read"] < 4.1 * STORED_ROW_COUNT

    scopes = {"full": [], "gap": [ArchivedBatch(1, "first")]}
    with traffic(spark) as scoped_metrics:
        reconcile_sales(
            sales, archived_df, sales, Location(spark, tmp_path / "together"), scopes
        )
    assert (
        0 < scoped_metrics["read"] < 4.1 * STORED_ROW_COUNT
        and scoped_metrics["shuffled"] < 2.1 * STORED_ROW_COUNT
    )


def test_each_reconcile_scope_excludes_its_lots_from_archive(spark, tmp_path):
    def create_sales_df(*rows):
        df = spark.createDataFrame(
            rows, "client_id long, month int, quantite int, lot int, run string"
        )
        key_exprs = (
            "make_date(2021, month, 4) AS date_id",
            "'P' AS produit_id",
            "'M' AS magasin_id",
        )
        return materialize(
            df.selectExpr(
                "*", *key_exprs, "CAST(10 * quantite AS decimal(12, 2)) AS montant"
            )
        )

    opening_df = create_sales_df(
        (1, 3, 1, 0, ""), (1, 3, 1, 0, ""), (None, 3, None, 0, ""), (2, None, 2, 0, "")
    )
    # The only May sale is missing from the table, so a scope that excludes its lot has no row for May.
    archived_df = create_sales_df(
        (1, 3, 9, 1, "c"),
        (1, 3, None, 2, "b"),
        (1, 3, 4, 2, "a"),
        (5, 5, 1, 2, "b"),
        (6, 3, 1, 2, "b"),
    )
    closing_df = create_sales_df(
        (1, 3, None, 0, ""), (None, 3, None, 0, ""), (6, 3, 1, 0, ""), (6, 3, 1, 0, "")
    )
    scopes = {
        "gap": [ArchivedBatch(2, "b"), ArchivedBatch(3, "without rows")],
        "no archive": [
            ArchivedBatch(1, "c"),
            ArchivedBatch(2, "a"),
            ArchivedBatch(2, "b"),
        ],
    }
    result = reconcile_sales(
        opening_df,
        archived_df,
        closing_df,
        Location(spark, tmp_path / "together"),
        scopes,
    )
    for scope, remaining_df in {
        "gap": archived_df.filter("run != 'b'"),
        "no archive": archived_df.limit(0),
    }.items():
        expected = reconcile_sales(
            opening_df, remaining_df, closing_df, Location(spark, tmp_path / scope)
        )
        for actual_df, expected_df in (
            (result.months, expected.months),
            (result.mismatches, expected.mismatches),
        ):
            assert Counter(
                actual_df.filter(actual_df.scope == scope).drop("scope").collect()
            ) == Counter(expected_df.collect())
    mismatches = sorted(result.mismatches.select("scope", "client_id").collect())
    assert mismatches == [
        (scope, customer_id) for scope in scopes for customer_id in (1, 2, 6)
    ]

    empty_result = reconcile_sales(
        create_sales_df(),
        create_sales_df(),
        create_sales_df(),
        Location(spark, tmp_path / "empty"),
        scopes,
    )
    assert empty_result.months.isEmpty() and empty_result.mismatches.isEmpty()


@pytest.fixture
def star(tiny, sales) -> Snapshot:
    return Snapshot({spec: tiny.read(spec) for spec in TABLES} | {SALES: sales})


@pytest.fixture
def large(spark, star, tmp_path) -> Warehouse:
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    warehouse.create(star)
    return warehouse


def to_feed_df(sales):
    key_exprs = (f"string({name}) AS {name}" for name in SALES.key)
    return sales.selectExpr(
        *key_exprs,
        "'77' AS quantite",
        "'1' AS montant",
        "1 AS lot",
        "timestamp(0) AS recu_le",
    )


def test_retracting_small_lot_does_not_shuffle_table(spark, settings, sales, large):
    load(large, SALES, to_feed_df(sales.filter("client_id = 1")))
    with settings(NO_BROADCAST_CONF), traffic(spark) as metrics:
        actions_df = retract_lot(large, SALES, sales, 1)
    assert [row.action for row in actions_df.collect()] == ["restored"] * 2
    assert (
        sorted(large.sales.collect()) == sorted(sales.collect())
        and 0 < metrics["shuffled"] < STORED_ROW_COUNT / 10
    )


def test_publishing_sales_partitioned_by_day_does_not_shuffle(
    spark, settings, sales, large, tmp_path
):
    published = PublishedStarSchema(Location(spark, tmp_path / "tables"))
    with settings(NO_BROADCAST_CONF), traffic(spark) as metrics:
        published.replace_with(large)
    assert sorted(published.sales.collect()) == sorted(sales.collect())
    assert metrics["wrote"] > STORED_ROW_COUNT and metrics["shuffled"] == 0


def test_published_reports_share_two_sales_scans(spark, star, tmp_path):
    with traffic(spark) as metrics:
        version_dir = publish_reports(star, Location(spark, tmp_path / "reports"))
    assert (
        len(version_dir.names()) == 7 and 0 < metrics["read"] < 2.1 * STORED_ROW_COUNT
    )


def test_micro_batch_writes_each_window_count_once(spark, settings, tiny, tmp_path):
    trending = TrendingProducts(Location(spark, tmp_path / "trending"), tiny, days=20)
    with settings(NO_BROADCAST_CONF), traffic(spark) as metrics:
        trending.apply(to_feed_df(tiny.sales), 0)
    assert [row.purchases for row in trending.read().collect()] == [1] * 40
    assert 40 < metrics["wrote"] < 80


def test_validation_does_not_write_feed_twice_for_a_few_duplicate_keys(
    spark, settings, sales
):
    feed_df = to_feed_df(sales.union(sales.filter("client_id < 50")))
    with settings(NO_BROADCAST_CONF), traffic(spark) as metrics:
        verdict_counts = dict(
            validate_feed(feed_df, SALES, {}).groupBy("verdict").count().collect()
        )
    assert (
        verdict_counts == {"valid": STORED_ROW_COUNT - 100, "duplicated": 200}
        and STORED_ROW_COUNT < metrics["wrote"] < 1.1 * STORED_ROW_COUNT
    )


def test_export_does_not_shuffle_broadcast_attributes(spark, tiny, sales, tmp_path):
    city_expr = "concat(sha2(string(id), 512), sha2(string(-id), 384)) AS ville"
    customers_df = spark.range(STORED_ROW_COUNT // 2).selectExpr(
        "id AS client_id", "30 AS age", city_expr, "'VIP' AS categorie_client"
    )
    star = Snapshot(
        {spec: tiny.read(spec) for spec in TABLES}
        | {SALES: sales, CUSTOMERS: materialize(customers_df)}
    )
    with traffic(spark) as metrics:
        exported_df = export_wide_sales(star, Location(spark, tmp_path / "export"))
    assert (
        exported_df.count() == STORED_ROW_COUNT
        and 0 < metrics["bytes"] < 40 * STORED_ROW_COUNT
    )


@pytest.mark.parametrize("corrected", [2, 3000])
def test_streaming_upsert_shuffles_only_stored_rows_it_may_update(
    spark, settings, sales, large, corrected
):
    stream = StreamingUpsert(large, SALES)
    updates_df = sales.filter(f"client_id < {corrected // 2}").selectExpr(
        *SALES.key, "77 AS quantite", "montant"
    )
    with settings(NO_BROADCAST_CONF), traffic(spark) as metrics:
        stream.table.upsert_greatest(
            updates_df.selectExpr("*", "timestamp(0) AS recu_le"), ["recu_le"]
        )
    assert sorted(large.sales.collect()) == sorted(
        sales.filter(f"client_id >= {corrected // 2}").union(updates_df).collect()
    )
    assert 0 < metrics["shuffled"] < 8 * corrected + STORED_ROW_COUNT / 10


def test_replay_splits_single_file_batch_across_partitions(
    spark, sales, large, monkeypatch
):
    stream = StreamingUpsert(large, SALES)
    partition_sizes = []

    def record_partition_sizes(batch_df, batch_id):
        counts_df = (
            batch_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        partition_sizes.extend(row_count for _, row_count in counts_df.collect())

    monkeypatch.setattr(stream, "apply", record_partition_sizes)
    replay(
        stream,
        {SALES: materialize(to_feed_df(sales.crossJoin(spark.range(15))).coalesce(1))},
        batches=1,
    )
    assert (
        sum(partition_sizes) == 15 * STORED_ROW_COUNT
        and max(partition_sizes) <= 10 * STORED_ROW_COUNT
    )
