"""Tests that sketch and sample estimates stay within their error bounds of the exact results."""

import math

import pytest

from tests.comparison import connect
from tillstar.plans.analysis import estimates, jobs
from tillstar.plans.reporting.sql import BASKETS, MONTH
from tillstar.schema import VISIT_KEY
from tillstar.sources.files import Location


@pytest.fixture(params=["odd", "sample"])
def folder(request, odd_dir, samples) -> str:
    return odd_dir if request.param == "odd" else str(samples / "sf0.01")


def run_reference_query(folder: str, sql: str) -> list[tuple]:
    with connect(folder) as connection:
        return connection.sql(sql).fetchall()


def test_approx_distinct_customers_within_error_bounds(spark, folder):
    expected = run_reference_query(
        folder,
        f"""SELECT magasin_id, m, count(*), count(DISTINCT client_id)
            FROM (SELECT *, {MONTH} AS m FROM fact_ventes) GROUP BY CUBE (magasin_id, m)""",
    )
    actual = {
        (row.magasin_id, row.month_start): row
        for row in jobs.approx_distinct_customers(spark, folder).collect()
    }
    assert len(actual) == len(expected)
    for store, month, sales_rows, customer_count in expected:
        row = actual[store, month]
        assert row.grain == (
            "_".join(name for name, key in [("store", store), ("month", month)] if key)
            or "all"
        )
        assert row.sales_rows == sales_rows
        assert abs(row.est_customers - customer_count) <= max(2, 0.03 * customer_count)


def test_approx_basket_quantiles_within_error_bounds(spark, folder):
    values_by_store = dict(
        run_reference_query(
            folder, f"SELECT magasin_id, list(montant) FROM {BASKETS} GROUP BY ALL"
        )
    )
    actual = jobs.approx_basket_quantiles(spark, folder).collect()
    assert sorted((row.magasin_id, row.pct) for row in actual) == sorted(
        (s, p) for s in values_by_store for p in (50, 90, 99)
    )
    for row in actual:
        basket_values = values_by_store[row.magasin_id]
        assert row.baskets == len(basket_values) and row.est_value in basket_values
        assert 100 * sum(value < row.est_value for value in basket_values) <= len(
            basket_values
        ) * (row.pct + 1)
        assert 100 * sum(value <= row.est_value for value in basket_values) >= len(
            basket_values
        ) * (row.pct - 1)


def test_approx_frequent_products_within_error_bounds(spark, folder):
    expected = run_reference_query(
        folder,
        """SELECT year(date_id) AS y, produit_id, count(*), sum(count(*)) OVER (PARTITION BY y)
           FROM fact_ventes GROUP BY 1, 2""",
    )
    actual = {
        (row.annee, row.produit_id): row
        for row in jobs.approx_frequent_products(spark, folder).collect()
    }
    for year, product, count, year_rows in expected:
        if row := actual.get((year, product)):
            assert row.year_rows == year_rows and count >= 0.004 * year_rows
            assert abs(row.est_rows - count) <= 0.001 * year_rows
        else:
            assert count < 0.005 * year_rows


def test_sampled_revenue_estimate_within_error_bounds(spark, folder):
    expected = run_reference_query(
        folder,
        f"SELECT year(date_id), count(*), sum(montant), sum(montant::DOUBLE ^ 2) FROM {BASKETS} GROUP BY 1",
    )
    actual = {row.annee: row for row in jobs.sample_visits(spark, folder).collect()}
    assert len(actual) == len(expected)
    for year, visit_count, revenue, sum_of_squares in expected:
        assert actual[year].visits == visit_count
        assert abs(
            actual[year].sampled_visits - visit_count / 10
        ) <= 1 + 1.5 * math.sqrt(visit_count)
        assert abs(actual[year].est_revenue - revenue) <= 15 * math.sqrt(sum_of_squares)


def test_sample_contains_complete_visits_and_is_independent_of_row_order(
    spark, odd, tmp_path
):
    target = Location(spark, tmp_path)
    sample_df = estimates.write_visit_sample(odd.sales, target).read()
    shuffled_df = estimates.write_visit_sample(
        odd.sales.repartition(5, "montant"), target
    ).read()
    complete_visits_df = odd.sales.join(sample_df, list(VISIT_KEY), "left_semi").select(
        sample_df.columns
    )
    assert (
        sorted(sample_df.collect())
        == sorted(shuffled_df.collect())
        == sorted(complete_visits_df.collect())
        != []
    )


def test_frequent_products_when_cardinality_exceeds_sketch_size(spark):
    product_expr = "CASE WHEN id % 100 = 0 THEN 'often' WHEN id % 400 = 1 THEN 'seldom' ELSE string(id) END AS produit_id"
    sales_df = spark.range(0, 400_000, numPartitions=4).selectExpr(
        "DATE '2021-01-05' AS date_id", product_expr
    )
    ((year, product_id, year_rows, estimate),) = estimates.frequent_products(
        sales_df
    ).collect()
    assert (year, product_id, year_rows) == (2021, "often", 400_000) and abs(
        estimate - 4000
    ) <= 400
