"""Test reports, metrics and data quality checks against manually computed results on a small synthetic dataset."""

from datetime import date
from decimal import Decimal

import pytest

from tests import odd_tables
from tests.odd_tables import FEB, JAN, MINIMAL_TABLES, make_arrival_time, create_df
from tillstar import SALES, STORES, Dataset
from tillstar.cli import discover_jobs
from tillstar.plans.analysis import pricing, stores

JAN_6 = date(2021, 1, 6)
TABLES = {
    "dim_temps": [*MINIMAL_TABLES["dim_temps"], (JAN_6, 6, 1, "January", 2021, 1)],
    "dim_produits": [
        ("007", "Thé", "Épicerie", 2, "Ada"),
        ("7", "Savon", "Entretien", 5, "Bob"),
        ("8", "Thé", "Cave", 3, "Ada"),
        ("9", "Sel", "Épicerie", 1, "Ada"),
    ],
    "dim_clients": [
        *MINIMAL_TABLES["dim_clients"],
        (3, "ann ", 40, "PAU", "VIP"),
        (4, "Dan", 25, "Pau", "VIP"),
    ],
    "dim_magasins": [*MINIMAL_TABLES["dim_magasins"], ("S3", "Dax", "Sud", 50)],
    "fact_ventes": [
        (JAN, "007", 1, "S1", 2, 4),
        (JAN, "7", 1, "S1", 1, 6),
        (JAN_6, "8", 1, "S2", 3, 9),
        (FEB, "007", 1, "S2", 4, 7),
        (FEB, "7", 2, "S3", 5, 31),
    ],
    "raw_ventes": [
        ("2021-01-05", "007", "1", "S1", "5", "10", 1, make_arrival_time(0)),
        ("2021-01-05", "7", "1", "S1", "1", "5", 1, make_arrival_time(0)),
        ("2021-01-05", "007", "1", "S1", "5", "10", 2, make_arrival_time(1)),
        ("2021-03-05", "9", "2", "S1", "1", "1", 2, make_arrival_time(1)),
    ],
}
EXPECTED_REPORTS = {
    "top_product_months": [
        ("Savon", "February", 2021, 31),
        ("Thé", "January", 2021, 13),
        ("Thé", "February", 2021, 7),
        ("Savon", "January", 2021, 6),
    ],
    "customer_mix": [
        ("VIP", "Adultes (25-40)", 2),
        ("Particulier", "Seniors (40+)", 1),
        ("VIP", "Jeunes (<25)", 1),
    ],
    "revenue_by_region": [("Sud", 41), ("Nord", 16)],
    "category_seasonality": [
        *[("Entretien", "February", 5), ("Épicerie", "February", 4)],
        *[
            ("Cave", "January", 3),
            ("Épicerie", "January", 2),
            ("Entretien", "January", 1),
        ],
    ],
    "category_seasonality_calendar_order": [
        *[
            ("Cave", "January", 1, 3),
            ("Épicerie", "January", 1, 2),
            ("Entretien", "January", 1, 1),
        ],
        *[("Entretien", "February", 2, 5), ("Épicerie", "February", 2, 4)],
    ],
    "monthly_revenue": [(2021, "January", 19), (2021, "February", 38)],
    "purchases_by_category": [("Entretien", 2), ("Épicerie", 2), ("Cave", 1)],
    "revenue_by_day_of_month": [(5, 48), (6, 9)],
    "store_list_revenue": [("S3", 25), ("S2", 17), ("S1", 9)],
}
# Maps each job to a SQL fragment selecting the output to check, and the expected rows in any order.
EXPECTED_METRICS = {
    "sales_by_grain": (
        "time_grain, period_start, revenue, units FROM {rows} WHERE categorie = 'Épicerie' AND NOT by_store",
        [
            *[("day", JAN, 4, 2), ("day", FEB, 7, 4), ("all", None, 11, 6)],
            *[("month", date(2021, 1, 1), 4, 2), ("month", date(2021, 2, 1), 7, 4)],
        ],
    ),
    "purchase_frequency": ("* FROM {rows}", [(1, 3, 2, 1.5), (2, 1, 1, 1)]),
    "average_basket": (
        "grain, baskets, avg_basket FROM {rows}",
        [
            *[
                ("all", 4, 14.25),
                ("customer", 3, 26 / 3),
                ("customer", 1, 31),
                ("month", 2, 9.5),
                ("month", 2, 19),
            ],
            *[("store", 1, 10), ("store", 2, 8), ("store", 1, 31)],
        ],
    ),
    "revenue_growth": (
        "* FROM {rows}",
        [(2021, 1, 19, None, None), (2021, 2, 38, 1, None)],
    ),
    "product_performance": (
        "side, side_rank, produit_id, revenue FROM {rows} WHERE side_rank <= 2",
        [
            ("best", 1, "7", 37),
            ("best", 2, "007", 11),
            ("worst", 1, "9", 0),
            ("worst", 2, "8", 9),
        ],
    ),
    "store_performance": (
        "* FROM {rows}",
        [("S3", 31, 1), ("S2", 16, 2), ("S1", 10, 3)],
    ),
    "sales_corrections": ("* FROM {rows}", [("S1", 1, 2, 3, 6, 1, JAN)]),
    "label_variants": ("* FROM {rows}", [("dim_clients", "ville", "PAU", "Pau", 1)]),
    "duplicate_customers": (
        "* FROM {rows}",
        [(1, "Ann", "Pau", 1, 2, False), (3, "ann ", "PAU", 1, 2, False)],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("by_hand"), TABLES)


def create_tea_sales_df(spark, *measures: tuple[int, str]):
    rows = [
        (JAN, "007", customer, "S1", units, Decimal(amount))
        for customer, (units, amount) in enumerate(measures)
    ]
    return create_df(spark, rows, SALES.schema)


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_reports(spark, folder, name):
    assert discover_jobs()[name](spark, folder).collect() == [
        (row_number, *row) for row_number, row in enumerate(EXPECTED_REPORTS[name], 1)
    ]


@pytest.mark.parametrize("name", EXPECTED_METRICS)
def test_metrics(spark, folder, name):
    sql_fragment, expected = EXPECTED_METRICS[name]
    actual = spark.sql(
        f"SELECT {sql_fragment}", rows=discover_jobs()[name](spark, folder)
    ).collect()
    assert len(actual) == len(expected) and set(actual) == set(expected)


def test_suspect_amounts_corrects_misplaced_decimal_point(spark):
    sales_df = create_tea_sales_df(
        spark, (1, "2"), (3, "6"), (2, "4"), (1, "9"), (2, "42"), (5, "0.95")
    )
    suspect_df = pricing.suspect_amounts(sales_df).select(
        "client_id", "usual_unit_price", "likely_montant"
    )
    assert sorted(suspect_df.collect()) == [
        (4, 2, Decimal("4.20")),
        (5, 2, Decimal("9.50")),
    ]


def test_markdown_uplift_is_50_percent_when_half_price_triples_units(spark, folder):
    sales_df = create_tea_sales_df(spark, (1, "2"), (3, "6"), (6, "6"))
    uplift_df = pricing.markdown_uplift(sales_df, Dataset(spark, folder).products)
    assert uplift_df.collect() == [("Épicerie", 50, 1, 6, 6, 2, 0.5)]


def test_assortment_gaps_finds_product_sold_by_other_stores_in_region(spark):
    store_sales = [
        ("A", "tea", 10),
        ("A", "soap", 30),
        ("B", "tea", 10),
        ("B", "soap", 30),
        ("C", "soap", 200),
    ]
    rows = [
        (JAN, product, 1, store, 1, amount) for store, product, amount in store_sales
    ]
    rows.append((date(2020, 1, 6), "tea", 1, "C", 1, 1))
    stores_df = create_df(
        spark, [(store, None, "Sud", None) for store in "ABC"], STORES.schema
    )
    assert stores.assortment_gaps(
        create_df(spark, rows, SALES.schema), stores_df
    ).collect() == [("C", "tea", "Sud", 2, 3, 50)]
