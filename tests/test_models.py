"""Tests that the models beat simple baselines on held-out sales, avoid data leakage, and handle edge cases."""

from datetime import date
from decimal import Decimal
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import odd_tables
from tillstar import Dataset
from tillstar.plans.models import campaigns, stock


@pytest.fixture(scope="module")
def folder(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def data(spark, folder) -> Dataset:
    return Dataset(spark, folder)


@pytest.fixture(scope="module")
def sales(folder) -> pd.DataFrame:
    sales_pdf = pd.read_parquet(f"{folder}/fact_ventes.parquet")
    dates = pd.to_datetime(sales_pdf.date_id)
    return sales_pdf.assign(
        days_ago=(dates.max() - dates).dt.days, month=dates.dt.to_period("M")
    )


def compute_roc_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    n_positive = is_positive.sum()
    return (scores.rank()[is_positive].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (~is_positive).sum()
    )


def assert_offers_match_brute_force(offers, purchases, customers, products):
    customers = customers.toPandas()
    products = products.toPandas()
    scores = (
        np.stack(customers.features).astype(float)
        @ np.stack(products.features).astype(float).T
    )
    pairs = pd.MultiIndex.from_product([customers.client_id, products.produit_id])
    not_purchased = ~pairs.isin(
        [tuple(row) for row in purchases.select(*pairs.names).collect()]
    )
    ranked = pd.DataFrame({"score": scores.ravel().round(6)}, pairs)[
        not_purchased
    ].reset_index()
    ranked = ranked.sort_values(
        ["client_id", "score", "produit_id"], ascending=[True, False, True]
    )
    expected = ranked.assign(
        offer_rank=ranked.groupby("client_id").cumcount() + 1
    ).query("offer_rank <= 10")
    actual = offers.toPandas().sort_values(["client_id", "offer_rank"])
    columns = ["client_id", "offer_rank", "produit_id"]
    assert np.array_equal(actual[columns], expected[columns])
    assert list(actual.score) == pytest.approx(list(expected.score), abs=1e-6)


def test_planned_orders_cost_less_than_prior_year_and_zero_stock_baselines(data, sales):
    costs = stock.StockCosts(holding=0.10, shelf=0)
    holdout_start = sales.month.max() - 2
    train_df = data.sales.where(F.col("date_id") < holdout_start.start_time.date())
    plan = stock.plan_orders(
        train_df, data.products, data.stores, costs, seasons=1
    ).toPandas()
    orders = plan.set_index(["magasin_id", "produit_id"]).order_units

    def get_units_sold(start_month: pd.Period) -> pd.Series:
        season_sales = sales[sales.month.between(start_month, start_month + 2)]
        return (
            season_sales.groupby(["magasin_id", "produit_id"])
            .quantite.sum()
            .reindex(orders.index, fill_value=0)
        )

    def compute_cost(order_units) -> float:
        shortfall = get_units_sold(holdout_start) - order_units
        return (
            costs.lost_sale * shortfall.clip(lower=0).sum()
            - costs.holding * shortfall.clip(upper=0).sum()
        )

    assert set(plan.season_start) == {holdout_start.start_time.date()}
    assert compute_cost(orders) < min(
        compute_cost(get_units_sold(holdout_start - 12)), compute_cost(0)
    )


def test_higher_holding_cost_never_increases_order_quantity(odd):
    key_columns = ["magasin_id", "produit_id", "season_start"]
    low_cost_plan, high_cost_plan = (
        stock.plan_orders(
            odd.sales, odd.products, odd.stores, stock.StockCosts(holding=holding_cost)
        )
        .toPandas()
        .set_index(key_columns)
        .sort_index()
        for holding_cost in (0.01, 0.4)
    )
    assert (
        high_cost_plan.order_units <= low_cost_plan.order_units
    ).all() and high_cost_plan.order_units.sum() < low_cost_plan.order_units.sum()
    assert (
        (
            low_cost_plan[
                ["order_units", "expected_lost_units", "expected_leftover_units"]
            ]
            >= -1e-9
        )
        .all()
        .all()
    )


def test_every_store_product_pair_with_sales_has_order_or_skip_reason(odd):
    plan = stock.plan_orders(odd.sales, odd.products, odd.stores, seasons=1).toPandas()
    pairs = odd.sales.select("magasin_id", "produit_id").distinct().collect()
    assert sorted(zip(plan.magasin_id, plan.produit_id)) == sorted(map(tuple, pairs))
    assert list(plan.reason.isna()) == list(plan.order_units > 0)
    assert set(plan.reason) == {
        None,
        "idle store",
        "too little demand",
        "unlisted product",
        "unlisted store",
    }


def test_campaign_stays_within_budget_and_beats_uniform_offers_on_holdout(
    spark, samples
):
    data = Dataset(spark, samples / "sf0.1")
    train_df, holdout_df = (
        data.mailings.where(f"campagne_id {op} 13") for op in ("<=", ">")
    )
    plan = campaigns.plan_campaign(
        data.sales, data.customers, train_df, data.offers, budget=8000
    ).toPandas()
    assert plan.client_id.is_unique and len(plan) == data.customers.count()
    assert (
        7990 <= plan.expected_cost.sum() <= 8000
        and plan.offre.nunique() > 2
        and plan.moment.nunique() == 2
    )

    trials = (
        holdout_df.toPandas()
        .merge(plan, on="client_id", suffixes=("", "_planned"))
        .astype({"depense": float})
    )

    def compute_uplift(pdf: pd.DataFrame, offer_id: int) -> float:
        return (
            pdf.depense[pdf.offre_id == offer_id].mean()
            - pdf.depense[pdf.offre_id.isna()].mean()
        )

    offer_counts = plan.offre_id.value_counts()
    plan_uplift = sum(
        compute_uplift(trials[trials.offre_id_planned == offer_id], offer_id) * n
        for offer_id, n in offer_counts.items()
    )
    best_uniform_uplift = max(
        compute_uplift(trials, offer.offre_id) * 8000 / float(offer.cout)
        for offer in data.offers.collect()
    )
    assert plan_uplift > 1.5 * best_uniform_uplift and float(
        plan.expected_extra_spend.sum()
    ) == pytest.approx(plan_uplift, rel=0.25)


def test_offer_allocation_matches_brute_force_optimum(spark):
    rng = np.random.default_rng(6)
    customer_options = [
        [tuple(map(int, rng.integers(1, 12, size=2))) for _ in range(4)]
        for _ in range(6)
    ]
    rows = [
        (n, i, *map(Decimal, offer))
        for n, options in enumerate(customer_options)
        for i, offer in enumerate(options)
    ]
    offers_df = odd_tables.create_df(
        spark, rows, "client_id int, offre_id int, cost decimal, gain decimal"
    )
    allocations = campaigns._allocate_offers(offers_df, 20).collect()
    total_cost = sum(row.cost for row in allocations)
    total_gain = sum(row.gain for row in allocations)
    totals = [
        np.sum(choice, axis=0).tolist()
        for choice in product(*[[(0, 0), *options] for options in customer_options])
    ]
    assert 20 - 11 < total_cost <= 20 and total_gain == max(
        gain for cost, gain in totals if cost <= total_cost
    )
