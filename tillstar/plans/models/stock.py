"""Seasonal orders per store and product: the newsvendor problem, solved by Scarf's rule.

Understocking loses sales margin; overstocking incurs holding costs. Demand per store and product
is intermittent and lumpy, so a normal distribution fits it poorly. Scarf's rule needs only the mean
and variance, and gives the order quantity that minimizes expected cost under the worst-case
distribution with those moments (Gallego and Moon, "The Distribution Free Newsboy Problem", 1993).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import calendar_months_between
from tillstar.operators.joins import join_dimension
from tillstar.plans.models.forecast import (
    forecast_demand,
    last_month,
    monthly_product_sales,
)
from tillstar.sources.scratch import materialize

SEASON_MONTHS = 3

# Prior strength, in purchases, that shrinks a store's share of a product toward its share of all sales.
_SHARE_PRIOR = 30

# Exponential decay factor for store shares: the weight of each month relative to the next.
_SHARE_DECAY = 0.92


@dataclass(frozen=True)
class StockCosts:
    """Costs per unit, as fractions of the catalogue price.

    Attributes:
        lost_sale: the margin lost on a unit of unmet demand.
        holding: the capital and waste cost of a unit left unsold at the end of the season.
        shelf: the shelf space cost of that unit in a store of `shelf_area_m2`; higher in smaller stores.
    """

    lost_sale: float = 0.30
    holding: float = 0.08
    shelf: float = 0.02
    shelf_area_m2: int = 2000


def plan_orders(
    sales: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    costs: StockCosts = StockCosts(),
    seasons: int = 4,
) -> DataFrame:
    """Compute order quantities, demand and expected cost for each of the next three-month `seasons`.

    Covers every store-product pair with sales history. When the order quantity is zero, `reason`
    explains why. Lost units, leftover units and cost are worst-case expectations. The cost is null for
    a product without a positive price.
    """
    monthly_sales = monthly_product_sales(sales, products)
    start = F.add_months(last_month(monthly_sales), 1)
    chain_demand = materialize(
        forecast_demand(monthly_sales, start, seasons * SEASON_MONTHS)
        .withColumn("start", start)
        .withColumn(
            "into_season",
            calendar_months_between("month_start", "start") % SEASON_MONTHS,
        )
        .groupBy(
            "produit_id",
            F.expr("add_months(month_start, -into_season) AS season_start"),
        )
        .agg(
            F.sum("purchases").alias("chain_purchases"),
            F.max("units_per_purchase").alias("quantity"),
        )
    )
    area_factor = f"sqrt({costs.shelf_area_m2} / if(surface_m2 > 0, surface_m2, {costs.shelf_area_m2}))"
    prices = products.selectExpr(
        "produit_id", "if(prix_ht > 0, double(prix_ht), NULL) AS price", "1 AS offered"
    )
    exclusion_reason = """
        CASE WHEN trading IS NULL THEN 'unlisted store' WHEN offered IS NULL THEN 'unlisted product'
             WHEN idle THEN 'idle store' END"""
    store_areas = stores.selectExpr("magasin_id", "surface_m2", "1 AS trading")
    demand = (
        join_dimension(
            materialize(_store_product_shares(sales, start)),
            store_areas,
            "magasin_id",
            "left",
        )
        .join(prices, "produit_id", "left")
        .join(chain_demand, "produit_id")
        .withColumns(
            {
                "ruled_out": F.expr(exclusion_reason),
                "over": F.expr(f"{costs.holding}D + {costs.shelf}D * {area_factor}"),
            }
        )
        .withColumn(
            "mean",
            F.expr("if(ruled_out IS NULL, chain_purchases * share * quantity, 0)"),
        )
        # Compound Poisson variance, plus the uncertainty in the store's estimated share.
        .withColumn(
            "variance",
            F.expr("mean * lumpiness + zeroifnull(try_divide(mean * mean, evidence))"),
        )
        .withColumn("under", F.lit(costs.lost_sale))
    )
    return _scarf_orders(demand).selectExpr(
        "magasin_id",
        "produit_id",
        "season_start",
        "mean AS expected_units",
        "sqrt(variance) AS sd_units",
        "order_units",
        "lost AS expected_lost_units",
        "order_units - mean + lost AS expected_leftover_units",
        "price * (under * lost + over * (order_units - mean + lost)) AS expected_cost",
        "coalesce(ruled_out, if(order_units = 0, 'too little demand', NULL)) AS reason",
    )


def _store_product_shares(sales: DataFrame, start: Column) -> DataFrame:
    """Estimate each store's recency-weighted `share` of each product's purchases.

    A store is `idle` if it had no sales in the last season.
    """
    store_product_stats = materialize(
        sales.withColumns(
            {"quantity": F.expr("double(greatest(quantite, 1))"), "start": start}
        )
        .groupBy("magasin_id", "produit_id")
        .agg(
            F.sum(
                F.pow(
                    F.lit(_SHARE_DECAY), calendar_months_between("start", "date_id") - 1
                )
            ).alias("purchases"),
            F.max("date_id").alias("last_sale"),
            F.expr("sum(quantity) AS units"),
            F.expr("sum(quantity * quantity) AS squares"),
        )
    )
    store_stats = store_product_stats.groupBy("magasin_id").agg(
        F.sum("purchases").alias("weight"),
        (F.max("last_sale") < F.add_months(start, -SEASON_MONTHS)).alias("idle"),
    )
    store_stats = store_stats.withColumn(
        "weight",
        F.col("weight") / store_product_stats.select(F.sum("purchases")).scalar(),
    )
    product_stats = store_product_stats.groupBy("produit_id").agg(
        F.sum("purchases").alias("product_purchases"),
        F.expr("sum(squares) / sum(units) AS lumpiness"),
    )
    return (
        join_dimension(store_product_stats, materialize(store_stats), "magasin_id")
        .join(product_stats, "produit_id")
        .withColumn("evidence", F.expr(f"purchases + {_SHARE_PRIOR} * weight"))
        .withColumn("share", F.expr(f"evidence / (product_purchases + {_SHARE_PRIOR})"))
        .select("magasin_id", "produit_id", "share", "evidence", "lumpiness", "idle")
    )


def _scarf_orders(demand: DataFrame) -> DataFrame:
    """Add `order_units` and `lost`, computed from `mean`, `variance` and the unit costs `under` and `over`."""
    order_units = F.expr("""
        CASE WHEN under * mean * mean <= over * variance THEN 0
             ELSE bigint(round(mean + sqrt(variance) / 2 * (sqrt(under / over) - sqrt(over / under))))
        END""")
    lost_units = F.expr("""
        CASE WHEN order_units = 0 THEN mean
             WHEN 2 * mean * order_units <= mean * mean + variance
                 THEN mean - order_units * mean * mean / (mean * mean + variance)
             ELSE (sqrt(variance + pow(order_units - mean, 2)) - (order_units - mean)) / 2
        END""")
    return demand.withColumn("order_units", order_units).withColumn("lost", lost_units)
