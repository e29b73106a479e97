"""Inventory analysis: days of cover, dead stock, inter-store transfers and gross margins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.measures import (
    LIST_VALUE_TYPE,
    money_sum,
    safe_divide,
    row_count,
    unit_sum,
)
from tillstar.operators.joins import join_dimension

_ITEM_KEY = ["produit_id", "magasin_id"]


def stock_cover(
    stock: DataFrame,
    sales: DataFrame,
    products: DataFrame,
    demand_days: int = 92,
    dead_stock_days: int = 365,
) -> DataFrame:
    """Compute stock units, value and days of cover per store and category, using the last `demand_days` of sales.

    Items with no sales in the last `dead_stock_days` are dead stock. Products not in `products` get a null category.
    """
    return (
        _with_demand(stock, sales, demand_days, dead_stock_days)
        .withColumn("value", F.expr("stock * greatest(cout_unitaire, 0)"))
        .join(products.select("produit_id", "categorie"), "produit_id", "left")
        .groupBy("magasin_id", "categorie")
        .agg(
            row_count("items"),
            unit_sum("stock", "stock_units"),
            _value_sum("value", "stock_value"),
            unit_sum("demand", "demand_units"),
            _value_sum("if(alive, 0, value)", "dead_value"),
            F.expr("count_if(demand > 0 AND stock = 0) AS out_of_stock"),
        )
        .withColumn(
            "cover_days", safe_divide(f"{demand_days} * stock_units", "demand_units")
        )
    )


def plan_transfers(
    stock: DataFrame, sales: DataFrame, stores: DataFrame, demand_days: int = 92
) -> DataFrame:
    """Plan transfers within a region from stores with stock above their last `demand_days` of sales to those below.

    Surpluses and shortages are each sorted in descending order and matched by cumulative units. Each
    store boundary in either running total ends a transfer. This avoids a self-join of stores, and the
    window partition size is bounded by the number of stores in the region.
    """
    regions = stores.filter("region IS NOT NULL").select("magasin_id", "region")
    balances = (
        _with_demand(
            join_dimension(stock, regions, "magasin_id"),
            sales,
            demand_days,
            demand_days,
        )
        .selectExpr("region", *_ITEM_KEY, "stock - greatest(demand, 0) AS spare")
        .filter("spare != 0")
    )
    region_product_window = Window.partitionBy("region", "produit_id")
    cumulative_window = region_product_window.orderBy(
        F.abs("spare").desc(), "magasin_id"
    )
    cum_surplus, cum_shortage = (
        F.sum(F.greatest(sign * F.col("spare"), F.lit(0))).over(cumulative_window)
        for sign in (1, -1)
    )
    backfill_window = region_product_window.orderBy(F.desc("end"))
    return (
        balances.withColumn(
            "end", F.when(F.col("spare") > 0, cum_surplus).otherwise(cum_shortage)
        )
        .select(
            "region",
            "produit_id",
            F.expr("last(if(spare > 0, magasin_id, NULL), true)")
            .over(backfill_window)
            .alias("from_store"),
            F.expr("last(if(spare < 0, magasin_id, NULL), true)")
            .over(backfill_window)
            .alias("to_store"),
            (F.col("end") - F.lead("end", default=0).over(backfill_window)).alias(
                "units"
            ),
        )
        .filter("units > 0 AND from_store IS NOT NULL AND to_store IS NOT NULL")
    )


def store_profitability(
    sales: DataFrame, stock: DataFrame, stores: DataFrame
) -> DataFrame:
    """Compute yearly gross margin for each store in `stores`, over sales with known quantity, amount and unit cost."""
    item_key = F.struct(*_ITEM_KEY).alias("item")
    costs = stock.filter("cout_unitaire > 0").select(item_key, "cout_unitaire")
    return (
        join_dimension(sales.select("*", item_key), costs, "item", "left")
        .withColumn(
            "cost", F.expr("if(montant IS NULL, NULL, quantite * cout_unitaire)")
        )
        .groupBy("magasin_id", F.year("date_id").alias("annee"))
        .agg(
            money_sum(),
            money_sum("if(cost IS NULL, NULL, montant)", "costed_revenue"),
            _value_sum("cost", "cost_of_goods"),
            _value_sum("montant - cost", "margin"),
            F.expr("count_if(montant < cost) AS loss_rows"),
        )
        .join(stores, "magasin_id", "left_semi")
        .withColumn("margin_rate", safe_divide("margin", "costed_revenue"))
        .withColumn(
            "margin_rank",
            F.rank().over(Window.partitionBy("annee").orderBy(F.desc("margin"))),
        )
    )


def _value_sum(value_expr: str, output_col: str) -> Column:
    return F.expr(
        f"CAST(zeroifnull(sum({value_expr})) AS {LIST_VALUE_TYPE}) AS {output_col}"
    )


def _with_demand(
    stock: DataFrame, sales: DataFrame, demand_days: int, dead_stock_days: int
) -> DataFrame:
    """Return items with non-null stock, adding `demand` and `alive` as of each item's stock count date.

    `demand` is the units sold in the last `demand_days`; `alive` flags any sale in the last `dead_stock_days`.
    """
    items = stock.filter("stock IS NOT NULL").withColumn(
        "stock", F.greatest("stock", F.lit(0))
    )
    cutoff_date, end_date = items.agg(
        F.date_sub(F.min("date_stock"), max(demand_days, dead_stock_days)),
        F.max("date_stock"),
    ).first()
    recent_sales = sales.filter(
        (F.col("date_id") > F.lit(cutoff_date)) & (F.col("date_id") <= F.lit(end_date))
    )
    # Pre-aggregate to one row per item and day to avoid join skew on best sellers.
    daily_sales = recent_sales.groupBy(*_ITEM_KEY, "date_id").agg(unit_sum())
    return (
        items.join(daily_sales, _ITEM_KEY, "left")
        .withColumn("ago", F.datediff("date_stock", "date_id"))
        .groupBy(items.columns)
        .agg(
            unit_sum(f"if(ago BETWEEN 0 AND {demand_days - 1}, units, 0)", "demand"),
            F.expr(f"count_if(ago BETWEEN 0 AND {dead_stock_days - 1}) > 0 AS alive"),
        )
    )
