"""Standard sales reports.

Reports follow SQL database semantics: a sum is null if all its inputs are null, nulls form one
group and sort as the largest value, and text and calendar attributes are used as stored, even
when incorrect. `row_pos` is the display order, with ties broken by the grouping keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import month_ordinal
from tillstar.functions.measures import (
    LIST_VALUE_TYPE,
    MONEY_TYPE,
    age_band,
    row_count,
    unit_sum,
)
from tillstar.operators.joins import join_dimension, sum_by_dimension
from tillstar.operators.ranking import ascending, descending, with_row_number, top_n


def _aggregate_revenue_by(
    sales: DataFrame, dimension: DataFrame, join_key: str, group_cols: list[str]
) -> DataFrame:
    totals = sum_by_dimension(sales, dimension, join_key, group_cols, ["montant"])
    return totals.select(
        *group_cols, F.col("montant").cast(MONEY_TYPE).alias("chiffre_affaires")
    )


def _aggregate_units_by_category_and_month(
    sales: DataFrame, products: DataFrame, calendar: DataFrame
) -> DataFrame:
    dated_sales = join_dimension(
        sales, calendar.select("date_id", "mois", "mois_num"), "date_id"
    )
    units = sum_by_dimension(
        dated_sales,
        products,
        "produit_id",
        ["categorie", "mois", "mois_num"],
        ["quantite"],
    )
    return units.withColumnRenamed("quantite", "total_ventes")


def top_product_months(
    sales: DataFrame, products: DataFrame, calendar: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top `n` (product name, month) pairs by revenue, ranked across all months."""
    dated_sales = join_dimension(
        sales, calendar.select("date_id", "mois", "annee"), "date_id"
    )
    revenue = _aggregate_revenue_by(
        dated_sales, products, "produit_id", ["designation", "mois", "annee"]
    )
    order = [
        descending("chiffre_affaires"),
        ascending("designation"),
        ascending("annee"),
        ascending("mois"),
    ]
    return top_n(revenue, order, n)


def customer_mix(customers: DataFrame) -> DataFrame:
    """Count customers per category and age band, including those with no purchases."""
    counts = customers.groupBy("categorie_client", age_band().alias("tranche_age")).agg(
        row_count("total")
    )
    return with_row_number(
        counts,
        [descending("total"), ascending("categorie_client"), ascending("tranche_age")],
    )


def revenue_by_region(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Return revenue per store region, in descending order."""
    revenue = _aggregate_revenue_by(sales, stores, "magasin_id", ["region"])
    return with_row_number(
        revenue, [descending("chiffre_affaires"), ascending("region")]
    )


def category_seasonality(
    sales: DataFrame, products: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return units sold per category and month across all years, with months in alphabetical order."""
    order = [
        ascending("mois"),
        descending("total_ventes"),
        ascending("categorie"),
        ascending("mois_num"),
    ]
    return with_row_number(
        _aggregate_units_by_category_and_month(sales, products, calendar), order
    ).drop("mois_num")


def category_seasonality_calendar_order(
    sales: DataFrame, products: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return units sold per category and month from January to December. Unknown month names sort last."""
    units = _aggregate_units_by_category_and_month(sales, products, calendar).select(
        "categorie",
        "mois",
        month_ordinal("mois").alias("month_ordinal"),
        "total_ventes",
        "mois_num",
    )
    tiebreakers = [ascending("categorie"), ascending("mois"), ascending("mois_num")]
    return with_row_number(
        units, [ascending("month_ordinal"), descending("total_ventes"), *tiebreakers]
    ).drop("mois_num")


def monthly_revenue(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return revenue for each month with sales, in chronological order."""
    revenue = _aggregate_revenue_by(
        sales, calendar, "date_id", ["annee", "mois", "mois_num"]
    )
    return with_row_number(
        revenue, [ascending("annee"), ascending("mois_num"), ascending("mois")]
    ).drop("mois_num")


def purchases_by_category(
    sales: DataFrame, products: DataFrame, count_col: str | None = None
) -> DataFrame:
    """Return the sales row count per product category, in descending order.

    If `sales` is pre-aggregated, `count_col` names the column that holds the source row counts.
    """
    purchase_count = (
        unit_sum(count_col, "nombre_achats")
        if count_col
        else row_count("nombre_achats")
    )
    per_product = sales.groupBy("produit_id").agg(purchase_count)
    purchases = sum_by_dimension(
        per_product, products, "produit_id", ["categorie"], ["nombre_achats"]
    )
    return with_row_number(
        purchases, [descending("nombre_achats"), ascending("categorie")]
    )


def revenue_by_day_of_month(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return revenue per day of the month across all months, highest revenue first."""
    revenue = _aggregate_revenue_by(sales, calendar, "date_id", ["jour"]).toDF(
        "jour", "total_ca"
    )
    return with_row_number(revenue, [descending("total_ca"), ascending("jour")])


def store_list_revenue(
    sales: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return each store's sales value at current list prices, ignoring amounts paid, in descending order."""
    units_by_price = sum_by_dimension(
        sales, products, "produit_id", ["magasin_id", "prix_ht"], ["quantite"]
    )
    list_value = (
        F.sum(F.col("quantite") * F.col("prix_ht"))
        .cast(LIST_VALUE_TYPE)
        .alias("chiffre_affaires")
    )
    store_totals = (
        units_by_price.groupBy("magasin_id")
        .agg(list_value)
        .join(stores.select("magasin_id"), "magasin_id")
    )
    return with_row_number(
        store_totals, [descending("chiffre_affaires"), ascending("magasin_id")]
    )
