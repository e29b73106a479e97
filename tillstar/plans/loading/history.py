"""History of values overwritten by upserts: change logs, SCD Type 2 versions and point-in-time prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillstar.functions.dates import month_start, to_utc_date
from tillstar.functions.measures import LIST_VALUE_TYPE, money_sum, row_count, unit_sum
from tillstar.operators.merging import get_latest_records, with_previous_values
from tillstar.operators.screening import accepted_rows, valid_rows
from tillstar.plans.loading.lots import get_pending_lots
from tillstar.schema import (
    ARRIVAL_TIME_COLUMN,
    INT,
    BATCH_COLUMN,
    PRODUCTS,
    SALES,
    TableSpec,
)
from tillstar.sources.files import Location
from tillstar.sources.star import StarSchema
from tillstar.sources.tables import Table


def build_change_log(feed: DataFrame, stored: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per value that loading the feed would change, with the old and new values as strings."""
    stack_args = ", ".join(
        f"'{name}', string(previous.{name}), string({name})" for name in spec.attributes
    )
    return (
        with_previous_values(accepted_rows(feed, spec, {}), stored, spec)
        .selectExpr(
            BATCH_COLUMN,
            *spec.key,
            "if(previous IS NULL, 'insert', 'update') AS change_type",
            f"stack({len(spec.attributes)}, {stack_args}) AS (column_name, old_value, new_value)",
        )
        .filter("old_value IS DISTINCT FROM new_value")
        .select(
            BATCH_COLUMN,
            *spec.key,
            "column_name",
            "change_type",
            "old_value",
            "new_value",
        )
    )


def history_table(location: Location, spec: TableSpec) -> Table:
    """Return a dimension's SCD Type 2 table, where each version is valid from `from_lot` until `to_lot`."""
    dimension_schema = spec.schema
    fields = [
        *[dimension_schema[name] for name in spec.key],
        StructField("version", INT),
        *[dimension_schema[name] for name in spec.attributes],
        StructField("from_lot", INT),
        StructField("to_lot", INT),
    ]
    return Table(location, StructType(fields), [*spec.key, "version"])


def update_history(
    location: Location, spec: TableSpec, stored: DataFrame, feed: DataFrame
) -> Table:
    """Add versions from the feed's pending lots to the history table, seeding it from `stored` on the first run.

    Unchanged rows and previously applied lots add no versions. A key has at most one state per
    lot, which bounds the window partition size.
    """
    history = history_table(location, spec)
    applied_lots = dict(history.marks.get("lots", []))
    new_rows, pending_lots = get_pending_lots(
        feed, spec, applied_lots, max(applied_lots, default=0) + 1
    )
    if history.exists() and not pending_lots:
        return history

    existing = history.read() if history.exists() else stored
    incoming = accepted_rows(new_rows, spec, {}).withColumnRenamed(
        BATCH_COLUMN, "from_lot"
    )
    version_window = Window.partitionBy(*spec.key).orderBy(
        F.asc_nulls_first("from_lot")
    )
    attributes = F.struct(*spec.attributes)
    versions = (
        existing.unionByName(incoming, allowMissingColumns=True)
        .withColumn(
            "repeats", attributes.eqNullSafe(F.lag(attributes).over(version_window))
        )
        .filter("NOT repeats")
        .withColumns(
            {
                "version": F.row_number().over(version_window),
                "to_lot": F.lead("from_lot").over(version_window),
            }
        )
    )
    history.overwrite(
        versions, marks={"lots": [*applied_lots.items(), *pending_lots.items()]}
    )
    return history


def sales_at_dated_price(
    sales_feed: DataFrame, product_feed: DataFrame, star: StarSchema
) -> DataFrame:
    """Aggregate incoming sales by product and month, valued at the list price in effect on the sale date.

    The as-of join is implemented by unioning daily sales with daily price changes and forward-filling
    the price. Both sides are first aggregated to one row per product and day, so the number of days
    bounds the window partition size even when sales are heavily skewed toward one product.
    """
    daily_sales = (
        get_latest_records(
            accepted_rows(sales_feed, SALES, star.known_keys(SALES)), SALES
        )
        .groupBy("produit_id", "date_id")
        .agg(row_count(), unit_sum(), money_sum())
    )
    price_changes = (
        valid_rows(product_feed, PRODUCTS, {})
        .groupBy("produit_id", to_utc_date(ARRIVAL_TIME_COLUMN).alias("date_id"))
        .agg(
            F.expr(
                f"max_by(prix_ht, struct({ARRIVAL_TIME_COLUMN}, prix_ht)) AS prix_ht"
            )
        )
    )
    prices = price_changes.unionByName(
        star.products.select("produit_id", "prix_ht"), allowMissingColumns=True
    )
    # Nulls sort first, so the undated stored price comes first and a price change precedes that day's sales.
    price_window = Window.partitionBy("produit_id").orderBy("date_id", "sales_rows")
    return (
        daily_sales.unionByName(prices, allowMissingColumns=True)
        .withColumn("price", F.last("prix_ht", ignorenulls=True).over(price_window))
        .filter("sales_rows IS NOT NULL")
        .groupBy("produit_id", month_start())
        .agg(
            unit_sum("units"),
            money_sum("revenue"),
            F.expr(
                f"CAST(zeroifnull(sum(units * price)) AS {LIST_VALUE_TYPE}) AS list_value"
            ),
            unit_sum("if(price IS NULL, sales_rows, 0)", "unpriced_rows"),
        )
    )
