"""Fast approximate aggregations using samples and sketches. Sketch size is bounded regardless of group size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import month_start
from tillstar.functions.measures import MONEY_TYPE, money_sum, row_count, unit_sum
from tillstar.operators.rollups import baskets
from tillstar.schema import SALES, VISIT_KEY
from tillstar.sources.files import Location
from tillstar.sources.tables import Table

# 2^14 registers: at most 16 KB per sketch, and a standard error under 1%.
_HLL_BITS = 14

# This many counters keeps the frequent-items sketch error below 0.05% of the row count.
_TRACKED_PRODUCTS = 10_000
_MERGE_PARTITIONS = 512


def write_customer_sketches(sales: DataFrame, target: Location) -> Table:
    """Write the sales row count and a mergeable HyperLogLog sketch of customers per store and month."""
    sketch = F.hll_sketch_agg("client_id", _HLL_BITS).alias("customers")
    sketches = sales.groupBy("magasin_id", month_start()).agg(row_count(), sketch)
    table = Table(target, sketches.schema, ["magasin_id", "month_start"])
    table.overwrite(sketches)
    return table


def distinct_customers(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct customers per store and month, per store, per month and overall."""
    grain = F.expr(
        "array('store_month', 'store', 'month', 'all')[int(grouping_id())] AS grain"
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
        "est_customers"
    )
    return (
        sketches.cube("magasin_id", "month_start")
        .agg(grain, unit_sum("sales_rows", "sales_rows"), estimate)
        .select("grain", "magasin_id", "month_start", "sales_rows", "est_customers")
    )


def basket_quantiles(
    sales: DataFrame, percents: tuple[int, ...] = (50, 90, 99), accuracy: int = 2000
) -> DataFrame:
    """Estimate basket value quantiles per store, with a relative rank error of at most 1 / `accuracy`."""
    quantiles = F.percentile_approx(
        "revenue", [percent / 100 for percent in percents], accuracy
    )
    return (
        baskets(sales)
        .groupBy("magasin_id")
        .agg(
            row_count("baskets"),
            F.map_from_arrays(F.lit(list(percents)), quantiles).alias("quantiles"),
        )
        .selectExpr("magasin_id", "baskets", "explode(quantiles) AS (pct, est_value)")
        .select("magasin_id", "pct", "baskets", "est_value")
    )


def frequent_products(sales: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return products with at least `min_share` of a year's sales rows, with their estimated counts.

    The threshold is lowered by 10% to avoid false negatives from sketch error. A year has too many
    partial sketches for one task, so they are merged in two stages.
    """
    threshold = 0.9 * min_share
    sketch = F.expr(
        f"approx_top_k_accumulate(produit_id, {_TRACKED_PRODUCTS}) AS sketch"
    )
    top_products = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch), {int(2 / threshold)}) AS leaders"
    )
    return (
        sales.selectExpr(
            "year(date_id) AS annee",
            "produit_id",
            f"spark_partition_id() % {_MERGE_PARTITIONS} AS merger",
        )
        .groupBy("annee", "merger")
        .agg(row_count(), sketch)
        .groupBy("annee")
        .agg(unit_sum("sales_rows", "year_rows"), top_products)
        .selectExpr("annee", "year_rows", "inline(leaders) AS (produit_id, est_rows)")
        .filter(F.col("est_rows") >= threshold * F.col("year_rows"))
        .select("annee", "produit_id", "year_rows", "est_rows")
    )


def _is_sampled(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(*VISIT_KEY), F.lit(num_buckets)) == 0


def write_visit_sample(
    sales: DataFrame, target: Location, num_buckets: int = 10
) -> Table:
    """Write all rows for about 1 / `num_buckets` of visits, sampled deterministically by hashing the visit key."""
    table = Table(target, SALES.schema, SALES.key)
    table.overwrite(sales.filter(_is_sampled(num_buckets)))
    return table


def estimate_revenue_from_sample(
    sales: DataFrame, sample: DataFrame, num_buckets: int = 10
) -> DataFrame:
    """Return yearly total and sampled visit counts, and revenue extrapolated from a 1 / `num_buckets` sample."""
    year = F.year("date_id").alias("annee")
    yearly_visits = (
        sales.select(*VISIT_KEY).distinct().groupBy(year).agg(row_count("visits"))
    )
    sample_totals = (
        baskets(sample).groupBy(year).agg(row_count("sampled"), money_sum("revenue"))
    )
    return yearly_visits.join(sample_totals, "annee", "left").selectExpr(
        "annee",
        "visits",
        "zeroifnull(sampled) AS sampled_visits",
        f"CAST({num_buckets} * zeroifnull(revenue) AS {MONEY_TYPE}) AS est_revenue",
    )
