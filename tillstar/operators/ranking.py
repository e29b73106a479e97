"""Ranking operators: row numbers, top N per group, running totals and exact percentiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.joins import join_summary
from tillstar.sources.scratch import materialize

Order = Sequence[Column | str]


def ascending(column: str) -> Column:
    """Sort ascending with nulls last, as in most SQL databases but unlike Spark's default."""
    return F.asc_nulls_last(column)


def descending(column: str) -> Column:
    """Sort descending with nulls first."""
    return F.desc_nulls_first(column)


def with_row_number(
    df: DataFrame, order_by: Order, output_column: str = "row_pos"
) -> DataFrame:
    """Sort a final report and number its rows from 1.

    Runs in a single partition, so use it only for results that do not grow with sales volume: a top ten,
    or one row per month, store or category. Use `running_totals` for anything larger.
    """
    return df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(output_column), "*"
    )


def top_n(
    df: DataFrame, order_by: Order, n: int, output_column: str = "row_pos"
) -> DataFrame:
    """Return the top `n` rows overall, with row numbers. Each task emits only its local top `n`."""
    return with_row_number(df.orderBy(*order_by).limit(n), order_by, output_column)


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Order, n: int, output_column: str
) -> DataFrame:
    """Return the top `n` rows of each group, with row numbers.

    Spark also applies the window group limit before the shuffle, so a large group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(output_column, row_number).filter(F.col(output_column) <= n)


def running_totals(
    df: DataFrame, order_by: Order, weights: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add `<weight>_before`, the sum over the group's preceding rows, and `<weight>_total`, the group total.

    `order_by` must be unique within a group, and weights must not be null. A plain window would
    process each group in a single task. Instead, rows are range-partitioned evenly, regardless of group
    boundaries; each partition computes local sums and adds its groups' subtotals from other partitions.
    """
    # Materialize because range bounds are sampled: recomputation could move a row to another partition.
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    subtotal_key = [*by, "_range"]
    subtotals = partitioned_df.groupBy(*subtotal_key).agg(
        *[F.sum(weight).alias(weight) for weight in weights]
    )

    group_window = Window.partitionBy(*by)
    local_window = Window.partitionBy(*subtotal_key)
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    offset_columns, result_columns = {}, {}
    for weight in weights:
        total, current = F.sum(weight), F.col(weight)
        preceding_offset = f"_{weight}_earlier"
        total_offset = f"_{weight}_elsewhere"
        offset_columns[preceding_offset] = (
            total.over(group_window.orderBy("_range").rowsBetween(*running_frame))
            - current
        )
        offset_columns[total_offset] = total.over(group_window) - current
        local_prefix_sum = (
            total.over(local_window.orderBy(*order_by).rowsBetween(*running_frame))
            - current
        )
        result_columns[f"{weight}_before"] = local_prefix_sum + F.zeroifnull(
            preceding_offset
        )
        result_columns[f"{weight}_total"] = total.over(local_window) + F.zeroifnull(
            total_offset
        )

    # Only a partition's first and last groups can span partitions, so this has at most two rows per partition.
    split_groups = subtotals.withColumns(
        {**offset_columns, "_pieces": F.count("*").over(group_window)}
    ).filter("_pieces > 1")
    offsets_df = F.broadcast(split_groups.select(*subtotal_key, *offset_columns))
    return (
        join_summary(partitioned_df, offsets_df, subtotal_key, "left")
        .withColumns(result_columns)
        .drop("_range", *offset_columns)
    )


def value_counts(
    df: DataFrame,
    by: Sequence[str],
    value_column: str,
    few_values: bool = False,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Count rows per group and value: `n` with that value, `n_before` with a smaller one, `n_total` in the group.

    Nulls are not counted, and `also` adds extra aggregates. Equal values are partially aggregated before
    the shuffle. Set `few_values` if the cardinality per group is bounded, as with a number of
    days: a plain window is then safe and cheaper.
    """
    counts = df.groupBy(*by, value_column).agg(F.count(value_column).alias("n"), *also)
    if not few_values:
        return running_totals(counts, [value_column], ["n"], by)
    group_window = Window.partitionBy(*by)
    return counts.withColumns(
        {
            "n_before": F.sum("n").over(group_window.orderBy(value_column))
            - F.col("n"),
            "n_total": F.sum("n").over(group_window),
        }
    )


def percentiles(value_column: str, percents: Mapping[str, int]) -> list[Column]:
    """Build nearest-rank percentile aggregates over the output of `value_counts`.

    Each selects the value at ascending position ceil(n_total * percent / 100).
    """
    return [
        F.expr(
            f"min({value_column}) FILTER (WHERE (n_before + n) * 100 >= n_total * {percent}) AS {name}"
        )
        for name, percent in percents.items()
    ]
