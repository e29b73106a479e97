"""Deduplication and change tracking for multiple versions of a keyed record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.ranking import top_n_per_group
from tillstar.schema import BATCH_COLUMN, TableSpec


def keep_max_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the greatest row per key, ordered by the SQL expressions `order_by` with nulls smallest.

    Tied rows must be identical. Each task keeps only its local maximum per key before the shuffle.
    """
    return top_n_per_group(
        df, key_columns, [F.expr(expr).desc() for expr in order_by], 1, "_rank"
    ).drop("_rank")


def get_latest_records(accepted_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each key's record from its latest batch, as if the batches had been upserted in order."""
    return accepted_df.groupBy(*spec.key).agg(
        *[F.max_by(name, BATCH_COLUMN).alias(name) for name in spec.attributes]
    )


def with_previous_values(
    accepted_df: DataFrame, existing_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Add a `previous` struct with the attributes that each accepted row replaces, or null for a new key.

    Values come from the key's most recent earlier batch, falling back to the existing table. A key has
    at most one accepted row per batch, which bounds the window size.
    """
    attributes = F.struct(*spec.attributes)
    previous_batch_values = F.lag(attributes).over(
        Window.partitionBy(*spec.key).orderBy(BATCH_COLUMN)
    )
    return (
        accepted_df.select(BATCH_COLUMN, *spec.columns)
        .join(
            existing_df.select(*spec.key, attributes.alias("previous")),
            list(spec.key),
            "left",
        )
        .withColumn("previous", F.coalesce(previous_batch_values, "previous"))
    )
