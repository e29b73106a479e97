"""Feed cleaning and row-level validation.

`validate_rows`, `check_references` and `validate_feed` never drop rows. They return the table's
columns, cleaned and typed, any other feed columns unchanged, and:

    raw       the original values of the fields that cleaning changed; see `raw_columns`
    verdict   the first failure category that applies, or VALID
    reasons   all validation errors, such as 'limit:quantite,missing:date_id'; null if there are none
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions import cleaning
from tillstar.functions.csv_fields import identifier
from tillstar.operators.joins import join_with_key_counts, join_dimensions
from tillstar.operators.key_filter import KeyFilter
from tillstar.operators.sizing import fits_broadcast
from tillstar.schema import BATCH_COLUMN, Field, TableSpec
from tillstar.sources.scratch import materialize

MALFORMED = "malformed"
INCOMPLETE = "incomplete"
OVER_LIMIT = "over_limit"
ORPHANED = "orphaned"
DUPLICATED = "duplicated"
VALID = "valid"

KnownKeys = Mapping[str, DataFrame]


class MissingColumnsError(ValueError):
    """Raised when a feed is missing columns required by its table."""

    def __init__(self, missing: Sequence[str]):
        super().__init__(f"missing columns: {', '.join(missing)}")
        self.missing = list(missing)


def require_columns(feed: DataFrame, columns: Sequence[str]) -> None:
    """Raise `MissingColumnsError` listing any `columns` that the feed lacks. Names are case-sensitive."""
    present = set(feed.columns)
    if missing := [name for name in columns if name not in present]:
        raise MissingColumnsError(missing)


def add_optimizer_barrier(df: DataFrame) -> DataFrame:
    """Pass rows unchanged through a single-row generator that acts as an optimizer barrier.

    Spark would otherwise inline the cleaning expressions into every downstream filter, and compile all
    steps into one method that is too large for the JVM to optimize.
    """
    return df.selectExpr("inline(array(struct(*)))")


def parse_fields(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Clean and cast each field, keeping intermediate values as `_sent_<name>`, `_text_<name>` and `_read_<name>`."""
    require_columns(feed, spec.feed_columns)
    fields = {field.name: field for field in spec.feed_fields}
    df = feed.withColumns(
        {f"_sent_{name}": F.expr(f"string({name})") for name in fields}
    ).drop(*fields)
    cleaned_columns = {
        f"_text_{name}": cleaning.clean_text(f"_sent_{name}") for name in fields
    }
    prepared_columns = {
        f"_read_{name}": cleaning.prepare_for_cast(
            fields[name], f"_sent_{name}", f"_text_{name}"
        )
        for name in fields
    }
    typed_columns = {
        name: cleaning.stored_value(fields[name], f"_read_{name}") for name in fields
    }
    for step in (cleaned_columns, prepared_columns, typed_columns):
        df = add_optimizer_barrier(df.withColumns(step))
    return df


def is_missing(field: Field) -> Column:
    """Check whether the field is missing. Applies to the output of `parse_fields`."""
    return F.expr(f"_text_{field.name} IS NULL")


def is_missing_or_unparseable(field: Field) -> Column:
    """Check whether the field is missing or cannot be parsed. Applies to the output of `parse_fields`."""
    return F.expr(f"_read_{field.name} IS NULL")


def is_over_limit(field: Field) -> Column:
    """Check whether the value violates a constraint or overflows its type. Applies to the output of `parse_fields`."""
    overflows = F.expr(f"_read_{field.name} IS NOT NULL AND {field.name} IS NULL")
    return overflows | cleaning.violates_constraints(field, field.name)


def validate_rows(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Clean the feed and validate each row independently. Does not shuffle, and supports streaming.

    A reader may put the text of a line that it could not parse in a `malformed_line`
    column, leaving the fields null. Such a row is rejected for that reason alone.
    """
    error_conditions = {
        f"limit:{field.name}": is_over_limit(field) for field in spec.feed_fields
    }
    error_conditions |= {
        f"missing:{f.name}": is_missing_or_unparseable(f)
        for f in spec.feed_fields
        if not f.optional
    }
    reasons = F.concat_ws(
        ",",
        *[
            F.when(error_conditions[reason], reason)
            for reason in sorted(error_conditions)
        ],
    )
    if "malformed_line" in feed.columns:
        reasons = F.when(F.isnull("malformed_line"), reasons).otherwise(MALFORMED)
    temp_columns = [
        f"_{step}_{name}" for step in ("text", "read") for name in spec.feed_columns
    ]
    df = add_optimizer_barrier(
        parse_fields(feed, spec).withColumn("reasons", reasons).drop(*temp_columns)
    )
    verdict = F.expr(f"""
        CASE WHEN reasons = '' THEN '{VALID}'
             WHEN reasons = '{MALFORMED}' THEN '{MALFORMED}'
             WHEN contains(reasons, 'missing:') THEN '{INCOMPLETE}'
             ELSE '{OVER_LIMIT}'
        END""")
    derived_columns = {
        field.name: F.expr(field.derived_as)
        for field in spec.fields
        if field.derived_as
    }
    # Nearly all raw values equal their stored form. Replacing those with null halves the row size.
    raw = F.struct(
        *[
            F.expr(f"nullif(_sent_{name}, string({name})) AS {name}")
            for name in spec.feed_columns
        ]
    )
    df = df.withColumns(
        {
            "raw": raw,
            "verdict": verdict,
            "reasons": F.expr("nullif(reasons, '')"),
            **derived_columns,
        }
    )
    extra_columns = [
        name
        for name in df.columns
        if name not in spec.columns and not name.startswith("_sent_")
    ]
    return df.select(*spec.columns, *map(identifier, extra_columns))


def raw_columns(spec: TableSpec) -> list[Column]:
    """Return expressions that reconstruct the original feed values from validated rows."""
    return [
        F.expr(f"coalesce(raw.{name}, string({name})) AS {name}")
        for name in spec.feed_columns
    ]


def _mark_rejected(
    df: DataFrame, condition: Column, verdict: str, reasons: Column
) -> DataFrame:
    """Set `verdict` and `reasons` on rows that match `condition` and are not already rejected."""
    newly_rejected = F.expr("reasons IS NULL") & condition
    return df.withColumns(
        {
            "verdict": F.when(newly_rejected, verdict).otherwise(F.col("verdict")),
            "reasons": F.when(newly_rejected, reasons).otherwise(F.col("reasons")),
        }
    )


def filter_valid(df: DataFrame) -> DataFrame:
    """Return the rows with no validation errors."""
    return df.filter("reasons IS NULL")


def _sampled_keys(feed: DataFrame, spec: TableSpec, share: float) -> DataFrame:
    """Return the cleaned keys of a sampled fraction of the feed, without cleaning any other row or field."""
    key_spec = replace(
        spec, fields=tuple(field for field in spec.fields if field.name in spec.key)
    )
    return parse_fields(feed.select(*spec.key).sample(share, seed=0), key_spec)


def check_references(
    feed: DataFrame, spec: TableSpec, known_keys: KnownKeys
) -> DataFrame:
    """Run `validate_rows`, then reject well-formed rows with a foreign key that is missing from its dimension.

    `known_keys` maps each column to its distinct allowed values. If such a DataFrame also has a `lot`
    column, a key is valid from that batch onwards, or in all batches if `lot` is null. The added
    `unknown` column lists the foreign key violations of every row, well-formed or not.
    """
    lookups, errors = {}, []
    for column, keys_df in sorted(known_keys.items()):
        has_batch_column = BATCH_COLUMN in keys_df.columns
        marker = F.struct(BATCH_COLUMN) if has_batch_column else F.lit(True)
        lookups[column] = keys_df.select(column, marker.alias(f"_known_{column}"))
        not_yet_valid_sql = (
            f" OR _known_{column}.{BATCH_COLUMN} > {BATCH_COLUMN}"
            if has_batch_column
            else ""
        )
        errors.append(
            F.expr(
                f"CASE WHEN _known_{column} IS NULL{not_yet_valid_sql} THEN 'unknown:{column}' END"
            )
        )
    df = join_dimensions(
        validate_rows(feed, spec), lookups, "left", partial(_sampled_keys, feed, spec)
    )
    df = df.withColumn("unknown", F.concat_ws(",", *errors)).drop(
        *[f"_known_{column}" for column in lookups]
    )
    return _mark_rejected(df, F.expr("unknown != ''"), ORPHANED, F.col("unknown"))


def valid_rows(feed: DataFrame, spec: TableSpec, known_keys: KnownKeys) -> DataFrame:
    """Return the cleaned rows that pass field and foreign key checks, including duplicates."""
    well_formed_df = filter_valid(validate_rows(feed, spec)).drop(
        "raw", "verdict", "reasons"
    )
    return join_dimensions(
        well_formed_df, known_keys, "left_semi", partial(_sampled_keys, feed, spec)
    )


def accepted_rows(feed: DataFrame, spec: TableSpec, known_keys: KnownKeys) -> DataFrame:
    """Return `lot` and the cleaned values of the rows that a load accepts, for jobs that do not need rejects."""
    attribute_aggs = [F.expr(f"first({name}) AS {name}") for name in spec.attributes]
    counted_df = (
        valid_rows(feed, spec, known_keys)
        .groupBy(BATCH_COLUMN, *spec.key)
        .agg(F.expr("count(*) AS _copies"), *attribute_aggs)
    )
    return counted_df.filter("_copies = 1").select(BATCH_COLUMN, *spec.columns)


def validate_feed(
    feed: DataFrame,
    spec: TableSpec,
    known_keys: KnownKeys,
    delivery: str = BATCH_COLUMN,
) -> DataFrame:
    """Run all load checks: fields, foreign keys, and key uniqueness among the valid rows of each `delivery`.

    The feed is cleaned once and the results are materialized, so that the rejects, table and archive
    stay consistent. Duplicates are counted by aggregation and only duplicate keys are joined back,
    so a heavily duplicated row is never concentrated in a single task.
    """
    validated_df = materialize(check_references(feed, spec, known_keys))
    key_columns = [delivery, *spec.key]
    duplicate_keys = materialize(
        filter_valid(validated_df)
        .groupBy(key_columns)
        .agg(F.expr("count(*) AS _copies"))
        .filter("_copies > 1")
    )
    if fits_broadcast(duplicate_keys):
        counted_df = join_with_key_counts(
            validated_df, duplicate_keys, key_columns, "_copies", "left"
        )
    else:
        # Materialize the shuffle join: unlike a broadcast join, it is expensive to recompute for each consumer.
        duplicate_filter = KeyFilter(duplicate_keys, key_columns)
        counted_df = materialize(
            join_with_key_counts(
                duplicate_filter.candidates(validated_df),
                duplicate_keys,
                key_columns,
                "_copies",
                "left",
            )
        )
        counted_df = counted_df.unionByName(
            duplicate_filter.others(validated_df), allowMissingColumns=True
        )
    return _mark_rejected(
        counted_df, F.expr("_copies IS NOT NULL"), DUPLICATED, F.lit("duplicate")
    ).drop("_copies")
