"""Readers for CSV feeds.

`read_csv_files` reads files that share a header. For a backlog of files with differing headers,
`parse_feed_columns` resolves column positions per file. Both use the same parsing rules.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.csv_fields import split_fields, strip_trailing_cr
from tillstar.operators.joins import join_dimension
from tillstar.operators.screening import add_optimizer_barrier, require_columns
from tillstar.schema import BATCH_COLUMN, TableSpec
from tillstar.sources.audit import AuditTrail
from tillstar.sources.csv_lines import (
    FILE_NAME,
    FILE_PATH,
    join_quoted_lines,
    read_lines,
)
from tillstar.sources.scratch import materialize


@dataclass(frozen=True)
class CsvFiles:
    """A CSV file or folder. `multi_line` allows line breaks in quoted fields, which a plain path does not."""

    path: str | os.PathLike
    multi_line: bool = False


Source = DataFrame | CsvFiles | str | os.PathLike


def read_csv_files(
    spark: SparkSession, files: CsvFiles | str | os.PathLike, spec: TableSpec
) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header, into string columns.

    A record with invalid quoting or the wrong field count has null fields and its raw text in `malformed_line`.

    Raises:
        ValueError: the files have different headers.
    """
    lines_df = read_source_lines(spark, files, FILE_PATH)
    headers = [
        row.header
        for row in _parse_headers(lines_df)
        .select("header")
        .distinct()
        .limit(2)
        .collect()
    ]
    if len(headers) > 1:
        raise ValueError(
            f"a CSV header does not conform to the others of its delivery: {headers}"
        )
    header = (headers[0] if headers else None) or []
    partition_columns = [name for name in lines_df.columns[3:] if name not in header]
    columns = [
        F.nullif(F.col("fields")[index], F.lit("")).alias(name)
        for index, name in enumerate(_sanitize_column_names(header, spec))
        if name != "malformed_line"
    ]
    records_df = _get_data_records(lines_df).withColumn("ligne", F.col("record"))
    parsed_df = _split(records_df, F.lit(len(header))).select(
        *columns, *partition_columns, "malformed_line"
    )
    require_columns(parsed_df, spec.feed_columns)
    if BATCH_COLUMN not in header:
        return parsed_df
    # Malformed records have no parseable batch ID, so assign them to the latest batch.
    latest_batch_id = F.lit(
        parsed_df.select(
            F.max(F.col(BATCH_COLUMN).try_cast("int")).cast("string")
        ).first()[0]
        or "0"
    )
    return parsed_df.withColumn(
        BATCH_COLUMN, F.nvl2("malformed_line", latest_batch_id, BATCH_COLUMN)
    )


def _sanitize_column_names(header: list[str], spec: TableSpec) -> Iterator[str]:
    """Yield the header names, using `_c<index>` for extra names that are empty or collide case-insensitively."""
    used_names = {"", *spec.feed_columns}
    for index, name in enumerate(header):
        is_required = name in spec.feed_columns and header.index(name) == index
        yield name if is_required or name.lower() not in used_names else f"_c{index}"
        used_names.add(name.lower())


def read_feed(spark: SparkSession, source: Source, spec: TableSpec) -> DataFrame:
    """Read a feed from a DataFrame or CSV files, casting the `lot` column to an integer if present."""
    feed_df = (
        source if isinstance(source, DataFrame) else read_csv_files(spark, source, spec)
    )
    require_columns(feed_df, spec.feed_columns)
    if BATCH_COLUMN not in feed_df.columns:
        return feed_df
    invalid_batch_error = F.raise_error(
        "every row of a feed needs a whole number as its lot"
    )
    return feed_df.withColumn(
        BATCH_COLUMN,
        F.coalesce(F.col(BATCH_COLUMN).try_cast("int"), invalid_batch_error),
    )


def read_batched_feed(source: Source, audit: AuditTrail) -> DataFrame:
    """Read a feed with `read_feed`, assigning the audit trail's next batch ID if it has no `lot` column."""
    feed_df = read_feed(audit.folder.spark, source, audit.spec)
    return (
        feed_df
        if BATCH_COLUMN in feed_df.columns
        else feed_df.withColumn(BATCH_COLUMN, F.lit(audit.next_lot()))
    )


def get_batch_ids(feed_df: DataFrame) -> list[int]:
    """Return the feed's distinct batch IDs in ascending order."""
    return sorted(row[0] for row in feed_df.select(BATCH_COLUMN).distinct().collect())


def read_source_lines(
    spark: SparkSession, source: Source, file_id: str = FILE_NAME
) -> DataFrame:
    """Read numbered lines from files, or return `source` unchanged if it is already a DataFrame."""
    if isinstance(source, DataFrame):
        return source
    files = source if isinstance(source, CsvFiles) else CsvFiles(source)
    lines_df = read_lines(spark, files.path, file_id)
    return materialize(join_quoted_lines(lines_df)) if files.multi_line else lines_df


def _with_record_column(lines_df: DataFrame) -> DataFrame:
    return lines_df.selectExpr("*", f"{strip_trailing_cr('ligne')} AS record")


def _get_data_records(lines_df: DataFrame) -> DataFrame:
    return _with_record_column(lines_df.filter("no_ligne > 1")).filter("record != ''")


def _split(records_df: DataFrame, field_count: Column) -> DataFrame:
    """Add `fields`, which is null for records with invalid quoting or the wrong field count."""
    split_df = add_optimizer_barrier(
        records_df.withColumn("fields", split_fields("record"))
    )
    return split_df.withColumn(
        "fields", F.when(F.array_size("fields") == field_count, F.col("fields"))
    ).withColumn("malformed_line", F.expr("CASE WHEN fields IS NULL THEN ligne END"))


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    headers_df = _with_record_column(lines_df.filter("no_ligne = 1")).withColumn(
        "record", F.regexp_replace("record", "^\ufeff", "")
    )
    return headers_df.select("fichier", split_fields("record").alias("header"))


def check_headers(lines_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Validate headers, returning `usable`, `missing_columns`, `extra_columns` and `data_lines` for each file."""
    line_counts_df = lines_df.groupBy("fichier").agg(
        F.expr("count_if(no_ligne > 1 AND ligne NOT IN ('', chr(13)))")
    )
    required_columns = F.lit(spec.feed_columns)
    header = F.coalesce("header", F.array())
    missing_columns = F.array_except(required_columns, header)
    return (
        line_counts_df.toDF("fichier", "data_lines")
        .join(_parse_headers(lines_df), "fichier", "left")
        .select(
            "fichier",
            (F.size(missing_columns) == 0).alias("usable"),
            missing_columns.alias("missing_columns"),
            F.filter(
                header, lambda name: ~F.array_contains(required_columns, name)
            ).alias("extra_columns"),
            "data_lines",
        )
    )


def parse_feed_columns(lines_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse data lines into the feed's columns as raw strings, skipping files that lack a required column.

    A duplicate column name resolves to its first occurrence. `extra_fields` holds all other fields
    as JSON. A line with invalid quoting, or a different field count from its header, has null
    fields and its raw text in `malformed_line`.
    """
    column_indices = F.transform(
        F.lit(spec.feed_columns),
        lambda name: F.array_position("header", name).cast("int") - 1,
    )
    layouts_df = materialize(
        _parse_headers(lines_df)
        .withColumn("places", column_indices)
        .filter("array_min(places) >= 0")
        .withColumn(
            "others", F.expr("array_except(sequence(0, size(header) - 1), places)")
        )
    )
    split_df = _split(
        join_dimension(_get_data_records(lines_df), layouts_df, "fichier"),
        F.size("header"),
    )
    extra_fields_expr = (
        "to_json(transform(others, i -> struct(header[i] AS name, fields[i] AS value)))"
    )
    return split_df.selectExpr(
        "fichier",
        "no_ligne",
        *[
            f"fields[places[{index}]] AS {name}"
            for index, name in enumerate(spec.feed_columns)
        ],
        f"CASE WHEN fields IS NOT NULL AND size(others) > 0 THEN {extra_fields_expr} END AS extra_fields",
        "malformed_line",
    )
