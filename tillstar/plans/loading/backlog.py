"""Bulk-load CSV files, treating each file as a separate delivery with its own header."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.cleaning import clean_text
from tillstar.operators.merging import keep_max_per_key
from tillstar.operators.screening import filter_valid, validate_feed
from tillstar.plans.loading.load import count_rows_per_delivery
from tillstar.schema import TableSpec
from tillstar.session import run_concurrently
from tillstar.sources.audit import AuditTrail, new_run_id
from tillstar.sources.csv_feeds import (
    Source,
    parse_feed_columns,
    check_headers,
    read_source_lines,
)
from tillstar.sources.files import StagedWrite
from tillstar.sources.scratch import materialize, scratch_step
from tillstar.sources.warehouse import Warehouse


@dataclass(frozen=True)
class BacklogReport:
    """Result of a backlog load. Both tables are saved in the audit trail under `backlogs/<run>`.

    Attributes:
        run: the run ID, used to name its directories in the audit trail.
        files: missing columns and counts of rows read, rejected and loaded, per file.
        origins: the source file (`fichier`) and line number (`no_ligne`) of each loaded key.
    """

    run: str
    files: DataFrame
    origins: DataFrame


def _check_files(lines: DataFrame, spec: TableSpec) -> DataFrame:
    missing_columns = F.array_join("missing_columns", ",").alias("missing_columns")
    return check_headers(lines, spec).select(
        "fichier", "usable", missing_columns, "data_lines"
    )


def read_files(spark: SparkSession, source: Source, audit: AuditTrail) -> DataFrame:
    """Read the raw fields of all usable files into one DataFrame, with missing values as null.

    `source` is a DataFrame of lines or a directory of files. Files with missing columns and the text
    of `malformed` lines are reported in the audit trail.
    """
    lines = read_source_lines(spark, source)
    spec = audit.spec
    run_id = new_run_id()
    parsed = materialize(parse_feed_columns(lines, spec).drop("extra_fields"))
    malformed = parsed.filter("malformed_line IS NOT NULL").select(
        "fichier", "no_ligne", "malformed_line"
    )
    run_concurrently(
        spark,
        [
            lambda: audit.report(
                run_id, "refused_files", _check_files(lines, spec).filter("NOT usable")
            ),
            lambda: audit.report(run_id, "malformed_lines", malformed),
        ],
    )
    return parsed.select(
        "fichier",
        "no_ligne",
        F.isnotnull("malformed_line").alias("malformed"),
        *[
            F.when(clean_text(name).isNotNull(), F.col(name)).alias(name)
            for name in spec.feed_columns
        ],
    )


def load_files(warehouse: Warehouse, spec: TableSpec, source: Source) -> BacklogReport:
    """Load a DataFrame of lines or a directory of files, as if upserting each file in filename order.

    A file missing a required column is rejected entirely; the remaining files are still loaded.
    """
    spark = warehouse.spark
    table = warehouse.table(spec)
    audit = warehouse.audit(spec)
    run_id = new_run_id()
    report_dir = audit.folder / "backlogs" / run_id
    with scratch_step(spark), table.restored_on_error(), StagedWrite() as staging:
        lines = read_source_lines(spark, source)
        validated = validate_feed(
            parse_feed_columns(lines, spec),
            spec,
            warehouse.known_keys(spec),
            delivery="fichier",
        )
        valid_rows = filter_valid(validated).select(
            *spec.columns, "fichier", "no_ligne"
        )
        latest_rows = materialize(keep_max_per_key(valid_rows, spec.key, ["fichier"]))
        file_stats = (
            _check_files(lines, spec)
            .join(count_rows_per_delivery(validated, "fichier"), "fichier", "left")
            .fillna(0)
        )
        staging_dir = staging.of(report_dir)
        writes = [
            lambda: audit.quarantine(run_id, validated),
            lambda: table.upsert(latest_rows),
            lambda: file_stats.write.parquet((staging_dir / "files").uri),
            lambda: latest_rows.drop(*spec.attributes).write.parquet(
                (staging_dir / "origins").uri
            ),
            lambda: audit.archive(run_id, filter_valid(validated), drafts=staging),
        ]
        run_concurrently(spark, writes)
    return BacklogReport(
        run_id,
        *(spark.read.parquet((report_dir / name).uri) for name in ("files", "origins")),
    )
