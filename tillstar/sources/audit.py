"""CSV audit trail that records the outcome of every row in each load.

    <feed>/rejected/<run>/lot=<n>/*.csv     raw values and rejection reasons; absent if a batch has no rejects
    <feed>/processed/<run>/lot=<n>/*.csv    values as stored; header only if a batch has no accepted rows
    <feed>/counts/<run>.csv                 counts of rows read, rejected and loaded per batch
    <feed>/<report>/<run>/*.csv             other reports, such as rejected files

Each run's folder is committed atomically and never overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterable, Sequence
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillstar.functions.csv_fields import identifier
from tillstar.operators.screening import raw_columns
from tillstar.schema import BATCH_COLUMN, TEXT, TableSpec
from tillstar.sources.files import StagedWrite, Location

# Spark's defaults would trim values, escape quotes with a backslash and drop NUL characters.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_MAX_FILES_PER_BATCH = 16


def new_run_id() -> str:
    """Generate a run ID that sorts chronologically and is unique even within the same second."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class ArchivedBatch(NamedTuple):
    lot: int
    run: str


class AuditTrail:
    """Reads and writes one feed's audit files. Table columns come first, followed by any extra columns."""

    def __init__(self, root: Location, spec: TableSpec):
        self.folder = root / spec.feed
        self.spec = spec

    def rejected(self, run_id: str) -> Location:
        return self.folder / "rejected" / run_id

    def processed(self, run_id: str) -> Location:
        return self.folder / "processed" / run_id

    def quarantine(self, run_id: str, validated_df: DataFrame) -> bool:
        """Write the raw values of any rows with a rejection reason. Return whether any were written."""
        columns = [
            *raw_columns(self.spec),
            "reasons",
            *self._extra_columns(validated_df),
        ]
        rejected_df = validated_df.filter("reasons IS NOT NULL").select(columns)
        if rejected_df.isEmpty():
            return False
        self.rejected(run_id).create(
            lambda staging: _write_csv_by_batch(
                _repartition_rejects(rejected_df), staging
            )
        )
        return True

    def archive(
        self,
        run_id: str,
        accepted_df: DataFrame,
        batch_ids: Collection[int] = (),
        drafts: StagedWrite | None = None,
    ) -> None:
        """Write accepted rows with their stored values. Empty batches in `batch_ids` get a header-only file."""
        df = accepted_df.select(*self.spec.columns, *self._extra_columns(accepted_df))
        header = ",".join(name for name in df.columns if name != BATCH_COLUMN) + "\n"

        def write_batches(staging: Location) -> None:
            _write_csv_by_batch(df, staging)
            for partition in {
                f"{BATCH_COLUMN}={batch_id}" for batch_id in batch_ids
            } - set(staging.names()):
                (staging / partition / "part-empty.csv").write_text(header)

        self.processed(run_id).create(write_batches, drafts)

    def record_counts(
        self,
        run_id: str,
        header: Sequence[str],
        counts: Iterable[Sequence[int]],
        drafts: StagedWrite,
    ) -> None:
        lines = [",".join(map(str, row)) + "\n" for row in [header, *counts]]
        (self.folder / "counts" / f"{run_id}.csv").write_text("".join(lines), drafts)

    def report(
        self, run_id: str, name: str, df: DataFrame, drafts: StagedWrite | None = None
    ) -> None:
        (self.folder / name / run_id).create(
            lambda staging: df.write.csv(staging.uri, **CSV_OPTIONS), drafts
        )

    def read_rejected(self, run_id: str | None = None) -> DataFrame:
        """Read `lot`, the raw fields and `reasons` for one run or all runs. Empty strings are read as null."""
        schema = StructType(
            [StructField(name, TEXT) for name in [*self.spec.feed_columns, "reasons"]]
        )
        return self._read(self._runs("rejected", run_id), schema).drop("run")

    def read_processed(self, run_id: str | None = None) -> DataFrame:
        """Read `lot` and the table's typed columns for one run or all runs."""
        return self._read(self._runs("processed", run_id), self.spec.schema).drop("run")

    def archived_lots(self) -> list[ArchivedBatch]:
        """List the batches of all completed runs by batch ID, then run ID. Later entries take precedence."""
        return self._lots_in("processed")

    def read_archived(self, batches: Iterable[ArchivedBatch]) -> DataFrame:
        """Read `run`, `lot` and the typed columns, scanning only the files of the given batches."""
        return self._read(
            [
                self.processed(run_id) / f"{BATCH_COLUMN}={batch_id}"
                for batch_id, run_id in batches
            ],
            self.spec.schema,
        )

    def next_lot(self) -> int:
        """Return the next batch ID after the highest processed or rejected one."""
        return 1 + max(
            (
                batch_id
                for zone in ("processed", "rejected")
                for batch_id, _ in self._lots_in(zone)
            ),
            default=0,
        )

    def _lots_in(self, zone: str) -> list[ArchivedBatch]:
        entries = (
            (run_id, name)
            for run_id in (self.folder / zone).names()
            for name in (self.folder / zone / run_id).names()
        )
        return sorted(
            ArchivedBatch(int(name.split("=")[1]), run_id)
            for run_id, name in entries
            if name.startswith(f"{BATCH_COLUMN}=")
        )

    def _extra_columns(self, validated_df: DataFrame) -> list[str]:
        known_columns = {*self.spec.columns, "raw", "reasons", "verdict", "unknown"}
        return [
            identifier(name)
            for name in validated_df.columns
            if name not in known_columns
        ]

    def _runs(self, zone: str, run_id: str | None) -> list[Location]:
        return [
            self.folder / zone / name
            for name in (self.folder / zone).names()
            if run_id in (None, name)
        ]

    def _read(self, folders: Sequence[Location], schema: StructType) -> DataFrame:
        reader = self.folder.spark.read.schema(schema).options(
            multiLine=True, recursiveFileLookup=True
        )
        df = reader.csv([folder.uri for folder in folders], **CSV_OPTIONS)
        parent, grandparent = (
            F.substring_index(F.substring_index("_metadata.file_path", "/", -n), "/", 1)
            for n in (2, 3)
        )
        is_partitioned = parent.startswith(f"{BATCH_COLUMN}=")
        batch_id = F.when(
            is_partitioned, F.substring_index(parent, "=", -1).try_cast("int")
        )
        return df.select(
            F.when(is_partitioned, grandparent).otherwise(parent).alias("run"),
            batch_id.alias(BATCH_COLUMN),
            *schema.names,
        )


def _get_batch_columns(df: DataFrame) -> list[str]:
    return [BATCH_COLUMN] if BATCH_COLUMN in df.columns else []


def _repartition_rejects(rejected_df: DataFrame) -> DataFrame:
    """Rebalance rejects into fewer files, salting to avoid skew when an entire batch is rejected."""
    salted_df = rejected_df.withColumn(
        "_piece", F.spark_partition_id() % _MAX_FILES_PER_BATCH
    )
    return salted_df.hint("rebalance", *_get_batch_columns(rejected_df), "_piece").drop(
        "_piece"
    )


def _write_csv_by_batch(df: DataFrame, folder: Location) -> None:
    df.write.partitionBy(*_get_batch_columns(df)).csv(folder.uri, **CSV_OPTIONS)
