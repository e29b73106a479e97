"""A keyed Parquet table with atomic commits.

Parquet has no MERGE, and overwriting a directory that the same job reads destroys its data. Each change
is therefore written to a new directory, and committed as a new version only after the write succeeds:

    rows/write=<id>/<column or "part">=<partition>/*.parquet
    versions/<number>.json      manifest of the directories in each partition

A change reads only the partitions that its rows belong to, and rewrites only those in which it
modifies an existing row. A DataFrame stays pinned to the version it was read from. Concurrent
writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillstar.operators.key_filter import KeyFilter
from tillstar.operators.merging import keep_max_per_key
from tillstar.operators.sizing import broadcast_if_small, fits_broadcast
from tillstar.sources.files import Location
from tillstar.sources.scratch import materialize, scratch_step

UNPARTITIONED = "'all'"
BY_MONTH = "trunc(date_id, 'month')"
BY_DAY = "date_id"

VersionMetadata = Mapping[str, object]


def hash_partition_expr(column: str, num_buckets: int) -> str:
    return f"pmod(xxhash64({column}), {num_buckets})"


@dataclass(frozen=True)
class _Version:
    number: int
    partitioning: str
    writes: dict[str, list[str]] = field(default_factory=dict)
    marks: dict[str, object] = field(default_factory=dict)


class Table:
    """A table at `location`, partitioned by the SQL expression `partitioning`.

    The partitioning is fixed when the table is created. If it is a plain column, Spark prunes
    partitions for any filter on it. A change may include `marks`: small JSON metadata values, such
    as the last applied batch ID, that are committed atomically with the data.
    """

    max_pieces = 20

    def __init__(
        self,
        location: Location,
        schema: StructType,
        key: Sequence[str],
        partitioning: str = UNPARTITIONED,
    ):
        self.location = location
        self.schema = schema
        self.key = list(key)
        self.partitioning = partitioning
        self._known = _Version(0, partitioning)
        self._last_published = 0

    def exists(self) -> bool:
        return self._current().number > 0

    @property
    def marks(self) -> VersionMetadata:
        return self._current().marks

    @property
    def stored_partitioning(self) -> str:
        """The partition expression that the table was created with."""
        return self._current().partitioning

    def partitions(self) -> list[str]:
        return sorted(self._current().writes)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the partitions that the rows of `df` belong to."""
        partitioning = self._current().partitioning
        if partitioning == UNPARTITIONED:
            return [] if df.isEmpty() else ["all"]
        partitions_df = (
            df.selectExpr(f"{partitioning} AS part")
            .distinct()
            .selectExpr("string(part)")
        )
        return sorted(row[0] for row in partitions_df.collect())

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. The result is empty if the table does not exist."""
        return self._read(self._current(), partitions)

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return existing rows that match `df` on key and partition, possibly with a few false positives.

        Join to this result instead of the full table to avoid shuffling the remaining rows.
        """
        base = self._current()
        overlap_df = df.filter(
            F.expr(base.partitioning).cast("string").isin(*base.writes)
        )
        overlap_df = materialize(
            overlap_df.select(
                [name for name in self.schema.names if name in df.columns]
            )
        )
        target_df = self._read(base, self.partitions_of(overlap_df))
        return KeyFilter(overlap_df, self.key, like=target_df).candidates(target_df)

    def create(self, df: DataFrame | None = None) -> bool:
        """Create the table if it does not exist, populated from `df` if given. Return whether it was created."""
        base = self._current()
        if base.number > 0:
            return False
        self._publish(base, {} if df is None else self._write(base, df))
        return True

    def overwrite(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        marks: VersionMetadata | None = None,
        arranged: bool = False,
    ) -> None:
        """Overwrite the whole table, or the given partitions, with `df`.

        Set `arranged` to skip the shuffle when `df` is already clustered by partition.
        """
        base = self._current()
        replaced = base.writes if partitions is None else partitions
        retained_writes = {
            part: write_ids
            for part, write_ids in base.writes.items()
            if part not in replaced
        }
        new_writes = self._write(
            base, *([df.limit(0), df.selectExpr(*self._typed())] if arranged else [df])
        )
        if unexpected_partitions := sorted(retained_writes.keys() & new_writes.keys()):
            raise ValueError(
                f"rows belong to partitions that are not being replaced: {unexpected_partitions}"
            )
        self._publish(base, retained_writes | new_writes, marks)

    def upsert(
        self,
        df: DataFrame,
        latest_by: str | None = None,
        marks: VersionMetadata | None = None,
        deleted: str = "false",
        also_in: Collection[str] = (),
    ) -> list[str]:
        """Insert or replace rows by key, and return the partitions that they belong to.

        Keys must be unique unless `latest_by` names an ordering column to deduplicate by. A row that
        matches the SQL condition `deleted` deletes its key. If the partitioning depends on non-key
        columns, `also_in` lists the other partitions that may currently hold a matching row.
        """
        latest_df = keep_max_per_key(df, self.key, [latest_by]) if latest_by else df
        is_changed = F.expr("_deleted OR NOT _new <=> _old")
        return self._merge(
            latest_df, self.schema.names, is_changed, marks, deleted, also_in
        )

    def upsert_greatest(self, df: DataFrame, order_by: Sequence[str]) -> list[str]:
        """For each key, keep the existing or incoming row that is greatest by the SQL expressions `order_by`.

        The operation is idempotent and independent of arrival order.
        """
        return self._merge(
            keep_max_per_key(df, self.key, order_by), order_by, F.expr("_new > _old")
        )

    @contextmanager
    def restored_on_error(self) -> Iterator[None]:
        """If the block raises, roll back its commits made through this instance, but not another writer's."""
        initial_version = self._current()
        try:
            yield
        except BaseException:
            if self._last_published > initial_version.number:
                self._publish(
                    replace(initial_version, number=self._last_published),
                    initial_version.writes,
                )
            raise

    def unused_folders(self) -> list[str]:
        """List the directories that the current version does not reference, for a retention job to remove."""
        referenced = set(self._folders(self._current(), None))
        write_dirs = [
            self.location / "rows" / name for name in (self.location / "rows").names()
        ]
        return sorted(
            {
                (write_dir / part).uri
                for write_dir in write_dirs
                for part in write_dir.names()
            }
            - referenced
        )

    def _version_file(self, number: int) -> Location:
        return self.location / "versions" / f"{number:010}.json"

    def _current(self) -> _Version:
        """Return the latest version. Streams create thousands, so list them only if the cached one is stale."""
        if self._version_file(self._known.number + 1).exists():
            versions_dir = self.location / "versions"
            self._known = _Version(
                **json.loads((versions_dir / versions_dir.names()[-1]).read_text())
            )
        return self._known

    def _folder_column(self, version: _Version) -> str:
        return (
            version.partitioning
            if version.partitioning in self.schema.names
            else "part"
        )

    def _folders(
        self, version: _Version, partitions: Collection[str] | None
    ) -> list[str]:
        return [
            f"{self.location.uri}/rows/write={write_id}/{self._folder_column(version)}={part}"
            for part, write_ids in version.writes.items()
            if partitions is None or part in partitions
            for write_id in write_ids
        ]

    def _read(self, version: _Version, partitions: Collection[str] | None) -> DataFrame:
        spark = self.location.spark
        paths = self._folders(version, partitions)
        if not paths:
            null_exprs = [
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                for field in self.schema
            ]
            return spark.range(0).selectExpr(*null_exprs).limit(0)
        read_schema = StructType([*self.schema, StructField("write", StringType())])
        reader = spark.read.schema(read_schema).option(
            "basePath", (self.location / "rows").uri
        )
        return reader.parquet(*paths).select(self.schema.names)

    def _typed(self) -> list[str]:
        return [
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.schema
        ]

    def _write(
        self, base: _Version, df: DataFrame, clustered_df: DataFrame | None = None
    ) -> dict[str, list[str]]:
        """Write `df` and `clustered_df`. The latter is already clustered by partition, so it is not shuffled."""
        write_id = uuid.uuid4().hex
        partition_col = self._folder_column(base)
        write_dir = self.location / "rows" / f"write={write_id}"
        df = df.selectExpr(*self._typed()).withColumn(
            partition_col, F.expr(base.partitioning)
        )
        # Rebalance to avoid small files while still splitting large partitions across tasks.
        df = (
            df.hint("rebalance", partition_col)
            if base.partitioning != UNPARTITIONED
            else df
        )
        if clustered_df is not None:
            df = df.unionByName(
                clustered_df.withColumn(partition_col, F.expr(base.partitioning))
            )
        df.write.partitionBy(partition_col).parquet(write_dir.uri)
        return {
            name.removeprefix(f"{partition_col}="): [write_id]
            for name in write_dir.names()
        }

    def _merge(
        self,
        df: DataFrame,
        compare_exprs: Sequence[str],
        update_condition: Column,
        marks: VersionMetadata | None = None,
        deleted: str = "false",
        also_in: Collection[str] = (),
    ) -> list[str]:
        """Merge rows with unique keys. `update_condition` reads `compare_exprs` as the structs `_new` and `_old`."""
        base = self._current()
        compare_struct = F.struct(*map(F.expr, compare_exprs))
        partition_expr = F.expr(base.partitioning).cast("string")
        with scratch_step(self.location.spark):
            source_df = materialize(
                df.selectExpr(*self._typed(), f"({deleted}) IS TRUE AS _deleted")
            )
            source_partitions = self.partitions_of(source_df)
            target_df = self._read(base, {*source_partitions, *also_in}).select(
                *self.key, compare_struct.alias("_old"), partition_expr.alias("_part")
            )
            # Even in a very large batch, the rows that fall into existing partitions are often few enough to broadcast.
            overlap_df = (
                source_df
                if also_in or fits_broadcast(source_df)
                else materialize(source_df.filter(partition_expr.isin(*base.writes)))
            )
            target_df = (
                target_df
                if fits_broadcast(overlap_df)
                else KeyFilter(overlap_df, self.key).candidates(target_df)
            )
            joined_df = target_df.join(
                broadcast_if_small(overlap_df).withColumn("_new", compare_struct),
                self.key,
            )
            matched_df = materialize(
                joined_df.select(*self.key, "_part", update_condition.alias("_wins"))
            )

            modified = {
                row[0]
                for row in matched_df.filter("_wins")
                .select("_part")
                .distinct()
                .collect()
            }
            fragmented = {
                part
                for part in source_partitions
                if len(base.writes.get(part, [])) >= self.max_pieces
            }
            changed_keys, unchanged_keys = (
                KeyFilter(matched_df.filter(predicate), self.key)
                for predicate in ("_wins", "NOT _wins")
            )
            upserts_df = unchanged_keys.without(
                source_df.filter("NOT _deleted").drop("_deleted")
            )
            # Shuffle existing rows only if they may be replaced, or to compact a fragmented partition.
            fragmented_df, modified_df = (
                self._read(base, partitions)
                for partitions in (fragmented, modified - fragmented)
            )
            shuffle_df = upserts_df.unionByName(
                changed_keys.without(fragmented_df)
            ).unionByName(changed_keys.cleared(modified_df))
            new_writes = (
                self._write(base, shuffle_df, changed_keys.others(modified_df))
                if source_partitions
                else {}
            )

        writes = {
            part: write_ids
            for part, write_ids in base.writes.items()
            if part not in modified and part not in fragmented
        }
        writes |= {
            part: writes.get(part, []) + write_ids
            for part, write_ids in new_writes.items()
        }
        if writes != base.writes or marks or base.number == 0:
            self._publish(base, writes, marks)
        return source_partitions

    def _publish(
        self,
        base: _Version,
        writes: dict[str, list[str]],
        marks: VersionMetadata | None = None,
    ) -> None:
        version = _Version(
            base.number + 1, base.partitioning, writes, {**base.marks, **(marks or {})}
        )
        self._version_file(version.number).write_text(json.dumps(asdict(version)))
        self._known, self._last_published = version, version.number
