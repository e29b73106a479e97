"""The Parquet warehouse: five tables and their load audit trail, under one root directory."""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstar.schema import CUSTOMERS, PRODUCTS, SALES, TABLES, TableSpec
from tillstar.session import run_concurrently
from tillstar.sources.audit import AuditTrail
from tillstar.sources.files import Location
from tillstar.sources.scratch import new_scratch_location
from tillstar.sources.star import StarSchema
from tillstar.sources.tables import (
    BY_DAY,
    BY_MONTH,
    UNPARTITIONED,
    Table,
    hash_partition_expr,
)


class Warehouse(StarSchema):
    """A star schema stored as Parquet tables under `root`.

    A load rewrites only the sales date partitions, and the customer and product hash buckets, in which
    it modifies an existing row. `sales_partitioning` and `buckets` apply only at table creation.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | os.PathLike,
        sales_partitioning: str = BY_DAY,
        buckets: int = 16,
    ):
        self.spark = spark
        self.root = Location(spark, root)
        partition_exprs = {SALES: sales_partitioning} | {
            spec: hash_partition_expr(*spec.key, buckets)
            for spec in (CUSTOMERS, PRODUCTS)
        }
        self._tables = {
            spec.name: Table(
                self.root / "tables" / spec.name,
                spec.schema,
                spec.key,
                partition_exprs.get(spec, UNPARTITIONED),
            )
            for spec in TABLES
        }

    @classmethod
    def scratch_copy(
        cls,
        spark: SparkSession,
        source: StarSchema,
        specs: tuple[TableSpec, ...] = TABLES,
    ) -> Warehouse:
        """Copy the given tables for the lifetime of the application, so that loads do not affect `source`."""
        warehouse = cls(spark, new_scratch_location(spark, "warehouse").uri)
        warehouse.create(source, specs)
        return warehouse

    def exists(self) -> bool:
        return self.table(SALES).exists()

    def create(
        self, source: StarSchema | None = None, specs: tuple[TableSpec, ...] = TABLES
    ) -> list[str]:
        """Create any missing tables, populated from `source` if given, and return their names."""

        def create_table(spec: TableSpec) -> bool:
            return self.table(spec).create(source.read(spec) if source else None)

        created = run_concurrently(
            self.spark, [partial(create_table, spec) for spec in specs]
        )
        return [spec.name for spec, is_new in zip(specs, created) if is_new]

    @property
    def sales_lie_by_date(self) -> bool:
        return self.table(SALES).stored_partitioning in (BY_DAY, BY_MONTH)

    def table(self, spec: TableSpec) -> Table:
        return self._tables[spec.name]

    def read(self, spec: TableSpec) -> DataFrame:
        table = self.table(spec)
        if not table.exists():
            raise FileNotFoundError(
                f"the warehouse at {self.root.uri} has no table {spec.name}"
            )
        return table.read()

    def audit(self, spec: TableSpec) -> AuditTrail:
        return AuditTrail(self.root / "audit", spec)
