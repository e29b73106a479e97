"""Storage-independent read access to the five star schema tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillstar.schema import (
    CALENDAR,
    CUSTOMERS,
    PRODUCTS,
    SALES,
    STORES,
    TABLES,
    TableSpec,
)


class StarSchema(ABC):
    """The sales fact table and its four dimensions."""

    @abstractmethod
    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table described by `spec`."""

    @property
    def sales(self) -> DataFrame:
        return self.read(SALES)

    @property
    def sales_lie_by_date(self) -> bool:
        """Whether sales are known to be partitioned by date, so that no file spans two months."""
        return False

    @property
    def products(self) -> DataFrame:
        return self.read(PRODUCTS)

    @property
    def customers(self) -> DataFrame:
        return self.read(CUSTOMERS)

    @property
    def stores(self) -> DataFrame:
        return self.read(STORES)

    @property
    def calendar(self) -> DataFrame:
        return self.read(CALENDAR)

    def known_keys(self, spec: TableSpec) -> dict[str, DataFrame]:
        """Map each foreign key column of `spec` to the keys of the dimension it references."""
        return {
            dimension.key[0]: self.read(dimension).select(*dimension.key)
            for dimension in spec.references
        }

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the current state of all five tables."""
        return Snapshot({spec: self.read(spec) for spec in TABLES})

    def create_views(self) -> None:
        """Register each table's current state as temp views, e.g. `ventes` and `fact_ventes`."""
        for spec in TABLES:
            df = self.read(spec)
            df.createOrReplaceTempView(spec.name)
            df.createOrReplaceTempView(spec.extract)


class Snapshot(StarSchema):
    """A star schema backed by the given DataFrames."""

    def __init__(self, tables: Mapping[TableSpec, DataFrame]):
        self._tables = {spec.name: df for spec, df in tables.items()}

    def read(self, spec: TableSpec) -> DataFrame:
        return self._tables[spec.name]
