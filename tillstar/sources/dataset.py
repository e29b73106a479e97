"""Reader for a folder of Parquet extracts, containing the stored tables and the raw feeds to load."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.screening import require_columns
from tillstar.schema import TABLES, TableSpec
from tillstar.sources.files import Location
from tillstar.sources.published import PublishedStarSchema
from tillstar.sources.star import StarSchema
from tillstar.sources.warehouse import Warehouse


class Dataset(StarSchema):
    """Reads `fact_ventes.parquet`, `dim_*.parquet`, `raw_*.parquet`, `csv_*.parquet` and the planning tables."""

    def __init__(self, spark: SparkSession, folder: str | os.PathLike):
        self.spark = spark
        self.folder = os.fspath(folder)
        self._checked: set[str] = set()

    def read(self, spec: TableSpec) -> DataFrame:
        path = self._path(spec.extract)
        if path not in self._checked:
            # With an explicit schema, Spark would silently read missing columns as null.
            require_columns(self.spark.read.parquet(path), spec.columns)
            self._checked.add(path)
        return self.spark.read.schema(spec.schema).parquet(path)

    def feed(self, spec: TableSpec) -> DataFrame:
        """Read a table's feed: the raw fields, followed by `lot` (batch ID) and `recu_le` (arrival time)."""
        return self.spark.read.parquet(self._path(f"raw_{spec.feed}"))

    def feeds(
        self, specs: tuple[TableSpec, ...] = TABLES
    ) -> dict[TableSpec, DataFrame]:
        return {spec: self.feed(spec) for spec in specs}

    def lines(self, spec: TableSpec) -> DataFrame:
        """Read the unparsed lines of a table's CSV files: `fichier`, `no_ligne` and `ligne`."""
        return self.spark.read.parquet(self._path(f"csv_{spec.feed}"))

    @property
    def stock(self) -> DataFrame:
        """Inventory by product and store: units on hand (`stock`) as of `date_stock`, and unit cost (`cout_unitaire`)."""
        return self.spark.read.parquet(self._path("stock_magasins"))

    @property
    def offers(self) -> DataFrame:
        """Campaign offers: `offre_id`, name (`offre`), weekday (`moment`) and cost (`cout`)."""
        return self.spark.read.parquet(self._path("offres"))

    @property
    def mailings(self) -> DataFrame:
        """Randomly assigned `offre_id` (null for the control group) and spend (`depense`) by customer and past campaign."""
        return self.spark.read.parquet(self._path("envois"))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def open_star_schema(spark: SparkSession, folder: str | os.PathLike) -> StarSchema:
    """Open the star schema in a folder, detecting whether it is a warehouse, a published copy or Parquet extracts."""
    candidates = (
        Warehouse(spark, folder),
        PublishedStarSchema(Location(spark, folder)),
    )
    return next((star for star in candidates if star.exists()), Dataset(spark, folder))
