"""Publish tables as plain Parquet folders at stable paths that any SQL or BI tool can read."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillstar.functions.dates import month_start
from tillstar.operators.sizing import fits_broadcast
from tillstar.schema import SALES, TABLES, TableSpec
from tillstar.session import map_concurrently
from tillstar.sources.files import StagedWrite, Location
from tillstar.sources.star import StarSchema

_PUBLISHED_MARKER = "_PUBLISHED"


def publish(target: Location, write_fn: Callable[[Location], None]) -> None:
    """Stage a new version next to `target` and swap it in once it is complete.

    The previous version is kept as a hidden `_replaced-*` sibling, for a retention job to remove.

    Raises:
        FileExistsError: `target` contains data that is not a previously published version.
    """
    if target.names() and not (target / _PUBLISHED_MARKER).exists():
        raise FileExistsError(f"{target.uri} is in use, and is not an earlier edition")
    with StagedWrite(replace=True) as staged_write:
        staging = staged_write.of(target)
        write_fn(staging)
        (staging / _PUBLISHED_MARKER).write_text("")


def write_by_month(
    sales_df: DataFrame, folder: Location, arranged: bool = False
) -> None:
    """Write sales partitioned by `month_start`. If there are no rows, write an empty file to preserve the schema.

    Set `arranged` to skip the shuffle when the sales are already clustered by day or month.
    """
    df = sales_df.select("*", month_start())
    (df if arranged else df.hint("rebalance", "month_start")).write.parquet(
        folder.uri, partitionBy="month_start"
    )
    if not folder.names():
        df.limit(0).write.parquet(folder.uri, mode="append")


class PublishedStarSchema(StarSchema):
    """The five tables published at `<folder>/ventes`, `<folder>/produits`, etc., with sales partitioned by month."""

    def __init__(self, folder: Location):
        self.folder = folder

    def exists(self) -> bool:
        return (self.folder / _PUBLISHED_MARKER).exists()

    def read(self, spec: TableSpec) -> DataFrame:
        return self.folder.spark.read.parquet((self.folder / spec.name).uri).select(
            spec.columns
        )

    def replace_with(self, star: StarSchema) -> None:
        """Publish all five tables together from one snapshot. On failure, the previous version remains in place."""
        snapshot = star.snapshot()

        def write_table(spec: TableSpec, staging: Location) -> None:
            if spec is SALES:
                # Rebalance a small table even if it is already clustered, to produce fewer files.
                write_by_month(
                    snapshot.sales,
                    staging / spec.name,
                    star.sales_lie_by_date and not fits_broadcast(snapshot.sales),
                )
            else:
                snapshot.read(spec).write.parquet((staging / spec.name).uri)

        publish(
            self.folder,
            lambda staging: map_concurrently(
                staging.spark, TABLES, lambda spec: write_table(spec, staging)
            ),
        )
