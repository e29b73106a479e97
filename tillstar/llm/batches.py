"""Helpers for running NumPy and Arrow code on executors in bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.sizing import get_shuffle_partitions
from tillstar.sources.shipping import distribute_library

CHUNK_BYTES = 2 * 2**20


def spans(weights: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Split rows into consecutive (start, end) ranges, each exceeding the budget by at most its last row."""
    span_ids = (np.cumsum(weights, dtype=np.int64) - weights) // budget
    return pairwise(
        [*np.flatnonzero(np.diff(span_ids, prepend=-1)).tolist(), len(weights)]
    )


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield chunks of roughly `chunk_bytes` bytes without splitting individual texts."""
    for start, end in spans(pc.binary_length(texts).to_numpy(), chunk_bytes):
        yield texts[start:end]


def sanitize_utf8(text_col: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD so Python can decode the text."""
    return F.coalesce(F.make_valid_utf8(text_col), F.lit(""))


def map_texts(
    text_col: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` as an Arrow UDF to arrays of texts cleaned by `sanitize_utf8`.

    `func` is broadcast, so any model or cache it holds is deserialized once per Python worker.
    """
    spark = SparkSession.active()
    distribute_library(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(broadcast_func.value, iter_text_chunks(batch))

    # Marked nondeterministic only to stop Spark from re-evaluating the UDF for each filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(sanitize_utf8(text_col))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Distribute this library to the executors and apply `func` with `mapInArrow`."""
    distribute_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group with a fixed partition count so Spark does not coalesce small, compute-heavy groups into a few tasks."""
    return df.repartition(get_shuffle_partitions(df), *keys).groupBy(*keys)


def split_batches_by_column(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split each batch into one batch per distinct value of `column`."""
    return (
        batch.filter(pc.equal(batch[column], value))
        for batch in batches
        for value in pc.unique(batch[column])
    )


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_struct(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
