"""Read and write token ids as compressed, random-access shard files for training jobs.

A shard's ids are split into fixed-size blocks. Each block is transposed into four byte planes
(all least significant bytes, then all second bytes, and so on), each compressed separately with zstandard.
The high-order planes are nearly constant and compress very well. The shard file layout is:

    the compressed planes of every block
    the chunk index     an Arrow IPC stream, per block: offset, plane_sizes
    the document index  an Arrow IPC stream, per document: doc_id, n_tokens
    the trailer         the offsets of both indexes and the block size as little-endian uint64, then MAGIC

The Parquet table `manifest` lists each shard with its starting token offset. Every task attempt
uses unique file names, so any file missing from the manifest is an orphan.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.batches import (
    CHUNK_BYTES,
    map_batches,
    sanitize_utf8,
    iter_text_chunks,
    spans,
)
from tillstar.llm.tokenizing import WordwiseEncoder
from tillstar.operators.sizing import get_shuffle_partitions
from tillstar.sources.files import Location
from tillstar.sources.scratch import materialize

MAGIC = b"TOKPLANE"
TOKEN_ID_DTYPE = np.dtype("<u4")
_TRAILER = struct.Struct("<QQQ8s")


def write_tokens(
    docs: DataFrame,
    folder: str | os.PathLike,
    encoder: WordwiseEncoder,
    end_id: int,
    block_size: int = 2**16,
    shard_size: int = 2**28,
) -> None:
    """Tokenize each `text`, append `end_id`, and write the token ids to a new folder in ascending `doc_id` order.

    A null text is treated as empty and produces only `end_id`; a text may span any number of blocks. Null
    doc ids sort last. Rows that share a `doc_id` are all written, ordered by a hash of their text. Other columns
    are ignored, and empty input produces an empty manifest. A shard is closed once it reaches `shard_size` tokens.
    """
    target = Location(docs.sparkSession, folder)
    if target.exists():
        raise FileExistsError(target.uri)
    # Include the source partition id to reduce skew from heavily duplicated rows.
    sort_keys = (F.asc_nulls_last("doc_id"), "digest", "origin")
    sorted_docs = (
        docs.select(F.col("doc_id").cast("long"), sanitize_utf8("text").alias("text"))
        .selectExpr("*", "xxhash64(text) AS digest", "spark_partition_id() AS origin")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(F.spark_partition_id().alias("task"), "doc_id", "text")
    )
    writer = docs.sparkSession.sparkContext.broadcast(
        _TaskWriter(
            (target / "shards").full_uri, encoder, end_id, block_size, shard_size
        )
    )
    shards_schema = "task int, part int, file string, n_documents long, n_tokens long"
    shards = materialize(
        map_batches(
            sorted_docs, lambda batches: writer.value.write(batches), shards_schema
        )
    )
    start = F.sum("n_tokens").over(Window.orderBy("task", "part")) - F.col("n_tokens")
    shards.select(
        "file", start.alias("start"), "n_documents", "n_tokens"
    ).write.parquet((target / "manifest").uri)


def read_tokens(spark: SparkSession, folder: str | os.PathLike) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens`, `ids` (little-endian uint32)."""
    source = Location(spark, folder)
    shards = spark.read.parquet((source / "manifest").uri).select("file", "start")
    read_partition = partial(_read_documents, folder=(source / "shards").full_uri)
    repartitioned = shards.repartitionByRange(get_shuffle_partitions(shards), "start")
    return map_batches(
        repartitioned,
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


@contextmanager
def open_shard(uri: str) -> Iterator[ShardReader]:
    """Open a shard file for random access without Spark."""
    file_system, path = _resolve_filesystem(uri)
    with file_system.open_input_file(path) as file:
        yield ShardReader(file)


class ShardWriter:
    """Streams token ids to a shard file, buffering only the indexes and a partial block."""

    def __init__(self, file: pa.NativeFile, block_size: int):
        self.n_tokens = 0
        self.n_documents = 0
        self._file = file
        self._block_size = block_size
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._waiting = np.empty(0, TOKEN_ID_DTYPE)
        self._chunks: list[dict] = []
        self._documents: list[pa.RecordBatch] = []

    def add(self, documents: pa.RecordBatch, ids: np.ndarray) -> None:
        self._documents.append(documents)
        self.n_documents += len(documents)
        self.n_tokens += len(ids)
        self._waiting = np.concatenate([self._waiting, ids.astype(TOKEN_ID_DTYPE)])
        while len(self._waiting) >= self._block_size:
            self._write_block()

    def finish(self) -> None:
        if len(self._waiting):
            self._write_block()
        offsets = []
        for index in (
            pa.Table.from_pylist(self._chunks),
            pa.Table.from_batches(self._documents).combine_chunks(),
        ):
            offsets.append(self._file.tell())
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(
                sink, index.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
            ) as stream:
                stream.write_table(index)
            self._file.write(sink.getvalue())
        self._file.write(_TRAILER.pack(*offsets, self._block_size, MAGIC))

    def _write_block(self) -> None:
        block, self._waiting = np.split(self._waiting, [self._block_size])
        transposed = block.view(np.uint8).reshape(len(block), -1).T.copy()
        planes = [self._compressor.compress(plane) for plane in transposed]
        self._chunks.append(
            {
                "offset": self._file.tell(),
                "plane_sizes": [len(plane) for plane in planes],
            }
        )
        self._file.write(b"".join(planes))


class ShardReader:
    """Reads any range of token ids from a shard, decompressing only the blocks it overlaps."""

    def __init__(self, file: pa.NativeFile):
        trailer_offset = file.size() - _TRAILER.size
        chunks_offset, docs_offset, self._block_size, magic = _TRAILER.unpack(
            file.read_at(_TRAILER.size, trailer_offset)
        )
        if magic != MAGIC:
            raise ValueError("not a complete token shard")
        self._file = file
        self._chunks, self.documents = (
            pa.ipc.open_stream(file.read_at(stop - start, start)).read_all()
            for start, stop in pairwise([chunks_offset, docs_offset, trailer_offset])
        )
        self._decompressor = zstandard.ZstdDecompressor()
        self._block = lru_cache(1)(self._read_block)

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in the shard-relative range [`start`, `end`)."""
        first_block, offset = divmod(start, self._block_size)
        blocks = [
            self._block(block_idx)
            for block_idx in range(first_block, -(-end // self._block_size))
        ]
        return np.concatenate([np.empty(0, TOKEN_ID_DTYPE), *blocks])[
            offset : offset + end - start
        ]

    def _read_block(self, block_idx: int) -> np.ndarray:
        plane_offsets = np.cumsum(
            [0, *self._chunks["plane_sizes"][block_idx].as_py()]
        ).tolist()
        compressed = self._file.read_at(
            plane_offsets[-1], self._chunks["offset"][block_idx].as_py()
        )
        planes = [
            self._decompressor.decompress(compressed[start:end])
            for start, end in pairwise(plane_offsets)
        ]
        return (
            np.stack([np.frombuffer(plane, np.uint8) for plane in planes], axis=1)
            .view(TOKEN_ID_DTYPE)
            .ravel()
        )


@dataclass(frozen=True)
class _TaskWriter:
    folder: str
    encoder: WordwiseEncoder
    end_id: int
    block_size: int
    shard_size: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write one sorted partition of documents and yield metadata for each shard file."""
        file_system, path = _resolve_filesystem(self.folder)
        encoded_chunks = self._encode(batches)
        for part, first_chunk in enumerate(encoded_chunks):
            partition_id = first_chunk[0]
            file_name = f"{partition_id:06d}-{part:03d}-{uuid.uuid4().hex}.tok"
            file_system.create_dir(path)
            with file_system.open_output_stream(f"{path}/{file_name}") as file:
                shard = ShardWriter(file, self.block_size)
                for _, documents, ids in chain([first_chunk], encoded_chunks):
                    shard.add(documents, ids)
                    if shard.n_tokens >= self.shard_size:
                        break
                shard.finish()
            metadata = {
                "task": np.int32([partition_id]),
                "part": np.int32([part]),
                "file": [file_name],
            }
            yield pa.record_batch(
                {
                    **metadata,
                    "n_documents": [shard.n_documents],
                    "n_tokens": [shard.n_tokens],
                }
            )

    def _encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
        for batch in batches:
            row_offset = 0
            for texts in iter_text_chunks(batch["text"], 3 * CHUNK_BYTES):
                ids = self.encoder.encode(texts)
                offsets = ids.offsets.to_numpy().astype(np.int64)
                # Copy the doc ids, since a slice would keep the whole batch in memory until the shard is closed.
                doc_ids = batch["doc_id"].take(
                    np.arange(row_offset, row_offset + len(texts))
                )
                row_offset += len(texts)
                documents = pa.record_batch(
                    {"doc_id": doc_ids, "n_tokens": np.diff(offsets) + 1}
                )
                yield batch["task"][0].as_py(), documents, np.insert(
                    ids.values.to_numpy(), offsets[1:], self.end_id
                )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    # Hadoop and Arrow use different URI schemes for S3.
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _read_documents(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for manifest_entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_shard(f"{folder}/{manifest_entry['file']}") as shard:
            doc_ids, lengths = (
                shard.documents["doc_id"].combine_chunks(),
                shard.documents["n_tokens"].to_numpy(),
            )
            offsets = np.concatenate([[0], np.cumsum(lengths)])
            for start, end in spans(lengths, CHUNK_BYTES // TOKEN_ID_DTYPE.itemsize):
                ids = shard.read(int(offsets[start]), int(offsets[end]))
                tokens_per_doc = np.split(
                    ids, offsets[start + 1 : end] - offsets[start]
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[start:end],
                        "start": manifest_entry["start"] + offsets[start:end],
                        "n_tokens": lengths[start:end],
                        "ids": pa.array(
                            [tokens.tobytes() for tokens in tokens_per_doc], pa.binary()
                        ),
                    }
                )
