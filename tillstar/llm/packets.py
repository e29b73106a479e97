"""Shuffle large numbers of small records by key as compressed arrays instead of one row per record."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from io import BytesIO
from struct import Struct

import numpy as np
import pyarrow as pa
import zstandard

PACKETS_SCHEMA = "shard int, packet binary"
# Packet header: shard count, shard id, record count.
_HEADER = Struct("<III")


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least `target_bytes` bytes. The last table may be smaller."""
    buffered, n_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= target_bytes:
            yield pa.Table.from_batches(buffered)
            buffered, n_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def partition_into_packets(
    shards: int, keys: np.ndarray, *values: np.ndarray
) -> pa.RecordBatch:
    """Hash-partition integer records by key into `PACKETS_SCHEMA` rows, one per non-empty shard.

    Each key's remainder can be recovered from the shard id, so adding shards does not increase the record size.
    """
    order = np.argsort(keys, kind="stable")
    quotients, remainders = np.divmod(keys, shards)
    shard_ids = ((remainders + _compute_shard_offsets(quotients, shards)) % shards)[
        order
    ].astype(np.min_scalar_type(shards))
    shard_sizes = np.bincount(shard_ids)
    nonempty_shards = np.flatnonzero(shard_sizes)
    packets = []
    for shard_id, indices in zip(
        nonempty_shards,
        np.split(
            order[np.argsort(shard_ids, kind="stable")],
            np.cumsum(shard_sizes[nonempty_shards]),
        ),
    ):
        fields = np.stack(
            [
                np.diff(quotients[indices], prepend=0),
                *(field[indices] for field in values),
            ]
        ).astype("<i8")
        # Deltas between sorted keys are small, and grouping bytes by significance improves compression.
        byte_planes = (
            fields.view(np.uint8)
            .reshape(len(fields), -1, 8)
            .transpose(0, 2, 1)
            .reshape(8 * len(fields), -1)
        )
        nonzero_mask = byte_planes.any(axis=1)
        frames = (
            zstandard.compress(plane.tobytes(), 1)
            for plane in byte_planes[nonzero_mask]
        )
        packets.append(
            b"".join(
                [
                    _HEADER.pack(shards, shard_id, len(indices)),
                    np.packbits(nonzero_mask).tobytes(),
                    *frames,
                ]
            )
        )
    return pa.record_batch(
        {
            "shard": pa.array(nonempty_shards, pa.int32()),
            "packet": pa.array(packets, pa.binary()),
        }
    )


def unpack(packet: pa.Scalar, num_fields: int) -> np.ndarray:
    """Decode a packet into a matrix with the ascending keys in row 0, followed by one row per value field."""
    stream = BytesIO(packet.as_py())
    shards, shard_id, num_records = _HEADER.unpack(stream.read(_HEADER.size))
    plane_indices = np.flatnonzero(
        np.unpackbits(np.frombuffer(stream.read(num_fields), np.uint8))
    )
    payload = (
        zstandard.ZstdDecompressor()
        .stream_reader(stream, read_across_frames=True)
        .read()
    )
    record_bytes = np.zeros((num_fields, num_records, 8), np.uint8)
    record_bytes[plane_indices // 8, :, plane_indices % 8] = np.frombuffer(
        payload, np.uint8
    ).reshape(len(plane_indices), num_records)
    records = record_bytes.view("<i8").reshape(num_fields, num_records)
    quotients = np.cumsum(records[0])
    records[0] = (
        quotients * shards
        + (shard_id - _compute_shard_offsets(quotients, shards)) % shards
    )
    return records


def _compute_shard_offsets(quotients: np.ndarray, shards: int) -> np.ndarray:
    """Hash each quotient to a shard offset so that patterns in the keys do not cause skew."""
    return (quotients.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 32).view(
        np.int64
    ) % shards
