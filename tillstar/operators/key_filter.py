"""Pre-filtering of join inputs, so that rows with no matching key are not shuffled."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.sizing import fits_broadcast
from tillstar.sources.scratch import materialize

_KEYS_PER_SLOT = 5
_MAX_SLOTS = 2**20


class KeyFilter:
    """Filter a much larger DataFrame by the `key` columns of a stored table.

    `like` provides the join key types of the DataFrame to be filtered.

    If the table is too large to broadcast, a Bloom filter of bounded size is built from its keys and
    only rows that pass it are shuffled. More keys raise the false positive rate but do not affect correctness.
    """

    def __init__(
        self, keys_df: DataFrame, key: Sequence[str], like: DataFrame | None = None
    ):
        self.key = list(key)
        self.keys = keys_df.select(self.key)
        self._masks = None
        if not fits_broadcast(keys_df):
            # Cast to a common type: equal values of different types can hash differently.
            widened_keys = (
                self.keys if like is None else self.keys.union(like.select(self.key))
            )
            self._hash = F.xxhash64(
                *(
                    F.col(field.name).cast(field.dataType)
                    for field in widened_keys.schema
                )
            )
            self._slots = min(keys_df.count() // _KEYS_PER_SLOT + 1, _MAX_SLOTS)
            keys_by_slot = self.keys.groupBy(self._slot().alias("_slot"))
            self._masks = materialize(
                keys_by_slot.agg(F.bit_or(self._bits()).alias("_mask"))
            )

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return all rows with a matching key, possibly with false positives. Does not shuffle."""
        if self._masks is None:
            return rows.join(F.broadcast(self.keys), self.key, "left_semi")
        return self._sifted(rows, "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows that `candidates` excludes. Does not shuffle."""
        if self._masks is None:
            return rows.join(F.broadcast(self.keys), self.key, "left_anti")
        return self._sifted(rows, "left_anti")

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return exactly the rows with a matching key (a left semi join)."""
        if self._masks is None:
            return self.candidates(rows)
        return self.candidates(rows).join(
            self.keys.hint("merge"), self.key, "left_semi"
        )

    def cleared(self, rows: DataFrame) -> DataFrame:
        """Return the false positives: rows in `candidates` but not in `matching`."""
        if self._masks is None:
            return rows.limit(0)
        return self.candidates(rows).join(
            self.keys.hint("merge"), self.key, "left_anti"
        )

    def without(self, rows: DataFrame) -> DataFrame:
        """Return exactly the rows with no matching key (a left anti join)."""
        return self.others(rows).unionByName(self.cleared(rows))

    def _slot(self) -> Column:
        return F.shiftrightunsigned(self._hash, 24) % self._slots

    def _bits(self) -> Column:
        bit_positions = (
            F.shiftright(self._hash, offset).bitwiseAND(63).cast("int")
            for offset in range(0, 24, 6)
        )
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in bit_positions
        )
        return reduce(lambda left, right: left.bitwiseOR(right), bits)

    def _sifted(self, rows: DataFrame, how: str) -> DataFrame:
        might_contain = (self._slot() == F.col("_slot")) & (
            F.bitwise_not("_mask").bitwiseAND(self._bits()) == 0
        )
        return rows.join(F.broadcast(self._masks), might_contain, how)
