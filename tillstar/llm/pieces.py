"""Single-pass SentencePiece BPE encoding, and decoding.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is
compatible, meaning that it encodes to itself. Each prefix of a text therefore has exactly one valid
last piece: the one ending there that is compatible with the last piece before it. An Aho-Corasick
automaton finds the pieces that end at each position, a dynamic programming table stores the valid
one, and the token ids are recovered by backtracking. No merges are applied to the text itself.
"""

from __future__ import annotations

import math
import os
from functools import cache, cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillstar.llm.batches import map_texts, to_struct
from tillstar.llm.tokenizing import WordwiseEncoder
from tillstar.sources.shipping import distribute_library

SPACE_MARKER = "\u2581"
_PAIR_CACHE_SIZE = 2**17


def encode(text: Column | str, model_path: str | os.PathLike) -> Column:
    """Encode the full text to the same token ids as the sentencepiece library, without BOS or EOS ids.

    `model_path` must point to a BPE model with byte fallback. Null or empty text produces no ids. Rows are
    encoded independently, so duplicate rows, extra columns and empty tables need no special handling.
    """
    return map_texts(text, PieceCodec(model_path).encode, "array<int>")


def decode(ids: Column | str, model_path: str | os.PathLike) -> Column:
    """Decode an array of token ids to text. Null ids are skipped, and a null array decodes to an empty string."""
    distribute_library(SparkSession.active())
    codec = PieceCodec(model_path)

    def apply(batch: pa.Array) -> pa.Array:
        return codec.decode(batch)

    return F.arrow_udf(apply, "string")(
        F.coalesce(F.array_compact(ids), F.array()).cast("array<int>")
    )


def round_trip(text: Column | str, model_path: str | os.PathLike) -> Column:
    """Encode and decode in one pass, returning a struct of the token `ids` and the `decoded` text."""
    return map_texts(
        text, PieceCodec(model_path).round_trip, "ids array<int>, decoded string"
    )


class PieceCodec(WordwiseEncoder):
    """SentencePiece codec that is serialized as raw model bytes and builds its automaton lazily on the executors."""

    def __init__(self, path: str | os.PathLike):
        self._model = Path(path).read_bytes()
        _validate_model(SentencePieceProcessor(model_proto=self._model), path)

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _table(self) -> PrefixTable:
        return PrefixTable(self._processor)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = [
            self._processor.normalize(text).replace(SPACE_MARKER, " ")
            for text in texts.to_pylist()
        ]
        return super().encode(pa.array(normalized, pa.large_string()))

    def encode_words(self, words: pa.LargeStringArray) -> pa.ListArray:
        return pa.array(
            list(map(self._table.encode, words.to_numpy(zero_copy_only=False))),
            pa.list_(pa.int32()),
        )

    def cuts(self, text_bytes: np.ndarray) -> np.ndarray:
        """Return safe split offsets: character boundaries whose adjacent byte pair does not occur in any piece."""
        return (
            np.flatnonzero(
                self._table.separable.take(
                    text_bytes[:-1].astype(np.uint16) << 8 | text_bytes[1:]
                )
            )
            + 1
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        values = ids.values.to_numpy()
        rows = (
            values[start:end].tolist()
            for start, end in pairwise(ids.offsets.to_pylist())
        )
        return pa.array(
            [self._processor.decode(row) if row else "" for row in rows], pa.string()
        )

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return to_struct(ids=ids, decoded=self.decode(ids))


class PrefixTable:
    """BPE encoder for normalized text in which `SPACE_MARKER` has been replaced with a plain space."""

    def __init__(self, processor: SentencePieceProcessor):
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        regular_ids = (
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        )
        self.ids = {
            processor.id_to_piece(piece_id).replace(SPACE_MARKER, " "): piece_id
            for piece_id in regular_ids
        }
        self._scores = {
            piece: processor.get_score(piece_id) for piece, piece_id in self.ids.items()
        }
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self.separable = np.ones((256, 256), bool)
        self.separable[:, 0x80:0xC0] = False
        self.separable[
            tuple(
                zip(*{pair for piece in self.ids for pair in pairwise(piece.encode())})
            )
        ] = False
        self._automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self._history = cache(self._merge_history)
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._test_pair)

    def encode(self, text: str) -> list[int]:
        # last_piece[n] is the final piece in the encoding of text[:n], or empty after an out-of-vocabulary character.
        last_piece = [""] * (len(text) + 1)
        is_compatible = self._compatible
        for end, piece in self._automaton.iter(text):
            end += 1
            if not last_piece[end] and is_compatible(
                last_piece[end - len(piece)], piece
            ):
                last_piece[end] = piece

        reversed_ids, end = [], len(text)
        while end:
            if piece := last_piece[end]:
                reversed_ids.append(self.ids[piece])
            else:
                reversed_ids.extend(
                    self._byte_ids[byte] for byte in reversed(text[end - 1].encode())
                )
            end -= len(piece) or 1
        return reversed_ids[::-1]

    def _merge_history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) for each step of merging characters into `piece`.

        Return an empty list if the piece is unreachable by merging.
        """
        symbols, states = list(piece), []
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores)
            if best_score == -math.inf:
                return []
            states.append((symbols[0], symbols[-1], best_score))
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return [*states, (piece, piece, -math.inf)]

    def _test_pair(self, left: str, right: str) -> bool:
        """Check that two adjacent pieces form without a merge across their boundary. Ties go to the leftmost merge."""
        if not left or not self._history(right):
            return bool(self._history(right))
        left_states = iter(self._history(left))
        right_states = iter(self._history(right))
        _, left_edge, left_score = next(left_states)
        right_edge, _, right_score = next(right_states)
        while True:
            boundary_score = self._scores.get(left_edge + right_edge, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                _, left_edge, left_score = next(left_states)
            else:
                right_edge, _, right_score = next(right_states)


def _validate_model(processor: SentencePieceProcessor, path: str | os.PathLike) -> None:
    """Raise ValueError if the model's encoding of a vocabulary sample differs from BPE with byte fallback."""
    table = PrefixTable(processor)
    sample = "".join(list(table.ids)[::50]) + "\U0010fffd"
    normalized = processor.normalize(sample).replace(SPACE_MARKER, " ")
    if table.encode(normalized) != processor.encode(sample):
        raise ValueError(f"{path} is not a BPE model with byte fallback")
