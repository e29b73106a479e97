"""Tokenization with a per-word cache, so that repeated words need only a lookup."""

from __future__ import annotations

import os
import re
from abc import ABC, abstractmethod
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

CACHED_WORDS = 600_000
_LONGEST_CACHED_WORD = 48
_WORDS_PER_RUN = 256
# The second-to-last byte of each multi-byte UTF-8 whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
# The UTF-8 lead byte of accented Latin-1 letters, and the continuation bytes of the two symbols (×, ÷) that share it.
_ACCENTED = 0xC3
_SIGNS_AMONG_ACCENTED = (0x97, 0xB7)


def get_tokenizer_path(name: str) -> Path:
    """Return the path to `name` in the directory set by the TOKENIZER_DIR environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], name)


class WordwiseEncoder(ABC):
    """Base class for tokenizers that split text into words at boundaries that leave the token ids unchanged."""

    def __getstate__(self) -> dict:
        """Exclude cached properties from pickling; executors build their own caches."""
        cached_attrs = {
            name
            for name in vars(self)
            if isinstance(getattr(type(self), name, None), cached_property)
        }
        return {
            name: value
            for name, value in vars(self).items()
            if name not in cached_attrs
        }

    @cached_property
    def _known(self) -> pa.Table:
        return pa.schema(
            {"word": pa.large_string(), "ids": pa.large_binary()}
        ).empty_table()

    @abstractmethod
    def encode_words(self, words: pa.LargeStringArray) -> pa.ListArray:
        """Return the 32-bit token ids of each word."""

    @abstractmethod
    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which UTF-8 text can safely be split into words."""

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        text_offsets, data = _to_buffers(texts.cast(pa.large_string()))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[self.cuts(data)] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pc.dictionary_encode(
            _from_buffers(data, word_offsets, pa.large_string())
        )
        id_offsets, ids = _to_buffers(
            self._look_up(words.dictionary).take(words.indices)
        )
        return pa.ListArray.from_arrays(
            np.int32(id_offsets[np.searchsorted(word_offsets, text_offsets)] // 4),
            ids.view(np.int32),
        )

    def _look_up(self, words: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """Return the token ids of distinct words as bytes, encoding cache misses and updating the cache."""
        word_indices = pc.index_in(self._known["word"], value_set=words)
        hits = word_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        ids = self.encode_words(words.take(misses))
        packed = _from_buffers(
            ids.values.to_numpy(),
            4 * ids.offsets.to_numpy().astype(np.int64),
            pa.large_binary(),
        )
        results = pa.concat_arrays(
            [*self._known["ids"].filter(word_indices.is_valid()).chunks, packed]
        )

        new_entries = pa.table({"word": words.take(misses), "ids": packed})
        new_entries = new_entries.filter(
            pc.less_equal(pc.binary_length(new_entries["word"]), _LONGEST_CACHED_WORD)
        )
        # Evict the newest entries when the cache is full, since frequent words tend to be seen first.
        retained = (
            self._known
            if len(self._known) < CACHED_WORDS
            else self._known.slice(0, CACHED_WORDS * 3 // 4)
        )
        self._known = pa.concat_tables([retained, new_entries]).combine_chunks()
        return results.take(np.argsort(np.concatenate([hits, misses])))


class ByteLevelEncoder(WordwiseEncoder):
    """A byte-level BPE encoder loaded from a `tokenizers` file. Does not add special tokens."""

    def __init__(self, path: str | os.PathLike):
        self._definition = Path(path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(self._definition)
        pre_tokenizer = tokenizer.pre_tokenizer
        is_plain_byte_level = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        may_span_words = any(
            token.lstrip or token.rstrip or re.search(r"[\s,.]", token.content)
            for token in added_tokens
        )
        if (
            not is_plain_byte_level
            or may_span_words
            or tokenizer.normalizer
            or tokenizer.truncation
            or tokenizer.padding
        ):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism by default, since Spark allocates one core to this task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte lengths indexed by token id. The vocabulary uses one character per byte, except in added tokens."""
        lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            lengths[token_id] = len(token.content.encode())
        return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)

    def encode_words(self, words: pa.LargeStringArray) -> pa.ListArray:
        """Concatenate and encode words the tokenizer would split anyway, then regroup the ids by token byte length."""
        word_offsets, data = _to_buffers(words)
        is_chunk_boundary = ~np.isin(word_offsets, self.cuts(data))
        is_chunk_boundary[::_WORDS_PER_RUN] = True
        chunks = _from_buffers(
            data, word_offsets[is_chunk_boundary], pa.large_string()
        ).to_pylist()
        encoded = (
            self._tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[0].ids
            for chunk in chunks
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        token_ends = np.cumsum(self._token_bytes[ids])
        if token_ends.max(initial=0) != len(data):
            raise ValueError("the tokenizer does not keep every byte of a text")
        return pa.ListArray.from_arrays(
            np.int32(np.searchsorted(token_ends, word_offsets, side="right")), ids
        )

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Return byte offsets where the pre-tokenizer regex always splits and both sides match independently.

        These fall between a visible character and a space or line feed, between a single line feed and
        a letter, and between a letter and a comma or period.
        """

        def find_byte_offsets(*targets: bytes) -> np.ndarray:
            return (
                np.flatnonzero(
                    np.logical_or.reduce([data[2:-1] == ord(byte) for byte in targets])
                )
                + 2
            )

        def is_ascii_letter(offsets: np.ndarray) -> np.ndarray:
            return (data[offsets] | 0x20) - ord("a") < 26

        whitespace = find_byte_offsets(b" ", b"\n")
        may_follow_unicode_space = (data[whitespace - 1] >= 0x80) & np.isin(
            data[whitespace - 2], _WIDE_SPACE_BYTES
        )
        whitespace = whitespace[
            (data[whitespace - 1] > 0x20) & ~may_follow_unicode_space
        ]
        line_starts = whitespace[data[whitespace] == ord("\n")] + 1
        line_starts = line_starts[
            is_ascii_letter(line_starts) | (data[line_starts] == _ACCENTED)
        ]
        punctuation = find_byte_offsets(b",", b".")
        follows_accented = (data[punctuation - 2] == _ACCENTED) & ~np.isin(
            data[punctuation - 1], _SIGNS_AMONG_ACCENTED
        )
        return np.concatenate(
            [
                whitespace,
                line_starts,
                punctuation[is_ascii_letter(punctuation - 1) | follows_accented],
            ]
        )


def _to_buffers(
    values: pa.LargeBinaryArray | pa.LargeStringArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return an Arrow array's offsets (rebased to zero) and data buffer as NumPy arrays."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _from_buffers(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Build an Arrow array from data and offset buffers without copying. The inverse of `_to_buffers`."""
    return pa.Array.from_buffers(
        kind, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
