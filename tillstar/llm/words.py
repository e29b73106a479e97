"""Tokenization and dictionary encoding for a batch of texts, so each distinct word is processed only once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh32_intdigest

_PUNCTUATION = r"[^\pL\pM\pN\s]+"


class EncodedWords:
    """Dictionary-encoded tokens, in order. `owners` holds each token's text index and `codes` its index in `distinct`."""

    def __init__(self, token_lists: pa.ListArray):
        encoded = pc.dictionary_encode(token_lists.flatten())
        codes = encoded.indices.to_numpy()
        non_empty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        self.distinct: pa.Array = encoded.dictionary
        self.codes: np.ndarray = codes[non_empty]
        self.owners: np.ndarray = pc.list_parent_indices(token_lists).to_numpy()[
            non_empty
        ]
        self.counts: np.ndarray = np.bincount(self.owners, minlength=len(token_lists))

    @classmethod
    def as_written(cls, texts: pa.Array) -> EncodedWords:
        """Tokenize on whitespace, preserving case and punctuation."""
        return cls(pc.utf8_split_whitespace(texts))

    @classmethod
    def folded(cls, texts: pa.Array) -> EncodedWords:
        """Tokenize into lowercase runs of letters and digits."""
        return cls(
            pc.ascii_split_whitespace(
                pc.utf8_lower(pc.replace_substring_regex(texts, _PUNCTUATION, " "))
            )
        )

    def hashes(self, letters: int | None = None) -> np.ndarray:
        """Return an unsigned 32-bit hash of each token, or of its first `letters` characters if given."""
        vocabulary = (
            pc.utf8_slice_codeunits(self.distinct, 0, letters)
            if letters
            else self.distinct
        )
        vocabulary = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh32_intdigest, vocabulary), np.uint32, len(vocabulary)
        )[self.codes]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token `values` for each text."""
        return np.bincount(self.owners, values, len(self.counts))

    def shares(self, values: np.ndarray) -> np.ndarray:
        """Average the per-token `values` for each text, returning 0 for texts with no tokens."""
        return self.totals(values) / np.maximum(self.counts, 1)

    def repeats_last(self, values: np.ndarray) -> np.ndarray:
        """Return a mask of the tokens whose value equals that of the previous token in the same text."""
        return (values == np.roll(values, 1)) & (np.diff(self.owners, prepend=-1) == 0)

    def repeated_shares(self) -> np.ndarray:
        """Return the fraction of tokens in each text that duplicate an earlier token."""
        pairs = np.sort(self.owners << 32 | self.codes)
        return self.shares(np.diff(pairs, prepend=-1) == 0)
