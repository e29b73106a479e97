"""Binary quantization of randomly rotated vectors, with unbiased cosine similarity estimates and error bounds.

Based on Gao and Long, "RaBitQ" (2024). Each unit vector is randomly rotated and stored as sign bits
plus a correction factor: its cosine similarity to the sign vector. The inner product of the sign
vector with another vector, divided by that factor, is an unbiased estimate of their cosine similarity.
The other vector is quantized to four bits per coordinate, using stochastic rounding to stay unbiased.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa

from tillstar.llm.vectors import normalize_rows

CODES_SCHEMA = "signs binary, factor float, levels binary, step float"
_BIT_ALIGNMENT = 128
_MAX_QUANTIZATION_LEVEL = 15
_SEED = 2024


def get_code_bits(dimension: int) -> int:
    """Return the padded code length. Zero-padding before rotation improves accuracy for low-dimensional vectors."""
    return math.ceil(dimension / _BIT_ALIGNMENT) * _BIT_ALIGNMENT


@dataclass(frozen=True)
class BinaryCodes:
    """Quantized codes for vectors of the same dimension, one row per vector."""

    signs: np.ndarray
    factors: np.ndarray
    levels: np.ndarray
    steps: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, seed: int = _SEED) -> BinaryCodes:
        rotation, dither = _generate_rotation_and_offsets(vectors.shape[1], seed)
        rotated = normalize_rows(vectors) @ rotation
        steps = 2 * np.abs(rotated).max(axis=1) / _MAX_QUANTIZATION_LEVEL
        levels = (
            np.floor(rotated / steps[:, None] + _MAX_QUANTIZATION_LEVEL / 2 + dither)
            .clip(0, _MAX_QUANTIZATION_LEVEL)
            .astype(np.uint8)
        )
        factors = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
        return cls(
            rotated > 0, factors.astype(np.float32), levels, steps.astype(np.float32)
        )

    @classmethod
    def unpack(cls, rows: pa.Table | pa.RecordBatch) -> BinaryCodes:
        signs, levels = (
            np.frombuffer(b"".join(rows[name].to_pylist()), np.uint8).reshape(
                len(rows), -1
            )
            for name in ("signs", "levels")
        )
        signs = np.unpackbits(signs, axis=1).view(bool)
        levels = np.hstack([levels >> 4, levels & _MAX_QUANTIZATION_LEVEL])
        return cls(signs, rows["factor"].to_numpy(), levels, rows["step"].to_numpy())

    def pack(self) -> dict[str, pa.Array | np.ndarray]:
        """Serialize the codes into the columns defined by `CODES_SCHEMA`."""
        high, low = np.hsplit(self.levels, 2)
        signs, levels = (
            pa.array([row.tobytes() for row in packed])
            for packed in (np.packbits(self.signs, axis=1), high << 4 | low)
        )
        return {
            "signs": signs,
            "factor": self.factors,
            "levels": levels,
            "step": self.steps,
        }

    def __getitem__(self, rows: np.ndarray) -> BinaryCodes:
        return BinaryCodes(
            self.signs[rows], self.factors[rows], self.levels[rows], self.steps[rows]
        )

    def estimates(self, other: BinaryCodes) -> np.ndarray:
        """Estimate pairwise cosine similarities between these vectors (rows) and `other` (columns)."""
        corrected = (2 * self.signs.astype(np.float32) - 1) / (
            math.sqrt(self.signs.shape[1]) * self.factors[:, None]
        )
        return (
            corrected
            @ (
                (other.levels.astype(np.float32) - _MAX_QUANTIZATION_LEVEL / 2)
                * other.steps[:, None]
            ).T
        )

    def deviations(self, other: BinaryCodes, cosine: float) -> np.ndarray:
        """Bound each estimate's standard deviation, assuming the true similarity is at least `cosine` >= 0."""
        sign_variance = (
            (1 - cosine**2)
            * np.maximum(1 / self.factors**2 - 1, 0)
            / (self.signs.shape[1] - 1)
        )
        rounding_variance = np.outer(1 / self.factors, other.steps / 2) ** 2
        return np.sqrt(sign_variance[:, None] + rounding_variance)

    def band_values(self, band: int, width: int) -> np.ndarray:
        """Compute each vector's LSH band hash from `width` sign bits. Bands are disjoint until the bits run out."""
        permutation_id, band_offset = divmod(band, self.signs.shape[1] // max(width, 1))
        bit_indices = np.random.default_rng([_SEED, permutation_id]).permutation(
            self.signs.shape[1]
        )[band_offset * width :][:width]
        return self.signs[:, bit_indices] @ (1 << np.arange(width))


@cache
def bands_needed(bits: int, width: int, cosine: float, miss: float) -> int:
    """Return the number of LSH bands that keeps the false negative rate below `miss` at similarity `cosine`."""
    flip_prob = max(math.acos(cosine) / math.pi, 1e-12)
    distances = np.arange(bits + 1)
    log_binomials = np.concatenate(
        [[0], np.cumsum(np.log(distances[:0:-1] / distances[1:]))]
    )
    miss_probs = np.exp(
        log_binomials
        + distances * math.log(flip_prob)
        + (bits - distances) * math.log1p(-flip_prob)
    )
    band_miss_probs = 1 - np.maximum(
        1 - distances[:, None] / (bits - np.arange(width)), 0
    ).prod(axis=1)
    n_bands = 0
    while miss_probs.sum() > miss:
        miss_probs *= band_miss_probs
        n_bands += 1
    return n_bands


@lru_cache(4)
def _generate_rotation_and_offsets(
    dimension: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a uniformly random rotation's rows for the unpadded coordinates, and the stochastic rounding offsets."""
    rng = np.random.default_rng([seed, dimension])
    q, r = np.linalg.qr(rng.standard_normal((get_code_bits(dimension), dimension)))
    return (q * np.sign(np.diag(r))).T, rng.random(get_code_bits(dimension))
