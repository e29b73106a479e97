"""Helpers for casting, validating and normalizing embeddings."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cast_embedding(df: DataFrame) -> Column:
    """Cast the `embedding` column to `array<double>` unless it is already `array<float>`."""
    is_float = dict(df.dtypes)["embedding"] == "array<float>"
    return F.col("embedding").cast("array<float>" if is_float else "array<double>")


def is_valid_vector(vector: Column | str) -> Column:
    """Return false for vectors that are null, empty or all zeros, or that contain a null or non-finite value."""
    all_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return (all_finite & F.exists(vector, lambda value: value != 0)).eqNullSafe(True)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows in double precision, avoiding intermediate overflow and underflow."""
    scaled = matrix.astype(np.float64) / np.abs(matrix).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)
