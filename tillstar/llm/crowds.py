"""Detect dense clusters of near-duplicates that account for a significant share of all vectors.

Two vectors within half the threshold angle of a centroid are within the full angle of each other.
All members of such a cluster can therefore be linked without pairwise comparison. Centroids are found
by sampling, like hot keys in a skewed join: missing one affects performance, but not correctness.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillstar.llm.batches import to_matrix
from tillstar.llm.learning import sample_by_hash
from tillstar.llm.vectors import normalize_rows

NO_CLUSTER = -1
SAMPLE_SIZE = 2048
_MIN_CLUSTER_SAMPLES = 8


@dataclass(frozen=True)
class DenseClusters:
    """Cluster centroids keyed by vector dimension, and the minimum cosine similarity for membership."""

    centres: dict[int, np.ndarray]
    least_cosine: float

    @classmethod
    def among(cls, df: DataFrame, threshold: float) -> DenseClusters:
        """Detect dense clusters in a sample of the `embedding` column."""
        sample = (
            sample_by_hash(df, df.count(), SAMPLE_SIZE, "embedding")
            .select("embedding")
            .toArrow()["embedding"]
        )
        lengths = pc.list_value_length(sample).to_numpy()
        by_dimension = {
            int(length): normalize_rows(to_matrix(sample.filter(lengths == length)))
            for length in set(lengths)
        }
        centroids = {
            dimension: _find_cluster_centres(unit_vectors, threshold)
            for dimension, unit_vectors in by_dimension.items()
        }
        return cls(centroids, math.sqrt((1 + threshold) / 2) + 1e-9)

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cluster ID, or `NO_CLUSTER` if it belongs to none."""
        if not len(centroids := self.centres.get(vectors.shape[1], ())):
            return np.full(len(vectors), NO_CLUSTER)
        similarities = normalize_rows(vectors) @ centroids.T
        return np.where(
            similarities.max(axis=1) >= self.least_cosine,
            similarities.argmax(axis=1),
            NO_CLUSTER,
        )


def _find_cluster_centres(unit_vectors: np.ndarray, threshold: float) -> np.ndarray:
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    centroids = np.empty((0, unit_vectors.shape[1]))
    while (
        members := np.flatnonzero(
            adjacency[np.count_nonzero(adjacency, axis=1).argmax()]
        )
    ).size >= _MIN_CLUSTER_SAMPLES:
        centroids = np.vstack(
            [centroids, normalize_rows(unit_vectors[members].mean(axis=0))]
        )
        adjacency[:, members] = False
    return centroids
