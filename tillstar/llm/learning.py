"""Shared model training utilities: labelled sampling, the held-out fold and an optimiser."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.sources.scratch import materialize


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% fold held out for evaluation. Null ids are never held out."""
    return (F.crc32(F.col(id_col).cast("string")) % 5).eqNullSafe(0)


def hash_to_unit_interval(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2**53


def sample_by_hash(
    df: DataFrame, num_rows: int, sample_size: int, key_col: Column | str
) -> DataFrame:
    """Sample up to `sample_size` rows by hash of `key_col`. `num_rows` is the approximate row count of `df`."""
    hash_value = hash_to_unit_interval(key_col)
    # Pre-filter so the final top-k step does not receive rows from every partition.
    return (
        df.filter(hash_value * num_rows < 2 * sample_size + 100)
        .orderBy(hash_value)
        .limit(sample_size)
    )


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    classes: Sequence,
    max_per_class: int,
) -> DataFrame:
    """Return `text` and `label` for a stratified hash sample of up to `max_per_class` document ids per class.

    Only ids are shuffled, and the sampled ids are broadcast. Null ids and labels outside `classes` are
    ignored, and conflicting labels resolve to the maximum.
    """
    labelled_ids_df = materialize(
        labels.select("doc_id", F.col(label_col).alias("label"))
        .filter(F.col("label").isin(*classes))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sample_df = labelled_ids_df.limit(0)
    for label, count in labelled_ids_df.groupBy("label").count().collect():
        sample_df = sample_df.union(
            sample_by_hash(
                labelled_ids_df.filter(F.col("label") == label),
                count,
                max_per_class,
                "doc_id",
            )
        )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample_df), "doc_id")
        .select("doc_id", "text", "label")
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def softmax(values: np.ndarray) -> np.ndarray:
    """Compute the softmax along the last axis."""
    exp_values = np.exp(values - values.max(axis=-1, keepdims=True))
    return exp_values / exp_values.sum(axis=-1, keepdims=True)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._parameters = parameters
        self._means = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = [np.zeros_like(parameter) for parameter in parameters]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], rate: float) -> None:
        self._steps += 1
        rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for parameter, gradient, first_moment, second_moment in zip(
            self._parameters, gradients, self._means, self._squares
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            parameter -= rate * first_moment / (np.sqrt(second_moment) + 1e-8)
