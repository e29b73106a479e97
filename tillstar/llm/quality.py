"""Text quality classifier trained with positive-unlabeled (PU) learning, using trusted documents as positives.

The unlabeled corpus is a mixture of high- and low-quality text, so the negative-class risk is the corpus
risk minus the positives' contribution, weighted by the class prior. Training minimizes this unbiased risk with
a non-negative correction (Kiryo et al., 2017). The prior is estimated from the same two sets (Garg et al., 2021).

Each text is reduced to the bin indices (`levels`) of a few language-independent signals. The risk depends
only on the document count for each combination of bins, so every document contributes to training,
while only a histogram of at most `NUM_BINS ** len(SIGNAL_BIN_EDGES)` cells is collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.batches import map_texts
from tillstar.llm.learning import Adam, sigmoid
from tillstar.llm.words import EncodedWords

_RATIO_BIN_EDGES = (0.03, 0.08, 0.16, 0.3, 0.45)
# Bin edges for each quality signal.
SIGNAL_BIN_EDGES = {
    "words": (8, 25, 80, 300, 2000),
    "words with symbols": _RATIO_BIN_EDGES,
    "words in capitals": _RATIO_BIN_EDGES,
    "words without letters": _RATIO_BIN_EDGES,
    "words that end a sentence": (0.005, 0.02, 0.05, 0.15, 0.3),
    "words that repeat the one before": _RATIO_BIN_EDGES,
    "words that repeat any earlier one": (0.2, 0.4, 0.6, 0.8, 0.9),
    "lines that repeat any earlier one": _RATIO_BIN_EDGES,
}
NUM_BINS = len(_RATIO_BIN_EDGES) + 1

_SYMBOL_PATTERN = r"""[^\pL\pM\pN\p{Pd}\p{Pi}\p{Pf}.,;:!?¿¡'"()。、，]|[!?]{2}"""
_SENTENCE_END_PATTERN = r"""[^.!?][.!?。]["')\p{Pf}]?$"""
_TRAINING_STEPS = 400


@dataclass(frozen=True)
class QualityModel:
    """Additive model whose logit is the sum of `points[signal, bin]`. `prior` is the class prior used in training."""

    points: np.ndarray
    prior: float

    def score(self, text: Column | str) -> Column:
        """Return a quality score from 0 to 1, where higher is better.

        Null text and text without words score 0. Text is scored without truncation. Rows are scored
        independently, so duplicate rows, extra columns and empty tables need no special handling.
        """
        return map_texts(text, self._score, "double")

    def _score(self, texts: pa.Array) -> pa.Array:
        cell_ids = _encode_signal_bins(texts)
        scores = sigmoid(
            _compute_logits(self.points, _levels(cell_ids.fill_null(0).to_numpy()))
        )
        return pc.if_else(cell_ids.is_valid(), scores, 0.0)


def fit_quality_model(
    docs_df: DataFrame, trusted_df: DataFrame, prior: float | None = None
) -> QualityModel:
    """Fit a model on all of `docs_df`, treating documents whose `doc_id` is in `trusted_df` as positives.

    Trusted documents should be a representative sample of the high-quality ones. `prior` overrides the estimated
    class prior. Duplicate documents count each time, trusted ids are deduplicated, and null ids are never
    trusted. Without any trusted text the classes cannot be separated, so every text with words scores 1.
    """
    cells_df = docs_df.select(
        "doc_id", map_texts("text", _encode_signal_bins, "long").alias("cell")
    ).dropna(subset="cell")
    labels_df = trusted_df.select("doc_id", F.lit(1).alias("mark")).distinct()
    histogram = (
        cells_df.groupBy("doc_id", "cell")
        .count()
        .join(labels_df, "doc_id", "left")
        .groupBy("cell")
        .agg(
            F.sum("count").alias("unlabelled"),
            F.sum(F.col("count") * F.zeroifnull("mark")).alias("positive"),
        )
        .toArrow()
        .sort_by("cell")
    )
    cell_ids, unlabeled_counts, positive_counts = (
        column.to_numpy() for column in histogram.columns
    )
    if not positive_counts.any():
        return QualityModel(np.full((len(SIGNAL_BIN_EDGES), NUM_BINS), np.inf), 1.0)
    levels = _levels(cell_ids)
    prior = (
        estimate_prior(levels, positive_counts, unlabeled_counts)
        if prior is None
        else prior
    )
    return QualityModel(
        minimise_risk(levels, positive_counts, unlabeled_counts, prior), prior
    )


def estimate_prior(
    levels: np.ndarray, positive_counts: np.ndarray, unlabeled_counts: np.ndarray
) -> float:
    """Estimate the class prior with best-bin estimation.

    The top-scoring cells are assumed to hold only positives, so their ratio of unlabeled to positive mass is the prior.
    """
    positive_mass = positive_counts / positive_counts.sum()
    unlabeled_mass = unlabeled_counts / unlabeled_counts.sum()
    model = _Scorecard(levels, unlabeled_mass, penalty=2 / positive_counts.sum())
    for _ in range(_TRAINING_STEPS):
        model.descend(
            (positive_mass + unlabeled_mass) * sigmoid(model.logits()) - positive_mass
        )
    order = np.argsort(-model.logits(), kind="stable")
    cum_positive = np.cumsum(positive_mass[order])
    cum_unlabeled = np.cumsum(unlabeled_mass[order])
    error_bound = sum(
        np.sqrt(np.log(40) / (2 * counts.sum()))
        for counts in (positive_counts, unlabeled_counts)
    )
    best_cutoff = np.argmax(cum_positive / (cum_unlabeled + error_bound))
    return min(1.0, float(cum_unlabeled[best_cutoff] / cum_positive[best_cutoff]))


def minimise_risk(
    levels: np.ndarray,
    positive_counts: np.ndarray,
    unlabeled_counts: np.ndarray,
    prior: float,
) -> np.ndarray:
    """Return the per-bin weights that minimize the non-negative PU risk under the sigmoid loss."""
    positive_mass = prior * positive_counts / positive_counts.sum()
    unlabeled_mass = unlabeled_counts / unlabeled_counts.sum()
    model = _Scorecard(levels, unlabeled_mass, penalty=0.1 / positive_counts.sum())
    for _ in range(_TRAINING_STEPS):
        scores = sigmoid(model.logits())
        sigmoid_grad = scores * (1 - scores)
        negative_class_risk = (unlabeled_mass - positive_mass) @ scores
        # A risk below zero indicates overfitting, so switch to gradient ascent on that term.
        model.descend(
            (unlabeled_mass - 2 * positive_mass) * sigmoid_grad
            if negative_class_risk >= 0
            else (positive_mass - unlabeled_mass) * sigmoid_grad
        )
    return model.points()


class _Scorecard:
    """Trainable additive model. It learns the increments between bins, so rare bins stay close to their neighbors."""

    def __init__(self, levels: np.ndarray, cell_weights: np.ndarray, penalty: float):
        self._levels = levels
        self._penalty = penalty
        self._reached = self._sums_from_each_level(cell_weights)
        self._steps = np.zeros((len(levels), NUM_BINS))
        self._bias = np.zeros(1)
        self._optimiser = Adam([self._steps, self._bias])

    def points(self) -> np.ndarray:
        mean = (self._steps * self._reached).sum(axis=1, keepdims=True)
        return np.cumsum(self._steps, axis=1) - mean + self._bias / len(self._levels)

    def logits(self) -> np.ndarray:
        return _compute_logits(self.points(), self._levels)

    def descend(self, logit_grad: np.ndarray) -> None:
        """Take one optimizer step, given the gradient with respect to each cell's logit."""
        increment_grad = (
            self._sums_from_each_level(logit_grad) - self._reached * logit_grad.sum()
        )
        self._optimiser.step(
            [
                increment_grad + self._penalty * self._steps,
                logit_grad.sum(keepdims=True),
            ],
            rate=0.05,
        )

    def _sums_from_each_level(self, values: np.ndarray) -> np.ndarray:
        bin_sums = np.array(
            [np.bincount(bin_indices, values, NUM_BINS) for bin_indices in self._levels]
        )
        return np.cumsum(bin_sums[:, ::-1], axis=1)[:, ::-1]


def _compute_logits(weights: np.ndarray, levels: np.ndarray) -> np.ndarray:
    return np.take_along_axis(weights, levels, axis=1).sum(axis=0)


def _levels(cell_ids: np.ndarray) -> np.ndarray:
    return np.array(np.unravel_index(cell_ids, [NUM_BINS] * len(SIGNAL_BIN_EDGES)))


def _encode_signal_bins(texts: pa.Array) -> pa.Array:
    """Encode each text's signal bins as a single histogram cell id, or null if the text has no words."""
    words = EncodedWords.as_written(texts)
    lines = EncodedWords(pc.split_pattern(texts, "\n"))

    def compute_word_ratio(vocab_mask: pa.BooleanArray) -> np.ndarray:
        return words.shares(vocab_mask.to_numpy(zero_copy_only=False)[words.codes])

    signals = (
        words.counts,
        compute_word_ratio(pc.match_substring_regex(words.distinct, _SYMBOL_PATTERN)),
        compute_word_ratio(
            pc.and_(
                pc.utf8_is_upper(words.distinct),
                pc.greater(pc.utf8_length(words.distinct), 2),
            )
        ),
        compute_word_ratio(pc.invert(pc.match_substring_regex(words.distinct, r"\pL"))),
        compute_word_ratio(
            pc.match_substring_regex(words.distinct, _SENTENCE_END_PATTERN)
        ),
        words.shares(words.repeats_last(words.codes)),
        words.repeated_shares(),
        lines.repeated_shares(),
    )
    levels = [
        np.digitize(signal, edges)
        for signal, edges in zip(signals, SIGNAL_BIN_EDGES.values(), strict=True)
    ]
    return pa.array(
        np.ravel_multi_index(levels, [NUM_BINS] * len(SIGNAL_BIN_EDGES)),
        mask=words.counts == 0,
    )
