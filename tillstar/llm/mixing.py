"""Corpus resampling to target domain weights, using soft domain assignments.

A classifier trained on a labelled table splits each document's tokens across domains by posterior
probability. Each document then gets a sampling rate (its expected number of copies) such that every
domain's expected token count meets its target. This is a least-squares problem with one variable per
document, solved by accelerated projected gradient descent.

A document's gradient is the dot product of its posteriors and a small vector shared by all documents,
so rates are never stored: each task replays the shared vectors for its own rows. Each iteration is a
single aggregation, and no state is lost if an executor fails.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.batches import (
    map_batches,
    map_texts,
    to_list_array,
    to_matrix,
    to_struct,
)
from tillstar.llm.learning import sample_labelled_texts, hash_to_unit_interval, softmax
from tillstar.llm.words import EncodedWords
from tillstar.sources.scratch import materialize, scratch_step

NUM_WORD_BUCKETS = 2**16
_MEMBERSHIP_SCHEMA = "n_tokens long, posteriors array<double>"


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes classifier over hashed, whitespace-delimited tokens."""

    domains: tuple[str, ...]
    log_priors: np.ndarray
    log_frequencies: np.ndarray

    def memberships(self, texts: pa.Array) -> pa.StructArray:
        words = EncodedWords.as_written(texts)
        buckets = words.hashes() % NUM_WORD_BUCKETS
        log_likelihoods = np.column_stack(
            [words.totals(log_freqs[buckets]) for log_freqs in self.log_frequencies]
        )
        # Words are far from independent; without temperature scaling every posterior would saturate at 0 or 1.
        scaled_logits = log_likelihoods / np.sqrt(np.maximum(words.counts, 1))[:, None]
        return to_struct(
            n_tokens=words.counts,
            posteriors=to_list_array(softmax(scaled_logits + self.log_priors)),
        )


@dataclass(frozen=True)
class SolverTrajectory:
    """The solver's gradient history, which can be replayed to compute any document's sampling rate."""

    start: float
    max_rate: float
    gradients: tuple[np.ndarray, ...] = ()

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        rates = lookahead = np.full(len(posteriors), self.start)
        for step, gradient in enumerate(self.gradients):
            prev_rates = rates
            rates = np.clip(lookahead - posteriors @ gradient, 0, self.max_rate)
            lookahead = rates + _momentum(step) * (rates - prev_rates)
        return rates


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates. `targets` and `expected` hold the requested and expected token counts per domain.

    Null or blank texts have zero tokens and uniform posteriors, and are sampled at the corresponding rate.
    Texts are never truncated. Duplicate rows each count and get the same number of copies; null ids are
    treated like any other id. Empty input produces empty output.
    """

    classifier: DomainClassifier
    descent: SolverTrajectory
    targets: dict[str, float]
    expected: dict[str, float]

    def plan(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Add `n_tokens`, per-domain `posteriors`, `rate` and sampled `copies`, overwriting columns with those names."""
        domains = F.lit(list(self.classifier.domains))
        return docs.withColumn("rate", self._assignment()).withColumns(
            {
                "n_tokens": F.col("rate.n_tokens"),
                "posteriors": F.map_from_arrays(domains, "rate.posteriors"),
                "copies": _sample_copy_count(
                    F.col("rate.rate"), F.col("doc_id"), F.col("text"), seed
                ),
                "rate": F.col("rate.rate"),
            }
        )

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Resample the corpus, repeating each row by its copy count from `plan` and preserving the input columns."""
        rates_df = docs.select(
            F.struct("*").alias("row"), self._assignment()["rate"].alias("rate")
        )
        copies = _sample_copy_count(
            F.col("rate"), F.col("row.doc_id"), F.col("row.text"), seed
        )
        return rates_df.select(
            "row", F.explode(F.array_repeat(F.lit(0), copies))
        ).select("row.*")

    def _assignment(self) -> Column:
        return map_texts("text", self._assign, f"{_MEMBERSHIP_SCHEMA}, rate double")

    def _assign(self, texts: pa.Array) -> pa.StructArray:
        n_tokens, posteriors = self.classifier.memberships(texts).flatten()
        return to_struct(
            n_tokens=n_tokens,
            posteriors=posteriors,
            rate=self.descent.rates(to_matrix(posteriors)),
        )


def fit_domain_classifier(
    docs: DataFrame, label_col: str, domains: Sequence[str], per_domain: int = 2000
) -> DomainClassifier:
    """Train a classifier on at most `per_domain` documents per domain, using the labels in `label_col`.

    Null and unknown labels are ignored. A domain without examples is never predicted, unless no domain has any.
    """
    counts = np.zeros((len(domains), NUM_WORD_BUCKETS))
    with scratch_step(docs.sparkSession):
        sample_df = sample_labelled_texts(docs, docs, label_col, domains, per_domain)
        domain_index = F.array_position(F.lit(list(domains)), F.col("label")) - 1
        hashed_df = sample_df.select(
            domain_index.alias("domain"),
            map_texts("text", _hash_words_to_buckets, "array<int>").alias("slots"),
        )
        bucket_counts = (
            hashed_df.select("domain", F.explode("slots").alias("slot"))
            .groupBy("domain", "slot")
            .count()
            .toArrow()
        )
    counts[bucket_counts["domain"].to_numpy(), bucket_counts["slot"].to_numpy()] = (
        bucket_counts["count"].to_numpy()
    )
    domain_totals = counts.sum(axis=1, keepdims=True)
    pooled_freqs = (counts.sum(axis=0) + 1) / (domain_totals.sum() + NUM_WORD_BUCKETS)
    log_priors = np.where(
        (domain_totals[:, 0] > 0) | (domain_totals.sum() == 0), 0.0, -np.inf
    )
    return DomainClassifier(
        tuple(domains),
        log_priors,
        np.log(0.9 * counts / np.maximum(domain_totals, 1) + 0.1 * pooled_freqs),
    )


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    max_steps: int = 100,
) -> Mixture:
    """Fit sampling rates in [0, `max_rate`] for `docs` so the expected tokens per domain best match `weights`.

    `total_tokens` defaults to the corpus size, reduced if a domain has too few tokens to fill its share.
    The weight of a domain with no tokens is redistributed to the others. Each domain's squared error is
    normalised by its size. The solver stops when the largest error or largest change in a domain total is
    within `tolerance` times the total target; compare `expected` with `targets` to find unmet targets.
    """
    if set(weights) - set(classifier.domains) or min(weights.values()) < 0:
        raise ValueError(
            f"weights must not be negative, and must be for the domains {classifier.domains}"
        )
    with scratch_step(docs.sparkSession):
        memberships = docs.select(
            map_texts("text", classifier.memberships, _MEMBERSHIP_SCHEMA).alias("found")
        )
        memberships = materialize(memberships.select("found.*"))

        def compute_totals(trajectory: SolverTrajectory) -> np.ndarray:
            return _compute_expected_domain_tokens(
                memberships, trajectory, len(classifier.domains)
            )

        available_tokens = compute_totals(SolverTrajectory(1.0, 1.0))
        domain_weights = np.array(
            [weights.get(domain, 0.0) for domain in classifier.domains]
        )
        targets = _compute_token_targets(
            domain_weights, available_tokens, total_tokens, max_rate
        )
        trajectory = SolverTrajectory(
            min(targets.sum() / max(available_tokens.sum(), 1), max_rate), max_rate
        )
        totals = lookahead = trajectory.start * available_tokens
        for step in range(max_steps):
            # Posteriors sum to 1, so dividing by the available tokens makes a step size of 1 stable.
            trajectory = replace(
                trajectory,
                gradients=(
                    *trajectory.gradients,
                    (lookahead - targets) / np.maximum(available_tokens, 1),
                ),
            )
            prev_totals, totals = totals, compute_totals(trajectory)
            lookahead = totals + _momentum(step) * (totals - prev_totals)
            if (
                min(np.abs(totals - targets).max(), np.abs(totals - prev_totals).max())
                <= tolerance * targets.sum()
            ):
                break
    tokens_by_domain = (
        dict(zip(classifier.domains, tokens.tolist())) for tokens in (targets, totals)
    )
    return Mixture(classifier, trajectory, *tokens_by_domain)


def _hash_words_to_buckets(texts: pa.Array) -> pa.ListArray:
    words = EncodedWords.as_written(texts)
    offsets = np.concatenate([[0], np.cumsum(words.counts)])
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), (words.hashes() % NUM_WORD_BUCKETS).astype(np.int32)
    )


def _compute_token_targets(
    weights: np.ndarray,
    available_tokens: np.ndarray,
    total_tokens: float | None,
    max_rate: float,
) -> np.ndarray:
    is_active = (weights > 0) & (available_tokens >= 1)
    if not is_active.any():
        return np.zeros(len(weights))
    proportions = weights * is_active / weights[is_active].sum()
    if total_tokens is None:
        total_tokens = min(
            available_tokens.sum(),
            max_rate * (available_tokens[is_active] / proportions[is_active]).min(),
        )
    return proportions * total_tokens


def _momentum(step: int) -> float:
    return step / (step + 3)


def _sample_copy_count(rate: Column, doc_id: Column, text: Column, seed: int) -> Column:
    return F.floor(rate + hash_to_unit_interval(F.lit(seed), doc_id, text)).cast("int")


def _compute_expected_domain_tokens(
    memberships: DataFrame, trajectory: SolverTrajectory, num_domains: int
) -> np.ndarray:
    """Return the expected token count per domain at the solver's current sampling rates."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = np.zeros(num_domains)
        for batch in batches:
            posteriors = to_matrix(batch["posteriors"])
            tokens += (
                trajectory.rates(posteriors) * batch["n_tokens"].to_numpy()
            ) @ posteriors
        yield pa.record_batch({"tokens": to_list_array(tokens[None])})

    sum_exprs = (
        F.zeroifnull(F.sum(F.col("tokens")[domain])) for domain in range(num_domains)
    )
    return np.array(
        map_batches(memberships, sum_partition, "tokens array<double>")
        .agg(*sum_exprs)
        .first()
    )
