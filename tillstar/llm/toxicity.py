"""Toxicity scoring by the log-likelihood ratio of two Kneser-Ney bigram models, one toxic and one ordinary.

Independently estimated models would differ by chance on every rare n-gram, and that noise would
overwhelm the few informative words. Both models therefore start from the pooled counts and
interpolate towards their own class's counts by the posterior probability that an n-gram is
class-specific. The evidence is the number of distinct preceding words, which duplicate documents
do not inflate. Both models back off to continuation counts and finally to a shared distribution.

Every labelled document is counted, and the bigrams stay in a Spark table. Only the vocabulary (one row
per stem) and a bounded number of the most frequent bigrams are broadcast to compute an initial score.
A text's remaining bigrams are shuffled to the shards holding their counts, where matches yield score corrections.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from copy import copy
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.batches import (
    CHUNK_BYTES,
    map_batches,
    map_texts,
    sanitize_utf8,
    spans,
    split_batches_by_column,
    to_struct,
)
from tillstar.llm.learning import sigmoid, softmax
from tillstar.llm.packets import (
    PACKETS_SCHEMA,
    partition_into_packets,
    coalesce_batches,
    unpack,
)
from tillstar.llm.words import EncodedWords
from tillstar.operators.key_filter import KeyFilter
from tillstar.sources.scratch import materialize, new_scratch_location, scratch_step

DISCOUNT = 0.75
# Assumed odds ratios of a class-specific n-gram, and the approximate prior probability of being one.
_SPECIFIC_ODDS = (15.0, 200.0)
_SPECIFIC_PRIOR = 1e-4
# `lead` is arcsinh(per-word log-likelihood ratio / _LEAD_UNIT), which dampens outliers from very short texts.
_LEAD_UNIT = 0.02
# Token that marks the start and end of every text.
_BOUNDARY = 0
_CLASSES = ("ordinary", "toxic")
_COMMONEST_FIRST = [("count", "descending"), ("word", "ascending")]
_COUNT = "ordinary_count + toxic_count"
_MEASURES = [
    f"{name}_{measure}" for measure in ("count", "contexts") for name in _CLASSES
]
# Tuning parameters that do not affect results: words counted per shard, bigrams held per shard, bytes of text
# scored per shard, bytes partitioned per batch, and the maximum number of broadcast bigrams.
_COUNTED_PER_SHARD = 1_000_000
_BIGRAMS_PER_SHARD = 1_000_000
_SCORED_PER_SHARD = 128 * 2**20
_DEALT_BYTES = 4 * 2**20
_COMMON_BIGRAMS = 500_000


class KneserNeyPair:
    """Ordinary and toxic bigram models. The last array axis is (ordinary, toxic); the last word is out-of-vocabulary.

    Initialize from the statistics in `words`, then call `with_contexts`, then `with_bigrams` with the bigrams to query.
    """

    def __init__(self, words: pa.Table, stem: int | None):
        self.stem = stem
        self.vocabulary = pd.Index(words["word"].to_numpy())
        continuations = _stack_class_columns(words, "contexts")
        self._word_specific = _class_specific_posterior(
            continuations, _class_priors(continuations)
        )
        self._unigrams = _continuation_probabilities(continuations, self._word_specific)
        self._shares = {
            name: _class_priors(_stack_class_columns(words, name))
            for name in ("count", "evidence")
        }
        self._totals = np.append(words["count"].to_numpy(), 0.0)[:, None].repeat(
            2, axis=1
        )

    def context_sums(self, bigrams: pa.Table) -> pa.Table:
        """Sum the interpolation adjustments (`added`) and discounted counts (`left`) per context and class."""
        observed, counts = self._counts(bigrams)
        adjustments = counts - observed.sum(axis=1, keepdims=True)
        discounted = np.maximum(counts - DISCOUNT, 0)
        names = [
            f"{name}_{measure}" for measure in ("added", "left") for name in _CLASSES
        ]
        per_bigram = pa.table(
            [bigrams["context"], *adjustments.T, *discounted.T],
            names=["context", *names],
        )
        sums = per_bigram.group_by("context", use_threads=False).aggregate(
            [(name, "sum") for name in names]
        )
        return sums.rename_columns({f"{name}_sum": name for name in names}).select(
            per_bigram.column_names
        )

    def with_contexts(self, sums: pa.Table) -> KneserNeyPair:
        """Return a copy with context totals and backoff weights computed from the `context_sums` of all bigrams."""
        models = copy(self)
        context_idx = self.vocabulary.get_indexer(sums["context"].to_numpy())
        adjustments, discounted = np.zeros((2, *self._totals.shape))
        adjustments[context_idx], discounted[context_idx] = _stack_class_columns(
            sums, "added"
        ), _stack_class_columns(sums, "left")
        models._totals = np.maximum(self._totals + adjustments, DISCOUNT)
        models._backoffs = 1 - discounted / models._totals
        return models

    def with_bigrams(
        self, bigrams: Iterable[pa.Table | pa.RecordBatch]
    ) -> KneserNeyPair:
        """Return a copy with these bigrams loaded, at 16 bytes each. All other bigrams are treated as unseen."""
        # The maximum key is a sentinel for unseen bigrams.
        keys = [np.array([np.iinfo(np.int64).max])]
        values = [np.zeros((1, 2), np.float32)]
        for batch in bigrams:
            keys.append(
                _encode_bigram_keys(
                    self.vocabulary,
                    batch["context"].to_numpy(),
                    batch["word"].to_numpy(),
                )
            )
            totals = self._totals[keys[-1] // len(self._totals)]
            values.append(
                (np.maximum(self._counts(batch)[1] - DISCOUNT, 0) / totals).astype(
                    np.float32
                )
            )
        models, keys = copy(self), np.concatenate(keys)
        order = np.argsort(keys)
        models._bigrams, models._discounted = keys[order], np.vstack(values)[order]
        return models

    def probabilities(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the probability of each hashed word given its context."""
        keys, inverse = np.unique(
            _encode_bigram_keys(self.vocabulary, contexts, words), return_inverse=True
        )
        return self.probabilities_by_key(keys)[inverse]

    def probabilities_by_key(self, keys: np.ndarray) -> np.ndarray:
        context_idx, word_idx = np.divmod(keys, len(self._totals))
        indices = np.searchsorted(self._bigrams, keys)
        discounted = self._discounted.take(
            np.where(self._bigrams[indices] == keys, indices, -1), axis=0
        )
        return discounted + self._backoffs.take(
            context_idx, axis=0
        ) * self._unigrams.take(word_idx, axis=0)

    def gains(self, keys: np.ndarray) -> np.ndarray:
        """Return the toxic-to-ordinary log-likelihood ratio of each bigram."""
        ordinary, toxic = self.probabilities_by_key(keys).T
        return np.log(toxic / ordinary)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        return self._bigrams[np.searchsorted(self._bigrams, keys)] == keys

    def log_likelihoods(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's `n_words` and mean token log-probability under each model, including the end token."""
        tokens, offsets = _build_word_hash_stream(texts, self.stem)
        log_probs = np.log(self.probabilities(np.roll(tokens, 1), tokens))
        ordinary, toxic = np.add.reduceat(log_probs, offsets[:-1]).T / np.diff(offsets)
        return to_struct(n_words=np.diff(offsets) - 1, ordinary=ordinary, toxic=toxic)

    def _counts(
        self, bigrams: pa.Table | pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the observed and interpolated bigram counts."""
        observed = _stack_class_columns(bigrams, "count")
        word_idx = self.vocabulary.get_indexer(bigrams["word"].to_numpy())
        posterior = _class_specific_posterior(
            _stack_class_columns(bigrams, "contexts"), self._shares["evidence"]
        )
        return observed, _interpolate_counts(
            observed,
            self._shares["count"],
            np.maximum(posterior, self._word_specific[word_idx]),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. `words` holds the models without their `bigrams`; `leads` holds the fit input's raw scores."""

    words: KneserNeyPair
    bigrams: DataFrame
    leads: DataFrame
    slope: float
    intercept: float

    def scores(self, docs: DataFrame | None = None) -> DataFrame:
        """Return `doc_id` and `score` per row of `docs` (default: all documents passed to the fit), at any scale."""
        log_ratios = (
            self.leads
            if docs is None
            else _compute_log_likelihood_ratios(docs, self.words, self.bigrams)
        )
        probability = 0.5 + 0.5 * F.tanh(
            0.5 * (self.slope * F.col("lead") + self.intercept)
        )
        return log_ratios.select(
            "doc_id", F.coalesce(probability, F.lit(0.0)).alias("score")
        )

    @cached_property
    def models(self) -> KneserNeyPair:
        """The two models with all their bigrams in memory."""
        return self.words.with_bigrams(self.bigrams.toArrow().to_batches())

    def score(self, text: Column | str) -> Column:
        """Return a score from 0 to 1, calibrated from the per-word log-likelihood ratio with a logistic function.

        Null texts and texts without words score 0. Texts are never truncated. Rows are scored
        independently, so duplicates, extra columns and empty tables need no special handling. This method
        supports streaming but broadcasts the full `models`; `scores` returns the same values without doing so.
        """
        return map_texts(
            text, partial(_score, self.models, self.slope, self.intercept), "double"
        )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", *, stem: int | None = 5
) -> ToxicityModel:
    """Fit a toxicity model on all documents labelled 0 or 1 in `labels`.

    Words are truncated to their first `stem` letters, so inflected forms share statistics in any
    language. With enough labelled data, pass None to disable stemming.

    The model keeps every word and bigram of those documents, however rare. Null labels are ignored,
    and conflicting labels resolve to toxic. If only one class is present, every text is scored as
    that class; with no examples, every text scores 0.
    """
    valid_labels = labels.select("doc_id", F.col(label).alias("label")).where(
        F.col("label").isin(0, 1)
    )
    doc_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    )
    path = new_scratch_location(docs.sparkSession, "bigrams").uri
    with scratch_step(docs.sparkSession):
        _count_bigrams(docs, doc_labels, stem).write.parquet(path)
    bigrams = docs.sparkSession.read.parquet(path)
    unigram_models = _fit_unigram_stats(bigrams, stem)
    log_ratios = _compute_log_likelihood_ratios(docs, unigram_models, bigrams)
    with scratch_step(docs.sparkSession):
        examples = (
            log_ratios.where("lead IS NOT NULL")
            .groupBy("doc_id")
            .agg(F.max(F.struct("length", "lead")).alias("fit"))
        )
        coefficients = _fit_platt_scaling(
            materialize(examples.join(doc_labels, "doc_id").select("fit.lead", "label"))
        )
    return ToxicityModel(unigram_models, bigrams, log_ratios, *coefficients)


def _score(
    models: KneserNeyPair, slope: float, intercept: float, texts: pa.Array
) -> pa.Array:
    n_words, ordinary, toxic = (
        field.to_numpy() for field in models.log_likelihoods(texts).flatten()
    )
    raw_score = np.arcsinh((toxic - ordinary) / _LEAD_UNIT)
    return pa.array(np.where(n_words > 0, sigmoid(slope * raw_score + intercept), 0.0))


def _build_word_hash_stream(
    texts: pa.Array, stem: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes with a boundary token after each text, and the text offsets."""
    words = EncodedWords.folded(texts)
    tokens = np.insert(
        words.hashes(stem).view(np.int32), np.cumsum(words.counts), _BOUNDARY
    )
    return tokens, np.concatenate([[0], np.cumsum(words.counts + 1)])


def _build_word_hash_lists(texts: pa.Array, stem: int | None) -> pa.ListArray:
    tokens, offsets = _build_word_hash_stream(texts, stem)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), tokens)


def _encode_bigram_keys(
    vocabulary: pd.Index, contexts: np.ndarray, words: np.ndarray
) -> np.ndarray:
    """Encode each bigram's vocabulary indices as one integer key. Out-of-vocabulary words use the last index."""
    size = len(vocabulary) + 1
    context_idx, word_idx = (
        vocabulary.get_indexer(hashes) % size for hashes in (contexts, words)
    )
    return context_idx * size + word_idx


def _build_bigram_batch(
    vocabulary: pd.Index, keys: np.ndarray, *measures: np.ndarray
) -> pa.RecordBatch:
    hashes = (
        vocabulary.to_numpy()[indices]
        for indices in np.divmod(keys, len(vocabulary) + 1)
    )
    return pa.record_batch([*hashes, *measures], names=["context", "word", *_MEASURES])


def _group_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Iterator[pa.RecordBatch]]:
    return (
        shard
        for _, shard in groupby(
            split_batches_by_column(batches, "shard"),
            lambda batch: batch["shard"][0].as_py(),
        )
    )


def _count_bigrams(
    docs: DataFrame, doc_labels: DataFrame, stem: int | None
) -> DataFrame:
    """Compute the per-class `count` and distinct `contexts` (up to 64) of each bigram in the labelled texts."""
    texts = KeyFilter(doc_labels, ["doc_id"], like=docs).candidates(
        docs.select("doc_id", "text")
    )
    word_hashes = map_texts(
        "text", partial(_build_word_hash_lists, stem=stem), "array<int>"
    )
    tokenized = materialize(texts.select("doc_id", word_hashes.alias("words")))
    # Sort by descending frequency so that most keys fall in a narrow range.
    word_counts = (
        tokenized.select(F.explode("words").alias("word"))
        .groupBy("word")
        .count()
        .toArrow()
        .sort_by(_COMMONEST_FIRST)
    )
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        pd.Index(word_counts["word"].to_numpy())
    )
    shards = int(word_counts["count"].to_numpy().sum()) // _COUNTED_PER_SHARD + 1

    labelled = _join_labels(tokenized, doc_labels).select("label", "words")
    packets = map_batches(
        labelled,
        partial(_partition_labelled_bigrams, vocabulary=vocabulary, shards=shards),
        PACKETS_SCHEMA,
    )
    packets = packets.repartition(shards, "shard").sortWithinPartitions("shard")
    output_schema = ", ".join(
        ["context int", "word int", *(f"{name} long" for name in _MEASURES)]
    )
    return map_batches(
        packets, partial(_count_shard_bigrams, vocabulary=vocabulary), output_schema
    )


def _join_labels(texts: DataFrame, doc_labels: DataFrame) -> DataFrame:
    """Join materialized texts to their `label`. Most are ordinary and are labelled without shuffling their contents."""
    texts = texts.where("doc_id IS NOT NULL")
    non_ordinary_ids = materialize(
        texts.select("doc_id").join(
            doc_labels.where("label = 0").hint("merge"), "doc_id", "left_anti"
        )
    )
    key_filter = KeyFilter(non_ordinary_ids, ["doc_id"])
    ordinary = key_filter.others(texts).withColumn("label", F.lit(0))
    return ordinary.unionByName(
        key_filter.candidates(texts).join(doc_labels.hint("merge"), "doc_id")
    )


def _partition_labelled_bigrams(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast, shards: int
) -> Iterator[pa.RecordBatch]:
    """Partition bigrams by shard, tagging each with its text's label and a 6-bit hash of the preceding word.

    Runs of the same word are capped at two, so that a single garbled text cannot dominate the counts.
    """
    for texts in coalesce_batches(batches, _DEALT_BYTES):
        lengths = pc.list_value_length(texts["words"]).to_numpy()
        for start, end in spans(4 * lengths.astype(np.int64), _DEALT_BYTES):
            tokens = pc.list_flatten(texts["words"][start:end]).to_numpy()
            labels = np.repeat(texts["label"][start:end].to_numpy(), lengths[start:end])
            context = np.roll(tokens, 1)
            preceding = np.where(context == _BOUNDARY, _BOUNDARY, np.roll(tokens, 2))
            keep_mask = (tokens != context) | (context != preceding)
            keys = _encode_bigram_keys(
                vocabulary.value, context[keep_mask], tokens[keep_mask]
            )
            yield partition_into_packets(
                shards, keys, (labels << 6 | preceding & 63)[keep_mask]
            )


def _count_shard_bigrams(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Aggregate each shard's packets incrementally, so memory scales with the number of distinct bigrams."""
    for shard in _group_by_shard(batches):
        keys = np.empty(0, np.int64)
        counts = np.empty((2, 0), np.int64)
        bitmasks = np.empty((2, 0), np.int64)
        rows = (batch[i : i + 1] for batch in shard for i in range(len(batch)))
        for packets in coalesce_batches(rows, _DEALT_BYTES // 4):
            new_keys, tags = np.hstack(
                [unpack(packet, 2) for packet in packets["packet"]]
            )
            previous = counts, bitmasks
            keys, inverse = np.unique(
                np.concatenate([new_keys, keys]), return_inverse=True
            )
            counts, bitmasks = np.zeros((2, 2, len(keys)), np.int64)
            (
                counts[:, inverse[len(new_keys) :]],
                bitmasks[:, inverse[len(new_keys) :]],
            ) = previous
            flat_indices = (tags >> 6) * len(keys) + inverse[: len(new_keys)]
            np.add.at(counts.reshape(-1), flat_indices, 1)
            np.bitwise_or.at(bitmasks.reshape(-1), flat_indices, 1 << (tags & 63))
        context_counts = np.bitwise_count(bitmasks.view(np.uint64)).astype(np.int64)
        bigram_counts = _build_bigram_batch(
            vocabulary.value, keys, *counts, *context_counts
        )
        yield from pa.Table.from_batches([bigram_counts]).to_batches(2**16)


def _fit_unigram_stats(bigrams: DataFrame, stem: int | None) -> KneserNeyPair:
    """Fit the per-word statistics. A word's `evidence` is the sum of `contexts` over the bigrams that end in it."""
    agg_exprs = ["sum(ordinary_count + toxic_count) AS count"]
    for name in _CLASSES:
        agg_exprs.append(f"count_if({name}_count > 0) AS {name}_contexts")
        agg_exprs += [
            f"sum({name}_count) AS {name}_count",
            f"sum({name}_contexts) AS {name}_evidence",
        ]
    models = KneserNeyPair(
        bigrams.groupBy("word")
        .agg(*map(F.expr, agg_exprs))
        .toArrow()
        .sort_by(_COMMONEST_FIRST),
        stem,
    )
    broadcast_models = bigrams.sparkSession.sparkContext.broadcast(models)

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, _DEALT_BYTES):
            yield from broadcast_models.value.context_sums(batch).to_batches()

    names = [f"{name}_{measure}" for measure in ("added", "left") for name in _CLASSES]
    partial_sums = map_batches(
        bigrams,
        sum_contexts,
        ", ".join(["context int", *(f"{name} double" for name in names)]),
    )
    return models.with_contexts(
        partial_sums.groupBy("context")
        .agg(*(F.sum(name).alias(name) for name in names))
        .toArrow()
    )


def _find_common_bigram_threshold(bigrams: DataFrame) -> int:
    """Return the lowest count threshold that selects at most `_COMMON_BIGRAMS` bigrams."""
    running_total = 0
    for count, n_bigrams in sorted(
        bigrams.groupBy(F.expr(_COUNT)).count().collect(), reverse=True
    ):
        running_total += n_bigrams
        if running_total > _COMMON_BIGRAMS:
            return count + 1
    return 0


def _compute_log_likelihood_ratios(
    docs: DataFrame, words: KneserNeyPair, bigrams: DataFrame
) -> DataFrame:
    """Return each row's `doc_id`, `length` in bigrams and scaled log-likelihood ratio `lead` (null if it has no words)."""
    spark = docs.sparkSession
    is_common = F.expr(_COUNT) >= _find_common_bigram_threshold(bigrams)
    common = spark.sparkContext.broadcast(
        words.with_bigrams(bigrams.where(is_common).toArrow().to_batches())
    )
    texts = docs.select("doc_id", sanitize_utf8("text").alias("text"))
    rare_bigrams = bigrams.where(~is_common)
    n_bytes = texts.select(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    shards = (
        max(bigrams.count() // _BIGRAMS_PER_SHARD, n_bytes // _SCORED_PER_SHARD) + 1
    )

    def partition_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, 4 * _DEALT_BYTES):
            keys = _encode_bigram_keys(
                common.value.vocabulary,
                batch["context"].to_numpy(),
                batch["word"].to_numpy(),
            )
            yield partition_into_packets(
                shards, keys, *(batch[name].to_numpy() for name in _MEASURES)
            )

    output_schema = f"doc_id {dict(texts.dtypes)['doc_id']}, number long, length long, gain double, {PACKETS_SCHEMA}"
    path = new_scratch_location(spark, "leads").uri
    with scratch_step(spark):
        # Materialize text rows and packets together so their text IDs stay consistent across task retries.
        partial_scores = materialize(
            map_batches(
                texts,
                partial(_score_and_partition_texts, common=common, shards=shards),
                output_schema,
            )
        )
        requests = partial_scores.where("shard IS NOT NULL").selectExpr(
            "shard", "packet", "true AS asked"
        )
        packets = (
            map_batches(rare_bigrams, partition_counts, PACKETS_SCHEMA)
            .withColumn("asked", F.lit(False))
            .unionByName(requests)
        )
        packets = packets.repartition(shards, "shard").sortWithinPartitions(
            "shard", "asked"
        )
        responses = map_batches(
            packets,
            partial(_score_shards, common=common, shards=shards),
            PACKETS_SCHEMA,
        )
        corrections = map_batches(
            responses.repartition(shards, "shard"),
            _sum_corrections,
            "number long, correction double",
        )

        joined = partial_scores.where("number IS NOT NULL").join(
            corrections.hint("merge"), "number", "left"
        )
        raw_score = F.asinh(
            (F.col("gain") + F.zeroifnull("correction")) / F.col("length") / _LEAD_UNIT
        )
        joined.select(
            "doc_id", "length", F.when(F.col("length") > 1, raw_score).alias("lead")
        ).write.parquet(path)
    return spark.read.parquet(path)


def _score_and_partition_texts(
    batches: Iterator[pa.RecordBatch], common: Broadcast, shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield each text's ID (`number`) and common-bigram score (`gain`), plus lookup packets for its other bigrams."""
    models = common.value
    base_id = TaskContext.get().partitionId() << 33
    oov_idx = len(models.vocabulary)

    def tokenize_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in spans(
                pc.binary_length(batch["text"]).to_numpy(), CHUNK_BYTES
            ):
                token_lists = _build_word_hash_lists(
                    batch["text"][start:end], models.stem
                )
                yield pa.record_batch(
                    [batch["doc_id"][start:end], token_lists], names=["doc_id", "words"]
                )

    for texts in coalesce_batches(tokenize_batches(), _DEALT_BYTES):
        token_lists = texts["words"].combine_chunks()
        tokens = token_lists.flatten().to_numpy()
        text_indices = pc.list_parent_indices(token_lists).to_numpy()
        keys = _encode_bigram_keys(models.vocabulary, np.roll(tokens, 1), tokens)
        order = np.argsort(keys)
        keys = keys[order]
        text_indices = text_indices[order]
        columns = {
            "doc_id": texts["doc_id"],
            "number": base_id + np.arange(len(token_lists)),
            "length": np.bincount(text_indices),
        }
        columns["gain"] = np.bincount(text_indices, models.gains(keys))
        # Skip bigrams with an out-of-vocabulary word, since no shard contains them.
        needs_lookup = ~models.holds(keys) & (
            np.maximum(*np.divmod(keys, oov_idx + 1)) < oov_idx
        )
        packets = partition_into_packets(
            shards, keys[needs_lookup], base_id + text_indices[needs_lookup]
        )
        yield from pa.concat_tables(
            [pa.table(columns), pa.table(packets)], promote_options="default"
        ).to_batches()
        base_id += len(token_lists)


def _score_shards(
    batches: Iterator[pa.RecordBatch], common: Broadcast, shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield packets of score corrections, keyed by text ID, for the rare bigrams initially treated as unseen."""

    def compute_corrections() -> Iterator[pa.RecordBatch]:
        for shard in _group_by_shard(batches):
            count_packets, models = [], None
            for packet, is_request in (
                pair for batch in shard for pair in zip(batch["packet"], batch["asked"])
            ):
                if not is_request.as_py():
                    count_packets.append(pa.scalar(packet.as_py()))
                    continue
                if models is None:
                    counts = (
                        unpack(count_packet, 1 + len(_MEASURES))
                        for count_packet in count_packets
                    )
                    models = common.value.with_bigrams(
                        _build_bigram_batch(common.value.vocabulary, *columns)
                        for columns in counts
                    )
                records = unpack(packet, 2)
                keys, text_ids = records[:, models.holds(records[0])]
                yield _sum_by_text_id(
                    text_ids, models.gains(keys) - common.value.gains(keys)
                )

    for corrections in coalesce_batches(compute_corrections(), _DEALT_BYTES):
        yield partition_into_packets(
            shards,
            corrections["number"].to_numpy(),
            corrections["correction"].to_numpy().view(np.int64),
        )


def _sum_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the corrections per text incrementally, so memory scales with the number of texts."""
    sums = _sum_by_text_id(np.empty(0, np.int64), np.empty(0))
    rows = (batch[i : i + 1] for batch in batches for i in range(len(batch)))
    for packets in coalesce_batches(rows, _DEALT_BYTES):
        text_ids, correction_bits = np.hstack(
            [unpack(packet, 2) for packet in packets["packet"]]
        )
        sums = _sum_by_text_id(
            np.append(sums["number"], text_ids),
            np.append(sums["correction"], correction_bits.view(float)),
        )
    yield sums


def _sum_by_text_id(text_ids: np.ndarray, corrections: np.ndarray) -> pa.RecordBatch:
    unique_ids, inverse = np.unique(text_ids, return_inverse=True)
    return pa.record_batch(
        {
            "number": unique_ids,
            "correction": np.bincount(inverse, corrections).astype(float),
        }
    )


def _stack_class_columns(table: pa.Table, measure: str) -> np.ndarray:
    return np.column_stack(
        [table[f"{name}_{measure}"].to_numpy() for name in _CLASSES]
    ).astype(float)


def _class_priors(counts: np.ndarray) -> np.ndarray:
    return (counts.sum(axis=0) + 1) / (counts.sum() + 2)


def _class_specific_posterior(evidence: np.ndarray, priors: np.ndarray) -> np.ndarray:
    """Return the posterior probability that each n-gram is class-specific rather than shared by both classes."""
    class_weights = [
        weights for odds in _SPECIFIC_ODDS for weights in ([odds, 1], [1, odds])
    ]
    weighted_priors = priors * np.array([[1, 1], *class_weights])
    log_likelihoods = (
        evidence
        @ np.log(weighted_priors / weighted_priors.sum(axis=1, keepdims=True)).T
    )
    return (
        1
        - softmax(
            log_likelihoods + np.log([1, *[_SPECIFIC_PRIOR] * len(class_weights)])
        )[:, 0]
    )


def _interpolate_counts(
    counts: np.ndarray, priors: np.ndarray, posterior: np.ndarray
) -> np.ndarray:
    """Interpolate between the pooled counts and the per-class counts rescaled to the pooled total."""
    pooled = counts.sum(axis=1, keepdims=True)
    return pooled + posterior[:, None] * (counts / priors - pooled)


def _continuation_probabilities(
    continuations: np.ndarray, posterior: np.ndarray
) -> np.ndarray:
    """Return each class's discounted continuation probabilities, interpolated with the pooled distribution."""
    pooled = np.append(
        continuations.sum(axis=1) - DISCOUNT, DISCOUNT * (len(continuations) + 1)
    )
    per_class = np.vstack(
        [
            _interpolate_counts(continuations, _class_priors(continuations), posterior),
            [DISCOUNT, DISCOUNT],
        ]
    )
    backoff_mass = np.minimum(per_class, DISCOUNT).sum(axis=0)
    return (
        np.maximum(per_class - DISCOUNT, 0)
        + np.outer(pooled / pooled.sum(), backoff_mass)
    ) / per_class.sum(axis=0)


def _fit_platt_scaling(examples: DataFrame) -> tuple[float, float]:
    """Return the slope and intercept of a logistic regression of `label` on `lead`, using Platt's smoothed targets.

    Each Newton step is a Spark aggregation over all examples. A step that increases the loss is halved.
    """
    n_ordinary, n_toxic = examples.selectExpr(
        "count_if(label = 0)", "count_if(label = 1)"
    ).first()
    if not n_ordinary or not n_toxic:
        return 0.0, np.inf if n_toxic else -np.inf
    target = F.when(F.col("label") == 1, 1 - 1 / (n_toxic + 2)).otherwise(
        1 / (n_ordinary + 2)
    )
    terms = (
        "loss",
        "error * lead",
        "error",
        "weight * lead * lead",
        "weight * lead",
        "weight",
    )
    coefficients = np.zeros(2)
    step = np.zeros(2)
    best_loss = np.inf
    for _ in range(100):
        slope, intercept = (coefficients - step).tolist()
        logits = examples.select(
            "lead",
            target.alias("target"),
            (slope * F.col("lead") + intercept).alias("odds"),
        )
        loss_terms = logits.withColumn(
            "fitted", F.expr("0.5D + 0.5D * tanh(odds / 2)")
        ).selectExpr(
            "lead",
            "greatest(odds, 0) + log1p(exp(-abs(odds))) - target * odds AS loss",
            "fitted - target AS error",
            "fitted * (1 - fitted) AS weight",
        )
        loss, *gradient, hess_slope, hess_cross, hess_intercept = loss_terms.selectExpr(
            *(f"sum({term})" for term in terms)
        ).first()
        if loss > best_loss * (1 + 1e-9):
            step /= 2
            continue
        coefficients = coefficients - step
        best_loss = loss
        step = np.linalg.solve(
            [[hess_slope, hess_cross], [hess_cross, hess_intercept]] + 1e-6 * np.eye(2),
            gradient,
        )
        if np.abs(step).max() < 1e-6:
            break
    return tuple((coefficients - step).tolist())
