import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.test_shuffles import traffic
from tillstar.llm import toxicity
from tillstar.llm.learning import sample_labelled_texts
from tillstar.llm.packets import partition_into_packets, unpack
from tillstar.llm.toxicity import fit_toxicity_model
from tillstar.llm.words import EncodedWords

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic insults: three toxic words and one toxic bigram made of two non-toxic words.
INSULTS = ["grobnik", "Zarflot!", "blurg", "pale turnip"]


def generate_text_with_insertions(rng: random.Random, insertions: list[str]) -> str:
    words = generate_text(
        rng, rng.randint(30, 200), rng.choice(["north", "south"])
    ).split()
    for phrase in ["pale", "turnip", *rng.choices(insertions, k=2 + len(words) // 60)]:
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


@pytest.fixture(scope="module")
def examples() -> list[tuple[int, str, int]]:
    rng = random.Random(1)
    rows = [
        (
            n,
            generate_text_with_insertions(
                rng, INSULTS if n % 6 == 0 else ["pale", "turnip"]
            ),
            int(n % 6 == 0),
        )
        for n in range(1500)
    ]
    return rows + [(-n, rows[0][1], 1) for n in range(1, 100)]


@pytest.fixture(scope="module")
def docs(spark, examples):
    return spark.createDataFrame(examples, "doc_id long, text string, toxic int")


@pytest.fixture(scope="module")
def model(docs):
    return fit_toxicity_model(docs, docs.where("doc_id < 1000"))


def scores(spark, model, texts) -> list[float]:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [score for (score,) in df.select(model.score("text")).collect()]


def test_held_out_accuracy_is_robust_to_duplicate_toxic_text(docs, model):
    scored = (
        docs.where("doc_id >= 1000")
        .select("toxic", model.score("text").alias("score"))
        .toPandas()
    )
    assert (scored.score[scored.toxic == 1] >= 0.5).mean() >= 0.95
    assert (scored.score[scored.toxic == 0] < 0.5).mean() >= 0.98


def test_detects_toxic_bigrams_and_toxicity_at_end_of_long_text(spark, model):
    rng = random.Random(2)
    start = generate_text(rng, 20)
    middle = generate_text(rng, 20)
    long_text = generate_text(rng, 20_000)
    texts = [
        f"{start} pale {middle} turnip",
        f"{start} pale turnip {middle} pale turnip",
        long_text,
        long_text + " blurg" * 900,
    ]
    assert [score >= 0.5 for score in scores(spark, model, texts)] == [
        False,
        True,
        False,
        True,
    ]


def test_next_word_probabilities_are_positive_and_sum_to_one(model):
    contexts = (
        EncodedWords.folded(pa.array(["ka pale blurg unheard"])).hashes().view(np.int32)
    )
    vocab_with_oov = np.append(model.models.vocabulary, contexts[-1])
    for context in contexts:
        probabilities = model.models.probabilities(
            np.full_like(vocab_with_oov, context), vocab_with_oov
        )
        assert probabilities.min() > 0 and probabilities.sum(axis=0) == pytest.approx(
            [1, 1], abs=1e-5
        )


def get_bigram_probabilities(model, bigram: str) -> np.ndarray:
    hashes = (
        EncodedWords.folded(pa.array([bigram])).hashes(model.models.stem).view(np.int32)
    )
    return model.models.probabilities(hashes[:1], hashes[1:])[0]


def test_bigram_seen_once_has_higher_probability_than_unseen_bigram(spark):
    docs = spark.createDataFrame(
        [(1, "ka lo", 0), (2, "mi ne", 1)], "doc_id long, text string, toxic int"
    )
    model = fit_toxicity_model(docs, docs)
    assert (
        get_bigram_probabilities(model, "mi ne")
        > get_bigram_probabilities(model, "ka ne")
    ).all()


def test_rare_toxic_bigram_is_retained_among_many_frequent_bigrams(spark):
    # Synthetic corpus: each pair of 720 words occurs eight times; a toxic bigram of non-toxic words is added six times.
    words = [f"w{n}" for n in range(720)]
    texts = [
        " ".join(f"{first} {second}" for second in [*words, "pale", "turnip"] * 4)
        for first in words
    ]
    rows = [(n, text, int(n % 30 == 0)) for n, text in enumerate(texts)]
    rows += [(-n, f"w{30 * n} pale turnip", 1) for n in range(1, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    non_toxic_prob, toxic_prob = get_bigram_probabilities(
        fit_toxicity_model(docs, docs), "pale turnip"
    )
    assert toxic_prob > 10 * non_toxic_prob


def test_log_likelihoods_are_normalized_by_word_count(model):
    short_result, long_result = model.models.log_likelihoods(
        pa.array(["ka blurg lo " * 50, "ka blurg lo " * 5000])
    ).to_pylist()
    assert short_result["toxic"] > short_result["ordinary"]
    assert (long_result["toxic"], long_result["ordinary"]) == pytest.approx(
        (short_result["toxic"], short_result["ordinary"]), rel=0.03
    )


def test_fit_and_score_handle_edge_case_rows(spark):
    docs = with_conflicting_columns(
        spark.createDataFrame(make_edge_case_rows(), DOCUMENTS_SCHEMA),
        "label",
        "fit",
        "word",
        "place",
    )
    label_rows = [
        (0, 1),
        (1, 0),
        (4, 1),
        (4, 0),
        (5, 0),
        (6, None),
        (9, 0),
        (None, 1),
        (99, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, LABELS_SCHEMA)
    scored = docs.select(
        "text", fit_toxicity_model(docs, labels_df).score("text").alias("score")
    ).collect()
    assert len(scored) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert {row.score for row in scored if not (row.text or "").strip()} == {0}


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)]
)
def test_fit_handles_empty_or_single_class_labels(spark, labels, expected):
    docs = spark.createDataFrame(
        [(1, "some words")] if labels else [], DOCUMENTS_SCHEMA
    )
    assert scores(
        spark,
        fit_toxicity_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA)),
        ["other words"],
    ) == [expected]


def test_sample_is_capped_per_class_and_independent_of_partitioning(docs):
    first, second = (
        sample_labelled_texts(df, df, "toxic", (0, 1), 20).collect()
        for df in (docs, docs.repartition(7))
    )
    assert sorted(first) == sorted(second)
    assert np.bincount([row.label for row in first]).tolist() == [20, 20]


def test_vocabulary_covers_all_labelled_documents(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "string(id) AS text", "int(id < 10) AS toxic"
    )
    word_hashes = (
        EncodedWords.folded(pa.array(map(str, range(20_000)))).hashes().view(np.int32)
    )
    assert set(fit_toxicity_model(docs, docs).models.vocabulary) == {*word_hashes, 0}


def test_sharded_scores_match_in_memory_scores(
    spark, docs, model, settings, monkeypatch
):
    monkeypatch.setattr(toxicity, "_COUNTED_PER_SHARD", 30_000)
    monkeypatch.setattr(toxicity, "_BIGRAMS_PER_SHARD", model.bigrams.count() // 3)
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        sharded_model = fit_toxicity_model(
            docs,
            docs.where("doc_id < 1000").selectExpr("int(doc_id) AS doc_id", "toxic"),
        )
    edge_case_df = spark.createDataFrame(make_edge_case_rows(), DOCUMENTS_SCHEMA)
    for df, actual in (
        (docs, sharded_model.scores()),
        (edge_case_df, sharded_model.scores(edge_case_df)),
    ):
        expected = df.select("doc_id", model.score("text").alias("score"))
        actual, expected = (
            scores_df.orderBy("doc_id", "score").collect()
            for scores_df in (actual, expected)
        )
        assert [row.doc_id for row in actual] == [row.doc_id for row in expected]
        assert [row.score for row in actual] == pytest.approx(
            [row.score for row in expected], abs=1e-6
        )
    assert "models" not in vars(sharded_model)


@pytest.mark.parametrize("common", [0, 300])
def test_scoring_shuffle_row_count_does_not_scale_with_shard_count(
    spark, docs, model, monkeypatch, common
):
    monkeypatch.setattr(toxicity, "_BIGRAMS_PER_SHARD", model.bigrams.count() // 12)
    monkeypatch.setattr(toxicity, "_COMMON_BIGRAMS", common, raising=False)
    df = docs.select("doc_id", "text").union(
        spark.createDataFrame(make_edge_case_rows(), DOCUMENTS_SCHEMA)
    )
    with traffic(spark) as metrics:
        actual = model.scores(df)
    expected = df.select("doc_id", model.score("text").alias("score"))
    actual, expected = (
        scores_df.orderBy("doc_id", "score").collect()
        for scores_df in (actual, expected)
    )
    assert [row.doc_id for row in actual] == [row.doc_id for row in expected]
    assert [row.score for row in actual] == pytest.approx(
        [row.score for row in expected], abs=1e-9
    )
    assert 0 < metrics["shuffled"] < 3 * len(actual)


def test_label_join_does_not_shuffle_non_toxic_texts(spark, settings):
    words_expr = "transform(sequence(1, 500), n -> hash(id, n)) AS words"
    texts_df = spark.range(3000).selectExpr("nullif(id, 7) AS doc_id", words_expr)
    labels_df = spark.range(2950).selectExpr(
        "id AS doc_id", "int(id % 50 = 0) AS label"
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}), traffic(
        spark
    ) as metrics:
        actual = toxicity._join_labels(texts_df, labels_df).collect()
    assert sorted((row.doc_id, row.label) for row in actual) == [
        (n, int(n % 50 == 0)) for n in range(2950) if n != 7
    ]
    assert 0 < metrics["bytes"] < 3000 * 500


@pytest.mark.parametrize("shards", [1, 7, 256, 1000])
@pytest.mark.parametrize("keys", [[0], [5, 2**62, 5, -3], range(0, 70_000, 7)])
def test_packets_round_trip_and_colocate_equal_keys(shards, keys):
    keys = np.array(keys, np.int64)
    packets = [
        unpack(packet, 2)
        for packet in partition_into_packets(shards, keys, -keys)["packet"]
    ]
    assert sorted(map(tuple, np.hstack(packets).T)) == sorted(zip(keys, -keys))
    assert sum(len(set(packet[0])) for packet in packets) == len(set(keys))
