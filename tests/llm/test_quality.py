import random

import numpy as np
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillstar.llm.learning import sigmoid
from tillstar.llm.quality import (
    NUM_BINS,
    SIGNAL_BIN_EDGES,
    fit_quality_model,
    minimise_risk,
)

# Synthetic corruptions used to generate low-quality text.
TEXT_CORRUPTIONS = [
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " ".join(f"{word}{{}}~" for word in words),
    lambda words: " > ".join(words),
    lambda words: " ".join(word for word in words[:8] for _ in range(len(words) // 8)),
    lambda words: "\n".join([" ".join(words[:6])] * (len(words) // 6)),
    lambda words: " ".join(f"{len(word) * i}" for i, word in enumerate(words)),
]


def make_corpus(spark, good_share: float):
    rng, rows = random.Random(1), []
    for doc_id in range(2500):
        text = generate_text(rng, rng.randint(25, 200), rng.choice(["north", "south"]))
        is_good = rng.random() < good_share
        rows.append(
            (
                doc_id,
                text if is_good else rng.choice(TEXT_CORRUPTIONS)(text.split()),
                is_good,
            )
        )
    return spark.createDataFrame(rows, "doc_id long, text string, good boolean")


@pytest.mark.parametrize("good_share", [0.3, 0.85])
def test_estimates_prior_and_detects_low_quality_text_without_negative_labels(
    spark, good_share
):
    docs = make_corpus(spark, good_share)
    model = fit_quality_model(docs, docs.where("good AND doc_id < 1000"))
    assert model.prior == pytest.approx(good_share, abs=0.04)
    scored = (
        docs.where("doc_id >= 1000")
        .select("good", model.score("text").alias("score"))
        .toPandas()
    )
    assert (scored.score[scored.good] >= 0.3).mean() >= 0.99
    assert (scored.score[~scored.good] < 0.3).mean() >= 0.97


def test_model_is_independent_of_partitioning_and_duplicate_trusted_rows(spark):
    docs = make_corpus(spark, 0.8)
    trusted_df = docs.where("good AND doc_id < 500")
    repartitioned_model = fit_quality_model(
        docs.repartition(7), trusted_df.union(trusted_df)
    )
    assert np.array_equal(
        fit_quality_model(docs, trusted_df).points, repartitioned_model.points
    )


def test_negative_class_risk_stays_non_negative():
    bin_indices = np.random.default_rng(2).integers(
        NUM_BINS, size=(len(SIGNAL_BIN_EDGES), 60)
    )
    positive = (np.arange(60) < 12).astype(int)
    unlabelled = np.ones(60)
    weights = minimise_risk(bin_indices, positive, unlabelled, prior=0.6)
    probabilities = sigmoid(
        np.take_along_axis(weights, bin_indices, axis=1).sum(axis=0)
    )
    # The unbiased risk estimator would reward overfitting the 12 positives, giving a risk of 0.2 - 0.6.
    assert probabilities.mean() - 0.6 * probabilities[:12].mean() > -0.05


def test_fit_and_score_handle_edge_case_rows(spark):
    docs = with_conflicting_columns(
        spark.createDataFrame(make_edge_case_rows(), DOCUMENTS_SCHEMA),
        "cell",
        "mark",
        "count",
    )
    trusted_df = spark.createDataFrame(
        [(0,), (4,), (4,), (6,), (None,), (99,)], "doc_id long"
    )
    scored = docs.select(
        "text", fit_quality_model(docs, trusted_df).score("text").alias("score")
    ).collect()
    assert len(scored) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert {row.score for row in scored if not (row.text or "").strip()} == {0}


def test_model_fit_on_empty_input_rejects_only_blank_text(spark):
    empty_df = spark.createDataFrame([], DOCUMENTS_SCHEMA)
    docs = spark.createDataFrame([(1, "### ###"), (2, " ")], DOCUMENTS_SCHEMA)
    assert [
        score
        for (score,) in docs.select(
            fit_quality_model(empty_df, empty_df).score("text")
        ).collect()
    ] == [1, 0]
