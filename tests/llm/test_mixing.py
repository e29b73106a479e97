import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillstar.llm.mixing import fit_domain_classifier, fit_mixture

WEIGHTS = {"north": 0.3, "south": 0.3, "west": 0.4}


@pytest.fixture(scope="module")
def docs(spark):
    """Generate documents skewed towards one language. A third are unlabelled and may mix two languages."""
    rng, rows = random.Random(1), []
    for doc_id in range(1500):
        first_lang, second_lang = rng.choices(list(WEIGHTS), [6, 2, 2], k=2)
        is_mixed = doc_id % 3 == 0
        text = (
            f"{generate_text(rng, 20, first_lang)} {generate_text(rng, 20, second_lang)}"
            if is_mixed
            else generate_text(rng, rng.randint(10, 90), first_lang)
        )
        rows.append((doc_id, text, None if is_mixed else first_lang))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def classifier(docs):
    return fit_domain_classifier(
        docs.where("doc_id < 600"), "lang", [*WEIGHTS, "unseen"], per_domain=60
    )


def sum_tokens_by_domain(plan: pd.DataFrame, weight_col: str) -> dict[str, float]:
    return (
        (plan.n_tokens * plan[weight_col]) @ pd.DataFrame(list(plan.posteriors))
    ).to_dict()


def test_expected_and_sampled_token_counts_approximate_targets(docs, classifier):
    mixture = fit_mixture(docs, classifier, WEIGHTS | {"unseen": 1})
    plan = mixture.plan(docs).toPandas()
    targets = {
        domain: WEIGHTS.get(domain, 0) * plan.n_tokens.sum()
        for domain in classifier.domains
    }
    assert mixture.targets == pytest.approx(targets)
    assert sum_tokens_by_domain(plan, "rate") == pytest.approx(mixture.expected)
    assert mixture.expected == pytest.approx(targets, rel=2e-3)
    assert sum_tokens_by_domain(plan, "copies") == pytest.approx(targets, rel=0.1)
    assert plan.rate.between(0, 4).all() and (plan.copies - plan.rate).abs().max() < 1

    held_out = plan[(plan.doc_id >= 600) & plan.lang.notna()]
    assert (
        np.mean(
            [
                posteriors[lang] > 0.9
                for posteriors, lang in zip(held_out.posteriors, held_out.lang)
            ]
        )
        > 0.99
    )
    assert sum(max(posteriors.values()) < 0.8 for posteriors in plan.posteriors) > 100
    sampled_counts = Counter(row.doc_id for row in mixture.sample(docs).collect())
    assert sampled_counts == +Counter(dict(zip(plan.doc_id, plan.copies)))


def test_scarcest_domain_is_fully_sampled_without_upsampling(docs, classifier):
    labelled_df = docs.where("lang IS NOT NULL")
    plan = (
        fit_mixture(labelled_df, classifier, WEIGHTS, max_rate=1)
        .plan(labelled_df)
        .toPandas()
    )
    shares = (plan.n_tokens * plan.rate).groupby(plan.lang).sum() / (
        plan.n_tokens * plan.rate
    ).sum()
    assert shares.to_dict() == pytest.approx(WEIGHTS, rel=2e-3)
    assert plan.copies.max() == 1 and plan.rate[plan.lang == "west"].min() > 0.99


def test_infeasible_targets_yield_least_squares_optimum(docs, classifier):
    weights = {"north": 0.1, "west": 0.9}
    mixture = fit_mixture(
        docs, classifier, weights, total_tokens=50_000, max_rate=2, tolerance=1e-5
    )
    plan = mixture.plan(docs).toPandas()
    tokens = (
        pd.DataFrame(list(plan.posteriors))[list(WEIGHTS)].to_numpy()
        * plan.n_tokens.to_numpy()[:, None]
    )
    targets = np.array([5000, 0, 45_000])
    available_tokens = tokens.sum(axis=0)

    def compute_loss(rates: np.ndarray) -> float:
        return ((rates @ tokens - targets) ** 2 / available_tokens).sum()

    best_rates = plan.rate.to_numpy().copy()
    for doc_index in np.tile(np.arange(len(best_rates)), 20):
        scaled_tokens = tokens[doc_index] / available_tokens
        step = (
            (best_rates @ tokens - targets)
            @ scaled_tokens
            / (tokens[doc_index] @ scaled_tokens)
        )
        best_rates[doc_index] = np.clip(best_rates[doc_index] - step, 0, 2)
    assert plan.rate.between(0, 2).all() and compute_loss(
        plan.rate.to_numpy()
    ) <= 1.002 * compute_loss(best_rates)


def test_handles_edge_case_rows_and_preserves_columns(spark, classifier):
    docs = with_conflicting_columns(
        spark.createDataFrame(make_edge_case_rows(), DOCUMENTS_SCHEMA),
        "rate",
        "row",
        "col",
        "found",
    )
    mixture = fit_mixture(docs, classifier, WEIGHTS)
    plan = mixture.plan(docs).collect()
    sampled_df = mixture.sample(docs)
    assert [row.n_tokens for row in plan[:4]] == [0] * 4 and all(
        0 <= row.rate <= 4 for row in plan
    )
    assert sampled_df.columns == docs.columns
    assert [row.rate for row in sampled_df.collect()] == ["mine"] * sum(
        row.copies for row in plan
    )


def test_handles_empty_input_and_rejects_unknown_domains(docs):
    empty_df = docs.limit(0)
    classifier = fit_domain_classifier(empty_df, "lang", list(WEIGHTS))
    assert fit_mixture(empty_df, classifier, WEIGHTS).sample(empty_df).collect() == []
    with pytest.raises(ValueError, match="domains"):
        fit_mixture(empty_df, classifier, {"east": 1})
