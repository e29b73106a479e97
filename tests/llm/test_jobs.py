"""Integration tests that run the corpus jobs on the sample tables."""

import hashlib
import html
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.comparison import assert_matches_sql, connect
from tests.llm.test_pseudonyms import luhn_valid
from tests.llm.test_simhash import expected_groups
from tillstar.llm import __main__ as command_line
from tillstar.llm import jobs, sql
from tillstar.llm.token_files import read_tokens


@pytest.fixture(scope="module")
def folder(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def documents(folder) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/documents.parquet").sort_values("doc_id")


@pytest.mark.parametrize(
    ("job", "label"), [(jobs.score_toxicity, "toxic"), (jobs.score_quality, "quality")]
)
def test_scores_predict_held_out_labels_without_leakage(
    spark, folder, documents, tmp_path, job, label
):
    labels = pd.read_parquet(f"{folder}/labels.parquet")
    scored = job(spark, folder).toPandas().sort_values("doc_id")
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in documents.doc_id
    ]
    held_out = scored[scored.held_out].merge(labels)
    is_correct = held_out.predicted == held_out[label]
    assert (
        is_correct.mean() >= 0.95
        and is_correct.groupby(held_out[label]).mean().mean() >= 0.8
    )

    labels.loc[labels.doc_id.isin(held_out.doc_id), label] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    documents.assign(lang="xx", source="other").to_parquet(
        tmp_path / "documents.parquet"
    )
    assert list(
        job(spark, str(tmp_path)).toPandas().sort_values("doc_id").score
    ) == list(scored.score)


def test_main_text_matches_article_text(spark, folder):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<p>|</h1>", page[page.index("<article>") : page.index("</article>")]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = pd.read_parquet(f"{folder}/pages.parquet")
    expected = [
        (*key, extract_article(page), len(extract_article(page)))
        for *key, page in pages[["page_id", "url", "html"]].values
    ]
    assert sorted(
        map(tuple, jobs.extract_main_text(spark, folder).collect())
    ) == sorted(expected)


def test_language_mix_matches_target_weights(spark, folder):
    plan = jobs.mix_languages(spark, folder).toPandas()
    shares = (plan.n_tokens * plan.copies).groupby(
        plan.lang
    ).sum() / plan.n_tokens.sum()
    assert shares.to_dict() == pytest.approx(jobs.LANGUAGE_WEIGHTS, abs=0.03)


def test_token_shards_match_reference_tokenizer(
    spark, folder, documents, byte_tokenizer
):
    encodings = Tokenizer.from_file(byte_tokenizer).encode_batch(
        list(documents.text), add_special_tokens=False
    )
    ids = [np.array([*encoding.ids, 2], "<u4") for encoding in encodings]
    expected = zip(
        documents.doc_id,
        np.cumsum([0, *map(len, ids)]),
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert sorted(map(tuple, jobs.write_token_shards(spark, folder).collect())) == list(
        expected
    )


def test_sentencepiece_digests_match_reference_tokenizer(
    spark, folder, documents, piece_model
):
    def hash_text(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    reference_tokenizer = SentencePieceProcessor(model_file=piece_model)
    assert sorted(
        map(tuple, jobs.sentencepiece_round_trip(spark, folder).collect())
    ) == [
        (
            doc_id,
            len(ids),
            hash_text(",".join(map(str, ids))),
            hash_text(reference_tokenizer.decode(ids)),
        )
        for doc_id, ids in zip(
            documents.doc_id, reference_tokenizer.encode(list(documents.text))
        )
    ]


def test_simhash_groups_match_brute_force(spark, folder, documents):
    expected = expected_groups(list(zip(documents.doc_id, documents.text)))
    actual = jobs.simhash_groups(spark, folder).collect()
    assert sorted(map(tuple, actual)) == [
        (doc_id, f"{fingerprint:016x}", group)
        for doc_id, fingerprint, group in expected
    ]


def test_replaces_all_pii_and_preserves_other_text(spark, folder, documents):
    pii_pattern = re.compile(
        r"[a-z\d.]+@[a-z\d.]+[a-z]|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|(?:\d+\.){3}\d+",
        re.IGNORECASE,
    )
    spark.conf.unset(jobs.PSEUDONYM_KEY_SETTING)
    with pytest.warns(UserWarning, match="anyone can reverse"):
        pseudonymized = (
            jobs.pseudonymize_documents(spark, folder).toPandas().sort_values("doc_id")
        )
    assert pseudonymized.n_replaced.sum() > 50
    for old_text, new_text, n_replaced in zip(
        documents.text, pseudonymized.text, pseudonymized.n_replaced, strict=True
    ):
        valid_pii = [
            value
            for value in pii_pattern.findall(old_text)
            if not value.isdigit() or luhn_valid(value)
        ]
        assert (
            pii_pattern.sub("", old_text) == pii_pattern.sub("", new_text)
            and len(valid_pii) == n_replaced
        )
        assert all(
            (value in new_text) != (value in valid_pii)
            for value in pii_pattern.findall(old_text)
        )


def test_embedding_groups_match_reference_sql(spark, folder, tmp_path):
    embeddings = pd.read_parquet(f"{folder}/embeddings.parquet")
    noise = (
        np.random.default_rng(1)
        .normal(0, 0.05, (len(embeddings), 64))
        .astype(np.float32)
    )
    perturbed = embeddings.assign(
        vec_id=-1 - embeddings.vec_id,
        embedding=list(np.stack(embeddings.embedding) + noise),
    )
    pd.concat([embeddings, perturbed]).to_parquet(
        tmp_path / "embeddings.parquet", index=False
    )
    assert_matches_sql(
        jobs.embedding_groups(spark, str(tmp_path)), sql.EMBEDDING_GROUPS, tmp_path
    )


def test_nearest_embeddings_have_high_recall_against_exact_search(spark, folder):
    with connect(folder) as connection:
        exact = connection.sql(sql.EXACT_NEAREST_EMBEDDINGS).df()
    approximate = jobs.nearest_embeddings(spark, folder).toPandas()
    matched = approximate.merge(exact, on=["query_id", "vec_id"])
    assert list(approximate.dtypes.items()) == list(exact.dtypes.items())
    assert len(approximate) == len(exact) and len(matched) >= 0.9 * len(exact)
    assert list(matched.score_x) == pytest.approx(list(matched.score_y), rel=1e-12)


def test_cli_persists_token_shards(
    spark, samples, byte_tokenizer, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda cores: spark)
    command_line.main(
        ["write_token_shards", str(samples / "sf0.001"), str(tmp_path / "out")]
    )
    assert (
        spark.read.parquet(str(tmp_path / "out")).count()
        == read_tokens(spark, tmp_path / "out-tokens").count()
        > 0
    )
