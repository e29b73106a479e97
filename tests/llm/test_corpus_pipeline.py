import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillstar.llm import jobs
from tillstar.sources.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
LANGUAGES = {"en": "north", "fr": "south", "de": "west"}
# Dummy card number for testing.
CARD_NUMBER = "4111111111111111"


@pytest.fixture(autouse=True)
def with_a_key(spark, piece_model):
    spark.conf.set(jobs.PSEUDONYM_KEY_SETTING, "a key made up for the test")


def write_tables(
    spark, folder, documents: list[tuple], high_quality_ids: list[int]
) -> str:
    rows = [
        (doc_id, text, lang, "web", text and len(text) or 0)
        for doc_id, text, lang in documents
    ]
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    spark.createDataFrame(
        [(doc_id, 1, 0) for doc_id in high_quality_ids], LABELS_SCHEMA
    ).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_each_stage_produces_expected_output(spark, tmp_path, piece_model):
    rng = random.Random(1)
    langs = rng.choices(list(LANGUAGES), [8, 1, 1], k=500)
    clean = [
        (
            n,
            f"{generate_text(rng, 150, LANGUAGES[lang])} {CARD_NUMBER * (n % 4 == 0)}",
            lang,
        )
        for n, lang in enumerate(langs)
    ]
    near_duplicates = [
        (1000 + n, text.replace(" ", "  ", 3), lang) for n, text, lang in clean[:50]
    ]
    low_quality = [
        (2000 + n, text.replace(" ", "### "), lang) for n, text, lang in clean[:100]
    ]
    folder = write_tables(
        spark,
        tmp_path,
        clean + near_duplicates + low_quality,
        [n for n, *_ in clean + near_duplicates if n % 3 == 0],
    )

    docs, outputs = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, materialize(stage(spark, docs, folder))
        assert docs.dtypes == input_df.dtypes
        outputs[name] = {row.doc_id: row for row in docs.collect()}

    assert set(outputs["quality"]) == {doc_id for doc_id, *_ in clean + near_duplicates}
    assert set(outputs["near_duplicates"]) == set(outputs["pii"]) == set(range(500))
    assert all(
        CARD_NUMBER not in row.text and len(row.text) == row.n_chars
        for row in outputs["pii"].values()
    )
    assert all(
        outputs["pii"][doc_id].text == text
        for doc_id, text, _ in clean
        if CARD_NUMBER not in text
    )
    shares = {
        lang: n / len(outputs["mixing"])
        for lang, n in Counter(row.lang for row in outputs["mixing"].values()).items()
    }
    assert shares == pytest.approx({"en": 0.5, "fr": 0.25, "de": 0.25}, abs=0.07)

    reference_tokenizer = SentencePieceProcessor(model_file=piece_model)
    encoded = corpus_pipeline.run(spark, folder).collect()
    assert sorted((row.doc_id, row.ids) for row in encoded) == sorted(
        (doc_id, reference_tokenizer.encode(row.text))
        for doc_id, row in outputs["mixing"].items()
    )
    assert all(row.round_trips for row in encoded)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name):
    folder = write_tables(
        spark, tmp_path, [(*row, None) for row in make_edge_case_rows()], [4, 9]
    )
    docs = with_conflicting_columns(
        spark.read.parquet(f"{folder}/documents.parquet"),
        "score",
        "row",
        "rate",
        "coded",
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert 0 < len(result_df.collect()) <= len(make_edge_case_rows())
    assert name == "sentencepiece" or result_df.dtypes == docs.dtypes


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
