import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tillstar.llm import pieces, tokenizing

FRAGMENTS = [
    " ",
    " " * 5,
    " " * 16,
    "\n",
    "\r",
    "▁",
    "\xa0",
    "a",
    "in",
    "the",
    "=",
    "--",
    "é",
    "漢",
    "😀",
    ".",
]


@pytest.fixture(scope="module")
def library(piece_model):
    return SentencePieceProcessor(model_file=piece_model)


@pytest.fixture(scope="module")
def codec(piece_model):
    return pieces.PieceCodec(piece_model)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        max_size=5,
    )
)
def test_encode_matches_reference_for_arbitrary_text(codec, library, texts):
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == [
        library.encode(text) for text in texts
    ]


def test_encode_matches_reference_for_whitespace_ties_and_piece_pairs(codec, library):
    vocabulary = [library.id_to_piece(piece_id) for piece_id in range(len(library))]
    texts = [
        " " * length + suffix for length in range(100) for suffix in ("", "x", "\n")
    ]
    texts += [
        piece + vocabulary[piece_id * 7919 % len(vocabulary)]
        for piece_id, piece in enumerate(vocabulary)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_encode_matches_reference_when_cache_is_full(codec, library, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHED_WORDS", 3)
    for text in (
        "one two three four five",
        "five six one seven",
        "one two three four five",
    ):
        assert codec.encode(pa.array([text])).to_pylist() == [library.encode(text)]


def test_handles_edge_case_rows_on_spark(spark, piece_model, library):
    docs = with_conflicting_columns(
        spark.createDataFrame(make_edge_case_rows(), DOCUMENTS_SCHEMA), "ids", "decoded"
    )
    encoded_df = docs.withColumn("own_ids", pieces.encode("text", piece_model))
    decoded_rows = encoded_df.withColumn(
        "back", pieces.decode("own_ids", piece_model)
    ).collect()
    assert len(decoded_rows) == len(make_edge_case_rows())
    for row in decoded_rows:
        assert row.own_ids == library.encode(row.text or "")
        assert (row.ids, row.back) == ("mine", (row.text or "").replace("▁", " "))


def test_decode_treats_null_ids_as_empty(spark, piece_model, library):
    ids = library.encode("some words")
    df = spark.createDataFrame([(None,), ([None, *ids],)], "ids array<long>")
    assert [
        text for (text,) in df.select(pieces.decode("ids", piece_model)).collect()
    ] == ["", "some words"]


def test_empty_input_returns_no_rows(spark, piece_model):
    assert (
        spark.createDataFrame([], DOCUMENTS_SCHEMA)
        .select(pieces.round_trip("text", piece_model))
        .collect()
        == []
    )
