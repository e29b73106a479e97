import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillstar.llm.token_files import ShardWriter, open_shard, read_tokens, write_tokens
from tillstar.llm.tokenizing import ByteLevelEncoder

FRAGMENTS = [
    " ",
    "\n",
    "\t",
    "\x1f",
    "\xa0",
    "\x85",
    "\u2003",
    "\u3000",
    "'s",
    "a",
    "7",
    "é",
    "<|endoftext|>",
]
FRAGMENTS += ["!", ",", ".", "×", "É", "@", "["]


@pytest.fixture(scope="module")
def library(byte_tokenizer):
    return Tokenizer.from_file(byte_tokenizer)


@pytest.fixture(scope="module")
def encoder(byte_tokenizer):
    return ByteLevelEncoder(byte_tokenizer)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_tokens_round_trip_in_doc_id_order(spark, settings, encoder, library, tmp_path):
    rng = random.Random(1)
    rows = make_edge_case_rows() + [
        (doc_id, generate_text(rng, 40)) for doc_id in rng.sample(range(100, 900), 60)
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "start", "task", "digest"
    )
    multi_shard_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(multi_shard_conf):
        write_tokens(
            docs,
            tmp_path / "my tokens",
            encoder,
            end_id=2,
            block_size=256,
            shard_size=500,
        )
    assert len(list((tmp_path / "my tokens" / "shards").iterdir())) > 5
    # Simulate a partial shard left by a task whose executor was lost.
    (tmp_path / "my tokens" / "shards" / "000000-000-lost.tok").write_bytes(
        b"cut short"
    )

    actual = read_tokens(spark, tmp_path / "my tokens").orderBy("start").collect()
    expected = Counter(
        (doc_id, (*library.encode(text or "", add_special_tokens=False).ids, 2))
        for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, tuple(np.frombuffer(row.ids, "<u4"))) for row in actual)
        == expected
    )
    assert [row.doc_id for row in actual] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
        None,
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.ids) // 4 for row in actual[:-1]),
    ]
    assert all(row.n_tokens * 4 == len(row.ids) for row in actual)


@pytest.fixture
def shard_file(tmp_path):
    ids = np.random.default_rng(2).integers(0, 2**32, 1000)
    with pa.OSFile(str(tmp_path / "one.tok"), "wb") as file:
        writer = ShardWriter(file, block_size=100)
        writer.add(pa.record_batch({"doc_id": [1], "n_tokens": [1000]}), ids)
        writer.finish()
    return tmp_path / "one.tok", ids


def test_shard_supports_random_access_reads(shard_file):
    path, ids = shard_file
    with open_shard(path.as_uri()) as shard:
        for start, end in [
            (0, 1000),
            (999, 1000),
            (100, 200),
            (50, 351),
            (300, 300),
            (7, 8),
        ]:
            assert shard.read(start, end).tolist() == ids[start:end].tolist()


def test_corrupt_block_raises_without_affecting_other_blocks(shard_file):
    path, ids = shard_file
    content = bytearray(path.read_bytes())
    content[40] ^= 1
    path.write_bytes(content)
    with open_shard(path.as_uri()) as shard:
        assert shard.read(100, 1000).tolist() == ids[100:].tolist()
        with pytest.raises(zstandard.ZstdError):
            shard.read(0, 1)


def test_write_tokens_accepts_empty_input_and_rejects_overwrite(
    spark, encoder, tmp_path
):
    empty_df = spark.createDataFrame([], DOCUMENTS_SCHEMA)
    write_tokens(empty_df, tmp_path / "tokens", encoder, end_id=2)
    assert read_tokens(spark, tmp_path / "tokens").collect() == []
    with pytest.raises(FileExistsError):
        write_tokens(empty_df, tmp_path / "tokens", encoder, end_id=2)


def test_rejects_tokenizer_incompatible_with_per_word_encoding(
    byte_tokenizer, tmp_path
):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    tokenizer.normalizer = normalizers.Strip()
    tokenizer.save(str(tmp_path / "stripping.json"))
    with pytest.raises(ValueError, match="plain byte-level"):
        ByteLevelEncoder(tmp_path / "stripping.json")
