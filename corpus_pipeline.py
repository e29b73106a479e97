"""Turn raw documents into training corpus token ids: filter, deduplicate, pseudonymise, mix and encode.

Every stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir`
is the directory containing the input tables. All stages but the last preserve their input columns.
Every stage processes texts of any length without truncation, accepts nulls in any column, ignores
extra columns regardless of their names, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import jobs, pieces, pseudonyms, simhash
from tillstar.llm.tokenizing import get_tokenizer_path
from tillstar.sources.scratch import new_scratch_location, scratch_step


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents whose quality classifier score is below the threshold.

    Null and blank texts are dropped. The threshold is inclusive, and duplicate rows are kept or dropped together.
    """
    score = jobs.quality_score(docs, jobs.read_table(spark, sf_dir, "labels"))
    return docs.filter(score >= jobs.QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id (nulls last) in each near-duplicate group.

    Duplicate rows are reduced to one. All null and blank texts form a single group.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms and recompute `n_chars`.

    No rows are dropped. Null and empty texts are unchanged, and duplicate rows get identical replacements.
    """
    pseudonymized_df = docs.withColumn(
        "text", pseudonyms.pseudonymize("text", jobs.pseudonym_key(spark))["text"]
    )
    return pseudonymized_df.withColumn(
        "n_chars", F.coalesce(F.length("text"), "n_chars")
    )


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the largest corpus that matches the target language weights without reintroducing duplicates.

    Rows with a null `lang` are excluded from classifier training but sampled normally. Null and blank
    texts are weighted equally across languages, and duplicate rows are kept or dropped together.
    """
    return jobs.language_mixture(docs, max_rate=1.0).sample(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece `ids` and whether they decode to exactly the original text.

    Duplicate rows are preserved. Null text is treated as empty and produces no ids.
    """
    round_trip_col = pieces.round_trip("text", get_tokenizer_path(jobs.PIECE_MODEL))
    return docs.select(
        "doc_id", "lang", "source", "text", round_trip_col.alias("coded")
    ).select(
        "doc_id",
        "lang",
        "source",
        "coded.ids",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.expr("coded.decoded = coalesce(text, '')").alias("round_trips"),
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("pii", pseudonymize),
    ("mixing", mix_languages),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each output to shared scratch storage for the next stage to read."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_uri = new_scratch_location(spark, name).uri
        with scratch_step(spark):
            stage(spark, docs, sf_dir).write.parquet(output_uri)
        docs = spark.read.parquet(output_uri)
    return docs
