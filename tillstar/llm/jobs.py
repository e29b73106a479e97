"""Jobs that run the corpus operators on a directory of `documents`, `labels`, `pages` and `embeddings` Parquet tables."""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import neighbours, pieces, pseudonyms, simhash, token_files
from tillstar.llm.embedding_dedup import find_near_duplicate_vectors
from tillstar.llm.html_extraction import fit_labeller
from tillstar.llm.learning import is_held_out
from tillstar.llm.mixing import Mixture, fit_domain_classifier, fit_mixture
from tillstar.llm.quality import fit_quality_model
from tillstar.llm.tokenizing import ByteLevelEncoder, get_tokenizer_path
from tillstar.llm.toxicity import fit_toxicity_model
from tillstar.sources.scratch import new_scratch_location

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
LANGUAGE_WEIGHTS = {"en": 0.4, "fr": 0.2, "de": 0.2, "es": 0.2}
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2
PSEUDONYM_KEY_SETTING = "spark.tillstar.pseudonyms.secret"
_INSECURE_DEFAULT_KEY = "for trials only"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def pseudonym_key(spark: SparkSession) -> str:
    """Return the pseudonymization key from the session config, or warn and fall back to an insecure default."""
    if key := spark.conf.get(PSEUDONYM_KEY_SETTING, None):
        return key
    warnings.warn(
        f"{PSEUDONYM_KEY_SETTING} is not set, so anyone can reverse these pseudonyms",
        stacklevel=2,
    )
    return _INSECURE_DEFAULT_KEY


def quality_score(docs: DataFrame, labels: DataFrame) -> Column:
    """Score `text` with a quality model fitted on `docs`, using the positive labels outside the held-out fold."""
    return fit_quality_model(
        docs, labels.filter((F.col("quality") == 1) & ~is_held_out())
    ).score("text")


def language_mixture(docs: DataFrame, max_rate: float) -> Mixture:
    """Fit sampling rates that rebalance `docs` to `LANGUAGE_WEIGHTS`, using a classifier trained on the `lang` column."""
    return fit_mixture(
        docs,
        fit_domain_classifier(docs, "lang", list(LANGUAGE_WEIGHTS)),
        LANGUAGE_WEIGHTS,
        max_rate=max_rate,
    )


def _predict_labels(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored_df = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return _predict_labels(model.scores(), F.col("score"), TOXICITY_THRESHOLD)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the positive examples outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    return _predict_labels(
        docs,
        quality_score(docs, read_table(spark, data_dir, "labels")),
        QUALITY_THRESHOLD,
    )


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's article as plain text."""
    pages = read_table(spark, data_dir, "pages")
    extracted_df = pages.select(
        "page_id", "url", fit_labeller(pages).main_text("html").alias("text")
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's copy count (at most four) for a corpus of the same size with the target language weights."""
    docs = read_table(spark, data_dir, "documents")
    plan_df = language_mixture(docs, max_rate=4.0).plan(docs)
    return plan_df.select(
        "doc_id", "source", "lang", "n_tokens", "posteriors", "rate", "copies"
    )


def write_token_shards(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the documents as compressed token shards, then read them back and return each document's offset and checksum.

    If `folder` is omitted, the shards go to scratch storage that lasts only as long as the application.
    """
    folder = folder or new_scratch_location(spark, "tokens").uri
    encoder = ByteLevelEncoder(get_tokenizer_path(BYTE_TOKENIZER))
    token_files.write_tokens(
        read_table(spark, data_dir, "documents"), folder, encoder, EOS_TOKEN_ID
    )
    tokens_df = token_files.read_tokens(spark, folder)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with SentencePiece, and return digests of the token ids and the decoded text."""
    round_trip_col = pieces.round_trip("text", get_tokenizer_path(PIECE_MODEL))
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", round_trip_col.alias("coded"))
        .selectExpr(
            "doc_id",
            "CAST(size(coded.ids) AS long) AS n_tokens",
            "sha2(array_join(CAST(coded.ids AS array<string>), ','), 256) AS ids_sha256",
            "sha2(coded.decoded, 256) AS decoded_sha256",
        )
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with keyed pseudonyms, and return the new text and the list of replacements."""
    result = pseudonyms.pseudonymize("text", pseudonym_key(spark))
    pseudonymized_df = read_table(spark, data_dir, "documents").select(
        "doc_id", result.alias("result")
    )
    return pseudonymized_df.select(
        "doc_id", "result.*", F.size("result.replacements").alias("n_replaced")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label and flag the one to keep in each group."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is a multiple of 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(embeddings), embeddings.filter("vec_id % 100 = 0")
    )
