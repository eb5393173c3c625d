"""Corpus queries over the ingested tables. Each takes a SparkSession and the directory containing those tables."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embergrid.llm import (
    byte_bpe,
    cross_entropy,
    html_text,
    language,
    line_dedup,
    near_duplicates,
    packing,
    pieces,
    quality,
    vector_search,
)
from embergrid.runtime import broadcast_if_small
from embergrid.sources.tables import read_documents, read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: the TOKENIZER_DIR environment variable)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def load_expected_sql(name: str) -> str:
    """Load the brute-force DuckDB reference SQL for the query `name` from this module's directory."""
    return Path(__file__).with_name(f"{name}.sql").read_text("utf-8")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = html_text.extract_main_text(read_documents(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence, offset and token ID checksum of each document piece."""
    tokenized = pieces.tokenize_into_pieces(
        read_documents(spark, data_dir, "documents"),
        get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
    )
    return packing.pack_pieces(
        tokenized.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A 20% split is `held_out` from training for evaluation."""
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(
        0
    )
    documents = read_documents(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = language.train_languages(
        documents.filter("doc_id IS NOT NULL AND NOT held_out")
    )
    predictions = language.identify_languages(documents, model)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count and SHA-256 digests of its token IDs and decoded bytes."""
    ranks_path = get_tokenizer_path(BYTE_RANKS, tokenizer_dir)
    encoded = byte_bpe.encode_texts(
        read_documents(spark, data_dir, "documents"), ranks_path
    )
    return byte_bpe.decode_ids(
        encoded.select("doc_id", "token_ids"), ranks_path
    ).selectExpr(
        "doc_id",
        "length(token_ids) DIV 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and `kept` flag. `base_failed` means too short or too repetitive."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = quality.evaluate_quality(
        read_documents(spark, data_dir, "documents"), report=metric_columns
    )
    failed = F.expr(
        f"n_words < {quality.MIN_WORDS} OR 100 * n_repeat_words > {quality.MAX_REPEAT_PERCENT} * n_words"
    )
    return evaluated.select(
        "doc_id", *metric_columns, failed.alias("base_failed"), "kept"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the lowest ID in its near-duplicate group, which identifies the document to keep."""
    return near_duplicates.find_near_duplicates(
        read_documents(spark, data_dir, "documents")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line anywhere in the corpus."""
    return line_dedup.remove_duplicate_lines(
        read_documents(spark, data_dir, "documents").select("doc_id", "text")
    )


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference, using those labelled high-quality and non-toxic as the target."""
    documents = read_documents(spark, data_dir, "documents")
    target_ids = (
        read_table(spark, data_dir, "labels")
        .filter("quality = 1 AND toxic = 0")
        .select("doc_id")
    )
    target = documents.join(
        broadcast_if_small(target_ids, target_ids.count()), "doc_id", "left_semi"
    )
    return cross_entropy.score_against_target(documents, target)


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each one whose ID is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return vector_search.find_nearest_neighbors(
        vector_search.build_index(embeddings), embeddings.filter("vec_id % 20 = 0")
    )
