"""Corpus pipeline that filters, deduplicates, tokenizes and packs raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output and the source table directory. Nulls, duplicate
rows and extra columns are handled as documented by the underlying operator, and empty input produces empty output.
Every stage except the last preserves the input columns.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embergrid.llm import (
    language,
    line_dedup,
    near_duplicates,
    packing,
    pieces,
    quality,
)
from embergrid.llm.queries import WORD_TOKENIZER, get_tokenizer_path
from embergrid.llm.steps import write_result
from embergrid.runtime import scratch_folder
from embergrid.sources.storage import Journal, qualify_path
from embergrid.sources.tables import read_documents

MIN_LANGUAGE_SCORE = 0.65
# Natural text scores 2-3 bits per byte under its own language's model, while random letters score above 8.
MAX_BITS_PER_BYTE = 6.0


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass every quality rule. Null and empty texts are dropped."""
    return (
        quality.evaluate_quality(_nest_source_row(docs)).filter("kept").select("row.*")
    )


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is confidently identified by a model trained on rows with a `lang` label.

    Texts with no letters are dropped. If there is no usable training data, all documents are kept.
    """
    model = language.train_languages(docs)
    if not model.trees:
        return docs
    is_confident = (F.col("score") >= MIN_LANGUAGE_SCORE) & (
        F.col("bits_per_byte") <= MAX_BITS_PER_BYTE
    )
    return (
        language.identify_languages(_nest_source_row(docs), model)
        .filter(is_confident)
        .select("row.*")
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and recompute `n_chars`, dropping documents left blank by the removal."""
    deduped_df = line_dedup.remove_duplicate_lines(_nest_source_row(docs))
    filtered_df = deduped_df.filter(
        (F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S")
    )
    row = (
        F.col("row")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("bigint"))
    )
    return filtered_df.select(row.alias("row")).select("row.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster: the document with the lowest id."""
    return near_duplicates.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece with its token ids, checksum, sequence and offset."""
    pieces_df = pieces.tokenize_into_pieces(docs, get_tokenizer_path(WORD_TOKENIZER))
    return packing.pack_pieces(pieces_df.withColumn("ids_crc32", F.crc32("token_ids")))


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the `documents` table, checkpointing each stage as Parquet under `work_dir`.

    `work_dir` defaults to a new shared scratch directory. Passing the directory of a previous run resumes after its
    last completed stage, so use a new directory if the source documents have changed.
    """
    work_dir = work_dir or scratch_folder(spark, "corpus")
    source = qualify_path(spark, sf_dir)
    journal = Journal(spark, f"{work_dir}/_stages")
    if journal.state.get("source", source) != source:
        raise ValueError(f"{work_dir} belongs to a run on {journal.state['source']}")
    docs = read_documents(spark, sf_dir, "documents")
    completed_stages = journal.state.get("finished", {})
    for name, stage in STAGES:
        if name not in completed_stages:
            # Use a unique directory per attempt so partial output is never read and cannot block a retry.
            completed_stages[name] = f"{name}-{uuid.uuid4().hex[:12]}"
            write_result(
                stage(spark, docs, sf_dir), f"{work_dir}/{completed_stages[name]}"
            )
            journal.record(source=source, finished=completed_stages)
        docs = spark.read.parquet(f"{work_dir}/{completed_stages[name]}")
    return docs


def _nest_source_row(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, and nest all input columns in a `row` struct so operators cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))
