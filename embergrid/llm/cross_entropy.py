"""Cross-entropy difference scoring of documents under target and background models (Moore and Lewis 2010).

Both are bigram models with a shared vocabulary and identical smoothing, and the background counts are scaled to the
target size, so loss differences reflect the texts rather than the models. The vocabulary and the bigrams of both
corpora are stored as unpruned tables. The most frequent entries are broadcast and the rest are joined, so the
broadcast limits do not affect the results.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embergrid.llm.batches import (
    Words,
    map_slices,
    places,
    prefix_sums,
    segment_sums,
    count_keys_per_partition,
    sanitize_text,
)
from embergrid.llm.steps import filter_top_by_weight, materialize, write_result
from embergrid.runtime import broadcast_if_small, scratch_folder, scratch_scope

# Losses are fixed-point integers with this many units per bit, so sums do not depend on aggregation order.
_LOSS_SCALE = 2**24
_MODELS = ("target", "background")
# Reserved token IDs precede the vocabulary: one per last byte of an out-of-vocabulary word, then the end token.
_END_TOKEN = 256
_RESERVED_TOKENS = 257
# Rare bigrams are joined in this many sequential chunks, so local disk only holds one chunk's shuffle at a time.
_JOIN_PARTS = 4


class Vocabulary(NamedTuple):
    """Mapping from hash (`key`) to `token` for `size` words. `head` holds the most frequent, sorted by hash."""

    words: DataFrame
    size: int
    head: Broadcast


def score_against_target(
    documents: DataFrame,
    target: DataFrame,
    min_word_share: float = 0.0,
    smoothing: float = 500.0,
    broadcast_bigrams: int = 1_000_000,
    broadcast_words: int = 1_000_000,
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `target_loss` and `background_loss` (bits per token), and `score` for each row.

    The score is the target loss minus the background loss: the lower it is, the more the full `text` resembles
    `target` relative to `documents` as a whole. Texts are tokenized into lowercase words plus an end token. A word
    gets its own token if it occurs at least twice in the target and meets `min_word_share`; other words are
    represented by their last byte. One occurrence of each bigram, plus `smoothing` pseudocounts, is redistributed
    by unigram frequency, so a model gains little from having been trained on the document it scores.

    Null or empty texts get zero tokens and null metrics. If the target is empty, every score is 0. Duplicate rows
    are each counted and get identical results. IDs are passed through, and other columns are ignored.
    """
    target = target.select(sanitize_text())
    vocabulary = _build_vocabulary(target, min_word_share, broadcast_words)
    top_words_bc = vocabulary.head
    vocab_size = vocabulary.size + _RESERVED_TOKENS
    documents = _with_rare_words(
        documents.select(F.col("doc_id").cast("bigint"), sanitize_text()), vocabulary
    )
    models = _train_bigram_models(
        documents, _with_rare_words(target, vocabulary), vocabulary, smoothing
    )
    top_bigrams_bc = documents.sparkSession.sparkContext.broadcast(
        _collect_top_bigrams(models, broadcast_bigrams)
    )

    def score_frequent_bigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_bigrams, *losses = top_bigrams_bc.value
        for batch in batches:
            bigrams, offsets = _encode_bigrams(batch, top_words_bc.value, vocab_size)
            unique_bigrams, inverse = np.unique(bigrams, return_inverse=True)
            indices = places(top_bigrams, unique_bigrams)[inverse]
            is_rare = indices == len(top_bigrams)
            rare_bigrams = pa.ListArray.from_arrays(
                prefix_sums(is_rare)[offsets], bigrams[is_rare]
            )
            columns = [
                batch["doc_id"],
                np.diff(offsets),
                *(segment_sums(loss[indices], offsets) for loss in losses),
                rare_bigrams,
            ]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", *_MODELS, "rare"])

    schema = "doc_id bigint, n_tokens bigint, target bigint, background bigint, rare array<bigint>"
    partial_losses = map_slices(documents, score_frequent_bigrams, schema)
    partial_losses, _ = materialize(
        partial_losses.withColumn("row", F.monotonically_increasing_id())
    )
    rare_losses = _sum_rare_bigram_losses(partial_losses, models)
    loss_exprs = [
        f"try_divide({m} + coalesce(rare_{m}, 0), n_tokens * {_LOSS_SCALE}) AS {m}_loss"
        for m in _MODELS
    ]
    scored = (
        partial_losses.drop("rare")
        .join(rare_losses, "row", "left")
        .selectExpr("doc_id", "n_tokens", *loss_exprs)
    )
    return scored.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def _train_bigram_models(
    background: DataFrame, target: DataFrame, vocabulary: Vocabulary, smoothing: float
) -> DataFrame:
    """Materialize each `bigram` with its background `count` and both losses, discarding the intermediate counts."""
    spark = background.sparkSession
    path = scratch_folder(spark, "table")
    with scratch_scope(spark):
        losses = _compute_bigram_losses(background, target, vocabulary, smoothing)
        write_result(losses, path)
    return spark.read.schema(losses.schema).parquet(path)


def _compute_bigram_losses(
    background: DataFrame, target: DataFrame, vocabulary: Vocabulary, smoothing: float
) -> DataFrame:
    top_words_bc = vocabulary.head
    vocab_size = vocabulary.size + _RESERVED_TOKENS
    if vocab_size**2 > 2**63:
        raise ValueError(
            f"The bigrams of {vocabulary.size} words cannot be numbered in 64 bits"
        )

    def count_bigrams(texts: DataFrame) -> DataFrame:
        return count_keys_per_partition(
            texts.drop("doc_id"),
            lambda batch: _encode_bigrams(batch, top_words_bc.value, vocab_size)[0],
        )

    target_counts = count_bigrams(target).selectExpr(
        "key AS bigram", "n AS target", "0L AS background"
    )
    background_counts = count_bigrams(background).selectExpr(
        "key AS bigram", "0L AS target", "n AS background"
    )
    sum_exprs = [F.sum(model).alias(model) for model in _MODELS]
    # Counts are already aggregated per task, so another map-side aggregation would only waste memory.
    counts = (
        target_counts.unionByName(background_counts)
        .repartition("bigram")
        .groupBy("bigram")
        .agg(*sum_exprs)
    )
    counts, corpus_sizes = materialize(
        counts, **{model: F.coalesce(F.sum(model), F.lit(0)) for model in _MODELS}
    )
    counts = counts.selectExpr(
        "*",
        f"bigram DIV {vocab_size} AS previous_token",
        f"bigram % {vocab_size} AS next_token",
    )

    # The end token doubles as the start token, so each token occurs equally often in both bigram positions.
    follower_exprs = [
        F.count_if(F.col(model) > 0).alias(f"{model}_followers") for model in _MODELS
    ]
    unigrams, _ = materialize(
        counts.groupBy("previous_token").agg(
            F.struct(*sum_exprs, *follower_exprs).alias("counts")
        )
    )
    for position in ("previous", "next"):
        counts = counts.join(
            broadcast_if_small(
                unigrams.toDF(f"{position}_token", position), vocab_size
            ),
            f"{position}_token",
        )

    def build_loss_column(model: str) -> Column:
        scale = corpus_sizes["target"] / max(corpus_sizes[model], 1)
        unigram_prob = (scale * F.col(f"next.{model}") + 1) / (
            corpus_sizes["target"] + vocab_size
        )
        discounted_count = scale * F.expr(f"greatest({model} - 1, 0)")
        backoff_mass = scale * F.col(f"previous.{model}_followers")
        prob = (discounted_count + (backoff_mass + smoothing) * unigram_prob) / (
            scale * F.col(f"previous.{model}") + smoothing
        )
        return F.rint(-F.log2(prob) * _LOSS_SCALE).cast("bigint").alias(model)

    return counts.select(
        "bigram", F.col("background").alias("count"), *map(build_loss_column, _MODELS)
    )


def _build_vocabulary(
    target: DataFrame, min_share: float, broadcast_limit: int
) -> Vocabulary:
    """Assign contiguous token IDs to the repeated words in `target`, broadcasting at most `broadcast_limit`."""

    def hash_words(batch: pa.RecordBatch) -> np.ndarray:
        words = Words.of(pc.utf8_lower(batch["text"]))
        return words.vocabulary_hashes().view(np.int64)[words.ids]

    counts = (
        count_keys_per_partition(target, hash_words)
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )
    counts, corpus_metrics = materialize(counts, words=F.sum("n"))
    frequent_words = counts.filter(
        F.col("n") >= max(2, min_share * (corpus_metrics["words"] or 0))
    )
    words_with_ids = frequent_words.selectExpr(
        "*", "spark_partition_id() AS part", "monotonically_increasing_id() AS id"
    )
    words, vocab_metrics = materialize(words_with_ids)

    # IDs are consecutive within a partition, so one offset per partition makes them globally contiguous.
    partition_stats = words.groupBy("part").agg(
        F.count("*").alias("size"), F.max("id").alias("last")
    )
    offset = (
        F.sum("size").over(Window.orderBy("part"))
        - F.col("last")
        + (_RESERVED_TOKENS - 1)
    )
    words = words.join(
        F.broadcast(partition_stats.select("part", offset.alias("shift"))), "part"
    )
    words = words.selectExpr("key", "id + shift AS token", "n")

    table = (
        filter_top_by_weight(words, F.col("n"), broadcast_limit)
        .drop("n")
        .toArrow()
        .sort_by("key")
    )
    top_words_bc = target.sparkSession.sparkContext.broadcast(
        (table["key"].to_numpy(), table["token"].to_numpy())
    )
    return Vocabulary(words.drop("n"), vocab_metrics["rows"], top_words_bc)


def _with_rare_words(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `rare_words`, the non-broadcast vocabulary entries in each `text`. No-op if all entries are broadcast."""
    top_words_bc = vocabulary.head
    if len(top_words_bc.value[0]) == vocabulary.size:
        return texts

    def find_broadcast_misses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        broadcast_keys, _ = top_words_bc.value
        for batch in batches:
            words = Words.of(pc.utf8_lower(batch["text"]))
            hashes = words.vocabulary_hashes().view(np.int64)
            is_missing = (places(broadcast_keys, hashes) == len(broadcast_keys))[
                words.ids
            ]
            row_indices, word_ids = np.divmod(
                np.unique((words.owners() * len(hashes) + words.ids)[is_missing]),
                len(hashes),
            )
            yield pa.record_batch(
                [batch["text_hash"].take(row_indices), hashes[word_ids]],
                ["text_hash", "key"],
            )

    # Hash collisions are harmless: colliding texts just receive each other's entries too.
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    lookup_keys = map_slices(
        texts.select("text_hash", "text"),
        find_broadcast_misses,
        "text_hash bigint, key bigint",
    )
    entries = lookup_keys.join(
        broadcast_if_small(vocabulary.words, vocabulary.size), "key"
    ).groupBy("text_hash")
    rare_words, _ = materialize(
        entries.agg(F.collect_set(F.struct("key", "token")).alias("rare_words"))
    )
    return materialize(
        texts.join(rare_words.hint("merge"), "text_hash", "left").drop("text_hash")
    )[0]


def _sum_rare_bigram_losses(partial_losses: DataFrame, models: DataFrame) -> DataFrame:
    """Sum the losses of the `rare` bigrams per `row` under each model."""
    rare_bigrams = partial_losses.select("row", F.explode("rare").alias("bigram"))
    chunk_totals = []
    for chunk in range(_JOIN_PARTS):
        in_chunk = F.pmod(F.xxhash64("bigram"), F.lit(_JOIN_PARTS)) == chunk
        joined = rare_bigrams.filter(in_chunk).join(models.filter(in_chunk), "bigram")
        chunk_totals.append(
            materialize(
                joined.groupBy("row").agg(
                    *(F.sum(model).alias(model) for model in _MODELS)
                )
            )[0]
        )
    return (
        reduce(DataFrame.union, chunk_totals)
        .groupBy("row")
        .agg(*(F.sum(m).alias(f"rare_{m}") for m in _MODELS))
    )


def _collect_top_bigrams(bigrams: DataFrame, limit: int) -> list[np.ndarray]:
    """Collect up to `limit` top bigrams, sorted by ID, and each model's losses with a trailing 0 for lookup misses."""
    table = (
        filter_top_by_weight(bigrams, F.col("count"), limit)
        .drop("count")
        .toArrow()
        .sort_by("bigram")
    )
    return [
        table["bigram"].to_numpy(),
        *(np.append(table[model].to_numpy(), 0) for model in _MODELS),
    ]


def _encode_bigrams(
    batch: pa.RecordBatch, top_words: tuple[np.ndarray, np.ndarray], base: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bigrams encoded as `previous_token * base + token`, and the offsets that delimit each text."""
    words = Words.of(pc.utf8_lower(batch["text"]))
    hashes = words.vocabulary_hashes().view(np.int64)
    tokens = words.last_bytes().astype(np.int64)
    lookups = [top_words]
    if "rare_words" in batch.schema.names:
        rare_words = batch["rare_words"].flatten()
        keys, first_indices = np.unique(
            rare_words.field("key").to_numpy(), return_index=True
        )
        lookups.append((keys, rare_words.field("token").to_numpy()[first_indices]))
    for keys, vocab_tokens in lookups:
        indices = places(keys, hashes)
        is_known = indices < len(keys)
        tokens[is_known] = vocab_tokens[indices[is_known]]
    has_words = words.counts() > 0
    tokens = np.insert(tokens[words.ids], words.bounds[1:][has_words], _END_TOKEN)
    return np.roll(tokens, 1) * base + tokens, prefix_sums(words.counts() + has_words)
