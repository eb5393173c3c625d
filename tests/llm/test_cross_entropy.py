import math
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from embergrid.llm import queries
from embergrid.llm.cross_entropy import score_against_target
from embergrid.runtime import session_settings
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    odd_documents,
    prose,
    create_df_with_conflicting_columns,
)
from tests.support import create_df

TARGET_CORPUS = [(seed, prose(seed, 200, "ba de ki")) for seed in range(10)]


def reference_losses(
    texts: list, target: list, min_word_share: float, smoothing: float
) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x20\x09-\x0d]+", (text or "").lower())

    word_counts = Counter(word for text in target for word in tokenize(text))
    vocabulary = {
        word
        for word, count in word_counts.items()
        if count >= max(2, min_word_share * word_counts.total())
    }

    def get_bigrams(text: str | None) -> list[tuple]:
        tokens = [
            word if word in vocabulary else word.encode()[-1] for word in tokenize(text)
        ]
        return list(pairwise(["end mark", *tokens, "end mark"])) if tokens else []

    def compute_losses(corpus: list) -> list[float | None]:
        bigram_counts = Counter(
            bigram for text in corpus for bigram in get_bigrams(text)
        )
        unigram_counts = Counter(token for _, token in bigram_counts.elements())
        target_size = sum(len(get_bigrams(text)) for text in target)
        scale = target_size / bigram_counts.total()
        successor_counts = Counter(token for token, _ in bigram_counts)

        def bigram_loss(a: str, b: str) -> float:
            unigram_prob = (scale * unigram_counts[b] + 1) / (
                target_size + len(vocabulary) + 257
            )
            weight = (
                scale * max(bigram_counts[a, b] - 1, 0)
                + (scale * successor_counts[a] + smoothing) * unigram_prob
            )
            return -math.log2(weight / (scale * unigram_counts[a] + smoothing))

        return [
            (
                sum(bigram_loss(*bigram) for bigram in bigrams) / len(bigrams)
                if bigrams
                else None
            )
            for bigrams in map(get_bigrams, texts)
        ]

    return list(
        zip(
            (len(get_bigrams(text)) for text in texts),
            compute_losses(target),
            compute_losses(texts),
        )
    )


@pytest.mark.parametrize("broadcast_bigrams", [0, 40, 10**6])
def test_losses_match_reference_for_any_broadcast_limit(spark, broadcast_bigrams):
    documents = odd_documents() + TARGET_CORPUS[:3]
    target = [*TARGET_CORPUS, (None, None)]
    tables = create_df_with_conflicting_columns(
        spark, documents
    ), create_df_with_conflicting_columns(spark, target)
    scored = score_against_target(*tables, 0.004, 3.0, broadcast_bigrams).collect()
    losses = reference_losses(
        [text for _, text in documents], [text for _, text in target], 0.004, 3.0
    )
    expected = [
        (doc_id, n, a, b, a and a - b)
        for (doc_id, _), (n, a, b) in zip(documents, losses)
    ]
    for row, expected_row in zip(
        *(sorted(rows, key=lambda row: repr(row[:2])) for rows in (scored, expected)),
        strict=True,
    ):
        assert tuple(row) == pytest.approx(expected_row, abs=1e-6)


@pytest.mark.parametrize("broadcast_words", [0, 20])
def test_words_beyond_broadcast_limit_remain_in_vocabulary(spark, broadcast_words):
    documents = odd_documents() + TARGET_CORPUS[:3]
    target = [*TARGET_CORPUS, (None, None)]
    tables = create_df_with_conflicting_columns(
        spark, documents
    ), create_df_with_conflicting_columns(spark, target)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        scored = (
            score_against_target(*tables, broadcast_words=broadcast_words)
            .drop("score")
            .collect()
        )
    losses = reference_losses(
        [text for _, text in documents], [text for _, text in target], 0, 500.0
    )
    expected = [(doc_id, *metrics) for (doc_id, _), metrics in zip(documents, losses)]
    for row, expected_row in zip(
        *(sorted(rows, key=lambda row: repr(row[:2])) for rows in (scored, expected)),
        strict=True,
    ):
        assert tuple(row) == pytest.approx(expected_row, abs=1e-6)


def test_word_seen_twice_is_in_vocabulary_regardless_of_target_size(spark):
    texts = ["ember", "amber"]
    target = ["ba de " * 150_000, "ember", "ember"]
    tables = (
        create_df(spark, list(enumerate(rows)), DOCUMENT_SCHEMA)
        for rows in (texts, target)
    )
    seen, unseen = sorted(score_against_target(*tables).collect())
    assert seen.score < unseen.score
    for row, expected in zip(
        (seen, unseen), reference_losses(texts, target, 0, 500.0), strict=True
    ):
        assert row[1:4] == pytest.approx(expected, abs=1e-6)


def test_held_out_prose_in_target_language_scores_lowest(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    scored = score_against_target(
        documents, documents.filter("lang = 'de' AND doc_id % 2 = 0")
    )
    # Exclude low-quality documents: they have language labels but are not expected to score like prose.
    prose_labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(
        "quality = 1"
    )
    held_out = (
        scored.join(documents, "doc_id")
        .join(prose_labels, "doc_id")
        .filter("doc_id % 2 = 1")
        .collect()
    )
    target_scores, other_scores = (
        [row.score for row in held_out if (row.lang == "de") == is_target]
        for is_target in (True, False)
    )
    assert sum(a < b for a in target_scores for b in other_scores) > 0.99 * len(
        target_scores
    ) * len(other_scores)


def test_handles_empty_corpus_or_target(spark):
    empty_df = create_df(spark, [], DOCUMENT_SCHEMA)
    non_empty_df = create_df(spark, TARGET_CORPUS, DOCUMENT_SCHEMA)
    assert score_against_target(empty_df, non_empty_df).collect() == []
    assert [
        row.score for row in score_against_target(non_empty_df, empty_df).collect()
    ] == [0] * len(TARGET_CORPUS)


def test_low_quality_text_scores_worse_than_non_target_prose(spark, data_dir):
    labelled = queries.target_likeness(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    medians = dict(
        labelled.filter("quality = 0 OR toxic = 1")
        .groupBy("quality")
        .agg(F.median("score"))
        .collect()
    )
    assert medians[0] > medians[1]
