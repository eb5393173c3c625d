import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from embergrid.llm import batches
from embergrid.llm.batches import Words
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    odd_documents,
    create_df_with_conflicting_columns,
)
from tests.support import create_df, physical_plan


@settings(deadline=None)
@given(
    st.lists(st.text("ab \t\n\x0b\x0c\r\x1c ", max_size=30), min_size=1, max_size=5),
    st.integers(1, 4),
)
def test_window_hashes_match_iff_words_match(texts, size):
    tokenized = [re.findall(r"[^\x20\x09-\x0d]+", text) for text in texts]
    expected = [
        tuple(words[i : i + size])
        for words in tokenized
        if words
        for i in range(max(1, len(words) - size + 1))
    ]
    words = Words.of(pa.array(["skipped", *texts])[1:])
    hashes, _ = words.windows(size, words.vocabulary_hashes())
    assert words.counts().tolist() == list(map(len, tokenized))
    assert (
        len(set(zip(hashes, expected, strict=True)))
        == len(set(hashes))
        == len(set(expected))
    )


def test_slice_bounds_limits_size_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 10)
    texts = ["abcd", None, "abcdefg", "x" * 50, "", "ab"]
    assert [texts[bounds] for bounds in batches.slice_bounds(pa.array(texts))] == [
        texts[:3],
        texts[3:4],
        texts[4:],
    ]
    assert list(batches.slice_bounds(pa.array([], pa.string()))) == []


def test_partial_counts_sum_to_totals_after_early_flush(spark, monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 8)
    monkeypatch.setattr(batches, "_TALLY_KEYS", 5)
    numbers = [number**2 % 31 for number in range(300)]
    df = create_df(spark, [(0, str(number)) for number in numbers], DOCUMENT_SCHEMA)
    partial_counts = batches.count_keys_per_partition(
        df, lambda batch: np.array(batch["text"].to_pylist(), np.int64)
    )
    assert partial_counts.count() > 2 * len(set(numbers))
    assert dict(partial_counts.groupBy("key").sum("n").collect()) == Counter(numbers)


def test_arrow_columns_overwrite_existing_columns_and_are_evaluated_once(spark):
    def compute_lengths(slices):
        return ([[len(text) for text in texts.to_pylist()]] for texts in slices)

    documents = create_df_with_conflicting_columns(spark, odd_documents())
    annotated = batches.with_arrow_columns(
        documents, batches.sanitize_text(), "SCORE int", compute_lengths
    )
    assert set(annotated.columns) == {
        "doc_id",
        "text",
        "odd.name",
        "SCORE",
        *CONFLICTING_COLUMNS,
    } - {"score"}
    assert all(
        row.SCORE == len(row.text or "") and row.row == "mine"
        for row in annotated.collect()
    )
    assert physical_plan(annotated.filter("SCORE > 0")).count("ArrowEvalPython") == 1


def test_malformed_bytes_become_replacement_characters(spark):
    # These bytes are deliberately invalid UTF-8.
    assert (
        spark.sql("SELECT string(X'61FF62') AS text")
        .select(batches.sanitize_text())
        .first()
        .text
        == "a�b"
    )
