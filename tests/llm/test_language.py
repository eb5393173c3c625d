import math
import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from embergrid.llm import queries
from embergrid.llm.language import identify_languages, train_languages
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    odd_documents,
    prose,
    create_df_with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df

LABELLED_SCHEMA = "lang string, text string"
# Two synthetic languages.
SYLLABLES = {"aa": "ba de ki lo mu na", "bb": "ba dé sch ür on ti"}
TRAINING_ROWS = [
    (lang, prose(seed, 80, syllables))
    for lang, syllables in SYLLABLES.items()
    for seed in range(5)
]


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    """Compute the code length in bits, byte by byte, using PPM escape method C with exclusions."""

    def get_context_byte_pairs(raw_text: str):
        data = (
            b" " * order
            + b" ".join(re.findall(rb"[a-z\x80-\xff]+", raw_text.lower().encode()))
            + b" "
        )
        return [(data[i - order : i], data[i]) for i in range(order, len(data))]

    successor_counts, bits = defaultdict(Counter), 0.0
    for context, byte in (
        pair
        for training_text in training_texts
        for pair in get_context_byte_pairs(training_text)
    ):
        for start in range(order + 1):
            successor_counts[context[start:]][byte] += 1
    for context, byte in get_context_byte_pairs(text):
        excluded = set()
        for start in range(order + 1):
            candidates = {
                symbol: count
                for symbol, count in successor_counts[context[start:]].items()
                if symbol not in excluded
            }
            if candidates:
                bits -= math.log2(
                    candidates.get(byte, len(candidates))
                    / (sum(candidates.values()) + len(candidates))
                )
            if byte in candidates:
                break
            excluded |= set(candidates)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 5])
def test_code_lengths_match_reference(spark, order):
    model = train_languages(
        create_df(
            spark,
            [*TRAINING_ROWS, (None, "ignored"), ("cc", None), ("aa", "12")],
            LABELLED_SCHEMA,
        ),
        order,
    )
    texts = [prose(9, 30, syllables) for syllables in SYLLABLES.values()] + [
        "Q",
        "Bade, 7 KI! 日本",
    ]
    expected = [
        [
            reference_code_length(
                [
                    training_text
                    for label, training_text in TRAINING_ROWS
                    if label == lang
                ],
                text,
                order,
            )
            for text in texts
        ]
        for lang in SYLLABLES
    ]
    assert model.code_lengths(pa.array(texts))[0] == pytest.approx(
        np.array(expected), rel=1e-12
    )


@pytest.mark.parametrize("max_nodes", [60, 10**6])
def test_probabilities_sum_to_one_with_and_without_pruning(spark, max_nodes):
    model = train_languages(
        create_df(spark, TRAINING_ROWS, LABELLED_SCHEMA), max_nodes=max_nodes
    )
    for tree in model.trees.values():
        for context in (b" ba", b"sch", b"zza", b"zzz"):
            ngrams = int.from_bytes(context, "big") << 8 | np.arange(256)
            assert np.exp2(-tree.code_lengths(ngrams, 3)).sum() == pytest.approx(1)


def test_texts_without_letters_are_undetermined(spark):
    model = train_languages(create_df(spark, TRAINING_ROWS, LABELLED_SCHEMA))
    rows = identify_languages(
        create_df_with_conflicting_columns(spark, odd_documents()), model
    ).collect()
    assert len(rows) == len(odd_documents())
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.bits_per_byte) == ("und", 0, None)


def test_ties_are_broken_alphabetically(spark):
    same_text_df = create_df(
        spark, [("yy", "same words"), ("xx", "same words")], LABELLED_SCHEMA
    )
    assert_same_rows(
        identify_languages(same_text_df, train_languages(same_text_df)).select(
            "lang_pred", "score"
        ),
        [("xx", 0.5)] * 2,
    )


@pytest.mark.parametrize("training", [[], [("aa", None)]])
def test_language_is_undetermined_without_training_data(spark, training):
    model = train_languages(create_df(spark, training, LABELLED_SCHEMA))
    assert (
        identify_languages(create_df(spark, [(1, "word")], DOCUMENT_SCHEMA), model)
        .first()
        .lang_pred
        == "und"
    )
    assert (
        identify_languages(create_df(spark, [], DOCUMENT_SCHEMA), model).collect() == []
    )


def test_random_letters_need_far_more_bits_per_byte_than_prose(spark):
    noise = "".join(random.Random(0).choices(string.ascii_lowercase + " ", k=500))
    df = create_df(
        spark, [(0, prose(9, 80, SYLLABLES["aa"])), (1, noise)], DOCUMENT_SCHEMA
    )
    prose_row, noise_row = identify_languages(
        df, train_languages(create_df(spark, TRAINING_ROWS, LABELLED_SCHEMA))
    ).collect()
    assert prose_row.bits_per_byte < 3 < 8 < noise_row.bits_per_byte


def test_identifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    corrupted_label = F.expr("if(crc32(string(doc_id)) % 5 = 0, 'leak', lang)")
    documents.withColumn("lang", corrupted_label).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = (
        queries.document_languages(spark, str(tmp_path))
        .filter("held_out")
        .join(documents, "doc_id")
        .collect()
    )
    assert len(rows) > 150 and sum(
        row.lang_pred == row.lang for row in rows
    ) >= 0.99 * len(rows)
