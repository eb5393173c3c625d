import re
import time
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from embergrid.llm import quality, queries
from embergrid.llm.quality import RULES, QualityRule
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    odd_documents,
    prose,
    create_df_with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df

BASIC_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]

# Synthetic low-quality texts, each violating only the rule named by its key.
LOW_QUALITY_TEXTS = {
    "few_words": prose(1, 19),
    "repeated_passages": " ".join([prose(1, 12), prose(2, 30), prose(1, 12)]),
    "repeated_lines": "".join(
        f"{prose(line, 8)}\nread more\nshare this\n" for line in range(20)
    ),
    "echoed_words": " ".join(f"{word} {word}" for word in prose(1, 30).split()),
    "symbols": prose(1, 30).replace(" ", "# "),
    "shouting": prose(1, 30).upper(),
    "few_letters": " ".join(str(number) for number in range(1000, 1030)),
    "word_length": " ".join(word * 9 for word in prose(1, 30).split()),
}


def compute_basic_metrics(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0d]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rows = [
        *odd_documents(),
        *enumerate(
            [*LOW_QUALITY_TEXTS.values(), "a " * 8, "a " * 9, prose(1, 8), prose(1, 8)]
        ),
    ]
    result = quality.evaluate_quality(
        create_df_with_conflicting_columns(spark, rows), report=BASIC_METRIC_COLUMNS
    )
    assert_same_rows(
        result.select("doc_id", *BASIC_METRIC_COLUMNS),
        [(doc_id, *compute_basic_metrics(text)) for doc_id, text in rows],
    )


def test_low_quality_texts_are_rejected_by_expected_rule_regardless_of_order(spark):
    df = create_df(
        spark,
        [*LOW_QUALITY_TEXTS.items(), ("few_words", None), (None, prose(1, 20))],
        "wanted string, text string",
    )
    for rules in (RULES, RULES[::-1]):
        for row in quality.run_cascade(df, rules).collect():
            assert (row.rejected_by, row.kept) == (row.wanted, row.wanted is None)


def test_cascade_skips_rows_rejected_by_earlier_rules(spark):
    def reject_long_texts(metrics):
        assert (metrics["n_words"] >= 20).all()
        return metrics["n_words"] > 100

    result = quality.run_cascade(
        create_df(spark, odd_documents(), DOCUMENT_SCHEMA),
        [RULES[0], QualityRule("long", reject_long_texts)],
    )
    assert Counter(row.rejected_by for row in result.collect()) == {
        "few_words": 13,
        "long": 1,
        None: 2,
    }


def test_rules_are_ordered_by_rejections_per_cost(spark):
    def make_rule(name: str, cpu_seconds: float, reject_every: int) -> QualityRule:
        def rejects(metrics):
            deadline = time.thread_time() + cpu_seconds
            while time.thread_time() < deadline:
                pass
            return np.arange(len(metrics.texts)) % reject_every == 0

        return QualityRule(name, rejects)

    rules = [
        make_rule("dear", 0.4, 1),
        make_rule("lax", 0.01, 8),
        make_rule("cheap and strict", 0.01, 2),
    ]
    profiles = quality.profile_rules(
        create_df(spark, [(0, "text")] * 2000, DOCUMENT_SCHEMA), rules
    )
    assert [profile.rule.name for profile in profiles] == [
        "cheap and strict",
        "lax",
        "dear",
    ]
    assert 50 < profiles[-1].rejected < 200


def test_empty_input_returns_no_rows(spark):
    assert (
        quality.evaluate_quality(
            create_df(spark, [], DOCUMENT_SCHEMA), report=BASIC_METRIC_COLUMNS
        ).collect()
        == []
    )


def test_quality_results_match_sample_corpus_labels(spark, data_dir):
    labelled = queries.document_quality(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    assert labelled.filter("base_failed AND kept").isEmpty()
    assert (
        labelled.filter("NOT base_failed")
        .agg(F.expr("avg(int(kept = (quality = 1)))"))
        .first()[0]
        > 0.99
    )
