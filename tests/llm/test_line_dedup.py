import random

import pytest
from pyspark.sql import functions as F

from embergrid.llm import queries, steps
from embergrid.llm.line_dedup import LineLSHConfig, remove_duplicate_lines
from embergrid.llm.similarity import FINGERPRINT_COLUMNS, fingerprint
from embergrid.runtime import store
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    brute_force_components,
    replace_random_words,
    prose,
    create_df_with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, physical_plan


def shingles(line: str) -> set:
    line = line.strip(" ")
    return {
        line[i : i + 10]
        for i in range(max(1, len(line) - 9))
        if line.strip(" \t\v\f\r")
    }


def brute_force_line_dedup(texts: list):
    lines = [
        (doc_id, line)
        for doc_id, text in enumerate(texts)
        for line in (text or "").split("\n")
    ]
    component_ids = brute_force_components([shingles(line) for _, line in lines], 80)
    for doc_id, text in enumerate(texts):
        retained_lines = [
            line
            for i, (line_doc_id, line) in enumerate(lines)
            if line_doc_id == doc_id and component_ids[i] == i
        ]
        yield doc_id, text and "\n".join(retained_lines), (text or "").count(
            "\n"
        ) + 1 - len(retained_lines)


def test_line_dedup_matches_brute_force_without_python_udfs(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        steps, "_store", lambda df: plans.append(physical_plan(df)) or store(df)
    )
    rng = random.Random(0)
    edit_chain = [prose(100, 60)]
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 1))
    lines = [
        replace_random_words(prose(seed % 5, 50), seed, seed % 4) for seed in range(120)
    ] + edit_chain
    lines += [
        "short",
        " short ",
        "shorter",
        "",
        "🔥" * 9,
        "🔥" * 10,
        "🔥" * 30,
        replace_random_words(EDGE_CASE_TEXTS[-1], 0, 50),
    ] * 2
    rng.shuffle(lines)
    texts = [*EDGE_CASE_TEXTS, *("\n".join(lines[i::30]) for i in range(30))]
    result = remove_duplicate_lines(
        create_df_with_conflicting_columns(spark, list(enumerate(texts)))
    )
    assert_same_rows(
        result.select("doc_id", "text", "n_removed_lines"),
        brute_force_line_dedup(texts),
    )
    assert {
        (row.key, row.row, row.removed, row["odd.name"]) for row in result.collect()
    } == {("mine",) * 4}
    for plan in [*plans, physical_plan(result)]:
        assert not any(
            name in plan
            for name in ("Python", "InArrow", "Pandas", "Cartesian", "NestedLoop")
        )


@pytest.mark.parametrize("change", ["shifted", "cut", "repeated"])
def test_lsh_bands_have_high_recall_at_similarity_threshold(spark, change):
    rng, pairs = random.Random(0), []
    for pair_id in range(3000):
        # Each pair shares 80% of the shingles generated from these letters.
        tenth = rng.choice([4, 10, 40, 200])
        letters = "".join(rng.choices("abcdefghijklmnop", k=10 * tenth + 9))
        lines = {
            "shifted": (letters[:-tenth], letters[tenth:]),
            "cut": (letters, letters[2 * tenth :]),
            "repeated": (
                letters[9:] * 8,
                letters[9:][-1] + letters[9 : 8 * tenth + 17],
            ),
        }
        pairs += [(pair_id, line) for line in lines[change]]
    documents = create_df(spark, pairs, DOCUMENT_SCHEMA)
    signatures = documents.select("doc_id", *fingerprint("text")).join(
        LineLSHConfig().sign(documents), FINGERPRINT_COLUMNS
    )
    shared_bands = (
        signatures.select("doc_id", F.explode("signature"))
        .groupBy("doc_id", "col")
        .count()
        .where("count = 2")
    )
    assert shared_bands.select("doc_id").distinct().count() >= 0.985 * 3000


def test_handles_null_ids_and_duplicate_rows(spark):
    rows = [
        (None, "first\nonly here"),
        (2, "first\nsecond\nsecond"),
        (2, "first\nsecond\nsecond"),
        (3, "second"),
    ]
    expected = [
        (None, "only here", 1),
        (2, "first\nsecond", 1),
        (2, "first\nsecond", 1),
        (3, "", 1),
    ]
    assert_same_rows(
        remove_duplicate_lines(create_df(spark, rows, DOCUMENT_SCHEMA)), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_lines(create_df(spark, [], DOCUMENT_SCHEMA)).collect() == []


def test_removes_duplicate_lines_from_sample_corpus(spark, data_dir):
    rows = queries.deduplicated_lines(spark, data_dir).collect()
    lines = [line for row in rows for line in row.text.split("\n") if line]
    assert len(rows) == spark.read.parquet(f"{data_dir}/documents.parquet").count()
    assert (
        len(lines) == len(set(lines)) > 2 * sum(row.n_removed_lines for row in rows) > 0
    )


def test_malformed_bytes_are_compared_as_replacement_characters(spark):
    # These bytes are deliberately invalid UTF-8.
    documents = create_df(
        spark, [(1, b"a\xffb"), (2, b"a\xfeb\nc")], "doc_id bigint, text binary"
    )
    result = remove_duplicate_lines(
        documents.withColumn("text", F.col("text").cast("string"))
    )
    assert_same_rows(
        result.selectExpr("doc_id", "binary(text)"), [(1, b"a\xffb"), (2, b"c")]
    )
