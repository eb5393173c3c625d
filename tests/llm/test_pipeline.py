import random
import string

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from embergrid.runtime import store
from tests.llm.corpora import (
    replace_random_words,
    odd_documents,
    prose,
    create_df_with_conflicting_columns,
)
from tests.support import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_filters_out_expected_documents(spark):
    first = prose(1, 200)
    second = prose(2, 200)
    footer = prose(3, 12)
    # Synthetic documents: two valid, one low-quality, noise, a duplicate, and a near-duplicate with different line breaks.
    noise = "".join(random.Random(0).choices(string.ascii_lowercase + "     ", k=600))
    rewrapped = replace_random_words(second, 0, 2).replace(" ba", "\nba")
    texts = [
        f"{first}\n{footer}",
        f"{second}\n{footer}",
        first.upper(),
        noise,
        first,
        rewrapped,
    ]
    rows = [
        (doc_id, text, None if text == noise else "xx", "web", len(text))
        for doc_id, text in enumerate(texts)
    ]
    docs = input_df = create_df_with_conflicting_columns(spark, rows, DOCUMENTS_SCHEMA)
    for (_, stage), expected_ids in zip(
        corpus_pipeline.STAGES, [[0, 1, 3, 4, 5], [0, 1, 4, 5], [0, 1, 5], [0, 1]]
    ):
        docs = store(stage(spark, docs, ""))
        assert (
            docs.dtypes == input_df.dtypes
            and sorted(row.doc_id for row in docs.collect()) == expected_ids
        )
    assert docs.filter("doc_id = 1").select("text", "n_chars", "kept").first() == (
        second,
        len(second),
        "mine",
    )


@pytest.mark.parametrize(
    "name, count", list(zip(dict(corpus_pipeline.STAGES), [3, 12, 16, 14, None]))
)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, name, count):
    rows = [(doc_id, text, "xx", None, None) for doc_id, text in odd_documents()]
    stage = dict(corpus_pipeline.STAGES)[name]
    result = stage(
        spark, create_df_with_conflicting_columns(spark, rows, DOCUMENTS_SCHEMA), ""
    )
    assert (
        result.count() == count
        if count
        else result.filter("piece = 0").count() == len(rows)
    )
    assert stage(spark, create_df(spark, [], DOCUMENTS_SCHEMA), "").collect() == []


def test_language_filter_keeps_all_documents_when_none_are_labelled(spark):
    assert (
        corpus_pipeline.filter_language(
            spark, create_df(spark, [(1, "some words")], DOCUMENTS_SCHEMA), ""
        ).count()
        == 1
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, small_dir, data_dir, tmp_path, monkeypatch
):
    def make_filter_stage(condition: str):
        return lambda spark, docs, sf_dir: docs.filter(condition)

    failing_stage = make_filter_stage("isnull(raise_error('stopped'))")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", make_filter_stage("doc_id < 5")), ("second", failing_stage)],
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, small_dir, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", failing_stage), ("second", make_filter_stage("doc_id > 2"))],
    )
    assert sorted(
        row.doc_id
        for row in corpus_pipeline.run(spark, small_dir, str(tmp_path)).collect()
    ) == [3, 4]
    with pytest.raises(ValueError, match="belongs to a run on"):
        corpus_pipeline.run(spark, data_dir, str(tmp_path))


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    create_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_retains_only_high_quality_documents_from_sample_corpus(spark, data_dir):
    packed = corpus_pipeline.run(spark, data_dir).filter("piece = 0")
    labelled = spark.read.parquet(f"{data_dir}/labels.parquet").join(
        packed, "doc_id", "left"
    )
    retention_rates = dict(
        labelled.groupBy("quality").agg(F.count("piece") / F.count("*")).collect()
    )
    assert retention_rates[0] == 0 and retention_rates[1] > 0.8
