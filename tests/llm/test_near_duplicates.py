import random
import re

from pyspark.sql import functions as F

from embergrid.llm import queries
from embergrid.llm.near_duplicates import (
    CHUNK_VALUES,
    VALUE_BITS,
    HammingIndex,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    brute_force_components,
    replace_random_words,
    prose,
    create_df_with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df


def shingles(text: str | None) -> set:
    words = re.findall(rb"\S+", (text or "").encode().lower())
    return {b" ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4)) if words}


def brute_force_near_duplicates(texts: list) -> list[tuple]:
    shingle_sets = list(map(shingles, texts))
    return [
        (i, len(shingle_sets[i]), component_id, i == component_id)
        for i, component_id in enumerate(brute_force_components(shingle_sets, 75))
    ]


def test_groups_match_brute_force(spark):
    base, edit_chain = prose(3, 120), [prose(4, 150)]
    for step in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 3))
    # One pair has a Jaccard similarity of exactly 0.75; the other is just below that threshold.
    boundary_texts = [
        " ".join(map(str, range(start, start + 4 + size)))
        for start, size in [(0, 3), (0, 4), (50, 74), (50, 99)]
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        *boundary_texts,
        *edit_chain,
        *(replace_random_words(base, seed, seed % 7) for seed in range(150)),
    ]
    texts += [
        base.upper().replace(" ", "\n\t"),
        "É b",
        "é b",
        replace_random_words(EDGE_CASE_TEXTS[-1], 0, 100),
    ]
    random.Random(0).shuffle(texts)
    assert_same_rows(
        find_near_duplicates(
            create_df_with_conflicting_columns(spark, list(enumerate(texts)))
        ),
        brute_force_near_duplicates(texts),
    )


def test_signatures_within_max_distance_share_a_bucket_for_any_mismatch_positions(
    spark,
):
    index = HammingIndex(chunks=4)
    rng = random.Random(0)
    base_signature = [
        rng.getrandbits(VALUE_BITS * CHUNK_VALUES) for _ in range(index.chunks)
    ]
    rows = []
    for item in range(1500):
        signature = list(base_signature)
        for mismatch_position in rng.sample(
            range(index.chunks * CHUNK_VALUES), item % 10
        ):
            chunk, value_index = divmod(mismatch_position, CHUNK_VALUES)
            signature[chunk] ^= (
                rng.choice([1, 2048, rng.randrange(1, 4096)])
                << value_index * VALUE_BITS
            )
        rows.append((item, signature))
    items = create_df(spark, rows, "item bigint, signature array<bigint>")
    buckets = index.buckets(items)
    candidates = {
        row.item
        for row in buckets.join(
            buckets.filter("item = 0"), "bucket", "left_semi"
        ).collect()
    }
    matches = {
        row.item
        for row in items.filter(
            index.are_close(F.col("signature"), F.lit(base_signature))
        ).collect()
    }
    assert (
        matches == {item for item in range(1500) if item % 10 <= index.max_distance}
        and matches < candidates
    )


def test_handles_nulls_and_duplicate_ids_and_rows(spark):
    a, b, c = (prose(seed, 100) for seed in range(3))
    rows = [
        (2, a),
        (2, a),
        (None, a),
        (3, replace_random_words(a, 0, 1)),
        (3, b),
        (None, c),
        (4, None),
        (4, None),
        (5, None),
    ]
    documents = create_df_with_conflicting_columns(spark, rows)
    expected = [
        (2, 2),
        (2, 2),
        (None, 2),
        (3, 2),
        (3, 3),
        (None, None),
        (4, 4),
        (4, 4),
        (5, 5),
    ]
    assert_same_rows(
        find_near_duplicates(documents).drop("n_shingles"),
        [(*ids, ids[0] == ids[1]) for ids in expected],
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text"),
        [(2, a), (3, b), (None, c), (4, None), (5, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_df(spark, [], DOCUMENT_SCHEMA)).collect() == []


def test_sample_corpus_groups_match_brute_force(spark, small_dir):
    documents = (
        spark.read.parquet(f"{small_dir}/documents.parquet").orderBy("doc_id").collect()
    )
    assert_same_rows(
        queries.near_duplicate_groups(spark, small_dir),
        brute_force_near_duplicates([row.text for row in documents]),
    )
