import math
from collections import defaultdict

import numpy as np
import pytest

from embergrid.llm import pruned_graph, queries
from embergrid.llm.pruned_graph import GraphSettings
from embergrid.llm.vector_search import build_index, find_nearest_neighbors
from tests.llm.corpora import create_df_with_conflicting_columns
from tests.support import assert_same_rows, create_df

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def recall_at_k(
    rows: list, vectors: np.ndarray, query_ids: range, k: int = 20
) -> float:
    """Return recall@k against brute-force search, asserting that scores and their ordering are exact."""
    neighbors_by_query, hits = defaultdict(list), 0
    for row in sorted(rows):
        neighbors_by_query[row.query_id].append(row)
    assert list(neighbors_by_query) == list(query_ids)
    for query_id, neighbors in neighbors_by_query.items():
        scores = (vectors.astype(float) * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        assert [row.rank for row in neighbors] == list(range(1, k + 1))
        assert [(-row.score, row.vec_id) for row in neighbors] == sorted(
            (-scores[r.vec_id], r.vec_id) for r in neighbors
        )
        hits += len(
            {row.vec_id for row in neighbors}
            & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / (k * len(neighbors_by_query))


def make_vectors(distribution: str) -> np.ndarray:
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6000, 48))
    if distribution == "clusters":
        vectors = 0.2 * vectors + rng.normal(size=(40, 48))[rng.integers(40, size=6000)]
    if distribution == "uneven lengths":
        vectors *= rng.lognormal(size=(6000, 1))
    if distribution == "a third are copies":
        vectors[::3] = vectors[0]
    if distribution == "a third are near copies":
        vectors[::3] = vectors[0] + 0.02 * vectors[::3]
    return vectors.astype(np.float32)


@pytest.mark.parametrize(
    "shape",
    [
        "noise",
        "clusters",
        "uneven lengths",
        "a third are copies",
        "a third are near copies",
    ],
)
def test_recall_against_brute_force(spark, shape):
    vectors = make_vectors(shape)
    vectors_df = create_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    index = build_index(vectors_df, shard_size=3000)
    assert sorted(
        vec_id
        for row in index.nodes.select("vec_ids").collect()
        for vec_id in row.vec_ids
    ) == list(range(6000))
    rows = find_nearest_neighbors(
        index, vectors_df.filter("vec_id % 20 = 0"), block_size=200
    ).collect()
    assert recall_at_k(rows, vectors, range(0, 6000, 20)) >= 0.95


def test_pruning_prefers_edges_in_diverse_directions():
    angles = np.radians([0, 10, 20, -40, 100])
    points = pruned_graph.invert_vectors(
        np.column_stack([np.cos(angles), np.sin(angles)])
    )
    source_node = np.array([0])
    candidates = np.array([[4, 3, 2, 1, 5]])
    assert pruned_graph.robust_prune(
        points, source_node, candidates, GraphSettings(4, 1.0)
    ).tolist() == [[1, 3, 5, 5]]
    assert pruned_graph.robust_prune(
        points, source_node, candidates, GraphSettings(4, 1.2)
    ).tolist() == [[1, 3, 4, 5]]


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -5.0]),
        (2, [9.0, 9.0]),
    ]
    rows += [
        (1, [-(2.0**100), 0.0]),
        (4, [1.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 5),
    ]
    vectors_df = create_df_with_conflicting_columns(spark, rows, VECTOR_SCHEMA)
    neighbors_df = find_nearest_neighbors(
        build_index(vectors_df), vectors_df.filter("vec_id = 0 OR vec_id > 3")
    )
    assert_same_rows(
        neighbors_df, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -(2.0**100))]
    )


def test_empty_index_or_queries_return_no_neighbors(spark):
    empty_df = create_df(spark, [], VECTOR_SCHEMA)
    vectors_df = create_df(spark, [(0, [1.0]), (1, [2.0])], VECTOR_SCHEMA)
    assert find_nearest_neighbors(build_index(empty_df), vectors_df).collect() == []
    assert find_nearest_neighbors(build_index(vectors_df), empty_df).collect() == []


def test_recall_on_sample_embeddings(spark, data_root):
    embedding_rows = (
        spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    vectors = np.array([row.embedding for row in embedding_rows])
    rows = queries.embedding_neighbors(spark, f"{data_root}/sf0.1").collect()
    assert recall_at_k(rows, vectors, range(0, len(vectors), 20)) >= 0.98
