"""Approximate nearest neighbour search by inner product over sharded, robustly pruned graphs.

Vectors are hash-partitioned by ID into shards of bounded size, so clusters and duplicates cannot cause skew. Each
shard has its own graph. Every query block is searched against every shard, and the per-shard results are merged.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embergrid.llm import pruned_graph
from embergrid.llm.batches import prefix_sums
from embergrid.llm.pruned_graph import GraphSettings
from embergrid.llm.steps import materialize

_NODE_SCHEMA = "dimension int, shard bigint, node int, vec_ids array<bigint>, embedding array<double>, edges array<int>"


class VectorIndex(NamedTuple):
    """A materialized graph index. `nodes` has one row per distinct vector in each shard, with its IDs and edges."""

    nodes: DataFrame
    shards: int
    settings: GraphSettings


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the `vec_id`, `embedding` and `dimension` of valid rows. Other columns are ignored.

    A row is dropped if its ID is null, or its vector is null, empty, all zeros or has a null or non-finite
    component. Rows are deduplicated by ID, keeping the smallest vector in array order.
    """
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid = vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
    )
    deduplicated = valid.groupBy("vec_id").agg(
        F.min("embedding").cast("array<double>").alias("embedding")
    )
    return deduplicated.select(
        F.col("vec_id").cast("bigint"),
        "embedding",
        F.size("embedding").alias("dimension"),
    )


def build_index(
    vectors: DataFrame,
    shard_size: int = 10_000,
    settings: GraphSettings = GraphSettings(),
) -> VectorIndex:
    """Index the output of `filter_valid_vectors` in shards of about `shard_size`. Larger shards reduce search cost."""
    num_shards = max(1, math.ceil(vectors.count() / shard_size))

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        unique_vectors, inverse_indices = np.unique(
            _to_matrix(shard["embedding"]), axis=0, return_inverse=True
        )
        order = pruned_graph.get_insertion_order(unique_vectors)
        unique_vectors = unique_vectors[order]
        node_indices = np.argsort(order)[inverse_indices.ravel()]
        ids = shard["vec_id"].to_numpy()[np.argsort(node_indices, kind="stable")]
        columns = {
            "dimension": shard["dimension"][: len(unique_vectors)],
            "shard": shard["shard"][: len(unique_vectors)],
            "node": np.arange(len(unique_vectors), dtype=np.int32),
            "vec_ids": pa.ListArray.from_arrays(
                prefix_sums(np.bincount(node_indices)), ids
            ),
            "embedding": _to_list_array(unique_vectors),
            "edges": _to_list_array(pruned_graph.build_edges(unique_vectors, settings)),
        }
        return pa.table(columns)

    sharded = filter_valid_vectors(vectors).withColumn(
        "shard", _hash_bucket(num_shards)
    )
    nodes, _ = materialize(
        _repartition_and_group(
            sharded, ["dimension", "shard"], num_shards
        ).applyInArrow(build_shard_graph, _NODE_SCHEMA)
    )
    return VectorIndex(nodes, num_shards, settings)


def find_nearest_neighbors(
    index: VectorIndex, queries: DataFrame, k: int = 20, block_size: int = 20_000
) -> DataFrame:
    """Return `query_id`, 1-based `rank`, `vec_id` and `score` for each valid query's approximate top `k` neighbours.

    The score is the double-precision inner product of the original vectors, with ties broken by the smaller ID.
    Results exclude the query's own ID and vectors of a different dimension. If there are fewer than `k` candidates,
    all are returned, so an empty index yields no rows.
    """
    num_blocks = max(1, math.ceil(queries.count() / block_size))
    beam_width = max(index.settings.search_beam, 2 * (k + 1))
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return schema.empty_table()
        shard = shard.sort_by("node")
        vectors = _to_matrix(shard["embedding"])
        ids_by_node = shard["vec_ids"].combine_chunks()
        query_vectors = _to_matrix(block["embedding"])
        query_ids = block["vec_id"].to_numpy()
        results = []
        for batch, candidate_nodes in pruned_graph.search(
            vectors, _to_matrix(shard["edges"]), query_vectors, beam_width
        ):
            candidate_nodes = candidate_nodes[:, : len(vectors)]
            scores = (vectors[candidate_nodes] * query_vectors[batch, None, :]).sum(
                axis=2
            )
            results.append(
                pa.table(
                    _select_top_ids(
                        query_ids[batch], candidate_nodes, scores, ids_by_node, k
                    ),
                    schema=schema,
                )
            )
        return pa.concat_tables(results)

    cogroup_keys = ["dimension", "shard", "block"]
    nodes = index.nodes.withColumn("block", _explode_buckets(num_blocks))
    query_blocks = (
        filter_valid_vectors(queries)
        .withColumn("block", _hash_bucket(num_blocks))
        .withColumn("shard", _explode_buckets(index.shards))
    )
    nodes, query_blocks = (
        _repartition_and_group(df, cogroup_keys, index.shards * num_blocks)
        for df in (nodes, query_blocks)
    )
    candidates = nodes.cogroup(query_blocks).applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _select_top_ids(
    query_ids: np.ndarray,
    candidate_nodes: np.ndarray,
    scores: np.ndarray,
    ids_by_node: pa.ListArray,
    k: int,
) -> list:
    """Return query IDs, vector IDs and scores for each query's top `k` + 1 candidates, with self-matches removed."""
    offsets = ids_by_node.offsets.to_numpy()
    ids = ids_by_node.values.to_numpy()
    top_indices = np.lexsort((ids[offsets[candidate_nodes]], -scores))[:, : k + 1]
    nodes = np.take_along_axis(candidate_nodes, top_indices, 1).ravel()
    scores = np.take_along_axis(scores, top_indices, 1).ravel()
    id_counts = np.minimum(offsets[nodes + 1] - offsets[nodes], k + 1)
    positions = np.repeat(np.arange(len(nodes)), id_counts)
    query_indices = positions // top_indices.shape[1]
    scores = scores[positions]
    ids = ids[
        offsets[nodes[positions]]
        + np.arange(len(positions))
        - prefix_sums(id_counts)[positions]
    ]
    order = np.lexsort((ids, -scores, query_indices))[
        np.arange(len(query_indices)) - np.searchsorted(query_indices, query_indices)
        <= k
    ]
    order = order[ids[order] != query_ids[query_indices[order]]]
    return [query_ids[query_indices[order]], ids[order], scores[order]]


def _repartition_and_group(df: DataFrame, keys: list[str], num_groups: int):
    """Group by `keys` with a fixed partition count. Groups are small but compute-heavy, and must not be coalesced."""
    num_partitions = min(
        4 * num_groups - 3,
        max(num_groups, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
    )
    return df.repartition(num_partitions, *keys).groupBy(keys)


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets))


def _explode_buckets(num_buckets: int) -> Column:
    return F.expr(f"explode(sequence(0L, {num_buckets - 1}L))")


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
