"""Connected components of cells in space and time.

Most edges are local, so cells are first labelled per tile. The tile size bounds the work per task, regardless
of the hotspot count. The much smaller graph of labels that touch at tile boundaries is then contracted. The
number of passes is logarithmic in the size of that graph, rather than proportional to a fire's length.
"""

from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embergrid.runtime import (
    materialize,
    materialize_with_metrics,
    register_module_by_value,
    store,
)

register_module_by_value(__name__)

# A graph whose measured edge count is within this limit is solved in a single task.
EDGES_PER_TASK = 1_000_000

# Node ids pack day, x and y from most to least significant, which bounds x and y in both directions.
_AXIS_SIZE = 2**20
MAX_COORDINATE = _AXIS_SIZE // 2 - 2


class Linkage(NamedTuple):
    """Cell adjacency rules and the tile dimensions used for local labelling."""

    corners: bool = True
    days: int = 0
    tile_cells: int = 128
    tile_days: int = 16

    def id_steps(self) -> list[int]:
        """Return the id offsets from a node to its neighbours with higher ids."""
        deltas = product(range(self.days + 1), (-1, 0, 1), (-1, 0, 1))
        offsets = [
            (day * _AXIS_SIZE + x) * _AXIS_SIZE + y
            for day, x, y in deltas
            if self.corners or not (x and y)
        ]
        return [offset for offset in offsets if offset > 0]


def label_cells(
    cells: DataFrame,
    linkage: Linkage,
    label_col: str,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Add `label_col`, the minimum node id in each cell's component. Rows must be unique by `day`, `x` and `y`."""
    id_expr = f"(bigint(day) * {_AXIS_SIZE} + x + {_AXIS_SIZE // 2}) * {_AXIS_SIZE} + y + {_AXIS_SIZE // 2} AS _node"
    tiled = _replicate_to_tiles(cells.selectExpr("*", id_expr), linkage)
    offsets = linkage.id_steps()
    schema = tiled.withColumn("_local", F.col("_node")).schema
    tiles = tiled.groupBy("_day", "_x", "_y")
    labelled = materialize(
        tiles.applyInArrow(lambda tile: _label_tile(tile, offsets), schema)
    )

    boundary_edges = (
        labelled.filter("_on_seam")
        .groupBy("_node")
        .agg(F.collect_set("_local").alias("labels"))
        .selectExpr("array_min(labels) AS a", "explode(labels) AS b")
    )
    components = connected_components(boundary_edges, edges_per_task).withColumnRenamed(
        "vertex", "_local"
    )
    primary_rows = labelled.filter("_is_home").join(components, "_local", "left")
    return primary_rows.select(
        *cells.columns, F.coalesce("component", "_local").alias(label_col)
    )


def decode_node_id(label_col: str) -> tuple[Column, Column, Column]:
    """Decode a label into the day, x and y of its component's first node, ordered by day, then x, then y."""
    node_id = F.col(label_col)
    x = F.pmod(F.shiftright(node_id, 20), _AXIS_SIZE)
    y = F.pmod(node_id, _AXIS_SIZE)
    return F.shiftright(node_id, 40), x - _AXIS_SIZE // 2, y - _AXIS_SIZE // 2


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, depth: int = 0
) -> DataFrame:
    """Map each `vertex` of the edges `a`-`b` to the minimum vertex of its `component`, ignoring self-loops.

    Large graphs are reduced by randomised contraction (Boegeholz, Brand and Todor 2020): each vertex picks as its
    leader the vertex with the lowest hash among itself and its neighbours, and vertices sharing a leader are merged.
    """
    edges, metrics = materialize_with_metrics(
        edges.filter("a <> b").distinct(), edges=F.count("*")
    )
    if metrics["edges"] == 0:
        return edges.toDF("vertex", "component").limit(0)
    if metrics["edges"] <= edges_per_task:
        return edges.groupBy().applyInArrow(
            _label_graph, "vertex bigint, component bigint"
        )

    candidates = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (vertex, option)"
    )
    leaders = store(
        candidates.groupBy("vertex").agg(
            F.expr(f"min_by(option, xxhash64(option, {depth})) AS leader")
        )
    )
    merged_ids = leaders.groupBy("leader").agg(F.min("vertex").alias("merged"))
    mapping = store(leaders.join(merged_ids, "leader").select("vertex", "merged"))
    contracted = (
        edges.join(mapping.toDF("a", "merged_a"), "a")
        .join(mapping.toDF("b", "merged_b"), "b")
        .selectExpr(
            "least(merged_a, merged_b) AS a", "greatest(merged_a, merged_b) AS b"
        )
    )
    labels = connected_components(
        contracted, edges_per_task, depth + 1
    ).withColumnRenamed("vertex", "merged")
    return store(
        mapping.join(labels, "merged", "left").selectExpr(
            "vertex", "coalesce(component, merged) AS component"
        )
    )


def _replicate_to_tiles(nodes: DataFrame, linkage: Linkage) -> DataFrame:
    """Replicate each node to its own tile and every higher-indexed tile in range, so no edge is missed."""
    axes = {
        "day": (linkage.tile_days, linkage.days),
        "x": (linkage.tile_cells, 1),
        "y": (linkage.tile_cells, 1),
    }
    is_primary, on_boundary = [], []
    for axis, (size, overlap) in axes.items():
        first = f"floor({axis} / {size})"
        last = f"floor(({axis} + {overlap}) / {size})"
        nodes = nodes.selectExpr("*", f"explode(sequence({first}, {last})) AS _{axis}")
        is_primary.append(f"_{axis} = {first}")
        on_boundary.append(f"{first} < {last}")
    return nodes.selectExpr(
        "*",
        f"{' AND '.join(is_primary)} AS _is_home",
        f"{' OR '.join(on_boundary)} AS _on_seam",
    )


def _label_tile(tile: pa.Table, id_offsets: list[int]) -> pa.Table:
    tile = tile.sort_by("_node")
    nodes = tile["_node"].to_numpy()
    neighbor_ids = np.add.outer(id_offsets, nodes)
    positions = np.searchsorted(nodes, neighbor_ids).clip(max=len(nodes) - 1)
    has_edge = nodes[positions] == neighbor_ids
    roots = _find_component_roots(
        len(nodes), np.nonzero(has_edge)[1], positions[has_edge]
    )
    return tile.append_column("_local", pa.array(nodes[roots]))


def _label_graph(edges: pa.Table) -> pa.Table:
    vertices, indices = np.unique(
        np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]),
        return_inverse=True,
    )
    return pa.table(
        {
            "vertex": vertices,
            "component": vertices[
                _find_component_roots(len(vertices), *np.split(indices, 2))
            ],
        }
    )


def _find_component_roots(
    num_vertices: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the minimum index in each vertex's connected component, given the edges `a`-`b`."""
    parent = np.arange(num_vertices)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[a] != parent[b]
        a = parent[a[is_unmerged]]
        b = parent[b[is_unmerged]]
    return parent
