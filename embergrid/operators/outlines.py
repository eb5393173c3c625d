"""Dissolve the cells of a fire cluster into a single outline.

Edges shared by two cells are removed in a distributed aggregation, so only the boundary edges that make up
a component's geometry are ever collected into one row.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embergrid.functions.geo import BOUNDS
from embergrid.operators.components import label_cells
from embergrid.operators.fires import CLUSTER_LINKAGE, assign_cluster_ids
from embergrid.operators.grid import Grid
from embergrid.runtime import register_module_by_value

register_module_by_value(__name__)

# East, north, west and south: the headings of a cell's edges when traversed counter-clockwise.
_DIRECTION_VECTORS = ((1, 0), (0, 1), (-1, 0), (0, -1))

# A cell's four edges: start vertex, heading and doubled midpoint, which is the same for both cells sharing an edge.
_CELL_EDGES_SQL = """stack(4,
    x,     y,     0, 2 * x + 1, 2 * y,
    x + 1, y,     1, 2 * x + 2, 2 * y + 1,
    x + 1, y + 1, 2, 2 * x + 1, 2 * y + 2,
    x,     y + 1, 3, 2 * x,     2 * y + 1
) AS (start_x, start_y, heading, middle_x, middle_y)"""


def cluster_outlines(daily: DataFrame, grid: Grid) -> DataFrame:
    """Return one row per date and fire cluster with its size, bounds and GeoJSON `geometry`.

    Components that touch only at corners are separate polygons. Exterior rings run counter-clockwise and
    holes clockwise, and no ring touches itself.
    """
    cells = assign_cluster_ids(daily.select("date", "cell_id"), grid)
    components = _build_component_polygons(
        label_cells(cells, CLUSTER_LINKAGE._replace(corners=False), "piece"), grid
    )
    clusters = components.groupBy("date", "cluster_id").agg(
        F.sum("cells").alias("cells"),
        F.sum("border_sides").alias("border_sides"),
        grid.west_edge(F.min("west")).alias("min_lon"),
        grid.south_edge(F.min("south")).alias("min_lat"),
        grid.west_edge(F.max("east")).alias("max_lon"),
        grid.south_edge(F.max("north")).alias("max_lat"),
        F.sort_array(F.collect_list("polygon")).alias("polygons"),
    )
    geometry = """IF(size(polygons) = 1,
        to_json(named_struct('type', 'Polygon', 'coordinates', polygons[0])),
        to_json(named_struct('type', 'MultiPolygon', 'coordinates', polygons))) AS geometry"""
    return clusters.selectExpr(
        "date", "cluster_id", "cells", "border_sides", *BOUNDS, geometry
    )


def _build_component_polygons(cells: DataFrame, grid: Grid) -> DataFrame:
    """Build one polygon per 4-connected component, computing its area from the boundary with the shoelace formula."""

    def to_lon_lat(vertex: Column) -> Column:
        return F.array(grid.west_edge(vertex[0]), grid.south_edge(vertex[1]))

    component_keys = ["piece", "date", "cluster_id"]
    boundary_edges = (
        cells.selectExpr(*component_keys, _CELL_EDGES_SQL)
        .groupBy(*component_keys, "middle_x", "middle_y")
        .agg(
            F.count("*").alias("cells"),
            *[F.min(name).alias(name) for name in ("start_x", "start_y", "heading")],
        )
        .where("cells = 1")
    )
    components = boundary_edges.groupBy(component_keys).agg(
        F.expr(
            "sum(CASE heading WHEN 1 THEN start_x WHEN 3 THEN -start_x END) AS cells"
        ),
        F.expr("count(*) AS border_sides"),
        F.expr("min(start_x) AS west"),
        F.expr("min(start_y) AS south"),
        F.expr("max(start_x) AS east"),
        F.expr("max(start_y) AS north"),
        F.expr("flatten(collect_list(array(start_x, start_y, heading))) AS sides"),
    )
    rings = F.pandas_udf(_trace_components, "array<array<array<int>>>")("sides")
    return components.withColumn(
        "polygon", F.transform(rings, lambda ring: F.transform(ring, to_lon_lat))
    )


def _trace_components(pieces: pd.Series) -> pd.Series:
    return pieces.map(
        lambda edges: _trace_rings(set(map(tuple, edges.reshape(-1, 3).tolist())))
    )


def _trace_rings(edges: set[tuple[int, int, int]]) -> list[list[list[int]]]:
    """Trace a component's boundary edges into closed rings of corner vertices, exterior ring first.

    Where two rings share a vertex, turning right keeps the trace along the same unburned region.
    """
    rings, visited = [], set()
    for edge in sorted(edges):
        corners = []
        while edge not in visited:
            visited.add(edge)
            x, y, heading = edge
            x, y = (
                x + _DIRECTION_VECTORS[heading][0],
                y + _DIRECTION_VECTORS[heading][1],
            )
            edge = next(
                candidate
                for turn in (-1, 0, 1)
                if (candidate := (x, y, (heading + turn) % 4)) in edges
            )
            if edge[2] != heading:
                corners.append([x, y])
        if corners:
            rings.append([corners[-1], *corners])
    return rings
