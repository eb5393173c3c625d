"""Point-in-polygon lookup against state boundaries.

Polygons are indexed by thin tiles, each listing the few edges that an eastward ray from inside it could cross.
A lookup then takes one equi-join and a few comparisons, regardless of the polygons' vertex counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embergrid.functions.text import is_finite
from embergrid.runtime import (
    BROADCAST_ROWS,
    broadcast_if_small,
    materialize_with_metrics,
)

NO_STATE = "(none)"

_ROWS_PER_DEGREE = 16
_RAY_CROSSING_SQL = """(s.lat1 > latitude) <> (s.lat2 > latitude)
    AND s.lon1 + try_divide((latitude - s.lat1) * (s.lon2 - s.lon1), s.lat2 - s.lat1) > longitude"""


class StateLocator:
    """A spatial index of `state_shapes`, built once and reused across point DataFrames."""

    def __init__(self, shapes: DataFrame, broadcast_sides: int = BROADCAST_ROWS):
        tiles, metrics = materialize_with_metrics(
            _tiles(extract_polygon_edges(shapes)),
            sides=F.expr("sum(size(flatten(candidates.sides)))"),
        )
        self._tiles = broadcast_if_small(tiles, metrics["sides"] or 0, broadcast_sides)

    def locate(self, points: DataFrame) -> DataFrame:
        """Add the `state` containing each `longitude` and `latitude`: the lowest code if several match, null if none.

        Uses ray casting: a point is inside if an odd number of polygon edges cross its latitude strictly east of it.
        """
        state_sql = f"get(filter(candidates, c -> size(filter(c.sides, s -> {_RAY_CROSSING_SQL})) % 2 = 1), 0).state AS state"
        tiled = points.selectExpr(
            "*",
            f"{_column_index_sql('longitude')} AS tile_x",
            f"{_row_index_sql('latitude')} AS tile_y",
        )
        return tiled.join(self._tiles, ["tile_x", "tile_y"], "left").selectExpr(
            *points.columns, state_sql
        )


def extract_polygon_edges(shapes: DataFrame) -> DataFrame:
    """Return one row per edge, skipping invalid vertices and connecting the last vertex to the first."""
    valid_vertices = F.filter(
        "outline", lambda vertex: is_finite(vertex.lon) & is_finite(vertex.lat)
    )
    edges_sql = """zip_with(ring, concat(slice(ring, 2, size(ring)), slice(ring, 1, 1)),
        (a, b) -> named_struct('lon1', a.lon, 'lat1', a.lat, 'lon2', b.lon, 'lat2', b.lat))"""
    return shapes.select("state", valid_vertices.alias("ring")).selectExpr(
        "state", f"explode({edges_sql}) AS side"
    )


def _tiles(edges: DataFrame) -> DataFrame:
    """List each tile's candidate states in order, with their edges in that tile row that are not entirely west of it."""
    row_indices_sql = (
        f"sequence({_row_index_sql('side.lat1')}, {_row_index_sql('side.lat2')})"
    )
    latitude_bands = (
        edges.selectExpr("*", f"explode({row_indices_sql}) AS tile_y")
        .groupBy("tile_y", "state")
        .agg(
            F.expr("collect_list(side) AS sides"),
            F.expr(f"min({_column_index_sql('least(side.lon1, side.lon2)')}) AS west"),
            F.expr(
                f"max({_column_index_sql('greatest(side.lon1, side.lon2)')}) AS east"
            ),
        )
    )
    candidate_edges_sql = (
        f"filter(sides, s -> {_column_index_sql('greatest(s.lon1, s.lon2)')} >= tile_x)"
    )
    return (
        latitude_bands.selectExpr("*", "explode(sequence(west, east)) AS tile_x")
        .groupBy("tile_x", "tile_y")
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(state, {candidate_edges_sql} AS sides))) AS candidates"
            )
        )
    )


def _column_index_sql(longitude: str) -> str:
    return f"int(floor(least(greatest({longitude}, -180), 180)))"


def _row_index_sql(latitude: str) -> str:
    return f"int(floor(least(greatest({latitude}, -90), 90) * {_ROWS_PER_DEGREE}))"
