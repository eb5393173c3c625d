"""Area-weighted overlay of shapes on a grid, computed in planar longitude/latitude coordinates."""

import logging
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from embergrid.functions.clock import parse_day
from embergrid.functions.geo import clamp
from embergrid.operators.grid import Grid
from embergrid.operators.polygons import extract_polygon_edges
from embergrid.runtime import materialize_with_metrics, register_module_by_value

register_module_by_value(__name__)

log = logging.getLogger(__name__)

# Overlaps below this tolerance are treated as floating-point error.
_MIN_OVERLAP = 1e-9


def state_outlook(predictions: DataFrame, shapes: DataFrame, grid: Grid) -> DataFrame:
    """Return the scored area, the area and share predicted to burn, and score statistics for each date and state."""
    joined = predictions.join(state_overlaps(shapes, grid), "cell_id")
    predicted_area_sql = "sum(IF(predicted_fire_next_day = 1, area, 0))"
    return joined.groupBy("date", "state", "target_date").agg(
        F.expr("count(*) AS cells"),
        F.expr("sum(area) AS scored_area"),
        F.expr(f"{predicted_area_sql} AS predicted_area"),
        F.expr(f"{predicted_area_sql} / max(state_area) AS predicted_share"),
        F.expr("sum(area * score) / sum(area) AS avg_score"),
        F.expr("max(score) AS max_score"),
    )


def state_overlaps(shapes: DataFrame, grid: Grid) -> DataFrame:
    """Compute the overlap `area` of each `state` and `cell_id`, and the total `state_area`, in square degrees.

    Uses the even-odd rule, so outlines may self-intersect. Edges are grouped by the grid rows they span, and an
    overflow row or column on each side of the grid captures the area outside it.
    """
    span = [
        clamp(
            F.floor((F.col(f"side.lat{end}") - grid.min_lat) / grid.cell_size),
            -1,
            grid.n_rows,
        )
        for end in "12"
    ]
    row_edges = extract_polygon_edges(shapes).select(
        "state", "side.*", F.explode(F.sequence(*span)).alias("row")
    )
    row = F.col("row")
    edges_with_bounds = row_edges.withColumns(
        {
            "south": F.when(row >= 0, grid.south_edge(row)).otherwise(-math.inf),
            "north": F.when(row < grid.n_rows, grid.south_edge(row + 1)).otherwise(
                math.inf
            ),
        }
    )
    meridians = grid.min_lon + np.arange(grid.n_cols + 1) * grid.cell_size
    schema = "state string, row bigint, column bigint, area double"
    return (
        edges_with_bounds.groupBy("state", "row")
        .applyInArrow(lambda edges: _compute_row_areas(edges, meridians), schema)
        .withColumn("state_area", F.sum("area").over(Window.partitionBy("state")))
        .filter(
            row.between(0, grid.n_rows - 1)
            & F.col("column").between(0, grid.n_cols - 1)
        )
        .filter(F.col("area") >= _MIN_OVERLAP)
        .selectExpr(
            "state", f"column * {grid.n_rows} + row AS cell_id", "area", "state_area"
        )
    )


def monthly_atlas(features: DataFrame, grid: Grid) -> DataFrame:
    """Resample features from maps with differently aligned grids onto `grid` by area, and aggregate them by month.

    Features must have a valid target date and match the grid's cell size. The rest are dropped and their count logged.
    """
    is_valid = parse_day(F.col("target_date")) == F.col("target_date")
    for axis in ("lon", "lat"):
        is_valid &= (
            F.round(F.col(f"max_{axis}") - F.col(f"min_{axis}"), 6) == grid.cell_size
        )
    weighted = features.withColumns(
        {
            "month": F.when(is_valid, F.substring("target_date", 1, 7)),
            "weight": F.lit(1.0),
        }
    )
    for axis, origin, count in (
        ("lon", grid.min_lon, grid.n_cols),
        ("lat", grid.min_lat, grid.n_rows),
    ):
        low, high = (
            (F.col(f"{bound}_{axis}") - origin) / grid.cell_size
            for bound in ("min", "max")
        )
        cell_indices = F.sequence(
            *(F.floor(clamp(bound, 0, count - 1)) for bound in (low, high))
        )
        weighted = weighted.withColumn(
            axis, F.explode_outer(F.when(F.isnotnull("month"), cell_indices))
        )
        overlap = F.greatest(
            F.least(high, F.col(axis) + 1) - F.greatest(low, F.col(axis)), F.lit(0.0)
        )
        weighted = weighted.withColumn("weight", F.col("weight") * overlap)
    grouped = weighted.filter(f"month IS NULL OR weight >= {_MIN_OVERLAP}").groupBy(
        "month", F.expr(f"lon * {grid.n_rows} + lat AS cell_id")
    )
    aggregated = grouped.agg(
        F.expr("count(DISTINCT map_id) AS maps"),
        F.expr("sum(weight) AS weight"),
        F.expr("try_divide(sum(weight * score), sum(weight)) AS avg_score"),
        F.expr("max(score) AS max_score"),
        F.expr(
            "try_divide(sum(IF(predicted_label = '1', weight, 0)), sum(weight)) AS predicted_share"
        ),
        F.expr("count_if(month IS NULL) AS unusable"),
    )
    atlas, metrics = materialize_with_metrics(aggregated, unusable=F.sum("unusable"))
    log.info("Atlas: %d unusable features", metrics["unusable"] or 0)
    return atlas.filter("month IS NOT NULL").drop("unusable")


def _compute_row_areas(edges: pa.Table, meridians: np.ndarray) -> pa.Table:
    """Compute the area enclosed by one outline's `edges` in each column of a single grid row."""
    lon1, lat1, lon2, lat2 = (
        edges[name].to_numpy() for name in ("lon1", "lat1", "lon2", "lat2")
    )
    min_lats, max_lats = np.sort(
        np.clip([lat1, lat2], edges["south"][0].as_py(), edges["north"][0].as_py()),
        axis=0,
    )
    band_bounds = np.unique([min_lats, max_lats]).tolist()
    west = np.min([lon1, lon2])
    east = np.max([lon1, lon2])
    first, last = np.searchsorted(meridians, [west, east], side="right")
    column_bounds = np.array([west, *meridians[first:last], east])
    bands = list(zip(band_bounds, band_bounds[1:]))
    areas = np.zeros(len(column_bounds) - 1)
    while bands:
        south, north = bands.pop()
        spans_band = (min_lats <= south) & (max_lats >= north)
        edge_fractions = (np.array([[south], [north]]) - lat1[spans_band]) / (
            lat2 - lat1
        )[spans_band]
        edge_lons = lon1[spans_band] + edge_fractions * (lon2 - lon1)[spans_band]
        edge_lons = edge_lons[:, np.argsort(edge_lons.sum(axis=0))]
        if (intersection_lat := _first_crossing(edge_lons, south, north)) is not None:
            bands += [(south, intersection_lat), (intersection_lat, north)]
        else:
            # Edges that don't intersect within the band alternately mark entry into and exit from the polygon.
            east_distances = _mean_distance_east(edge_lons, column_bounds)
            areas -= (north - south) * np.diff(
                (east_distances[1::2] - east_distances[::2]).sum(axis=0)
            )
    keys = edges.select(["state", "row"]).take(np.zeros(len(areas), int))
    return keys.append_column("column", [np.arange(first - 1, last)]).append_column(
        "area", [areas]
    )


def _first_crossing(edge_lons: np.ndarray, south: float, north: float) -> float | None:
    """Return a latitude inside the band where adjacent edges cross, or None, given their longitudes at its bounds."""
    south_gaps, north_gaps = np.diff(edge_lons)
    intersects = south_gaps * north_gaps < 0
    latitudes = (
        south
        + (north - south)
        * south_gaps[intersects]
        / (south_gaps - north_gaps)[intersects]
    )
    tolerance = 1e-12 * max(1, abs(south), abs(north))
    return next(
        (
            latitude
            for latitude in latitudes
            if south + tolerance < latitude < north - tolerance
        ),
        None,
    )


def _mean_distance_east(edge_lons: np.ndarray, column_bounds: np.ndarray) -> np.ndarray:
    """Return each edge's mean distance east of each column boundary, counting any part west of it as 0."""
    near, far = np.sort(edge_lons, axis=0)[:, :, None] - column_bounds
    clipped_mean = np.divide(
        far**2, 2 * (far - near), out=np.zeros_like(far), where=(near < 0) & (far > 0)
    )
    return np.where(near >= 0, (near + far) / 2, clipped_mean)
