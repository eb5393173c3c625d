"""Convert predictions and outlines into map features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embergrid.functions.geo import BOUNDS, box_ring
from embergrid.operators.grid import Grid
from embergrid.runtime import require_columns

ZOOM_BLOCK_SIZES = (2, 4, 8, 16)


def prepare_for_publication(
    predictions: DataFrame, owner_map: DataFrame | None = None
) -> DataFrame:
    """Ensure predictions have cell bounds and drop the ground truth label, which a live map must not show.

    Missing bounds columns are joined from `owner_map`. Fails if any are still missing.
    """
    missing = [name for name in BOUNDS if name not in predictions.columns]
    if missing and owner_map is not None:
        available = [name for name in missing if name in owner_map.columns]
        joined = predictions.join(
            owner_map.select("cell_id", *available), "cell_id", "left"
        )
        error = F.raise_error(
            F.format_string("Cell %s is not in the owner map", "cell_id")
        )
        predictions = joined.select(
            *predictions.columns,
            *[F.coalesce(name, error).alias(name) for name in available]
        )
    require_columns(predictions.columns, BOUNDS, "the predictions")
    return predictions.drop("actual_fire_next_day")


def feature(geometry: Column, properties: Sequence[str]) -> Column:
    """Build a GeoJSON Feature struct."""
    return F.struct(
        F.lit("Feature").alias("type"),
        F.struct(*properties).alias("properties"),
        geometry.alias("geometry"),
    )


def cell_feature(properties: Sequence[str]) -> Column:
    """Build a GeoJSON Feature whose polygon is the row's bounding box."""
    return feature(
        F.struct(
            F.lit("Polygon").alias("type"), F.array(box_ring()).alias("coordinates")
        ),
        properties,
    )


def aggregate_zoom_levels(
    predictions: DataFrame, grid: Grid, block_sizes: Sequence[int] = ZOOM_BLOCK_SIZES
) -> DataFrame:
    """Aggregate predictions by date into square blocks of cells, computing all block sizes in a single shuffle."""
    size = F.col("block_size")
    block_col = F.floor(grid.column_of() / size)
    block_row = F.floor(grid.row_of() / size)
    block_keys = {
        "block_col": block_col,
        "block_row": block_row,
        "min_lon": grid.west_edge(block_col * size),
        "min_lat": grid.south_edge(block_row * size),
    }
    return (
        predictions.withColumn("block_size", F.explode(F.lit(list(block_sizes))))
        .withColumns(block_keys)
        .groupBy("block_size", "date", *block_keys)
        .agg(
            F.expr("count(*) AS cells"),
            F.expr("count_if(predicted_fire_next_day = 1) AS predicted_cells"),
            F.expr("sum(current_hotspot_count) AS hotspots"),
            F.expr("avg(score) AS avg_score"),
            F.expr("max(score) AS max_score"),
        )
    )
