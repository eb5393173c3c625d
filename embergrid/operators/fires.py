"""Fire detection: daily clusters of adjacent cells, and fire events tracked across days."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embergrid.functions.clock import to_epoch_day, from_epoch_day
from embergrid.functions.geo import pixel
from embergrid.operators.components import (
    MAX_COORDINATE,
    Linkage,
    label_cells,
    decode_node_id,
)
from embergrid.operators.grid import Grid

EVENT_PIXELS_PER_DEGREE = 64
CLUSTER_LINKAGE = Linkage(corners=True, days=0, tile_cells=256, tile_days=1)
EVENT_LINKAGE = Linkage(corners=True, days=3)


def assign_cluster_ids(
    daily: DataFrame, grid: Grid, linkage: Linkage = CLUSTER_LINKAGE
) -> DataFrame:
    """Add `day`, `x`, `y` and `cluster_id`, the lowest cell id in the cell's connected component on that day."""
    if max(grid.n_cols, grid.n_rows) > MAX_COORDINATE:
        raise ValueError(
            f"Clusters need a grid of at most {MAX_COORDINATE} columns and rows"
        )
    cells = daily.withColumns(
        {"day": to_epoch_day("date"), "x": grid.column_of(), "y": grid.row_of()}
    )
    _, column, row = decode_node_id("cluster_id")
    return label_cells(cells, linkage, "cluster_id").withColumn(
        "cluster_id", column * grid.n_rows + row
    )


def build_daily_clusters(
    daily: DataFrame, grid: Grid, linkage: Linkage = CLUSTER_LINKAGE
) -> DataFrame:
    """Return each active cell with its daily cluster id and the cluster's cell and hotspot counts."""
    cells = assign_cluster_ids(
        daily.select("date", "cell_id", "hotspot_count"), grid, linkage
    )
    cluster_sizes = cells.groupBy("date", "cluster_id").agg(
        F.count("*").alias("cluster_cells"),
        F.sum("hotspot_count").alias("cluster_hotspots"),
    )
    joined = cells.join(cluster_sizes, ["date", "cluster_id"])
    return joined.select(
        "date", "cell_id", "cluster_id", "cluster_cells", "cluster_hotspots"
    )


def build_event_pixels(
    hotspots: DataFrame, linkage: Linkage = EVENT_LINKAGE
) -> DataFrame:
    """Aggregate hotspots by pixel and day, and label each row with its `event`.

    An event is a connected component of 1/64-degree pixels. Two pixels are linked if they are adjacent or
    identical and burn at most three days apart.
    """
    pixel_days = hotspots.groupBy(
        to_epoch_day("date").alias("day"),
        pixel("longitude", EVENT_PIXELS_PER_DEGREE).alias("x"),
        pixel("latitude", EVENT_PIXELS_PER_DEGREE).alias("y"),
    ).agg(
        F.expr("count(*) AS hotspot_count"),
        F.expr("max(frp) AS max_frp"),
        F.expr("sum(longitude) AS lon_sum"),
        F.expr("sum(latitude) AS lat_sum"),
    )
    return label_cells(pixel_days, linkage, "event")


def summarize_events(pixels: DataFrame) -> DataFrame:
    """Aggregate `build_event_pixels` output to one row per event: origin, start and end dates, size and peak FRP."""
    per_pixel = pixels.groupBy("event", "x", "y").agg(
        F.max("day").alias("day"),
        F.sum("hotspot_count").alias("hotspot_count"),
        F.max("max_frp").alias("max_frp"),
    )
    events = per_pixel.groupBy("event").agg(
        from_epoch_day(F.max("day")).alias("end_date"),
        F.sum("hotspot_count").alias("hotspot_count"),
        F.count("*").alias("pixels"),
        F.max("max_frp").alias("max_frp"),
    )
    return events.select(
        *_origin_columns(), "end_date", "hotspot_count", "pixels", "max_frp"
    )


def compute_event_growth(pixels: DataFrame) -> DataFrame:
    """Return the active, new and cumulative pixel counts and the hotspot centroid for each event and date."""
    is_new = F.col("day") == F.min("day").over(Window.partitionBy("x", "y", "event"))
    daily = (
        pixels.withColumn("is_new", is_new)
        .groupBy("event", "day")
        .agg(
            F.expr("count(*) AS active_pixels"),
            F.expr("count_if(is_new) AS new_pixels"),
            F.expr("sum(lon_sum) / sum(hotspot_count) AS center_lon"),
            F.expr("sum(lat_sum) / sum(hotspot_count) AS center_lat"),
        )
    )
    cumulative = (
        F.sum("new_pixels")
        .over(Window.partitionBy("event").orderBy("day"))
        .alias("total_pixels")
    )
    date = from_epoch_day(F.col("day")).alias("date")
    return daily.select(
        *_origin_columns(),
        date,
        "active_pixels",
        "new_pixels",
        cumulative,
        "center_lon",
        "center_lat",
    )


def _origin_columns() -> list[Column]:
    day, x, y = decode_node_id("event")
    return [
        from_epoch_day(day).alias("start_date"),
        x.alias("origin_x"),
        y.alias("origin_y"),
    ]
