"""Queries for individual fires: daily clusters, their perimeters and multi-day events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embergrid.operators import features, fires, maps, outlines
from embergrid.operators.cleaning import clean_hotspots
from embergrid.plans.season import FireSeason
from embergrid.runtime import materialize, scratch_folder
from embergrid.sources.geojson import write_maps
from embergrid.sources.tables import read_table


def fire_clusters_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each active cell to a daily cluster, a connected component of adjacent burning cells."""
    season = FireSeason.load(spark, data_dir)
    return fires.build_daily_clusters(
        features.daily_features(season.placed), season.grid
    )


def fire_perimeters(
    spark: SparkSession, data_dir: str, map_path: str | None = None
) -> DataFrame:
    """Return one perimeter per date and fire cluster, and write the perimeters to `map_path` as GeoJSON."""
    season = FireSeason.load(spark, data_dir)
    perimeters = materialize(
        outlines.cluster_outlines(features.daily_features(season.placed), season.grid)
    )
    feature = maps.feature(
        F.parse_json("geometry"), perimeters.drop("geometry").columns
    )
    write_maps(perimeters, feature, map_path or scratch_folder(spark, "perimeters"))
    return perimeters


def fire_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hotspots in space and time into fire events, each with its origin, duration and size."""
    return fires.summarize_events(
        fires.build_event_pixels(
            clean_hotspots(read_table(spark, data_dir, "hotspots"))
        )
    )


def fire_event_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fire event's newly burned area and centroid movement per day."""
    return fires.compute_event_growth(
        fires.build_event_pixels(
            clean_hotspots(read_table(spark, data_dir, "hotspots"))
        )
    )
