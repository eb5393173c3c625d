"""Streaming queries. Each runs a job until all available input is processed, then returns its output."""

import math

from pyspark.sql import DataFrame, SparkSession

from embergrid.plans.incremental import DailyFeatureTable
from embergrid.runtime import scratch_folder
from embergrid.sources.arrivals import NUM_LOADS, read_table_as_stream
from embergrid.sources.feed_folder import FeedFolder
from embergrid.sources.tables import read_table
from embergrid.streaming import jobs, live_tables


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each downloaded file exactly once and return the cleaned hotspots with their grid cells."""
    downloads = FeedFolder.restore(
        read_table(spark, data_dir, "hotspot_files"), scratch_folder(spark, "downloads")
    )
    path = scratch_folder(spark, "ingested")
    jobs.ingest_files(
        downloads, path, max(1, math.ceil(len(downloads.names()) / NUM_LOADS))
    ).awaitTermination()
    return spark.read.schema(jobs.INGESTED_SCHEMA).parquet(path)


def stream_hotspot_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate detections that are redelivered by overlapping pulls."""
    path = scratch_folder(spark, "detections")
    jobs.deduplicate(
        read_table_as_stream(spark, data_dir, "hotspots"), path
    ).awaitTermination()
    return live_tables.DeduplicatedDetections(spark, path).read()


def stream_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily cell features on the national grid with each micro-batch."""
    path = scratch_folder(spark, "daily_features")
    jobs.track_features(
        read_table_as_stream(spark, data_dir, "hotspots"), path
    ).awaitTermination()
    return DailyFeatureTable(spark, path).read()


def stream_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the live risk map by rescoring each incoming hotspot's cell and its neighbors."""
    path = scratch_folder(spark, "live_predictions")
    jobs.track_predictions(
        read_table_as_stream(spark, data_dir, "hotspots"), path
    ).awaitTermination()
    return live_tables.LivePredictions(spark, path).read()


def stream_weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each site's daily weather as newer forecast responses supersede older ones."""
    path = scratch_folder(spark, "site_weather")
    jobs.track_weather(
        read_table_as_stream(spark, data_dir, "forecast_responses"), path
    ).awaitTermination()
    return live_tables.SiteWeather(spark, path).read()


def stream_hotspot_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each hotspot with the temperature and wind forecast for its location and hour."""
    path = scratch_folder(spark, "tagged_hotspots")
    jobs.tag_with_weather(
        read_table_as_stream(spark, data_dir, "hotspots"), data_dir, path
    ).awaitTermination()
    return live_tables.EnrichedHotspots(spark, path).read()


def stream_cell_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how long each cell burns, using sessions with a one-day inactivity gap."""
    path = scratch_folder(spark, "sessions")
    jobs.track_sessions(
        read_table_as_stream(spark, data_dir, "hotspots"), path
    ).awaitTermination()
    return live_tables.CellSessions(spark, path).read()


def stream_flare_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per cell and date when its hotspot count alone reaches the ignition threshold."""
    path = scratch_folder(spark, "alerts")
    jobs.raise_alerts(
        read_table_as_stream(spark, data_dir, "hotspots"), path
    ).awaitTermination()
    return live_tables.FlareAlerts(spark, path).read()
