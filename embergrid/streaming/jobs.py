"""Streaming job entry points. Each takes a raw source and an output folder, and returns the started query."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from embergrid.operators.cleaning import clean_hotspots
from embergrid.operators.grid import NATIONAL_GRID
from embergrid.plans.incremental import DailyFeatureTable
from embergrid.plans.season import HOTSPOT_COLUMNS
from embergrid.sources.feed_folder import FeedFolder
from embergrid.streaming import live_tables
from embergrid.streaming.sinks import start_append_sink, start_incremental_sink

INGESTED_SCHEMA = (
    "file_name string, latitude double, longitude double, timestamp timestamp_ntz, date string, frp double, "
    "bright_ti4 double, confidence string, cell_id bigint, region_id bigint"
)


def ingest_files(
    folder: FeedFolder, path: str, files_per_batch: int, interval: str | None = None
) -> StreamingQuery:
    """Clean hotspots from new files in `folder`, assign grid cells and append to a table partitioned by region."""
    raw_df = folder.watch(f"{path}/_files", files_per_batch)
    gridded_df = NATIONAL_GRID.place(
        clean_hotspots(raw_df).select("file_name", *HOTSPOT_COLUMNS)
    )
    return start_append_sink(path, gridded_df, "region_id", interval)


def deduplicate(
    hotspots: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate detections, regardless of how often or how late they are redelivered."""
    return start_incremental_sink(
        live_tables.DeduplicatedDetections(hotspots.sparkSession, path),
        hotspots,
        interval,
    )


def track_features(
    hotspots: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the daily cell features."""
    return start_incremental_sink(
        DailyFeatureTable(hotspots.sparkSession, path), hotspots, interval
    )


def track_predictions(
    hotspots: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the predictions for the live risk map."""
    return start_incremental_sink(
        live_tables.LivePredictions(hotspots.sparkSession, path), hotspots, interval
    )


def track_sessions(
    hotspots: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update each cell's fire activity sessions, including open sessions."""
    return start_incremental_sink(
        live_tables.CellSessions(hotspots.sparkSession, path), hotspots, interval
    )


def track_weather(
    responses: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update each site's daily weather as newer forecast responses supersede older ones."""
    return start_incremental_sink(
        live_tables.SiteWeather(responses.sparkSession, path), responses, interval
    )


def raise_alerts(
    hotspots: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Alert once per cell and date, as soon as the hotspot count alone is enough to reach the ignition threshold."""
    alerts = live_tables.FlareAlerts(hotspots.sparkSession, path)
    return start_incremental_sink(alerts, alerts.flaring_cells(hotspots), interval)


def tag_with_weather(
    hotspots: DataFrame, data_dir: str, path: str, interval: str | None = None
) -> StreamingQuery:
    """Append cleaned hotspots with the forecast for their location and hour. `data_dir` is read once, at startup."""
    return start_incremental_sink(
        live_tables.EnrichedHotspots(hotspots.sparkSession, path, data_dir),
        hotspots,
        interval,
    )
