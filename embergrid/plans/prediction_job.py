"""Prediction job: score every burning cell and label it for the next date."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embergrid.operators.cleaning import REQUIRED_FIELDS
from embergrid.operators.grid import NoHotspotsError
from embergrid.operators.scoring import PREDICTION_COLUMNS
from embergrid.plans import weather_job
from embergrid.plans.season import (
    HOTSPOT_COLUMNS,
    FireSeason,
    SiteForecasts,
    select_hotspots,
)
from embergrid.plans.settings import Outputs, Settings
from embergrid.runtime import run_concurrently, require_columns, session_settings, store
from embergrid.sources.feed_folder import FeedFolder
from embergrid.sources.tables import read_csv, write_csv

log = logging.getLogger(__name__)


class PredictionReport(NamedTuple):
    daily_rows: int
    prediction_rows: int
    regions: int


def run(
    spark: SparkSession,
    data_dir: str,
    outputs: Outputs,
    settings: Settings = Settings(),
    *,
    write_intermediates: bool = False,
    refresh_weather: bool = False,
    partitions: int | None = None,
) -> PredictionReport:
    """Predict from the raw `hotspots` table and overwrite the `predictions` and `daily_features` outputs.

    Weather is read from the `weather_region_daily` output. `refresh_weather` first rebuilds it for this
    run's grid; if no forecasts are found, the run proceeds without weather. `write_intermediates` also
    writes the gridded hotspots and the four topology tables, which are read back for scoring.
    """
    with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        season = FireSeason.load(spark, data_dir, settings)
        if write_intermediates:
            season = season.staged(outputs)
        weather_path = outputs["weather_region_daily"]
        if refresh_weather:
            regional_forecasts = SiteForecasts.for_regions(
                season.daily, season.grid, data_dir
            )
            # An empty result leaves the folder untouched, so ignore its stale data from a previous grid.
            weather_path = (
                weather_path
                if weather_job.publish(regional_forecasts, weather_path)
                else None
            )
        return publish(season, weather_job.read(spark, weather_path), outputs)


def run_from_files(
    spark: SparkSession,
    raw_dir: str,
    outputs: Outputs,
    settings: Settings = Settings(),
    *,
    write_intermediates: bool = False,
    partitions: int | None = None,
) -> PredictionReport:
    """Run the job on a folder of downloaded .txt and .csv files, attributing all rows to `settings.source`.

    The files are parsed once and staged as Parquet for subsequent scans.
    """
    with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        folder = FeedFolder(spark, raw_dir)
        raw = folder.read().withColumn("source_api", F.lit(settings.source))
        hotspots = store(select_hotspots(raw, settings).select(*HOTSPOT_COLUMNS))
        try:
            season = FireSeason.of(hotspots, settings)
        except NoHotspotsError:
            require_columns(folder.fields(), REQUIRED_FIELDS, f"all files in {raw_dir}")
            raise
        if write_intermediates:
            season = season.staged(outputs)
        return publish(
            season, weather_job.read(spark, outputs["weather_region_daily"]), outputs
        )


def publish(
    season: FireSeason, weather: DataFrame | None, outputs: Outputs
) -> PredictionReport:
    """Write the season's daily features and predictions as CSV, overwriting existing output."""
    row_counts = run_concurrently(
        season.placed.sparkSession,
        partial(write_csv, season.daily, outputs["daily_features"]),
        partial(write_csv, season.predictions(weather), outputs["predictions"]),
    )
    report = PredictionReport(*row_counts, season.grid.regions)
    log.info("Prediction: %d daily rows, %d predictions, %d regions", *report)
    return report


def read(spark: SparkSession, predictions_path: str) -> DataFrame:
    """Read the predictions CSV output."""
    return read_csv(
        spark, predictions_path, ", ".join(map(" ".join, PREDICTION_COLUMNS.items()))
    )
