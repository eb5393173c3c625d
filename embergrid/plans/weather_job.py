"""Weather job: aggregate forecasts from one site per region into daily weather for the prediction job."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embergrid.operators.forecasts import get_failed_requests
from embergrid.operators.grid import Grid
from embergrid.operators.weather import (
    REGION_WEATHER_SCHEMA,
    region_daily_weather,
    weather_points,
)
from embergrid.operators.weather_failures import attribute_errors_to_regions
from embergrid.plans.season import FireSeason, SiteForecasts
from embergrid.plans.settings import Settings
from embergrid.runtime import run_concurrently, materialize, materialize_with_metrics
from embergrid.sources.tables import (
    read_csv_if_present,
    read_documents,
    read_table,
    write_csv,
    write_parquet,
)

log = logging.getLogger(__name__)


class WeatherReport(NamedTuple):
    """Counts of daily rows written and of failures across all lookup and forecast requests."""

    rows: int
    errors: int


def run(
    spark: SparkSession,
    data_dir: str,
    weather_path: str,
    settings: Settings = Settings(),
    errors_path: str | None = None,
) -> WeatherReport:
    """Write daily weather per region. The downstream prediction job must use the same settings.

    If `errors_path` is set, the failed requests affecting each region are written there as Parquet.
    """
    season = FireSeason.load(spark, data_dir, settings)
    return run_for_active_regions(
        season.placed, season.grid, data_dir, weather_path, errors_path
    )


def run_for_active_regions(
    active_cells: DataFrame,
    grid: Grid,
    data_dir: str,
    weather_path: str,
    errors_path: str | None = None,
) -> WeatherReport:
    """Run the job for the regions of `grid` that have an active cell."""
    spark = active_cells.sparkSession
    points = materialize(weather_points(active_cells, grid))
    regional_forecasts = SiteForecasts.for_regions(points, grid, data_dir)

    def report_errors() -> int:
        lookups = read_table(spark, data_dir, "point_lookups")
        failed_requests = get_failed_requests(
            lookups, read_documents(spark, data_dir, "forecast_responses")
        )
        errors, metrics = materialize_with_metrics(failed_requests, errors=F.count("*"))
        if errors_path:
            write_parquet(
                attribute_errors_to_regions(
                    errors, points, regional_forecasts.sites, lookups
                ),
                errors_path,
            )
        return metrics["errors"]

    report = WeatherReport(
        *run_concurrently(
            spark, partial(publish, regional_forecasts, weather_path), report_errors
        )
    )
    log.info("Weather: %d daily rows, %d failed requests", *report)
    return report


def publish(regional: SiteForecasts, weather_path: str) -> int:
    """Overwrite `weather_path` with regional weather as CSV and return the row count. Skip the write if empty."""
    daily, metrics = materialize_with_metrics(
        region_daily_weather(regional.sites, regional.latest), rows=F.count("*")
    )
    return write_csv(daily, weather_path) if metrics["rows"] else 0


def read(spark: SparkSession, weather_path: str | None) -> DataFrame:
    """Read the weather output, or return an empty DataFrame if the folder is missing."""
    return read_csv_if_present(spark, weather_path, REGION_WEATHER_SCHEMA)
