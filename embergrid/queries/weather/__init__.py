"""Queries that parse stored weather responses into hourly forecasts and daily site and region aggregates."""

from pyspark.sql import DataFrame, SparkSession

from embergrid.operators import forecasts, scoring, weather, weather_failures
from embergrid.plans import weather_job
from embergrid.plans.incremental import ForecastTable
from embergrid.plans.season import FireSeason
from embergrid.plans.settings import Outputs
from embergrid.runtime import scratch_folder, store
from embergrid.sources.arrivals import NUM_LOADS
from embergrid.sources.tables import read_documents, read_table


def point_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast URL and grid square for each successful point lookup."""
    return forecasts.extract_point_metadata(
        read_table(spark, data_dir, "point_lookups")
    )


def forecast_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per forecast period, with wind speed in mph and direction in degrees."""
    return forecasts.forecast_hours(
        read_documents(spark, data_dir, "forecast_responses")
    )


def weather_fetch_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed point lookups and forecast requests."""
    lookups = read_table(spark, data_dir, "point_lookups")
    return forecasts.get_failed_requests(
        lookups, read_table(spark, data_dir, "forecast_responses")
    ).drop("fetched_at")


def forecast_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all responses in incremental loads and return the latest forecast per site and hour."""
    responses = read_documents(
        spark, data_dir, "forecast_responses", at_a_time=1 / NUM_LOADS
    )
    return ForecastTable(spark, scratch_folder(spark, "forecasts")).catch_up(responses)


def weather_site_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weather by site and local date, using the most recently fetched forecast for each hour."""
    return forecasts.aggregate_daily_weather(
        forecasts.get_latest_hourly_forecasts(
            read_documents(spark, data_dir, "forecast_responses")
        )
    )


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure revisions to temperature and wind forecasts by lead time in days."""
    hourly = forecasts.with_local_date(forecast_hourly(spark, data_dir))
    return forecasts.compute_forecast_revisions(
        store(hourly.drop("date", "humidity", "wind_dir_deg"))
    )


def weather_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the burning cell and centroid used to look up each region's forecast."""
    season = FireSeason.load(spark, data_dir)
    return weather.weather_points(season.placed, season.grid)


def weather_region_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weather job and read each region's daily weather from its CSV output."""
    path = scratch_folder(spark, "weather_region_daily")
    weather_job.run(spark, data_dir, path)
    return weather_job.read(spark, path)


def region_weather_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed requests affecting each region and the dates it was scored with zero-filled weather."""
    season = FireSeason.load(spark, data_dir)
    outputs = Outputs(scratch_folder(spark, "weather"))
    weather_path = outputs["weather_region_daily"]
    errors_path = outputs["weather_errors"]
    weather_job.run_for_active_regions(
        season.daily, season.grid, data_dir, weather_path, errors_path
    )
    return weather_failures.failures_by_region(
        weather.weather_points(season.daily, season.grid),
        weather.region_sites(
            season.daily, season.grid, read_table(spark, data_dir, "point_lookups")
        ),
        spark.read.parquet(errors_path),
        weather_job.read(spark, weather_path),
        scoring.with_target_dates(season.daily, season.targets),
    )
