"""Next-day prediction queries: the main job, its variants and fire spread analysis."""

from pyspark.sql import DataFrame, SparkSession

from embergrid.functions.geo import GLOBAL_BOX
from embergrid.operators import (
    features,
    forecasts,
    neighborhood,
    scoring,
    spread,
    weather,
)
from embergrid.plans import prediction_job
from embergrid.plans.refresh import Refresh
from embergrid.plans.season import FireSeason, SiteForecasts, regional_weather
from embergrid.plans.settings import Outputs, Settings
from embergrid.runtime import materialize, scratch_folder
from embergrid.sources.feed_folder import FeedFolder
from embergrid.sources.tables import read_table

ROUTINE_RUN_SETTINGS = Settings(source="THERM_K1_NRT", day_range=3)
FINE_GRID_SETTINGS = Settings(cell_size=0.03125, regions=24)


def predict_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: score each burning cell using regional weather and predict fire on the next date."""
    outputs = Outputs(scratch_folder(spark, "prediction"))
    prediction_job.run(
        spark, data_dir, outputs, write_intermediates=True, refresh_weather=True
    )
    return prediction_job.read(spark, outputs["predictions"])


def predict_recent_days(
    spark: SparkSession, data_dir: str, settings: Settings = ROUTINE_RUN_SETTINGS
) -> DataFrame:
    """Run the routine prediction job, by default on the last three days of data from one sensor."""
    outputs = Outputs(scratch_folder(spark, "prediction"))
    prediction_job.run(spark, data_dir, outputs, settings, refresh_weather=True)
    return prediction_job.read(spark, outputs["predictions"])


def predict_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the download folder from its archive and predict from its files, without weather data."""
    downloads = FeedFolder.restore(
        read_table(spark, data_dir, "hotspot_files"), scratch_folder(spark, "downloads")
    )
    outputs = Outputs(scratch_folder(spark, "prediction"))
    prediction_job.run_from_files(spark, downloads.path, outputs)
    return prediction_job.read(spark, outputs["predictions"])


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weather, prediction and export jobs on the same grid and return each output's row count."""
    refresh = Refresh(spark, data_dir, scratch_folder(spark, "refresh"))
    refresh.run()
    return refresh.row_counts()


def predict_tomorrow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the next calendar day from the latest date's data, which the main job excludes."""
    season = FireSeason.load(spark, data_dir)
    [(latest_date,)] = season.daily.selectExpr("max(date)").collect()
    latest_daily = season.daily.filter(season.daily.date == latest_date)
    cells = neighborhood.with_burning_neighbors(latest_daily, season.grid)
    scored = scoring.score_cells(
        cells,
        features.get_next_day_target(latest_daily),
        regional_weather(season, data_dir),
    )
    return scoring.select_prediction_columns(scored)


def predict_fine_grid(
    spark: SparkSession, data_dir: str, settings: Settings = FINE_GRID_SETTINGS
) -> DataFrame:
    """Predict at eight times the grid resolution, with separate weather for each of 24 regions."""
    season = FireSeason.load(spark, data_dir, settings)
    return season.predictions(regional_weather(season, data_dir))


def predict_worldwide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from hotspots worldwide, without weather data."""
    return FireSeason.load(spark, data_dir, Settings(box=GLOBAL_BOX)).predictions(None)


def predict_local_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict using the forecast from each cell's nearest site."""
    season = FireSeason.load(spark, data_dir)
    local = SiteForecasts.for_cells(season.daily, season.grid, data_dir)
    cells = scoring.with_target_dates(season.cells(), season.targets).join(
        local.sites, "cell_id", "left"
    )
    scored = scoring.with_score(
        scoring.with_weather(
            cells, forecasts.aggregate_daily_weather(local.latest), "url"
        )
    )
    return scored.select(
        "date",
        "cell_id",
        "target_date",
        "lookup_id",
        "temp_max",
        "wind_speed_max",
        "score",
        "predicted_fire_next_day",
    )


def weather_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather contribution to each prediction's score and the day's peak fire weather index."""
    season = FireSeason.load(spark, data_dir)
    regional = SiteForecasts.for_regions(season.daily, season.grid, data_dir)
    latest_forecasts = materialize(regional.latest)
    scored = season.scored(
        weather.region_daily_weather(regional.sites, latest_forecasts)
    )
    return weather.weather_risk(scored, regional.sites, latest_forecasts)


def spread_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score inactive cells adjacent to a fire. The main job does not output these cells."""
    season = FireSeason.load(spark, data_dir)
    return spread.spread_candidates(
        season.daily, season.grid, season.targets, regional_weather(season, data_dir)
    )


def downwind_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each burning cell's downwind neighbor using the wind forecast for the target date."""
    season = FireSeason.load(spark, data_dir)
    local = SiteForecasts.for_cells(season.daily, season.grid, data_dir)
    cells = scoring.with_target_dates(season.daily, season.targets).join(
        local.sites, "cell_id"
    )
    return spread.downwind_cells(cells, local.latest, season.daily, season.grid)
