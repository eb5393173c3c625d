"""Queries for evaluating predictions against actual outcomes."""

from pyspark.sql import DataFrame, SparkSession

from embergrid.operators import evaluation
from embergrid.plans.season import FireSeason, SiteForecasts, regional_weather
from embergrid.runtime import materialize


def prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction with the actual outcome for its cell on the target date."""
    season = FireSeason.load(spark, data_dir)
    prediction_columns = (
        "date",
        "cell_id",
        "target_date",
        "region_id",
        "score",
        "predicted_fire_next_day",
    )
    outcomes = season.outcomes(regional_weather(season, data_dir))
    return outcomes.select(
        *prediction_columns, "next_hotspot_count", "actual_fire_next_day"
    )


def prediction_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count true positives, false positives, false negatives and unscored fires per date and region."""
    season = FireSeason.load(spark, data_dir)
    return evaluation.backtest(
        season.scored(regional_weather(season, data_dir)), season.daily, season.targets
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the predictions at each ignition threshold from 0 to 100."""
    return evaluation.sweep_thresholds(prediction_outcomes(spark, data_dir))


def score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score's ROC AUC for predicting which cells burn again, per region and overall."""
    return evaluation.compute_auc(prediction_outcomes(spark, data_dir))


def predict_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time predictions using only the hotspots and forecasts available by the next morning."""
    season = FireSeason.load(spark, data_dir)
    by_arrival = materialize(evaluation.aggregate_daily_by_arrival(season.placed))
    forecasts = SiteForecasts.for_regions(by_arrival, season.grid, data_dir)
    return evaluation.replay_as_of_cutoff(
        by_arrival, season.grid, forecasts.sites, forecasts.responses
    )
