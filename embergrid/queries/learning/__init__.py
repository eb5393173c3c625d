"""Queries that train machine learning models on fire season data."""

from pyspark.sql import DataFrame, SparkSession

from embergrid.models import fire_power, next_day, regimes
from embergrid.operators import evaluation, features, scoring
from embergrid.plans.season import FireSeason, regional_weather
from embergrid.runtime import scratch_folder
from embergrid.sources.tables import read_table


def score_weights_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the nine hand-tuned score weights with weights fitted to actual next-day outcomes."""
    season = FireSeason.load(spark, data_dir)
    return next_day.fit_score_weights(
        season.outcomes(regional_weather(season, data_dir))
    )


def fire_next_day_classifier(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Predict next-day fire probability per cell for the held-out last week and save the model to `model_path`."""
    season = FireSeason.load(spark, data_dir)
    outcomes = season.outcomes(regional_weather(season, data_dir))
    predictions = next_day.classify_held_out(
        outcomes, model_path or scratch_folder(spark, "classifier")
    )
    return predictions.select(
        "date", "cell_id", "score", "actual_fire_next_day", "probability"
    )


def next_day_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual next-day hotspot counts per cell for the held-out last week."""
    season = FireSeason.load(spark, data_dir)
    outcomes = evaluation.with_outcome(
        scoring.with_target_dates(season.cells(), season.targets), season.daily
    )
    predictions = next_day.forecast_held_out_counts(outcomes)
    return predictions.select(
        "date", "cell_id", "hotspot_count", "next_hotspot_count", "forecast_count"
    )


def frp_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fire radiative power from brightness and footprint, for hotspots missing it and for the last week."""
    return fire_power.impute_frp(read_table(spark, data_dir, "hotspots"))


def cell_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the active cells into five fire regimes."""
    return regimes.assign_cell_regimes(
        features.daily_features(FireSeason.load(spark, data_dir).placed)
    )
