"""Queries that build the weekly state severity sheets and their dashboard views."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from embergrid.operators import overlay, state_reports, state_sheets
from embergrid.operators.cleaning import clean_hotspots
from embergrid.operators.polygons import StateLocator
from embergrid.operators.state_reports import FACTORS, SEVERITY_CLASSES
from embergrid.plans import sheet_job
from embergrid.plans.season import FireSeason, regional_weather
from embergrid.runtime import scratch_folder
from embergrid.sources.tables import read_table


def state_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the sheets through CSV, validate their severity classes and rank the states within each week."""
    path = scratch_folder(spark, "state_sheets")
    sheet_job.write(_read_state_severity(spark, data_dir), path)
    return state_reports.rank_states(sheet_job.read(spark, path))


def state_overview(
    spark: SparkSession, data_dir: str, classes: Sequence[str] = SEVERITY_CLASSES
) -> DataFrame:
    """Return weekly national summary metrics for states in the selected severity classes."""
    return state_reports.weekly_overview(_read_state_severity(spark, data_dir), classes)


def state_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-risk states for each week."""
    return state_reports.top_states(_read_state_severity(spark, data_dir))


def state_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of severity classes for each week."""
    return state_reports.severity_distribution(_read_state_severity(spark, data_dir))


def state_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one dashboard detail row per state and week."""
    return state_reports.state_detail(_read_state_severity(spark, data_dir))


def state_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's score, severity class and four driving factors in long format."""
    return state_reports.driving_factors(_read_state_severity(spark, data_dir))


def state_week_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fire activity by state and week, assigning hotspots to states by point-in-polygon lookup."""
    locator = StateLocator(read_table(spark, data_dir, "state_shapes"))
    return state_sheets.weekly_hotspots(
        clean_hotspots(read_table(spark, data_dir, "hotspots")), locator
    )


def state_fire_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each state overlaps cells predicted to burn, per date."""
    season = FireSeason.load(spark, data_dir)
    predictions = season.predictions(regional_weather(season, data_dir))
    return overlay.state_outlook(
        predictions, read_table(spark, data_dir, "state_shapes"), season.grid
    )


def state_severity_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weekly severity sheets from hotspots and forecasts, then read back the CSV output."""
    path = scratch_folder(spark, "state_sheets")
    sheet_job.run(spark, data_dir, path)
    return sheet_job.read(spark, path).select(
        "week_start", "state", *FACTORS, "severity_score", "severity_class"
    )


def _read_state_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "state_severity")
