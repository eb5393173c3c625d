"""Sheet job: write the weekly state severity sheets as CSV for the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from embergrid.operators import forecasts, state_sheets
from embergrid.operators.cleaning import clean_hotspots
from embergrid.operators.polygons import StateLocator
from embergrid.runtime import materialize
from embergrid.sources.tables import (
    SCHEMAS,
    empty,
    read_csv,
    read_documents,
    read_table,
    write_csv,
)


def run(spark: SparkSession, data_dir: str, sheets_path: str) -> int:
    """Build the sheets from the raw hotspots and forecasts, write them and return the row count."""
    shapes = read_table(spark, data_dir, "state_shapes")
    locator = StateLocator(shapes)
    activity = materialize(
        state_sheets.weekly_hotspots(
            clean_hotspots(read_table(spark, data_dir, "hotspots")), locator
        )
    )
    sites = forecasts.extract_point_metadata(
        read_table(spark, data_dir, "point_lookups")
    )
    latest_forecasts = forecasts.get_latest_hourly_forecasts(
        read_documents(spark, data_dir, "forecast_responses")
    )
    weather = state_sheets.weekly_weather(sites, latest_forecasts, locator)
    return write(
        state_sheets.build_state_severity(shapes, activity, weather), sheets_path
    )


def write(sheets: DataFrame, sheets_path: str) -> int:
    """Overwrite `sheets_path` with the sheets, in the column order that `read` expects."""
    return write_csv(
        sheets.select(empty(sheets.sparkSession, SCHEMAS["state_severity"]).columns),
        sheets_path,
    )


def read(spark: SparkSession, sheets_path: str) -> DataFrame:
    """Read sheets from CSV with a header. They may be spreadsheet exports, so quoted fields can span lines."""
    return read_csv(spark, sheets_path, SCHEMAS["state_severity"], multiLine=True)
