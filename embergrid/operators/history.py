"""Per-cell fire history. Windows are partitioned by cell, so partition size is bounded by the number of dates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from embergrid.functions.clock import to_epoch_day
from embergrid.operators.features import get_observed_dates
from embergrid.operators.grid import Grid
from embergrid.operators.neighborhood import exposed_cells

DAYS_PER_WEEK = 7


def with_rolling_features(daily: DataFrame) -> DataFrame:
    """Add each cell's rolling metrics over seven calendar days and the change since its previous active day."""
    day = to_epoch_day("date")
    cell_window = Window.partitionBy("cell_id").orderBy("_day")
    rolling_window = cell_window.rangeBetween(1 - DAYS_PER_WEEK, 0)
    features = {
        "hotspots_7d": F.sum("hotspot_count").over(rolling_window),
        "active_days_7d": F.count("*").over(rolling_window),
        "max_frp_7d": F.max("max_frp").over(rolling_window),
        "days_since_active": F.col("_day") - F.lag("_day").over(cell_window),
        "count_change": F.col("hotspot_count")
        - F.lag("hotspot_count").over(cell_window),
    }
    return daily.withColumn("_day", day).withColumns(features).drop("_day")


def burn_episodes(daily: DataFrame) -> DataFrame:
    """Summarize each cell's runs of consecutive active days. Dates missing from the entire feed do not end a run."""
    # Gaps and islands: the date index minus the cell's row number is constant within an episode.
    episode_id = F.col("date_index") - F.row_number().over(
        Window.partitionBy("cell_id").orderBy("date_index")
    )
    return (
        daily.join(F.broadcast(get_observed_dates(daily)), "date")
        .withColumn("spell", episode_id)
        .groupBy("cell_id", "spell")
        .agg(
            F.expr("min(date) AS start_date"),
            F.expr("max(date) AS end_date"),
            F.expr("count(*) AS active_days"),
            F.expr("sum(hotspot_count) AS hotspot_count"),
            F.expr("min_by(date, struct(-hotspot_count, date)) AS peak_date"),
            F.expr("bool_or(target_date IS NULL) AS ongoing"),
        )
        .drop("spell")
    )


def new_ignitions(
    daily: DataFrame, grid: Grid, lookback_days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Return the rows of `daily` whose cell and its neighbours were all inactive for the previous `lookback_days` days.

    `full_history` indicates whether the data covers the entire lookback period.
    """
    last_exposed = F.lag("date").over(Window.partitionBy("cell_id").orderBy("date"))
    return (
        exposed_cells(daily, grid)
        .withColumn("last_exposed", last_exposed)
        .filter(
            f"is_active AND (last_exposed IS NULL OR datediff(date, last_exposed) > {lookback_days})"
        )
        .join(F.broadcast(get_observed_dates(daily)), "date")
        .selectExpr(
            *daily.columns,
            f"datediff(date, first_date) >= {lookback_days} AS full_history",
        )
    )
