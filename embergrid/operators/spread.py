"""Fire spread candidates: inactive cells adjacent to a fire, and downwind cells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embergrid.functions.weather import COMPASS_POINTS
from embergrid.operators.grid import Grid
from embergrid.operators.neighborhood import exposed_cells
from embergrid.operators.scoring import weighted_score, with_target_dates, with_weather

HEADINGS = COMPASS_POINTS[::2]
# Below this speed, the day's wind vectors have cancelled out and the mean direction is undefined.
CALM_MPH = 0.001


def spread_candidates(
    daily: DataFrame, grid: Grid, target_dates: DataFrame, weather: DataFrame | None
) -> DataFrame:
    """Score inactive cells adjacent to a fire using their burning neighbour count and regional weather."""
    inactive_cells = exposed_cells(daily.select("date", "cell_id"), grid).filter(
        "NOT is_active"
    )
    features = ["burning_neighbors", "temp_max", "wind_speed_max"]
    cells = with_weather(with_target_dates(inactive_cells, target_dates), weather)
    return cells.select(
        "date",
        "cell_id",
        "target_date",
        "region_id",
        *features,
        weighted_score(features).alias("score")
    )


def wind_drift(latest_forecasts: DataFrame) -> DataFrame:
    """Average the hourly wind vectors per URL and local date, returning `drift_mph` and the `octant` from north."""
    downwind_angle = F.radians(F.col("wind_dir_deg") + 180)
    speed = F.col("wind_speed_mph")
    mean_wind = latest_forecasts.groupBy("url", "date").agg(
        F.avg(speed * F.sin(downwind_angle)).alias("east"),
        F.avg(speed * F.cos(downwind_angle)).alias("north"),
    )
    bearing = F.round(F.pmod(F.degrees(F.atan2("east", "north")), 360), 6)
    octant = F.floor((bearing + 22.5) / 45) % 8
    drift = mean_wind.select(
        "url",
        "date",
        F.hypot("east", "north").alias("drift_mph"),
        octant.alias("octant"),
    )
    return drift.filter(F.col("drift_mph") >= CALM_MPH)


def downwind_cells(
    cells: DataFrame, latest_forecasts: DataFrame, daily: DataFrame, grid: Grid
) -> DataFrame:
    """Find each cell's downwind neighbour using the forecast for its site (`url`) and `target_date`."""
    bearing = F.radians(F.col("octant") * 45)
    dx = F.rint(F.sin(bearing)).cast("int")
    dy = F.rint(F.cos(bearing)).cast("int")
    drift = wind_drift(latest_forecasts).withColumnRenamed("date", "target_date")
    active_cells = daily.selectExpr(
        "date", "cell_id AS downwind_cell_id", "true AS downwind_active"
    )
    return (
        cells.join(drift, ["url", "target_date"])
        .withColumn("heading", F.get(F.lit(HEADINGS), F.col("octant").cast("int")))
        .withColumn("downwind_cell_id", grid.step(dx, dy))
        .join(active_cells, ["downwind_cell_id", "date"], "left")
        .fillna(False, "downwind_active")
        .select(
            "date",
            "cell_id",
            "target_date",
            "drift_mph",
            "heading",
            "downwind_cell_id",
            "downwind_active",
        )
    )
