"""Build the weekly state sheets from hotspots and forecasts."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embergrid.functions.clock import week_start
from embergrid.functions.weather import fosberg_index
from embergrid.operators.polygons import NO_STATE, StateLocator
from embergrid.operators.state_reports import SEVERITY_CLASSES

# Maximum contributions of fire activity and weather to the 100-point severity score.
FIRE_WEIGHT = 70
WEATHER_WEIGHT = 30
# Weekly hotspot count and Fosberg index at which those contributions reach their maximum.
SATURATING_HOTSPOTS = 5000
SATURATING_FIRE_WEATHER = 50


def weekly_hotspots(hotspots: DataFrame, locator: StateLocator) -> DataFrame:
    """Aggregate fire activity per week and state. Hotspots outside all state polygons are grouped under `(none)`."""
    located = locator.locate(
        hotspots.selectExpr("longitude", "latitude", "frp", "to_date(date) AS day")
    )
    daily_stats = located.groupBy("day", "state").agg(
        F.count("*").alias("hotspots"),
        F.sum("frp").alias("total_frp"),
        F.max("frp").alias("max_frp"),
    )
    state = F.coalesce("state", F.lit(NO_STATE)).alias("state")
    return daily_stats.groupBy(week_start("day").alias("week_start"), state).agg(
        F.expr("sum(hotspots) AS hotspot_count"),
        F.expr("count(*) AS active_days"),
        F.expr("sum(total_frp) AS total_frp"),
        F.expr("max(max_frp) AS max_frp"),
    )


def weekly_weather(
    sites: DataFrame, latest_forecasts: DataFrame, locator: StateLocator
) -> DataFrame:
    """Average temperature, wind speed and humidity per week over each state's distinct forecast URLs."""
    located = locator.locate(
        sites.selectExpr("longitude", "latitude", "forecast_hourly_url AS url")
    )
    avg_cols = {
        "avg_temp": "temperature",
        "avg_wind_speed": "wind_speed_mph",
        "avg_humidity": "humidity",
    }
    partial_aggs = [
        f"{agg}({col}) AS {col}_{agg}"
        for col in avg_cols.values()
        for agg in ("sum", "count")
    ]
    return (
        latest_forecasts.groupBy("url", week_start("date").alias("week_start"))
        .agg(*map(F.expr, partial_aggs))
        .join(located.select("url", "state").distinct(), "url")
        .groupBy("week_start", "state")
        .agg(
            *[
                F.try_divide(F.sum(f"{col}_sum"), F.sum(f"{col}_count")).alias(name)
                for name, col in avg_cols.items()
            ]
        )
    )


def build_state_severity(
    shapes: DataFrame, fire_stats: DataFrame, weather: DataFrame
) -> DataFrame:
    """Build a severity row for every state in every week with any hotspots. `fire_stats` is read twice."""
    [(weeks,)] = fire_stats.agg(
        F.collect_set("week_start").cast("array<string>")
    ).collect()
    state_weeks = shapes.select(
        F.explode(F.lit(weeks).cast("array<date>")).alias("week_start"), "state"
    )
    keys = ["week_start", "state"]
    factors = state_weeks.join(
        fire_stats.select(*keys, "hotspot_count"), keys, "left"
    ).join(weather, keys, "left")
    scored = factors.fillna(0, "hotspot_count").withColumn(
        "severity_score", severity_score()
    )
    return scored.withColumn("severity_class", severity_class(F.col("severity_score")))


def severity_score() -> Column:
    """Compute a 0-100 score from the four factors. Hotspot counts are log-scaled; missing weather contributes 0."""
    fire_score = F.log1p("hotspot_count") / math.log1p(SATURATING_HOTSPOTS)
    fosberg = fosberg_index(
        F.col("avg_temp"), F.col("avg_humidity"), F.col("avg_wind_speed")
    )
    weather_score = F.coalesce(fosberg, F.lit(0.0)) / SATURATING_FIRE_WEATHER
    return F.round(
        FIRE_WEIGHT * F.least(fire_score, F.lit(1.0))
        + WEATHER_WEIGHT * F.least(weather_score, F.lit(1.0)),
        2,
    )


def severity_class(score: Column) -> Column:
    """Map a score to its severity class using equal-width bins."""
    bin_index = F.least(
        F.floor(score * len(SEVERITY_CLASSES) / 100), F.lit(len(SEVERITY_CLASSES) - 1)
    )
    return F.get(F.lit(list(SEVERITY_CLASSES)), bin_index.cast("int"))
