"""Attribute failed weather requests to regions and report their impact on predictions.

Broadcast sizes are bounded: each region table has one row per region, or per region and degree of longitude.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embergrid.functions.geo import clamp
from embergrid.functions.text import is_finite

_REGION_COLUMNS = ("region_id", "center_lat", "center_lon")


def attribute_errors_to_regions(
    errors: DataFrame, points: DataFrame, sites: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Join each region's weather point to the `errors` that affect it.

    These are failed forecasts for its site and failed lookups closer than that site (at any distance if it has none).
    """
    site_coords = lookups.select("lookup_id", "latitude", "longitude").join(
        F.broadcast(sites), "lookup_id"
    )
    radius_sq = F.coalesce(_squared_distance(), F.lit(math.inf)).alias("reach")
    regions = points.join(F.broadcast(site_coords), "region_id", "left").select(
        *_REGION_COLUMNS, "url", radius_sq
    )
    forecast_errors = errors.join(F.broadcast(regions), "url")

    buckets = F.sequence(
        *(
            _longitude_bucket(F.col("center_lon") + sign * (F.sqrt("reach") + 1))
            for sign in (-1, 1)
        )
    )
    region_buckets = regions.drop("url").withColumn("degree", F.explode(buckets))
    located_errors = errors.filter(
        is_finite(F.col("latitude")) & is_finite(F.col("longitude"))
    )
    candidates = located_errors.withColumn(
        "degree", _longitude_bucket(F.col("longitude"))
    ).join(F.broadcast(region_buckets), "degree")
    lookup_errors = candidates.filter(
        (_squared_distance() < F.col("reach")) | (F.col("reach") == math.inf)
    )
    return forecast_errors.select(*_REGION_COLUMNS, *errors.columns).union(
        lookup_errors.select(*_REGION_COLUMNS, *errors.columns)
    )


def failures_by_region(
    points: DataFrame,
    sites: DataFrame,
    region_errors: DataFrame,
    weather: DataFrame,
    predictions: DataFrame,
) -> DataFrame:
    """Summarize each region's failed requests, days of weather data and predictions with zero-filled weather."""
    failures = region_errors.groupBy("region_id").agg(
        F.expr("count_if(kind = 'forecast') AS failed_forecasts"),
        F.expr(
            "max_by(error, struct(fetched_at, request_id)) FILTER (WHERE kind = 'forecast') AS last_error"
        ),
        F.expr("count_if(kind = 'lookup') AS failed_lookups"),
    )
    weather_days = weather.groupBy("region_id").agg(F.count("*").alias("weather_days"))
    missing_weather_sql = "temp_max IS NULL OR wind_speed_max IS NULL"
    prediction_counts = predictions.groupBy(
        "region_id", F.col("target_date").alias("date")
    ).count()
    coverage = prediction_counts.join(weather, ["region_id", "date"], "left").groupBy(
        "region_id"
    )
    coverage = coverage.agg(
        F.expr("sum(count) AS predictions"),
        F.expr(f"sum(count) FILTER (WHERE {missing_weather_sql}) AS zero_filled"),
        F.expr(
            f"sort_array(collect_list(date) FILTER (WHERE {missing_weather_sql})) AS zero_filled_dates"
        ),
    )
    regions = points.select(*_REGION_COLUMNS)
    for table in (sites, failures, weather_days, coverage):
        regions = regions.join(F.broadcast(table), "region_id", "left")
    count_cols = [
        "failed_forecasts",
        "failed_lookups",
        "weather_days",
        "predictions",
        "zero_filled",
    ]
    return regions.fillna(0, count_cols).withColumn(
        "zero_filled_dates", F.coalesce("zero_filled_dates", F.array())
    )


def _squared_distance() -> Column:
    delta_lat = F.col("latitude") - F.col("center_lat")
    delta_lon = F.col("longitude") - F.col("center_lon")
    return delta_lat * delta_lat + delta_lon * delta_lon


def _longitude_bucket(longitude: Column) -> Column:
    return F.floor(clamp(longitude, -180, 180))
