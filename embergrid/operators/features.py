"""Daily fire activity features per cell, and prediction target dates.

Downstream data size is independent of hotspot volume and skew: map-side aggregation reduces the hotspots to
at most one row per day and cell.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embergrid.operators.cleaning import HIGH_CONFIDENCE, NOMINAL_CONFIDENCE

CELL_DAY_KEY = ("date", "cell_id", "region_id")


def daily_features(
    gridded_hotspots: DataFrame, *extra_aggs: Column, by: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate count, power, brightness, confidence and `extra_aggs` per date, active cell and any keys in `by`."""
    confidence = F.col("confidence")
    return gridded_hotspots.groupBy(*CELL_DAY_KEY, *by).agg(
        F.expr("count(*) AS hotspot_count"),
        F.expr("avg(frp) AS avg_frp"),
        F.expr("max(frp) AS max_frp"),
        F.expr("avg(bright_ti4) AS avg_brightness"),
        F.expr("max(bright_ti4) AS max_brightness"),
        F.count_if(confidence.isin(*HIGH_CONFIDENCE)).alias("high_conf_count"),
        F.count_if(confidence.isin(*NOMINAL_CONFIDENCE, *HIGH_CONFIDENCE)).alias(
            "nominal_or_high_count"
        ),
        *extra_aggs,
    )


def combine_daily_features(partial_features: DataFrame) -> DataFrame:
    """Merge partial `daily_features` aggregates of disjoint hotspot sets into one row per date and cell."""
    return partial_features.groupBy(*CELL_DAY_KEY).agg(
        F.expr("sum(hotspot_count) AS hotspot_count"),
        F.expr("sum(avg_frp * hotspot_count) / sum(hotspot_count) AS avg_frp"),
        F.expr("max(max_frp) AS max_frp"),
        F.expr(
            "sum(avg_brightness * hotspot_count) / sum(hotspot_count) AS avg_brightness"
        ),
        F.expr("max(max_brightness) AS max_brightness"),
        F.expr("sum(high_conf_count) AS high_conf_count"),
        F.expr("sum(nominal_or_high_count) AS nominal_or_high_count"),
    )


def get_observed_dates(df: DataFrame) -> DataFrame:
    """Return the distinct dates in `df` with `date_index`, `first_date` and the next observed date as `target_date`.

    After an outage the target is not the next calendar day, and it is null for the last date. The result has
    at most 366 rows per year regardless of input size, so it is safe to broadcast.
    """
    return (
        df.agg(F.expr("sort_array(collect_set(date)) AS dates"))
        .selectExpr("posexplode(dates) AS (date_index, date)", "dates")
        .selectExpr(
            "date",
            "date_index",
            "dates[0] AS first_date",
            "get(dates, date_index + 1) AS target_date",
        )
    )


def get_target_dates(df: DataFrame) -> DataFrame:
    """Return each date in `df` except the last, with the next observed date as `target_date`."""
    return (
        get_observed_dates(df)
        .filter("target_date IS NOT NULL")
        .select("date", "target_date")
    )


def get_next_day_target(df: DataFrame) -> DataFrame:
    """Return the latest date in `df`, with the next calendar day as `target_date`."""
    latest_date = get_observed_dates(df).filter("target_date IS NULL")
    return latest_date.selectExpr("date", "string(date_add(date, 1)) AS target_date")
