"""Parse stored weather service responses into forecast sites, hourly forecasts and daily aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embergrid.functions.clock import parse_instant, whole_periods_between
from embergrid.functions.documents import (
    is_json_object,
    get_json_structs,
    strict_cast,
    get_json_value,
)
from embergrid.functions.text import is_finite, to_number
from embergrid.functions.weather import wind_direction_degrees, wind_speed_mph
from embergrid.runtime import built_once, alias_columns, with_pushdown_barrier

_POINT_SCHEMA = (
    "struct<forecastHourly: variant, gridId: variant, gridX: variant, gridY: variant>"
)
_PERIOD_SCHEMA = (
    "struct<startTime: string, temperature: string, windSpeed: string, windDirection: string, "
    "relativeHumidity: struct<value: string>>"
)
_SITE_FIELDS = ("forecast_hourly_url", "grid_id", "grid_x", "grid_y")


def extract_point_metadata(lookups: DataFrame) -> DataFrame:
    """Return one forecast site per successful lookup, with its forecast URL and grid coordinates."""
    sites = _parse_lookups(lookups.filter("http_status = 200")).filter(
        is_json_object(F.col("body"))
    )
    return sites.filter("complete").select(
        "lookup_id", "latitude", "longitude", *_SITE_FIELDS
    )


def get_failed_requests(lookups: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per failed request, with its error type.

    A 404 on a lookup only means that the point is outside the service's coverage, so it is not a
    failure. Neither is a forecast with no periods.
    """
    error = (
        F.when(F.isnull("http_status"), "no_response")
        .when(F.col("http_status") != 200, "http_error")
        .when(~is_json_object(F.col("body")), "bad_json")
    )
    covered_lookups = _parse_lookups(lookups.filter("http_status IS DISTINCT FROM 404"))
    lookup_results = with_pushdown_barrier(
        covered_lookups, error=error.when(~F.col("complete"), "missing_field")
    )
    forecast_results = with_pushdown_barrier(responses, error=error)
    return (
        lookup_results.selectExpr("'lookup' AS kind", "lookup_id AS request_id", "*")
        .unionByName(
            forecast_results.selectExpr(
                "'forecast' AS kind", "fetch_id AS request_id", "*"
            ),
            True,
        )
        .filter("error IS NOT NULL")
        .select(
            "kind",
            "request_id",
            "http_status",
            "latitude",
            "longitude",
            "url",
            "error",
            "fetched_at",
        )
    )


def forecast_hours(responses: DataFrame) -> DataFrame:
    """Explode successful responses into one row per period. Invalid values become null; other fields are unaffected."""
    body = F.col("body")
    periods = F.when(
        is_json_object(body),
        get_json_structs(body, "properties.periods", _PERIOD_SCHEMA),
    )
    fetch_columns = ("fetch_id", "period_index", "url", "fetched_at")
    raw = (
        responses.filter("http_status = 200")
        .select(
            "fetch_id",
            "url",
            "fetched_at",
            F.posexplode(periods).alias("period_index", "period"),
        )
        .selectExpr(*fetch_columns, "period.*")
    )
    parsed = with_pushdown_barrier(raw, start_utc=parse_instant(F.col("startTime")))
    return parsed.select(
        *fetch_columns,
        F.col("startTime").alias("start_time"),
        "start_utc",
        *_hourly_metric_columns(),
    )


def with_local_date(hourly: DataFrame) -> DataFrame:
    """Keep hourly forecasts with a valid start time and replace `start_time` with the site's local `date`."""
    dated = hourly.filter("start_utc IS NOT NULL").withColumn(
        "date", F.substring("start_time", 1, 10)
    )
    return dated.drop("start_time")


def newest_per_hour(dated: DataFrame, *within: str) -> DataFrame:
    """Deduplicate `with_local_date` output, keeping the latest fetched row per URL, start time and `within` columns.

    Ties are broken by the highest `fetch_id`, then the highest `period_index`. The operation is idempotent,
    and partial results can be merged in any grouping and order.
    """
    keys = ["url", "start_utc", *within]
    order_columns = ["fetched_at", "fetch_id", "period_index"]
    value_columns = [name for name in dated.columns if name not in keys + order_columns]
    latest = dated.groupBy(keys).agg(
        F.max(F.struct(*order_columns, *value_columns)).alias("newest")
    )
    return latest.selectExpr(*keys, "newest.*")


def get_latest_hourly_forecasts(responses: DataFrame) -> DataFrame:
    """Return the latest forecast for each URL and hour."""
    return newest_per_hour(with_local_date(forecast_hours(responses)))


def aggregate_daily_weather(latest_forecasts: DataFrame) -> DataFrame:
    """Aggregate `get_latest_hourly_forecasts` output by URL and local date, ignoring nulls.

    `wind_dir_mean` is an arithmetic mean of degrees, for compatibility with the published tables: 350 and 10
    average to 180. `spread.downwind_cells` averages winds as vectors.
    """
    return latest_forecasts.groupBy("url", "date").agg(
        F.expr("count(*) AS hours"),
        F.expr("avg(temperature) AS temp_mean"),
        F.expr("max(temperature) AS temp_max"),
        F.expr("avg(wind_speed_mph) AS wind_speed_mean"),
        F.expr("max(wind_speed_mph) AS wind_speed_max"),
        F.expr("avg(wind_dir_deg) AS wind_dir_mean"),
        F.expr("avg(humidity) AS humidity_mean"),
    )


def compute_forecast_revisions(hourly: DataFrame) -> DataFrame:
    """Measure how much earlier forecasts differ from the final forecast for the same hour, by lead time in days.

    `hourly` is scanned twice, so it should be materialized rather than parsed on demand.
    """
    final = newest_per_hour(hourly).selectExpr(
        "start_utc",
        "url",
        "fetched_at AS final_at",
        "temperature AS final_temp",
        "wind_speed_mph AS final_wind",
    )
    lead_days = whole_periods_between(
        F.col("fetched_at"), F.col("start_utc"), 24 * 60
    ).cast("int")
    return (
        hourly.join(final.hint("merge"), ["url", "start_utc"])
        .filter("final_at > fetched_at")
        .groupBy(lead_days.alias("lead_days"))
        .agg(
            F.expr("count(*) AS pairs"),
            F.expr("avg(abs(temperature - final_temp)) AS temp_mean_change"),
            F.expr("max(abs(temperature - final_temp)) AS temp_max_change"),
            F.expr("avg(abs(wind_speed_mph - final_wind)) AS wind_mean_change"),
            F.expr("max(abs(wind_speed_mph - final_wind)) AS wind_max_change"),
        )
    )


def _parse_lookups(lookups: DataFrame) -> DataFrame:
    """Add the four site fields and `complete`, which is true if all are non-null and the coordinates are finite."""
    parsed = with_pushdown_barrier(
        lookups.withColumn(
            "point", get_json_value(F.col("body"), "properties", _POINT_SCHEMA)
        ),
        forecast_hourly_url=strict_cast(F.col("point.forecastHourly"), "string"),
        grid_id=strict_cast(F.col("point.gridId"), "string"),
        grid_x=strict_cast(F.col("point.gridX"), "bigint"),
        grid_y=strict_cast(F.col("point.gridY"), "bigint"),
    )
    all_present = F.expr(
        " AND ".join(
            f"{name} IS NOT NULL" for name in (*_SITE_FIELDS, "latitude", "longitude")
        )
    )
    return parsed.withColumn(
        "complete",
        all_present & is_finite(F.col("latitude")) & is_finite(F.col("longitude")),
    )


@built_once
def _hourly_metric_columns() -> list[Column]:
    return alias_columns(
        {
            "temperature": to_number(F.col("temperature")),
            "humidity": to_number(F.col("relativeHumidity.value")),
            "wind_speed_mph": wind_speed_mph(F.col("windSpeed")),
            "wind_dir_deg": wind_direction_degrees(F.col("windDirection")),
        }
    )
