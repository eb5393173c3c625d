"""Join forecasts to regions and cells. Only responses for referenced sites are parsed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embergrid.functions.weather import fosberg_index
from embergrid.operators import forecasts
from embergrid.operators.grid import Grid
from embergrid.operators.nearest import nearest_sites
from embergrid.operators.scoring import WEATHER_COLUMNS, weighted_score
from embergrid.runtime import BROADCAST_ROWS

REGION_WEATHER_SCHEMA = "region_id int, date string, " + ", ".join(
    f"{name} double" for name in WEATHER_COLUMNS
)

# Maximum number of site URLs pushed down as a scan filter, which allows whole row groups to be skipped.
MAX_PUSHDOWN_SITES = 64


def weather_points(active_cells: DataFrame, grid: Grid) -> DataFrame:
    """Return each burning region's forecast lookup point: the centroid of its active cell with the lowest id."""
    centroid = grid.centroid()
    min_cell_ids = active_cells.groupBy("region_id").agg(
        F.min("cell_id").alias("cell_id")
    )
    return min_cell_ids.withColumns(
        {"center_lat": centroid["centroid_lat"], "center_lon": centroid["centroid_lon"]}
    )


def region_sites(active_cells: DataFrame, grid: Grid, lookups: DataFrame) -> DataFrame:
    """Return each `region_id` with the `lookup_id` and `url` of the site nearest to its weather point."""
    return nearest_sites(
        weather_points(active_cells, grid),
        forecasts.extract_point_metadata(lookups),
        "region_id",
    )


def cell_sites(cells: DataFrame, grid: Grid, lookups: DataFrame) -> DataFrame:
    """Return each `cell_id` with the `lookup_id` and `url` of the site nearest to its midpoint."""
    midpoints = cells.select("cell_id").distinct().withColumns(grid.midpoint())
    return nearest_sites(
        midpoints, forecasts.extract_point_metadata(lookups), "cell_id"
    )


def filter_responses_by_sites(sites: DataFrame, responses: DataFrame) -> DataFrame:
    """Filter forecast responses to the URLs in `sites`, which should be materialized.

    If `sites` is too large to broadcast, all responses are returned to avoid shuffling whole documents.
    """
    first_sites = sites.select("url").take(MAX_PUSHDOWN_SITES + 1)
    if len(first_sites) <= MAX_PUSHDOWN_SITES:
        return responses.filter(
            F.col("url").isin(sorted({site.url for site in first_sites}))
        )
    if sites.count() <= BROADCAST_ROWS:
        return responses.join(F.broadcast(sites.select("url")), "url", "left_semi")
    return responses


def region_daily_weather(sites: DataFrame, latest: DataFrame) -> DataFrame:
    """Return the daily weather at each region's site. `sites` has one row per region, bounding the broadcast size."""
    daily = forecasts.aggregate_daily_weather(latest).join(F.broadcast(sites), "url")
    return daily.selectExpr("int(region_id) AS region_id", "date", *WEATHER_COLUMNS)


def weather_risk(
    scored_cells: DataFrame, sites: DataFrame, latest: DataFrame
) -> DataFrame:
    """Compute weather risk metrics for each scored cell on its target date.

    `weather_risk` is the contribution of temperature and wind to the score, or 0 without a forecast;
    `forecast_hours` distinguishes that case from a cold, calm day. `fosberg_index` is the day's maximum hourly
    fire weather index, which also accounts for dryness; it is null if no hour has temperature, humidity and wind.
    """
    fosberg = fosberg_index(
        F.col("temperature"), F.col("humidity"), F.col("wind_speed_mph")
    )
    fire_weather = (
        latest.join(F.broadcast(sites), "url")
        .groupBy("region_id", F.col("date").alias("target_date"))
        .agg(
            F.count("*").alias("forecast_hours"), F.max(fosberg).alias("fosberg_index")
        )
    )
    cell_cols = (
        "date",
        "cell_id",
        "target_date",
        "region_id",
        "score",
        "temp_max",
        "wind_speed_max",
    )
    return (
        scored_cells.join(fire_weather, ["region_id", "target_date"], "left")
        .withColumn("weather_risk", weighted_score(["temp_max", "wind_speed_max"]))
        .selectExpr(
            *cell_cols,
            "weather_risk",
            "coalesce(forecast_hours, 0) AS forecast_hours",
            "fosberg_index",
        )
    )
