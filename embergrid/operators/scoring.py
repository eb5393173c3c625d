"""Cell risk scores and predicted labels for the target date."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Linear feature weights for the score, and the minimum score at which fire is predicted.
WEIGHTS = {
    "burning_neighbors": 1.5,
    "hotspot_count": 1.5,
    "avg_frp": 0.08,
    "max_frp": 0.02,
    "avg_brightness": 0.01,
    "high_conf_count": 0.5,
    "nominal_or_high_count": 0.25,
    "temp_max": 0.04,
    "wind_speed_max": 0.12,
}
IGNITION_THRESHOLD = 15.0

WEATHER_COLUMNS = (
    "temp_mean",
    "temp_max",
    "wind_speed_mean",
    "wind_speed_max",
    "wind_dir_mean",
)

PREDICTION_COLUMNS = {
    "date": "string",
    "target_date": "string",
    "region_id": "bigint",
    "cell_id": "bigint",
    "current_hotspot_count": "bigint",
    "burning_neighbors": "bigint",
    "avg_frp": "double",
    "max_frp": "double",
    "avg_brightness": "double",
    "high_conf_count": "bigint",
    **dict.fromkeys(WEATHER_COLUMNS, "double"),
    "score": "double",
    "predicted_fire_next_day": "int",
}


def weighted_score(
    features: Iterable[str], weights: Mapping[str, float] = WEIGHTS
) -> Column:
    """Return the weighted sum of the columns named in `features`."""
    return F.expr(
        " + ".join(f"{float(weights[feature])!r}D * {feature}" for feature in features)
    )


def round_score(score: Column | str) -> Column:
    """Round a score to six decimals to remove floating-point noise caused by summation order."""
    return F.round(score, 6)


def with_score(
    cells: DataFrame,
    weights: Mapping[str, float] = WEIGHTS,
    threshold: float = IGNITION_THRESHOLD,
) -> DataFrame:
    """Add `score` and `predicted_fire_next_day`. `cells` must have a column for each key in `weights`."""
    label = F.when(round_score("score") >= threshold, 1).otherwise(0)
    return cells.withColumn("score", weighted_score(weights, weights)).withColumn(
        "predicted_fire_next_day", label
    )


def with_weather(
    cells: DataFrame, weather: DataFrame | None, location_col: str = "region_id"
) -> DataFrame:
    """Left-join daily `weather` on `location_col` and `target_date`, filling missing values with 0."""
    if weather is None:
        return cells.withColumns({name: F.lit(0.0) for name in WEATHER_COLUMNS})
    forecast = weather.selectExpr(location_col, "date AS target_date", *WEATHER_COLUMNS)
    return cells.join(forecast, [location_col, "target_date"], "left").fillna(
        0.0, WEATHER_COLUMNS
    )


def with_target_dates(cells: DataFrame, target_dates: DataFrame) -> DataFrame:
    """Add `target_date`, dropping unmatched dates. `target_dates` has at most one row per calendar day."""
    return cells.join(F.broadcast(target_dates), "date")


def score_cells(
    cells: DataFrame, target_dates: DataFrame, weather: DataFrame | None
) -> DataFrame:
    """Score cells for their target date using daily features, burning neighbour counts and regional weather."""
    return with_score(with_weather(with_target_dates(cells, target_dates), weather))


def select_prediction_columns(scored_cells: DataFrame) -> DataFrame:
    """Project scored cells to the published prediction schema."""
    return scored_cells.withColumnRenamed(
        "hotspot_count", "current_hotspot_count"
    ).selectExpr(*PREDICTION_COLUMNS)
