"""Dashboard views of the weekly state sheets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The severity classes, from least to most severe.
SEVERITY_CLASSES = ("Low", "Moderate", "High", "Critical")

# The four factor columns and their display labels in the state detail view.
FACTORS = {
    "hotspot_count": "Hotspots",
    "avg_temp": "Avg Temp",
    "avg_wind_speed": "Avg Wind",
    "avg_humidity": "Avg Humidity",
}


def rank_states(sheets: DataFrame) -> DataFrame:
    """Add each row's severity class rank and weekly score rank. Unknown classes become null."""
    class_rank = F.nullif(
        F.array_position(F.lit(list(SEVERITY_CLASSES)), F.col("severity_class")),
        F.lit(0),
    )
    return _replace_nan_with_null(sheets).select(
        "week_start",
        "state",
        "severity_score",
        F.when(class_rank.isNotNull(), F.col("severity_class")).alias("severity_class"),
        class_rank.cast("int").alias("class_rank"),
        F.rank()
        .over(Window.partitionBy("week_start").orderBy(F.desc("severity_score")))
        .alias("score_rank"),
        *FACTORS,
    )


def filter_by_severity(
    sheets: DataFrame, classes: Sequence[str] = SEVERITY_CLASSES
) -> DataFrame:
    """Apply the dashboard's severity filter, keeping rows that exactly match one of `classes`."""
    return _replace_nan_with_null(sheets).filter(
        F.col("severity_class").isin(list(classes))
    )


def weekly_overview(
    sheets: DataFrame, classes: Sequence[str] = SEVERITY_CLASSES
) -> DataFrame:
    """Aggregate national summary metrics per week. Ties for the top score go to the lowest state code."""
    severity_sort_key = (
        "struct(severity_score IS NULL, -severity_score, state IS NULL, state)"
    )
    by_week = filter_by_severity(sheets, classes).groupBy("week_start")
    return by_week.agg(
        F.expr("count(*) AS states"),
        F.expr(f"min_by(state, {severity_sort_key}) AS top_state"),
        F.expr("max(severity_score) AS top_score"),
        F.expr("coalesce(sum(hotspot_count), 0) AS hotspot_total"),
        F.expr("count_if(severity_class = 'Critical') AS critical_count"),
        F.expr("avg(severity_score) AS avg_score"),
    )


def top_states(
    sheets: DataFrame, top_n: int = 10, classes: Sequence[str] = SEVERITY_CLASSES
) -> DataFrame:
    """Return the `top_n` highest-scoring rows per week."""
    top = (
        filter_by_severity(sheets, classes)
        .withColumn("position", _row_number_by_score("week_start"))
        .filter(f"position <= {top_n}")
    )
    return top.select(
        "week_start", "position", "state", "severity_score", "severity_class", *FACTORS
    )


def severity_distribution(
    sheets: DataFrame, classes: Sequence[str] = SEVERITY_CLASSES
) -> DataFrame:
    """Return the weekly row count and share for each of `classes`, including classes with no rows."""
    counts = [F.count_if(F.col("severity_class") == name) for name in classes]
    count_map = F.map_from_arrays(F.lit(list(classes)), F.array(*counts))
    weekly = (
        filter_by_severity(sheets, classes)
        .groupBy("week_start")
        .agg(F.count("*").alias("total"), count_map.alias("mix"))
    )
    class_counts = weekly.selectExpr(
        "week_start", "total", "explode(mix) AS (severity_class, states)"
    )
    return class_counts.selectExpr(
        "week_start", "severity_class", "states", "states / total AS share"
    )


def state_detail(
    sheets: DataFrame, classes: Sequence[str] = SEVERITY_CLASSES
) -> DataFrame:
    """Deduplicate by week and state, keeping the highest-scoring row."""
    filtered = filter_by_severity(sheets, classes).filter("state IS NOT NULL")
    deduplicated = filtered.withColumn(
        "position", _row_number_by_score("week_start", "state")
    ).filter("position = 1")
    return deduplicated.select(
        "week_start", "state", "severity_score", "severity_class", *FACTORS
    )


def driving_factors(
    sheets: DataFrame, classes: Sequence[str] = SEVERITY_CLASSES
) -> DataFrame:
    """Unpivot `state_detail` to long format, with one row for each of the four factors."""
    value_cols = [
        F.col(name).cast("double").alias(label) for name, label in FACTORS.items()
    ]
    id_cols = ["week_start", "state", "severity_score", "severity_class"]
    factors = state_detail(sheets, classes).unpivot(
        id_cols, value_cols, "factor", "value"
    )
    return factors.select(
        "week_start", "state", "factor", "value", "severity_score", "severity_class"
    )


def _replace_nan_with_null(sheets: DataFrame) -> DataFrame:
    float_cols = ("severity_score", "avg_temp", "avg_wind_speed", "avg_humidity")
    return sheets.withColumns(
        {name: F.expr(f"nanvl({name}, NULL)") for name in float_cols}
    )


def _row_number_by_score(*partition_cols: str) -> Column:
    """Number rows by descending score, breaking ties on all other columns so the order is deterministic."""
    tiebreakers = map(F.asc_nulls_last, ("state", "severity_class", *FACTORS))
    return F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(
            F.desc("severity_score"), *tiebreakers
        )
    )
