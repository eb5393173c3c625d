"""Dashboard reports built from published prediction maps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from embergrid.functions.documents import is_json_object, get_json_structs
from embergrid.functions.geo import BOUNDS
from embergrid.functions.text import to_number, to_whole_number
from embergrid.operators.scoring import IGNITION_THRESHOLD

# Properties used in dashboard calculations. Missing or non-numeric values default to 0.
METRIC_COLUMNS = (
    "current_hotspot_count",
    "burning_neighbors",
    "avg_frp",
    "max_frp",
    "avg_brightness",
    "high_conf_count",
    "score",
    "predicted_fire_next_day",
    *BOUNDS,
)
_INTEGER_COLUMNS = ("cell_id", "region_id", "actual_fire_next_day")
_PROPERTIES = (
    "date",
    "target_date",
    "cell_id",
    "region_id",
    *METRIC_COLUMNS,
    "actual_fire_next_day",
)
_FEATURE_SCHEMA = f"struct<properties: struct<{', '.join(f'{name}: string' for name in _PROPERTIES)}>>"


def load_features(maps: DataFrame) -> DataFrame:
    """Parse `content` into one typed row per feature, skipping malformed maps. Invalid values don't affect others."""
    content = F.col("content")
    features = F.when(
        is_json_object(content), get_json_structs(content, "features", _FEATURE_SCHEMA)
    )
    typed_columns = {name: to_whole_number(F.col(name)) for name in _INTEGER_COLUMNS}
    typed_columns |= {
        name: F.coalesce(to_number(F.col(name)), F.lit(0.0)) for name in METRIC_COLUMNS
    }
    predicted = F.col("predicted_fire_next_day")
    label = F.coalesce(
        predicted.try_cast("bigint").cast("string"), F.format_string("%.0f", predicted)
    )
    return (
        maps.select("map_id", F.posexplode(features).alias("feature_index", "feature"))
        .select("map_id", "feature_index", "feature.properties.*")
        .withColumns(typed_columns)
        .withColumn("predicted_label", label)
    )


def summary(features: DataFrame, min_score: float = IGNITION_THRESHOLD) -> DataFrame:
    """Return each map's score range and its metrics for `all` features and `alert` features (score >= `min_score`)."""

    def build_metrics_sql(selection: str, predicate: str) -> str:
        return f"""struct(
            '{selection}' AS selection,
            min(score) AS range_min,
            max(score) AS range_max,
            count_if({predicate}) AS cells_shown,
            avg(score) FILTER (WHERE {predicate}) AS avg_score,
            max(score) FILTER (WHERE {predicate}) AS max_score,
            sum(IF({predicate}, predicted_fire_next_day, 0)) AS predicted_cells,
            max(max_frp) FILTER (WHERE {predicate}) AS max_frp)"""

    selections = f"array({build_metrics_sql('all', 'true')}, {build_metrics_sql('alert', 'is_alert')}) AS selections"
    maps = (
        features.withColumn("is_alert", F.col("score") >= min_score)
        .groupBy("map_id")
        .agg(F.expr(selections))
    )
    return maps.select("map_id", F.inline("selections"))


def top_cells(
    features: DataFrame, limit: int = 15, min_score: float | None = None
) -> DataFrame:
    """Return the `limit` highest-scoring features of each map, optionally filtered to score >= `min_score`."""
    filtered = (
        features if min_score is None else features.filter(F.col("score") >= min_score)
    )
    score_window = Window.partitionBy("map_id").orderBy(
        F.desc("score"), F.asc_nulls_last("cell_id"), "feature_index"
    )
    top = filtered.withColumn("position", F.row_number().over(score_window)).filter(
        f"position <= {limit}"
    )
    activity_columns = (
        "current_hotspot_count",
        "burning_neighbors",
        "avg_frp",
        "max_frp",
        "avg_brightness",
    )
    return top.select(
        "map_id",
        "position",
        "cell_id",
        "score",
        *activity_columns,
        "predicted_fire_next_day",
    )


def actual_vs_predicted(features: DataFrame) -> DataFrame:
    """Count predicted, actual and true positive fire cells for each map that has ground truth labels."""
    counts = features.groupBy("map_id").agg(
        F.expr("count(*) AS cells"),
        F.expr("sum(predicted_fire_next_day) AS predicted_cells"),
        F.expr("sum(actual_fire_next_day) AS actual_cells"),
        F.expr(
            "count_if(predicted_fire_next_day = 1 AND actual_fire_next_day = 1) AS both_cells"
        ),
    )
    return counts.filter("actual_cells IS NOT NULL")


def summarize_published_maps(maps: DataFrame, csv_records: DataFrame) -> DataFrame:
    """Return each date's map as a `document`, with its feature metrics and that date's CSV row count.

    Both aggregates are bounded by the number of dates, so they are broadcast to avoid shuffling the documents.
    """
    feature_metrics = (
        load_features(maps)
        .groupBy("date", "target_date")
        .agg(
            F.expr("count(*) AS features"),
            F.expr("count_if(predicted_fire_next_day = 1) AS predicted_cells"),
            F.expr("max(score) AS max_score"),
        )
    )
    metrics = feature_metrics.join(
        csv_records.groupBy("date").agg(F.count("*").alias("csv_rows")), "date", "left"
    )
    documents = maps.selectExpr("date", "content AS document")
    return documents.join(F.broadcast(metrics.fillna(0, "csv_rows")), "date").select(
        *metrics.columns, "document"
    )
