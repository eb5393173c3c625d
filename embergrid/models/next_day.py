"""Models that predict next-day fire activity for active cells."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from embergrid.models.examples import (
    L2_PENALTY,
    estimate_amount,
    is_held_out,
    assemble_features,
)
from embergrid.models.logistic import fit_logistic
from embergrid.operators.history import with_rolling_features
from embergrid.operators.scoring import IGNITION_THRESHOLD, WEIGHTS
from embergrid.runtime import materialize, materialize_with_metrics
from embergrid.sources.tables import empty

# Features available as of each row's date. Counts and fire power are log-transformed because they are heavily skewed.
ACTIVITY_FEATURES = (
    "ln(1 + hotspot_count)",
    "1 / hotspot_count",
    "ln(1 + hotspots_7d - hotspot_count)",
    "IF(days_since_active = 1, ln(1 + hotspot_count - count_change), 0)",
    "coalesce(1 / days_since_active, 0)",
    "active_days_7d",
    "ln(active_days)",
    "burning_neighbors",
    "burning_neighbors > 0",
    "ln(1 + least(greatest(avg_frp, 0), 1e4))",
    "ln(1 + least(greatest(max_frp, 0), 1e4))",
    "high_conf_count / hotspot_count",
    "nominal_or_high_count / hotspot_count",
)
WEATHER_FEATURES = ("least(greatest(temp_max, -50), 150)", "least(wind_speed_max, 150)")

_WEIGHT_SCHEMA = (
    "term string, current_weight double, fitted_weight double, training_rows bigint"
)


def fit_score_weights(outcomes: DataFrame) -> DataFrame:
    """Fit a logistic regression on the score's features and return the current and fitted weights.

    The negated ignition threshold serves as the current intercept. Returns an empty DataFrame unless
    both label classes are present.
    """
    spark = outcomes.sparkSession
    examples, metrics = materialize_with_metrics(
        outcomes.selectExpr(*WEIGHTS, "actual_fire_next_day AS label"),
        examples=F.count("*"),
        fires=F.count_if(F.col("label") == 1),
    )
    if metrics["fires"] in (0, metrics["examples"]):
        return empty(spark, _WEIGHT_SCHEMA)
    current = {**WEIGHTS, "intercept": -IGNITION_THRESHOLD}
    fitted = fit_logistic(examples, list(WEIGHTS), "label")
    weights = F.inline(
        F.arrays_zip(F.lit(list(current)), F.lit(list(current.values())), F.lit(fitted))
    )
    return spark.range(0, 1, 1, 1).select(
        weights.alias("term", "current_weight", "fitted_weight"),
        F.lit(metrics["examples"]).cast("bigint").alias("training_rows"),
    )


def classify_held_out(outcomes: DataFrame, model_path: str) -> DataFrame:
    """Train on all but the last week, save the model, and predict `probability` for the held-out week.

    Overwrites any model at `model_path`. If the training set is empty, no model is saved and the probability is 0.5.
    """
    train_df, test_df = _train_test_split(outcomes)
    if train_df.isEmpty():
        return test_df.withColumn("probability", F.lit(0.5))
    train_classifier(train_df).write().overwrite().save(model_path)
    return classify(test_df, model_path)


def train_classifier(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression for `actual_fire_next_day` on scored cells from `with_activity_history`."""
    estimator = LogisticRegression(
        labelCol="actual_fire_next_day",
        family="binomial",
        regParam=L2_PENALTY,
        tol=1e-4,
    )
    return estimator.fit(_with_features(examples))


def classify(cells: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's next-day fire `probability` to scored cells from `with_activity_history`."""
    predictions = LogisticRegressionModel.load(model_path).transform(
        _with_features(cells)
    )
    return predictions.select(
        *cells.columns, vector_to_array(F.col("probability"))[1].alias("probability")
    )


def forecast_held_out_counts(outcomes: DataFrame) -> DataFrame:
    """Train on all but the last week and predict the held-out week's next hotspot counts as `forecast_count`."""
    train_df, test_df = _train_test_split(outcomes)
    return estimate_amount(
        train_df, test_df, ACTIVITY_FEATURES, "next_hotspot_count", "forecast_count"
    )


def with_activity_history(cells: DataFrame) -> DataFrame:
    """Add the history columns required by `ACTIVITY_FEATURES`, using no data after each row's date."""
    cell_window = Window.partitionBy("cell_id").orderBy("date")
    return with_rolling_features(cells).withColumn(
        "active_days", F.row_number().over(cell_window)
    )


def _train_test_split(outcomes: DataFrame) -> tuple[DataFrame, DataFrame]:
    examples = materialize(with_activity_history(outcomes))
    is_test = is_held_out(examples)
    return examples.filter(~is_test), examples.filter(is_test)


def _with_features(cells: DataFrame) -> DataFrame:
    return cells.withColumn(
        "features", assemble_features(ACTIVITY_FEATURES + WEATHER_FEATURES)
    )
