"""Shared model helpers: feature assembly, date-based train/test splitting and least-squares regression."""

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_DATES = 7

# A small ridge penalty keeps the fit well-defined when features are constant or collinear.
L2_PENALTY = 1e-4

# Cap log-scale predictions so that estimates stay finite for any input.
_MAX_LOG_ESTIMATE = 50.0


class NotConvergedError(RuntimeError):
    """Raised when a model does not converge within the iteration limit."""


def assemble_features(feature_exprs: Iterable[str]) -> Column:
    """Combine the SQL expressions in `feature_exprs` into a feature vector."""
    return array_to_vector(
        F.expr(f"array({', '.join(f'double({expr})' for expr in feature_exprs)})")
    )


def is_held_out(df: DataFrame, num_dates: int = HELD_OUT_DATES) -> Column:
    """Return whether a row's `date` is among the latest `num_dates` distinct dates in `df`."""
    [(cutoff_date,)] = (
        df.select("date")
        .distinct()
        .orderBy(F.desc("date"))
        .limit(num_dates)
        .agg(F.min("date"))
        .collect()
    )
    return F.col("date") >= cutoff_date


def estimate_amount(
    train_df: DataFrame,
    df: DataFrame,
    feature_exprs: Iterable[str],
    target: str,
    output_col: str,
) -> DataFrame:
    """Fit a regression for `target` on `train_df` and add its predictions to `df` as `output_col`.

    Predictions are finite and non-negative, and are 0 if `train_df` is empty. Targets such as counts and power span
    orders of magnitude, so the model is fitted on ln(1 + target). The normal equation solver takes a single pass
    over the training data.
    """
    if train_df.isEmpty():
        return df.withColumn(output_col, F.lit(0.0))
    features = assemble_features(feature_exprs).alias("features")
    examples = train_df.select(
        features, F.expr(f"ln(1 + greatest({target}, 0)) AS label")
    )
    model = LinearRegression(solver="normal", regParam=L2_PENALTY).fit(examples)
    estimate_expr = (
        f"expm1(least(greatest(prediction, 0), {_MAX_LOG_ESTIMATE}D)) AS {output_col}"
    )
    return model.transform(df.select("*", features)).selectExpr(
        *df.columns, estimate_expr
    )
