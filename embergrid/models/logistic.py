"""Unregularised logistic regression for feature values that span many orders of magnitude.

Spark ML's `LogisticRegression` scales each feature by its standard deviation. When one cell has millions of
hotspots, this compresses all other values and the solver stops far from the optimum. The binomial generalised linear
model is scale-invariant but always takes full steps, so the weights diverge once a step misclassifies such a cell.
This module computes Newton steps with Spark ML's weighted least squares and uses a line search to avoid overshooting.
"""

import math
from itertools import combinations

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embergrid.models.examples import NotConvergedError, assemble_features

MAX_ITERATIONS = 60

# With extreme feature values, improvement drops below this long before convergence, so it alone doesn't stop the fit.
_MIN_IMPROVEMENT = 1e-10
# Loss differences within this tolerance are rounding error.
_LOSS_TOLERANCE = 1e-13
# Variance floor that keeps an example's working residual finite, however confident the prediction.
_MIN_VARIANCE = 1e-30
# The fit has converged when the residuals, weighted by each feature, sum to zero within this relative tolerance.
_GRADIENT_TOLERANCE = 1e-3


def fit_logistic(
    examples: DataFrame,
    feature_cols: list[str],
    label_col: str,
    most_steps: int = MAX_ITERATIONS,
) -> list[float]:
    """Minimize log loss on the 0/1 `label_col` and return the weights of `feature_cols`, followed by the intercept.

    A feature that is constant or duplicates an earlier one gets weight 0. Each iteration takes at least two passes
    over `examples`, which should be materialized. Raises `NotConvergedError` if the fit does not converge within
    `most_steps` iterations.
    """
    selected_cols = _select_informative_inputs(examples, feature_cols)
    train_df = examples.select(*selected_cols, F.col(label_col).alias("label"))
    weights, loss = dict.fromkeys([*selected_cols, "1"], 0.0), math.log(2)
    for steps_left in reversed(range(most_steps)):
        step = _compute_newton_step(_with_residuals(train_df, weights), selected_cols)
        previous_loss = loss
        step_size, loss = _line_search(train_df, weights, step)
        weights = {
            name: weight + step_size * step[name] for name, weight in weights.items()
        }
        if steps_left and previous_loss - loss > _MIN_IMPROVEMENT:
            continue
        if not _find_unconverged_inputs(
            _with_residuals(train_df, weights), selected_cols
        ):
            return [weights.get(name, 0.0) for name in [*feature_cols, "1"]]
    raise NotConvergedError(
        f"The fit has not converged for {', '.join(_find_unconverged_inputs(_with_residuals(train_df, weights), selected_cols))}"
    )


def _select_informative_inputs(
    examples: DataFrame, feature_cols: list[str]
) -> list[str]:
    checks = [(name, f"min({name}) = max({name})") for name in feature_cols]
    checks += [
        (later, f"bool_and({earlier} = {later})")
        for earlier, later in combinations(feature_cols, 2)
    ]
    [results] = examples.selectExpr(*(check for _, check in checks)).collect()
    redundant = {
        name for (name, _), is_redundant in zip(checks, results) if is_redundant
    }
    return [name for name in feature_cols if name not in redundant]


def _margin(weights: dict[str, float]) -> str:
    """Return a SQL expression for the log odds of an example's true label under `weights`."""
    return f"(2 * label - 1) * ({' + '.join(f'{weight!r}D * {name}' for name, weight in weights.items())})"


def _with_residuals(df: DataFrame, weights: dict[str, float]) -> DataFrame:
    return df.selectExpr(
        "*", f"(2 * label - 1) / (1 + exp({_margin(weights)})) AS error"
    )


def _compute_newton_step(
    residuals: DataFrame, feature_cols: list[str]
) -> dict[str, float]:
    """Compute the weight update that would cancel the residuals under a linear approximation of the probabilities."""
    variance = F.expr(f"greatest(abs(error) * (1 - abs(error)), {_MIN_VARIANCE}D)")
    weighted_examples = residuals.select(
        assemble_features(feature_cols or ["1"]).alias("features"),
        (F.col("error") / variance).alias("label"),
        variance.alias("weight"),
    )
    model = GeneralizedLinearRegression(family="gaussian", weightCol="weight").fit(
        weighted_examples
    )
    return {
        **dict(zip(feature_cols, model.coefficients.tolist())),
        "1": model.intercept,
    }


def _line_search(
    df: DataFrame, weights: dict[str, float], step: dict[str, float]
) -> tuple[float, float]:
    """Return the step size (1, 1/2, 1/4, ...) that minimizes mean log loss along `step`, and that loss."""
    margin_df = df.selectExpr(
        f"{_margin(weights)} AS margin", f"{_margin(step)} AS change"
    )
    for base_exponent in range(0, 60, 5):
        step_sizes = [0.5 ** (base_exponent + offset) for offset in range(6)]
        margins = [f"(margin + {step_size}D * change)" for step_size in step_sizes]
        [losses] = margin_df.selectExpr(
            *(
                f"avg(greatest(-{margin}, 0) + log1p(exp(-abs({margin}))))"
                for margin in margins
            )
        ).collect()
        step_size, loss = next(
            trial
            for trial in zip(step_sizes, losses)
            if trial[1] <= min(losses) + _LOSS_TOLERANCE
        )
        if step_size > step_sizes[-1]:
            break
    return step_size, loss


def _find_unconverged_inputs(
    residuals: DataFrame, feature_cols: list[str]
) -> list[str]:
    """Return the features, including the intercept, for which neither the gradient nor the residual is near zero."""
    convergence_checks = [
        f"abs(sum(error * {name})) <= {_GRADIENT_TOLERANCE} * sum(abs(error * {name})) "
        f"OR avg(abs(error * sign({name}))) <= {_GRADIENT_TOLERANCE**2}"
        for name in [*feature_cols, "1"]
    ]
    [results] = residuals.selectExpr(*convergence_checks).collect()
    return [
        name
        for name, converged in zip([*feature_cols, "the intercept"], results)
        if not converged
    ]
