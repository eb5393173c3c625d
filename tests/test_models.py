"""Evaluate the models against holdout data and simple baselines."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from embergrid.models.examples import NotConvergedError
from embergrid.models.logistic import fit_logistic
from embergrid.models.regimes import assign_cell_regimes
from embergrid.operators.scoring import WEIGHTS
from embergrid.plans.season import FireSeason
from embergrid.queries import learning
from tests import awkward_tables
from tests.support import (
    assert_same_rows,
    expected_rows,
    create_df,
    make_hotspot,
    write_landing_tables,
)

KEY_COLUMNS = ["date", "cell_id"]


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.DataFrame(expected_rows(data_dir, name))


def in_last_week(pdf: pd.DataFrame) -> pd.Series:
    return pdf.date >= sorted(set(pdf.date))[-7]


def auc(scores: pd.Series, labels: pd.Series) -> float:
    n_positive = labels.sum()
    return (scores.rank()[labels == 1].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (len(labels) - n_positive)
    )


def log_loss(features: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    return np.mean(np.logaddexp(0, features @ weights) - labels * (features @ weights))


def min_log_loss(features: np.ndarray, labels: np.ndarray) -> float:
    """Return the minimum log loss found by Newton's method with a line search."""
    weights = np.zeros(features.shape[1])
    for _ in range(40):
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        step = np.linalg.lstsq(
            features.T * (probs * (1 - probs)) @ features, features.T @ (labels - probs)
        )[0]
        weights = min(
            (weights + step / 2**n_halvings for n_halvings in range(12)),
            key=lambda w: log_loss(features, labels, w),
        )
    return log_loss(features, labels, weights)


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_fitted_weights_minimize_log_loss(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    fitted = learning.score_weights_fit(spark, input_dir).toPandas().set_index("term")
    examples = (
        table(input_dir, "fire_points")
        .merge(
            table(input_dir, "predict_next_day")[
                [*KEY_COLUMNS, "temp_max", "wind_speed_max"]
            ]
        )
        .merge(
            table(input_dir, "prediction_outcomes")[
                [*KEY_COLUMNS, "actual_fire_next_day"]
            ]
        )
        .assign(intercept=1)
    )
    assert fitted.current_weight.to_dict() == {**WEIGHTS, "intercept": -15}
    assert set(fitted.training_rows) == {len(examples)}
    features = examples[fitted.index].to_numpy(float)
    labels = examples.actual_fire_next_day.to_numpy()
    assert (
        log_loss(features, labels, fitted.fitted_weight.to_numpy())
        < min_log_loss(features, labels) + 0.001
    )


def test_fit_logistic_converges_with_extreme_outlier(spark):
    rng = np.random.default_rng(0)
    counts = rng.geometric(0.3, 2000).astype(float)
    labels = (rng.random(2000) < 1 / (1 + np.exp(2 - 0.6 * counts))).astype(int)
    rows = [
        (count, count, 0.0, label) for count, label in zip([*counts, 1e9], [*labels, 1])
    ]
    train_df = create_df(
        spark, rows, "count double, twin double, constant double, label int"
    )
    count_weight, duplicate_weight, _, intercept = fit_logistic(
        train_df, ["count", "twin", "constant"], "label"
    )
    features = np.stack([counts, np.ones(2000)], axis=1)
    assert (
        log_loss(
            features, labels, np.array([count_weight + duplicate_weight, intercept])
        )
        < min_log_loss(features, labels) + 1e-6
    )


@pytest.mark.parametrize("seed, hotspots", [(0, 1e4), (1, 1e9)])
def test_fit_logistic_converges_with_high_leverage_outliers(spark, seed, hotspots):
    rng = np.random.default_rng(seed)
    counts = rng.geometric(0.1, 2000)
    inliers = np.stack(
        [counts, rng.binomial(counts, 0.1), rng.binomial(counts, 0.8)], axis=1
    )
    inlier_labels = rng.random(2000) < 1 / (1 + np.exp(1 - inliers @ [0.3, -1, 0]))
    outliers = (
        hotspots
        * rng.uniform(0.2, 1, (20, 1))
        * rng.uniform([1, 0.4, 0.7], [1, 0.5, 0.9], (20, 3))
    )
    features = np.c_[np.r_[inliers, outliers], np.ones(2020)]
    labels = np.r_[inlier_labels, np.ones(20)]
    rows = np.c_[features[:, :3], labels].tolist()
    train_df = create_df(
        spark, rows, "count double, high double, sure double, label double"
    )
    weights = np.array(fit_logistic(train_df, ["count", "high", "sure"], "label"))
    scaled = features / features.max(axis=0)
    assert log_loss(features, labels, weights) < min_log_loss(scaled, labels) + 1e-6


def test_separable_examples_get_finite_weights(spark):
    weights = np.array(
        fit_logistic(
            create_df(spark, [(1, 0), (2, 0), (3, 1)], "x double, label int"),
            ["x"],
            "label",
        )
    )
    assert (
        log_loss(np.array([[1, 1], [2, 1], [3, 1]]), np.array([0, 0, 1]), weights)
        < 1e-6
    )


def test_fit_raises_when_iteration_limit_is_reached(spark, small_dir):
    with pytest.raises(NotConvergedError, match="for x"):
        fit_logistic(
            create_df(spark, [(1, 0), (2, 0), (3, 1)], "x double, label int"),
            ["x"],
            "label",
            most_steps=1,
        )
    with pytest.raises(NotConvergedError):
        assign_cell_regimes(FireSeason.load(spark, small_dir).daily, most_steps=1)


def test_retraining_classifier_overwrites_saved_model(
    spark, small_dir, awkward_dir, tmp_path
):
    intercepts = set()
    for input_dir in (small_dir, awkward_dir):
        assert not learning.fire_next_day_classifier(
            spark, input_dir, str(tmp_path / "model")
        ).isEmpty()
        intercepts.add(LogisticRegressionModel.load(str(tmp_path / "model")).intercept)
    assert len(intercepts) == 2


def test_classifier_outperforms_base_rate_and_heuristic_score(
    spark, data_dir, tmp_path
):
    predictions = learning.fire_next_day_classifier(
        spark, data_dir, str(tmp_path / "model")
    ).toPandas()
    outcomes = table(data_dir, "prediction_outcomes")
    shared_cols = [*KEY_COLUMNS, "score", "actual_fire_next_day"]
    assert_same_rows(
        predictions[shared_cols].values.tolist(),
        outcomes[in_last_week(outcomes)][shared_cols].values.tolist(),
    )
    labels = predictions.actual_fire_next_day
    base_rate = outcomes[~in_last_week(outcomes)].actual_fire_next_day.mean()
    assert predictions.probability.between(0, 1).all()
    assert ((predictions.probability - labels) ** 2).mean() < (
        (base_rate - labels) ** 2
    ).mean()
    assert auc(predictions.probability, labels) > auc(predictions.score, labels)
    assert LogisticRegressionModel.load(str(tmp_path / "model")).numClasses == 2


def test_count_forecast_outperforms_persistence_and_constant_baselines(spark, data_dir):
    predictions = learning.next_day_count_forecast(spark, data_dir).toPandas()
    outcomes = table(data_dir, "prediction_outcomes")
    shared_cols = [*KEY_COLUMNS, "next_hotspot_count"]
    assert_same_rows(
        predictions[shared_cols].values.tolist(),
        outcomes[in_last_week(outcomes)][shared_cols].values.tolist(),
    )
    log_actual = np.log1p(predictions.next_hotspot_count)
    errors = [
        ((np.log1p(forecast) - log_actual) ** 2).mean()
        for forecast in (predictions.forecast_count, predictions.hotspot_count)
    ]
    assert (predictions.forecast_count >= 0).all() and errors[0] < min(
        errors[1], log_actual.var(ddof=0)
    )


def test_frp_imputation_outperforms_median_baseline_by_25_percent(spark, data_dir):
    imputed = learning.frp_imputation(spark, data_dir).toPandas()
    valid_rows = [
        row for row in expected_rows(data_dir, "parsed_feed") if row["reason"] is None
    ]
    feed = pd.DataFrame(
        {**row["typed"], "lacks": row["lacks_frp"]} for row in valid_rows
    )
    holdout = imputed.dropna(subset="measured_frp")
    assert len(imputed) == (feed.lacks | in_last_week(feed)).sum()
    assert len(holdout) == (~feed.lacks & in_last_week(feed)).sum()
    log_actual = np.log1p(holdout.measured_frp.clip(lower=0))
    assert (imputed.estimated_frp >= 0).all()
    assert (np.log1p(holdout.estimated_frp) - log_actual).abs().mean() < 0.75 * (
        log_actual - log_actual.median()
    ).abs().mean()


def test_regime_clustering_converges(spark, data_dir):
    cells = learning.cell_regime_clusters(spark, data_dir).toPandas()
    hotspots_by_cell = table(data_dir, "hotspot_cells").groupby("cell_id")
    cell_stats = hotspots_by_cell.agg(
        days=("date", "nunique"), count=("frp", "size"), frp=("frp", "mean")
    )
    expected = [
        (cell, days, count / days, frp)
        for cell, days, count, frp in cell_stats.itertuples()
    ]
    assert_same_rows(cells.drop(columns="regime").itertuples(index=False), expected)
    features = np.log(
        np.stack(
            [
                cells.active_days,
                cells.hotspots_per_day,
                1 + cells.avg_frp.clip(lower=0),
            ],
            axis=1,
        )
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(cells.regime) == set(range(5))
    centroids = np.stack(
        [features[cells.regime == regime].mean(axis=0) for regime in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == cells.regime).mean() >= 0.99
    assert (
        distances[np.arange(len(cells)), cells.regime].sum() < (features**2).sum() / 2
    )


def test_holdout_frp_does_not_leak_into_training(spark, awkward_dir, tmp_path):
    rows = awkward_tables.tables()["hotspots"]
    modified_rows = [
        {**row, "frp": "999"} if row["acq_date"] == "2024-10-20" else row
        for row in rows
    ]
    before_df = learning.frp_imputation(spark, awkward_dir)
    after_df = learning.frp_imputation(
        spark, write_landing_tables(tmp_path, hotspots=modified_rows)
    )
    assert_same_rows(after_df.drop("measured_frp"), before_df.drop("measured_frp"))


def test_future_hotspots_do_not_leak_into_count_forecast(spark, awkward_dir, tmp_path):
    extended_rows = (
        awkward_tables.tables()["hotspots"]
        + [make_hotspot(acq_date="2024-10-20")] * 500
    )
    input_dirs = (awkward_dir, write_landing_tables(tmp_path, hotspots=extended_rows))
    forecasts = [
        learning.next_day_count_forecast(spark, input_dir) for input_dir in input_dirs
    ]
    assert_same_rows(
        *[
            df.where("date < '2024-10-20'").drop("next_hotspot_count")
            for df in forecasts
        ]
    )


@pytest.mark.parametrize("days", [1, 3, 12])
def test_models_handle_single_always_active_cell(spark, tmp_path, days):
    input_dir = write_landing_tables(
        tmp_path,
        hotspots=[
            make_hotspot(acq_date=date(2024, 10, 1) + timedelta(day))
            for day in range(days)
        ],
    )
    n_holdout = min(days - 1, 7)
    assert learning.score_weights_fit(spark, input_dir).isEmpty()
    assert (
        learning.fire_next_day_classifier(spark, input_dir)
        .where("probability BETWEEN 0 AND 1")
        .count()
        == n_holdout
    )
    assert (
        learning.next_day_count_forecast(spark, input_dir)
        .where("forecast_count BETWEEN 0 AND 1.01")
        .count()
        == n_holdout
    )
    assert learning.frp_imputation(spark, input_dir).where(
        "estimated_frp BETWEEN 0 AND 10.1"
    ).count() == min(days, 7)
    assert [
        row.regime for row in learning.cell_regime_clusters(spark, input_dir).collect()
    ] == [0]
