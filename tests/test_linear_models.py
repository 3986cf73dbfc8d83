"""Test that linear models converge to the optimum of their objective, using NumPy reference implementations."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from foldwright import Preprocessor, TabularPipeline, build_model
from foldwright.jobs import models
from foldwright.jobs.tables import (
    DWELLING_FEATURES,
    SPECIMEN_FEATURES,
    SUBSCRIBER_CATEGORICAL_COLUMNS,
    SUBSCRIBER_NUMERIC_COLUMNS,
)
from foldwright.models import logistic
from tests.support import (
    fit_pipeline_on_matrix,
    frame,
    r2,
    solve_ridge,
    load_sample_table,
    impute_and_standardize,
)


@pytest.fixture(scope="module")
def prices(data_dir):
    train_pdf = load_sample_table(data_dir, "dwellings").dropna(subset="target")
    return (
        impute_and_standardize(train_pdf[DWELLING_FEATURES])[0],
        train_pdf.target.to_numpy(),
    )


@pytest.fixture(scope="module")
def stays(data_dir):
    train_pdf = load_sample_table(data_dir, "subscribers").dropna(subset="target")
    return (
        impute_and_standardize(train_pdf[SUBSCRIBER_NUMERIC_COLUMNS])[0],
        (train_pdf.target == "stay").to_numpy(),
    )


def solve_logistic_regression(x, y, cost):
    """Fit by iteratively reweighted least squares and return the intercept followed by the weights."""
    design = np.column_stack([np.ones(len(x)), x])
    solution = np.zeros(x.shape[1] + 1)
    penalty = np.diag([0, *[1 / cost] * x.shape[1]])
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ solution))
        solution -= np.linalg.solve(
            design.T * p * (1 - p) @ design + penalty,
            design.T @ (p - y) + penalty @ solution,
        )
    return solution


def test_least_squares(spark, data_dir, prices):
    fitted = models.linear_regression_fit(spark, data_dir).toPandas()
    assert list(fitted.term) == ["intercept", *DWELLING_FEATURES] and set(
        fitted.n_rows
    ) == {len(prices[1])}
    np.testing.assert_allclose(
        fitted.coefficient, solve_ridge(*prices, alpha=0), atol=1e-10
    )


def test_duplicate_features_get_equal_weights(spark):
    x = np.arange(10.0)
    fitted = fit_pipeline_on_matrix(
        spark, np.column_stack([x, x, np.ones(10)]), 4 * x + 1, "linear_regression"
    )
    np.testing.assert_allclose(
        [*fitted.model.weights[0], *fitted.model.intercepts], [2, 2, 0, 1], atol=1e-9
    )


def test_ridge(spark, data_dir, prices):
    for alpha, fitted in models.ridge_fit(spark, data_dir).toPandas().groupby("alpha"):
        np.testing.assert_allclose(
            fitted.coefficient, solve_ridge(*prices, alpha), atol=1e-10
        )


@pytest.mark.parametrize(
    "job, n_settings", [(models.lasso_fit, 4), (models.elasticnet_fit, 9)]
)
def test_lasso_and_elastic_net_satisfy_kkt_conditions(
    spark, data_dir, prices, job, n_settings
):
    (x, y), fitted = prices, job(spark, data_dir).toPandas()
    coefficients_by_params = (
        fitted.assign(l1_ratio=fitted.get("l1_ratio", 1.0))
        .groupby(["alpha", "l1_ratio"])
        .coefficient
    )
    assert len(coefficients_by_params) == n_settings
    for (alpha, l1_ratio), coefficients in coefficients_by_params:
        intercept = coefficients.iloc[0]
        weights = coefficients.to_numpy()[1:]
        neg_gradient = (
            x.T @ (y - intercept - x @ weights) / len(y)
            - alpha * (1 - l1_ratio) * weights
        )
        np.testing.assert_allclose(
            neg_gradient[weights != 0],
            alpha * l1_ratio * np.sign(weights[weights != 0]),
            atol=1e-9,
        )
        assert (
            np.abs(neg_gradient[weights == 0]) <= alpha * l1_ratio
        ).all() and intercept == pytest.approx(y.mean())


def test_binary_logistic_regression(spark, data_dir, stays):
    for cost, fitted in (
        models.logistic_binary_fit(spark, data_dir).toPandas().groupby("c")
    ):
        np.testing.assert_allclose(
            fitted.coefficient, solve_logistic_regression(*stays, cost), atol=1e-8
        )


def test_multinomial_probabilities_satisfy_optimality_conditions(spark, data_dir):
    scored = models.logistic_multiclass_predict(spark, data_dir).toPandas()
    train_pdf = load_sample_table(data_dir, "specimens").dropna(subset="target")
    [x] = impute_and_standardize(train_pdf[SPECIMEN_FEATURES])
    p = (
        scored.pivot(index="row_id", columns="class_label", values="probability")
        .loc[train_pdf.row_id]
        .to_numpy()
    )
    # At the optimum, the weights equal x.T @ residuals and the residuals sum to 0 for each class.
    residuals = np.eye(3)[train_pdf.target.astype(int)] - p
    intercepts = np.log(p) - x @ (x.T @ residuals)
    assert (
        np.ptp(intercepts - intercepts[:, :1], axis=0).max() < 1e-5
        and np.abs(residuals.sum(axis=0)).max() < 1e-5
    )
    assert set(scored.index[scored.is_predicted]) == set(
        scored.groupby("row_id").probability.idxmax()
    )


def test_spark_ml_fallback_matches_newton_solver(spark, monkeypatch):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 2))
    y = x[:, 0] + rng.normal(size=200) > 0.5
    newton_model = fit_pipeline_on_matrix(spark, x, y, "logistic_regression").model
    monkeypatch.setattr(logistic, "MAX_NEWTON_COEFFICIENTS", 2)
    np.testing.assert_allclose(
        fit_pipeline_on_matrix(spark, x, y, "logistic_regression").model.weights,
        newton_model.weights,
        atol=1e-5,
    )


def test_class_weight_is_equivalent_to_oversampling(spark, monkeypatch):
    y = np.arange(200) < 50
    x = np.random.default_rng(0).normal(size=(200, 2)) + y[:, None]
    oversampled = fit_pipeline_on_matrix(
        spark, x.repeat(1 + 2 * y, axis=0), y.repeat(1 + 2 * y), "logistic_regression"
    ).model
    weighted = fit_pipeline_on_matrix(
        spark, x, y, "logistic_regression", class_weight={True: 3}
    ).model
    monkeypatch.setattr(logistic, "MAX_NEWTON_COEFFICIENTS", 2)
    balanced = fit_pipeline_on_matrix(
        spark, x, y, "logistic_regression", class_weight="balanced", C=1.5
    ).model
    for model in (weighted, balanced):
        np.testing.assert_allclose(model.weights, oversampled.weights, atol=1e-5)
        np.testing.assert_allclose(model.intercepts, oversampled.intercepts, atol=1e-5)


@pytest.mark.parametrize("model", ["logistic_regression", "svm"])
def test_fit_rejects_single_class_target(spark, model):
    pipeline = TabularPipeline(
        Preprocessor({"numeric": ["x"]}), build_model(model), "y"
    )
    with pytest.raises(ValueError, match="only one class"):
        pipeline.fit(
            frame(spark, "x double, y string", [(1.0, "a"), (2.0, "a"), (3.0, None)])
        )


def test_linear_svm_objective_is_near_optimal(spark, data_dir, stays):
    (x, y), fitted = stays, models.svm_linear_fit(spark, data_dir).toPandas()

    def objective(coefs):
        return (
            coefs[1:] @ coefs[1:] / 2
            + np.maximum(0, 1 - (2 * y - 1) * (coefs[0] + x @ coefs[1:])).sum()
        )

    best = fitted.coefficient.to_numpy()
    rng = np.random.default_rng(0)
    assert fitted.objective[0] == pytest.approx(objective(best))
    for step_size in np.geomspace(0.1, 1e-4, 5_000):
        best = min(best, best + rng.normal(0, step_size, len(best)), key=objective)
    assert fitted.objective[0] <= 1.001 * objective(best)


def test_ridge_on_auto_interaction_features(spark, data_dir):
    dwellings = (
        load_sample_table(data_dir, "dwellings").set_index("row_id").sort_index()
    )
    interactions = [
        dwellings[a] * dwellings[b] for a, b in combinations(DWELLING_FEATURES[:5], 2)
    ]
    features = pd.concat([dwellings[DWELLING_FEATURES], *interactions], axis=1)
    is_labelled = np.isfinite(dwellings.target)
    x_train, x_all = impute_and_standardize(features[is_labelled], features)
    intercept, *weights = solve_ridge(
        x_train, dwellings.target[is_labelled].to_numpy(), alpha=1
    )
    scored = (
        models.engineered_features_regression(spark, data_dir)
        .toPandas()
        .sort_values("row_id")
    )
    np.testing.assert_allclose(
        scored.prediction, intercept + x_all @ weights, atol=1e-9
    )
    assert list(scored.labelled) == list(is_labelled)


def test_ridge_on_lag_features(spark, data_dir):
    readings = (
        load_sample_table(data_dir, "readings")
        .dropna(subset="meter_id")
        .sort_values(["ts", "reading_id"])
    )
    load_by_meter = readings.groupby("meter_id").load_kw
    rolling_mean = load_by_meter.transform(
        lambda series: series.shift().rolling(7, min_periods=1).mean()
    )
    features = pd.concat(
        [load_by_meter.shift(1), load_by_meter.shift(2), rolling_mean],
        axis=1,
        keys=range(3),
    )
    [x] = impute_and_standardize(features[readings.load_kw.notna()])
    y = readings.load_kw.dropna().to_numpy()
    solution = solve_ridge(x, y, alpha=1)
    fitted = models.lag_features_regression(spark, data_dir).toPandas()
    np.testing.assert_allclose(fitted.coefficient, solution, atol=1e-9)
    assert (fitted.n_rows[0], fitted.r2[0]) == (
        len(y),
        pytest.approx(r2(y, solution[0] + x @ solution[1:])),
    )


def test_saved_churn_model_scores_new_subscribers(spark, data_dir):
    train_pdf = load_sample_table(data_dir, "subscribers").dropna(subset="target")
    new_pdf = load_sample_table(data_dir, "subscribers_new").sort_values("row_id")

    def one_hot_encode(pdf):
        for column in SUBSCRIBER_CATEGORICAL_COLUMNS:
            categories = sorted(train_pdf[column].dropna().unique())
            imputed = np.where(
                pdf[column].isna(), train_pdf[column].mode()[0], pdf[column]
            )
            yield from (
                imputed == category for category in categories[len(categories) == 2 :]
            )

    x_train, x_new = impute_and_standardize(
        train_pdf[SUBSCRIBER_NUMERIC_COLUMNS], new_pdf[SUBSCRIBER_NUMERIC_COLUMNS]
    )
    intercept, *weights = solve_logistic_regression(
        np.column_stack([x_train, *one_hot_encode(train_pdf)]),
        train_pdf.target == "leave",
        cost=1,
    )
    expected = 1 / (
        1
        + np.exp(
            -intercept - np.column_stack([x_new, *one_hot_encode(new_pdf)]) @ weights
        )
    )
    scored = models.score_saved_model(spark, data_dir).toPandas().sort_values("row_id")
    np.testing.assert_allclose(scored.p_leave, expected, atol=1e-8)
    assert list(scored.prediction == "leave") == list(expected > 0.5)
