"""Test cross-validation, hyperparameter search and end-to-end training runs."""

import json
import math
import threading
import time

import numpy as np
import pytest

from foldwright import FittedPipeline
from foldwright.jobs import tuning
from foldwright.jobs.tables import DWELLING_FEATURES
from foldwright.models.logistic import LogisticRegression
from tests.support import r2, solve_ridge, load_sample_table, impute_and_standardize


def cross_val_predict_ridge(data_dir, alpha, n_folds):
    """Yield the held-out target prices and their ridge predictions for each fold."""
    labelled_df = load_sample_table(data_dir, "dwellings").dropna(subset="target")
    for fold in range(n_folds):
        train = labelled_df[labelled_df.row_id % n_folds != fold]
        test = labelled_df[labelled_df.row_id % n_folds == fold]
        x_train, x_test = impute_and_standardize(
            train[DWELLING_FEATURES], test[DWELLING_FEATURES]
        )
        intercept, *weights = solve_ridge(x_train, train.target.to_numpy(), alpha)
        yield test.target, intercept + x_test @ weights


def quadratic_objective(trial):
    return (trial.suggest_float("x", -1, 1) - 0.3) ** 2


@pytest.fixture
def separable(spark):
    return spark.range(60).selectExpr("id", "double(id) AS x", "id >= 30 AS y")


def test_ridge_grid_search_scores_on_held_out_folds(spark, data_dir, tmp_path):
    scores = tuning.grid_search_ridge(spark, data_dir, str(tmp_path)).toPandas()
    for alpha, fold_scores in scores.groupby("alpha"):
        np.testing.assert_allclose(
            fold_scores.r2,
            [r2(*pair) for pair in cross_val_predict_ridge(data_dir, alpha, 5)],
            rtol=1e-10,
        )
    assert list(scores.is_best) == list(scores.cv_score == scores.cv_score.max())
    assert (
        FittedPipeline.load(str(tmp_path / "best_pipeline")).preprocessor.feature_names
        == DWELLING_FEATURES
    )


def test_custom_objective_search_continues_after_failed_trials(spark, data_dir):
    with pytest.warns(UserWarning, match="not regression"):
        trials = tuning.search_custom_objective(spark, data_dir).toPandas()
    assert (
        list(trials.state == "failed") == list(trials.model == "logistic_regression")
        and len(trials) == 50
    )
    assert list(trials.trial[trials.is_best]) == [trials.score.idxmin()]
    fold_mses = [
        np.mean((y_true - y_pred) ** 2)
        for y_true, y_pred in cross_val_predict_ridge(data_dir, trials.alpha[0], 3)
    ]
    assert trials.score[0] == pytest.approx(np.mean(fold_mses), rel=1e-10)


def test_tree_tuning_study_resumes_across_sessions(spark, data_dir):
    trials = tuning.tuning_study_resume(spark, data_dir).toPandas()
    assert list(trials.session) == [1] * 10 + [2] * 10 and list(
        trials.best_so_far
    ) == list(trials.cv_score.cummax())
    assert (
        trials.groupby(["max_depth", "min_samples_split"]).cv_score.nunique().max() == 1
    )
    assert trials.cv_score[trials.is_best].item() >= 0.82
