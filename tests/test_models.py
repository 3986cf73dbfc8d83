"""Tests for the model registry, pipeline persistence, and model quality on held-out sample data."""

import math
from functools import cache

import numpy as np
import pytest

from foldwright import (
    FittedPipeline,
    Preprocessor,
    TabularPipeline,
    available_models,
    build_model,
    default_param_grid,
)
from foldwright.jobs import models
from foldwright.models.neural import Network
from foldwright.models.registry import MODELS, model_metadata
from foldwright.models.training_set import LabelledRows, build_shared_rows
from foldwright.plans.row_blocks import AggregationPass, single_pass
from tests.support import (
    assert_same_rows,
    f1_macro,
    frame,
    r2,
    collect_sorted_rows,
    load_sample_table,
)


@cache
def scored_once(job, spark, data_dir):
    return job(spark, data_dir)


def test_models_are_listed_by_task():
    assert available_models("time_series") == ["arima", "prophet"]
    assert (
        len(available_models("classification")),
        len(available_models("regression")),
    ) == (10, 12)
    assert default_param_grid("naive_bayes") is None
    assert model_metadata() == MODELS and list(model_metadata(task="time_series")) == [
        "arima",
        "prophet",
    ]


@pytest.mark.parametrize(
    "name, task, settings, message",
    [
        ("oracle", "regression", {}, "Unknown model"),
        ("ridge", "ranking", {}, "Unknown task"),
        ("ridge", "classification", {}, "serves regression"),
        ("ridge", "regression", {"depth": 3}, "no settings"),
        ("svm", "regression", {"C": 0}, "positive"),
        ("xgboost", "regression", {}, "Unknown model"),
        ("gradient_boosting", "regression", {"max_depth": None}, "max_leaf_nodes"),
        ("random_forest", "regression", {"max_bins": 300}, "max_bins"),
        ("logistic_regression", "classification", {"class_weight": "even"}, "balanced"),
    ],
)
def test_build_model_rejects_invalid_arguments(name, task, settings, message):
    with pytest.raises(ValueError, match=message):
        build_model(name, task, **settings)


@pytest.mark.parametrize("classifies", [True, False])
def test_network_gradient_matches_finite_differences(classifies):
    rng = np.random.default_rng(0)
    network = Network([3, 4, 2 if classifies else 1], classifies)
    x = rng.normal(size=(8, 3))
    y = rng.integers(0, 2, 8).astype(float)
    weights = network.initial_weights(0)
    loss, gradient = network.gradient(weights, x, y, alpha=0)
    numerical_gradient = [
        (network.gradient(weights + delta, x, y, alpha=0)[0] - loss) / 8e-7
        for delta in 1e-7 * np.eye(len(weights))
    ]
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-5)


@pytest.mark.parametrize(
    "name, settings",
    [
        ("naive_bayes", {}),
        ("extra_trees", {"n_estimators": 3}),
        ("svm", {}),
        ("mlp", {"hidden_units": (16,)}),
    ],
)
def test_reloaded_pipeline_predicts_same_string_labels(spark, tmp_path, name, settings):
    df = spark.range(60).selectExpr(
        "nullif(id, 7) AS x",
        "CASE WHEN id < 30 THEN 'low' WHEN id > 30 THEN 'high' END AS y",
    )
    fitted = TabularPipeline(
        Preprocessor({"numeric": ["x"]}), build_model(name, **settings), "y"
    ).fit(df)
    fitted.save(str(tmp_path / "model"))
    scored = FittedPipeline.load(str(tmp_path / "model")).transform(df)
    assert collect_sorted_rows(scored) == collect_sorted_rows(fitted.transform(df))
    assert scored.where("prediction = y").count() >= 55


@pytest.mark.parametrize("name", ["svm", "mlp"])
def test_fits_quadratic_despite_invalid_and_duplicate_rows(spark, name):
    x = np.random.default_rng(0).uniform(-2, 2, 500)
    dirty_rows = [
        (None, 1.0),
        (math.nan, 1.0),
        (math.inf, 1.0),
        (0.0, None),
        (0.0, math.inf),
        *[(1.0, 1.0)] * 200,
    ]
    pipeline = TabularPipeline(
        Preprocessor({"numeric": ["x"]}), build_model(name, "regression"), "y"
    )
    fitted = pipeline.fit(
        frame(spark, "x double, y double", [*zip(x[:400], x[:400] ** 2), *dirty_rows])
    )
    held_out = fitted.transform(frame(spark, "x double", zip(x[400:]))).toPandas()
    assert r2(held_out.x**2, held_out.prediction) > 0.98


def test_mlp_training_is_independent_of_arrow_batch_size(spark):
    df = spark.range(3_000).selectExpr("id", "sin(id) AS x", "sin(id) * sin(id) AS y")
    estimator = build_model(
        "mlp", "regression", batch_size=20, steps_between_averaging=25, max_iter=3
    )
    pipeline = TabularPipeline(Preprocessor({"numeric": ["x"]}), estimator, "y", "id")
    baseline = pipeline.fit(df)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    try:
        np.testing.assert_array_equal(
            pipeline.fit(df).model.weights, baseline.model.weights
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    scored = baseline.transform(df).toPandas()
    assert r2(scored.y, scored.prediction) > 0.7


def test_per_fold_features_are_derived_from_one_shared_vector(spark):
    df = spark.range(90).selectExpr(
        "id",
        "id % 3 AS fold",
        "double(id) AS y",
        "nullif(id * id % 17, 4) AS number",
        "if(id % 3 = 0, id, NULL) AS in_one_fold",
        "CASE WHEN id = 4 THEN 'rare' WHEN id % 7 > 0 THEN string(id % 2) END AS few",
        "nullif(string(id % 24), '5') AS many",
        "date_add(DATE'2024-01-01', int(id)) AS day",
        "if(id = 8, NULL, concat('w', id % 6, ' w', id % 5, ' often')) AS note",
    )
    columns = {
        "numeric": ["number", "in_one_fold"],
        "categorical_low": ["few"],
        "categorical_high": ["many"],
    }
    estimator = Preprocessor(
        columns | {"datetime": ["day"], "text": ["note"]},
        include_text=True,
        text_max_features=4,
    )
    with LabelledRows(
        df, estimator.input_columns, "y", "regression", "id", "fold"
    ) as labelled:
        fold_models = estimator.fit_folds(labelled.rows, "_fold", range(3))
        training_sets = [
            labelled.training_set(preprocessor, fold)
            for fold, preprocessor in fold_models.items()
        ]
        shared = build_shared_rows(training_sets)
        assert (
            len(shared.frame.first().vector)
            <= max(data.n_features for data in training_sets) + 1
        )
        for data, actual in zip(
            training_sets,
            single_pass(
                shared, AggregationPass(lambda block: [*zip(block.y, block.x.tolist())])
            ),
        ):
            assert_same_rows(
                actual, collect_sorted_rows(data.frame, "label", "features")
            )


@pytest.mark.parametrize(
    "job", [models.random_forest_regress, models.adaboost_classify, models.mlp_classify]
)
def test_model_jobs_are_deterministic(spark, data_dir, job):
    assert collect_sorted_rows(job(spark, data_dir)) == collect_sorted_rows(
        scored_once(job, spark, data_dir)
    )


def test_decimal_labels_keep_their_type_after_reload(spark, tmp_path):
    df = spark.range(20).selectExpr(
        "id", "id div 10 AS x", "CAST(id div 10 AS DECIMAL(3, 1)) AS y"
    )
    pipeline = TabularPipeline(
        Preprocessor({"numeric": ["x"]}), build_model("naive_bayes"), "y", "id"
    )
    pipeline.fit(df).save(str(tmp_path / "model"))
    scored = FittedPipeline.load(str(tmp_path / "model")).transform(df)
    assert collect_sorted_rows(scored, "id", "prediction") == collect_sorted_rows(
        df, "id", "y"
    )


@pytest.mark.parametrize(
    "job, table, least",
    [
        (models.decision_tree_classify, "subscribers", 0.63),
        (models.random_forest_classify, "subscribers", 0.68),
        (models.text_classification, "subscribers", 0.84),
        (models.extra_trees_classify, "specimens", 0.85),
        (models.gradient_boosting_classify, "specimens", 0.83),
        (models.adaboost_classify, "specimens", 0.74),
        (models.svm_rbf_classify, "specimens", 0.86),
        (models.mlp_classify, "specimens", 0.84),
        (models.decision_tree_regress, "dwellings", 0.42),
        (models.random_forest_regress, "dwellings", 0.68),
        (models.extra_trees_regress, "dwellings", 0.68),
        (models.gradient_boosting_regress, "dwellings", 0.74),
        (models.adaboost_regress, "dwellings", 0.62),
        (models.svm_regress, "dwellings", 0.68),
        (models.mlp_regress, "dwellings", 0.74),
    ],
)
def test_held_out_quality(spark, data_dir, job, table, least):
    labels = load_sample_table(data_dir, table)[["row_id", "target"]]
    scored = scored_once(job, spark, data_dir).toPandas().merge(labels, validate="1:1")
    test = scored[scored.split == "test"]
    train = scored[scored.split == "train"]
    assert len(scored) == len(labels) and scored.prediction.notna().all()
    assert (
        len(test)
        == math.ceil(labels.target.count() / 5)
        == labels.target.count() - len(train)
    )
    assert (r2 if table == "dwellings" else f1_macro)(
        test.target, test.prediction
    ) >= least
    if "leaf_id" in scored:
        observed = (
            train.target if table == "dwellings" else train.target == train.prediction
        )
        np.testing.assert_allclose(
            observed.groupby(train.leaf_id).transform("mean"),
            train.get("probability", train.prediction),
        )


def test_baselines_report_all_metrics_for_their_task(spark, data_dir):
    metrics = (
        models.holdout_evaluation(spark, data_dir)
        .toPandas()
        .set_index(["table_name", "metric"])
        .value
    )
    assert metrics.groupby("table_name").size().to_dict() == {
        "dwellings": 5,
        "specimens": 6,
        "subscribers": 6,
    }
    assert (
        min(metrics["subscribers", "roc_auc"], metrics["specimens", "roc_auc_ovr"])
        > 0.85
    )
    assert metrics["dwellings", "r2"] > 0.65
