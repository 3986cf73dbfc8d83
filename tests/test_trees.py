"""Test decision trees, forests and boosting against brute-force reference implementations on small datasets."""

import math

import numpy as np
import pytest

from foldwright import FittedPipeline, Preprocessor, TabularPipeline, build_model
from foldwright.models import training_set
from foldwright.models.training_set import LabelledRows
from foldwright.models.trees import growth, nodes, spread
from foldwright.models.trees.splits import Binning
from tests.support import (
    fit_pipeline_on_matrix,
    create_df_from_matrix,
    r2,
    collect_sorted_rows,
)

RNG = np.random.default_rng(0)
# Cardinality is low enough that every distinct value is a candidate threshold; the last feature is constant.
X = np.column_stack([RNG.integers(0, 30, (400, 3)), np.zeros(400)]).astype(float)
REGRESSION_TARGETS = (
    np.sin(X[:, 0] / 5) + X[:, 1] * X[:, 2] / 400 + RNG.normal(0, 0.1, 400)
)
CLASS_LABELS = np.digitize(REGRESSION_TARGETS, [0.2, 1.0])


def predict(fitted, x=X):
    return getattr(fitted, "model", fitted).predictor()(x)


def predict_with_greedy_tree(x, targets, weights, depth):
    """Return each row's weighted leaf mean of ``targets[row, output]``, using an exhaustive split search."""

    def weighted_sse(mask):
        return weights[mask] @ (
            (targets[mask] - np.average(targets[mask], 0, weights[mask])) ** 2
        ).sum(axis=1)

    means = np.tile(np.average(targets, 0, weights), (len(x), 1))
    candidate_splits = [
        column <= value for column in x.T for value in np.unique(column)[:-1]
    ]
    if depth and candidate_splits:
        left_mask = min(
            candidate_splits, key=lambda mask: weighted_sse(mask) + weighted_sse(~mask)
        )
        for mask in (left_mask, ~left_mask):
            means[mask] = predict_with_greedy_tree(
                x[mask], targets[mask], weights[mask], depth - 1
            )
    return means


@pytest.mark.parametrize("offset", [0, 1e9])
def test_regression_tree_selects_best_split_at_every_node(spark, offset):
    expected = predict_with_greedy_tree(
        X, REGRESSION_TARGETS[:, None], np.ones(400), depth=4
    )
    actual = predict(
        fit_pipeline_on_matrix(
            spark, X, REGRESSION_TARGETS + offset, "decision_tree", max_depth=4
        )
    )
    np.testing.assert_allclose(actual - offset, expected, atol=1e-12 + 1e-15 * offset)


def test_tree_without_max_depth_fits_training_data_exactly(spark):
    _, unique_indices = np.unique(X, axis=0, return_index=True)
    fitted = fit_pipeline_on_matrix(
        spark, X[unique_indices], CLASS_LABELS[unique_indices], "decision_tree"
    )
    np.testing.assert_array_equal(
        predict(fitted, X[unique_indices]), np.eye(3)[CLASS_LABELS[unique_indices]]
    )


def test_constant_features_produce_single_leaf(spark):
    np.testing.assert_allclose(
        predict(
            fit_pipeline_on_matrix(
                spark, X[:, 3:], REGRESSION_TARGETS, "decision_tree"
            ),
            X[:1, 3:],
        ),
        REGRESSION_TARGETS.mean(),
    )


@pytest.mark.parametrize(
    "model, labels",
    [("random_forest", CLASS_LABELS), ("extra_trees", REGRESSION_TARGETS)],
)
def test_histogram_and_task_local_splits_produce_same_forest(
    spark, monkeypatch, model, labels
):
    task_local_fit = fit_pipeline_on_matrix(
        spark, X, labels, model, n_estimators=5, max_depth=4
    )
    monkeypatch.setattr(growth, "MAX_SUBTREE_VALUES", 500)
    monkeypatch.setattr(growth, "_SUMS_PER_GROUP", 1_000)
    monkeypatch.setattr(growth, "_SUMS_PER_TASK", 200)
    monkeypatch.setattr(growth, "_ROWS_GROWN_TOGETHER", 100)
    monkeypatch.setattr(growth, "_ROWS_AT_ONCE", 100)
    monkeypatch.setattr(growth, "_NODES_PER_JOB", 60)
    monkeypatch.setattr(training_set, "_MAX_MIXED_PARTITIONS", 0)
    histogram_fit = fit_pipeline_on_matrix(
        spark, X, labels, model, n_estimators=5, max_depth=4
    )
    np.testing.assert_allclose(
        predict(histogram_fit), predict(task_local_fit), atol=1e-12
    )
    assert len(np.unique(task_local_fit.model.trees.predict(X), axis=0)) == 5


def test_forest_probabilities_sum_to_one_with_two_training_rows(spark):
    np.testing.assert_allclose(
        predict(
            fit_pipeline_on_matrix(spark, X[:2], np.arange(2), "random_forest")
        ).sum(axis=1),
        1,
    )


def test_oversized_forest_raises_instead_of_pruning(spark, monkeypatch):
    with pytest.raises(ValueError, match="outgrown 20,000 bytes"):
        fit_pipeline_on_matrix(
            spark,
            X,
            REGRESSION_TARGETS,
            "extra_trees",
            n_estimators=3,
            max_model_bytes=20_000,
        )
    fitted = fit_pipeline_on_matrix(
        spark,
        X,
        REGRESSION_TARGETS,
        "extra_trees",
        n_estimators=3,
        max_model_bytes=20_000,
        min_samples_split=30,
    )
    monkeypatch.setattr(nodes, "MAX_SHIPPED_BYTES", 100)
    with pytest.raises(ValueError, match="too many to send"):
        fitted.transform(create_df_from_matrix(spark, X, REGRESSION_TARGETS)[0])


@pytest.fixture
def held_nodes(monkeypatch):
    """Record the node counts of trees assembled on the driver, excluding those assembled in tasks."""
    node_counts = []
    original_grafted = nodes.Trees.grafted

    def grafted_spy(*args):
        trees = original_grafted(*args)
        node_counts.append(len(trees))
        return trees

    monkeypatch.setattr(nodes.Trees, "grafted", grafted_spy)
    return node_counts


def test_large_forest_stays_distributed_through_fit_save_and_transform(
    spark, monkeypatch, tmp_path, held_nodes
):
    expected = predict(
        fit_pipeline_on_matrix(
            spark, X, REGRESSION_TARGETS, "extra_trees", n_estimators=4
        ),
        X + 0.5,
    )
    held_nodes.clear()
    monkeypatch.setattr(spread, "MAX_HELD_BYTES", 10_000)
    monkeypatch.setattr(spread, "_BYTES_PER_GROUP", 3_000)
    monkeypatch.setattr(spread, "_MAX_BLOCK_ROWS", 40)
    fit_pipeline_on_matrix(
        spark, X, REGRESSION_TARGETS, "extra_trees", n_estimators=4
    ).save(str(tmp_path / "model"))
    fitted = FittedPipeline.load(str(tmp_path / "model"))
    scored = collect_sorted_rows(
        fitted.transform(create_df_from_matrix(spark, X + 0.5, 0.0)[0]),
        "id",
        "prediction",
    )
    assert max(held_nodes) == 3 * 4
    np.testing.assert_allclose(np.array(scored)[:, 1:], expected, atol=1e-12)
    np.testing.assert_array_equal(predict(fitted, X + 0.5), expected)


def test_min_samples_split_is_respected_on_large_dataset(spark):
    df = spark.range(50_000).selectExpr(
        "id", *(f"hash(id, '{name}') / pow(2, 31) AS {name}" for name in "abcy")
    )
    learners = [
        build_model("random_forest", "regression", n_estimators=2, min_samples_split=n)
        for n in (2, 10)
    ]
    with LabelledRows(df, list("abc"), "y", "regression", "id") as rows:
        train_set = rows.training_set(
            Preprocessor({"numeric": list("abc")}, "constant", False).fit(rows.rows)
        )
        [(fine_model, coarse_model)] = learners[0].train_all(learners, [train_set])
    x = RNG.uniform(-1, 1, (500, 3))
    assert (
        fine_model.trees.weight.min() == 1
        and np.mean(predict(fine_model, x) != predict(coarse_model, x)) > 0.5
    )


def test_held_out_probabilities_are_computed_without_collecting_forest(
    spark, monkeypatch, held_nodes
):
    monkeypatch.setattr(growth, "MAX_SUBTREE_LEAVES", 100)
    df, feature_cols = create_df_from_matrix(spark, X, CLASS_LABELS)
    param_sets = [{"max_depth": 2}, {"max_features": None, "max_depth": 1}, {}]
    learners = [
        build_model("random_forest", n_estimators=3, **params) for params in param_sets
    ]
    with LabelledRows(
        df.selectExpr("*", "id % 2 AS fold"),
        feature_cols,
        "y",
        "classification",
        "id",
        "fold",
    ) as rows:
        train_set = rows.training_set(
            Preprocessor({"numeric": feature_cols}, "constant", False).fit(rows.rows),
            held_out=1,
        )
        output_rows = (
            learners[0]
            .held_out_outputs(
                learners, train_set, rows.held_out(train_set.preprocessor, 1)
            )
            .collect()
        )
        max_driver_nodes = max(held_nodes)
        [models] = learners[0].train_all(learners, [train_set])
    assert max_driver_nodes < len(models[2].trees) / 4
    for param_index, model in enumerate(models):
        actual = np.round(
            [
                [row.label, *row.output]
                for row in output_rows
                if row.setting == param_index
            ],
            10,
        )
        expected = np.column_stack([CLASS_LABELS[1::2], predict(model, X[1::2])]).round(
            10
        )
        assert sorted(actual.tolist()) == sorted(expected.tolist())


def test_rare_feature_value_gets_split_threshold(spark):
    df = spark.range(300_000).selectExpr(
        "id", "int(id % 60000 != 7) AS x", "100D * (1 - x) AS y"
    )
    passthrough = Preprocessor({"numeric": ["x"]}, "constant", scale_numeric=False)
    fitted = TabularPipeline(
        passthrough, build_model("decision_tree", "regression"), "y", "id"
    ).fit(df)
    np.testing.assert_allclose(
        predict(fitted, np.array([[0.0], [1.0]]))[:, 0], [100, 0], atol=1e-9
    )


def test_deep_forest_on_large_wide_table_avoids_scan_per_level(spark, monkeypatch):
    feature_cols = [f"x{i}" for i in range(30)]
    split_calls = []
    original_split_large = growth.ForestGrower._split_large
    monkeypatch.setattr(
        growth.ForestGrower,
        "_split_large",
        lambda *args: split_calls.append(1) or original_split_large(*args),
    )
    df = spark.range(100_000).selectExpr(
        "id", *(f"int(hash(id, '{name}') % 20 = 0) AS {name}" for name in feature_cols)
    )
    learner = build_model("random_forest", n_estimators=9, max_depth=12)
    passthrough = Preprocessor(
        {"numeric": feature_cols}, "constant", scale_numeric=False
    )
    fitted = TabularPipeline(passthrough, learner, "y", "id").fit(
        df.selectExpr("*", f"{' + '.join(feature_cols)} > 1 AS y")
    )
    assert len(split_calls) == 1
    assert predict(fitted, np.array([np.zeros(30), np.ones(30)])).argmax(
        axis=1
    ).tolist() == [0, 1]


def test_selects_best_split_for_nodes_with_thousands_of_rows(spark):
    rng = np.random.default_rng(1)
    x = rng.integers(0, 12, (8_000, 3)).astype(float)
    labels = np.digitize(x @ [3, 2, 1] + rng.normal(0, 25, len(x)), [25, 45])
    expected = predict_with_greedy_tree(x, np.eye(3)[labels], np.ones(len(x)), depth=5)
    fitted = fit_pipeline_on_matrix(spark, x, labels, "decision_tree", max_depth=5)
    np.testing.assert_allclose(predict(fitted, x), expected, atol=1e-12)


def test_binning_uses_global_quantiles_and_single_bin_for_frequent_value(spark):
    df = spark.range(100_000).selectExpr(
        "id", "double(id) AS even", "if(id < 900, id + 1D, 0D) AS sparse", "0D AS y"
    )
    with LabelledRows(df, ["even", "sparse"], "y", "regression", "id") as rows:
        train_set = rows.training_set(
            Preprocessor({"numeric": ["even", "sparse"]}, "constant", False).fit(
                rows.rows
            )
        )
        uniform_edges, sparse_edges = Binning.of(train_set, n_bins=10).edges
    np.testing.assert_allclose(uniform_edges, np.arange(1, 10) * 10_000, atol=300)
    np.testing.assert_allclose(sparse_edges, np.arange(9) * 100, atol=1)


@pytest.mark.parametrize(
    "model, small, large",
    [
        (
            "random_forest",
            {"n_estimators": 2, "max_depth": 5, "min_samples_split": 40},
            {"n_estimators": 4},
        ),
        ("gradient_boosting", {"n_estimators": 2}, {"n_estimators": 4}),
    ],
)
def test_joint_training_with_larger_model_matches_standalone_training(
    spark, model, small, large
):
    df, feature_cols = create_df_from_matrix(spark, X, REGRESSION_TARGETS)
    small, large = (
        build_model(model, "regression", **params) for params in (small, large)
    )
    with LabelledRows(df, feature_cols, "y", "regression", "id") as rows:
        train_set = rows.training_set(
            Preprocessor({"numeric": feature_cols}, scale_numeric=False).fit(rows.rows)
        )
        [(joint_small, joint_large)], standalone_small = small.train_all(
            [small, large], [train_set]
        ), small.train(train_set)
    np.testing.assert_allclose(
        predict(joint_small), predict(standalone_small), atol=1e-12
    )
    assert r2(REGRESSION_TARGETS, predict(joint_large)[:, 0]) > r2(
        REGRESSION_TARGETS, predict(joint_small)[:, 0]
    )


def test_gradient_boosting_fits_each_tree_to_the_residuals(spark):
    expected = np.full((400, 1), REGRESSION_TARGETS.mean())
    for _ in range(8):
        expected += 0.1 * predict_with_greedy_tree(
            X, REGRESSION_TARGETS[:, None] - expected, np.ones(400), depth=2
        )
    fitted = fit_pipeline_on_matrix(
        spark, X, REGRESSION_TARGETS, "gradient_boosting", n_estimators=8, max_depth=2
    )
    np.testing.assert_allclose(predict(fitted), expected, atol=1e-7)


def test_deep_boosted_trees_equal_greedy_trees(spark):
    fitted = fit_pipeline_on_matrix(
        spark,
        X,
        REGRESSION_TARGETS,
        "gradient_boosting",
        n_estimators=1,
        max_depth=7,
        learning_rate=1.0,
    )
    np.testing.assert_allclose(
        predict(fitted),
        predict_with_greedy_tree(X, REGRESSION_TARGETS[:, None], np.ones(400), depth=7),
        atol=1e-12,
    )


def test_binary_gradient_boosting_respects_max_leaf_nodes(spark):
    params = {
        "n_estimators": 3,
        "max_depth": None,
        "max_leaf_nodes": 5,
        "learning_rate": 0.5,
        "max_bins": 16,
    }
    fitted = fit_pipeline_on_matrix(
        spark, X, CLASS_LABELS > 0, "gradient_boosting", **params
    )
    assert fitted.model.trees.is_leaf.sum() == 1 + 3 * 5
    assert np.mean(predict(fitted).argmax(axis=1) == (CLASS_LABELS > 0)) > 0.85


def test_adaboost_classifier_matches_samme_reference(spark):
    sample_weights = np.ones(400)
    votes = np.zeros((400, 3))
    for _ in range(6):
        predicted = predict_with_greedy_tree(
            X, np.eye(3)[CLASS_LABELS], sample_weights, depth=1
        ).argmax(axis=1)
        error = np.average(predicted != CLASS_LABELS, weights=sample_weights)
        estimator_weight = math.log((1 - error) / error) + math.log(2)
        votes = votes + estimator_weight * np.eye(3)[predicted]
        sample_weights = sample_weights * np.exp(
            estimator_weight * (predicted != CLASS_LABELS)
        )
    np.testing.assert_allclose(
        predict(
            fit_pipeline_on_matrix(spark, X, CLASS_LABELS, "adaboost", n_estimators=6)
        ),
        votes,
    )


def test_adaboost_regressor_predicts_weighted_median(spark):
    sample_weights = np.ones(400)
    predictions = []
    estimator_weights = []
    for _ in range(3):
        predictions.append(
            predict_with_greedy_tree(
                X, REGRESSION_TARGETS[:, None], sample_weights, depth=3
            )[:, 0]
        )
        losses = (
            np.abs(predictions[-1] - REGRESSION_TARGETS)
            / np.abs(predictions[-1] - REGRESSION_TARGETS).max()
        )
        odds = 1 / np.average(losses, weights=sample_weights) - 1
        estimator_weights = [*estimator_weights, math.log(odds)]
        sample_weights = sample_weights * odds ** (losses - 1)
    fitted = fit_pipeline_on_matrix(
        spark, X, REGRESSION_TARGETS, "adaboost", n_estimators=3
    )
    np.testing.assert_allclose(fitted.model.weights, estimator_weights)
    assert max(estimator_weights) < sum(estimator_weights) / 2
    np.testing.assert_allclose(predict(fitted)[:, 0], np.median(predictions, axis=0))


@pytest.mark.parametrize(
    "x, y",
    [(X, X[:, 0] > 9), (X[:, 3:], np.arange(400) % 2)],
    ids=["perfect", "useless"],
)
def test_adaboost_stops_early(spark, x, y):
    assert len(fit_pipeline_on_matrix(spark, x, y, "adaboost").model.weights) == 1
