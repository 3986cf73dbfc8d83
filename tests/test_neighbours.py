"""Tests that compare exact and approximate nearest neighbour search with brute force."""

import numpy as np
import pytest

from foldwright import FittedPipeline
from foldwright.jobs import models
from foldwright.jobs.tables import DWELLING_FEATURES, SPECIMEN_FEATURES
from foldwright.operators import approximate_neighbours as approximate
from foldwright.operators import neighbours
from foldwright.operators.approximate_neighbours import approximate_neighbours
from foldwright.plans import cell_search
from tests.support import (
    assert_same_rows,
    fit_pipeline_on_matrix,
    frame,
    create_df_from_matrix,
    collect_sorted_rows,
    load_sample_table,
    impute_and_standardize,
)


def nearest(queries, points, k):
    """Return the indices and distances of each query's k nearest points, breaking ties by lowest index."""
    distances = np.array([np.linalg.norm(points - query, axis=1) for query in queries])
    indices = np.argsort(distances, axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(distances, indices, axis=1)


def test_reloaded_knn_is_exact_with_ties_duplicates_and_oversized_cells(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(cell_search, "MAX_GROUP_ROWS", 40)
    rng = np.random.default_rng(0)
    points = rng.permutation(
        np.vstack([rng.integers(0, 9, (600, 3)), np.full((300, 3), 4)])
    ).astype(float)
    queries = np.vstack([rng.integers(-3, 12, (100, 3)), np.full((50, 3), 4)]).astype(
        float
    )
    fit_pipeline_on_matrix(spark, points, np.arange(900.0), "knn").save(
        str(tmp_path / "model")
    )
    scored = FittedPipeline.load(str(tmp_path / "model")).transform(
        create_df_from_matrix(spark, queries, 0.0)[0]
    )
    assert [
        ids for _, ids in collect_sorted_rows(scored, "id", "neighbours.id")
    ] == nearest(queries, points, 5)[0].tolist()


def test_oversized_cells_are_split_and_search_stays_exact(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(neighbours, "POINTS_PER_CELL", 50)
    monkeypatch.setattr(neighbours, "CELLS_PER_CUT", 6)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(4_000, 3))
    queries = rng.normal(size=(100, 3))
    fit_pipeline_on_matrix(spark, points, np.arange(4_000.0), "knn").save(
        str(tmp_path / "model")
    )
    fitted = FittedPipeline.load(str(tmp_path / "model"))
    assert (
        fitted.model.index.cuts
        and fitted.model.index.points.groupBy("cell")
        .count()
        .where("count > 200")
        .isEmpty()
    )
    scored = fitted.transform(create_df_from_matrix(spark, queries, 0.0)[0])
    assert [
        ids for _, ids in collect_sorted_rows(scored, "id", "neighbours.id")
    ] == nearest(queries, points, 5)[0].tolist()


def test_knn_supports_inverse_distance_weighting(spark):
    points = np.array([[0.0], [4.0], [50.0]])
    labels = np.array([10.0, 30.0, 99.0])
    fitted = fit_pipeline_on_matrix(
        spark, points, labels, "knn", n_neighbors=2, weights="distance"
    )
    scored = fitted.transform(
        create_df_from_matrix(spark, np.array([[1.0], [4.0]]), 0.0)[0]
    )
    assert_same_rows(
        collect_sorted_rows(scored, "id", "prediction"), [(0, 15.0), (1, 30.0)]
    )


def test_candidates_per_query_stay_nearly_constant_as_rows_grow(spark, monkeypatch):
    monkeypatch.setattr(approximate, "BUCKET_POINTS", 64)
    monkeypatch.setattr(approximate, "MAX_LEADERS", 32)
    rng = np.random.default_rng(0)
    mean_candidates = []
    for n_rows in (1_500, 15_000):
        x = rng.normal(size=(n_rows, 6)) @ rng.normal(size=(6, 32))
        df, feature_cols = create_df_from_matrix(spark, x, 0.0)
        points = df.selectExpr(
            "id", f"array({', '.join(feature_cols)}) AS features", "y AS label"
        ).checkpoint()
        result = (
            approximate_neighbours(points.drop("label"), points, recall=0.8)
            .toPandas()
            .sort_values("id")
        )
        expected = nearest(x[:200], x, 6)[0][:, 1:]
        assert (
            np.mean(
                [
                    neighbour["id"] in true_ids
                    for true_ids, row in zip(expected, result.neighbours)
                    for neighbour in row
                ]
            )
            >= 0.8
        )
        mean_candidates.append(result.compared.mean())
    assert mean_candidates[1] < 1.3 * mean_candidates[0] < 600


def measure_recall_on_random_vectors(spark, n_rows, n_features):
    """Return the recall of approximate neighbour search on random Gaussian vectors."""
    x = np.random.default_rng(0).normal(size=(n_rows, n_features))
    df, feature_cols = create_df_from_matrix(spark, x, 0.0)
    points = df.selectExpr(
        "id", f"array({', '.join(feature_cols)}) AS features", "y AS label"
    ).checkpoint()
    result = collect_sorted_rows(
        approximate_neighbours(points.drop("label"), points), "id", "neighbours.id"
    )
    assert [(key, len(set(ids) - {key})) for key, ids in result] == [
        (key, 5) for key in range(n_rows)
    ]
    return np.mean(
        [
            np.isin(ids, true_ids)
            for (_, ids), true_ids in zip(result, nearest(x[:500], x, 6)[0])
        ]
    )


def test_trees_share_shuffled_vectors_to_limit_replication(spark, monkeypatch):
    replication_factors = []
    original_meet_in_cells = cell_search.meet_in_cells

    def record_replication(points, probes, *args):
        replication_factors.append(probes.count() / 3_000)
        return original_meet_in_cells(points, probes, *args)

    monkeypatch.setattr(approximate, "BUCKET_POINTS", 16)
    monkeypatch.setattr(cell_search, "meet_in_cells", record_replication)
    assert measure_recall_on_random_vectors(spark, 3_000, 48) >= 0.85
    assert sum(replication_factors) < 30


def test_search_meets_recall_target_across_many_regions(spark, monkeypatch):
    monkeypatch.setattr(approximate, "BUCKET_POINTS", 32)
    monkeypatch.setattr(approximate, "MAX_LEADERS", 4)
    monkeypatch.setattr(approximate, "REGION_VALUES", 200)
    assert measure_recall_on_random_vectors(spark, 1_600, 2) >= 0.85


def find_neighbours_of_unlabelled(data_dir, table_name, feature_cols):
    table = load_sample_table(data_dir, table_name).sort_values("row_id")
    labelled = table[np.isfinite(table.target)]
    unlabelled = table[~np.isfinite(table.target)]
    points, queries = impute_and_standardize(
        labelled[feature_cols], unlabelled[feature_cols]
    )
    indices, distances = nearest(queries, points, 5)
    return zip(unlabelled.row_id, labelled.target.to_numpy()[indices], distances[:, -1])


def test_knn_classify_predicts_majority_vote_for_unlabelled_rows(spark, data_dir):
    expected = []
    for key, targets, radius in find_neighbours_of_unlabelled(
        data_dir, "specimens", SPECIMEN_FEATURES
    ):
        votes = np.bincount(targets.astype(int))
        expected.append((key, votes.argmax(), votes.max() / 5, radius))
    assert_same_rows(
        collect_sorted_rows(models.knn_classify(spark, data_dir)), expected
    )


def test_knn_regress_predicts_neighbour_mean_for_unlabelled_rows(spark, data_dir):
    true_neighbours = find_neighbours_of_unlabelled(
        data_dir, "dwellings", DWELLING_FEATURES
    )
    expected = [
        (key, targets.mean(), radius) for key, targets, radius in true_neighbours
    ]
    assert_same_rows(collect_sorted_rows(models.knn_regress(spark, data_dir)), expected)


def test_approximate_knn_meets_recall_target_on_embeddings(spark, data_dir):
    result = models.knn_classify_approx(spark, data_dir).toPandas()
    table = (
        load_sample_table(data_dir, "embeddings").set_index("vec_id").loc[result.vec_id]
    )
    labelled = table.dropna(subset="label")
    is_true_neighbour = []
    for row in result.itertuples():
        candidates = labelled.drop(index=row.vec_id, errors="ignore")
        distances = np.linalg.norm(
            np.stack(candidates.embedding).astype(float) - table.embedding[row.vec_id],
            axis=1,
        )
        neighbour_distances = distances[
            [candidates.index.get_loc(key) for key in row.neighbour_ids]
        ]
        assert len(set(row.neighbour_ids)) == 5 and list(neighbour_distances) == sorted(
            neighbour_distances
        )
        assert row.prediction == candidates.label[row.neighbour_ids].mode().min()
        is_true_neighbour.extend(neighbour_distances <= np.sort(distances)[4])
    assert np.mean(is_true_neighbour) >= 0.85


@pytest.mark.parametrize(
    "n_known, expected", [(0, [[], [], []]), (2, [[1], [0], [1, 0]])]
)
def test_returns_all_other_points_when_fewer_than_k_exist(spark, n_known, expected):
    points = frame(
        spark,
        "id bigint, features array<double>, label double",
        [(n, [float(n)], 0.0) for n in range(3)],
    )
    result = approximate_neighbours(
        points.drop("label"), points.where(f"id < {n_known}")
    )
    assert [
        ids for _, ids in collect_sorted_rows(result, "id", "neighbours.id")
    ] == expected
