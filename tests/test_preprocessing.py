"""Tests for column type detection and for fitting and applying encodings."""

import math
from datetime import date

import numpy as np
import pytest

from foldwright import (
    Preprocessor,
    PreprocessorModel,
    build_preprocessor,
    detect_column_types,
    detect_schema,
    encode_target,
)
from foldwright.jobs.preprocessing import impute_median_approx
from foldwright.operators.encodings import impute
from tests.support import (
    frame,
    get_physical_plan,
    collect_sorted_rows,
    load_sample_table,
)


def vectors(model, df):
    return np.array(
        [
            features
            for _, features in collect_sorted_rows(
                model.transform(df), "id", "features"
            )
        ]
    )


def test_column_type_detection_at_threshold_boundaries(spark):
    df = spark.range(300).selectExpr(
        "id",
        "id > 3 AS flag",
        *(
            f"string(id % {cardinality}) AS of_{cardinality}"
            for cardinality in (20, 21, 100, 101)
        ),
        "if(id < 20, '01/31/2024', 'no') AS dates",
        "if(id BETWEEN 20 AND 38, '01/31/2024', 'no') AS few_dates",
        "make_dt_interval(1) AS duration",
        "array(1) AS nested",
    )
    expected = {
        "numeric": ["duration"],
        "categorical_low": ["of_20", "few_dates", "flag"],
        "categorical_high": ["of_21", "of_100"],
        "datetime": ["dates"],
        "text": ["of_101"],
    }
    assert detect_column_types(df, "id", "id") == expected
    assert (
        detect_column_types(df, exclude="id", schema=detect_schema(df, "id"))
        == expected
    )


@pytest.mark.parametrize(
    "strategy, fill, without_values",
    [
        ("median", 3, None),
        ("mean", 4, None),
        ("most_frequent", 1, None),
        ("constant", 0, 0),
    ],
)
def test_imputation_strategies(spark, strategy, fill, without_values):
    values = [1.0, 1.0, 2.0, 4.0, 8.0, 8.0, None, math.nan, math.inf]
    df = frame(
        spark,
        "id int, x double, empty double",
        [(n, x, None) for n, x in enumerate(values)],
    )
    expected = [(n, x if n < 6 else fill, without_values) for n, x in enumerate(values)]
    assert collect_sorted_rows(impute(df, ["x", "empty"], strategy)) == expected


def test_impute_rejects_unknown_strategy(spark):
    with pytest.raises(ValueError, match="strategy"):
        impute(spark.range(1), ["id"], "nearest")


def test_reloaded_preprocessor_encodes_new_rows_without_shuffle(spark, tmp_path):
    schema = "id int, `x.1` double, flat double, none double, kind string, flag boolean, town string, day date"
    train_rows = [
        (1, 1.0, 0.1, None, "it's", True, "b", None),
        (2, 3.0, 0.1, None, "A", False, None, None),
    ]
    train_rows += [
        (3, 1.0, 0.1, None, "", None, "a", None),
        (4, 3.0, None, None, None, None, "a", None),
    ]
    column_types = {
        "numeric": ["x.1", "flat", "none"],
        "categorical_low": ["kind", "flag"],
        "categorical_high": ["town"],
        "datetime": ["day"],
    }
    Preprocessor(column_types).fit(frame(spark, schema, train_rows)).save(
        str(tmp_path / "saved")
    )
    model = PreprocessorModel.load(str(tmp_path / "saved"))

    new_data = [
        (1, 4.0, 1.1, 5.0, "it's", True, "new", date(2024, 12, 31)),
        (2, None, None, None, None, None, None, None),
    ]
    new_data = spark.createDataFrame(
        [*new_data, (3, math.nan, 0.1, None, "unseen", False, "b", None)], schema
    )
    assert model.feature_names[:8] == [
        "x.1",
        "flat",
        "kind_",
        "kind_A",
        "kind_it's",
        "flag_true",
        "town",
        "day__year",
    ]
    np.testing.assert_allclose(
        vectors(model, new_data),
        [
            [2, 1, 0, 0, 1, 1, -1, 2024, 12, 31, 0, 1, 366],
            [0, 0, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0],
            [0, 0, 0, 0, 0, 0, 2, 0, 0, 0, 0, 0, 0],
        ],
    )
    assert "Exchange" not in get_physical_plan(
        model.transform(new_data)
    ) and "Python" not in get_physical_plan(model.transform(new_data))


def test_tfidf_does_not_truncate_long_text(spark):
    texts = ["Red red the blue", "the " * 50_000 + "RED green", None]
    df = frame(spark, "id int, text string", enumerate(texts))
    model = Preprocessor(
        {"text": ["text"]}, include_text=True, text_max_features=2
    ).fit(df)
    blue = math.log(4 / 2) + 1
    red = 2 * (math.log(4 / 3) + 1)
    assert model.feature_names == ["text__blue", "text__red"]
    np.testing.assert_allclose(
        vectors(model, df),
        [np.array([blue, red]) / math.hypot(blue, red), [0, 1], [0, 0]],
    )


@pytest.mark.parametrize("strategy", ["median", "most_frequent"])
def test_fit_folds_matches_fitting_each_fold_separately(spark, strategy):
    df = spark.range(40).selectExpr(
        "id",
        "int(id % 2) AS fold",
        "nullif(id * id % 17, 4) AS x",
        "string(id % 6) AS kind",
        "repeat('w' || id % 8, 2) AS text",
    )
    column_types = {
        "numeric": ["x"],
        "categorical_low": ["kind"],
        "categorical_high": ["kind"],
        "text": ["text"],
    }
    preprocessor = Preprocessor(column_types, strategy, include_text=True)
    for fold, fold_model in preprocessor.fit_folds(df, "fold", [0, 1]).items():
        np.testing.assert_allclose(
            vectors(fold_model, df),
            vectors(preprocessor.fit(df.where(f"fold != {fold}")), df),
        )


def test_rows_pass_through_when_no_column_is_usable(spark):
    df = spark.range(2).selectExpr("id", "array(id) AS nested", "id AS target")
    with pytest.warns(UserWarning, match="pass through"):
        assert build_preprocessor(df, "target", "id").fit(df).transform(df) is df


def test_string_labels_are_indexed_in_sorted_order(spark):
    encoded, classes = encode_target(
        frame(spark, "y string", [("b",), ("B",), (None,)]), "y"
    )
    assert classes == ["B", "__MISSING__", "b"]
    assert collect_sorted_rows(encoded) == [(None, 1.0), ("B", 0.0), ("b", 2.0)]


def test_approximate_median_imputation_is_within_rank_tolerance(spark, data_dir):
    load_kw = load_sample_table(data_dir, "readings").load_kw
    imputed = impute_median_approx(spark, data_dir).toPandas()
    [fill_value], finite_values = (
        imputed.load_kw[imputed.load_filled].unique(),
        load_kw[np.isfinite(load_kw)],
    )
    assert sorted(imputed.load_kw[~imputed.load_filled]) == sorted(
        finite_values
    ) and len(imputed) == len(load_kw)
    assert (finite_values < fill_value).mean() <= 0.501 and (
        finite_values > fill_value
    ).mean() <= 0.501
