"""Test interaction, polynomial, date, lag and rolling-window features."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from foldwright import (
    add_date_features,
    add_interactions,
    add_lag_features,
    add_polynomial_features,
    auto_feature_engineering,
)
from foldwright.plans import range_blocks
from tests.support import (
    assert_same_rows,
    frame,
    get_physical_plan,
    collect_sorted_rows,
)


def test_interactions_avoid_overflow_and_division_errors(spark):
    df = frame(
        spark, "a int, b int, c double", [(2**30, 2**30, 0.0), (1, None, math.inf)]
    )
    result_df = add_interactions(
        df, max_pairs=2, include_ratios=True, drop_original=True
    )
    assert result_df.columns == ["a__x__b", "a__div__b", "a__x__c", "a__div__c"]
    assert collect_sorted_rows(result_df) == [
        (None, None, None, None),
        (2.0**60, 1.0, 0.0, None),
    ]


def test_too_few_numeric_columns_warns_and_returns_input(spark):
    df = frame(spark, "a int, text string", [])
    with pytest.warns(UserWarning, match="two numeric"):
        assert add_interactions(df) is df
    with pytest.warns(UserWarning, match="numeric column"):
        assert add_polynomial_features(df, []) is df


def test_polynomial_features_are_ordered_by_degree(spark):
    df = frame(spark, "a int, b double", [(2, 3.0), (2, None)])
    result_df = add_polynomial_features(df, degree=3, include_bias=True)
    names = ["1", "a^2", "a b", "b^2", "a^3", "a^2 b", "a b^2", "b^3"]
    assert result_df.columns == ["a", "b", *(f"poly__{name}" for name in names)]
    assert collect_sorted_rows(result_df) == [
        (2, None, 1, 4, 0, 0, 8, 0, 0, 0),
        (2, 3, 1, 4, 6, 9, 8, 12, 18, 27),
    ]
    with pytest.raises(ValueError, match="more than 5 terms"):
        add_polynomial_features(df, degree=3, max_terms=5)


def test_date_features_at_calendar_boundaries(spark):
    df = frame(
        spark,
        "d date",
        [(date(2021, 1, 1),), (date(2024, 2, 29),), (date(2024, 12, 29),), (None,)],
    )
    result_df = add_date_features(
        df,
        features=[
            "weekofyear",
            "weekday",
            "is_weekend",
            "is_month_start",
            "is_month_end",
        ],
    )
    assert [row[1:] for row in collect_sorted_rows(result_df)] == [
        (None, None, 0, 0, 0),
        (53, 4, 0, 1, 0),
        (9, 3, 0, 0, 1),
        (52, 6, 1, 0, 0),
    ]
    with pytest.raises(ValueError, match="century"):
        add_date_features(df, features=["century"])


def test_auto_features_avoid_shuffle_and_put_target_last(spark):
    df = spark.range(3).selectExpr(
        "id", "id AS y", "id AS x", "date_from_unix_date(int(id)) AS d"
    )
    result_df = auto_feature_engineering(df, "y", "id", max_pairs=1)
    assert result_df.columns[-2:] == ["x__x__d__year", "y"]
    assert "Exchange" not in get_physical_plan(result_df)


def compute_lag_features_with_pandas(pdf, group_columns, lag, window):
    sorted_pdf = pdf.dropna(subset=group_columns).sort_values(
        ["t", "id"], na_position="last"
    )
    grouped = sorted_pdf.v.where(np.isfinite).groupby(
        [sorted_pdf[name] for name in group_columns] or np.zeros(len(sorted_pdf))
    )

    def compute_rolling(aggregate):
        return grouped.transform(
            lambda series: series.shift().rolling(window, min_periods=1).agg(aggregate)
        )

    columns = [
        sorted_pdf.id,
        grouped.shift(lag),
        compute_rolling("mean"),
        compute_rolling("std"),
        compute_rolling("sum"),
    ]
    return [
        tuple(None if pd.isna(value) else value for value in row)
        for row in zip(*columns)
    ]


@pytest.mark.parametrize(
    "group, lag, window, n_copies, sample_size",
    [
        (["g"], 2, 5, 0, 1_000_000),
        ([], 700, 40, 0, 1_000_000),
        (["g"], 3, 9, 5_000, 1_000_000),
        ([], 300, 300, 0, 8),
    ],
    ids=["hot group", "one series", "a mass of copies", "reach beyond the sample"],
)
def test_range_partitioned_lag_features_match_pandas(
    spark, monkeypatch, group, lag, window, n_copies, sample_size
):
    monkeypatch.setattr(range_blocks, "_MAX_SAMPLE", sample_size)
    rng, n = np.random.default_rng(1), 10_000
    pdf = pd.DataFrame(
        {
            "id": rng.permutation(n),
            "g": rng.choice(["hot"] * 30 + [None, "it's", *map(str, range(40))], n),
            "t": rng.choice([math.nan] * 100 + [*range(500)], n),
            "v": rng.choice([math.nan, math.inf, *rng.normal(size=18)], n),
        }
    )
    pdf = pd.concat([pdf, pdf.dropna().iloc[[0] * n_copies]], ignore_index=True)
    df = spark.createDataFrame(pdf).replace(math.nan, None, "t")
    result_df = add_lag_features(
        df, ["t", "id"], "v", group, [lag], [window], ["mean", "std", "sum"]
    )
    assert_same_rows(
        collect_sorted_rows(result_df.drop("g", "t", "v")),
        compute_lag_features_with_pandas(pdf, group, lag, window),
        tolerance=1e-6,
    )
    assert "SinglePartition" not in get_physical_plan(result_df)


def test_lags_default_to_numeric_columns_and_skip_missing_columns(spark):
    df = frame(spark, "t int, text string", [(1, "a"), (2, "b")])
    assert collect_sorted_rows(add_lag_features(df, "t")) == [
        (1, "a", None),
        (2, "b", 1.0),
    ]
    assert collect_sorted_rows(add_lag_features(df, "t", ["absent", "text"])) == [
        (1, "a", None),
        (2, "b", "a"),
    ]
    assert add_lag_features(df.limit(0), "t").count() == 0


@pytest.mark.parametrize(
    "settings", [{"order_by": []}, {"lags": [0]}, {"windows": [2], "aggregates": "max"}]
)
def test_rejects_invalid_lag_settings(spark, settings):
    with pytest.raises(ValueError):
        add_lag_features(spark.range(1), **{"order_by": "id", **settings})
