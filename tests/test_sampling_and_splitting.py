"""Tests that samples, test sets and folds have exact sizes and are independent of partitioning."""

import math
from collections import Counter

import pandas as pd
import pytest

from foldwright import split_rows
from foldwright.jobs import loading, tuning
from foldwright.operators.sampling import exact_sample
from tests.support import (
    frame,
    get_physical_plan,
    collect_sorted_rows,
    load_sample_table,
)


@pytest.mark.parametrize("n, size", [(1, 0), (3, 2), (5, 2)])
def test_sample_size_rounds_half_to_even(spark, n, size):
    assert exact_sample(spark.range(n), 0.5, key="id").count() == size


@pytest.mark.parametrize(
    "value",
    ["id div 2", "if(id % 3 = 0, NULL, id)"],
    ids=["pairs", "a third are copies"],
)
def test_duplicates_are_sampled_individually_regardless_of_partitioning(spark, value):
    df = spark.range(3_000).selectExpr(f"{value} AS x")
    sample_counts = Counter(collect_sorted_rows(exact_sample(df, 0.1)))
    source_counts = Counter(collect_sorted_rows(df))
    assert sample_counts.total() == 300 and sample_counts <= source_counts
    assert sample_counts[(None,)] == pytest.approx(source_counts[(None,)] / 10, rel=0.3)
    assert sample_counts == Counter(
        collect_sorted_rows(exact_sample(df.repartition(5), 0.1))
    )


@pytest.mark.parametrize(
    "job, slack", [(loading.sample_exact, 0), (loading.sample_approx, 1.8)]
)
def test_sampling_jobs_return_ten_percent_of_readings(spark, data_dir, job, slack):
    sample_counts, source_counts = (
        Counter(collect_sorted_rows(load(spark, data_dir)))
        for load in (job, loading.load_parquet_folder)
    )
    assert sample_counts <= source_counts
    assert abs(
        sample_counts.total() - round(source_counts.total() / 10)
    ) <= slack * math.sqrt(source_counts.total())


def test_stratified_split_allocates_test_rows_by_largest_remainder(spark):
    labels = ["a"] * 7 + ["B"] * 7 + ["c"] * 7 + ["rare"] + [None] * 3
    df = frame(spark, "id int, y string", enumerate(labels))
    split = split_rows(df, "y", "classification", "id", folds=3)
    assert (split.n_train, split.n_test) == (17, 5)
    assert Counter(y for (y,) in collect_sorted_rows(split.test, "y")) == {
        "B": 2,
        "a": 2,
        "c": 1,
    }
    assert Counter(fold for (fold,) in collect_sorted_rows(split.rows, "fold")) == {
        0: 6,
        1: 6,
        2: 5,
        None: 8,
    }
    assert collect_sorted_rows(split.rows) == collect_sorted_rows(
        split_rows(df.repartition(2), "y", "classification", "id", folds=3).rows
    )
    assert collect_sorted_rows(split.rows) != collect_sorted_rows(
        split_rows(df, "y", "classification", "id", folds=3, seed=1).rows
    )


def test_keyed_split_avoids_shuffle_and_keyless_split_separates_duplicates(spark):
    df = spark.range(50).selectExpr("id", "1D AS y")
    assert "Exchange" not in get_physical_plan(
        split_rows(df, "y", "regression", "id").rows
    )
    assert split_rows(df.drop("id"), "y", "regression").test.count() == 10


def test_split_rejects_conflicting_column_names(spark):
    with pytest.raises(ValueError, match="fold"):
        split_rows(spark.range(5).selectExpr("id", "1 AS Fold"), "id", "regression")


def test_subscriber_folds_are_balanced_within_each_class(spark, data_dir):
    rows = tuning.split_and_folds_stratified(spark, data_dir).toPandas()
    fold_sizes = pd.crosstab(rows.fold, rows.target, margins=True).drop(index="All")
    assert len(rows) == load_sample_table(data_dir, "subscribers").target.count()
    assert (
        (rows.split == "test").sum()
        == math.ceil(len(rows) / 5)
        == rows.fold.isna().sum()
    )
    assert (fold_sizes.max() - fold_sizes.min() <= 1).all()


def test_dwelling_holdout_is_uniform_across_row_ids(spark, data_dir):
    rows = tuning.split_and_folds_plain(spark, data_dir).toPandas()
    test_fractions = (
        (rows.split == "test").groupby(pd.qcut(rows.row_id, 10, labels=False)).mean()
    )
    assert (abs(test_fractions - 0.2) < 4 * math.sqrt(0.16 / (len(rows) / 10))).all()
    assert rows.fold.value_counts().sort_index().is_monotonic_decreasing
