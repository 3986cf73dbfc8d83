"""Tests that the shared execution plans match their naive equivalents, even with hot keys or very low limits."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from foldwright.functions.columns import unpivot_numeric_columns
from foldwright.plans import lots, medians, row_blocks, small_tables
from foldwright.plans.hot_keys import summarize_for_join
from foldwright.plans.lots import LOT, SampleKeyRanking, with_sample_keys
from foldwright.plans.range_blocks import compute_range_blocks
from foldwright.plans.row_blocks import (
    AggregationPass,
    RowSet,
    SharedRows,
    StateUpdate,
    run_fits,
    single_pass,
)
from foldwright.plans.scopes import Scopes
from foldwright.plans.top_rows import top_per_group
from tests.support import frame, get_physical_plan, collect_sorted_rows


@pytest.mark.parametrize("parts", [medians.MAX_PARTS, 8])
def test_medians_and_moments_are_exact_in_every_scope(spark, monkeypatch, parts):
    monkeypatch.setattr(medians, "MAX_PARTS", parts)
    rng, n = np.random.default_rng(0), 2_001
    columns = {
        "around_zero": rng.normal(size=n),
        "far_away": 1e9 + rng.normal(size=n),
        "hot_value": np.where(rng.random(n) < 0.4, 7.0, rng.normal(7, 1, n)),
        "two_humps": np.arange(n) % 2 * 1e6 + rng.random(n),
        "many_scales": -np.exp(rng.uniform(-200, 200, n)),
        "by_fold": np.arange(n) % 3 * 100 + rng.random(n),
        "constant": np.full(n, 0.1),
        "gaps": rng.choice([math.nan, math.inf, 1.5, -2.0, 0.0], n),
        "empty": np.full(n, math.nan),
    }
    table = pd.DataFrame(columns | {"fold": np.arange(n) % 3})
    scopes = Scopes.outside_folds("fold", [0, 1, 2, -1])
    summaries = medians.summarize_numbers(
        unpivot_numeric_columns(spark.createDataFrame(table), list(columns), "fold"),
        scopes,
    )

    assert len(summaries) == len(scopes) * (len(columns) - 1)
    for (scope, column_index), summary in summaries.items():
        values = (
            table[table.fold != scopes.held_out[scope]].iloc[:, column_index].to_numpy()
        )
        finite_values = values[np.isfinite(values)]
        assert summary[:3] == (
            len(finite_values),
            len(values) - len(finite_values),
            np.median(finite_values),
        )
        offsets = finite_values - summary.centre
        assert summary.mean_above_centre == pytest.approx(
            offsets.mean(), rel=0, abs=1e-12 * offsets.std()
        )
        assert summary.variance == pytest.approx(offsets.var(), rel=1e-12, abs=0)


def test_sample_key_cutoffs_are_order_statistics(spark):
    keyed_df = with_sample_keys(spark.range(400_000), "id", seed=1)
    sorted_keys = np.sort(keyed_df.toArrow()[LOT].to_numpy())
    ranks = [1, 123_456, 400_000]
    assert SampleKeyRanking(keyed_df).cutoffs({0: ranks}) == {
        (0, rank): sorted_keys[rank - 1] for rank in ranks
    }


def test_duplicate_rows_get_distinct_sample_keys(spark, monkeypatch):
    monkeypatch.setattr(lots, "_COPIES_PER_CHUNK", 7)
    rows = [(1, None)] * 50 + [(None, 1)] * 7 + [(None, None)]
    keyed_df = with_sample_keys(frame(spark, "a int, b int", rows), None, seed=1)
    assert len(set(collect_sorted_rows(keyed_df, LOT))) == len(rows)
    assert collect_sorted_rows(keyed_df, "a", "b") == rows[::-1]


def test_range_blocks_preserve_sort_order_and_split_hot_key(spark):
    df = spark.range(60_000).selectExpr("if(id % 3 = 0, 5, id % 100) AS g", "id")
    numbered = (
        compute_range_blocks(df, ["g", "id"])
        .numbered(df)
        .toPandas()
        .sort_values(["g", "id"])
    )
    assert numbered["_block"].is_monotonic_increasing
    assert numbered["_block"].value_counts().max() < 60_000 / 12


@pytest.mark.parametrize(
    "count, early_cut", [(3, "WindowGroupLimit"), (1_500, "_salt")]
)
def test_top_per_group_applies_partial_limit_before_final_ranking(
    spark, count, early_cut
):
    top_df = top_per_group(
        spark.range(4_000).selectExpr("id % 2 AS g", "id"), ["g"], ["id"], count
    )
    assert collect_sorted_rows(top_df, "id", "rank") == [
        (n, n // 2 + 1) for n in range(2 * count)
    ]
    assert early_cut in get_physical_plan(top_df)


def _build_doubling_sum(n_iterations):
    for _ in range(n_iterations):
        yield StateUpdate(
            lambda block: 2 * (block.x if block.state is None else block.state)
        )
        total = yield AggregationPass(lambda block: block.state.sum())
    return total


def _create_full_and_subset_dfs(spark, n_partitions, n_rows=100):
    """Build two shared row sets: all rows with id as the feature, and the first ten with a constant feature of 1."""
    df = spark.range(0, n_rows, numPartitions=n_partitions)
    df = df.selectExpr(
        "0D AS label", "int(id >= 10) AS fold", "array(double(id), 1D) AS vector"
    )
    row_sets = [
        RowSet(-1, lambda vectors, selector: vectors[:1, selector].T),
        RowSet(1, lambda vectors, selector: vectors[1:, selector].T),
    ]
    return SharedRows(df, row_sets)


def test_fits_with_different_iteration_counts_share_tree_aggregation(
    spark, monkeypatch
):
    monkeypatch.setattr(row_blocks, "FAN_IN", 2)
    fits = [
        (0, _build_doubling_sum(3)),
        (1, _build_doubling_sum(2)),
        (0, _build_doubling_sum(1)),
    ]
    assert run_fits(_create_full_and_subset_dfs(spark, 5), fits) == [
        8 * 4_950,
        4 * 10,
        2 * 4_950,
    ]


def test_aggregation_accumulates_across_blocks_within_a_task(spark):
    blocks_per_task = AggregationPass(
        lambda block: 1, extend=lambda acc, block: acc + 1, finish=lambda acc: [acc]
    )
    assert single_pass(
        _create_full_and_subset_dfs(spark, 2, n_rows=50_000), blocks_per_task
    ) == [[3, 3], [1]]


def test_fit_recovers_from_cache_eviction_and_unpersists_its_rdds(spark, monkeypatch):
    monkeypatch.setattr(row_blocks, "_UPDATES_PER_CACHE", 2)
    monkeypatch.setattr(row_blocks, "_CACHES_PER_CHECKPOINT", 2)
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    initial_rdd_ids = set(get_cached_rdds())

    def fit_with_cache_eviction():
        for _ in range(3):
            total = yield from _build_doubling_sum(3)
            for rdd_id in set(get_cached_rdds()) - initial_rdd_ids:
                get_cached_rdds()[rdd_id].unpersist(True)
        return total

    assert run_fits(
        _create_full_and_subset_dfs(spark, 2), [(1, fit_with_cache_eviction())]
    ) == [2**9 * 10]
    assert set(get_cached_rdds()) <= initial_rdd_ids


def test_summary_is_broadcast_only_within_row_limit(spark, monkeypatch):
    df = spark.range(10**9)
    summary = spark.range(10).selectExpr("id", "id * 2 AS twice")
    assert "LocalTableScan" in get_physical_plan(
        df.join(small_tables.broadcast_if_small(summary), "id")
    )
    monkeypatch.setattr(small_tables, "MAX_BROADCAST_ROWS", 9)
    assert small_tables.broadcast_if_small(summary) is summary


def test_summary_join_uses_aqe_skew_join_for_hot_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    df = session.range(0, 20_000, numPartitions=4).selectExpr(
        "id", "if(id % 10 = 0, id, -1) AS key"
    )
    joined = df.join(summarize_for_join(df, "key", F.count("*").alias("n")), "key")
    assert sum(
        row.n for row in joined.collect()
    ) == 18_000**2 + 2_000 and "skew=true" in get_physical_plan(joined)


def test_collect_bounded_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="Too many things"):
        small_tables.collect_bounded(spark.range(4), 3, "things")
