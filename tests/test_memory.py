"""Test driver memory usage when fitting and comparing models."""

import numpy as np
from pyspark import RDD

from foldwright.plans import row_blocks
from tests.support import fit_pipeline_on_matrix

X = np.random.default_rng(0).normal(size=(120, 2))


def test_large_summaries_are_aggregated_before_collect(spark, monkeypatch):
    labels = np.arange(120) % 2
    collected_counts = []
    original_collect = RDD.collect
    expected = fit_pipeline_on_matrix(spark, X, labels, "logistic_regression").model

    def collect_spy(rdd):
        summaries = original_collect(rdd)
        collected_counts.append(len(summaries))
        return summaries

    monkeypatch.setattr(RDD, "collect", collect_spy)
    monkeypatch.setattr(row_blocks, "_NUMBERS_FETCHED", 10)
    assert (
        fit_pipeline_on_matrix(spark, X, labels, "logistic_regression").model.scores()
        == expected.scores()
    )
    assert set(collected_counts) == {1}
