"""Test evaluation metrics, ROC AUC and leaderboards."""

import math

import numpy as np
import pandas as pd
import pytest
from foldwright.jobs import evaluation, evaluation_sql
from tests.support import assert_matches_sql, frame


def compute_pairwise_auc(is_positive, score):
    return (np.sign(score[is_positive][:, None] - score[~is_positive]).mean() + 1) / 2


def test_approximate_roc_auc_is_close_to_exact(spark, data_dir):
    assert_matches_sql(
        evaluation.roc_auc_approx(spark, data_dir),
        data_dir,
        evaluation_sql.BINARY_ROC_AUC,
        0.002,
    )
