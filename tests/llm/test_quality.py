"""Tests for pairwise quality ranking on held-out documents. Low-quality examples are corrupted synthetic text."""

import random

import numpy as np
import pytest

from foldwright.llm.logistic import minimize_logistic_loss, sigmoid
from foldwright.llm.quality import (
    calibrated_reject_share,
    fit_ranker,
    preferences_from_labels,
    threshold_by_quantile,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import frame, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, label int"
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(sorted(text.split()[:5] * 9)),
]


def test_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    feature_diffs = rng.normal(size=(20_000, 3))
    signs = np.where(rng.random(20_000) < sigmoid(feature_diffs @ true_weights), 1, -1)
    assert minimize_logistic_loss(
        feature_diffs * signs[:, None], np.zeros(3), 1.0
    ) == pytest.approx(true_weights, abs=0.1)


def test_rejects_corrupted_and_keeps_clean_held_out_documents(spark):
    rng = random.Random(0)
    texts = [generate_text(rng, rng.randrange(15, 200)) for _ in range(500)]
    rows = [
        (doc_id, text if doc_id % 4 else rng.choice(TEXT_CORRUPTIONS)(text))
        for doc_id, text in enumerate(texts)
    ]
    rows += [(501, generate_text(rng, 200_000)), *EDGE_CASE_ROWS]
    train_labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(300)]
    labels_df = frame(
        spark,
        LABELS_SCHEMA,
        [*train_labels, *train_labels[:9], (None, 1), (301, None), (7_777, 1)],
    )
    docs_df = documents(spark, rows)
    pairs_df = preferences_from_labels(labels_df)
    assert (
        collect_sorted_rows(pairs_df, "winner_id % 4 > 0", "loser_id % 4")
        == [(True, 0)] * 4 * 226
    )

    strengths_df = fit_ranker(docs_df, pairs_df, max_pairs=800).strengths(docs_df)
    actual = collect_sorted_rows(
        threshold_by_quantile(
            strengths_df, calibrated_reject_share(strengths_df, labels_df)
        )
    )
    assert len(actual) == len(rows) and all(
        0 <= score <= 1 and is_kept == (score >= 0.5) for _, _, score, is_kept in actual
    )
    assert (
        np.mean(
            [
                is_kept == (doc_id % 4 > 0)
                for doc_id, _, _, is_kept in actual
                if doc_id in range(300, 502)
            ]
        )
        >= 0.98
    )


@pytest.mark.parametrize(
    "share, n_kept", [(0, 10), (0.2, 8), (0.4, 7), (0.6, 4), (1, 0)]
)
def test_quantile_threshold_does_not_split_ties(spark, share, n_kept):
    strengths_df = frame(
        spark,
        "doc_id bigint, strength double",
        enumerate([-9, -1, 0, 2, 2, 2, 2.002, 5, 6, 900]),
    )
    assert threshold_by_quantile(strengths_df, share).filter("kept").count() == n_kept


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_keeps_all_rows_without_preference_pairs(spark, rows):
    docs_df = documents(spark, rows)
    labels_df = frame(spark, LABELS_SCHEMA, [(9_004, 1)])
    strengths_df = fit_ranker(docs_df, preferences_from_labels(labels_df)).strengths(
        docs_df
    )
    ranked_df = threshold_by_quantile(
        strengths_df, calibrated_reject_share(strengths_df, labels_df)
    )
    assert collect_sorted_rows(ranked_df, "kept") == [(True,)] * len(rows)
