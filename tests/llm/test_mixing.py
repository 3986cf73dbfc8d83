"""Tests for domain posteriors and the sampling rates fitted to target mixture weights."""

import random

import numpy as np
import pytest

from foldwright.llm import mixing
from foldwright.llm.mixing import DomainClassifier, fit_mixture
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import frame, get_physical_plan, collect_sorted_rows

LABELLED_SCHEMA = "text string, domain string"
DOMAINS = ["code", "law", "news"]


def generate_domain_text(rng, domain, n_words):
    """Generate text mostly from a vocabulary shared by all domains, so short texts are ambiguous."""
    return " ".join(
        f"{domain if rng.random() < 0.3 else 'any'}{rng.randrange(30)}"
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(0)
    rows = [(generate_domain_text(rng, domain, 60), domain) for domain in DOMAINS * 40]
    return DomainClassifier.fit(
        frame(
            spark, LABELLED_SCHEMA, [*rows, *rows[:3], (None, "law"), ("text", None)]
        ),
        100,
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    true_domains = rng.choices(DOMAINS, [7, 2, 1], k=1_500)
    return (
        true_domains,
        [
            (doc_id, generate_domain_text(rng, domain, rng.randrange(1, 80)))
            for doc_id, domain in enumerate(true_domains)
        ]
        + EDGE_CASE_ROWS,
    )


def test_expected_tokens_match_targets_and_resampling_follows_rates(
    spark, classifier, corpus
):
    true_domains, rows = corpus
    docs_df = documents(spark, rows)
    mixture = fit_mixture(
        docs_df,
        classifier,
        {"code": 2, "law": 1, "news": 1, "unlabelled": 5},
        total_tokens=40_000,
    )
    rates_pdf = mixture.rates().toPandas().sort_values("doc_id")
    posteriors = np.stack(rates_pdf.posterior)
    assert list(rates_pdf.n_tokens) == [
        len((text or "").encode().split()) for _, text in rows
    ]
    assert (
        posteriors.sum(axis=1) == pytest.approx(1)
        and np.mean(rates_pdf.domain[:1_500] == true_domains) > 0.95
    )
    assert (
        rates_pdf.rate * rates_pdf.n_tokens
    ).to_numpy() @ posteriors == pytest.approx([20_000, 10_000, 10_000], rel=1e-3)
    assert (
        rates_pdf.copies * rates_pdf.n_tokens
    ).to_numpy() @ posteriors == pytest.approx([20_000, 10_000, 10_000], rel=0.1)
    assert (
        rates_pdf.rate.min() >= 0
        and (rates_pdf.copies - rates_pdf.rate).abs().max() < 1
    )

    resampled_df = mixture.resample(docs_df)
    assert resampled_df.columns == docs_df.columns and not any(
        name in get_physical_plan(resampled_df)
        for name in ("Python", "Pandas", "Arrow")
    )
    expected_ids = rates_pdf.doc_id.repeat(rates_pdf.copies).dropna()
    assert collect_sorted_rows(resampled_df.dropna(subset="doc_id"), "doc_id") == [
        (doc_id,) for doc_id in expected_ids
    ]


def test_rates_are_clipped_when_target_is_infeasible(spark, classifier, corpus):
    docs_df = documents(
        spark,
        [*corpus[1], (9_100, generate_domain_text(random.Random(2), "code", 100_000))],
    )
    mixture = fit_mixture(docs_df, classifier, {"news": 1}, max_rate=2, max_steps=12)
    rates_by_domain = (
        mixture.rates().where("n_tokens > 40").toPandas().groupby("domain").rate
    )
    assert (
        rates_by_domain.min().min() == 0
        and rates_by_domain.min()["news"] == rates_by_domain.max().max() == 2
    )
    assert (
        mixture.expected_tokens["code"]
        < mixture.expected_tokens["news"]
        < mixture.target_tokens["news"]
    )


def test_other_domains_meet_targets_when_one_is_missing(spark, classifier, corpus):
    rows = [
        row for domain, row in zip(*corpus) if domain != "news" and len(row[1]) > 100
    ]
    mixture = fit_mixture(
        documents(spark, rows),
        classifier,
        dict.fromkeys(DOMAINS, 1),
        30_000,
        tolerance=1e-3,
    )
    assert [mixture.expected_tokens[domain] for domain in DOMAINS] == pytest.approx(
        [10_000, 10_000, 0], abs=1_000
    )


def test_heavily_duplicated_rows_get_one_rate_per_occurrence(
    spark, classifier, monkeypatch
):
    monkeypatch.setattr(mixing, "ROWS_PER_RUN", 10)
    group_sizes = [1, 10, 11, 20, 95]
    docs_df = documents(
        spark, [(size, "law1 law2") for size in group_sizes for _ in range(size)]
    )
    rates_df = fit_mixture(docs_df, classifier, {"law": 1}, max_steps=1).rates()
    assert collect_sorted_rows(rates_df.groupBy("doc_id", "n_tokens").count()) == [
        (size, 2, size) for size in group_sizes
    ]


def test_samples_each_row_once_without_labels(spark):
    mixture = fit_mixture(
        documents(spark, EDGE_CASE_ROWS),
        DomainClassifier.fit(frame(spark, LABELLED_SCHEMA, [])),
        {"law": 1},
    )
    assert collect_sorted_rows(mixture.rates(), "domain", "copies") == [
        (None, 1)
    ] * len(EDGE_CASE_ROWS)


@pytest.mark.parametrize(
    "weights", [{}, {"law": -1, "news": 2}, {"law": float("nan")}, {"unlabelled": 1}]
)
def test_rejects_invalid_weights(spark, classifier, weights):
    with pytest.raises(ValueError):
        fit_mixture(documents(spark, []), classifier, weights)
