"""Integration tests for the text jobs on the sample tables."""

import hashlib
import zlib

import numpy as np
import pytest

from foldwright.llm import jobs, jobs_sql
from tests.llm.test_near_duplicates import classes
from tests.llm.test_personal_data import find_pii_spans
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    load_sample_table,
)

EXPECTED_SQL_BY_JOB = {
    jobs.benchmark_contamination: jobs_sql.CONTAMINATION_MATCHES,
    jobs.repeated_passage_removal: jobs_sql.WORDS_OUTSIDE_REPEATS,
    jobs.exact_duplicate_groups: jobs_sql.EXACT_DUPLICATE_GROUPS,
}


def run_job_and_join_documents(job, spark, data_dir):
    result_pdf = job(spark, data_dir).toPandas()
    docs_pdf = load_sample_table(data_dir, "documents")
    assert sorted(result_pdf.doc_id) == sorted(docs_pdf.doc_id)
    return result_pdf.merge(docs_pdf)


def assign_folds(docs_pdf, n_folds):
    return docs_pdf.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_folds
    )


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), data_dir, EXPECTED_SQL_BY_JOB[job])


def test_pii_counts_and_hashes_match_reference(spark, data_dir):
    for row in run_job_and_join_documents(
        jobs.personal_data_spans, spark, data_dir
    ).itertuples():
        spans = [
            f"{kind}:{start}:{end}" for kind, start, end in find_pii_spans(row.text)
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
        assert set(spans) <= set(row.spans.split(","))


def test_language_model_outperforms_unigrams_on_held_out_documents(spark, data_dir):
    scores_pdf = run_job_and_join_documents(jobs.language_model_scores, spark, data_dir)
    assert scores_pdf.held_out.equals(assign_folds(scores_pdf, 7) == 2)
    assert set(scores_pdf.train_tokens) == {
        scores_pdf.n_tokens[~scores_pdf.held_out].sum()
    }
    assert (
        scores_pdf.score[scores_pdf.held_out].sum()
        > 0.9 * scores_pdf.base_score[scores_pdf.held_out].sum()
    )


@pytest.mark.parametrize(
    "job, label, folds, fold, accuracy",
    [
        (jobs.toxicity_scores, "toxic", 4, 2, 0.94),
        (jobs.quality_scores, "quality", 3, 1, 0.98),
    ],
)
def test_classifiers_meet_accuracy_threshold_on_held_out_documents(
    spark, data_dir, job, label, folds, fold, accuracy
):
    scores_pdf = run_job_and_join_documents(job, spark, data_dir)
    assert (
        scores_pdf.held_out.equals(assign_folds(scores_pdf, folds) == fold)
        and scores_pdf.score.between(0, 1).all()
    )
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        load_sample_table(data_dir, "labels")
    )
    assert (held_out_pdf.predicted == held_out_pdf[label]).mean() >= accuracy


def test_blocks_spam_hosts_when_no_rule_matches(spark, data_dir):
    verdicts_pdf = jobs.url_verdicts(spark, data_dir).toPandas()
    model_blocked_pdf = verdicts_pdf[
        verdicts_pdf.rule.isna() & (verdicts_pdf.verdict == "block")
    ]
    assert sorted(verdicts_pdf.page_id) == sorted(
        load_sample_table(data_dir, "pages").page_id
    )
    assert (
        len(model_blocked_pdf)
        and model_blocked_pdf.host.str.contains("adult|spam|casino|bets|pills").all()
    )


def test_mixture_matches_target_weights_by_true_language(spark, data_dir):
    rates_pdf = run_job_and_join_documents(jobs.mixture_rates, spark, data_dir)
    token_shares = (rates_pdf.rate * rates_pdf.n_tokens).groupby(
        rates_pdf.lang
    ).sum() / rates_pdf.n_tokens.sum()
    assert token_shares.to_dict() == pytest.approx(jobs.LANGUAGE_WEIGHTS, abs=0.005)
    assert np.mean(rates_pdf.domain == rates_pdf.lang) > 0.98


def test_near_duplicate_clusters_match_brute_force(spark, data_dir):
    rows = list(
        load_sample_table(data_dir, "documents")[["doc_id", "text"]].itertuples(
            index=False
        )
    )
    assert_same_rows(
        collect_sorted_rows(jobs.near_duplicate_classes(spark, data_dir)),
        classes(rows, 85, 3),
    )
