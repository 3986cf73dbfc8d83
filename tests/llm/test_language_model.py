"""Tests for the deleted interpolation language model against an in-memory reference implementation."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwright.llm import ngram_counts
from foldwright.llm.language_model import score_with_language_model
from tests.llm.support import EDGE_CASE_ROWS, documents, words
from tests.support import assert_same_rows, collect_sorted_rows


def extract_trigrams(text):
    tokens = ["start", "start", *(text or "").encode().lower().split(), "end"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def count_ngrams(texts):
    """Count n-grams of orders 1 to 3 and their contexts, keyed with None in place of the last token."""
    ngrams = [
        trigram[offset:]
        for text in texts
        for trigram in extract_trigrams(text)
        for offset in range(3)
    ]
    return Counter(ngrams) + Counter((*ngram[:-1], None) for ngram in ngrams)


def estimate_probabilities(get_count, trigram, vocab_size):
    bucket, probs = (0, 0), [1 / vocab_size]
    for n in (1, 2, 3):
        context_count = get_count((*trigram[-n:-1], None))
        bucket = (n, context_count.bit_length()) if context_count else bucket
        probs.append(get_count(trigram[-n:]) / max(context_count, 1))
    return bucket, np.array(probs)


@pytest.fixture(scope="module")
def fitted(spark):
    rng = random.Random(0)
    phrases = [" ".join(words(rng, rng.randint(1, 4))) for _ in range(150)]
    rows = [
        (doc_id, "\n".join(rng.choices(phrases, k=rng.randint(1, 12))).capitalize())
        for doc_id in range(200)
    ]
    rows += [*EDGE_CASE_ROWS, (9_100, " ".join(rng.choices(phrases, k=4_000)))]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ngram_counts, "BLOCK_BYTES", 4_000)
        result = score_with_language_model(
            documents(spark, rows), F.expr("doc_id % 5 != 0")
        )
    train_texts = [text for doc_id, text in rows if doc_id is not None and doc_id % 5]
    counts = count_ngrams(train_texts)
    return (
        rows,
        train_texts,
        counts,
        sum(len(ngram) == 1 for ngram in counts),
        result.weights,
        collect_sorted_rows(result.scores),
    )


def test_scores_match_reference_implementation(fitted):
    rows, _, counts, vocab_size, weights, scores = fitted
    expected, total_tokens = [], counts[None,]
    for doc_id, text in rows:
        unigram_counts = np.array(
            [counts[trigram[-1:]] for trigram in extract_trigrams(text)]
        )
        estimates = [
            estimate_probabilities(counts.__getitem__, trigram, vocab_size)
            for trigram in extract_trigrams(text)
        ]
        log_probs = (
            np.log10((unigram_counts + 1) / (total_tokens + vocab_size)).sum(),
            np.log10([weights[b] @ p for b, p in estimates]).sum(),
        )
        expected.append(
            (
                doc_id,
                bool(doc_id and doc_id % 5),
                len(unigram_counts),
                np.count_nonzero(unigram_counts),
                total_tokens,
                *log_probs,
            )
        )
    assert_same_rows(scores, expected)


def test_weights_match_likelihood_of_em_on_all_held_out_tokens(fitted):
    _, train_texts, counts, vocab_size, weights, _ = fitted
    probs_by_bucket = defaultdict(list)
    for text in train_texts:
        doc_counts = count_ngrams([text])
        for trigram in extract_trigrams(text):
            bucket, probs = estimate_probabilities(
                lambda ngram: counts[ngram] - doc_counts[ngram], trigram, vocab_size
            )
            probs_by_bucket[bucket].append(probs)
    for bucket, probs in probs_by_bucket.items():
        probs = np.array(probs)
        order_mask = np.arange(4) <= bucket[0]
        em_weights = order_mask / order_mask.sum()
        for _ in range(300):
            expected_counts = order_mask + (
                probs * em_weights / (probs @ em_weights)[:, None]
            ).sum(axis=0)
            em_weights = expected_counts / expected_counts.sum()
        assert (
            np.log(probs @ weights[bucket]).mean()
            > np.log(probs @ em_weights).mean() - 0.01
        )


def test_probabilities_sum_to_one_in_seen_and_unseen_contexts(fitted):
    _, train_texts, counts, vocab_size, weights, _ = fitted
    vocabulary = [
        "unseen",
        *(ngram[0] for ngram in counts if len(ngram) == 1 and ngram[0] is not None),
    ]
    seen_trigram = extract_trigrams(train_texts[3])[2]
    for context in [
        ("start", "start"),
        seen_trigram[:2],
        ("unseen", seen_trigram[1]),
        ("unseen", "unseen"),
    ]:
        estimates = [
            estimate_probabilities(counts.__getitem__, (*context, token), vocab_size)
            for token in vocabulary
        ]
        assert sum(
            weights[bucket] @ probs for bucket, probs in estimates
        ) == pytest.approx(1)


def test_held_out_likelihood_exceeds_unigram_baseline(fitted):
    unigram_score, interpolated_score = np.sum(
        [row[-2:] for row in fitted[-1] if not row[1]], axis=0
    )
    assert interpolated_score > 0.7 * unigram_score


@pytest.mark.parametrize("rows", [[], [(1, "never seen")]])
def test_scores_are_zero_without_training_rows(spark, rows):
    scores_df = score_with_language_model(
        documents(spark, rows), F.lit(False), order=2
    ).scores
    assert collect_sorted_rows(scores_df) == [(1, False, 3, 0, 0, 0.0, 0.0)] * len(rows)
