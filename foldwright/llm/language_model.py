"""Text scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates the uniform distribution and the maximum-likelihood estimates of every order. The
weights are bucketed by the longest context seen in training and the log2 of its count. They are fitted by
expectation-maximisation (EM) on held-out counts, leaving out one training document at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwright.llm.corpus import materialize, text_or_empty
from foldwright.llm.ngram_counts import TokenBlock, CountedCorpus, Lookup

MAX_ORDER = 4
NUM_LOG2_BUCKETS = 64
_MAX_EM_STEPS = 200
_EM_TOLERANCE = 1e-5


@dataclass(frozen=True)
class ScoredCorpus:
    """Scores and interpolation weights, indexed by highest order with a seen context and its count's bit length."""

    scores: DataFrame
    weights: np.ndarray


def _compute_mle_estimates(
    block: TokenBlock, counts: list[np.ndarray], token_totals: np.ndarray, num_docs: int
) -> tuple[np.ndarray, list]:
    """Return each token's bucket and its maximum-likelihood estimate per order (0 for an unseen context)."""
    buckets = np.zeros(len(token_totals), np.int64)
    estimates = []
    for n, count in enumerate(counts, 1):
        context_counts = (
            token_totals if n == 1 else block.preceding(counts[n - 2], num_docs)
        )
        np.copyto(
            buckets,
            n * NUM_LOG2_BUCKETS + np.frexp(context_counts)[1],
            where=context_counts > 0,
        )
        estimates.append(count / np.maximum(context_counts, 1))
    return buckets, estimates


def _counts_within_documents(ngram_ids: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
    """Count the occurrences of each token's n-gram within that token's document."""
    sorted_keys = np.sort(ngram_ids << 32 | np.arange(len(ngram_ids)))
    token_idx = sorted_keys & 0xFFFFFFFF
    run_starts = np.flatnonzero(
        np.diff(sorted_keys - token_idx + doc_idx[token_idx], prepend=-1)
    )
    run_lengths = np.diff(run_starts, append=len(ngram_ids))
    counts = np.empty_like(ngram_ids)
    counts[token_idx] = np.repeat(run_lengths, run_lengths)
    return counts


def _held_out_cells(corpus: CountedCorpus) -> pa.Table:
    """Aggregate training tokens into cells by bucket and by log2 bin of their leave-one-document-out estimates.

    The number of cells depends on the logarithm of the corpus size, so they are safe to collect to the driver.
    """
    train_tokens = corpus.train_tokens
    train_docs = corpus.train_docs
    names = [f"estimate_{n}" for n in range(1, corpus.order + 1)]

    def aggregate_block(block: TokenBlock, lookups: Iterator[Lookup]) -> pa.Table:
        doc_idx = np.repeat(np.arange(len(block.lengths)), block.lengths)
        counts = [
            totals[ngram_ids] - _counts_within_documents(ngram_ids, doc_idx)
            for ngram_ids, totals in lookups
        ]
        buckets, estimates = _compute_mle_estimates(
            block, counts, train_tokens - block.lengths[doc_idx], train_docs - 1
        )
        train_mask = block.training[doc_idx]
        cells, estimates = buckets[train_mask], [
            estimate[train_mask] for estimate in estimates
        ]
        for estimate in estimates:
            cells = cells * NUM_LOG2_BUCKETS + np.where(
                estimate > 0, 2 - np.frexp(estimate)[1], 0
            )
        cell_idx, cells = pd.factorize(cells)
        sums = {
            name: np.bincount(cell_idx, estimate).astype(float)
            for name, estimate in zip(names, estimates)
        }
        return pa.table({"cell": cells, "tokens": np.bincount(cell_idx), **sums})

    partial_sums = corpus.map_blocks(
        aggregate_block,
        ", ".join(["cell long, tokens long", *(f"{name} double" for name in names)]),
    )
    means = [(F.sum(name) / F.sum("tokens")).alias(name) for name in names]
    cells = partial_sums.groupBy("cell").agg(F.sum("tokens").alias("count"), *means)
    return materialize(cells, "held-out-cells").toArrow().sort_by("cell")


def _fit_interpolation_weights(
    cells: pa.Table, order: int, uniform_prob: float
) -> np.ndarray:
    """Fit one row of weights per bucket by EM. Each usable estimate gets a pseudocount of 1 to avoid zero weights."""
    cell, count, *columns = (column.to_numpy() for column in cells.columns)
    buckets = cell // NUM_LOG2_BUCKETS**order
    estimates = np.column_stack([np.full(len(cell), uniform_prob), *columns])
    pseudocounts = np.repeat(np.tri(order + 1), NUM_LOG2_BUCKETS, axis=0)
    weights = pseudocounts / pseudocounts.sum(axis=1, keepdims=True)
    for _ in range(_MAX_EM_STEPS):
        posteriors = weights[buckets] * estimates
        posteriors *= (count / posteriors.sum(axis=1))[:, None]
        expected = pseudocounts + np.column_stack(
            [np.bincount(buckets, p, len(pseudocounts)) for p in posteriors.T]
        )
        prev_weights = weights
        weights = expected / expected.sum(axis=1, keepdims=True)
        if np.abs(weights - prev_weights).max() < _EM_TOLERANCE:
            break
    return weights


def score_with_language_model(
    docs: DataFrame, is_training: Column, order: int = 3
) -> ScoredCorpus:
    """Train an n-gram model on the rows where ``is_training`` is true, then score every row.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended; null or empty text yields only
    the end token. ``scores`` has one row per input row: ``doc_id``, ``training``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``unigram_score`` (an add-one smoothed baseline) and ``score``.
    Both scores are log10 probabilities of the text, and are 0 if there are no training rows. All out-of-vocabulary
    words share one probability. Rows are not deduplicated, ids are only passed through, and a null flag means false.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 1 and {MAX_ORDER}")
    flag = F.coalesce(is_training, F.lit(False)).alias("training")
    corpus = CountedCorpus.count(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"), flag),
        order,
    )
    train_tokens = corpus.train_tokens
    train_docs = corpus.train_docs
    vocab_size = corpus.vocabulary + 1
    weights = _fit_interpolation_weights(_held_out_cells(corpus), order, 1 / vocab_size)

    def score_block(block: TokenBlock, lookups: Iterator[Lookup]) -> pa.Table:
        counts = [totals[ngram_ids] for ngram_ids, totals in lookups]
        buckets, estimates = _compute_mle_estimates(
            block, counts, np.full(len(block.tokens), train_tokens), train_docs
        )
        probs = sum(
            weight[buckets] * estimate
            for weight, estimate in zip(weights.T, [1 / vocab_size, *estimates])
        )
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "training": block.training,
                "n_tokens": block.lengths,
                "n_known": np.add.reduceat(counts[0] > 0, block.firsts, dtype=np.int64),
                "train_tokens": np.full(len(block.lengths), train_tokens),
                "unigram_score": np.add.reduceat(
                    np.log10((counts[0] + 1) / (train_tokens + vocab_size)),
                    block.firsts,
                ),
                "score": np.add.reduceat(np.log10(probs), block.firsts),
            }
        )

    base_schema = (
        "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long"
    )
    scores = corpus.map_blocks(
        score_block, f"{base_schema}, unigram_score double, score double"
    )
    return ScoredCorpus(scores, weights.reshape(order + 1, NUM_LOG2_BUCKETS, order + 1))
