"""Rank documents by quality with a Bradley-Terry model.

A document's strength is a linear function of its text features. The probability that one document is preferred to
another is the logistic function of the difference in their strengths. Pairwise preferences only determine relative
strength, so the rejection threshold is set at a quantile of the strengths across the whole corpus.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwright import storage
from foldwright.llm.corpus import (
    deduplicate_valid_labels,
    sample_by_hash,
    materialize,
    make_text_udf,
    texts,
)
from foldwright.llm.logistic import minimize_logistic_loss
from foldwright.llm.words import TokenizedTexts, sequence_hashes

_SENTENCE_PUNCTUATION = ".,;:?'\"()-"
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "sentence_marks": _SENTENCE_PUNCTUATION,
    "symbols": "".join(
        char for char in string.punctuation if char not in _SENTENCE_PUNCTUATION
    ),
    "line_breaks": "\n",
}
_BYTE_CLASS_MATRIX = np.array(
    [[chr(code) in chars for chars in _BYTE_CLASSES.values()] for code in range(256)],
    float,
)
_IS_PUNCTUATION = np.array([chr(code) in string.punctuation for code in range(256)])
FEATURES = (
    *_BYTE_CLASSES,
    "mark_words",
    "echoed_words",
    "repeated_trigrams",
    "word_length",
    "length",
)

# Clipping features and binning strengths bounds the size of the histogram used to compute exact quantiles.
_MAX_Z_SCORE = 6.0
_STEPS_PER_UNIT = 1000


def _features(batch: list[bytes]) -> np.ndarray:
    """Extract ``FEATURES`` per text: square roots of byte and word ratios, log bytes per word and log word count."""
    words = TokenizedTexts.of(batch)
    hashes = words.hashes()
    trigrams = sequence_hashes(hashes, 3)
    starts_with_punct = _IS_PUNCTUATION[
        np.frombuffer(words.data, np.uint8)[words.starts]
    ]
    word_counts = np.zeros((len(batch), 3))
    for row, (start, stop) in enumerate(pairwise(words.offsets.tolist())):
        doc_hashes = hashes[start:stop]
        sorted_trigrams = np.sort(trigrams[start : max(start, stop - 2)])
        masks = (
            starts_with_punct[start:stop],
            doc_hashes[1:] == doc_hashes[:-1],
            sorted_trigrams[1:] == sorted_trigrams[:-1],
        )
        word_counts[row] = [np.count_nonzero(mask) for mask in masks]
    byte_counts = np.array(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            @ _BYTE_CLASS_MATRIX
            for text in batch
        ]
    )
    n_bytes = np.maximum([len(text) for text in batch], 1)
    n_words = np.maximum(words.counts, 1)
    ratios = np.hstack([byte_counts / n_bytes[:, None], word_counts / n_words[:, None]])
    return np.column_stack(
        [np.sqrt(ratios), np.log(n_bytes / n_words), np.log(n_words)]
    )


def _standardize(
    features: np.ndarray, centre: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    return np.clip((features - centre) / scale, -_MAX_Z_SCORE, _MAX_Z_SCORE)


@dataclass(frozen=True)
class QualityRanker:
    """A linear ranking model over the standardized ``FEATURES``."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Write each feature's centre, scale and weight to a new directory."""
        feature_params = dict(
            zip(
                FEATURES,
                np.column_stack([self.centre, self.scale, self.weights]).tolist(),
            )
        )
        storage.write_json(spark, storage.join(path, "ranker.json"), feature_params)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityRanker:
        """Load a saved ranker."""
        feature_params = storage.read_json(spark, storage.join(path, "ranker.json"))
        return cls(*np.array([feature_params[name] for name in FEATURES]).T)

    def strengths(self, docs: DataFrame) -> DataFrame:
        """Compute and materialize ``(doc_id, strength)`` for each input row.

        Strength depends only on the text. All features of an empty text are 0.
        """

        def compute_strengths(batch: list[bytes]) -> np.ndarray:
            return (
                _standardize(_features(batch), self.centre, self.scale) * self.weights
            ).sum(axis=1)

        strength = make_text_udf(lambda: compute_strengths, "double")
        return materialize(
            texts(docs).select("doc_id", strength.alias("strength")),
            "quality-strengths",
        )


def preferences_from_labels(
    labels: DataFrame, max_labelled: int = 40_000, pairs_per_doc: int = 4
) -> DataFrame:
    """Build ``(winner_id, loser_id)`` pairs from ``(doc_id, label)``, preferring label 1 to label 0.

    Rows containing nulls are dropped, and at most ``max_labelled`` documents are sampled by a hash of the id. Each
    majority-class document is paired with ``pairs_per_doc`` random minority-class documents. The result is empty if
    only one class is present.
    """
    sample = materialize(
        sample_by_hash(deduplicate_valid_labels(labels), max_labelled, "doc_id"),
        "quality-sample",
    )
    num_buckets = max(
        1, min(sample.selectExpr("count_if(label = 1)", "count_if(label = 0)").first())
    )
    draws = sample.withColumn(
        "draw", F.explode(F.sequence(F.lit(1), F.lit(pairs_per_doc)))
    )
    hash_order_window = Window.partitionBy("draw", "label").orderBy(
        F.xxhash64("draw", "doc_id"), "doc_id"
    )
    draws = draws.withColumn(
        "seat", F.row_number().over(hash_order_window) % num_buckets
    )
    winners = draws.filter("label = 1").selectExpr(
        "draw", "seat", "doc_id AS winner_id"
    )
    losers = draws.filter("label = 0").selectExpr("draw", "seat", "doc_id AS loser_id")
    return winners.join(losers, ["draw", "seat"]).select("winner_id", "loser_id")


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 160_000,
    penalty: float = 1.0,
) -> QualityRanker:
    """Fit a ranker on at most ``max_pairs`` rows of ``(winner_id, loser_id)``, sampled by hash.

    Pairs with a null or unknown id are dropped. If several texts share an id, one is chosen deterministically. With no
    pairs, the ranker gives every document the same strength.
    """
    pairs = preferences.selectExpr(
        "bigint(winner_id) AS winner_id", "bigint(loser_id) AS loser_id"
    ).dropna()
    pairs = materialize(
        sample_by_hash(pairs, max_pairs, *pairs.columns), "quality-pairs"
    )
    referenced_ids = pairs.selectExpr(
        "explode(array(winner_id, loser_id)) AS doc_id"
    ).distinct()
    features = make_text_udf(
        lambda: lambda batch: list(_features(batch)), "array<double>"
    )
    sample = (
        texts(docs)
        .join(F.broadcast(referenced_ids), "doc_id", "semi")
        .select("doc_id", features.alias("features"))
    )
    sample = (
        sample.groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    if not len(sample):
        return QualityRanker(
            np.zeros(len(FEATURES)), np.ones(len(FEATURES)), np.zeros(len(FEATURES))
        )

    ids = sample["doc_id"].to_numpy()
    feature_matrix = np.stack(sample["features"].to_numpy())
    centre = feature_matrix.mean(axis=0)
    scale = np.where(feature_matrix.std(axis=0) > 1e-9, feature_matrix.std(axis=0), 1.0)
    feature_matrix = _standardize(feature_matrix, centre, scale)
    id_pairs = np.column_stack(
        [column.to_numpy() for column in pairs.toArrow().columns]
    )
    winners, losers = np.searchsorted(
        ids, id_pairs[np.isin(id_pairs, ids).all(axis=1)]
    ).T
    weights = minimize_logistic_loss(
        feature_matrix[winners] - feature_matrix[losers],
        np.zeros(len(FEATURES)),
        penalty,
    )
    return QualityRanker(centre, scale, weights)


def _histogram(strengths: DataFrame, *count_exprs: str) -> list[np.ndarray]:
    strength_bin = F.floor(F.col("strength") * _STEPS_PER_UNIT).alias("step")
    table = (
        strengths.groupBy(strength_bin)
        .agg(*map(F.expr, count_exprs))
        .toArrow()
        .sort_by("step")
    )
    return [column.to_numpy() for column in table.columns]


def calibrated_reject_share(strengths: DataFrame, labels: DataFrame) -> float:
    """Return the quantile of all strengths that best separates labels 0 and 1, taking the middle one on ties.

    Return 0 if no document is labelled 0.
    """
    labelled = strengths.join(deduplicate_valid_labels(labels), "doc_id", "left")
    _, counts, positives, negatives = _histogram(
        labelled, "count(*)", "count_if(label = 1)", "count_if(label = 0)"
    )
    if not negatives.any():
        return 0.0
    errors = np.cumsum(np.append(0, positives - negatives))
    best_splits = np.flatnonzero(errors == errors.min())
    return float(counts[: best_splits[len(best_splits) // 2]].sum() / counts.sum())


def threshold_by_quantile(strengths: DataFrame, reject_share: float) -> DataFrame:
    """Flag the bottom ``reject_share`` of rows as rejected; return ``doc_id``, ``strength``, ``score`` and ``kept``.

    ``score`` is the probability of being preferred to a document at the threshold, so kept rows score at least 0.5.
    Strengths in the same 0.001-wide bin are tied, and ties at the threshold are kept.
    """
    if not 0 <= reject_share <= 1:
        raise ValueError("reject_share must lie between 0 and 1")
    bins, counts = _histogram(strengths, "count(*)")
    threshold = 0.0
    if len(bins):
        num_rejected_bins = np.searchsorted(
            np.cumsum(counts), round(reject_share * counts.sum()), "right"
        )
        edges = np.concatenate(
            [bins[:1] - _STEPS_PER_UNIT, bins, bins[-1:] + _STEPS_PER_UNIT]
        )
        threshold = (
            float(edges[num_rejected_bins] + 1 + edges[num_rejected_bins + 1])
            / 2
            / _STEPS_PER_UNIT
        )
    score = 1 / (1 + F.exp(threshold - F.col("strength")))
    return strengths.select(
        "doc_id", "strength", score.alias("score"), (score >= 0.5).alias("kept")
    )
