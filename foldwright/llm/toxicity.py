"""Toxicity scoring based on fuzzy lexicon matches and their context.

Each match contributes its term's weight, discounted for variants and heavily discounted when the term is quoted or
discussed rather than directed at someone. The score increases with the total weight in the text's worst word window
and in its average window. The lexicon, an allowlist of harmless variants and the score calibration are learned from
a bounded sample of labelled documents. Scoring is a projection and requires no shuffle.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright import storage
from foldwright.llm.corpus import (
    deduplicate_valid_labels,
    sample_by_hash,
    materialize,
    make_text_udf,
    texts,
)
from foldwright.llm.lexicon import Lexicon, LexiconAutomaton, Match, Term
from foldwright.llm.logistic import minimize_logistic_loss, sigmoid

WINDOW_WORDS = 200
CONTEXT_WEIGHTS = {"quoted": 0.05, "reported": 0.2, "plain": 1.0, "addressed": 1.5}
_CONTEXT_CHARACTERS = 40
_QUOTATION = re.compile(
    r'"[^"\n]{1,300}"|[“„][^“”„\n]{1,300}[”“]|«[^«»\n]{1,300}»|^>.*', re.MULTILINE
)
# Cues for reported speech or word mentions, and for direct address. Up to three words may separate cue and term.
_REPORTING, _ADDRESSING = (
    re.compile(rf"(?i)\b(?:{cues})(?:[ ,:'’]+\w+){{0,3}}[ ,:']+\Z")
    for cues in (
        "said|says|wrote|called|calling|quoted?|word|term|slur|insult",
        "you|your|u|ur",
    )
)

_STEM_LENGTHS = (5, 7)
_MIN_TERM_LENGTH, _MAX_TERM_LENGTH = 3, 40
_MIN_TOXIC_DOCUMENTS = 3
_MIN_WORD_PRECISION = 0.7
_MIN_STEM_PRECISION = 0.5
_MIN_ATTRIBUTION_SHARE = 0.04
_ATTRIBUTION_ITERATIONS = 2
_VARIANT_DISCOUNT = 0.8
_RESULT_SCHEMA = (
    "struct<score: double, worst_window: double, average_window: double, hits: array<struct<"
    "start: int, end: int, word: string, term: string, exact: boolean, context: string, weight: double>>>"
)


def _classify_context(text: str, start: int, quote_bounds: list[int]) -> str:
    if bisect_right(quote_bounds, start) % 2:
        return "quoted"
    window = text, max(0, start - _CONTEXT_CHARACTERS), start
    return (
        "addressed"
        if _ADDRESSING.search(*window)
        else "reported" if _REPORTING.search(*window) else "plain"
    )


def _build_hits(text: str, matches: list[Match], doc_offset: int) -> list[tuple]:
    quote_bounds = [
        bound for quotation in _QUOTATION.finditer(text) for bound in quotation.span()
    ]
    hits = []
    for start, end, (exact, weight, term) in matches:
        start, end = start - doc_offset, end - doc_offset
        context = _classify_context(text, start, quote_bounds)
        hits.append(
            (
                start,
                end,
                text[start:end].lower(),
                term,
                exact,
                context,
                weight * CONTEXT_WEIGHTS[context],
            )
        )
    return hits


def _features(worst_window: np.ndarray, average_window: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(worst_window)), np.log1p(worst_window), np.log1p(average_window)]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon-based toxicity scorer.

    ``harmless`` is an allowlist of words that never match. ``coefficients`` holds the intercept and the weights of
    the worst-window and average-window features.
    """

    lexicon: Lexicon
    harmless: frozenset[str] = frozenset()
    coefficients: tuple[float, ...] = (-3.0, 4.0, 2.0)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory as human-readable, editable JSON."""
        terms = [term._asdict() for term in self.lexicon.terms]
        payload = {
            "terms": terms,
            "harmless": sorted(self.harmless),
            "coefficients": self.coefficients,
        }
        storage.write_json(spark, storage.join(path, "toxicity.json"), payload)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a saved model."""
        payload = storage.read_json(spark, storage.join(path, "toxicity.json"))
        lexicon = Lexicon([Term(**term) for term in payload["terms"]])
        return cls(
            lexicon, frozenset(payload["harmless"]), tuple(payload["coefficients"])
        )

    def _judge(self, automaton: LexiconAutomaton, batch: list[bytes]) -> list[tuple]:
        decoded = [text.decode(errors="replace") for text in batch]
        joined = "\n".join(decoded)
        doc_offsets = np.cumsum([0, *(len(text) + 1 for text in decoded)]).tolist()
        matches, word_starts = automaton.scan(joined)
        matches_by_row: dict[int, list[Match]] = {}
        for match in matches:
            if joined[match.start : match.end].lower() not in self.harmless:
                matches_by_row.setdefault(
                    bisect_right(doc_offsets, match.start) - 1, []
                ).append(match)

        worst = np.zeros(len(decoded))
        total = np.zeros(len(decoded))
        hits = [[] for _ in decoded]
        word_starts = np.ascontiguousarray(word_starts)
        for row, row_matches in matches_by_row.items():
            hits[row] = _build_hits(decoded[row], row_matches, doc_offsets[row])
            positions = np.searchsorted(
                word_starts, [match.start for match in row_matches]
            )
            prefix_sums = np.cumsum([0, *(hit[-1] for hit in hits[row])])
            worst[row] = (
                prefix_sums[np.searchsorted(positions, positions + WINDOW_WORDS)]
                - prefix_sums[:-1]
            ).max()
            total[row] = prefix_sums[-1]
        average = total / np.maximum(
            np.diff(np.searchsorted(word_starts, doc_offsets)) / WINDOW_WORDS, 1
        )
        scores = sigmoid(_features(worst, average) @ self.coefficients)
        return list(zip(scores.tolist(), worst.tolist(), average.tolist(), hits))

    def verdict(self) -> Column:
        """Return the results of ``score`` as a single struct column, computed from the ``text`` column."""

        def make_scorer() -> Callable[[list[bytes]], list[tuple]]:
            automaton = LexiconAutomaton(self.lexicon)
            return lambda batch: self._judge(automaton, batch)

        return make_text_udf(make_scorer, _RESULT_SCHEMA)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1), ``worst_window``, ``average_window`` and ``hits`` for each input row.

        Scores depend only on the text, so null and duplicate ids have no effect. Null or empty text has no hits and
        gets the same score as any other text without hits.
        """
        return (
            texts(docs)
            .select("doc_id", self.verdict().alias("verdict"))
            .select("doc_id", "verdict.*")
        )

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns."""
        return docs.where(self.verdict()["score"] < threshold)


def _term_occurrences(sample: DataFrame) -> DataFrame:
    """Return one ``(document, label, term)`` row per distinct term in each document. Stems end in an asterisk."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}\p{M}]+"))
    tokenized = sample.select(
        F.xxhash64("text").alias("document"), "label", words.alias("words")
    )
    stem_exprs = [
        f"transform(filter(words, w -> length(w) >= {n}), w -> left(w, {n}) || '*')"
        for n in _STEM_LENGTHS
    ]
    terms = F.concat(
        "words", *(F.array_distinct(F.expr(stem_expr)) for stem_expr in stem_exprs)
    )
    return tokenized.select("document", "label", F.explode(terms).alias("term"))


def _learn_terms(sample: DataFrame, max_terms: int) -> list[Term]:
    """Learn words and stems that occur mostly in toxic documents and do not merely co-occur with stronger terms.

    Each toxic document distributes one unit of attribution among its candidate terms, in proportion to their current
    attribution across documents. Rare words in a heavily duplicated toxic text receive almost none. A term's weight
    increases with its precision and with its attribution relative to the number of clean documents containing it.
    """
    counts = (
        _term_occurrences(sample)
        .groupBy("term")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("seen"))
    )
    min_precision = (
        f"if(endswith(term, '*'), {_MIN_STEM_PRECISION}, {_MIN_WORD_PRECISION})"
    )
    counts = counts.where(
        f"toxic >= {_MIN_TOXIC_DOCUMENTS} AND toxic >= {min_precision} * seen"
    )
    counts = counts.where(F.length("term").between(_MIN_TERM_LENGTH, _MAX_TERM_LENGTH))
    candidates = materialize(
        counts.orderBy(F.desc("toxic"), "term").limit(max_terms), "toxic-terms"
    )
    occurrences = _term_occurrences(sample.where("label = 1")).join(
        F.broadcast(candidates), "term"
    )
    occurrences = (
        occurrences.drop("label")
        .toArrow()
        .to_pandas()
        .sort_values(["term", "document"])
    )

    terms = []
    for _, group in occurrences.groupby(
        occurrences["term"].map(lambda term: term.find("*"))
    ):
        doc_ids, (term_ids, names) = pd.factorize(group["document"])[0], pd.factorize(
            group["term"]
        )
        n_toxic, n_total = (
            group.drop_duplicates("term")[["toxic", "seen"]].to_numpy(float).T
        )
        attribution = n_toxic
        for _ in range(_ATTRIBUTION_ITERATIONS):
            attribution = np.bincount(
                term_ids,
                attribution[term_ids]
                / np.bincount(doc_ids, attribution[term_ids])[doc_ids],
            )
        weights = (
            n_toxic
            / (n_total + 2)
            * np.sqrt(attribution / (attribution + n_total - n_toxic + 1))
        )
        for term_id in np.flatnonzero(attribution >= _MIN_ATTRIBUTION_SHARE * n_toxic):
            name = names[term_id]
            weight = float(weights[term_id])
            terms.append(
                Term(
                    name.removesuffix("*"),
                    weight,
                    _VARIANT_DISCOUNT * weight,
                    name.endswith("*"),
                )
            )
    return terms


def _exempt_clean_variants(
    model: ToxicityModel, sample: DataFrame, max_variants: int
) -> ToxicityModel:
    """Allowlist low-precision variants and scale each term's variant weight by its smoothed share of toxic variants."""
    variants = sample.select("label", F.inline(model.verdict()["hits"])).where(
        "NOT exact AND context != 'quoted'"
    )
    is_toxic = (F.avg("label") >= _MIN_WORD_PRECISION).alias("toxic")
    stats = variants.groupBy("word", "term").agg(is_toxic, F.count("*").alias("seen"))
    stats = stats.orderBy(F.desc("seen"), "word").limit(max_variants).collect()
    n_variants = Counter(row.term for row in stats)
    n_toxic = Counter(row.term for row in stats if row.toxic)
    terms = [
        term._replace(
            variant_weight=term.variant_weight
            * (1 + n_toxic[term.text])
            / (1 + n_variants[term.text])
        )
        for term in model.lexicon.terms
    ]
    return ToxicityModel(
        Lexicon(terms), frozenset(row.word for row in stats if not row.toxic)
    )


def _calibrate(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    scored = sample.select("label", model.verdict().alias("verdict"))
    scored = scored.select(
        "label", "verdict.worst_window", "verdict.average_window"
    ).toArrow()
    label, worst, average = (column.to_numpy() for column in scored.columns)
    signed_features = _features(worst, average) * (2 * label - 1)[:, None]
    coefficients = minimize_logistic_loss(
        signed_features, np.array(model.coefficients), penalty=1.0
    )
    return replace(model, coefficients=tuple(coefficients.tolist()))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 50_000,
    max_terms: int = 5_000,
    max_variants: int = 50_000,
) -> ToxicityModel:
    """Fit a toxicity model on at most ``max_labelled`` documents, sampled by id hash.

    The model is sent to every task, so it keeps only the most frequent ``max_terms`` terms and ``max_variants``
    variants. ``labels`` has ``doc_id`` and ``label`` (1 for toxic, 0 for clean); rows with a null in either are
    dropped. Identical texts are deduplicated and labelled toxic if any copy is. Without toxic examples, the lexicon
    is empty and no text is scored as toxic.
    """
    label_sample = sample_by_hash(
        deduplicate_valid_labels(labels), max_labelled, "doc_id"
    )
    sample = (
        texts(docs)
        .join(F.broadcast(label_sample), "doc_id")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )
    sample = materialize(sample, "toxicity-sample")
    model = ToxicityModel(Lexicon(_learn_terms(sample, max_terms)))
    return _calibrate(_exempt_clean_variants(model, sample, max_variants), sample)
