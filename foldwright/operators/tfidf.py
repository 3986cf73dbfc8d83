"""TF-IDF features over a vocabulary of the most frequent terms."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from foldwright.functions.sql import (
    quote_identifiers,
    array,
    is_in,
    let,
    literal,
    quoted,
)
from foldwright.functions.text import english_stop_words, terms
from foldwright.operators.encodings import Encoding
from foldwright.plans.scopes import Scopes
from foldwright.plans.top_rows import top_per_group


@dataclass(frozen=True)
class TfidfEncoding(Encoding):
    """Encodes text as term frequency times ``idf``, L2-normalized per row."""

    branch = "text"
    vocabulary: list[str]
    idf: list[float]

    @property
    def feature_names(self) -> list[str]:
        return [f"{self.column}__{term}" for term in self.vocabulary]

    def weights(self) -> str:
        """Build SQL for a row's non-zero weights, as a map keyed and ordered by vocabulary index."""
        vocab_terms = f"filter({terms(quoted(self.column))}, _term -> {is_in('_term', self.vocabulary)})"
        indices = f"transform({vocab_terms}, _term -> int(array_position({literal(self.vocabulary)}, _term) - 1))"
        term_freq = "(size(_places) - size(array_remove(_places, _place)))"
        entries = f"transform(array_distinct(_places), _place -> (_place, {term_freq} * {literal(self.idf)}[_place]))"
        l2_norm = "sqrt(aggregate(map_values(_raw), 0D, (_sum, _weight) -> _sum + _weight * _weight))"
        normalized = let(
            "_length",
            l2_norm,
            "transform_values(_raw, (_place, _weight) -> _weight / _length)",
        )
        return let(
            "_raw",
            let("_places", f"sort_array({indices})", f"map_from_entries({entries})"),
            normalized,
        )

    def vector(self, field: StructField) -> str:
        # Filling the gaps with runs of zeros takes one step per document term rather than per vocabulary term.
        start = "coalesce(get(_entries, _index - 1).key + 1, 0)"
        run = f"array_append(array_repeat(0D, _entry.key - {start}), _entry.value)"
        runs = f"transform(_entries, (_entry, _index) -> {run})"
        trailing_zeros = f"array_repeat(0D, {len(self.vocabulary)} - coalesce(array_max(_entries.key) + 1, 0))"
        return let(
            "_entries",
            f"map_entries({self.weights()})",
            f"flatten(array_append({runs}, {trailing_zeros}))",
        )

    def sparse_rows(self, df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Return one ``(*keep_columns, feature, weight)`` row per document and vocabulary term it contains."""
        quoted_columns = quote_identifiers(keep_columns)
        weights_df = df.selectExpr(
            *quoted_columns, f"explode({self.weights()}) AS (_place, weight)"
        )
        return weights_df.selectExpr(
            *quoted_columns,
            f"{literal(self.feature_names)}[_place] AS feature",
            "weight",
        )


def fit_tfidf(
    df: DataFrame,
    columns: Sequence[str],
    max_features: int = 100,
    stop_words: Iterable[str] | None = None,
    scopes: Scopes = Scopes(),
) -> list[list[TfidfEncoding]]:
    """Fit an encoding of the ``max_features`` most frequent terms per scope and column, breaking ties by term order.

    A term found in ``d`` of ``n`` documents has ``idf = ln((1 + n) / (1 + d)) + 1``. ``stop_words`` defaults to
    Spark's English list.
    """
    encodings = [[] for _ in range(len(scopes))]
    if not columns:
        return encodings
    stop_words = english_stop_words() if stop_words is None else stop_words

    term_arrays = array(map(terms, quote_identifiers(columns)))
    # Append each document's distinct terms to its term list so one explode yields both term and document frequency.
    fold_counts_df = (
        df.selectExpr(
            f"{scopes.fold} AS fold", f"posexplode({term_arrays}) AS (place, used)"
        )
        .selectExpr(
            "fold",
            "place",
            "size(used) AS n_used",
            "concat(used, array_distinct(used)) AS listed",
        )
        .selectExpr("fold", "place", "n_used", "posexplode(listed) AS (index, term)")
        .filter(f"NOT {is_in('term', stop_words)}")
        .groupBy("fold", "place", "term")
        .agg(
            F.expr("count_if(index < n_used) AS uses"),
            F.expr("count_if(index >= n_used) AS texts"),
        )
    )
    scope_groups = scopes.spread(fold_counts_df).groupBy("scope", "place", "term")
    counts_df = scope_groups.agg(
        F.sum("uses").alias("uses"), F.sum("texts").alias("texts")
    )
    vocabulary_df = top_per_group(
        counts_df, ["scope", "place"], ["uses DESC", "term"], max_features
    )

    doc_counts = scopes.sizes(df)
    idf = defaultdict(dict)
    for row in sorted(vocabulary_df.collect()):
        idf[row.scope, row.place][row.term] = (
            math.log((1 + doc_counts[row.scope]) / (1 + row.texts)) + 1
        )
    for (scope, col_idx), idf_by_term in idf.items():
        encodings[scope].append(
            TfidfEncoding(
                columns[col_idx], list(idf_by_term), list(idf_by_term.values())
            )
        )
    return encodings
