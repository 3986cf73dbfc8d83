"""Per-fold features derived from a single shared vector.

Each fold has its own imputation values, scales, categories and vocabulary. Storing a feature vector per fold would
duplicate the training data, so each column is stored once and every pass applies the fold's parameters to its block.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
from pyspark.sql.types import StructField

from foldwright.functions.sql import array, quoted
from foldwright.operators.encodings import (
    Encoding,
    NumericEncoding,
    OneHotEncoding,
    OrdinalEncoding,
)
from foldwright.operators.preprocessing import PreprocessorModel
from foldwright.operators.target import MISSING_CATEGORY, class_index_expr
from foldwright.operators.tfidf import TfidfEncoding

# Maps the stored values ``[entry, row]`` of one column to its features ``[feature, row]``.
_Conversion = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class _CategoryIndexEncoding(Encoding):
    """Encodes a value as its index in ``categories``, with -2 for nulls and -1 for unseen values."""

    categories: list[str]

    def vector(self, field: StructField) -> str:
        string_expr = f"string({quoted(field.name)})"
        return array(
            [
                f"if({string_expr} IS NULL, -2D, {class_index_expr(string_expr, self.categories)})"
            ]
        )


def _build_shared_encoding(encodings: Sequence[Encoding]) -> Encoding:
    first = encodings[0]
    if all(enc == first for enc in encodings):
        return first
    match first:
        case NumericEncoding():
            return NumericEncoding(first.column, math.nan, 0)
        case OneHotEncoding():
            return _CategoryIndexEncoding(
                first.column,
                sorted({name for enc in encodings for name in enc.flagged}),
            )
        case OrdinalEncoding():
            return _CategoryIndexEncoding(
                first.column,
                sorted({name for enc in encodings for name in enc.categories}),
            )
        case TfidfEncoding():
            vocabulary = sorted({term for enc in encodings for term in enc.vocabulary})
            return TfidfEncoding(first.column, vocabulary, [1.0] * len(vocabulary))
    raise TypeError(f"The folds cannot share a {type(first).__name__}")


def _impute_and_scale(
    fill: float, anchor: float, offset: float, scale: float, values: np.ndarray
) -> np.ndarray:
    return (np.where(np.isnan(values), fill, values) - anchor - offset) / scale


def _lookup_categories(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    return table.take(values[0].astype(np.intp), axis=1)


def _apply_idf(places: np.ndarray, idf: np.ndarray, values: np.ndarray) -> np.ndarray:
    weights = values[places] * idf[:, None]
    return weights / np.maximum(np.linalg.norm(weights, axis=0), np.finfo(float).tiny)


def _build_conversion(encoding: Encoding, shared: Encoding) -> _Conversion:
    if encoding == shared:
        return np.asarray
    if isinstance(encoding, NumericEncoding):
        return partial(
            _impute_and_scale,
            encoding.fill,
            encoding.anchor,
            encoding.offset,
            encoding.scale,
        )
    if isinstance(encoding, OneHotEncoding):
        one_hot = [
            [name == level for name in [*shared.categories, encoding.fill, None]]
            for level in encoding.flagged
        ]
        return partial(_lookup_categories, np.array(one_hot, float))
    if isinstance(encoding, OrdinalEncoding):
        code_by_category = {name: code for code, name in enumerate(encoding.categories)}
        codes = [
            code_by_category.get(name, -1)
            for name in [*shared.categories, MISSING_CATEGORY, None]
        ]
        return partial(_lookup_categories, np.array([codes], float))
    index_by_term = {term: index for index, term in enumerate(shared.vocabulary)}
    return partial(
        _apply_idf,
        np.array([index_by_term[term] for term in encoding.vocabulary]),
        np.array(encoding.idf),
    )


def _features(
    steps: Sequence[tuple[slice, _Conversion]], stored: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    columns = [
        convert(stored[column_slice].take(rows, axis=1))
        for column_slice, convert in steps
    ]
    return np.ascontiguousarray(np.vstack(columns).T)


def share_features(
    preprocessors: Sequence[PreprocessorModel],
) -> tuple[PreprocessorModel, list[Callable[[np.ndarray, np.ndarray], np.ndarray]]]:
    """Return the preprocessor that builds the shared vector, and one feature reader per input preprocessor.

    Each reader maps the stored ``[entry, row]`` values and row indices to that preprocessor's features.
    """
    encodings_by_key = defaultdict(list)
    for preprocessor in preprocessors:
        for encoding in preprocessor.encodings:
            encodings_by_key[encoding.branch, encoding.column].append(encoding)
    shared = {
        key: _build_shared_encoding(encodings)
        for key, encodings in encodings_by_key.items()
    }
    spans = pairwise(
        accumulate(
            (len(encoding.feature_names) for encoding in shared.values()), initial=0
        )
    )
    column_slices = {key: slice(*span) for key, span in zip(shared, spans)}

    def build_step(enc: Encoding) -> tuple[slice, _Conversion]:
        return column_slices[enc.branch, enc.column], _build_conversion(
            enc, shared[enc.branch, enc.column]
        )

    readers = [
        partial(_features, list(map(build_step, preprocessor.encodings)))
        for preprocessor in preprocessors
    ]
    return PreprocessorModel(preprocessors[0].recipe, list(shared.values())), readers
