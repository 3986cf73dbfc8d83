"""Encodings that convert a column to numeric features, and the functions that fit them.

An encoding is a small, fixed set of constants applied as a projection. It needs no join, shuffle or Python UDF
and works on both batch and streaming DataFrames. The ``fit_*`` functions process all columns and scopes in the
same passes and return one list of encodings per scope. Columns with no values get no encoding.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from foldwright.functions.columns import (
    finite_number,
    unpivot_numeric_columns,
    with_expressions,
)
from foldwright.functions.dates import calendar_part, as_timestamp_ntz
from foldwright.functions.sql import array, literal, quoted
from foldwright.operators.target import MISSING_CATEGORY, class_index_expr
from foldwright.plans.medians import NumberSummary, summarize_numbers
from foldwright.plans.scopes import Scopes
from foldwright.plans.small_tables import collect_bounded

FILL_STRATEGIES = ("median", "mean", "most_frequent", "constant")
APPROXIMATE_MEDIAN = "approximate_median"
DATE_PARTS = ("year", "month", "day", "hour", "weekday", "dayofyear")
MAX_CATEGORIES = 10_000


@dataclass(frozen=True)
class Encoding(ABC):
    """Base class for encodings that derive features from a single column."""

    branch: ClassVar[str]
    column: str

    @property
    def feature_names(self) -> list[str]:
        """The feature names, in output order."""
        return [self.column]

    @abstractmethod
    def vector(self, field: StructField) -> str:
        """Return a SQL expression for the features as an array of non-null doubles."""


@dataclass(frozen=True)
class NumericEncoding(Encoding):
    """Impute missing values, subtract ``anchor + offset`` and divide by ``scale``.

    The mean is stored in two parts to avoid precision loss for columns with large magnitude and small variance.
    """

    branch = "num"
    fill: float
    n_missing: int
    anchor: float = 0.0
    offset: float = 0.0
    scale: float = 1.0

    @property
    def mean(self) -> float:
        """The centering value: the mean of the imputed column, or 0 if scaling is disabled."""
        return self.anchor + self.offset

    def vector(self, field: StructField) -> str:
        imputed_expr = f"coalesce({finite_number(field)}, {literal(self.fill)})"
        return array(
            [
                f"({imputed_expr} - {literal(self.anchor)} - {literal(self.offset)}) / {literal(self.scale)}"
            ]
        )


@dataclass(frozen=True)
class OneHotEncoding(Encoding):
    """One-hot encode the categories in ``flagged``.

    Missing values are imputed with ``fill``, and unseen categories are encoded as all zeros.
    """

    branch = "cat_ohe"
    fill: str
    flagged: list[str]

    @property
    def feature_names(self) -> list[str]:
        return [f"{self.column}_{category}" for category in self.flagged]

    def vector(self, field: StructField) -> str:
        imputed_expr = f"coalesce(string({quoted(field.name)}), {literal(self.fill)})"
        return array(
            f"double({imputed_expr} = {literal(category)})" for category in self.flagged
        )


@dataclass(frozen=True)
class OrdinalEncoding(Encoding):
    """Encode a value as its index in the sorted ``categories``, or -1 if unseen.

    Missing values are treated as the category ``__MISSING__``.
    """

    branch = "cat_ord"
    categories: list[str]

    def vector(self, field: StructField) -> str:
        return array(
            [class_index_expr(filled_category_expr(field.name), self.categories)]
        )


@dataclass(frozen=True)
class DateEncoding(Encoding):
    """Extract ``DATE_PARTS`` from a date, timestamp or date string. Missing or invalid dates yield zeros."""

    branch = "dt"

    @property
    def feature_names(self) -> list[str]:
        return [f"{self.column}__{part}" for part in DATE_PARTS]

    def vector(self, field: StructField) -> str:
        return array(
            f"double(coalesce({calendar_part(part, as_timestamp_ntz(field))}, 0))"
            for part in DATE_PARTS
        )


def filled_category_expr(column: str) -> str:
    """Return a SQL expression that casts a column to string and replaces NULL with ``__MISSING__``."""
    return f"coalesce(string({quoted(column)}), {literal(MISSING_CATEGORY)})"


def with_features(df: DataFrame, encodings: Sequence[Encoding]) -> DataFrame:
    """Add each feature as a separate column, replacing the source column if it has the same name."""
    vector_exprs = {
        f"_vector_{i}": encoding.vector(df.schema[encoding.column])
        for i, encoding in enumerate(encodings)
    }
    feature_exprs = {
        name: f"{vector_column}[{index}]"
        for vector_column, encoding in zip(vector_exprs, encodings)
        for index, name in enumerate(encoding.feature_names)
    }
    return with_expressions(
        with_expressions(df, vector_exprs), feature_exprs, drop=vector_exprs
    )


def fit_numeric(
    df: DataFrame,
    columns: Sequence[str],
    strategy: str = "median",
    scale: bool = True,
    scopes: Scopes = Scopes(),
) -> list[list[NumericEncoding]]:
    """Fit each column's fill value and, if ``scale`` is set, its mean and standard deviation after imputation.

    Among the ``FILL_STRATEGIES``, ``median`` is exact, ``most_frequent`` breaks ties by smallest value, and
    ``constant`` fills with 0. The ``APPROXIMATE_MEDIAN`` strategy saves a pass and has a rank error of at most
    0.01%. Scaling uses the population standard deviation, or 1 for a constant column.
    """
    if strategy not in (*FILL_STRATEGIES, APPROXIMATE_MEDIAN):
        raise ValueError(
            f"Unknown fill strategy {strategy!r}; choose from {FILL_STRATEGIES}"
        )
    encodings_by_scope = [[] for _ in range(len(scopes))]
    if not columns:
        return encodings_by_scope
    values_df = unpivot_numeric_columns(df, columns, f"{scopes.fold} AS fold")
    summaries = (
        summarize_numbers(values_df, scopes)
        if strategy == "median"
        else _summarize_around_fill(values_df, scopes, strategy)
    )

    for (scope, column_index), (
        n_present,
        n_missing,
        fill_value,
        mean_offset,
        variance,
    ) in sorted(summaries.items()):
        # The imputed column is a mixture of observed values and the fill value, so its moments need no extra pass.
        present_fraction = n_present / (n_present + n_missing)
        stddev = math.sqrt(
            present_fraction
            * (variance + (1 - present_fraction) * mean_offset * mean_offset)
        )
        scaling_params = (
            (fill_value, present_fraction * mean_offset, stddev or 1.0) if scale else ()
        )
        encodings_by_scope[scope].append(
            NumericEncoding(
                columns[column_index], fill_value, n_missing, *scaling_params
            )
        )
    return encodings_by_scope


def _summarize_around_fill(
    values_df: DataFrame, scopes: Scopes, strategy: str
) -> dict[tuple[int, int], NumberSummary]:
    """Compute the ``summarize_numbers`` statistics relative to the fill value of any strategy but exact median."""
    values_df = scopes.spread(values_df)
    group_keys = ["scope", "place"]
    mean_expr = "coalesce(if(min(value) = max(value), min(value), avg(value)), 0D)"
    fill_expr = {
        "mean": mean_expr,
        APPROXIMATE_MEDIAN: "percentile_approx(value, 0.5, 10000)",
    }.get(strategy, "0D")
    stats_df = values_df.groupBy(*group_keys).agg(
        F.expr("count(value) AS present"),
        F.expr("count_if(value IS NULL) AS missing"),
        F.expr(f"{fill_expr} AS fill"),
        F.expr(f"{mean_expr} AS mean"),
        F.expr("coalesce(var_pop(value), 0D) AS variance"),
    )
    if strategy == "most_frequent":
        counts_df = (
            values_df.filter("value IS NOT NULL").groupBy(*group_keys, "value").count()
        )
        modes_df = counts_df.groupBy(*group_keys).agg(
            F.expr("min(struct(-count, value)).value AS fill")
        )
        stats_df = stats_df.drop("fill").join(modes_df, group_keys)
    rows = [row for row in stats_df.collect() if row.present or strategy == "constant"]
    return {
        (r.scope, r.place): NumberSummary(
            r.present, r.missing, r.fill, r.mean - r.fill, r.variance
        )
        for r in rows
    }


def impute(
    df: DataFrame, columns: Sequence[str], strategy: str = "median"
) -> DataFrame:
    """Fill the gaps of numeric columns in place; a column that yields no fill becomes all NULL."""
    [encodings] = fit_numeric(df, columns, strategy, scale=False)
    unfitted_columns = set(columns) - {encoding.column for encoding in encodings}
    return with_expressions(
        with_features(df, encodings), dict.fromkeys(unfitted_columns, "double(NULL)")
    )


def _category_counts(
    df: DataFrame, category_exprs: Sequence[str], scopes: Scopes
) -> list[list[dict[str, int]]]:
    """Count rows per non-null value for each scope and string expression, with values in code-point order."""
    counts = [[{} for _ in category_exprs] for _ in range(len(scopes))]
    if category_exprs:
        values_df = df.selectExpr(
            f"{scopes.fold} AS fold",
            f"posexplode({array(category_exprs)}) AS (place, value)",
        )
        fold_counts_df = (
            values_df.filter("value IS NOT NULL")
            .groupBy("fold", "place", "value")
            .count()
        )
        max_rows = MAX_CATEGORIES * len(category_exprs) * len(scopes)
        rows = collect_bounded(
            fold_counts_df,
            max_rows,
            f"categories (at most {MAX_CATEGORIES} per column)",
        )
        for fold, column_index, value, count in sorted(rows, key=lambda row: row.value):
            for scope, held_out in enumerate(scopes.held_out):
                if fold != held_out:
                    counts[scope][column_index][value] = (
                        counts[scope][column_index].get(value, 0) + count
                    )
    return counts


def fit_one_hot(
    df: DataFrame, columns: Sequence[str], scopes: Scopes = Scopes()
) -> list[list[OneHotEncoding]]:
    """Fit one-hot encodings with sorted categories, using the mode (the smallest on a tie) as the fill value.

    The first category is dropped for columns with exactly two categories.
    """

    def build_encoding(column: str, counts: dict[str, int]) -> OneHotEncoding:
        categories = list(counts)
        return OneHotEncoding(
            column,
            max(counts, key=counts.get),
            categories[1:] if len(counts) == 2 else categories,
        )

    counts_by_scope = _category_counts(
        df, [f"string({quoted(name)})" for name in columns], scopes
    )
    return [
        [build_encoding(name, counts) for name, counts in zip(columns, scope) if counts]
        for scope in counts_by_scope
    ]


def fit_ordinal(
    df: DataFrame, columns: Sequence[str], scopes: Scopes = Scopes()
) -> list[list[OrdinalEncoding]]:
    """Fit ordinal encodings with sorted categories, including ``__MISSING__`` in sort order if any value is NULL."""
    counts_by_scope = _category_counts(
        df, [filled_category_expr(name) for name in columns], scopes
    )
    return [
        [
            OrdinalEncoding(name, list(counts))
            for name, counts in zip(columns, scope)
            if counts
        ]
        for scope in counts_by_scope
    ]
