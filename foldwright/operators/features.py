"""Row-wise derived features. Each function is a single lazy projection."""

from __future__ import annotations

import warnings
from collections import Counter
from collections.abc import Sequence
from itertools import chain, combinations, combinations_with_replacement, islice

from pyspark.sql import DataFrame

from foldwright.functions.columns import (
    NUMERIC_TYPES,
    TIME_TYPES,
    ColumnNames,
    to_name_list,
    columns_of_type,
    finite_number,
    with_expressions,
)
from foldwright.functions.dates import calendar_part, as_timestamp_ntz
from foldwright.functions.sql import quoted

DEFAULT_DATE_FEATURES = (
    "year",
    "month",
    "day",
    "weekday",
    "quarter",
    "dayofyear",
    "is_weekend",
)
MAX_POLYNOMIAL_TERMS = 2_000
# Number of leading numeric columns that auto_feature_engineering uses for interaction and polynomial features.
AUTO_INTERACTION_COLUMNS = 5
AUTO_POLYNOMIAL_COLUMNS = 3


def _resolve_columns(
    df: DataFrame, columns: ColumnNames, types: tuple[type, ...]
) -> list[str]:
    return columns_of_type(df, types) if columns is None else to_name_list(columns)


def add_interactions(
    df: DataFrame,
    columns: ColumnNames = None,
    max_pairs: int | None = None,
    include_ratios: bool = False,
    drop_original: bool = False,
) -> DataFrame:
    """Add ``a__x__b``, and optionally ``a__div__b``, for the first ``max_pairs`` pairs of numeric columns.

    A missing input or a zero denominator gives NULL. Without a positive ``max_pairs`` all pairs are made.
    """
    columns = _resolve_columns(df, columns, NUMERIC_TYPES)
    if len(columns) < 2:
        warnings.warn(
            "Interactions need at least two numeric columns; none were added",
            stacklevel=2,
        )
        return df
    numeric_exprs = {name: finite_number(df.schema[name]) for name in columns}
    feature_exprs = {}
    for a, b in islice(
        combinations(columns, 2), max_pairs if (max_pairs or 0) > 0 else None
    ):
        feature_exprs[f"{a}__x__{b}"] = f"{numeric_exprs[a]} * {numeric_exprs[b]}"
        if include_ratios:
            feature_exprs[f"{a}__div__{b}"] = (
                f"try_divide({numeric_exprs[a]}, {numeric_exprs[b]})"
            )
    return with_expressions(df, feature_exprs, drop=columns if drop_original else None)


def add_polynomial_features(
    df: DataFrame,
    columns: ColumnNames = None,
    degree: int = 2,
    include_bias: bool = False,
    interaction_only: bool = False,
    drop_original: bool = False,
    max_terms: int = MAX_POLYNOMIAL_TERMS,
) -> DataFrame:
    """Add the monomials of degree 2 to ``degree``, named like ``poly__a^2 b``, treating missing inputs as 0.

    ``interaction_only`` excludes powers, and ``include_bias`` adds the constant ``poly__1``.
    """
    columns = _resolve_columns(df, columns, NUMERIC_TYPES)
    if not columns:
        warnings.warn(
            "Polynomial features need a numeric column; none were added", stacklevel=2
        )
        return df
    combinations_fn = (
        combinations if interaction_only else combinations_with_replacement
    )
    terms = list(
        islice(
            chain.from_iterable(
                combinations_fn(columns, n) for n in range(2, degree + 1)
            ),
            max_terms + 1,
        )
    )
    if len(terms) > max_terms:
        raise ValueError(
            f"Degree {degree} on {len(columns)} columns makes more than {max_terms} terms"
        )

    factors = {name: f"_factor_{index}" for index, name in enumerate(columns)}
    imputed_df = with_expressions(
        df,
        {factors[n]: f"coalesce({finite_number(df.schema[n])}, 0D)" for n in columns},
    )
    feature_exprs = {"poly__1": "1D"} if include_bias else {}
    for term in terms:
        term_name = " ".join(
            name if power == 1 else f"{name}^{power}"
            for name, power in Counter(term).items()
        )
        feature_exprs[f"poly__{term_name}"] = " * ".join(factors[name] for name in term)
    return with_expressions(
        imputed_df,
        feature_exprs,
        drop=[*factors.values(), *(columns if drop_original else [])],
    )


def add_date_features(
    df: DataFrame,
    columns: ColumnNames = None,
    features: Sequence[str] = DEFAULT_DATE_FEATURES,
) -> DataFrame:
    """Add date parts named like ``column__year``, by default for every date and timestamp column.

    ``columns`` may also include string columns; strings that are not valid dates are treated as missing.
    """
    feature_exprs = {
        f"{name}__{part}": calendar_part(part, as_timestamp_ntz(df.schema[name]))
        for name in _resolve_columns(df, columns, TIME_TYPES)
        for part in features
    }
    return with_expressions(df, feature_exprs)


def auto_feature_engineering(
    df: DataFrame,
    target: str | None = None,
    key: ColumnNames = None,
    interactions: bool = True,
    max_pairs: int = 10,
    polynomial_degree: int | None = None,
) -> DataFrame:
    """Add date parts, then products and optionally polynomials of the leading numeric columns.

    Date parts count as numeric inputs. Neither ``target`` nor ``key`` is an input, and the target comes last.
    """
    excluded_columns = [*to_name_list(target), *to_name_list(key)]
    df = add_date_features(df, columns_of_type(df, TIME_TYPES, excluded_columns))
    numeric_columns = columns_of_type(df, NUMERIC_TYPES, excluded_columns)
    if interactions and len(numeric_columns) > 1:
        df = add_interactions(df, numeric_columns[:AUTO_INTERACTION_COLUMNS], max_pairs)
    if polynomial_degree and numeric_columns:
        df = add_polynomial_features(
            df, numeric_columns[:AUTO_POLYNOMIAL_COLUMNS], polynomial_degree
        )
    return (
        with_expressions(df, {target: quoted(target)}, drop=target)
        if target in df.columns
        else df
    )
