"""DuckDB reference queries for the feature engineering jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations

from foldwright.jobs.tables import (
    DWELLING_FEATURES,
    SPECIMEN_FEATURES,
    SUBSCRIBER_NUMERIC_COLUMNS,
)
from foldwright.jobs.tables_sql import finite, parse_date, union_all

_CALENDAR_PARTS = {
    "year": "year({0})",
    "month": "month({0})",
    "day": "day({0})",
    "hour": "hour({0})",
    "weekday": "isodow({0}) - 1",
    "quarter": "quarter({0})",
    "dayofyear": "dayofyear({0})",
    "weekofyear": "weekofyear({0})",
    "is_weekend": "coalesce(isodow({0}) > 5, false)",
    "is_month_start": "coalesce(day({0}) = 1, false)",
    "is_month_end": "coalesce({0}::DATE = last_day({0}), false)",
}
_DEFAULT_DATE_PARTS = [
    "year",
    "month",
    "day",
    "weekday",
    "quarter",
    "dayofyear",
    "is_weekend",
]


def _calendar_features(
    timestamp_expr: str, prefix: str, parts: Iterable[str]
) -> dict[str, str]:
    return {
        prefix + part: f"({_CALENDAR_PARTS[part].format(timestamp_expr)})::INT"
        for part in parts
    }


def _pairwise_products(columns: Sequence[str]) -> dict[str, str]:
    return {
        f"{a}__x__{b}": f"{finite(a)} * {finite(b)}"
        for a, b in combinations(columns, 2)
    }


def _monomials(columns: Sequence[str], degree: int) -> dict[str, str]:
    return {
        f"poly__{' '.join(term)}": " * ".join(
            f"coalesce({finite(name)}, 0)" for name in term
        )
        for term in combinations(columns, degree)
    }


def _second_degree_terms(columns: Sequence[str]) -> dict[str, str]:
    return _monomials(columns, 2) | {
        f"poly__{name}^2": f"coalesce({finite(name)}, 0) ^ 2" for name in columns
    }


def _as_columns(features: Mapping[str, str]) -> str:
    return ", ".join(f'{expr} AS "{name}"' for name, expr in features.items())


def _as_rows(features: Mapping[str, str]) -> str:
    return f"unnest({list(features)}) AS feature, unnest([{', '.join(features.values())}]::DOUBLE[]) AS value"


_PAIR_COLUMNS = ", ".join(
    f"{finite(a)} * {finite(b)} AS {a}__x__{b}, {finite(a)} / nullif({finite(b)}, 0) AS {a}__div__{b}"
    for a, b in list(combinations(DWELLING_FEATURES[:4], 2))[:5]
)

PRODUCTS_AND_RATIOS = f"SELECT row_id, {_PAIR_COLUMNS} FROM dwellings"

SECOND_DEGREE_TERMS = (
    f"SELECT row_id, {_as_rows(_second_degree_terms(DWELLING_FEATURES))} FROM dwellings"
)

INTERACTION_ONLY_TERMS = f"""
SELECT row_id, {_as_rows({"poly__1": "1"} | _monomials(SPECIMEN_FEATURES, 2) | _monomials(SPECIMEN_FEATURES, 3))}
FROM specimens"""

CALENDAR_FEATURES = union_all(
    f"SELECT row_id, '{name}' AS column_name, {_as_columns(_calendar_features(expr, '', _CALENDAR_PARTS))} FROM subscribers"
    for name, expr in {
        "signup_date": parse_date("signup_date"),
        "last_seen": "last_seen",
    }.items()
)

SUBSCRIBER_AUTO_FEATURES = f"""
SELECT row_id, {_as_columns(_calendar_features("last_seen", "last_seen__", _DEFAULT_DATE_PARTS) | _pairwise_products(SUBSCRIBER_NUMERIC_COLUMNS))},
    target
FROM subscribers"""

_DAY_PARTS = _calendar_features("ds", "ds__", _DEFAULT_DATE_PARTS)
_DEMAND_INPUTS = ["promo", "price", *_DAY_PARTS]

DEMAND_AUTO_FEATURES = f"""
SELECT series_id, ds, {_as_rows(_DAY_PARTS | _pairwise_products(_DEMAND_INPUTS[:5]) | _second_degree_terms(_DEMAND_INPUTS[:3]))}
FROM (SELECT *, {_as_columns(_DAY_PARTS)} FROM daily_demand)"""

_LOAD = finite("load_kw")
_ORDER_BY_TIME = "ORDER BY ts NULLS LAST, reading_id"
_LAGS = {
    f"{name}__lag_{lag}": f"lag({finite(name)}, {lag}) OVER (PARTITION BY meter_id {_ORDER_BY_TIME})"
    for name in ("load_kw", "voltage")
    for lag in (1, 2, 24)
}

METER_LAGS = f"SELECT reading_id, meter_id, {_as_columns(_LAGS)} FROM readings WHERE meter_id IS NOT NULL"

_ROLLING_AGGREGATES = {
    f"load_kw__roll_{name}_{size}": f"list_aggregate(last_{size}, '{aggregate}')"
    for size in (7, 96)
    for name, aggregate in {"mean": "avg", "std": "stddev_samp", "sum": "sum"}.items()
}

ROLLING_LOADS = f"""
SELECT reading_id, meter_id, channel, {_as_columns(_ROLLING_AGGREGATES)}
FROM (
    SELECT *, list({_LOAD}) OVER (own ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS last_7,
        list({_LOAD}) OVER (own ROWS BETWEEN 96 PRECEDING AND 1 PRECEDING) AS last_96
    FROM readings WHERE meter_id IS NOT NULL AND channel IS NOT NULL
    WINDOW own AS (PARTITION BY meter_id, channel {_ORDER_BY_TIME})
)"""

GLOBAL_LAGS = f"""
SELECT reading_id, lag({_LOAD}, 1) OVER whole AS load_kw__lag_1, lag({_LOAD}, 1000) OVER whole AS load_kw__lag_1000,
    avg({_LOAD}) OVER (whole ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS load_kw__roll_mean_60
FROM readings WINDOW whole AS ({_ORDER_BY_TIME})"""
