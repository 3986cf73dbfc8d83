"""Exact medians and moments of many columns and folds at once, in bounded memory.

Spark's exact ``median`` holds every distinct value in one task. Here the first pass builds a log-scale histogram
to find the bucket that contains the median, and each later pass subdivides only that bucket.
Small tables take two passes and a trillion rows take four. All passes are plain hash aggregates whose counts are
additive across folds, so no value is sorted or replicated per fold.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.functions.sql import literal
from foldwright.plans.scopes import Scopes

# Maximum sub-buckets per bucket in one pass. A bucket with no more values than sub-buckets is grouped by exact value.
MAX_PARTS = 16_384
# Approximate cap on the counts collected per pass. With many columns and folds, fewer sub-buckets are used to meet it.
MAX_COUNTS = 1_000_000

# Order-preserving buckets, each about 3% wide. The offset of 746 works because no double has a logarithm below -745.
_LOG_BUCKET = "if(value = 0, 0D, sign(value) * floor(32 * (ln(abs(value)) + 746)))"
_OUTSIDE, _MISSING = -1, -2


class NumberSummary(NamedTuple):
    """Numeric summary statistics. The mean is stored as an offset from ``centre`` to preserve precision far from 0."""

    present: int
    missing: int
    centre: float
    mean_above_centre: float
    variance: float


class _ValueRange(NamedTuple):
    """An inclusive range from ``low`` to ``high`` that contains ``size`` of a column's values across all folds."""

    low: float
    high: float
    size: int = 1


class _MedianLocation(NamedTuple):
    """Location of a scope's lower or upper median: the ``rank``-th (one-based) of the scope's values in ``span``."""

    span: _ValueRange
    rank: int


def summarize_numbers(
    values: DataFrame, scopes: Scopes
) -> dict[tuple[int, int], NumberSummary]:
    """Compute the counts, median and moments of ``value`` (finite or NULL) per scope and ``place`` (column index)."""
    histograms = _count(
        values.selectExpr("*", f"if(value IS NULL, {_MISSING}, 0) AS span"), _LOG_BUCKET
    )
    locations = {}
    for (col_idx, span_idx), buckets in histograms.items():
        for scope, held_out in enumerate(scopes.held_out):
            if span_idx != _MISSING and (n := _size(buckets, held_out)):
                locations[scope, col_idx] = [
                    _locate_rank(buckets, held_out, rank)
                    for rank in ((n + 1) // 2, n // 2 + 1)
                ]
    if not locations:
        return {}

    centres = np.zeros(1 + max(col_idx for col_idx, _ in histograms))
    for (_, col_idx), (lower, _) in locations.items():
        centres[col_idx] = lower.span.low
    while True:
        locations, buckets = _refine_ranges(
            values.where("value IS NOT NULL"), locations, centres, scopes
        )
        if all(
            span.low == span.high for pair in locations.values() for span, _ in pair
        ):
            break

    def build_summary(scope: int, col_idx: int) -> NumberSummary:
        held_out, (lower, upper) = scopes.held_out[scope], locations[scope, col_idx]
        in_scope = buckets[col_idx][buckets[col_idx]["fold"] != held_out]
        median = lower.span.low / 2 + upper.span.low / 2
        counts = _size(in_scope, held_out), (
            _size(histograms[col_idx, _MISSING], held_out)
            if (col_idx, _MISSING) in histograms
            else 0
        )
        if in_scope["low"].min() == in_scope["high"].max():
            return NumberSummary(*counts, lower.span.low, 0.0, 0.0)
        mean = np.average(in_scope["mean"], weights=in_scope["n"])
        variance = np.average(
            in_scope["variance"] + (in_scope["mean"] - mean) ** 2, weights=in_scope["n"]
        )
        return NumberSummary(
            *counts, median, float(centres[col_idx] - median + mean), float(variance)
        )

    return {key: build_summary(*key) for key in locations}


def _count(
    values: DataFrame, bucket_expr: str, *extra_aggs: str
) -> dict[tuple[int, int], np.ndarray]:
    """Return a histogram per ``(place, span)``, with the count, min and max per bucket and fold, in bucket order."""
    counts_df = values.groupBy(
        "place", "span", F.expr(f"{bucket_expr} AS bucket"), "fold"
    ).agg(
        F.count("*").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        *map(F.expr, extra_aggs),
    )
    pdf = counts_df.toArrow().to_pandas().sort_values(["bucket", "fold"])
    records = pdf.to_records(index=False).view(np.ndarray)
    return {
        (int(col_idx), int(span_idx)): records[rows]
        for (col_idx, span_idx), rows in pdf.groupby(["place", "span"]).indices.items()
    }


def _size(buckets: np.ndarray, held_out: int) -> int:
    return int(buckets["n"][buckets["fold"] != held_out].sum())


def _locate_rank(buckets: np.ndarray, held_out: int, rank: int) -> _MedianLocation:
    """Locate the bucket containing a scope's ``rank``-th value, or the exact value if it is the bucket's min or max."""
    in_scope = buckets[buckets["fold"] != held_out]
    bucket_id = in_scope["bucket"][np.searchsorted(np.cumsum(in_scope["n"]), rank)]
    rank -= int(in_scope["n"][in_scope["bucket"] < bucket_id].sum())
    in_scope = in_scope[in_scope["bucket"] == bucket_id]
    all_folds = buckets[buckets["bucket"] == bucket_id]
    if rank in (1, in_scope["n"].sum()):
        value = float(in_scope["low"].min() if rank == 1 else in_scope["high"].max())
        return _MedianLocation(_ValueRange(value, value), 1)
    return _MedianLocation(
        _ValueRange(
            float(all_folds["low"].min()),
            float(all_folds["high"].max()),
            int(all_folds["n"].sum()),
        ),
        rank,
    )


def _refine_ranges(
    values: DataFrame,
    locations: Mapping[tuple[int, int], Sequence[_MedianLocation]],
    centres: np.ndarray,
    scopes: Scopes,
) -> tuple[dict, dict[int, np.ndarray]]:
    """Subdivide each range containing a median. Return the refined locations and each column's buckets with moments."""
    spans = [[] for _ in centres]
    for (_, col_idx), pair in locations.items():
        spans[col_idx] = sorted(
            {*spans[col_idx], *(span for span, _ in pair if span.low < span.high)}
        )
    width = max(1, *map(len, spans))
    padded_spans = np.array(
        [
            [*col_spans, *[_ValueRange(1.0, 0.0)] * (width - len(col_spans))]
            for col_spans in spans
        ]
    )
    lows, highs, sizes = (
        literal(field.ravel()) for field in np.moveaxis(padded_spans, 2, 0)
    )

    n_buckets = min(
        max(MAX_COUNTS // (max(sum(map(len, spans)), 1) * len(scopes)), 64), MAX_PARTS
    )
    start = f"place * {width}"
    cases = (
        f"WHEN value >= {lows}[{start} + {i}] AND value <= {highs}[{start} + {i}] THEN {i}"
        for i in range(width)
    )
    low, high, size = (f"{field}[{start} + span]" for field in (lows, highs, sizes))
    bucket_expr = f"""CASE WHEN span = {_OUTSIDE} THEN 0D WHEN {size} <= {n_buckets} THEN value
        ELSE floor((value - {low}) / ({high} - {low}) * {n_buckets}) END"""
    binned_df = values.selectExpr(
        "*",
        f"CASE {' '.join(cases)} ELSE {_OUTSIDE} END AS span",
        f"value - {literal(centres)}[place] AS offset",
    )
    histograms = _count(
        binned_df, bucket_expr, "avg(offset) AS mean", "var_pop(offset) AS variance"
    )

    def refine_location(
        scope: int, col_idx: int, loc: _MedianLocation
    ) -> _MedianLocation:
        if loc.span not in spans[col_idx]:
            return loc
        return _locate_rank(
            histograms[col_idx, spans[col_idx].index(loc.span)],
            scopes.held_out[scope],
            loc.rank,
        )

    buckets_by_column = defaultdict(list)
    for (col_idx, _), buckets in sorted(histograms.items(), key=lambda item: item[0]):
        buckets_by_column[col_idx].append(buckets)
    refined_locations = {
        key: [refine_location(*key, loc) for loc in pair]
        for key, pair in locations.items()
    }
    return refined_locations, {
        col_idx: np.concatenate(arrays) for col_idx, arrays in buckets_by_column.items()
    }
