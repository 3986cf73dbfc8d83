"""Exact-size random sampling that does not depend on file layout or row order.

Each row gets a *sample key*, a seeded 64-bit hash stored in ``LOT``. Selecting the m rows with the smallest keys is
then the filter ``_lot <= cutoff``. The cutoff comes from a few histograms of the keys, so no rows are sorted or ranked.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Mapping
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.functions.columns import (
    ColumnNames,
    to_name_list,
    comparable_value,
    with_expressions,
)
from foldwright.functions.sql import quote_identifiers, combine_balanced, is_in, literal
from foldwright.plans.small_tables import collect_bounded

LOT, COPIES = "_lot", "_copies"
MAX_STRATA = 1_000

_INITIAL_PREFIX_BITS = 8
_REFINING_BITS = 10
_COPIES_PER_CHUNK = 100_000
_MAX_PREFILTER_DUPLICATES = 8


def _hash(df: DataFrame, columns: list[str], seed: int) -> str:
    # xxhash64 skips NULLs, so null flags are needed to distinguish (NULL, 1) from (1, NULL).
    exprs = [comparable_value(df.schema[name]) for name in columns]
    return f"xxhash64({', '.join([f'bigint({seed})', *exprs, *(f'isnull({expr})' for expr in exprs)])})"


def _fingerprints(df: DataFrame, seed: int) -> list[str]:
    return [
        f"{_hash(df, df.columns, seed)} AS _high",
        f"{_hash(df, df.columns, ~seed)} AS _low",
    ]


def _add_sample_key_per_duplicate(df: DataFrame) -> DataFrame:
    """Number duplicate rows so that each gets its own sample key. Large groups are exploded across multiple tasks."""
    counts_df = df.groupBy(*quote_identifiers(df.columns)).agg(
        F.count("*").alias("_copies")
    )
    extra_chunks_df = (
        counts_df.filter(f"_copies > {_COPIES_PER_CHUNK}")
        .withColumn(
            "_start",
            F.expr(
                f"explode(sequence({_COPIES_PER_CHUNK}L, _copies - 1, {_COPIES_PER_CHUNK}L))"
            ),
        )
        .repartition("_high", "_start")
    )
    return (
        counts_df.withColumn("_start", F.lit(0).cast("bigint"))
        .unionByName(extra_chunks_df)
        .withColumn(
            "_copy",
            F.expr(
                f"explode(sequence(_start, least(_start + {_COPIES_PER_CHUNK}, _copies) - 1))"
            ),
        )
        .withColumn(LOT, F.expr("xxhash64(_high, _low, _copy)"))
        .drop("_high", "_low", "_start", "_copy")
    )


def with_sample_keys(df: DataFrame, key: ColumnNames, seed: int) -> DataFrame:
    """Add the sample key column ``LOT``: a projection given a unique ``key``, else one shuffle to number duplicates."""
    if to_name_list(key):
        return with_expressions(df, {LOT: _hash(df, to_name_list(key), seed)})
    return _add_sample_key_per_duplicate(
        df.selectExpr("*", *_fingerprints(df, seed))
    ).drop(COPIES)


def filter_by_sample_key(
    df: DataFrame, key: ColumnNames, seed: int, cutoff: int, max_copies: int
) -> DataFrame:
    """Keep rows whose sample key is at most ``cutoff``, prefiltering before the shuffle if ``max_copies`` is small."""
    if not to_name_list(key) and max_copies <= _MAX_PREFILTER_DUPLICATES:
        predicates = (
            f"xxhash64(_high, _low, {copy_idx}L) <= {cutoff}"
            for copy_idx in range(max_copies)
        )
        hashed_df = df.selectExpr(
            "*", f"inline(array(struct({', '.join(_fingerprints(df, seed))})))"
        )
        keyed_df = _add_sample_key_per_duplicate(
            hashed_df.filter(" OR ".join(predicates))
        ).drop(COPIES)
    else:
        keyed_df = with_sample_keys(df, key, seed)
    return keyed_df.filter(f"{LOT} <= {cutoff}").drop(LOT)


def select_sample_keys(df: DataFrame, key: ColumnNames, seed: int) -> DataFrame:
    """Return the same keys as ``with_sample_keys`` and each row's ``COPIES`` count, without shuffling full rows."""
    if to_name_list(key):
        return with_sample_keys(df, key, seed).select(LOT, F.lit(1).alias(COPIES))
    return _add_sample_key_per_duplicate(df.selectExpr(*_fingerprints(df, seed)))


def cutoff_for_fraction(fraction: float) -> int:
    """Return the sample key cutoff that selects approximately ``fraction`` of the rows."""
    return min(int(min(fraction, 1.0) * 2**64) - 2**63, 2**63 - 1)


class _RankLocation(NamedTuple):
    """Location of a sample key in a histogram: the ``rank``-th of the ``size`` keys that start with ``prefix``."""

    prefix: int
    rank: int
    size: int


def _locate_rank(histogram: list[tuple[int, int]], rank: int) -> _RankLocation:
    buckets = sorted(histogram)
    cumulative_counts = list(accumulate(size for _, size in buckets))
    index = bisect_left(cumulative_counts, rank)
    prefix, size = buckets[index]
    return _RankLocation(prefix, rank - (cumulative_counts[index] - size), size)


class SampleKeyRanking:
    """Order statistics of a DataFrame's sample keys, within the strata defined by a SQL expression."""

    def __init__(self, df: DataFrame, stratum_expr: str = "0"):
        self._lots = df.selectExpr(f"{stratum_expr} AS stratum", LOT)
        self._histograms = defaultdict(list)
        for stratum, prefix, size in self._count(
            self._lots, 64 - _INITIAL_PREFIX_BITS, MAX_STRATA << _INITIAL_PREFIX_BITS
        ):
            self._histograms[stratum].append((prefix, size))
        if len(self._histograms) > MAX_STRATA:
            raise ValueError(f"Too many classes to stratify by (at most {MAX_STRATA})")

    @staticmethod
    def _count(keys_df: DataFrame, shift: int, limit: int) -> list:
        counts_df = keys_df.groupBy(
            "stratum", F.expr(f"shiftright({LOT}, {shift})")
        ).count()
        return collect_bounded(
            counts_df, limit, f"classes to stratify by (at most {MAX_STRATA})"
        )

    @property
    def sizes(self) -> dict[Any, int]:
        """The number of rows per stratum, in stratum order."""
        return {
            stratum: sum(size for _, size in self._histograms[stratum])
            for stratum in sorted(self._histograms)
        }

    def cutoffs(self, ranks: Mapping[Any, Iterable[int]]) -> dict[tuple[Any, int], int]:
        """Return the ``rank``-th smallest sample key (one-based) for each ``(stratum, rank)``.

        Each pass counts only the buckets that contain a requested rank and splits each into about a thousand
        sub-buckets, so up to a quarter of a million rows take one pass and a trillion take four.
        """
        shift = 64 - _INITIAL_PREFIX_BITS
        locations = {
            (stratum, rank): _locate_rank(self._histograms[stratum], rank)
            for stratum in ranks
            for rank in ranks[stratum]
        }
        while shift and locations:
            fits_one_pass = (
                max(loc.size for loc in locations.values()) <= 1 << _REFINING_BITS
            )
            bits = shift if fits_one_pass else min(shift, _REFINING_BITS)
            sub_buckets = self._split_buckets(locations, shift, bits)
            locations = {
                key: _locate_rank(sub_buckets[key[0], loc.prefix], loc.rank)
                for key, loc in locations.items()
            }
            shift -= bits
        return {key: loc.prefix for key, loc in locations.items()}

    def _split_buckets(
        self, places: dict[tuple[Any, int], _RankLocation], shift: int, bits: int
    ) -> dict:
        prefixes_by_stratum = defaultdict(set)
        for (stratum, _), loc in places.items():
            prefixes_by_stratum[stratum].add(loc.prefix)
        predicates = [
            f"stratum = {literal(stratum)} AND {is_in(f'shiftright({LOT}, {shift})', sorted(prefixes))}"
            for stratum, prefixes in prefixes_by_stratum.items()
        ]
        filtered_df = self._lots.filter(combine_balanced("OR", predicates))
        sub_buckets = defaultdict(list)
        for stratum, prefix, size in self._count(
            filtered_df, shift - bits, len(places) << _REFINING_BITS
        ):
            sub_buckets[stratum, prefix >> bits].append((prefix, size))
        return sub_buckets
