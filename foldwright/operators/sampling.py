"""Seeded sampling without replacement."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.functions.columns import ColumnNames
from foldwright.plans.lots import (
    COPIES,
    SampleKeyRanking,
    select_sample_keys,
    filter_by_sample_key,
)

DEFAULT_SEED = 42


def check_fraction(fraction: float) -> None:
    """Raise ``ValueError`` unless ``0 < fraction <= 1``."""
    if not 0 < fraction <= 1:
        raise ValueError(f"The sample fraction must lie in (0, 1], not {fraction}")


def exact_sample(
    df: DataFrame, fraction: float, seed: int = DEFAULT_SEED, key: ColumnNames = None
) -> DataFrame:
    """Sample exactly ``fraction * n`` rows (rounded half to even), independent of file layout.

    Passing a unique ``key`` avoids the shuffle otherwise needed to sample duplicate rows independently.
    """
    check_fraction(fraction)
    if fraction == 1:
        return df
    sample_keys_df = select_sample_keys(df, key, seed).persist()
    try:
        ranking = SampleKeyRanking(sample_keys_df)
        sample_size = round(Fraction(str(fraction)) * sum(ranking.sizes.values()))
        if sample_size == 0:
            return df.limit(0)
        cutoff = ranking.cutoffs({0: [sample_size]})[0, sample_size]
        max_copies = 1 if key else sample_keys_df.agg(F.max(COPIES)).first()[0]
    finally:
        sample_keys_df.unpersist()
    return filter_by_sample_key(df, key, seed, cutoff, max_copies)


def approximate_sample(
    df: DataFrame, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each row with probability ``fraction`` in a single scan. Reproducible for the same input files."""
    check_fraction(fraction)
    return df.sample(fraction=float(fraction), seed=seed)
