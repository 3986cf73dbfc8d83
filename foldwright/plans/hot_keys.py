"""Skew handling for joins between rows and their per-key aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwright.functions.columns import ColumnNames, to_name_list
from foldwright.functions.sql import quote_identifiers


def summarize_for_join(
    df: DataFrame, join_keys: ColumnNames, *aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` per key so that joining them back to ``df`` is eligible for skew join optimization.

    AQE splits a skewed partition only if both sides of the join come directly from a shuffle. A plain aggregation
    is already partitioned by its keys and would be joined in place, with all rows of a hot key in one task.
    A redundant grouping column hides that partitioning, at the cost of an extra shuffle of the aggregated rows.
    """
    join_keys = quote_identifiers(to_name_list(join_keys))
    return (
        df.groupBy(*join_keys, (F.hash(*join_keys) < 0).alias("_half"))
        .agg(*aggregates)
        .drop("_half")
    )
