"""Maintain an exact column profile of a stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from foldwright.operators.column_values import (
    IS_PRESENT,
    DISPLAY_TEXT,
    VALUE_COLUMNS,
    stack_values,
)
from foldwright.operators.leaderboard import latest_rows
from foldwright.streaming.upserts import (
    BATCH_ID_COLUMN,
    TableHistory,
    upsert_each_batch,
)


def track_column_profile(
    stream: DataFrame, columns: Sequence[str], table: str
) -> DataStreamWriter:
    """Upsert each column's row count, missing count, distinct count and most frequent value after every batch.

    Spark keeps a count per value and emits only the counts that a batch changed. Counts never decrease, so these
    updates and the previous profile determine the new profile, and the cost of a batch depends only on its size.
    """
    # Add a constant column with an empty name. Its value count is the total row count.
    values_df = stack_values(
        stream.withColumn("", F.lit(0)),
        [*columns, ""],
        keep=["current_timestamp() AS batch_time"],
    )
    counts_df = values_df.groupBy("column_name", *VALUE_COLUMNS).agg(
        F.count("*").alias("n"), F.expr("min(batch_time) = max(batch_time) AS is_new")
    )
    return upsert_each_batch(counts_df, table, _merge, "update")


def _merge(changed: DataFrame, history: TableHistory) -> DataFrame:
    updates_df = changed.selectExpr(
        "column_name",
        "if(column_name = '', n, 0) AS total_count",
        f"if({IS_PRESENT}, 0, n) AS missing_count",
        f"bigint({IS_PRESENT} AND is_new) AS nunique",
        f"CASE WHEN {IS_PRESENT} THEN struct(-n AS negated, {', '.join(VALUE_COLUMNS)}, {DISPLAY_TEXT} AS shown) END AS top",
    )
    previous_df = latest_rows(
        history.last_batch(updates_df.schema), "column_name", BATCH_ID_COLUMN
    ).drop(BATCH_ID_COLUMN)
    merged_df = (
        updates_df.unionByName(previous_df)
        .groupBy("column_name")
        .agg(
            F.expr("max(max(total_count)) OVER () AS total_count"),
            F.expr("max(missing_count) AS missing_count"),
            F.expr("sum(nunique) AS nunique"),
            F.expr("min(top) AS top"),
        )
    )
    top_value_exprs = [
        "coalesce(-top.negated, 0) AS top_count",
        "top.number AS top_number",
        "top.shown AS top_text",
    ]
    return merged_df.filter("column_name != ''").selectExpr("*", *top_value_exprs)
