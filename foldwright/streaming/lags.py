"""Lag and rolling features that are recomputed when late rows arrive.

Rows can be arbitrarily late, so history is kept in the table rather than in streaming state. To avoid a full scan
per batch, every row stores ``NEEDED_UNTIL``: the event time of the last row whose lookback window includes it.
A new row only involves rows whose ``NEEDED_UNTIL`` is at or after its own event time, so Parquet can skip files
with no such rows. A group's latest rows have no ``NEEDED_UNTIL`` yet. These rows are *open* and are rewritten by
the next batch that contains the group. Groups absent from a batch are not rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from foldwright import storage
from foldwright.functions.columns import (
    ColumnNames,
    to_name_list,
    finite_number,
    with_expressions,
)
from foldwright.functions.sql import quote_identifiers, quoted
from foldwright.operators.lags import LagFeatures
from foldwright.operators.leaderboard import latest_rows
from foldwright.plans.hot_keys import summarize_for_join
from foldwright.plans.range_blocks import add_lookback_features
from foldwright.plans.small_tables import broadcast_if_small
from foldwright.streaming.upserts import (
    BATCH_ID_COLUMN,
    TableHistory,
    upsert_each_batch,
    with_bucket_and_position,
)

NEEDED_UNTIL = "needed_until"


def track_lag_features(
    stream: DataFrame,
    key: str,
    group_by: ColumnNames,
    time_column: str,
    value_columns: ColumnNames,
    table: str,
    lags: Sequence[int] = (1,),
    windows: Sequence[int] = (),
    aggregates: ColumnNames = "mean",
) -> DataStreamWriter:
    """Upsert one row per ``key`` with the features from ``add_lag_features`` for the numeric ``value_columns``."""
    group_by, value_columns = to_name_list(group_by), to_name_list(value_columns)
    numeric_exprs = [
        f"{finite_number(stream.schema[name])} AS {quoted(name)}"
        for name in value_columns
    ]
    input_df = stream.dropna(subset=group_by).selectExpr(
        *quote_identifiers([key, *group_by, time_column]), *numeric_exprs
    )
    features = LagFeatures(
        [input_df.schema[name] for name in value_columns],
        lags,
        windows,
        to_name_list(aggregates),
    )
    null_defaults = dict.fromkeys(features.names, "double(NULL)") | {
        NEEDED_UNTIL: f"if(false, {quoted(time_column)}, NULL)"
    }

    def build_update_exprs(window: str) -> dict[str, str]:
        is_affected = f"max(_is_new) OVER ({window} ROWS {features.reach} PRECEDING)"
        # If the following rows were not loaded, the row stays open or gets a later time. Both are safe.
        last_dependent_time = (
            f"lead({quoted(time_column)}, {features.reach}) OVER ({window})"
        )
        return {
            **{
                name: f"if({is_affected}, {sql}, {quoted(name)})"
                for name, sql in features.over(window).items()
            },
            NEEDED_UNTIL: f"coalesce({NEEDED_UNTIL}, {last_dependent_time})",
            "_is_due": f"{is_affected} OR {NEEDED_UNTIL} IS NULL",
        }

    def merge_batch(batch_df: DataFrame, history: TableHistory) -> DataFrame:
        incoming_df = with_expressions(batch_df, null_defaults)
        versions_df = _select_affected_rows(
            incoming_df, history, group_by, time_column
        ).unionByName(incoming_df.withColumn(BATCH_ID_COLUMN, F.lit(-1)))
        latest_df = storage.checkpoint(
            latest_rows(versions_df, key, BATCH_ID_COLUMN).withColumn(
                "_is_new", F.col(BATCH_ID_COLUMN) < 0
            )
        )
        recomputed_df = add_lookback_features(
            latest_df,
            group_by,
            [time_column, key],
            [*value_columns, "_is_new"],
            features.reach,
            build_update_exprs,
        )
        updates_df = recomputed_df.filter("_is_due").select(
            *quote_identifiers(incoming_df.columns)
        )
        return with_bucket_and_position(updates_df, group_by, NEEDED_UNTIL)

    return upsert_each_batch(input_df, table, merge_batch)


def _select_affected_rows(
    incoming_df: DataFrame,
    history: TableHistory,
    group_by: Sequence[str],
    time_column: str,
) -> DataFrame:
    """Return stored rows in the incoming groups that are open or may share a lookback window with an incoming row."""
    bucketed_df = with_bucket_and_position(incoming_df, group_by, time_column)
    group_columns = quote_identifiers(group_by)
    earliest_times_df = broadcast_if_small(
        incoming_df.groupBy(*group_columns).agg(
            F.min(quoted(time_column)).alias("_earliest")
        )
    )
    existing_df = history.versions_from(bucketed_df, bucketed_df.schema).join(
        earliest_times_df, list(group_by)
    )

    # Only open rows from a group's latest batch are still open; earlier versions have been superseded.
    open_versions_df = existing_df.filter(f"{NEEDED_UNTIL} IS NULL")
    current_open_df = open_versions_df.join(
        summarize_for_join(
            open_versions_df, group_by, F.max(BATCH_ID_COLUMN).alias(BATCH_ID_COLUMN)
        ),
        [*group_by, BATCH_ID_COLUMN],
    )
    affected_df = existing_df.filter(f"{NEEDED_UNTIL} >= _earliest").unionByName(
        current_open_df
    )
    return affected_df.select(*quote_identifiers(incoming_df.columns), BATCH_ID_COLUMN)
