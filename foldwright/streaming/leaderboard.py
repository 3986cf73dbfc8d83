"""A streaming leaderboard of candidate results that tracks the best model per run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from foldwright.functions.columns import (
    ColumnNames,
    to_name_list,
    finite_or_null,
    nan_to_null,
)
from foldwright.functions.sql import quote_identifiers, quoted
from foldwright.operators.leaderboard import latest_rows
from foldwright.plans.small_tables import broadcast_if_small
from foldwright.streaming.upserts import (
    BATCH_ID_COLUMN,
    TableHistory,
    upsert_each_batch,
    with_bucket_and_position,
)


def track_best_models(
    stream: DataFrame,
    run: str,
    model: str,
    order_by: ColumnNames,
    table: str,
    score: str = "cv_score",
) -> DataStreamWriter:
    """Upsert the latest result per run and model by ``order_by``, so a stale result never overwrites a newer one.

    ``is_best`` marks each run's highest finite score, with ties going to the earliest result. A batch rewrites only
    the runs it contains and reads only their buckets, starting from its first run in each bucket.
    """
    finite_score = finite_or_null(quoted(score))
    order = ", ".join(
        [f"{finite_score} DESC NULLS LAST", *quote_identifiers(to_name_list(order_by))]
    )
    is_best = f"{finite_score} IS NOT NULL AND row_number() OVER (PARTITION BY {quoted(run)} ORDER BY {order}) = 1"

    def merge_batch(batch_df: DataFrame, history: TableHistory) -> DataFrame:
        incoming_df = with_bucket_and_position(batch_df, [run], run)
        recent_df = history.versions_from(incoming_df, incoming_df.schema).drop(
            BATCH_ID_COLUMN
        )
        existing_df = recent_df.join(
            broadcast_if_small(batch_df.select(quoted(run)).distinct()),
            run,
            "left_semi",
        )
        return latest_rows(
            incoming_df.unionByName(existing_df), [run, model], order_by
        ).withColumn("is_best", F.expr(is_best))

    return upsert_each_batch(nan_to_null(stream), table, merge_batch)
