"""Classification metrics over a stream of predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from foldwright.functions.columns import ColumnNames, to_name_list
from foldwright.functions.sql import quote_identifiers
from foldwright.operators.metrics import confusion_counts, metrics_from_confusion
from foldwright.streaming.repeats import deduplicate_stream
from foldwright.streaming.upserts import upsert_each_batch


def track_classification_metrics(
    stream: DataFrame,
    key: ColumnNames,
    label: str,
    prediction: str,
    group_by: ColumnNames,
    table: str,
) -> DataStreamWriter:
    """Upsert every group's metrics after each batch, deduplicating predictions by ``key``.

    Streaming state consists of the deduplication keys and one confusion matrix per group.
    """
    required_columns = quote_identifiers(
        [*to_name_list(key), *to_name_list(group_by), label, prediction]
    )
    counts_df = confusion_counts(
        deduplicate_stream(stream.select(*required_columns), key),
        label,
        prediction,
        group_by,
    )
    return upsert_each_batch(
        counts_df,
        table,
        lambda confusion_df, _: metrics_from_confusion(confusion_df, group_by),
        "complete",
    )
