"""Apply a fitted preprocessor or model to a stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from foldwright.functions.columns import ColumnNames
from foldwright.streaming.repeats import deduplicate_stream


def transform_once(
    stream: DataFrame,
    key: ColumnNames,
    transform: Callable[[DataFrame], DataFrame],
    table: str,
) -> DataStreamWriter:
    """Append the transformed rows to a Parquet table, deduplicated by ``key``.

    ``transform`` must preserve the key columns. It runs before deduplication so only its narrower output is shuffled.
    """
    return (
        deduplicate_stream(transform(stream), key)
        .writeStream.format("parquet")
        .option("path", table)
    )
