"""Stream deduplication."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldwright.functions.columns import ColumnNames, to_name_list


def deduplicate_stream(stream: DataFrame, key: ColumnNames) -> DataFrame:
    """Keep one row per ``key``, no matter how late a duplicate arrives.

    Streaming ``dropDuplicates`` shuffles all rows with the same key to one task. To limit skew, each Arrow batch is
    deduplicated first, so a hot key reaches that task only once per Arrow batch (10,000 rows by default).
    """
    # Use positional aliases because mapInArrow treats a dot in a column name as struct field access.
    aliases = {name: f"c{index}" for index, name in enumerate(stream.columns)}
    key, renamed_df = [aliases[name] for name in to_name_list(key)], stream.toDF(
        *aliases.values()
    )

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_table = pa.table(
                batch.select(key).append_column(
                    "_row", pa.array(np.arange(batch.num_rows))
                )
            )
            first_occurrences = indexed_table.group_by(
                key, use_threads=False
            ).aggregate([("_row", "min")])
            yield batch.take(first_occurrences["_row_min"].to_numpy())

    return (
        renamed_df.mapInArrow(deduplicate_batches, renamed_df.schema)
        .dropDuplicates(key)
        .toDF(*aliases)
    )
