"""Merge-on-read upserts on plain Parquet: each batch appends rows, and reads return the latest version per key.

Files are never rewritten, so concurrent readers are unaffected. Replaying a failed batch is idempotent: it reads
only earlier batches and appends the same rows again. ``compact`` writes the current rows to a snapshot, so
subsequent reads and batches scan only that snapshot and later batches instead of the full history.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    NumericType,
    StructField,
    StructType,
    TimestampType,
)
from pyspark.sql.streaming import DataStreamWriter

from foldwright import storage
from foldwright.functions.columns import TIME_TYPES, ColumnNames, with_expressions
from foldwright.functions.sql import (
    quote_identifiers,
    combine_balanced,
    literal,
    quoted,
)
from foldwright.operators.leaderboard import latest_rows

BATCH_ID_COLUMN = "batch_id"
# Files are sorted by a hash bucket of the grouping key and a numeric sort position. Parquet statistics on these
# two columns let a batch skip unaffected buckets, as well as older rows in the affected ones.
BUCKET, POSITION = "_bucket", "_position"
N_BUCKETS = 64


def with_bucket_and_position(
    df: DataFrame, group_by: Sequence[str], order_by: str
) -> DataFrame:
    """Add the ``BUCKET`` and ``POSITION`` columns. NULLs and non-numeric, non-temporal values sort last."""
    data_type = df.schema[order_by].dataType
    column = quoted(order_by)
    position = column if isinstance(data_type, NumericType) else "NULL"
    if isinstance(data_type, TIME_TYPES):
        ntz_seconds = f"timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01', CAST({column} AS TIMESTAMP_NTZ))"
        position = (
            f"unix_seconds({column})"
            if isinstance(data_type, TimestampType)
            else ntz_seconds
        )
    bucket = (
        f"int(pmod(xxhash64({', '.join(quote_identifiers(group_by))}), {N_BUCKETS}))"
    )
    return with_expressions(
        df, {BUCKET: bucket, POSITION: f"least(double({position}), double('inf'))"}
    )


@dataclass(frozen=True)
class TableHistory:
    """A view of the rows written to a table before batch ID ``number``."""

    spark: SparkSession
    table: str
    number: int

    @classmethod
    def of_all_batches(cls, spark: SparkSession, table_path: str) -> TableHistory:
        """Return the history of all batches written so far."""
        return cls(
            spark,
            table_path,
            1 + max(_numbers(spark, table_path, f"{BATCH_ID_COLUMN}="), default=-1),
        )

    def stored_parts(
        self, schema: StructType | None = None
    ) -> tuple[list[DataFrame], list[DataFrame]]:
        """Read the latest snapshot and subsequent batches, including ``BATCH_ID_COLUMN``.

        Each returned list contains at most one DataFrame.
        """
        snapshot_id = max(
            (
                n
                for n in _numbers(self.spark, self.table, "_snapshot-")
                if n < self.number
            ),
            default=-1,
        )
        snapshot_dirs = (
            [
                storage.read_json(
                    self.spark, _snapshot_marker_path(self.table, snapshot_id)
                )
            ]
            if snapshot_id >= 0
            else []
        )
        batch_ids = [
            n
            for n in _numbers(self.spark, self.table, f"{BATCH_ID_COLUMN}=")
            if snapshot_id < n < self.number
        ]
        return (
            [
                self._reader(schema).parquet(storage.join(self.table, snapshot_dir))
                for snapshot_dir in snapshot_dirs
            ],
            [self._batches(batch_ids, schema)] if batch_ids else [],
        )

    def versions(self, schema: StructType | None = None) -> DataFrame:
        """Return the latest version of each key, and possibly older ones, including ``BATCH_ID_COLUMN``."""
        snapshot_dfs, batch_dfs = self.stored_parts(schema)
        return reduce(
            DataFrame.unionByName,
            snapshot_dfs + batch_dfs or [self._batches([], schema)],
        )

    def versions_from(self, incoming_df: DataFrame, schema: StructType) -> DataFrame:
        """Filter ``versions`` to the incoming buckets, at or after each bucket's minimum incoming position."""
        min_positions = incoming_df.groupBy(BUCKET).agg(F.min(POSITION)).collect()
        predicates = [
            f"{BUCKET} = {bucket} AND {POSITION} >= {literal(position)}"
            for bucket, position in min_positions
        ]
        return self.versions(schema).filter(
            combine_balanced("OR", predicates or ["false"])
        )

    def last_batch(self, schema: StructType) -> DataFrame:
        """Read the previous batch, including ``BATCH_ID_COLUMN``. Rows are duplicated if it was replayed."""
        exists = storage.exists(self.spark, _batch_path(self.table, self.number - 1))
        return self._batches([self.number - 1] if exists else [], schema)

    def _reader(self, schema: StructType | None) -> DataFrameReader:
        reader = self.spark.read
        return (
            reader.schema(
                StructType([*schema, StructField(BATCH_ID_COLUMN, LongType())])
            )
            if schema
            else reader
        )

    def _batches(
        self, batch_ids: Sequence[int], schema: StructType | None
    ) -> DataFrame:
        paths = [_batch_path(self.table, batch_id) for batch_id in batch_ids]
        return (
            self._reader(schema)
            .options(**{"basePath": self.table} if paths else {})
            .parquet(*paths)
        )


def _numbers(spark: SparkSession, table_path: str, prefix: str) -> list[int]:
    return [
        int(name.removeprefix(prefix))
        for name in storage.matching_names(
            spark, storage.join(table_path, f"{prefix}*")
        )
    ]


def _batch_path(table_path: str, batch_id: int) -> str:
    return storage.join(table_path, f"{BATCH_ID_COLUMN}={batch_id}")


def _snapshot_marker_path(table_path: str, last_batch_id: int) -> str:
    return storage.join(table_path, f"_snapshot-{last_batch_id}")


def _append_parquet(df: DataFrame, path: str) -> None:
    if BUCKET in df.columns:
        df = df.hint("rebalance", BUCKET).sortWithinPartitions(BUCKET, POSITION)
    df.write.parquet(path, mode="append")


def upsert_each_batch(
    stream_df: DataFrame,
    table_path: str,
    merge: Callable[[DataFrame, TableHistory], DataFrame],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that applies ``merge`` to each micro-batch and upserts the result into ``table_path``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            _append_parquet(
                merge(
                    batch_df, TableHistory(batch_df.sparkSession, table_path, batch_id)
                ),
                _batch_path(table_path, batch_id),
            )
        finally:
            batch_df.unpersist()

    return stream_df.writeStream.outputMode(output_mode).foreachBatch(write_batch)


def read_latest_rows(
    spark: SparkSession, table_path: str, key: ColumnNames
) -> DataFrame:
    """Read the latest version of each key from an upserted table."""
    return latest_rows(
        TableHistory.of_all_batches(spark, table_path).versions(), key, BATCH_ID_COLUMN
    ).drop(BATCH_ID_COLUMN, BUCKET, POSITION)


def compact(
    spark: SparkSession,
    table_path: str,
    key: ColumnNames,
    min_batches: int = 16,
    max_batches: int = 1_024,
) -> bool:
    """Compact the table into a snapshot if needed, and return whether one was written.

    Compaction runs once at least ``min_batches`` new batches contain at least as many rows as the last snapshot,
    which limits write amplification to 3x, or after ``max_batches`` regardless of row count. The latest batch is
    excluded because it may still be replayed.
    """
    history = TableHistory(
        spark, table_path, TableHistory.of_all_batches(spark, table_path).number - 1
    )
    n_batches = (
        history.number - 1 - max(_numbers(spark, table_path, "_snapshot-"), default=-1)
    )
    if n_batches < max(min_batches, 1):
        return False
    n_snapshot_rows, n_new_rows = (
        sum(df.count() for df in dfs) for dfs in history.stored_parts()
    )
    if n_new_rows < n_snapshot_rows and n_batches < max_batches:
        return False
    snapshot_dir = storage.join("_snapshots", uuid.uuid4().hex)
    versions_df = history.versions().withColumn(
        BATCH_ID_COLUMN, F.col(BATCH_ID_COLUMN).cast("bigint")
    )
    _append_parquet(
        latest_rows(versions_df, key, BATCH_ID_COLUMN),
        storage.join(table_path, snapshot_dir),
    )
    storage.write_json(
        spark, _snapshot_marker_path(table_path, history.number - 1), snapshot_dir
    )
    return True
