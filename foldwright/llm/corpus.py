"""Shared helpers for text operators: input normalization, intermediate tables and size-bounded batching."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from foldwright import storage

CHUNK_BYTES = 1 << 20
MAX_BROADCAST_ROWS = 200_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Batches = Iterable[pa.RecordBatch]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and a ``variant`` hash that distinguishes texts sharing an ID."""
    text = text_or_empty()
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.hash(text).alias("variant"),
        text.alias("text"),
    )


def join_by_document(
    docs: DataFrame, other: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents (``doc_id``, ``text``) to a DataFrame keyed by ``doc_id`` and ``variant``; null IDs match."""
    condition = F.expr("document.doc_id <=> fact.doc_id") & (
        F.hash(text_or_empty()) == F.col("fact.variant")
    )
    added_cols = (
        []
        if how in ("semi", "anti")
        else [col for col in other.columns if col not in ("doc_id", "variant")]
    )
    joined = docs.alias("document").join(other.alias("fact"), condition, how)
    return joined.select("document.*", *(f"fact.{col}" for col in added_cols))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to shared storage so it survives executor loss, and let Spark clean up its shuffle files."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return storage.write_table(df, storage.new_folder_path(spark, name))
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is small; otherwise leave the DataFrame as is for a shuffle join.

    The input should be materialized and have narrow rows.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def sample_by_hash(df: DataFrame, limit: int, *keys: str) -> DataFrame:
    """Return a deterministic sample of at most ``limit`` rows."""
    return df.orderBy(F.xxhash64(*keys), *keys).limit(limit)


def deduplicate_valid_labels(labels: DataFrame) -> DataFrame:
    """Return one ``(doc_id, label)`` per non-null ID labelled 0 or 1; conflicting labels resolve to 1."""
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("label").cast("int")
    )
    valid_labels = valid_labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def _chunk_bounds(column: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    if len(column):
        end_offsets = np.cumsum(
            pc.binary_length(column).to_numpy().astype(np.int64) + 1
        )
        split_offsets = np.linspace(
            0, end_offsets[-1], -(-end_offsets[-1] // max_bytes) + 1
        )
        yield from pairwise(
            np.unique(np.searchsorted(end_offsets, split_offsets, "right")).tolist()
        )


def _as_bytes(column: pa.Array) -> list[bytes]:
    return column.cast(pa.large_binary()).to_pylist()


def iter_text_chunks(
    batches: Batches, max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield chunks of whole rows holding about ``max_bytes`` of ``text``, each paired with its UTF-8 encoded texts."""
    for batch in batches:
        for start, stop in _chunk_bounds(batch["text"], max_bytes):
            yield batch[start:stop], _as_bytes(batch["text"][start:stop])


def map_to_rows(
    df: DataFrame,
    func: Callable[[Batches], Iterable[tuple]],
    schema: str,
    rows: int = 8192,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields tuples, emitting them in batches of up to ``rows``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Batches) -> Batches:
        for chunk in batched(func(batches), rows):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    return df.mapInArrow(map_partition, schema)


def make_text_udf(
    make_batch_func: Callable[[], Callable[[list[bytes]], Sequence]], return_type: str
) -> Column:
    """Apply an Arrow UDF to ``text``. ``make_batch_func`` runs once per task and returns the per-batch function."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_func = make_batch_func()
        for column in columns:
            for start, stop in _chunk_bounds(column, CHUNK_BYTES):
                yield pa.array(batch_func(_as_bytes(column[start:stop])), arrow_type)

    return F.arrow_udf(apply, return_type)(text_or_empty())
