"""Exact deduplication against historical documents indexed by minimal perfect hashes.

The history's distinct SHA-256 digests are hash-partitioned into shards. Each shard is one row containing a minimal
perfect hash and slots that store the full digest and the ID of the canonical document for that text (``winners``).
A lookup matches only if the slot's 32 bytes equal the queried digest and the canonical text is byte-identical to the
candidate duplicate. Texts missing from the history are deduplicated against each other. Rows are aggregated by digest
before the lookup, so even a hot key covering a third of the table is looked up only once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwright import storage
from foldwright.llm.corpus import (
    broadcast_if_small,
    join_by_document,
    materialize,
    text_or_empty,
    texts,
)
from foldwright.llm.perfect_hash import PerfectHash, as_lanes
from foldwright.plans.concurrency import shuffle_partitions

DIGESTS_PER_TASK = 1 << 16
_SHARD_SCHEMA = "shard long, level_sizes array<long>, bits binary, digests binary, winners array<long>"


def _digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")


def _shard_id(n_shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(n_shards))


def _build_shard_index(entries: pa.Table) -> pa.Table:
    lanes = as_lanes(b"".join(entries["digest"].to_pylist()))
    perfect_hash = PerfectHash.build(lanes)
    slot_order = np.argsort(perfect_hash.slots(lanes))
    return pa.table(
        {
            "shard": entries["shard"][:1],
            "level_sizes": [perfect_hash.level_sizes],
            "bits": [perfect_hash.bits],
            "digests": [lanes[slot_order].tobytes()],
            "winners": [entries["winner"].to_numpy()[slot_order]],
        }
    )


def _probe_shard(asked: pa.Table, shard: pa.Table) -> pa.Table:
    asked = asked.select(["digest", "group_size"])
    if not len(asked) or not len(shard):
        return asked[:0].append_column("keep_id", pa.array([], pa.int64()))
    lanes = as_lanes(b"".join(asked["digest"].to_pylist()))
    slots = PerfectHash(
        shard["level_sizes"][0].as_py(), shard["bits"][0].as_py()
    ).slots(lanes)
    is_match = (as_lanes(shard["digests"][0].as_py())[slots] == lanes).all(axis=1)
    return asked.append_column(
        "keep_id", shard["winners"][0].values.take(slots)
    ).filter(is_match)


@dataclass(frozen=True)
class DigestIndex:
    """A sharded digest index and the historical documents that its canonical IDs reference."""

    shards: DataFrame
    n_shards: int
    history: DataFrame

    @classmethod
    def build(cls, history: DataFrame) -> DigestIndex:
        """Index the rows with a non-null ID, using the largest ID of each distinct text as its canonical ID."""
        docs = texts(history).filter("doc_id IS NOT NULL")
        n_shards = max(
            shuffle_partitions(history), -(-docs.count() // DIGESTS_PER_TASK)
        )
        entries = (
            docs.groupBy(_digest())
            .agg(F.max("doc_id").alias("winner"))
            .withColumn("shard", _shard_id(n_shards))
        )
        shards = entries.groupBy("shard").applyInArrow(
            _build_shard_index, _SHARD_SCHEMA
        )
        return cls(materialize(shards, "digest-index"), n_shards, history)

    def save(self, path: str) -> None:
        """Write the index to a new directory for reuse with later batches."""
        self.shards.write.parquet(storage.join(path, "shards"))
        storage.write_json(
            self.shards.sparkSession,
            storage.join(path, "index.json"),
            {"n_shards": self.n_shards},
        )

    @classmethod
    def load(cls, path: str, history: DataFrame) -> DigestIndex:
        """Load a saved index. Deduplication ignores canonical documents that are missing or changed in ``history``."""
        spark = history.sparkSession
        n_shards = storage.read_json(spark, storage.join(path, "index.json"))[
            "n_shards"
        ]
        return cls(
            spark.read.schema(_SHARD_SCHEMA).parquet(storage.join(path, "shards")),
            n_shards,
            history,
        )

    def look_up(self, rows: DataFrame) -> DataFrame:
        """Return ``(digest, group_size, keep_id)`` for each digest of a materialized table found in the index."""
        # When the input is much larger than the history, replicate each shard and spread lookups across the replicas.
        replicas = max(1, -(-rows.count() // (self.n_shards * DIGESTS_PER_TASK)))
        keys = rows.groupBy("digest").agg(F.count("*").alias("group_size"))
        keys = keys.withColumns(
            {
                "shard": _shard_id(self.n_shards),
                "copy": F.pmod(F.hash("digest"), F.lit(replicas)),
            }
        )
        shards = self.shards.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.lit(replicas - 1)))
        )
        cogrouped = keys.groupBy("shard", "copy").cogroup(
            shards.groupBy("shard", "copy")
        )
        return materialize(
            cogrouped.applyInArrow(
                _probe_shard, "digest binary, group_size long, keep_id long"
            ),
            "digest-hits",
        )


def build_upper_half_index(docs: DataFrame) -> DigestIndex:
    """Index the upper half of the ID range for a table with no history, since larger IDs take precedence anyway."""
    min_id, max_id = texts(docs).agg(F.min("doc_id"), F.max("doc_id")).first()
    return DigestIndex.build(
        docs.filter(F.col("doc_id") > ((min_id or 0) + (max_id or 0)) // 2)
    )


def _find_mismatched_digests(
    docs: DataFrame, rows: DataFrame, hits: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the digests for which a candidate duplicate's text does not match its canonical document."""
    candidates = (
        rows.distinct()
        .join(hits, "digest")
        .filter("NOT doc_id <=> keep_id")
        .drop("group_size")
    )
    candidates = materialize(candidates, "digest-claims")
    candidate_texts = (
        join_by_document(texts(docs), broadcast_if_small(candidates))
        .select("digest", "keep_id", "text")
        .distinct()
    )
    canonical = texts(history).selectExpr("doc_id AS keep_id", "text")
    canonical = canonical.join(
        broadcast_if_small(candidates.select("keep_id")), "keep_id", "semi"
    )
    return materialize(
        candidate_texts.join(canonical, ["keep_id", "text"], "anti").select("digest"),
        "digest-refuted",
    )


def _resolve_duplicates(docs: DataFrame, index: DigestIndex | None) -> DataFrame:
    index = index or build_upper_half_index(docs)
    rows = materialize(texts(docs).select("doc_id", "variant", _digest()), "digests")
    hits = index.look_up(rows)
    matched = hits.join(
        _find_mismatched_digests(docs, rows, hits, index.history), "digest", "anti"
    )
    unmatched = rows.groupBy("digest").agg(
        F.count("*").alias("group_size"), F.max("doc_id").alias("keep_id")
    )
    unmatched = unmatched.join(matched, "digest", "anti")
    groups = matched.withColumn("in_history", F.lit(True)).unionByName(
        unmatched.withColumn("in_history", F.lit(False))
    )
    # Materialize first so both sides of the join are shuffled and Spark can split partitions with a skewed digest.
    return rows.join(materialize(groups, "digest-groups"), "digest").withColumn(
        "kept", F.expr("doc_id <=> keep_id")
    )


def find_exact_duplicates(
    docs: DataFrame, index: DigestIndex | None = None
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``in_history`` for each input row.

    ``keep_id`` is the canonical historical ID for an indexed text, and the largest ID otherwise. Without an index,
    the table is deduplicated against itself and the largest ID is always kept. ``group_size`` counts the rows in
    ``docs`` with the same text, treating null as an empty string. A row with a null ID is kept only if no row with a
    non-null ID has the same text. Rows with the same ID and text get the same result.
    """
    return _resolve_duplicates(docs, index).select(
        "doc_id", "keep_id", "group_size", "kept", "digest", "in_history"
    )


def drop_exact_duplicates(
    docs: DataFrame, index: DigestIndex | None = None
) -> DataFrame:
    """Keep at most one row per text, preserving all columns; ties on ID and text are broken arbitrarily."""
    canonical_keys = (
        _resolve_duplicates(docs, index)
        .filter("kept")
        .select(F.struct("doc_id", "digest").alias("key"))
    )
    join_key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), _digest())
    rows = docs.select(join_key.alias("key"), F.struct("*").alias("row"))
    return (
        rows.join(canonical_keys, "key", "semi").dropDuplicates(["key"]).select("row.*")
    )
