"""Compute the training-set counts of the n-grams ending at each token of a corpus.

One row per token would shuffle many times the corpus size. Instead, documents are stored in blocks, and each block
sends only its distinct n-grams, with pre-aggregated counts, to shards partitioned by hash range. Each shard sums the
counts and returns the totals in request order. Even a hot n-gram covering a third of the corpus costs one entry per
block. No n-grams are pruned. Words are identified by 64-bit hashes and longer n-grams by 56-bit hashes.
N-gram orders are counted sequentially, so only one order's shuffle is on disk at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.llm.corpus import Batches, map_to_rows, materialize, iter_text_chunks
from foldwright.llm.words import GOLDEN, TokenizedTexts, random_odd_integers, mix_hash64
from foldwright.plans.concurrency import shuffle_partitions

BLOCK_BYTES = 6 << 20
TOKENS_PER_SHARD = 1 << 21
_SHARDS_PER_TASK = 3
_START, _END = random_odd_integers(2, seed=1)
_WORD_BITS, _NGRAM_BITS = 64, 56
_BLOCK_SCHEMA = (
    "doc_ids array<long>, training array<boolean>, lengths array<long>, codes binary, vocabulary binary, "
    "tokens long, train_tokens long, train_docs long"
)
_COUNT_RESPONSE_SCHEMA = "block long, n int, shard long, totals binary, n_distinct long"


def _pack(values: np.ndarray) -> bytes:
    """Byte-shuffle 64-bit integers and compress them with Zstandard."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(packed: pa.BinaryScalar) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view(np.int64)
        .ravel()
    )


@dataclass(frozen=True)
class TokenBlock:
    """A batch of documents stored as a flat array of token hashes, with an end token after each document."""

    doc_ids: pa.Array
    training: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray

    @classmethod
    def read(cls, table: pa.Table | pa.RecordBatch, row: int) -> TokenBlock:
        """Deserialize a block from one row of the materialized table."""
        doc_ids, training, lengths = (
            table[name][row].values for name in ("doc_ids", "training", "lengths")
        )
        tokens = _unpack(table["vocabulary"][row]).view(np.uint64)[
            _unpack(table["codes"][row])
        ]
        return cls(
            doc_ids, training.to_numpy(zero_copy_only=False), lengths.to_numpy(), tokens
        )

    @property
    def firsts(self) -> np.ndarray:
        """The offset of each document's first token."""
        return np.cumsum(self.lengths) - self.lengths

    def preceding(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` at the start of each document."""
        shifted = np.roll(values, 1)
        shifted[self.firsts] = fill_value
        return shifted

    def ngrams(self, order: int) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams ending at each token, for n from 1 to ``order``."""
        yield (hashes := self.tokens)
        for _ in range(1, order):
            hashes = mix_hash64(self.preceding(hashes, _START) * GOLDEN + self.tokens)
            yield hashes >> (_WORD_BITS - _NGRAM_BITS)


# For a given n: each token's index into the block's distinct n-grams, and the global training counts of those n-grams.
Lookup = tuple[np.ndarray, np.ndarray]


def _materialize_token_blocks(docs: DataFrame) -> DataFrame:
    def encode_blocks(batches: Batches) -> Iterator[tuple]:
        for batch, texts in iter_text_chunks(batches, BLOCK_BYTES):
            words = TokenizedTexts.of(texts, lower=True)
            codes, vocabulary = pd.factorize(
                np.insert(words.hashes(), words.offsets[1:], _END)
            )
            training = batch["training"].to_numpy(zero_copy_only=False)
            lengths = words.counts + 1
            totals = len(codes), lengths[training].sum(), training.sum()
            yield batch["doc_id"].to_pylist(), training, lengths, _pack(codes), _pack(
                vocabulary
            ), *totals

    blocks = map_to_rows(docs, encode_blocks, _BLOCK_SCHEMA, rows=1).withColumn(
        "block", F.monotonically_increasing_id()
    )
    return materialize(blocks, "token-blocks")


def _build_count_requests(blocks: DataFrame, n: int, num_shards: int) -> DataFrame:
    """Build one request per block and shard: the sorted distinct n-grams, delta-encoded, and their training counts."""

    def generate_requests(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            for row, block_id in enumerate(batch["block"].to_pylist()):
                block = TokenBlock.read(batch, row)
                *_, ngrams = block.ngrams(n)
                keys, counts = np.unique(ngrams, return_counts=True)
                non_train_keys, non_train_counts = np.unique(
                    ngrams[~np.repeat(block.training, block.lengths)],
                    return_counts=True,
                )
                counts[np.searchsorted(keys, non_train_keys)] -= non_train_counts
                shard_ids = (
                    keys >> ((_WORD_BITS if n == 1 else _NGRAM_BITS) - 32)
                ) * num_shards >> 32
                starts = np.flatnonzero(
                    np.append(True, shard_ids[1:] != shard_ids[:-1])
                ).tolist()
                for start, stop in zip(starts, [*starts[1:], len(keys)]):
                    deltas = np.diff(keys[start:stop], prepend=np.uint64(0))
                    yield block_id, n, int(shard_ids[start]), _pack(deltas), _pack(
                        counts[start:stop]
                    )

    return map_to_rows(
        blocks,
        generate_requests,
        "block long, n int, shard long, gaps binary, counts binary",
        min(num_shards, 8192),
    )


def _aggregate_shard_counts(asked: pa.Table) -> pa.Table:
    keys = [np.cumsum(_unpack(deltas)) for deltas in asked["gaps"]]
    key_indices, _ = pd.factorize(np.concatenate(keys))
    totals = np.bincount(
        key_indices, np.concatenate([_unpack(counts) for counts in asked["counts"]])
    ).astype(np.int64)
    request_totals = np.split(
        totals[key_indices],
        np.cumsum([len(request_keys) for request_keys in keys])[:-1],
    )
    n_distinct = np.zeros(len(request_totals), np.int64)
    n_distinct[0] = np.count_nonzero(totals)
    responses = asked.select(["block", "n", "shard"]).append_column(
        "totals", pa.array(map(_pack, request_totals), pa.binary())
    )
    return responses.append_column("n_distinct", pa.array(n_distinct))


@dataclass(frozen=True)
class CountedCorpus:
    """Materialized token blocks, their n-gram counts from each shard, and training-set statistics."""

    blocks: DataFrame
    answers: DataFrame
    order: int
    train_docs: int
    train_tokens: int
    vocabulary: int

    @classmethod
    def count(cls, docs: DataFrame, order: int) -> CountedCorpus:
        """Count n-grams in the ``(doc_id, text, training)`` rows where ``training`` is true."""
        blocks = _materialize_token_blocks(docs)
        totals = blocks.groupBy().sum("tokens", "train_docs", "train_tokens").first()
        num_tokens, train_docs, train_tokens = (total or 0 for total in totals)
        num_shards = max(
            _SHARDS_PER_TASK * shuffle_partitions(docs),
            -(-num_tokens // TOKENS_PER_SHARD),
        )
        responses = [
            materialize(
                _build_count_requests(blocks, n, num_shards)
                .groupBy("shard")
                .applyInArrow(_aggregate_shard_counts, _COUNT_RESPONSE_SCHEMA),
                "ngram-counts",
            )
            for n in range(1, order + 1)
        ]
        vocab_size = responses[0].groupBy().sum("n_distinct").first()[0] or 0
        return cls(
            blocks,
            reduce(DataFrame.union, responses),
            order,
            train_docs,
            train_tokens,
            vocab_size,
        )

    def map_blocks(
        self, func: Callable[[TokenBlock, Iterator[Lookup]], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to every block and its lookups for n from 1 to ``order``."""
        order = self.order

        def iter_lookups(block: TokenBlock, responses: pa.Table) -> Iterator[Lookup]:
            for n, ngrams in enumerate(block.ngrams(order), 1):
                shard_totals = responses.filter(responses["n"].to_numpy() == n).sort_by(
                    "shard"
                )["totals"]
                yield np.unique(ngrams, return_inverse=True)[1], np.concatenate(
                    [_unpack(packed) for packed in shard_totals]
                )

        def process_block(block_table: pa.Table, responses: pa.Table) -> pa.Table:
            block = TokenBlock.read(block_table, 0)
            return func(block, iter_lookups(block, responses))

        return (
            self.blocks.groupBy("block")
            .cogroup(self.answers.groupBy("block"))
            .applyInArrow(process_block, schema)
        )
