"""Passage-level deduplication using seed-and-extend matching.

*Seed.* Winnowing (Schleimer, Wilkerson and Aiken, 2003) assigns every window of ``min_words`` words an anchor: its
n-gram with the minimum hash. Identical windows have identical anchors, so every repeat has a seed.

*Extend.* Each occurrence of a repeated anchor is joined only with the earliest one, avoiding an all-pairs join, and
the match is extended word by word in both directions. Windows inside the match are repeats. The remaining windows
may still repeat a later occurrence, so they are matched against each other by fingerprint.

*Merge.* The matches in each document are merged into maximal spans. The result is exact, and the cost is linear in
the number of occurrences, regardless of how many documents share a passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.llm.corpus import (
    Batches,
    map_to_rows,
    materialize,
    iter_text_chunks,
    texts,
)
from foldwright.llm.words import TokenizedTexts, sequence_hashes
from foldwright.plans.hot_keys import summarize_for_join

_DOCUMENT = ["rank", "variant"]
_LAST_RANK = (1 << 63) - 1


class _Seeds(NamedTuple):
    """Anchors with batch-relative word positions. Windows ``first`` through ``last`` selected each anchor."""

    anchor: np.ndarray
    row: np.ndarray
    place: np.ndarray
    first: np.ndarray
    last: np.ndarray


def _select_winnowing_seeds(
    words: TokenizedTexts, min_words: int, anchor_words: int
) -> _Seeds:
    hashes = sequence_hashes(words.hashes(), anchor_words)
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    window_size = min_words - anchor_words + 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    rows = np.repeat(np.arange(len(words.counts)), words.counts)
    windows = np.flatnonzero(rows[: len(minima)] == rows[min_words - 1 :])
    selected = (minima[windows] & 0xFFFFFFFF).view(np.int64)
    first_idx = np.flatnonzero(np.diff(selected, prepend=-1))
    last_idx = np.flatnonzero(np.diff(selected, append=-1))
    positions = selected[first_idx]
    return _Seeds(
        hashes[positions].view(np.int64),
        rows[positions],
        positions,
        windows[first_idx],
        windows[last_idx],
    )


def _find_repeated_seeds(
    docs: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Collect each document's ``seeds`` with a repeated anchor; ``leads`` is true if no earlier document has it."""

    def extract_seeds(batches: Batches) -> Batches:
        for batch, batch_texts in iter_text_chunks(batches):
            words = TokenizedTexts.of(batch_texts)
            seeds = _select_winnowing_seeds(words, min_words, anchor_words)
            seed_batch = (
                batch.select(_DOCUMENT)
                .take(seeds.row)
                .append_column("anchor", pa.array(seeds.anchor))
            )
            yield seed_batch.append_column(
                "place", pa.array(seeds.place - words.offsets[seeds.row], pa.int32())
            )

    seeds = docs.mapInArrow(
        extract_seeds, "rank long, variant int, anchor long, place int"
    )
    anchor_stats = summarize_for_join(
        seeds, "anchor", F.count("*").alias("n"), F.min("rank").alias("earliest")
    )
    seed = F.struct("place", (F.col("rank") == F.col("earliest")).alias("leads"))
    repeated_seeds = seeds.join(anchor_stats.filter("n > 1"), "anchor")
    return materialize(
        repeated_seeds.groupBy(*_DOCUMENT).agg(F.collect_set(seed).alias("seeds")),
        "repeated-seeds",
    )


def _add_seed_context(
    docs: DataFrame, repeated_seeds: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Return one row per repeated seed, with the text its windows cover ``before`` and ``after`` the anchor."""

    def extract_context(batches: Batches) -> Batches:
        for batch, batch_texts in iter_text_chunks(batches):
            words = TokenizedTexts.of(batch_texts)
            seeds = _select_winnowing_seeds(words, min_words, anchor_words)
            target_seeds = batch["seeds"].flatten()
            rows = np.repeat(
                np.arange(len(batch)), pc.list_value_length(batch["seeds"]).to_numpy()
            )
            doc_offsets = words.offsets[rows]
            seed_idx = np.searchsorted(
                seeds.place, doc_offsets + target_seeds.field("place").to_numpy()
            )
            positions = seeds.place[seed_idx]
            starts = seeds.first[seed_idx]
            ends = seeds.last[seed_idx] + min_words
            before = zip(
                words.starts[starts].tolist(), words.starts[positions].tolist()
            )
            after = zip(
                words.ends[positions + anchor_words - 1].tolist(),
                words.ends[ends - 1].tolist(),
            )
            yield pa.record_batch(
                {
                    **{name: batch[name].take(rows) for name in _DOCUMENT},
                    "anchor": seeds.anchor[seed_idx],
                    "leads": target_seeds.field("leads"),
                    "start": (starts - doc_offsets).astype(np.int32),
                    "end": (ends - doc_offsets).astype(np.int32),
                    "before": pa.array(
                        [words.data[left:right] for left, right in before], pa.binary()
                    ),
                    "after": pa.array(
                        [words.data[left:right] for left, right in after], pa.binary()
                    ),
                }
            )

    schema = "rank long, variant int, anchor long, leads boolean, start int, end int, before binary, after binary"
    return materialize(
        docs.join(repeated_seeds, _DOCUMENT).mapInArrow(extract_context, schema),
        "seed-flanks",
    )


def _extend_seeds(seeds: DataFrame, min_words: int, anchor_words: int) -> DataFrame:
    """Return ``(start, end)`` spans matching each anchor's earliest occurrence, and fingerprint the other windows."""
    context_words = min_words - anchor_words

    def extend_matches(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            rows = zip(
                *(
                    column.to_numpy(zero_copy_only=False).tolist()
                    for column in batch.columns
                )
            )
            for rank, variant, anchor, start, end, *contexts in rows:
                if contexts[0] is None:
                    yield rank, variant, start, end, None, None
                    continue
                before, after, earliest_before, earliest_after = (
                    context.split() for context in contexts
                )
                low = len(before) - len(
                    commonprefix([before[::-1], earliest_before[::-1]])
                )
                high = len(before) + len(commonprefix([after, earliest_after]))
                if high - low >= context_words:
                    yield rank, variant, start + low, start + high + anchor_words, None, None
                tokens = [*before, b"", *after]
                for i in range(len(tokens) - context_words):
                    if i < low or i + context_words > high:
                        fingerprint = (
                            xxhash.xxh3_64_intdigest(
                                b" ".join(tokens[i : i + context_words + 1])
                            )
                            >> 1
                        )
                        yield rank, variant, start + i, start + i + min_words, anchor, fingerprint

    position = F.struct(*_DOCUMENT, "start")
    occurrence = F.struct(position.alias("position"), "before", "after")
    earliest = summarize_for_join(
        seeds.filter("leads"), "anchor", F.min(occurrence).alias("earliest")
    )
    pairs = seeds.join(earliest, "anchor").filter(
        position != F.col("earliest.position")
    )
    # Identical contexts need no word-by-word comparison, so avoid sending them from the JVM to Python.
    context_differs = F.expr("before != earliest.before OR after != earliest.after")
    context_names = ["before", "after", "earliest.before", "earliest.after"]
    context_columns = [
        F.when(context_differs, F.col(name)).alias(name.replace(".", "_"))
        for name in context_names
    ]
    pairs = pairs.select(*_DOCUMENT, "anchor", "start", "end", *context_columns)
    schema = "rank long, variant int, start int, end int, anchor long, fingerprint long"
    return materialize(map_to_rows(pairs, extend_matches, schema), "seed-extensions")


def _group_matches_by_document(extensions: DataFrame) -> DataFrame:
    """Collect each document's ``matches`` with earlier text, sorted by start position."""
    position = F.struct(*_DOCUMENT, "start")
    window_keys = ["anchor", "fingerprint"]
    unmatched = extensions.filter("fingerprint IS NOT NULL")
    stats = summarize_for_join(
        unmatched,
        window_keys,
        F.min(position).alias("earliest"),
        F.count("*").alias("n"),
    )
    duplicates = unmatched.join(stats.filter("n > 1"), window_keys).filter(
        position != F.col("earliest")
    )
    matches = extensions.filter("fingerprint IS NULL").union(
        duplicates.select(*extensions.columns)
    )
    return matches.groupBy(*_DOCUMENT).agg(
        F.sort_array(F.collect_set(F.array("start", "end"))).alias("matches")
    )


def _remove_repeated_spans(batches: Batches) -> Iterator[tuple]:
    for batch, batch_texts in iter_text_chunks(batches):
        for doc_id, text, matches in zip(
            batch["doc_id"].to_pylist(), batch_texts, batch["matches"]
        ):
            repeats: list[tuple[int, int]] = []
            for start, end in (
                matches.values.flatten().to_numpy().reshape(-1, 2).tolist()
                if matches.is_valid
                else ()
            ):
                if repeats and start <= repeats[-1][1]:
                    repeats[-1] = repeats[-1][0], max(repeats[-1][1], end)
                else:
                    repeats.append((start, end))
            words = text.split()
            retained_words = []
            position = 0
            for start, end in [*repeats, (len(words), len(words))]:
                retained_words += words[position:start]
                position = end
            yield doc_id, len(words), len(words) - len(
                retained_words
            ), repeats, b" ".join(retained_words)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 20, anchor_words: int = 8
) -> DataFrame:
    """Remove every word covered by a sequence of ``min_words`` words that also starts earlier in the input.

    Occurrences are ordered by document id, then by position. Words are split on ASCII whitespace and compared without
    normalization. ``anchor_words`` only affects performance. Returns one row per input row: ``doc_id``, ``n_words``,
    ``n_removed``, ``repeats`` (maximal spans of word positions, end exclusive) and ``text`` (the remaining words joined
    by single spaces). Null text is treated as empty. Rows with the same id and text count as one document and get the
    same result, different texts with the same id are ordered by hash, and null ids sort last.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must lie between 1 and min_words")
    docs = texts(docs).withColumn("rank", F.coalesce("doc_id", F.lit(_LAST_RANK)))
    seeds = _find_repeated_seeds(docs, min_words, anchor_words)
    extensions = _extend_seeds(
        _add_seed_context(docs, seeds, min_words, anchor_words), min_words, anchor_words
    )
    joined = docs.join(
        _group_matches_by_document(extensions), _DOCUMENT, "left"
    ).select("doc_id", "text", "matches")
    schema = "doc_id long, n_words long, n_removed long, repeats array<struct<start: int, end: int>>, text binary"
    return map_to_rows(joined, _remove_repeated_spans, schema, rows=128).withColumn(
        "text", F.col("text").cast("string")
    )
