"""Tests for perfect hashing and exact deduplication, with and without a historical index."""

import hashlib
import random

import numpy as np
import pytest

from foldwright.llm import exact_duplicates
from foldwright.llm.exact_duplicates import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from foldwright.llm.perfect_hash import PerfectHash, as_lanes
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize("size", [1, 2, 3, 20_000])
def test_hash_is_minimal_and_perfect_for_digests_with_common_prefix(size):
    lanes = as_lanes(b"".join(number.to_bytes(32) for number in range(2 * size)))
    perfect_hash = PerfectHash.build(lanes[:size])
    assert np.array_equal(np.sort(perfect_hash.slots(lanes[:size])), np.arange(size))
    assert (
        set(perfect_hash.slots(lanes[size:])) <= set(range(size))
        and len(perfect_hash.bits) <= size / 2 + 8
    )


def test_keeps_max_id_per_text(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, rng.choice(["hot", "hot", "Hot", "hot ", f"text {rng.randrange(60)}"]))
        for doc_id in range(-300, 300)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (None, "hot"),
        (8_000, "hot"),
        (8_001, "long " * 400_000),
        (301, "long " * 400_000),
    ]
    expected = []
    for doc_id, text in rows:
        duplicate_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in duplicate_ids if other_id is not None),
            default=None,
        )
        expected.append(
            (
                doc_id,
                keep_id,
                len(duplicate_ids),
                doc_id == keep_id,
                hashlib.sha256((text or "").encode()).digest(),
            )
        )
    actual = collect_sorted_rows(find_exact_duplicates(documents(spark, rows)))
    assert_same_rows([row[:-1] for row in actual], expected)
    assert {row[-1] for row in actual} == {False, True}


def test_saved_index_takes_precedence_unless_text_changed(spark, tmp_path, monkeypatch):
    history = [(1, "known"), (2, "known"), (3, "rewritten"), (4, "deleted")]
    DigestIndex.build(documents(spark, history)).save(str(tmp_path))
    index = DigestIndex.load(
        str(tmp_path), documents(spark, [*history[:2], (3, "something else")])
    )
    monkeypatch.setattr(exact_duplicates, "DIGESTS_PER_TASK", 1)
    incoming_df = documents(
        spark, list(enumerate(["known", "rewritten", "deleted", "new"] * 5, 10))
    )
    groups_df = (
        find_exact_duplicates(incoming_df, index)
        .select("keep_id", "group_size", "in_history")
        .distinct()
    )
    assert collect_sorted_rows(groups_df) == [
        (2, 5, True),
        (27, 5, False),
        (28, 5, False),
        (29, 5, False),
    ]


def test_deduplication_keeps_one_row_per_text(spark):
    docs_df = documents(
        spark,
        [
            (1, "a"),
            (1, "b"),
            (2, "b"),
            (2, "b"),
            (3, None),
            (0, ""),
            (None, "c"),
            (None, "c"),
        ],
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, "c"),
        (1, "a"),
        (2, "b"),
        (3, None),
    ]
