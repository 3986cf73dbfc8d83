"""Test seed-and-extend passage deduplication against a brute-force sliding-window reference."""

import random
from itertools import groupby

import pytest

from foldwright.llm.repeated_passages import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    words,
)
from tests.support import assert_same_rows, collect_sorted_rows


def remove_repeated_passages_reference(rows, window_size):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        tokens = (text or "").encode().split()
        removed = [False] * len(tokens)
        for start in range(len(tokens) - window_size + 1):
            if (window := tuple(tokens[start : start + window_size])) in seen:
                removed[start : start + window_size] = [True] * window_size
            seen.add(window)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removed.__getitem__)
            if is_removed
        ]
        deduped_text = b" ".join(
            word for word, is_removed in zip(tokens, removed) if not is_removed
        ).decode()
        results[doc_id] = (
            doc_id,
            len(tokens),
            sum(removed),
            [(run[0], run[-1] + 1) for run in runs],
            deduped_text,
        )
    return [results[doc_id] for doc_id, _ in rows]


@pytest.mark.parametrize("min_words, anchor_words", [(20, 8), (12, 2), (5, 5)])
def test_removed_passages_match_reference(spark, min_words, anchor_words):
    rng = random.Random(min_words)
    passage = words(rng, 90)
    line = generate_text(rng, 14)
    texts = [replace_random_words(rng, passage, rng.randrange(5)) for _ in range(30)]
    texts += [text.replace(" ", " \n\t") for text in texts[:8]]
    texts += [
        f"{generate_text(rng, rng.randrange(9))} {line} {generate_text(rng, rng.randrange(9))}"
        for _ in range(60)
    ]
    texts += [
        " ".join(rng.choices("ab", [5, 1], k=rng.randrange(150))) for _ in range(60)
    ]
    texts += [
        "echo " * 200,
        " ".join(passage[:19]),
        " ".join(passage[:20]),
        " ".join(passage).upper(),
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, -20),
        *EDGE_CASE_ROWS[:-1],
        (None, " ".join(passage)),
        *[(9_100, generate_text(rng, 40))] * 2,
    ]
    rows.append((9_101, f"{generate_text(rng, 30_000)} {' '.join(passage)}"))
    result_df = remove_repeated_passages(
        documents(spark, rows), min_words, anchor_words
    )
    assert_same_rows(
        collect_sorted_rows(result_df),
        remove_repeated_passages_reference(rows, min_words),
    )


def test_shared_passage_is_kept_once_for_duplicate_doc_ids(spark):
    passage = generate_text(random.Random(0), 25)
    result_df = remove_repeated_passages(
        documents(spark, [(1, f"a {passage}"), (1, f"{passage} b c")])
    )
    assert collect_sorted_rows(result_df, "n_removed") == [(0,), (25,)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
