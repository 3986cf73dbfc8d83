"""Tests for the Chosen Path similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from foldwright.llm import components, corpus, near_duplicates
from foldwright.llm.chosen_path import ChosenPathForest
from foldwright.llm.components import connected_components
from foldwright.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from foldwright.llm.words import random_odd_integers
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    words,
)
from tests.support import assert_same_rows, frame, collect_sorted_rows


def classes(rows, threshold_percent, shingle_size):
    shingles = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        shingles[doc_id] = set(
            zip(*(tokens[offset:] for offset in range(min(shingle_size, len(tokens)))))
        )
    labels = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(
        [doc_id for doc_id in shingles if doc_id is not None and shingles[doc_id]], 2
    ):
        n_shared = len(shingles[a] & shingles[b])
        if labels[a] != labels[b] and 100 * n_shared >= threshold_percent * (
            len(shingles[a]) + len(shingles[b]) - n_shared
        ):
            min_label, max_label = sorted([labels[a], labels[b]])
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, _ in rows
    ]


def test_clusters_match_brute_force(spark):
    rng = random.Random(0)
    originals = [words(rng, rng.randrange(30, 200)) for _ in range(40)]
    texts = [
        replace_random_words(rng, rng.choice(originals), rng.randrange(6))
        for _ in range(250)
    ]
    chain_tokens = words(rng, 200)
    long_doc_tokens = words(rng, 20_000)
    boundary_tokens = words(rng, 22)
    texts += [" ".join(chain_tokens[start : start + 100]) for start in range(0, 100, 6)]
    texts += [
        replace_random_words(rng, long_doc_tokens, 100),
        replace_random_words(rng, long_doc_tokens, 100),
        *(" ".join(boundary_tokens[:end]) for end in (22, 19, 15)),
    ]
    texts += ["Two  WORDS", "two words", "words two", "É", "é"]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    assert_same_rows(
        collect_sorted_rows(find_near_duplicates(documents(spark, rows), 0.85, 3)),
        classes(rows, 85, 3),
    )


def test_splitting_oversized_buckets_across_tasks_preserves_matches(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 8)
    monkeypatch.setattr(near_duplicates, "LEAF_BLOCKS", 2)
    monkeypatch.setattr(components, "LINKS_PER_TASK", 100)
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(1)
    original = words(rng, 200)
    variant = replace_random_words(rng, original, 6).split()
    texts = [
        replace_random_words(
            rng,
            rng.choice([original, original, variant]),
            rng.choice([1, 1, 1, 3, 4, 5]),
        )
        for _ in range(240)
    ]
    rows = list(enumerate(texts))
    expected = classes(rows, 80, 5)
    assert_same_rows(
        collect_sorted_rows(
            find_near_duplicates(documents(spark, rows), recall=0.9999)
        ),
        expected,
    )
    assert 2 < sum(row[-1] for row in expected) < 100


@pytest.fixture
def seats(monkeypatch):
    """Force small blocks and record how many documents each comparison pass sends to its tasks."""
    row_counts = []

    def materialize_and_count(df, purpose):
        materialized_df = corpus.materialize(df, purpose)
        if purpose == "comparison-seats":
            row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 8)
    monkeypatch.setattr(near_duplicates, "LEAF_BLOCKS", 2)
    monkeypatch.setattr(near_duplicates, "materialize", materialize_and_count)
    return row_counts


def test_prunes_templated_pages_just_below_threshold(spark, seats):
    rng = random.Random(3)
    template = generate_text(rng, 204)
    texts = [f"{template} page{page} {generate_text(rng, 27)}" for page in range(600)]
    rows = list(enumerate(texts + [f"{text} again" for text in texts[::10]]))
    assert_same_rows(
        collect_sorted_rows(find_near_duplicates(documents(spark, rows))),
        classes(rows, 80, 5),
    )
    first_pass_count, second_pass_count = seats
    assert second_pass_count < first_pass_count


def test_pruning_preserves_matches_exactly_at_threshold(spark, seats):
    rng = random.Random(4)
    template = generate_text(rng, 204)
    suffixes = [
        " ".join(f"w{page}x{index}" for index in range(25 + page % 2))
        for page in range(200)
    ]
    texts = [f"{template} {suffix} and more" for suffix in suffixes] + [
        f"{template} {generate_text(rng, 23)}"
    ]
    rows = [*enumerate(texts), (0, texts[0]), (1, None)]
    actual = collect_sorted_rows(
        find_near_duplicates(documents(spark, rows), recall=0.9999),
        "doc_id",
        "component_id",
    )
    assert (
        set(actual) == {(doc_id, doc_id if doc_id % 2 else 0) for doc_id in range(201)}
        and len(seats) == 2
    )


def test_collision_rate_at_threshold_matches_predicted_probability():
    forest = ChosenPathForest(0.8, levels_per_pass=15)
    rng = np.random.default_rng(0)
    collisions = []
    for trial in range(600):
        shingles = rng.integers(0, 2**64, 100, np.uint64)
        roots = random_odd_integers(2, trial).view(np.int64)
        tokens = [
            forest.minwise_tokens(shingles[:90]),
            forest.minwise_tokens(shingles[10:]),
        ]
        batch = pa.record_batch(
            {
                "doc_id": [0, 1],
                "load": [1, 1],
                "tokens": tokens,
                "nodes": [roots, roots],
            }
        )
        [assignments] = forest._descend([batch])
        collisions.append(len(assignments["node"].unique()) < len(assignments))
    assert np.mean(collisions) == pytest.approx(
        1 - forest.miss_probability(0.8, 15, 2), abs=0.06
    )


@pytest.mark.parametrize("links_per_task", [components.LINKS_PER_TASK, 50])
def test_finds_connected_components_of_path_and_star_graphs(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    path_nodes = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (7, 7),
        (900, 900),
    ]
    components_df = connected_components(
        frame(spark, "a bigint, b bigint", edges, partitions=7)
    )
    assert collect_sorted_rows(components_df) == [
        (node, 0) for node in range(1, 40)
    ] + [(node, 100) for node in [*range(101, 400), 500]]


def test_deduplication_keeps_first_row_per_cluster_and_all_blank_texts(spark):
    text = generate_text(random.Random(2), 100)
    docs_df = documents(
        spark,
        [
            (1, text),
            (1, ""),
            (2, f"{text} more"),
            (None, text),
            (None, "own"),
            (3, None),
            (4, ""),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, "own"),
        (1, ""),
        (1, text),
        (3, None),
        (4, ""),
    ]
