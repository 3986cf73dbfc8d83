"""Tests for contamination detection against a brute-force containment check of all item-document pairs."""

import random
import re

from foldwright.llm import decontamination
from foldwright.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, words
from tests.support import assert_same_rows, frame, collect_sorted_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"


def extract_shingles(text, shingle_size):
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(*(tokens[offset:] for offset in range(shingle_size))))


def find_contained_items(rows, items):
    shingles_by_doc = {
        (doc_id, text): {size: extract_shingles(text, size) for size in (3, 4, 5)}
        for doc_id, text in rows
    }
    for item_id, item_text in set(items):
        if (size := min(len((item_text or "").split()), 5)) >= 3:
            item_shingles = extract_shingles(item_text, size)
            for (doc_id, _), doc_shingles in shingles_by_doc.items():
                if 5 * (n_shared := len(item_shingles & doc_shingles[size])) >= 4 * len(
                    item_shingles
                ):
                    yield doc_id, item_id, n_shared, len(item_shingles), n_shared / len(
                        item_shingles
                    )


def test_finds_all_contained_items_with_saturated_filter(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "FILTER_ROWS", 16)
    rng = random.Random(0)
    prompt = "which of the following statements is true".split()
    passages = [words(rng, length) for length in (3, 4, 5, 9, 14, 20, 21, 37, 68, 150)]
    passages += [prompt + words(rng, 12) for _ in range(5)]
    items = [(item_id, " ".join(passage)) for item_id, passage in enumerate(passages)]
    items += [
        items[4],
        (50, items[4][1]),
        (None, items[5][1]),
        (51, None),
        (52, ""),
        (53, "one"),
    ]
    rows = []
    for doc_id in range(300):
        passage = rng.choice(passages)
        excerpt = ",\n".join(
            passage[: round(len(passage) * rng.uniform(0.7, 1.05))]
        ).upper()
        rows.append(
            (
                doc_id,
                f"{generate_text(rng, 30)} {excerpt} {generate_text(rng, 30)} {' '.join(prompt)}",
            )
        )
    rows += [
        *EDGE_CASE_ROWS,
        *rows[:5],
        (None, items[6][1]),
        (9_100, f"{generate_text(rng, 50_000)} {items[7][1]}"),
    ]
    expected = list(find_contained_items(rows, items))
    assert_same_rows(
        collect_sorted_rows(
            find_contamination(
                documents(spark, rows), frame(spark, BENCHMARK_SCHEMA, items)
            )
        ),
        expected,
    )
    assert 100 < len(expected) < 290 and any(row[-1] == 0.8 for row in expected)


def test_drops_only_contaminated_rows_when_ids_repeat(spark):
    item_text = generate_text(random.Random(1), 20)
    docs_df = documents(
        spark,
        [(1, f"so {item_text}"), (1, "clean"), (None, item_text), *EDGE_CASE_ROWS],
    )
    clean_df = drop_contaminated(
        docs_df, frame(spark, BENCHMARK_SCHEMA, [(0, item_text)])
    )
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        collect_sorted_rows(clean_df, "doc_id", "text"), [(1, "clean"), *EDGE_CASE_ROWS]
    )


def test_empty_benchmark_returns_no_matches(spark):
    assert (
        find_contamination(
            documents(spark, EDGE_CASE_ROWS), frame(spark, BENCHMARK_SCHEMA, [])
        ).collect()
        == []
    )
