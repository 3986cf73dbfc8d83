"""End-to-end pipeline tests on a synthetic corpus with one type of bad record injected per stage."""

import random

import pytest

import corpus_pipeline
from foldwright.llm.corpus import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import frame, collect_sorted_rows


def write_tables(spark, output_dir, rows, labels, benchmark_items):
    docs_df = documents(spark, rows).selectExpr(
        "*", "if(text LIKE 'der %', 'de', 'en') AS lang"
    )
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    frame(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    frame(spark, "item_id bigint, text string", benchmark_items).write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return docs_df.columns


def test_each_stage_removes_its_injected_bad_records(spark, tmp_path, monkeypatch):
    rng = random.Random(0)
    item_text = generate_text(rng, 25)
    clean = [
        (
            doc_id,
            (
                generate_text(rng, 80)
                if doc_id % 8
                else "der " + generate_text(rng, 40).replace(" ", " der ")
            ),
        )
        for doc_id in range(400)
    ]
    toxic = [
        (doc_id, f"{generate_text(rng, 50)} nitwit dunce nitwit")
        for doc_id in range(1_000, 1_040)
    ]
    exact_duplicates = [(-1 - doc_id, text) for doc_id, text in clean[:20]]
    near_duplicates = [
        (2_000 + doc_id, replace_random_words(rng, text.split(), 1))
        for doc_id, text in clean[20:40]
    ]
    contaminated = [
        (doc_id, f"{generate_text(rng, 60)} {item_text}")
        for doc_id in range(3_000, 3_005)
    ]
    labels = [(doc_id, 0) for doc_id, _ in clean[:200]] + [
        (doc_id, 1) for doc_id, _ in toxic[:25]
    ]
    columns = write_tables(
        spark,
        tmp_path,
        clean
        + toxic
        + exact_duplicates
        + near_duplicates
        + contaminated
        + EDGE_CASE_ROWS,
        labels,
        [(0, item_text)],
    )

    stage_dfs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize",
        lambda *args: stage_dfs.append(materialize(*args)) or stage_dfs[-1],
    )
    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    expected_ids = {
        doc_id
        for doc_id, _ in clean
        + toxic
        + exact_duplicates
        + near_duplicates
        + contaminated
        + EDGE_CASE_ROWS
    }
    for stage_df, injected_rows in zip(
        stage_dfs,
        [toxic, [*exact_duplicates, EDGE_CASE_ROWS[0]], near_duplicates, contaminated],
    ):
        expected_ids -= {doc_id for doc_id, _ in injected_rows}
        assert (
            stage_df.columns == columns
            and {doc_id for (doc_id,) in collect_sorted_rows(stage_df, "doc_id")}
            == expected_ids
        )
    assert mixed_df.filter("lang = 'de'").count() / mixed_df.count() == pytest.approx(
        1 / 3, abs=0.05
    )


def test_empty_corpus_returns_empty_output(spark, tmp_path):
    columns = write_tables(
        spark, tmp_path, [], [(1, 1)], [(0, "an item of five words")]
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == columns and result_df.isEmpty()
