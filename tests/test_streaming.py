"""Tests that streaming queries stopped between input batches resume without data loss or duplicates."""

import math
import random
from datetime import datetime, timedelta
from itertools import batched
from pathlib import Path

import pytest

from foldwright import Preprocessor, TabularPipeline, add_lag_features, build_model
from foldwright.jobs import streams
from foldwright.streaming.upserts import compact, read_latest_rows
from tests.support import assert_same_rows, frame, collect_sorted_rows


@pytest.fixture
def feed(tmp_path):
    return streams.StreamConfig(str(tmp_path / "inbox"), str(tmp_path / "job"))


def append_input_rows(spark, config, schema, rows):
    frame(spark, schema, rows, partitions=1).write.parquet(config.inbox, mode="append")


def remove_last_commit(config):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_commit = max(Path(config.checkpoint, "commits").glob("[0-9]*"))
    for path in (last_commit, last_commit.with_name(f".{last_commit.name}.crc")):
        path.unlink(missing_ok=True)


def day(offset):
    return datetime(2024, 1, 1) + timedelta(days=offset)


def test_subscriber_features_are_deduplicated(spark, feed, tmp_path):
    schema = "row_id bigint, age int"
    model_path = str(tmp_path / "preprocessor")
    Preprocessor({"numeric": ["age"]}).fit(
        frame(spark, schema, [(1, 20), (2, 40)])
    ).save(model_path)
    for rows in ([(1, 50), (1, 50)], [(1, 50), (2, None)]):
        append_input_rows(spark, feed, schema, rows)
        features_df = streams.update_subscriber_features(spark, feed, model_path)
    assert collect_sorted_rows(features_df) == [(1, [2.0]), (2, [0.0])]


def test_duplicate_predictions_are_counted_once(spark, feed):
    append_input_rows(
        spark,
        feed,
        streams.PREDICTIONS_SCHEMA,
        [(1, "m", 0, 0), (2, "silent", None, 1)],
    )
    metrics = streams.update_classification_metrics(spark, feed)
    assert collect_sorted_rows(metrics, "model_name", "n", "accuracy") == [
        ("m", 1, 1.0),
        ("silent", 0, None),
    ]
    append_input_rows(
        spark, feed, streams.PREDICTIONS_SCHEMA, [(1, "m", 0, 0), (3, "m", 1, 0)]
    )
    metrics = streams.update_classification_metrics(spark, feed)
    assert collect_sorted_rows(metrics, "model_name", "n", "accuracy") == [
        ("m", 2, 0.5),
        ("silent", 0, None),
    ]


def test_profile_is_idempotent_on_batch_replay(spark, feed):
    for rows in (
        [("b", 2.0), ("b", math.nan), ("a", 1.0)],
        [("a", None), (None, 2.0), ("c", 3.0)],
    ):
        append_input_rows(spark, feed, "channel string, load_kw double", rows)
        streams.update_reading_profile(spark, feed)
    remove_last_commit(feed)
    assert collect_sorted_rows(streams.update_reading_profile(spark, feed))[:3] == [
        ("channel", 6, 1, 3, 2, None, "a"),
        ("faults", 6, 6, 0, 0, None, None),
        ("load_kw", 6, 2, 3, 2, 2.0, None),
    ]


def test_late_reading_updates_subsequent_lags_without_full_rewrite(spark, feed):
    schema = "reading_id bigint, meter_id bigint, ts timestamp_ntz, load_kw double"
    on_time_rows = [(n, 1, day(n), float(n)) for n in range(1, 3_000) if n != 12]
    append_input_rows(
        spark,
        feed,
        schema,
        [
            *on_time_rows,
            (3_000, 1, None, 0.0),
            (-3, None, day(1), 1.0),
            (-2, 2, day(2), 1.0),
        ],
    )
    streams.update_reading_lags(spark, feed)
    append_input_rows(
        spark,
        feed,
        schema,
        [(12, 1, day(12), 12.0), on_time_rows[500], (-1, 2, day(1), math.inf)],
    )
    streams.update_reading_lags(spark, feed)
    upserted_ids = {
        key
        for (key,) in collect_sorted_rows(
            spark.read.parquet(feed.table).filter("batch_id = 1"), "reading_id"
        )
    }
    # Apart from new and corrected rows, only the open boundary rows at the ends of groups and blocks are rewritten.
    assert upserted_ids >= {*range(12, 20), -1} and len(upserted_ids) < 60

    remove_last_commit(feed)
    rows_without_lags = [(-2, 2, None, None), (-1, 2, None, None), (1, 1, None, None)]
    rows_with_lags = [
        (n, 1, n - 1, (max(n - 7, 1) + n - 1) / 2) for n in range(2, 3_001)
    ]
    assert (
        collect_sorted_rows(streams.update_reading_lags(spark, feed))
        == rows_without_lags + rows_with_lags
    )


def test_new_reading_upserts_only_the_affected_meter(spark, feed):
    schema = "reading_id bigint, meter_id bigint, ts timestamp_ntz, load_kw double"
    append_input_rows(
        spark,
        feed,
        schema,
        [(n, n % 1_000, day(n // 1_000), 1.0) for n in range(10_000)],
    )
    streams.update_reading_lags(spark, feed)
    append_input_rows(spark, feed, schema, [(-1, 77, day(20), 5.0)])
    streams.update_reading_lags(spark, feed)
    remove_last_commit(feed)
    lags = streams.update_reading_lags(spark, feed)
    assert (
        collect_sorted_rows(
            spark.read.parquet(feed.table).filter("batch_id = 1"), "meter_id"
        )
        == [(77,)] * 2 * 8
    )
    assert lags.count() == 10_001 and collect_sorted_rows(
        lags.filter("reading_id < 0")
    ) == [(-1, 77, 1.0, 1.0)]


def test_each_subscriber_is_scored_once(spark, feed, tmp_path):
    train_df = spark.range(40).selectExpr(
        "id AS row_id", "int(id) AS age", "id < 20 AS leaves"
    )
    pipeline = TabularPipeline(
        Preprocessor({"numeric": ["age"]}),
        build_model("naive_bayes"),
        "leaves",
        "row_id",
    )
    pipeline.fit(train_df).save(str(tmp_path / "model"))
    for rows in ([(1, 3), (1, 3)], [(1, 3), (2, 38)]):
        append_input_rows(spark, feed, "row_id bigint, age int", rows)
        scores = streams.update_churn_scores(spark, feed, str(tmp_path / "model"))
    assert collect_sorted_rows(scores, "row_id", "prediction") == [
        (1, "leave"),
        (2, "stay"),
    ]


def test_streaming_lags_match_batch_with_late_and_duplicate_readings(spark, feed):
    schema = "reading_id bigint, meter_id bigint, ts timestamp_ntz, load_kw double"
    rng = random.Random(0)
    meter_ids = [1] * 12 + [2] * 3 + [3]
    timestamps = [day(1 + n // 20) if rng.random() < 0.9 else None for n in range(500)]
    rows = [
        (n, rng.choice(meter_ids), ts, rng.choice([None, n, n / 3]))
        for n, ts in enumerate(timestamps)
    ]
    arrivals = sorted(
        rows + rng.sample(rows, 30),
        key=lambda row: row[0] + rng.choice([0] * 9 + [rng.randrange(300)]),
    )
    feed = feed._replace(files_per_batch=1)
    for batch_id, batch_rows in enumerate(batched(arrivals, 110)):
        append_input_rows(spark, feed, schema, batch_rows)
        if batch_id == 2:
            streams.update_reading_lags(spark, feed)
            assert [
                compact(spark, feed.table, "reading_id", min_batches=2)
                for _ in range(2)
            ] == [True, False]
    streamed_df = streams.update_reading_lags(spark, feed)
    input_files = "".join(
        read_latest_rows(spark, feed.table, "reading_id").inputFiles()
    )
    assert [f"batch_id={batch_id}" in input_files for batch_id in range(5)] == [
        False,
        False,
        True,
        True,
        True,
    ]
    expected_df = add_lag_features(
        frame(spark, schema, rows),
        ["ts", "reading_id"],
        "load_kw",
        "meter_id",
        windows=[7],
    )
    assert_same_rows(
        collect_sorted_rows(streamed_df),
        collect_sorted_rows(expected_df.drop("ts", "load_kw")),
    )


def test_best_model_flag_is_recomputed_from_latest_results(spark, feed):
    initial_rows = [
        (1, "a", 1, 0.9, "{}", day(2)),
        (1, "b", 2, 0.8, "{}", day(2)),
        (2, "a", 3, math.nan, None, day(2)),
    ]
    for rows in (
        initial_rows,
        [(1, "a", 4, 0.1, "{}", day(3)), (1, "b", 5, 0.0, "{}", day(1))],
    ):
        append_input_rows(spark, feed, streams.RESULTS_SCHEMA, rows)
        summary = streams.update_candidate_summary(spark, feed)
    assert collect_sorted_rows(summary) == [
        (1, "a", 4, 0.1, "{}", False),
        (1, "b", 2, 0.8, "{}", True),
        (2, "a", 3, None, None, False),
    ]
