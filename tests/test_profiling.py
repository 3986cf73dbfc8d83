"""Tests for schema detection, first and most frequent values, and target column validation."""

import json
import math
from datetime import datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from foldwright import detect_schema, validate_target_column
from foldwright.operators import column_values
from foldwright.operators.column_values import (
    approximate_top_values,
    first_values,
    top_values,
)
from tests.support import frame, get_physical_plan, collect_sorted_rows


@pytest.mark.parametrize("approximate", [False, True])
def test_type_inference_at_threshold_boundaries(spark, approximate):
    expected = {
        "id % 50": "numeric_categorical",
        "id % 51": "numeric",
        "double(id % 2)": "numeric",
        "string(id % 50)": "categorical",
        "string(id % 51)": "text",
        "if(id < 7, '2024-01-01', 'no')": "datetime",
        "if(id < 6 OR id >= 20, '2024-01-01', 'no')": "categorical",
        "string(NULL)": "categorical",
        "id > 0": "bool",
        "DATE'2024-01-01'": "datetime",
        "array(id)": "array<bigint>",
        "map(1, 2)": "map<int,int>",
    }
    df = (
        spark.range(200)
        .selectExpr("id", *(f"{sql} AS `{sql}`" for sql in expected))
        .repartition(3)
    )
    schema = detect_schema(df, order_by="id", exclude="id", approximate=approximate)
    assert dict(collect_sorted_rows(schema, "column_name", "guess")) == expected


def test_missing_and_distinct_counts_do_not_lose_bigint_precision(spark):
    rows = [(2**60, math.nan, ""), (2**60 + 1, 0.0, " "), (None, -0.0, None)]
    schema = detect_schema(frame(spark, "big bigint, x double, text string", rows))
    counts = collect_sorted_rows(
        schema, "column_name", "missing_count", "missing_pct", "nunique"
    )
    assert counts == [
        ("big", 1, 0.3333, 2),
        ("text", 1, 0.3333, 2),
        ("x", 1, 0.3333, 1),
    ]


def test_detect_schema_handles_empty_table(spark):
    schema = detect_schema(frame(spark, "text string", []))
    assert collect_sorted_rows(schema, "guess", "total_count", "missing_pct") == [
        ("categorical", 0, None)
    ]


def test_first_values_skips_leading_nulls(spark):
    df = spark.range(4_999, -1, -1).selectExpr(
        "id", "id AS full", "if(id > 4997, 'late', NULL) AS late"
    )
    assert collect_sorted_rows(
        first_values(df, ["full", "late"], "id", count=3),
        "column_name",
        "position",
        "source.id",
    ) == [
        ("full", 1, 0),
        ("full", 2, 1),
        ("full", 3, 2),
        ("late", 1, 4998),
        ("late", 2, 4999),
    ]


def test_top_values_breaks_ties_by_smallest_value(spark):
    rows = [
        (10, "a", True, datetime(2024, 1, 2)),
        (9, "B", False, datetime(2024, 1, 1, 0, 0, 0, 999)),
    ]
    top_df = top_values(
        frame(spark, "n int, text string, flag boolean, at timestamp_ntz", rows), top=1
    )
    assert collect_sorted_rows(top_df, "column_name", "number_value", "text_value") == [
        ("at", None, "2024-01-01 00:00:00"),
        ("flag", None, "false"),
        ("n", 9.0, None),
        ("text", None, "B"),
    ]
    assert "WindowGroupLimit" in get_physical_plan(top_df)


def test_approximate_top_values_stays_within_error_bound(spark, monkeypatch):
    monkeypatch.setattr(column_values, "_ROWS_PER_REDUCTION", 10_000)
    skewed_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 20 = 1 THEN 'warm' ELSE string(id) END AS skewed"
    df = spark.range(0, 60_000, numPartitions=2).selectExpr(
        skewed_expr, "id AS flat", "double('nan') AS empty"
    )
    result = collect_sorted_rows(
        approximate_top_values(df, top=2, error=0.01),
        "column_name",
        "rank",
        "text_value",
        "n",
    )
    assert [row[:3] for row in result] == [
        ("flat", 1, None),
        ("flat", 2, None),
        ("skewed", 1, "hot"),
        ("skewed", 2, "warm"),
    ]
    assert [row[3] for row in result] == pytest.approx([1, 1, 20_000, 2_000], abs=600)


def test_target_validation_raises_or_warns(spark):
    df = frame(
        spark, "thin int, empty double", [(1, None), (None, math.nan), (None, None)]
    )
    with pytest.raises(ValueError, match="the columns are .'thin', 'empty'."):
        validate_target_column(df, "Thin")
    with pytest.raises(ValueError, match="no value"):
        validate_target_column(df, "empty")
    with pytest.warns(UserWarning, match="66.7%"):
        validate_target_column(df, "thin")
