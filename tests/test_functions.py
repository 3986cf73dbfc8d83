"""Test row-level expressions: SQL literals, identifier quoting, date parsing and tokenization."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwright.functions.columns import nan_to_null, unpivot_numeric_columns
from foldwright.functions.dates import parse_date_text
from foldwright.functions.sql import literal, quoted
from foldwright.functions.text import terms
from tests.support import frame, collect_sorted_rows


@settings(max_examples=10, deadline=None, database=None)
@given(
    texts=st.lists(st.text(), min_size=1),
    numbers=st.lists(st.floats(allow_nan=False), min_size=1),
)
def test_literals_round_trip_through_spark(spark, texts, numbers):
    assert tuple(
        spark.range(1).selectExpr(literal(texts), literal(numbers)).first()
    ) == (texts, numbers)


def test_literal_escapes_special_characters(spark):
    values = [
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "\\u0041",
        "a\nb",
        Decimal("1.50"),
        date(2024, 2, 29),
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_literal_rejects_unsupported_types():
    with pytest.raises(TypeError):
        literal({"a": 1})


def test_quoted_escapes_special_characters_in_column_names(spark):
    assert spark.range(1).toDF("a.`b` c").selectExpr(quoted("a.`b` c")).first()[0] == 0


def test_parses_only_valid_dates_in_supported_formats(spark):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024/01/31": datetime(2024, 1, 31),
        "12/01/2023": datetime(2023, 12, 1),
    }
    invalid = [
        "2023-02-29",
        "13/01/2023",
        "2024",
        " 2024-01-01",
        "2024-1-1",
        "2024-01-01\n",
        "2024-01-01 24:00:00",
        "",
    ]
    df = frame(spark, "text string", [(text,) for text in [*valid, *invalid, None]])
    assert dict(
        collect_sorted_rows(df, "text", parse_date_text("text"))
    ) == valid | dict.fromkeys([*invalid, None])


def test_terms_keep_accents_and_drop_single_letters(spark):
    df = frame(spark, "text string", [("Café, a B2B_deal: ÉTÉ!",), (None,)])
    assert collect_sorted_rows(df, terms("text")) == [
        ([],),
        (["café", "b2b_deal", "été"],),
    ]


def test_nan_to_null_replaces_nan_and_preserves_infinity(spark):
    df = frame(spark, "x double, y float", [(math.nan, math.inf)])
    assert collect_sorted_rows(nan_to_null(df)) == [(None, math.inf)]


def test_unpivot_casts_numeric_types_to_finite_doubles(spark):
    df = frame(
        spark,
        "d decimal(5,2), x double, t interval day to second",
        [(Decimal("1.25"), -math.inf, timedelta(1))],
    )
    assert collect_sorted_rows(unpivot_numeric_columns(df, df.columns)) == [
        (0, 1.25),
        (1, None),
        (2, 86_400.0),
    ]
