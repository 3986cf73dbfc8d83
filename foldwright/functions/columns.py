"""Helpers for selecting columns by type and handling missing values.

Spark distinguishes NaN from NULL, sorts it above every number and propagates it through averages. This library
always treats NaN as missing, and also treats infinite values as missing in arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    AtomicType,
    DataType,
    DateType,
    DayTimeIntervalType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from foldwright.functions.sql import array, split_codegen_methods, quoted

NUMERIC_TYPES = (NumericType, DayTimeIntervalType)
FLOAT_TYPES = (FloatType, DoubleType)
TIME_TYPES = (DateType, TimestampType, TimestampNTZType)

ColumnNames = str | Iterable[str] | None


def to_name_list(names: ColumnNames) -> list[str]:
    """Normalize ``None``, a single name or an iterable of names to a list."""
    if names is None:
        return []
    return [names] if isinstance(names, str) else list(names)


def columns_except(df: DataFrame, exclude: ColumnNames) -> list[str]:
    """Return the column names not in ``exclude``, in schema order."""
    return columns_of_type(df, DataType, exclude)


def columns_of_type(
    df: DataFrame, types: type | tuple[type, ...], exclude: ColumnNames = None
) -> list[str]:
    """Return the names of columns with the given Spark types, in schema order."""
    excluded = set(to_name_list(exclude))
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, types) and f.name not in excluded
    ]


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values in a double expression with NULL."""
    return f"CASE WHEN abs({expr}) < double('inf') THEN {expr} END"


def as_double(field: StructField) -> str:
    """Return SQL that casts a column to double, converting day-time intervals to seconds."""
    column = quoted(field.name)
    if isinstance(field.dataType, DayTimeIntervalType):
        column = f"CAST(CAST({column} AS INTERVAL SECOND) AS DECIMAL(25, 6))"
    return f"double({column})"


def finite_number(field: StructField) -> str:
    """Return SQL that casts a column to double and replaces non-finite values with NULL."""
    always_finite = isinstance(
        field.dataType, (IntegralType, DecimalType, DayTimeIntervalType)
    )
    return as_double(field) if always_finite else finite_or_null(as_double(field))


def explode_vector(df: DataFrame, vector_expr: str, *keep_exprs: str) -> DataFrame:
    """Explode a non-empty array into one row per element, with ``keep_exprs``, ``place`` (the index) and ``value``."""
    vectors = df.selectExpr(*keep_exprs, f"{vector_expr} AS _vector")
    # posexplode_outer avoids the inferred empty-array filter, which would evaluate the vector a second time.
    return vectors.selectExpr("*", "posexplode_outer(_vector) AS (place, value)").drop(
        "_vector"
    )


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], *keep_exprs: str
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``keep_exprs``, ``place`` (the column index) and ``value`` (finite or NULL)."""
    vector_expr = split_codegen_methods(
        array(as_double(df.schema[name]) for name in columns), len(columns)
    )
    return with_expressions(
        explode_vector(df, vector_expr, *keep_exprs), {"value": finite_or_null("value")}
    )


def present_value(field: StructField) -> str:
    """Return SQL that replaces NaN with NULL, preserving the column's type."""
    column = quoted(field.name)
    if isinstance(field.dataType, FLOAT_TYPES):
        return f"CASE WHEN NOT isnan({column}) THEN {column} END"
    return column


def comparable_value(field: StructField) -> str:
    """Return SQL for a column that Spark can hash and group by, casting nested and variant types to string."""
    is_groupable = isinstance(field.dataType, AtomicType) and not isinstance(
        field.dataType, VariantType
    )
    return quoted(field.name) if is_groupable else f"string({quoted(field.name)})"


def with_expressions(
    df: DataFrame, expressions: Mapping[str, str], drop: ColumnNames = None
) -> DataFrame:
    """Add or replace columns from SQL expressions and remove those in ``drop``, in a single projection."""
    projection = {name: quoted(name) for name in columns_except(df, drop)} | dict(
        expressions
    )
    return df.selectExpr(
        *(f"{sql} AS {quoted(name)}" for name, sql in projection.items())
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with NULL in every floating-point column."""
    return with_expressions(
        df, {field.name: present_value(field) for field in df.schema}
    )
