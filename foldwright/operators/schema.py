"""Schema detection: missing counts, cardinality and the inferred semantic type of each column."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegralType,
    NullType,
    StringType,
    StructField,
)

from foldwright import storage
from foldwright.functions.columns import (
    NUMERIC_TYPES,
    TIME_TYPES,
    ColumnNames,
    columns_except,
    comparable_value,
    present_value,
)
from foldwright.functions.dates import parse_date_text
from foldwright.operators.column_values import column_counts, first_values, value_counts
from foldwright.plans.concurrency import run_concurrently
from foldwright.plans.small_tables import local_frame

SCHEMA_REPORT_DDL = (
    "column_name string, storage_type string, guess string, total_count bigint, missing_count bigint, "
    "missing_pct double, nunique bigint, sample_values array<string>"
)
SAMPLE_VALUES = 7


class DateRule(NamedTuple):
    """Thresholds for detecting dates in a string column, applied to its first ``values`` non-missing values."""

    values: int
    min_share: float = 0.0
    min_hits: int = 1

    def accepts(self, preview_rows: Sequence[Row]) -> bool:
        """Return whether enough of a column's rows from ``preview_values`` parse as dates."""
        sample = preview_rows[: self.values]
        date_count = sum(row.is_date for row in sample)
        return date_count >= self.min_hits and date_count >= Fraction(
            str(self.min_share)
        ) * len(sample)


# Schema detection, profiling and preprocessing each use their own thresholds for date strings.
SCHEMA_DATE_RULE = DateRule(20, min_share=0.35)
PROFILE_DATE_RULE = DateRule(20, min_hits=8)
PREPROCESS_DATE_RULE = DateRule(50, min_share=0.4)


class ColumnCounts(NamedTuple):
    """Counts of rows, missing values and distinct non-missing values in a column."""

    total_count: int = 0
    missing_count: int = 0
    nunique: int = 0


def preview_values(
    df: DataFrame, columns: Sequence[str], order_by: ColumnNames, limit: int
) -> dict[str, list[Row]]:
    """Return each column's first ``limit`` non-missing values as rows with ``value`` (string) and ``is_date``."""
    previews = {name: [] for name in columns}
    if columns:
        number_expr = "regexp_replace(string(number_value), '[.]0$', '')"
        preview_df = first_values(df, columns, order_by, limit).selectExpr(
            "position",
            "column_name",
            f"coalesce(text_value, {number_expr}) AS value",
            f"{parse_date_text('text_value')} IS NOT NULL AS is_date",
        )
        for row in sorted(preview_df.collect()):
            previews[row.column_name].append(row)
    return previews


def count_columns(
    df: DataFrame, columns: Sequence[str], exact_up_to: int | None = None
) -> dict[str, ColumnCounts]:
    """Compute ``ColumnCounts`` per column. If ``exact_up_to`` is set, distinct counts above it may be approximate.

    Estimates use HyperLogLog sketches (standard error below 1%) and need no shuffle. To keep threshold checks exact,
    columns estimated at up to four times ``exact_up_to`` are recounted exactly, which is cheap at that cardinality.
    """
    counts = dict.fromkeys(columns, ColumnCounts())
    if columns and exact_up_to is not None:
        total, *stats = df.selectExpr(
            "count(*)", *(_count_sketch_expr(df.schema[name]) for name in columns)
        ).first()
        counts = {
            name: ColumnCounts(total, total - n, distinct)
            for name, (n, distinct) in zip(columns, stats)
        }
        columns = [
            name for name in columns if 0 < counts[name].nunique <= 4 * exact_up_to
        ]
    if columns:
        exact_counts = column_counts(value_counts(df, columns)).collect()
        counts.update({name: ColumnCounts(*values) for name, *values in exact_counts})
    return counts


def _count_sketch_expr(field: StructField) -> str:
    hash_expr = f"CASE WHEN {present_value(field)} IS NOT NULL THEN xxhash64({comparable_value(field)}) END"
    return f"array(count({present_value(field)}), hll_sketch_estimate(hll_sketch_agg({hash_expr}, 14)))"


def infer_column_kind(
    data_type: DataType, is_low_cardinality: bool, has_dates: bool
) -> str:
    """Classify a column as datetime, bool, numeric, categorical or text, falling back to its storage type."""
    if isinstance(data_type, TIME_TYPES):
        return "datetime"
    if isinstance(data_type, BooleanType):
        return "bool"
    if isinstance(data_type, NUMERIC_TYPES):
        return "numeric"
    if isinstance(data_type, (StringType, NullType)):
        return (
            "datetime" if has_dates else "categorical" if is_low_cardinality else "text"
        )
    return data_type.simpleString()


def detect_schema(
    df: DataFrame,
    order_by: ColumnNames = None,
    exclude: ColumnNames = None,
    max_categories: int = 50,
    date_rule: DateRule = SCHEMA_DATE_RULE,
    approximate: bool = False,
) -> DataFrame:
    """Return a report with one row per column and the schema ``SCHEMA_REPORT_DDL``.

    ``guess`` comes from ``infer_column_kind``, except that integer columns with at most ``max_categories`` distinct
    values are ``numeric_categorical``. ``order_by`` orders the values used for date detection and samples.
    With ``approximate``, large distinct counts are estimated, which does not affect ``guess``.
    """
    columns = columns_except(df, exclude)
    counts, previews = run_concurrently(
        df.sparkSession,
        lambda: count_columns(df, columns, max_categories if approximate else None),
        lambda: preview_values(
            df, columns, order_by, max(date_rule.values, SAMPLE_VALUES)
        ),
    )

    def describe_column(name: str) -> tuple:
        data_type, (total, missing, nunique) = df.schema[name].dataType, counts[name]
        inferred_kind = infer_column_kind(
            data_type, nunique <= max_categories, date_rule.accepts(previews[name])
        )
        if isinstance(data_type, IntegralType) and nunique <= max_categories:
            inferred_kind = "numeric_categorical"
        missing_fraction = float(round(Fraction(missing, total), 4)) if total else None
        samples = [row.value for row in previews[name][:SAMPLE_VALUES]]
        return (
            name,
            data_type.simpleString(),
            inferred_kind,
            total,
            missing,
            missing_fraction,
            nunique,
            samples,
        )

    return local_frame(
        df.sparkSession, map(describe_column, columns), SCHEMA_REPORT_DDL
    )


def save_schema_json(schema_df: DataFrame, path: str) -> str:
    """Write a per-column report as a single JSON object keyed by ``column_name``."""
    entries = [row.asDict(recursive=True) for row in schema_df.collect()]
    return storage.write_json(
        schema_df.sparkSession,
        path,
        {entry.pop("column_name"): entry for entry in entries},
    )
