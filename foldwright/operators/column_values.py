"""Compute value counts, most frequent values and first values for many columns in a single job.

Columns are unpivoted to ``(column_name, number, moment, text)`` rows, so one plan handles any number of columns
and mix of types. A missing value is NULL in all three value columns, and sorting by those columns preserves each
type's natural order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DateType,
    DayTimeIntervalType,
    DecimalType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from foldwright.functions.columns import (
    ColumnNames,
    to_name_list,
    comparable_value,
    finite_number,
    nan_to_null,
    present_value,
)
from foldwright.functions.sql import (
    quote_identifiers,
    combine_balanced,
    literal,
    quoted,
)
from foldwright.functions.vectors import rechunk_batches
from foldwright.plans.top_rows import top_per_group

VALUE_COLUMNS = ("number", "moment", "text")
IS_PRESENT = "(number IS NOT NULL OR moment IS NOT NULL OR text IS NOT NULL)"
DISPLAY_TEXT = (
    "CASE WHEN number IS NULL THEN coalesce(left(string(moment), 19), text) END"
)

_DISPLAY_COLUMNS = ("number AS number_value", f"{DISPLAY_TEXT} AS text_value")
_ROWS_PER_REDUCTION = 250_000
_PROBED_ROWS = 1_000
_PROBED_KEY_TYPES = (IntegralType, StringType, DateType, TimestampNTZType)


def _typed_value_exprs(field: StructField) -> tuple[str, str, str]:
    """Return the ``number``, ``moment`` and ``text`` SQL expressions for a field.

    ``text`` disambiguates distinct values that would collide when cast to DOUBLE or TIMESTAMP_NTZ.
    """
    column = quoted(field.name)
    data_type = field.dataType
    number = "double(NULL)"
    timestamp = "CAST(NULL AS TIMESTAMP_NTZ)"
    text = "string(NULL)"
    if isinstance(data_type, NumericType):
        number = f"double({present_value(field)})"
        if isinstance(data_type, LongType):
            text = f"CASE WHEN abs({number}) >= {2.0**53}D THEN string({column}) END"
        elif isinstance(data_type, DecimalType) and data_type.precision > 15:
            text = f"string({column})"
    elif isinstance(data_type, DayTimeIntervalType):
        number = finite_number(field)
    elif isinstance(data_type, TimestampNTZType):
        timestamp = column
    elif isinstance(data_type, TimestampType):
        timestamp = f"CAST({column} AS TIMESTAMP_NTZ)"
        text = f"string(unix_micros({column}))"
    else:
        text = (
            f"hex({column})"
            if isinstance(data_type, BinaryType)
            else f"string({column})"
        )
    return number, timestamp, text


def stack_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and column, passing through the SQL expressions in ``keep``."""
    stack_args = ", ".join(
        ", ".join([literal(name), *_typed_value_exprs(df.schema[name])])
        for name in columns
    )
    return df.selectExpr(
        *keep,
        f"stack({len(columns)}, {stack_args}) AS (column_name, {', '.join(VALUE_COLUMNS)})",
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` per column and value, including missing values."""
    return (
        stack_values(df, columns)
        .groupBy("column_name", *VALUE_COLUMNS)
        .agg(F.count("*").alias("n"))
    )


def column_counts(counts: DataFrame) -> DataFrame:
    """Aggregate ``value_counts`` output into ``total_count``, ``missing_count`` and ``nunique`` per column."""
    return counts.groupBy("column_name").agg(
        F.expr("sum(n) AS total_count"),
        F.expr(f"sum(if({IS_PRESENT}, 0, n)) AS missing_count"),
        F.expr(f"count_if({IS_PRESENT}) AS nunique"),
    )


def most_frequent(counts: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` non-missing values per column from ``value_counts``, breaking ties by smallest value."""
    ranked_df = top_per_group(
        counts.filter(IS_PRESENT), ["column_name"], ["n DESC", *VALUE_COLUMNS], top
    )
    return ranked_df.selectExpr("column_name", "rank", *_DISPLAY_COLUMNS, "n")


def top_values(df: DataFrame, columns: ColumnNames = None, top: int = 5) -> DataFrame:
    """Return the most frequent values of each column with their exact counts."""
    return most_frequent(value_counts(df, to_name_list(columns) or df.columns), top)


def approximate_top_values(
    df: DataFrame, columns: ColumnNames = None, top: int = 5, error: float = 0.001
) -> DataFrame:
    """Approximate ``top_values``, undercounting by at most ``error`` times the column's non-missing count.

    Each task keeps a Misra-Gries summary of ``1 / error`` values per column, so the shuffle size does not grow
    with cardinality.
    """
    if not 0 < error < 1:
        raise ValueError("error must lie between 0 and 1")
    columns, capacity = to_name_list(columns) or df.columns, max(
        math.ceil(1 / error), top
    )
    values_df = nan_to_null(df).selectExpr(
        *(comparable_value(df.schema[name]) for name in columns)
    )
    values_df = values_df.toDF(*(f"c{index}" for index in range(len(columns))))
    schema = StructType([*values_df.schema.toNullable(), StructField("_n", LongType())])
    summaries_df = values_df.mapInArrow(
        lambda batches: _frequent_values(batches, capacity), schema
    ).toDF(*columns, "_n")
    grouped = stack_values(summaries_df, columns, keep=["_n"]).groupBy(
        "column_name", *VALUE_COLUMNS
    )
    return most_frequent(grouped.agg(F.expr("greatest(sum(_n), 1) AS n")), top)


def _frequent_values(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Yield Misra-Gries summaries with one row per column and value, and its decremented count in ``_n``."""
    summaries: dict[str, pa.Table] = {}
    for chunk in rechunk_batches(batches, _ROWS_PER_REDUCTION):
        for name in chunk.column_names:
            chunk_counts = pa.table(
                chunk[name].drop_null().value_counts().flatten(), names=[name, "_n"]
            )
            grouped = pa.concat_tables(
                [summaries.get(name, chunk_counts[:0]), chunk_counts]
            ).group_by(name, use_threads=False)
            counts = grouped.aggregate([("_n", "sum")]).sort_by(
                [("_n_sum", "descending")]
            )
            decrement = (
                counts["_n_sum"][capacity].as_py() if counts.num_rows > capacity else 0
            )
            top_counts = counts[:capacity]
            summaries[name] = pa.table(
                {
                    name: top_counts[name],
                    "_n": top_counts["_n_sum"].to_numpy() - decrement,
                }
            )
    if summaries:
        combined = pa.concat_tables(summaries.values(), promote_options="default")
        yield from combined.select([*summaries, "_n"]).to_batches()


def first_values(
    df: DataFrame,
    columns: ColumnNames = None,
    order_by: ColumnNames = None,
    count: int = 7,
) -> DataFrame:
    """Return the first ``count`` non-missing values of each column, sorted by ``order_by`` or in storage order.

    The output columns are ``column_name``, ``position`` (1-based), ``source`` (a struct of the sort columns),
    ``number_value`` and ``text_value``.
    """
    columns, order_by = to_name_list(columns) or df.columns, to_name_list(order_by)
    if not order_by:
        df, order_by = df.withColumn("_stored_at", F.monotonically_increasing_id()), [
            "_stored_at"
        ]
    if isinstance(df.schema[order_by[0]].dataType, _PROBED_KEY_TYPES):
        df = df.filter(_first_values_pushdown_filter(df, columns, order_by[0], count))
    sort_exprs = [
        *(f"source.{name} NULLS LAST" for name in quote_identifiers(order_by)),
        *VALUE_COLUMNS,
    ]
    values_df = stack_values(
        df,
        columns,
        keep=[f"struct({', '.join(quote_identifiers(order_by))}) AS source"],
    )
    ranked_df = top_per_group(
        values_df.filter(IS_PRESENT),
        ["column_name"],
        sort_exprs,
        count,
        rank="position",
    )
    return ranked_df.selectExpr("column_name", "position", "source", *_DISPLAY_COLUMNS)


def first_rows(df: DataFrame, order_by: ColumnNames, count: int) -> DataFrame:
    """Return the first ``count`` rows sorted by ``order_by``, or arbitrary rows if no ordering is given."""
    order_by = to_name_list(order_by)
    if order_by and isinstance(df.schema[order_by[0]].dataType, _PROBED_KEY_TYPES):
        df = df.filter(
            f"{quoted(order_by[0])} IS NULL OR {_first_values_pushdown_filter(df, order_by[:1], order_by[0], count)}"
        )
    return (
        df.orderBy(*map(F.asc_nulls_last, quote_identifiers(order_by)))
        if order_by
        else df
    ).limit(count)


def _first_values_pushdown_filter(
    df: DataFrame, columns: Sequence[str], key: str, count: int
) -> str:
    """Build a pushdown predicate that keeps every required row and lets Parquet skip most others.

    The ``count``-th smallest key in any sample of rows with a non-missing value is an upper bound on the
    ``count``-th smallest overall.
    """
    not_null_exprs = [
        f"{present_value(df.schema[name])} IS NOT NULL" for name in columns
    ]
    keyed_df = df.filter(f"{quoted(key)} IS NOT NULL")
    sample_rows = sorted(
        keyed_df.selectExpr(quoted(key), *not_null_exprs).limit(_PROBED_ROWS).collect()
    )
    predicates, upper_bounds = [], []
    for index, name in enumerate(columns, start=1):
        keys = [row[0] for row in sample_rows if row[index]]
        if len(keys) >= count:
            upper_bounds.append(keys[count - 1])
        else:
            predicates.append(f"{quoted(name)} IS NOT NULL")
    if upper_bounds:
        predicates.append(f"{quoted(key)} <= {literal(max(upper_bounds))}")
    return combine_balanced("OR", predicates)
