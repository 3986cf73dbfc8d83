"""Target column validation and label encoding."""

from __future__ import annotations

import warnings
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField

from foldwright.functions.columns import finite_number, present_value, with_expressions
from foldwright.functions.sql import literal, quoted
from foldwright.plans.small_tables import collect_bounded

CLASSIFICATION = "classification"
REGRESSION = "regression"
MISSING_CATEGORY = "__MISSING__"
MAX_CLASSES = 10_000


class TargetCheck(NamedTuple):
    """Completeness of a target column; ``status`` is ok, warn, all_missing or not_found."""

    n_rows: int
    missing_count: int | None
    missing_pct: float | None
    status: str


def check_task(task: str) -> None:
    """Raise ``ValueError`` unless the task is classification or regression."""
    if task not in (CLASSIFICATION, REGRESSION):
        raise ValueError(
            f"The task must be {CLASSIFICATION!r} or {REGRESSION!r}, not {task!r}"
        )


def target_field(df: DataFrame, target: str) -> StructField:
    """Return the target's schema field, or raise a ``ValueError`` listing the available columns."""
    if target not in df.columns:
        raise ValueError(
            f"There is no target column {target!r}; the columns are {df.columns}"
        )
    return df.schema[target]


def is_labelled(df: DataFrame, target: str, task: str) -> str:
    """Build a SQL predicate for rows with a usable target: non-missing for classification, finite for regression."""
    check_task(task)
    build_value_expr = present_value if task == CLASSIFICATION else finite_number
    return f"{build_value_expr(target_field(df, target))} IS NOT NULL"


def check_target(df: DataFrame, target: str) -> TargetCheck:
    """Report a candidate target's completeness without raising; more than half missing gives the status ``warn``."""
    if target not in df.columns:
        return TargetCheck(df.count(), None, None, "not_found")
    n_rows, n_present = df.selectExpr(
        "count(*)", f"count({present_value(df.schema[target])})"
    ).first()
    n_missing = n_rows - n_present
    status = (
        "all_missing" if not n_present else "warn" if n_missing > n_present else "ok"
    )
    return TargetCheck(
        n_rows, n_missing, n_missing / n_rows if n_rows else None, status
    )


def validate_target_column(df: DataFrame, target: str) -> TargetCheck:
    """Validate the target before training: raise if it is absent or empty, warn if it is mostly missing."""
    target_field(df, target)
    check = check_target(df, target)
    if check.status == "all_missing":
        raise ValueError(f"The target column {target!r} holds no value")
    if check.status == "warn":
        warnings.warn(
            f"The target {target!r} is missing in {check.missing_pct:.1%} of the rows",
            stacklevel=2,
        )
    return check


def distinct_classes(df: DataFrame, value_expr: str) -> list[Any]:
    """Return the sorted distinct values of a non-null SQL expression. Strings sort by code point."""
    rows = collect_bounded(
        df.selectExpr(value_expr).distinct(),
        MAX_CLASSES,
        f"classes (at most {MAX_CLASSES})",
    )
    return sorted(row[0] for row in rows)


def class_index_expr(
    value_expr: str, classes: list[Any], sql_type: str = "string"
) -> str:
    """Build SQL for a value's zero-based index in ``classes`` as a double, or -1 if it is not found."""
    return f"double(array_position(CAST({literal(classes)} AS ARRAY<{sql_type}>), {value_expr}) - 1)"


def encode_target(
    df: DataFrame, target: str, task: str = CLASSIFICATION
) -> tuple[DataFrame, list[str] | None]:
    """Return ``df`` with a double ``label`` column, and the class list needed to decode it, if any.

    String classes are indexed in sorted order, with NULL mapped to the class ``__MISSING__``. Any other
    target is cast to double.
    """
    check_task(task)
    field = target_field(df, target)
    if task == REGRESSION or not isinstance(field.dataType, StringType):
        return with_expressions(df, {"label": f"double({present_value(field)})"}), None
    filled_expr = f"coalesce({quoted(target)}, {literal(MISSING_CATEGORY)})"
    classes = distinct_classes(df, filled_expr)
    return (
        with_expressions(df, {"label": class_index_expr(filled_expr, classes)}),
        classes,
    )


def decode_label(label_expr: str, classes: list[Any]) -> str:
    """Build SQL that maps an encoded label or prediction back to its class."""
    return f"get({literal(classes)}, int({label_expr}))"
