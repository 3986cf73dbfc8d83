"""SQL expressions for parsing date strings and extracting calendar features."""

from __future__ import annotations

from pyspark.sql.types import StructField

from foldwright.functions.columns import TIME_TYPES
from foldwright.functions.sql import literal, quoted

# Supported formats: yyyy-MM-dd with an optional HH:mm:ss, yyyy/MM/dd and MM/dd/yyyy.
_ISO_PATTERN = literal(r"^(?!0000)\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?\z")
_YEAR_FIRST_PATTERN = literal(r"^(?!0000)\d{4}/\d\d/\d\d\z")
_MONTH_FIRST_PATTERN = literal(r"^\d\d/\d\d/(?!0000)\d{4}\z")

# SQL templates by feature name. Monday is weekday 0, weeks follow ISO 8601, and flags are 0 for NULL dates.
CALENDAR_PARTS = {
    "year": "year({0})",
    "month": "month({0})",
    "day": "dayofmonth({0})",
    "hour": "hour({0})",
    "weekday": "weekday({0})",
    "quarter": "quarter({0})",
    "dayofyear": "dayofyear({0})",
    "weekofyear": "weekofyear({0})",
    "is_weekend": "if(weekday({0}) >= 5, 1, 0)",
    "is_month_start": "if(dayofmonth({0}) = 1, 1, 0)",
    "is_month_end": "if(date({0}) = last_day({0}), 1, 0)",
}


def parse_date_text(expr: str) -> str:
    """Return SQL that parses a string as TIMESTAMP_NTZ, yielding NULL for invalid dates or unsupported formats."""
    return f"""try_cast(CASE
        WHEN {expr} RLIKE {_ISO_PATTERN} THEN {expr}
        WHEN {expr} RLIKE {_YEAR_FIRST_PATTERN} THEN replace({expr}, '/', '-')
        WHEN {expr} RLIKE {_MONTH_FIRST_PATTERN} THEN concat(right({expr}, 4), '-', replace(left({expr}, 5), '/', '-'))
    END AS TIMESTAMP_NTZ)"""


def as_timestamp_ntz(field: StructField) -> str:
    """Return SQL that converts a date, timestamp or string column to TIMESTAMP_NTZ."""
    if isinstance(field.dataType, TIME_TYPES):
        return f"CAST({quoted(field.name)} AS TIMESTAMP_NTZ)"
    return parse_date_text(f"string({quoted(field.name)})")


def calendar_part(part: str, timestamp_expr: str) -> str:
    """Return SQL that extracts one of ``CALENDAR_PARTS`` as an integer."""
    if part not in CALENDAR_PARTS:
        raise ValueError(
            f"Unknown date feature {part!r}; choose from {list(CALENDAR_PARTS)}"
        )
    return CALENDAR_PARTS[part].format(timestamp_expr)
