"""DuckDB SQL fragments shared by the queries that compute expected job results."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

# Non-key subscriber columns in table order, mapped to their data type category.
SUBSCRIBER_KINDS = {
    "age": "integer",
    "income": "number",
    "monthly_fee": "number",
    "usage_gb": "number",
    "support_calls": "integer",
    "tax_rate": "number",
    "legacy_score": "number",
    "auto_pay": "bool",
    "plan_name": "text",
    "billing": "text",
    "district": "text",
    "fax": "text",
    "device_code": "text",
    "note": "text",
    "signup_date": "text",
    "follow_up": "text",
    "last_seen": "moment",
    "target": "text",
}


def finite(value: str) -> str:
    """Return SQL that casts a value to DOUBLE, replacing non-finite values with NULL."""
    return f"(CASE WHEN isfinite({value}::DOUBLE) THEN {value}::DOUBLE END)"


def nan_to_null(value: str) -> str:
    """Return SQL that casts a value to DOUBLE, replacing NaN with NULL."""
    return f"(CASE WHEN NOT isnan({value}::DOUBLE) THEN {value}::DOUBLE END)"


def parse_date(text: str) -> str:
    """Return SQL that parses text as a timestamp in one of four supported formats, or yields NULL if invalid."""
    pattern = r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d{4}/\d\d/\d\d|\d\d/\d\d/\d{4}"
    formats = ["%Y-%m-%d %H:%M:%S", "%Y-%m-%d", "%Y/%m/%d", "%m/%d/%Y"]
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_strptime({text}, {formats}) END)"


def union_all(queries: Iterable[str]) -> str:
    """Combine queries with UNION ALL."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def cells(table: str, key: str, column_kinds: dict[str, str]) -> str:
    """Return SQL that unpivots a table to one row per cell, with its value in ``number``, ``moment`` or ``text``."""

    def build_column_query(position: int, name: str, kind: str) -> str:
        number = nan_to_null(name) if kind in ("integer", "number") else "NULL"
        timestamp = name if kind == "moment" else "NULL"
        text = name if kind in ("text", "bool") else "NULL"
        return f"""SELECT {key} AS row_id, {position} AS place, '{name}' AS column_name, '{kind}' AS kind,
            {number}::DOUBLE AS number, {timestamp}::TIMESTAMP AS moment, {text}::VARCHAR AS text FROM {table}"""

    return f"""SELECT *, coalesce(number::VARCHAR, moment::VARCHAR, text) AS value,
            coalesce(strftime(moment, '%Y-%m-%d %H:%M:%S'), text) AS shown
        FROM ({union_all(build_column_query(i, *field) for i, field in enumerate(column_kinds.items()))})"""


def column_stats_query(cells_query: str) -> str:
    """Return SQL that profiles each column of a ``cells`` query.

    Reports total, missing and distinct counts, and how many of the first 20 and 50 non-null values parse as dates.
    """
    return f"""SELECT place, column_name, kind,
            count(*) AS total_count, count(*) - count(value) AS missing_count, count(DISTINCT value) AS nunique,
            least(count(value), 20)::INT AS seen_20, (count(parsed) FILTER (WHERE turn <= 20))::INT AS hits_20,
            least(count(value), 50)::INT AS seen_50, (count(parsed) FILTER (WHERE turn <= 50))::INT AS hits_50
        FROM (SELECT *, {parse_date("text")} AS parsed,
                row_number() OVER (PARTITION BY column_name ORDER BY value IS NULL, row_id) AS turn
            FROM ({cells_query}))
        GROUP BY ALL"""


def unpivot_numeric_query(
    table: str, columns: Sequence[str], keep: str = "row_id"
) -> str:
    """One row per row and numeric column: ``keep``, the column's ``place`` and name, and the finite value ``x``."""
    return f"""SELECT {keep}, unnest(range({len(columns)})) AS place, unnest({list(columns)}) AS feature,
        unnest([{", ".join(map(finite, columns))}]) AS x FROM {table}"""


def scaling_stats_query(numeric_query: str, by: str = "place, feature") -> str:
    """Return SQL that computes imputation and scaling statistics from an ``unpivot_numeric_query``.

    ``fill`` is the median, ``above`` is the imputed column's mean minus that median, and ``scale`` is its population
    standard deviation (1 for a constant column).
    """
    return f"""SELECT {by}, count(*) AS n_rows, count(*) - count(x) AS n_missing, fill,
            avg(coalesce(x, fill) - fill) AS above,
            CASE WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(coalesce(x, fill) - fill) END AS scale
        FROM (SELECT *, median(x) OVER (PARTITION BY {by}) AS fill FROM ({numeric_query}))
        GROUP BY ALL"""


STANDARDIZED = "(coalesce(x, fill) - fill - above) / scale"
SUBSCRIBER_CELLS = cells("subscribers", "row_id", SUBSCRIBER_KINDS)
ASSAY_COLUMNS = [f"m{number:02}" for number in range(1, 91)]
