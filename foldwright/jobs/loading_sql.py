"""DuckDB reference queries for the loading jobs."""

from foldwright.jobs.tables_sql import nan_to_null, union_all

READINGS_WITHOUT_NAN = f"""
SELECT * REPLACE ({nan_to_null("load_kw")} AS load_kw, {nan_to_null("voltage")} AS voltage) FROM readings"""

_NON_NULL_COUNTS = union_all(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows, {count} AS present FROM {table}"
    for table, column, count in [
        ("subscribers", "target", "count(target)"),
        ("subscribers", "legacy_score", f"count({nan_to_null('legacy_score')})"),
        ("subscribers_new", "target", "NULL::BIGINT"),
        ("dwellings", "target", f"count({nan_to_null('target')})"),
        ("specimens", "target", "count(target)"),
        ("assays", "m81", f"count({nan_to_null('m81')})"),
    ]
)

TARGET_CHECKS = f"""
SELECT table_name, column_name, n_rows, n_rows - present AS missing_count, missing_count / n_rows AS missing_pct,
    CASE WHEN present IS NULL THEN 'not_found' WHEN present = 0 THEN 'all_missing'
        WHEN missing_count > present THEN 'warn' ELSE 'ok' END AS status
FROM ({_NON_NULL_COUNTS})"""
