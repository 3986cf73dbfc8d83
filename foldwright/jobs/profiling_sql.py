"""DuckDB reference queries for the expected results of the profiling jobs."""

from foldwright.jobs.tables_sql import (
    ASSAY_COLUMNS,
    SUBSCRIBER_CELLS,
    SUBSCRIBER_KINDS,
    column_stats_query,
    nan_to_null,
    unpivot_numeric_query,
    union_all,
)

_COLUMN_STATS = column_stats_query(SUBSCRIBER_CELLS)

DETECTED_SCHEMA = f"""
SELECT column_name,
    CASE WHEN kind = 'moment' THEN 'datetime' WHEN kind = 'bool' THEN 'bool'
        WHEN kind = 'integer' AND nunique <= 50 THEN 'numeric_categorical' WHEN kind != 'text' THEN 'numeric'
        WHEN seen_20 > 0 AND 100 * hits_20 >= 35 * seen_20 THEN 'datetime'
        WHEN nunique > 50 THEN 'text' ELSE 'categorical' END AS guess,
    total_count, missing_count, round_even(10000 * missing_count / total_count, 0) / 10000 AS missing_pct, nunique
FROM ({_COLUMN_STATS})"""

FIRST_VALUES = f"""
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY row_id)::INT AS "position", row_id,
    number AS number_value, shown AS text_value
FROM ({SUBSCRIBER_CELLS}) WHERE value IS NOT NULL QUALIFY "position" <= 7"""

DATE_DETECTION_RESULTS = f"""
SELECT column_name, seen_20, hits_20, seen_50, hits_50,
    seen_20 > 0 AND 100 * hits_20 >= 35 * seen_20 AS schema_rule, hits_20 >= 8 AS profile_rule,
    seen_50 > 0 AND 100 * hits_50 >= 40 * seen_50 AS preprocess_rule
FROM ({_COLUMN_STATS}) WHERE kind = 'text'"""

MOST_FREQUENT_VALUES = f"""
SELECT column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, number, moment, text)::INT AS rank,
    number AS number_value, shown AS text_value, count(*) AS n
FROM ({SUBSCRIBER_CELLS}) WHERE value IS NOT NULL
GROUP BY column_name, number, moment, text, shown QUALIFY rank <= 5"""

_TYPE_BYTE_WIDTHS = {"bool": 1, "integer": 4, "number": 8, "moment": 8}
_SIZE_EXPRESSIONS = {
    name: (
        f"coalesce(sum(strlen({name})), 0)"
        if column_type == "text"
        else f"count(*) * {_TYPE_BYTE_WIDTHS[column_type]}"
    )
    for name, column_type in {"row_id": "number", **SUBSCRIBER_KINDS}.items()
}
_COLUMN_SIZES = union_all(
    f"SELECT '{name}' AS column_name, ({size_expr})::BIGINT AS data_bytes, count(*) AS n_rows FROM subscribers"
    for name, size_expr in _SIZE_EXPRESSIONS.items()
)

TABLE_SIZES = f"""
SELECT *, (count(*) OVER ())::INT AS n_columns, (sum(data_bytes) OVER ())::BIGINT AS table_bytes
FROM ({_COLUMN_SIZES})"""

FIRST_ROWS = f"SELECT row_id, {nan_to_null('COLUMNS(* EXCLUDE row_id)')} FROM dwellings ORDER BY row_id LIMIT 10"

_CENTRED_ASSAYS = f"""
SELECT row_id, feature, x - median(x) OVER (PARTITION BY feature) AS x FROM ({unpivot_numeric_query("assays", ASSAY_COLUMNS)})"""

RANKED_VARIANCES = f"""
SELECT feature AS column_name, row_number() OVER (ORDER BY var_samp(x) DESC NULLS LAST, feature)::INT AS rank,
    count(x) AS n_finite, var_samp(x) AS variance
FROM ({_CENTRED_ASSAYS}) GROUP BY feature"""

PAIRWISE_CORRELATIONS = f"""
WITH chosen AS (
    FROM ({_CENTRED_ASSAYS}) WHERE feature IN (SELECT column_name FROM ({RANKED_VARIANCES}) WHERE rank <= 40)
)
SELECT a.feature AS column_a, b.feature AS column_b, count(a.x + b.x) AS n_pairs, {nan_to_null("corr(a.x, b.x)")} AS corr
FROM chosen a JOIN chosen b ON a.row_id = b.row_id AND a.feature < b.feature
GROUP BY ALL"""

MISSING_VALUE_PATTERNS = f"""
WITH flags AS (
    SELECT row_id, name, x IS NULL OR isnan(x) AS missing
    FROM assays UNPIVOT INCLUDE NULLS (x FOR name IN ({", ".join(ASSAY_COLUMNS)}))
), per_row AS (
    SELECT coalesce(string_agg(name, ',' ORDER BY name) FILTER (WHERE missing), '') AS missing_columns,
        count_if(missing)::INT AS n_missing
    FROM flags WHERE name IN (SELECT name FROM flags GROUP BY name ORDER BY count_if(missing), name LIMIT 80)
    GROUP BY row_id
)
SELECT missing_columns, n_missing, count(*) AS n_rows, count(*) / (SELECT count(*) FROM assays) AS share
FROM per_row GROUP BY missing_columns, n_missing"""

COLUMN_PROFILE = f"""
SELECT column_name,
    CASE WHEN kind = 'moment' THEN 'datetime' WHEN kind = 'bool' THEN 'bool' WHEN kind != 'text' THEN 'numeric'
        WHEN hits_20 >= 8 THEN 'datetime' WHEN nunique > 50 THEN 'text' ELSE 'categorical' END AS guess,
    missing_count / total_count AS missing_pct, nunique, coalesce(counts, []) AS top_counts
FROM ({_COLUMN_STATS})
LEFT JOIN (SELECT column_name, list(n ORDER BY rank) AS counts FROM ({MOST_FREQUENT_VALUES}) GROUP BY ALL)
USING (column_name)"""
