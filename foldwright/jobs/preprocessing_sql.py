"""DuckDB reference queries for the expected results of the preprocessing jobs."""

from foldwright.jobs.tables import (
    DWELLING_FEATURES,
    SUBSCRIBER_CATEGORICAL_COLUMNS,
    SUBSCRIBER_NUMERIC_COLUMNS,
)
from foldwright.jobs.tables_sql import (
    ASSAY_COLUMNS,
    STANDARDIZED,
    SUBSCRIBER_CELLS,
    cells,
    column_stats_query,
    finite,
    nan_to_null,
    unpivot_numeric_query,
    parse_date,
    scaling_stats_query,
    union_all,
)

_PART_KINDS = {
    "p_name": "text",
    "p_brand": "text",
    "p_type": "text",
    "p_size": "integer",
    "p_retailprice": "number",
}
_ORDER_KINDS = {
    "o_custkey": "integer",
    "o_orderstatus": "text",
    "o_totalprice": "number",
    "o_orderdate": "moment",
    "o_orderpriority": "text",
}


def _column_buckets_query(table: str, cells_query: str) -> str:
    return f"""SELECT '{table}' AS table_name, place, column_name, kind,
            CASE WHEN kind IN ('integer', 'number') THEN 'numeric' WHEN kind = 'bool' THEN 'categorical_low'
                WHEN kind = 'moment' OR seen_50 > 0 AND 100 * hits_50 >= 40 * seen_50 THEN 'datetime'
                WHEN nunique <= 20 THEN 'categorical_low' WHEN nunique <= 100 THEN 'categorical_high'
                ELSE 'text' END AS bucket
        FROM ({column_stats_query(cells_query)}) WHERE column_name != 'target'"""


_SUBSCRIBER_BUCKETS = _column_buckets_query("subscribers", SUBSCRIBER_CELLS)

COLUMN_BUCKETS = f"""
SELECT table_name, column_name, bucket, bucket != 'text' AS used
FROM ({_SUBSCRIBER_BUCKETS}
    UNION ALL {_column_buckets_query("part", cells("part", "p_partkey", _PART_KINDS))}
    UNION ALL {_column_buckets_query("orders", cells("orders", "o_orderkey", _ORDER_KINDS))})"""

_FILL_VALUE_QUERIES = {
    "median": "SELECT median({0}) FROM dwellings",
    "mean": "SELECT avg({0}) FROM dwellings",
    "most_frequent": "SELECT {0} AS x FROM dwellings WHERE x IS NOT NULL GROUP BY x ORDER BY count(*) DESC, x LIMIT 1",
    "constant": "0",
}


def _imputation_query(strategy: str) -> str:
    imputed_exprs = (
        f"coalesce({finite(name)}, ({_FILL_VALUE_QUERIES[strategy].format(finite(name))})) AS {name}"
        for name in DWELLING_FEATURES
    )
    return f"SELECT row_id, '{strategy}' AS strategy, {', '.join(imputed_exprs)} FROM dwellings"


IMPUTED_DWELLINGS = union_all(map(_imputation_query, _FILL_VALUE_QUERIES))

STANDARDIZED_ASSAYS = f"""
WITH measured AS ({unpivot_numeric_query("assays", ASSAY_COLUMNS)})
SELECT row_id, feature AS column_name, {STANDARDIZED} AS value
FROM measured JOIN ({scaling_stats_query("FROM measured")}) USING (place, feature) WHERE fill IS NOT NULL"""

_ONE_HOT_CATEGORIES = f"""
SELECT column_name, text AS category, row_number() OVER (PARTITION BY column_name ORDER BY text) AS turn,
    first_value(text) OVER (PARTITION BY column_name ORDER BY count(*) DESC, text) AS commonest
FROM ({SUBSCRIBER_CELLS}) WHERE text IS NOT NULL GROUP BY column_name, text
QUALIFY turn = 2 OR count(*) OVER (PARTITION BY column_name) != 2"""


def _one_hot_query(table: str) -> str:
    return f"""SELECT row_id, place, turn, column_name || '_' || category AS feature,
            (coalesce(given, commonest) = category)::INT AS value
        FROM (SELECT row_id, unnest(range(3)) AS place, unnest({SUBSCRIBER_CATEGORICAL_COLUMNS}) AS column_name,
            unnest([plan_name, billing, auto_pay::VARCHAR]) AS given FROM {table})
        JOIN ({_ONE_HOT_CATEGORIES}) USING (column_name)"""


ONE_HOT_FEATURES = (
    f"SELECT row_id, feature, value FROM ({_one_hot_query('subscribers_new')})"
)

DISTRICT_CODES = """
SELECT row_id, district, coalesce(code, -1)::INT AS code
FROM (SELECT row_id, coalesce(district, '__MISSING__') AS district FROM subscribers_new)
LEFT JOIN (
    SELECT district, row_number() OVER (ORDER BY district) - 1 AS code
    FROM (SELECT DISTINCT coalesce(district, '__MISSING__') AS district FROM subscribers)
) USING (district)"""

TFIDF_WEIGHTS = r"""
WITH counts AS (
    SELECT row_id, term, count(*) AS uses
    FROM (SELECT row_id, unnest(regexp_extract_all(lower(note), '[\p{L}\p{N}_]{2,}')) AS term FROM subscribers)
    WHERE term NOT IN ('the', 'and', 'of', 'to', 'in', 'is', 'it', 'for', 'on', 'with', 'not', 'was')
    GROUP BY ALL
), vocabulary AS (
    SELECT term, ln((1 + (SELECT count(*) FROM subscribers)) / (1 + count(*))) + 1 AS idf
    FROM counts GROUP BY term ORDER BY sum(uses) DESC, term LIMIT 100
)
SELECT row_id, 'note__' || term AS feature,
    uses * idf / sqrt(sum((uses * idf) ^ 2) OVER (PARTITION BY row_id)) AS weight
FROM counts JOIN vocabulary USING (term)"""

TARGET_LABELS = f"""
SELECT 'subscribers' AS table_name, row_id, coalesce(target, '__MISSING__') AS class_name,
    (dense_rank() OVER (ORDER BY class_name) - 1)::DOUBLE AS label FROM subscribers
UNION ALL SELECT 'specimens', row_id, NULL, target FROM specimens
UNION ALL SELECT 'dwellings', row_id, NULL, {nan_to_null("target")} FROM dwellings"""

_FOLD_TRAINING_ROWS = f"""
FROM (SELECT *, unnest(range(5))::INT AS fold FROM ({unpivot_numeric_query("dwellings WHERE isfinite(target)", DWELLING_FEATURES)}))
WHERE (row_id % 5 + 5) % 5 != fold"""

SCALING_PER_FOLD = f"""
SELECT fold, feature, n_rows AS n_train, n_missing, fill, fill + above AS mean, scale
FROM ({scaling_stats_query(_FOLD_TRAINING_ROWS, by="fold, feature")})"""

_DATE_PARTS = ["year", "month", "day", "hour", "weekday", "dayofyear"]
_NUMERIC_VALUES = (
    f"SELECT column_name, {finite('number')} AS x FROM ({SUBSCRIBER_CELLS})"
)

FEATURE_LIST = f"""
WITH buckets AS ({_SUBSCRIBER_BUCKETS}), features AS (
    SELECT 0 AS step, 'num' AS branch, buckets.*, column_name AS feature, fill, fill + above AS mean, scale
    FROM buckets JOIN ({scaling_stats_query(_NUMERIC_VALUES, by="column_name")}) USING (column_name) WHERE fill IS NOT NULL
    UNION ALL BY NAME
    SELECT 1 AS step, 'cat_ohe' AS branch, buckets.*, turn, column_name || '_' || category AS feature
    FROM buckets JOIN ({_ONE_HOT_CATEGORIES}) USING (column_name) WHERE bucket = 'categorical_low'
    UNION ALL BY NAME
    SELECT 2 AS step, 'cat_ord' AS branch, *, column_name AS feature FROM buckets WHERE bucket = 'categorical_high'
    UNION ALL BY NAME
    SELECT 3 AS step, 'dt' AS branch, *, unnest(range(6)) AS turn,
        column_name || '__' || unnest({_DATE_PARTS}) AS feature
    FROM buckets WHERE bucket = 'datetime'
)
SELECT (row_number() OVER (ORDER BY step, kind = 'bool', place, turn) - 1)::INT AS "position", feature,
    column_name AS source_column, branch, fill, mean, scale
FROM features"""

_NUMERIC_FEATURES = [*SUBSCRIBER_NUMERIC_COLUMNS, "tax_rate"]

FEATURE_VECTORS = f"""
WITH arrivals AS (SELECT DISTINCT * FROM subscribers_new), entries AS (
    SELECT row_id, 0 AS step, place, 0 AS turn, {STANDARDIZED} AS value
    FROM ({unpivot_numeric_query("arrivals", _NUMERIC_FEATURES)})
    JOIN ({scaling_stats_query(unpivot_numeric_query("subscribers", _NUMERIC_FEATURES))}) USING (place) WHERE fill IS NOT NULL
    UNION ALL SELECT row_id, 1, place, turn, value FROM ({_one_hot_query("arrivals")})
    UNION ALL SELECT DISTINCT row_id, 2, 0, 0, code FROM ({DISTRICT_CODES})
    UNION ALL
    SELECT row_id, 3, place, unnest(range(6)),
        unnest([year(t), month(t), day(t), hour(t), isodow(t) - 1, dayofyear(t)])
    FROM (SELECT row_id, unnest([0, 1]) AS place, unnest([{parse_date("signup_date")}, last_seen]) AS t FROM arrivals)
)
SELECT row_id, features
FROM subscribers_new
JOIN (SELECT row_id, list(coalesce(value, 0) ORDER BY step, place, turn) AS features FROM entries GROUP BY ALL)
USING (row_id)"""
