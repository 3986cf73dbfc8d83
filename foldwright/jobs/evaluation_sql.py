"""DuckDB reference queries for the evaluation jobs."""

from foldwright.jobs.tables_sql import nan_to_null


def classifier_metrics_query(predictions_table: str) -> str:
    """Build a query that computes classification metrics for each model in a prediction log."""
    return f"""
    WITH used AS (FROM {predictions_table} WHERE y_true IS NOT NULL AND y_pred IS NOT NULL), classes AS (
        SELECT model_name, class, count_if(y_true = class) AS actual, count_if(y_pred = class) AS called,
            count_if(y_true = y_pred) AS hits
        FROM (SELECT *, unnest(list_distinct([y_true, y_pred])) AS class FROM used) GROUP BY ALL
    ), measured AS (
        SELECT model_name, sum(actual) AS n, sum(hits) / sum(actual) AS accuracy,
            avg(hits / greatest(called, 1)) AS precision_macro, avg(hits / greatest(actual, 1)) AS recall_macro,
            avg(2 * hits / (actual + called)) AS f1_macro,
            sum(actual * 2 * hits / (actual + called)) / sum(actual) AS f1_weighted
        FROM classes GROUP BY ALL
    )
    SELECT * REPLACE (coalesce(n, 0)::BIGINT AS n)
    FROM (SELECT DISTINCT model_name FROM {predictions_table}) LEFT JOIN measured USING (model_name)"""


CLASSIFIER_METRICS = classifier_metrics_query("class_predictions")

REGRESSOR_METRICS = """
WITH measured AS (
    SELECT model_name, count(*) AS n, avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
        CASE WHEN min(y) < max(y) THEN 1 - avg(e * e) / var_pop(y) ELSE (max(abs(e)) = 0)::INT END AS r2,
        CASE WHEN min(y) < max(y) THEN 1 - var_pop(e) / var_pop(y) ELSE (min(e) = max(e))::INT END
            AS explained_variance
    FROM (
        SELECT model_name, y_true - y_pred AS e, y_true - min(y_true) OVER (PARTITION BY model_name) AS y
        FROM value_predictions WHERE isfinite(y_true) AND isfinite(y_pred)
    ) GROUP BY ALL
)
SELECT * REPLACE (coalesce(n, 0) AS n)
FROM (SELECT DISTINCT model_name FROM value_predictions) LEFT JOIN measured USING (model_name)"""


def _roc_auc_query(scores_query: str, group_by: str) -> str:
    """Build a query for rank-sum ROC AUC per group, from rows with ``score`` and ``is_positive`` columns."""
    return f"""SELECT {group_by}, count(*) AS n, count_if(is_positive) AS p,
            (sum(mid_rank) FILTER (WHERE is_positive) - p * (p + 1) / 2) / nullif(p * (n - p), 0) AS area
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score)
                + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS mid_rank
            FROM ({scores_query})
        ) GROUP BY {group_by}"""


_BINARY_SCORES = """
SELECT model_name, y_proba[2] AS score,
    y_true = max(y_true) OVER model AND count(DISTINCT y_true) OVER model = 2 AS is_positive
FROM class_predictions WHERE y_true IS NOT NULL AND len(y_proba) = 2 AND isfinite(y_proba[2])
WINDOW model AS (PARTITION BY model_name)"""

BINARY_ROC_AUC = f"SELECT model_name, n, area AS roc_auc FROM ({_roc_auc_query(_BINARY_SCORES, 'model_name')})"

_SCORES_PER_CLASS = """
SELECT *, y_proba[class + 1] AS score, y_true = class AS is_positive
FROM (SELECT *, unnest(range(len(y_proba))) AS class FROM used)"""

ONE_VS_REST_ROC_AUC = f"""
WITH used AS (
    FROM class_predictions
    WHERE y_true IS NOT NULL AND len(y_proba) >= 3 AND len([p FOR p IN y_proba IF isfinite(p)]) = len(y_proba)
), models AS (
    SELECT model_name, count(*) AS n, count(DISTINCT y_true)::INT AS k,
        min(y_true) = 0 AND max(y_true) = k - 1 AND min(len(y_proba)) = k AND max(len(y_proba)) = k AS is_whole
    FROM used GROUP BY model_name
), means AS (
    SELECT model_name, avg(area) AS area FROM ({_roc_auc_query(_SCORES_PER_CLASS, "model_name, class")}) GROUP BY ALL
)
SELECT model_name, n, k AS n_classes, CASE WHEN is_whole THEN area END AS roc_auc_ovr
FROM models JOIN means USING (model_name)"""

LATEST_RESULTS = f"""
SELECT * REPLACE ({nan_to_null("cv_score")} AS cv_score) FROM candidate_results
QUALIFY row_number() OVER (PARTITION BY run_id, model ORDER BY finished_at DESC, result_id DESC) = 1"""

_TEST_COLUMNS = ", ".join(
    f"{nan_to_null(f'test_metrics.{name}')} AS test_{name}"
    for name in ("accuracy", "f1_macro", "mse", "rmse", "r2")
)

RANKED_CANDIDATES = f"""
SELECT run_id, model,
    row_number() OVER (PARTITION BY run_id ORDER BY cv_score DESC NULLS LAST, finished_at, result_id)::INT AS rank,
    cv_score, best_params, {nan_to_null("fit_time")} AS fit_time, {_TEST_COLUMNS}
FROM ({LATEST_RESULTS})"""
