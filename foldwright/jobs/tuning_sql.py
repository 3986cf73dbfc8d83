"""DuckDB queries that compute the expected results of the tuning jobs that use no randomness."""

from foldwright.jobs.models_sql import naive_bayes
from foldwright.jobs.tables_sql import union_all


def _fold_f1_query(fold: int) -> str:
    fold_filter = f"(row_id % 5 + 5) % 5 = {fold}"
    return f"""
    SELECT {fold} AS fold, sum(actual)::BIGINT AS n_test, avg(2 * hits / (actual + called)) AS f1_macro
    FROM (
        SELECT count_if(target = class) AS actual, count_if(prediction = class) AS called,
            count_if(target = prediction) AS hits
        FROM (
            SELECT *, unnest(list_distinct([target, prediction])) AS class
            FROM ({naive_bayes(f"NOT {fold_filter}", "1e-9")}) WHERE target IS NOT NULL AND {fold_filter}
        ) GROUP BY class
    )"""


NAIVE_BAYES_FOLD_SCORES = f"""
SELECT fold, (sum(n_test) OVER () - n_test)::BIGINT AS n_train, n_test, f1_macro, avg(f1_macro) OVER () AS cv_score
FROM ({union_all(map(_fold_f1_query, range(5)))}) WHERE n_test > 0"""

BEST_TRIALS = """
WITH trials AS (SELECT *, coalesce(state = 'COMPLETE' AND isfinite(score), false) AS usable FROM tuning_trials)
SELECT * FROM (
    SELECT study_id, direction, count(*) AS n_trials, count_if(usable)::BIGINT AS n_usable FROM trials GROUP BY ALL
) LEFT JOIN (
    SELECT study_id, direction, trial_number AS best_trial, score AS best_score, model AS best_model,
        params AS best_params
    FROM trials WHERE usable
    QUALIFY row_number() OVER (
        PARTITION BY study_id, direction ORDER BY if(direction = 'minimize', score, -score), trial_number
    ) = 1
) USING (study_id, direction)"""
