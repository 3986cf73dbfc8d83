"""DuckDB reference queries for naive Bayes predictions, which have a closed form."""

from foldwright.jobs.tables import SPECIMEN_FEATURES
from foldwright.jobs.tables_sql import (
    STANDARDIZED,
    unpivot_numeric_query,
    scaling_stats_query,
)


def naive_bayes(train_filter: str, smoothing_expr: str) -> str:
    """Build a query that classifies specimens with naive Bayes, fitted on labelled rows matching ``train_filter``."""
    return f"""
    WITH measured AS (
        {unpivot_numeric_query("specimens", SPECIMEN_FEATURES, keep=f"row_id, target, target IS NOT NULL AND {train_filter} AS trains")}
    ), scaled AS (
        SELECT row_id, target, trains, place, {STANDARDIZED} AS z
        FROM measured JOIN ({scaling_stats_query("FROM measured WHERE trains")}) USING (place) WHERE fill IS NOT NULL
    ), overall AS (
        SELECT var_pop(z) AS variance FROM scaled WHERE trains GROUP BY place
    ), classes AS (
        SELECT target AS class, place, count(*) AS size, avg(z) AS mean, var_pop(z) + ({smoothing_expr}) AS variance
        FROM scaled WHERE trains GROUP BY target, place
    ), joint AS (
        SELECT row_id, target, class, ln(size) - sum(ln(variance) + (z - mean) ^ 2 / variance) / 2 AS score
        FROM scaled JOIN classes USING (place) GROUP BY row_id, target, class, size
    )
    SELECT row_id, target, min(class) FILTER (WHERE score = top) AS prediction, 1 / sum(exp(score - top)) AS probability
    FROM (SELECT *, max(score) OVER (PARTITION BY row_id) AS top FROM joint) GROUP BY row_id, target"""


NAIVE_BAYES_PREDICTIONS = f"""
SELECT row_id, prediction, probability FROM ({naive_bayes("true", "SELECT 1e-9 * max(variance) FROM overall")})"""
