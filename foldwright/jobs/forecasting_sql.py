"""DuckDB reference queries for the forecasting jobs that have a closed-form solution."""

DAYS_TO_PREDICT = """
SELECT DISTINCT series_id, ds, false AS is_future FROM daily_demand
UNION ALL
SELECT series_id, max(ds) + to_days(unnest(range(1, 31))), true FROM daily_demand GROUP BY series_id"""

FIRST_ORDER_FORECASTS = """
WITH days AS (
    SELECT series_id, ds::DATE AS day, avg(y) AS value FROM daily_demand WHERE isfinite(y) GROUP BY ALL
), steps AS (
    SELECT today.*, unnest([false, true]) AS differenced, unnest([today.value, today.value - before.value]) AS x
    FROM days today LEFT JOIN days before ON before.series_id = today.series_id AND before.day = today.day - 1
), fits AS (
    SELECT today.series_id, today.differenced, count(today.x * before.x) AS n_pairs,
        sum(before.x ^ 2) FILTER (WHERE today.x IS NOT NULL) AS squares,
        CASE WHEN squares >= 1e-12 THEN sum(today.x * before.x) / squares END AS phi,
        max(today.day) AS last_day, arg_max(today.value, today.day) AS last_value,
        arg_max(coalesce(today.x, 0), today.day) AS last_x
    FROM steps today LEFT JOIN steps before
        ON before.series_id = today.series_id AND before.differenced = today.differenced AND before.day = today.day - 1
    GROUP BY today.series_id, today.differenced
)
SELECT series_id, differenced, step, (last_day + step)::TIMESTAMP AS ds, n_pairs, phi,
    CASE WHEN phi IS NULL THEN last_value
        WHEN differenced
            THEN last_value + last_x * sum(phi ^ step) OVER (PARTITION BY series_id, differenced ORDER BY step)
        ELSE last_value * phi ^ step END AS forecast
FROM (SELECT *, unnest(range(1, 15))::INT AS step FROM fits)"""
