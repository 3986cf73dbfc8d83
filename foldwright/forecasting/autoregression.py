"""Closed-form AR(1) forecasting, implemented entirely in Spark SQL."""

from __future__ import annotations

from pyspark.sql import functions as F

from foldwright.forecasting.panel import Panel


def first_order_forecast(panel: Panel, horizon: int) -> Panel:
    """Fit ``x(t) = phi * x(t - 1)`` to each series' levels and first differences, and forecast ``horizon`` steps.

    Only pairs of consecutive periods are used, and ``n_pairs`` holds their count. If ``phi`` cannot be estimated,
    it is NULL and the ``forecast`` repeats the last observation.
    """

    def lag_expr(expr: str) -> str:
        window = "OVER (PARTITION BY series ORDER BY period)"
        return (
            f"CASE WHEN lag(period) {window} = period - 1 THEN lag({expr}) {window} END"
        )

    fits = (
        panel.rows.filter("y IS NOT NULL")
        .selectExpr("series", "period", "y", f"{lag_expr('y')} AS y_before")
        .selectExpr(
            "*",
            "y - y_before AS change",
            f"{lag_expr('y - y_before')} AS change_before",
        )
        .selectExpr(
            "*",
            "stack(2, false, y, y_before, true, change, change_before) AS (differenced, x, x_before)",
        )
        .groupBy("series", "differenced")
        .agg(
            F.expr("count(x * x_before) AS n_pairs"),
            F.expr("sum(x * x_before) AS products"),
            F.expr("sum(x_before * x_before) FILTER (WHERE x IS NOT NULL) AS squares"),
            F.expr("max(period) AS last"),
            F.expr("max_by(y, period) AS level"),
            F.expr("max_by(coalesce(x, 0D), period) AS last_x"),
        )
        .selectExpr(
            "*", "CASE WHEN squares >= 1e-12 THEN products / squares END AS phi"
        )
        .selectExpr("*", f"explode(sequence(1, {horizon})) AS step")
    )
    forecast_expr = """CASE
        WHEN phi IS NULL THEN level
        WHEN differenced THEN level + last_x * aggregate(sequence(1, step), 0D, (total, h) -> total + pow(phi, h))
        ELSE level * pow(phi, step)
    END AS forecast"""
    return panel.with_rows(
        fits.selectExpr(
            "series",
            "last + step AS period",
            "differenced",
            "step",
            "n_pairs",
            "phi",
            forecast_expr,
        )
    )
