"""Daily demand forecasting jobs that fit one model per series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright import storage
from foldwright.forecasting import panel
from foldwright.forecasting.arima import ArimaModel
from foldwright.forecasting.autoregression import first_order_forecast
from foldwright.jobs.tables import output_folder, read_table
from foldwright.models.registry import TIME_SERIES, build_model, default_param_grid

SHORT_HORIZON_DAYS = 14
LONG_HORIZON_DAYS = 30
MIN_SEASONAL_HISTORY = 56


def _load_demand_panel(
    spark: SparkSession, data_dir: str, **regressors: str
) -> panel.Panel:
    return panel.Panel.of(
        read_table(spark, data_dir, "daily_demand"), "series_id", regressors=regressors
    )


def future_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction dates for each series: its historical dates plus the next 30 days."""
    return panel.future_frame(
        read_table(spark, data_dir, "daily_demand"), LONG_HORIZON_DAYS, "series_id"
    )


def ar1_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast two weeks ahead with AR(1) models fitted on levels and on first differences."""
    forecasts_df = first_order_forecast(
        _load_demand_panel(spark, data_dir), SHORT_HORIZON_DAYS
    ).table()
    return forecasts_df.select(
        "series_id", "differenced", "step", "ds", "n_pairs", "phi", "forecast"
    )


def arima_fit_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save an ARIMA(1,1,1) model for each series with observations, and return coefficients and fit metrics.

    Series that are too short to fit get zero coefficients and no metrics.
    """
    path = storage.join(output_folder(spark, output_dir, "arima"), "model")
    build_model("arima", TIME_SERIES, order=(1, 1, 1)).fit(
        _load_demand_panel(spark, data_dir)
    ).save(path)
    metric_cols = ["n_used", "variance", "log_likelihood", "aic"]
    return (
        ArimaModel.load(path)
        .summary()
        .selectExpr("series_id", "ar[0] AS ar_1", "ma[0] AS ma_1", *metric_cols)
    )


def arima_order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series two weeks ahead using the lowest-AIC ARIMA order from the default grid.

    Series that are too short for any order get a NULL ``arima_order`` and repeat their last observed value.
    """
    demand = _load_demand_panel(spark, data_dir)
    model = build_model("arima", TIME_SERIES).fit(
        demand, default_param_grid("arima")["order"]
    )
    order_expr = "CASE WHEN aic IS NOT NULL THEN concat('(', array_join(`order`, ','), ')') END AS arima_order"
    return (
        model.predict(demand.extended(SHORT_HORIZON_DAYS))
        .table("y", order_expr, "aic", "forecast")
        .filter("y IS NULL")
        .drop("y")
    )


def seasonal_arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a two-week holdout for each series with enough history, using seasonal ARIMA with a promo regressor."""
    demand = _load_demand_panel(spark, data_dir, promo="max").holding_out(
        SHORT_HORIZON_DAYS
    )
    with_counts_df = demand.rows.withColumn(
        "n_earlier", F.expr("count(y) OVER (PARTITION BY series)")
    )
    demand = demand.with_rows(
        storage.checkpoint(
            with_counts_df.filter(f"n_earlier >= {MIN_SEASONAL_HISTORY}")
        )
    )
    arima = build_model(
        "arima",
        TIME_SERIES,
        order=(1, 1, 1),
        seasonal_order=(0, 1, 1, 7),
        regressors=["promo"],
    )
    return (
        arima.fit(demand)
        .predict(demand)
        .table("held_out", "actual", "forecast")
        .filter("held_out")
        .drop("held_out")
    )


def trend_season_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series with a piecewise trend and weekly seasonality.

    The output covers the historical dates plus the next 30 days and includes 80% prediction intervals.
    """
    demand = _load_demand_panel(spark, data_dir)
    predictions = (
        build_model("prophet", TIME_SERIES)
        .fit(demand)
        .predict(demand.extended(LONG_HORIZON_DAYS))
    )
    return predictions.table(
        "y", "trend", "seasonal AS weekly", "yhat", "yhat_lower", "yhat_upper"
    )
