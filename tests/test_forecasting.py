"""Test panel forecasting on simulated series with known parameters and on the sample demand data."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from foldwright import Panel, build_model, future_frame
from foldwright.forecasting.arima_likelihood import ArimaLikelihood
from foldwright.forecasting.autoregression import first_order_forecast
from foldwright.jobs import forecasting
from tests.support import frame, collect_sorted_rows, load_sample_table


def create_panel(spark, series):
    days = pd.date_range("2024-01-01", periods=max(map(len, series.values())))
    rows = [
        (name, day, float(y))
        for name, values in series.items()
        for day, y in zip(days, values)
    ]
    return Panel.of(
        frame(spark, "name string, ds timestamp_ntz, y double", rows), "name"
    )


def simulate_arma(ar, ma, n):
    shocks = np.random.default_rng(0).normal(size=n)
    values = np.zeros(n)
    for t in range(1, n):
        values[t] = ar * values[t - 1] + shocks[t] + ma * shocks[t - 1]
    return values


@pytest.mark.parametrize(
    "frequency, starts",
    [
        ("hour", [datetime(2024, 3, 10, 2), datetime(2024, 3, 10, 3)]),
        ("week", [datetime(2024, 3, 4), datetime(2024, 3, 11)]),
        ("month", [datetime(2024, 3, 1), datetime(2024, 4, 1)]),
    ],
)
def test_values_are_averaged_per_period(spark, frequency, starts):
    rows = [
        (datetime(2024, 3, 10, 2, minute), y)
        for minute, y in enumerate([1.0, 3.0, np.inf, None])
    ]
    panel = Panel.of(
        frame(spark, "ds timestamp_ntz, y double", [*rows, (None, 9.0)]),
        frequency=frequency,
    )
    assert collect_sorted_rows(panel.extended(1).table()) == list(
        zip(starts, [2.0, None])
    )


def test_future_frame_extends_single_monthly_series(spark):
    history_df = frame(spark, "ds timestamp_ntz", [(datetime(2024, 1, 31),)] * 2)
    assert collect_sorted_rows(future_frame(history_df, 1, frequency="month")) == [
        (datetime(2024, 1, 31), False),
        (datetime(2024, 2, 29), True),
    ]


def test_kalman_filter_matches_gaussian_likelihood_with_missing_values():
    likelihood = ArimaLikelihood((1, 0, 1), (0, 0, 1, 4))
    free_params = np.array([[0.7, -0.3, 0.5]])
    y = simulate_arma(0.5, 0, 60)
    y[[5, 6, 30]] = np.nan
    [[ar]], [ma] = likelihood.lag_weights(free_params)
    impulse_response = np.convolve(ar ** np.arange(300), [1, *ma])
    times = np.flatnonzero(~np.isnan(y))
    covariance = np.correlate(impulse_response, impulse_response, "full")[
        len(impulse_response) - 1 + times - times[:, None]
    ]
    variance = y[times] @ np.linalg.solve(covariance, y[times]) / len(times)
    expected = (
        -(
            len(times) * (np.log(2 * np.pi * variance) + 1)
            + np.linalg.slogdet(covariance)[1]
        )
        / 2
    )
    assert likelihood.evaluate(free_params, y[None, :, None])[
        "log_likelihood"
    ] == pytest.approx(expected)


def test_arima_likelihood_matches_arma_on_differenced_series():
    free_params = np.array([[0.7, -0.3, 0.5]])
    y = 1_000 + simulate_arma(0.5, 0, 80).cumsum()
    y_diff = np.diff(y[4:] - y[:-4])
    arima_result = ArimaLikelihood((1, 1, 1), (0, 1, 1, 4)).evaluate(
        free_params, y[None, :, None]
    )
    arma_result = ArimaLikelihood((1, 0, 1), (0, 0, 1, 4)).evaluate(
        free_params, y_diff[None, :, None]
    )
    assert arima_result["log_likelihood"] == pytest.approx(
        arma_result["log_likelihood"]
    )


def test_arima_handles_outlier_timestamp_centuries_earlier(spark):
    rows = [
        (datetime(1700, 1, 1), 9.0),
        *zip(pd.date_range("2024-01-01", periods=50), simulate_arma(0.5, 0, 50)),
    ]
    panel = Panel.of(frame(spark, "ds timestamp_ntz, y double", rows))
    assert collect_sorted_rows(
        build_model("arima", "time_series").fit(panel).summary(), "n_used"
    ) == [(51,)]


@pytest.mark.parametrize(
    "order, seasonal_order", [((1, 1, 1), (0, 0, 0, 0)), ((1, 0, 0), (0, 1, 1, 7))]
)
def test_skipping_long_gap_matches_stepwise_likelihood(spark, order, seasonal_order):
    y = simulate_arma(0.6, 0.4, 6_100).cumsum()
    y[50:6_050] = np.nan
    rows = [
        row
        for row in zip(pd.date_range("2000-01-01", periods=6_100), y)
        if not np.isnan(row[1])
    ]
    panel = Panel.of(frame(spark, "ds timestamp_ntz, y double", rows))
    model = build_model(
        "arima", "time_series", order=order, seasonal_order=seasonal_order
    ).fit(panel)
    fit = model.summary().first()
    n_burn_in = order[1] + 7 * seasonal_order[1]

    likelihood = ArimaLikelihood(order, seasonal_order)
    [predicted], [variances] = likelihood.one_step(
        np.array([fit.ar]), np.array([fit.ma]), y[None, :, None]
    )
    used_indices = np.flatnonzero(~np.isnan(y))[n_burn_in:]
    variance = np.mean(
        (y - predicted[:, 0])[used_indices] ** 2 / variances[used_indices]
    )
    expected = -(np.log(2 * np.pi * variance * variances[used_indices]) + 1).sum() / 2
    assert (fit.n_used, fit.variance, fit.log_likelihood) == pytest.approx(
        (len(used_indices), variance, expected)
    )


def test_ar1_forecasts_match_hand_computed_values(spark):
    forecast_df = first_order_forecast(
        create_panel(spark, {"halving": [16, 8, 4, np.nan, 6], "one": [3]}), 2
    ).table()
    assert collect_sorted_rows(
        forecast_df, "name", "differenced", "step", "n_pairs", "phi", "forecast"
    ) == [
        ("halving", False, 1, 2, 0.5, 3.0),
        ("halving", False, 2, 2, 0.5, 1.5),
        ("halving", True, 1, 1, 0.5, 6.0),
        ("halving", True, 2, 1, 0.5, 6.0),
        *(
            ("one", differenced, step, 0, None, 3.0)
            for differenced in (False, True)
            for step in (1, 2)
        ),
    ]


def test_weekly_seasonality_requires_fourteen_days(spark):
    panel = create_panel(
        spark, {"13 days": np.arange(13) % 7 == 2, "14 days": np.arange(14) % 7 == 2}
    )
    forecast_df = (
        build_model("prophet", "time_series").fit(panel).predict(panel).table()
    )
    assert (
        collect_sorted_rows(forecast_df.where("abs(yhat - trend) > 0.5"), "name")
        == [("14 days",)] * 2
    )


def test_arima_selects_order_per_series_and_handles_degenerate_series(spark):
    integrated_series = 100 + simulate_arma(0.6, 0.4, 600).cumsum()
    degenerate_series = {"flat": [5] * 30, "one": [7], "wild": [1e200, -1e200] * 9}
    panel = create_panel(
        spark,
        {
            "walk": integrated_series,
            "level": simulate_arma(0.5, 0, 600),
            **degenerate_series,
        },
    )
    model = build_model("arima", "time_series").fit(panel, [(1, 0, 0), (1, 1, 1)])
    fits = {row.name: row for row in model.summary().collect()}
    assert (fits["walk"].order, fits["level"].order, fits["one"].aic) == (
        [1, 1, 1],
        [1, 0, 0],
        None,
    )
    assert [*fits["walk"].ar, *fits["walk"].ma, *fits["level"].ar] == pytest.approx(
        [0.6, 0.4, 0.5], abs=0.1
    )
    forecasts = dict(
        collect_sorted_rows(
            model.predict(panel.extended(1)).table().where("y IS NULL"),
            "name",
            "forecast",
        )
    )
    assert [forecasts["flat"], forecasts["one"]] == pytest.approx(
        [5, 7], abs=1e-3
    ) and np.isfinite([*forecasts.values()]).all()


def test_prophet_recovers_changepoint_and_weekly_seasonality(spark):
    days = np.arange(147)
    seasonality = np.array([3, 1, 0, 0, -1, -1, -2])
    truth = 50 + 0.5 * days - 0.8 * np.maximum(days - 60, 0) + seasonality[days % 7]
    noise = np.random.default_rng(0).normal(0, 0.1, 140)
    panel = create_panel(
        spark, {"bent": truth[:140] + noise, "short": [1, 2], "one": [1]}
    )
    forecasts = (
        build_model("prophet", "time_series")
        .fit(panel)
        .predict(panel.extended(7))
        .table()
        .where("y IS NULL")
    )
    forecasts = forecasts.toPandas().sort_values("ds").groupby("name").yhat.agg(list)
    assert forecasts.to_dict() == {
        "bent": pytest.approx(truth[140:], abs=0.3),
        "short": pytest.approx(range(3, 10), abs=1e-3),
    }


@pytest.fixture(scope="module")
def daily(data_dir):
    demand = load_sample_table(data_dir, "daily_demand")
    return (
        demand[np.isfinite(demand.y)]
        .groupby(["series_id", "ds"])
        .y.mean()
        .reset_index()
    )


def test_arima_fits_every_demand_series_and_forecasts_two_weeks(spark, data_dir, daily):
    fits = forecasting.arima_fit_summary(spark, data_dir).toPandas()
    assert sorted(fits.series_id) == sorted(set(daily.series_id)) and (
        fits[["ar_1", "ma_1"]].abs() < 1
    ).all(axis=None)
    forecasts = forecasting.arima_order_search(spark, data_dir).toPandas()
    assert np.isfinite(forecasts.forecast).all() and len(forecasts) == 14 * len(fits)
    assert (
        forecasts.groupby("series_id").ds.max() - daily.groupby("series_id").ds.max()
        == pd.Timedelta(days=14)
    ).all()


def test_seasonal_arima_halves_naive_forecast_error(spark, data_dir, daily):
    forecasts = forecasting.seasonal_arima_forecast(spark, data_dir).toPandas()
    age = daily.groupby("series_id").ds.transform("max") - daily.ds
    train_series = daily[age.dt.days >= 14].groupby("series_id").y
    assert (
        np.isfinite(forecasts.forecast).all()
        and len(forecasts) == 14 * (train_series.size() >= 56).sum()
    )
    naive_forecast = forecasts.series_id.map(train_series.last())
    assert (forecasts.forecast - forecasts.actual).abs().sum() <= (
        naive_forecast - forecasts.actual
    ).abs().sum() / 2


def test_trend_and_seasonality_explain_demand_variance(spark, data_dir):
    forecasts = forecasting.trend_season_forecast(spark, data_dir).toPandas()
    np.testing.assert_allclose(forecasts.yhat, forecasts.trend + forecasts.weekly)
    assert set(forecasts[forecasts.y.isna()].groupby("series_id").size()) == {30}
    history = forecasts.dropna(subset="y")
    assert (
        0.7 <= history.y.between(history.yhat_lower, history.yhat_upper).mean() <= 0.95
    )
    means = history.groupby("series_id").y.transform("mean")
    assert ((history.y - history.yhat) ** 2).sum() <= (
        (history.y - means) ** 2
    ).sum() / 4
