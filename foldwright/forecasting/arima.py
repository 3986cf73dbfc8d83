"""Seasonal ARIMA with exogenous regressors, fitted to each series in a panel by maximum likelihood."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldwright.forecasting.arima_likelihood import ArimaLikelihood
from foldwright.forecasting.panel import Panel
from foldwright.persistence import Persistable

_FIT_SCHEMA = (
    "`order` array<int>, seasonal_order array<int>, ar array<double>, ma array<double>, effects array<double>, "
    "n_used bigint, variance double, log_likelihood double, aic double"
)
_PERIODS_PER_CHUNK = 32_768
# The filter propagates across longer gaps in one exact update, so an outlier date doesn't cost a step per period.
_MAX_STEPWISE_GAP = 128


@dataclass(frozen=True)
class Arima:
    """Regression on ``regressors`` with ARIMA(p, d, q)(P, D, Q, season) errors and no intercept."""

    order: Sequence[int] = (1, 0, 0)
    seasonal_order: Sequence[int] = (0, 0, 0, 0)
    regressors: Sequence[str] = ()

    def __post_init__(self) -> None:
        if (
            len(self.order) != 3
            or len(self.seasonal_order) != 4
            or min(*self.order, *self.seasonal_order) < 0
        ):
            raise ValueError(
                "order takes three and seasonal_order four numbers, none of them negative"
            )
        if any(self.seasonal_order[:3]) and self.seasonal_order[3] < 2:
            raise ValueError("A seasonal order needs a season of at least two periods")

    def fit(
        self, panel: Panel, orders: Sequence[Sequence[int]] | None = None
    ) -> ArimaModel:
        """Fit each series. Given several ``orders``, select the one with the lowest AIC per series.

        All orders are evaluated on the same observations so that their likelihoods are comparable.
        """
        orders = orders or [self.order]
        burn_in = (
            max(order[1] for order in orders)
            + self.seasonal_order[1] * self.seasonal_order[3]
        )
        candidates = [
            ArimaLikelihood(tuple(order), tuple(self.seasonal_order), burn_in)
            for order in orders
        ]

        def fit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for chunk, _, values, skips in _iter_aligned_chunks(batch):
                    keys = chunk["series"].to_numpy()
                    fits = pd.concat(
                        _fit(candidate, values, skips).assign(series=keys)
                        for candidate in candidates
                    )
                    yield fits.sort_values("aic", kind="stable").groupby(level=0).head(
                        1
                    )

        packed = panel.packed(self.regressors)
        schema = StructType([packed.schema["series"], *StructType.fromDDL(_FIT_SCHEMA)])
        return ArimaModel(
            packed.mapInPandas(fit_batches, schema), list(self.regressors)
        )


@dataclass(eq=False)
class ArimaModel(Persistable):
    """Fitted ARIMA models, with one row per series in ``fits``.

    A series with too few observations or a non-finite likelihood has all-zero coefficients and no AIC.
    """

    fits: DataFrame
    regressors: list[str]

    def summary(self) -> DataFrame:
        """Return the orders, AR/MA coefficients, regression coefficients and fit statistics for each series."""
        return self.fits.select(
            "series.*", *(F.col(f"`{name}`") for name in self.fits.columns[1:])
        )

    def predict(self, panel: Panel) -> Panel:
        """Add a ``forecast`` to each row from earlier observations: one step ahead, or multi-step across a gap."""

        def predict_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for orders, group in batch.groupby(
                    [batch["order"].map(tuple), batch["seasonal_order"].map(tuple)]
                ):
                    likelihood = ArimaLikelihood(*orders)
                    for chunk, indices, values, skips in _iter_aligned_chunks(group):
                        preds = _predict(likelihood, chunk, values, skips)
                        aligned = [
                            np.where(idx >= 0, row[idx.clip(0)], np.nan)
                            for row, idx in zip(preds, indices)
                        ]
                        yield chunk[["series", "period", "order", "aic"]].assign(
                            forecast=aligned
                        )

        packed = panel.packed(self.regressors).join(self.fits, "series")
        schema = packed.selectExpr(
            "series", "period", "`order`", "aic", "y AS forecast"
        ).schema
        forecasts = packed.mapInPandas(predict_batches, schema)
        forecasts = forecasts.selectExpr(
            "series", "`order`", "aic", "inline(arrays_zip(period, forecast))"
        )
        return panel.with_rows(panel.rows.join(forecasts, ["series", "period"]))


def _places(periods: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return each period's time index relative to the first observation, collapsing long gaps to a single step."""
    gaps = np.diff(periods, prepend=periods[0])
    indices = np.cumsum(np.where(gaps > _MAX_STEPWISE_GAP, 1, gaps))
    return indices - indices[np.argmax(~np.isnan(y))]


def _iter_aligned_chunks(
    batch: pd.DataFrame,
) -> Iterator[tuple[pd.DataFrame, list[np.ndarray], np.ndarray, np.ndarray]]:
    """Split a batch into chunks of similar-length series.

    Yield each chunk's rows, the time index of each period, ``values[series, time, column]``, and the number of
    periods skipped before each time index.
    """
    indices = [_places(period, y) for period, y in zip(batch["period"], batch["y"])]
    queue = sorted(range(len(batch)), key=lambda i: -indices[i][-1])
    while queue:
        length = indices[queue[0]][-1] + 1
        size = _PERIODS_PER_CHUNK // length + 1
        chunk, chunk_indices, queue = (
            batch.iloc[queue[:size]],
            [indices[i] for i in queue[:size]],
            queue[size:],
        )
        matrices = [
            np.column_stack([y, x.reshape(len(y), -1)])
            for y, x in zip(chunk["y"], chunk["x"])
        ]
        values = np.zeros((len(chunk), length, matrices[0].shape[1]))
        values[:, :, 0] = np.nan
        skips = np.zeros(values.shape[:2], np.int64)
        for series, series_skips, idx, matrix, periods in zip(
            values, skips, chunk_indices, matrices, chunk["period"]
        ):
            series[idx[idx >= 0]] = matrix[idx >= 0]
            series_skips[idx[idx > 0]] = np.diff(periods - idx)[idx[1:] > 0]
        yield chunk, chunk_indices, values, skips


def _fit(
    likelihood: ArimaLikelihood, values: np.ndarray, skips: np.ndarray
) -> pd.DataFrame:
    with np.errstate(all="ignore"):
        params = likelihood.maximize(values, skips)
        fit = likelihood.evaluate(params, values, skips)
    n_parameters = likelihood.n_coefficients + values.shape[2]
    is_valid = (fit["n_used"] > n_parameters) & np.isfinite(fit["log_likelihood"])
    ar, ma = likelihood.lag_weights(params * is_valid[:, None])
    return pd.DataFrame(
        {
            "order": [list(likelihood.order)] * len(values),
            "seasonal_order": [list(likelihood.seasonal_order)] * len(values),
            "ar": list(ar),
            "ma": list(ma),
            "effects": list(np.where(is_valid[:, None], fit["effects"], 0.0)),
            "n_used": fit["n_used"],
            "variance": np.where(is_valid, fit["variance"], np.nan),
            "log_likelihood": np.where(is_valid, fit["log_likelihood"], np.nan),
            "aic": np.where(
                is_valid, 2 * n_parameters - 2 * fit["log_likelihood"], np.nan
            ),
        }
    )


def _predict(
    likelihood: ArimaLikelihood,
    fits: pd.DataFrame,
    values: np.ndarray,
    skips: np.ndarray,
) -> np.ndarray:
    """Return forecasts indexed by ``[series, time]``. Without a valid fit, carry the last observation forward."""
    ar, ma, effects = (
        np.stack(fits[name].tolist()) for name in ("ar", "ma", "effects")
    )
    exog_term = values[:, :, 1:] @ effects[:, :, None]
    with np.errstate(all="ignore"):
        forecasts = (
            likelihood.one_step(ar, ma, values[:, :, :1] - exog_term, skips)[0]
            + exog_term
        )[:, :, 0]
    naive_forecasts = (
        pd.DataFrame(values[:, :, 0]).shift(axis=1).ffill(axis=1).to_numpy()
    )
    return np.where(fits["aic"].notna().to_numpy()[:, None], forecasts, naive_forecasts)
