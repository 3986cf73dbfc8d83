"""Per-series piecewise linear trend with additive seasonality, based on Taylor and Letham (2018)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from foldwright.forecasting.panel import Panel
from foldwright.functions.sql import quote_identifiers, literal
from foldwright.persistence import Persistable

# Season length by frequency: a daily cycle for hourly data, weekly for daily data, yearly for weekly or monthly data.
SEASON_LENGTHS = {"hour": 24, "day": 7, "week": 52, "month": 12}

_FIT_SCHEMA = (
    "last int, knots array<int>, levels array<double>, slopes array<double>, pattern array<double>, "
    "noise double, drift double"
)
_IRLS_ITERATIONS = 15


@dataclass(frozen=True)
class TrendSeason:
    """Trend and seasonality estimator with up to ``n_changepoints`` in the first ``changepoint_range`` of a series.

    A Laplace prior with scale ``changepoint_prior_scale`` shrinks most slope changes toward 0. The seasonal
    component sums to 0 over a season and is omitted for series shorter than two seasons.
    """

    n_changepoints: int = 25
    changepoint_range: float = 0.8
    changepoint_prior_scale: float = 0.05
    interval_width: float = 0.8

    def fit(self, panel: Panel) -> TrendSeasonModel:
        """Fit every series that has at least two observations."""
        packed = (
            panel.with_rows(panel.rows.where("y IS NOT NULL"))
            .packed()
            .where("size(y) > 1")
        )
        schema = StructType([packed.schema["series"], *StructType.fromDDL(_FIT_SCHEMA)])
        trend_params = (
            self.n_changepoints,
            self.changepoint_range,
            self.changepoint_prior_scale,
        )
        season = SEASON_LENGTHS[panel.frequency]

        def fit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                fits = [
                    (row.series, *_fit(row.period, row.y, season, *trend_params))
                    for row in batch.itertuples()
                ]
                yield pd.DataFrame(fits, columns=schema.names)

        return TrendSeasonModel(
            packed.mapInPandas(fit_batches, schema), self.interval_width
        )


def _fit(
    periods: np.ndarray,
    y: np.ndarray,
    season: int,
    n_knots: int,
    knot_range: float,
    prior_scale: float,
) -> tuple:
    """Compute MAP estimates by iteratively reweighted ridge regression, with time and values scaled to 1."""
    span = periods[-1] - periods[0]
    y_scale = np.abs(y).max() or 1.0
    knots = periods[
        np.unique(
            np.linspace(0, max(int(len(y) * knot_range) - 1, 0), n_knots + 1)
            .round()
            .astype(int)
        )
    ]
    n_seasonal = season - 1 if min(span + 1, len(y)) >= 2 * season else 0
    contrasts = np.eye(season, n_seasonal) - np.eye(season, n_seasonal, -1)
    trend_basis = np.maximum(periods[:, None] - knots, 0) / span
    design = np.column_stack(
        [np.ones(len(y)), trend_basis, contrasts[periods % season]]
    )

    gram = design.T @ design
    xty = design.T @ (y / y_scale)
    delta_slice = slice(2, len(knots) + 1)
    penalty, variance = np.full(len(gram), 1e-9), np.var(y / y_scale) + 1e-12
    coefs = np.full(len(gram), prior_scale)
    for _ in range(_IRLS_ITERATIONS):
        penalty[delta_slice] = (
            variance / (prior_scale * (np.abs(coefs[delta_slice]) + 1e-6)) + 1e-9
        )
        coefs = np.linalg.solve(gram + np.diag(penalty), xty)
        variance = np.mean((y / y_scale - design @ coefs) ** 2) + 1e-12

    slopes = coefs[1 : delta_slice.stop].cumsum() / span
    seasonal = contrasts @ coefs[delta_slice.stop :]
    levels = coefs[0] + np.append(0, np.cumsum(slopes[:-1] * np.diff(knots)))
    # Assume future slope changes have the same frequency and magnitude as historical ones.
    drift = np.sqrt(np.sum(np.diff(slopes) ** 2) / span / 3)
    return (
        periods[-1],
        knots,
        *(
            param * y_scale
            for param in (levels, slopes, seasonal, np.sqrt(variance), drift)
        ),
    )


@dataclass(eq=False)
class TrendSeasonModel(Persistable):
    """Fitted models, one row per series in ``fits``. ``levels`` and ``slopes`` define the trend at the ``knots``."""

    fits: DataFrame
    interval_width: float

    def predict(self, panel: Panel) -> Panel:
        """Add ``trend``, ``seasonal``, their sum ``yhat``, and a prediction interval that widens with the horizon."""
        segment_expr = "int(greatest(array_position(sort_array(array_append(knots, period)), period) - 2, 0))"
        z_score = literal(NormalDist().inv_cdf((1 + self.interval_width) / 2))
        segmented = panel.rows.join(self.fits, "series").selectExpr(
            "*", f"{segment_expr} AS piece"
        )
        components = segmented.selectExpr(
            *quote_identifiers(panel.rows.columns),
            "levels[piece] + slopes[piece] * (period - knots[piece]) AS trend",
            "pattern[pmod(period, size(pattern))] AS seasonal",
            f"{z_score} * hypot(noise, drift * pow(greatest(period - last, 0), 1.5)) AS margin",
        )
        forecasts = components.selectExpr("*", "trend + seasonal AS yhat")
        with_intervals = forecasts.selectExpr(
            "*", "yhat - margin AS yhat_lower", "yhat + margin AS yhat_upper"
        )
        return panel.with_rows(with_intervals.drop("margin"))
