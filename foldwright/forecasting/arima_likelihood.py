"""Exact ARIMA likelihood via the Kalman filter (Harvey, 1989), vectorized over a batch of series in one task.

The first axis of every array indexes the series, which are processed independently. NaN marks a missing
observation, and ``skips[series, time]`` counts additional missing periods immediately before that time step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_DIFFUSE_PRIOR_VARIANCE = 1e8
_FINITE_DIFFERENCE_STEP = 1e-4
_MAX_ITERATIONS = 40
_DOUBLING_ITERATIONS = 22


def _stable_polynomial(free: np.ndarray, spacing: int) -> np.ndarray:
    """Map unconstrained parameters to a lag polynomial with all roots outside the unit circle.

    The parameters are first transformed to partial autocorrelations.
    """
    coefs = free[:, :0]
    for pacf in (np.tanh(free) * (1 - 1e-5)).T[:, :, None]:
        coefs = np.hstack([coefs - pacf * coefs[:, ::-1], -pacf])
    polynomial = np.zeros((len(free), free.shape[1] * spacing + 1))
    polynomial[:, 0], polynomial[:, spacing::spacing] = 1, coefs
    return polynomial


def _to_toeplitz_matrix(polynomials: np.ndarray, size: int) -> np.ndarray:
    """Convert lag polynomials to lower triangular Toeplitz matrices that apply them to ``size`` consecutive values."""
    return sum(
        coefs[:, None, None] * np.eye(size, k=-lag)
        for lag, coefs in enumerate(polynomials.T)
    )


def _propagate_state(
    weights: np.ndarray,
    noise_cov: np.ndarray,
    state: np.ndarray,
    cov: np.ndarray,
    periods: int,
) -> tuple:
    """Propagate one series' state and covariance across ``periods`` missing periods by repeated squaring."""
    transition = np.vstack([np.eye(len(weights))[1:], weights])
    for bit in range(int(periods).bit_length()):
        if periods >> bit & 1:
            state = transition @ state
            cov = transition @ cov @ transition.T + noise_cov
        noise_cov = transition @ noise_cov @ transition.T + noise_cov
        transition = transition @ transition
    return state, cov


@dataclass(frozen=True)
class ArimaLikelihood:
    """Likelihood of an ARIMA model with the given orders. The first ``skip`` observations of a series are burn-in."""

    order: tuple[int, int, int]
    seasonal_order: tuple[int, int, int, int]
    skip: int = 0

    @property
    def _sizes(self) -> list[int]:
        return [
            self.order[0],
            self.seasonal_order[0],
            self.order[2],
            self.seasonal_order[2],
        ]

    @property
    def season(self) -> int:
        """The number of periods in a season, or 1 for a non-seasonal model."""
        return max(self.seasonal_order[3], 1)

    @property
    def n_coefficients(self) -> int:
        """The number of autoregressive and moving-average coefficients."""
        return sum(self._sizes)

    def lag_weights(self, free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the AR and MA coefficients by lag, after multiplying the seasonal and non-seasonal polynomials."""
        parts = np.split(free, np.cumsum(self._sizes)[:-1], axis=1)
        ar, seasonal_ar, ma, seasonal_ma = map(
            _stable_polynomial, parts, [1, self.season] * 2
        )
        ar = np.array([*map(np.convolve, ar, seasonal_ar)])
        ma = np.array([*map(np.convolve, ma, seasonal_ma)])
        return -ar[:, 1:], ma[:, 1:]

    def _state_space(
        self, ar: np.ndarray, ma: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the last row of the transition matrix, the process noise covariance and the initial covariance.

        The state vector holds the current value and its forecasts (Gomez and Maravall, 1994).
        """
        diff_polynomial = np.ones(1)
        for lag in [1] * self.order[1] + [self.seasonal_order[3]] * self.seasonal_order[
            1
        ]:
            diff_polynomial = np.convolve(
                diff_polynomial, np.r_[1, np.zeros(lag - 1), -1]
            )
        n_diffuse = len(diff_polynomial) - 1
        size = max(ar.shape[1] + n_diffuse, ma.shape[1] + 1)
        ar_matrix, ma_matrix = (
            _to_toeplitz_matrix(np.column_stack([np.ones(len(ar)), coefs]), size + 1)
            for coefs in (-ar, ma)
        )
        diff_matrix = _to_toeplitz_matrix(diff_polynomial[None], size + 1)

        # The differenced series is stationary, so its covariance can be computed with the doubling algorithm.
        impulse = np.linalg.solve(ar_matrix, ma_matrix[:, :, :1])[:, :size]
        transition = np.tile(np.eye(size, k=1), (len(ar), 1, 1))
        transition[:, -1], cov = -ar_matrix[:, -1, :-1], impulse @ impulse.mT
        for _ in range(_DOUBLING_ITERATIONS):
            cov = cov + transition @ cov @ transition.mT
            transition = transition @ transition

        integration = np.linalg.inv(diff_matrix[0, :size, :size])
        impulse = integration @ impulse
        diffuse_cov = _DIFFUSE_PRIOR_VARIANCE * np.diag(np.arange(size) < n_diffuse)
        weights = -(ar_matrix @ diff_matrix)[:, -1, :-1]
        return (
            weights,
            impulse @ impulse.mT,
            integration @ (cov + diffuse_cov) @ integration.T,
        )

    def one_step(
        self,
        ar: np.ndarray,
        ma: np.ndarray,
        values: np.ndarray,
        skips: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one-step-ahead predictions of ``values[series, time, column]`` and their relative error variances."""
        # Move the series to the last axis so that every operation in the loop runs over one long vector.
        arrays = (*self._state_space(ar, ma), values)
        weights, noise_cov, cov, values = (
            np.moveaxis(arr, 0, -1).copy() for arr in arrays
        )

        def apply_transition(matrix: np.ndarray) -> np.ndarray:
            return np.concatenate(
                [matrix[1:], np.einsum("is,ijs->js", weights, matrix)[None]]
            )

        is_differenced = self.order[1] + self.seasonal_order[1] > 0
        state = np.tile(values[0] * is_differenced, (len(weights), 1, 1))
        predictions = np.empty_like(values)
        variances = np.empty_like(values[:, 0])
        gap_times = set() if skips is None else set(np.flatnonzero(skips.any(axis=0)))
        for time, (is_observed, observation) in enumerate(
            zip(~np.isnan(values[:, 0]), np.nan_to_num(values))
        ):
            for i in np.flatnonzero(skips[:, time]) if time in gap_times else ():
                series_arrays = (
                    arr[..., i] for arr in (weights, noise_cov, state, cov)
                )
                state[..., i], cov[..., i] = _propagate_state(
                    *series_arrays, skips[i, time]
                )
            predictions[time], variances[time] = state[0], cov[0, 0]
            # Multiply column by row, not row by row, or rounding errors make the covariance increasingly asymmetric.
            gain = (cov[:, 0] * (is_observed / variances[time]))[:, None]
            state = apply_transition(state + gain * (observation - state[0]))
            cov -= gain * cov[0]
            cov = apply_transition(apply_transition(cov).swapaxes(0, 1))
            cov += noise_cov
        return np.moveaxis(predictions, -1, 0), variances.T

    def evaluate(
        self, free: np.ndarray, values: np.ndarray, skips: np.ndarray | None = None
    ) -> dict[str, np.ndarray]:
        """Evaluate the fit at the unconstrained parameters ``free``.

        Column 0 of ``values`` is the target and the rest are regressors. The regression coefficients (``effects``)
        and the innovation ``variance`` have closed-form estimates. Maximizing the likelihood is equivalent to
        minimizing the sum of squared ``residuals``.
        """
        predictions, variances = self.one_step(*self.lag_weights(free), values, skips)
        observed = ~np.isnan(values[:, :, 0])
        # Exclude the diffuse initialization steps. Later high-variance predictions follow a long gap and count in full.
        diffuse = observed & (variances >= _DIFFUSE_PRIOR_VARIANCE / 1e3)
        n_diffuse = self.order[1] + self.seasonal_order[1] * self.season
        used = (
            observed
            & (observed.cumsum(axis=1) > self.skip)
            & ~(diffuse & (diffuse.cumsum(axis=1) <= n_diffuse))
        )
        n_used = used.sum(axis=1)
        variances = np.where(used, variances, 1.0)
        errors = (
            np.where(used[:, :, None], values - predictions, 0.0)
            / np.sqrt(variances)[:, :, None]
        )
        y, x = errors[:, :, :1], errors[:, :, 1:]
        gram = x.mT @ x
        effects = np.linalg.solve(
            gram + np.eye(x.shape[2]) * (1e-10 * gram + 1e-10), x.mT @ y
        )
        gls_residuals = (y - x @ effects)[:, :, 0]
        count = np.maximum(n_used, 1)
        residuals = (
            gls_residuals * np.exp(np.log(variances).sum(axis=1) / (2 * count))[:, None]
        )
        return {
            "residuals": residuals,
            "effects": effects[:, :, 0],
            "n_used": n_used,
            "variance": (gls_residuals**2).sum(axis=1) / count,
            "log_likelihood": -n_used
            / 2
            * (np.log(2 * np.pi * (residuals**2).sum(axis=1) / count + 1e-30) + 1),
        }

    def maximize(self, values: np.ndarray, skips: np.ndarray) -> np.ndarray:
        """Return the unconstrained parameters that maximize the likelihood, using Levenberg-Marquardt.

        The parameters stay at 0 for any series whose fit cannot be improved.
        """
        k = self.n_coefficients
        params, gradient, hessian = (
            np.zeros((len(values), *shape)) for shape in [(k,), (k, 1), (k, k)]
        )
        loss = np.full(len(values), np.inf)
        damping = np.full(len(values), 0.1)
        active = np.arange(len(values) if k else 0)
        for _ in range(_MAX_ITERATIONS):
            if not len(active):
                break
            step = np.linalg.solve(
                hessian[active] + damping[active, None, None] * np.eye(k),
                gradient[active],
            )
            trial = params[active] - step[:, :, 0].clip(-1, 1)
            perturbed_params = (
                trial[:, None] + _FINITE_DIFFERENCE_STEP * np.eye(k + 1, k, -1)
            ).reshape(-1, k)
            repeated_inputs = (
                arr[active].repeat(k + 1, axis=0) for arr in (values, skips)
            )
            residuals = self.evaluate(perturbed_params, *repeated_inputs)["residuals"]
            base, perturbed = np.split(
                residuals.reshape(len(active), k + 1, -1), [1], axis=1
            )
            trial_loss = (base**2).sum(axis=(1, 2))

            accepted = (trial_loss > 0) & (trial_loss < loss[active])
            unconverged = (trial_loss > 0) & (
                np.abs(loss[active] - trial_loss) > 1e-6 * trial_loss
            )
            jacobian = (perturbed - base)[accepted] / _FINITE_DIFFERENCE_STEP
            scale = trial_loss[accepted, None, None]
            improved = active[accepted]
            params[improved], loss[improved] = trial[accepted], trial_loss[accepted]
            gradient[improved], hessian[improved] = (
                jacobian @ base[accepted].mT / scale,
                jacobian @ jacobian.mT / scale,
            )
            damping[active] *= np.where(accepted, 0.2, 10)
            active = active[unconverged]
        return params
