"""Linear regression with optional regularization, solved from covariances computed in a single pass."""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from foldwright.functions.sql import combine_balanced, literal
from foldwright.models.base import ExpressionModel, Learner
from foldwright.models.training_set import TrainingSet, build_shared_rows
from foldwright.operators.preprocessing import FEATURES_COLUMN
from foldwright.plans.row_blocks import Block, AggregationPass, single_pass

# Row count, column means and scatter matrix (centred cross-products). Columns are the features, then the label.
Moments = tuple[int, np.ndarray, np.ndarray]


@dataclass(frozen=True, eq=False)
class LinearModel(ExpressionModel):
    """Fitted linear model with one row of ``weights`` and one entry of ``intercepts`` per output."""

    weights: np.ndarray
    intercepts: np.ndarray

    def scores(self) -> list[str]:
        return [
            combine_balanced(
                "+",
                [
                    literal(intercept),
                    *(
                        f"{literal(w)} * {FEATURES_COLUMN}[{i}]"
                        for i, w in enumerate(row)
                        if w
                    ),
                ],
            )
            for row, intercept in zip(self.weights, self.intercepts)
        ]


def _block_moments(block: Block) -> Moments:
    values = np.column_stack([block.x, block.y])
    means = values.mean(axis=0)
    values -= means
    return len(values), means, values.T @ values


def _merge_moments(left: Moments, right: Moments) -> Moments:
    (n_left, left_means, left_scatter), (n_right, right_means, right_scatter) = (
        left,
        right,
    )
    n = n_left + n_right
    delta = right_means - left_means
    return (
        n,
        left_means + delta * (n_right / n),
        left_scatter + right_scatter + np.outer(delta, delta) * (n_left * n_right / n),
    )


def _moments(training_sets: Sequence[TrainingSet]) -> list[Moments]:
    """Compute sufficient statistics for least squares in one pass shared by all folds and hyperparameters."""
    aggregation = AggregationPass(_block_moments, _merge_moments)
    return training_sets[0].once(
        ("moments", *training_sets[1:]),
        lambda: single_pass(build_shared_rows(training_sets), aggregation),
    )


@dataclass(frozen=True)
class LinearRegression(Learner):
    """Ordinary least squares, using the minimum-norm solution if rank-deficient. The intercept is never penalized."""

    @classmethod
    def train_all(
        cls, learners: Sequence[LinearRegression], training_sets: Sequence[TrainingSet]
    ) -> list[list[LinearModel]]:
        return [
            [learner._from_moments(*moments) for learner in learners]
            for moments in _moments(training_sets)
        ]

    def _from_moments(
        self, n: int, means: np.ndarray, scatter: np.ndarray
    ) -> LinearModel:
        weights = self._solve(scatter[:-1, :-1] / n, scatter[:-1, -1] / n, n)
        return LinearModel(
            self.task, weights[None], np.array([means[-1] - means[:-1] @ weights])
        )

    def _solve(self, cov_xx: np.ndarray, cov_xy: np.ndarray, n_rows: int) -> np.ndarray:
        return np.linalg.lstsq(cov_xx, cov_xy, rcond=1e-13)[0]


@dataclass(frozen=True)
class Ridge(LinearRegression):
    """Minimizes the sum of squared errors plus ``alpha`` times the sum of squared weights."""

    alpha: float = 1.0

    def __post_init__(self) -> None:
        if not self.alpha >= 0:
            raise ValueError(f"alpha must not be negative, but is {self.alpha}")

    def _solve(self, cov_xx: np.ndarray, cov_xy: np.ndarray, n_rows: int) -> np.ndarray:
        return super()._solve(
            cov_xx + np.eye(len(cov_xx)) * self.alpha / n_rows, cov_xy, n_rows
        )


@dataclass(frozen=True)
class ElasticNet(LinearRegression):
    """Minimizes ``SSE / 2n + alpha * l1_ratio * |w|_1 + alpha * (1 - l1_ratio) / 2 * |w|^2``."""

    alpha: float = 1.0
    l1_ratio: float = 0.5
    max_iter: int = 10_000

    def __post_init__(self) -> None:
        if not (self.alpha >= 0 and 0 <= self.l1_ratio <= 1):
            raise ValueError(
                "alpha must not be negative and l1_ratio must lie in [0, 1]"
            )

    def _solve(self, cov_xx: np.ndarray, cov_xy: np.ndarray, n_rows: int) -> np.ndarray:
        """Run coordinate descent with covariance updates (Friedman, Hastie and Tibshirani, 2010)."""
        l1_penalty = self.alpha * self.l1_ratio
        hessian = cov_xx + np.eye(len(cov_xx)) * (self.alpha - l1_penalty)
        weights = np.zeros(len(cov_xx))
        for _ in range(self.max_iter):
            previous_weights = weights.copy()
            for j in np.flatnonzero(np.diag(hessian) > 0):
                residual_cov = (
                    cov_xy[j] - hessian[j] @ weights + hessian[j, j] * weights[j]
                )
                weights[j] = (
                    residual_cov - min(max(residual_cov, -l1_penalty), l1_penalty)
                ) / hessian[j, j]
            if (
                np.abs(weights - previous_weights).max()
                <= 1e-12 * np.abs(weights).max()
            ):
                return weights
        warnings.warn(
            f"Coordinate descent had not settled after {self.max_iter} sweeps",
            stacklevel=2,
        )
        return weights


@dataclass(frozen=True)
class Lasso(ElasticNet):
    """Minimizes ``SSE / 2n + alpha * |w|_1``. The L1 penalty shrinks the weights of weak features to exactly 0."""

    l1_ratio: float = 1.0
