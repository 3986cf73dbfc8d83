"""Support vector machines, solved in the primal so that each step is an aggregation over all rows.

The RBF kernel uses a Nystroem approximation with a few hundred landmark rows (Williams and Seeger, 2001) to avoid
the full kernel matrix. The hinge loss is smoothed by a decreasing amount to allow Newton steps (Chapelle, 2007).
"""

from __future__ import annotations

import warnings
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import functions as F

from foldwright.functions.vectors import reduce_precision, to_matrix
from foldwright.models.base import IterativeLearner, MatrixModel, require_positive
from foldwright.models.training_set import TrainingSet
from foldwright.operators.preprocessing import FEATURES_COLUMN
from foldwright.plans.row_blocks import Block, Fit, AggregationPass, mean_and_deviation

_STEP_LENGTHS = np.append(0.5 ** np.arange(24), 0.0)


@dataclass(frozen=True, eq=False)
class Basis:
    """Feature map that returns the raw features, or their RBF kernel values at ``landmarks``, plus an intercept column."""

    landmarks: np.ndarray | None = None
    gamma: float = 1.0

    def __call__(self, x: np.ndarray) -> np.ndarray:
        if self.landmarks is None:
            return np.column_stack([x, np.ones(len(x))])
        # Compute all squared distances in one matrix product; exp turns the zero padding into the intercept column.
        augmented_x = np.column_stack([x, (x * x).sum(axis=1), np.ones(len(x))])
        augmented_landmarks = np.column_stack(
            [
                -2 * self.landmarks,
                np.ones(len(self.landmarks)),
                (self.landmarks**2).sum(axis=1),
            ]
        )
        exponents = augmented_x @ np.pad(
            -self.gamma * augmented_landmarks.T, ((0, 0), (0, 1))
        )
        return np.exp(exponents, out=exponents)

    def penalty(self, n_features: int) -> np.ndarray:
        """Return the matrix ``P`` such that ``c' P c`` is the squared weight norm. The intercept is not penalized."""
        gram = (
            np.eye(n_features)
            if self.landmarks is None
            else self(self.landmarks)[:, :-1]
        )
        return np.pad(gram, (0, 1))


def _decision_values(
    basis: Basis, coefficients: np.ndarray, x: np.ndarray
) -> np.ndarray:
    return reduce_precision(basis(x)[:, :-1] @ coefficients[:-1]) + coefficients[-1]


@dataclass(frozen=True, eq=False)
class SupportVectorModel(MatrixModel):
    """Fitted SVM with one column of ``coefficients`` over the ``basis`` per output, and the final ``objective`` value."""

    basis: Basis
    coefficients: np.ndarray
    objective: float

    @property
    def gives_probabilities(self) -> bool:
        return False

    def predictor(self) -> Callable[[np.ndarray], np.ndarray]:
        return partial(_decision_values, self.basis, self.coefficients)


def _softplus(values: np.ndarray) -> np.ndarray:
    return np.maximum(values, 0) + np.log1p(np.exp(-np.minimum(np.abs(values), 40)))


@dataclass(frozen=True, eq=False)
class _HingeLoss:
    """Sum of ``max(0, violation)``: one-vs-rest hinge loss, or epsilon-insensitive loss for regression."""

    basis: Basis
    classes: list[int]
    epsilon: float

    def _violations(
        self, decision_values: np.ndarray, y: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return margin violations and their slopes with respect to the decision value, as ``[hinge, row, output]``."""
        if self.classes:
            slopes = np.where(y[:, None] == self.classes, -1.0, 1.0)[None]
            return 1 + slopes * decision_values, slopes
        slopes = np.array([1.0, -1.0])[:, None, None]
        return slopes * (decision_values - y[:, None]) - self.epsilon, slopes

    def derivatives(
        self, coefficients: np.ndarray, smoothing: float, block: Block
    ) -> tuple:
        """Return the exact loss, the estimated duality gap, and the gradients and Hessians of the smoothed loss."""
        design = self.basis(block.x)
        violations, slopes = self._violations(design @ coefficients, block.y)
        dual_weights = (1 + np.tanh(violations / (2 * smoothing))) / 2
        hessians = []
        for curvature in (dual_weights * (1 - dual_weights)).sum(axis=0).T:
            near_margin = curvature > 1e-9
            scaled = design[near_margin]
            scaled *= np.sqrt(curvature[near_margin] / smoothing)[:, None]
            hessians.append(scaled.T @ scaled)
        loss = np.maximum(violations, 0).sum()
        return (
            loss,
            loss - (dual_weights * violations).sum(),
            design.T @ (dual_weights * slopes).sum(axis=0),
            np.array(hessians),
        )

    def along(
        self,
        coefficients: np.ndarray,
        direction: np.ndarray,
        smoothing: float,
        block: Block,
    ) -> np.ndarray:
        """Evaluate the smoothed loss for a line search along ``direction``, indexed by ``[step length, output]``."""
        design = self.basis(block.x)
        violations, slopes = self._violations(design @ coefficients, block.y)
        delta = slopes * (design @ direction)
        losses = [
            _softplus((violations + step * delta) / smoothing).sum(axis=(0, 1))
            for step in _STEP_LENGTHS
        ]
        return smoothing * np.array(losses)


@dataclass(frozen=True)
class SupportVectorMachine(IterativeLearner):
    """Minimizes ``|w|^2 / 2`` plus ``C`` times the total hinge loss. The intercept is not penalized.

    Multiclass problems are fitted one-vs-rest. Regression ignores errors up to ``epsilon``. The
    ``rbf`` kernel is ``exp(-gamma * d**2)``; ``gamma="scale"`` uses ``1 / (n_features * feature variance)``.
    Training stops when the objective is estimated to be within relative tolerance ``tol`` of its minimum.
    """

    C: float = 1.0
    kernel: str = "rbf"
    gamma: float | str = "scale"
    epsilon: float = 0.1
    n_landmarks: int = 256
    tol: float = 1e-3
    max_iter: int = 100

    def __post_init__(self) -> None:
        require_positive(
            C=self.C,
            n_landmarks=self.n_landmarks,
            gamma=None if self.gamma == "scale" else self.gamma,
        )
        if self.kernel not in ("rbf", "linear"):
            raise ValueError(
                f"The kernel must be 'rbf' or 'linear', not {self.kernel!r}"
            )

    def summary_size(self, data: TrainingSet) -> int:
        return (
            max(data.n_classes, 1)
            * (1 + (data.n_features if self.kernel == "linear" else self.n_landmarks))
            ** 2
        )

    def fit(self, data: TrainingSet) -> Fit[SupportVectorModel]:
        data.require_two_classes()
        classes = [1] if data.n_classes == 2 else list(range(data.n_classes))
        label_mean, label_std = (
            (0.0, 1.0)
            if classes
            else (yield from mean_and_deviation(lambda block: block.y))
        )
        basis = (
            Basis()
            if self.kernel == "linear"
            else (yield from self._radial_basis(data))
        )
        penalty = basis.penalty(data.n_features)
        initial_coefficients = np.zeros((len(penalty), max(len(classes), 1)))
        initial_coefficients[-1] = label_mean
        loss = _HingeLoss(basis, classes, self.epsilon)
        coefficients, objective = yield from self._minimize(
            loss, penalty, initial_coefficients, smoothing=label_std / 2
        )
        if data.n_classes == 2:
            coefficients = np.hstack([-coefficients, coefficients])
        return SupportVectorModel(self.task, basis, coefficients, objective)

    def _radial_basis(self, data: TrainingSet) -> Fit[Basis]:
        def sample_landmarks() -> np.ndarray:
            sample_df = (
                data.sample(2 * self.n_landmarks + 32, self.seed)
                .orderBy(F.xxhash64("id"))
                .limit(self.n_landmarks)
            )
            return np.unique(to_matrix(sample_df.toArrow()[FEATURES_COLUMN]), axis=0)

        landmarks = data.once(
            ("landmarks", self.n_landmarks, self.seed), sample_landmarks
        )
        if self.gamma != "scale":
            return Basis(landmarks, self.gamma)
        _, feature_std = yield from mean_and_deviation(lambda block: block.x)
        return Basis(landmarks, 1 / (data.n_features * feature_std**2))

    def _minimize(
        self,
        loss: _HingeLoss,
        penalty: np.ndarray,
        coefficients: np.ndarray,
        smoothing: float,
    ) -> Fit[tuple[np.ndarray, float]]:
        def compute_penalties(candidate: np.ndarray) -> np.ndarray:
            return (candidate * (penalty @ candidate)).sum(axis=-2) / 2

        for remaining_steps in range(self.max_iter, -1, -1):
            hinge_loss, duality_gap, loss_gradient, loss_hessians = (
                yield AggregationPass(
                    partial(loss.derivatives, coefficients, smoothing)
                )
            )
            objective = compute_penalties(coefficients).sum() + self.C * hinge_loss
            duality_gap = self.C * duality_gap
            gradient = penalty @ coefficients + self.C * loss_gradient
            hessians = penalty + self.C * loss_hessians
            hessians += np.eye(len(penalty)) * (1e-12 * hessians + 1e-6)
            direction = -np.linalg.solve(hessians, gradient.T[:, :, None])[:, :, 0].T
            expected_decrease = -(gradient * direction).sum()
            if duality_gap + expected_decrease <= self.tol * max(objective, 1e-6):
                break
            if not remaining_steps:
                warnings.warn(
                    f"The support vector machine had not converged in {self.max_iter} steps",
                    stacklevel=2,
                )
                break
            losses = yield AggregationPass(
                partial(loss.along, coefficients, direction, smoothing)
            )
            objectives = (
                compute_penalties(
                    coefficients + _STEP_LENGTHS[:, None, None] * direction
                )
                + self.C * losses
            )
            coefficients = (
                coefficients + _STEP_LENGTHS[objectives.argmin(axis=0)] * direction
            )
            if expected_decrease < duality_gap:
                smoothing /= 3
        return coefficients, float(objective)
