"""Binary and multinomial logistic regression."""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml import classification

from foldwright.functions.sql import literal
from foldwright.models.base import IterativeLearner, require_positive
from foldwright.models.linear import LinearModel
from foldwright.models.training_set import TrainingSet
from foldwright.plans.concurrency import map_concurrently
from foldwright.plans.row_blocks import Block, Fit, AggregationPass

MAX_NEWTON_COEFFICIENTS = 512


def _derivatives(
    means: np.ndarray, class_weights: np.ndarray, coefficients: np.ndarray, block: Block
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the total weighted log loss, its gradient and its Hessian. In the binary case, class 0 has logit 0."""
    sample_weights = class_weights.take(block.y.astype(np.intp))
    design = np.column_stack([block.x - means, np.ones(len(block.y))])
    n_outputs, n_columns = coefficients.shape
    scores = np.pad(coefficients @ design.T, ((int(n_outputs == 1), 0), (0, 0)))
    scores -= scores.max(axis=0)
    scores -= np.log(np.exp(scores).sum(axis=0))
    one_hot = block.y == np.arange(len(scores))[:, None]
    probabilities = np.exp(scores[-n_outputs:])

    hessian = np.empty((n_outputs, n_columns, n_outputs, n_columns))
    for i, j in combinations_with_replacement(range(n_outputs), 2):
        scaled = (
            design
            * np.sqrt(
                sample_weights * probabilities[i] * np.abs((i == j) - probabilities[j])
            )[:, None]
        )
        hessian[i, :, j] = hessian[j, :, i] = (1 if i == j else -1) * (
            scaled.T @ scaled
        )
    gradient = (probabilities - one_hot[-n_outputs:]) * sample_weights @ design
    return (
        -(scores * sample_weights)[one_hot].sum(),
        gradient,
        hessian.reshape(coefficients.size, -1),
    )


def _n_outputs(data: TrainingSet) -> int:
    return 1 if data.n_classes == 2 else data.n_classes


@dataclass(frozen=True)
class LogisticRegression(IterativeLearner):
    """Minimizes ``C`` times the total log loss plus ``|w|^2 / 2``; multinomial for more than two classes.

    Newton's method converges in about eight passes regardless of feature scaling, whereas L-BFGS needs hundreds on
    date parts or term weights. The Hessian grows quadratically with the number of coefficients, so training falls
    back to Spark ML's L-BFGS above ``MAX_NEWTON_COEFFICIENTS``.

    ``class_weight`` scales each row's loss. Pass a mapping from class to weight (unlisted classes default to 1), or
    ``"balanced"`` to give every class the same total weight.
    """

    C: float = 1.0
    max_iter: int = 1_000
    tol: float = 1e-10
    class_weight: str | Mapping[object, float] | None = None

    def __post_init__(self) -> None:
        require_positive(C=self.C, max_iter=self.max_iter)
        if isinstance(self.class_weight, Mapping):
            require_positive(class_weight=min(self.class_weight.values(), default=1))
        elif self.class_weight not in (None, "balanced"):
            raise ValueError(
                f"class_weight must be 'balanced' or a mapping, not {self.class_weight!r}"
            )

    def _class_weights(self, data: TrainingSet) -> np.ndarray:
        if self.class_weight == "balanced":
            return (
                data.n_rows
                / np.count_nonzero(data.class_sizes)
                / np.maximum(data.class_sizes, 1)
            )
        # Compare classes as strings, because the keys of a saved mapping are deserialized as strings.
        weight_by_class = {
            str(name): weight for name, weight in (self.class_weight or {}).items()
        }
        classes = list(map(str, data.source.classes))
        if unknown := set(weight_by_class) - set(classes):
            raise ValueError(
                f"class_weight names {sorted(unknown)}, which are no classes of the target"
            )
        return np.array([weight_by_class.get(name, 1) for name in classes], float)

    @classmethod
    def train_all(
        cls,
        learners: Sequence[LogisticRegression],
        training_sets: Sequence[TrainingSet],
    ) -> list[list[LinearModel]]:
        for data in training_sets:
            data.require_two_classes()
        if (
            max(map(learners[0].summary_size, training_sets))
            <= MAX_NEWTON_COEFFICIENTS**2
        ):
            return super().train_all(learners, training_sets)
        return map_concurrently(
            training_sets[0].spark,
            lambda data: [learner._by_lbfgs(data) for learner in learners],
            training_sets,
        )

    def summary_size(self, data: TrainingSet) -> int:
        return (_n_outputs(data) * (data.n_features + 1)) ** 2

    def fit(self, data: TrainingSet) -> Fit[LinearModel]:
        means = (yield AggregationPass(lambda block: block.x.sum(axis=0))) / data.n_rows
        penalty = np.tile(
            np.append(np.full(data.n_features, 1 / self.C), 0.0), (_n_outputs(data), 1)
        )
        class_weights = self._class_weights(data)
        log_counts = np.log(np.maximum(data.class_sizes * class_weights, 1e-9))
        coefficients = np.zeros_like(penalty)
        step = np.zeros_like(penalty)
        best_objective = np.inf
        coefficients[:, -1] = (log_counts - log_counts[0])[-len(coefficients) :]

        for _ in range(self.max_iter):
            loss, gradient, hessian = yield AggregationPass(
                partial(_derivatives, means, class_weights, coefficients + step)
            )
            objective = loss + (penalty * (coefficients + step) ** 2).sum() / 2
            if not np.isfinite(hessian).all():
                raise ValueError("The features are too large to fit; scale them")
            if objective > best_objective:
                step /= 2
                continue
            coefficients = coefficients + step
            best_objective = objective
            gradient = gradient + penalty * coefficients
            hessian = hessian + np.diag(
                penalty.ravel() + 1e-12 * (np.diag(hessian) + 1)
            )
            step = -np.linalg.solve(hessian, gradient.ravel()).reshape(
                coefficients.shape
            )
            if -(gradient * step).sum() <= self.tol * objective:
                coefficients = coefficients + step
                break
        else:
            warnings.warn(
                f"Logistic regression had not converged in {self.max_iter} steps",
                stacklevel=2,
            )
        return self._model(
            coefficients[:, :-1], coefficients[:, -1] - coefficients[:, :-1] @ means
        )

    def _by_lbfgs(self, data: TrainingSet) -> LinearModel:
        class_weights = self._class_weights(data)
        reg_param = float(1 / (self.C * (class_weights @ data.class_sizes)))
        spark_model = classification.LogisticRegression(
            regParam=reg_param,
            standardization=False,
            maxIter=self.max_iter,
            tol=self.tol,
            weightCol="weight",
        ).fit(
            data.vectors().selectExpr(
                "*", f"{literal(class_weights)}[int(label)] AS weight"
            )
        )
        return self._model(
            spark_model.coefficientMatrix.toArray(),
            spark_model.interceptVector.toArray(),
        )

    def _model(self, weights: np.ndarray, intercepts: np.ndarray) -> LinearModel:
        if len(weights) == 1:
            weights = np.vstack([np.zeros_like(weights), weights])
            intercepts = np.append(0.0, intercepts)
        return LinearModel(self.task, weights, intercepts)
