"""Gaussian naive Bayes, fitted with a single grouped aggregation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import functions as F

from foldwright.functions.columns import explode_vector
from foldwright.functions.sql import combine_balanced, literal
from foldwright.models.base import ExpressionModel, Learner, require_positive
from foldwright.models.training_set import TrainingSet
from foldwright.operators.preprocessing import FEATURES_COLUMN
from foldwright.plans.concurrency import map_concurrently


@dataclass(frozen=True, eq=False)
class NaiveBayesModel(ExpressionModel):
    """Fitted model holding the class priors and the per-class mean and variance of each feature."""

    priors: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def scores(self) -> list[str]:
        def build_log_joint_expr(
            prior: float, means: np.ndarray, variances: np.ndarray
        ) -> str:
            constant = np.log(prior) - np.log(variances).sum() / 2 if prior else -np.inf
            terms = [
                f"{literal(-0.5 / variance)} * pow({FEATURES_COLUMN}[{index}] - {literal(mean)}, 2)"
                for index, (mean, variance) in enumerate(zip(means, variances))
            ]
            return combine_balanced("+", [literal(constant), *terms])

        return list(map(build_log_joint_expr, self.priors, self.means, self.variances))


def _class_moments(data: TrainingSet) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the class priors, and the means and variances indexed by ``[class, feature]``."""
    exploded_df = explode_vector(data.frame, FEATURES_COLUMN, "int(label) AS label")
    means, variances = np.zeros((2, data.n_classes, data.n_features))
    for row in (
        exploded_df.groupBy("label", "place")
        .agg(F.avg("value"), F.var_pop("value"))
        .collect()
    ):
        means[row.label, row.place], variances[row.label, row.place] = row[2:]
    return np.array(data.class_sizes) / data.n_rows, means, variances


@dataclass(frozen=True)
class NaiveBayes(Learner):
    """Gaussian naive Bayes. Adds ``var_smoothing`` times the largest overall feature variance to every variance."""

    var_smoothing: float = 1e-9

    def __post_init__(self) -> None:
        require_positive(var_smoothing=self.var_smoothing)

    @classmethod
    def train_all(
        cls, learners: Sequence[NaiveBayes], training_sets: Sequence[TrainingSet]
    ) -> list[list[NaiveBayesModel]]:
        moments_per_set = map_concurrently(
            training_sets[0].spark, _class_moments, training_sets
        )
        return [
            [learner._smoothed(*moments) for learner in learners]
            for moments in moments_per_set
        ]

    def _smoothed(
        self, priors: np.ndarray, means: np.ndarray, variances: np.ndarray
    ) -> NaiveBayesModel:
        total_variances = priors @ (variances + (means - priors @ means) ** 2)
        return NaiveBayesModel(
            self.task,
            priors,
            means,
            variances + self.var_smoothing * (total_variances.max() or 1.0),
        )
