"""Base classes for learners and fitted models."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import product
from typing import ClassVar

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.functions.sql import array, let
from foldwright.functions.vectors import to_list_array, to_matrix
from foldwright.models.training_set import TrainingSet, build_shared_rows
from foldwright.operators.preprocessing import FEATURES_COLUMN
from foldwright.operators.sampling import DEFAULT_SEED
from foldwright.operators.target import CLASSIFICATION
from foldwright.plans.row_blocks import Fit, SharedRows, run_fits

OUTPUTS_COLUMN = "_outputs"

_NUMBERS_PER_PASS = 2_000_000


@dataclass(frozen=True)
class Learner(ABC):
    """A learning algorithm and its hyperparameters."""

    # Models that grow with the training data are scored and released one fold at a time to limit memory use.
    has_large_models: ClassVar[bool] = False

    task: str
    seed: int = DEFAULT_SEED

    def train(self, data: TrainingSet) -> FittedModel:
        """Fit one model."""
        [[model]] = self.train_all([self], [data])
        return model

    @classmethod
    @abstractmethod
    def train_all(
        cls, learners: Sequence[Learner], datasets: Sequence[TrainingSet]
    ) -> list[list[FittedModel]]:
        """Fit each learner on each dataset, sharing work where possible. Results are indexed ``[dataset][learner]``."""

    @classmethod
    def held_out_outputs(
        cls, learners: Sequence[Learner], data: TrainingSet, held_out: DataFrame
    ) -> DataFrame:
        """Fit temporary models on ``data`` and return their ``outputs_by_setting`` for ``held_out``."""
        [models] = cls.train_all(learners, [data])
        return outputs_by_setting(models, held_out)


@dataclass(frozen=True)
class IterativeLearner(Learner):
    """A learner trained by repeated aggregation passes, which are shared across folds and hyperparameter settings."""

    needs_mixed_rows: ClassVar[bool] = False

    @abstractmethod
    def fit(self, data: TrainingSet) -> Fit[FittedModel]:
        """Define the aggregation passes that fit one model."""

    @abstractmethod
    def summary_size(self, data: TrainingSet) -> int:
        """Estimate the maximum number of values a pass returns, which limits how many fits can share it."""

    def shared_rows(self, datasets: Sequence[TrainingSet]) -> SharedRows:
        """Return the rows of ``datasets`` in the format read by the aggregation passes."""
        return build_shared_rows(datasets, self.needs_mixed_rows)

    @classmethod
    def train_all(
        cls, learners: Sequence[IterativeLearner], datasets: Sequence[TrainingSet]
    ) -> list[list[FittedModel]]:
        batches, remaining_capacity = [], 0
        for learner, data in product(learners, datasets):
            if learner.summary_size(data) > remaining_capacity:
                batches.append([])
                remaining_capacity = _NUMBERS_PER_PASS
            batches[-1].append((data, learner))
            remaining_capacity -= learner.summary_size(data)

        models = []
        for batch in batches:
            batch_datasets = list(dict.fromkeys(data for data, _ in batch))
            fits = [
                (batch_datasets.index(data), learner.fit(data))
                for data, learner in batch
            ]
            total_size = sum(learner.summary_size(data) for data, learner in batch)
            models += run_fits(
                learners[0].shared_rows(batch_datasets), fits, summary_size=total_size
            )
        return [models[index :: len(datasets)] for index in range(len(datasets))]


def require_positive(**settings: float | None) -> None:
    """Raise ``ValueError`` unless every setting is positive or ``None``."""
    for name, value in settings.items():
        if value is not None and not value > 0:
            raise ValueError(f"{name} must be positive, not {value}")


@dataclass(frozen=True, eq=False)
class FittedModel(ABC):
    """Maps a feature vector to an *output*: one score per class, or a single regression prediction."""

    task: str

    @property
    def gives_probabilities(self) -> bool:
        """Whether the output holds class probabilities."""
        return self.task == CLASSIFICATION

    @classmethod
    @abstractmethod
    def with_outputs(cls, models: Sequence[FittedModel], df: DataFrame) -> DataFrame:
        """Add ``OUTPUTS_COLUMN`` with the output of each model of this type, in a single pass over ``df``."""


def outputs_by_setting(models: Sequence[FittedModel], df: DataFrame) -> DataFrame:
    """Return ``(label, setting, output)`` for each row and model, where ``setting`` is the index into ``models``."""
    return (
        models[0]
        .with_outputs(models, df)
        .selectExpr("label", f"posexplode_outer({OUTPUTS_COLUMN}) AS (setting, output)")
    )


def prediction_from(output: str, task: str) -> str:
    """Return SQL for the regression prediction or the index of the highest-scoring class (the first on ties)."""
    return (
        f"double(array_position({output}, array_max({output})) - 1)"
        if task == CLASSIFICATION
        else f"{output}[0]"
    )


@dataclass(frozen=True, eq=False)
class ExpressionModel(FittedModel):
    """A model evaluated as SQL expressions using Spark code generation."""

    @abstractmethod
    def scores(self) -> list[str]:
        """Return SQL for the regression prediction or for each class's logit (unnormalized log probability)."""

    @classmethod
    def with_outputs(
        cls, models: Sequence[ExpressionModel], df: DataFrame
    ) -> DataFrame:
        scored = df.selectExpr(
            "*",
            f"{array(array(model.scores()) for model in models)} AS {OUTPUTS_COLUMN}",
        )
        if models[0].task != CLASSIFICATION:
            return scored
        exps = let(
            "_top",
            "array_max(_scores)",
            "transform(_scores, _score -> exp(_score - _top))",
        )
        probs = let(
            "_sum",
            "aggregate(_odds, 0D, (_a, _b) -> _a + _b)",
            "transform(_odds, _odd -> _odd / _sum)",
        )
        # Reference the scores twice to keep them in a separate codegen projection; SQL lambdas are interpreted.
        softmax = f"if(size({OUTPUTS_COLUMN}) > 0, transform({OUTPUTS_COLUMN}, _scores -> {let('_odds', exps, probs)}), NULL)"
        return scored.withColumn(OUTPUTS_COLUMN, F.expr(softmax))


@dataclass(frozen=True, eq=False)
class MatrixModel(FittedModel):
    """A model too large for Spark code generation, evaluated with NumPy on Arrow batches."""

    @abstractmethod
    def predictor(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a serializable function that maps a feature matrix to an output matrix on the executors."""

    @classmethod
    def with_outputs(cls, models: Sequence[MatrixModel], df: DataFrame) -> DataFrame:
        predictors = [model.predictor() for model in models]

        @F.arrow_udf("array<array<double>>")
        def model_outputs(features):
            x = to_matrix(features)
            return to_list_array(
                np.stack([predict(x) for predict in predictors], axis=1)
            )

        return df.withColumn(OUTPUTS_COLUMN, model_outputs(FEATURES_COLUMN))
