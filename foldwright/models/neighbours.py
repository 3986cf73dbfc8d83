"""K-nearest neighbours classification and regression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from foldwright.functions.sql import array
from foldwright.models.base import (
    OUTPUTS_COLUMN,
    FittedModel,
    Learner,
    require_positive,
)
from foldwright.models.training_set import TrainingSet
from foldwright.operators.neighbours import NeighbourIndex
from foldwright.plans.concurrency import map_concurrently


@dataclass(frozen=True, eq=False)
class NearestNeighboursModel(FittedModel):
    """Fitted k-NN model whose training rows stay distributed. Scoring also adds a ``neighbours`` column."""

    index: NeighbourIndex
    n_neighbors: int
    n_classes: int
    by_distance: bool = False

    def _output(self) -> str:
        weight_expr = "1D"
        if self.by_distance:
            sq_distance = "_near.squared_distance"
            weight_expr = f"if(neighbours[0].squared_distance = 0, double({sq_distance} = 0), 1 / sqrt({sq_distance}))"

        def build_weighted_sum(value_expr: str) -> str:
            top_k_expr = f"slice(neighbours, 1, {self.n_neighbors})"
            return f"aggregate({top_k_expr}, 0D, (_sum, _near) -> _sum + {weight_expr} * {value_expr})"

        if not self.n_classes:
            return f"array({build_weighted_sum('_near.label')} / {build_weighted_sum('1')})"
        votes_expr = build_weighted_sum("double(_near.label = _class)")
        return f"transform(sequence(0, {self.n_classes - 1}), _class -> {votes_expr} / {build_weighted_sum('1')})"

    @classmethod
    def with_outputs(
        cls, models: Sequence[NearestNeighboursModel], df: DataFrame
    ) -> DataFrame:
        """Add each model's outputs. The models must come from one ``train_all`` call so that they share an index."""
        neighbours_df = models[0].index.with_neighbours(df)
        return neighbours_df.selectExpr(
            "*", f"{array(model._output() for model in models)} AS {OUTPUTS_COLUMN}"
        )


@dataclass(frozen=True)
class NearestNeighbours(Learner):
    """Exact k-NN: predicts the vote or mean of the ``n_neighbors`` nearest rows. Distance ties go to the smaller key.

    ``weights="distance"`` uses inverse distance weighting; if any neighbours are at distance 0, only those are used.
    """

    n_neighbors: int = 5
    weights: str = "uniform"

    def __post_init__(self) -> None:
        require_positive(n_neighbors=self.n_neighbors)
        if self.weights not in ("uniform", "distance"):
            raise ValueError(
                f"weights must be 'uniform' or 'distance', not {self.weights!r}"
            )

    @classmethod
    def train_all(
        cls, learners: Sequence[NearestNeighbours], training_sets: Sequence[TrainingSet]
    ) -> list[list[NearestNeighboursModel]]:
        """Build one index per training set for the largest ``n_neighbors``, so smaller values reuse the same search."""

        def train(data: TrainingSet) -> list[NearestNeighboursModel]:
            index = NeighbourIndex.build(
                data.frame,
                data.n_rows,
                max(learner.n_neighbors for learner in learners),
            )
            return [
                NearestNeighboursModel(
                    learner.task,
                    index,
                    learner.n_neighbors,
                    data.n_classes,
                    learner.weights == "distance",
                )
                for learner in learners
            ]

        return map_concurrently(training_sets[0].spark, train, training_sets)
