"""Decision trees, random forests and extremely randomized trees.

A lower depth limit or a higher ``min_samples_split`` gives a pruned version of the same tree, and a smaller
forest is a prefix of a larger one. One fit at the largest size therefore covers a search over these hyperparameters.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import DataFrame

from foldwright.functions.sql import literal
from foldwright.models.base import FittedModel, Learner, require_positive
from foldwright.models.training_set import TrainingSet
from foldwright.models.trees.growth import ForestGrower
from foldwright.models.trees.splits import DEFAULT_BINS, Binning, SplitRule, check_bins
from foldwright.models.trees.spread import (
    ForestSize,
    grow_forests,
    grow_and_score_forests,
)
from foldwright.plans.concurrency import map_concurrently

_FEATURE_RULES = {"sqrt": math.sqrt, "log2": math.log2}
_NO_DEPTH_LIMIT = 1 << 30


@dataclass(frozen=True)
class RandomForest(Learner):
    """An averaged ensemble of trees grown on bootstrap samples, using a random feature subset for each split.

    ``max_features`` is ``sqrt``, ``log2``, a count, a fraction or None for all features; ``auto`` means ``sqrt`` for
    classification and all features for regression. Without ``max_depth`` or a minimum node size, tree size grows with
    the row count, so a large forest is kept as a distributed table. If ``max_model_bytes`` is set, training raises
    ``ValueError`` when the trees exceed it; hyperparameters are never adjusted to meet the limit.
    """

    has_large_models: ClassVar[bool] = True
    random_cuts: ClassVar[bool] = False

    n_estimators: int = 100
    max_depth: int | None = None
    min_samples_split: int = 2
    min_samples_leaf: int = 1
    max_features: str | float | None = "auto"
    bootstrap: bool = True
    max_bins: int = DEFAULT_BINS
    max_model_bytes: int | None = None

    def __post_init__(self) -> None:
        require_positive(n_estimators=self.n_estimators, max_depth=self.max_depth)
        check_bins(self.max_bins)
        if self.min_samples_split < 2 or self.min_samples_leaf < 1:
            raise ValueError(
                "min_samples_split must be at least 2 and min_samples_leaf at least 1"
            )
        if isinstance(self.max_features, str) and self.max_features not in (
            "auto",
            *_FEATURE_RULES,
        ):
            raise ValueError(f"Unknown max_features {self.max_features!r}")

    @classmethod
    def train_all(
        cls, learners: Sequence[RandomForest], sets: Sequence[TrainingSet]
    ) -> list[list[FittedModel]]:
        def train(data: TrainingSet) -> list[FittedModel]:
            models = {}
            for config, sizes in cls._sizes_by_kind(learners).items():
                models.update(
                    zip(
                        sizes,
                        grow_forests(
                            *config._setup(data, list(sizes.values())), config.task
                        ),
                    )
                )
            return [models[i] for i in range(len(learners))]

        return map_concurrently(sets[0].spark, train, sets)

    @classmethod
    def held_out_outputs(
        cls, learners: Sequence[RandomForest], data: TrainingSet, held_out: DataFrame
    ) -> DataFrame:
        """Score held-out rows in the tasks that grow the subtrees. Forests are materialized only to check a byte limit."""
        output_dfs = []
        for config, sizes in cls._sizes_by_kind(learners).items():
            if config.max_model_bytes is None:
                scored_df = grow_and_score_forests(
                    *config._setup(data, list(sizes.values())), held_out
                )
            else:
                scored_df = super().held_out_outputs(
                    [learners[i] for i in sizes], data, held_out
                )
            output_dfs.append(
                scored_df.selectExpr(
                    "label",
                    f"int({literal(list(sizes))}[setting]) AS setting",
                    "output",
                )
            )
        return reduce(DataFrame.union, output_dfs)

    @staticmethod
    def _sizes_by_kind(
        learners: Sequence[RandomForest],
    ) -> dict[RandomForest, dict[int, ForestSize]]:
        """Group the requested forest sizes by base configuration, then by learner index."""
        sizes_by_config = {}
        for i, learner in enumerate(learners):
            size = ForestSize(
                learner.n_estimators,
                learner.max_depth or _NO_DEPTH_LIMIT,
                learner.min_samples_split,
            )
            sizes_by_config.setdefault(learner._unsized(), {})[i] = size
        return sizes_by_config

    def _unsized(self) -> RandomForest:
        """Return the base configuration, resetting the hyperparameters that only control forest size."""
        return dataclasses.replace(
            self, n_estimators=1, max_depth=None, min_samples_split=2
        )

    def _setup(self, data: TrainingSet, sizes: list[ForestSize]) -> tuple:
        """Return the grower, DataFrame, binning and sizes to pass to ``grow_forests`` or ``grow_and_score_forests``."""
        binning = Binning.of(data, self.max_bins)
        grower = ForestGrower(
            edges=binning.edges,
            centre=binning.centre,
            n_classes=data.n_classes,
            rule=SplitRule(min_weight=self.min_samples_leaf),
            min_split=min(size.min_split for size in sizes),
            width=min(max(self._width(data), 1), data.n_features),
            bootstrap=self.bootstrap,
            random_cuts=self.random_cuts,
            seed=self.seed,
            n_tasks=data.source.n_partitions,
            max_bytes=self.max_model_bytes,
        )
        return grower, data.frame, binning, sizes

    def _width(self, data: TrainingSet) -> int:
        max_features = (
            ("sqrt" if data.n_classes else None)
            if self.max_features == "auto"
            else self.max_features
        )
        if isinstance(max_features, str):
            return int(_FEATURE_RULES[max_features](data.n_features))
        return (
            max_features
            if isinstance(max_features, int)
            else int((max_features or 1.0) * data.n_features)
        )


@dataclass(frozen=True)
class ExtraTrees(RandomForest):
    """Trees grown on all rows, with one random candidate threshold per feature (Geurts et al., 2006)."""

    random_cuts: ClassVar[bool] = True

    bootstrap: bool = False


@dataclass(frozen=True)
class DecisionTree(RandomForest):
    """A single decision tree trained on all rows and all features."""

    n_estimators: int = 1
    max_features: str | float | None = None
    bootstrap: bool = False
