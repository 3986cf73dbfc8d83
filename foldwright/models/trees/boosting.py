"""Gradient boosting and AdaBoost. Each pass over the data adds one level to every tree being grown."""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

from foldwright.functions.vectors import softmax
from foldwright.models.base import IterativeLearner, require_positive
from foldwright.models.training_set import TrainingSet
from foldwright.models.trees.nodes import TreeEnsemble, Trees
from foldwright.models.trees.splits import (
    DEFAULT_BINS,
    Binning,
    Histogram,
    SplitRule,
    bin_indices,
    check_bins,
)
from foldwright.operators.target import CLASSIFICATION
from foldwright.plans.row_blocks import (
    Block,
    Fit,
    AggregationPass,
    RowSet,
    SharedRows,
    StateUpdate,
)

# Each pass returns sums for every leaf, so configurations that allow more leaves per tree are rejected.
MAX_BOOSTED_LEAVES = 4_096

_MAX_DENSE_LEAVES = 16

# Maps a block to the statistics that a ``Histogram`` sums, indexed by ``[tree in stage, statistic, row]``.
RowStatistics = Callable[[Block], np.ndarray]


def _build_shared_bins(
    sets: Sequence[RowSet], edges: Sequence[np.ndarray], stored: np.ndarray
) -> list[tuple]:
    """Dictionary-encode each feature's bins as distinct combinations ``[combination, set]`` and a code per row.

    The sets have similar bin edges, so only a few hundred combinations occur and two bytes per value cover all sets.
    """
    bins = np.zeros((max(map(len, edges)), stored.shape[1], len(sets)), np.uint8)
    for i, (row_set, set_edges) in enumerate(zip(sets, edges)):
        bins[: len(set_edges), :, i] = bin_indices(
            set_edges, row_set.features(stored, np.arange(stored.shape[1]))
        ).T
    encoded = (
        np.unique(feature.view(f"S{len(sets)}").ravel(), return_inverse=True)
        for feature in bins
    )
    return [
        (
            combinations.view(np.uint8).reshape(-1, len(sets)),
            codes.astype(np.min_scalar_type(len(combinations))),
        )
        for combinations, codes in encoded
    ]


def _get_bins_for_set(
    number: int, n_features: int, stored: list[tuple], rows: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [bins[:, number].take(codes.take(rows)) for bins, codes in stored[:n_features]]
    )


def _tile_state(state: np.ndarray, block: Block) -> np.ndarray:
    return np.tile(state, (len(block.y), 1))


def _all_features(n_leaves: int, n_features: int) -> np.ndarray:
    return np.tile(np.arange(n_features), (n_leaves, 1))


def _leaf_sums(
    statistics: RowStatistics, growing: Sequence[Trees], n_bins: int, block: Block
) -> tuple:
    """Return each tree's dense sums ``[feature, statistic, leaf and bin]``, or a ``Histogram`` if it has many leaves."""
    sums = []
    columns = np.ascontiguousarray(block.x.T)
    for tree, row_stats in zip(growing, statistics(block)):
        n_leaves = np.count_nonzero(tree.is_leaf)
        leaves = np.cumsum(tree.is_leaf).take(tree.walk(block.x)[0]) - 1
        if n_leaves > _MAX_DENSE_LEAVES:
            sums.append(
                Histogram.of(
                    leaves,
                    block.x,
                    row_stats,
                    _all_features(n_leaves, len(columns)),
                    n_bins,
                )
            )
        else:
            cell_ids, n_cells = leaves * n_bins + columns, n_leaves * n_bins
            sums.append(
                np.array(
                    [
                        [np.bincount(ids, values, n_cells) for values in row_stats]
                        for ids in cell_ids
                    ]
                )
            )
    return tuple(sums)


def _as_histogram(sums: np.ndarray | Histogram, n_bins: int) -> Histogram:
    if isinstance(sums, Histogram):
        return sums
    by_statistic = (
        sums.reshape(*sums.shape[:2], -1, n_bins)
        .transpose(1, 2, 0, 3)
        .reshape(sums.shape[1], -1)
    )
    return Histogram(np.arange(by_statistic.shape[1]), by_statistic, n_bins)


def _one_hot_labels(block: Block, n_classes: int) -> np.ndarray:
    return block.y == np.arange(n_classes)[:, None]


@dataclass(frozen=True)
class _Boosting(IterativeLearner):
    n_estimators: int = 100
    learning_rate: float = 0.1
    max_depth: int | None = 3
    max_leaf_nodes: int | None = None
    max_bins: int = DEFAULT_BINS

    def __post_init__(self) -> None:
        require_positive(
            n_estimators=self.n_estimators, learning_rate=self.learning_rate
        )
        require_positive(max_depth=self.max_depth, max_leaf_nodes=self.max_leaf_nodes)
        check_bins(self.max_bins)
        if min(2**self._depth, self.max_leaf_nodes or math.inf) > MAX_BOOSTED_LEAVES:
            raise ValueError(
                f"max_depth or max_leaf_nodes must keep a boosted tree to {MAX_BOOSTED_LEAVES} leaves"
            )

    @property
    def _depth(self) -> float:
        return self.max_depth or self.max_leaf_nodes or math.inf

    @classmethod
    def train_all(
        cls, learners: Sequence[_Boosting], sets: Sequence[TrainingSet]
    ) -> list[list[TreeEnsemble]]:
        """Train all learners; those differing only in ``n_estimators`` reuse a prefix of the largest ensemble."""

        def config_key(learner: _Boosting) -> _Boosting:
            return dataclasses.replace(learner, n_estimators=1)

        largest = {
            config_key(learner): learner
            for learner in sorted(learners, key=lambda learner: learner.n_estimators)
        }
        runs = {}
        for max_bins in {learner.max_bins for learner in learners}:
            batch = [
                learner for learner in largest.values() if learner.max_bins == max_bins
            ]
            runs.update(
                zip(map(config_key, batch), zip(*super().train_all(batch, sets)))
            )
        return [
            [
                learner._cut_from(runs[config_key(learner)][i], data)
                for learner in learners
            ]
            for i, data in enumerate(sets)
        ]

    def shared_rows(self, sets: Sequence[TrainingSet]) -> SharedRows:
        """Return the shared rows with feature values replaced by bin indices."""
        rows = super().shared_rows(sets)
        edges = [Binning.of(data, self.max_bins, sets).edges for data in sets]
        binned = [
            RowSet(data.held_out, partial(_get_bins_for_set, i, data.n_features))
            for i, data in enumerate(sets)
        ]
        return SharedRows(
            rows.frame, binned, partial(_build_shared_bins, rows.sets, edges)
        )

    def summary_size(self, data: TrainingSet) -> int:
        n_leaves = min(2 ** (self._depth - 1), self.max_leaf_nodes or math.inf)
        return (
            min(n_leaves * self.max_bins, data.n_rows)
            * data.n_features
            * 2
            * max(data.n_classes, 1)
        )

    def _grow(
        self,
        data: TrainingSet,
        initial_trees: list[Trees],
        statistics: RowStatistics,
        rule: SplitRule,
    ) -> Fit[Trees]:
        """Grow one stage's trees. Each pass sets every leaf value and splits the leaves with sufficient gain."""
        trees, max_leaves = initial_trees, self.max_leaf_nodes or MAX_BOOSTED_LEAVES
        for _ in range(self._depth):
            previous, trees = trees, []
            for tree, sums in zip(
                previous,
                (
                    yield AggregationPass(
                        partial(_leaf_sums, statistics, previous, self.max_bins)
                    )
                ),
            ):
                leaves = np.flatnonzero(tree.is_leaf)
                histogram = _as_histogram(sums, self.max_bins)
                features = _all_features(len(leaves), data.n_features)
                trees.append(
                    tree.grafted(
                        leaves,
                        [
                            rule.split(
                                histogram, features, limit=max_leaves - len(leaves)
                            )
                        ],
                    )
                )
            if all(
                len(new) in (len(old), 2 * max_leaves - 1)
                for old, new in zip(previous, trees)
            ):
                break
        return Trees.joined(trees)

    def _n_trees(self, data: TrainingSet) -> int:
        return self.n_estimators

    def _cut_from(self, ensemble: TreeEnsemble, data: TrainingSet) -> TreeEnsemble:
        prefix = slice(self._n_trees(data))
        trees = dataclasses.replace(ensemble.trees, roots=ensemble.trees.roots[prefix])
        return dataclasses.replace(
            ensemble, trees=trees, weights=ensemble.weights[prefix]
        )


def _residuals(block: Block) -> np.ndarray:
    return np.array([[block.y - block.state[:, 0], np.ones(len(block.y))]])


def _log_loss_derivatives(classes: list[int], block: Block) -> np.ndarray:
    probabilities = softmax(block.state).T
    gradients = _one_hot_labels(block, len(probabilities)) - probabilities
    return np.stack(
        [gradients, np.maximum(probabilities * (1 - probabilities), 1e-16)], axis=1
    )[classes]


def _add_scores(stage: Trees, steps: np.ndarray, block: Block) -> np.ndarray:
    return block.state + stage.predict(block.x)[:, :, 0].T @ steps


@dataclass(frozen=True)
class GradientBoosting(_Boosting):
    """Newton boosting of squared error or log loss (Friedman, 2001). Multiclass stages fit one tree per class."""

    l2_regularization: float = 0.0
    min_child_weight: float = 1e-3

    @staticmethod
    def _outputs(data: TrainingSet) -> list[int]:
        """Return the output indices for which each stage fits a tree."""
        return [1] if data.n_classes == 2 else list(range(data.n_classes or 1))

    def _n_trees(self, data: TrainingSet) -> int:
        return 1 + self.n_estimators * len(self._outputs(data))

    def fit(self, data: TrainingSet) -> Fit[TreeEnsemble]:
        data.require_two_classes()
        binning = Binning.of(data, self.max_bins)
        outputs = self._outputs(data)
        if data.n_classes:
            base_scores = np.log(np.maximum(data.class_sizes, 1e-9))
            statistics = partial(_log_loss_derivatives, outputs)
        else:
            base_scores = np.array([binning.centre])
            statistics = _residuals
        rate = self.learning_rate * (
            1 - 1 / data.n_classes if data.n_classes > 2 else 1
        )
        steps = rate * np.eye(len(base_scores))[outputs]

        rule = SplitRule(self.min_child_weight, self.l2_regularization)
        stages = []
        yield StateUpdate(partial(_tile_state, base_scores))
        for _ in range(self.n_estimators):
            stages.append(
                (
                    yield from self._grow(
                        data, [Trees.unsplit(1)] * len(outputs), statistics, rule
                    )
                )
            )
            yield StateUpdate(partial(_add_scores, stages[-1], steps))

        constant_tree = dataclasses.replace(Trees.unsplit(1), value=np.ones((1, 1)))
        trees = binning.restored(
            Trees.joined([constant_tree, *stages]), means_of_labels=False
        )
        weights = np.vstack([base_scores, *[steps] * len(stages)])
        return TreeEnsemble(
            self.task, trees, weights, "softmax" if data.n_classes else "sum"
        )


def _weighted_classes(n_classes: int, block: Block) -> np.ndarray:
    return (
        np.vstack([_one_hot_labels(block, n_classes), np.ones(len(block.y))])[None]
        * block.state[:, 0]
    )


def _weighted_labels(centre: float, block: Block) -> np.ndarray:
    return np.array([[block.y - centre, np.ones(len(block.y))]]) * block.state[:, 0]


def _misclassified(tree: Trees, block: Block) -> np.ndarray:
    return tree.value.argmax(axis=1).take(tree.walk(block.x)[0]) != block.y


def _errors(tree: Trees, centre: float, unit: float, block: Block) -> np.ndarray:
    return np.abs(block.y - centre - tree.predict(block.x)[0, :, 0]) / unit


def _weighted_sum_and_max(value_fn: Callable[[Block], np.ndarray]) -> AggregationPass:
    def summarize(block: Block) -> tuple[float, float]:
        values = value_fn(block)
        return values @ block.state[:, 0], values.max()

    return AggregationPass(
        summarize, lambda left, right: (left[0] + right[0], max(left[1], right[1]))
    )


def _update_sample_weights(
    losses: Callable[[Block], np.ndarray], vote: float, total: float, block: Block
) -> np.ndarray:
    return block.state * np.exp(vote * losses(block))[:, None] / total


class _WeakFit(NamedTuple):
    """A fitted weak learner: its tree, its per-row loss function (range 0 to 1) and its weighted mean loss."""

    tree: Trees
    losses: Callable[[Block], np.ndarray]
    error: float


@dataclass(frozen=True)
class AdaBoost(_Boosting):
    """Adaptive boosting: SAMME (Zhu et al., 2009) for classification, AdaBoost.R2 (Drucker, 1997) for regression.

    Defaults to decision stumps for classification and depth-3 trees for regression. Boosting stops early after
    a perfect tree, which outweighs all others combined, or before adding a tree that is no better than chance.
    The first tree is always kept.
    """

    n_estimators: int = 50
    learning_rate: float = 1.0
    max_depth: int | None = None

    @property
    def _depth(self) -> int:
        return (
            self.max_depth
            or self.max_leaf_nodes
            or (1 if self.task == CLASSIFICATION else 3)
        )

    def fit(self, data: TrainingSet) -> Fit[TreeEnsemble]:
        binning = Binning.of(data, self.max_bins)
        chance_odds = max(data.n_classes - 1, 1)
        yield StateUpdate(partial(_tile_state, np.ones(1)))

        estimators, weights = [], []
        while len(estimators) < self.n_estimators:
            weak_fit = (
                self._fit_classes(data)
                if data.n_classes
                else self._fit_numbers(data, binning.centre)
            )
            tree, loss_fn, error = yield from weak_fit
            is_perfect = error < 1e-12
            odds = math.inf if is_perfect else (1 - error) / error * chance_odds
            is_too_weak = odds < 1 + 1e-12
            if not (is_too_weak and estimators):
                estimators.append(tree)
                weights.append(
                    sum(weights) + 1
                    if is_perfect or is_too_weak
                    else self.learning_rate * math.log(odds)
                )
            if is_perfect or is_too_weak:
                break
            yield StateUpdate(
                partial(_update_sample_weights, loss_fn, weights[-1], tree.weight[0])
            )

        trees = binning.restored(Trees.joined(estimators), means_of_labels=True)
        return TreeEnsemble(
            self.task,
            trees,
            np.array(weights, float),
            "sum" if data.n_classes else "median",
        )

    def _fit_classes(self, data: TrainingSet) -> Fit[_WeakFit]:
        initial_trees = [Trees.unsplit(1, data.n_classes)]
        tree = yield from self._grow(
            data, initial_trees, partial(_weighted_classes, data.n_classes), SplitRule()
        )
        error = (tree.weight * (1 - tree.value.max(axis=1)))[
            tree.is_leaf
        ].sum() / tree.weight[0]
        classifier = dataclasses.replace(
            tree, value=np.eye(data.n_classes)[tree.value.argmax(axis=1)]
        )
        return _WeakFit(classifier, partial(_misclassified, classifier), error)

    def _fit_numbers(self, data: TrainingSet, centre: float) -> Fit[_WeakFit]:
        tree = yield from self._grow(
            data, [Trees.unsplit(1)], partial(_weighted_labels, centre), SplitRule()
        )
        total_error, max_error = yield _weighted_sum_and_max(
            partial(_errors, tree, centre, 1.0)
        )
        is_perfect = max_error <= 1e-12 * np.abs(tree.value + centre).max()
        error = 0.0 if is_perfect else total_error / max_error / tree.weight[0]
        return _WeakFit(tree, partial(_errors, tree, centre, max_error), error)
