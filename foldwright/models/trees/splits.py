"""Feature binning and split selection from histograms per node, feature and bin."""

from __future__ import annotations

import dataclasses
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from foldwright.models.training_set import TrainingSet, build_shared_rows
from foldwright.models.trees.nodes import Trees
from foldwright.plans.row_blocks import Block, AggregationPass, single_pass

DEFAULT_BINS, MAX_BINS = 64, 256

_SUMMARY_POINTS = 2_048

# Each feature's sorted values and row counts, shaped ``[2, point]``, followed by the label's min, max and sum.
_Summary = tuple[list[np.ndarray], float, float, float]


def check_bins(max_bins: int) -> None:
    """Raise ``ValueError`` unless there are at least two bins and every bin index fits in a byte."""
    if not 2 <= max_bins <= MAX_BINS:
        raise ValueError(f"max_bins must lie between 2 and {MAX_BINS}, not {max_bins}")


def _quantile_indices(weights: np.ndarray, n_buckets: int) -> np.ndarray:
    """Return the boundary indices of ``n_buckets`` equal-weight buckets.

    Requires more values than buckets. Weights are capped so that a frequent value fills only one bucket.
    """
    top_weights = -np.sort(-weights)[:n_buckets]
    caps = (weights.sum() - np.cumsum(top_weights) + top_weights) / np.arange(
        n_buckets, 0, -1
    )
    cap = caps[np.argmax(top_weights <= caps)]
    return np.searchsorted(
        np.cumsum(np.minimum(weights, cap)), cap * (np.arange(1, n_buckets) - 1e-9)
    )


def _compress_summary(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    if len(values) <= _SUMMARY_POINTS:
        return np.array([values, weights])
    indices = np.union1d(
        _quantile_indices(weights, _SUMMARY_POINTS - 1), [0, len(values) - 1]
    )
    return np.array([values[indices], np.diff(np.cumsum(weights)[indices], prepend=0)])


def _summarize(block: Block) -> _Summary:
    features = [
        _compress_summary(*np.unique(column, return_counts=True))
        for column in block.x.T
    ]
    return features, block.y.min(), block.y.max(), block.y.sum()


def _merge_summaries(left: _Summary, right: _Summary) -> _Summary:
    features = []
    for values, weights in map(np.hstack, zip(left[0], right[0])):
        values, inverse = np.unique(values, return_inverse=True)
        features.append(_compress_summary(values, np.bincount(inverse, weights)))
    return features, min(left[1], right[1]), max(left[2], right[2]), left[3] + right[3]


def _compute_bin_edges(
    values: np.ndarray, weights: np.ndarray, n_bins: int
) -> np.ndarray:
    if len(values) > n_bins:
        return values[_quantile_indices(weights, n_bins)]
    return values[np.arange(n_bins - 1) * len(values) // n_bins]


@dataclass(frozen=True, eq=False)
class Binning:
    """The candidate thresholds ``edges[feature, n_bins - 1]``, and the range and centre of a numeric label.

    Thresholds are quantiles over all rows. A feature with no more distinct values than bins gets a threshold at each
    value, however rare. Trees are grown on centred labels, which keeps sums precise when labels are far from zero.
    """

    edges: np.ndarray
    lowest: float = 0.0
    highest: float = 1.0
    centre: float = 0.0

    @classmethod
    def of(
        cls, data: TrainingSet, n_bins: int, shared_sets: Sequence[TrainingSet] = ()
    ) -> Binning:
        """Compute the binning for ``data``.

        Summaries are computed in a single pass over all ``shared_sets`` and cached for reuse across learners.
        """
        sets = list(shared_sets or [data])

        def summarize_all() -> list[_Summary]:
            return single_pass(
                build_shared_rows(sets), AggregationPass(_summarize, _merge_summaries)
            )

        features, label_min, label_max, total = data.once(
            "value summary",
            lambda: sets[0].once(("value summaries", *sets), summarize_all)[
                sets.index(data)
            ],
        )
        edges = np.array([_compute_bin_edges(*summary, n_bins) for summary in features])
        if data.n_classes:
            return cls(edges)
        # Round the mean, because its last digits depend on how the rows are partitioned.
        return cls(
            edges,
            label_min,
            label_max,
            min(max(float(f"{total / data.n_rows:.8g}"), label_min), label_max),
        )

    def restored(self, trees: Trees, means_of_labels: bool) -> Trees:
        """Convert bin thresholds to feature values, and undo label centring if ``means_of_labels`` is set."""
        split_bins = np.where(trees.is_leaf, 0, trees.threshold).astype(int)
        threshold = np.where(
            trees.is_leaf, np.inf, self.edges[trees.feature, split_bins]
        )
        value = self.means(trees) if means_of_labels else trees.value
        return dataclasses.replace(trees, threshold=threshold, value=value)

    def means(self, trees: Trees) -> np.ndarray:
        """Return the node values with label centring undone, clipped to the label range."""
        return np.clip(trees.value + self.centre, self.lowest, self.highest)


def bin_indices(edges: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Return each value's bin index, which exceeds ``b`` if and only if the value exceeds ``edges[feature, b]``."""
    return np.column_stack(
        [
            np.searchsorted(row, column).astype(np.uint8)
            for row, column in zip(edges, x.T)
        ]
    )


def _draw_random_splits(
    low: np.ndarray, high: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    return low + (draws * (high - low)).astype(int)


def _random_split_cells(
    nodes: np.ndarray, columns: Iterable[np.ndarray], draws: np.ndarray, n_bins: int
) -> tuple:
    """Map rows to the min or max cell of each node and feature, representing the two sides of its random split."""
    bounds, cell_indices = [], []
    for i, (column, node_draws) in enumerate(zip(columns, draws.T)):
        min_bins = np.full(len(node_draws), n_bins - 1, np.uint8)
        max_bins = np.zeros(len(node_draws), np.uint8)
        np.minimum.at(min_bins, nodes, column)
        np.maximum.at(max_bins, nodes, column)
        is_right = column > _draw_random_splits(min_bins, max_bins, node_draws).astype(
            np.uint8
        ).take(nodes)
        bounds += [min_bins, max_bins]
        cell_indices.append(
            np.arange(2 * i, 2 * draws.size, 2 * draws.shape[1]).take(nodes) + is_right
        )
    return (
        np.arange(2 * draws.size) // 2 * n_bins + np.column_stack(bounds).ravel(),
        cell_indices,
    )


def _compact_cells(cell_indices: Sequence[np.ndarray], n_cells: int) -> tuple:
    """Return the occupied cells and ``cell_indices`` as dense ranks. A bitmap popcount is faster than sorting."""
    is_occupied = np.zeros(n_cells + -n_cells % 64, bool)
    for indices in cell_indices:
        is_occupied[indices] = True
    words = np.packbits(is_occupied, bitorder="little").view("<u8")
    cumulative_counts = np.cumsum(np.bitwise_count(words), dtype=np.intp)

    def to_ranks(indices: np.ndarray) -> np.ndarray:
        word = indices >> 6
        return cumulative_counts.take(word) - np.bitwise_count(
            words.take(word) >> (indices & 63).view(np.uint64)
        )

    return np.flatnonzero(is_occupied), map(to_ranks, cell_indices)


def _assign_histogram_cells(
    nodes: np.ndarray,
    bins: np.ndarray,
    features: np.ndarray,
    n_bins: int,
    draws: np.ndarray | None,
) -> tuple[np.ndarray, Iterable[np.ndarray]]:
    """Return sorted cells, some possibly empty, and each row's index into them for every selected feature."""
    n_cells = features.size * n_bins
    if len(features) == 1:
        cell_indices = (
            np.add(bins[:, feature], i * n_bins, dtype=np.intp)
            for i, feature in enumerate(features[0])
        )
        return np.arange(n_cells), cell_indices
    nodes, row_offsets = nodes.astype(np.intp, copy=False), np.arange(
        0, bins.size, bins.shape[1]
    )
    columns = (bins.take(row_offsets + feature.take(nodes)) for feature in features.T)

    # Deep in a tree most cells are empty, so it is cheaper to index only the occupied ones.
    if draws is not None and len(features) * n_bins > len(nodes) / 4:
        return _random_split_cells(nodes, columns, draws, n_bins)
    node_offsets = nodes * (features.shape[1] * n_bins)
    cell_indices = (
        node_offsets + (column + np.int32(i * n_bins))
        for i, column in enumerate(columns)
    )
    if len(features) * n_bins > 2 * len(nodes):
        return _compact_cells(list(cell_indices), n_cells)
    return np.arange(n_cells), cell_indices


@dataclass(frozen=True, eq=False)
class Histogram:
    """A sparse histogram of row statistics per node, feature and bin.

    ``sums[statistic, i]`` aggregates the rows in ``cells[i] = (node * n_features + feature) * n_bins + bin``.
    Cells are in ascending order and empty ones may be omitted. The last statistic is the row weight and the others
    are weighted targets; a node's value is the ratio of their sums.
    """

    cells: np.ndarray
    sums: np.ndarray
    n_bins: int

    @classmethod
    def of(
        cls,
        nodes: np.ndarray,
        bins: np.ndarray,
        statistics: Sequence[np.ndarray],
        features: np.ndarray,
        n_bins: int,
        draws: np.ndarray | None = None,
    ) -> Histogram:
        """Sum ``statistics[statistic][row]`` by each row's node and its ``bins`` in that node's ``features``.

        Passing the ``draws`` for random splits allows bins on the same side of a split to be merged. This requires
        the input to contain all rows of the nodes.
        """
        cells, cell_indices = _assign_histogram_cells(
            nodes, bins, features, n_bins, draws
        )
        sums = np.zeros((len(statistics), len(cells)))
        for indices in cell_indices:
            for total, row_values in zip(sums, statistics):
                np.add.at(total, indices, row_values)
        return cls(cells, sums, n_bins)._without_empty_cells()

    @classmethod
    def of_classes(
        cls,
        n_classes: int,
        nodes: np.ndarray,
        bins: np.ndarray,
        samples: Sequence[np.ndarray],
        features: np.ndarray,
        n_bins: int,
        draws: np.ndarray | None = None,
    ) -> Histogram:
        """Build a class histogram from ``samples = (labels, weights)``.

        Equivalent to ``of`` with one-hot labels, but each row updates only its own class.
        """
        (labels, weights), (cells, cell_indices) = samples, _assign_histogram_cells(
            nodes, bins, features, n_bins, draws
        )
        sums = np.zeros((n_classes + 1, len(cells)))
        class_offsets = labels.astype(np.intp) * len(cells)
        for indices in cell_indices:
            np.add.at(sums.ravel(), class_offsets + indices, weights)
        sums[-1] = sums[:-1].sum(axis=0)
        return cls(cells, sums, n_bins)._without_empty_cells()

    def _without_empty_cells(self) -> Histogram:
        occupied = np.flatnonzero(self.sums[-1] > 0)
        if len(occupied) == len(self.cells):
            return self
        return Histogram(
            self.cells.take(occupied), self.sums.take(occupied, axis=1), self.n_bins
        )

    @classmethod
    def total(cls, parts: Sequence[Histogram]) -> Histogram:
        """Return the sum of one or more histograms."""
        cells, inverse = np.unique(
            np.concatenate([part.cells for part in parts]), return_inverse=True
        )
        sums = np.hstack([part.sums for part in parts])
        return cls(
            cells,
            np.array([np.bincount(inverse, values) for values in sums], float),
            parts[0].n_bins,
        )

    @classmethod
    def of_nodes(cls, parts: Sequence[Histogram], n_features: int) -> Histogram:
        """Concatenate single-node histograms with ``n_features`` features each."""
        cells = [
            part.cells + node * n_features * part.n_bins
            for node, part in enumerate(parts)
        ]
        return cls(
            np.concatenate(cells),
            np.hstack([part.sums for part in parts]),
            parts[0].n_bins,
        )

    def __add__(self, other: Histogram) -> Histogram:
        return Histogram.total([self, other])


@dataclass(frozen=True)
class SplitRule:
    """A split criterion that maximizes ``sum(targets)**2 / (sum(weights) + l2)``, summed over both children.

    Each child must have a weight of at least ``min_weight``. The criterion corresponds to variance reduction for
    numeric labels, Gini impurity for one-hot labels, and the Newton gain for gradients.
    """

    min_weight: float = 1e-9
    l2: float = 0.0

    def split(
        self,
        histogram: Histogram,
        features: np.ndarray,
        draws: np.ndarray | None = None,
        limit: int | None = None,
    ) -> Trees:
        """Return one tree per node: a stump if its best split has a positive gain, otherwise a leaf.

        At most ``limit`` nodes are split, highest gain first. ``features[node]`` lists the features of the node's
        cells. If ``draws`` is given (same shape, values from 0 to 1), each feature's only candidate split is at that
        fraction of its range.
        """
        cells = histogram.cells
        sums = histogram.sums
        n_bins = histogram.n_bins
        n_nodes, n_features = features.shape
        starts = np.flatnonzero(np.diff(cells // n_bins, prepend=-1))
        ends = np.append(starts[1:], len(cells))
        if draws is None:
            last_left = np.arange(len(cells))
            splits = (cells + np.append(cells[1:], 0) - 1) // 2
        else:
            splits = _draw_random_splits(cells[starts], cells[ends - 1], draws.ravel())
            last_left = np.searchsorted(cells, splits, "right") - 1

        columns = cells.take(last_left) // n_bins
        totals = np.add.reduceat(sums, starts, axis=1)
        prefix_sums = np.cumsum(sums, axis=1)
        right = prefix_sums[:, ends - 1].take(columns, axis=1) - prefix_sums.take(
            last_left, axis=1
        )
        gains = self._gains(totals, columns, right)

        # Treat gains that differ only by rounding error as ties, and pick the first candidate.
        node_starts = np.searchsorted(columns, np.arange(n_nodes) * n_features)
        best_gains = np.maximum.reduceat(gains, node_starts)
        near_best = np.flatnonzero(
            gains >= (best_gains * (1 - 1e-7)).take(columns // n_features)
        )
        parents = np.flatnonzero(
            best_gains > 1e-12 * self._fit(totals[:, ::n_features])
        )
        if limit is not None:
            parents = np.sort(
                parents[np.argsort(-best_gains[parents], kind="stable")[:limit]]
            )
        chosen = near_best[np.searchsorted(near_best, node_starts[parents])]

        # Recompute each child's sums to avoid the rounding error accumulated in the prefix sums.
        bounds = np.column_stack(
            [starts[columns[chosen]], last_left[chosen] + 1, ends[columns[chosen]]]
        )
        child_sums = np.add.reduceat(
            np.hstack([sums, sums[:, :1]]), bounds.ravel(), axis=1
        )
        node_sums = np.hstack(
            [totals[:, ::n_features], np.delete(child_sums, slice(2, None, 3), axis=1)]
        )

        nodes = Trees.unsplit(n_nodes + 2 * len(parents))
        nodes.feature[parents], nodes.threshold[parents] = (
            features.ravel()[columns[chosen]],
            splits[chosen] % n_bins,
        )
        nodes.left[parents] = nodes.roots[n_nodes::2]
        values = (node_sums[:-1] / self._damped(node_sums)).T
        return dataclasses.replace(
            nodes,
            roots=nodes.roots[:n_nodes],
            value=values,
            weight=node_sums[-1],
            depth=1,
        )

    def _damped(self, sums: np.ndarray) -> np.ndarray:
        return np.maximum(sums[-1] + self.l2, 1e-100)

    def _fit(self, sums: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->j", sums[:-1], sums[:-1]) / self._damped(sums)

    def _gains(
        self, totals: np.ndarray, columns: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        left = totals.take(columns, axis=1) - right
        gains = self._fit(left) + self._fit(right) - self._fit(totals).take(columns)
        return np.maximum(gains, 0) * (
            np.minimum(left[-1], right[-1]) >= max(self.min_weight, 1e-9)
        )
