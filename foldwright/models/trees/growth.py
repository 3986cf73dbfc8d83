"""Train all trees of a forest together using two kinds of Spark job (after Panda et al., 2009).

While nodes are large, each level is one aggregation: tasks build partial histograms per node, feature and bin, Spark
merges them, and splits are chosen from the totals. Once a node's rows fit in a task and take fewer bytes than the
histograms of its remaining levels, they are shuffled to one task that grows the whole subtree. Deep trees therefore
do not need a pass per level, and group sizes stay bounded. A task that handles several trees receives each row once.

Only the upper trees, grown by aggregation, have to be held in one place. Their *stubs* are the leaves at which the
subtrees are rooted. A row's *slot* is the index of its node among the nodes being processed.

Every random choice is a hash of the seed and the row's id or the node's path, so task retries are deterministic
and both kinds of job would grow the same tree.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import batched, compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from foldwright.functions.vectors import splitmix64, rechunk_batches, to_matrix
from foldwright.models.trees.nodes import NODE_FIELDS, Trees
from foldwright.models.trees.splits import Histogram, SplitRule, bin_indices
from foldwright.plans.concurrency import shuffle_partitions

# Limits on the rows, row values and leaves of a subtree that is grown in a single task.
MAX_SUBTREE_ROWS = 3_000_000
MAX_SUBTREE_VALUES = 64_000_000
MAX_SUBTREE_LEAVES = 1 << 19

_VALUES_PER_CHUNK = 2_000_000
_SINGLE_NODE_SPLIT_ROWS = 1_024
_ROWS_AT_ONCE = 32_768
_ROWS_GROWN_TOGETHER = 16_384
_MAX_GROUP_WEIGHT = 1 << 19
_TREES_PER_GROUP = 16
_NODES_PER_JOB = 1 << 22
_NODES_PER_SLICE = 256
_SUMS_PER_TASK = 1 << 22
_MIN_GROUPS = 8
_SUMS_PER_GROUP = 262_144
_BYTES_PER_SUM = 16
# A *part* is a range of consecutive trees, keyed by the index of the ``first``. Each row holds a slice of its nodes.
_PART_SCHEMA = (
    "first int, n_roots int, start int, feature array<int>, threshold array<double>, left array<int>, "
    "value array<double>, weight array<double>"
)
# An open node is a leaf that may still be split. Fields: tree index, node id, path hash and remaining depth.
_OPEN_NODE_DTYPE = [("tree", "i4"), ("node", "i8"), ("path", "u8"), ("levels", "i8")]
_POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(k)) for k in range(8)])
_POISSON_DRAWS = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)


@dataclass(frozen=True, eq=False)
class UpperTrees:
    """The upper levels of trees with the given depth limits. ``stubs`` holds the open nodes, sorted by tree."""

    trees: Trees
    stubs: np.ndarray
    depths: np.ndarray

    @property
    def stub_weights(self) -> np.ndarray:
        """The total weight of the training rows in each stub."""
        return self.trees.weight[self.stubs["node"]]

    def bytes_of(self, n_nodes: np.ndarray) -> np.ndarray:
        """Return the sizes in bytes of subtrees with the given node counts."""
        return n_nodes * (self.trees.nbytes / len(self.trees))

    def completed(self, subtrees_df: DataFrame, max_nodes: np.ndarray) -> Trees:
        """Collect the subtrees and return the full trees. ``max_nodes`` per stub is used to bound each fetch."""
        batches = _chunk_by_weight(
            np.arange(len(self.stubs)), max_nodes, _NODES_PER_JOB
        )
        tables = (
            subtrees_df.filter(f"first BETWEEN {batch[0]} AND {batch[-1]}").toArrow()
            for batch in batches
        )
        parts = [part for table in tables for _, part in deserialize_tree_slices(table)]
        trees = self.trees.grafted(self.stubs["node"], parts) if parts else self.trees
        return dataclasses.replace(trees, depth=int(self.depths.max()))

    def finder(
        self, assign_rows: Callable, rows: np.ndarray
    ) -> Callable[[int, int], list[np.ndarray]]:
        """Return a lookup of row assignments by stub range (first, count). The most recent traversal is cached."""

        @lru_cache(maxsize=1)
        def traverse_trees(
            first_tree: int, last_tree: int
        ) -> tuple[int, list[np.ndarray]]:
            start, stop = np.searchsorted(
                self.stubs["tree"], [first_tree, last_tree + 1]
            )
            return start, list(
                map(
                    np.concatenate,
                    zip(*assign_rows(self.trees, self.stubs[start:stop], rows)),
                )
            )

        def get_assignments(first: int, count: int) -> list[np.ndarray]:
            start, (row_indices, slots, *extras) = traverse_trees(
                *self.stubs["tree"][[first, first + count - 1]]
            )
            slots = slots + (start - first)
            in_range = np.flatnonzero((slots >= 0) & (slots < count))
            return [array.take(in_range) for array in (row_indices, slots, *extras)]

        return get_assignments


class Subtrees(NamedTuple):
    """The subtrees of consecutive stubs starting at ``first``, and the terminal node of each query row."""

    first: int
    trees: Trees
    visitors: np.ndarray
    stops: np.ndarray


class _RowTraversal(NamedTuple):
    """Traversal state: each row's slot and feature bins, plus per-row payload arrays in ``cargo``."""

    slots: np.ndarray
    bins: np.ndarray
    cargo: list[np.ndarray]

    @classmethod
    def of_nodes(cls, node_rows: Sequence[_RowTraversal]) -> _RowTraversal:
        slots = np.repeat(
            np.arange(len(node_rows)), [len(rows.bins) for rows in node_rows]
        )
        bins, *payload = map(
            np.concatenate, zip(*([rows.bins, *rows.cargo] for rows in node_rows))
        )
        return cls(slots, bins, payload)

    def sides(self, feature: int, threshold: int) -> list[_RowTraversal]:
        """Partition a single node's rows between its left and right children."""
        exceeds = self.bins[:, feature] > threshold
        return [
            self._taken(idx, self.slots[: len(idx)])
            for [idx] in ((~exceeds).nonzero(), exceeds.nonzero())
        ]

    def moved(self, level: Trees) -> _RowTraversal:
        offsets = np.arange(
            0, self.bins.size, self.bins.shape[1]
        ) + level.feature.astype(np.intp).take(self.slots)
        cutoffs = np.minimum(level.threshold, 255).astype(np.uint8).take(self.slots)
        return self._replace(
            slots=level.left.astype(np.intp).take(self.slots)
            + (self.bins.take(offsets) > cutoffs)
        )

    def within(self, node_to_slot: np.ndarray) -> _RowTraversal:
        slots = node_to_slot.take(self.slots)
        if (is_active := slots >= 0).all():
            return self._replace(slots=slots)
        active_indices = np.flatnonzero(is_active)
        return self._taken(active_indices, slots.take(active_indices))

    def _taken(self, indices: np.ndarray, slots: np.ndarray) -> _RowTraversal:
        return _RowTraversal(
            slots,
            self.bins.take(indices, axis=0),
            [array.take(indices) for array in self.cargo],
        )


class _GrowingSubtrees:
    """Accumulates subtree levels within a task and tracks the last node reached by each query row."""

    def __init__(self, initial_trees: Trees, n_visits: int):
        self.stops = np.empty(n_visits, np.intp)
        self._bare = initial_trees
        self._size = len(initial_trees)
        self._replaced = []
        self._levels = []

    def add(self, leaves: np.ndarray, level: Trees) -> np.ndarray:
        """Replace ``leaves`` with the trees in ``level`` and return the ids assigned to its nodes."""
        self._replaced.append(leaves.copy())
        self._levels.append(level)
        first_id, self._size = self._size, self._size + len(level) - len(leaves)
        return np.append(leaves, np.arange(first_id, self._size))

    def trees(self) -> Trees:
        return self._bare.grafted(np.concatenate(self._replaced), self._levels)


@dataclass(frozen=True, eq=False)
class ForestGrower:
    """Trains trees on ``id``, ``features`` and ``label``, choosing each split from ``width`` random features."""

    edges: np.ndarray
    centre: float
    n_classes: int
    rule: SplitRule
    min_split: int
    width: int
    bootstrap: bool
    random_cuts: bool
    seed: int
    n_tasks: int
    max_bytes: int | None

    @contextmanager
    def binned(self, frame: DataFrame) -> Iterator[DataFrame]:
        """Yield the cached chunks of binned rows that the other methods read, and unpersist them on exit."""
        binned_df = frame.mapInArrow(self._binned_chunks, "rows binary").persist()
        try:
            yield binned_df
        finally:
            binned_df.unpersist()

    def _binned_chunks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Pack rows with one byte per feature, to avoid recomputing or converting features at every level."""
        for chunk in rechunk_batches(batches, _VALUES_PER_CHUNK // len(self.edges)):
            rows = np.empty(chunk.num_rows, self._row_type)
            rows["lot"] = splitmix64(chunk["id"].to_numpy(), [self.seed])[:, 0] >> 32
            rows["label"] = chunk["label"].to_numpy()
            rows["bins"] = bin_indices(self.edges, to_matrix(chunk["features"]))
            yield pa.record_batch({"rows": [rows.tobytes()]})

    def crown(self, binned_df: DataFrame, max_depths: np.ndarray) -> UpperTrees:
        """Grow the upper levels of one tree per depth limit. Thresholds are bin indices."""
        trees = Trees.unsplit(len(max_depths), self._n_statistics - 1)
        paths = splitmix64(np.array([self.seed]), trees.roots)[0]
        large = np.rec.fromarrays(
            [trees.roots, trees.roots, paths, max_depths], dtype=_OPEN_NODE_DTYPE
        ).view(np.ndarray)
        small = large[:0]
        while len(large):
            trees = trees.grafted(
                large["node"], self._split_large(binned_df, trees, large)
            )
            self.check_size(trees.nbytes)
            children = self._children(trees, large)
            is_small = self._are_cheaper_in_a_task(trees, children)
            large = children[~is_small]
            small = np.append(small, children[is_small])
        return UpperTrees(trees, np.sort(small), max_depths)

    def most_nodes(self, trees: Trees, nodes: np.ndarray) -> np.ndarray:
        """Return an upper bound on the node count of each node's subtree."""
        return 2 * np.minimum(
            trees.weight[nodes["node"]] / self.rule.min_weight, _max_leaves(nodes)
        )

    def check_size(self, n_bytes: float) -> None:
        """Raise ``ValueError`` if the model size exceeds ``max_bytes``."""
        if self.max_bytes is not None and n_bytes > self.max_bytes:
            raise ValueError(
                f"The trees have outgrown {self.max_bytes:,} bytes. Limit max_depth, raise min_samples_leaf or "
                "min_samples_split, use fewer trees, or allow more with max_model_bytes"
            )

    @property
    def _rows_per_task(self) -> int:
        return min(
            MAX_SUBTREE_VALUES // (len(self.edges) + self._n_statistics),
            MAX_SUBTREE_ROWS,
        )

    def _group_weight(self, trees: Trees, total: float) -> float:
        """Return the target node weight per task. A dataset that fits in a task is shared by all its trees."""
        n_rows = trees.weight[trees.roots].max()
        multi_tree_weight = max(_MAX_GROUP_WEIGHT, _TREES_PER_GROUP * n_rows)
        return min(
            multi_tree_weight if n_rows <= self._rows_per_task else self._rows_per_task,
            total / _MIN_GROUPS,
        )

    def _are_cheaper_in_a_task(self, trees: Trees, nodes: np.ndarray) -> np.ndarray:
        """Flag nodes whose rows fit in a task, do not skew the workload, and take fewer bytes than their histograms."""
        n_rows = trees.weight[nodes["node"]]
        root_weights = trees.weight[trees.roots]
        max_rows = max(root_weights.sum() / _MIN_GROUPS, _ROWS_GROWN_TOGETHER / 2)
        trees_per_copy = max(
            self._group_weight(trees, root_weights.sum()) / max(root_weights.max(), 1),
            1,
        )
        cells = self.width * np.minimum(
            (_max_leaves(nodes) - 1) * self._n_bins * self.n_tasks,
            nodes["levels"] * n_rows,
        )
        is_cheaper = (
            n_rows * self._row_type.itemsize / trees_per_copy
            <= cells * self._n_statistics * _BYTES_PER_SUM
        )
        # Scale the node count, since each node takes more memory when there are many classes.
        size = self.most_nodes(trees, nodes) * max(self._n_statistics / 4, 1)
        return (
            (n_rows <= min(max_rows, self._rows_per_task))
            & (size <= 2 * MAX_SUBTREE_LEAVES)
            & is_cheaper
        )

    def _split_large(
        self, binned_df: DataFrame, trees: Trees, nodes: np.ndarray
    ) -> list[Trees]:
        """Choose one split per node from histograms aggregated over all rows."""
        n_bins = self._n_bins
        n_statistics = self._n_statistics
        cells_per_node = self.width * self._n_bins
        group_size = _SUMS_PER_GROUP // (cells_per_node * n_statistics) + 1

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            features = self._features(nodes)
            histograms = (
                self._histogram(self._walkers(rows, *assignment), features)
                for rows in self._unpacked(batches)
                for assignment in self._placements(trees, nodes, rows)
            )
            for merged in _merge_histograms(histograms):
                stat, idx = np.nonzero(merged.sums)
                yield pa.record_batch(
                    {
                        "cell": merged.cells[idx],
                        "statistic": stat,
                        "total": merged.sums[stat, idx],
                    }
                )

        def choose_splits(totals: pa.Table) -> pa.Table:
            group_id = totals["group"][0].as_py()
            batch = nodes[group_id * group_size : (group_id + 1) * group_size]
            filled = totals["cell"].to_numpy() % (group_size * cells_per_node)
            # A tiny dataset can have an empty bootstrap sample, in which case its root needs empty cells.
            cells = np.union1d(
                filled,
                np.setdiff1d(np.arange(len(batch) * self.width), filled // n_bins)
                * n_bins,
            )
            sums = np.zeros((n_statistics, len(cells)))
            sums[totals["statistic"].to_numpy(), np.searchsorted(cells, filled)] = (
                totals["total"].to_numpy()
            )
            level = self.rule.split(
                Histogram(cells, sums, n_bins),
                self._features(batch),
                self._cut_draws(batch),
            )
            return pa.Table.from_batches(
                [_serialize_tree_slices(group_id * group_size, level)]
            )

        totals_df = (
            binned_df.mapInArrow(
                compute_partial_sums, "cell bigint, statistic bigint, total double"
            )
            .groupBy("cell", "statistic")
            .agg(F.sum("total").alias("total"))
            .withColumn("group", F.expr(f"int(cell div {group_size * cells_per_node})"))
        )
        splits_df = partition_by_group(
            totals_df, math.ceil(len(nodes) / group_size)
        ).applyInArrow(choose_splits, _PART_SCHEMA)
        return [part for _, part in deserialize_tree_slices(splits_df.toArrow())]

    def groups(self, upper: UpperTrees) -> np.ndarray:
        """Return each stub's group id, which determines the task that grows its subtree."""
        return assign_chunk_ids(
            upper.stub_weights,
            self._group_weight(upper.trees, upper.stub_weights.sum()),
        )

    def rows_by_group(
        self, binned_df: DataFrame, upper: UpperTrees, group_ids: np.ndarray
    ) -> DataFrame:
        """Return the packed ``rows`` needed by each ``group`` of stubs."""

        def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in self._unpacked(batches):
                yield from addressed(
                    rows, self._placements(upper.trees, upper.stubs, rows), group_ids
                )

        return binned_df.mapInArrow(route_rows, "`group` int, rows binary")

    def subtree_table(self, binned_df: DataFrame, upper: UpperTrees) -> DataFrame:
        """Shuffle rows by group and grow each stub's full subtree. Read the result with ``deserialize_tree_slices``."""
        group_ids = self.groups(upper)

        def grow_subtrees(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            packed = pa.Table.from_batches(batches)
            for part in self.subtrees(
                upper, np.flatnonzero(group_ids == packed["group"][0].as_py()), packed
            ):
                yield _serialize_tree_slices(part.first, part.trees)

        routed_df = self.rows_by_group(binned_df, upper, group_ids)
        return partition_by_group(routed_df, group_ids.max(initial=0) + 1).applyInArrow(
            grow_subtrees, _PART_SCHEMA
        )

    def subtrees(
        self,
        upper: UpperTrees,
        stub_indices: np.ndarray,
        packed: pa.Table,
        query_rows: np.ndarray | None = None,
    ) -> Iterator[Subtrees]:
        """Grow a group's subtrees in batches. If ``query_rows`` is given, expand only the nodes those rows reach."""
        rows = np.frombuffer(
            b"".join(sorted(packed["rows"].to_pylist())), self._row_type
        )
        grow_all = query_rows is None
        query_rows = rows[:0] if query_rows is None else query_rows
        find_train_rows = upper.finder(self._placements, rows)
        find_query_rows = upper.finder(visits, query_rows)
        for chunk in _chunk_by_weight(
            stub_indices, upper.stub_weights[stub_indices], _ROWS_GROWN_TOGETHER
        ):
            indices, slots = find_query_rows(chunk[0], len(chunk))
            queries = _RowTraversal(
                slots,
                query_rows.take(indices)["bins"].copy(),
                [np.arange(len(indices))],
            )
            train_rows = self._walkers(rows, *find_train_rows(chunk[0], len(chunk)))
            builder = _GrowingSubtrees(
                Trees.unsplit(len(chunk), self._n_statistics - 1), len(indices)
            )
            nodes = upper.stubs[chunk]
            nodes["node"] = np.arange(len(chunk))
            for batch in self._split_singly(builder, nodes, train_rows, queries):
                self._grow_out(builder, *batch, grow_all)
            yield Subtrees(
                chunk[0],
                builder.trees().in_level_order() if grow_all else builder.trees(),
                indices,
                builder.stops,
            )

    def _split_singly(
        self,
        builder: _GrowingSubtrees,
        nodes: np.ndarray,
        rows: _RowTraversal,
        queries: _RowTraversal,
    ) -> Iterator[tuple]:
        """Split a large node into small ones and yield them in batches with their training and query rows.

        Large nodes keep their rows in separate arrays to avoid per-row lookups of the node's features and threshold.
        """
        if len(nodes) > 1:
            yield nodes, rows, queries
            return
        node_rows, small_nodes, small_node_rows = [(rows, queries)], [], []
        while len(nodes):
            features = self._features(nodes)
            histograms = [
                self._histogram(train, subset[None])
                for (train, _), subset in zip(node_rows, features)
            ]
            level = self.rule.split(
                Histogram.of_nodes(histograms, self.width),
                features,
                self._cut_draws(nodes),
            )
            node_ids, leaf_rows = builder.add(nodes["node"], level), dict(
                enumerate(node_rows)
            )
            for node in np.flatnonzero(~level.is_leaf).tolist():
                splits = (
                    state.sides(level.feature[node], int(level.threshold[node]))
                    for state in leaf_rows.pop(node)
                )
                leaf_rows.update(enumerate(zip(*splits), start=level.left[node]))
            nodes["node"] = level.roots
            nodes = self._children(level, nodes)
            node_rows, nodes["node"] = [
                leaf_rows.pop(node) for node in nodes["node"]
            ], node_ids.take(nodes["node"])
            for leaf, (_, leaf_queries) in leaf_rows.items():
                builder.stops[leaf_queries.cargo[0]] = node_ids[leaf]
            is_small = np.array(
                [len(train.bins) < _SINGLE_NODE_SPLIT_ROWS for train, _ in node_rows],
                bool,
            )
            small_nodes.append(nodes[is_small])
            small_node_rows += compress(node_rows, is_small)
            nodes, node_rows = nodes[~is_small], list(compress(node_rows, ~is_small))
        small_nodes = np.concatenate(small_nodes)
        sizes = np.array([len(train.bins) for train, _ in small_node_rows])
        for batch in _chunk_by_weight(
            np.arange(len(small_nodes)), sizes, _ROWS_GROWN_TOGETHER
        ):
            yield small_nodes[batch], *map(
                _RowTraversal.of_nodes, zip(*small_node_rows[batch[0] : batch[-1] + 1])
            )

    def _grow_out(
        self,
        builder: _GrowingSubtrees,
        nodes: np.ndarray,
        rows: _RowTraversal,
        queries: _RowTraversal,
        grow_all: bool,
    ) -> None:
        """Grow the subtrees of ``nodes`` level by level from all of their rows."""
        while len(nodes):
            features = self._features(nodes)
            draws = self._cut_draws(nodes)
            level = self.rule.split(
                self._histogram(rows, features, draws), features, draws
            )
            node_ids, nodes["node"] = builder.add(nodes["node"], level), level.roots
            nodes = self._children(level, nodes)
            rows = rows.moved(level)
            queries = queries.moved(level)
            builder.stops[queries.cargo[0]] = node_ids.take(queries.slots)
            if not grow_all:
                nodes = nodes.compress(
                    np.bincount(queries.slots, minlength=len(level)).take(nodes["node"])
                )
            node_to_slot, nodes["node"] = _open_node_indices(
                level, nodes
            ), node_ids.take(nodes["node"])
            rows = rows.within(node_to_slot)
            queries = queries.within(node_to_slot)

    def _unpacked(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            np.frombuffer(rows.as_buffer(), self._row_type)
            for batch in batches
            for rows in batch["rows"]
        )

    def _placements(
        self, trees: Trees, nodes: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the indices, slots and sample counts of the sampled rows that reach ``nodes``, per batch of trees."""
        for tree_ids, slots in _node_indices_per_tree(trees, nodes, rows):
            sample_counts = np.ones(len(slots), np.uint8)
            if self.bootstrap:
                sample_counts = _POISSON_DRAWS[
                    splitmix64(rows["lot"], tree_ids).T.ravel() >> 48
                ]
            matches = np.flatnonzero((slots >= 0) & (sample_counts > 0))
            yield matches % len(rows), slots.take(matches), sample_counts.take(matches)

    @property
    def _n_bins(self) -> int:
        return self.edges.shape[1] + 1

    @property
    def _n_statistics(self) -> int:
        return (self.n_classes or 1) + 1

    @property
    def _row_type(self) -> np.dtype:
        """The packed row dtype: a hash that seeds the per-tree bootstrap counts, the label and the feature bins."""
        label_dtype = np.min_scalar_type(self.n_classes) if self.n_classes else "f8"
        return np.dtype(
            [("lot", "u4"), ("label", label_dtype), ("bins", "u1", (len(self.edges),))]
        )

    def _walkers(
        self,
        rows: np.ndarray,
        indices: np.ndarray,
        slots: np.ndarray,
        counts: np.ndarray,
    ) -> _RowTraversal:
        """Build traversal state for the selected rows, with their classes (or centred, weighted labels) and weights."""
        selected = rows.take(indices)
        weights = counts.astype(float)
        labels = (
            selected["label"].copy()
            if self.n_classes
            else (selected["label"] - self.centre) * weights
        )
        return _RowTraversal(slots, selected["bins"].copy(), [labels, weights])

    def _histogram(
        self, rows: _RowTraversal, features: np.ndarray, draws: np.ndarray | None = None
    ) -> Histogram:
        build_histogram = (
            partial(Histogram.of_classes, self.n_classes)
            if self.n_classes
            else Histogram.of
        )
        return build_histogram(*rows, features, self._n_bins, draws)

    def _features(self, nodes: np.ndarray) -> np.ndarray:
        """Sample each node's features. Path draws 0 and 1 are for children, then come features, then thresholds."""
        return np.argsort(
            splitmix64(nodes["path"], 2 + np.arange(len(self.edges))), axis=1
        )[:, : self.width]

    def _cut_draws(self, nodes: np.ndarray) -> np.ndarray | None:
        if not self.random_cuts:
            return None
        return (
            splitmix64(nodes["path"], 2 + len(self.edges) + np.arange(self.width)) >> 11
        ) / 2**53

    def _children(self, trees: Trees, nodes: np.ndarray) -> np.ndarray:
        """Return the children of ``nodes`` that are eligible for further splitting."""
        parents = nodes.compress(np.isfinite(trees.threshold[nodes["node"]]))
        children = np.repeat(parents, 2)
        children["node"] = (trees.left[parents["node"], None] + [0, 1]).ravel()
        children["path"] = splitmix64(parents["path"], [0, 1]).ravel()
        children["levels"] -= 1
        is_impure = (
            trees.value[children["node"]].max(axis=1) < 1 if self.n_classes else True
        )
        has_min_weight = trees.weight[children["node"]] >= max(
            2 * self.rule.min_weight, self.min_split
        )
        return children.compress((children["levels"] > 0) & is_impure & has_min_weight)


def _max_leaves(nodes: np.ndarray) -> np.ndarray:
    return 2.0 ** np.minimum(nodes["levels"], 64)


def assign_chunk_ids(weights: np.ndarray, limit: float) -> np.ndarray:
    """Return a chunk id per item, forming contiguous chunks with a total weight of about ``limit`` each."""
    return np.unique((np.cumsum(weights) - weights / 2) // limit, return_inverse=True)[
        1
    ]


def _chunk_by_weight(
    nodes: np.ndarray, weights: np.ndarray, limit: float
) -> list[np.ndarray]:
    """Split ``nodes`` into contiguous chunks with a total weight of about ``limit`` each."""
    return np.split(
        nodes, np.flatnonzero(np.diff(assign_chunk_ids(weights, limit), prepend=-1))
    )[1:]


def _node_indices_per_tree(
    trees: Trees, nodes: np.ndarray, rows: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of tree ids with each row's index into ``nodes`` (or -1), flattened in tree-major order."""
    node_to_slot = _open_node_indices(trees, nodes)
    bins = rows["bins"].copy()
    for tree_ids in map(
        np.array,
        batched(np.unique(nodes["tree"]), _ROWS_AT_ONCE // max(len(rows), 1) + 1),
    ):
        yield tree_ids, node_to_slot.take(
            trees.walk(bins, trees.roots[tree_ids]).ravel()
        )


def visits(
    trees: Trees, nodes: np.ndarray, rows: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices and slots of the rows whose ``bins`` route them to ``nodes``, per batch of trees."""
    for _, slots in _node_indices_per_tree(trees, nodes, rows):
        matches = np.flatnonzero(slots >= 0)
        yield matches % len(rows), slots.take(matches)


def addressed(
    rows: np.ndarray, assignments: Iterator[tuple], group_ids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the packed ``rows`` assigned to each ``group`` of nodes, deduplicated within the group."""
    key_batches = (
        group_ids[slots] * len(rows) + row_indices
        for row_indices, slots, *_ in assignments
    )
    for target_groups, row_indices in _deduplicate_visits(key_batches, len(rows)):
        unique_groups, starts = np.unique(
            target_groups.astype(np.int32), return_index=True
        )
        packed = pa.array(
            [part.tobytes() for part in np.split(rows.take(row_indices), starts)[1:]],
            pa.binary(),
        )
        yield pa.record_batch({"group": unique_groups, "rows": packed})


def _merge_histograms(histograms: Iterator[Histogram]) -> Iterator[Histogram]:
    """Merge a task's histograms, flushing a partial result only when it exceeds ``_SUMS_PER_TASK``."""
    buffer, size = [], 0
    for histogram in histograms:
        buffer.append(histogram)
        size += histogram.sums.size
        if size > 2 * _SUMS_PER_TASK:
            buffer = [Histogram.total(buffer)]
            if (size := buffer[0].sums.size) > _SUMS_PER_TASK:
                yield buffer.pop()
                size = 0
    if buffer:
        yield Histogram.total(buffer)


def _deduplicate_visits(
    key_batches: Iterator[np.ndarray], n_rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield distinct (group, row) pairs from ``group * n_rows + row`` keys. Groups must not decrease across batches."""
    pending = np.empty(0, np.int64)
    for keys in filter(len, key_batches):
        merged = np.sort(np.append(pending, keys))
        merged = merged[np.diff(merged, prepend=-1) > 0]
        complete, pending = np.split(
            merged, [np.searchsorted(merged, merged[-1] // n_rows * n_rows)]
        )
        yield np.divmod(complete, n_rows)
    yield np.divmod(pending, n_rows)


def _open_node_indices(trees: Trees, nodes: np.ndarray) -> np.ndarray:
    """Map every node in ``trees`` to its index among the open ``nodes``, or -1 if it is not one of them."""
    slots = np.full(len(trees), -1, dtype=np.intp)
    slots[nodes["node"]] = np.arange(len(nodes))
    return slots


def partition_by_group(df: DataFrame, n_groups: int) -> GroupedData:
    """Group rows by ``group``, distributing the groups evenly across partitions."""
    return df.repartitionById(
        min(int(n_groups), shuffle_partitions(df)), "group"
    ).groupBy("group")


def _serialize_tree_slices(first: int, part: Trees) -> pa.RecordBatch:
    offsets = np.append(np.arange(0, len(part), _NODES_PER_SLICE), len(part)).astype(
        np.int32
    )
    starts = offsets[:-1]
    columns = {
        "first": np.full_like(starts, first),
        "n_roots": np.full_like(starts, len(part.roots)),
        "start": starts,
    }
    for name in NODE_FIELDS:
        values = getattr(part, name).ravel()
        columns[name] = pa.ListArray.from_arrays(
            offsets * (len(values) // len(part)), values
        )
    return pa.record_batch(columns)


def deserialize_tree_slices(slices: pa.Table) -> Iterator[tuple[int, Trees]]:
    """Reassemble parts from their slices and yield them in order, each with the index of its first tree."""
    slices, part_ids = slices.combine_chunks(), slices["first"].to_numpy()
    order = np.lexsort((slices["start"].to_numpy(), part_ids))
    for indices in np.split(
        order, np.flatnonzero(np.diff(part_ids[order], prepend=-1))
    )[1:]:
        part_slices = slices.take(indices)
        arrays = {
            name: part_slices[name].combine_chunks().flatten().to_numpy()
            for name in NODE_FIELDS
        }
        arrays["value"] = arrays["value"].reshape(len(arrays["left"]), -1)
        yield int(part_ids[indices[0]]), Trees(
            np.arange(part_slices["n_roots"][0].as_py()), depth=1, **arrays
        )
