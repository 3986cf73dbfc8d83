"""Array-based storage for fitted decision trees, and aggregation of their predictions in an ensemble."""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwright.functions.vectors import softmax, to_matrix
from foldwright.models.base import MatrixModel
from foldwright.operators.preprocessing import FEATURES_COLUMN

NODE_FIELDS = ("feature", "threshold", "left", "value", "weight")
# Trees are sent to every prediction task, and Spark requires a serialized function to be under 2 GiB.
MAX_SHIPPED_BYTES = 1_900 << 20

_TRAVERSAL_BATCH_SIZE = 16_384
_COMPACTION_INTERVAL = 6


@dataclass(frozen=True, eq=False)
class Trees:
    """Node arrays for one or more trees. A row goes to ``left``, or to ``left + 1`` if above the ``threshold``.

    A leaf is its own left child and has an infinite threshold. Traversal stops after ``depth`` steps, or at a node
    whose training ``weight`` is below ``min_split``, so a smaller forest can share the arrays of a larger one.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    weight: np.ndarray
    depth: int = 0
    min_split: int = 0

    @classmethod
    def unsplit(cls, n_trees: int, n_outputs: int = 1) -> Trees:
        """Create single-leaf trees with the value 0."""
        nodes = np.arange(n_trees, dtype=np.int32)
        values = np.zeros((n_trees, n_outputs))
        weights = np.zeros(n_trees)
        return cls(
            nodes,
            np.zeros_like(nodes),
            np.full(n_trees, np.inf),
            nodes.copy(),
            values,
            weights,
        )

    @classmethod
    def joined(cls, parts: Sequence[Trees]) -> Trees:
        """Concatenate the trees of all parts, in order."""
        placeholders = cls.unsplit(
            sum(len(part.roots) for part in parts), parts[0].value.shape[1]
        )
        return placeholders.grafted(placeholders.roots, parts)

    def __len__(self) -> int:
        return len(self.left)

    @property
    def nbytes(self) -> int:
        """The total size of the node arrays in bytes."""
        return sum(getattr(self, name).nbytes for name in NODE_FIELDS)

    @property
    def is_leaf(self) -> np.ndarray:
        """A boolean mask of the leaf nodes."""
        return np.isinf(self.threshold)

    def grafted(self, leaves: np.ndarray, parts: Sequence[Trees]) -> Trees:
        """Replace ``leaves`` with the trees in ``parts``, in order. Each part's roots must be its first nodes."""
        n_new_nodes = sum(len(part) - len(part.roots) for part in parts)
        padding = Trees.unsplit(n_new_nodes, self.value.shape[1])
        arrays = {
            name: np.concatenate([getattr(self, name), getattr(padding, name)])
            for name in NODE_FIELDS
        }
        next_id = len(self)
        for part in parts:
            replaced, leaves = np.split(leaves, [len(part.roots)])
            node_ids = np.append(
                replaced, np.arange(next_id, next_id + len(part) - len(replaced))
            )
            next_id += len(part) - len(replaced)
            for name, array in arrays.items():
                array[node_ids] = (
                    node_ids[part.left] if name == "left" else getattr(part, name)
                )
        return dataclasses.replace(
            self, depth=self.depth + max(part.depth for part in parts), **arrays
        )

    def in_level_order(self) -> Trees:
        """Return the same trees with their nodes renumbered in breadth-first order, left to right."""
        levels = [self.roots]
        while len(levels[-1]):
            parents = levels[-1][np.isfinite(self.threshold.take(levels[-1]))]
            levels.append((self.left[parents, None] + [0, 1]).ravel())
        order = np.concatenate(levels)
        new_ids = np.empty_like(self.left)
        new_ids[order] = np.arange(len(order))
        arrays = {name: getattr(self, name).take(order, axis=0) for name in NODE_FIELDS}
        return dataclasses.replace(
            self,
            **arrays | {"roots": new_ids[self.roots], "left": new_ids[arrays["left"]]},
        )

    def walk(self, x: np.ndarray, roots: np.ndarray | None = None) -> np.ndarray:
        """Return each row's terminal node id, indexed by ``[tree, row]``."""
        roots = self.roots if roots is None else roots
        terminal_nodes = self.descend(
            x, np.tile(np.arange(len(x)), len(roots)), np.repeat(roots, len(x))
        )
        return terminal_nodes.reshape(len(roots), len(x))

    def descend(
        self, x: np.ndarray, rows: np.ndarray, start_nodes: np.ndarray
    ) -> np.ndarray:
        """Return the terminal node for each row index in ``rows``, traversing from its entry in ``start_nodes``."""
        terminal_nodes = start_nodes.astype(np.intp)
        values = x.ravel()
        row_offsets = rows * x.shape[1]
        active = np.arange(len(terminal_nodes))
        nodes = terminal_nodes
        for step in range(1, self.depth + 1):
            exceeds = values.take(
                row_offsets + self.feature.take(nodes)
            ) > self.threshold.take(nodes)
            prev_nodes = nodes
            nodes = np.add(self.left.take(nodes), exceeds, dtype=np.intp)
            if self.min_split > 2:
                nodes = np.where(
                    self.weight.take(prev_nodes) < self.min_split, prev_nodes, nodes
                )
            if step % _COMPACTION_INTERVAL == 0:
                terminal_nodes[active], moved = nodes, np.flatnonzero(
                    nodes != prev_nodes
                )
                active = active[moved]
                row_offsets = row_offsets[moved]
                nodes = nodes[moved]
                if not len(moved):
                    break
        terminal_nodes[active] = nodes
        return terminal_nodes

    def ends(self, max_depths: np.ndarray, min_splits: np.ndarray) -> np.ndarray:
        """Map each node to itself, or to the ancestor where ``max_depths[setting, tree]`` or ``min_splits`` prunes it.

        The result is indexed by ``[setting, node]``. A negative depth excludes a tree, and its nodes map to -1.
        """
        end_nodes = np.empty((len(self), len(max_depths)), np.int32)
        end_nodes[self.roots] = np.where(max_depths < 0, -1, self.roots).T
        nodes, remaining_depth = self.roots, max_depths.T
        while len(internal := np.flatnonzero(np.isfinite(self.threshold.take(nodes)))):
            internal = np.repeat(internal, 2)
            parents = nodes.take(internal)
            remaining_depth = remaining_depth.take(internal, axis=0) - 1
            nodes = self.left.take(parents) + (np.arange(len(parents)) & 1)
            is_reachable = (remaining_depth >= 0) & (
                self.weight.take(parents)[:, None] >= min_splits
            )
            end_nodes[nodes] = np.where(
                is_reachable, nodes[:, None], end_nodes.take(parents, axis=0)
            )
        return end_nodes.T

    def predict(self, x: np.ndarray, roots: np.ndarray | None = None) -> np.ndarray:
        """Return the values of each row's terminal node, indexed by ``[tree, row, output]``."""
        return self.value.take(self.walk(x, roots), axis=0)


def check_broadcast_size(n_bytes: int) -> None:
    """Raise ``ValueError`` if the trees are too large to send to the executors."""
    if n_bytes > MAX_SHIPPED_BYTES:
        raise ValueError(
            f"The trees take {n_bytes:,} bytes, too many to send to the executors"
        )


def _sum(trees: Trees, weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Sum weighted predictions one tree at a time, so a row's result does not depend on the batch size."""
    total = 0.0
    trees_per_batch = _TRAVERSAL_BATCH_SIZE // max(len(x), 1) + 1
    for start in range(0, len(weights), trees_per_batch):
        for values, weight in zip(
            trees.predict(x, trees.roots[start : start + trees_per_batch]),
            weights[start:],
        ):
            total = total + values * weight
    return total


def _mean(trees: Trees, weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    return np.clip(
        _sum(trees, weights, x) / weights.sum(), trees.value.min(), trees.value.max()
    )


def _softmax(trees: Trees, weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    return softmax(_sum(trees, weights, x))


def _median(trees: Trees, weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    values = trees.predict(x)[:, :, 0].T
    order = np.argsort(values, axis=1, kind="stable")
    cumulative_weights = np.cumsum(weights[order], axis=1)
    median_indices = np.argmax(
        cumulative_weights >= cumulative_weights[:, -1:] / 2, axis=1, keepdims=True
    )
    return np.take_along_axis(
        values, np.take_along_axis(order, median_indices, axis=1), axis=1
    )


_COMBINATIONS = {"sum": _sum, "mean": _mean, "softmax": _softmax, "median": _median}


@dataclass(frozen=True, eq=False)
class TreeEnsemble(MatrixModel):
    """Combines tree predictions by weighted sum, mean or median, or by the softmax of their sum.

    Each tree's weight is either a scalar or a vector that distributes its single value across the outputs.
    """

    trees: Trees
    weights: np.ndarray
    combination: str

    @property
    def gives_probabilities(self) -> bool:
        return super().gives_probabilities and self.combination != "sum"

    @classmethod
    def with_outputs(cls, models: Sequence[TreeEnsemble], df: DataFrame) -> DataFrame:
        check_broadcast_size(
            sum({id(model.trees.left): model.trees.nbytes for model in models}.values())
        )
        return super().with_outputs(models, df)

    def predictor(self) -> Callable[[np.ndarray], np.ndarray]:
        return partial(_COMBINATIONS[self.combination], self.trees, self.weights)

    def leaf_id(self, tree: int = 0) -> Column:
        """Return a column with the id of the leaf that each row's ``features`` reach in the given tree."""
        traverse = partial(self.trees.walk, roots=self.trees.roots[[tree]])
        return F.arrow_udf(
            lambda features: pa.array(traverse(to_matrix(features))[0], pa.int64()),
            "bigint",
        )(FEATURES_COLUMN)
