"""Distributed forests. Without a depth limit a forest grows with its training data, so it stays partitioned.

To score a row, it is routed through the upper trees (``crown``) and shuffled to the subtree groups that it reaches.
Each group computes a partial sum over its trees, and a second shuffle aggregates those sums in a deterministic order.

A fitted forest reads its subtrees from a table. Cross-validation needs no table: held-out rows are sent to the tasks
that grow the subtrees, which score every forest size in the search in one traversal and then discard the subtrees.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from foldwright import storage
from foldwright.functions.vectors import rechunk_batches, to_list_array, to_matrix
from foldwright.models.base import OUTPUTS_COLUMN, FittedModel
from foldwright.models.trees import growth
from foldwright.models.trees.growth import UpperTrees, ForestGrower, Subtrees
from foldwright.models.trees.nodes import TreeEnsemble, Trees, check_broadcast_size
from foldwright.models.trees.splits import Binning, bin_indices
from foldwright.operators.preprocessing import FEATURES_COLUMN
from foldwright.plans.concurrency import shuffle_partitions
from foldwright.plans.small_tables import broadcast_if_small, local_frame

# A fitted forest up to this size is collected into arrays and sent to the tasks; a larger one stays in a table.
MAX_HELD_BYTES = 32 << 20

_BYTES_PER_GROUP = 32 << 20
_SUMS_PER_BLOCK = 4_000_000
_MAX_BLOCK_ROWS = 1 << 14
_SUM_SCHEMA = "block bigint, setting int, `group` int, places binary, sums binary"


@dataclass(frozen=True)
class ForestSize:
    """The limits that select a forest from a set of grown trees."""

    n_trees: int
    depth: int
    min_split: int

    def cut_from(self, trees: Trees, task: str) -> TreeEnsemble:
        """Return an ensemble pruned to this size, sharing the underlying arrays of ``trees``."""
        roots = trees.roots[: self.n_trees]
        pruned = dataclasses.replace(
            trees, roots=roots, depth=self.depth, min_split=self.min_split
        )
        return TreeEnsemble(
            task, pruned, np.where(trees.weight[roots] > 0, 1.0, 0.0), "mean"
        )


@dataclass(frozen=True, eq=False)
class _ForestScorer:
    """Scores rows with several sizes, or *settings*, of one forest."""

    crown: UpperTrees
    binning: Binning
    sizes: Sequence[ForestSize]

    @property
    def _row_type(self) -> np.dtype:
        return np.dtype([("place", "u2"), ("bins", "u1", (len(self.binning.edges),))])

    @property
    def _n_outputs(self) -> int:
        return self.crown.trees.value.shape[1]

    @property
    def _min_splits(self) -> np.ndarray:
        return np.array([size.min_split for size in self.sizes])

    @property
    def sums_per_row(self) -> int:
        return len(self.sizes) * self._n_outputs

    @property
    def _depths(self) -> np.ndarray:
        """The depth limit per setting and tree; -1 if the setting does not use the tree or its resample was empty."""
        trees = self.crown.trees
        depths = [
            np.where(np.arange(len(trees.roots)) < size.n_trees, size.depth, -1)
            for size in self.sizes
        ]
        return np.where(trees.weight[trees.roots] > 0, depths, -1)

    def _handover(self) -> tuple[np.ndarray, np.ndarray]:
        """Return, per setting, the terminal nodes of the upper trees and the remaining depth below each stub.

        A stub is the root of a subtree. The terminal node is -1 where traversal continues into a subtree.
        """
        stubs, depths = self.crown.stubs, self._depths
        terminals = self.crown.trees.ends(depths, self._min_splits)
        is_reached = terminals[:, stubs["node"]] == stubs["node"]
        terminals[:, stubs["node"]] = np.where(
            is_reached, -1, terminals[:, stubs["node"]]
        )
        stub_depths = self.crown.depths[stubs["tree"]] - stubs["levels"]
        return terminals, np.where(
            is_reached, depths[:, stubs["tree"]] - stub_depths, -1
        )

    def blocks(self, df: DataFrame, tag: str) -> DataFrame:
        """Pack ``df`` into blocks of binned ``rows`` and ``tags``, checkpointed to keep positions stable on retry."""
        n_rows = min(
            _SUMS_PER_BLOCK // (len(self.crown.depths) * self._n_outputs) + 1,
            _MAX_BLOCK_ROWS,
        )

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in rechunk_batches(batches, n_rows):
                for block in chunk.combine_chunks().to_batches(n_rows):
                    rows = np.empty(len(block), self._row_type)
                    rows["place"] = np.arange(len(block))
                    rows["bins"] = bin_indices(
                        self.binning.edges, to_matrix(block[FEATURES_COLUMN])
                    )
                    tags = pa.ListArray.from_arrays([0, len(block)], block[tag])
                    yield pa.record_batch({"tags": tags, "rows": [rows.tobytes()]})

        packed = df.select(tag, FEATURES_COLUMN).mapInArrow(
            pack, f"tags array<{dict(df.dtypes)[tag]}>, rows binary"
        )
        return storage.checkpoint(
            packed.withColumn("block", F.monotonically_increasing_id())
        )

    def _unpacked(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            for block, rows in zip(batch["block"].to_pylist(), batch["rows"]):
                yield block, np.frombuffer(rows.as_buffer(), self._row_type)

    def rows_by_group(self, blocks: DataFrame, group_ids: np.ndarray) -> DataFrame:
        """Return the ``rows`` of each ``block`` that reach each subtree ``group``."""

        def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block, rows in self._unpacked(batches):
                for batch in growth.addressed(
                    rows,
                    growth.visits(self.crown.trees, self.crown.stubs, rows),
                    group_ids,
                ):
                    if len(batch):
                        yield batch.append_column(
                            "block", pa.array(np.full(len(batch), block))
                        )

        return blocks.drop("tags").mapInArrow(
            route_rows, "`group` int, rows binary, block bigint"
        )

    def group_sums(
        self, group_rows: pa.Table, walk: Callable[[np.ndarray], Iterable[Subtrees]]
    ) -> Iterator[pa.RecordBatch]:
        """Yield one group's partial sums for the rows routed to it, using ``walk`` to traverse its subtrees."""
        blocks, (_, depths) = (
            list(self._unpacked(group_rows.to_batches())),
            self._handover(),
        )
        if not blocks:
            return
        rows = np.concatenate([block_rows for _, block_rows in blocks])
        totals = np.zeros((len(self.sizes), self._n_outputs, len(rows)))
        for first_stub, trees, row_indices, leaves in walk(rows):
            subtree_depths = depths[:, first_stub : first_stub + len(trees.roots)]
            active = np.flatnonzero(subtree_depths.max(axis=1) >= 0)
            values = self._values(trees)
            for setting, terminals in zip(
                active, trees.ends(subtree_depths[active], self._min_splits[active])
            ):
                _add_values(totals[setting], values, terminals, row_indices, leaves)
        bounds = pairwise(
            np.cumsum([0, *(len(block_rows) for _, block_rows in blocks)])
        )
        for (block, block_rows), (start, stop) in zip(blocks, bounds):
            yield _pack_sums(
                block,
                group_rows["group"][0].as_py(),
                block_rows,
                totals[:, :, start:stop],
            )

    def _values(self, trees: Trees) -> np.ndarray:
        """Return node values shaped ``[output, node]``, padded so that node -1 maps to zero."""
        return np.pad(self.binning.means(trees).T, ((0, 0), (0, 1)))

    def _crown_sums(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield partial sums for decision paths that end in the upper trees, before reaching a subtree."""
        trees, (terminals, _) = self.crown.trees, self._handover()
        values = self._values(trees)
        contributes = trees.is_leaf & (terminals >= 0).any(axis=0)
        for block, rows in self._unpacked(batches):
            totals = np.zeros((len(self.sizes), self._n_outputs, len(rows)))
            bins = rows["bins"].copy()
            for root in trees.roots[:, None] if contributes.any() else ():
                [leaves] = trees.walk(bins, root)
                if len(row_indices := np.flatnonzero(contributes.take(leaves))):
                    totals[:, :, row_indices] += values[
                        :, terminals[:, leaves.take(row_indices)]
                    ].swapaxes(0, 1)
            yield _pack_sums(block, -1, rows, totals)

    def outputs(self, blocks: DataFrame, group_sums: DataFrame, tag: str) -> DataFrame:
        """Eagerly compute the mean ``output`` over the trees for each row's ``tag`` and each ``setting``."""
        n_trees = (self._depths >= 0).sum(axis=1)
        n_outputs = self._n_outputs
        binning = self.binning

        def compute_means(block: pa.Table, sums: pa.Table) -> pa.Table:
            totals = np.zeros((n_outputs, len(block["tags"][0])))
            sums = sums.sort_by("group")
            for row_indices, values in zip(sums["places"], sums["sums"]):
                row_indices = np.frombuffer(row_indices.as_buffer(), "u2").astype(
                    np.intp
                )
                for total, partial_sums in zip(
                    totals, np.frombuffer(values.as_py()).reshape(n_outputs, -1)
                ):
                    np.add.at(total, row_indices, partial_sums)
            means = np.clip(
                totals.T / n_trees[block["setting"][0].as_py()],
                binning.lowest,
                binning.highest,
            )
            return block.select(["setting", "tags"]).append_column(
                "outputs", to_list_array(means[None])
            )

        keys = ("block", "setting")
        n_partitions = shuffle_partitions(blocks)
        sums = group_sums.union(
            blocks.drop("tags").mapInArrow(self._crown_sums, _SUM_SCHEMA)
        )
        tags = blocks.selectExpr(
            "block AS block",
            f"explode(sequence(0, {len(self.sizes) - 1})) AS setting",
            "tags",
        )
        tags, sums = (
            df.repartition(n_partitions, *keys).groupBy(*keys) for df in (tags, sums)
        )
        schema = f"setting int, tags {dict(blocks.dtypes)['tags']}, outputs array<array<double>>"
        means = storage.checkpoint(
            tags.cogroup(sums).applyInArrow(compute_means, schema)
        )
        return means.selectExpr(
            "setting", f"inline(arrays_zip(tags, outputs)) AS ({tag}, output)"
        )


def _add_values(
    totals: np.ndarray,
    values: np.ndarray,
    ends: np.ndarray,
    rows: np.ndarray,
    leaves: np.ndarray,
) -> None:
    for total, node_values in zip(totals, values):
        np.add.at(total, rows, node_values.take(ends).take(leaves))


def _pack_sums(
    block: int, group: int, rows: np.ndarray, totals: np.ndarray
) -> pa.RecordBatch:
    settings = np.flatnonzero(totals.any(axis=(1, 2))).astype(np.int32)
    columns = {
        "block": np.full(len(settings), block),
        "setting": settings,
        "group": np.full_like(settings, group),
        "places": pa.array([rows["place"].tobytes()] * len(settings), pa.binary()),
        "sums": pa.array(
            [totals[setting].tobytes() for setting in settings], pa.binary()
        ),
    }
    return pa.record_batch(columns)


def grow_and_score_forests(
    grower: ForestGrower,
    frame: DataFrame,
    binning: Binning,
    sizes: Sequence[ForestSize],
    held_out: DataFrame,
) -> DataFrame:
    """Grow a forest of each size on ``frame`` and return ``setting``, ``label`` and ``output`` for ``held_out``."""
    with grower.binned(frame) as chunks:
        upper_trees = grower.crown(chunks, _depth_limits(sizes))
        scorer = _ForestScorer(upper_trees, binning, sizes)
        group_ids = grower.groups(upper_trees)

        def grow_and_score(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            packed = pa.Table.from_batches(batches)
            stubs = np.flatnonzero(group_ids == packed["group"][0].as_py())
            eval_rows, packed = packed.filter(
                packed["block"].is_valid()
            ), packed.filter(packed["block"].is_null())
            yield from scorer.group_sums(
                eval_rows,
                lambda rows: grower.subtrees(upper_trees, stubs, packed, rows),
            )

        blocks = scorer.blocks(held_out, "label")
        rows = grower.rows_by_group(chunks, upper_trees, group_ids)
        rows = rows.unionByName(
            scorer.rows_by_group(blocks, group_ids), allowMissingColumns=True
        )
        sums = growth.partition_by_group(
            rows, group_ids.max(initial=0) + 1
        ).applyInArrow(grow_and_score, _SUM_SCHEMA)
        return scorer.outputs(blocks, sums, "label")


def _depth_limits(sizes: Sequence[ForestSize]) -> np.ndarray:
    """Return each tree's maximum depth across the forest sizes that use it."""
    n_trees = max(size.n_trees for size in sizes)
    return np.array(
        [
            max(size.depth for size in sizes if size.n_trees > tree)
            for tree in range(n_trees)
        ]
    )


def grow_forests(
    grower: ForestGrower,
    frame: DataFrame,
    binning: Binning,
    sizes: Sequence[ForestSize],
    task: str,
) -> list[TreeEnsemble | StoredForest]:
    """Fit a forest of each size. Subtrees that may be too large to collect are checkpointed first, then measured."""
    with grower.binned(frame) as chunks:
        upper = grower.crown(chunks, _depth_limits(sizes))
        subtrees, n_nodes = grower.subtree_table(chunks, upper), grower.most_nodes(
            upper.trees, upper.stubs
        )
        if upper.bytes_of(n_nodes).sum() > MAX_HELD_BYTES:
            subtrees = storage.checkpoint(subtrees)
            node_counts = (
                subtrees.groupBy("first")
                .agg(F.sum(F.size("left")).alias("n"))
                .toArrow()
            )
            n_nodes = np.bincount(
                node_counts["first"].to_numpy(),
                node_counts["n"].to_numpy(),
                len(upper.stubs),
            )
            if (n_bytes := upper.bytes_of(n_nodes).sum()) > MAX_HELD_BYTES:
                grower.check_size(upper.trees.nbytes + n_bytes)
                return [
                    StoredForest(task, binning, upper, subtrees, n_nodes, size)
                    for size in sizes
                ]
        trees = binning.restored(
            upper.completed(subtrees, n_nodes), means_of_labels=True
        )
    grower.check_size(trees.nbytes)
    return [size.cut_from(trees, task) for size in sizes]


@dataclass(frozen=True, eq=False)
class StoredForest(FittedModel):
    """A forest whose ``subtrees`` are stored in a distributed table.

    ``n_nodes`` holds the node count of each batch of subtrees, at the index of the batch's first stub.
    """

    binning: Binning
    crown: UpperTrees
    subtrees: DataFrame
    n_nodes: np.ndarray
    size: ForestSize

    @cached_property
    def fetched(self) -> TreeEnsemble:
        """The forest collected into arrays, for callers that cannot shuffle. It must fit in this process's memory."""
        check_broadcast_size(int(self.crown.bytes_of(self.n_nodes).sum()))
        trees = self.binning.restored(
            self.crown.completed(self.subtrees, self.n_nodes), means_of_labels=True
        )
        return self.size.cut_from(trees, self.task)

    def predictor(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps a feature matrix to an output matrix. Collects the forest."""
        return self.fetched.predictor()

    def leaf_id(self, tree: int = 0) -> Column:
        """Return the id of the leaf that a row's ``features`` reach in the given tree. Collects the forest."""
        return self.fetched.leaf_id(tree)

    @classmethod
    def with_outputs(cls, models: Sequence[StoredForest], df: DataFrame) -> DataFrame:
        """Add the outputs of ``models``, which must be different sizes of the same grown trees.

        A streaming DataFrame cannot be shuffled to the subtrees, so in that case the forests are collected.
        """
        if df.isStreaming:
            return TreeEnsemble.with_outputs([model.fetched for model in models], df)
        scorer = _ForestScorer(
            models[0].crown, models[0].binning, [model.size for model in models]
        )
        rows = storage.checkpoint(
            df.withColumn("_query", F.monotonically_increasing_id())
        )
        blocks = scorer.blocks(rows, "_query")
        outputs = scorer.outputs(
            blocks, models[0]._group_sums(scorer, blocks), "_query"
        )
        sorted_outputs = F.expr(
            f"sort_array(collect_list(struct(setting, output))).output AS {OUTPUTS_COLUMN}"
        )
        return rows.join(outputs.groupBy("_query").agg(sorted_outputs), "_query").drop(
            "_query"
        )

    def _group_sums(self, scorer: _ForestScorer, blocks: DataFrame) -> DataFrame:
        """Compute the partial sums of each subtree group.

        To handle skew, a group that many rows reach is replicated across tiles, each scoring a subset of those rows.
        """
        upper = self.crown
        first_stubs = np.flatnonzero(self.n_nodes)
        groups = growth.assign_chunk_ids(
            upper.bytes_of(self.n_nodes[first_stubs]), _BYTES_PER_GROUP
        )
        rows = scorer.rows_by_group(
            blocks, np.repeat(groups, np.diff(first_stubs, append=len(upper.stubs)))
        )
        load = f"sum(length(rows)) * {1 + 8 * scorer.sums_per_row / len(self.binning.edges)}D / {_BYTES_PER_GROUP}"
        tile_counts = broadcast_if_small(
            rows.groupBy("group").agg(F.expr(f"int(ceil({load})) AS tiles"))
        )
        lookup = local_frame(
            blocks.sparkSession,
            zip(first_stubs.tolist(), groups.tolist()),
            "first int, `group` int",
        )
        subtrees = self.subtrees.join(F.broadcast(lookup), "first")

        def group_by_tile(df: DataFrame, tile_expr: str) -> GroupedData:
            df = df.join(tile_counts, "group").selectExpr(
                *(f"`{name}` AS `{name}`" for name in df.columns), tile_expr
            )
            return df.repartition(shuffle_partitions(df), "group", "tile").groupBy(
                "group", "tile"
            )

        def score(slices: pa.Table, packed: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                scorer.group_sums(
                    packed, lambda rows: _traverse_subtrees(upper, slices, rows)
                )
            )

        salted_rows = group_by_tile(rows, "int(pmod(xxhash64(block), tiles)) AS tile")
        replicated_subtrees = group_by_tile(
            subtrees, "explode(sequence(0, tiles - 1)) AS tile"
        )
        return replicated_subtrees.cogroup(salted_rows).applyInArrow(score, _SUM_SCHEMA)


def _traverse_subtrees(
    upper_trees: UpperTrees, slices: pa.Table, rows: np.ndarray
) -> Iterator[Subtrees]:
    find_rows = upper_trees.finder(growth.visits, rows)
    bins = rows["bins"].copy()
    for first, trees in growth.deserialize_tree_slices(slices):
        idx, roots = find_rows(first, len(trees.roots))
        yield Subtrees(
            first,
            trees,
            idx,
            dataclasses.replace(trees, depth=len(trees)).descend(bins, idx, roots),
        )
