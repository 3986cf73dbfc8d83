"""Exact nearest neighbour search by Euclidean distance, implemented as equi-joins on k-d tree cells.

Each query first searches its own cell to get an upper bound on the distance to its true neighbours, then searches
only the other cells that intersect this radius. In high dimensions most cells intersect it, so prefer
``approximate_neighbours`` for data with many features.

The top of the tree is built from a bounded sample. Oversized cells are split further on the executors,
so the number of points per cell stays roughly constant regardless of table size.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwright import storage
from foldwright.functions.vectors import to_grouped_list_array, splitmix64, to_matrix
from foldwright.plans.cell_search import (
    meet_in_cells,
    nearest_per_query,
    search_cells,
    drop_excess_duplicates,
)
from foldwright.plans.lots import cutoff_for_fraction
from foldwright.plans.small_tables import broadcast_if_small
from foldwright.plans.space_cells import KDTreeCells

POINTS_PER_CELL = 4_096
CELLS_PER_CUT = 4_096

_OVERSIZE_FACTOR = 4
_SAMPLES_PER_CELL = 16
_QUERY_BATCH_SIZE = 512
_SPLIT_NODE_SCHEMA = "cell bigint, id bigint, axis bigint, border double, first bigint"


def _containing_cell(cells: KDTreeCells) -> Column:
    return F.arrow_udf(
        lambda features: pa.array(cells.home(to_matrix(features))), "bigint"
    )("features")


def _find_cells_in_range(
    cells: KDTreeCells, features: pa.Array, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    points = to_matrix(features)
    query_indices = []
    cell_ids = []
    for start in range(0, len(points), _QUERY_BATCH_SIZE):
        batch_indices, batch_cell_ids = cells.within(
            points[start : start + _QUERY_BATCH_SIZE],
            limits[start : start + _QUERY_BATCH_SIZE],
        )
        query_indices.append(batch_indices + start)
        cell_ids.append(batch_cell_ids)
    return np.concatenate(query_indices), np.concatenate(cell_ids)


def _cells_within(cells: KDTreeCells) -> Column:
    @F.arrow_udf("array<bigint>")
    def cells_within(features, limits):
        query_indices, cell_ids = _find_cells_in_range(
            cells, features, limits.to_numpy()
        )
        return to_grouped_list_array(query_indices, pa.array(cell_ids), len(features))

    return cells_within("features", "limit")


def _split_cell(sample: pa.Table) -> pa.Table:
    cells = KDTreeCells.around(to_matrix(sample["features"]), _SAMPLES_PER_CELL)
    node_ids = np.arange(len(cells.axis))
    return pa.table(
        {"cell": sample["cell"].take(0 * node_ids), "id": node_ids, **vars(cells)}
    )


def _assign_subcells(rows: DataFrame, splits: DataFrame) -> DataFrame:
    """Assign each row of a split cell to its containing subcell or, if it has a ``limit``, to all subcells in range."""

    def traverse_subtree(nodes: pa.Table, cell_rows: pa.Table) -> pa.Table:
        cells = KDTreeCells(
            *(
                nodes.sort_by("id")[name].to_numpy()
                for name in ("axis", "border", "first")
            )
        )
        if "limit" in cell_rows.column_names:
            query_indices, leaf_ids = _find_cells_in_range(
                cells, cell_rows["features"], cell_rows["limit"].to_numpy()
            )
            cell_rows = cell_rows.take(query_indices)
        else:
            leaf_ids = cells.home(to_matrix(cell_rows["features"]))
        [subcell_ids] = splitmix64(nodes["cell"][:1].to_numpy(), leaf_ids).view(
            np.int64
        )
        return cell_rows.drop_columns("cell").append_column(
            "cell", pa.array(subcell_ids)
        )

    unsplit_rows = rows.join(
        broadcast_if_small(splits.filter("id = 0").select("cell")), "cell", "anti"
    )
    return meet_in_cells(splits, rows, traverse_subtree, rows.schema).unionByName(
        unsplit_rows
    )


@dataclass(frozen=True, eq=False)
class NeighbourIndex:
    """Spatial index of reference points ``(id, features, label)``, supporting searches for up to ``k`` neighbours.

    Each DataFrame in ``cuts`` holds the k-d tree nodes that split the oversized cells at one level.
    """

    cells: KDTreeCells
    points: DataFrame
    k: int
    cuts: list[DataFrame] = field(default_factory=list)

    @classmethod
    def build(cls, reference_df: DataFrame, n_rows: int, k: int) -> NeighbourIndex:
        """Build the k-d tree and assign each point to a cell. The partitioning affects performance, not results."""
        n_cells = min(max(n_rows // POINTS_PER_CELL, 6), CELLS_PER_CUT)
        sample = reference_df.filter(
            f"xxhash64(id) <= {cutoff_for_fraction(n_cells * _SAMPLES_PER_CELL / n_rows)}"
        )
        cells = KDTreeCells.around(
            to_matrix(sample.select("features").toArrow()["features"]),
            _SAMPLES_PER_CELL,
        )
        points = drop_excess_duplicates(
            reference_df.select("id", "features", "label"), k
        )
        points = storage.checkpoint(points.withColumn("cell", _containing_cell(cells)))
        splits = []

        max_cell_size = max(
            _OVERSIZE_FACTOR * POINTS_PER_CELL, 2 * k * _SAMPLES_PER_CELL
        )
        fraction_expr = f"least(count / {POINTS_PER_CELL}, {CELLS_PER_CUT}) * {_SAMPLES_PER_CELL} / count"
        while n_rows > max_cell_size:
            oversized = broadcast_if_small(
                points.groupBy("cell").count().filter(f"count > {max_cell_size}")
            )
            if oversized.isEmpty():
                break
            sample = points.join(oversized, "cell").filter(
                f"xxhash64(cell, id) / pow(2, 64) + 0.5 < {fraction_expr}"
            )
            splits.append(
                storage.checkpoint(
                    sample.groupBy("cell").applyInArrow(_split_cell, _SPLIT_NODE_SCHEMA)
                )
            )
            points = _assign_subcells(
                points.withColumnRenamed("id", "query"), splits[-1]
            ).withColumnRenamed("query", "id")
            points = storage.checkpoint(points)
        return cls(cells, points, k, splits)

    def with_neighbours(self, df: DataFrame) -> DataFrame:
        """Add the ``k`` reference points nearest to each row's ``features``, breaking ties by smallest id.

        The search uses only a row id and the features; the other columns are joined back once at the end.
        """

        def assign_leaf_cells(query_cells: DataFrame) -> DataFrame:
            for splits in self.cuts:
                query_cells = storage.checkpoint(_assign_subcells(query_cells, splits))
            return query_cells

        rows = storage.checkpoint(
            df.withColumn("_query", F.monotonically_increasing_id())
        )
        queries = rows.select(
            F.col("_query").alias("query"),
            "features",
            _containing_cell(self.cells).alias("cell"),
        )
        queries = assign_leaf_cells(queries)
        same_cell_matches = search_cells(
            self.points, queries.withColumn("limit", F.lit(np.inf)), self.k
        )
        initial_neighbours = storage.checkpoint(
            queries.join(nearest_per_query(same_cell_matches, self.k), "query", "left")
        )

        limit_expr = f"coalesce(get(neighbours, {self.k - 1}).squared_distance, double('inf')) AS limit"
        query_cells = initial_neighbours.selectExpr(
            "cell AS home", "query", "features", limit_expr
        )
        query_cells = assign_leaf_cells(
            query_cells.withColumn("cell", F.explode_outer(_cells_within(self.cells)))
        )
        other_cell_matches = search_cells(
            self.points, query_cells.filter("cell != home").drop("home"), self.k
        )
        neighbours = nearest_per_query(
            other_cell_matches.union(
                initial_neighbours.select(*other_cell_matches.columns)
            ),
            self.k,
        )
        return rows.join(
            neighbours.selectExpr("query AS _query", "neighbours"), "_query"
        ).drop("_query")
