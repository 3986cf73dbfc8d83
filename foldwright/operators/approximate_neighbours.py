"""Approximate nearest neighbour search for high-dimensional vectors, with measured recall.

Points are partitioned into fixed-size buckets by cluster pruning (Chierichetti et al., 2007): an oversized cell samples
some of its points as leaders, and every point and query is assigned to its nearest leader. A query is compared only
with its own bucket, so the number of candidates per tree is independent of the table size. Independent trees are added
until the recall, measured against a brute-force search for a few hundred sampled queries, reaches its target.

Vectors that are clustered or have a low intrinsic dimension need about the same number of trees at any table size.
Unstructured vectors need more as the table grows, under every known method. To avoid a shuffle per tree, the vectors
are partitioned a few times, also by leader, into regions that fit in a task. Each task builds many trees on its region.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwright import storage
from foldwright.functions.vectors import (
    squared_distances,
    reduce_precision,
    to_list_array,
    to_matrix,
    xxhash64,
)
from foldwright.operators.sampling import DEFAULT_SEED
from foldwright.plans import cell_search
from foldwright.plans.concurrency import shuffle_partitions
from foldwright.plans.small_tables import broadcast_if_small
from foldwright.plans.top_rows import top_per_group

BUCKET_POINTS = 256
MAX_LEADERS = 512
REGION_VALUES = 1 << 20

# A bucket or region is split again if it exceeds its target size by more than this factor.
_OVERSIZE_FACTOR = 4
_FIRST_TREES, _MAX_TREES_AT_ONCE = 4, 128
_PARTITIONINGS_PER_BATCH = 8
_ROWS_AT_ONCE = 512
_TRIAL_QUERIES = 400


def approximate_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 5,
    recall: float = 0.85,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``neighbours`` column to the queries ``(id, features)`` by searching the corpus ``(id, features, label)``.

    Each query gets ``k`` points (all, if there are fewer), excluding the one with its own id, sorted by exact distance
    and id. At least a ``recall`` fraction of them are no farther than the true ``k``-th nearest neighbour, as estimated
    from a sample of the queries. ``compared`` counts each query's candidates.
    """
    if not 0 < recall < 1:
        raise ValueError(f"recall must lie between 0 and 1, not {recall}")
    points = storage.checkpoint(
        cell_search.drop_excess_duplicates(
            corpus.select("id", "features", "label"), k + 1
        )
    )
    n_points, n_dims = points.selectExpr(
        "count(*)", "greatest(max(size(features)), 1)"
    ).first()
    if not n_points:
        empty_neighbours = F.array().cast(cell_search.NEIGHBOURS_TYPE)
        return queries.withColumns(
            {"neighbours": empty_neighbours, "compared": F.lit(0).cast("bigint")}
        )
    rows = points.selectExpr("id AS query", "features", "label", "true AS is_known")
    rows = rows.union(queries.selectExpr("id", "features", "NULL", "false"))
    non_self = F.expr(
        f"slice(filter(neighbours, neighbour -> neighbour.id != query), 1, {k})"
    )
    exact = storage.checkpoint(
        _trial_search(queries, points, k + 1, seed).select(
            "query", non_self.alias("truth")
        )
    )
    # Aim two standard errors above the requested recall, so that it holds for all queries and not just the sample.
    target = min(
        recall + 2 * math.sqrt(recall * (1 - recall) / (k * _TRIAL_QUERIES)),
        (1 + recall) / 2,
    )

    region_points = max(REGION_VALUES // n_dims, BUCKET_POINTS)
    top_k = None
    trees = range(_FIRST_TREES if n_points > _OVERSIZE_FACTOR * BUCKET_POINTS else 1)
    while True:
        batch = _search_trees(rows, n_points, region_points, trees, k + 1, seed)
        top_k = storage.checkpoint(
            cell_search.nearest_per_query(
                batch if top_k is None else batch.union(top_k), k + 1
            )
        )
        measured = _compute_recall(top_k.withColumn("neighbours", non_self), exact)
        if (
            measured >= target
            and top_k.filter(F.size("neighbours") < min(k + 1, n_points)).isEmpty()
        ):
            return queries.join(
                top_k.withColumn("neighbours", non_self).withColumnRenamed(
                    "query", "id"
                ),
                "id",
            )
        n_trees = math.ceil(
            1.2
            * trees.stop
            * math.log(1 - target)
            / math.log(1 - min(max(measured, 0.01), target))
        )
        trees = range(trees.stop, min(n_trees, trees.stop + _MAX_TREES_AT_ONCE))


def _trial_search(
    queries: DataFrame, points: DataFrame, k: int, seed: int
) -> DataFrame:
    sample = queries.orderBy(F.xxhash64(F.lit(seed), "id")).limit(_TRIAL_QUERIES)
    sample = sample.repartition(shuffle_partitions(sample), "id")
    probes = sample.selectExpr(
        "explode(array(0L)) AS cell",
        "id AS query",
        "features",
        "double('inf') AS limit",
    )
    candidates = cell_search.search_cells(
        points.selectExpr("*", "explode(array(0L)) AS cell"), probes, k
    )
    return cell_search.nearest_per_query(candidates, k)


def _compute_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    hits_expr = "filter(neighbours.squared_distance, distance -> distance <= array_max(truth.squared_distance))"
    recall_expr = f"coalesce(try_divide(sum(size({hits_expr})), sum(size(truth))), 1D)"
    return (
        results.join(F.broadcast(ground_truth), "query")
        .selectExpr(recall_expr)
        .first()[0]
    )


def _search_trees(
    rows: DataFrame, n_points: int, region_points: int, trees: range, k: int, seed: int
) -> DataFrame:
    """Search the given range of trees and return one row per query and partitioning."""
    tree_ids = rows.sparkSession.range(trees.start, trees.stop, numPartitions=1)
    roots = [
        root for [root] in tree_ids.selectExpr(f"xxhash64({seed}L, int(id))").collect()
    ]
    bucketize = partial(_build_buckets, BUCKET_POINTS, MAX_LEADERS)

    def search(points: pa.Table, probes: pa.Table) -> pa.Table:
        region = (
            points["id"].to_numpy(),
            to_matrix(points["features"]),
            to_matrix(probes["features"]),
        )
        task_roots = (
            roots[points["deal"][0].as_py() :: _PARTITIONINGS_PER_BATCH]
            if len(points) and len(probes)
            else []
        )
        return cell_search.search_buckets(
            points, probes, [bucketize(root, *region) for root in task_roots], k
        )

    assigned = _assign_regions(
        rows,
        n_points,
        region_points,
        [~root for root in roots[:_PARTITIONINGS_PER_BATCH]],
    )
    points = assigned.filter("is_known").withColumnRenamed("query", "id")
    probes = assigned.filter("NOT is_known")
    return cell_search.meet_in_cells(
        points,
        probes,
        search,
        cell_search.SEARCH_RESULT_SCHEMA,
        _OVERSIZE_FACTOR * region_points,
    )


def _assign_regions(
    rows: DataFrame, n_points: int, size: int, roots: list[int]
) -> DataFrame:
    """Assign each row a ``cell`` per partitioning (``deal``). Regions that remain oversized are searched in tiles."""
    partitionings = F.posexplode(F.lit(roots).cast("array<bigint>")).alias(
        "deal", "cell"
    )
    if n_points <= _OVERSIZE_FACTOR * size:
        return rows.select("*", partitionings)
    assigned = _assign_initial_cells(
        rows, partitionings, min(n_points // size, MAX_LEADERS)
    )
    for _ in range(math.ceil(math.log(n_points / size, MAX_LEADERS))):
        points = assigned.filter("is_known").withColumnRenamed("query", "id")
        oversized = broadcast_if_small(
            points.groupBy("cell").count().filter(f"count > {_OVERSIZE_FACTOR * size}")
        )
        if oversized.isEmpty():
            break
        candidates = points.join(oversized, "cell").withColumn(
            "child", F.xxhash64("cell", "id")
        )
        leaders = top_per_group(candidates, ["cell"], ["child"], MAX_LEADERS).filter(
            f"rank * {size}L <= count"
        )
        leaders = leaders.repartition(shuffle_partitions(leaders), "child")
        reassigned = cell_search.meet_in_cells(
            leaders, assigned, _assign_to_leaders, assigned.schema
        )
        assigned = storage.checkpoint(
            reassigned.unionByName(assigned.join(oversized, "cell", "anti"))
        )
    return assigned


def _assign_initial_cells(
    rows: DataFrame, partitionings: Column, n_leaders: int
) -> DataFrame:
    """Assign rows to the top-level leaders, which are few enough to send to every task and so avoid a shuffle."""
    points = rows.filter("is_known")
    candidates = points.select("query", partitionings).withColumn(
        "child", F.xxhash64("cell", "query")
    )
    sampled = points.join(
        F.broadcast(top_per_group(candidates, ["deal"], ["child"], n_leaders)), "query"
    )
    sampled = sampled.select("deal", "child", "features").toArrow().sort_by("child")
    leader_tables = [
        sampled.filter(sampled["deal"].to_numpy() == i)
        for i in np.unique(sampled["deal"])
    ]
    leaders = [
        (table["child"].to_numpy(), to_matrix(table["features"]))
        for table in leader_tables
    ]

    @F.arrow_udf("array<bigint>")
    def find_regions(features):
        x = to_matrix(features)
        return to_list_array(
            np.column_stack(
                [
                    cell_ids[_nearest_leaders(x, vectors)]
                    for cell_ids, vectors in leaders
                ]
            )
        )

    return rows.select(
        "*", F.posexplode(find_regions("features")).alias("deal", "cell")
    )


def _assign_to_leaders(leaders: pa.Table, rows: pa.Table) -> pa.Table:
    leaders = leaders.sort_by("child")
    nearest = _nearest_leaders(
        to_matrix(rows["features"]), to_matrix(leaders["features"])
    )
    return rows.drop_columns("cell").append_column(
        "cell", leaders["child"].take(nearest)
    )


def _nearest_leaders(x: np.ndarray, leaders: np.ndarray) -> np.ndarray:
    nearest = np.empty(len(x), np.intp)
    for start in range(0, len(x), _ROWS_AT_ONCE):
        batch = slice(start, start + _ROWS_AT_ONCE)
        nearest[batch] = reduce_precision(squared_distances(x[batch], leaders)).argmin(
            axis=1
        )
    return nearest


def _build_buckets(
    size: int,
    most_leaders: int,
    root: int,
    ids: np.ndarray,
    points: np.ndarray,
    queries: np.ndarray,
) -> Iterator[tuple]:
    """Yield the point and query indices per bucket of one tree. Buckets that remain oversized are searched in full."""

    def partition(
        x: np.ndarray, indices: np.ndarray, leaders: np.ndarray
    ) -> list[np.ndarray]:
        nearest = _nearest_leaders(x[indices], leaders)
        order = np.argsort(nearest, kind="stable")
        return np.split(
            indices[order], np.searchsorted(nearest[order], np.arange(1, len(leaders)))
        )

    max_depth = 1 + math.ceil(math.log(len(points) / size, most_leaders))
    cells = [(root, np.arange(len(points)), np.arange(len(queries)), max_depth)]
    while cells:
        cell_id, point_idx, query_idx, remaining_depth = cells.pop()
        if len(point_idx) <= _OVERSIZE_FACTOR * size or not remaining_depth:
            yield point_idx, query_idx
            continue
        child_ids = xxhash64(np.array([cell_id]), ids[point_idx])
        sampled = np.argsort(child_ids)[: min(len(point_idx) // size, most_leaders)]
        leaders = points[point_idx[sampled]]
        parts = zip(
            child_ids[sampled],
            partition(points, point_idx, leaders),
            partition(queries, query_idx, leaders),
        )
        cells += [(*part, remaining_depth - 1) for part in parts if len(part[2])]
