"""K-nearest-neighbour search that cogroups queries with the known points in the cells they probe."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldwright.functions.vectors import (
    to_grouped_list_array,
    squared_distances,
    to_matrix,
)
from foldwright.plans.concurrency import shuffle_partitions
from foldwright.plans.small_tables import broadcast_if_small
from foldwright.plans.top_rows import top_per_group

NEIGHBOURS_TYPE = "array<struct<squared_distance double, id bigint, label double>>"
SEARCH_RESULT_SCHEMA = f"query bigint, neighbours {NEIGHBOURS_TYPE}, compared bigint"
MAX_GROUP_ROWS = 20_000

_DISTANCES_PER_CHUNK = 250_000
# Empty result: (query indices, point indices, squared distances).
_NO_PAIRS = np.empty(0, int), np.empty(0, int), np.empty(0)


def drop_excess_duplicates(known: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` smallest ids per ``features`` vector, as further duplicates can never be in the top ``k``."""
    return top_per_group(known, ["features"], ["id"], k).drop("rank")


def meet_in_cells(
    known: DataFrame,
    visits: DataFrame,
    work: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str | StructType,
    most_rows: int | None = None,
) -> DataFrame:
    """Cogroup ``known (cell, id, ...)`` and ``visits (cell, query, ...)`` by cell and apply ``work`` to each group.

    Oversized cells are salted into tiles, so that each group has at most roughly ``most_rows`` rows (by default
    ``MAX_GROUP_ROWS``) on either side.
    """
    most_rows = most_rows or MAX_GROUP_ROWS

    def count_salts(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.expr(f"int(ceil(count(*) / {most_rows})) AS {side}_parts")
        )

    salt_counts_df = broadcast_if_small(
        count_salts(known, "known").join(count_salts(visits, "visit"), "cell")
    )
    tile_keys = ("cell", "known_part", "visit_part")

    def group_by_tile(
        df: DataFrame, side: str, id_column: str, other_side: str
    ) -> GroupedData:
        # Re-alias the columns: both sides may derive from one DataFrame, and cogroup needs distinct attributes.
        salted_df = df.join(salt_counts_df, "cell").selectExpr(
            *(f"`{name}` AS `{name}`" for name in df.columns),
            f"int(pmod(xxhash64({id_column}), {side}_parts)) AS {side}_part",
            f"explode(sequence(0, {other_side}_parts - 1)) AS {other_side}_part",
        )
        return salted_df.repartition(shuffle_partitions(known), *tile_keys).groupBy(
            *tile_keys
        )

    def process_tile(points: pa.Table, queries: pa.Table) -> pa.Table:
        return work(
            points.drop_columns(list(tile_keys[1:])),
            queries.drop_columns(list(tile_keys[1:])),
        )

    groups = group_by_tile(known, "known", "id", "visit").cogroup(
        group_by_tile(visits, "visit", "query", "known")
    )
    return groups.applyInArrow(process_tile, schema)


def search_cells(known: DataFrame, visits: DataFrame, k: int) -> DataFrame:
    """Find the ``k`` nearest known points within the limit for each probe in ``visits (cell, query, features, limit)``.

    ``known`` has ``cell``, ``id``, ``features`` and ``label``; ``limit`` is a squared distance. Returns ``query``,
    ``neighbours`` and the number of points ``compared``, in one or more rows for each probe that has a match.
    """
    return meet_in_cells(
        known,
        visits,
        lambda points, queries: _search_tile(points, queries, k),
        SEARCH_RESULT_SCHEMA,
    )


def nearest_per_query(results_df: DataFrame, k: int) -> DataFrame:
    """Merge the results of ``search_cells`` into the ``k`` nearest per ``query``, ordered by distance and then id."""
    top_k_expr = f"slice(sort_array(array_distinct(flatten(collect_list(neighbours)))), 1, {k}) AS neighbours"
    return results_df.groupBy("query").agg(
        F.expr(top_k_expr), F.sum("compared").alias("compared")
    )


def search_buckets(
    known: pa.Table, visits: pa.Table, trees: Iterable[Iterable[tuple]], k: int
) -> pa.Table:
    """Find each query's ``k`` nearest points among those that share a bucket with it in any tree, within one task.

    A bucket is a pair of row index arrays into ``known`` and ``visits``. The result follows ``SEARCH_RESULT_SCHEMA``.
    """
    points = to_matrix(known["features"])
    queries = to_matrix(visits["features"])
    ids = known["id"].to_numpy()
    top_k = _NO_PAIRS
    limits = np.full(len(queries), np.inf)
    compared = np.zeros(len(queries), int)
    for buckets in trees:
        candidates = [top_k]
        for members, probes in buckets:
            query_idx, point_idx, dists = _nearest_in_chunks(
                queries[probes], limits[probes], points[members], ids[members], k
            )
            candidates.append((probes[query_idx], members[point_idx], dists))
            compared[probes] += len(members)
        query_idx, point_idx, dists = map(np.concatenate, zip(*candidates))
        _, unique = np.unique(query_idx * len(points) + point_idx, return_index=True)
        top_k = query_idx, _, dists = _top_k_per_query(
            query_idx[unique], point_idx[unique], dists[unique], ids, k
        )
        kth_idx = np.flatnonzero(_ranks_within_query(query_idx) == k - 1)
        limits[query_idx[kth_idx]] = dists[kth_idx]
    return _build_result_table(known, visits, top_k, compared)


def _search_tile(known: pa.Table, visits: pa.Table, k: int) -> pa.Table:
    points = to_matrix(known["features"])
    queries = to_matrix(visits["features"])
    pairs = _nearest_in_chunks(
        queries, visits["limit"].to_numpy(), points, known["id"].to_numpy(), k
    )
    return _build_result_table(known, visits, pairs, np.full(len(queries), len(points)))


def _build_result_table(
    known: pa.Table, visits: pa.Table, pairs: tuple, compared: np.ndarray
) -> pa.Table:
    query_idx, point_idx, dists = pairs
    ids, labels = (
        known[name].combine_chunks().take(point_idx) for name in ("id", "label")
    )
    entries = pa.StructArray.from_arrays(
        [dists, ids, labels], ["squared_distance", "id", "label"]
    )
    table = visits.select(["query"]).append_column(
        "neighbours", to_grouped_list_array(query_idx, entries, len(visits))
    )
    return table.append_column("compared", pa.array(compared)).take(
        np.unique(query_idx)
    )


def _nearest_in_chunks(
    queries: np.ndarray, limits: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int
) -> tuple:
    results = [_NO_PAIRS]
    chunk_size = _DISTANCES_PER_CHUNK // max(len(points), 1) + 1
    for start in range(0, len(queries) if len(points) else 0, chunk_size):
        chunk = slice(start, start + chunk_size)
        query_idx, point_idx, dists = _nearest(
            queries[chunk], limits[chunk], points, ids, k
        )
        results.append((query_idx + start, point_idx, dists))
    return tuple(map(np.concatenate, zip(*results)))


def _nearest(
    queries: np.ndarray, limits: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int
) -> tuple:
    """Select candidates using a matrix product with a rounding tolerance, then re-rank them by exact distance."""
    approx_dists = squared_distances(queries, points)
    tolerance = 1e-12 * (
        (queries**2).sum(axis=1) + points.shape[1] * np.abs(points).max() ** 2
    )
    is_candidate = approx_dists <= (limits + tolerance)[:, None]
    if len(rows_to_prune := np.flatnonzero(np.count_nonzero(is_candidate, axis=1) > k)):
        kth_dists = np.partition(approx_dists[rows_to_prune], k - 1, axis=1)[:, k - 1]
        is_candidate[rows_to_prune] = (
            approx_dists[rows_to_prune]
            <= (kth_dists + tolerance[rows_to_prune])[:, None]
        )

    query_idx, point_idx = np.divmod(np.flatnonzero(is_candidate), len(points))
    dists = ((queries[query_idx] - points[point_idx]) ** 2).sum(axis=1)
    return _top_k_per_query(query_idx, point_idx, dists, ids, k)


def _ranks_within_query(query_idx: np.ndarray) -> np.ndarray:
    return np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)


def _top_k_per_query(
    query_idx: np.ndarray,
    point_idx: np.ndarray,
    dists: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> tuple:
    """Return the ``k`` nearest pairs per query, ordered by distance and then id. ``query_idx`` must be sorted."""
    top_k_idx = np.lexsort((ids[point_idx], dists, query_idx))[
        _ranks_within_query(query_idx) < k
    ]
    return query_idx[top_k_idx], point_idx[top_k_idx], dists[top_k_idx]
