"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.functions.vectors import rechunk_batches
from foldwright.llm.corpus import Batches, materialize
from foldwright.plans.hot_keys import summarize_for_join

LINKS_PER_TASK = 1 << 19


def _contract_local_edges(batches: Batches) -> Batches:
    """Within each bounded chunk of edges, contract every component into a star rooted at its smallest node."""
    for chunk in rechunk_batches(batches, LINKS_PER_TASK):
        nodes, endpoints = np.unique(
            [chunk["a"].to_numpy(), chunk["b"].to_numpy()], return_inverse=True
        )
        roots = np.arange(len(nodes))
        while (roots[endpoints[0]] != roots[endpoints[1]]).any():
            np.minimum.at(
                roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0)
            )
            while (roots != roots[roots]).any():
                roots = roots[roots]
        yield pa.record_batch({"child": nodes, "parent": nodes[roots]}).filter(
            nodes != nodes[roots]
        )


def _min_parents(edges: DataFrame, key: str) -> DataFrame:
    return summarize_for_join(
        edges, "child", F.min("parent").alias("lowest")
    ).withColumnRenamed("child", key)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children of its own."""
    nodes = edges.selectExpr("stack(2, child, true, parent, false) AS (node, is_child)")
    return (
        nodes.groupBy("node")
        .agg(F.expr("any(is_child) AND count(*) > 1 AS inner"))
        .filter(F.col("inner"))
        .isEmpty()
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for a materialized edge list ``(a, b)``.

    Each component is identified by its smallest node, which has no output row of its own.

    Each task first contracts its edges locally. After that the edge count never grows, and even a chain converges in a
    roughly logarithmic number of iterations. Adjacency lists are never collected: a high-degree node costs only a
    partial min aggregation and a join that Spark can split.
    """
    coalesced = input_edges.coalesce(input_edges.count() // LINKS_PER_TASK + 1)
    edges = materialize(
        coalesced.mapInArrow(_contract_local_edges, "child long, parent long"),
        "components",
    )
    while not _is_star_forest(edges):
        large_star = edges.join(_min_parents(edges, "parent"), "parent", "left")
        large_star = large_star.selectExpr(
            "child", "coalesce(lowest, parent) AS parent"
        )
        small_star = large_star.join(_min_parents(large_star, "child"), "child")
        small_star = small_star.selectExpr(
            "if(parent = lowest, child, parent) AS child", "lowest AS parent"
        )
        edges = materialize(small_star.distinct(), "components")
    return edges.selectExpr("child AS node", "parent AS component")
