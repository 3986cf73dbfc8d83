"""Near-duplicate clustering: a chosen-path join generates candidates, and full shingle sets verify them.

Identical shingle sets are deduplicated before the join. All pairs in a leaf are compared within one task, which emits
a spanning forest instead of every matching pair. An oversized leaf, one that is too large for a task, is split into
blocks. Every block is compared with the first, which takes linear time and connects most near-duplicates. Only members
outside the leaf's largest component are then compared with all others. When there are many of those, as with pages
that share a template, a shingle count first prunes those that cannot meet the threshold with another component.
These optimizations never drop an edge that could change a component.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwright.llm.chosen_path import ChosenPathForest
from foldwright.llm.components import connected_components
from foldwright.llm.corpus import (
    Batches,
    broadcast_if_small,
    join_by_document,
    map_to_rows,
    materialize,
    iter_text_chunks,
    texts,
)
from foldwright.llm.words import TokenizedTexts, sequence_hashes
from foldwright.plans.concurrency import shuffle_partitions
from foldwright.plans.hot_keys import summarize_for_join

# A task compares two blocks at a time. These are the approximate per-block limits on documents and shingles.
BLOCK_DOCUMENTS = 128
SHINGLES_PER_BLOCK = 1 << 19
LEAF_BLOCKS = 8
_MAX_MATRIX_CELLS = 1 << 22
_BLOCK_PAIR_KEYS = ("leader", "low", "high")


def _shingle_sets(text_chunk: list[bytes], shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    words = TokenizedTexts.of(text_chunk, lower=True)
    hashes = words.hashes()
    shingles = sequence_hashes(hashes, shingle_words)
    for start, stop in pairwise(words.offsets.tolist()):
        if stop - start >= shingle_words:
            doc_shingles = np.sort(shingles[start : stop - shingle_words + 1])
            yield doc_shingles[
                np.concatenate(([True], doc_shingles[1:] != doc_shingles[:-1]))
            ]
        else:
            yield sequence_hashes(hashes[start:stop], max(stop - start, 1))


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes from the incidence matrix of shared shingles (valid off the diagonal)."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    shingles = shingles[order]
    rows = np.repeat(np.arange(len(sets)), [len(shingle_set) for shingle_set in sets])[
        order
    ]
    repeats = np.concatenate(([False], shingles[1:] == shingles[:-1], [False]))
    is_shared = repeats[:-1] | repeats[1:]
    rows = rows[is_shared]
    columns = np.cumsum(~repeats[:-1][is_shared]) - 1
    sizes = np.zeros((len(sets), len(sets)), np.int64)
    width = _MAX_MATRIX_CELLS // len(sets)
    for first_column in range(0, columns.max(initial=-1) + 1, width):
        start, stop = np.searchsorted(columns, [first_column, first_column + width])
        incidence = np.zeros(
            (len(sets), columns[stop - 1] - first_column + 1), np.float32
        )
        incidence[rows[start:stop], columns[start:stop] - first_column] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    return sizes


def _label_local_components(sets: list[np.ndarray], threshold: Fraction) -> list[int]:
    """Label each set with the lowest index in its connected component of the local similarity graph."""
    overlaps = _intersection_sizes(sets)
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    adjacency = (
        overlaps * threshold.denominator
        >= (sizes[:, None] + sizes - overlaps) * threshold.numerator
    )
    roots = np.full(len(sets), -1)
    for root in range(len(sets)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots.tolist()


def _compare_blocks(
    docs: DataFrame, members: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Compare each of a leaf's first ``probing`` blocks with all of its ``blocks``.

    Return edges ``(a, b)`` between documents that are connected, directly or transitively, within a block pair.
    """

    def iter_shingled_rows(batches: Batches) -> Iterator[tuple]:
        for batch, text_chunk in iter_text_chunks(batches):
            columns = [
                batch[name].to_pylist() for name in (*_BLOCK_PAIR_KEYS, "doc_id")
            ]
            yield from zip(*columns, _shingle_sets(text_chunk, shingle_words))

    def find_edges(batches: Batches) -> Iterator[tuple]:
        for _, rows in groupby(
            iter_shingled_rows(batches), lambda row: row[: len(_BLOCK_PAIR_KEYS)]
        ):
            unique_docs = dict.fromkeys(
                (doc_id, shingles.tobytes())
                for *_, doc_id, shingles in rows
                if len(shingles)
            )
            ids = [doc_id for doc_id, _ in unique_docs]
            sets = [np.frombuffer(shingles, np.uint64) for _, shingles in unique_docs]
            for doc_id, root in zip(ids, _label_local_components(sets, threshold)):
                if doc_id != ids[root]:
                    yield doc_id, ids[root]

    assignments = members.withColumn(
        "other",
        F.expr("explode(sequence(0L, if(block < probing, blocks, probing) - 1))"),
    )
    assignments = assignments.filter("other != block OR blocks = 1")
    assignments = assignments.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )
    assignments = materialize(
        assignments.select(*_BLOCK_PAIR_KEYS, "block", "doc_id"), "comparison-seats"
    )
    block_docs = docs.select("doc_id", "text").join(
        broadcast_if_small(assignments), "doc_id"
    )
    block_docs = block_docs.repartition(
        shuffle_partitions(docs), *_BLOCK_PAIR_KEYS
    ).sortWithinPartitions(*_BLOCK_PAIR_KEYS, "block", "doc_id")
    return materialize(
        map_to_rows(block_docs, find_edges, "a long, b long"), "near-links"
    )


def _num_blocks(load: Column) -> Column:
    return F.ceil(F.sum(load) / SHINGLES_PER_BLOCK)


def _block_id(blocks: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(blocks))


def _assign_initial_blocks(leaves: DataFrame) -> DataFrame:
    block_counts = summarize_for_join(
        leaves, "leader", _num_blocks(F.col("load")).alias("blocks")
    )
    return leaves.join(block_counts, "leader").withColumns(
        {"block": _block_id("blocks"), "probing": F.lit(1)}
    )


def _find_multi_class_groups(
    oversized_leaves: DataFrame, components: DataFrame
) -> DataFrame:
    """Return members of leaves that still span several components; ``probes`` flags those outside the largest."""
    members = oversized_leaves.join(
        broadcast_if_small(components.withColumnRenamed("node", "doc_id")),
        "doc_id",
        "left",
    )
    members = members.withColumn("component", F.coalesce("component", "doc_id"))
    leaf_stats = summarize_for_join(
        members.groupBy("leader", "component").agg(F.sum("load").alias("load")),
        "leader",
        F.max(F.struct("load", "component"))["component"].alias("largest"),
        (F.sum("load") - F.max("load")).alias("outside_load"),
    )
    members = members.join(leaf_stats.filter("outside_load > 0"), "leader")
    return materialize(
        members.withColumn("probes", F.expr("component != largest")), "divided-crowds"
    )


def _compute_size_bounds(
    docs: DataFrame, members: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return ``(doc_id, size, reach)``, where ``reach`` is the maximum size of a matching set in another component.

    Only shingles that occur in several components can contribute to a cross-component match, so their count bounds
    every such intersection. Members with none are omitted. Texts that share an id are pooled, which can only loosen
    the bound.
    """

    def explode_shingles(batches: Batches) -> Batches:
        for batch, text_chunk in iter_text_chunks(batches):
            sets = list(_shingle_sets(text_chunk, shingle_words))
            sizes = np.array([len(shingle_set) for shingle_set in sets])
            doc_rows = batch.select(["doc_id", "component"]).append_column(
                "size", pa.array(sizes)
            )
            shingles = pa.array(np.concatenate(sets).view(np.int64))
            yield doc_rows.take(np.repeat(np.arange(len(sets)), sizes)).append_column(
                "shingle", shingles
            )

    doc_components = materialize(
        members.select("doc_id", "component").distinct(), "crowd-classes"
    )
    doc_shingles = docs.select("doc_id", "text").join(
        broadcast_if_small(doc_components), "doc_id"
    )
    doc_shingles = doc_shingles.mapInArrow(
        explode_shingles, "doc_id long, component long, size long, shingle long"
    )
    shingle_stats = summarize_for_join(
        doc_shingles,
        "shingle",
        (F.min("component") < F.max("component")).alias("crosses"),
    )
    counts = doc_shingles.join(shingle_stats.filter("crosses"), "shingle").groupBy(
        "doc_id"
    )
    counts = counts.agg(F.count("*").alias("crossing"), F.min("size").alias("size"))
    max_total_size = f"crossing * {threshold.numerator + threshold.denominator} DIV {threshold.numerator}"
    return materialize(
        counts.selectExpr("doc_id", "size", f"{max_total_size} - size AS reach"),
        "crowd-reaches",
    )


def _filter_by_size_bounds(
    members: DataFrame, size_bounds: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the members that could still match another component in their leaf.

    The smaller set in any such match satisfies ``size <= reach``. Members that meet this condition can therefore
    replace those outside the largest component as the probe side, and are used when there are fewer of them.
    """
    size_bounds = size_bounds.filter(
        F.col("reach") * threshold.denominator >= F.col("size") * threshold.numerator
    )
    candidates = members.join(size_bounds, "doc_id")
    within_bound = F.col("size") <= F.col("reach")
    leaf_stats = summarize_for_join(
        candidates,
        "leader",
        F.min(F.when(within_bound, F.col("size"))).alias("smallest"),
        (F.count_if(within_bound) < F.count_if("probes")).alias("few_close"),
    )
    candidates = candidates.join(leaf_stats, "leader").filter("reach >= smallest")
    is_probe = F.when(F.col("few_close"), within_bound).otherwise(F.col("probes"))
    return candidates.withColumn("probes", is_probe).select(*members.columns)


def _assign_probe_blocks(members: DataFrame) -> DataFrame:
    """Reassign each oversized leaf's members to blocks, placing the probe side in the first blocks."""
    is_probe = F.col("probes")
    block_counts = summarize_for_join(
        members,
        "leader",
        _num_blocks(F.when(is_probe, F.col("load")).otherwise(0)).alias("probing"),
        _num_blocks(F.when(is_probe, 0).otherwise(F.col("load"))).alias("resting"),
    )
    block = F.when(is_probe, _block_id("probing")).otherwise(
        F.col("probing") + _block_id("resting")
    )
    members = members.join(block_counts.filter("probing > 0"), "leader")
    return members.withColumns(
        {"block": block, "blocks": F.col("probing") + F.col("resting")}
    )


def _find_duplicate_components(
    docs: DataFrame, sketches: DataFrame, forest: ChosenPathForest, shingle_words: int
) -> DataFrame:
    threshold = Fraction(forest.threshold).limit_denominator(10_000)
    max_leaf_load = LEAF_BLOCKS * SHINGLES_PER_BLOCK
    load = F.least(
        F.greatest("n_shingles", F.lit(SHINGLES_PER_BLOCK // BLOCK_DOCUMENTS)),
        F.lit(SHINGLES_PER_BLOCK),
    )
    leaves = forest.leaves(
        sketches.select("doc_id", load.alias("load"), "tokens"), max_leaf_load
    )
    members = materialize(_assign_initial_blocks(leaves), "leaf-members")
    components = connected_components(
        _compare_blocks(docs, members, shingle_words, threshold)
    )
    oversized_leaves = members.filter("blocks > 2").select("leader", "doc_id", "load")
    if (
        oversized_leaves.isEmpty()
        or (
            oversized_leaves := _find_multi_class_groups(oversized_leaves, components)
        ).isEmpty()
    ):
        return components

    needs_pruning = F.col("outside_load") > max_leaf_load
    if not oversized_leaves.filter(needs_pruning).isEmpty():
        size_bounds = _compute_size_bounds(
            docs, oversized_leaves.filter(needs_pruning), shingle_words, threshold
        )
        oversized_leaves = oversized_leaves.filter(~needs_pruning).union(
            _filter_by_size_bounds(
                oversized_leaves.filter(needs_pruning), size_bounds, threshold
            )
        )
    extra_edges = _compare_blocks(
        docs, _assign_probe_blocks(oversized_leaves), shingle_words, threshold
    )
    return connected_components(extra_edges.union(components))


def _classes(
    docs: DataFrame, threshold: float, shingle_words: int, recall: float
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    docs = texts(docs)
    forest = ChosenPathForest(threshold, recall)

    def compute_sketches(batches: Batches) -> Iterator[tuple]:
        for batch, text_chunk in iter_text_chunks(batches):
            keys = zip(batch["doc_id"].to_pylist(), batch["variant"].to_pylist())
            for key, shingles in zip(keys, _shingle_sets(text_chunk, shingle_words)):
                yield *key, len(shingles), xxhash.xxh3_128_digest(
                    shingles.tobytes()
                ), forest.minwise_tokens(shingles)

    schema = "doc_id long, variant int, n_shingles long, content binary, tokens binary"
    sketches = materialize(
        map_to_rows(docs, compute_sketches, schema), "minwise-tokens"
    )
    content_groups = sketches.groupBy("content").agg(
        F.min("doc_id").alias("original"), F.expr("count_if(n_shingles > 0) AS n")
    )
    canonical_ids = broadcast_if_small(
        materialize(content_groups.filter("n > 1").drop("n"), "equal-sets")
    )
    rows = sketches.join(canonical_ids, "content", "left").withColumn(
        "node", F.coalesce("original", "doc_id")
    )
    distinct_sets = rows.filter("n_shingles > 0 AND doc_id = node")
    components = _find_duplicate_components(docs, distinct_sets, forest, shingle_words)

    rows = rows.join(broadcast_if_small(components), "node", "left")
    rows = rows.select(
        "doc_id",
        "variant",
        "n_shingles",
        F.coalesce("component", "node").alias("component_id"),
    )
    return rows.withColumn("kept", F.expr("doc_id <=> component_id"))


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.99,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` per input row.

    Two documents match if the Jaccard similarity of their word shingle sets is at least ``threshold``. There are no
    false positives, and ``recall`` is a worst-case bound (see ``ChosenPathForest``). Text is split on ASCII whitespace,
    and A to Z are lowercased. A text shorter than a shingle counts as one shingle; null or blank text matches nothing.
    Rows with the same id share their matches. A row with a null id joins the component of a row with an identical set
    and a non-null id, if one exists. Otherwise it is kept with a null ``component_id``.
    """
    return _classes(docs, threshold, shingle_words, recall).drop("variant")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.99,
) -> DataFrame:
    """Deduplicate to one document per component, as chosen by ``find_near_duplicates``, preserving all columns."""
    duplicates = (
        _classes(docs, threshold, shingle_words, recall)
        .filter("NOT kept")
        .select("doc_id", "variant")
    )
    return join_by_document(
        docs, broadcast_if_small(materialize(duplicates, "near-duplicates")), "anti"
    )
