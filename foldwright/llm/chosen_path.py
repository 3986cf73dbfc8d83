"""Trees for the chosen-path set similarity join (Christiani, Pagh and Sivertsen, 2018).

Each set is represented by a MinHash signature with one token for each of a fixed number of hash functions. Every tree
node selects ``1 / threshold`` of these functions on average and routes each of its sets to one child per selected
token. Two sets at the similarity threshold therefore share one node in expectation at any depth, while less similar
sets separate quickly. Small nodes stop branching, and independent trees raise recall to the target.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.llm.corpus import Batches, broadcast_if_small, materialize
from foldwright.llm.words import GOLDEN, random_odd_integers, mix_hash64
from foldwright.plans.hot_keys import summarize_for_join

_SHINGLES_PER_BATCH = 1024
_SETS_PER_BATCH = 1024


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest of chosen-path trees that groups similar sets into candidate buckets.

    ``recall`` applies to a pair exactly at ``threshold`` whose nodes branch to the maximum depth,
    ``passes * levels_per_pass``. Node sizes are computed once per pass. Pairs that are more similar, or that reach a
    leaf earlier, have a much lower false negative rate.
    """

    threshold: float
    recall: float = 0.99
    tokens: int = 128
    levels_per_pass: int = 5
    passes: int = 3
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0.5 <= self.threshold <= 1 or not 0 < self.recall < 1:
            raise ValueError("threshold must lie in [0.5, 1] and recall in (0, 1)")

    @property
    def _second_choice(self) -> float:
        """The probability that a node selects two tokens instead of one."""
        return 1 / self.threshold - 1

    def miss_probability(self, similarity: float, depth: int, n_trees: int) -> float:
        """Return the probability that two sets share no node at ``depth``, averaged over matching token counts."""
        n_matches = np.arange(self.tokens + 1)
        binomial_coeffs = np.array(
            [float(math.comb(self.tokens, count)) for count in n_matches]
        )
        match_pmf = (
            binomial_coeffs
            * similarity**n_matches
            * (1 - similarity) ** (self.tokens - n_matches)
        )
        collision_prob = np.ones(len(n_matches))
        for _ in range(depth):
            branch_prob = collision_prob * n_matches / self.tokens
            collision_prob = branch_prob + self._second_choice * branch_prob * (
                1 - branch_prob
            )
        return float(match_pmf @ (1 - collision_prob) ** n_trees)

    @cached_property
    def trees(self) -> int:
        """The minimum number of trees needed to reach the target recall."""
        n_trees = 1
        while (
            self.miss_probability(
                self.threshold, self.passes * self.levels_per_pass, n_trees
            )
            > 1 - self.recall
        ):
            n_trees += 1
        return n_trees

    @cached_property
    def _factors(self) -> np.ndarray:
        return random_odd_integers(self.tokens, self.seed).astype(np.uint32)

    def minwise_tokens(self, shingles: np.ndarray) -> bytes:
        """Compute the MinHash signature of a set of shingle fingerprints."""
        hashes32 = shingles.astype(np.uint32) | 1
        signature = np.full(self.tokens, 0xFFFFFFFF, np.uint32)
        for start in range(0, len(hashes32), _SHINGLES_PER_BATCH):
            values = (
                self._factors[:, None] * hashes32[start : start + _SHINGLES_PER_BATCH]
            )
            np.minimum(signature, values.min(axis=1), out=signature)
        return signature.tobytes()

    def _descend(self, batches: Batches) -> Batches:
        """Route each set one pass down from its ``nodes`` using its ``tokens``, emitting a row per node reached."""
        for input_batch in batches:
            for start in range(0, len(input_batch), _SETS_PER_BATCH):
                batch = input_batch.slice(start, _SETS_PER_BATCH)
                tokens = np.frombuffer(
                    b"".join(batch["tokens"].to_pylist()), np.uint32
                ).reshape(-1, self.tokens)
                rows = np.repeat(
                    np.arange(len(batch)),
                    pc.list_value_length(batch["nodes"]).to_numpy(),
                )
                nodes = batch["nodes"].flatten().to_numpy().view(np.uint64)
                for _ in range(self.levels_per_pass):
                    is_fork = (nodes >> 32) < self._second_choice * 2**32
                    rows = np.append(rows, rows[is_fork])
                    hashes = mix_hash64(np.append(nodes, nodes[is_fork] + GOLDEN))
                    nodes = mix_hash64(
                        hashes + tokens[rows, (hashes % self.tokens).view(np.int64)]
                    )
                yield batch.select(["doc_id", "load"]).take(rows).append_column(
                    "node", pa.array(nodes.view(np.int64))
                )

    def leaves(self, sets: DataFrame, max_load: int) -> DataFrame:
        """Return ``(leader, doc_id, load)`` for the sets ``(doc_id, load, tokens)`` in leaves with multiple members.

        A node is a leaf if its total load is at most ``max_load`` or it is at the maximum depth. ``leader`` is its
        smallest ID. Leaves with the same leader are merged, so sets that collide in many trees are compared only once.
        """
        roots = random_odd_integers(self.trees, self.seed + 1).view(np.int64).tolist()
        frontier = sets.withColumn("nodes", F.lit(roots).cast("array<long>"))
        leaf_dfs = []
        for remaining_passes in reversed(range(self.passes)):
            members = frontier.mapInArrow(
                self._descend, "doc_id long, load long, node long"
            )
            leaf = ((F.sum("load") <= max_load) | F.lit(remaining_passes == 0)).alias(
                "leaf"
            )
            nodes = summarize_for_join(
                members,
                "node",
                F.min("doc_id").alias("leader"),
                F.count("*").alias("n"),
                leaf,
            )
            assignments = members.join(nodes.filter("n > 1"), "node").groupBy(
                "leader", "doc_id", "load", "leaf"
            )
            assignments = assignments.agg(
                F.collect_set(F.when(~F.col("leaf"), F.col("node"))).alias("nodes")
            )
            assignments = materialize(assignments, "chosen-paths")
            leaf_dfs.append(
                assignments.filter("leaf").select("leader", "doc_id", "load")
            )
            if assignments.filter("NOT leaf").isEmpty():
                break
            non_leaf_assignments = assignments.filter("NOT leaf").select(
                "doc_id", "nodes"
            )
            frontier = sets.join(broadcast_if_small(non_leaf_assignments), "doc_id")
        return reduce(DataFrame.union, leaf_dfs).distinct()
