"""Train/test splits and cross-validation folds with exact sizes."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame

from foldwright.functions.columns import ColumnNames, with_expressions
from foldwright.functions.sql import literal, quoted
from foldwright.operators.sampling import DEFAULT_SEED
from foldwright.operators.target import CLASSIFICATION, is_labelled
from foldwright.plans.lots import LOT, SampleKeyRanking, with_sample_keys

SPLIT, FOLD = "split", "fold"

_TEST = -1


@dataclass(frozen=True)
class Split:
    """A DataFrame with a ``split_column`` (train, test or unlabelled) and a ``fold_column`` (NULL outside train)."""

    rows: DataFrame
    n_train: int
    n_test: int
    split_column: str = SPLIT
    fold_column: str = FOLD

    def _part(self, split_name: str) -> DataFrame:
        return self.rows.filter(
            f"{quoted(self.split_column)} = {literal(split_name)}"
        ).drop(self.split_column)

    @property
    def train(self) -> DataFrame:
        """The training rows with their fold assignments."""
        return self._part("train")

    @property
    def test(self) -> DataFrame:
        """The held-out rows."""
        return self._part("test").drop(self.fold_column)


def split_rows(
    df: DataFrame,
    target: str,
    task: str,
    key: ColumnNames = None,
    test_size: float = 0.2,
    folds: int = 5,
    seed: int = DEFAULT_SEED,
    split_column: str = SPLIT,
    fold_column: str = FOLD,
) -> Split:
    """Randomly hold out ``ceil(test_size * n)`` of the labelled rows and assign the rest to folds.

    Classification splits and folds are stratified by class. Fold sizes differ by at most one, within each class
    and overall. With a unique ``key``, the result is a projection of ``df`` and needs no shuffle.
    """
    if not 0 <= test_size < 1 or folds < 1:
        raise ValueError("test_size must lie in [0, 1) and folds must be at least 1")
    if conflicts := {split_column.lower(), fold_column.lower()} & {
        name.lower() for name in df.columns
    }:
        raise ValueError(
            f"Rename the columns {sorted(conflicts)}, or choose another split_column and fold_column"
        )
    labelled_expr = is_labelled(df, target, task)
    stratum_expr = quoted(target) if task == CLASSIFICATION else "0"
    keyed_df = with_sample_keys(df, key, seed)
    ranking = SampleKeyRanking(keyed_df.filter(labelled_expr), stratum_expr)
    n_rows = sum(ranking.sizes.values())
    n_test = math.ceil(Fraction(str(test_size)) * n_rows)

    split_expr = f"CASE WHEN {labelled_expr} THEN {_split_assignment_expr(ranking, stratum_expr, n_test, folds)} END"
    column_exprs = {
        split_column: f"CASE WHEN _part = {_TEST} THEN 'test' WHEN _part >= 0 THEN 'train' ELSE 'unlabelled' END",
        fold_column: f"nullif(_part, {_TEST})",
    }
    split_df = with_expressions(
        with_expressions(keyed_df, {"_part": split_expr}),
        column_exprs,
        drop=[LOT, "_part"],
    )
    return Split(split_df, n_rows - n_test, n_test, split_column, fold_column)


def _split_assignment_expr(
    ranking: SampleKeyRanking, stratum_expr: str, n_test: int, folds: int
) -> str:
    """Build SQL that assigns each stratum's rows by ascending sample key to the test set, then fold 0, and so on."""
    end_ranks = {
        stratum: {
            split_id: end
            for (split_id, size), end in zip(sizes.items(), accumulate(sizes.values()))
            if size
        }
        for stratum, sizes in _allocate_split_sizes(
            ranking.sizes, n_test, folds
        ).items()
    }
    cutoffs = ranking.cutoffs(
        {stratum: split_ends.values() for stratum, split_ends in end_ranks.items()}
    )
    when_clauses = [
        f"WHEN {stratum_expr} = {literal(stratum)} AND {LOT} <= {cutoffs[stratum, end]} THEN {split_id}"
        for stratum, split_ends in end_ranks.items()
        for split_id, end in split_ends.items()
    ]
    return f"CASE {' '.join(when_clauses)} END" if when_clauses else "int(NULL)"


def _allocate_split_sizes(
    stratum_sizes: Mapping[Any, int], n_test: int, folds: int
) -> dict[Any, dict[int, int]]:
    """Allocate test rows to strata by the largest remainder method, then the remaining rows to folds round-robin."""
    n_rows = sum(stratum_sizes.values())
    test_counts = {
        stratum: n_test * size // n_rows for stratum, size in stratum_sizes.items()
    }
    by_remainder = sorted(
        stratum_sizes, key=lambda stratum: -(n_test * stratum_sizes[stratum] % n_rows)
    )
    for stratum in by_remainder[: n_test - sum(test_counts.values())]:
        test_counts[stratum] += 1

    split_sizes, next_fold = {}, 0
    for stratum, size in stratum_sizes.items():
        base_size, remainder = divmod(size - test_counts[stratum], folds)
        fold_sizes = {
            fold: base_size + ((fold - next_fold) % folds < remainder)
            for fold in range(folds)
        }
        split_sizes[stratum] = {_TEST: test_counts[stratum], **fold_sizes}
        next_fold += remainder
    return split_sizes
