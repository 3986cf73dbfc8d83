"""Fit on several overlapping row sets using shared passes over the data.

Cross-validation fits preprocessing once per fold, on the rows outside that fold. Each of these training sets is a
*scope*. Tagging partial aggregates with the scopes they belong to lets a single scan cover all folds.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.functions.sql import literal, quoted


@dataclass(frozen=True)
class Scopes:
    """Scope ``i`` contains the rows where the SQL expression ``fold`` is not ``held_out[i]``. Defaults to all rows."""

    fold: str = "0"
    held_out: tuple[int, ...] = (-1,)

    @classmethod
    def outside_folds(cls, fold_column: str, folds: Iterable[int]) -> Scopes:
        """Create one scope per fold, containing the rows outside that fold."""
        return cls(quoted(fold_column), tuple(folds))

    def __len__(self) -> int:
        return len(self.held_out)

    def spread(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per ``scope`` it belongs to, based on its ``fold`` column."""
        exploded_df = df.selectExpr(
            "*", f"posexplode({literal(self.held_out)}) AS (scope, held_out)"
        )
        return exploded_df.filter("fold != held_out").drop("fold", "held_out")

    def sizes(self, df: DataFrame) -> list[int]:
        """Return the row count of each scope."""
        return list(
            df.agg(
                *(F.expr(f"count_if({self.fold} != {fold})") for fold in self.held_out)
            ).first()
        )
