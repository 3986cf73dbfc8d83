"""Select the top N rows per group without shuffling an entire group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SALT_BUCKETS = 256


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    rank: str = "rank",
) -> DataFrame:
    """Keep the top ``limit`` rows per group by the SQL ``order_by``, numbered from 1 in the ``rank`` column.

    Spark applies small limits within each task before the shuffle. For larger limits, the groups are salted first.
    """

    def rank_and_limit(source_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        rank_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
        return source_df.withColumn(rank, F.expr(rank_sql)).filter(F.col(rank) <= limit)

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted_df = df.withColumn(
            "_salt", F.pmod(F.xxhash64("*"), F.lit(_SALT_BUCKETS))
        )
        df = rank_and_limit(salted_df, [*group_by, "_salt"]).drop("_salt")
    return rank_and_limit(df, group_by)
