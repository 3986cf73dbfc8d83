"""Transfer small tables between Spark and the Python driver, with size checks."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BROADCAST_ROWS = 300_000
MAX_BROADCAST_BYTES = 8 << 20


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, or raise ``ValueError`` if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Too many {description}")
    return rows


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with a broadcast hint if it is small enough, or return it unchanged for a shuffle join."""
    head = df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if head.num_rows > MAX_BROADCAST_ROWS or head.nbytes > MAX_BROADCAST_BYTES:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(head, df.schema))


def arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    """Convert a small collection of tuples to an Arrow table that matches the Spark schema."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples. Using Arrow embeds them in the plan, so no Python worker starts."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(arrow_table(rows, struct_type), struct_type)
