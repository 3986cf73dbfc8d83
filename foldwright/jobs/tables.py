"""Column definitions and table helpers shared across jobs."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright import storage
from foldwright.functions.columns import explode_vector
from foldwright.functions.sql import (
    quote_identifiers,
    array,
    split_codegen_methods,
    literal,
    quoted,
)
from foldwright.operators.target import is_labelled

KEY, TARGET = "row_id", "target"
DWELLING_FEATURES = [
    "floor_area",
    "lot_area",
    "rooms",
    "years_old",
    "km_to_centre",
    "local_income",
    "grid_east",
    "grid_north",
]
SPECIMEN_FEATURES = ["mass_g", "span_mm", "density", "sheen"]
SUBSCRIBER_NUMERIC_COLUMNS = [
    "age",
    "income",
    "monthly_fee",
    "usage_gb",
    "support_calls",
]
SUBSCRIBER_CATEGORICAL_COLUMNS = ["plan_name", "billing", "auto_pay"]
READING_ORDER = ["ts", "reading_id"]

_log = logging.getLogger(__name__)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return storage.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def labelled(df: DataFrame, task: str) -> DataFrame:
    """Filter to rows with a valid target value for ``task``."""
    return df.filter(is_labelled(df, TARGET, task))


def assign_folds_by_key(df: DataFrame, n_folds: int) -> DataFrame:
    """Add a ``fold`` column as the key modulo ``n_folds``, so the folds are reproducible without a seed."""
    return df.withColumn("fold", F.pmod(KEY, F.lit(n_folds)).cast("int"))


def output_folder(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return and log the job's output folder, generating a new path if ``output_dir`` is not set."""
    folder = output_dir or storage.new_folder_path(spark, job_name)
    _log.info("%s writes to %s", job_name, folder)
    return folder


def unpivot_features(
    df: DataFrame, id_columns: Sequence[str], feature_columns: Sequence[str]
) -> DataFrame:
    """Unpivot feature columns into ``(*id_columns, feature, value)`` rows."""
    vector_expr = split_codegen_methods(
        array(f"double({quoted(name)})" for name in feature_columns),
        len(feature_columns),
    )
    exploded_df = explode_vector(df, vector_expr, *quote_identifiers(id_columns))
    return exploded_df.selectExpr(
        *quote_identifiers(id_columns),
        f"{literal(list(feature_columns))}[place] AS feature",
        "value",
    )
