"""Jobs that load and sample meter readings and validate target columns before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwright.jobs.tables import read_table, table_path
from foldwright.operators.target import check_target
from foldwright.plans.concurrency import map_concurrently
from foldwright.plans.small_tables import local_frame
from foldwright.sources.loader import load_data

TARGET_CHECKS = [
    ("subscribers", "target"),
    ("subscribers", "legacy_score"),
    ("subscribers_new", "target"),
    ("dwellings", "target"),
    ("specimens", "target"),
    ("assays", "m81"),
]


def load_parquet_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings, replacing NaN with NULL. Schema inference is disabled, so loading does not trigger a scan."""
    return load_data(spark, table_path(data_dir, "readings"), infer_schema=False).table


def sample_exact(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Sample exactly ``fraction`` of the readings, selecting the same rows regardless of the table's layout."""
    return load_data(
        spark,
        table_path(data_dir, "readings"),
        sample_frac=fraction,
        infer_schema=False,
    ).table


def sample_approx(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Sample approximately ``fraction`` of the readings in a single scan."""
    path = table_path(data_dir, "readings")
    return load_data(
        spark, path, sample_frac=fraction, exact_size=False, infer_schema=False
    ).table


def validate_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each candidate target column exists and has enough non-missing values for training."""

    def run_check(target: tuple[str, str]) -> tuple:
        table_name, column_name = target
        return (
            table_name,
            column_name,
            *check_target(read_table(spark, data_dir, table_name), column_name),
        )

    return local_frame(
        spark,
        map_concurrently(spark, run_check, TARGET_CHECKS),
        "table_name string, column_name string, n_rows bigint, missing_count bigint, missing_pct double, status string",
    )
