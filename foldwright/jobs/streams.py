"""Streaming jobs that incrementally process Parquet files from an ``inbox`` folder.

Each call processes the files added since the previous run and returns the current output table. The table and
the streaming checkpoint are stored in ``folder``, so a scheduler can simply repeat the call.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from foldwright import storage
from foldwright.functions.columns import ColumnNames
from foldwright.jobs.evaluation import RESULT_ORDER
from foldwright.jobs.models import churn_scores
from foldwright.jobs.tables import KEY
from foldwright.models.pipeline import FittedPipeline
from foldwright.operators.preprocessing import FEATURES_COLUMN, PreprocessorModel
from foldwright.streaming.column_profile import track_column_profile
from foldwright.streaming.lags import NEEDED_UNTIL, track_lag_features
from foldwright.streaming.leaderboard import track_best_models
from foldwright.streaming.metrics import track_classification_metrics
from foldwright.streaming.runs import run_available_now, read_stream
from foldwright.streaming.scoring import transform_once
from foldwright.streaming.upserts import compact, read_latest_rows

# Read schemas for the streams; source files may contain additional columns.
SUBSCRIBERS_SCHEMA = (
    "row_id bigint, age int, income double, monthly_fee decimal(8,2), usage_gb double, support_calls int, "
    "tax_rate double, auto_pay boolean, plan_name string, billing string, district string, signup_date string, "
    "last_seen timestamp_ntz"
)
READINGS_SCHEMA = "reading_id bigint, meter_id bigint, channel string, ts timestamp_ntz, load_kw double, voltage double, faults int"
PREDICTIONS_SCHEMA = "prediction_id bigint, model_name string, y_true int, y_pred int"
RESULTS_SCHEMA = "run_id bigint, model string, result_id bigint, cv_score double, best_params string, finished_at timestamp_ntz"


class StreamConfig(NamedTuple):
    """A stream's input and output paths and its maximum number of files per micro-batch."""

    inbox: str
    folder: str
    files_per_batch: int | None = None

    @property
    def table(self) -> str:
        """The path of the output table."""
        return storage.join(self.folder, "table")

    @property
    def checkpoint(self) -> str:
        """The checkpoint location for the stream's progress and state."""
        return storage.join(self.folder, "checkpoint")

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read ``inbox`` as a streaming DataFrame."""
        return read_stream(spark, self.inbox, schema, self.files_per_batch)

    def upserted(self, spark: SparkSession, key_columns: ColumnNames) -> DataFrame:
        """Compact the upserted output table if needed, then return the latest row for each key."""
        compact(spark, self.table, key_columns)
        return read_latest_rows(spark, self.table, key_columns)


def update_subscriber_features(
    spark: SparkSession, config: StreamConfig, preprocessor_path: str
) -> DataFrame:
    """Build one feature vector per incoming subscriber using a saved preprocessor, without refitting it."""
    model = PreprocessorModel.load(preprocessor_path)

    def build_features(subscribers_df: DataFrame) -> DataFrame:
        return model.transform(subscribers_df).select(KEY, FEATURES_COLUMN)

    run_available_now(
        spark,
        transform_once(
            config.read(spark, SUBSCRIBERS_SCHEMA), KEY, build_features, config.table
        ),
        config.checkpoint,
    )
    return spark.read.parquet(config.table)


def update_churn_scores(
    spark: SparkSession, config: StreamConfig, model_path: str
) -> DataFrame:
    """Write one churn prediction per incoming subscriber using a saved model."""
    model = FittedPipeline.load(model_path)
    writer = transform_once(
        config.read(spark, SUBSCRIBERS_SCHEMA),
        KEY,
        lambda df: churn_scores(model, df),
        config.table,
    )
    run_available_now(spark, writer, config.checkpoint)
    return spark.read.parquet(config.table)


def update_classification_metrics(
    spark: SparkSession, config: StreamConfig
) -> DataFrame:
    """Update per-model classification metrics from a stream of predictions."""
    predictions_df = config.read(spark, PREDICTIONS_SCHEMA)
    writer = track_classification_metrics(
        predictions_df, "prediction_id", "y_true", "y_pred", "model_name", config.table
    )
    run_available_now(spark, writer, config.checkpoint)
    return config.upserted(spark, "model_name")


def update_reading_profile(spark: SparkSession, config: StreamConfig) -> DataFrame:
    """Update per-column missing counts, distinct counts and most frequent values from incoming readings."""
    columns = ["meter_id", "channel", "load_kw", "voltage", "faults"]
    run_available_now(
        spark,
        track_column_profile(
            config.read(spark, READINGS_SCHEMA), columns, config.table
        ),
        config.checkpoint,
    )
    return config.upserted(spark, "column_name").drop("top")


def update_reading_lags(spark: SparkSession, config: StreamConfig) -> DataFrame:
    """Update each reading's lag-1 load and mean of the previous seven loads, correcting for late-arriving data."""
    readings_df = config.read(spark, READINGS_SCHEMA)
    writer = track_lag_features(
        readings_df,
        "reading_id",
        "meter_id",
        "ts",
        "load_kw",
        config.table,
        windows=[7],
    )
    run_available_now(spark, writer, config.checkpoint)
    return config.upserted(spark, "reading_id").drop("ts", "load_kw", NEEDED_UNTIL)


def update_candidate_summary(spark: SparkSession, config: StreamConfig) -> DataFrame:
    """Upsert the latest result for each run and model, and flag the best model in each run."""
    writer = track_best_models(
        config.read(spark, RESULTS_SCHEMA),
        "run_id",
        "model",
        RESULT_ORDER,
        config.table,
    )
    run_available_now(spark, writer, config.checkpoint)
    return config.upserted(spark, ["run_id", "model"]).drop("finished_at")
