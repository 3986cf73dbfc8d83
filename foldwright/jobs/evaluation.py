"""Jobs that compute model metrics from prediction logs and rank candidates from previous training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwright import storage
from foldwright.jobs.tables import output_folder, read_table
from foldwright.operators import metrics, roc
from foldwright.operators.leaderboard import (
    build_leaderboard,
    latest_rows,
    save_leaderboard_csv,
)

RESULT_ORDER = ["finished_at", "result_id"]


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, macro-averaged precision, recall and F1, and weighted F1 for each logged classifier."""
    predictions_df = read_table(spark, data_dir, "class_predictions")
    return metrics.classification_metrics(
        predictions_df, "y_true", "y_pred", "model_name"
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE, RMSE, MAE, R-squared and explained variance for each logged regression model."""
    predictions_df = read_table(spark, data_dir, "value_predictions")
    return metrics.regression_metrics(predictions_df, "y_true", "y_pred", "model_name")


def roc_auc_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each logged binary classifier."""
    return roc.roc_auc(
        read_table(spark, data_dir, "class_predictions"),
        "y_true",
        "y_proba",
        "model_name",
    )


def roc_auc_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact macro-averaged one-vs-rest ROC AUC for each logged model with three or more classes."""
    return roc.roc_auc_one_vs_rest(
        read_table(spark, data_dir, "class_predictions"),
        "y_true",
        "y_proba",
        "model_name",
    )


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ROC AUC of each logged binary classifier to within 0.002 using binned scores."""
    return roc.approximate_roc_auc(
        read_table(spark, data_dir, "class_predictions"),
        "y_true",
        "y_proba",
        "model_name",
    )


def leaderboard_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sort_by: str = "cv_score",
    ascending: bool = False,
) -> DataFrame:
    """Rank each model's latest result within its training run and write the leaderboard as CSV."""
    latest_df = latest_rows(
        read_table(spark, data_dir, "candidate_results"),
        ["run_id", "model"],
        RESULT_ORDER,
    )
    ranked_df = build_leaderboard(
        latest_df, RESULT_ORDER, sort_by, ascending, run="run_id"
    )
    test_cols = [name for name in ranked_df.columns if name.startswith("test_")]
    result_df = storage.checkpoint(
        ranked_df.select(
            "run_id", "model", "rank", "cv_score", "best_params", "fit_time", *test_cols
        )
    )
    save_leaderboard_csv(
        result_df,
        storage.join(
            output_folder(spark, output_dir, "leaderboard"), "leaderboard.csv"
        ),
    )
    return result_df
