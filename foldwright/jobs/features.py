"""Feature engineering jobs: interactions, polynomials, calendar features, lags and rolling windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwright import storage
from foldwright.functions.columns import columns_except
from foldwright.functions.dates import CALENDAR_PARTS
from foldwright.jobs.tables import (
    DWELLING_FEATURES,
    KEY,
    READING_ORDER,
    SPECIMEN_FEATURES,
    TARGET,
    unpivot_features,
    output_folder,
    read_table,
)
from foldwright.operators.features import (
    add_date_features,
    add_interactions,
    add_polynomial_features,
    auto_feature_engineering,
)
from foldwright.operators.lags import add_lag_features


def _write_features(df: DataFrame, output_dir: str | None) -> DataFrame:
    return storage.write_table(
        df,
        storage.join(output_folder(df.sparkSession, output_dir, "features"), "table"),
    )


def interaction_ratio_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute products and ratios for the first five pairs of four dwelling features and write the feature table."""
    dwellings_df = read_table(spark, data_dir, "dwellings")
    df = add_interactions(
        dwellings_df,
        DWELLING_FEATURES[:4],
        max_pairs=5,
        include_ratios=True,
        drop_original=True,
    )
    return _write_features(df, output_dir).select(
        KEY, *columns_except(df, dwellings_df.columns)
    )


def polynomial_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add all second-degree terms of the dwelling features, write the table and return the terms in long format."""
    dwellings_df = read_table(spark, data_dir, "dwellings")
    df = _write_features(
        add_polynomial_features(dwellings_df, DWELLING_FEATURES), output_dir
    )
    return unpivot_features(df, [KEY], columns_except(df, dwellings_df.columns))


def polynomial_interactions_only(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace the specimen features with a bias term and two- and three-way interactions, and write the table."""
    specimens_df = read_table(spark, data_dir, "specimens")
    df = add_polynomial_features(
        specimens_df,
        SPECIMEN_FEATURES,
        degree=3,
        include_bias=True,
        interaction_only=True,
        drop_original=True,
    )
    return unpivot_features(
        _write_features(df, output_dir), [KEY], columns_except(df, specimens_df.columns)
    )


def date_features_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all calendar features from each subscriber's ``signup_date`` (string) and ``last_seen`` (timestamp)."""
    date_cols = ["signup_date", "last_seen"]
    df = add_date_features(
        read_table(spark, data_dir, "subscribers"), date_cols, list(CALENDAR_PARTS)
    )
    stack_args = ", ".join(
        f"'{name}', " + ", ".join(f"{name}__{part}" for part in CALENDAR_PARTS)
        for name in date_cols
    )
    return df.selectExpr(
        KEY,
        f"stack({len(date_cols)}, {stack_args}) AS (column_name, {', '.join(CALENDAR_PARTS)})",
    )


def auto_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add date and interaction features based on the subscribers schema and write the feature table."""
    subscribers_df = read_table(spark, data_dir, "subscribers")
    df = _write_features(
        auto_feature_engineering(subscribers_df, TARGET, KEY), output_dir
    )
    return df.select(KEY, *columns_except(df, subscribers_df.columns), TARGET)


def auto_features_polynomial(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add date, interaction and squared features to daily demand, write the table and return them in long format."""
    demand_df = read_table(spark, data_dir, "daily_demand")
    df = _write_features(
        auto_feature_engineering(demand_df, "y", "series_id", polynomial_degree=2),
        output_dir,
    )
    return unpivot_features(
        df, ["series_id", "ds"], columns_except(df, demand_df.columns)
    )


def lag_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add load and voltage lags of 1, 2 and 24 readings per meter and write the feature table."""
    readings_df = read_table(spark, data_dir, "readings")
    df = add_lag_features(
        readings_df,
        READING_ORDER,
        ["load_kw", "voltage"],
        group_by="meter_id",
        lags=[1, 2, 24],
    )
    return _write_features(df, output_dir).select(
        "reading_id", "meter_id", *columns_except(df, readings_df.columns)
    )


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and sum of the previous 7 and 96 load readings per meter and channel."""
    readings_df = read_table(spark, data_dir, "readings")
    group_cols = ["meter_id", "channel"]
    df = add_lag_features(
        readings_df,
        READING_ORDER,
        "load_kw",
        group_cols,
        lags=[],
        windows=[7, 96],
        aggregates=["mean", "std", "sum"],
    )
    return df.select(
        "reading_id", *group_cols, *columns_except(df, readings_df.columns)
    )


def lag_rolling_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags and a rolling mean of the load, treating all readings as a single series."""
    readings_df = read_table(spark, data_dir, "readings")
    df = add_lag_features(
        readings_df, READING_ORDER, "load_kw", lags=[1, 1000], windows=[60]
    )
    return df.select("reading_id", *columns_except(df, readings_df.columns))
