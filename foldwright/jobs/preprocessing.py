"""Imputation, scaling and encoding jobs, as individual steps and as a complete saved preprocessor."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright import storage, workflows
from foldwright.functions.columns import finite_number, with_expressions
from foldwright.jobs.tables import (
    DWELLING_FEATURES,
    KEY,
    SUBSCRIBER_CATEGORICAL_COLUMNS,
    SUBSCRIBER_NUMERIC_COLUMNS,
    TARGET,
    labelled,
    output_folder,
    read_table,
    assign_folds_by_key,
)
from foldwright.operators import encodings, target
from foldwright.operators.preprocessing import (
    FEATURES_COLUMN,
    Preprocessor,
    PreprocessorModel,
    build_preprocessor,
)
from foldwright.operators.target import CLASSIFICATION, REGRESSION
from foldwright.plans.concurrency import map_concurrently
from foldwright.plans.scopes import Scopes
from foldwright.plans.small_tables import local_frame

# Words too common in subscriber notes to be informative.
NOTE_STOP_WORDS = (
    "the",
    "and",
    "of",
    "to",
    "in",
    "is",
    "it",
    "for",
    "on",
    "with",
    "not",
    "was",
)
# Downstream consumers rely on the feature table's layout, so column types are pinned rather than inferred.
SUBSCRIBER_COLUMN_TYPES = {
    "numeric": [*SUBSCRIBER_NUMERIC_COLUMNS, "tax_rate"],
    "categorical_low": SUBSCRIBER_CATEGORICAL_COLUMNS,
    "categorical_high": ["district"],
    "datetime": ["signup_date", "last_seen"],
}


def column_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature column's preprocessing type and whether it is used, for three tables."""

    def classify_columns(table: str) -> list[tuple]:
        df = read_table(spark, data_dir, table)
        preprocessor = build_preprocessor(df, TARGET, key=df.columns[0])
        return [
            (table, column, column_type, column in preprocessor.input_columns)
            for column_type, columns in preprocessor.column_types.items()
            for column in columns
        ]

    rows = [
        row
        for table_rows in map_concurrently(
            spark, classify_columns, ["subscribers", "part", "orders"]
        )
        for row in table_rows
    ]
    return local_frame(
        spark,
        rows,
        "table_name string, column_name string, bucket string, used boolean",
    )


def impute_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing dwelling features with each strategy and union the results."""
    dwellings_df = read_table(spark, data_dir, "dwellings")

    def impute_with_strategy(strategy: str) -> DataFrame:
        imputed_df = encodings.impute(dwellings_df, DWELLING_FEATURES, strategy)
        return imputed_df.select(
            KEY, F.lit(strategy).alias("strategy"), *DWELLING_FEATURES
        )

    return reduce(
        DataFrame.unionByName,
        map_concurrently(spark, impute_with_strategy, encodings.FILL_STRATEGIES),
    )


def impute_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute load and voltage readings with single-pass approximate medians, and flag the imputed values."""
    readings_df = read_table(spark, data_dir, "readings")
    missing_indicators = {
        "load_filled": f"{finite_number(readings_df.schema['load_kw'])} IS NULL",
        "voltage_filled": f"{finite_number(readings_df.schema['voltage'])} IS NULL",
    }
    imputed_df = encodings.impute(
        with_expressions(readings_df, missing_indicators),
        ["load_kw", "voltage"],
        encodings.APPROXIMATE_MEDIAN,
    )
    return imputed_df.select("reading_id", "load_kw", "voltage", *missing_indicators)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-impute and standardize assay measurements, returning one row per assay and column."""
    assays_df = read_table(spark, data_dir, "assays")
    model = build_preprocessor(assays_df, key=KEY).fit(assays_df)
    return model.transform_to_rows(assays_df, KEY).withColumnRenamed(
        "feature", "column_name"
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode new subscribers using categories and fill values learned from existing subscribers."""
    model = Preprocessor({"categorical_low": SUBSCRIBER_CATEGORICAL_COLUMNS}).fit(
        read_table(spark, data_dir, "subscribers")
    )
    encoded_df = model.transform_to_rows(
        read_table(spark, data_dir, "subscribers_new"), KEY
    )
    return encoded_df.withColumn("value", F.col("value").cast("int"))


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode new subscribers' districts using codes fitted on existing subscribers; unseen values map to -1."""
    [fitted_encodings] = encodings.fit_ordinal(
        read_table(spark, data_dir, "subscribers"), ["district"]
    )
    new_subscribers_df = read_table(spark, data_dir, "subscribers_new")
    districts_df = new_subscribers_df.selectExpr(
        KEY, "district", f"{encodings.filled_category_expr('district')} AS name"
    )
    return encodings.with_features(districts_df, fitted_encodings).selectExpr(
        KEY, "name AS district", "int(district) AS code"
    )


def tfidf_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_features: int = 100,
    stop_words: Sequence[str] = NOTE_STOP_WORDS,
) -> DataFrame:
    """Compute TF-IDF weights per subscriber note and term, and save the vocabulary for reuse on new notes."""
    subscribers_df = read_table(spark, data_dir, "subscribers")
    preprocessor = Preprocessor(
        {"text": ["note"]},
        include_text=True,
        text_max_features=max_features,
        stop_words=[*stop_words],
    )
    model = preprocessor.fit(subscribers_df)
    model.save(storage.join(output_folder(spark, output_dir, "tfidf"), "preprocessor"))
    if not model.encodings:
        return local_frame(spark, [], f"{KEY} bigint, feature string, weight double")
    return model.encodings[0].sparse_rows(subscribers_df, [KEY])


def encode_target(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the targets of three tables as numeric labels, and save the class list for each string target."""
    folder = output_folder(spark, output_dir, "classes")

    def encode_table_target(table: str, task: str) -> DataFrame:
        encoded_df, classes = target.encode_target(
            read_table(spark, data_dir, table), TARGET, task
        )
        if classes is not None:
            storage.write_json(
                spark, storage.join(folder, f"{table}_classes.json"), classes
            )
        class_name_expr = target.decode_label("label", classes) if classes else "NULL"
        return encoded_df.selectExpr(
            f"'{table}' AS table_name",
            KEY,
            f"string({class_name_expr}) AS class_name",
            "label",
        )

    task_by_table = {
        "subscribers": CLASSIFICATION,
        "specimens": CLASSIFICATION,
        "dwellings": REGRESSION,
    }
    return reduce(
        DataFrame.unionByName,
        (encode_table_target(table, task) for table, task in task_by_table.items()),
    )


def fold_preprocessor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dwelling feature's fill value, mean and scale, fitted on the training rows of each of five folds."""
    dwellings_df = assign_folds_by_key(
        labelled(read_table(spark, data_dir, "dwellings"), REGRESSION), 5
    )
    scopes = Scopes.outside_folds("fold", range(5))
    encodings_by_fold = encodings.fit_numeric(
        dwellings_df, DWELLING_FEATURES, scopes=scopes
    )
    rows = []
    for fold, n_train, fold_encodings in zip(
        scopes.held_out, scopes.sizes(dwellings_df), encodings_by_fold
    ):
        stats_by_column = {
            e.column: (e.n_missing, e.fill, e.mean, e.scale) for e in fold_encodings
        }
        rows += [
            (
                fold,
                name,
                n_train,
                *stats_by_column.get(name, (n_train, None, None, None)),
            )
            for name in DWELLING_FEATURES
        ]
    schema = "fold int, feature string, n_train bigint, n_missing bigint, fill double, mean double, scale double"
    return local_frame(spark, rows, schema)


def preprocessor_fit_save(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the full subscriber preprocessor, and list its output features."""
    subscribers_df = read_table(spark, data_dir, "subscribers")
    model = workflows.prepare_features(
        subscribers_df, output_folder(spark, output_dir, "preprocessor"), TARGET, KEY
    )
    return local_frame(
        spark,
        ((position, *feature) for position, feature in enumerate(model.describe())),
        "position int, feature string, source_column string, branch string, fill double, mean double, scale double",
    )


def save_subscriber_preprocessor(
    spark: SparkSession, data_dir: str, folder: str
) -> str:
    """Fit a preprocessor on existing subscribers, save it in ``folder`` and return its path."""
    path = storage.join(folder, "preprocessor")
    Preprocessor(SUBSCRIBER_COLUMN_TYPES).fit(
        read_table(spark, data_dir, "subscribers")
    ).save(path)
    return path


def preprocess_new_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build feature vectors for new subscribers with a saved and reloaded preprocessor, and write them to a table."""
    folder = output_folder(spark, output_dir, "features")
    model = PreprocessorModel.load(
        save_subscriber_preprocessor(spark, data_dir, folder)
    )
    features_df = model.transform(
        read_table(spark, data_dir, "subscribers_new")
    ).select(KEY, FEATURES_COLUMN)
    return storage.write_table(features_df, storage.join(folder, "features"))
