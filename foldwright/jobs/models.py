"""Single-model training jobs that return linear model coefficients or per-row predictions.

Jobs that return a ``split`` column hold out 20% of the labelled rows as ``test``. The preprocessor and the model
are fitted on the ``train`` rows only, so the test rows measure out-of-sample performance.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright import storage
from foldwright.functions.columns import finite_or_null
from foldwright.jobs.tables import (
    DWELLING_FEATURES,
    KEY,
    READING_ORDER,
    SPECIMEN_FEATURES,
    SUBSCRIBER_CATEGORICAL_COLUMNS,
    SUBSCRIBER_NUMERIC_COLUMNS,
    TARGET,
    output_folder,
    read_table,
)
from foldwright.models.pipeline import FittedPipeline, TabularPipeline
from foldwright.models.registry import build_model, default_param_grid
from foldwright.models.training_set import LabelledRows
from foldwright.operators.approximate_neighbours import approximate_neighbours
from foldwright.operators.evaluation import evaluate_model
from foldwright.operators.features import auto_feature_engineering
from foldwright.operators.lags import add_lag_features
from foldwright.operators.metrics import regression_metrics
from foldwright.operators.preprocessing import Preprocessor, build_preprocessor
from foldwright.operators.splitting import FOLD, SPLIT, split_rows
from foldwright.operators.target import (
    CLASSIFICATION,
    REGRESSION,
    decode_label,
    is_labelled,
)
from foldwright.plans.concurrency import map_concurrently
from foldwright.plans.small_tables import local_frame
from foldwright.tuning.cross_validation import grid_settings

TASK_BY_TABLE = {
    "subscribers": CLASSIFICATION,
    "specimens": CLASSIFICATION,
    "dwellings": REGRESSION,
}
EMBEDDING_SIZE = 64

_TOP_PROBABILITY = "array_max(probability) AS probability"
_COEFFICIENT_SCHEMA = "term string, coefficient double"


def _fit_numbers(
    df: DataFrame, columns: Sequence[str], model_name: str, task: str, **params
) -> FittedPipeline:
    estimator = build_model(model_name, task, **params)
    return TabularPipeline(
        Preprocessor({"numeric": list(columns)}), estimator, TARGET, KEY
    ).fit(df)


def _named_coefficients(
    feature_names: Sequence[str], intercept: float, weights: Sequence[float]
) -> Iterator[tuple[str, float]]:
    return zip(
        ["intercept", *feature_names], map(float, [intercept, *weights]), strict=True
    )


def _grid_coefficients(
    df: DataFrame, columns: Sequence[str], model_name: str, task: str
) -> DataFrame:
    """Return a linear model's standardized coefficients, one row per default grid point and term."""
    param_sets = grid_settings(default_param_grid(model_name))
    estimators = [build_model(model_name, task, **params) for params in param_sets]
    with LabelledRows(df, columns, TARGET, task, KEY) as labelled:
        preprocessor = Preprocessor({"numeric": list(columns)}).fit(labelled.rows)
        training_set = labelled.training_set(preprocessor)
        [models] = estimators[0].train_all(estimators, [training_set])
    rows = [
        (*params.values(), *term, training_set.n_rows)
        for params, model in zip(param_sets, models)
        for term in _named_coefficients(
            preprocessor.feature_names, model.intercepts[-1], model.weights[-1]
        )
    ]
    schema_fields = [
        *(f"{name.lower()} double" for name in param_sets[0]),
        _COEFFICIENT_SCHEMA,
        "n_rows bigint",
    ]
    return local_frame(df.sparkSession, rows, ", ".join(schema_fields))


def _dwelling_coefficients(
    spark: SparkSession, data_dir: str, model_name: str
) -> DataFrame:
    return _grid_coefficients(
        read_table(spark, data_dir, "dwellings"),
        DWELLING_FEATURES,
        model_name,
        REGRESSION,
    )


def _load_binary_target_subscribers(
    spark: SparkSession, data_dir: str, positive_class: str
) -> DataFrame:
    """Load subscribers with a one-vs-rest boolean target for ``positive_class``."""
    return read_table(spark, data_dir, "subscribers").withColumn(
        TARGET, F.col(TARGET) == positive_class
    )


def linear_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ordinary least squares coefficients for dwelling price."""
    return _dwelling_coefficients(spark, data_dir, "linear_regression")


def ridge_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ridge coefficients for dwelling price at each default regularization strength."""
    return _dwelling_coefficients(spark, data_dir, "ridge").drop("n_rows")


def lasso_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lasso coefficients for dwelling price at each default regularization strength, including zeros."""
    return _dwelling_coefficients(spark, data_dir, "lasso").drop("n_rows")


def elasticnet_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return elastic net coefficients for dwelling price at each default regularization strength and L1 ratio."""
    return _dwelling_coefficients(spark, data_dir, "elasticnet").drop("n_rows")


def logistic_binary_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log-odds coefficients for subscriber retention at each default value of the cost parameter."""
    retention_df = _load_binary_target_subscribers(spark, data_dir, "stay")
    return _grid_coefficients(
        retention_df, SUBSCRIBER_NUMERIC_COLUMNS, "logistic_regression", CLASSIFICATION
    ).drop("n_rows")


def svm_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return linear SVM coefficients for subscriber retention, along with the final objective value."""
    retention_df = _load_binary_target_subscribers(spark, data_dir, "stay")
    pipeline = _fit_numbers(
        retention_df,
        SUBSCRIBER_NUMERIC_COLUMNS,
        "svm",
        CLASSIFICATION,
        kernel="linear",
        tol=1e-4,
    )
    *weights, intercept = pipeline.model.coefficients[:, -1]
    rows = [
        (*term, pipeline.model.objective)
        for term in _named_coefficients(
            pipeline.preprocessor.feature_names, intercept, weights
        )
    ]
    return local_frame(spark, rows, f"{_COEFFICIENT_SCHEMA}, objective double")


def logistic_multiclass_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict class probabilities with multinomial logistic regression, one row per specimen and class."""
    specimens_df = read_table(spark, data_dir, "specimens")
    pipeline = _fit_numbers(
        specimens_df, SPECIMEN_FEATURES, "logistic_regression", CLASSIFICATION
    )
    return (
        pipeline.transform(specimens_df)
        .selectExpr(
            KEY, "prediction", "posexplode_outer(probability) AS (label, probability)"
        )
        .withColumn("class_label", F.expr(decode_label("label", pipeline.classes)))
        .selectExpr(
            KEY,
            "class_label",
            "probability",
            "class_label = prediction AS is_predicted",
        )
    )


def naive_bayes_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify specimens with Gaussian naive Bayes."""
    specimens_df = read_table(spark, data_dir, "specimens")
    pipeline = _fit_numbers(
        specimens_df, SPECIMEN_FEATURES, "naive_bayes", CLASSIFICATION
    )
    return pipeline.transform(specimens_df).selectExpr(
        KEY, "prediction", _TOP_PROBABILITY
    )


def _predict_knn(df: DataFrame, columns: Sequence[str], task: str) -> DataFrame:
    scored_df = _fit_numbers(df, columns, "knn", task).transform(
        df.filter(f"NOT ({is_labelled(df, TARGET, task)})")
    )
    return scored_df.withColumn(
        "radius", F.sqrt(F.array_max("neighbours.squared_distance"))
    )


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify unlabelled specimens with k-NN (k=5); ``radius`` is the distance to the farthest neighbour."""
    scored_df = _predict_knn(
        read_table(spark, data_dir, "specimens"), SPECIMEN_FEATURES, CLASSIFICATION
    )
    return scored_df.selectExpr(KEY, "prediction", _TOP_PROBABILITY, "radius")


def knn_regress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing dwelling prices as the k-NN mean (k=5); ``radius`` is the distance to the farthest neighbour."""
    scored_df = _predict_knn(
        read_table(spark, data_dir, "dwellings"), DWELLING_FEATURES, REGRESSION
    )
    return scored_df.select(KEY, "prediction", "radius")


def knn_classify_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate nearest labelled neighbours of each valid embedding, and their most frequent label."""
    vectors_df = (
        read_table(spark, data_dir, "embeddings")
        .filter(
            f"size(embedding) = {EMBEDDING_SIZE} AND forall(embedding, x -> {finite_or_null('x')} IS NOT NULL)"
        )
        .selectExpr(
            "vec_id AS id",
            "CAST(embedding AS ARRAY<DOUBLE>) AS features",
            "double(label) AS label",
        )
    )
    neighbours_df = approximate_neighbours(
        vectors_df.drop("label"), vectors_df.filter("label IS NOT NULL")
    )
    mismatch_counts_expr = "transform(neighbours.label, x -> struct(size(array_remove(neighbours.label, x)) AS against, x AS label))"
    mode_expr = f"int(array_min({mismatch_counts_expr}).label)"
    return neighbours_df.selectExpr(
        "id AS vec_id", "neighbours.id AS neighbour_ids", f"{mode_expr} AS prediction"
    )


def _fit_and_score(
    spark: SparkSession,
    data_dir: str,
    table: str,
    model_name: str,
    include_text: bool = False,
    **params,
) -> tuple[FittedPipeline, DataFrame]:
    """Fit a model on a table's training split and score all rows."""
    task = TASK_BY_TABLE[table]
    split = split_rows(read_table(spark, data_dir, table), TARGET, task, KEY, folds=1)
    train_df = split.train.drop(FOLD)
    preprocessor = build_preprocessor(train_df, TARGET, KEY, include_text=include_text)
    pipeline = TabularPipeline(
        preprocessor, build_model(model_name, task, **params), TARGET, KEY
    ).fit(train_df)
    return pipeline, pipeline.transform(split.rows)


def _predictions(
    spark: SparkSession, data_dir: str, table: str, model_name: str, **params
) -> DataFrame:
    pipeline, scored_df = _fit_and_score(spark, data_dir, table, model_name, **params)
    probability_exprs = [_TOP_PROBABILITY] if pipeline.model.gives_probabilities else []
    return scored_df.selectExpr(KEY, SPLIT, "prediction", *probability_exprs)


def decision_tree_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict subscriber churn with a decision tree (max depth 10), including each row's leaf ID."""
    pipeline, scored_df = _fit_and_score(
        spark, data_dir, "subscribers", "decision_tree", max_depth=10
    )
    return scored_df.select(
        KEY,
        SPLIT,
        "prediction",
        F.expr(_TOP_PROBABILITY),
        pipeline.model.leaf_id().alias("leaf_id"),
    )


def decision_tree_regress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict dwelling prices with a decision tree (max depth 10), including each row's leaf ID."""
    pipeline, scored_df = _fit_and_score(
        spark, data_dir, "dwellings", "decision_tree", max_depth=10
    )
    return scored_df.select(
        KEY, SPLIT, "prediction", pipeline.model.leaf_id().alias("leaf_id")
    )


def random_forest_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict subscriber churn with a random forest (100 trees, max depth 10)."""
    return _predictions(spark, data_dir, "subscribers", "random_forest", max_depth=10)


def random_forest_regress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict dwelling prices with a random forest (100 trees, max depth 10)."""
    return _predictions(spark, data_dir, "dwellings", "random_forest", max_depth=10)


def extra_trees_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify specimens with extra trees (100 trees, max depth 10, no bootstrap sampling)."""
    return _predictions(spark, data_dir, "specimens", "extra_trees", max_depth=10)


def extra_trees_regress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict dwelling prices with extra trees (100 trees, max depth 10, no bootstrap sampling)."""
    return _predictions(spark, data_dir, "dwellings", "extra_trees", max_depth=10)


def gradient_boosting_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify specimens with gradient-boosted trees (100 stages, max depth 3)."""
    return _predictions(spark, data_dir, "specimens", "gradient_boosting")


def gradient_boosting_regress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict dwelling prices with gradient-boosted trees (100 stages, max depth 3)."""
    return _predictions(spark, data_dir, "dwellings", "gradient_boosting")


def adaboost_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify specimens with AdaBoost (weighted vote of up to 50 decision stumps)."""
    return _predictions(spark, data_dir, "specimens", "adaboost")


def adaboost_regress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict dwelling prices with AdaBoost (weighted median of up to 50 trees, max depth 3)."""
    return _predictions(spark, data_dir, "dwellings", "adaboost")


def svm_rbf_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify specimens with an RBF-kernel SVM."""
    return _predictions(
        spark, data_dir, "specimens", "svm", gamma=1 / len(SPECIMEN_FEATURES)
    )


def svm_regress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict dwelling prices with RBF-kernel support vector regression."""
    return _predictions(
        spark, data_dir, "dwellings", "svm", gamma=1 / len(DWELLING_FEATURES)
    )


def mlp_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify specimens with a multilayer perceptron (hidden layers of 64 and 32 units)."""
    return _predictions(
        spark, data_dir, "specimens", "mlp", hidden_layer_sizes=(64, 32)
    )


def mlp_regress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict dwelling prices with a multilayer perceptron (hidden layers of 64 and 32 units)."""
    return _predictions(
        spark, data_dir, "dwellings", "mlp", hidden_layer_sizes=(64, 32)
    )


def text_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict subscriber churn with logistic regression on tabular and text features."""
    return _predictions(
        spark, data_dir, "subscribers", "logistic_regression", include_text=True
    )


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all test-set metrics for a linear model on each labelled table, as a baseline for tuning."""

    def evaluate_baseline(table: str) -> list[tuple]:
        task = TASK_BY_TABLE[table]
        model_name = "logistic_regression" if task == CLASSIFICATION else "ridge"
        _, scored_df = _fit_and_score(spark, data_dir, table, model_name)
        eval_columns = [
            name
            for name in (TARGET, "prediction", "probability")
            if name in scored_df.columns
        ]
        test_df = storage.checkpoint(
            scored_df.filter(f"{SPLIT} = 'test'").select(*eval_columns)
        )
        return [
            (table, model_name, *metric)
            for metric in evaluate_model(test_df, task, *eval_columns).items()
        ]

    rows = [
        row
        for table_rows in map_concurrently(spark, evaluate_baseline, TASK_BY_TABLE)
        for row in table_rows
    ]
    return local_frame(
        spark, rows, "table_name string, model string, metric string, value double"
    )


def engineered_features_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict dwelling prices with ridge regression on the original features and generated interaction terms."""
    dwellings_df = auto_feature_engineering(
        read_table(spark, data_dir, "dwellings"), TARGET, KEY
    )
    preprocessor = build_preprocessor(dwellings_df, TARGET, KEY)
    pipeline = TabularPipeline(
        preprocessor, build_model("ridge", REGRESSION), TARGET, KEY
    ).fit(dwellings_df)
    is_labelled_expr = is_labelled(dwellings_df, TARGET, REGRESSION)
    return pipeline.transform(dwellings_df).selectExpr(
        KEY, f"{is_labelled_expr} AS labelled", "prediction"
    )


def lag_features_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ridge coefficients for meter load, using lags 1 and 2 and the rolling mean of the previous seven loads."""
    readings_df = read_table(spark, data_dir, "readings")
    feature_columns = ["load_kw__lag_1", "load_kw__lag_2", "load_kw__roll_mean_7"]
    lagged_df = add_lag_features(
        readings_df, READING_ORDER, "load_kw", "meter_id", lags=[1, 2], windows=[7]
    )
    # Reading IDs are not unique, so generate a surrogate key and checkpoint to keep it stable.
    keyed_df = lagged_df.select(
        F.monotonically_increasing_id().alias(KEY),
        *feature_columns,
        F.col("load_kw").alias(TARGET),
    )
    train_df = storage.checkpoint(keyed_df)

    pipeline = _fit_numbers(train_df, feature_columns, "ridge", REGRESSION)
    metrics = (
        regression_metrics(pipeline.transform(train_df), TARGET, "prediction")
        .select("n", "r2")
        .first()
    )
    terms = _named_coefficients(
        pipeline.preprocessor.feature_names,
        pipeline.model.intercepts[0],
        pipeline.model.weights[0],
    )
    return local_frame(
        spark,
        [(*term, *metrics) for term in terms],
        f"{_COEFFICIENT_SCHEMA}, n_rows bigint, r2 double",
    )


def save_churn_model(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Fit a logistic regression churn model, save it in ``folder`` and return its path."""
    preprocessor = Preprocessor(
        {
            "numeric": SUBSCRIBER_NUMERIC_COLUMNS,
            "categorical_low": SUBSCRIBER_CATEGORICAL_COLUMNS,
        }
    )
    pipeline = TabularPipeline(
        preprocessor, build_model("logistic_regression"), TARGET, KEY
    )
    path = storage.join(folder, "churn_model")
    pipeline.fit(_load_binary_target_subscribers(spark, data_dir, "leave")).save(path)
    return path


def churn_scores(model: FittedPipeline, subscribers_df: DataFrame) -> DataFrame:
    """Return the churn probability and predicted class for each subscriber in a batch or streaming DataFrame."""
    scored_df = model.transform(subscribers_df).selectExpr(
        KEY, "probability[1] AS p_leave"
    )
    return scored_df.selectExpr("*", "if(p_leave > 0.5, 'leave', 'stay') AS prediction")


def score_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score new subscribers using only a saved and reloaded churn model, and write the predictions."""
    folder = output_folder(spark, output_dir, "scores")
    model = FittedPipeline.load(save_churn_model(spark, data_dir, folder))
    scored_df = churn_scores(model, read_table(spark, data_dir, "subscribers_new"))
    return storage.write_table(scored_df, storage.join(folder, "predictions"))
