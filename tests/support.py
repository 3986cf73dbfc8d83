"""Test helpers for building small DataFrames and comparing results."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from foldwright import Preprocessor, TabularPipeline, build_model
from foldwright.plans.small_tables import local_frame


def frame(spark, schema, rows, partitions=3):
    """Create a DataFrame from rows with the given number of partitions."""
    return local_frame(spark, rows, schema).repartition(partitions)


def create_df_from_matrix(spark, x, y):
    """Return a DataFrame with the matrix columns, ``id`` and ``y``, along with the feature column names."""
    feature_columns = [f"x{index}" for index in range(x.shape[1])]
    return (
        spark.createDataFrame(
            pa.table(
                pd.DataFrame(x, columns=feature_columns).assign(id=range(len(x)), y=y)
            )
        ),
        feature_columns,
    )


def fit_pipeline_on_matrix(spark, x, y, model_name, **model_params):
    """Fit a pipeline on an unscaled feature matrix, using regression for float labels and classification otherwise."""
    df, feature_columns = create_df_from_matrix(spark, x, y)
    estimator = build_model(
        model_name,
        "regression" if y.dtype == float else "classification",
        **model_params,
    )
    preprocessor = Preprocessor(
        {"numeric": feature_columns}, "constant", scale_numeric=False
    )
    return TabularPipeline(preprocessor, estimator, "y", "id").fit(df)


def collect_sorted_rows(df, *columns):
    """Collect the rows as tuples, sorted with nulls first."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=_sort_key)


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def load_sample_table(data_dir, name):
    """Load a sample table as a pandas DataFrame."""
    return pd.read_parquet(Path(data_dir) / f"{name}.parquet")


def run_sql(data_dir, sql):
    """Run a DuckDB query over the sample tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return True, tuple(map(_sort_key, value))
    return value is not None, (
        float(f"{round(value, 7):.7g}") if isinstance(value, float) else value
    )


def _values_match(left, right, tolerance):
    if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, (float, int)):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows match in any order, comparing floats within a tolerance."""
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_match(left, right, tolerance), f"{left} != {right}"


def assert_matches_sql(df, data_dir, sql, tolerance=1e-9):
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    types = [
        [getattr(dtype, "value_type", dtype) for dtype in table.schema.types]
        for table in (actual, expected)
    ]
    assert types[0] == types[1]
    assert_same_rows(
        *(list(zip(*table.to_pydict().values())) for table in (actual, expected)),
        tolerance,
    )


def impute_and_standardize(train, *others):
    """Return numeric pandas DataFrames as matrices, median-imputed and standardized using statistics from ``train``."""
    train, *others = (pdf.astype(float).where(np.isfinite) for pdf in (train, *others))
    imputed = train.fillna(train.median())
    mean = imputed.mean()
    scale = imputed.std(ddof=0).replace(0, 1)
    return [
        ((pdf.fillna(train.median()) - mean) / scale).to_numpy()
        for pdf in (train, *others)
    ]


def solve_ridge(x, y, alpha):
    """Solve ridge regression in closed form and return the intercept followed by the weights."""
    centred = x - x.mean(axis=0)
    weights = np.linalg.solve(
        centred.T @ centred + alpha * np.eye(x.shape[1]), centred.T @ y
    )
    return np.append(y.mean() - x.mean(axis=0) @ weights, weights)


def r2(truth, predicted):
    return 1 - np.mean((truth - predicted) ** 2) / np.var(truth)


def f1_macro(truth, predicted):
    class_masks = [
        (truth == label, predicted == label) for label in {*truth, *predicted}
    ]
    return np.mean(
        [
            2 * (true_mask & pred_mask).sum() / (true_mask.sum() + pred_mask.sum())
            for true_mask, pred_mask in class_masks
        ]
    )
