"""Automated machine learning for tabular data on Apache Spark: load, profile, preprocess, train, tune and evaluate."""

import sys

from pyspark import cloudpickle

from foldwright.forecasting.panel import Panel, future_frame
from foldwright.models.pipeline import FittedPipeline, TabularPipeline
from foldwright.models.registry import (
    available_models,
    build_model,
    default_param_grid,
    model_metadata,
)
from foldwright.operators.features import (
    add_date_features,
    add_interactions,
    add_polynomial_features,
    auto_feature_engineering,
)
from foldwright.operators.lags import add_lag_features
from foldwright.operators.preprocessing import (
    Preprocessor,
    PreprocessorModel,
    build_preprocessor,
    detect_column_types,
)
from foldwright.operators.schema import detect_schema, save_schema_json
from foldwright.operators.splitting import split_rows
from foldwright.operators.target import encode_target, validate_target_column

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
__all__ = [
    "FittedPipeline",
    "Panel",
    "Preprocessor",
    "PreprocessorModel",
    "TabularPipeline",
    "add_date_features",
    "add_interactions",
    "add_lag_features",
    "add_polynomial_features",
    "auto_feature_engineering",
    "available_models",
    "build_model",
    "build_preprocessor",
    "default_param_grid",
    "detect_column_types",
    "encode_target",
    "future_frame",
    "model_metadata",
    "save_schema_json",
    "split_rows",
    "validate_target_column",
]
