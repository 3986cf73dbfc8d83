"""Registry of built-in models with their default hyperparameter grids and search ranges."""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from foldwright.forecasting.arima import Arima
from foldwright.forecasting.trend_season import TrendSeason
from foldwright.models.linear import ElasticNet, Lasso, LinearRegression, Ridge
from foldwright.models.logistic import LogisticRegression
from foldwright.models.naive_bayes import NaiveBayes
from foldwright.models.neighbours import NearestNeighbours
from foldwright.models.neural import NeuralNetwork
from foldwright.models.svm import SupportVectorMachine
from foldwright.models.trees.boosting import AdaBoost, GradientBoosting
from foldwright.models.trees.forests import DecisionTree, ExtraTrees, RandomForest
from foldwright.operators.sampling import DEFAULT_SEED
from foldwright.operators.target import CLASSIFICATION, REGRESSION
from foldwright.tuning.ranges import Choice, FloatRange, IntRange, Range

TIME_SERIES = "time_series"
TASKS = (CLASSIFICATION, REGRESSION, TIME_SERIES)


@dataclass(frozen=True)
class ModelEntry:
    """Metadata for a registered model. ``aliases`` maps alternative parameter names to the learner's own."""

    learner: type
    tasks: Sequence[str]
    description: str
    gives_probabilities: bool = False
    grid: Mapping[str, Sequence[Any]] = field(default_factory=dict)
    ranges: Mapping[str, Range] = field(default_factory=dict)
    aliases: Mapping[str, str] = field(default_factory=dict)


_SUPERVISED_TASKS = (CLASSIFICATION, REGRESSION)
_LAYER_SIZES = [(64,), (64, 32), (128, 64)]
_PENALTY_RANGES = {"alpha": FloatRange(1e-3, 10.0, log=True)}
_COST_RANGES = {"C": FloatRange(1e-2, 10.0, log=True)}
_TREE_RANGES = {"max_depth": IntRange(3, 20), "min_samples_split": IntRange(2, 10)}
_FOREST_RANGES = {"n_estimators": IntRange(50, 300), **_TREE_RANGES}
_BOOSTING_RANGES = {
    "n_estimators": IntRange(50, 300),
    "max_depth": IntRange(3, 12),
    "learning_rate": FloatRange(1e-3, 0.3, log=True),
}
_NETWORK_RANGES = {
    "alpha": FloatRange(1e-5, 1e-1, log=True),
    "hidden_layer_sizes": Choice(_LAYER_SIZES),
}

# Built-in models in their default order, with the search spaces for grid and random search.
MODELS = {
    "linear_regression": ModelEntry(LinearRegression, [REGRESSION], "Least squares"),
    "ridge": ModelEntry(
        Ridge,
        [REGRESSION],
        "Ridge regression",
        grid={"alpha": [0.1, 1.0, 10.0]},
        ranges=_PENALTY_RANGES,
    ),
    "lasso": ModelEntry(
        Lasso,
        [REGRESSION],
        "Lasso regression",
        grid={"alpha": [0.001, 0.01, 0.1, 1.0]},
        ranges=_PENALTY_RANGES,
    ),
    "elasticnet": ModelEntry(
        ElasticNet,
        [REGRESSION],
        "Elastic net",
        grid={"alpha": [0.01, 0.1, 1.0], "l1_ratio": [0.2, 0.5, 0.8]},
        ranges={**_PENALTY_RANGES, "l1_ratio": FloatRange(0.1, 0.9)},
    ),
    "logistic_regression": ModelEntry(
        LogisticRegression,
        [CLASSIFICATION],
        "Logistic regression",
        gives_probabilities=True,
        grid={"C": [0.1, 1.0, 10.0]},
        ranges=_COST_RANGES,
    ),
    "decision_tree": ModelEntry(
        DecisionTree,
        _SUPERVISED_TASKS,
        "Decision tree",
        gives_probabilities=True,
        grid={"max_depth": [None, 5, 10, 15], "min_samples_split": [2, 5, 10]},
        ranges=_TREE_RANGES,
    ),
    "random_forest": ModelEntry(
        RandomForest,
        _SUPERVISED_TASKS,
        "Random forest",
        gives_probabilities=True,
        grid={
            "n_estimators": [100, 200],
            "max_depth": [None, 10, 20],
            "min_samples_split": [2, 5],
        },
        ranges=_FOREST_RANGES,
    ),
    "extra_trees": ModelEntry(
        ExtraTrees,
        _SUPERVISED_TASKS,
        "Randomized trees without resampling",
        gives_probabilities=True,
        grid={"n_estimators": [100, 200], "max_depth": [None, 10, 20]},
        ranges=_FOREST_RANGES,
    ),
    "gradient_boosting": ModelEntry(
        GradientBoosting,
        _SUPERVISED_TASKS,
        "Gradient-boosted trees",
        gives_probabilities=True,
        grid={
            "n_estimators": [100, 200],
            "learning_rate": [0.01, 0.1],
            "max_depth": [3, 5],
        },
        ranges=_BOOSTING_RANGES,
    ),
    "adaboost": ModelEntry(
        AdaBoost,
        _SUPERVISED_TASKS,
        "Boosting by reweighting",
        grid={"n_estimators": [50, 100, 200]},
        ranges={"n_estimators": IntRange(25, 200)},
    ),
    "knn": ModelEntry(
        NearestNeighbours,
        _SUPERVISED_TASKS,
        "Nearest neighbours",
        gives_probabilities=True,
        grid={"n_neighbors": [3, 5, 7, 11]},
        ranges={"n_neighbors": IntRange(3, 15)},
    ),
    "svm": ModelEntry(
        SupportVectorMachine,
        _SUPERVISED_TASKS,
        "Support vector machine",
        grid={"C": [0.1, 1.0, 10.0], "kernel": ["rbf", "linear"]},
        ranges=_COST_RANGES,
    ),
    "naive_bayes": ModelEntry(
        NaiveBayes, [CLASSIFICATION], "Gaussian naive Bayes", gives_probabilities=True
    ),
    "mlp": ModelEntry(
        NeuralNetwork,
        _SUPERVISED_TASKS,
        "Fully connected network",
        gives_probabilities=True,
        grid={"hidden_layer_sizes": _LAYER_SIZES, "alpha": [0.0001, 0.001]},
        ranges=_NETWORK_RANGES,
        aliases={"hidden_units": "hidden_layer_sizes"},
    ),
    "arima": ModelEntry(
        Arima,
        [TIME_SERIES],
        "Seasonal ARIMA with regressors",
        grid={"order": [(1, 0, 0), (1, 1, 0), (1, 1, 1)]},
    ),
    "prophet": ModelEntry(
        TrendSeason, [TIME_SERIES], "Bending trend plus weekly pattern"
    ),
}


def available_models(task: str | None = None) -> list[str]:
    """Return the names of the built-in models, optionally filtered by task."""
    return [
        name for name, entry in MODELS.items() if task is None or task in entry.tasks
    ]


def model_metadata(
    name: str | None = None, task: str | None = None
) -> ModelEntry | dict[str, ModelEntry]:
    """Look up a model by case-insensitive name; raise ``ValueError`` if it is unknown or does not support ``task``.

    If ``name`` is omitted, return all models that support the task, keyed by name.
    """
    if name is None:
        return {model_name: MODELS[model_name] for model_name in available_models(task)}
    entry = MODELS.get(name.lower())
    if entry is None:
        raise ValueError(f"Unknown model {name!r}; choose from {list(MODELS)}")
    if task is not None and task not in TASKS:
        raise ValueError(f"Unknown task {task!r}; choose from {TASKS}")
    if task is not None and task not in entry.tasks:
        raise ValueError(
            f"The model {name!r} serves {' and '.join(entry.tasks)}, not {task}"
        )
    return entry


def default_param_grid(name: str) -> dict[str, list[Any]] | None:
    """Return the model's default hyperparameter grid, or None if it has no hyperparameters to tune."""
    return {
        param: list(values) for param, values in model_metadata(name).grid.items()
    } or None


def build_model(
    name: str, task: str = CLASSIFICATION, seed: int = DEFAULT_SEED, **params: Any
):
    """Create an unfitted learner, or a forecaster for the ``time_series`` task."""
    entry = model_metadata(name, task)
    params = {entry.aliases.get(key, key): value for key, value in params.items()}
    valid_params = {param.name for param in dataclasses.fields(entry.learner)}
    if unknown := set(params) - valid_params:
        raise ValueError(
            f"The model {name!r} has no settings {sorted(unknown)}; it has {sorted(valid_params - {'task'})}"
        )
    return (
        entry.learner(**params)
        if task == TIME_SERIES
        else entry.learner(task, seed, **params)
    )
