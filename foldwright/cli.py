"""The command line: from a file, a folder or a database table to reports, models and predictions."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from foldwright import jobs, storage, workflows
from foldwright.models.pipeline import FittedPipeline
from foldwright.operators.encodings import FILL_STRATEGIES
from foldwright.operators.preprocessing import FEATURES_COLUMN
from foldwright.operators.profiling import profile_dataframe
from foldwright.operators.sampling import DEFAULT_SEED
from foldwright.operators.target import (
    CLASSIFICATION,
    REGRESSION,
    encode_target,
    validate_target_column,
)
from foldwright.sources.loader import load_data
from foldwright.tuning.trainer import SEARCH_MODES, Trainer


def _load_source(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    settings = {
        "infer_schema": False,
        "parse_once": True,
        "any_case_booleans": True,
        **dict(options.read_option),
    }
    return load_data(
        spark, options.source, sql_table=options.sql_table, **settings
    ).table


def _profile(spark: SparkSession, options: argparse.Namespace) -> None:
    df = _load_source(spark, options)
    profile = profile_dataframe(
        df, storage.join(options.artifact_dir, "profile"), options.sample, options.key
    )
    profile.columns.drop("top_values").show(len(df.columns), truncate=False)
    print(f"Report: {profile.paths['html']}")


def _encoding_settings(options: argparse.Namespace) -> dict:
    return {"include_text": options.include_text, "numeric_strategy": options.fill}


def _preprocess(spark: SparkSession, options: argparse.Namespace) -> None:
    df = _load_source(spark, options)
    validate_target_column(df, options.target)
    settings = _encoding_settings(options)
    model = workflows.prepare_features(
        df, options.artifact_dir, options.target, options.key, **settings
    )
    _, classes = encode_target(df, options.target, options.task)
    if classes:
        storage.write_json(
            df.sparkSession, storage.join(options.artifact_dir, "classes.json"), classes
        )
    for branch, columns in model.recipe.branches.items():
        print(f"{branch}: {', '.join(columns) or '-'}")
    print(
        f"Saved a preprocessor with {len(model.feature_names)} features in {options.artifact_dir}"
    )


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    trainer = Trainer(
        task=options.task,
        candidates=options.candidates,
        search=options.search,
        trials=options.trials,
        folds=options.folds,
        test_size=options.test_size,
        metric=options.metric,
        seed=options.seed,
    )
    df = _load_source(spark, options)
    settings = _encoding_settings(options)
    run = workflows.run_automl(
        df, options.target, trainer, options.artifact_dir, options.key, **settings
    )
    run.leaderboard.show(truncate=False)
    print(f"Best model: {run.best_name}, with test metrics {run.metrics}")


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    model = FittedPipeline.load(storage.join(options.artifact_dir, "best_pipeline"))
    model.transform(_load_source(spark, options)).drop(FEATURES_COLUMN).write.parquet(
        options.output
    )
    print(f"Predictions: {options.output}")


def _discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Find the public functions in ``foldwright.jobs`` whose required parameters are ``(spark, data_dir)``."""
    modules = (
        import_module(info.name)
        for info in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and _required_parameters(function) == ["spark", "data_dir"]
    }


def _required_parameters(function: Callable) -> list[str]:
    return [
        name
        for name, param in inspect.signature(function).parameters.items()
        if param.default is param.empty
    ]


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    result = options.job(spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _add_job_subparsers(parser: argparse.ArgumentParser) -> None:
    commands = parser.add_subparsers(required=True, metavar="name")
    for name, job in _discover_jobs().items():
        doc = inspect.getdoc(job)
        job_parser = commands.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        job_parser.add_argument("data_dir", help="the folder of Parquet tables")
        job_parser.add_argument(
            "--output",
            help="a new Parquet folder for the result (default: show its first rows)",
        )
        job_parser.set_defaults(run=_run_job, job=job)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    source_args = argparse.ArgumentParser(add_help=False)
    source_args.add_argument(
        "source", help="a file, a folder, a glob pattern or a database address"
    )
    source_args.add_argument(
        "--sql-table", help="the table to read from a database (default: its first)"
    )
    source_args.add_argument(
        "--read-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="an option for the reader, such as sep, encoding or multiLine; may be repeated",
    )
    source_args.add_argument(
        "--key", nargs="+", help="columns that identify the rows; they are no features"
    )
    source_args.add_argument(
        "--artifact-dir", default="artifacts", help="where reports and models are kept"
    )

    fit_args = argparse.ArgumentParser(add_help=False, parents=[source_args])
    fit_args.add_argument("--target", default="target", help="the column to predict")
    fit_args.add_argument(
        "--task", choices=[CLASSIFICATION, REGRESSION], default=CLASSIFICATION
    )
    fit_args.add_argument(
        "--fill",
        choices=FILL_STRATEGIES,
        default="median",
        help="how to fill missing numbers",
    )
    fit_args.add_argument(
        "--include-text",
        action="store_true",
        help="turn free text into TF-IDF features",
    )

    parser = argparse.ArgumentParser(prog="foldwright", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    profile = commands.add_parser(
        "profile", parents=[source_args], help="write a report on the table"
    )
    profile.add_argument(
        "--sample", type=float, help="profile only this share of the rows"
    )
    profile.set_defaults(run=_profile)

    preprocess = commands.add_parser(
        "preprocess", parents=[fit_args], help="fit and save a preprocessor"
    )
    preprocess.set_defaults(run=_preprocess)

    train = commands.add_parser(
        "train", parents=[fit_args], help="tune candidate models and save the best"
    )
    train.add_argument(
        "--candidates",
        nargs="+",
        help="the models to compare (default: all that serve the task)",
    )
    train.add_argument(
        "--search",
        choices=SEARCH_MODES,
        default="grid",
        help="how to choose the settings to try",
    )
    train.add_argument(
        "--trials",
        type=int,
        default=20,
        help="settings per model in a random or guided search",
    )
    train.add_argument(
        "--folds",
        type=int,
        help="cross-validation folds (default: 3 for drawn settings, else 5)",
    )
    train.add_argument(
        "--test-size", type=float, default=0.2, help="the share of the rows to hold out"
    )
    train.add_argument(
        "--metric", help="what ranks the models (default: f1_macro or r2)"
    )
    train.add_argument("--seed", type=int, default=DEFAULT_SEED)
    train.set_defaults(run=_train)

    score = commands.add_parser(
        "score", parents=[source_args], help="apply the saved best model to new rows"
    )
    score.add_argument(
        "--output", required=True, help="a new Parquet folder for the predictions"
    )
    score.set_defaults(run=_score)

    _add_job_subparsers(
        commands.add_parser(
            "job", help="run one of the ready-made jobs on a folder of tables"
        )
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the session configured by ``spark-submit``, falling back to a local session."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.run(SparkSession.builder.appName("foldwright").getOrCreate(), options)
