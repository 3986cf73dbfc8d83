"""Jobs for train/test splitting, cross-validation and hyperparameter search."""

from __future__ import annotations

import logging
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from foldwright import storage
from foldwright.jobs.tables import (
    DWELLING_FEATURES,
    KEY,
    SPECIMEN_FEATURES,
    TARGET,
    labelled,
    output_folder,
    read_table,
    assign_folds_by_key,
)
from foldwright.models.registry import build_model, default_param_grid, model_metadata
from foldwright.operators.preprocessing import Preprocessor
from foldwright.operators.splitting import FOLD, SPLIT, split_rows
from foldwright.operators.target import CLASSIFICATION, REGRESSION
from foldwright.plans.small_tables import local_frame
from foldwright.tuning.cross_validation import CrossValidation
from foldwright.tuning.study import Study, cross_validated_objective
from foldwright.tuning.trials import COMPLETE, FAILED, Trial, best_trials

_log = logging.getLogger(__name__)


def split_and_folds_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled subscribers into a 20% test set and five training folds, all stratified by class."""
    subscribers = labelled(read_table(spark, data_dir, "subscribers"), CLASSIFICATION)
    return split_rows(subscribers, TARGET, CLASSIFICATION, KEY).rows.select(
        KEY, TARGET, SPLIT, FOLD
    )


def split_and_folds_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split dwellings that have a price into a 20% test set and five shuffled training folds."""
    dwellings = labelled(read_table(spark, data_dir, "dwellings"), REGRESSION)
    return split_rows(dwellings, TARGET, REGRESSION, KEY).rows.select(KEY, SPLIT, FOLD)


def cross_val_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-fold and mean macro F1 of naive Bayes on five key-based folds of the specimens table."""
    specimens = assign_folds_by_key(read_table(spark, data_dir, "specimens"), 5)
    preprocessor = Preprocessor({"numeric": SPECIMEN_FEATURES})
    with CrossValidation(specimens, preprocessor, TARGET, CLASSIFICATION, KEY) as cv:
        [scores] = cv.score([build_model("naive_bayes")])
    mean = scores.mean
    rows = [
        (fold, *cv.sizes(fold), score, mean) for fold, score in scores.by_fold.items()
    ]
    return local_frame(
        spark,
        rows,
        "fold int, n_train bigint, n_test bigint, f1_macro double, cv_score double",
    )


def _build_dwelling_cross_validation(
    spark: SparkSession, data_dir: str, n_folds: int, metric: str
) -> CrossValidation:
    dwellings = assign_folds_by_key(read_table(spark, data_dir, "dwellings"), n_folds)
    preprocessor = Preprocessor({"numeric": DWELLING_FEATURES})
    return CrossValidation(
        dwellings, preprocessor, TARGET, REGRESSION, KEY, metric=metric
    )


def grid_search_ridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return R-squared for each default ridge alpha on five key-based dwelling folds; refit and save the best model."""
    learners = [
        build_model("ridge", REGRESSION, alpha=alpha)
        for alpha in default_param_grid("ridge")["alpha"]
    ]
    with _build_dwelling_cross_validation(spark, data_dir, 5, "r2") as cv:
        scores = dict(zip(learners, cv.score(learners)))
        best = max(learners, key=lambda learner: scores[learner].mean)
        cv.refit(best).save(
            storage.join(output_folder(spark, output_dir, "ridge"), "best_pipeline")
        )
    rows = [
        (learner.alpha, fold, r2, cv_scores.mean, learner == best)
        for learner, cv_scores in scores.items()
        for fold, r2 in cv_scores.by_fold.items()
    ]
    return local_frame(
        spark,
        rows,
        "alpha double, fold int, r2 double, cv_score double, is_best boolean",
    )


def search_custom_objective(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run 50 trials with a custom suggestion function, minimizing the MSE of the dwelling price.

    The function cycles through three models. One does not support regression, so its trials fail without aborting
    the search. Writes the trials table.
    """
    models = ("ridge", "lasso", "logistic_regression")

    def suggest_model(trial: Trial) -> tuple[str, dict]:
        return models[trial.number % len(models)], {
            "alpha": trial.suggest_float("alpha", 0.001, 10.0, log=True)
        }

    study = Study(
        spark,
        "minimize",
        "dwelling_penalties",
        output_folder(spark, output_dir, "studies"),
    )
    with _build_dwelling_cross_validation(spark, data_dir, 3, "mse") as cv:
        study.optimize(
            cross_validated_objective(suggest_model, cv), n_trials=50, batch_size=25
        )
    best = study.best_trial
    states = {COMPLETE: "complete", FAILED: "failed"}
    return local_frame(
        spark,
        [
            (
                t.trial_number,
                t.model,
                t.params["alpha"],
                states[t.state],
                t.score,
                t is best,
            )
            for t in study.trials
        ],
        "trial int, model string, alpha double, state string, score double, is_best boolean",
    )


def tuning_study_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    timeout: float | None = None,
) -> DataFrame:
    """Tune a decision tree on the specimens in two sessions of ten trials; the second resumes the saved study."""
    study_dir = output_folder(spark, output_dir, "studies")
    split = split_rows(
        read_table(spark, data_dir, "specimens"),
        TARGET,
        CLASSIFICATION,
        KEY,
        test_size=0,
        folds=3,
    )
    preprocessor = Preprocessor({"numeric": SPECIMEN_FEATURES}, scale_numeric=False)

    def suggest_model(trial: Trial) -> tuple[str, dict]:
        search_space = model_metadata("decision_tree").ranges
        return "decision_tree", {
            name: trial.suggest(name, values) for name, values in search_space.items()
        }

    with CrossValidation(split.train, preprocessor, TARGET, CLASSIFICATION, KEY) as cv:
        for resume in (False, True):
            study = Study(
                spark,
                name="specimen_tree",
                storage_dir=study_dir,
                load_if_exists=resume,
            )
            study.optimize(
                cross_validated_objective(suggest_model, cv),
                n_trials=10,
                timeout=timeout,
            )
    best = study.best_trial
    _log.info("The best of %d trials is %s", len(study.trials), best)

    def max_score(*scores: float | None) -> float | None:
        return max((score for score in scores if score is not None), default=None)

    rows = [
        (
            t.trial_number,
            t.session,
            t.params["max_depth"],
            t.params["min_samples_split"],
            t.score,
            cummax,
            t is best,
        )
        for t, cummax in zip(
            study.trials, accumulate((trial.score for trial in study.trials), max_score)
        )
    ]
    trial_schema = "trial int, session int, max_depth int, min_samples_split int"
    return local_frame(
        spark,
        rows,
        f"{trial_schema}, cv_score double, best_so_far double, is_best boolean",
    )


def study_best_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trial counts and the best usable trial for each saved study."""
    return best_trials(read_table(spark, data_dir, "tuning_trials"), "study_id")
