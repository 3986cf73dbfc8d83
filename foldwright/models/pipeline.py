"""Pipelines that fit, save and apply a preprocessor and a model together."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from foldwright.functions.columns import with_expressions
from foldwright.models.base import OUTPUTS_COLUMN, FittedModel, Learner, prediction_from
from foldwright.models.training_set import LabelledRows
from foldwright.operators.preprocessing import Preprocessor, PreprocessorModel
from foldwright.operators.target import decode_label
from foldwright.persistence import Persistable


@dataclass(eq=False)
class TabularPipeline(Persistable, Estimator):
    """Fits a preprocessor and then a learner on the rows where ``target`` is not missing.

    Providing a unique ``key`` avoids a shuffle and breaks ties between equidistant neighbours.
    """

    preprocessor: Preprocessor
    learner: Learner
    target: str
    key: str | list[str] | None = None

    def _fit(self, dataset: DataFrame) -> FittedPipeline:
        input_columns = self.preprocessor.input_columns
        with LabelledRows(
            dataset, input_columns, self.target, self.learner.task, self.key
        ) as labelled:
            preprocessor = self.preprocessor.fit(labelled.rows)
            model = self.learner.train(labelled.training_set(preprocessor))
            return FittedPipeline(
                preprocessor, model, labelled.classes, labelled.class_type
            )


@dataclass(eq=False)
class FittedPipeline(Persistable, Model):
    """Scores raw rows, adding ``features``, ``prediction`` and, if the model supports it, ``probability``.

    Predicted classes have the target column's data type; ``probability`` is an array in the order of ``classes``.
    All models except nearest neighbours score without a shuffle, so they also support streaming DataFrames.
    """

    preprocessor: PreprocessorModel
    model: FittedModel
    classes: list[Any]
    class_type: str

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = self.model.with_outputs(
            [self.model], self.preprocessor.transform(dataset)
        )
        column_exprs = {
            "prediction": prediction_from(f"{OUTPUTS_COLUMN}[0]", self.model.task)
        }
        if self.classes:
            column_exprs["prediction"] = (
                f"CAST({decode_label(column_exprs['prediction'], self.classes)} AS {self.class_type})"
            )
        if self.model.gives_probabilities:
            column_exprs["probability"] = f"{OUTPUTS_COLUMN}[0]"
        return with_expressions(scored_df, column_exprs, drop=OUTPUTS_COLUMN)
