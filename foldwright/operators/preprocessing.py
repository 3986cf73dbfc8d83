"""Convert a DataFrame with mixed column types into one feature vector per row."""

from __future__ import annotations

import warnings
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, StringType

from foldwright.functions.columns import (
    NUMERIC_TYPES,
    TIME_TYPES,
    ColumnNames,
    to_name_list,
    columns_of_type,
    explode_vector,
    with_expressions,
)
from foldwright.functions.sql import quote_identifiers, split_codegen_methods, literal
from foldwright.operators.encodings import (
    DateEncoding,
    Encoding,
    NumericEncoding,
    fit_numeric,
    fit_one_hot,
    fit_ordinal,
)
from foldwright.operators.schema import (
    PREPROCESS_DATE_RULE,
    DateRule,
    count_columns,
    preview_values,
)
from foldwright.operators.tfidf import fit_tfidf
from foldwright.persistence import Persistable
from foldwright.plans.concurrency import run_concurrently
from foldwright.plans.scopes import Scopes

FEATURES_COLUMN = "features"
MAX_ONE_HOT = 20
# String columns whose cardinality exceeds this multiple of the one-hot limit are treated as free text.
FREE_TEXT_FACTOR = 5


def detect_column_types(
    df: DataFrame,
    order_by: ColumnNames = None,
    exclude: ColumnNames = None,
    max_one_hot: int = MAX_ONE_HOT,
    date_rule: DateRule = PREPROCESS_DATE_RULE,
    schema: DataFrame | None = None,
) -> dict[str, list[str]]:
    """Classify columns as numeric, categorical_low, categorical_high, datetime or text.

    String columns are classified by the date rule and their cardinality; a ``schema`` from ``detect_schema``
    supplies both and avoids recomputing them. Booleans come last in categorical_low. Columns of other types,
    such as arrays, are omitted.
    """
    string_columns = columns_of_type(df, StringType, exclude)
    max_categories = FREE_TEXT_FACTOR * max_one_hot
    if schema is None:
        column_stats, previews = run_concurrently(
            df.sparkSession,
            lambda: count_columns(df, string_columns, exact_up_to=max_categories),
            lambda: preview_values(df, string_columns, order_by, date_rule.values),
        )
        date_columns = {
            name for name in string_columns if date_rule.accepts(previews[name])
        }
    else:
        column_stats = {row.column_name: row for row in schema.collect()}
        date_columns = {
            name for name in string_columns if column_stats[name].guess == "datetime"
        }
    date_columns.update(columns_of_type(df, TIME_TYPES, exclude))
    cardinalities = {
        name: column_stats[name].nunique
        for name in string_columns
        if name not in date_columns
    }
    boolean_columns = columns_of_type(df, BooleanType, exclude)
    return {
        "numeric": columns_of_type(df, NUMERIC_TYPES, exclude),
        "categorical_low": [
            name for name, nunique in cardinalities.items() if nunique <= max_one_hot
        ]
        + boolean_columns,
        "categorical_high": [
            name
            for name, nunique in cardinalities.items()
            if max_one_hot < nunique <= max_categories
        ],
        "datetime": [name for name in df.columns if name in date_columns],
        "text": [
            name for name, nunique in cardinalities.items() if nunique > max_categories
        ],
    }


@dataclass(eq=False)
class Preprocessor(Persistable, Estimator):
    """Estimator that encodes columns by their ``detect_column_types`` group and ignores all other columns.

    Features are ordered as numeric (imputed and scaled), one-hot, ordinal, date parts, then TF-IDF.
    """

    column_types: Mapping[str, list[str]]
    numeric_strategy: str = "median"
    scale_numeric: bool = True
    include_datetime: bool = True
    include_text: bool = False
    text_max_features: int = 100
    stop_words: list[str] | None = None

    @property
    def branches(self) -> dict[str, list[str]]:
        """The input columns for each encoding type."""
        get_columns = self.column_types.get
        return {
            "num": get_columns("numeric", []),
            "cat_ohe": get_columns("categorical_low", []),
            "cat_ord": get_columns("categorical_high", []),
            "dt": get_columns("datetime", []) if self.include_datetime else [],
            "text": get_columns("text", []) if self.include_text else [],
        }

    @property
    def input_columns(self) -> list[str]:
        """The input columns across all encoding types."""
        return [name for names in self.branches.values() for name in names]

    def _fit(self, dataset: DataFrame) -> PreprocessorModel:
        return self._fit_scopes(dataset, Scopes())[0]

    def fit_folds(
        self, df: DataFrame, fold_column: str, folds: Iterable[int]
    ) -> dict[int, PreprocessorModel]:
        """Fit one model per fold with that fold held out, using no more passes than a single fit."""
        scopes = Scopes.outside_folds(fold_column, folds)
        return dict(zip(scopes.held_out, self._fit_scopes(df, scopes)))

    def _fit_scopes(self, df: DataFrame, scopes: Scopes) -> list[PreprocessorModel]:
        columns = self.branches
        encodings_by_branch = run_concurrently(
            df.sparkSession,
            lambda: fit_numeric(
                df, columns["num"], self.numeric_strategy, self.scale_numeric, scopes
            ),
            lambda: fit_one_hot(df, columns["cat_ohe"], scopes),
            lambda: fit_ordinal(df, columns["cat_ord"], scopes),
            lambda: fit_tfidf(
                df, columns["text"], self.text_max_features, self.stop_words, scopes
            ),
        )
        date_encodings = [DateEncoding(name) for name in columns["dt"]]
        return [
            PreprocessorModel(
                self, [*numeric, *one_hot, *ordinal, *date_encodings, *tfidf]
            )
            for numeric, one_hot, ordinal, tfidf in zip(*encodings_by_branch)
        ]


@dataclass(eq=False)
class PreprocessorModel(Persistable, Model):
    """A fitted preprocessor. Stores its estimator in ``recipe`` so a saved model can be refitted on new data."""

    recipe: Preprocessor
    encodings: list[Encoding]

    @property
    def feature_names(self) -> list[str]:
        """The feature names, in output order."""
        return [name for encoding in self.encodings for name in encoding.feature_names]

    def describe(self) -> list[tuple]:
        """Return each feature's name, source column and branch, plus fill value, mean and scale if numeric."""
        return [
            (
                name,
                e.column,
                e.branch,
                *(
                    (e.fill, e.mean, e.scale)
                    if isinstance(e, NumericEncoding)
                    else [None] * 3
                ),
            )
            for e in self.encodings
            for name in e.feature_names
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Add ``features``, an array of doubles whose metadata lists the ``feature_names``."""
        if not self.encodings:
            warnings.warn(
                "No column is usable as a feature; the rows pass through unchanged",
                stacklevel=3,
            )
            return dataset
        features_df = with_expressions(dataset, {FEATURES_COLUMN: self.vector(dataset)})
        return features_df.withMetadata(
            FEATURES_COLUMN, {"feature_names": self.feature_names}
        )

    def transform_to_rows(self, df: DataFrame, keep: ColumnNames) -> DataFrame:
        """Return the features in long format, with one ``(*keep, feature, value)`` row per input row and feature."""
        passthrough_columns = quote_identifiers(to_name_list(keep))
        values_df = explode_vector(
            df if self.encodings else df.limit(0), self.vector(df), *passthrough_columns
        )
        return values_df.selectExpr(
            *passthrough_columns,
            f"string({literal(self.feature_names)}[place]) AS feature",
            "value",
        )

    def vector(self, df: DataFrame) -> str:
        """Return a SQL expression that builds the feature vector for each row of ``df``."""
        encoding_exprs = [
            encoding.vector(df.schema[encoding.column]) for encoding in self.encodings
        ]
        vector_expr = (
            f"concat({', '.join(encoding_exprs)})"
            if encoding_exprs
            else "array_repeat(0D, 0)"
        )
        return split_codegen_methods(vector_expr, len(self.feature_names))


def build_preprocessor(
    df: DataFrame,
    target: str | None = None,
    key: ColumnNames = None,
    max_one_hot: int = MAX_ONE_HOT,
    schema: DataFrame | None = None,
    **settings,
) -> Preprocessor:
    """Detect the column types of ``df`` and return an unfitted ``Preprocessor`` with the given ``settings``.

    ``key`` defines the row order. Both ``target`` and ``key`` are excluded from the features.
    """
    exclude = [*to_name_list(target), *to_name_list(key)]
    return Preprocessor(
        detect_column_types(df, key, exclude, max_one_hot, schema=schema), **settings
    )
