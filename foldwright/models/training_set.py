"""Labelled rows, cached with deterministic partitioning and ordering for reproducible training."""

from __future__ import annotations

import math
import threading
from collections import Counter
from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from foldwright.functions.columns import (
    ColumnNames,
    to_name_list,
    finite_number,
    with_expressions,
)
from foldwright.functions.sql import quote_identifiers, quoted
from foldwright.models.fold_features import share_features
from foldwright.operators.preprocessing import FEATURES_COLUMN, PreprocessorModel
from foldwright.operators.target import (
    CLASSIFICATION,
    MAX_CLASSES,
    class_index_expr,
    is_labelled,
)
from foldwright.plans.lots import LOT, cutoff_for_fraction, with_sample_keys
from foldwright.plans.row_blocks import RowSet, SharedRows
from foldwright.plans.small_tables import collect_bounded

MAX_FOLDS = 100

_VALUES_PER_PARTITION = 4_000_000
_MAX_MIXED_PARTITIONS = 256
_MAX_PARTITIONS = 16_384


@dataclass(eq=False)
class TrainingSet:
    """A learner's training data: the ``source`` rows outside the ``held_out`` fold, encoded by a preprocessor.

    Class labels are the indices ``0 .. n_classes - 1``, and ``class_sizes`` holds the row count per class.
    """

    source: LabelledRows
    held_out: int
    preprocessor: PreprocessorModel
    n_rows: int
    n_features: int
    class_sizes: Sequence[int] = ()
    _results: dict[Hashable, Any] = field(default_factory=dict, repr=False)
    _locks: dict[Hashable, threading.Lock] = field(default_factory=dict, repr=False)

    @cached_property
    def frame(self) -> DataFrame:
        """The training DataFrame, with ``id``, ``features`` and ``label`` columns."""
        return self.source.featured(f"_fold != {self.held_out}", self.preprocessor)

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the source DataFrame."""
        return self.source.rows.sparkSession

    @property
    def n_classes(self) -> int:
        """The number of classes; 0 for regression."""
        return len(self.class_sizes)

    def require_two_classes(self) -> None:
        """Raise ``ValueError`` if all training rows belong to a single class."""
        if sum(size > 0 for size in self.class_sizes) == 1:
            raise ValueError(
                "The training rows hold only one class; at least two are needed"
            )

    def vectors(self) -> DataFrame:
        """Return feature vectors and labels for Spark ML; the label metadata avoids a pass to count classes."""
        metadata = (
            {"ml_attr": {"type": "nominal", "num_vals": max(self.n_classes, 2)}}
            if self.n_classes
            else {}
        )
        label = F.col("label").alias("label", metadata=metadata)
        return self.frame.select(
            array_to_vector(FEATURES_COLUMN).alias(FEATURES_COLUMN), label
        )

    def sample(self, size: int, seed: int) -> DataFrame:
        """Sample approximately ``size`` rows by hashing their ids."""
        return self.frame.filter(
            f"xxhash64({seed}L, id) <= {cutoff_for_fraction(size / self.n_rows)}"
        )

    def once(self, name: Hashable, compute: Callable[[], Any]) -> Any:
        """Return the result of ``compute``, memoized under ``name`` and shared across learners and threads."""
        with self._locks.setdefault(name, threading.Lock()):
            if name not in self._results:
                self._results[name] = compute()
            return self._results[name]


def build_shared_rows(sets: Sequence[TrainingSet], shuffle: bool = False) -> SharedRows:
    """Build a single copy of the rows, shared by training sets that have the same source."""
    source_df = sets[0].source.mixed() if shuffle else sets[0].source.rows
    shared, readers = share_features([data.preprocessor for data in sets])
    shared_df = source_df.selectExpr(
        "_label AS label", "_fold AS fold", f"{shared.vector(source_df)} AS vector"
    )
    return SharedRows(
        shared_df,
        [RowSet(data.held_out, reader) for data, reader in zip(sets, readers)],
    )


def _partition_count(n_rows: int, n_columns: int) -> int:
    """Choose a partition count from the data size, independent of the cluster. Small tables still get a few tasks."""
    n_partitions = max(
        2,
        min(math.ceil(n_rows / 4_096), 8),
        math.ceil(n_rows * n_columns / _VALUES_PER_PARTITION),
    )
    return min(n_partitions, _MAX_PARTITIONS)


def _shuffle_rows(rows: DataFrame, n_partitions: int) -> DataFrame:
    return rows.repartition(n_partitions, "_id").sortWithinPartitions(F.xxhash64("_id"))


class LabelledRows:
    """The labelled rows of a table, cached once for all folds and models. Use as a context manager.

    Up to about a billion values, rows are partitioned and sorted by a hash of their key. This distributes even
    a few input files across all cores and makes results bitwise identical regardless of file layout. Larger tables
    are only coalesced, since they already have enough partitions and the shuffle would cost more than most fits.
    """

    def __init__(
        self,
        df: DataFrame,
        input_cols: Sequence[str],
        target: str,
        task: str,
        key: ColumnNames = None,
        fold: str | None = None,
    ):
        key = to_name_list(key)
        rows = df.filter(is_labelled(df, target, task)).selectExpr(
            *quote_identifiers(dict.fromkeys([*key, *input_cols, target])),
            f"int({quoted(fold) if fold else 0}) AS _fold",
        )
        stratum = quoted(target) if task == CLASSIFICATION else "0"
        counts_df = (
            rows.selectExpr("_fold", f"{stratum} AS class")
            .groupBy("_fold", "class")
            .count()
        )
        self._counts = collect_bounded(
            counts_df, MAX_CLASSES * MAX_FOLDS, "classes or folds"
        )
        if not self._counts:
            raise ValueError(
                f"No row has a usable value in the target column {target!r}"
            )
        if any(fold_id is None or fold_id < 0 for fold_id, _, _ in self._counts):
            raise ValueError("Every labelled row needs a fold number of 0 or more")

        self.class_type = df.schema[target].dataType.simpleString()
        self.folds = sorted({fold_id for fold_id, _, _ in self._counts})
        self.classes = (
            sorted({label for _, label, _ in self._counts})
            if task == CLASSIFICATION
            else []
        )
        if len(self.classes) > MAX_CLASSES or len(self.folds) > MAX_FOLDS:
            raise ValueError(
                f"At most {MAX_CLASSES} classes and {MAX_FOLDS} folds are supported"
            )

        if len(key) == 1 and isinstance(df.schema[key[0]].dataType, IntegralType):
            id_expr = f"bigint({quoted(key[0])})"
        else:
            rows = with_sample_keys(rows, key, seed=0)
            id_expr = LOT
        if self.classes:
            label_expr = class_index_expr(quoted(target), self.classes, self.class_type)
        else:
            label_expr = finite_number(df.schema[target])
        rows = with_expressions(rows, {"_id": id_expr, "_label": label_expr}, drop=LOT)
        self.n_partitions = _partition_count(
            sum(n for _, _, n in self._counts), len(input_cols) + 1
        )
        self._is_mixed = self.n_partitions <= _MAX_MIXED_PARTITIONS
        self.rows = (
            _shuffle_rows(rows, self.n_partitions)
            if self._is_mixed
            else rows.coalesce(self.n_partitions)
        )
        self.rows.persist()

    def __enter__(self) -> LabelledRows:
        return self

    def __exit__(self, *error) -> None:
        self.release()

    def release(self) -> None:
        """Unpersist the cached rows."""
        self.rows.unpersist()

    def mixed(self) -> DataFrame:
        """Return the rows in a deterministic pseudorandom order."""
        return (
            self.rows if self._is_mixed else _shuffle_rows(self.rows, self.n_partitions)
        )

    def featured(self, condition: str, preprocessor: PreprocessorModel) -> DataFrame:
        """Return ``id``, ``features`` and ``label`` for the rows matching a SQL condition."""
        vector_expr = preprocessor.vector(self.rows)
        return self.rows.filter(condition).selectExpr(
            "_id AS id", f"{vector_expr} AS {FEATURES_COLUMN}", "_label AS label"
        )

    def training_set(
        self, preprocessor: PreprocessorModel, held_out: int = -1
    ) -> TrainingSet:
        """Build a training set from all rows, excluding the ``held_out`` fold if one is given."""
        class_counts = Counter()
        for fold, label, n in self._counts:
            class_counts[label] += n * (fold != held_out)
        if not class_counts.total():
            raise ValueError(f"No row is left to train on outside fold {held_out}")
        if not preprocessor.encodings:
            raise ValueError("No column is usable as a feature")
        dimensions = (
            class_counts.total(),
            len(preprocessor.feature_names),
            [class_counts[label] for label in self.classes],
        )
        return TrainingSet(self, held_out, preprocessor, *dimensions)

    def held_out(self, preprocessor: PreprocessorModel, fold: int) -> DataFrame:
        """Return ``id``, ``features`` and ``label`` for the rows in the given fold."""
        return self.featured(f"_fold = {fold}", preprocessor)
