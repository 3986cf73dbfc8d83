"""Lag and rolling-window features over ordered rows that scale to groups of any size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from foldwright.functions.columns import (
    NUMERIC_TYPES,
    ColumnNames,
    to_name_list,
    columns_of_type,
    finite_number,
    present_value,
)
from foldwright.functions.sql import quoted
from foldwright.plans.range_blocks import add_lookback_features

ROLLING_AGGREGATES = {"mean": "avg", "std": "stddev_samp", "sum": "sum"}


@dataclass(frozen=True)
class LagFeatures:
    """Specification of the lags and rolling aggregates to compute for a set of columns."""

    fields: Sequence[StructField]
    lags: Sequence[int]
    windows: Sequence[int]
    aggregates: Sequence[str]

    def __post_init__(self) -> None:
        if unknown := set(self.aggregates) - set(ROLLING_AGGREGATES):
            raise ValueError(
                f"Unknown rolling aggregates {sorted(unknown)}; choose from {list(ROLLING_AGGREGATES)}"
            )
        if min([*self.lags, *self.windows], default=1) < 1:
            raise ValueError("Lags and windows must be at least 1")

    @property
    def names(self) -> list[str]:
        """The feature names, in output order."""
        return list(self.over(""))

    @property
    def reach(self) -> int:
        """The maximum lookback, in rows."""
        return max([*self.lags, *self.windows])

    def over(self, window_spec: str) -> dict[str, str]:
        """Return SQL window expressions keyed by feature name, given a ``PARTITION BY ... ORDER BY ...`` clause."""
        feature_exprs = {}
        for field in self.fields:
            value = (
                finite_number(field)
                if isinstance(field.dataType, NUMERIC_TYPES)
                else quoted(field.name)
            )
            for lag in self.lags:
                feature_exprs[f"{field.name}__lag_{lag}"] = (
                    f"lag({value}, {lag}) OVER ({window_spec})"
                )
            for size, agg in product(self.windows, self.aggregates):
                frame = f"{window_spec} ROWS BETWEEN {size} PRECEDING AND 1 PRECEDING"
                feature_exprs[f"{field.name}__roll_{agg}_{size}"] = (
                    f"{ROLLING_AGGREGATES[agg]}({value}) OVER ({frame})"
                )
        return feature_exprs


def add_lag_features(
    df: DataFrame,
    order_by: ColumnNames,
    value_columns: ColumnNames = None,
    group_by: ColumnNames = None,
    lags: Sequence[int] = (1,),
    windows: Sequence[int] = (),
    aggregates: ColumnNames = "mean",
) -> DataFrame:
    """Add ``column__lag_k`` and ``column__roll_<aggregate>_w`` within each group, or over the whole table.

    Rows are ordered by ``order_by`` with nulls last; end it with a unique ID to break ties. A lag is the
    value ``k`` rows earlier. A rolling feature aggregates up to ``w`` preceding rows, excluding the current row
    to avoid target leakage. Missing values count toward row offsets but are ignored by aggregates. Rows with a
    missing group key are dropped. ``value_columns`` defaults to all numeric columns; names not in ``df`` are
    skipped.
    """
    order_by = to_name_list(order_by)
    group_by = to_name_list(group_by)
    if not order_by:
        raise ValueError(
            "Lag features need order_by, because the rows of a Spark table have no order"
        )
    requested_columns = (
        columns_of_type(df, NUMERIC_TYPES)
        if value_columns is None
        else to_name_list(value_columns)
    )
    input_columns = [name for name in requested_columns if name in df.columns]
    features = LagFeatures(
        [df.schema[name] for name in input_columns],
        lags,
        windows,
        to_name_list(aggregates),
    )
    for name in group_by:
        df = df.filter(f"{present_value(df.schema[name])} IS NOT NULL")
    return (
        add_lookback_features(
            df, group_by, order_by, input_columns, features.reach, features.over
        )
        if features.names
        else df
    )
