"""Panel data: multiple time series at a common frequency.

Raw rows are first averaged per series and period. This bounds the length of a series by the number of calendar
periods, regardless of its input row count, so it is safe to fit in a single task.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.functions.columns import ColumnNames, to_name_list, finite_number
from foldwright.functions.sql import quote_identifiers, array, quoted
from foldwright.plans.concurrency import shuffle_partitions


class _Frequency(NamedTuple):
    period_of: str
    start_of: str


# SQL templates mapping a timestamp to its period index, and an index to the period's start. Weeks start on Monday.
FREQUENCIES = {
    "hour": _Frequency(
        "unix_date(date({0})) * 24 + hour({0})",
        "TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, {0})",
    ),
    "day": _Frequency("unix_date(date({0}))", "date_from_unix_date({0})"),
    "week": _Frequency(
        "int(floor((unix_date(date({0})) + 3) / 7))", "date_from_unix_date({0} * 7 - 3)"
    ),
    "month": _Frequency(
        "year({0}) * 12 + month({0}) - 1", "make_date(int({0} div 12), {0} % 12 + 1, 1)"
    ),
}
LAST_OBSERVED_PERIOD = (
    "max(CASE WHEN y IS NOT NULL THEN period END) OVER (PARTITION BY series)"
)


def _check_frequency(frequency: str) -> None:
    if frequency not in FREQUENCIES:
        raise ValueError(
            f"Unknown frequency {frequency!r}; choose from {list(FREQUENCIES)}"
        )


@dataclass(frozen=True)
class Panel:
    """Time series with one row per ``series`` (a struct of the key columns) and ``period``, and a nullable ``y``."""

    rows: DataFrame
    keys: Sequence[str]
    frequency: str = "day"

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key_cols: ColumnNames = None,
        time_col: str = "ds",
        value_col: str = "y",
        frequency: str = "day",
        regressors: Mapping[str, str] | None = None,
    ) -> Panel:
        """Build a panel by averaging the finite values per series and period.

        ``regressors`` maps additional columns to their SQL aggregate functions.
        """
        _check_frequency(frequency)
        key_expr = f"struct({', '.join(quote_identifiers(to_name_list(key_cols))) or '0'}) AS series"
        period_expr = (
            f"{FREQUENCIES[frequency].period_of.format(quoted(time_col))} AS period"
        )
        regressor_aggs = [
            F.expr(f"{agg_func}({finite_number(df.schema[name])}) AS {quoted(name)}")
            for name, agg_func in (regressors or {}).items()
        ]
        rows = (
            df.filter(f"{quoted(time_col)} IS NOT NULL")
            .groupBy(F.expr(key_expr), F.expr(period_expr))
            .agg(
                F.expr(f"avg({finite_number(df.schema[value_col])}) AS y"),
                *regressor_aggs,
            )
        )
        return cls(rows, to_name_list(key_cols), frequency)

    def with_rows(self, rows: DataFrame) -> Panel:
        """Return a copy with the given rows and the same keys and frequency."""
        return dataclasses.replace(self, rows=rows)

    def extended(self, horizon: int) -> Panel:
        """Return the observed periods plus ``horizon`` future periods after each series' last observation."""
        observed = self.rows.filter("y IS NOT NULL")
        ends = observed.groupBy("series").agg(F.max("period").alias("last"))
        future = ends.selectExpr(
            "series",
            f"explode(slice(sequence(last, last + {horizon}), 2, {horizon})) AS period",
        )
        future_rows = (
            future.join(self.rows, ["series", "period"], "left")
            if len(self.rows.columns) > 3
            else future
        )
        return self.with_rows(
            observed.unionByName(future_rows, allowMissingColumns=True)
        )

    def holding_out(self, periods: int) -> Panel:
        """Hold out the final ``periods`` periods of each series, ending at its last observation.

        Every holdout period gets a row flagged ``held_out``, with ``y`` set to NULL and the original value kept in
        ``actual``. Later periods are dropped.
        """
        rows = self.rows.withColumn("last", F.expr(LAST_OBSERVED_PERIOD)).filter(
            "period <= last"
        )
        holdout = rows.filter("period = last").selectExpr(
            "series",
            f"explode(sequence(last - {periods - 1}, last)) AS period",
            "true AS held_out",
        )
        flagged = (
            rows.drop("last")
            .join(holdout, ["series", "period"], "full")
            .fillna({"held_out": False})
        )
        return self.with_rows(
            flagged.withColumns(
                {"actual": F.col("y"), "y": F.expr("if(held_out, NULL, y)")}
            )
        )

    def packed(self, regressors: Sequence[str] = ()) -> DataFrame:
        """Aggregate each series into one row of time-ordered ``period``, ``y`` and ``x`` arrays.

        ``x`` holds the regressors flattened period by period, with nulls filled with 0. Series with no
        observations are dropped.
        """
        x = array(f"coalesce({name}, 0D)" for name in quote_identifiers(regressors))
        return (
            self.rows.repartition(shuffle_partitions(self.rows), "series")
            .groupBy("series")
            .agg(
                F.expr(
                    f"sort_array(collect_list(struct(period, y, CAST({x} AS ARRAY<DOUBLE>) AS x))) AS steps"
                )
            )
            .selectExpr("series", "steps.period", "steps.y", "flatten(steps.x) AS x")
            .filter("array_max(y) IS NOT NULL")
        )

    def table(self, *exprs: str) -> DataFrame:
        """Select the key columns, ``ds`` (the period start) and ``exprs``, which default to all remaining columns."""
        key_exprs = [
            f"series.{name} AS {name}" for name in quote_identifiers(self.keys)
        ]
        start_expr = f"CAST({FREQUENCIES[self.frequency].start_of.format('period')} AS TIMESTAMP_NTZ) AS ds"
        other_cols = quote_identifiers(
            name for name in self.rows.columns if name not in ("series", "period")
        )
        return self.rows.selectExpr(*key_exprs, start_expr, *(exprs or other_cols))


def future_frame(
    df: DataFrame,
    periods: int,
    key_cols: ColumnNames = None,
    time_col: str = "ds",
    frequency: str = "day",
) -> DataFrame:
    """Return each series' distinct timestamps plus ``periods`` future ones, which are flagged ``is_future``."""
    _check_frequency(frequency)
    keys = quote_identifiers(to_name_list(key_cols))
    time_expr = quoted(time_col)
    history = df.filter(f"{time_expr} IS NOT NULL").select(*keys, time_expr).distinct()
    offset = F.make_interval(**{f"{frequency}s": F.col("step")})
    future = (
        history.groupBy(*keys)
        .agg(F.max(time_expr).alias("latest"))
        .selectExpr("*", f"explode(sequence(0, {periods})) AS step")
        .filter("step > 0 AND latest IS NOT NULL")
        .select(
            *keys,
            (F.col("latest") + offset).alias(time_col),
            F.lit(True).alias("is_future"),
        )
    )
    return history.withColumn("is_future", F.lit(False)).unionByName(future)
