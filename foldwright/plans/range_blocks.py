"""Ordered computations over a group that is too large for one task.

A window sends each of its partitions to a single task. Cutting the sort order into *blocks* of about equal
size, at keys taken from a sample, lets windows run per block instead. The cuts only balance the load: any
cuts give the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwright import storage
from foldwright.functions.columns import with_expressions
from foldwright.functions.sql import quote_identifiers, literal
from foldwright.plans.concurrency import shuffle_partitions

ROWS_PER_BLOCK = 1_000_000
MAX_BLOCKS = 65_536

_SUFFICIENT_SAMPLE_SIZE = 50_000
_MAX_SAMPLE = 1_000_000
_JSON_OPTIONS = (
    "map('timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX', "
    "'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"
)


@dataclass(frozen=True)
class RangeBlocks:
    """Cuts through the order of a key.

    Every block but the last holds at least ``least_rows`` rows. ``crowded`` says that some key is repeated
    often enough to overfill a block on its own. A block's last rows lie at or above its entry in ``tails``.
    """

    key: str
    key_type: str
    cuts: list[str]
    tails: list[str]
    least_rows: int
    crowded: bool

    def _constants(self, cuts: Sequence[str]) -> str:
        document = f"[{','.join(cuts)}]"
        sql_type = f"array<{self.key_type}>"
        return f"from_json({literal(document)}, {literal(sql_type)}, {_JSON_OPTIONS})"

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add each row's ``_block``, found by a binary search whose step ``d`` chooses among ``2**d`` cuts."""
        rows = df.selectExpr(
            "*", f"CAST({self.key} AS {self.key_type}) AS _key", "0 AS _at"
        )
        for height in range(len(self.cuts).bit_length(), 0, -1):
            cuts = self._constants(self.cuts[2 ** (height - 1) - 1 :: 2**height])
            rows = rows.withColumn(
                "_at", F.expr(f"2 * _at + if(_key >= get({cuts}, _at), 1, 0)")
            )
        # The generator keeps later filters from being pushed down, which would copy each step into the next.
        return rows.selectExpr(
            *quote_identifiers(df.columns), "explode(array(_at)) AS _block"
        )

    def end(self) -> str:
        """SQL for the key at which the next block starts, with fields ``k0, k1, ...``; NULL in the last block."""
        return f"get({self._constants(self.cuts)}, _block)"

    def is_near_end(self) -> str:
        """SQL that is true at least for the rows that the next block may have to look back on."""
        return f"_block < {len(self.cuts)} AND ({self.key} < get({self._constants(self.tails)}, _block)) IS NOT TRUE"


def compute_range_blocks(
    df: DataFrame, key_parts: Sequence[str], reach: int = 1
) -> RangeBlocks:
    """Choose cuts for the order of some SQL expressions, aiming at blocks well above ``reach`` rows."""
    n_rows = df.count()
    wanted = max(4 * shuffle_partitions(df), n_rows // ROWS_PER_BLOCK)
    n_blocks = max(4, min(wanted, n_rows // max(8 * reach, 1_024), MAX_BLOCKS))
    ample = max(32, reach, min(8 * reach, _SUFFICIENT_SAMPLE_SIZE // n_blocks))
    per_block = max(1, min(ample, _MAX_SAMPLE // n_blocks, n_rows // (4 * n_blocks)))

    def before_cuts(distance: int) -> Column:
        places = f"filter(sequence(0, size(keys), {per_block}), at -> at > 0 AND at < size(keys))"
        as_json = (
            f"coalesce(to_json(get(keys, at - {distance}), {_JSON_OPTIONS}), 'null')"
        )
        return F.expr(f"transform({places}, at -> {as_json})")

    key = f"struct({', '.join(f'{part} AS k{index}' for index, part in enumerate(key_parts))})"
    sample = df.selectExpr(f"{key} AS key").sample(
        min(1.0, n_blocks * per_block / max(n_rows, 1)), seed=0
    )
    [(cuts, tails, most_repeats)] = (
        sample.groupBy("key")
        .count()
        .agg(
            F.sort_array(F.collect_list("key")).alias("keys"),
            F.max("count").alias("most_repeats"),
        )
        .select(before_cuts(0), before_cuts(reach), "most_repeats")
        .collect()
    )
    crowded = (most_repeats or 0) > per_block
    key_type = f"struct<{sample.schema['key'].dataType.toNullable().toDDL()}>"
    return RangeBlocks(key, key_type, cuts, tails, per_block, crowded)


def add_lookback_features(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    inputs: Sequence[str],
    reach: int,
    features: Callable[[str], Mapping[str, str]],
) -> DataFrame:
    """Add window features that read the columns ``inputs`` of at most ``reach`` earlier rows of a group.

    ``features`` receives the ``PARTITION BY ... ORDER BY ...`` clause and returns SQL by column name. Rows are
    ordered with NULL last. Each block borrows the last ``reach`` rows before it, so the result equals that of
    a plain window per group, while no task sees more than a block.
    """

    def cut(frame: DataFrame, order: Sequence[str]) -> RangeBlocks:
        nulls_last = [
            part
            for name in quote_identifiers(order)
            for part in (f"isnull({name})", name)
        ]
        return compute_range_blocks(
            frame, [*quote_identifiers(group_by), *nulls_last], reach
        )

    blocks = cut(df, order_by)
    if blocks.crowded:
        # Only a row number can part masses of equal keys; the checkpoint keeps it stable under retries.
        df = storage.checkpoint(df.withColumn("_copy", F.monotonically_increasing_id()))
        order_by = [*order_by, *inputs, "_copy"]
        blocks = cut(df, order_by)

    order = list(dict.fromkeys([*order_by, *inputs]))
    own = blocks.numbered(df).withColumn("_borrowed", F.lit(False))
    rows = own.unionByName(
        _replicate_boundary_rows(own, blocks, group_by, order, reach),
        allowMissingColumns=True,
    )
    window = (
        f"PARTITION BY {', '.join([*quote_identifiers(group_by), '_block'])} "
        f"ORDER BY {', '.join(f'{name} NULLS LAST' for name in quote_identifiers(order))}"
    )
    return (
        with_expressions(rows, features(window))
        .filter("NOT _borrowed")
        .drop("_block", "_borrowed", "_copy")
    )


def _replicate_boundary_rows(
    own: DataFrame,
    blocks: RangeBlocks,
    group_by: Sequence[str],
    order: Sequence[str],
    reach: int,
) -> DataFrame:
    """The last rows of the group that straddles each cut, addressed to every block that may read them."""
    same_group = [
        f"{name} <=> {blocks.end()}.k{i}"
        for i, name in enumerate(quote_identifiers(group_by))
    ]
    backwards = ", ".join(
        f"{name} DESC NULLS FIRST" for name in quote_identifiers(order)
    )
    needed = quote_identifiers(dict.fromkeys([*group_by, *order]))
    last_reader = f"least(_block + 1 + int(({reach} - _back) div {blocks.least_rows}), {len(blocks.cuts)})"
    return (
        own.filter(" AND ".join([blocks.is_near_end(), *same_group]))
        .selectExpr(
            *needed,
            "_block",
            f"row_number() OVER (PARTITION BY _block ORDER BY {backwards}) AS _back",
        )
        .filter(f"_back <= {reach}")
        .selectExpr(
            *needed,
            f"explode(sequence(_block + 1, {last_reader})) AS _block",
            "true AS _borrowed",
        )
    )
