"""Iterative aggregation over training rows, shared by all folds and hyperparameter settings trained together.

Rows are cached on the executors as NumPy blocks. Each pass maps every block to a small summary (such as a gradient
or histogram) and tree-reduces the results. This is the library's only use of RDDs: a learner can make hundreds
of passes, and a DataFrame would be replanned and converted to Arrow on each one.

A *fit* is a generator that yields the passes it needs, receives their results and returns its model. This lets the
next pass of every fit run in a single Spark job, so five folds need no more jobs than one. Folds also share the
cache: features are cached once, separately from the scores or weights that each fit updates.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Generator, Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from functools import cache, partial, reduce
from operator import itemgetter
from typing import Any, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import DataFrame

from foldwright import storage
from foldwright.functions.vectors import to_matrix

FAN_IN = 16
BLOCK_ROWS = 10_000

_UPDATES_PER_CACHE = 6
_CACHES_PER_CHECKPOINT = 10
_NUMBERS_FETCHED = 1 << 20


class RowSet(NamedTuple):
    """The rows outside fold ``held_out``. ``features`` maps a cached block and row indices to a feature matrix."""

    held_out: int
    features: Callable[[Any, np.ndarray], np.ndarray]


class SharedRows(NamedTuple):
    """A DataFrame with ``label``, ``fold`` and ``vector`` columns, shared by several row sets.

    ``store`` converts a block's ``[feature, row]`` matrix to its cached representation.
    """

    frame: DataFrame
    sets: Sequence[RowSet]
    store: Callable[[np.ndarray], Any] = np.asarray


class Block(NamedTuple):
    """The features, labels and per-row fit state of one row set within a block of up to ``BLOCK_ROWS`` rows."""

    read_features: Callable[[], np.ndarray]
    y: np.ndarray
    state: np.ndarray | None = None

    @property
    def x(self) -> np.ndarray:
        """The feature matrix, computed on first access in each pass."""
        return self.read_features()


def add(left: Any, right: Any) -> Any:
    """Add two summaries element-wise. Each is a number, an array or a tuple of these."""
    return tuple(map(add, left, right)) if isinstance(left, tuple) else left + right


class AggregationPass(NamedTuple):
    """A request to summarize every block and merge the results.

    If set, ``extend`` accumulates each further block into the task's running summary, and ``finish`` is applied
    to that summary before the task returns it.
    """

    summarize: Callable[[Block], Any]
    merge: Callable[[Any, Any], Any] = add
    extend: Callable[[Any, Block], Any] | None = None
    finish: Callable[[Any], Any] | None = None


class StateUpdate(NamedTuple):
    """A request to replace every block's ``state`` for the fit's subsequent passes."""

    change: Callable[[Block], np.ndarray]


Result = TypeVar("Result")
Fit = Generator[AggregationPass | StateUpdate, Any, Result]


def mean_and_deviation(
    values: Callable[[Block], np.ndarray],
) -> Fit[tuple[float, float]]:
    """Compute the mean and population standard deviation (1 if constant) of ``values`` across all blocks."""
    count, total = yield AggregationPass(
        lambda block: (values(block).size, values(block).sum())
    )
    mean = float(total / count)
    sum_of_squares = yield AggregationPass(
        lambda block: ((values(block) - mean) ** 2).sum()
    )
    return mean, math.sqrt(sum_of_squares / count) or 1.0


def run_fits(
    rows: SharedRows,
    fits: Sequence[tuple[int, Fit[Result]]],
    cached: bool = True,
    summary_size: int = 0,
) -> list[Result]:
    """Run ``(row set index, fit)`` pairs and return their results. Caching is unnecessary for a single pass.

    ``summary_size`` is the approximate number of values the fits return per pass. Large summaries are merged on
    the executors before they are collected.
    """
    results = {}
    pass_results = dict.fromkeys(range(len(fits)))
    with closing(
        _Blocks(rows, [rows.sets[set_index] for set_index, _ in fits], cached)
    ) as blocks:
        while pass_results:
            passes = {}
            for fit_id, pass_result in pass_results.items():
                _, fit = fits[fit_id]
                try:
                    step = fit.send(pass_result)
                    while isinstance(step, StateUpdate):
                        blocks.update(fit_id, step.change)
                        step = next(fit)
                    passes[fit_id] = step
                except StopIteration as stop:
                    results[fit_id] = stop.value
            pass_results = blocks.aggregate(passes, summary_size) if passes else {}
    return [results[fit_id] for fit_id in range(len(fits))]


def single_pass(rows: SharedRows, aggregation: AggregationPass) -> list[Any]:
    """Run one aggregation pass and return its result for each row set."""

    def fit() -> Fit[Any]:
        return (yield aggregation)

    return run_fits(
        rows, [(set_index, fit()) for set_index in range(len(rows.sets))], cached=False
    )


class _Blocks:
    """Two aligned RDDs with one element per block: one for features, labels and folds, and one for fit states."""

    def __init__(self, rows: SharedRows, row_sets: Sequence[RowSet], cached: bool):
        storage.shared_folder(rows.frame.sparkSession)
        packed_df = rows.frame.mapInArrow(
            _pack_batches, "vectors binary, labels binary, folds binary"
        )
        self._features: RDD = packed_df.rdd.map(partial(_unpack_block, rows.store))
        self._states: RDD | None = None
        self._cached: list[RDD] = []
        self._set_of_fit = row_sets
        self._changes: dict[int, list[Callable[[Block], np.ndarray]]] = defaultdict(
            list
        )
        self._generation = 0
        if cached:
            self._features = self._persist(self._features)

    def update(self, fit_id: int, update_state: Callable[[Block], np.ndarray]) -> None:
        self._changes[fit_id].append(update_state)

    def aggregate(
        self, passes: Mapping[int, AggregationPass], summary_size: int = 0
    ) -> dict[int, Any]:
        """Run one pass per fit, merging summaries in a fixed order so that reruns are bitwise identical."""
        if max(map(len, self._changes.values()), default=0) >= _UPDATES_PER_CACHE:
            self._cache_states(list(passes))
        merge = partial(
            _merge_per_fit,
            {fit_id: aggregation.merge for fit_id, aggregation in passes.items()},
        )
        summaries = self._blocks(list(passes)).mapPartitionsWithIndex(
            partial(_summarize_partition, passes)
        )
        n_partitions = self._features.getNumPartitions()
        fan_in = FAN_IN
        while n_partitions > fan_in or (
            n_partitions > 1 and n_partitions * summary_size > _NUMBERS_FETCHED
        ):
            n_partitions = math.ceil(n_partitions / fan_in)
            groups = summaries.groupBy(
                lambda numbered: numbered[0] // fan_in, n_partitions, int
            )
            summaries = groups.mapValues(partial(_merge_in_order, merge))
        totals = _merge_in_order(merge, summaries.collect())
        self._release(keep=[self._features, self._states])
        return totals

    def close(self) -> None:
        self._release(keep=[])

    def _blocks(self, fit_ids: Sequence[int]) -> RDD:
        build_blocks = partial(
            _build_blocks_per_fit,
            {fit_id: self._set_of_fit[fit_id] for fit_id in fit_ids},
            self._changes,
        )
        if self._states is None:
            return self._features.map(lambda stored: build_blocks(stored, {}))
        return self._features.zip(self._states).map(lambda pair: build_blocks(*pair))

    def _cache_states(self, fit_ids: Sequence[int]) -> None:
        if self._states is None:
            # States are matched to rows by position, so checkpoint to recover lost partitions in the same row order.
            self._features = self._persist(self._features.map(tuple))
            self._features.checkpoint()
        states = self._blocks(fit_ids).map(
            lambda blocks: {fit_id: block.state for fit_id, block in blocks.items()}
        )
        self._states, self._changes = self._persist(states), defaultdict(list)
        self._generation += 1
        if self._generation % _CACHES_PER_CHECKPOINT == 0:
            self._states.checkpoint()

    def _persist(self, rdd: RDD) -> RDD:
        # Pickle with a batch size of 1; otherwise every zip would start two extra workers just to align batches.
        unbatched_rdd = rdd._reserialize(BatchedSerializer(CPickleSerializer(), 1))
        self._cached.append(unbatched_rdd.persist(StorageLevel.MEMORY_AND_DISK))
        return unbatched_rdd

    def _release(self, keep: Sequence[RDD | None]) -> None:
        for rdd in [rdd for rdd in self._cached if rdd not in keep]:
            self._cached.remove(rdd.unpersist())


def _pack_block(rows: pa.Table) -> pa.RecordBatch:
    arrays = (
        to_matrix(rows["vector"]).T,
        rows["label"].to_numpy(),
        rows["fold"].to_numpy(),
    )
    return pa.record_batch(
        [[array.tobytes()] for array in arrays], ["vectors", "labels", "folds"]
    )


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows into blocks of up to ``BLOCK_ROWS``, regardless of the session's Arrow batch size."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        buffer.append(batch)
        while sum(map(len, buffer)) > BLOCK_ROWS:
            rows = pa.Table.from_batches(buffer)
            yield _pack_block(rows[:BLOCK_ROWS])
            buffer = rows[BLOCK_ROWS:].to_batches()
    if buffer:
        yield _pack_block(pa.Table.from_batches(buffer))


def _unpack_block(store: Callable[[np.ndarray], Any], row) -> tuple:
    labels = np.frombuffer(row.labels)
    return (
        store(np.frombuffer(row.vectors).reshape(-1, len(labels))),
        labels,
        np.frombuffer(row.folds, np.int32),
    )


def _build_blocks_per_fit(
    sets: Mapping[int, RowSet],
    changes: Mapping[int, Sequence[Callable]],
    stored: tuple,
    states: Mapping[int, Any],
) -> dict[int, Block]:
    features, labels, folds = stored
    base_blocks, blocks = {}, {}
    for fit_id, row_set in sets.items():
        if row_set not in base_blocks:
            row_indices = np.flatnonzero(folds != row_set.held_out)
            base_blocks[row_set] = Block(
                cache(partial(row_set.features, features, row_indices)),
                labels[row_indices],
            )
        if len(base_blocks[row_set].y):
            blocks[fit_id] = base_blocks[row_set]._replace(state=states.get(fit_id))
            for update_state in changes.get(fit_id, ()):
                blocks[fit_id] = blocks[fit_id]._replace(
                    state=update_state(blocks[fit_id])
                )
    return blocks


def _summarize_partition(
    passes: Mapping[int, AggregationPass],
    index: int,
    batches: Iterator[dict[int, Block]],
) -> Iterator[tuple[int, dict]]:
    summaries = {}
    for blocks in batches:
        for fit_id, block in blocks.items():
            summarize, merge, extend, _ = passes[fit_id]
            if fit_id not in summaries:
                summaries[fit_id] = summarize(block)
            else:
                summaries[fit_id] = (
                    extend(summaries[fit_id], block)
                    if extend
                    else merge(summaries[fit_id], summarize(block))
                )
    yield index, {
        fit_id: passes[fit_id].finish(summary) if passes[fit_id].finish else summary
        for fit_id, summary in summaries.items()
    }


def _merge_per_fit(merges: Mapping[int, Callable], left: dict, right: dict) -> dict:
    return (
        left
        | right
        | {
            fit_id: merges[fit_id](left[fit_id], right[fit_id])
            for fit_id in left.keys() & right.keys()
        }
    )


def _merge_in_order(merge: Callable, numbered: Iterable[tuple[int, dict]]) -> dict:
    return reduce(
        merge, (summary for _, summary in sorted(numbered, key=itemgetter(0)))
    )
