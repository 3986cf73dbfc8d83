"""Conversions between Arrow list columns and numpy arrays, for code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.Table]:
    """Join batches into tables of about ``n_rows`` rows."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.num_rows
        if size >= n_rows:
            yield pa.Table.from_batches(waiting)
            waiting, size = [], 0
    if size:
        yield pa.Table.from_batches(waiting)


def to_list_array(values: np.ndarray) -> pa.Array:
    """An array of two or more dimensions as a column of (nested) lists."""
    nested = pa.array(values.ravel())
    for width in reversed(values.shape[1:]):
        nested = pa.ListArray.from_arrays(
            np.arange(0, len(nested) + 1, width, dtype=np.int32), nested
        )
    return nested


def to_grouped_list_array(
    owners: np.ndarray, values: pa.Array, n_owners: int
) -> pa.Array:
    """One list per owner ``0 .. n_owners - 1``, from values that are sorted by owner."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(n_owners + 1)).astype(np.int32), values
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances between the rows of two matrices, exact up to rounding."""
    distances = left @ (-2 * right.T)
    distances += (left * left).sum(axis=1)[:, None]
    distances += (right * right).sum(axis=1)
    return distances


def softmax(scores: np.ndarray) -> np.ndarray:
    """Rows of scores as rows of probabilities."""
    by_class = np.ascontiguousarray(scores.T)
    odds = np.exp(by_class - by_class.max(axis=0))
    return (odds / odds.sum(axis=0)).T


def splitmix64(keys: np.ndarray, draws: ArrayLike) -> np.ndarray:
    """For each key, the numbered ``draws`` of the SplitMix64 generator seeded with it."""
    steps = (np.asarray(draws) + 1).astype(np.uint64) * 0x9E3779B97F4A7C15
    state = keys.astype(np.uint64)[:, None] + steps
    state = (state ^ (state >> 30)) * 0xBF58476D1CE4E5B9
    state = (state ^ (state >> 27)) * 0x94D049BB133111EB
    return state ^ (state >> 31)


def xxhash64(*columns: np.ndarray) -> np.ndarray:
    """What the SQL function of this name gives for ``bigint`` columns."""
    first = 0x9E3779B185EBCA87
    second = 0xC2B2AE3D27D4EB4F
    state = np.array([42], np.uint64)
    for column in columns:
        lane = column.astype(np.uint64) * second
        state = (state + 0x27D4EB2F165667C5 + 8) ^ (lane << 31 | lane >> 33) * first
        state = (state << 27 | state >> 37) * first + 0x85EBCA77C2B2AE63
        state = (state ^ (state >> 33)) * second
        state = (state ^ (state >> 29)) * 0x165667B19E3779F9
        state ^= state >> 32
    return state.view(np.int64)


def reduce_precision(values: np.ndarray) -> np.ndarray:
    """Drop the last bits of a matrix product, which depend on a row's place in its batch."""
    return values.astype(np.float32).astype(np.float64)
