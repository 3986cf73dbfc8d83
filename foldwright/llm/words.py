"""Vectorized tokenization of text batches, and 64-bit hashing of words and n-grams."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

_LANE = 8
_LONG_WORD = 4 * _LANE
_LANE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(_LANE + 1)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every output bit depends on all input bits."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def random_odd_integers(count: int, seed: int = 0) -> np.ndarray:
    """Generate pseudorandom odd 64-bit integers that are deterministic across machines."""
    return (
        mix_hash64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN + np.uint64(seed))
        | 1
    )


def sequence_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash for every n-gram of ``width`` words."""
    total = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for offset, multiplier in enumerate(random_odd_integers(width)):
        total += hashes[offset : offset + len(total)] * multiplier
    return mix_hash64(total)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end (exclusive) indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[0::2], boundaries[1::2]


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts tokenized on ASCII whitespace.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the words from ``offsets[t]`` to ``offsets[t + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], lower: bool = False) -> TokenizedTexts:
        """Tokenize UTF-8 texts; ``lower`` lowercases ASCII letters only."""
        data = b" ".join([*texts, b" " * _LANE])
        data = data.lower() if lower else data
        codes = np.frombuffer(data, np.uint8)
        starts, ends = find_true_runs(
            (codes != 0x20) & ((codes < 0x09) | (codes > 0x0D))
        )
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in texts)])),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Hash each word eight bytes at a time, vectorized across all words."""
        lanes = np.ndarray(len(self.data) - _LANE + 1, "<u8", self.data, strides=(1,))
        sizes = self.ends - self.starts
        hashes = mix_hash64(
            (lanes[self.starts] & _LANE_MASKS.take(sizes, mode="clip"))
            + sizes.view(np.uint64) * GOLDEN
        )
        pending_idx = np.flatnonzero(sizes > _LANE)
        for offset in range(_LANE, _LONG_WORD, _LANE):
            remaining_bytes = sizes[pending_idx] - offset
            lane = lanes[self.starts[pending_idx] + offset] & _LANE_MASKS.take(
                remaining_bytes, mode="clip"
            )
            hashes[pending_idx] = mix_hash64(hashes[pending_idx] + lane)
            pending_idx = pending_idx[remaining_bytes > _LANE]
        for word_idx in pending_idx.tolist():
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes
