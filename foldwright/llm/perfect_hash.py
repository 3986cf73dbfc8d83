"""Minimal perfect hashing of 32-byte digests using multi-level bit arrays (BBHash; Limasset et al., 2017).

At each level, every unassigned digest is hashed to a position. If no other digest collides with it, the bit at that
position is set, and its rank (the number of set bits before it) is the digest's slot. Colliding digests are rehashed
at the next level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from foldwright.llm.words import mix_hash64

_POSITIONS_PER_DIGEST = 2


def as_lanes(digests: bytes) -> np.ndarray:
    """View concatenated digests as rows of four 64-bit integers."""
    return np.frombuffer(digests, "<u8").reshape(-1, 4)


def _positions(lanes: np.ndarray, level: int, size: int) -> np.ndarray:
    state = np.full(len(lanes), level, np.uint64)
    for lane in lanes.T:
        state = mix_hash64(state + lane)
    return (state % size).astype(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """Maps n digests one-to-one onto slots 0 to n - 1, using about 3.3 bits per digest."""

    level_sizes: list[int]
    bits: bytes

    @classmethod
    def build(cls, lanes: np.ndarray) -> PerfectHash:
        """Build the hash function. The input must be non-empty and contain no duplicate digests."""
        levels: list[np.ndarray] = []
        while len(lanes):
            size = _POSITIONS_PER_DIGEST * len(lanes)
            positions = _positions(lanes, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            lanes = lanes[~levels[-1][positions]]
        return cls(
            [len(level) for level in levels],
            np.packbits(np.concatenate(levels)).tobytes(),
        )

    def slots(self, lanes: np.ndarray) -> np.ndarray:
        """Return each digest's slot. Unknown digests get an arbitrary slot, so callers must verify its contents."""
        bits = np.unpackbits(np.frombuffer(self.bits, np.uint8)).astype(bool)
        ranks = np.cumsum(bits) - 1
        slots = np.zeros(len(lanes), np.int64)
        unassigned = np.arange(len(lanes))
        offset = 0
        for level, size in enumerate(self.level_sizes):
            positions = offset + _positions(lanes[unassigned], level, size)
            is_hit = bits[positions]
            slots[unassigned[is_hit]] = ranks[positions[is_hit]]
            unassigned = unassigned[~is_hit]
            offset = offset + size
        return slots
