"""Hyperparameter search ranges. Each maps between the unit interval and parameter values."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any


@dataclass(frozen=True)
class IntRange:
    """An integer range from ``low`` to ``high``, inclusive."""

    low: int
    high: int

    def value_at(self, position: float) -> int:
        """Map a position in [0, 1] to a value in the range."""
        return min(self.low + int(position * (self.high - self.low + 1)), self.high)

    def position_of(self, value: int) -> float | None:
        """Normalize a value to [0, 1], or return None if it is out of range."""
        return (
            (value - self.low + 0.5) / (self.high - self.low + 1)
            if self.low <= value <= self.high
            else None
        )


@dataclass(frozen=True)
class FloatRange:
    """A uniform or log-uniform range from ``low`` to ``high``."""

    low: float
    high: float
    log: bool = False

    def value_at(self, position: float) -> float:
        """Map a position in [0, 1] to a value in the range."""
        if self.log:
            return min(self.low * (self.high / self.low) ** position, self.high)
        return min(self.low + (self.high - self.low) * position, self.high)

    def position_of(self, value: float) -> float | None:
        """Normalize a value to [0, 1], or return None if it is out of range or the bounds are equal."""
        if not self.low <= value <= self.high or self.low == self.high:
            return None
        if self.log:
            return math.log(value / self.low) / math.log(self.high / self.low)
        return (value - self.low) / (self.high - self.low)


@dataclass(frozen=True)
class Choice:
    """A categorical parameter with a fixed set of options."""

    options: Sequence[Any]

    def value_at(self, position: float) -> Any:
        """Map a position in [0, 1] to an option."""
        return self.options[IntRange(0, len(self.options) - 1).value_at(position)]

    def position_of(self, value: Any) -> float | None:
        """Return an option's position in [0, 1], or None if not found. Saved trials serialize tuples as lists."""
        for index, option in enumerate(self.options):
            if value == option or (isinstance(option, tuple) and value == list(option)):
                return (index + 0.5) / len(self.options)
        return None


Range = IntRange | FloatRange | Choice
