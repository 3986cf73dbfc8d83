"""Helpers for building SQL expressions with safely escaped identifiers and literals."""

from __future__ import annotations

import datetime
import decimal
import math
import re
from collections.abc import Iterable, Sequence
from typing import Any

import numpy as np

# Approximate number of computed array elements that fit in one generated method under the JVM's JIT size limit.
ENTRIES_PER_METHOD = 16

# Escape quotes, backslashes and control characters, plus "$" because Spark substitutes ${...} before parsing.
_NEEDS_ESCAPE = re.compile(r"['\\$\x00-\x1f]")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote each column name as a SQL identifier."""
    return [quoted(name) for name in names]


def literal(value: Any) -> str:
    """Format a Python or NumPy value as a SQL literal. Sequences become arrays and floats keep full precision."""
    if isinstance(value, (np.generic, np.ndarray)):
        value = value.tolist()
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value)
        case float():
            return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"
        case decimal.Decimal():
            return f"{value}BD"
        case str():
            return "'" + _NEEDS_ESCAPE.sub(lambda m: f"\\u{ord(m[0]):04x}", value) + "'"
        case datetime.datetime():
            return f"TIMESTAMP_NTZ'{value}'"
        case datetime.date():
            return f"DATE'{value}'"
        case list() | tuple():
            return array(literal(item) for item in value)
    raise TypeError(f"Cannot write a {type(value).__name__} as a SQL constant")


def array(exprs: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(exprs)})"


def split_codegen_methods(expr: str, n_entries: int) -> str:
    """Wrap an array of doubles in a no-op lambda if its projection is too large for one generated method.

    ``n_entries`` is the total number of values the projection computes. Whole-stage codegen emits one method
    per projection, and the JVM does not JIT-compile methods over 8,000 bytes, which makes them many times slower.
    The lambda forces Spark to generate small methods instead.
    """
    return (
        f"concat({expr}, filter(array(0D), _nothing -> false))"
        if n_entries > ENTRIES_PER_METHOD
        else expr
    )


def is_in(value: str, constants: Iterable[Any]) -> str:
    """Build an IN predicate, or ``false`` if ``constants`` is empty."""
    in_list = ", ".join(literal(constant) for constant in constants)
    return f"{value} IN ({in_list})" if in_list else "false"


def combine_balanced(operator: str, terms: Sequence[str]) -> str:
    """Combine terms with an associative operator, using a balanced tree to limit expression depth on wide tables."""
    if len(terms) == 1:
        return f"({terms[0]})"
    middle = len(terms) // 2
    return f"({combine_balanced(operator, terms[:middle])} {operator} {combine_balanced(operator, terms[middle:])})"


def let(variable: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``value`` once per row and binds it to ``variable`` in ``body``."""
    return f"transform(array({value}), {variable} -> {body})[0]"
