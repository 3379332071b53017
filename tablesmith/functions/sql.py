"""Helpers for safely building Spark SQL expression strings.

Projections over hundreds of columns are built as SQL strings and passed to a single ``selectExpr`` call.
Building the same expressions from ``Column`` objects costs seconds in JVM round trips.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

# Quotes and backslashes would end or alter a literal, and Spark substitutes variables after a dollar sign.
_UNSAFE_IN_LITERAL = re.compile(r"['\\$\x00-\x1f]")


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | None) -> str:
    """Format a string as an escaped SQL literal, or a number or None as a full-precision double."""
    if isinstance(value, str):
        return (
            "'"
            + _UNSAFE_IN_LITERAL.sub(
                lambda match: f"\\u{ord(match.group()):04x}", value
            )
            + "'"
        )
    if value is None:
        return "double(null)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def array(expressions: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(expressions)})"


def literal_array(values: Iterable[str | float | None]) -> str:
    """Build an array of literals."""
    return array(map(literal, values))


def column_array(columns: Iterable[str]) -> str:
    """Build an array from the given columns."""
    return array(map(quote, columns))


def double_array(columns: Iterable[str]) -> str:
    """Build an array from the given numeric columns, cast to double."""
    return array(f"double({quote(column)})" for column in columns)


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` in ``body``. Spark would otherwise recompute it on each use."""
    return f"transform(array({value}), {name} -> {body})[0]"


def total(terms: Sequence[str]) -> str:
    """Sum the terms as a balanced expression tree to avoid deep nesting."""
    mid = len(terms) // 2
    return f"({total(terms[:mid])} + {total(terms[mid:])})" if mid else terms[0]


def select(
    df: DataFrame, expressions: Mapping[str, str], keep: Iterable[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns followed by one column per named expression."""
    return df.selectExpr(
        *map(quote, keep),
        *(f"{sql} AS {quote(name)}" for name, sql in expressions.items()),
    )


def assign(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace columns in place and append new ones, all in one projection."""
    return select(df, {**{name: quote(name) for name in df.columns}, **expressions})
