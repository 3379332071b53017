"""SQL expressions for derived features: buckets, indicators and feature crosses."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations

from tablesmith.functions.sql import literal, quote
from tablesmith.functions.values import as_category, finite_or_null, is_missing_value

# Column name prefix for a feature cross, keyed by the number of crossed columns.
CROSS_PREFIXES = {2: "paired", 3: "threed"}


def bucketize(value: str, buckets: Sequence[tuple[float, str]]) -> str:
    """Return the label of the first matching ``(exclusive upper bound, label)`` bucket. Nulls stay null."""
    branches = " ".join(
        f"WHEN {value} < {literal(bound)} THEN {literal(label)}"
        for bound, label in buckets
    )
    return f"CASE {branches} END"


def is_negative(column: str) -> str:
    """Check whether the column is negative. Missing values evaluate to false."""
    return f"coalesce({finite_or_null(quote(column))} < 0, false)"


def is_member(column: str, members: Sequence[str | None]) -> str:
    """Check whether the column's value is in ``members``. Include None to match nulls."""
    literals = ", ".join(literal(member) for member in members if member is not None)
    return f"coalesce({quote(column)} IN ({literals}), {None in members})"


def has_missing_pattern(missing: Iterable[str], present: Iterable[str] = ()) -> str:
    """Check whether all numeric columns in ``missing`` are missing and all those in ``present`` have a value."""
    conditions = [is_missing_value(quote(column)) for column in missing]
    conditions += [f"NOT {is_missing_value(quote(column))}" for column in present]
    return " AND ".join(conditions)


def gap_mark(column: str) -> str:
    """Return the name of the missing-value indicator for ``column``."""
    return f"{column}_na"


def missing_indicators(columns: Iterable[str]) -> dict[str, str]:
    """Build a missing-value indicator per numeric column, even if fully populated, so all batches share a schema."""
    return {gap_mark(column): is_missing_value(quote(column)) for column in columns}


def cross_name(members: Sequence[str]) -> str:
    """Return the column name for a feature cross, such as ``paired_a_b`` or ``threed_a_b_c``."""
    return "_".join((CROSS_PREFIXES[len(members)], *members))


def feature_cross(members: Sequence[str]) -> str:
    """Concatenate the columns' category tokens, each followed by a space: F and null give ``'F nan '``."""
    return (
        "concat("
        + ", ".join(f"{as_category(quote(column))}, ' '" for column in members)
        + ")"
    )


def crosses(columns: Sequence[str], degree: int) -> dict[str, str]:
    """Build all ``degree``-way feature crosses, keyed by name and ordered by input column position."""
    return {
        cross_name(members): feature_cross(members)
        for members in combinations(columns, degree)
    }
