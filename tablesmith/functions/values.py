"""Expressions for parsing raw data: missing values, numeric strings and category tokens.

A value is *missing* if it is null, NaN or infinite. All functions take and return SQL expression strings;
``dtype`` is a type name as in ``DataFrame.dtypes``.
"""

from __future__ import annotations

from tablesmith.functions.sql import literal

# Strings that denote a missing value in exports and forms, and the canonical token that represents them.
MISSING_VALUE_STRINGS = ("", "NA", "NaN", "nan", "null")
MISSING_TOKEN = "nan"

_INTEGER = literal(r"\A *+[+-]?[0-9]++ *+\z")
_NUMBER = literal(
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_FLOAT_TYPES = ("float", "double")


def is_finite(number: str) -> str:
    """Return true for a finite number, false for NaN or infinity, and null for null."""
    return f"abs({number}) < double('inf')"


def finite_or_null(number: str) -> str:
    """Return the number if it is finite, otherwise null."""
    return f"if({is_finite(number)}, {number}, null)"


def is_missing_value(value: str, dtype: str = "double") -> str:
    """Check whether the value is missing. The result is never null, and empty strings do not count as missing."""
    return (
        f"(({is_finite(value)}) IS NOT TRUE)"
        if dtype in _FLOAT_TYPES
        else f"({value} IS NULL)"
    )


def nullify_missing_text(text: str) -> str:
    """Replace any of ``MISSING_VALUE_STRINGS`` with null, leaving other strings unchanged."""
    return f"if({text} IN ({', '.join(map(literal, MISSING_VALUE_STRINGS))}), null, {text})"


def as_integer(value: str, dtype: str = "string") -> str:
    """Cast to bigint, or null if invalid. Strings must be ASCII digits, optionally signed and padded with spaces."""
    cast = f"try_cast({value} AS bigint)"
    return f"if({value} RLIKE {_INTEGER}, {cast}, null)" if dtype == "string" else cast


def parse_double(text: str) -> str:
    """Parse a string in plain decimal notation as a double. Return infinity on overflow and null if invalid."""
    return f"if({text} RLIKE {_NUMBER}, try_cast({text} AS double), null)"


def as_number(value: str, dtype: str = "string") -> str:
    """Cast to a finite double, or null. Strings must use plain decimal notation; a bare cast would accept ``1d``."""
    if dtype == "string":
        cast = f"try_cast({value} AS double)"
        return f"if({value} RLIKE {_NUMBER} AND {is_finite(cast)}, {cast}, null)"
    if dtype == "double":
        return finite_or_null(value)
    return (
        finite_or_null(f"double({value})") if dtype == "float" else f"double({value})"
    )


def as_category(value: str, dtype: str = "string") -> str:
    """Convert to a category token: the string value, ``True`` or ``False`` for booleans, or ``nan`` if missing."""
    if dtype == "boolean":
        return f"CASE WHEN {value} THEN 'True' WHEN NOT {value} THEN 'False' ELSE '{MISSING_TOKEN}' END"
    return f"coalesce(string({finite_or_null(value) if dtype in _FLOAT_TYPES else value}), '{MISSING_TOKEN}')"


def as_flag(value: str, dtype: str = "string") -> str:
    """Normalize any numeric form of a binary flag to ``0`` or ``1``. Other values become category tokens.

    Normalization is needed because files with missing values in the column usually store 1 as ``1.0``.
    """
    if dtype != "string" and dtype not in _FLOAT_TYPES:
        return as_category(value, dtype)
    fallback = as_category(
        nullify_missing_text(value) if dtype == "string" else value, dtype
    )
    return f"CASE {as_number(value, dtype)} WHEN 0D THEN '0' WHEN 1D THEN '1' ELSE {fallback} END"


PARSERS_BY_ROLE = {
    "id": as_integer,
    "continuous": as_number,
    "categorical": as_category,
    "binary": as_flag,
    "target": as_flag,
}


def logistic(log_odds: str) -> str:
    """Convert log-odds to a probability."""
    return f"(1D / (1D + exp(-({log_odds}))))"
