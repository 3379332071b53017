"""Strictly typed JSON access using Spark's variant type. All functions take and return SQL expression strings.

Spark's casts are lenient and coerce ``"7"`` and ``true`` to numbers. These helpers return null when a field's
JSON type does not match the declared type.
"""

from __future__ import annotations

from tablesmith.functions.sql import literal

# First element of a list that holds the chunks of a string too long for Spark's parser.
CHUNKED_STRING_MARKER = "pieces of a long text"

_HIGH = r"\\u[dD][89abAB].."
_LOW = r"\\u[dD][c-fC-F]"
_LONE_SURROGATE = literal(rf"{_HIGH}(?!{_LOW})|(?<!{_HIGH}){_LOW}")
_ESCAPED_BACKSLASH = literal(r"\\")
_WHITESPACE = literal(" \t\r\n")


def get_field(variant: str, path: str, dtype: str = "variant") -> str:
    """Extract the value at a JSON path such as ``$.result``, or null if it is absent or not castable to ``dtype``."""
    return f"try_variant_get({variant}, '{path}', '{dtype}')"


def is_object(variant: str, path: str = "$") -> str:
    """Check whether the value at ``path`` is an object. Only objects cast to a struct, regardless of its fields."""
    return f"({get_field(variant, path, 'struct<probe:int>')} IS NOT NULL)"


def object_to_map(variant: str) -> str:
    """Convert an object to a map of variants. Return null for any other type."""
    return get_field(variant, "$", "map<string, variant>")


def kind(variant: str) -> str:
    """Return 'object', 'array', 'string', 'number', 'boolean' or 'null' without inspecting nested values."""
    scalar_cases = "WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null' ELSE 'number'"
    return (
        f"CASE WHEN {is_object(variant)} THEN 'object' WHEN {array_length(variant, '$')} IS NOT NULL THEN 'array'"
        f" ELSE CASE schema_of_variant({variant}) {scalar_cases} END END"
    )


def looks_like_object(text: str) -> str:
    """Check whether the text is enclosed in braces, to rule out non-objects without parsing them."""
    has_open = f"startswith(trim(LEADING {_WHITESPACE} FROM {text}), '{{')"
    has_close = f"endswith({text}, '}}')"
    return f"({has_open} AND ({has_close} OR endswith(trim(TRAILING {_WHITESPACE} FROM {text}), '}}')))"


def has_lone_surrogate(text: str) -> str:
    """Check whether JSON text may contain an escaped lone surrogate, which a variant would store as a question mark."""
    has_escape = " OR ".join(
        f"contains({text}, {literal(prefix)})" for prefix in (r"\ud", r"\uD")
    )
    return f"(({has_escape}) AND replace({text}, {_ESCAPED_BACKSLASH}, ' ') RLIKE {_LONE_SURROGATE})"


def array_length(variant: str, path: str) -> str:
    """Return the length of the array at ``path`` without copying its elements, or null if there is no array."""
    return f"array_size({get_field(variant, path, 'array<struct<probe:int>>')})"


def parse_object(text: str) -> str:
    """Parse the text as a variant. Return null unless it is exactly one valid JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the text is parsed as the first
    element of an array whose next element must be a sentinel: the text's own hash, which it cannot contain.
    """
    sentinel = f"concat('#', xxhash64({text}))"
    wrapped = f"""try_parse_json(concat('[', {text}, ',"', {sentinel}, '"]'))"""
    is_valid = f"{get_field('parsed', '$[1]', 'string')} = {sentinel} AND {is_object('parsed', '$[0]')}"
    return f"transform(array({wrapped}), parsed -> if({is_valid}, {get_field('parsed', '$[0]')}, null))[0]"


def _cast_if_type(variant: str, allowed_types: str, dtype: str) -> str:
    actual_type = f"substring_index(schema_of_variant({variant}), '(', 1)"
    return (
        f"if({actual_type} IN ({allowed_types}), try_cast({variant} AS {dtype}), null)"
    )


def get_integer(variant: str) -> str:
    """Return a JSON integer that fits in 64 bits, or null for any other value."""
    return _cast_if_type(variant, "'BIGINT'", "bigint")


def number(variant: str) -> str:
    """Return a JSON number as a double, or null for any other type."""
    return _cast_if_type(variant, "'BIGINT', 'DECIMAL', 'DOUBLE'", "double")


def get_string(variant: str) -> str:
    """Return an unescaped JSON string, or null for other types. Strings chunked by the fallback parser are rejoined."""
    joined = f"substr(array_join({get_field(variant, '$', 'array<string>')}, ''), {len(CHUNKED_STRING_MARKER) + 1})"
    plain_string = _cast_if_type(variant, "'STRING'", "string")
    return f"if({get_field(variant, '$[0]', 'string')} = '{CHUNKED_STRING_MARKER}', {joined}, {plain_string})"


def scalars_equal(left: str, right: str) -> str:
    """Check whether two values are equal. At least one must be a scalar. Numbers are compared as doubles."""
    same_text = f"try_cast({left} AS string) <=> try_cast({right} AS string)"
    same_type = f"schema_of_variant({left}) = schema_of_variant({right})"
    return f"coalesce({number(left)} = {number(right)}, {same_type} AND {same_text})"


def get_boolean(variant: str) -> str:
    """Return a JSON boolean, or null for any other type."""
    return _cast_if_type(variant, "'BOOLEAN'", "boolean")
