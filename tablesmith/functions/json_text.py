"""Extract raw values from valid JSON text by offset.

Values are sliced, not reserialized, which preserves deep nesting, long strings, duplicate keys and numeric precision.
"""

from __future__ import annotations

import json
import re

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_SEPARATORS = re.compile(r"[ \t\r\n,:]*+")
_SCALAR = re.compile(rf"{_STRING}|[^ \t\r\n,\]}}]++")
_THROUGH_BRACKET = re.compile(rf'(?:[^"\[\]{{}}]++|{_STRING})*+.')


def _find_value_end(text: str, start: int) -> int:
    if text[start] not in "[{":
        return _SCALAR.match(text, start).end()
    depth, offset = 1, start + 1
    while depth:
        offset = _THROUGH_BRACKET.match(text, offset).end()
        depth += 1 if text[offset - 1] in "[{" else -1
    return offset


def _parts(text: str | None, open_bracket: str) -> list[str]:
    """Split a container into raw keys and values, or elements. Return [] unless it starts with ``open_bracket``."""
    offset = _SEPARATORS.match(text or "").end()
    parts = []
    if text and text.startswith(open_bracket, offset):
        offset += 1
        while text[start := _SEPARATORS.match(text, offset).end()] not in "]}":
            parts.append(text[start : (offset := _find_value_end(text, start))])
    return parts


def items(text: str | None) -> list[str]:
    """Return the raw JSON of each array element."""
    return _parts(text, "[")


def members(text: str | None) -> dict[str, str]:
    """Map an object's keys to their raw JSON values. Duplicate keys keep their last value."""
    parts = _parts(text, "{")
    return dict(zip(map(json.loads, parts[::2]), parts[1::2]))


def on_one_line(text: str) -> bytes:
    """Encode JSON as a single UTF-8 line. Line breaks only occur between tokens, so replacing them is safe.

    Lone surrogates cannot be encoded in UTF-8 and are written as JSON escape sequences.
    """
    return (
        text.replace("\r", " ")
        .replace("\n", " ")
        .strip()
        .encode(errors="backslashreplace")
    )
