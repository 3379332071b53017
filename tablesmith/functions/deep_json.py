"""Strict fallback JSON parser for the few documents that exceed the standard parsers' depth or length limits."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable
from typing import Any

from tablesmith.functions.json_values import CHUNKED_STRING_MARKER

LAYER_DEPTH = 200
CHUNK_CHARACTERS = 5_000_000

_STRING_OR_BRACKET = re.compile(
    r'"(?:[^"\\]++|\\.)*+"?|(?P<opens>[\[{])|(?P<closes>[\]}])', re.DOTALL
)


def parse_layer(
    fragments: list[str], nested_values: list, parse_number: Callable[[str], Any]
) -> Any:
    """Parse JSON fragments with ``nested_values`` inserted between them, using NaN (invalid JSON) as a placeholder."""
    pending = nested_values[::-1]

    def substitute(constant: str) -> Any:
        if not pending:
            raise ValueError(f"{constant} is not JSON")
        return pending.pop()

    return json.loads(
        " NaN ".join(fragments),
        parse_int=parse_number,
        parse_float=parse_number,
        parse_constant=substitute,
    )


def parse_deep(
    text: str, parse_number: Callable[[str], Any], keep_deep_as_text: bool = False
) -> Any:
    """Parse JSON of any depth, ``LAYER_DEPTH`` levels at a time, innermost first. Raise ``ValueError`` if malformed."""
    layers, depth, position = [(0, [], [])], 0, 0
    for token in _STRING_OR_BRACKET.finditer(text):
        depth += token.lastgroup == "opens"
        if token.lastgroup and depth > 0 and depth % LAYER_DEPTH == 0:
            boundary = token.start() if token.lastgroup == "opens" else token.end()
            layers[-1][1].append(text[position:boundary])
            position = boundary
            if token.lastgroup == "opens":
                layers.append((boundary, [], []))
            else:
                start, fragments, nested_values = layers.pop()
                value = parse_layer(fragments, nested_values, parse_number)
                layers[-1][2].append(
                    text[start:boundary]
                    if keep_deep_as_text and len(layers) == 1
                    else value
                )
        depth -= token.lastgroup == "closes"
    if depth:
        raise ValueError("The brackets do not match.")
    ((_, fragments, nested_values),) = layers
    return parse_layer([*fragments, text[position:]], nested_values, parse_number)


def _parse_finite_float(text: str) -> float | None:
    if len(text) < 40 and text.lstrip("-").isdigit():
        return int(text)
    return number if math.isfinite(number := float(text)) else None


def _chunk_long_strings(node: Any) -> Any:
    if isinstance(node, dict):
        return {key: _chunk_long_strings(value) for key, value in node.items()}
    if isinstance(node, list):
        return [_chunk_long_strings(value) for value in node]
    if isinstance(node, str) and len(node) > CHUNK_CHARACTERS:
        return [
            CHUNKED_STRING_MARKER,
            *(
                node[i : i + CHUNK_CHARACTERS]
                for i in range(0, len(node), CHUNK_CHARACTERS)
            ),
        ]
    return node


def normalize_for_spark_parser(text: str | None) -> str | None:
    """Reserialize a valid JSON object to fit the limits of Spark's parser. Return None for any other input.

    Duplicate keys keep their last value. Values nested deeper than ``LAYER_DEPTH`` become strings of raw JSON, and
    very long strings become lists of chunks prefixed with ``CHUNKED_STRING_MARKER``.
    """
    try:
        document = parse_deep(text or "", _parse_finite_float, keep_deep_as_text=True)
    except ValueError:
        return None
    return (
        json.dumps(_chunk_long_strings(document), separators=(",", ":"))
        if isinstance(document, dict)
        else None
    )
