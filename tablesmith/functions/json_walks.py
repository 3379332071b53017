"""Per-document traversal in Python, as a fallback for the few valid documents that Spark's JSON parser rejects."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from tablesmith.functions.deep_json import parse_deep, parse_layer

ROOT = "root"

_JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def _parse(text: str) -> Any:
    try:
        return parse_layer([text], [], float)
    except RecursionError:
        return parse_deep(text, float)


def _parse_object(text: str | None) -> dict | None:
    """Parse a JSON object, reading all numbers as doubles. Return None for any other input."""
    if not text or not text.lstrip().startswith("{"):
        return None
    try:
        return _parse(text)
    except ValueError:
        return None


def _child_path(path: str, key: str) -> str:
    """Append ``key`` to ``path``, replacing lone surrogates, which JSON allows but UTF-8 cannot encode."""
    return f"{path}.{key if key.isascii() else key.encode(errors='replace').decode()}"


def skeleton(text: str) -> list[tuple[str, str, str | None]]:
    """Return each distinct path and JSON type with its parent path, or [] if the text is not a JSON object."""
    document = _parse_object(text)
    parents = {}
    stack = [] if document is None else [(None, ROOT, document)]
    while stack:
        parent, path, node = stack.pop()
        if isinstance(node, str) and (embedded := _parse_object(node)) is not None:
            node = embedded
        parents[path, _JSON_TYPE_NAMES[type(node)]] = parent
        if isinstance(node, dict):
            stack += [
                (path, _child_path(path, key), value) for key, value in node.items()
            ]
        elif isinstance(node, list) and node:
            stack.append((path, f"{path}[0]", node[0]))
    return [(*node, parent) for node, parent in parents.items()]


def findings(old_text: str, new_text: str) -> Iterator[tuple]:
    """Diff two documents, yielding ``(path, status, old length, new length)`` for each comparison."""
    stack = [(ROOT, _parse_object(old_text), _parse_object(new_text))]
    while stack:
        path, old, new = stack.pop()
        if isinstance(old, dict) and isinstance(new, dict):
            for key in old.keys() ^ new.keys():
                yield _child_path(path, key), (
                    "old_only" if key in old else "new_only"
                ), None, None
            stack += [
                (_child_path(path, key), old[key], new[key])
                for key in old
                if key in new
            ]
        elif isinstance(old, list) and isinstance(new, list):
            if len(old) != len(new):
                yield path, "length", len(old), len(new)
            stack += [
                (f"{path}[{index}]", *pair) for index, pair in enumerate(zip(old, new))
            ]
        else:
            yield path, (
                "equal" if type(old) is type(new) and old == new else "unequal"
            ), None, None
