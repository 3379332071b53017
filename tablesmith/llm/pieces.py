"""Helpers for passing text to Python workers in size-bounded batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tablesmith.llm.rows import text_or_empty


def text_bytes(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty, so that even invalid UTF-8 reaches Python without an error."""
    return text_or_empty(text).cast("binary")


def decode_texts(texts: pa.Array) -> Iterator[str]:
    """Lazily decode a :func:`text_bytes` column, replacing invalid bytes with U+FFFD."""
    return (text.as_py().decode(errors="replace") for text in texts)


def iter_batch_slices(values: pa.Array, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_size`` bytes or list elements. An oversized value gets its own."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    offsets = np.concatenate([[0], np.cumsum(lengths.to_numpy() + 1)])
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop
