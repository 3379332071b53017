"""Helpers for reading binary files that are split across multiple tasks."""

from __future__ import annotations

import io
import string
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.operators.joins import lookup_join
from tablesmith.operators.tables import union_all
from tablesmith.sources.outputs import resolve_task_file_system


class StorageError(Exception):
    """Raised when a storage read fails. The file may be valid, so the task must retry rather than report corruption."""


class _StoredFile(io.RawIOBase):
    """File wrapper that raises read failures as ``StorageError`` so that parsers cannot mistake them for corruption."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self._position = file, 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = max(offset + (0, self._position, self._file.size())[whence], 0)
        return self._position

    def read(self, size: int = -1) -> bytes:
        remaining = max(self._file.size() - self._position, 0)
        try:
            chunk = (
                self._file.read_at(
                    remaining if size < 0 else min(size, remaining), self._position
                )
                if remaining
                else b""
            )
        except OSError as error:
            raise StorageError(error) from error
        self._position += len(chunk)
        return chunk

    def close(self) -> None:
        self._file.close()


def open_landed_file(body: bytes | None, uri: str | None) -> BinaryIO:
    """Open a small file's in-memory ``body``, or the large file at ``uri`` for on-demand range reads."""
    if uri is None:
        return io.BytesIO(body or b"")
    file_system, path = resolve_task_file_system(quote(uri, safe=string.punctuation))
    return _StoredFile(file_system.open_input_file(path))


def collapse_corrupt_files(df: DataFrame, error_condition: str) -> DataFrame:
    """Replace all rows of a file that has an error in any split with a single row containing its ``problem``."""
    corrupt_files = (
        df.filter(error_condition)
        .groupBy("file_id", "file_path")
        .agg(F.min("problem").alias("problem"))
    )
    return union_all(
        [
            lookup_join(df, corrupt_files.select("file_id"), ["file_id"], "left_anti"),
            corrupt_files,
        ]
    )
