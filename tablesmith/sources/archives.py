"""Distributed extraction of zip archives of any size.

A small archive is extracted by one task. A large one in a directory is split by byte range, and each task reads the
central directory and the members that start in its ranges. Members are decompressed as streams; large CSV members are
spilled to the shared directory so that their records can be read in parallel.
"""

from __future__ import annotations

import codecs
import io
import lzma
import re
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import chain
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index
from pyspark.sql.pandas.types import from_arrow_schema

from tablesmith.execution import (
    materialize_with_metrics,
    new_scratch_dir,
    repartition_for_compute,
    get_shuffle_partitions,
)
from tablesmith.operators.joins import lookup_join
from tablesmith.operators.tables import union_all
from tablesmith.sources import landed
from tablesmith.sources.file_parts import open_landed_file, collapse_corrupt_files
from tablesmith.sources.landed import find_large_files, read_landed
from tablesmith.sources.large_csv import read_records
from tablesmith.sources.outputs import as_uri, resolve_task_file_system

# All exceptions that zipfile raises for a corrupt, encrypted or unsupported archive.
_ARCHIVE_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)

_MAX_NAME_BYTES = 200
_MAX_PATH_BYTES = 600
_CHUNK_BYTES = 4 << 20
_TEXT_COLUMNS = ("file_path", "member_name", "raw_path", "body", "spilled", "problem")
_SCHEMA = pa.schema(
    {"file_id": pa.int64(), **dict.fromkeys(_TEXT_COLUMNS, pa.string())}
)


def safe_member_path(file_id: int, member_index: int, name: str) -> str:
    """Build a member's path relative to the raw directory, preventing path traversal, collisions and overlong names."""
    parts = (
        _truncate_to_last_bytes(part, _MAX_NAME_BYTES)
        for part in re.split(
            r"[/\\:\x00]", _truncate_to_last_bytes(name, _MAX_PATH_BYTES)
        )
    )
    return "/".join(
        [
            str(file_id),
            str(member_index),
            *([part for part in parts if part.strip(". ")] or ["unnamed"]),
        ]
    )


def _truncate_to_last_bytes(text: str, n_bytes: int) -> str:
    return text.encode()[-n_bytes:].decode(errors="ignore")


class _UnreadableArchiveError(Exception):
    """Raised for errors in the archive itself, as opposed to errors writing to the output directory."""


def _open(source: BinaryIO) -> zipfile.ZipFile:
    try:
        return zipfile.ZipFile(source)
    except _ARCHIVE_READ_ERRORS as error:
        raise _UnreadableArchiveError(error) from error


def _decompress_member(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo
) -> Iterator[bytes]:
    try:
        with archive.open(member) as source:
            while chunk := source.read(_CHUNK_BYTES):
                yield chunk
    except _ARCHIVE_READ_ERRORS as error:
        raise _UnreadableArchiveError(error) from error


def _open_output_file(folder: str, path: str) -> pa.NativeFile:
    """Open an output stream. Task retries are idempotent because they write the same bytes to the same path."""
    file_system, root = resolve_task_file_system(folder)
    file_system.create_dir(f"{root}/{path}".rpartition("/")[0])
    return file_system.open_output_stream(f"{root}/{path}", None)


class _Utf8Validator:
    """Incremental UTF-8 validator. Write an empty chunk to signal the end of the stream."""

    def __init__(self) -> None:
        self._decoder = codecs.getincrementaldecoder("utf-8")()
        self.is_text = True

    def write(self, chunk: bytes) -> None:
        try:
            self._decoder.decode(chunk, final=not chunk)
        except UnicodeDecodeError:
            self.is_text = False


@dataclass(frozen=True)
class _ArchiveExtractor:
    """Extracts archive splits on executors. CSV members larger than ``row_bytes`` are spilled to ``spill_folder``."""

    raw_folder: str | None
    spill_folder: str
    row_bytes: int

    def rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, buffer_size = [], 0
            for (split,) in (batch[i : i + 1].to_pylist() for i in range(len(batch))):
                for member in self._members(split):
                    rows.append(
                        {
                            "file_id": split["file_id"],
                            "file_path": split["file_path"],
                            **member,
                        }
                    )
                    if (
                        buffer_size := buffer_size
                        + len(member.get("body", ""))
                        + _MAX_PATH_BYTES
                    ) >= _CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                        rows, buffer_size = [], 0
            yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    def _members(self, split: dict) -> Iterator[dict]:
        """Yield a row for each archive member that starts in this split's byte ranges."""
        with open_landed_file(split["body"], split["uri"]) as source:
            try:
                archive = _open(source)
                for member_index, member in enumerate(archive.infolist()):
                    is_in_split = (
                        member.header_offset // self.row_bytes % split["n_shares"]
                        == split["share"]
                    )
                    if is_in_split and not member.filename.endswith("/"):
                        yield self._unpack(
                            split["file_id"],
                            member_index,
                            member,
                            _decompress_member(archive, member),
                        )
            except _UnreadableArchiveError as error:
                yield {"problem": f"unreadable archive: {error}"}

    def _unpack(
        self,
        file_id: int,
        member_index: int,
        member: zipfile.ZipInfo,
        chunks: Iterator[bytes],
    ) -> dict:
        """Validate, extract and read a member in a single decompression pass."""
        row = {"member_name": member.filename}
        buffer = io.BytesIO()
        validator = _Utf8Validator()
        is_csv = member.filename.lower().endswith(".csv")
        spill_name = (
            f"{file_id}-{member_index}.csv"
            if member.file_size > self.row_bytes
            else None
        )
        with ExitStack() as stack:
            sinks = []
            if self.raw_folder:
                row["raw_path"] = safe_member_path(
                    file_id, member_index, member.filename
                )
                sinks.append(
                    stack.enter_context(
                        _open_output_file(self.raw_folder, row["raw_path"])
                    )
                )
            if is_csv:
                sinks += [
                    validator,
                    (
                        stack.enter_context(
                            _open_output_file(self.spill_folder, spill_name)
                        )
                        if spill_name
                        else buffer
                    ),
                ]
            for chunk in chain(chunks, [b""]):
                for sink in sinks:
                    sink.write(chunk)
        if not validator.is_text:
            row["problem"] = "member is not UTF-8"
        elif is_csv:
            row |= (
                {"spilled": spill_name} if spill_name else {"body": buffer.getvalue()}
            )
        return row


def _shares(spark: SparkSession, landing: str) -> DataFrame:
    """Return one row per small archive and one row per split (``share``) of each large archive."""
    small_files = read_landed(spark, landing, ".zip", "binary", without_large=".zip")
    small_splits = small_files.selectExpr(
        "file_id",
        "file_path",
        "body",
        "string(null) AS uri",
        "1L AS n_shares",
        "0L AS share",
    )
    if (large_files := find_large_files(spark, landing, ".zip", suffix=".zip")) is None:
        return small_splits
    split_count_expr = f"least(ceil(n_bytes / {landed.ROW_BYTES}), {get_shuffle_partitions(spark)}) AS n_shares"
    split_counts = large_files.selectExpr(
        "file_id", "file_path", "uri", split_count_expr
    )
    return union_all(
        [
            small_splits,
            repartition_for_compute(
                split_counts.selectExpr(
                    "*", "explode(sequence(0, n_shares - 1)) AS share"
                )
            ),
        ]
    )


class ExtractedArchives(NamedTuple):
    """One row per member, with CSV text in ``body``, plus the records of CSV members too large to store inline."""

    members: DataFrame
    large: DataFrame | None


def extract_archives(
    spark: SparkSession, landing: str, raw_folder: str | None = None
) -> ExtractedArchives:
    """Extract the ``.zip`` files in a landing zone and checkpoint the result.

    An archive with any corrupt member produces a single row with the error in ``problem``. If ``raw_folder`` is
    given (an absolute path or URI), every member is also written to ``raw_path`` under it.
    """
    spill_folder = new_scratch_dir(spark, "members")
    extractor = _ArchiveExtractor(
        raw_folder, as_uri(spark, spill_folder), landed.ROW_BYTES
    )
    extracted_df = _shares(spark, landing).mapInArrow(
        extractor.rows, from_arrow_schema(_SCHEMA)
    )
    members, n_corrupt, n_spilled = materialize_with_metrics(
        extracted_df, "count_if(member_name IS NULL)", "count(spilled)"
    )
    if n_corrupt:
        members = collapse_corrupt_files(members, "member_name IS NULL")
    if not n_spilled:
        return ExtractedArchives(members, None)
    records = read_records(spark, spill_folder).withColumnRenamed("file_path", "uri")
    keyed_records = records.withColumn("spilled", substring_index("uri", "/", -1))
    spilled_members = members.where("spilled IS NOT NULL").select(
        "spilled", "file_id", "file_path", "member_name"
    )
    return ExtractedArchives(
        members, lookup_join(keyed_records, spilled_members, ["spilled"], "inner")
    )
