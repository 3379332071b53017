"""Read typed stage files in the Arrow IPC (Feather) format, for which Spark has no built-in data source.

A task loads one record batch at a time. In a directory landing, a large file's batches are distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tablesmith.execution import materialize_with_metrics, repartition_for_compute
from tablesmith.operators.tables import union_all
from tablesmith.roles import Roles
from tablesmith.sources import landed
from tablesmith.sources.file_parts import open_landed_file, collapse_corrupt_files
from tablesmith.sources.landed import find_large_files, read_landed

_FILE_EXTENSION = ".feather"
_READ_ERRORS = (pa.ArrowException, OSError, ValueError)
_PART_INT_COLUMNS = ("file_id", "start", "stop", "row_no")
_PART_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "uri": pa.string(),
        **dict.fromkeys(_PART_INT_COLUMNS, pa.int64()),
    }
)
_TYPES_BY_ROLE = {"id": pa.int64(), "continuous": pa.float32()}

# Small files are combined into batches of up to roughly this many rows before being passed to Spark.
ROWS_PER_BATCH = 10_000


def _conform_to_schema(columns: dict, n_rows: int, schema: pa.Schema) -> pa.Table:
    """Align columns to the schema by name. The cast decodes dictionary-encoded values; missing columns are null."""
    arrays = [
        (
            columns[field.name].cast(field.type)
            if field.name in columns
            else pa.nulls(n_rows, field.type)
        )
        for field in schema
    ]
    return pa.table(arrays, schema=schema)


def _split_into_parts(
    part_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each large file into ranges of record batches. Only the first column is read, to count rows."""
    for file in (file for batch in batches for file in batch.to_pylist()):
        try:
            with open_landed_file(None, file["uri"]) as source:
                reader = pa.ipc.open_file(
                    source, options=pa.ipc.IpcReadOptions(included_fields=[0])
                )
                row_counts = [
                    len(reader.get_batch(i)) for i in range(reader.num_record_batches)
                ]
            row_offsets, step = [0, *accumulate(row_counts)], max(
                len(row_counts) * part_bytes // file["n_bytes"], 1
            )
            parts = [
                {"start": i, "stop": i + step, "row_no": row_offsets[i]}
                for i in range(0, len(row_counts), step)
            ]
        except _READ_ERRORS:
            # Leave the file unsplit; the task that tries to load it reports the error.
            parts = [{}]
        yield pa.RecordBatch.from_pylist([file | part for part in parts], _PART_SCHEMA)


def _read_part(
    part: dict, known_columns: set[str], schema: pa.Schema
) -> Iterator[pa.Table]:
    """Yield one table per record batch of a file, limited to the batches from ``start`` to ``stop`` if set."""

    def with_lineage(columns: dict, n_rows: int) -> pa.Table:
        lineage = {
            name: pa.repeat(part[name], n_rows) for name in ("file_id", "file_path")
        }
        return _conform_to_schema(columns | lineage, n_rows, schema)

    try:
        with open_landed_file(part["body"], part.get("uri")) as source:
            reader, row_no = pa.ipc.open_file(source), part.get("row_no") or 0
            for batch in map(
                reader.get_batch,
                range(reader.num_record_batches)[part.get("start") : part.get("stop")],
            ):
                batch.validate(full=True)
                # Reverse so that the first column takes precedence when names are duplicated.
                named_columns = zip(batch.column_names[::-1], batch.columns[::-1])
                columns = {
                    name: column
                    for name, column in named_columns
                    if name in known_columns
                }
                yield with_lineage(
                    columns | {"row_no": pa.array(row_no + np.arange(len(batch)))},
                    len(batch),
                )
                row_no += len(batch)
    except _READ_ERRORS as error:
        yield with_lineage(
            {"problem": pa.array([f"unreadable stage file: {error}"])}, 1
        )


def _parts(spark: SparkSession, landing: str) -> DataFrame:
    """Return one row per small file and one row per part of each large file."""
    small_files = read_landed(
        spark, landing, _FILE_EXTENSION, "binary", without_large=_FILE_EXTENSION
    ).select("file_id", "file_path", "body")
    if (
        large_files := find_large_files(
            spark, landing, _FILE_EXTENSION, suffix=_FILE_EXTENSION
        )
    ) is None:
        return small_files
    parts = repartition_for_compute(large_files).mapInArrow(
        partial(_split_into_parts, landed.ROW_BYTES), from_arrow_schema(_PART_SCHEMA)
    )
    return union_all([small_files, repartition_for_compute(parts)])


def read_stage_files(spark: SparkSession, landing: str, roles: Roles) -> DataFrame:
    """Read and checkpoint a landing's stage files, unioned by name into the columns of ``roles``, with ``row_no``.

    An unreadable file produces a single row with the error in ``problem``, which is null in all other rows.
    """
    known_columns = set(roles.by_column)
    schema = pa.schema(
        [
            *{
                "file_id": pa.int64(),
                "file_path": pa.string(),
                "problem": pa.string(),
                "row_no": pa.int64(),
            }.items(),
            *(
                (column, _TYPES_BY_ROLE.get(role, pa.string()))
                for column, role in roles.by_column.items()
            ),
        ]
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_rows = [], 0
        for (part,) in (
            batch[i : i + 1].to_pylist() for batch in batches for i in range(len(batch))
        ):
            for table in _read_part(part, known_columns, schema):
                buffer.append(table)
                n_rows += len(table)
                if n_rows >= ROWS_PER_BATCH:
                    yield from pa.concat_tables(buffer).combine_chunks().to_batches(
                        ROWS_PER_BATCH
                    )
                    buffer, n_rows = [], 0
        if buffer:
            yield from pa.concat_tables(buffer).combine_chunks().to_batches()

    decoded = _parts(spark, landing).mapInArrow(decode, from_arrow_schema(schema))
    checkpointed, n_errors = materialize_with_metrics(decoded, "count(problem)")
    return (
        collapse_corrupt_files(checkpointed, "problem IS NOT NULL")
        if n_errors
        else checkpointed
    )
