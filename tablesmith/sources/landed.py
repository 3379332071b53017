"""Read landed files as rows of ``file_id``, ``file_path``, ``saved_at``, ``body`` and ``n_bytes``.

A *landing* is either a directory of raw files, read recursively, or a path ending in ``.parquet`` that
already contains these rows. The Parquet form is far cheaper for many millions of small files.
For a directory, ``file_id`` is a hash of the relative path and ``saved_at`` is the modification time.
Files are only opened if the job uses ``body``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    lower,
    make_valid_utf8,
    substr,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from tablesmith.execution import (
    materialize,
    materialize_with_metrics,
    repartition_for_compute,
    create_local_df,
    spread,
)
from tablesmith.operators.tables import union_all
from tablesmith.sources.outputs import as_uri, find_paths, resolve_task_file_system

# Maximum size at which a file in a splittable format is still loaded into a single row.
ROW_BYTES = 32 << 20

_ENTRY_SCHEMA = "file_path string, is_file boolean, n_bytes long, nanoseconds long"

# Hadoop writes a checksum file next to each local file; these are file system metadata, not data.
_CHECKSUM_FILE_PATTERN = r"(\A|/)\.[^/]*\.crc\z"


def read_landed_table(
    reader: DataFrameReader | DataStreamReader, landing: str, body_type: str
) -> DataFrame:
    """Read a Parquet landing with a batch or streaming reader."""
    files = reader.schema(
        f"file_id long, file_path string, saved_at timestamp, body {body_type}"
    ).parquet(landing)
    return files.selectExpr("*", "bigint(coalesce(octet_length(body), 0)) AS n_bytes")


def is_checksum_file() -> Column:
    """Return a predicate that matches Hadoop checksum files."""
    return col("file_path").rlike(_CHECKSUM_FILE_PATTERN)


def is_table(landing: str) -> bool:
    """Return whether a landing is a Parquet table rather than a directory of raw files."""
    return landing.rstrip("/").endswith(".parquet")


def is_large(ending: str) -> Column:
    """Match files over ``ROW_BYTES`` whose lowercased name ends in ``ending``, without opening them."""
    return (col("_metadata.file_size") > ROW_BYTES) & lower(
        "_metadata.file_name"
    ).endswith(ending)


def _cast_body(content: Column, body_type: str) -> Column:
    return content if body_type == "binary" else make_valid_utf8(content.cast("string"))


def _scan(spark: SparkSession, landing: str, suffix: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter=f"*{suffix}")
        .load(landing)
    )


def _to_landed_schema(files: DataFrame, landing: str, content: Column) -> DataFrame:
    """Project to the landed schema. Paths are relative to the landing, so ids stay stable if it moves."""
    (root,) = find_paths(files.sparkSession, landing)
    file_path = when(col("path") == root, substring_index("path", "/", -1)).otherwise(
        substr("path", lit(len(root) + 2))
    )
    return files.select(
        xxhash64(file_path).alias("file_id"),
        file_path.alias("file_path"),
        col("modificationTime").alias("saved_at"),
        content,
        col("length").alias("n_bytes"),
    )


def list_files(spark: SparkSession, uri: str) -> DataFrame:
    """Recursively list a directory's files on the executors, one directory level at a time."""

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_task_file_system(uri)
        root = root.rstrip("/")
        for directory in (
            f"{root}/{name}".rstrip("/")
            for batch in batches
            for name in batch[0].to_pylist()
        ):
            if not fs.get_file_info(directory).is_file and (
                entries := fs.get_file_info(FileSelector(directory))
            ):
                rows = [
                    (
                        info.path[len(root) + 1 :],
                        info.is_file,
                        info.size or 0,
                        info.mtime_ns or 0,
                    )
                    for info in entries
                ]
                yield pa.record_batch(
                    list(zip(*rows)), ["file_path", "is_file", "n_bytes", "nanoseconds"]
                )

    levels = [
        materialize(
            create_local_df(spark, [("",)], "file_path string").mapInArrow(
                list_directories, _ENTRY_SCHEMA
            )
        )
    ]
    while not (
        directories := levels[-1].filter("NOT is_file").select("file_path")
    ).isEmpty():
        levels.append(
            materialize(
                repartition_for_compute(directories).mapInArrow(
                    list_directories, _ENTRY_SCHEMA
                )
            )
        )
    files = union_all(levels).filter("is_file")
    return files.selectExpr(
        "file_path", "timestamp_millis(nanoseconds div 1000000) AS saved_at", "n_bytes"
    )


def _add_skipped_files(
    files: DataFrame, landing: str, suffix: str, body_type: str
) -> DataFrame:
    """Add the files that Spark's file source skips: empty files and names starting with ``_`` or ``.``."""
    uri = as_uri(files.sparkSession, landing)

    @arrow_udf("binary")
    def read_contents(paths: pa.Array) -> pa.Array:
        fs, root = resolve_task_file_system(uri)
        bodies = [
            fs.open_input_stream(f"{root}/{path}", None).read()
            for path in paths.to_pylist()
        ]
        return pa.array(bodies, pa.binary())

    listed = list_files(files.sparkSession, uri).filter(
        col("file_path").endswith(suffix) & ~is_checksum_file()
    )
    scanned = _to_landed_schema(
        _scan(files.sparkSession, landing, suffix), landing, lit(None)
    )
    skipped = materialize(listed.join(scanned, "file_path", "left_anti"))
    if skipped.isEmpty():
        return files
    body = _cast_body(read_contents("file_path"), body_type)
    return files.union(
        repartition_for_compute(skipped).select(
            xxhash64("file_path"), "file_path", "saved_at", body, "n_bytes"
        )
    )


def find_large_files(
    spark: SparkSession, landing: str, ending: str, suffix: str = ""
) -> DataFrame | None:
    """Return the large files :func:`read_landed` excludes, with ``uri`` instead of ``body``; None if there are none."""
    if is_table(landing):
        return None
    files = _scan(spark, landing, suffix).filter(is_large(ending))
    large_files, n_large = materialize_with_metrics(
        _to_landed_schema(files, landing, col("_metadata.file_path").alias("uri")),
        "count(*)",
    )
    return large_files if n_large else None


def read_landed(
    spark: SparkSession,
    landing: str,
    suffix: str = "",
    body_type: str = "string",
    *,
    without_large: str | None = None,
) -> DataFrame:
    """Read the files whose names end in ``suffix`` from a landing, which may also be a single file.

    ``without_large`` is an extension whose large files are excluded so that the caller can read them in parts;
    see :func:`find_large_files`.
    """
    if is_table(landing):
        files = read_landed_table(spark.read, landing, body_type)
        files = files.filter(col("file_path").endswith(suffix)) if suffix else files
    else:
        scan = _scan(spark, landing, suffix).filter(
            ~is_large(without_large) if without_large else lit(True)
        )
        files = _to_landed_schema(
            scan, landing, _cast_body(col("content"), body_type).alias("body")
        )
        files = _add_skipped_files(files, landing, suffix, body_type)
    return spread(files)
