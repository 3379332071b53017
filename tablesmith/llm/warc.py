"""Write pages to sharded WARC archives and read them back.

The same pages produce byte-identical files regardless of partitioning or cluster size, so task retries are
idempotent. Each file is written under a temporary name and then renamed. Writing the manifest commits the archive:
readers only open files listed in the manifest.
"""

from __future__ import annotations

import hashlib
import io
import math
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    length,
    make_valid_utf8,
    monotonically_increasing_id,
    sha2,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablesmith.execution import materialize
from tablesmith.llm.pieces import text_bytes
from tablesmith.llm.rows import salted_join
from tablesmith.llm.warc_records import Capture, format_record, parse_records
from tablesmith.operators.key_ranges import KeyRanges
from tablesmith.sources.outputs import as_uri, find_paths, resolve_task_file_system

MANIFEST_SCHEMA = "file string, records long, bytes long, sha256 string, first_page_id long, last_page_id long"
RECORD_SCHEMA = (
    "page_id long, url string, record_id string, record_type string, refers_to long, refers_to_record string, "
    "payload_bytes long, payload_digest string, file string"
)

# Target shard count when no shard size is given; the resulting size is clamped to these bounds.
TYPICAL_SHARD_COUNT = 1024
MIN_SHARD_BYTES = 8 << 20
MAX_SHARD_BYTES = 8 << 30

HEADER_BYTES = 500
BATCH_BYTES = 4 << 20
ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class WarcWriter:
    """Writes ``shard_bytes`` of records (before compression) per task, rolling over to a new file at ``file_bytes``.

    Each record is its own gzip member and is never split, so only a single-record file can exceed the limit. Payloads
    of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is a response record and the
    others are revisit records that refer to it. ``date`` is the capture time written to every record.
    """

    file_bytes: int = 1 << 30
    shard_bytes: int | None = None
    min_revisit_bytes: int = 100
    date: str = "1970-01-01T00:00:00Z"
    compression_level: int = 6

    def write(
        self,
        pages: DataFrame,
        folder: str,
        key: str = "page_id",
        url: str = "url",
        html: str = "html",
    ) -> None:
        """Write one record per row, ordered by the integer ``key``, to a folder with no existing archive.

        ``folder`` must be accessible to all executors through PyArrow. Null HTML becomes an empty payload, and a
        null or empty URL is written as ``about:blank``. Null ids sort last. Rows with equal ids are ordered by
        digest and URL, and duplicate rows become revisits like any other duplicate payload. Empty input produces an
        empty manifest. Each page is one record regardless of length. No other columns are read, so their names
        cannot collide.
        """
        if _is_committed(pages.sparkSession, folder):
            raise FileExistsError(f"{folder} already holds an archive.")
        capture = struct(
            isnull(key).alias("keyless"),
            col(key).cast("long").alias("page_id"),
            sha2(text_bytes(html), 256).alias("digest"),
            make_valid_utf8(url).alias("url"),
        )
        records = pages.select(
            capture.alias("capture"), text_bytes(html).alias("payload")
        )
        row_id = monotonically_increasing_id().alias("row")
        metadata = materialize(
            records.select(
                "capture", length("payload").cast("long").alias("size"), row_id
            )
        )
        shards = self._shards(metadata)

        # Each duplicate marker sorts just before its record, which avoids shuffling the payloads again for a join.
        marked_df = records.unionByName(
            self._copy_notes(metadata), allowMissingColumns=True
        )
        sharded_df = marked_df.withColumn(
            "shard", shards.number("capture")
        ).repartitionById(shards.count, "shard")
        sorted_df = sharded_df.sortWithinPartitions(
            "shard", "capture", isnull("original")
        )
        uri = as_uri(pages.sparkSession, folder)
        schema = to_arrow_schema(StructType.fromDDL(MANIFEST_SCHEMA))

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, rows in groupby(_rows(batches), itemgetter("shard")):
                for file_index, members in groupby(self._members(rows), itemgetter(0)):
                    entry = _write_file(
                        uri, f"pages-{shard:05d}-{file_index:05d}.warc.gz", members
                    )
                    yield pa.RecordBatch.from_pylist([entry], schema)

        sorted_df.mapInArrow(write_shard, MANIFEST_SCHEMA).write.mode("append").json(
            f"{folder}/manifest"
        )

    def _shards(self, metadata: DataFrame) -> KeyRanges:
        size = col("size") + HEADER_BYTES
        total = metadata.agg(F.sum(size)).first()[0] or 0
        shard_bytes = self.shard_bytes or min(
            max(total // TYPICAL_SHARD_COUNT, MIN_SHARD_BYTES), MAX_SHARD_BYTES
        )
        return KeyRanges.of_even_weight(
            metadata, "capture", size, math.ceil(total / shard_bytes)
        )

    def _copy_notes(self, metadata: DataFrame) -> DataFrame:
        """Return marker rows mapping each ``capture`` with a duplicated payload to the ``original`` that stores it."""
        eligible = metadata.where(col("size") >= self.min_revisit_bytes).select(
            "*", "capture.digest"
        )
        payloads = eligible.groupBy("digest").agg(
            F.min("capture").alias("original"), F.count("*").alias("copies")
        )
        duplicates = salted_join(
            eligible,
            payloads.where("copies > 1"),
            "digest",
            spread_by="row",
            how="inner",
        )
        return duplicates.select("capture", "original").distinct()

    def _members(self, rows: Iterable[dict]) -> Iterator[tuple[int, int | None, bytes]]:
        """Yield the file index, page id and compressed record for each page in a shard."""
        file_index = file_size = 0
        for capture, capture_rows in groupby(
            rows, lambda row: _to_capture(row["capture"])
        ):
            original, occurrence = None, 0
            for row in capture_rows:
                if row["original"]:
                    original = _to_capture(row["original"])
                    continue
                refers_to = (
                    None if original == capture and occurrence == 0 else original
                )
                record = format_record(
                    capture, occurrence, row["payload"], self.date, refers_to
                )
                member = zlib.compress(
                    record, self.compression_level, wbits=16 + zlib.MAX_WBITS
                )
                if file_size and file_size + len(member) > self.file_bytes:
                    file_index, file_size = file_index + 1, 0
                file_size = file_size + len(member)
                occurrence = occurrence + 1
                yield file_index, capture.page_id, member


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            yield from batch.slice(start, ROWS_PER_BATCH).to_pylist()


def _to_capture(fields: dict) -> Capture:
    return Capture(fields["page_id"], fields["digest"], fields["url"])


def _write_file(
    uri: str, name: str, members: Iterable[tuple[int, int | None, bytes]]
) -> dict:
    """Write to a temporary file unique to this attempt, rename it once complete, and return its manifest entry."""
    fs, root = resolve_task_file_system(uri)
    fs.create_dir(root)
    temp_path = f"{root}/.{name}.{uuid.uuid4().hex}.open"
    entry = {"file": name, "records": 0, "bytes": 0}
    digest = hashlib.sha256()
    out = fs.open_output_stream(temp_path, compression=None, buffer_size=BATCH_BYTES)
    try:
        with out:
            for _, page_id, member in members:
                out.write(member)
                digest.update(member)
                entry.setdefault("first_page_id", page_id)
                entry.update(
                    records=entry["records"] + 1,
                    bytes=entry["bytes"] + len(member),
                    last_page_id=page_id,
                )
    except Exception:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, f"{root}/{name}")
    return entry | {"sha256": digest.hexdigest()}


def _is_committed(spark: SparkSession, folder: str) -> bool:
    return bool(find_paths(spark, f"{folder}/manifest/_SUCCESS"))


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file in a committed archive: name, record count, size, SHA-256 and page id range."""
    if not _is_committed(spark, folder):
        raise FileNotFoundError(f"{folder} holds no complete archive.")
    # Deduplicate, because a run interrupted mid-commit leaves entries that the next run writes again.
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{folder}/manifest").distinct()


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Return one row per archive record, with the ``RECORD_SCHEMA`` columns and, optionally, ``payload``.

    A revisit has the length and digest of the full payload, but a null payload. Each file is streamed by one task.
    The job fails on a digest mismatch or if a file's record count differs from the manifest.
    """
    schema_ddl = f"{RECORD_SCHEMA}, payload binary" if payloads else RECORD_SCHEMA
    uri = as_uri(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in _rows(batches):
            for records in _read_file(uri, entry["file"], entry["records"]):
                yield pa.RecordBatch.from_pylist(records, schema)

    manifest = materialize(read_manifest(spark, folder))
    return manifest.repartitionByRange(max(1, manifest.count()), "file").mapInArrow(
        read_files, schema_ddl
    )


def _read_file(uri: str, name: str, expected_count: int) -> Iterator[list[dict]]:
    fs, root = resolve_task_file_system(uri)
    records, size, count = [], 0, 0
    with fs.open_input_stream(f"{root}/{name}", compression="gzip") as stream:
        for count, record in enumerate(
            parse_records(io.BufferedReader(stream, BATCH_BYTES)), 1
        ):
            records.append(record | {"file": name})
            size += HEADER_BYTES + record["payload_bytes"]
            if size >= BATCH_BYTES:
                yield records
                records, size = [], 0
    if count != expected_count:
        raise ValueError(
            f"{name} has {count} records, but the manifest lists {expected_count}."
        )
    yield records
