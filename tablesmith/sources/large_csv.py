"""Parallel reads and writes of single CSV files of any size.

Spark divides a text file into *splits* at line breaks, but a quoted line break does not end a record, and a split
cannot tell whether it starts inside quotes. Each split is therefore first summarized for both start states. A prefix
scan over the summaries gives every split its actual start state and first record number. Tasks then assemble records
from their own lines, and only the few records that cross a boundary are shuffled.
"""

from __future__ import annotations

import shutil
from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tablesmith.execution import (
    materialize,
    new_scratch_dir,
    setting,
    repartition_for_compute,
    create_local_df,
)
from tablesmith.functions import sql
from tablesmith.operators.batches import as_lists
from tablesmith.sources import csv_dialect
from tablesmith.sources.outputs import resolve_hadoop_path

_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
_SUMMARY_SCHEMA = (
    "file_path string, start long, ends_inside array<boolean>, n_records array<long>"
)
_FRAGMENT_SCHEMA = "file_path string, record_no long, start long, chunk int, is_whole boolean, record string"

Split = tuple[str, int]


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Split, Iterator[pa.RecordBatch]]]:
    """Group lines by split. Relies on a task reading its splits sequentially and each split's lines in order."""

    def iter_chunks() -> Iterator[tuple[Split, pa.RecordBatch]]:
        for batch in batches:
            run_ends = (
                pc.run_end_encode(batch[name]).run_ends.to_numpy()
                for name in ("file_path", "start")
            )
            for first, end in pairwise([0, *np.union1d(*run_ends).tolist()]):
                yield (
                    batch["file_path"][first].as_py(),
                    batch["start"][first].as_py(),
                ), batch[first:end]

    return (
        (split, map(itemgetter(1), group))
        for split, group in groupby(iter_chunks(), itemgetter(0))
    )


def _scan(lines: pa.RecordBatch, starts_inside: bool) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the lines that start a record and the lines that end inside quotes.

    A line whose end state is independent of its start state resets the quote state. Others preserve or toggle it.
    """
    opens_quote, stays_quoted, is_blank = (
        lines[name].to_numpy(zero_copy_only=False)
        for name in ("opens", "stays", "is_blank")
    )
    is_reset = np.append(True, opens_quote == stays_quoted)
    n_toggles = np.cumsum(np.append(False, opens_quote & ~stays_quoted))
    last_reset = np.maximum.accumulate(np.arange(len(is_reset)) * is_reset)
    in_quotes = np.append(starts_inside, opens_quote)[last_reset] ^ (
        (n_toggles - n_toggles[last_reset]) % 2 == 1
    )
    return ~in_quotes[:-1] & ~is_blank, in_quotes[1:]


def _summarize_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (file_path, start), chunks in _group_by_split(batches):
        states, counts = [False, True], [0, 0]
        for lines in chunks:
            for start_state in (0, 1):
                starts_record, ends_inside = _scan(lines, states[start_state])
                states[start_state], counts[start_state] = bool(
                    ends_inside[-1]
                ), counts[start_state] + int(starts_record.sum())
        summary = {
            "file_path": file_path,
            "start": start,
            "ends_inside": states,
            "n_records": counts,
        }
        yield pa.RecordBatch.from_pylist([summary])


def _compute_split_start_states(lines: DataFrame) -> dict[Split, tuple[bool, int]]:
    """Return the initial quote state and preceding record count for each split of a multi-split file.

    Collects one row per split to the driver, where Spark already holds one entry per split to plan the scan.
    """
    summaries = (
        lines.filter("is_divided")
        .drop("line")
        .mapInArrow(_summarize_splits, _SUMMARY_SCHEMA)
    )
    start_states = {}
    for _, splits in groupby(sorted(summaries.collect()), itemgetter(0)):
        in_quotes, record_offset = False, 0
        for file_path, start, ends_inside, n_records in splits:
            start_states[file_path, start] = in_quotes, record_offset
            in_quotes, record_offset = (
                ends_inside[in_quotes],
                record_offset + n_records[in_quotes],
            )
    return start_states


def _build_record_fragments(
    start_states: dict[Split, tuple[bool, int]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate lines into one fragment per record and chunk."""
    for split, chunks in _group_by_split(batches):
        in_quotes, record_offset = start_states[split] if split[1] else (False, 0)
        for chunk_index, lines in enumerate(chunks):
            starts_record, ends_inside = _scan(lines, in_quotes)
            line_indices = np.flatnonzero(
                starts_record | np.append(in_quotes, ends_inside[:-1])
            )
            record_nos, offsets, sizes = np.unique(
                record_offset + starts_record.cumsum()[line_indices] - 1,
                return_index=True,
                return_counts=True,
            )
            yield pa.record_batch(
                {
                    "file_path": lines["file_path"].take(offsets),
                    "record_no": record_nos,
                    "start": lines["start"].take(offsets),
                    "chunk": np.full(len(offsets), chunk_index, np.int32),
                    "is_whole": starts_record[line_indices[offsets]]
                    & ~ends_inside[line_indices[offsets + sizes - 1]],
                    "record": pc.binary_join(
                        as_lists(lines["line"].take(line_indices), sizes), "\n"
                    ),
                }
            )
            in_quotes = bool(ends_inside[-1])
            record_offset = record_offset + int(starts_record.sum())


def read_records(
    spark: SparkSession, path: str, file_filter: Column | None = None
) -> DataFrame:
    """Read each raw ``record`` from the files at ``path``, with its ``file_path`` and ``record_no``.

    The header is record 0. Each row holds at most one record, and the result is independent of split boundaries.
    ``file_filter`` is a predicate on Spark's ``_metadata`` that selects files from ``path`` recursively.
    """
    scan = spark.read.text(
        path, lineSep="\n", recursiveFileLookup=file_filter is not None
    )
    lines = (scan if file_filter is None else scan.filter(file_filter)).selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS start",
        "_metadata.file_block_length < _metadata.file_size AS is_divided",
        f"{csv_dialect.ends_inside_quotes('value', starts_inside=False)} AS opens",
        f"{csv_dialect.ends_inside_quotes('value', starts_inside=True)} AS stays",
        r"value IN ('', '\r') AS is_blank",
        "make_valid_utf8(value) AS line",
    )
    # Both scans must produce the same splits, even if the number of executors changes between them.
    with setting(
        spark,
        _MIN_PARTITIONS_CONF,
        spark.conf.get(_MIN_PARTITIONS_CONF, None)
        or spark.sparkContext.defaultParallelism,
    ):
        start_states = _compute_split_start_states(lines)
        fragments = materialize(
            lines.mapInArrow(
                lambda batches: _build_record_fragments(start_states, batches),
                _FRAGMENT_SCHEMA,
            )
        )
    merged_record = expr(
        r"array_join(sort_array(collect_list(struct(start, chunk, record))).record, '\n')"
    )
    reassembled = (
        fragments.filter("NOT is_whole")
        .groupBy("file_path", "record_no")
        .agg(merged_record.alias("record"))
    )
    records = (
        fragments.filter("is_whole")
        .select(*reassembled.columns)
        .union(materialize(reassembled))
    )
    return sql.assign(records, {"record": csv_dialect.strip_carriage_return("record")})


def _write_parts_at_offsets(
    spark: SparkSession, header: bytes, parts: Sequence[tuple[str, int]], target: str
) -> None:
    """Copy part files in parallel to their offsets in a target on a mounted file system. Tasks are idempotent."""

    def copy_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                with open(part["path"], "rb") as source, open(target, "r+b") as out:
                    out.seek(part["offset"])
                    shutil.copyfileobj(source, out)
            yield batch

    with open(target, "xb") as new_file:
        new_file.write(header)
    offsets = accumulate((size for _, size in parts), initial=len(header))
    part_offsets = create_local_df(
        spark, zip((path for path, _ in parts), offsets), "path string, offset long"
    )
    repartition_for_compute(part_offsets).mapInArrow(
        copy_parts, part_offsets.schema
    ).write.format("noop").mode("append").save()


def write_single_csv(df: DataFrame, order_by: Sequence[str], path: str) -> None:
    """Write the sorted rows to a single new CSV file with a header.

    Tasks sort and format the rows into part files. If the file system does not support writing at an offset, the
    parts are concatenated through a single stream.
    """
    spark = df.sparkSession
    parts_dir = new_scratch_dir(df.sparkSession, "csv-parts")

    def format_line(fields: Iterator[tuple[str, str]]) -> str:
        return f"concat_ws(',', {', '.join(csv_dialect.format_field(*field) for field in fields)})"

    lines = sql.select(
        df,
        {"_line": format_line((sql.quote(name), dtype) for name, dtype in df.dtypes)},
        keep=order_by,
    )
    materialize(lines).orderBy(*order_by).select("_line").write.text(parts_dir)
    header_line = (
        spark.range(1)
        .selectExpr(format_line((sql.literal(name), "string") for name in df.columns))
        .first()[0]
    )
    scratch_fs, pattern = resolve_hadoop_path(spark, f"{parts_dir}/part-*")
    parts_by_name = {
        part.getPath().getName(): part for part in scratch_fs.globStatus(pattern)
    }
    parts = [
        parts_by_name[name]
        for name in sorted(parts_by_name, key=lambda name: (len(name), name))
    ]
    header = f"{header_line}\n".encode()

    target_fs, target = resolve_hadoop_path(spark, path)
    target_fs.mkdirs(target.getParent())
    if target_fs.getScheme() == scratch_fs.getScheme() == "file":
        part_sizes = [
            (part.getPath().toUri().getPath(), part.getLen()) for part in parts
        ]
        return _write_parts_at_offsets(
            spark, header, part_sizes, target_fs.makeQualified(target).toUri().getPath()
        )
    out = target_fs.create(target, False)
    out.write(header)
    for source in (scratch_fs.open(part.getPath()) for part in parts):
        source.transferTo(out)
        source.close()
    out.close()
