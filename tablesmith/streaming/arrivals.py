"""Streaming ingestion from landing locations that accounts for every file.

Spark's file source skips files that are empty or whose names start with ``_`` or ``.``. Instead, the executors list
the folder, as in a batch job, and new files are appended to a *journal* of Parquet files (pages). The stream reads one
page per batch and tracks offsets in its checkpoint. A file is reprocessed if its size or modification time changes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    lower,
    make_valid_utf8,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from tablesmith.execution import materialize_with_metrics, repartition_for_compute
from tablesmith.operators.joins import lookup_join
from tablesmith.operators.tables import union_with_tag
from tablesmith.sources import landed
from tablesmith.sources.outputs import (
    OutputFolder,
    as_uri,
    find_paths,
    resolve_task_file_system,
)
from tablesmith.streaming.tables import run_available_now, append_batch_to_log

SKIPPED = "passed_over"
MAX_FILE_BYTES = 2**31 - 2**20

_JOURNAL_SCHEMA = "file_path string, saved_at timestamp, n_bytes long"
_HIDDEN_PATH_PATTERN = r"(\A|/)(\.|_(?![^/]*=))"


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a stream reader that accepts files of any age; by default Spark skips those older than a week."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def journal_new_files(
    spark: SparkSession, landing: str, journal: str, files_per_page: int
) -> None:
    """Append newly landed files to the journal. Pages are written atomically, so an interrupted run can resume."""
    files = landed.list_files(spark, as_uri(spark, landing))
    if find_paths(spark, journal):
        files = files.join(
            spark.read.schema(_JOURNAL_SCHEMA).parquet(journal),
            files.columns,
            "left_anti",
        )
    new_files, n_new = materialize_with_metrics(files, "count(*)")
    if n_new or not find_paths(spark, journal):
        pages = new_files.repartitionByRange(
            max(math.ceil(n_new / files_per_page), 1), "saved_at", "file_path"
        )
        pages.write.option("maxRecordsPerFile", files_per_page).parquet(
            journal, "append"
        )


def _with_bodies(entries: DataFrame, uri: str) -> DataFrame:
    @arrow_udf("binary")
    def read_files(paths: pa.Array) -> pa.Array:
        file_system, root = resolve_task_file_system(uri)

        def read_file(path: str) -> bytes | None:
            try:
                return file_system.open_input_stream(f"{root}/{path}", None).read()
            except FileNotFoundError:
                return None

        return pa.array(
            [path and read_file(path) for path in paths.to_pylist()], pa.binary()
        )

    # A file can be deleted at any time, so ``body`` and ``problem`` must come from a single read.
    content = read_files.asNondeterministic()(
        expr("if(problem IS NULL AND NOT is_large, file_path, null)")
    )
    files = repartition_for_compute(entries).withColumn(
        "body", make_valid_utf8(content.cast("string"))
    )
    return files.withColumn(
        "problem",
        coalesce("problem", when(isnull("body"), "removed before it was read")),
    )


def _read_folder_stream(
    spark: SparkSession, landing: str, journal: str, with_bodies: bool, in_parts: str
) -> DataFrame:
    is_large = (
        lit(bool(in_parts))
        & (col("n_bytes") > landed.ROW_BYTES)
        & lower("file_path").endswith(in_parts)
    )
    is_large &= ~col("file_path").rlike(_HIDDEN_PATH_PATTERN)
    is_too_large = lit(with_bodies) & ~is_large & (col("n_bytes") > MAX_FILE_BYTES)
    skip_reason = when(landed.is_checksum_file(), "checksum of another file").when(
        is_too_large, "too large for one row"
    )
    entries = (
        create_file_stream_reader(spark, 1).schema(_JOURNAL_SCHEMA).parquet(journal)
    )
    entries = entries.withColumns(
        {"file_id": xxhash64("file_path"), "is_large": is_large, "problem": skip_reason}
    )
    return _with_bodies(entries, as_uri(spark, landing)) if with_bodies else entries


def _with_uris(files: DataFrame, landings: Mapping[str, str], ending: str) -> DataFrame:
    """Add a ``uri`` to large files that still exist and clear their ``problem``, since they need no body."""
    large_by_source = {
        source: landed.find_large_files(files.sparkSession, landing, ending)
        for source, landing in landings.items()
    }
    uris_by_source = {
        source: df.select("file_path", "uri")
        for source, df in large_by_source.items()
        if df is not None
    }
    if not uris_by_source:
        return files
    joined = lookup_join(
        files,
        union_with_tag(uris_by_source).withColumn("is_large", lit(True)),
        ["source", "file_path", "is_large"],
    )
    return joined.withColumn("problem", expr("if(uri IS NULL, problem, null)"))


def process_new_files(
    folder: OutputFolder,
    landings: Mapping[str, str],
    process_batch: Callable[[DataFrame, int], None],
    files_per_batch: int,
    unopened: Collection[str] = (),
    in_parts: str = "",
) -> None:
    """Call ``process_batch`` with each batch of new files, tagged by ``source``, and its batch ID, then stop.

    Sources in ``unopened`` need no file bodies, and a folder's large files with the suffix ``in_parts`` get a
    ``uri`` instead of a body. A folder's unprocessable files are logged to ``passed_over`` with their ``problem``.
    """
    spark, streams = folder.spark, {}
    for source, landing in landings.items():
        if landed.is_table(landing):
            streams[source] = landed.read_landed_table(
                create_file_stream_reader(spark, files_per_batch), landing, "string"
            )
        else:
            journal = folder.path(f"journal/{source}")
            journal_new_files(spark, landing, journal, files_per_batch)
            streams[source] = _read_folder_stream(
                spark, landing, journal, source not in unopened, in_parts
            )

    def process_valid_files(files: DataFrame, batch_id: int) -> None:
        if "problem" in files.columns:
            files, n_skipped, n_large = materialize_with_metrics(
                files, "count(problem)", "count_if(is_large)"
            )
            files = (_with_uris(files, landings, in_parts) if n_large else files).drop(
                "is_large"
            )
            if n_skipped or not batch_id:
                append_batch_to_log(
                    folder,
                    SKIPPED,
                    batch_id,
                    files.filter("problem IS NOT NULL").drop("body", "uri"),
                )
            files = files.filter("problem IS NULL").drop("problem")
        process_batch(files, batch_id)

    run_available_now(
        union_with_tag(streams).writeStream.foreachBatch(process_valid_files), folder
    )
