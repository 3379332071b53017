"""Versioned output directories, where a new run never overwrites an earlier result.

Each write goes to a new numbered directory, ``<output>/<name>/v00000001`` and so on. Readers use the
latest one that has Spark's ``_SUCCESS`` marker. A rerun therefore supersedes the result, an interrupted
run leaves the last complete version current, and a job can read the state that it is about to
replace. Nothing is ever deleted; expire old versions with the storage system's retention policy.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit

from tablesmith.execution import run_concurrently, setting
from tablesmith.functions import sql

_VERSION_DIGITS = 8
_VERSION_GLOB = "v" + "[0-9]" * _VERSION_DIGITS

# Standard CSV: a header, quotes doubled inside quoted fields, and whitespace preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_FAST_GZIP = {"zlib.compress.level": "BEST_SPEED"}

# A task writes up to this many partitions concurrently before falling back to a sort, which spills on wide rows.
MAX_CONCURRENT_WRITERS = 8


@contextmanager
def _partitioned_writer(
    df: DataFrame, partition_by: Sequence[str]
) -> Iterator[DataFrameWriter]:
    with setting(
        df.sparkSession,
        "spark.sql.maxConcurrentOutputFileWriters",
        MAX_CONCURRENT_WRITERS,
    ):
        yield df.write.partitionBy(*partition_by)


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern on any file system that Spark can read."""
    fs, path = resolve_hadoop_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def as_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI that Spark uses for a location, which may be relative or lack a scheme."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def resolve_task_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a URI from :func:`as_uri`, for use by Python code in a task."""
    # Arrow supports the s3 scheme but not s3a.
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def list_complete_versions(spark: SparkSession, path: str) -> list[str]:
    """Return the directories of an output's complete versions, oldest first."""
    return [
        marker.removesuffix("/_SUCCESS")
        for marker in find_paths(spark, f"{path}/{_VERSION_GLOB}/_SUCCESS")
    ]


def version_number(version: str) -> int:
    """Parse the number from a version directory's name."""
    return int(version[-_VERSION_DIGITS:])


@dataclass(frozen=True)
class OutputFolder:
    """The named, versioned outputs of a job."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def subfolder(self, name: str) -> OutputFolder:
        return OutputFolder(self.spark, self.path(name))

    def version(self, name: str, number: int) -> str:
        return f"{self.path(name)}/v{number:0{_VERSION_DIGITS}d}"

    def versions(self, name: str) -> list[str]:
        return list_complete_versions(self.spark, self.path(name))

    def latest(self, name: str) -> str:
        """Return the directory of the latest complete version."""
        versions = self.versions(name)
        if not versions:
            raise FileNotFoundError(f"No complete '{name}' was found in {self.root}")
        return versions[-1]

    def next_version(self, name: str) -> str:
        """Return the next unused version directory. Numbers of incomplete writes are not reused."""
        existing_versions = find_paths(self.spark, f"{self.path(name)}/{_VERSION_GLOB}")
        return self.version(
            name, max(map(version_number, existing_versions), default=0) + 1
        )

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.latest(name))

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write Parquet and return the stored rows, so that downstream steps do not recompute them."""
        version = self.next_version(name)
        with _partitioned_writer(df, partition_by) as writer:
            writer.parquet(version)
        stored = self.spark.read.schema(df.schema).parquet(version)
        if not partition_by:
            return stored
        if not find_paths(self.spark, f"{version}/*=*"):
            # An empty DataFrame produces no partitions, so no file records the schema.
            return self.write_table(name, df.filter(lit(False)))
        return sql.select(stored, {}, keep=df.columns)

    def write_tables(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write several independent tables concurrently with :meth:`write_table`."""
        stored = run_concurrently(
            self.spark, [partial(self.write_table, *item) for item in tables.items()]
        )
        return dict(zip(tables, stored))

    def write_with(self, name: str, write_fn: Callable[[str], object]) -> str:
        """Call ``write_fn`` with a new version directory, then mark the version complete."""
        version = self.next_version(name)
        write_fn(version)
        fs, marker = resolve_hadoop_path(self.spark, f"{version}/_SUCCESS")
        fs.create(marker).close()
        return version

    def write_bundle(self, name: str, tables: Mapping[str, DataFrame]) -> None:
        """Write interdependent tables as one version, marked complete only after all writes succeed."""

        def write_all(version: str) -> None:
            writers = {
                f"{version}/{table_name}": df.hint("rebalance").write
                for table_name, df in tables.items()
            }
            run_concurrently(
                self.spark,
                [partial(writer.parquet, path) for path, writer in writers.items()],
            )

        self.write_with(name, write_all)

    def write_csv(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        compression: str | None = None,
    ) -> None:
        """Write CSV with a header, optionally compressed with a Spark codec such as 'gzip'."""
        with _partitioned_writer(df, partition_by) as writer:
            writer.options(**CSV_OPTIONS, **_FAST_GZIP).csv(
                self.next_version(name), compression=compression
            )

    def write_json(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write JSON Lines, including null fields."""
        with _partitioned_writer(df, partition_by) as writer:
            writer.json(self.next_version(name), ignoreNullFields=False)
