"""Execution helpers for checkpointing, repartitioning, config overrides and concurrent actions."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Maps (session, config key) to the original value and the active overrides, most recent first.
_ACTIVE_CONF_OVERRIDES: dict[tuple[SparkSession, str], tuple[str | None, list]] = {}
_CONF_LOCK = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablesmith-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint, which survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(df.sparkSession))
    return df.checkpoint()


def materialize_with_metrics(df: DataFrame, *metrics: str) -> tuple:
    """Return the result of :func:`materialize`, followed by the SQL counts or sums observed during the write."""
    observation = Observation()
    names = [f"sum_{index}" for index in range(len(metrics))]
    result_df = materialize(
        df.observe(
            observation, *(expr(sql).alias(name) for sql, name in zip(metrics, names))
        )
    )
    return result_df, *(observation.get.get(name) or 0 for name in names)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small file scan across all cores before expensive per-row work.

    A scan with more partitions than the cluster has cores, or with enough files to keep most cores busy, is
    returned unchanged, so this never shuffles large inputs.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = df.rdd.getNumPartitions()
    has_enough_parallelism = (
        n_partitions > n_cores or min(n_partitions, len(df.inputFiles())) > n_cores // 2
    )
    return df if has_enough_parallelism else df.repartition(n_cores)


def repartition_for_compute(df: DataFrame) -> DataFrame:
    """Repartition aggregated rows across all shuffle partitions before expensive per-row work.

    Adaptive query execution sizes partitions by bytes and would otherwise coalesce these rows into a few tasks.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session config. The last override to exit, across all threads, restores the original."""
    with _CONF_LOCK:
        current = spark.conf.get(name, None)
        spark.conf.set(name, value)
        original, overrides = _ACTIVE_CONF_OVERRIDES.setdefault(
            (spark, name), (current, [])
        )
        overrides.insert(0, value)
    try:
        yield
    finally:
        with _CONF_LOCK:
            overrides.remove(value)
            if not overrides:
                del _ACTIVE_CONF_OVERRIDES[spark, name]
            if (restored := overrides[0] if overrides else original) is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, restored)


def limit_arrow_batch_bytes(
    spark: SparkSession, max_bytes: int
) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python to about ``max_bytes``, for jobs in which a single row may be large."""
    return setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", max_bytes)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]], max_workers: int = 8
) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Convert driver-side rows, such as fitted state or config, to a DataFrame that needs no Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
