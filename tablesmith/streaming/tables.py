"""Durable streaming sinks that tolerate redelivered and partially written batches."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tablesmith.execution import setting
from tablesmith.operators.joins import lookup_join
from tablesmith.sources.outputs import (
    OutputFolder,
    list_complete_versions,
    find_paths,
    version_number,
)

ROWS_PER_BUCKET = 100_000

STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class _Snapshot(NamedTuple):
    """Delta versions ``first`` through ``last``, merged and hash-partitioned into ``buckets`` (a power of two)."""

    last: int
    first: int
    buckets: int
    path: str

    @classmethod
    def at(cls, path: str) -> _Snapshot:
        first_version, n_buckets = re.search(
            r"/from-([0-9]+)-in-([0-9]+)/v[0-9]+\Z", path
        ).groups()
        return cls(version_number(path), int(first_version), int(n_buckets), path)


def _compute_bucket_count(n_rows: int) -> int:
    return 1 << (max(math.ceil(n_rows / ROWS_PER_BUCKET), 1) - 1).bit_length()


@dataclass(frozen=True)
class UpsertTable:
    """A keyed table whose upsert cost scales with the batch size rather than the table size.

    ``merge`` reduces rows to one per key with min/max aggregates, so upserts are idempotent and order-independent.
    Each batch is stored as a delta. Once the deltas exceed ``compact_every`` versions or one bucket's worth of rows,
    they are compacted into a snapshot partitioned by a hash of ``keys``. Compaction only merges in earlier snapshots
    that are no larger, so each row is rewritten a logarithmic number of times.
    """

    folder: OutputFolder
    keys: Sequence[str]
    merge: Callable[[DataFrame], DataFrame]
    compact_every: int = 16

    def exists(self) -> bool:
        return bool(self.folder.versions("changes"))

    def upsert(self, df: DataFrame) -> int:
        """Write a batch as a delta and return its version number."""
        self.folder.write_table("changes", self.merge(df))
        snapshots, deltas = self._parts()
        n_rows = self._rows_of(deltas).count()
        if len(deltas) > self.compact_every or n_rows > ROWS_PER_BUCKET:
            self._compact(snapshots, deltas, n_rows)
        return version_number(deltas[-1])

    def read(self) -> DataFrame:
        return self.merge(self._stored())

    def stored_for(self, keys: DataFrame) -> DataFrame:
        """Return a superset of the stored rows for ``keys``, pruning buckets that cannot contain them."""
        max_buckets = max(
            (snapshot.buckets for snapshot in self._parts()[0]), default=1
        )
        bucket_rows = (
            keys.select(self._bucket(max_buckets)).distinct().collect()
            if max_buckets > 1
            else []
        )
        return self._stored([bucket_id for (bucket_id,) in bucket_rows])

    def changed_after(self, version: int) -> DataFrame:
        """Return the current rows for the keys upserted after ``version``."""
        newer_deltas = [
            path
            for path in self.folder.versions("changes")
            if version_number(path) > version
        ]
        changed_keys = self._rows_of(newer_deltas).select(*self.keys).distinct()
        return self.merge(
            lookup_join(
                self.stored_for(changed_keys), changed_keys, self.keys, "left_semi"
            )
        )

    def _parts(self) -> tuple[list[_Snapshot], list[str]]:
        """Return the snapshots that have not been superseded, oldest first, and the uncompacted delta paths."""
        active = []
        for snapshot in sorted(map(_Snapshot.at, self.folder.versions("snapshots/*"))):
            active = [
                earlier for earlier in active if earlier.last < snapshot.first
            ] + [snapshot]
        last_compacted = active[-1].last if active else 0
        return active, [
            path
            for path in self.folder.versions("changes")
            if version_number(path) > last_compacted
        ]

    def _stored(self, bucket_ids: Collection[int] | None = None) -> DataFrame:
        snapshots, deltas = self._parts()
        return self._rows_of(
            [
                *(
                    path
                    for snapshot in snapshots
                    for path in self._folders(snapshot, bucket_ids)
                ),
                *deltas,
            ]
        )

    def _folders(
        self, snapshot: _Snapshot, bucket_ids: Collection[int] | None = None
    ) -> list[str]:
        """Return the snapshot's paths for ``bucket_ids``. IDs from a larger bucket count are mapped by modulo."""
        if snapshot.buckets == 1:
            return [snapshot.path]
        bucket_paths = {
            int(path.rpartition("=")[2]): path
            for path in find_paths(self.folder.spark, f"{snapshot.path}/*=*")
        }
        selected_ids = (
            bucket_paths.keys()
            if bucket_ids is None
            else bucket_paths.keys()
            & {bucket_id % snapshot.buckets for bucket_id in bucket_ids}
        )
        return [bucket_paths[bucket_id] for bucket_id in selected_ids]

    def _rows_of(self, paths: Sequence[str]) -> DataFrame:
        return self.folder.spark.read.schema(self._schema).parquet(*paths)

    @cached_property
    def _schema(self) -> StructType:
        return self.folder.read_table("changes").schema

    def _bucket(self, n_buckets: int) -> Column:
        return (
            pmod(xxhash64(*self.keys), lit(n_buckets)).cast("int").alias("key_bucket")
        )

    def _compact(
        self, snapshots: list[_Snapshot], deltas: list[str], n_rows: int
    ) -> None:
        first_version = version_number(deltas[0])
        paths = list(deltas)
        while snapshots and snapshots[-1].buckets <= _compute_bucket_count(n_rows):
            first_version = snapshots[-1].first
            snapshot_paths = self._folders(snapshots.pop())
            n_rows += self._rows_of(snapshot_paths).count()
            paths += snapshot_paths
        merged = self.merge(self._rows_of(paths))
        n_buckets = _compute_bucket_count(n_rows)
        bucketed = merged.select("*", self._bucket(n_buckets)).repartitionById(
            n_buckets, "key_bucket"
        )
        writer = (
            bucketed.write.partitionBy("key_bucket")
            if n_buckets > 1
            else merged.coalesce(1).write
        )
        writer.parquet(
            self.folder.version(
                f"snapshots/from-{first_version}-in-{n_buckets}",
                version_number(deltas[-1]),
            )
        )


def append_batch_to_log(
    folder: OutputFolder, name: str, batch_id: int, df: DataFrame
) -> None:
    """Append a batch to a log, unless an earlier attempt already wrote that batch."""
    batch_table = f"{name}/batch-{batch_id}"
    if not folder.versions(batch_table):
        folder.write_table(batch_table, df)


def read_log(folder: OutputFolder, name: str) -> DataFrame:
    """Read all batches of a log."""
    return folder.spark.read.parquet(
        *list_complete_versions(folder.spark, folder.path(f"{name}/batch-*"))
    )


def run_available_now(writer: DataStreamWriter, folder: OutputFolder) -> None:
    """Process all input not yet recorded in the folder's ``checkpoint``, then stop.

    State is stored in RocksDB, so it can exceed executor heap memory. A streaming query copies the session config
    on start, after which the session's original config is restored.
    """
    with setting(folder.spark, STATE_STORE_PROVIDER_CONF, ROCKSDB_PROVIDER):
        query = (
            writer.option("checkpointLocation", folder.path("checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
