"""Approximate nearest neighbour search by inner product, merging results from one HNSW graph per shard.

Vectors are clustered by direction into *cells*, about one per full shard of rows. A query probes its nearest cells,
with the probe count calibrated on sample queries. Within a cell, rows are hash-partitioned into shards by key, so
shards stay balanced even when vectors are clustered or duplicated.

Both indexed rows and queries are skipped if the key is null or the vector is null, empty, all zeros, or contains a
null or non-finite value. Rows are deduplicated by key, keeping the smallest vector. Only vectors of the same
dimension are compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    desc,
    explode,
    explode_outer,
    expr,
    first,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tablesmith.execution import materialize, materialize_with_metrics
from tablesmith.llm.hnsw import NO_NODE, NODES_PER_BATCH, HnswGraph
from tablesmith.llm.routing import Router
from tablesmith.operators.batches import as_lists, as_matrix
from tablesmith.operators.joins import lookup_join
from tablesmith.operators.ranking import top_per_group

MIN_SHARDS = 4
QUERIES_PER_BLOCK = 16_384

# Limits the rows per shard or query block for high-dimensional vectors, to keep each within 32 MB.
VECTOR_ELEMENTS_PER_PART = 1 << 22
MAX_TASKS = 100_000

# Use one cell per full shard, subject to these limits on the centroid count and training sample size.
MAX_CELLS = 4096
SAMPLES_PER_CELL = 256
MAX_SAMPLE_ELEMENTS = 1 << 25

_CELL_KEYS = ["dimension", "cell"]


def _select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Return the valid rows, deduplicated by key, as ``id``, ``vector`` and ``dimension``."""
    vectors_df = df.select(
        col(key).cast("long").alias("id"),
        col(vector).cast("array<double>").alias("vector"),
    )
    finite_df = vectors_df.filter(
        "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf'))"
    )
    valid_df = finite_df.filter("exists(vector, x -> x != 0)")
    deduplicated_df = materialize(
        valid_df.groupBy("id").agg(F.min("vector").alias("vector"))
    )
    return deduplicated_df.withColumn("dimension", size("vector"))


def _parts_needed(rows_per_partition: int) -> Column:
    return ceil(
        F.count("*")
        * greatest(
            lit(1 / rows_per_partition), col("dimension") / VECTOR_ELEMENTS_PER_PART
        )
    )


def _fit_routers(vectors_df: DataFrame, shard_rows: int) -> dict[int, Router]:
    """Fit one router per dimension on a hash-based sample of at most ``MAX_SAMPLE_ELEMENTS`` vector elements."""
    routers = {}
    sizes = vectors_df.groupBy("dimension").agg(
        F.count("*"), _parts_needed(shard_rows).alias("shards")
    )
    for dimension, n_rows, n_shards in sizes.collect():
        n_cells = min(
            n_shards,
            MAX_CELLS,
            max(MAX_SAMPLE_ELEMENTS // (dimension * SAMPLES_PER_CELL), 1),
        )
        is_sampled = (
            xxhash64(lit("router"), "id")
            % math.ceil(n_rows / (n_cells * SAMPLES_PER_CELL))
            == 0
        )
        sample = vectors_df.filter(
            (col("dimension") == dimension) & is_sampled
        ).toArrow()
        routers[dimension] = Router.fit(as_matrix(sample["vector"], dimension), n_cells)
    return routers


def _assign_partitions(
    vectors_df: DataFrame,
    routes: dict[int, Callable],
    rows_per_partition: int,
    min_partitions: int,
) -> DataFrame:
    """Emit each row once per routed ``cell``, with its hash partition ``part`` out of that cell's ``parts``.

    Each dimension gets at least ``min_partitions`` partitions, split across its cells in proportion to row count.
    """

    @arrow_udf("array<int>")
    def route_to_cells(vectors: pa.Array) -> pa.Array:
        assignments = [[0]] * len(vectors)
        dimensions = pc.list_value_length(vectors).to_numpy()
        for dimension in routes.keys() & set(dimensions.tolist()):
            row_indices = np.flatnonzero(dimensions == dimension)
            for i, cell_ids in zip(
                row_indices,
                routes[dimension](as_matrix(vectors.take(row_indices), dimension)),
            ):
                assignments[i] = cell_ids
        return pa.array(assignments, pa.list_(pa.int32()))

    routed_df = vectors_df.withColumn("cell", explode_outer(route_to_cells("vector")))
    sizes = routed_df.groupBy(_CELL_KEYS).agg(
        F.count("*").alias("size"), _parts_needed(rows_per_partition).alias("needed")
    )
    min_partitions_sql = (
        f"ceil({min_partitions} * size / sum(size) OVER (PARTITION BY dimension))"
    )
    partition_counts_df = sizes.selectExpr(
        *_CELL_KEYS, f"int(greatest(needed, {min_partitions_sql})) AS parts"
    )
    return lookup_join(routed_df, partition_counts_df, _CELL_KEYS).withColumn(
        "part", pmod(xxhash64("id"), "parts").cast("int")
    )


def _select_probe_cells(
    router: Router, numbers: np.ndarray, sizes: np.ndarray, k: int, queries: np.ndarray
) -> list[np.ndarray]:
    """Return each query's nearest cell ids, adding cells as needed to cover ``k`` rows besides the query itself."""
    ranked_cells = router.cells(queries, max(router.probes, k + 1))
    probe_counts = np.maximum(
        (sizes[ranked_cells].cumsum(axis=1) <= k).sum(axis=1) + 1, router.probes
    )
    return [numbers[cells[:count]] for cells, count in zip(ranked_cells, probe_counts)]


@dataclass(frozen=True)
class HnswIndex:
    """A sharded HNSW index. ``shards`` is a plain DataFrame with one row per shard and can be saved and reloaded.

    Each row stores flat arrays of the distinct ``vectors``, the graph's ``links``, each vector's row ``ids`` in
    ascending order, and each vector's row count in ``copies``. This indexes every row without adding duplicate nodes
    to the graph. A shard also stores its cell's centroid (``centre``) and the cells to probe per query (``probes``).
    """

    shards: DataFrame

    @classmethod
    def build(
        cls,
        df: DataFrame,
        key: str = "vec_id",
        vector: str = "embedding",
        shard_rows: int = 16_384,
        degree: int = 16,
        beam: int = 96,
    ) -> HnswIndex:
        """Build and checkpoint the graphs deterministically from the rows. Empty input produces an empty index."""

        def build_shard(rows: pa.Table) -> pa.Table:
            ids = rows["id"].to_numpy()
            vectors = as_matrix(rows["vector"], rows["dimension"][0].as_py())
            unique_vectors, inverse, counts = np.unique(
                vectors, axis=0, return_inverse=True, return_counts=True
            )
            order = np.random.default_rng(0).permutation(len(unique_vectors))
            arrays = {
                "vectors": unique_vectors[order].ravel(),
                "links": HnswGraph(unique_vectors[order], degree, beam).links,
                "ids": ids[np.lexsort((ids, np.argsort(order)[inverse.ravel()]))],
                "copies": counts[order],
            }
            router = routers[vectors.shape[1]]
            arrays["centre"] = router.centres[rows["cell"][0].as_py()]
            metadata = {
                name: rows[name][:1]
                for name in (*_CELL_KEYS, "shard", "shards", "degree")
            }
            metadata["probes"] = pa.array([router.probes], pa.int32())
            return pa.table(
                metadata
                | {
                    name: as_lists(values, [len(values)])
                    for name, values in arrays.items()
                }
            )

        valid_df = _select_valid_vectors(df, key, vector)
        routers = _fit_routers(valid_df, shard_rows)
        nearest_cell_routes = {
            dimension: partial(router.cells, count=1)
            for dimension, router in routers.items()
        }
        assigned_df = _assign_partitions(
            valid_df, nearest_cell_routes, shard_rows, MIN_SHARDS
        ).withColumn("degree", lit(degree))
        n_cells = max((len(router.centres) for router in routers.values()), default=1)
        n_tasks = min(
            n_cells * (assigned_df.agg(F.max("parts")).first()[0] or 1), MAX_TASKS
        )
        assigned_df = assigned_df.withColumn(
            "task", expr(f"int((bigint(part) * {n_cells} + cell) % {n_tasks})")
        )
        sharded_df = assigned_df.withColumnsRenamed(
            {"part": "shard", "parts": "shards"}
        ).repartitionById(n_tasks, "task")
        schema = (
            "dimension int, cell int, shard int, shards int, degree int, probes int, "
            "vectors array<double>, links array<int>, ids array<long>, copies array<long>, centre array<double>"
        )
        return cls(
            materialize(
                sharded_df.groupBy("task", *_CELL_KEYS, "shard").applyInArrow(
                    build_shard, schema
                )
            )
        )

    def routes(
        self, k: int, exhaustive: bool = False
    ) -> dict[int, Callable[[np.ndarray], list[np.ndarray]]]:
        """Return a routing function per dimension that maps a query matrix to the cells each query should probe."""
        aggregations = (
            first("centre").alias("centre"),
            F.sum(size("ids")).alias("size"),
        )
        all_cells = (
            self.shards.filter("probes > 0")
            .groupBy(*_CELL_KEYS, "probes")
            .agg(*aggregations)
            .orderBy(_CELL_KEYS)
            .toArrow()
        )
        routes = {}
        for dimension in all_cells["dimension"].unique().to_pylist():
            cells = all_cells.filter(pc.field("dimension") == dimension)
            router = Router(
                as_matrix(cells["centre"], dimension),
                len(cells) if exhaustive else cells["probes"][0].as_py(),
            )
            routes[dimension] = partial(
                _select_probe_cells,
                router,
                cells["cell"].to_numpy(),
                cells["size"].to_numpy(),
                k,
            )
        return routes

    def search(
        self,
        queries: DataFrame,
        k: int,
        key: str = "vec_id",
        vector: str = "embedding",
        beam: int = 192,
    ) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

        The row with the same key as the query is excluded. Scores are double-precision inner products of the original
        vectors, and ties are broken by ascending id. A wider ``beam`` improves recall but is slower.
        """

        def make_graph_searcher(shard: _Shard) -> Callable[[np.ndarray], np.ndarray]:
            graph = HnswGraph(shard.vectors, shard.degree, beam, shard.links)
            return lambda block: graph.search(block, max(beam, k + 1))

        return self._merged(
            _select_valid_vectors(queries, key, vector),
            self.routes(k),
            k,
            make_graph_searcher,
        )

    def scan(
        self, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding"
    ) -> DataFrame:
        """Return the exact results that :meth:`search` approximates, using a brute-force scan of every shard."""

        def make_exact_searcher(shard: _Shard) -> Callable[[np.ndarray], np.ndarray]:
            return lambda block: np.tile(
                np.arange(len(shard.vectors), dtype=np.int32), (len(block), 1)
            )

        return self._merged(
            _select_valid_vectors(queries, key, vector),
            self.routes(k, exhaustive=True),
            k,
            make_exact_searcher,
        )

    def _merged(
        self,
        queries: DataFrame,
        routes: dict[int, Callable],
        k: int,
        make_searcher: Callable,
    ) -> DataFrame:
        routed_df = _assign_partitions(
            queries, routes, QUERIES_PER_BLOCK, 1
        ).withColumnRenamed("part", "block")
        block_counts_df = routed_df.select(*_CELL_KEYS, "parts").distinct()
        shard_counts_df = self.shards.select(*_CELL_KEYS, "shards").distinct()
        grid_df = block_counts_df.join(shard_counts_df, _CELL_KEYS).toDF(
            *_CELL_KEYS, "parts", "shards"
        )
        grid_df, n_cells, n_pairs = materialize_with_metrics(
            grid_df, "count(*)", "sum(bigint(parts) * shards)"
        )
        n_tasks = min(max(n_pairs, 1), MAX_TASKS)
        task_id = expr(
            f"int(((bigint(block) * shards + shard) * {n_cells} + cell) % {n_tasks})"
        )

        def replicate_and_group(
            df: DataFrame, count_col: str, other_id_col: str, other_count_col: str
        ) -> GroupedData:
            replicated_df = lookup_join(
                df, grid_df.drop(count_col), _CELL_KEYS, "inner"
            )
            replicated_df = replicated_df.withColumn(
                other_id_col, explode(sequence(lit(0), col(other_count_col) - 1))
            )
            partitioned_df = (
                replicated_df.withColumn("task", task_id)
                .drop(count_col, other_count_col)
                .repartitionById(n_tasks, "task")
            )
            return partitioned_df.groupBy("task", *_CELL_KEYS, "shard", "block")

        def search_shard(shard_row: pa.Table, block: pa.Table) -> pa.Table:
            schema = pa.schema(
                {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
            )
            return pa.Table.from_batches(
                (
                    _Shard(shard_row).answers(block, k, make_searcher)
                    if len(shard_row)
                    else []
                ),
                schema,
            )

        cogrouped = replicate_and_group(
            self.shards, "shards", "block", "parts"
        ).cogroup(replicate_and_group(routed_df, "parts", "shard", "shards"))
        candidates_df = cogrouped.applyInArrow(
            search_shard, "query_id long, vec_id long, score double"
        )
        top_k_df = top_per_group(
            candidates_df, ["query_id"], [desc("score"), "vec_id"], k
        )
        return top_k_df.select(
            "query_id", col("place").cast("int").alias("rank"), "vec_id", "score"
        )


class _Shard:
    """An executor-side view of a single shard row of the index."""

    def __init__(self, row: pa.Table) -> None:
        vectors, self.links, self._ids, self._copies = (
            row[name][0].values.to_numpy()
            for name in ("vectors", "links", "ids", "copies")
        )
        self.vectors = vectors.reshape(len(self._copies), -1)
        self.degree = row["degree"][0].as_py()
        self._first_id = np.cumsum(self._copies) - self._copies

    def answers(
        self, block: pa.Table, k: int, make_searcher: Callable
    ) -> Iterator[pa.RecordBatch]:
        """Yield the top ``k`` rows per query among the candidate nodes found by ``make_searcher(shard)``."""
        find_candidates = make_searcher(self)
        columns = np.ascontiguousarray(self.vectors.T)
        for queries in block.to_batches(NODES_PER_BATCH):
            vectors = as_matrix(queries["vector"], len(columns))
            nodes = find_candidates(vectors)
            # Sum in component order so that identical vectors get exactly the same score in every shard.
            scores = sum(
                query_column[:, None] * column[nodes]
                for query_column, column in zip(vectors.T, columns)
            )
            top_indices = np.lexsort(
                (self._ids[self._first_id[nodes]], -scores, nodes == NO_NODE)
            )[:, : k + 1]
            nodes, scores = np.take_along_axis(
                nodes, top_indices, 1
            ), np.take_along_axis(scores, top_indices, 1)
            yield self._best_rows(queries["id"].to_numpy(), nodes, scores, k)

    def _best_rows(
        self, query_ids: np.ndarray, nodes: np.ndarray, scores: np.ndarray, k: int
    ) -> pa.RecordBatch:
        """Expand nodes to row ids and return the top ``k`` per query, excluding self-matches.

        Ties are broken by ascending id, so only the first ``k + 1`` rows of each node can qualify.
        """
        rows_per_node = np.where(nodes == NO_NODE, 0, self._copies[nodes]).clip(
            max=k + 1
        )
        query_idx, candidate_idx, offset = np.nonzero(
            np.arange(rows_per_node.max()) < rows_per_node[:, :, None]
        )
        ids = self._ids[self._first_id[nodes[query_idx, candidate_idx]] + offset]
        scores = scores[query_idx, candidate_idx]
        order = np.lexsort((ids, -scores, query_idx))
        order = order[ids[order] != query_ids[query_idx[order]]]
        top_indices = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < k
        ]
        return pa.record_batch(
            {
                "query_id": query_ids[query_idx[top_indices]],
                "vec_id": ids[top_indices],
                "score": scores[top_indices],
            }
        )


def recall(results_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours present in ``results_df``, or 1 if ``exact_df`` is empty."""
    hits_df = exact_df.join(
        results_df.select("query_id", "vec_id", lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits_df.selectExpr("coalesce(avg(coalesce(hit, 0)), 1D)").first()[0]
