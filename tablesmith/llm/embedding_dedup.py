"""Detect near-duplicate embeddings with sorted random-hyperplane LSH (Charikar, 2002).

Each pass sorts the vectors by a random-hyperplane hash and compares each with its neighbors in a sliding window.
Only keys and short sketches are sorted; full vectors are joined to the candidate pairs to compute exact cosine
similarity. Verified pairs from all passes are merged into connected components.

Vectors with the same leading hash bits form a bucket (``run``). Buckets larger than the window are compared
exhaustively, in tiles that return counts and a spanning forest instead of pairs. By the triangle inequality, vectors
within half the threshold angle of a pivot form a *clique*, whose edges are counted without pairwise comparison.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    greatest,
    isnull,
    least,
    lit,
    shiftright,
    size,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tablesmith.execution import materialize, get_shuffle_partitions
from tablesmith.llm import projections
from tablesmith.llm.components import connected_components
from tablesmith.llm.projections import (
    CROWD,
    KEY_BITS,
    NO_RUN,
    PAIR,
    SEAM,
    SKETCH_COLUMNS,
    SKETCH_BITS,
    WindowScan,
)
from tablesmith.llm.rows import row_identity, salted_join
from tablesmith.llm.thinning import deduplicate_and_filter
from tablesmith.operators.cells import explode_with_position
from tablesmith.operators.joins import lookup_join

MIN_RUN_BITS = 6

# An oversized bucket is split into enough parts to spread its tiles across the shuffle partitions, within these limits.
MIN_PART_ROWS = 128
MAX_PART_ROWS = 2048

# Prevents rounding errors from placing two vectors in one clique when their similarity is just below the threshold.
_CLIQUE_MARGIN = 1e-9

_LINKS_SCHEMA = "id long, n_links long, parent long"
_IS_VALID_ROW = "label IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"


def _cosine(left: str, right: str) -> Column:
    return arrow_udf(projections.cosines, "double")(left, right)


@dataclass(frozen=True)
class SortedProjections:
    """Links vectors whose cosine similarity is at least ``threshold``, with no false positives.

    A pair exactly at the threshold is missed with probability at most about ``miss_rate``, and more similar pairs far
    less often. The number of passes is derived from this bound and grows slowly with the table size.
    """

    threshold: float = 0.98
    window: int = 32
    miss_rate: float = 1e-4
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_rate < 1 and self.window > 0):
            raise ValueError(
                "The threshold and the miss rate lie between 0 and 1, and the window is positive."
            )

    def groups(
        self,
        df: DataFrame,
        key: str = "vec_id",
        vector: str = "embedding",
        label: str | None = "label",
    ) -> DataFrame:
        """Return ``n_links`` (match count), ``component_id`` (smallest reachable key) and ``kept`` for each ``key``.

        Vectors are compared only if they have the same dimension and, unless ``label`` is None, the same label. A
        vector has no matches if its label is null, or if it is null, empty, all zeros or has a null or non-finite
        value. Rows with a null key are dropped. A duplicate key counts once, with one of its valid vectors chosen
        deterministically. Other columns are ignored, so their names cannot collide. Empty input gives an empty result.
        """
        members, points = _deduplicate_vectors(df, key, vector, label)
        scan, n_passes = self._plan(
            points.groupBy("space").count().agg(F.max("count")).first()[0] or 1
        )

        @arrow_udf("array<int>")
        def hash_udf(vectors: pa.Array) -> pa.Array:
            return projections.random_hyperplane_hashes(
                vectors, len(SKETCH_COLUMNS) + n_passes, self.seed
            )

        entries = _entries(
            materialize(
                points.select("id", "space", hash_udf("vector").alias("hashes"))
            ),
            n_passes,
        )
        scan_results = _scan_sorted(entries, scan)
        bucket = xxhash64("lane", shiftright("key", KEY_BITS - scan.run_bits)).alias(
            "run"
        )
        oversized = scan_results.filter(col("kind") == CROWD).select(bucket).distinct()
        bucket_entries = materialize(
            lookup_join(
                entries.select("id", "pass", bucket), oversized, ["run"], "left_semi"
            )
        )
        bucketed = self._crowd(bucket_entries, points, n_passes)
        links = self._window_links(
            scan_results.filter(col("kind") == PAIR), points, bucketed
        )
        links = materialize(
            links.unionByName(self._tile_links(bucket_entries, bucketed)).unionByName(
                _clique_links(bucketed)
            )
        )

        components = connected_components(
            links.selectExpr("id AS node", "parent").filter("node != parent")
        )
        link_counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
        link_counts = link_counts.join(
            components.withColumnRenamed("node", "id"), "id", "left"
        )
        results_by_digest = points.join(link_counts, "id", "left").selectExpr(
            "digest",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
            "coalesce(component, id) AS component",
        )
        return salted_join(members, results_by_digest, "digest", spread_by="id").select(
            col("id").alias(key),
            coalesce("n_links", lit(0)).alias("n_links"),
            coalesce("component", "id").alias("component_id"),
            (coalesce("component", "id") == col("id")).alias("kept"),
        )

    def drop_near_duplicates(
        self,
        df: DataFrame,
        key: str = "vec_id",
        vector: str = "embedding",
        label: str | None = "label",
    ) -> DataFrame:
        """Return the distinct rows whose key :meth:`groups` keeps, preserving all columns regardless of name."""
        groups = self.groups(df, key, vector, label).toDF(
            "id", "n_links", "component_id", "kept"
        )
        row_counts = df.groupBy(row_identity(df, key).alias("identity")).agg(
            count("*").alias("repeats")
        )
        keep_flags = row_counts.join(groups, col("identity.key") == col("id"), "left")
        return deduplicate_and_filter(
            df,
            key,
            keep_flags.selectExpr("identity", "repeats", "kept IS TRUE AS stays"),
        )

    def _plan(self, max_space_size: int) -> tuple[WindowScan, int]:
        """Size buckets to average a quarter of the window. Every pair sharing a bucket in any pass is considered."""
        p_flip = math.acos(self.threshold) / math.pi
        bucket_bits = min(
            max(math.ceil(math.log2(4 * max_space_size / self.window)), MIN_RUN_BITS),
            KEY_BITS,
        )
        n_passes = math.ceil(
            math.log(self.miss_rate) / math.log1p(-((1 - p_flip) ** bucket_bits))
        )
        distances = range(SKETCH_BITS + 1)
        probabilities = (
            math.comb(SKETCH_BITS, n) * p_flip**n * (1 - p_flip) ** (SKETCH_BITS - n)
            for n in distances
        )
        max_distance = sum(
            1 - cdf > self.miss_rate / 100 for cdf in accumulate(probabilities)
        )
        return WindowScan(self.window, bucket_bits, max_distance), n_passes

    def _crowd(self, entries: DataFrame, points: DataFrame, n_passes: int) -> DataFrame:
        """Return the points in any oversized bucket, with their bucket per pass (``runs``) and their ``clique``.

        The smallest id in each bucket is a pivot. A point joins the clique of the smallest ``pivot`` close enough.
        """
        pivots = entries.groupBy("run").agg(F.min("id").alias("pivot"))
        by_pass = expr("map_from_entries(collect_list(struct(pass, run)))").alias(
            "runs"
        )
        by_id = (
            lookup_join(entries, pivots, ["run"])
            .groupBy("id")
            .agg(by_pass, collect_set("pivot").alias("pivots"))
        )
        buckets_expr = f"transform(sequence(0, {n_passes - 1}), pass -> coalesce(runs[pass], {NO_RUN})) AS runs"
        bucketed = materialize(
            points.join(by_id, "id").selectExpr(
                "id", "copies", "vector", "pivots", buckets_expr
            )
        )

        centers = bucketed.filter("array_contains(pivots, id)").selectExpr(
            "id AS pivot", "vector AS centre"
        )
        pairs = lookup_join(
            bucketed.selectExpr("id", "vector", "explode(pivots) AS pivot"),
            centers,
            ["pivot"],
            "inner",
        )
        matches = pairs.filter(
            _cosine("vector", "centre")
            >= math.sqrt((1 + self.threshold) / 2) + _CLIQUE_MARGIN
        )
        joined = bucketed.drop("pivots").join(
            matches.groupBy("id").agg(F.min("pivot").alias("pivot")), "id", "left"
        )
        return materialize(
            joined.withColumn(
                "clique", xxhash64(isnull("pivot"), coalesce("pivot", "id"))
            )
        )

    def _window_links(
        self, candidates: DataFrame, points: DataFrame, bucketed: DataFrame
    ) -> DataFrame:
        """Verify candidate pairs that share no oversized bucket or clique, and return one row per matched endpoint."""
        pairs = candidates.selectExpr(
            "least(id, other) AS low", "greatest(id, other) AS high"
        ).distinct()
        memberships = bucketed.selectExpr(
            "id", f"array_append(array_remove(runs, {NO_RUN}L), clique)"
        )
        for end in ("low", "high"):
            pairs = pairs.join(memberships.toDF(end, f"{end}_settings"), end, "left")
        pairs = pairs.filter("arrays_overlap(low_settings, high_settings) IS NOT TRUE")
        for end in ("high", "low"):
            pairs = pairs.join(
                points.select("id", "copies", "vector").toDF(
                    end, f"{end}_copies", f"{end}_vector"
                ),
                end,
            )
        verified = pairs.filter(_cosine("low_vector", "high_vector") >= self.threshold)
        return verified.selectExpr(
            "stack(2, low, high_copies, low, high, low_copies, low) AS (id, n_links, parent)"
        )

    def _tile_links(self, entries: DataFrame, bucketed: DataFrame) -> DataFrame:
        """Find links within oversized buckets, skipping tiles inside each bucket's largest clique (``core``)."""
        n_partitions = get_shuffle_partitions(entries.sparkSession)

        def count_parts(n_rows_expr: str) -> Column:
            parallel_parts = f"least(ceil(({n_rows_expr}) / {MIN_PART_ROWS}), {math.isqrt(n_partitions)})"
            return expr(
                f"greatest({parallel_parts}, ceil(({n_rows_expr}) / {MAX_PART_ROWS}))"
            )

        members = entries.join(bucketed.drop("pivot"), "id")
        clique_sizes = members.groupBy("run", "clique").agg(count("*").alias("n"))
        layouts = clique_sizes.groupBy("run").agg(
            expr("max_by(clique, struct(n, clique))").alias("core"),
            count_parts("sum(n) - max(n)").alias("loose_parts"),
            count_parts("max(n)").alias("core_parts"),
        )
        exploded = lookup_join(
            members, layouts.filter("loose_parts > 0"), ["run"], "inner"
        ).selectExpr(
            "*",
            "if(clique = core, loose_parts + pmod(xxhash64(id), core_parts), pmod(xxhash64(id), loose_parts)) AS part",
            "explode(sequence(0, loose_parts + if(clique = core, 0, core_parts) - 1)) AS partner",
        )
        keys = ["run", "low_part", "high_part"]
        coords = {
            "low_part": least("part", "partner"),
            "high_part": greatest("part", "partner"),
        }
        tiles = exploded.withColumns(coords).select(
            *keys, "pass", "part", "id", "copies", "clique", "runs", "vector"
        )
        grouped = tiles.repartition(n_partitions, *keys).groupBy(*keys)
        return grouped.applyInArrow(
            lambda tile: projections.compare_tile(tile, self.threshold), _LINKS_SCHEMA
        )


def _deduplicate_vectors(
    df: DataFrame, key: str, vector: str, label: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return each ``id`` with its vector's ``digest`` (null if invalid), and one *point* per distinct digest.

    A point has the smallest ``id`` among its ``copies``, and a blocking key (``space``) from its label and dimension.
    """
    records = df.select(col(key).cast("long"), vector, label or lit(0)).toDF(
        "id", "vector", "label"
    )
    hash_cols = (
        xxhash64(lit(name), "label", "vector").alias(name) for name in ("low", "high")
    )
    records = records.dropna(subset=["id"]).withColumn(
        "digest", when(expr(_IS_VALID_ROW), struct(*hash_cols))
    )
    members = materialize(records.groupBy("id").agg(F.min("digest").alias("digest")))
    digest_groups = (
        members.dropna()
        .groupBy("digest")
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
    )
    vectors = records.select(
        "digest", xxhash64("label", size("vector")).alias("space"), "vector"
    )
    return members, materialize(
        vectors.dropDuplicates(["digest"]).join(digest_groups, "digest")
    )


def _entries(hashed: DataFrame, n_passes: int) -> DataFrame:
    """Return one narrow row per point and pass. Keys are sorted within each ``lane``, a hash of ``space`` and pass."""
    keyed = explode_with_position(
        hashed,
        f"slice(hashes, {len(SKETCH_COLUMNS) + 1}, {n_passes})",
        hashed.columns,
        names="pass, key",
    )
    sketch_cols = (
        col("hashes")[i].alias(name) for i, name in enumerate(SKETCH_COLUMNS)
    )
    return keyed.select(
        xxhash64("space", "pass").alias("lane"), "key", "id", "pass", *sketch_cols
    )


def _scan_sorted(entries: DataFrame, scan: WindowScan) -> DataFrame:
    """Find candidate pairs and oversized buckets for all passes in one sort, independent of partition boundaries."""
    sort_keys = ["lane", "key", "id"]
    partitioned = entries.drop("pass").repartitionByRange(
        get_shuffle_partitions(entries.sparkSession), *sort_keys
    )
    sorted_entries = partitioned.sortWithinPartitions(*sort_keys).withColumn(
        "part", spark_partition_id()
    )
    schema = sorted_entries.selectExpr("*", "0 AS kind", "id AS other").schema
    local_results = materialize(
        sorted_entries.mapInArrow(scan.within_partitions, schema)
    )
    # Each partition contributes at most two windows of boundary entries.
    boundaries = (
        local_results.filter(col("kind") == SEAM)
        .select(*sorted_entries.columns)
        .repartition("lane")
    )
    cross_results = materialize(
        boundaries.sortWithinPartitions(*sort_keys).mapInArrow(
            scan.across_partitions, schema
        )
    )
    return local_results.union(cross_results)


def _clique_links(bucketed: DataFrame) -> DataFrame:
    members = bucketed.filter("pivot IS NOT NULL").select("id", "copies", "pivot")
    sizes = members.groupBy("pivot").agg(F.sum("copies").alias("size"))
    return lookup_join(members, sizes, ["pivot"]).selectExpr(
        "id", "size - copies AS n_links", "pivot AS parent"
    )
