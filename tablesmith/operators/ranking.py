"""Exact row numbers and running totals for groups of any size.

Spark processes each window partition in a single task. To avoid that bottleneck, rows are range-partitioned
first and windows are evaluated within each range. Groups that span several ranges are then adjusted using
one subtotal per range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tablesmith.execution import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)
from tablesmith.functions import sql
from tablesmith.operators.joins import lookup_join
from tablesmith.operators.key_ranges import KeyRanges

Order = Sequence[Column | str]

# Ranges are hash-partitioned across tasks, so several per task are needed to balance the load.
RANGES_PER_TASK = 4

# Up to this many rows of counts, a single-task sort is faster than sampling, range partitioning and merging.
MAX_LOCAL_COUNTS = 200_000


def _window_sums(
    df: DataFrame, by: Sequence[Column | str], sort_keys: Order, weights: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(*sort_keys)
    frames = {
        "upto": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return df.withColumns(
        {
            f"{w}_{name}": F.sum(w).over(frame)
            for w in weights
            for name, frame in frames.items()
        }
    )


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    sort_keys: Order,
    weights: Sequence[str],
    min_range_rows: int = 1,
) -> DataFrame:
    """Add the inclusive running total ``<weight>_upto`` and the group total ``<weight>_total``, with one shuffle.

    Rows are sorted ascending by ``sort_keys``, nulls first, and must not tie within a group. The keys must be
    values rather than sort orders: negate a numeric key to sort descending. Inputs of at most
    ``min_range_rows`` rows are not range-partitioned.
    """
    spark, (materialized, n_rows) = df.sparkSession, materialize_with_metrics(
        df, "count(*)"
    )
    if n_rows <= min_range_rows:
        return _window_sums(materialized, [lit(True), *by], sort_keys, weights)
    keyed_df = materialized.withColumn("_group", struct(lit(True), *by)).withColumn(
        "_key", struct("_group", *sort_keys)
    )
    bounds = KeyRanges.of_even_weight(
        keyed_df,
        "_key",
        lit(1),
        RANGES_PER_TASK * get_shuffle_partitions(spark),
        n_rows,
    )
    ranged_df = keyed_df.withColumn("_range", bounds.number("_key"))
    # Only groups at a range boundary can span multiple ranges, so each range has at most two subtotals.
    boundary_groups = spark.range(1, numPartitions=1).select(
        explode(bounds.starts["_group"]).alias("_group")
    )
    boundary_df = (
        ranged_df.join(broadcast(boundary_groups), "_group", "left_semi")
        if by
        else ranged_df
    )
    partial_sums = _window_sums(
        ranged_df, ["_range", *by], sort_keys, weights
    ).withColumn("_piece", struct("_range", *by))
    joined = partial_sums.join(
        broadcast(_range_offsets(boundary_df, by, weights)), "_piece", "left"
    )
    sum_columns = (
        f"{weight}_{frame}" for weight in weights for frame in ("upto", "total")
    )
    adjusted_sums = {
        name: f"{sql.quote(name)} + coalesce(_carried.{sql.quote(name)}, 0)"
        for name in sum_columns
    }
    return sql.select(joined, adjusted_sums, keep=df.columns)


def _partition_by(by: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(['true', *map(sql.quote, by)])}"


def _range_offsets(
    ranged_df: DataFrame, by: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """For each range and group, compute the offsets that the group's other ranges add to its sums."""
    subtotals = ranged_df.groupBy("_range", *by).agg(
        *(F.sum(weight).alias(weight) for weight in weights)
    )
    partition_clause = _partition_by(by)
    offset_exprs = [
        f"sum({sql.quote(weight)}) OVER ({window}) - {sql.quote(weight)} AS {sql.quote(f'{weight}_{name}')}"
        for weight in weights
        for name, window in (
            ("upto", f"{partition_clause} ORDER BY _range"),
            ("total", partition_clause),
        )
    ]
    offsets = subtotals.select(
        struct("_range", *by).alias("_piece"),
        expr(f"struct({', '.join(offset_exprs)})").alias("_carried"),
        expr(f"count(*) OVER ({partition_clause})").alias("_n_ranges"),
    )
    return offsets.filter("_n_ranges > 1").drop("_n_ranges")


def with_row_number(
    df: DataFrame, order: Order, by: Sequence[str] = (), name: str = "place"
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by ``order``, which must have no ties.

    Rows are numbered within each sorted partition, then shifted by an offset per range and group.
    """
    # Range bounds are sampled, so the checkpoint is needed to keep each row in the same range for both reads.
    ordered = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    numbered = ordered.withColumns(
        {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
    )
    ranged_df = materialize(numbered)
    join_key = struct("_range", *by).alias("_piece")
    sizes = ranged_df.groupBy("_range", *by).agg(
        count("*").alias("_n"), F.max("_row").alias("_last")
    )
    offsets = sizes.select(
        join_key,
        expr(f"sum(_n) OVER ({_partition_by(by)} ORDER BY _range) - _last AS _offset"),
    )
    keyed_df = ranged_df.select("*", join_key)
    joined = (
        lookup_join(keyed_df, offsets, ["_piece"], "inner")
        if by
        else keyed_df.join(broadcast(offsets), "_piece")
    )
    return sql.select(joined, {name: "_row + _offset"}, keep=df.columns)


def top_rows(df: DataFrame, order: Order, limit: int) -> DataFrame:
    """Return the top ``limit`` rows with their rank (``place``). Each task emits at most ``limit`` rows."""
    row_number = F.row_number().over(Window.orderBy(*order)).cast("long")
    return df.orderBy(*order).limit(limit).withColumn("place", row_number)


def top_per_group(
    df: DataFrame, by: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group with their rank (``place``) in the group.

    For small limits, Spark applies a window group limit before the shuffle. Above its threshold it would
    sort a whole group in one task, so the range-partitioned :func:`with_row_number` is used instead.
    """
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            "place", F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
    else:
        ranked = with_row_number(df, order, by)
    return ranked.filter(col("place") <= limit)


def report_rank(*order: Column | str) -> Column:
    """Return a 1-based row number over an unpartitioned window.

    Use only for reports whose size is bounded by the columns or the model, never by the data volume.
    """
    return F.row_number().over(Window.orderBy(*order))
