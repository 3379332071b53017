"""Exact Spearman correlation.

Input rows are never sorted. Each column's distinct values are counted and ranked, with ties assigned their
average rank, and the ranks are then looked up for each row. Ranks are centred, so the correlation reduces
to ``sum(a * b) / sqrt(sum(a * a) * sum(b * b))``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from tablesmith.execution import materialize, create_local_df
from tablesmith.functions import sql
from tablesmith.functions.values import finite_or_null, is_missing_value
from tablesmith.operators import joins
from tablesmith.operators.batches import as_matrix, sum_over_batches
from tablesmith.operators.cells import positions_to_names, unpivot_numeric
from tablesmith.operators.quantiles import count_values
from tablesmith.operators.ranking import running_totals


def _centred_rank(count: str) -> str:
    """Build SQL for a value's average rank minus the overall mean rank, from the running totals of ``count``."""
    return f"({count}_upto - ({count} + {count}_total) / 2)"


def _correlation(products: float, squares_a: float, squares_b: float) -> float | None:
    if not (squares_a and squares_b):
        return None
    return max(-1.0, min(1.0, products / math.sqrt(squares_a * squares_b)))


def _build_rank_table(counts: DataFrame, count_columns: Sequence[str]) -> DataFrame:
    """Map each column ``position`` and ``value`` to a ``payload`` array with one centred rank per count column."""
    totals = running_totals(counts, ["position"], ["value"], count_columns)
    ranks_expr = sql.array(map(_centred_rank, count_columns))
    return materialize(
        sql.select(totals, {"payload": ranks_expr}, keep=["position", "value"])
    )


def _collect_small_columns(rank_table: DataFrame, width: int) -> tuple[dict, list[int]]:
    """Collect the rank lookups that fit in one broadcast, smallest first, and list the remaining column positions."""
    row_budget = joins.BROADCAST_BYTES // (8 * (width + 1))
    small_positions = []
    large_positions = []
    for size, position in sorted(
        (size, position)
        for position, size in rank_table.groupBy("position").count().collect()
    ):
        row_budget -= size
        (small_positions if row_budget >= 0 else large_positions).append(position)
    collected = (
        rank_table.filter(
            f"position IN ({', '.join(map(str, [-1, *small_positions]))})"
        )
        .toArrow()
        .sort_by("value")
    )
    positions = collected["position"].to_numpy()
    values = collected["value"].to_numpy()
    payloads = as_matrix(collected["payload"], width)
    return {
        idx: (values[positions == idx], payloads[positions == idx])
        for idx in small_positions
    }, large_positions


def _sum_over_ranks(
    df: DataFrame,
    columns: Sequence[str],
    rank_table: DataFrame,
    width: int,
    summarize: Callable[[np.ndarray, np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``summarize(present, ranks)`` over batches; ``ranks[column, row]`` is a rank payload, or 0 if missing.

    Low-cardinality columns use a broadcast lookup inside each task; the others use a join.
    """
    lookups, large_positions = _collect_small_columns(rank_table, width)
    broadcast_lookups = df.sparkSession.sparkContext.broadcast(lookups)
    numeric_df = sql.select(
        df,
        {column: finite_or_null(f"double({sql.quote(column)})") for column in columns},
    )
    joined = joins.attach_by_value(
        numeric_df,
        positions_to_names(rank_table, columns),
        {columns[idx]: f"_{idx}" for idx in large_positions},
    )
    rank_exprs = {
        f"_{idx}": f"coalesce(_{idx}, array_repeat(0D, {width}))"
        for idx in large_positions
    }

    def rank_and_summarize(batch: pa.RecordBatch) -> np.ndarray:
        values = as_matrix(batch["values"], len(columns)).T
        present = ~np.isnan(values)
        ranks = np.zeros((*values.shape, width))
        for idx, (sorted_values, payloads) in broadcast_lookups.value.items():
            ranks[idx, present[idx]] = payloads[
                np.searchsorted(sorted_values, values[idx, present[idx]])
            ]
        for idx in large_positions:
            ranks[idx] = as_matrix(batch[f"_{idx}"], width)
        return summarize(present, ranks)

    packed = sql.select(joined, {"values": sql.column_array(columns), **rank_exprs})
    total = sum_over_batches(packed, rank_and_summarize, shape)
    broadcast_lookups.unpersist()
    return total


def spearman(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Correlate each pair of columns, which must have no missing values. The result is null if either is constant."""
    columns = sorted(columns)
    rank_table = _build_rank_table(
        count_values(unpivot_numeric(df, columns), ["position"]), ["n"]
    )

    def sum_rank_products(_: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        return ranks[:, :, 0] @ ranks[:, :, 0].T

    sums = _sum_over_ranks(
        df, columns, rank_table, 1, sum_rank_products, (len(columns), len(columns))
    )
    pairs = [
        (columns[a], columns[b], _correlation(sums[a, b], sums[a, a], sums[b, b]))
        for a, b in combinations(range(len(columns)), 2)
    ]
    return create_local_df(
        df.sparkSession, pairs, "column_a string, column_b string, correlation double"
    )


def spearman_pairwise(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Correlate each pair of columns, ranking both over their pairwise-complete rows.

    Each value gets one rank per paired column, computed from only the rows where that column is present.
    """
    columns = sorted(columns)
    width = len(columns)
    presence_flags = {
        f"_with_{idx}": f"NOT {is_missing_value(f'double({sql.quote(column)})')}"
        for idx, column in enumerate(columns)
    }
    counts = (
        unpivot_numeric(
            sql.select(df, presence_flags, keep=columns), columns, presence_flags
        )
        .groupBy("position", "value")
        .agg(*(expr(f"count_if({flag}) AS {flag}") for flag in presence_flags))
    )

    def compute_pair_sums(present: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        mask = present.astype(np.float64)
        products = np.einsum("anb,bna->ab", ranks, ranks)
        return np.stack(
            [mask @ mask.T, products, np.einsum("anb,anb,bn->ab", ranks, ranks, mask)]
        )

    rank_table = _build_rank_table(counts, list(presence_flags))
    n, products, squares = _sum_over_ranks(
        df, columns, rank_table, width, compute_pair_sums, (3, width, width)
    )
    pairs = [
        (
            columns[a],
            columns[b],
            int(n[a, b]),
            _correlation(products[a, b], squares[a, b], squares[b, a]),
        )
        for a, b in combinations(range(width), 2)
    ]
    return create_local_df(
        df.sparkSession,
        pairs,
        "column_a string, column_b string, n_rows long, correlation double",
    )


def spearman_with_indicator(
    df: DataFrame, columns: Sequence[str], indicator: str, by: Sequence[str] = ()
) -> DataFrame:
    """Correlate each column, which must have no missing values, with a boolean ``indicator`` within each group.

    An indicator has only two ranks, so per-value counts are sufficient and the input is scanned once.
    """
    counts = (
        unpivot_numeric(df, columns, [*by, indicator])
        .groupBy(*by, "position", "value")
        .agg(F.count("*").alias("n"), count_if(indicator).alias("marked"))
    )
    rank = _centred_rank("n")
    denominator = (
        f"sqrt(sum(n * {rank} * {rank}) * sum(marked) * (sum(n - marked) / sum(n)))"
    )
    correlations = (
        running_totals(counts, [*by, "position"], ["value"], ["n"])
        .groupBy(*by, "position")
        .agg(
            expr(f"try_divide(sum(marked * {rank}), {denominator})").alias(
                "correlation"
            )
        )
    )
    return positions_to_names(correlations, columns)
