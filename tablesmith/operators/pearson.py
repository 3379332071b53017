"""Pearson correlation of every pair of columns, using pairwise-complete rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tablesmith.execution import create_local_df
from tablesmith.functions import sql
from tablesmith.operators.batches import as_matrix

# A centred sum of squares below this fraction of the raw sum indicates catastrophic cancellation.
_CANCELLATION = 1e-4


class _PairMoments(NamedTuple):
    """Square matrices whose entry (a, b) describes column a over the rows where both a and b are present."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def _moments(values: np.ndarray) -> _PairMoments:
    """Compute the centred moments of all column pairs using four matrix products."""
    present = np.isfinite(values)
    origin = np.where(present, values, 0)[
        present.argmax(axis=0), np.arange(values.shape[1])
    ]
    shifted = np.where(present, values - origin, 0)
    mask = present.astype(np.float64)
    n = mask.T @ mask
    sums = shifted.T @ mask
    raw_squares = (shifted * shifted).T @ mask
    offset = sums / np.maximum(n, 1)
    mean = origin[:, None] + offset
    squares = raw_squares - sums * offset
    products = shifted.T @ shifted - sums * offset.T

    # Recompute numerically unstable pairs from their own rows. This also gives constant columns exactly zero variance.
    unstable = squares < _CANCELLATION * raw_squares
    for a, b in zip(*np.nonzero(np.triu(unstable | unstable.T, 1))):
        pair = values[np.ix_(present[:, a] & present[:, b], [a, b])]
        mean[a, b], mean[b, a] = pair_mean = pair[0] + (pair - pair[0]).mean(axis=0)
        (squares[a, b], products[a, b]), (products[b, a], squares[b, a]) = (
            pair - pair_mean
        ).T @ (pair - pair_mean)
    return _PairMoments(n, mean, squares, products)


def _merge_moments(first: _PairMoments, second: _PairMoments) -> _PairMoments:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    n = first.n + second.n
    delta = second.mean - first.mean
    weight = second.n / np.maximum(n, 1)
    return _PairMoments(
        n,
        np.where(first.n > 0, first.mean + delta * weight, second.mean),
        first.squares + second.squares + delta * delta * first.n * weight,
        first.products + second.products + delta * delta.T * first.n * weight,
    )


def pearson(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` and the Pearson ``correlation`` for each pair of columns.

    The correlation is null if either column is constant over the pair's complete rows. Each task computes
    partial moments for its partition, and Spark then aggregates them by pair.
    """
    columns = sorted(columns)

    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_moments = (
            _moments(as_matrix(batch["values"], len(columns)))
            for batch in batches
            if batch.num_rows
        )
        n, mean, squares, products = reduce(
            _merge_moments,
            batch_moments,
            _PairMoments(*np.zeros((4, len(columns), len(columns)))),
        )
        a, b = np.nonzero(np.triu(n, 1))
        yield pa.record_batch(
            [
                a,
                b,
                n[a, b],
                mean[a, b],
                mean[b, a],
                squares[a, b],
                squares[b, a],
                products[a, b],
            ],
            ["a", "b", "n", "mean_a", "mean_b", "squares_a", "squares_b", "products"],
        )

    partial_moments = df.selectExpr(
        f"{sql.double_array(columns)} AS values"
    ).mapInArrow(
        compute_partition_moments,
        "a long, b long, n double, mean_a double, mean_b double, squares_a double, squares_b double, products double",
    )
    window = "OVER (PARTITION BY a, b)"
    delta_exprs = (
        f"if(min({mean}) {window} = max({mean}) {window}, 0D, {mean} - sum(n * {mean}) {window} / sum(n) {window}) AS {delta}"
        for mean, delta in (("mean_a", "step_a"), ("mean_b", "step_b"))
    )
    denominator = "sqrt(sum(squares_a + n * step_a * step_a)) * sqrt(sum(squares_b + n * step_b * step_b))"
    correlations = (
        partial_moments.selectExpr("*", *delta_exprs)
        .groupBy("a", "b")
        .agg(
            F.sum("n").cast("long").alias("n_rows"),
            expr(
                f"try_divide(sum(products + n * step_a * step_b), {denominator})"
            ).alias("r"),
        )
    )
    all_pairs = [
        (a, b, columns[a], columns[b]) for a, b in combinations(range(len(columns)), 2)
    ]
    return (
        create_local_df(
            df.sparkSession,
            all_pairs,
            "a long, b long, column_a string, column_b string",
        )
        .join(correlations, ["a", "b"], "left")
        .selectExpr(
            "column_a",
            "column_b",
            "coalesce(n_rows, 0) AS n_rows",
            "CASE WHEN isnan(r) THEN null WHEN abs(r) > 1 THEN sign(r) ELSE r END AS correlation",
        )
    )
