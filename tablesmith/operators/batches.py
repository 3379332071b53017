"""Helpers for processing Arrow batches with NumPy inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of equal-length numeric lists to a matrix with one row per list; nulls become NaN."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(len(list_array), width)


def as_lists(values: pa.Array | np.ndarray, lengths: Iterable[int]) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(np.asarray(lengths))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def rows_as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array; the inverse of :func:`as_matrix`."""
    return as_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def sum_over_batches(
    df: DataFrame,
    summarize: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``summarize`` to each batch and sum the resulting arrays of the given ``shape``.

    Each task computes a partial sum and Spark merges them element-wise, so the collected size is
    bounded by ``shape`` regardless of the number of rows or tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((summarize(batch) for batch in batches), np.zeros(shape)).ravel()
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"entry": nonzero_indices, "part": total[nonzero_indices]}
        )

    partial_sums_df = df.mapInArrow(sum_partition, "entry long, part double")
    sums = partial_sums_df.groupBy("entry").agg(F.sum("part").alias("total")).toArrow()
    result = np.zeros(shape)
    result.flat[sums["entry"].to_numpy()] = sums["total"].to_numpy()
    return result
