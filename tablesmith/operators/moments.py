"""Per-column counts, ranges, means and standard deviations, computed in a single pass."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tablesmith.functions import sql
from tablesmith.functions.values import as_number, finite_or_null
from tablesmith.operators.cells import cells


class Moments(NamedTuple):
    """Summary statistics of a column's non-missing values. The mean is 0 if there are none."""

    n_rows: int = 0
    n_values: int = 0
    lo: float | None = None
    hi: float | None = None
    mean: float = 0.0
    variance: float = 0.0

    @property
    def filled_deviation(self) -> float:
        """The population standard deviation after mean imputation, or 1 for a constant column."""
        if self.lo == self.hi:
            return 1.0
        return math.sqrt(self.variance * self.n_values / self.n_rows) or 1.0


def column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute the moments of each numeric or numeric-string column. Collects one row per column to the driver."""
    if not columns:
        return {}
    dtypes = dict(df.dtypes)
    numeric_exprs = [
        (
            sql.quote(column)
            if dtypes[column] == "double"
            else as_number(sql.quote(column), dtypes[column])
        )
        for column in columns
    ]
    values = cells(df, numeric_exprs).selectExpr(
        "position", f"{finite_or_null('value')} AS value"
    )
    aggregates = values.groupBy("position").agg(
        count("*"),
        count("value"),
        F.min("value"),
        F.max("value"),
        # avg() accumulates floating-point error, and a constant column must centre to exactly 0.
        expr("coalesce(if(min(value) = max(value), min(value), avg(value)), 0D)"),
        expr("coalesce(var_pop(value), 0D)"),
    )
    moments_by_position = {
        position: Moments(*stats) for position, *stats in aggregates.collect()
    }
    return {
        column: moments_by_position.get(position, Moments())
        for position, column in enumerate(columns)
    }


def column_means(
    df: DataFrame, columns: Sequence[str], decimals: int | None = None
) -> dict[str, float]:
    """Return each column's mean, or 0 if it has no values. Rounding makes it independent of summation order."""
    means = {
        column: moments.mean for column, moments in column_moments(df, columns).items()
    }
    return (
        means
        if decimals is None
        else {column: round(mean, decimals) for column, mean in means.items()}
    )
