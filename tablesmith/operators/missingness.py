"""Missing-value analysis: column completeness, row patterns and nullity correlations."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tablesmith.execution import create_local_df
from tablesmith.functions import sql
from tablesmith.functions.values import is_missing_value
from tablesmith.operators.batches import as_matrix, sum_over_batches
from tablesmith.operators.cells import cells, positions_to_names
from tablesmith.operators.ranking import with_row_number
from tablesmith.operators.tables import with_scopes


def _missing_predicates(df: DataFrame) -> list[str]:
    return [is_missing_value(sql.quote(column), dtype) for column, dtype in df.dtypes]


def completeness(df: DataFrame, group: str | None = None) -> DataFrame:
    """Count each column's non-missing values, overall (scope 'all') and for each non-null ``group``."""
    counts = (
        cells(df, _missing_predicates(df), [group] if group else [])
        .groupBy((col(group) if group else lit(None)).alias("group"), "position")
        .agg(count("*").alias("n_rows"), count_if(~col("value")).alias("n_present"))
    )
    totals = (
        positions_to_names(with_scopes(counts, "group"), df.columns)
        .groupBy("scope", "column_name")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_present").alias("n_present"))
    )
    return totals.withColumn("present_share", col("n_present") / col("n_rows"))


def presence_patterns(df: DataFrame, key: str) -> DataFrame:
    """Return each row's ``presence`` mask ('1' or '0' per column) and its rank (``place``), least complete first."""
    presence_expr = (
        "concat("
        + ", ".join(
            f"if({is_missing}, '0', '1')" for is_missing in _missing_predicates(df)
        )
        + ")"
    )
    patterns = sql.select(df, {"presence": presence_expr}, keep=[key])
    patterns_with_counts = patterns.selectExpr(
        "*", "octet_length(replace(presence, '0')) AS n_present"
    )
    return with_row_number(patterns_with_counts, ["n_present", key])


def gap_correlations(df: DataFrame) -> DataFrame:
    """Correlate the missing-value indicators of each pair of partially missing columns."""
    width = len(df.columns) + 1

    def count_jointly_missing(batch: pa.RecordBatch) -> np.ndarray:
        indicators = as_matrix(batch["marks"], width)
        return indicators.T @ indicators

    # The last indicator is always true, so the same matrix product also yields the row count.
    indicators_df = df.selectExpr(
        f"{sql.array([*_missing_predicates(df), 'true'])} AS marks"
    )
    n_both = (
        sum_over_batches(indicators_df, count_jointly_missing, (width, width))
        .astype(np.int64)
        .tolist()
    )
    *n_missing, n_rows = n_both[-1]
    partially_missing = sorted(
        (column, idx)
        for idx, column in enumerate(df.columns)
        if 0 < n_missing[idx] < n_rows
    )
    pairs = []
    for (name_a, a), (name_b, b) in combinations(partially_missing, 2):
        denominator = math.sqrt(
            n_missing[a]
            * (n_rows - n_missing[a])
            * n_missing[b]
            * (n_rows - n_missing[b])
        )
        pairs.append(
            (
                name_a,
                name_b,
                n_both[a][b],
                (n_rows * n_both[a][b] - n_missing[a] * n_missing[b]) / denominator,
            )
        )
    schema = "column_a string, column_b string, n_both_missing long, correlation double"
    return create_local_df(df.sparkSession, pairs, schema)
