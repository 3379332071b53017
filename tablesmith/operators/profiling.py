"""Data profiling: column summaries, cardinalities, value frequencies and outcome rates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    try_divide,
    when,
)

from tablesmith.execution import create_local_df
from tablesmith.functions import sql
from tablesmith.functions.features import cross_name
from tablesmith.functions.values import finite_or_null, is_missing_value
from tablesmith.operators.cells import cells, positions_to_names, unpivot_text
from tablesmith.operators.ranking import with_row_number
from tablesmith.operators.tables import union_with_tag, union_all

VALIDITY_SEGMENTS = ("missing", "negative", "valid")


def _include_all_columns(
    spark: SparkSession, columns: Sequence[str], report: DataFrame
) -> DataFrame:
    """Add a row of nulls for each column that is absent from a per-column report."""
    names_df = create_local_df(
        spark, [(column,) for column in columns], "column_name string"
    )
    return names_df.join(report, "column_name", "left")


def column_profile(df: DataFrame, numeric: Sequence[str]) -> DataFrame:
    """Count present and missing values per column, and compute min, max, sum and mean for ``numeric`` columns."""
    value_exprs = [
        (
            f"double({sql.quote(column)})"
            if column in numeric
            else f"if({is_missing_value(sql.quote(column), dtype)}, null, 0D)"
        )
        for column, dtype in df.dtypes
    ]
    statistics = {
        "min_value": F.min,
        "max_value": F.max,
        "sum_value": F.sum,
        "mean_value": avg,
    }
    stats_df = (
        cells(df, value_exprs)
        .withColumn("value", expr(finite_or_null("value")))
        .groupBy("position")
        .agg(
            count("*").alias("n_rows"),
            count("value").alias("n_present"),
            *(aggregate("value").alias(name) for name, aggregate in statistics.items()),
        )
    )
    report = _include_all_columns(
        df.sparkSession, df.columns, positions_to_names(stats_df, df.columns)
    )
    is_numeric = (
        expr(f"array_contains({sql.literal_array(numeric)}, column_name)")
        if numeric
        else lit(False)
    )
    return report.fillna(0, ["n_rows", "n_present"]).select(
        "column_name",
        "n_rows",
        "n_present",
        (col("n_rows") - col("n_present")).alias("n_missing"),
        *(when(is_numeric, col(name)).alias(name) for name in statistics),
    )


def cardinalities(df: DataFrame) -> DataFrame:
    """Compute each column's exact distinct count, excluding missing values. Values are compared without casting."""
    counts = []
    for dtype in sorted({dtype for _, dtype in df.dtypes}):
        columns = [
            column for column, column_dtype in df.dtypes if column_dtype == dtype
        ]
        distinct = (
            cells(df, map(sql.quote, columns))
            .filter(f"NOT {is_missing_value('value', dtype)}")
            .distinct()
        )
        counts.append(
            positions_to_names(
                distinct.groupBy("position").agg(count("*").alias("n_distinct")),
                columns,
            )
        )
    return _include_all_columns(df.sparkSession, df.columns, union_all(counts)).fillna(
        0
    )


def cross_cardinalities(
    df: DataFrame,
    columns: Sequence[str],
    sizes: Sequence[int] = (2, 3),
    relative_error: float = 0.0125,
) -> DataFrame:
    """Estimate the cardinality of each feature cross of the columns without materializing the crosses.

    Each value is hashed once, with all missing values in a column sharing a hash, and each cross is counted
    with a HyperLogLog sketch.
    """
    # Adding zero normalizes -0.0 to 0.0.
    double_exprs = {
        column: f"{finite_or_null(sql.quote(column))} + 0D"
        for column, dtype in df.dtypes
        if dtype == "double"
    }
    hashes = {
        column: f"xxhash64({double_exprs.get(column, sql.quote(column))})"
        for column in columns
    }
    column_combinations = [
        combination for size in sizes for combination in combinations(columns, size)
    ]
    cross_hashes = (
        f"xxhash64({', '.join(map(sql.quote, combination))})"
        for combination in column_combinations
    )
    estimates = (
        cells(sql.select(df, hashes), cross_hashes)
        .groupBy("position")
        .agg(approx_count_distinct("value", relative_error).alias("approx_distinct"))
    )
    crosses = create_local_df(
        df.sparkSession,
        [
            (position, cross_name(combination), len(combination))
            for position, combination in enumerate(column_combinations)
        ],
        "position int, cross_name string, n_members int",
    )
    return crosses.join(estimates, "position", "left").drop("position").fillna(0)


def outcome_counts(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Count total, negative (label 0) and positive (label 1) rows for each non-null value of each column."""
    counts = (
        unpivot_text(df, columns, [label])
        .groupBy("position", col("value").alias("value_text"))
        .agg(
            count("*").alias("n_rows"),
            count_if(col(label) == 0).alias("n_negative"),
            count_if(col(label) == 1).alias("n_positive"),
        )
    )
    return positions_to_names(counts, columns)


def value_counts(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Return :func:`outcome_counts` with each value's rank (``place``) in its column, most frequent first."""
    return with_row_number(
        outcome_counts(df, columns, label),
        [desc("n_rows"), "value_text"],
        ["column_name"],
    )


def outcome_rates(
    df: DataFrame, columns: Sequence[str], label: str, confidence: float = 0.95
) -> DataFrame:
    """Compute the positive rate for each value, with an approximate bootstrap confidence interval.

    Resampling a binary outcome yields a binomial count, so no sampling is needed: the interval bounds are
    that distribution's quantiles from the Cornish-Fisher expansion, which corrects for skewness.
    """
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    centre = f"rate + {sql.literal((z * z - 1) / 6)} * (1 - 2 * rate) / n_rows"
    margin = f"{sql.literal(z)} * sqrt(rate * (1 - rate) / n_rows)"
    rates = outcome_counts(df, columns, label).selectExpr(
        "* EXCEPT (n_negative)", "n_positive / n_rows AS rate"
    )
    return rates.selectExpr(
        "*",
        f"if(rate = 1, rate, greatest(0D, least(rate, {centre} - {margin}))) AS ci_low",
        f"if(rate = 0, rate, least(1D, greatest(rate, {centre} + {margin}))) AS ci_high",
    )


def validity_segments(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Summarize outcomes for each column's missing, negative and valid segments, including empty segments."""
    segment_exprs = (
        f"CASE WHEN {is_missing_value(value)} THEN 'missing' WHEN {value} < 0 THEN 'negative' ELSE 'valid' END"
        for value in map(sql.quote, columns)
    )
    counts = (
        cells(df, segment_exprs, [label])
        .groupBy("position", col("value").alias("segment"))
        .agg(
            count("*").alias("n_rows"),
            count_if(col(label).isin(0, 1)).alias("n_labelled"),
            count_if(col(label) == 1).alias("n_positive"),
        )
    )
    all_segments = [
        (column, segment) for column in columns for segment in VALIDITY_SEGMENTS
    ]
    return (
        create_local_df(
            df.sparkSession, all_segments, "column_name string, segment string"
        )
        .join(positions_to_names(counts, columns), ["column_name", "segment"], "left")
        .fillna(0)
        .withColumn("rate", try_divide("n_positive", "n_labelled"))
    )


def compare_frequencies(
    datasets: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Return each value's ``<name>_count`` and ``<name>_share`` of its column's non-null values, per named dataset."""
    combined = union_with_tag(
        {name: df.select(*columns) for name, df in datasets.items()}, "_side"
    )
    counts = (
        unpivot_text(combined, columns, ["_side"])
        .groupBy("position", col("value").alias("value_text"))
        .agg(
            *(
                count_if(col("_side") == name).alias(f"{name}_count")
                for name in datasets
            )
        )
    )
    # One row per column, so this is small enough to broadcast.
    totals = counts.groupBy("position").agg(
        *(F.sum(f"{name}_count").alias(f"{name}_total") for name in datasets)
    )
    shares = [
        try_divide(f"{name}_count", f"{name}_total").alias(f"{name}_share")
        for name in datasets
    ]
    return positions_to_names(
        counts.join(broadcast(totals), "position").select(*counts.columns, *shares),
        columns,
    )
