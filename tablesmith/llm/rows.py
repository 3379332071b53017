"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
)

from tablesmith.execution import get_shuffle_partitions, spread
from tablesmith.functions.sql import quote


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Catalyst inlines a projected column into the array lambdas that use it, where it is recomputed for every
    element. A lambda variable is never inlined.
    """
    return transform(array(value), lambda x: func(x))[0]


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into one struct to avoid name collisions with an operator's internal columns."""
    return struct(*map(quote, df.columns))


def row_identity(df: DataFrame, key: str) -> Column:
    """Build a compact row identifier shared only by duplicate rows. It sorts by ``key``, nulls last."""
    content_hash = xxhash64(row_as_struct(df).cast("string"))
    return struct(
        isnull(key).alias("keyless"),
        col(key).alias("key"),
        content_hash.alias("content"),
    )


def distinct_rows(df: DataFrame, key: str) -> DataFrame:
    """Return each distinct ``row`` as a struct with its ``identity``, deduplicating map-side before the shuffle."""
    return df.select(
        row_identity(df, key).alias("identity"), row_as_struct(df).alias("row")
    ).dropDuplicates(["identity"])


def parallel_filter(df: DataFrame, predicate: Column) -> DataFrame:
    """Filter rows by an expensive predicate using all cores, even if the input is a single small file.

    A plain filter would be pushed down below the repartition; the ``explode`` generator blocks predicate pushdown.
    """
    evaluated = spread(df).select(
        row_as_struct(df).alias("row"), explode(array(predicate)).alias("passes")
    )
    return evaluated.filter("passes").select("row.*")


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table of any size with one row per ``key``, salting the join key to handle skew.

    Rows are salted by a hash of their ``spread_by`` column, and each lookup row is replicated only for the salts that
    occur with its key. A rare key therefore needs one copy, while a hot key is distributed across all tasks.
    """
    salted = df.withColumn(
        "_salt", pmod(xxhash64(spread_by), lit(get_shuffle_partitions(df.sparkSession)))
    )
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "_salt"], how).drop("_salt")
