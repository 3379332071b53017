"""Unpivot wide tables to long format, with one row per cell.

Grouping cells by source column keeps the plan size independent of table width, and map-side
aggregation combines them before the shuffle. On wide tables, one aggregate per column exceeds
the codegen limits and runs many times slower.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tablesmith.functions import sql
from tablesmith.functions.values import is_finite


def explode_with_position(
    df: DataFrame, array: str, keep: Iterable[str] = (), names: str = "position, value"
) -> DataFrame:
    """Explode the ``array`` expression into one row per element, with its zero-based position.

    Uses an outer explode because Spark adds a size filter below an inner explode, and that
    filter evaluates the whole array a second time.
    """
    passthrough_columns = [sql.quote(column) for column in keep]
    array_df = df.selectExpr(*passthrough_columns, f"{array} AS _elements")
    exploded_df = array_df.selectExpr(
        *passthrough_columns, f"posexplode_outer(_elements) AS ({names})"
    )
    return exploded_df.filter(f"{names.split(',')[0]} IS NOT NULL")


def explode_tagged_ids(
    df: DataFrame,
    arrays: Mapping[str, str],
    names: tuple[str, str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Explode each tagged array's distinct non-null ids into (tag, id) columns named by ``names``."""
    distinct_exprs = {
        tag: f"array_distinct(array_compact(coalesce({ids}, array())))"
        for tag, ids in arrays.items()
    }
    tagged_exprs = (
        f"transform({ids}, id -> struct({sql.literal(tag)} AS tag, id))"
        for tag, ids in distinct_exprs.items()
    )
    exploded_df = explode_with_position(df, f"concat({', '.join(tagged_exprs)})", keep)
    return sql.select(exploded_df, dict(zip(names, ["value.tag", "value.id"])), keep)


def cells(
    df: DataFrame, expressions: Iterable[str], keep: Iterable[str] = ()
) -> DataFrame:
    """Unpivot the expressions into rows of ``position`` and ``value``, passing the ``keep`` columns through."""
    return explode_with_position(df, sql.array(expressions), keep)


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], keep: Iterable[str] = ()
) -> DataFrame:
    """Unpivot numeric columns as doubles, dropping null and non-finite values."""
    return explode_with_position(df, sql.double_array(columns), keep).filter(
        is_finite("value")
    )


def unpivot_text(
    df: DataFrame, columns: Sequence[str], keep: Iterable[str] = ()
) -> DataFrame:
    """Unpivot categorical and binary columns as strings, dropping nulls."""
    return cells(
        df, (f"string({sql.quote(column)})" for column in columns), keep
    ).filter("value IS NOT NULL")


def positions_to_names(
    df: DataFrame, columns: Sequence[str], output_column: str = "column_name"
) -> DataFrame:
    """Replace ``position`` with a leading column holding the corresponding name from ``columns``."""
    name_column = expr(f"{sql.literal_array(columns)}[position]").alias(output_column)
    return df.select(
        name_column, *(column for column in df.columns if column != "position")
    )
