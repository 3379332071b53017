"""Table-level transformations: casting by role, unions, and filtering out unusable rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, count, explode, lit

from tablesmith.functions import sql
from tablesmith.functions.values import (
    PARSERS_BY_ROLE,
    finite_or_null,
    is_missing_value,
    parse_double,
)
from tablesmith.operators.joins import lookup_join
from tablesmith.roles import Roles


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise a ``ValueError`` listing any ``columns`` that are missing from ``df``."""
    missing_columns = sorted(set(columns) - set(df.columns))
    if missing_columns:
        raise ValueError(f"The input lacks {description}: {', '.join(missing_columns)}")


def cast_by_role(df: DataFrame, roles: Roles, keep: Sequence[str] = ()) -> DataFrame:
    """Select columns in role order, casting ids to integers, measures to doubles and the rest to tokens.

    Input columns may be strings or already typed. Columns in ``roles`` that are missing from ``df`` are
    skipped, and the ``keep`` columns are appended unchanged.
    """
    dtypes = dict(df.dtypes)
    cast_exprs = {
        column: PARSERS_BY_ROLE[role](sql.quote(column), dtypes[column])
        for column, role in roles.by_column.items()
        if column in dtypes
    }
    # Parse in a separate step: in one expression Spark would parse each string twice, to validate and to return it.
    parse_exprs = {
        column: parse_double(sql.quote(column))
        for column in roles.continuous
        if dtypes.get(column) == "string" and column not in keep
    }
    return nullify_missing(
        sql.select(
            df,
            cast_exprs | parse_exprs | {column: sql.quote(column) for column in keep},
        ),
        parse_exprs,
    )


def with_derived(
    df: DataFrame,
    inputs: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    outputs: Mapping[str, str],
) -> DataFrame:
    """Add ``outputs``, named SQL expressions over the result of a ``transform`` that may overwrite its ``inputs``.

    The original columns pass through the transform under temporary aliases and are restored unchanged.
    """
    aliases = {
        column: f"_kept_{position}" for position, column in enumerate(df.columns)
    }
    derived = transform(
        sql.select(
            df,
            {alias: sql.quote(column) for column, alias in aliases.items()},
            keep=inputs,
        )
    )
    return sql.select(derived, {**aliases, **outputs})


def nullify_missing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace non-finite values in the given numeric columns with null."""
    return sql.assign(
        df, {column: finite_or_null(sql.quote(column)) for column in columns}
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_tag(
    tables: Mapping[str | bool, DataFrame], tag: str = "source"
) -> DataFrame:
    """Union tables, adding a leading ``tag`` column that identifies each row's source."""
    return union_all(
        table.select(lit(name).alias(tag), "*") for name, table in tables.items()
    )


def drop_missing_rows(
    df: DataFrame, ignore: Sequence[str] = (), required: Sequence[str] = ()
) -> DataFrame:
    """Drop rows where all values outside ``ignore`` are missing, or where any ``required`` value is missing."""
    require_columns(df, required, "required columns")
    missing_predicates = {
        column: is_missing_value(sql.quote(column), dtype)
        for column, dtype in df.dtypes
    }
    has_value = " ".join(
        f"WHEN NOT {is_missing} THEN true"
        for column, is_missing in missing_predicates.items()
        if column not in ignore
    )
    conditions = [
        f"CASE {has_value} ELSE false END",
        *(f"NOT {missing_predicates[column]}" for column in required),
    ]
    return df.filter(" AND ".join(conditions))


def drop_small_groups(df: DataFrame, group: str, min_rows: int) -> DataFrame:
    """Drop rows in groups with fewer than ``min_rows`` rows, and rows with a null group key."""
    large_groups = (
        df.groupBy(group).count().filter(col("count") >= min_rows).select(group)
    )
    return lookup_join(df, large_groups, [group], "left_semi").select(*df.columns)


def small_group_report(df: DataFrame, group: str, min_rows: int) -> DataFrame:
    """Return a single row counting the groups and rows that :func:`drop_small_groups` keeps and drops."""
    sizes = df.groupBy(col(group).alias("key")).agg(count("*").alias("n"))
    is_large = f"key IS NOT NULL AND n >= {min_rows}"
    is_small = f"key IS NOT NULL AND n < {min_rows}"
    return sizes.selectExpr(
        f"count_if({is_large}) AS kept_groups",
        f"coalesce(sum(n) FILTER (WHERE {is_large}), 0) AS kept_rows",
        f"count_if({is_small}) AS dropped_groups",
        f"coalesce(sum(n) FILTER (WHERE NOT ({is_large})), 0) AS dropped_rows",
        "coalesce(sum(n) FILTER (WHERE key IS NULL), 0) AS rows_without_group",
    )


def with_scopes(df: DataFrame, group: str) -> DataFrame:
    """Emit each row once per ``scope``: 'all' and, if non-null, its group key cast to string."""
    scopes = array_compact(array(lit("all"), col(group).cast("string")))
    return df.select(explode(scopes).alias("scope"), "*").drop(group)
