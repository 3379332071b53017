"""Joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tablesmith.execution import materialize, materialize_with_metrics
from tablesmith.functions import sql
from tablesmith.operators.cells import explode_with_position

BROADCAST_BYTES = 64 << 20

# A hot key has more than this fraction of the rows, so there are at most 1 / HOT_KEY_FRACTION hot keys.
HOT_KEY_FRACTION = 1 / 10_000
MIN_ROWS_PER_SALT = 50_000

# Use one join per lookup column up to this limit; above it, use a single join in long format.
MAX_SEPARATE_JOINS = 4


def _value_bytes(value: str, dtype: DataType) -> str:
    if isinstance(dtype, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({value}), 0)"
    if isinstance(dtype, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _value_bytes(f"{value}.{sql.quote(f.name)}", f.dataType)
                    for f in dtype
                ),
            ]
        )
    if isinstance(dtype, ArrayType):
        item_bytes = _value_bytes("item", dtype.elementType)
        return f"coalesce(aggregate({value}, 16L, (bytes, item) -> bytes + {item_bytes}), 8L)"
    return "8L"


def _row_bytes(table: DataFrame) -> str:
    return " + ".join(
        [
            "16L",
            *(
                _value_bytes(sql.quote(field.name), field.dataType)
                for field in table.schema
            ),
        ]
    )


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table that has few rows per key but may grow with the data.

    The table's size is estimated during checkpointing. A small table is broadcast to avoid shuffling ``df``;
    otherwise the hot keys of ``df`` are salted.
    """
    table, n_bytes = materialize_with_metrics(table, f"sum({_row_bytes(table)})")
    if n_bytes <= BROADCAST_BYTES:
        return df.join(broadcast(table), list(keys), how)
    return salted_join(df, table, keys, how)


def salted_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a shuffle join, salting hot keys to distribute their rows across tasks.

    Only the hot-key rows of ``table`` are replicated, once per salt. ``df`` is computed once and checkpointed with
    a hashed row ID that determines the salt, so duplicate rows are spread out and task retries are deterministic.
    """
    keys, df = list(keys), materialize(
        df.withColumn("_salt", xxhash64(monotonically_increasing_id()))
    )
    key_counts = materialize(df.groupBy(*keys).agg(count("*").alias("_rows")))
    rows_per_salt = max(
        MIN_ROWS_PER_SALT,
        int((key_counts.agg(F.sum("_rows")).first()[0] or 0) * HOT_KEY_FRACTION),
    )
    hot_keys = broadcast(
        key_counts.select(
            *keys, ceil(col("_rows") / rows_per_salt).alias("_salts")
        ).filter("_salts > 1")
    )
    n_salts = coalesce("_salts", lit(1))
    # Null keys never match, so use the full hash as their salt to spread them across partitions.
    has_key = expr(" AND ".join(f"{sql.quote(key)} IS NOT NULL" for key in keys))
    salt = when(has_key, pmod("_salt", n_salts)).otherwise(col("_salt"))
    left = df.join(hot_keys, keys, "left").withColumn("_salt", salt)
    right = table.join(hot_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        left.drop("_salts")
        .join(right.drop("_salts").hint("merge"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def attach_by_value(
    df: DataFrame, lookup_df: DataFrame, outputs: Mapping[str, str]
) -> DataFrame:
    """Join several columns to a single lookup table of ``column_name``, ``value`` and ``payload``.

    ``outputs`` maps each input column to its output column, which is null for unmatched values.
    """
    if len(outputs) > MAX_SEPARATE_JOINS:
        return _attach_in_long_form(df, lookup_df, outputs)
    for column, output in outputs.items():
        column_lookup = lookup_df.filter(col("column_name") == column)
        df = lookup_join(
            df,
            sql.select(column_lookup, {column: "value", output: "payload"}),
            [column],
        )
    return df


def _attach_in_long_form(
    df: DataFrame, lookup_df: DataFrame, outputs: Mapping[str, str]
) -> DataFrame:
    """Look up each distinct combination of values once. The shuffle count is independent of the column count."""
    values = sql.column_array(outputs)
    hashed_df = df.selectExpr(
        "*", f"unhex(sha2(to_json({values}), 256)) AS _combination"
    )
    combinations = hashed_df.selectExpr(
        "_combination", f"{values} AS _values"
    ).distinct()
    lookup_keys = explode_with_position(
        combinations, "_values", ["_combination"]
    ).selectExpr("*", f"{sql.literal_array(outputs)}[position] AS column_name")
    payloads = (
        lookup_join(
            lookup_keys,
            lookup_df.filter(col("column_name").isin(*outputs)),
            ["column_name", "value"],
        )
        .groupBy("_combination")
        .agg(
            expr("sort_array(collect_list(struct(position, payload))).payload").alias(
                "_payloads"
            )
        )
    )
    output_exprs = {
        output: f"_payloads[{position}]"
        for position, output in enumerate(outputs.values())
    }
    return sql.select(
        lookup_join(hashed_df, payloads, ["_combination"]),
        output_exprs,
        keep=df.columns,
    )


def update_by_key(
    df: DataFrame, updates: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Overwrite columns in matching rows with the values from ``updates``, including nulls.

    Both sides must have one row per key. Adds a boolean ``flag_column`` that marks the updated rows.
    """
    columns = [column for column in updates.columns if column != key]
    joined = df.join(
        updates.select(key, struct(*columns).alias("_update")), key, "left"
    )
    select_exprs = {column: sql.quote(column) for column in df.columns}
    for column in columns:
        select_exprs[column] = (
            f"if(_update IS NULL, {sql.quote(column)}, _update.{sql.quote(column)})"
        )
    return sql.select(joined, {**select_exprs, flag_column: "_update IS NOT NULL"})
