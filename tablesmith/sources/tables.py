"""Read tables from Parquet, CSV files with a shared header, another job's output, or form records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, from_csv, inline_outer, isnull

from tablesmith.execution import create_local_df
from tablesmith.functions import sql
from tablesmith.functions.values import nullify_missing_text
from tablesmith.sources import csv_dialect
from tablesmith.sources.large_csv import read_records
from tablesmith.sources.outputs import CSV_OPTIONS, list_complete_versions

_CORRUPT_RECORD_COLUMN = "_unsound_record"


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a path ending in ``.csv`` as CSV, and any other as Parquet or as a job's versioned output."""
    if path.endswith(".csv"):
        return read_csv(spark, path)
    return spark.read.parquet([path, *list_complete_versions(spark, path)][-1])


def _read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read fields as strings, keeping the raw text of records whose field count differs from the header's.

    Spark's reader can only split a file across tasks if no field contains a line break, so that is checked first.
    Files with multiline fields are split into records by :func:`read_records` instead.
    """
    is_multiline = (
        not spark.read.text(path)
        .filter(csv_dialect.ends_inside_quotes("value", False))
        .isEmpty()
    )
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=is_multiline, enforceSchema=False, columnPruning=False
    )
    schema = reader.csv(path).schema.add(_CORRUPT_RECORD_COLUMN, "string")
    if is_multiline:
        raw_records = read_records(spark, path)
        if (
            raw_records.filter("record_no = 0")
            .select(expr(csv_dialect.fields("record")))
            .distinct()
            .count()
            > 1
        ):
            raise ValueError(f"The files at {path} do not share one header.")
        parsed = from_csv(
            "record",
            schema.toDDL(),
            {"escape": '"', "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
        )
        return raw_records.filter("record_no > 0").select(inline_outer(array(parsed)))
    records = reader.csv(path, schema, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN)
    # Spark disallows scanning only the corrupt record column (e.g. for a count), so make it depend on the first field.
    return sql.assign(
        records,
        {
            _CORRUPT_RECORD_COLUMN: f"concat({_CORRUPT_RECORD_COLUMN}, left(coalesce({sql.quote(schema.names[0])}, ''), 0))"
        },
    )


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that share one header, without the records that have too few or too many fields.

    Every column is text, null where the field is missing. Types are never guessed: roles decide them later.
    """
    valid_records = (
        _read_csv_records(spark, path)
        .filter(isnull(_CORRUPT_RECORD_COLUMN))
        .drop(_CORRUPT_RECORD_COLUMN)
    )
    return sql.select(
        valid_records,
        {
            column: nullify_missing_text(sql.quote(column))
            for column in valid_records.columns
        },
    )


def read_malformed_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Return the raw text of each malformed ``record`` that :func:`read_csv` drops."""
    return (
        _read_csv_records(spark, path)
        .select(col(_CORRUPT_RECORD_COLUMN).alias("record"))
        .dropna()
    )


def from_records(
    spark: SparkSession,
    records: Mapping[int, Mapping[str, object]],
    key_column: str,
    fields: Sequence[str],
) -> DataFrame:
    """Create a DataFrame from keyed records, with fields as strings like form input. Missing fields are null."""
    rows = [
        (
            int(record_key),
            *(
                None if record.get(field) is None else str(record[field])
                for field in fields
            ),
        )
        for record_key, record in records.items()
    ]
    schema = ", ".join(
        [
            f"{sql.quote(key_column)} long",
            *(f"{sql.quote(field)} string" for field in fields),
        ]
    )
    return create_local_df(spark, rows, schema)
