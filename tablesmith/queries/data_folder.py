"""Helpers for reading tables from a data folder and packing wide results into array columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tablesmith.functions import sql
from tablesmith.functions.features import gap_mark
from tablesmith.sources.tables import read_table
from tablesmith.stays import (
    CATEGORICAL_COLUMNS,
    BINARY_COLUMNS,
    LABELLED_SOURCE,
    CONTINUOUS_COLUMNS,
    UNLABELED_SOURCE,
)

COLUMN_GROUPS = {
    "measures": CONTINUOUS_COLUMNS,
    "categories": CATEGORICAL_COLUMNS,
    "flags": BINARY_COLUMNS,
    "measures_na": tuple(map(gap_mark, CONTINUOUS_COLUMNS)),
}


def path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def stay_paths(data_dir: str) -> tuple[str, str]:
    """Return the paths of the labelled and unlabeled stay tables."""
    return path(data_dir, LABELLED_SOURCE), path(data_dir, UNLABELED_SOURCE)


def crawl_paths(data_dir: str) -> tuple[str, str]:
    """Return the landing paths for listings and replays."""
    return path(data_dir, "listing_files"), path(data_dir, "replay_files")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, path(data_dir, name))


def encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, LABELLED_SOURCE)


def unlabeled_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, UNLABELED_SOURCE)


def pack(df: DataFrame, *output_columns: str, **groups: Iterable[str]) -> DataFrame:
    """Select ``output_columns``, resolving each column group name to an array of that group's columns."""
    arrays = {
        name: sql.column_array(columns)
        for name, columns in (COLUMN_GROUPS | groups).items()
    }
    return sql.select(
        df, {name: arrays.get(name, sql.quote(name)) for name in output_columns}
    )
