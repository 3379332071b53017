"""Queries that ingest stay files and validate them against the data dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesmith.execution import new_scratch_dir
from tablesmith.operators.dictionary import (
    derive_roles,
    ranges_by_unit,
    reconcile_names,
)
from tablesmith.plans.ingest import ingest_archives, ingest_exports, load_stage_files
from tablesmith.queries.data_folder import encounters, pack, path, table
from tablesmith.sources.csv_exports import CsvExports
from tablesmith.sources.landed import read_landed
from tablesmith.stays import (
    DICTIONARY_CORRECTIONS,
    ID_COLUMNS,
    CONTINUOUS_COLUMNS,
    TARGET,
    STAY_ROLES,
)

_TYPED_STAY_COLUMNS = (*ID_COLUMNS, TARGET, "measures", "categories", "flags")


def _exports(spark: SparkSession, data_dir: str) -> CsvExports:
    return CsvExports(
        read_landed(spark, path(data_dir, "csv_files")), STAY_ROLES, origin=["file_id"]
    )


def csv_ingest_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the valid records from the CSV exports, casting columns by role."""
    typed = ingest_exports(
        spark, path(data_dir, "csv_files"), new_scratch_dir(spark, "exports")
    )
    return pack(typed, "file_id", *_TYPED_STAY_COLUMNS)


def unsound_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed CSV export records with rejection reasons, so hospitals can resubmit them."""
    return _exports(spark, data_dir).unsound()


def archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the valid records from the CSV files in the zip archives, casting columns by role."""
    typed = ingest_archives(
        spark, path(data_dir, "packed_files"), new_scratch_dir(spark, "archives")
    )
    return pack(typed, "file_id", "member_name", *_TYPED_STAY_COLUMNS)


def stage_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readable stage files and union them by column name."""
    unioned = load_stage_files(
        spark, path(data_dir, "packed_files"), new_scratch_dir(spark, "stage-files")
    )
    return pack(unioned, "file_id", "row_no", *_TYPED_STAY_COLUMNS)


def reconcile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each export, list header columns missing from the data dictionary and vice versa."""
    return reconcile_names(
        _exports(spark, data_dir).headers(),
        "header",
        table(spark, data_dir, "column_dictionary"),
    )


def roles_from_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each variable's modelling role from the data dictionary, applying the known corrections."""
    return derive_roles(
        table(spark, data_dir, "column_dictionary"), DICTIONARY_CORRECTIONS
    )


def variables_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variables and observed range for each unit of measure, to detect incorrectly scaled values."""
    return ranges_by_unit(
        table(spark, data_dir, "column_dictionary"),
        encounters(spark, data_dir),
        CONTINUOUS_COLUMNS,
    )
