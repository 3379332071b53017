"""Save and load fitted encoders as plain Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesmith.execution import create_local_df
from tablesmith.operators.encoding import Scale, TableEncoder
from tablesmith.operators.target_statistics import TargetStatistics
from tablesmith.operators.vocabulary import Vocabularies
from tablesmith.roles import Roles
from tablesmith.sources.outputs import OutputFolder, find_paths

ENCODER = "encoder"

_COLUMNS_SCHEMA = (
    "position int, column_name string, column_role string, centre double, spread double"
)
_VOCABULARIES_SCHEMA = "column_name string, value string, code long"


def encoder_to_tables(
    spark: SparkSession, encoder: TableEncoder
) -> dict[str, DataFrame]:
    """Serialize an encoder to tables of column roles and scales, vocabularies, and any target statistics."""
    column_rows = [
        (position, column, role, *encoder.scales.get(column, (None, None)))
        for position, (column, role) in enumerate(encoder.roles.by_column.items())
    ]
    tables = {
        "columns": create_local_df(spark, column_rows, _COLUMNS_SCHEMA),
        "vocabularies": encoder.vocabularies.table,
    }
    return tables | encoder.statistics.tables() if encoder.statistics else tables


def read_encoder_tables(spark: SparkSession, bundle_dir: str) -> TableEncoder:
    """Load an encoder from the :func:`encoder_to_tables` output saved in ``bundle_dir``."""
    column_rows = sorted(
        spark.read.schema(_COLUMNS_SCHEMA).parquet(f"{bundle_dir}/columns").collect()
    )
    return TableEncoder(
        Roles.from_pairs((row.column_name, row.column_role) for row in column_rows),
        {
            row.column_name: Scale(row.centre, row.spread)
            for row in column_rows
            if row.spread is not None
        },
        Vocabularies.from_table(
            spark.read.schema(_VOCABULARIES_SCHEMA).parquet(
                f"{bundle_dir}/vocabularies"
            )
        ),
        (
            TargetStatistics.read(spark, bundle_dir)
            if find_paths(spark, f"{bundle_dir}/target_totals")
            else None
        ),
    )


def save_encoder(folder: OutputFolder, encoder: TableEncoder) -> None:
    """Save roles, fill values, scales and vocabularies together as a new version."""
    folder.write_bundle(ENCODER, encoder_to_tables(folder.spark, encoder))


def load_encoder(folder: OutputFolder) -> TableEncoder:
    """Load the latest saved encoder, raising an error if none exists."""
    return read_encoder_tables(folder.spark, folder.latest(ENCODER))
