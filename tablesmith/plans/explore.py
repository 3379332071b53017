"""Exploratory data analysis and PCA jobs for the stays table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesmith.execution import run_concurrently, create_local_df, spread
from tablesmith.models.projection import PrincipalComponents
from tablesmith.operators.density import density_curves
from tablesmith.operators.dictionary import find_variables
from tablesmith.operators.imputing import fill_missing
from tablesmith.operators.missingness import (
    completeness,
    gap_correlations,
    presence_patterns,
)
from tablesmith.sources.outputs import OutputFolder
from tablesmith.sources.tables import read_table
from tablesmith.stays import HOSPITAL, KEY, CONTINUOUS_COLUMNS, STAY_ROLES


def explore(
    spark: SparkSession, source: str, dictionary: str, output: str
) -> DataFrame:
    """Write the tables for the exploratory charts and return the density curves.

    ``curves`` has one curve per continuous column and hospital, with missing values filled with 0, and is
    partitioned by column name. ``completeness``, ``presence`` and ``gap_correlations`` describe missingness.
    ``absent_variables`` lists data dictionary variables that are not in the table; these are skipped.
    """
    folder = OutputFolder(spark, output)
    stays_df = read_table(spark, source)
    dictionary_df = read_table(spark, dictionary)
    numeric_columns = set(
        find_variables(dictionary_df, data_types=["integer", "numeric"])
    ) & set(stays_df.columns)
    continuous_columns = STAY_ROLES.among(numeric_columns).continuous
    absent_df = create_local_df(
        spark,
        zip(sorted(set(find_variables(dictionary_df)) - set(stays_df.columns))),
        "variable_name string",
    )

    def write_curves() -> DataFrame:
        curves_df = density_curves(
            fill_missing(spread(stays_df), dict.fromkeys(continuous_columns, 0.0)),
            KEY,
            continuous_columns,
            HOSPITAL,
        )
        summary_df = curves_df.selectExpr(
            "*",
            "array_max(heights) AS peak_density",
            "aggregate(heights, 0D, (total, height) -> total + height) / size(heights) AS mean_density",
        )
        return folder.write_table("curves", summary_df, partition_by=["column_name"])

    curves_df, *_ = run_concurrently(
        spark,
        [
            write_curves,
            lambda: folder.write_table("completeness", completeness(stays_df)),
            lambda: folder.write_table("presence", presence_patterns(stays_df, KEY)),
            lambda: folder.write_table("gap_correlations", gap_correlations(stays_df)),
            lambda: folder.write_csv("absent_variables", absent_df.coalesce(1)),
        ],
    )
    return curves_df


def project_stays(
    spark: SparkSession, source: str, output: str, *, n_components: int = 2
) -> DataFrame:
    """Project all continuous columns onto their first principal components.

    Writes ``components`` (the reusable means and principal axes) and ``scores``.
    """
    stays_df = read_table(spark, source)
    pca = PrincipalComponents.fit(stays_df, CONTINUOUS_COLUMNS, n_components)
    scores_df = pca.transform(stays_df).select(KEY, *pca.names)
    return OutputFolder(spark, output).write_tables(
        scores=scores_df, components=pca.to_table(spark)
    )["scores"]
