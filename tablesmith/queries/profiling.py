"""Profiling queries for hospital stays: value counts, missing values, distributions, drift and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablesmith.execution import new_scratch_dir, spread
from tablesmith.operators import binning, missingness, profiling, quantiles, spearman
from tablesmith.operators.density import exact_density
from tablesmith.operators.imputing import fill_missing
from tablesmith.operators.moments import column_means
from tablesmith.operators.pearson import pearson
from tablesmith.plans.explore import explore
from tablesmith.queries.data_folder import encounters, path, unlabeled_encounters
from tablesmith.stays import (
    CATEGORICAL_COLUMNS,
    BINARY_COLUMNS,
    HOSPITAL,
    KEY,
    CONTINUOUS_COLUMNS,
    NON_NEGATIVE_COLUMNS,
    TARGET,
    PRIOR_RISK,
    labelled,
)

# Columns with at least this many distinct values are unsuitable as categorical features.
CARDINALITY_THRESHOLD = 30_000

# Candidate columns for feature crosses.
CROSS_CANDIDATES = (
    "ventilated_apache",
    "apache_3j_diagnosis",
    "bmi",
    "hospital_admit_source",
    "apache_2_diagnosis",
    "icu_admit_source",
    "apache_2_bodysystem",
    "icu_type",
    "apache_3j_bodysystem",
    "solid_tumor_with_metastasis",
    "elective_surgery",
    "immunosuppression",
    "arf_apache",
    "intubated_apache",
    "cirrhosis",
)

# Top continuous features of a model trained on all columns, in descending order of importance.
TOP_MEASURES = (
    "apache_4a_hospital_death_prob",
    "age",
    "apache_4a_icu_death_prob",
    "d1_spo2_min",
    "d1_bun_min",
    "d1_heartrate_min",
    "d1_resprate_max",
    "d1_resprate_min",
    "d1_wbc_min",
    "d1_temp_max",
    "d1_heartrate_max",
    "d1_temp_min",
    "d1_sodium_max",
    "d1_lactate_min",
    "d1_bun_max",
    "d1_glucose_min",
    "d1_platelets_min",
    "d1_arterial_ph_min",
    "d1_mbp_noninvasive_min",
    "pre_icu_los_days",
    "d1_sysbp_min",
    "wbc_apache",
    "d1_mbp_min",
    "bun_apache",
    "d1_sysbp_noninvasive_min",
    "gcs_verbal_apache",
    "resprate_apache",
)

_OUTCOME_NAMES = {
    "n_negative": "n_survived",
    "n_positive": "n_died",
    "rate": "death_rate",
}


def _train_and_unlabeled(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "train": encounters(spark, data_dir),
        "unlabeled": unlabeled_encounters(spark, data_dir),
    }


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count present and missing values per column, with the min, max, sum and mean of numeric columns."""
    return profiling.column_profile(
        encounters(spark, data_dir), [TARGET, *CONTINUOUS_COLUMNS, *BINARY_COLUMNS]
    )


def cardinality_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's exact distinct count and flag those below the categorical cardinality threshold."""
    counts = profiling.cardinalities(encounters(spark, data_dir))
    return counts.withColumn("few_enough", col("n_distinct") < CARDINALITY_THRESHOLD)


def approx_cross_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every two-way and three-way cross of the candidate columns."""
    stays = spread(encounters(spark, data_dir).select(*CROSS_CANDIDATES))
    return profiling.cross_cardinalities(stays, CROSS_CANDIDATES)


def value_counts_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for categorical and binary columns, overall and by outcome."""
    counts = profiling.value_counts(
        encounters(spark, data_dir), CATEGORICAL_COLUMNS + BINARY_COLUMNS, TARGET
    )
    return counts.withColumnsRenamed(_OUTCOME_NAMES)


def death_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the death rate and its 95% confidence interval for each categorical value."""
    rates = profiling.outcome_rates(
        labelled(encounters(spark, data_dir)), CATEGORICAL_COLUMNS, TARGET
    )
    return rates.withColumnsRenamed(_OUTCOME_NAMES)


def risk_validity_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize outcomes by whether a stay's prior risk or waiting time is negative, missing or valid."""
    segments = profiling.validity_segments(
        encounters(spark, data_dir), NON_NEGATIVE_COLUMNS, TARGET
    )
    return segments.withColumnsRenamed(_OUTCOME_NAMES)


def completeness_by_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's completeness, overall and per hospital."""
    return missingness.completeness(encounters(spark, data_dir), HOSPITAL)


def nullity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's missingness pattern, ranked from least to most complete."""
    return missingness.presence_patterns(encounters(spark, data_dir), KEY)


def nullity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missingness correlation for each pair of columns."""
    return missingness.gap_correlations(encounters(spark, data_dir))


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 100 equal-width bins for each continuous column."""
    return binning.histograms(encounters(spark, data_dir), CONTINUOUS_COLUMNS, bins=100)


def numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each continuous column's distribution between training and unlabeled stays, using ten shared bins."""
    return binning.compare_histograms(
        _train_and_unlabeled(spark, data_dir), CONTINUOUS_COLUMNS
    )


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare categorical and binary value frequencies between training and unlabeled stays."""
    return profiling.compare_frequencies(
        _train_and_unlabeled(spark, data_dir), CATEGORICAL_COLUMNS + BINARY_COLUMNS
    )


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2D histograms by outcome for each pair of the top ten continuous features."""
    return binning.pair_grids(
        labelled(encounters(spark, data_dir)), TOP_MEASURES[:10], TARGET
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of the minimum first-day heart rate per body system."""
    return quantiles.box_statistics(
        encounters(spark, data_dir), "d1_heartrate_min", "apache_3j_bodysystem"
    )


def approx_hospital_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each continuous column per hospital."""
    return quantiles.approximate_quartiles(
        spread(encounters(spark, data_dir)), CONTINUOUS_COLUMNS, HOSPITAL
    )


def grouped_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact kernel density estimate of the minimum first-day respiratory rate per admission source."""
    return exact_density(
        encounters(spark, data_dir), "d1_resprate_min", "icu_admit_source"
    )


def prior_risk_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the hospitals' valid risk scores by outcome, using shared bin edges."""
    valid_stays = labelled(encounters(spark, data_dir)).filter(f"{PRIOR_RISK} >= 0")
    return binning.grouped_histogram(valid_stays, PRIOR_RISK, TARGET, shared_edges=True)


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the EDA report and summarize its density curves per continuous column and hospital."""
    source_paths = path(data_dir, "encounters"), path(data_dir, "column_dictionary")
    return explore(spark, *source_paths, new_scratch_dir(spark, "exploration")).drop(
        "heights"
    )


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations among the continuous columns and the target, using pairwise-complete rows."""
    return pearson(encounters(spark, data_dir), [*CONTINUOUS_COLUMNS, TARGET])


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman correlations among mean-imputed continuous columns to find redundant features."""
    stays = encounters(spark, data_dir).select(*CONTINUOUS_COLUMNS)
    return spearman.spearman(
        fill_missing(stays, column_means(stays, CONTINUOUS_COLUMNS, decimals=9)),
        CONTINUOUS_COLUMNS,
    )


def spearman_pairwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman correlations among the top features, using pairwise-complete rows without imputation."""
    return spearman.spearman_pairwise(
        spread(encounters(spark, data_dir).select(*TOP_MEASURES)), TOP_MEASURES
    )
