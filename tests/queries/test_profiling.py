import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tablesmith.queries import profiling
from tablesmith.stays import CATEGORICAL_COLUMNS, HOSPITAL, CONTINUOUS_COLUMNS, TARGET
from tests.data import assert_rows, collect_tuples
from tests.plain import tables


def test_pearson_uses_pairwise_complete_rows(spark, data):
    values = data.stays[[*CONTINUOUS_COLUMNS, TARGET]].astype(float)
    assert_rows(
        profiling.pearson_matrix(spark, data.dir),
        tables.matrices_to_pair_rows(
            tables.count_cooccurrences(values.notna()), values.corr()
        ),
    )


def test_spearman_ranks_mean_imputed_values(spark, data):
    ranks = tables.impute_mean(data.stays[list(CONTINUOUS_COLUMNS)], decimals=9).rank()
    assert_rows(
        profiling.spearman_matrix(spark, data.dir),
        tables.matrices_to_pair_rows(ranks.corr()),
    )


def test_pairwise_spearman_ranks_pairwise_complete_rows(spark, data):
    values = data.stays[list(profiling.TOP_MEASURES)]
    expected = tables.matrices_to_pair_rows(
        tables.count_cooccurrences(values.notna()), values.corr("spearman")
    )
    assert_rows(profiling.spearman_pairwise(spark, data.dir), expected)


def test_nullity_correlation_matches_pandas(spark, data):
    null_mask = data.stays.isna().loc[:, lambda mask: mask.nunique() == 2]
    assert_rows(
        profiling.nullity_correlation(spark, data.dir),
        tables.matrices_to_pair_rows(
            tables.count_cooccurrences(null_mask), null_mask.corr()
        ),
    )


def test_approx_cross_cardinality_is_close_to_exact_count(spark, data):
    codes = {
        column: pd.factorize(data.stays[column])[0] + 1
        for column in profiling.CROSS_CANDIDATES
    }
    estimates = {
        (name, size): estimate
        for name, size, estimate in collect_tuples(
            profiling.approx_cross_cardinality(spark, data.dir)
        )
    }
    errors = []
    for prefix, size in (("paired", 2), ("threed", 3)):
        for columns in combinations(codes, size):
            exact_count = len(
                np.unique(
                    sum(codes[column] << 20 * i for i, column in enumerate(columns))
                )
            )
            error = abs(
                estimates.pop(("_".join((prefix, *columns)), size)) - exact_count
            )
            errors.append(0 if error <= 2 else error / exact_count)
    assert not estimates and max(errors) <= 0.1 and np.quantile(errors, 0.95) <= 0.05


def test_approx_quartiles_are_within_one_percent_rank_error(spark, data):
    estimates = {
        row[:2]: row[2:]
        for row in collect_tuples(profiling.approx_hospital_quartiles(spark, data.dir))
    }
    for hospital, stays in data.stays.groupby(HOSPITAL):
        for column in CONTINUOUS_COLUMNS:
            if n := len(values := np.sort(stays[column].dropna())):
                n_values, *quartiles = estimates.pop((hospital, column))
                assert n_values == n and quartiles == sorted(quartiles)
                for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
                    min_rank, max_rank = np.clip(
                        [
                            math.floor((quantile - 0.01) * n),
                            math.ceil((quantile + 0.01) * n) + 1,
                        ],
                        1,
                        n,
                    )
                    assert values[min_rank - 1] <= estimate <= values[max_rank - 1]
    assert not estimates


def test_death_rate_intervals_approximate_bootstrap_intervals(spark, data):
    rows = collect_tuples(profiling.death_rate_intervals(spark, data.dir))
    expected_counts = {
        (column, value, len(outcomes), outcomes.sum())
        for column in CATEGORICAL_COLUMNS
        for value, outcomes in data.labelled.groupby(column)[TARGET]
    }
    assert {row[:4] for row in rows} == expected_counts
    for _, _, *stats in rows:
        tables.assert_bootstrap_interval(*stats)


def test_eda_report_summarizes_every_density_curve(spark, data):
    curves = {
        row[:2]: row[2:]
        for row in collect_tuples(profiling.eda_report(spark, data.dir))
    }
    numeric_columns = {
        row["variable_name"]
        for row in data.rows("column_dictionary")
        if row["data_type"] in ("integer", "numeric")
    }
    for hospital, stays in data.stays.groupby(HOSPITAL):
        for column in numeric_columns & set(CONTINUOUS_COLUMNS):
            values = stays[column].fillna(0).to_numpy()
            if values.min() < values.max():
                bandwidth, densities = tables.estimate_kernel_density(values)
                *exact_stats, peak, mean = curves.pop((column, hospital))
                assert exact_stats == pytest.approx(
                    [len(values), values.min(), values.max(), bandwidth], rel=1e-9
                )
                assert (peak, mean) == pytest.approx(
                    (densities.max(), densities.mean()), rel=0.01
                )
    assert not curves
