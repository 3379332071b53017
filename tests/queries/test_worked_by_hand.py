"""Small cases with hand-computed results that complement the SQL comparison tests."""

import math

from tablesmith.execution import create_local_df
from tablesmith.operators.profiling import compare_frequencies
from tablesmith.queries.profiling import prior_risk_by_outcome
from tablesmith.stays import TARGET, PRIOR_RISK
from tests.data import assert_rows


def test_risk_histogram_skips_invalid_values_and_shares_bin_edges_across_outcomes(
    spark, tmp_path
):
    risks = [
        (0, -1.0),
        (0, 0.0),
        (0, 0.25),
        (0, None),
        (1, 1.0),
        (1, -1.0),
        (1, math.nan),
        (None, 7.0),
    ]
    create_local_df(spark, risks, f"{TARGET} int, {PRIOR_RISK} double").write.parquet(
        f"{tmp_path}/encounters.parquet"
    )
    nonempty_bins = {(0, 0), (0, 2), (1, 9)}
    expected = [
        (died, i, i / 10, (i + 1) / 10, int((died, i) in nonempty_bins))
        for died in (0, 1)
        for i in range(10)
    ]
    assert_rows(prior_risk_by_outcome(spark, str(tmp_path)), expected)


def test_category_missing_from_one_table_has_zero_frequency(spark):
    values_by_table = {"old": ["a", "a", "b", "b", None], "new": ["b", "B", "B", "B"]}
    tables = {
        name: create_local_df(spark, zip(values), "x string")
        for name, values in values_by_table.items()
    }
    expected = [
        ("x", "a", 2, 0, 0.5, 0.0),
        ("x", "b", 2, 1, 0.5, 0.25),
        ("x", "B", 0, 3, 0.0, 0.75),
    ]
    assert_rows(compare_frequencies(tables, ["x"]), expected)
