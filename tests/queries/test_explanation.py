from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tablesmith.queries import explanation
from tablesmith.stays import (
    CATEGORICAL_COLUMNS,
    BINARY_COLUMNS,
    KEY,
    CONTINUOUS_COLUMNS,
    MODEL_FEATURES,
    TARGET,
)
from tests.data import assert_rows
from tests.plain import tables, text
from tests.plain.model import ReferenceModel, sigmoid


@pytest.fixture(scope="module")
def model(data):
    return ReferenceModel.deployed(data)


def test_contributions_match_exact_shapley_values(spark, data, model):
    encoded = model.encode(data.stays)
    columns = (
        model.margin(encoded, known=()),
        model.margin(encoded),
        *model.shapley(encoded).to_numpy().T,
    )
    assert_rows(
        explanation.shapley_values(spark, data.dir), zip(data.stays[KEY], *columns)
    )


def test_feature_importance_is_mean_absolute_contribution(spark, data, model):
    columns = []
    for stays in (data.stays, data.unlabeled):
        importance = model.shapley(model.encode(stays)).abs().mean().sort_index()
        columns += [
            importance,
            importance.rank(ascending=False, method="first").astype(int),
        ]
    assert_rows(
        explanation.feature_importance(spark, data.dir),
        pd.concat(columns, axis=1).reset_index(),
    )


def test_decision_paths_accumulate_contributions_from_base_value(spark, data, model):
    requests = {
        request["request_id"]: request for request in data.rows("scoring_requests")
    }
    encoded = model.encode(list(requests.values()))
    expected = []
    for request_id, margin, shap_values in zip(
        requests,
        model.margin(encoded, known=()),
        model.shapley(encoded).to_dict("records"),
    ):
        for step, feature in enumerate(
            sorted(
                shap_values, key=lambda name: (round(abs(shap_values[name]), 9), name)
            ),
            1,
        ):
            margin += shap_values[feature]
            expected.append(
                (request_id, feature, step, shap_values[feature], sigmoid(margin))
            )
    assert_rows(explanation.decision_paths(spark, data.dir), expected)


def test_failure_analysis_correlates_correctness_with_continuous_features(
    spark, data, model
):
    stays = data.labelled
    imputed = stays[list(CONTINUOUS_COLUMNS)].fillna(
        data.stays[list(CONTINUOUS_COLUMNS)].mean().fillna(0).round(9)
    )
    is_correct = (model.margin(model.encode(stays)) > 0) == stays[TARGET]
    is_val = stays[KEY] % 2 == 0
    names = {
        (True, True): "both",
        (True, False): "val",
        (False, True): "test",
        (False, False): "neither",
    }
    expected = []
    for column in CONTINUOUS_COLUMNS:
        val, test = (
            tables.rank_correlation(imputed.loc[mask, column], is_correct[mask])
            for mask in (is_val, ~is_val)
        )
        expected.append((column, val, test, names[abs(val) >= 0.01, abs(test) >= 0.01]))
    assert_rows(explanation.failure_analysis(spark, data.dir), expected)


def test_pair_interactions_match_brute_force_h_statistic(spark, small_data):
    model = ReferenceModel.deployed(small_data)
    encoded = model.encode(small_data.stays)
    n = len(encoded)

    def compute_partial_dependence(*fixed):
        grid = {
            name: (np.repeat if name in fixed else np.tile)(encoded[name].to_numpy(), n)
            for name in encoded
        }
        means = model.margin(pd.DataFrame(grid)).reshape(n, n).mean(axis=1)
        return means - means.mean()

    main_effects = {name: compute_partial_dependence(name) for name in MODEL_FEATURES}
    strengths = []
    for a, b in combinations(sorted(MODEL_FEATURES), 2):
        joint = compute_partial_dependence(a, b)
        interaction_var = np.square(joint - main_effects[a] - main_effects[b]).mean()
        strengths.append(
            (
                a,
                b,
                (
                    interaction_var / np.square(joint).mean()
                    if interaction_var >= 1e-18
                    else 0.0
                ),
            )
        )
    expected = [
        (*row, rank)
        for rank, row in enumerate(sorted(strengths, key=lambda row: -row[2]), 1)
    ]
    assert_rows(explanation.pair_interactions(spark, small_data.dir), expected)


def test_feature_statistics_by_bin(spark, data, model):
    stays = data.labelled
    encoded = model.encode(data.labelled)
    expected = []
    scores = pd.Series(sigmoid(model.margin(encoded)))
    for feature in set(MODEL_FEATURES) - set(BINARY_COLUMNS):
        values = stays[feature].astype(float)
        encoder = model.encoders[feature]
        lo, hi = values.min(), values.max()
        bins = np.minimum(9, np.floor(10 * (values - lo) / (hi - lo)))
        for bin_no in range(10):
            midpoint = lo + (bin_no + 0.5) * (hi - lo) / 10
            in_bin = bins == bin_no
            perturbed = encoded.assign(
                **{feature: (midpoint - encoder["centre"]) / encoder["spread"]}
            )
            observed = (
                in_bin.sum(),
                stays.loc[in_bin, TARGET].mean(),
                scores[in_bin].mean(),
            )
            expected.append(
                (
                    feature,
                    bin_no,
                    midpoint,
                    *observed,
                    sigmoid(model.margin(perturbed)).mean(),
                )
            )
    assert_rows(explanation.feature_statistics(spark, data.dir), expected)


def test_exemplar_is_first_high_confidence_true_positive(spark, data, model):
    scores, expected = model.score(data.stays), []
    dictionary = pd.DataFrame(data.rows("column_dictionary")).dropna(subset="category")
    groups = dictionary.groupby("variable_name")["category"].min()
    for index in np.flatnonzero((data.stays[TARGET] == 1) & (scores > 0.8))[:1]:
        stay = data.stays.iloc[index]
        for column in (*CONTINUOUS_COLUMNS, *BINARY_COLUMNS, *CATEGORICAL_COLUMNS):
            values = (
                (None, stay[column])
                if column in CATEGORICAL_COLUMNS
                else (text.number(stay[column]), None)
            )
            expected.append(
                (column, stay[KEY], scores[index], groups.get(column), *values)
            )
    assert_rows(explanation.exemplar_case(spark, data.dir), expected)
