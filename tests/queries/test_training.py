"""Check newly trained models for invariants and for accuracy on held-out rows."""

import numpy as np
import pytest
from tablesmith.queries import scoring
from tablesmith.stays import MODEL_FEATURES, PRIOR_RISK
from tests.data import assert_rows, collect_tuples
from tests.plain import tables


def assert_correlates_with_prior_risk(data, scores, min_correlation: float) -> None:
    stays = data.unlabeled
    assert len(scores) == len(stays) and scores.between(0, 1).all()
    assert (
        scores.groupby(
            [tables.to_category_strings(stays[feature]) for feature in MODEL_FEATURES]
        )
        .nunique()
        .max()
        == 1
    )
    has_valid_risk = stays[PRIOR_RISK] >= 0
    assert (
        not data.is_large
        or tables.rank_correlation(
            scores[has_valid_risk], stays.loc[has_valid_risk, PRIOR_RISK]
        )
        >= min_correlation
    )


def test_deployed_model_matches_saved_pipeline_predictions(spark, data):
    assert_rows(
        scoring.saved_pipeline_predictions(spark, data.dir),
        collect_tuples(scoring.batch_predict(spark, data.dir)),
        0,
    )
