"""Tests for cross-validation of the toxicity classifier. All texts and insults are synthetic."""

import pytest

from tablesmith.execution import create_local_df
from tablesmith.llm.toxicity import ToxicityTrainer
from tablesmith.llm.toxicity_tuning import CrossValidationResult, cross_validate
from tests.llm.corpus import make_documents, with_conflicting_columns
from tests.llm.test_toxicity import EXAMPLE_LABELS, EXAMPLES, LABEL_SCHEMA


def test_evaluates_each_distinct_text_once_and_ranks_best_trainer_first(spark):
    duplicate_and_empty_rows = [
        (500, EXAMPLES[0][1], "aa", "s"),
        (501, None, None, None),
        (502, "", "aa", "s"),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*EXAMPLES, EXAMPLES[4], *duplicate_and_empty_rows])
    )
    labels = create_local_df(
        spark,
        [*EXAMPLE_LABELS, (500, 0), (501, 0), (502, 0), (None, 1), (1, None), (2, 7)],
        LABEL_SCHEMA,
    )
    baseline_trainer = ToxicityTrainer(min_evidence=1e9)
    default_trainer = ToxicityTrainer()
    assert cross_validate(
        [baseline_trainer, default_trainer], docs, labels, folds=2
    ) == [
        CrossValidationResult(default_trainer, 60, 0, 0),
        CrossValidationResult(baseline_trainer, 0, 60, 0),
    ]


def test_empty_input_returns_zero_counts(spark):
    docs = make_documents(spark, [])
    labels = create_local_df(spark, [], LABEL_SCHEMA)
    (result,) = cross_validate([ToxicityTrainer()], docs, labels, folds=2)
    assert result[1:] == (0, 0, 0) and result.f1 == 0
    with pytest.raises(ValueError):
        cross_validate([ToxicityTrainer()], docs, labels, folds=1)
