"""Hyperparameter tuning for the toxicity classifier, using cross-validation to avoid leaking held-out labels."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import batched, product
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, xxhash64

from tablesmith.execution import materialize, run_concurrently
from tablesmith.llm.rows import text_or_empty
from tablesmith.llm.toxicity import THRESHOLD, ToxicityTrainer


class CrossValidationResult(NamedTuple):
    """A trainer's true positive, false negative and false positive counts, summed over the validation folds."""

    trainer: ToxicityTrainer
    caught: int
    missed: int
    false_alarms: int

    @property
    def f1(self) -> float:
        return (
            2 * self.caught / max(2 * self.caught + self.missed + self.false_alarms, 1)
        )


def cross_validate(
    trainers: Sequence[ToxicityTrainer],
    docs: DataFrame,
    labels: DataFrame,
    folds: int = 3,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> list[CrossValidationResult]:
    """Cross-validate each trainer on all labelled texts and return results by descending F1, with ties in input order.

    Texts are deduplicated to prevent leakage between folds, and treated as toxic if any duplicate is labelled toxic.
    Null text is treated as empty; null keys and labels other than 0 and 1 are ignored. No other columns are read, so
    their names cannot collide. All counts are 0 if there are no labelled texts.
    """
    if folds < 2:
        raise ValueError("Cross-validation needs at least two folds.")
    valid_labels = (
        labels.select(key, col(label).try_cast("double"))
        .toDF("key", "toxic")
        .filter("toxic IN (0, 1)")
    )
    labelled_df = (
        docs.select(key, text_or_empty(text))
        .toDF("key", "text")
        .join(valid_labels.distinct(), "key")
    )
    examples = materialize(
        labelled_df.groupBy("text").agg(F.max("toxic").alias("toxic"))
    )
    examples = examples.withColumns(
        {"doc_id": xxhash64("text"), "fold": crc32("text") % folds}
    )

    def evaluate_fold(trainer: ToxicityTrainer, fold: int) -> Row:
        train_df = examples.filter(col("fold") != fold)
        validation_df = examples.filter(col("fold") == fold)
        is_flagged = trainer.train(train_df, train_df).score("text") >= THRESHOLD
        return (
            validation_df.select("toxic", is_flagged.alias("flagged"))
            .selectExpr(
                "count_if(toxic = 1 AND flagged)",
                "count_if(toxic = 1 AND NOT flagged)",
                "count_if(toxic = 0 AND flagged)",
            )
            .first()
        )

    counts = run_concurrently(
        docs.sparkSession,
        [partial(evaluate_fold, *args) for args in product(trainers, range(folds))],
    )
    results = [
        CrossValidationResult(trainer, *map(sum, zip(*fold_counts)))
        for trainer, fold_counts in zip(trainers, batched(counts, folds))
    ]
    return sorted(results, key=lambda result: -result.f1)
