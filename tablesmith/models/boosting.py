"""Gradient-boosted trees, with the number of trees selected on a validation set."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit, xxhash64

from tablesmith.execution import create_local_df
from tablesmith.functions import sql
from tablesmith.models.binned_rows import LOGISTIC
from tablesmith.models.joint_training import FitSpec, JointTraining
from tablesmith.models.settings import Boosting
from tablesmith.models.trees import TreeEnsemble
from tablesmith.operators import metrics
from tablesmith.operators.cells import explode_with_position
from tablesmith.operators.ranking import report_rank

# Indicator column that flags the validation rows of a training set.
IS_VALIDATION = "_validates"
VALIDATION_ODDS = 10


def train_validated(
    encoded_df: DataFrame,
    features: Sequence[str],
    settings: Sequence[Boosting],
    *,
    key: str,
    label: str,
    loss: str = LOGISTIC,
) -> JointTraining:
    """Train one model per entry in ``settings``, using a shared validation set.

    Features must be numeric with no missing values. If there is no validation indicator column and any model leaves
    ``rounds`` unset, about 10% of the rows are held out, unless that would leave no training rows.
    """
    is_validation = lit(False)
    if IS_VALIDATION in encoded_df.columns:
        is_validation = col(IS_VALIDATION)
    elif any(config.rounds is None for config in settings):
        is_sampled = xxhash64(lit(IS_VALIDATION), key) % VALIDATION_ODDS == 0
        is_validation = (
            is_validation if encoded_df.filter(~is_sampled).isEmpty() else is_sampled
        )
    fits = [FitSpec(config, tuple(features), held_out=1) for config in settings]
    return JointTraining(
        encoded_df, fits, key=key, label=label, fold=is_validation, loss=loss
    ).run()


def auc_by_tree(encoded_df: DataFrame, trees: TreeEnsemble, label: str) -> DataFrame:
    """Compute the model's exact AUC after each ``tree_no``. ``is_best`` flags the first tree with the highest AUC."""
    counts = trees.count_alike(
        encoded_df,
        {
            "positives": f"{sql.quote(label)} = 1",
            "negatives": f"{sql.quote(label)} = 0",
        },
    )
    margins = counts.select(
        "positives", "negatives", trees.running_margins().alias("margins")
    )
    score_counts = explode_with_position(
        margins, "margins", ["positives", "negatives"], names="position, score"
    )
    auc_df = metrics.auc(
        metrics.merge_label_counts(score_counts, ["position"]), ["position"]
    )
    trees_df = create_local_df(
        encoded_df.sparkSession, enumerate(trees.trees), "position int, tree_no long"
    )
    is_best = col("auc").isNotNull() & (report_rank(desc("auc"), "tree_no") == 1)
    return trees_df.join(auc_df, "position", "left").select(
        "tree_no", "auc", is_best.alias("is_best")
    )


def keep_best_trees(
    trees: TreeEnsemble, validation_df: DataFrame, label: str
) -> TreeEnsemble:
    """Truncate the ensemble at its best validation AUC. Keep all trees if the validation set has only one class."""
    best = (
        auc_by_tree(validation_df, trees.without_unused_features(), label)
        .filter("is_best")
        .collect()
    )
    return trees.through(best[0].tree_no) if best else trees


def learning_curve(
    staged_df: DataFrame, probabilities_col: str, label: str, validation_expr: str
) -> DataFrame:
    """Compute ``train_log_loss``, ``val_log_loss`` and the exact ``val_auc`` for each ``round``, starting at 1.

    ``probabilities_col`` is an array column with each row's prediction after each round. ``validation_expr`` is a SQL
    predicate that is true for validation rows and false for training rows.
    """
    flagged = staged_df.select(
        probabilities_col,
        col(label).alias("label"),
        expr(validation_expr).alias("validates"),
    )
    scores = explode_with_position(
        flagged, probabilities_col, ["label", "validates"], names="position, score"
    )
    loss = "-ln(greatest(if(label = 1, score, 1 - score), 1e-15))"
    losses = scores.groupBy("position").agg(
        expr(f"avg({loss}) FILTER (WHERE NOT validates)").alias("train_log_loss"),
        expr(f"avg({loss}) FILTER (WHERE validates)").alias("val_log_loss"),
    )
    auc_df = metrics.auc(
        metrics.count_labels_by_score(
            scores.filter("validates"), "score", "label", ["position"]
        ),
        ["position"],
    )
    curve = losses.join(auc_df, "position", "left")
    return curve.selectExpr(
        "position + 1 AS round", "train_log_loss", "val_log_loss", "auc AS val_auc"
    )
