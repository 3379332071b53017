"""Explainability queries for the deployed model, which is stored as two tables in the data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tablesmith.execution import new_scratch_dir, repartition_for_compute
from tablesmith.models import dependence, interactions, shapley
from tablesmith.models.risk_model import RiskModel
from tablesmith.plans import explain
from tablesmith.queries.data_folder import encounters, stay_paths, table
from tablesmith.stays import KEY, MODEL_FEATURES, TARGET, labelled

CONTRIBUTION_COLUMNS = tuple(f"{feature}_contribution" for feature in MODEL_FEATURES)


def shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each stay's margin into a base value and one Shapley value per feature."""
    explanations = explain.explain_stays(
        encounters(spark, data_dir), RiskModel.load(spark, data_dir)
    )
    return explanations.select(KEY, "base_value", "margin", *CONTRIBUTION_COLUMNS)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by mean absolute Shapley value, separately for labelled and unlabeled stays."""
    ranked = explain.rank_features(
        spark, *stay_paths(data_dir), data_dir, new_scratch_dir(spark, "importances")
    )
    return ranked.select(
        "feature",
        "train_importance",
        "train_rank",
        "unlabeled_importance",
        "unlabeled_rank",
    )


def decision_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace cumulative feature contributions from the base value to the score for each distinct form request."""
    model = RiskModel.load(spark, data_dir)
    requests = repartition_for_compute(
        table(spark, data_dir, "scoring_requests")
        .select("request_id", *model.features)
        .distinct()
    )
    return shapley.decision_paths(
        model.encode(requests), model.trees, keep=["request_id"]
    )


def failure_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find continuous features associated with model errors and check their consistency across two splits.

    The deployed model was not trained on these stays, so all are held out: even keys as 'val', odd keys as 'test'.
    """
    split_expr = when(col(KEY) % 2 == 0, "val").otherwise("test")
    return explain.analyse_failures(
        encounters(spark, data_dir), RiskModel.load(spark, data_dir), split_expr
    )


def pair_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's interaction strength for each feature pair on the current stays."""
    model = RiskModel.load(spark, data_dir)
    return interactions.pair_interactions(
        model.encode(encounters(spark, data_dir)), model.trees
    )


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize outcome, prediction and partial dependence over ten bins of each numeric feature."""
    model = RiskModel.load(spark, data_dir)
    return dependence.feature_statistics(
        labelled(encounters(spark, data_dir)), model, TARGET
    )


def exemplar_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record of one high-confidence true positive, organized by column group."""
    dictionary = table(spark, data_dir, "column_dictionary")
    return explain.exemplar(
        encounters(spark, data_dir), RiskModel.load(spark, data_dir), dictionary
    )
