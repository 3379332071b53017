"""Scoring and evaluation queries for the deployed model, which is stored as two tables in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesmith.execution import new_scratch_dir
from tablesmith.functions.values import finite_or_null
from tablesmith.models.boosting import auc_by_tree
from tablesmith.models.risk_model import RiskModel
from tablesmith.operators import metrics
from tablesmith.plans import explain, score, stack
from tablesmith.queries.data_folder import encounters, path, table
from tablesmith.stays import HOSPITAL, KEY, MODEL_FEATURES, TARGET, PRIOR_RISK, labelled


def batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of death for each unlabeled stay."""
    source_path = path(data_dir, "unlabeled_encounters")
    return score.predict_stays(
        spark, source_path, data_dir, new_scratch_dir(spark, "predictions")
    )


def saved_pipeline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the deployed model as an ML pipeline, reload it and predict each unlabeled stay's probability of death."""
    output_dir = new_scratch_dir(spark, "pipeline")
    stack.export_pipeline(spark, data_dir, output_dir)
    return stack.predict_by_pipeline(
        spark, path(data_dir, "unlabeled_encounters"), output_dir, output_dir
    )


def csv_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of death for each valid record in the CSV exports that contain all model features."""
    landing_path = path(data_dir, "csv_files")
    return score.predict_exports(
        spark, landing_path, data_dir, new_scratch_dir(spark, "inference")
    ).drop("file_path")


def score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoded features and prediction for each distinct form request."""
    scored_df = score.score_form_records(
        spark, table(spark, data_dir, "scoring_requests"), data_dir
    )
    return scored_df.select(
        "request_id", KEY, *MODEL_FEATURES, "probability", "severity"
    )


def pseudo_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select unlabeled stays with a high-confidence prediction of death."""
    source_path = path(data_dir, "unlabeled_encounters")
    return score.select_pseudo_labels(
        spark, source_path, data_dir, new_scratch_dir(spark, "pseudo-labels")
    )


def scored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw features, encoded features and probability of death for each scored stay."""
    history = score.build_history(
        spark, path(data_dir, "encounters"), data_dir, new_scratch_dir(spark, "history")
    )
    unencoded_columns = [f"{feature}_unencoded" for feature in MODEL_FEATURES]
    return history.select(
        KEY, HOSPITAL, TARGET, *unencoded_columns, *MODEL_FEATURES, "proba_death"
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the model's precision, recall, F1 and accuracy, per class and averaged."""
    return explain.report_classes(
        spark,
        path(data_dir, "encounters"),
        data_dir,
        new_scratch_dir(spark, "class-report"),
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve of the hospitals' valid risk scores as a baseline for model evaluation."""
    stays = labelled(encounters(spark, data_dir)).filter(
        f"{finite_or_null(PRIOR_RISK)} >= 0"
    )
    return metrics.roc_curve(metrics.count_labels_by_score(stays, PRIOR_RISK, TARGET))


def score_quality_by_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's confusion matrix, AUC and mean squared error, overall and per hospital."""
    metrics_df = explain.quality_by_hospital(
        encounters(spark, data_dir), RiskModel.load(spark, data_dir)
    )
    return metrics_df.select("scope", "tp", "fp", "fn", "tn", "auc", "mse")


def auc_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC on labelled stays after each boosting round and identify the best round."""
    model = RiskModel.load(spark, data_dir)
    return auc_by_tree(
        model.encode(labelled(encounters(spark, data_dir))), model.trees, TARGET
    )
