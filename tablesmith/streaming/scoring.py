"""Incremental scoring of form requests and CSV exports with a fixed model."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tablesmith.execution import run_concurrently, create_local_df, spread
from tablesmith.functions import sql
from tablesmith.models.risk_model import RiskModel
from tablesmith.sources.csv_exports import CsvExports, large_records
from tablesmith.sources.outputs import OutputFolder
from tablesmith.stays import KEY
from tablesmith.streaming.arrivals import create_file_stream_reader, process_new_files
from tablesmith.streaming.tables import (
    UpsertTable,
    run_available_now,
    append_batch_to_log,
)

_PREDICTION_SCHEMA = f"{KEY} long, saved_at timestamp, file_id long, probability double"


def score_requests(
    spark: SparkSession,
    inbox: str,
    model: str,
    output: str,
    *,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Score the form requests that land in ``inbox`` as Parquet files, exactly once per request.

    A request can be redelivered at any time, so the deduplication state has no watermark and is kept on disk.
    Appends to ``scores`` and returns all scores so far.
    """
    folder = OutputFolder(spark, output)
    scorer = RiskModel.load(spark, model)
    fields = ", ".join(f"{sql.quote(column)} string" for column in scorer.inputs)
    requests = create_file_stream_reader(spark, files_per_batch).schema(
        f"request_id long, sent_at timestamp, {KEY} long, {fields}"
    )
    scores = scorer.score(requests.parquet(inbox).dropDuplicates(["request_id"])).drop(
        "margin"
    )
    run_available_now(
        scores.writeStream.format("parquet").option("path", folder.path("scores")),
        folder,
    )
    return spark.read.schema(scores.schema).parquet(folder.path("scores"))


def _get_latest_predictions(predictions: DataFrame) -> DataFrame:
    latest = F.max(struct("saved_at", "file_id", "probability"))
    return predictions.groupBy(KEY).agg(latest.alias("newest")).select(KEY, "newest.*")


def get_prediction_table(folder: OutputFolder) -> UpsertTable:
    """Return the table holding each stay's latest prediction by ``saved_at``, regardless of file arrival order."""
    return UpsertTable(folder.subfolder("predictions"), [KEY], _get_latest_predictions)


def score_export_batch(
    files: DataFrame,
    batch_id: int,
    scorer: RiskModel,
    folder: OutputFolder,
    landing: str,
) -> None:
    """Score one batch of landed exports, reading large files in splits. Idempotent."""
    roles = replace(scorer.input_roles, ids=(KEY,))
    large_file_records = None
    if "uri" in files.columns:
        large_files = files.filter("uri IS NOT NULL")
        files = files.filter("uri IS NULL")
        # Safe to collect: a batch has at most ``files_per_batch`` files.
        uris = [row.uri for row in large_files.select("uri").collect()]
        large_file_records = large_records(
            large_files, landing, col("_metadata.file_path").isin(uris)
        )
    exports = CsvExports(
        spread(files),
        roles,
        ("file_id", "file_path", "saved_at"),
        scorer.inputs,
        large=large_file_records,
    )
    predictions = scorer.score(exports.typed()).select(
        KEY, "saved_at", "file_id", "probability"
    )
    run_concurrently(
        folder.spark,
        [
            lambda: get_prediction_table(folder).upsert(predictions),
            lambda: append_batch_to_log(folder, "refused", batch_id, exports.refused()),
            lambda: append_batch_to_log(
                folder, "quarantine", batch_id, exports.unsound()
            ),
        ],
    )


def score_inbox(
    spark: SparkSession,
    landing: str,
    model: str,
    output: str,
    *,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Score CSV exports as they land. Predictions from an amended file replace those from an earlier one.

    Upserts into and returns ``predictions``. Logs rejected files to ``refused`` and invalid records to ``quarantine``.
    """
    folder = OutputFolder(spark, output)
    score_batch = partial(
        score_export_batch,
        scorer=RiskModel.load(spark, model),
        folder=folder,
        landing=landing,
    )
    process_new_files(
        folder, {"exports": landing}, score_batch, files_per_batch, in_parts=".csv"
    )
    predictions = get_prediction_table(folder)
    return (
        predictions.read()
        if predictions.exists()
        else create_local_df(spark, [], _PREDICTION_SCHEMA)
    )
