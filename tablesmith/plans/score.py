"""Score stays with a saved or deployed model. ``model`` is the path to the model folder."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bround, col

from tablesmith.execution import materialize, spread
from tablesmith.functions import sql
from tablesmith.models.risk_model import RiskModel
from tablesmith.operators.tables import drop_small_groups, nullify_missing
from tablesmith.roles import Roles
from tablesmith.sources.csv_exports import read_exports
from tablesmith.sources.outputs import OutputFolder
from tablesmith.sources.tables import from_records, read_table
from tablesmith.stays import HOSPITAL, KEY, MIN_HOSPITAL_STAYS, TARGET, STAY_ROLES

PREDICTION = f"float(probability) AS {TARGET}"

# Predicted deaths above this probability can be used as pseudo-labels.
CONFIDENCE_THRESHOLD = 0.7


def predict_stays(
    spark: SparkSession, source: str, model: str, output: str
) -> DataFrame:
    """Predict the probability of death for each stay in a table. Writes ``predictions`` as CSV."""
    scored = RiskModel.load(spark, model).score(spread(read_table(spark, source)))
    predictions = materialize(scored.selectExpr(KEY, PREDICTION))
    OutputFolder(spark, output).write_csv("predictions", predictions)
    return predictions


def predict_exports(
    spark: SparkSession, landing: str, model: str, output: str
) -> DataFrame:
    """Score one CSV export or all exports in a landing zone, tagging each prediction with its source file.

    Writes ``refused`` (files with missing features), ``quarantine`` (malformed records), the intermediate tables
    ``typed`` and ``encoded``, and ``predictions`` as CSV.
    """
    folder = OutputFolder(spark, output)
    scorer = RiskModel.load(spark, model)
    # The model's roles take precedence: an ID used as a numeric feature may be formatted as ``25102.0``.
    roles = Roles.from_pairs(
        (STAY_ROLES.by_column | scorer.input_roles.by_column).items()
    )
    exports = read_exports(spark, landing, roles, required=scorer.inputs)
    typed = folder.write_tables(
        typed=exports.typed(), refused=exports.refused(), quarantine=exports.unsound()
    )["typed"]
    encoded = folder.write_table(
        "encoded", scorer.encode(typed.select(*exports.origin, KEY, *scorer.inputs))
    )
    predictions = materialize(
        scorer.predict(encoded).selectExpr(*exports.origin, KEY, PREDICTION)
    )
    folder.write_csv("predictions", predictions)
    return predictions


def score_form_records(
    spark: SparkSession,
    records: DataFrame | Mapping[int, Mapping[str, object]],
    model: str,
) -> DataFrame:
    """Score form records, given as a DataFrame with a ``request_id`` or a mapping from request ID to form fields.

    Returns one row per request with the encoded features, ``probability``, and ``severity`` for display.
    """
    scorer = RiskModel.load(spark, model)
    if isinstance(records, Mapping):
        records = from_records(spark, records, "request_id", scorer.inputs)
    # Redelivered requests are exact duplicates, so distinct() is enough to deduplicate them.
    return scorer.score(records.distinct()).withColumn(
        "severity", bround("probability", 2)
    )


def select_pseudo_labels(
    spark: SparkSession,
    source: str,
    model: str,
    output: str,
    *,
    min_probability: float = CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Select stays whose probability of death exceeds ``min_probability``. Writes ``pseudo_labels`` as CSV."""
    scored = RiskModel.load(spark, model).score(spread(read_table(spark, source)))
    predictions = scored.selectExpr(KEY, f"probability AS {TARGET}")
    pseudo_labels = materialize(predictions.filter(col(TARGET) > min_probability))
    OutputFolder(spark, output).write_csv("pseudo_labels", pseudo_labels)
    return pseudo_labels


def build_history(
    spark: SparkSession, source: str, model: str, output: str
) -> DataFrame:
    """Join each stay's raw features to its encoded features and score on the stay key.

    Only hospitals large enough to be split are scored. Writes ``scored`` and ``history``.
    """
    folder = OutputFolder(spark, output)
    scorer = RiskModel.load(spark, model)
    stays = read_table(spark, source).select(KEY, HOSPITAL, TARGET, *scorer.inputs)
    scored = scorer.score(
        drop_small_groups(spread(stays), HOSPITAL, MIN_HOSPITAL_STAYS)
    )
    scored = folder.write_table(
        "scored",
        sql.select(scored, {"proba_death": "probability"}, [KEY, *scorer.features]),
    )
    raw_df = nullify_missing(stays, STAY_ROLES.among(scorer.inputs).continuous)
    raw_df = raw_df.withColumnsRenamed(
        {column: f"{column}_unencoded" for column in scorer.inputs}
    )
    return folder.write_table("history", raw_df.join(scored, KEY))
