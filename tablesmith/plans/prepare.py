"""Prepare raw stays for modelling: cast types, split, fit the encoder on the training set, and encode.

:func:`prepare` runs all stages. Each stage can also run independently, given the previous stage's output path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tablesmith.execution import materialize, run_concurrently, create_local_df, spread
from tablesmith.functions import sql
from tablesmith.functions.values import as_integer
from tablesmith.operators.dictionary import collect_roles, derive_roles
from tablesmith.operators.draws import mark_sample, stratified_split
from tablesmith.operators.encoding import TableEncoder
from tablesmith.operators.tables import (
    require_columns,
    small_group_report,
    union_with_tag,
    cast_by_role,
    union_all,
)
from tablesmith.roles import Roles
from tablesmith.sources.csv_exports import read_exports
from tablesmith.sources.fitted_state import load_encoder, save_encoder
from tablesmith.sources.outputs import OutputFolder
from tablesmith.sources.tables import read_table, read_malformed_csv_records
from tablesmith.stays import (
    DICTIONARY_CORRECTIONS,
    HOSPITAL,
    ID_COLUMNS,
    KEY,
    MIN_HOSPITAL_STAYS,
    TARGET,
    STAY_ROLES,
    labelled,
)

KNOWN_CORRECTIONS = tuple(
    f"{name}={role or ''}" for name, role in DICTIONARY_CORRECTIONS.items()
)


def stay_roles(spark: SparkSession, state: str | None) -> Roles:
    """Return the column roles of the encoder saved in ``state``, or the default roles if no folder is given."""
    return load_encoder(OutputFolder(spark, state)).roles if state else STAY_ROLES


def split_by_hospital(stays: DataFrame, seed: int = 0) -> DataFrame:
    """Add a ``split`` column, stratified by outcome within each hospital. Drop hospitals with too few stays."""
    return stratified_split(
        stays, KEY, TARGET, group=HOSPITAL, min_group_rows=MIN_HOSPITAL_STAYS, seed=seed
    )


def type_stays(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    name: str = "typed",
    roles_from: str | None = None,
) -> DataFrame:
    """Select the known columns from a raw table or CSV file and cast them by role.

    ``roles_from`` is a folder with a saved encoder whose roles replace the defaults. Writes ``typed``. CSV
    records with the wrong field count go to ``typed_unsound``, and rows whose string key cannot be parsed as an
    integer go to ``typed_keyless``.
    """
    folder = OutputFolder(spark, output)
    raw_df = spread(read_table(spark, source))
    require_columns(raw_df, [KEY], "the key")
    if source.endswith(".csv"):
        folder.write_table(f"{name}_unsound", read_malformed_csv_records(spark, source))
    if dict(raw_df.dtypes)[KEY] == "string":
        has_invalid_key = expr(as_integer(KEY)).isNull()
        folder.write_table(f"{name}_keyless", raw_df.filter(has_invalid_key))
        raw_df = raw_df.filter(~has_invalid_key)
    return folder.write_table(name, cast_by_role(raw_df, stay_roles(spark, roles_from)))


def split_stays(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    labelled_only: bool = False,
    seed: int = 0,
) -> DataFrame:
    """Split stays into train, validation and test sets within each hospital.

    Writes ``split``, with all columns and a partition per set, and ``split_report``, which counts the rows
    and hospitals that were dropped.
    """
    folder, stays = OutputFolder(spark, output), read_table(spark, source)
    stays = labelled(stays) if labelled_only else stays
    split_df, _ = run_concurrently(
        spark,
        [
            lambda: folder.write_table(
                "split", split_by_hospital(spread(stays), seed), partition_by=["split"]
            ),
            lambda: folder.write_json(
                "split_report", small_group_report(stays, HOSPITAL, MIN_HOSPITAL_STAYS)
            ),
        ],
    )
    return split_df


def fit_encoder(
    spark: SparkSession, source: str, output: str, *, roles_from: str | None = None
) -> TableEncoder:
    """Fit imputation values, scaling parameters and vocabularies, using only training rows if the table is split.

    See :func:`type_stays` for ``roles_from``. Writes ``encoder``.
    """
    stays = read_table(spark, source)
    train_df = stays.filter("split = 'train'") if "split" in stays.columns else stays
    encoder = TableEncoder.fit(
        train_df, stay_roles(spark, roles_from).among(stays.columns)
    )
    save_encoder(OutputFolder(spark, output), encoder)
    return encoder


def encode_stays(
    spark: SparkSession,
    source: str,
    state: str,
    output: str,
    *,
    unlabeled: str | None = None,
) -> DataFrame:
    """Encode stays with the encoder saved in the folder ``state``, without refitting.

    The input may contain a subset of the fitted columns, but every known non-ID column must have fitted
    state. Writes ``encoded``; the ``unlabeled`` table, if given, is unioned in as a split of that name.
    """
    encoder = load_encoder(OutputFolder(spark, state))
    stays = spread(read_table(spark, source))
    if unlabeled:
        stays = union_all(
            [stays, read_table(spark, unlabeled).withColumn("split", lit("unlabeled"))]
        )
    encoder.require_state(
        set(STAY_ROLES.among(stays.columns).by_column)
        - {*ID_COLUMNS, *encoder.roles.ids}
    )
    partition_by = ["split"] if "split" in stays.columns else []
    return OutputFolder(spark, output).write_table(
        "encoded", encoder.transform(stays), partition_by
    )


def prepare(
    spark: SparkSession, source: str, unlabeled: str, output: str, *, seed: int = 0
) -> DataFrame:
    """Run the full preparation pipeline. Held-out and unlabeled rows do not leak into the fitted state."""
    folder = OutputFolder(spark, output)
    run_concurrently(
        spark,
        [
            lambda: type_stays(spark, source, output),
            lambda: type_stays(spark, unlabeled, output, name="typed_unlabeled"),
        ],
    )
    split_stays(spark, folder.path("typed"), output, seed=seed)
    fit_encoder(spark, folder.path("split"), output)
    return encode_stays(
        spark,
        folder.path("split"),
        output,
        output,
        unlabeled=folder.path("typed_unlabeled"),
    )


def prepare_by_dictionary(
    spark: SparkSession,
    landing: str,
    dictionary: str | DataFrame,
    output: str,
    *,
    corrections: Sequence[str] = KNOWN_CORRECTIONS,
) -> DataFrame:
    """Select, cast and encode the columns of CSV exports according to a data dictionary.

    A correction ``name=role`` overrides the dictionary, and ``name=`` drops the column. Writes ``typed``, ``encoded``,
    ``quarantine``, ``unmatched_names`` (dropped header columns and features missing from every file), and
    ``encoder``, whose roles other stages can reuse through ``roles_from``.
    """
    folder = OutputFolder(spark, output)
    dictionary = (
        read_table(spark, dictionary) if isinstance(dictionary, str) else dictionary
    )
    overrides = {
        name: role or None
        for name, _, role in (correction.rpartition("=") for correction in corrections)
    }
    roles = collect_roles(derive_roles(dictionary, overrides), KEY, TARGET)
    exports = read_exports(spark, landing, roles)

    header_names = exports.headers().selectExpr("explode(header) AS name").distinct()
    dropped = header_names.filter(~col("name").isin(*roles.by_column))
    missing = create_local_df(spark, zip(roles.features), "name string").subtract(
        header_names
    )
    unmatched = union_with_tag({"dropped": dropped, "in no file": missing}, "finding")
    typed = folder.write_tables(
        typed=exports.typed(), quarantine=exports.unsound(), unmatched_names=unmatched
    )["typed"]

    encoder = TableEncoder.fit(typed, roles)
    save_encoder(folder, encoder)
    return folder.write_table("encoded", encoder.transform(typed))


def restore_units(
    spark: SparkSession, encoded: str, state: str, output: str
) -> DataFrame:
    """Inverse-transform a saved encoded table's continuous columns to their original units. Writes ``restored``."""
    restored = load_encoder(OutputFolder(spark, state)).restore(
        read_table(spark, encoded)
    )
    return OutputFolder(spark, output).write_table("restored", restored)


def draw_samples(
    spark: SparkSession, source: str, output: str, *, size: int = 1000, seed: int = 0
) -> DataFrame:
    """Sample without replacement, overall and per hospital, and return all stays with a flag for each sample.

    Writes ``overall_sample`` and ``hospital_sample`` with all columns.
    """
    stays = read_table(spark, source)
    flagged = mark_sample(spread(stays), KEY, size, name="in_overall_sample", seed=seed)
    flagged = mark_sample(
        flagged, KEY, size, group=HOSPITAL, name="in_hospital_sample", seed=seed
    )
    sampled = materialize(flagged.filter("in_overall_sample OR in_hospital_sample"))
    OutputFolder(spark, output).write_tables(
        overall_sample=sql.select(
            sampled.filter("in_overall_sample"), {}, keep=stays.columns
        ),
        hospital_sample=sql.select(
            sampled.filter("in_hospital_sample"), {}, keep=stays.columns
        ),
    )
    return flagged
