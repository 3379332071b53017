"""Feature engineering for stays, and the pipeline that builds the full feature table."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tablesmith.execution import (
    materialize,
    run_concurrently,
    repartition_for_compute,
    spread,
)
from tablesmith.functions import sql
from tablesmith.functions.features import (
    bucketize,
    crosses,
    missing_indicators,
    is_member,
    is_negative,
)
from tablesmith.functions.values import finite_or_null
from tablesmith.operators.encoding import TableEncoder
from tablesmith.operators.tables import (
    drop_missing_rows,
    nullify_missing,
    require_columns,
)
from tablesmith.operators.target_statistics import (
    PRIOR,
    TargetStatistics,
    with_ordered_statistics,
)
from tablesmith.operators.vocabulary import Vocabularies, distinct_tokens, number_token
from tablesmith.sources.fitted_state import save_encoder
from tablesmith.sources.outputs import OutputFolder
from tablesmith.sources.tables import read_table
from tablesmith.stays import (
    CATEGORICAL_COLUMNS,
    DIAGNOSES,
    BINARY_COLUMNS,
    ID_COLUMNS,
    KEY,
    LABELLED_SOURCE,
    NON_NEGATIVE_COLUMNS,
    TARGET,
    PRIOR_RISK,
    PRIOR_RISKS,
    STAY_ROLES,
    NOMINAL_COLUMNS,
    union_sources,
)

# Targets for target encoding, as ``output_name=SQL``: the outcome and the prior risk, null where invalid.
TARGETS = (
    f"death_statistics=if({TARGET} IN (0, 1), {TARGET}, null)",
    f"risk_statistics=if({PRIOR_RISK} >= 0, {PRIOR_RISK}, null)",
)

# BMI buckets as (exclusive upper bound, label). Labels match the spelling used in downstream tables.
WEIGHT_CLASSES = (
    (15, "very severely underweight"),
    (16, "severely weight"),
    (18.5, "underweight"),
    (25, "healthy weight"),
    (30, "overweight"),
    (35, "class 1"),
    (40, "class 2"),
    (math.inf, "class 3"),
)

# Category roll-ups as indicator name -> (source column, matching values). None matches a missing value.
CATEGORY_ROLLUPS = {
    "hospital_admit_source_is_icu": (
        "hospital_admit_source",
        ("ICU", "Other ICU", "ICU to SDU"),
    ),
    "ethnicity_is_unknown": ("ethnicity", ("Other/Unknown", None)),
    "icu_type_is_cardiac": ("icu_type", ("CTICU", "CCU-CTICU", "Cardiac ICU", "CSICU")),
    "apache_2_bodysystem_is_undefined": (
        "apache_2_bodysystem",
        ("Undefined Diagnoses", "Undefined diagnoses", None),
    ),
}

INDICATORS = {
    **{f"{column}_is_bad": is_negative(column) for column in NON_NEGATIVE_COLUMNS},
    **{
        indicator: is_member(column, values)
        for indicator, (column, values) in CATEGORY_ROLLUPS.items()
    },
}

CATEGORY_PAIRS = crosses(CATEGORICAL_COLUMNS, 2)
CATEGORY_TRIPLES = crosses(CATEGORICAL_COLUMNS, 3)
FLAG_PAIRS = crosses(BINARY_COLUMNS, 2)


def engineer_features(stays_df: DataFrame) -> DataFrame:
    """Convert height to metres, recompute BMI, and add the weight class and indicator columns."""
    height_df = sql.assign(stays_df, {"height": f"{finite_or_null('height')} / 100"})
    bmi_df = sql.assign(
        height_df, {"bmi": finite_or_null("try_divide(weight, height * height)")}
    )
    return sql.assign(
        bmi_df, {"weightclass": bucketize("bmi", WEIGHT_CLASSES), **INDICATORS}
    )


def filter_usable_stays(stays_df: DataFrame, required: Sequence[str] = ()) -> DataFrame:
    """Drop stays that are empty or missing a ``required`` value, then drop the secondary ID and prior risk columns.

    The prior risks are another model's predictions of the same target and would dominate the real features.
    """
    valid_df = drop_missing_rows(stays_df, ignore=ID_COLUMNS, required=required).drop(
        *ID_COLUMNS[1:], *PRIOR_RISKS
    )
    return nullify_missing(valid_df, STAY_ROLES.among(valid_df.columns).continuous)


def build_features(
    spark: SparkSession,
    source: str,
    unlabeled: str,
    output: str,
    *,
    add_crosses: bool = False,
    drop_prior_risks: bool = False,
    compression: str | None = None,
) -> DataFrame:
    """Build the engineered and encoded feature table for both sources, fitting the encoder on the labelled one.

    Writes ``encoder``, and ``features`` as CSV partitioned by source. Scaled values are written at full precision,
    making the CSV many times larger than the source, so set ``compression`` (e.g. 'gzip') for large tables.
    """
    stays_df = union_sources(
        spread(read_table(spark, source)), spread(read_table(spark, unlabeled))
    )
    stays_df = engineer_features(
        drop_missing_rows(stays_df, ignore=["source", *ID_COLUMNS])
    )
    stays_df = stays_df.drop(*PRIOR_RISKS) if drop_prior_risks else stays_df

    roles = STAY_ROLES.among(stays_df.columns)
    cross_exprs = CATEGORY_PAIRS | CATEGORY_TRIPLES | FLAG_PAIRS if add_crosses else {}
    missing_flags = missing_indicators(roles.continuous)
    stays_df = materialize(sql.assign(stays_df, cross_exprs | missing_flags))
    roles = replace(
        roles,
        categorical=(*roles.categorical, "weightclass", *cross_exprs),
        binary=(*roles.binary, *INDICATORS, *missing_flags),
    )

    encoder = TableEncoder.fit(
        stays_df.filter(stays_df["source"] == LABELLED_SOURCE), roles
    )
    folder = OutputFolder(spark, output)
    features_df = encoder.transform(stays_df, mark_gaps=False)
    run_concurrently(
        spark,
        [
            lambda: save_encoder(folder, encoder),
            lambda: folder.write_csv(
                "features",
                features_df,
                partition_by=["source"],
                compression=compression,
            ),
        ],
    )
    return features_df


def code_crosses(
    spark: SparkSession, source: str, unlabeled: str, output: str
) -> DataFrame:
    """Ordinal-encode the two- and three-way feature crosses of unlabeled stays, using vocabularies fit on ``source``.

    Writes ``vocabularies``. Fitting uses only the distinct category combinations, which are
    far fewer than the stays.
    """
    cross_exprs = CATEGORY_PAIRS | CATEGORY_TRIPLES
    combinations_df = repartition_for_compute(
        read_table(spark, source).select(*CATEGORICAL_COLUMNS).distinct()
    )
    vocabularies = Vocabularies.fit(
        distinct_tokens(combinations_df, cross_exprs), list(cross_exprs)
    )
    OutputFolder(spark, output).write_table("vocabularies", vocabularies.table)
    return vocabularies.encode(
        spread(read_table(spark, unlabeled).select(KEY, *CATEGORICAL_COLUMNS)),
        cross_exprs,
    ).drop(*CATEGORICAL_COLUMNS)


def code_numbers(
    spark: SparkSession,
    source: str,
    unlabeled: str,
    output: str,
    *,
    columns: Sequence[str] = ("bmi", *DIAGNOSES),
) -> DataFrame:
    """Ordinal-encode numeric columns of both tables as categories, regardless of cardinality.

    Writes ``vocabularies``, fitted on ``source`` only.
    """
    train_df = read_table(spark, source)
    tokens = {f"{column}_code": number_token(column) for column in columns}
    vocabularies = Vocabularies.fit(distinct_tokens(train_df, tokens), list(tokens))
    OutputFolder(spark, output).write_table("vocabularies", vocabularies.table)
    stays_df = union_sources(train_df, read_table(spark, unlabeled)).select(
        "source", KEY, *columns
    )
    return vocabularies.encode(stays_df, tokens, "bigint").drop(*columns)


def code_by_targets(
    spark: SparkSession,
    source: str,
    unlabeled: str,
    output: str,
    *,
    columns: Sequence[str] = NOMINAL_COLUMNS,
    targets: Sequence[str] = TARGETS,
    order: str = KEY,
    prior: float = PRIOR,
) -> DataFrame:
    """Target-encode nominal columns of any cardinality, producing one array of smoothed means per target.

    Each of ``targets`` is ``name=SQL``, where the SQL is null for rows excluded from fitting. To prevent target
    leakage, a training row uses only the rows that precede it by ``order``, then key. Writes each target's fitted
    state under its name, and ``statistics`` for both tables. Unlabeled rows are encoded from the reloaded state only.
    """
    folder = OutputFolder(spark, output)
    target_exprs = dict(target.split("=", 1) for target in targets)
    train_df = read_table(spark, source)
    unlabeled_df = read_table(spark, unlabeled)
    for df, required_columns in (
        (train_df, [KEY, order, *columns]),
        (unlabeled_df, [KEY, *columns]),
    ):
        require_columns(df, required_columns, "columns to code")
    target_columns = {name: f"_target_{i}" for i, name in enumerate(target_exprs)}
    train_df = spread(
        sql.select(
            train_df,
            dict(zip(target_columns.values(), target_exprs.values())),
            dict.fromkeys([KEY, order, *columns]),
        )
    )
    unlabeled_df = sql.select(unlabeled_df, {}, dict.fromkeys([KEY, *columns]))
    for name, target in target_columns.items():
        folder.write_bundle(
            name, TargetStatistics.fit(train_df, columns, target, prior).tables()
        )
        unlabeled_df = TargetStatistics.read(spark, folder.latest(name)).transform(
            unlabeled_df, name
        )
    encoded_train_df = with_ordered_statistics(
        train_df,
        columns,
        target_columns,
        list(dict.fromkeys([order, KEY])),
        prior,
        keep=[KEY],
    )
    return folder.write_table(
        "statistics",
        union_sources(encoded_train_df, unlabeled_df.select(KEY, *target_exprs)),
    )
