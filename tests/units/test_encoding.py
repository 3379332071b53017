import math

import pytest

from tablesmith.execution import create_local_df
from tablesmith.operators import imputing, vocabulary
from tablesmith.operators.encoding import TableEncoder
from tablesmith.operators.imputing import GroupImputer, fill_missing
from tablesmith.operators.tables import drop_missing_rows
from tablesmith.roles import Roles
from tablesmith.sources.fitted_state import load_encoder, save_encoder
from tablesmith.sources.outputs import OutputFolder
from tablesmith.stays import STAY_ROLES
from tests.data import assert_rows

ROLES = Roles(ids=("id",), continuous=("x", "flat", "empty"), categorical=("sex",))
SCHEMA = "id long, x double, flat double, empty double, sex string"
TRAINING_ROWS = [
    (1, 1, 0.1, None, "F"),
    (2, 2, 0.1, None, "M"),
    (3, None, 0.1, math.nan, None),
    (4, 5, None, None, "F"),
]


def test_continuous_columns_are_scaled_after_imputation(spark):
    train_df = create_local_df(spark, TRAINING_ROWS, SCHEMA)
    encoded_df = (
        TableEncoder.fit(train_df, ROLES)
        .transform(train_df)
        .select("id", "x", "x_na", "flat", "empty", "sex")
    )
    expected = [
        (1, -1.132277, False, 0),
        (2, -0.452911, False, 1),
        (3, 0.0, True, 3),
        (4, 1.585188, False, 0),
    ]
    assert_rows(
        encoded_df, [(*row[:3], 0.0, 0.0, row[3]) for row in expected], tolerance=1e-6
    )


@pytest.mark.parametrize("inline_entries", [1, 3, 4])
def test_reloaded_encoder_handles_unseen_values_with_inlined_or_joined_vocabulary(
    spark, tmp_path, monkeypatch, inline_entries
):
    monkeypatch.setattr(vocabulary, "INLINE_ENTRIES", inline_entries)
    folder = OutputFolder(spark, str(tmp_path))
    save_encoder(
        folder, TableEncoder.fit(create_local_df(spark, TRAINING_ROWS, SCHEMA), ROLES)
    )
    encoder = load_encoder(folder)
    assert encoder.roles == ROLES and bool(encoder.vocabularies.inline) == (
        inline_entries == 4
    )

    batch_df = create_local_df(
        spark,
        [(1, "2.1", "F"), (2, "?", "M"), (3, "0.1", "X"), (4, None, None)],
        "id long, flat string, sex string",
    )
    expected = [
        (1, 2.0, 0, False),
        (2, 0.0, 1, True),
        (3, 0.0, 2, False),
        (4, 0.0, 3, True),
    ]
    assert_rows(encoder.transform(batch_df), expected)


def test_restore_inverts_scaling(spark):
    train_df = create_local_df(spark, TRAINING_ROWS, SCHEMA)
    encoder = TableEncoder.fit(train_df, ROLES)
    restored_df = encoder.restore(encoder.transform(train_df)).select("id", "x")
    assert_rows(
        restored_df, [(1, 1.0), (2, 2.0), (3, 2.666666667), (4, 5.0)], tolerance=0
    )


def test_fill_missing_accepts_zero_as_fill_value(spark):
    df = create_local_df(spark, [(-999,), (math.inf,), (None,)], "x double")
    assert_rows(
        fill_missing(df, {"x": 0}, mark_gaps=True),
        [(-999.0, False), (0.0, True), (0.0, True)],
    )


@pytest.mark.parametrize("small_group_rows", [0, 100])
def test_group_medians_are_the_same_for_small_and_large_groups(
    spark, monkeypatch, small_group_rows
):
    monkeypatch.setattr(imputing, "SMALL_GROUP_ROWS", small_group_rows)
    train_rows = [
        ("A", 1),
        ("A", 2),
        ("A", 3),
        ("A", 4),
        ("A", math.inf),
        ("B", None),
        ("C", 10),
        (None, 3),
    ]
    imputer = GroupImputer.of_medians(
        create_local_df(spark, train_rows, "site string, x double"), ["x"], "site"
    )
    batch_df = create_local_df(
        spark,
        [("A", None), ("B", None), ("C", 7), ("D", math.nan), (None, None)],
        "site string, x double",
    )
    common_rows = [
        ("A", 2.5, True),
        ("C", 7.0, False),
        ("D", 3.0, True),
        (None, 3.0, True),
    ]
    assert_rows(imputer.transform(batch_df), [*common_rows, ("B", None, True)])
    assert_rows(
        imputer.transform(batch_df, fall_back=True), [*common_rows, ("B", 3.0, True)]
    )


def test_drop_missing_rows_supports_required_columns(spark):
    df = create_local_df(
        spark,
        [(1, None, ""), (2, 0.0, None), (3, math.nan, None)],
        "id int, x double, note string",
    )
    assert_rows(drop_missing_rows(df, ignore=["id"]).select("id"), [(1,), (2,)])
    assert_rows(
        drop_missing_rows(df, ignore=["id"], required=["x"]).select("id"), [(2,)]
    )


def test_exclude_overrides_include_and_empty_include_selects_all_features():
    selected_roles = STAY_ROLES.choose_features(
        include=["gender", "icu_id", "age"], exclude=["age"]
    )
    assert selected_roles == Roles(continuous=("icu_id",), categorical=("gender",))
    assert len(STAY_ROLES.choose_features(exclude=["age"]).features) == 180
    with pytest.raises(ValueError, match="hospital_death"):
        STAY_ROLES.choose_features(include=["hospital_death"])
