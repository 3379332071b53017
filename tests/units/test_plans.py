"""Check the physical plans of the queries that process the most rows."""

import re

import pytest

from tablesmith.models.risk_model import RiskModel
from tablesmith.operators.encoding import TableEncoder
from tablesmith.operators.ranking import running_totals, with_row_number
from tablesmith.queries import crawl, features, profiling
from tablesmith.queries.data_folder import encounters
from tablesmith.stays import KEY, MODEL_FEATURES, STAY_ROLES
from tests.data import get_query_plan


def get_scanned_columns(df) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", get_query_plan(df))
        for name in re.findall(r"(\w+):", schema)
    }


def count_shuffles(df, column: str) -> int:
    return sum(
        column in exchange_input
        for exchange_input in re.findall(r"\) Exchange\nInput (.*)", get_query_plan(df))
    )


def test_scoring_prunes_columns_and_avoids_shuffles_and_python_udfs(spark, small_data):
    scored_df = (
        RiskModel.load(spark, small_data.dir)
        .score(encounters(spark, small_data.dir))
        .select(KEY, "probability")
    )
    assert get_scanned_columns(scored_df) == {KEY, *MODEL_FEATURES}
    assert not re.search("Exchange|Python|Arrow", get_query_plan(scored_df))


def test_encoding_with_small_vocabularies_is_a_projection(spark, small_data):
    stays_df = encounters(spark, small_data.dir)
    assert not re.search(
        "Exchange|Join|Python|Arrow",
        get_query_plan(TableEncoder.fit(stays_df, STAY_ROLES).transform(stays_df)),
    )


def test_null_pattern_flags_scans_only_required_columns(spark, small_data):
    assert get_scanned_columns(features.null_pattern_flags(spark, small_data.dir)) == {
        KEY,
        "d1_heartrate_min",
        "d1_temp_max",
    }


def test_label_filter_is_pushed_down_to_scan(spark, small_data):
    assert "PushedFilters: [In(hospital_death, [0,1])]" in get_query_plan(
        profiling.death_rate_intervals(spark, small_data.dir)
    )


def test_listing_is_parsed_once_and_only_required_fields_are_extracted(
    spark, small_data
):
    plan = get_query_plan(crawl.team_priority(spark, small_data.dir))
    assert (
        re.findall(r"parseJson\(concat\(\[, (\w+)", plan) == ["body", "_rewritten"]
        and plan.count("parseJson") == 2
    )
    assert "result.episodes" not in plan


def test_running_margins_for_per_tree_auc_avoid_python_udfs(spark, small_data):
    model = RiskModel.load(spark, small_data.dir)
    margins_df = model.encode(encounters(spark, small_data.dir)).select(
        model.trees.running_margins()
    )
    assert not re.search("Python|Arrow", get_query_plan(margins_df))


@pytest.mark.parametrize("by", [[], ["gender"]])
def test_row_numbering_does_not_reshuffle_sorted_rows(spark, small_data, by):
    stays_df = encounters(spark, small_data.dir).select(KEY, "age", "gender")
    assert count_shuffles(with_row_number(stays_df, ["age", KEY], by), KEY) == 0


def test_running_totals_shuffle_rows_once(spark, small_data):
    stays_df = encounters(spark, small_data.dir).select(KEY, "age", "gender")
    assert (
        count_shuffles(running_totals(stays_df, ["gender"], [KEY], ["age"]), KEY) == 1
    )
