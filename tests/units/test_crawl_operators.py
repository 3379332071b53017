import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesmith.execution import create_local_df
from tablesmith.operators import opponents
from tablesmith.operators.frontier import STATE_SCHEMA, QueueRules, work_queues
from tablesmith.operators.json_documents import (
    DOCUMENTS_PER_RUN,
    diff_documents,
    diff_with_previous,
    shape_profile,
)
from tests.data import assert_rows
from tests.plain.crawl import compute_distances_and_degrees


def test_queue_thresholds_are_inclusive_and_missing_values_are_skipped(spark):
    episodes = [
        (1, "episode", 1099),
        (2, "episode", 1100),
        (3, "episode", 1300),
        (4, "episode", float("nan")),
    ]
    teams = [(1, "team", 26), (2, "team", 25), (3, "team", 1), (4, "team", None)]
    expected = [
        ("episode", 3, 1300.0, 1),
        ("episode", 2, 1100.0, 2),
        ("team", 3, 1.0, 1),
        ("team", 2, 25.0, 2),
    ]
    assert_rows(
        work_queues(
            create_local_df(spark, episodes + teams, STATE_SCHEMA),
            QueueRules(fallback_team=9),
        ),
        expected,
    )


def test_fallback_team_seeds_crawl_without_teams(spark):
    assert_rows(
        work_queues(
            create_local_df(spark, [], STATE_SCHEMA), QueueRules(fallback_team=9)
        ),
        [("team", 9, None, 1)],
    )


def test_diff_stops_at_unmatched_keys_and_compares_shared_array_indices(spark):
    pair_df = create_local_df(
        spark,
        [('{"a": [1, 2], "b": {"x": 1}}', '{"a": [1.0], "c": 1}')],
        "old string, new string",
    )
    expected = [("root.b", "old_only"), ("root.c", "new_only"), ("root.a[0]", "equal")]
    assert_rows(
        diff_documents(pair_df, "old", "new"),
        [(*row, None, None) for row in expected] + [("root.a", "length", 2, 1)],
    )


def test_shape_profile_has_no_depth_limit(spark):
    nested_df = create_local_df(
        spark,
        [("deep", '{"a":' * 1200 + "1" + "}" * 1200)],
        "endpoint string, body string",
    )
    assert shape_profile(nested_df, "endpoint").count() == 1201


@pytest.mark.parametrize("broadcast_ids", [1, 1000])
def test_distances_and_degrees_match_reference_for_chains_and_large_lineups(
    spark, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(opponents, "BROADCAST_IDS", broadcast_ids)
    monkeypatch.setattr(opponents, "STEPS_PER_FOLD", 1)
    rng = np.random.default_rng(0)
    chain = [[team, team + 1] for team in range(3)]
    large_lineups = [list(range(3, 40)), list(range(30, 60)), list(range(100, 120))]
    lineups = (
        chain + large_lineups + rng.integers(3, 60, (30, 3)).tolist() + [[500, 500]]
    )
    participants_df = opponents.seats(
        create_local_df(spark, zip([*lineups, [None], [], None]), "teams array<long>"),
        "teams",
    )
    hops_df = opponents.hops_from(
        participants_df, participants_df.agg(F.min("team_id").alias("team_id"))
    )
    assert_rows(
        hops_df.join(opponents.count_opponents(participants_df), "team_id", "full"),
        compute_distances_and_degrees(lineups),
    )


def test_diff_with_previous_spans_batch_boundaries(spark):
    n = 2 * DOCUMENTS_PER_RUN
    rows = [
        (file_id, "long" if file_id < n else "lone", f'{{"v": {file_id // 2}}}')
        for file_id in range(n + 1)
    ]
    files_df = create_local_df(spark, rows, "id long, request string, body string")
    expected = [
        (i, i - 1, "root.v", "equal" if i % 2 else "unequal", None, None)
        for i in range(1, n)
    ]
    assert_rows(
        diff_with_previous(files_df.drop("body"), files_df, "id", ["request"], ["id"]),
        expected,
    )


def test_shape_profile_handles_deeply_nested_arrays(spark):
    nested_df = create_local_df(
        spark,
        [("x", '{"a":[1,' + "[" * 20_000 + "]" * 20_000 + "]}")],
        "endpoint string, body string",
    )
    assert_rows(
        shape_profile(nested_df, "endpoint").select("json_path"),
        [("root",), ("root.a",), ("root.a[0]",)],
    )
