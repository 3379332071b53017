"""Tests for crawl jobs against on-disk folders. All files, including the malformed ones, are synthetic."""

import json
from pathlib import Path

import pyarrow as pa
import pytest

from tablesmith.operators import downloads
from tablesmith.plans import crawl, library
from tablesmith.queries.data_folder import crawl_paths
from tablesmith.sources.listings import parse_listings
from tests.data import assert_rows
from tests.jobs.files import read_json_rows, write_landing_files, make_listing
from tests.plain.crawl import ReferenceCrawl


def test_cycle_starts_empty_and_persists_state_across_runs(spark, tmp_path, output):
    files = {
        "metadata_TEAMID_1_9.json": make_listing({1: 1, 2: 2}, {7: 1500, 8: 1200}),
        "metadata_TEAMID_2_9.json": "{cut",
    }
    landings = write_landing_files(tmp_path / "listings", files), write_landing_files(
        tmp_path / "replays", {"old/7.json": "{}", "8_info.json": "{}"}
    )
    for _ in range(2):
        assert_rows(
            crawl.run_cycle(spark, *landings, output.root),
            [("episode", 8, 1200.0, 1), ("team", 2, 2.0, 1)],
        )
    assert_rows(
        output.read_table("rejects").select("status", "body"), [("corrupt", "{cut")]
    )

    next_landings = write_landing_files(
        tmp_path / "later",
        {"x.json": make_listing({2: 30}, {7: 1600, 8: 1300, 9: 1250})},
    ), write_landing_files(tmp_path / "none", {})
    expected = [
        ("episode", 9, 1250.0, 1),
        ("episode", 8, 1200.0, 2),
        ("team", 2, 2.0, 1),
    ]
    assert_rows(crawl.run_cycle(spark, *next_landings, output.root), expected)

    crawl.merge_state(spark, *next_landings, output.root, keep_priority="latest")
    expected_state = [
        (7, "fetched", None),
        (8, "episode", 1300.0),
        (9, "episode", 1250.0),
        (2, "team", 30.0),
    ]
    assert_rows(output.read_table("state"), expected_state)


def test_catalogs_and_triages_landing_folders(spark, tmp_path, output):
    listings = write_landing_files(
        tmp_path / "listings",
        {"a/b/metadata_TEAMID_1_9.json": '{"success": false, "error": "busy"}'},
    )
    catalog = crawl.catalog_files(
        spark,
        listings,
        write_landing_files(tmp_path / "replays", {"c/5.json": "é"}),
        output.root,
    )
    assert_rows(
        catalog.select("file_kind", "key_id", "n_bytes", "held"),
        [("listing", 1, 35, False), ("replay", 5, 2, True)],
    )
    crawl.triage_responses(spark, listings, output.root)
    assert_rows(
        output.read_table("quarantine").selectExpr("error_text", "length(body)"),
        [("busy", 35)],
    )


def test_catalogs_and_triages_empty_and_hidden_files(spark, tmp_path, output):
    files = {
        "a.json": make_listing(),
        "b/empty.json": "",
        "_c.json": make_listing(),
        ".d.json": "{cut",
        "_e/f g%.json": "{}",
    }
    landing = write_landing_files(tmp_path / "listings", files)
    catalog = crawl.catalog_files(
        spark,
        landing,
        write_landing_files(tmp_path / "replays", {"5.json": ""}),
        output.root,
    )
    expected = [
        (name, len(body), False) for name, body in (files | {"5.json": ""}).items()
    ]
    assert_rows(catalog.select("file_path", "n_bytes", "held"), expected)
    triage = crawl.triage_responses(spark, landing, output.root)
    assert_rows(
        triage.select("file_path", "status"),
        zip(files, ["good", "empty", "good", "corrupt", "no_result"]),
    )


def test_triage_accepts_valid_json_and_rejects_invalid_json_at_any_depth(
    spark, tmp_path, output
):
    cases = {
        "deep": (
            '{"result":{"teams":[{}]},"x":' + "[" * 1100 + "]" * 1100 + "}",
            "good",
            1,
        ),
        "deep and damaged": (
            '{"result":{},"x":' + "[" * 1100 + "," + "]" * 1100 + "}",
            "corrupt",
            None,
        ),
        "long number": ('{"result":{},"x":' + "1" * 5000 + "}", "good", 0),
        "repeated key": ('{"result":{"teams":[],"teams":[1,2]}}', "good", 2),
        "forged end": ('{"result":{}},"end of document"', "corrupt", None),
    }
    triage = crawl.triage_responses(
        spark,
        write_landing_files(
            tmp_path / "in", {name: body for name, (body, *_) in cases.items()}
        ),
        output.root,
    )
    assert_rows(
        triage.select("file_path", "status", "n_teams"),
        [(name, *expected) for name, (_, *expected) in cases.items()],
    )


def test_large_replay_decodes_identically_in_all_three_formats(spark, tmp_path, output):
    replay = {"steps": [[{"note": "x" * 1_000_000}]] * 25, "rewards": [1.5, None]}
    payloads = {
        "1.json": replay,
        "replay_EPISODEID_2_9.json": {"result": {"replay": replay}},
        "replay_EPISODEID_3_9.json": {"result": {"replay": json.dumps(replay)}},
    }
    replays = write_landing_files(
        tmp_path / "replays",
        {name: json.dumps(body) for name, body in payloads.items()},
    )
    expected = [
        (seat, episode, reward, 25)
        for episode in (1, 2, 3)
        for seat, reward in enumerate(replay["rewards"])
    ]
    assert_rows(
        library.decode_rewards(spark, replays, output.root).drop("file_id"), expected
    )
    library.export_library(
        spark, write_landing_files(tmp_path / "listings", {}), replays, output.root
    )
    assert [row["document"] == replay for row in read_json_rows(output, "replay")] == [
        True
    ] * 3


def test_malformed_turns_produce_partial_rows(spark, tmp_path, output):
    move = {
        "reward": "1",
        "action": {"b": "é", "a": "UP", "c": 1},
        "observation": {"board": [1, "2", None]},
    }
    replays = write_landing_files(
        tmp_path / "replays",
        {"7.json": json.dumps({"steps": [[move, None], "x", [3]], "rewards": [2]})},
    )
    listings = write_landing_files(
        tmp_path / "listings", {"a.json": make_listing(scores={7: 9})}
    )
    turns = library.build_gameplay(spark, listings, replays, output.root)
    expected = [
        (
            0,
            0,
            9.0,
            [1.0, None, None],
            ["a=UP", "b=é"],
            None,
            2.0,
            False,
            '{"a":"UP","b":"é","c":1}',
        ),
        (0, 1, None, None, [], None, None, False, None),
        (2, 0, 9.0, None, [], None, 2.0, True, None),
    ]
    assert_rows(
        turns.drop("episode_id", "team_id", "submission_id", "observation"), expected
    )


def test_library_rerun_does_not_read_exported_documents(spark, tmp_path, output):
    landings = write_landing_files(tmp_path / "listings", {}), write_landing_files(
        tmp_path / "replays", {"7.json": "{}"}
    )
    library.export_library(spark, *landings, output.root)
    for part in Path(output.path("replay")).rglob("part-*"):
        part.write_text("unreadable")
    library.export_library(spark, *landings, output.root)
    assert len(output.versions("replay")) == 1


def test_roster_is_append_only_and_preserves_schema(spark, tmp_path, output):
    first_landing = write_landing_files(
        tmp_path / "first", {"a.json": make_listing(), "b.json": make_listing({1: 5})}
    )
    next_landing = write_landing_files(
        tmp_path / "later",
        {
            "c.json": make_listing({3: 1}, motto="go"),
            "d.json": make_listing({1: 1, 2: 3}),
        },
    )
    assert_rows(
        crawl.grow_roster(spark, first_landing, output.root).select(
            "team_id", "team_rank", "place"
        ),
        [(1, 5, 1)],
    )
    for _ in range(2):
        roster = crawl.grow_roster(spark, next_landing, output.root)
        assert_rows(
            roster.select("team_id", "team_rank", "place"), [(2, 3, 1), (1, 5, 2)]
        )
    skipped = output.read_table("skipped").select("file_path", "team_fields")
    assert_rows(skipped, [("c.json", ["id", "motto", "publicLeaderboardRank"])])


def test_library_exports_complete_documents_exactly_once(spark, tmp_path, output):
    replay = {
        "steps": [[{"board": [1, 2.5]}]],
        "rewards": [None],
        "name": "é",
        "empty": {},
        "nothing": None,
    }
    files = {
        "replay_EPISODEID_7_9.json": json.dumps(
            {"result": {"replay": json.dumps(replay)}}
        ),
        "8.json": "{cut",
    }
    listings = write_landing_files(
        tmp_path / "listings", {"a.json": make_listing(scores={6: 1, 7: 2})}
    )
    landings = listings, write_landing_files(tmp_path / "replays", files)

    def read_exported(kind):
        return sorted(
            (row.episode_id, json.loads(row.document))
            for row in library.read_documents(output, kind).collect()
        )

    for _ in range(2):
        library.export_library(spark, *landings, output.root)
    assert (
        read_exported("replay") == [(7, replay)] and len(output.versions("replay")) == 1
    )
    assert read_exported("info") == [
        (7, {"id": 7, "note": None, "agents": [{"updatedScore": 2}]})
    ]
    assert_rows(output.read_table("unusable").select("file_path"), [("8.json",)])

    write_landing_files(tmp_path / "replays", {"9.json": "{}"})
    library.export_library(spark, *landings, output.root)
    assert read_exported("replay") == [(7, replay), (9, {})]

    library.decode_rewards(spark, landings[1], output.root)
    assert_rows(
        output.read_table("quarantine").select("episode_id", "body"), [(8, "{cut")]
    )


def test_documents_exceeding_spark_parser_limits_are_exported_and_flattened_verbatim(
    spark, tmp_path, output
):
    nested_json = '{"a":' * 1100 + "1e999" + "}" * 1100
    replays = [
        f'{{"steps": [[{{"observation": {nested_json}, "reward": 2}}]]}}',
        '{"k": 1, "k": ' + "[" * 250 + "]" * 250 + "}",
        f'{{"k": 1, "k": "{"é" * 5_100_000}"}}',
        r'{"z": 0.1234567890123456789012345678901234567890, "a": "\ud800"}',
    ]
    templates = (
        ("{}.json", "{}"),
        ("replay_EPISODEID_{}_9.json", '{{"result": 0, "result": {{"replay":\n{}}}}}'),
    )
    cases = [(template, text) for text in replays for template in templates] + [
        (templates[1], json.dumps(text)) for text in replays
    ]
    files = {
        name.format(episode_id): body.format(text)
        for episode_id, ((name, body), text) in enumerate(cases)
    }
    entry = f'{{"id": 0,\r\n"note": {nested_json}}}'
    response = f'{{"result": {{"episodes": [null, "]", {entry}, {{"id": 0}}]}}}}'
    listings = write_landing_files(tmp_path / "listings", {"a.json": response})
    library.export_library(
        spark, listings, write_landing_files(tmp_path / "replays", files), output.root
    )
    expected = [*(text for text in replays for _ in templates), *replays]
    assert [
        row.document
        for row in sorted(library.read_documents(output, "replay").collect())
    ] == expected
    assert library.read_documents(output, "info").first().document == entry.replace(
        "\r\n", "  "
    )
    turns = library.build_gameplay(
        spark, listings, f"{tmp_path}/replays/0.json", output.root
    )
    assert_rows(
        turns.select("reward", "action", "observation"), [(2.0, None, nested_json)]
    )


def test_valid_json_exceeding_variant_size_limit_is_reported_as_too_large(spark):
    texts_expr = (
        "concat_ws(',', array_repeat(concat('\"', repeat('x', 4500000), '\"'), 30))"
    )
    files = spark.range(1).selectExpr(
        f"""concat('{{"result": {{"texts": [', {texts_expr}, ',', id, ']}}}}') AS body"""
    )
    assert parse_listings(files).select("status").first().status == "too_large"


@pytest.mark.parametrize("in_turns", [True, False])
def test_download_plan_matches_reference_with_custom_settings(
    spark, data, output, monkeypatch, in_turns
):
    monkeypatch.setattr(downloads, "TEAMS_PER_TURN", 6)
    plan = crawl.plan_downloads(
        spark, *crawl_paths(data.dir), output.root, total=50, quota=3, in_turns=in_turns
    )
    assert_rows(
        plan,
        ReferenceCrawl(data).download_plan(
            total=50, quota=3, leftovers_stay_open=in_turns
        ),
    )


def test_library_extracts_large_replays_one_per_batch(
    spark, tmp_path, output, monkeypatch
):
    body = json.dumps({"steps": [], "log": "x" * 5000})
    original_extract = library._cut_replays

    def extract_single_replay(bodies: pa.Array, is_response: pa.Array) -> pa.Array:
        if len(bodies) > 1:
            raise MemoryError("too many bodies at once")
        return original_extract(bodies, is_response)

    monkeypatch.setattr(library, "BODY_BATCH_BYTES", len(body))
    monkeypatch.setattr(library, "_cut_replays", extract_single_replay)
    replays = write_landing_files(
        tmp_path / "replays", {f"{episode}.json": body for episode in range(40)}
    )
    library.export_library(
        spark, write_landing_files(tmp_path / "listings", {}), replays, output.root
    )
    assert [
        row.document for row in library.read_documents(output, "replay").collect()
    ] == [body] * 40
