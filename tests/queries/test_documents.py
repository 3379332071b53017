from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest

from tablesmith.queries import documents
from tests.data import assert_rows
from tests.plain.crawl import (
    ReferenceCrawl,
    get,
    sort_by_saved_at,
    name_parts,
    parse_object,
    parse_replay,
)

JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


@pytest.fixture(scope="module")
def plain(data):
    return ReferenceCrawl(data)


def walk_json_structure(node, path="root", parent=None):
    if isinstance(node, str) and parse_object(node) is not None:
        node = parse_object(node)
    yield path, JSON_TYPE_NAMES[type(node)], parent
    if isinstance(node, dict):
        for key, value in node.items():
            yield from walk_json_structure(value, f"{path}.{key}", path)
    elif isinstance(node, list) and node:
        yield from walk_json_structure(node[0], f"{path}[0]", path)


def diff_json(old, new, path="root"):
    if isinstance(old, dict) and isinstance(new, dict):
        for key in {*old, *new}:
            if key in old and key in new:
                yield from diff_json(old[key], new[key], f"{path}.{key}")
            else:
                yield f"{path}.{key}", (
                    "new_only" if key in new else "old_only"
                ), None, None
    elif isinstance(old, list) and isinstance(new, list):
        if len(old) != len(new):
            yield path, "length", len(old), len(new)
        for index in range(min(len(old), len(new))):
            yield from diff_json(old[index], new[index], f"{path}[{index}]")
    else:
        yield path, (
            "equal"
            if JSON_TYPE_NAMES[type(old)] == JSON_TYPE_NAMES[type(new)] and old == new
            else "unequal"
        ), None, None


def length(node, key):
    return None if get(node, key, list) is None else len(node[key])


def test_file_catalog_parses_file_names(spark, data):
    expected = []
    for source in ("listing_files", "replay_files"):
        for file in data.rows(source):
            kind, key_name, key_id, epoch = name_parts(file)
            requested_at = epoch and datetime(1970, 1, 1, tzinfo=UTC) + timedelta(
                microseconds=int(Decimal(epoch) * 10**6)
            )
            size = len((file["body"] or "").encode())
            expected.append(
                (
                    source,
                    file["file_id"],
                    kind,
                    key_name,
                    key_id,
                    requested_at,
                    size,
                    kind == "replay" and size > 0,
                )
            )
    assert_rows(documents.file_catalog(spark, data.dir), expected)


def test_responses_are_classified_by_status(spark, data):
    def classify_response(body):
        document = parse_object(body)
        if not (body or "").strip(" \t\r\n"):
            return "empty", None, None, None
        if document is None:
            return "corrupt", None, None, None
        if (result := get(document, "result", dict)) is not None:
            return (
                "good",
                None,
                length(result, "teams") or 0,
                length(result, "episodes") or 0,
            )
        if document.get("success") is False:
            return "error", get(document, "error", str), None, None
        return "no_result", None, None, None

    expected = [
        (file["file_id"], *classify_response(file["body"]))
        for file in data.rows("listing_files")
    ]
    assert_rows(documents.response_triage(spark, data.dir), expected)


def test_listings_are_flattened_to_one_row_per_agent(spark, data, plain):
    expected = [
        (
            listing.file["file_id"],
            position,
            seat,
            episode.id,
            submission,
            team,
            None if score is None else float(score),
        )
        for listing in plain.listings
        for position, episode in enumerate(listing.episodes)
        for seat, (submission, team, score) in enumerate(
            zip(episode.submissions, episode.seats, episode.scores)
        )
    ]
    assert_rows(documents.listing_ingest(spark, data.dir), expected, tolerance=0)


def test_rewards_are_decoded_from_all_replay_formats(spark, data):
    expected = [
        (
            file["file_id"],
            seat,
            name_parts(file)[2],
            float(reward) if JSON_TYPE_NAMES[type(reward)] == "number" else None,
            n_steps,
        )
        for file in data.rows("replay_files")
        for n_steps in [length(parse_replay(file), "steps")]
        for seat, reward in enumerate(get(parse_replay(file), "rewards", list) or [])
    ]
    assert_rows(documents.decode_replays(spark, data.dir), expected)


def test_library_export_references_latest_files(spark, data, plain):
    valid_files = [
        file
        for file in sort_by_saved_at(data.rows("replay_files"))
        if parse_replay(file) is not None
    ]
    replays = {
        name_parts(file)[2]: (file["file_id"], length(parse_replay(file), "steps"))
        for file in valid_files
    }
    entries = {
        episode.id: (listing.file["file_id"], len(episode.seats))
        for listing in plain.listings
        for episode in reversed(listing.episodes)
    }
    expected = [
        (key, *replay, *entries.get(key, (None, None)))
        for key, replay in replays.items()
    ]
    assert_rows(documents.episode_library_export(spark, data.dir), expected)


def test_json_paths_and_types_are_counted_by_endpoint(spark, data):
    counts = Counter()
    for source in ("listing_files", "replay_files"):
        for file in data.rows(source):
            kind, key_name, _, _ = name_parts(file)
            endpoint = (
                "replay"
                if source == "replay_files"
                else key_name if kind == "listing" else "other"
            )
            if (document := parse_object(file["body"])) is not None:
                counts.update(
                    {
                        (endpoint, path, json_type)
                        for path, json_type, _ in walk_json_structure(document)
                    }
                )
    assert_rows(
        documents.json_shape_profile(spark, data.dir),
        [(*node, n) for node, n in counts.items()],
    )


def test_endpoint_schema_diff_skips_children_of_unmatched_paths(spark, data, plain):
    schemas, expected = defaultdict(dict), []
    for listing in plain.listings:
        schemas[name_parts(listing.file)[:2]] |= {
            path: parent for path, _, parent in walk_json_structure(listing.document)
        }
    base = schemas["listing", "SUBMISSIONID"]
    for key in ("TEAMID", "EPISODEID"):
        other = schemas["listing", key]
        for path, parent in (base | other).items():
            if parent is None or (parent in base and parent in other):
                found_in = (
                    "other_only"
                    if path not in base
                    else "both" if path in other else "submission_only"
                )
                expected.append((key, path, found_in))
    assert_rows(documents.endpoint_shape_diff(spark, data.dir), expected)


def test_json_diff_compares_consecutive_responses_per_request(spark, data, plain):
    previous, expected = {}, []
    for listing in plain.listings:
        request = name_parts(listing.file)[:3]
        if request[0] == "listing" and (old := previous.get(request)):
            for path, *diff in diff_json(old.document, listing.document):
                expected.append(
                    (listing.file["file_id"], path, old.file["file_id"], *diff)
                )
        previous[request] = listing
    assert_rows(documents.json_diff(spark, data.dir), expected)


def as_list(value) -> list:
    return value if isinstance(value, list) else []


def as_number(value):
    return float(value) if type(value) in (int, float) else None


def test_gameplay_has_one_row_per_turn_and_seat_from_latest_replays(spark, data, plain):
    files = sort_by_saved_at(data.rows("replay_files"))
    expected = []
    for episode_id, replay in {
        name_parts(f)[2]: parse_replay(f) for f in files if parse_replay(f) is not None
    }.items():
        episode = plain.episodes.get(episode_id, [None])[-1]
        agents = (
            dict(
                enumerate(
                    zip(
                        episode.seats,
                        episode.submissions,
                        map(as_number, episode.scores),
                    )
                )
            )
            if episode
            else {}
        )
        steps = as_list(replay.get("steps"))
        final_rewards = dict(enumerate(as_list(replay.get("rewards"))))
        for turn, moves in enumerate(steps):
            for seat, move in enumerate(as_list(moves)):
                board, action_map = (
                    get(get(move, "observation", dict), "board", list),
                    get(move, "action", dict) or {},
                )
                observation = board and list(map(as_number, board))
                actions = sorted(
                    f"{key}={value}"
                    for key, value in action_map.items()
                    if isinstance(value, str)
                )
                rewards = as_number(get(move, "reward", int, float)), as_number(
                    final_rewards.get(seat)
                )
                agent = agents.get(seat, [None] * 3)
                expected.append(
                    (
                        episode_id,
                        turn,
                        seat,
                        *agent,
                        observation,
                        actions,
                        *rewards,
                        turn == len(steps) - 1,
                    )
                )
    assert_rows(documents.gameplay_dataset(spark, data.dir), expected)
