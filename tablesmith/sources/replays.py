"""Parse episode replays, stored standalone or embedded in an API response as an object or a JSON string."""

from __future__ import annotations

from collections.abc import Sequence
from json import loads

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from tablesmith.functions import json_text, sql
from tablesmith.functions import json_values as json
from tablesmith.operators.cells import explode_with_position
from tablesmith.sources.crawl_files import with_parsed_json, with_file_name_fields

RAW_JSON_FIELDS = ("action", "observation")


def replay_text(body: str, is_answer: bool) -> str:
    """Extract the replay JSON verbatim from the body of a valid file."""
    text = (
        json_text.members(json_text.members(body)["result"])["replay"]
        if is_answer
        else body
    )
    return loads(text) if text.startswith('"') else text


def parse_replays(files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse the files named as replays into a ``replay`` variant, ``rewards`` and ``n_steps``.

    A file that cannot be decoded has a ``problem`` instead, and keeps its ``body``. A file whose variant was parsed
    from rewritten JSON keeps the original in ``source``.
    """
    parsed = with_parsed_json(
        with_file_name_fields(files).filter("file_kind = 'replay'")
    )
    # Only API responses have a request timestamp in their file name.
    extracted = sql.assign(
        parsed,
        {
            "found": f"if(asked_at IS NULL, document, {json.get_field('document', '$.result.replay')})"
        },
    )
    text_expr = f"explode_outer(array(if({json.is_object('found')}, null, {json.get_string('found')}))) AS found_text"
    unwrapped = with_parsed_json(
        extracted.selectExpr("*", text_expr), "found_text", "embedded"
    )
    replays = sql.assign(
        unwrapped, {"replay": f"if({json.is_object('found')}, found, embedded)"}
    )
    rewards = json.get_field("replay", "$.rewards", "array<variant>")
    column_exprs = {
        "episode_id": "key_id",
        "rewards": f"transform({rewards}, reward -> {json.number('reward')})",
        "n_steps": json.array_length("replay", "$.steps"),
        "problem": """
            CASE WHEN document_too_large OR embedded_too_large THEN 'valid, but too large for one row'
                 WHEN document IS NULL THEN 'body is not a JSON object'
                 WHEN replay IS NULL THEN 'answer holds no replay object' END""",
        "body": "if(replay IS NULL, body, null)",
        "source": "struct(if(replay IS NOT NULL AND (document_rewritten OR embedded_rewritten), body, null) AS body,"
        " asked_at IS NOT NULL AS is_answer)",
    }
    return sql.select(
        replays,
        column_exprs,
        keep=["file_id", "file_path", "saved_at", "replay", *keep],
    )


def get_rejected_replays(replays: DataFrame) -> DataFrame:
    """Return the rejected replay files with their rejection reasons and bodies."""
    return replays.filter("problem IS NOT NULL").select(
        "file_id", "file_path", "episode_id", "problem", "body"
    )


def explode_rewards(replays: DataFrame) -> DataFrame:
    """Return one row per file and ``seat`` with that agent's final ``reward``."""
    rewards = explode_with_position(
        replays, "rewards", ["file_id", "episode_id", "n_steps"], names="seat, reward"
    )
    return rewards.select("file_id", "seat", "episode_id", "reward", "n_steps")


def _extract_raw_moves(bodies: pa.Array, is_answer: pa.Array) -> pa.Array:
    def extract_moves(body: str, is_answer: bool) -> list[list[list]]:
        turns = json_text.items(
            json_text.members(replay_text(body, is_answer)).get("steps")
        )
        moves_by_turn = (
            map(json_text.members, json_text.items(turn)) for turn in turns
        )
        return [
            [
                [to_single_line(move.get(field)) for field in RAW_JSON_FIELDS]
                for move in turn
            ]
            for turn in moves_by_turn
        ]

    def to_single_line(text: str | None) -> bytes | None:
        return text and json_text.on_one_line(text)

    raw_moves = [
        extract_moves(*file) if file[0] else []
        for file in zip(bodies.to_pylist(), is_answer.to_pylist())
    ]
    return pa.array(raw_moves, pa.list_(pa.list_(pa.list_(pa.string()))))


def explode_turns(replays: DataFrame) -> DataFrame:
    """Return one row per ``turn`` and ``seat``. The input must include each episode's ``agents`` from the listings.

    Each row has the ``board``, the sorted ``key=value`` ``actions``, and the full ``action`` and ``observation`` JSON.
    """

    def zip_with_raw_json(variant: str, path: str, raw_json: str) -> str:
        items = json.get_field(variant, path, "array<variant>")
        return f"transform({items}, (item, at) -> struct(item, get({raw_json}, at) AS written))"

    raw_moves = arrow_udf(_extract_raw_moves, "array<array<array<string>>>")(
        "source.body", "source.is_answer"
    )
    keep_columns = ["episode_id", "agents", "rewards", "n_steps"]
    turns = explode_with_position(
        replays.withColumn("written", raw_moves),
        zip_with_raw_json("replay", "$.steps", "written"),
        keep_columns,
        "turn, seats",
    )
    moves = explode_with_position(
        turns,
        zip_with_raw_json("seats.item", "$", "seats.written"),
        [*keep_columns, "turn"],
        "seat, own",
    )
    moves = moves.withColumn("move", col("own.item"))
    action_entries = (
        f"map_entries({json.get_field('move', '$.action', 'map<string, variant>')})"
    )
    actions = f"transform({action_entries}, member -> concat(member.key, '=', {json.get_string('member.value')}))"
    board = json.get_field("move", "$.observation.board", "array<variant>")
    column_exprs = {
        **{
            field: f"get(agents, seat).{field}"
            for field in ("team_id", "submission_id", "updated_score")
        },
        "board": f"transform({board}, cell -> {json.number('cell')})",
        "actions": f"sort_array(array_compact(coalesce({actions}, array())))",
        "reward": json.number(json.get_field("move", "$.reward")),
        "final_reward": "get(rewards, seat)",
        "done": "turn = n_steps - 1",
    }
    for index, field in enumerate(RAW_JSON_FIELDS):
        column_exprs[field] = (
            f"coalesce(own.written[{index}], to_json({json.get_field('move', f'$.{field}')}))"
        )
    return sql.select(moves, column_exprs, keep=["episode_id", "turn", "seat"])
