"""Parse listings, the API responses about teams and episodes, and flatten them using an explicit schema.

A *valid* listing (status 'good') is a single JSON object whose ``result`` is an object; only these produce rows.
A team or episode appears in many listings. Its *first* and *last version* come from the earliest and latest file
containing it, ordered by ``saved_at`` and then ``file_id``. Within a file, the last element with its id is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr

from tablesmith.execution import materialize, materialize_with_metrics
from tablesmith.functions import json_values as json
from tablesmith.functions import sql
from tablesmith.operators.cells import explode_with_position, explode_tagged_ids
from tablesmith.sources.crawl_files import with_parsed_json
from tablesmith.sources.landed import read_landed

# Leaf fields are read as variants first, so a value of the wrong JSON type becomes null instead of being coerced.
TEAMS_SCHEMA = (
    "array<struct<id: variant, teamName: variant, publicLeaderboardRank: variant>>"
)
EPISODES_SCHEMA = (
    "array<struct<id: variant, agents: array<struct<"
    "updatedScore: variant, submission: struct<id: variant, teamId: variant>>>>>"
)

_TEAMS = f"""
    transform({json.get_field("document", "$.result.teams", TEAMS_SCHEMA)}, team -> named_struct(
        'team_id', {json.get_integer("team.id")},
        'team_name', {json.get_string("team.teamName")},
        'team_rank', {json.get_integer("team.publicLeaderboardRank")}))"""
_EPISODES = f"""
    transform({json.get_field("document", "$.result.episodes", EPISODES_SCHEMA)}, episode -> named_struct(
        'episode_id', {json.get_integer("episode.id")},
        'agents', transform(coalesce(episode.agents, array()), agent -> named_struct(
            'submission_id', {json.get_integer("agent.submission.id")},
            'team_id', {json.get_integer("agent.submission.teamId")},
            'updated_score', {json.number("agent.updatedScore")}))))"""
_TEAM_FIELDS = f"""
    sort_array(array_distinct(flatten(transform(
        coalesce({json.get_field("document", "$.result.teams", "array<map<string, variant>>")}, array()),
        team -> coalesce(map_keys(team), array())))))"""
_IS_VALID = json.is_object("document", "$.result")
_STATUS = rf"""
    CASE WHEN {_IS_VALID} THEN 'good'
         WHEN NOT {json.get_boolean(json.get_field("document", "$.success"))} THEN 'error'
         WHEN document IS NOT NULL THEN 'no_result'
         WHEN document_too_large THEN 'too_large'
         WHEN body RLIKE '[^ \\t\\r\\n]' THEN 'corrupt'
         ELSE 'empty' END"""

_LINEAGE_COLUMNS = ("file_id", "saved_at")
FIRST_VERSION_ORDER = "struct(saved_at, file_id, -position)"
LAST_VERSION_ORDER = "struct(saved_at, file_id, position)"


def scores(agents: str) -> str:
    """Return a SQL expression for the agents' non-null scores in seat order."""
    return f"array_compact({agents}.updated_score)"


def mean_score(agents: str) -> str:
    """Return a SQL expression for the mean of :func:`scores`, which is null if there are no scores."""
    return f"try_divide(aggregate({scores(agents)}, 0D, (total, score) -> total + score), size({scores(agents)}))"


def _array_length_if_valid(path: str) -> str:
    return f"if({_IS_VALID}, coalesce({json.array_length('document', path)}, 0), null)"


def parse_listings(files: DataFrame) -> DataFrame:
    """Add the parsed listing columns to each file. Spark only extracts the fields used downstream.

    ``status`` is 'good', 'error' if the API reported a failure (with ``error_text``), 'no_result', 'corrupt',
    'empty', or 'too_large' for valid JSON over the variant size limit. A valid listing has ``teams`` and
    ``episodes``, their counts, and its teams' JSON keys as ``team_fields``.
    """
    column_exprs = {
        "status": _STATUS,
        "error_text": f"if({_STATUS} = 'error', {json.get_string(json.get_field('document', '$.error'))}, null)",
        "teams": _TEAMS,
        "episodes": _EPISODES,
        "n_teams": _array_length_if_valid("$.result.teams"),
        "n_episodes": _array_length_if_valid("$.result.episodes"),
        "team_fields": _TEAM_FIELDS,
    }
    return sql.assign(with_parsed_json(files), column_exprs).drop(
        "document", "document_too_large", "document_rewritten"
    )


def select_valid_listings(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` from valid listings. The fallback parser runs only if Spark rejects a brace-enclosed body."""
    parsed = files.selectExpr(
        "*", f"explode_outer(array({json.parse_object('body')})) AS document"
    )
    validation_exprs = {
        "is_good": _IS_VALID,
        "body": f"if(document IS NULL AND {json.looks_like_object('body')}, body, null)",
    }
    first_pass, n_unparsed = materialize_with_metrics(
        sql.select(parsed, validation_exprs, columns), "count(body)"
    )
    valid = first_pass.filter("is_good").select(*columns)
    if not n_unparsed:
        return valid
    reparsed = parse_listings(first_pass.filter("body IS NOT NULL"))
    return valid.union(materialize(reparsed.filter("status = 'good'").select(*columns)))


def read_listings(spark: SparkSession, landing: str) -> DataFrame:
    """Read a landing and parse it with :func:`parse_listings`."""
    return parse_listings(read_landed(spark, landing))


def checkpoint_listings(listings: DataFrame, *columns: str) -> DataFrame:
    """Checkpoint the given columns for a job with several outputs. Only rejected files keep their body."""
    keep_columns = (
        "file_id",
        "file_path",
        "saved_at",
        "status",
        "error_text",
        *columns,
    )
    return materialize(
        sql.select(
            listings, {"body": "if(status = 'good', null, body)"}, keep=keep_columns
        )
    )


def get_rejected_listings(listings: DataFrame) -> DataFrame:
    """Return the invalid listings with their bodies, so that their requests can be retried."""
    return listings.filter("status != 'good'").select(
        "file_id", "file_path", "saved_at", "status", "error_text", "body"
    )


def explode_teams(listings: DataFrame) -> DataFrame:
    """Return one row per element of ``result.teams``, with its ``position``."""
    return explode_with_position(listings, "teams", _LINEAGE_COLUMNS).select(
        *_LINEAGE_COLUMNS, "position", "value.*"
    )


def explode_episodes(listings: DataFrame) -> DataFrame:
    """One row per element of ``result.episodes``, with its ``position`` and its ``agents``."""
    return explode_with_position(listings, "episodes", _LINEAGE_COLUMNS).select(
        *_LINEAGE_COLUMNS, "position", "value.*"
    )


def explode_agents(episodes: DataFrame) -> DataFrame:
    """Return one row per agent in the output of :func:`explode_episodes`, with its ``seat``."""
    agents = explode_with_position(
        episodes, "agents", ["file_id", "position", "episode_id"], names="seat, agent"
    )
    return agents.selectExpr(
        "file_id", "position AS episode_pos", "seat", "episode_id", "agent.*"
    )


def get_discovered_ids(listings: DataFrame) -> DataFrame:
    """Return every team and episode id with its listing count, including teams that appear only as agents."""
    agent_team_ids = "flatten(transform(episodes, episode -> episode.agents.team_id))"
    ids_by_kind = {
        "team": f"concat(coalesce(teams.team_id, array()), coalesce({agent_team_ids}, array()))",
        "episode": "episodes.episode_id",
    }
    key_columns = ("entry_kind", "entry_id")
    return (
        explode_tagged_ids(listings, ids_by_kind, key_columns)
        .groupBy(*key_columns)
        .agg(count("*").alias("n_listings"))
    )


def get_team_versions(listings: DataFrame) -> DataFrame:
    """Return each team's ``first`` and ``last`` version (name, rank and file id) and its ``n_listings``."""
    version = "struct(team_name, team_rank, file_id)"
    return (
        explode_teams(listings)
        .filter("team_id IS NOT NULL")
        .groupBy("team_id")
        .agg(
            expr(f"min_by({version}, {FIRST_VERSION_ORDER})").alias("first"),
            expr(f"max_by({version}, {LAST_VERSION_ORDER})").alias("last"),
            count_distinct("file_id").alias("n_listings"),
        )
    )


def get_latest_episodes(listings: DataFrame) -> DataFrame:
    """Return each episode's latest ``agents`` and ``mean_score``, and its ``n_listings``."""
    return (
        explode_episodes(listings)
        .filter("episode_id IS NOT NULL")
        .groupBy("episode_id")
        .agg(
            expr(f"max_by(agents, {LAST_VERSION_ORDER})").alias("agents"),
            count_distinct("file_id").alias("n_listings"),
        )
        .withColumn("mean_score", expr(mean_score("agents")))
    )
