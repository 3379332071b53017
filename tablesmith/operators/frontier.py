"""Crawl frontier state and work queues.

The *ledger* has one row per team or episode, holding the ``first`` and ``last`` observed priorities, their
timestamps, and a ``done`` flag. Stored state, listings and replays are all converted to ledger rows and
merged with min/max aggregations. Merging is therefore order-independent and idempotent; both the batch
cycle and the streaming job rely on these properties.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr

from tablesmith.execution import create_local_df
from tablesmith.functions import sql
from tablesmith.functions.values import finite_or_null
from tablesmith.operators.cells import explode_with_position
from tablesmith.operators.ranking import top_rows, with_row_number
from tablesmith.sources.crawl_files import (
    get_downloaded_episode_ids,
    with_file_name_fields,
)
from tablesmith.sources.listings import mean_score

STATE_SCHEMA = "entry_id long, entry_kind string, priority double"
QUEUE_SCHEMA = "entry_kind string, entry_id long, priority double, place long"


@dataclass(frozen=True)
class QueueRules:
    """Eligibility rules for the work queues. ``fallback_team`` is queued only if no other team qualifies."""

    min_score: float = 1100
    max_rank: float = 25
    episode_budget: int | None = None
    fallback_team: int | None = None

    def qualifying(self) -> tuple[Column, Column]:
        """Return the predicates that select eligible episodes and eligible teams from the crawl state."""
        kind = col("entry_kind")
        priority = col("priority")
        return (kind == "episode") & (priority >= self.min_score), (kind == "team") & (
            priority <= self.max_rank
        )


def _to_ledger(entries: DataFrame) -> DataFrame:
    """Convert entries to ledger rows.

    Entries with a null ``position`` have no priority. Nulls sort first, so stored state counts as the earliest.
    """

    def observation_expr(position: str) -> str:
        return f"if(position IS NULL, null, struct(saved_at, file_id, {position} AS position, priority))"

    observations = {
        "first": observation_expr("-position"),
        "last": observation_expr("position"),
    }
    return sql.select(
        entries.filter("entry_id IS NOT NULL"),
        observations,
        keep=["entry_kind", "entry_id", "done"],
    )


def ledger_from_state(state: DataFrame) -> DataFrame:
    """Convert stored state to ledger rows. Entries of kind 'fetched' become episodes marked as done."""
    entry_exprs = {
        "entry_kind": "if(entry_kind = 'team', 'team', 'episode')",
        "done": "entry_kind = 'fetched'",
        "position": "if(entry_kind = 'fetched', null, 0)",
        "saved_at": "timestamp(null)",
        "file_id": "bigint(null)",
    }
    valid_entries = state.filter("entry_kind IN ('team', 'episode', 'fetched')")
    return _to_ledger(
        sql.select(valid_entries, entry_exprs, keep=["entry_id", "priority"])
    )


def ledger_from_replays(replay_files: DataFrame) -> DataFrame:
    """Build ledger rows that mark episodes with a downloaded replay as done."""
    fetched = get_downloaded_episode_ids(replay_files).selectExpr(
        "'fetched' AS entry_kind", "episode_id AS entry_id", "double(null) AS priority"
    )
    return ledger_from_state(fetched)


def ledger_from_listings(listings: DataFrame) -> DataFrame:
    """Build ledger rows from team ranks and episode mean scores in a single pass over the listing files.

    A team is marked as done once its own listing has been fetched.
    """

    def entry_expr(
        kind: str,
        entry_id: str,
        priority: str,
        position: str = "position",
        done: str = "false",
    ) -> str:
        return (
            f"struct('{kind}' AS entry_kind, {entry_id} AS entry_id, double({priority}) AS priority,"
            f" int({position}) AS position, {done} AS done)"
        )

    team_expr = entry_expr("team", "team.team_id", "team.team_rank")
    episode_expr = entry_expr(
        "episode", "episode.episode_id", f"coalesce({mean_score('episode.agents')}, 0D)"
    )
    visited_id = "if(status = 'good' AND file_kind = 'listing' AND key_name = 'TEAMID', key_id, null)"
    entries = f"""concat(
        transform(coalesce(teams, array()), (team, position) -> {team_expr}),
        transform(coalesce(episodes, array()), (episode, position) -> {episode_expr}),
        array({entry_expr("team", visited_id, "null", "null", "true")}))"""
    exploded = explode_with_position(
        with_file_name_fields(listings),
        entries,
        ["saved_at", "file_id"],
        names="entry_no, entry",
    )
    return _to_ledger(exploded.select("saved_at", "file_id", "entry.*"))


def merge_ledger(rows: DataFrame) -> DataFrame:
    """Aggregate ledger rows into one row per entry."""
    grouped = rows.groupBy("entry_kind", "entry_id")
    return grouped.agg(
        bool_or("done").alias("done"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )


def crawl_state(ledger: DataFrame, keep_visited_teams: bool = False) -> DataFrame:
    """Derive the crawl state from the ledger, with each entry's initial ``priority`` and ``latest_priority``.

    Completed episodes are retained as 'fetched'. Visited teams are dropped unless ``keep_visited_teams`` is set.
    """
    is_fetched = "done AND entry_kind = 'episode'"
    entries = (
        ledger
        if keep_visited_teams
        else ledger.filter("NOT (done AND entry_kind = 'team')")
    )
    return entries.selectExpr(
        f"if({is_fetched}, 'fetched', entry_kind) AS entry_kind",
        "entry_id",
        f"if({is_fetched}, null, {finite_or_null('first.priority')}) AS priority",
        f"if({is_fetched}, null, {finite_or_null('last.priority')}) AS latest_priority",
    )


def work_queues(state: DataFrame, rules: QueueRules) -> DataFrame:
    """Build the episode queue (highest score first) and team queue (best rank first), breaking ties by lowest ID."""
    entries = sql.select(
        state, {"priority": finite_or_null("priority")}, keep=["entry_kind", "entry_id"]
    )
    is_episode, is_team = rules.qualifying()
    order = [expr("if(entry_kind = 'team', priority, -priority)"), "entry_id"]
    if rules.episode_budget is None:
        queues = with_row_number(
            entries.filter(is_episode | is_team), order, ["entry_kind"]
        )
    else:
        episodes = top_rows(entries.filter(is_episode), order, rules.episode_budget)
        queues = episodes.unionByName(with_row_number(entries.filter(is_team), order))
    if rules.fallback_team is not None and entries.filter(is_team).isEmpty():
        fallback = [("team", rules.fallback_team, None, 1)]
        return queues.unionByName(
            create_local_df(state.sparkSession, fallback, QUEUE_SCHEMA)
        )
    return queues
