"""Replay download planning and library coverage metrics.

``episodes`` holds the latest version of each listed episode, ``teams`` holds team versions, and ``held`` holds the
``episode_id`` of every replay already downloaded to the library.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    when,
)

from tablesmith.execution import materialize, create_local_df
from tablesmith.operators.cells import explode_tagged_ids
from tablesmith.operators.joins import lookup_join
from tablesmith.operators.ranking import top_per_group, top_rows

PLAN_SCHEMA = (
    "episode_id long, team_id long, team_rank long, mean_score double, place long"
)
TEAMS_PER_TURN = 100

# A game counts as strong if the mean score of its agents exceeds this threshold.
DEFAULT_SCORE_FLOOR = 1000.0

# Sort teams by rank (nulls last), then by ID.
_TEAM_SORT_KEY = (
    "struct(first.team_rank IS NULL AS unranked, first.team_rank AS team_rank, team_id)"
)


def games_by_team(episodes: DataFrame) -> DataFrame:
    """Return one row per (episode, team), even if the team has several agents in the episode."""
    team_id = explode(array_distinct(array_compact("agents.team_id")))
    return episodes.select("*", team_id.alias("team_id")).drop("agents")


def _download_candidates(
    episodes: DataFrame, teams: DataFrame, held: DataFrame, score_floor: float
) -> DataFrame:
    """Return undownloaded episodes above ``score_floor``, once per listed team, with its ``standing`` sort key."""
    eligible = episodes.filter(col("mean_score") > score_floor).join(
        held, "episode_id", "left_anti"
    )
    standings = teams.selectExpr("team_id", f"{_TEAM_SORT_KEY} AS standing")
    games = games_by_team(eligible.select("episode_id", "mean_score", "agents"))
    return lookup_join(games, standings, ["team_id"], "inner").select(
        "standing", "mean_score", "episode_id"
    )


def _score_desc_order() -> list:
    return [desc("mean_score"), "episode_id"]


def plan_by_best_team(
    episodes: DataFrame,
    teams: DataFrame,
    held: DataFrame,
    *,
    total: int,
    score_floor: float,
    quota: int | None = None,
) -> DataFrame:
    """Plan up to ``total`` downloads in team rank order, assigning each episode to its best-ranked team.

    ``quota`` limits the downloads per team. Episodes over the limit are not reassigned to other teams.
    """
    assigned = _download_candidates(episodes, teams, held, score_floor).groupBy(
        "episode_id", "mean_score"
    )
    assigned = assigned.agg(F.min("standing").alias("standing"))
    if quota is not None:
        assigned = top_per_group(
            assigned, ["standing"], _score_desc_order(), quota
        ).drop("place")
    plan = top_rows(assigned, ["standing", *_score_desc_order()], total)
    return plan.select(
        "episode_id", "standing.team_id", "standing.team_rank", "mean_score", "place"
    )


def plan_by_sequential_quota(
    episodes: DataFrame,
    teams: DataFrame,
    held: DataFrame,
    *,
    total: int,
    score_floor: float,
    quota: int,
) -> DataFrame:
    """Plan up to ``total`` downloads, giving each team in rank order up to ``quota`` unassigned episodes.

    Each assignment depends on all earlier ones, but fewer than ``total`` episodes can be assigned before a team's
    last one. Spark therefore keeps at most that many candidates for each team in the next batch. Only this
    shortlist, whose size is bounded by the settings, is collected and processed sequentially on the driver.
    """
    candidates = materialize(_download_candidates(episodes, teams, held, score_floor))
    plan = {}
    while len(plan) < total:
        next_teams = (
            candidates.select("standing")
            .distinct()
            .orderBy("standing")
            .limit(TEAMS_PER_TURN)
        )
        batch_candidates = candidates.join(
            broadcast(next_teams), "standing", "left_semi"
        )
        shortlist = top_per_group(
            batch_candidates, ["standing"], _score_desc_order(), total - len(plan)
        )
        shortlist = shortlist.orderBy("standing", "place").collect()
        if not shortlist:
            break
        for standing, team_rows in groupby(shortlist, key=lambda row: row.standing):
            unassigned = [row for row in team_rows if row.episode_id not in plan]
            for row in unassigned[: min(quota, total - len(plan))]:
                plan[row.episode_id] = (
                    standing.team_id,
                    standing.team_rank,
                    row.mean_score,
                    len(plan) + 1,
                )
        processed_teams = {row.standing.team_id for row in shortlist}
        candidates = candidates.filter(
            ~col("standing.team_id").isin(*processed_teams)
            & ~col("episode_id").isin(list(plan))
        )
    return create_local_df(
        episodes.sparkSession,
        [(episode_id, *entry) for episode_id, entry in plan.items()],
        PLAN_SCHEMA,
    )


def library_coverage(
    episodes: DataFrame, held: DataFrame, score_floor: float
) -> DataFrame:
    """Count each team's known games, strong games, and strong games not yet downloaded."""
    flagged = episodes.join(held.withColumn("is_held", lit(True)), "episode_id", "left")
    is_strong = col("mean_score") > score_floor
    is_remaining = is_strong & col("is_held").isNull()
    return (
        games_by_team(flagged)
        .groupBy("team_id")
        .agg(
            count("*").alias("n_games"),
            count_if(is_strong).alias("n_strong"),
            count_if(is_remaining).alias("n_remaining"),
            F.max(when(is_remaining, col("mean_score"))).alias("best_remaining"),
        )
    )


def find_episodes(episodes: DataFrame, lookups: DataFrame) -> DataFrame:
    """Find episodes matching ``lookups`` on ``lookup_kind`` ('episode', 'team' or 'submission') and ``lookup_id``."""
    ids_by_kind = {
        "episode": "array(episode_id)",
        "team": "agents.team_id",
        "submission": "agents.submission_id",
    }
    join_keys = ("lookup_kind", "lookup_id")
    indexed = explode_tagged_ids(
        episodes, ids_by_kind, join_keys, keep=["episode_id", "mean_score"]
    )
    return lookup_join(
        indexed, lookups.select(*join_keys).distinct(), join_keys, "left_semi"
    )
