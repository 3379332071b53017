"""Jobs that build the crawler's next work lists from its raw files. ``listings`` and ``replays`` are landing zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit

from tablesmith.execution import materialize, create_local_df
from tablesmith.functions import sql
from tablesmith.operators import frontier
from tablesmith.operators.downloads import (
    DEFAULT_SCORE_FLOOR,
    plan_by_best_team,
    plan_by_sequential_quota,
)
from tablesmith.operators.ranking import with_row_number
from tablesmith.operators.tables import union_with_tag, union_all
from tablesmith.sources.crawl_files import catalog, get_downloaded_episode_ids
from tablesmith.sources.landed import read_landed
from tablesmith.sources.listings import (
    explode_agents,
    explode_episodes,
    get_latest_episodes,
    mean_score,
    checkpoint_listings,
    read_listings,
    get_rejected_listings,
    explode_teams,
    get_team_versions,
)
from tablesmith.sources.outputs import OutputFolder
from tablesmith.sources.tables import read_table

_PRIORITY_COLUMNS = {"first": "priority", "latest": "latest_priority"}
_ROSTER_SCHEMA = "team_id long, team_name string, team_rank long, file_id long, team_fields array<string>"


def catalog_files(
    spark: SparkSession, listings: str, replays: str, output: str
) -> DataFrame:
    """Catalog both landing zones by file name. Writes ``catalog``."""
    files_df = union_with_tag(
        {
            "listing_files": read_landed(spark, listings),
            "replay_files": read_landed(spark, replays),
        }
    )
    return OutputFolder(spark, output).write_table("catalog", catalog(files_df))


def triage_responses(spark: SparkSession, listings: str, output: str) -> DataFrame:
    """Classify every response. Writes ``triage``, and ``quarantine`` with the bodies of rejected responses."""
    parsed_df = checkpoint_listings(
        read_listings(spark, listings), "n_teams", "n_episodes"
    )
    return OutputFolder(spark, output).write_tables(
        triage=parsed_df.drop("body"), quarantine=get_rejected_listings(parsed_df)
    )["triage"]


def ingest_listings(spark: SparkSession, listings: str, output: str) -> DataFrame:
    """Flatten valid listings into ``agents``, ``episodes`` and ``teams``. Writes all other files to ``rejects``."""
    parsed_df = checkpoint_listings(read_listings(spark, listings), "teams", "episodes")
    episodes_df = explode_episodes(parsed_df)
    summary_exprs = {"n_agents": "size(agents)", "mean_score": mean_score("agents")}
    return OutputFolder(spark, output).write_tables(
        agents=explode_agents(episodes_df),
        episodes=sql.assign(episodes_df, summary_exprs).drop("agents"),
        teams=explode_teams(parsed_df),
        rejects=get_rejected_listings(parsed_df),
    )["agents"]


def merge_state(
    spark: SparkSession,
    listings: str,
    replays: str,
    output: str,
    *,
    initial_state: str | None = None,
    keep_priority: str = "first",
) -> DataFrame:
    """Merge new priorities and downloads into the crawl state and mark completed entries as done.

    Starts from the latest ``state`` in the output folder, falling back to ``initial_state``, then to an empty state.
    Writes a new ``state`` with each entry's 'first' or 'latest' priority, and ``rejects``.
    The returned DataFrame includes both priorities.
    """
    if keep_priority not in _PRIORITY_COLUMNS:
        raise ValueError(
            f"keep_priority must be one of: {', '.join(_PRIORITY_COLUMNS)}"
        )
    folder = OutputFolder(spark, output)
    parsed_df = checkpoint_listings(read_listings(spark, listings), "teams", "episodes")
    ledger_dfs = [
        frontier.ledger_from_listings(parsed_df),
        frontier.ledger_from_replays(read_landed(spark, replays)),
    ]
    state_path = folder.path("state") if folder.versions("state") else initial_state
    if state_path:
        ledger_dfs.append(frontier.ledger_from_state(read_table(spark, state_path)))
    state_df = materialize(
        frontier.crawl_state(frontier.merge_ledger(union_all(ledger_dfs)))
    )
    folder.write_tables(
        state=state_df.selectExpr(
            "entry_id", "entry_kind", f"{_PRIORITY_COLUMNS[keep_priority]} AS priority"
        ),
        rejects=get_rejected_listings(parsed_df),
    )
    return state_df


def run_cycle(
    spark: SparkSession,
    listings: str,
    replays: str,
    output: str,
    *,
    initial_state: str | None = None,
    rules: frontier.QueueRules = frontier.QueueRules(episode_budget=10),
) -> DataFrame:
    """Run one crawl cycle: :func:`merge_state`, then list what to fetch next. Also writes ``work_list``."""
    state_df = merge_state(
        spark, listings, replays, output, initial_state=initial_state
    )
    return OutputFolder(spark, output).write_table(
        "work_list", frontier.work_queues(state_df, rules)
    )


def plan_downloads(
    spark: SparkSession,
    listings: str,
    replays: str,
    output: str,
    *,
    total: int = 300,
    score_floor: float = DEFAULT_SCORE_FLOOR,
    quota: int | None = None,
    in_turns: bool = False,
) -> DataFrame:
    """Select episodes that score above ``score_floor`` and are not yet downloaded, top-ranked teams first.

    Each team gets at most ``quota`` episodes. With ``in_turns``, quotas are filled sequentially, so episodes not
    allocated to one team remain available to later teams. Writes ``download_plan``.
    """
    parsed_df = checkpoint_listings(read_listings(spark, listings), "teams", "episodes")
    listing_dfs = (get_latest_episodes(parsed_df), get_team_versions(parsed_df))
    downloaded_df = get_downloaded_episode_ids(read_landed(spark, replays))
    if in_turns:
        plan_df = plan_by_sequential_quota(
            *listing_dfs,
            downloaded_df,
            total=total,
            score_floor=score_floor,
            quota=quota or total,
        )
    else:
        plan_df = plan_by_best_team(
            *listing_dfs,
            downloaded_df,
            total=total,
            score_floor=score_floor,
            quota=quota,
        )
    return OutputFolder(spark, output).write_table("download_plan", plan_df)


def grow_roster(spark: SparkSession, listings: str, output: str) -> DataFrame:
    """Append new teams to the stored roster without updating existing ones.

    The earliest listing with teams defines the expected team fields, and a listing with a different schema is
    skipped entirely. Writes a new ``roster``, and ``skipped`` with the mismatched listings and their fields.
    """
    folder = OutputFolder(spark, output)
    valid_df = checkpoint_listings(
        read_listings(spark, listings), "teams", "team_fields"
    ).filter("status = 'good'")
    if folder.versions("roster"):
        roster_df = folder.read_table("roster").drop("place")
    else:
        roster_df = create_local_df(spark, [], _ROSTER_SCHEMA)

    sorted_df = valid_df.filter("size(team_fields) > 0").orderBy("saved_at", "file_id")
    schema_row = (
        roster_df.select("team_fields").first()
        or sorted_df.select("team_fields").first()
    )
    expected_fields = lit(schema_row.team_fields if schema_row else []).cast(
        "array<string>"
    )

    teams_df = get_team_versions(valid_df.filter(col("team_fields") == expected_fields))
    new_teams_df = teams_df.select(
        "team_id", "first.*", expected_fields.alias("team_fields")
    ).join(roster_df, "team_id", "left_anti")
    return folder.write_tables(
        roster=with_row_number(
            roster_df.unionByName(new_teams_df),
            [asc_nulls_last("team_rank"), "team_id"],
        ),
        skipped=valid_df.filter(col("team_fields") != expected_fields).select(
            "file_id", "file_path", "team_fields"
        ),
    )["roster"]
