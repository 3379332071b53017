"""Queries over crawled listings: team and episode statistics, crawl state and download planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.execution import materialize, new_scratch_dir
from tablesmith.operators import downloads, opponents
from tablesmith.operators.binning import grouped_histogram
from tablesmith.plans import crawl
from tablesmith.queries.data_folder import crawl_paths, path, table
from tablesmith.sources import listings
from tablesmith.sources.crawl_files import (
    get_downloaded_episode_ids,
    with_file_name_fields,
)
from tablesmith.sources.landed import read_landed


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.read_listings(spark, path(data_dir, "listing_files"))


def _episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.get_latest_episodes(_listings(spark, data_dir))


def episode_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listed episode's priority as the mean agent score in its latest version."""
    return _episodes(spark, data_dir).selectExpr(
        "episode_id",
        "coalesce(mean_score, 0D) AS priority",
        "size(agents) AS n_agents",
        f"size({listings.scores('agents')}) AS n_scored",
        "n_listings",
    )


def team_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed team with its earliest and latest leaderboard rank."""
    return listings.get_team_versions(_listings(spark, data_dir)).selectExpr(
        "team_id",
        "last.team_name",
        "first.team_rank AS first_rank",
        "last.team_rank AS last_rank",
        "n_listings",
    )


def discover_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each discovered team and episode ID with the number of listings that contain it."""
    return listings.get_discovered_ids(_listings(spark, data_dir))


def lookup_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up episodes for each episode and team ID in the crawl state, and for each requested submission."""
    state = table(spark, data_dir, "crawl_state").filter(
        "entry_kind IN ('episode', 'team')"
    )
    requests = with_file_name_fields(table(spark, data_dir, "listing_files")).filter(
        "key_name = 'SUBMISSIONID'"
    )
    lookups = state.selectExpr(
        "entry_kind AS lookup_kind", "entry_id AS lookup_id"
    ).unionByName(
        requests.selectExpr("'submission' AS lookup_kind", "key_id AS lookup_id")
    )
    return downloads.find_episodes(_episodes(spark, data_dir), lookups)


def merge_crawl_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed files into the crawl state and return the updated state."""
    output = new_scratch_dir(spark, "crawl")
    return crawl.merge_state(
        spark,
        *crawl_paths(data_dir),
        output,
        initial_state=path(data_dir, "crawl_state"),
    )


def crawl_work_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten episodes and all the teams to fetch in the next crawl cycle."""
    output = new_scratch_dir(spark, "crawl")
    return crawl.run_cycle(
        spark,
        *crawl_paths(data_dir),
        output,
        initial_state=path(data_dir, "crawl_state"),
    )


def replay_download_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the next 300 downloads: the highest-scoring games not yet downloaded, top-ranked teams first."""
    return crawl.plan_downloads(
        spark, *crawl_paths(data_dir), new_scratch_dir(spark, "downloads")
    )


def sequential_quota_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the next 300 downloads by allocating up to twelve per team, sequentially in rank order."""
    output = new_scratch_dir(spark, "downloads")
    return crawl.plan_downloads(
        spark, *crawl_paths(data_dir), output, quota=12, in_turns=True
    )


def append_new_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the roster from each team's earliest listing, assigning positions by rank."""
    roster = crawl.grow_roster(
        spark, path(data_dir, "listing_files"), new_scratch_dir(spark, "roster")
    )
    return roster.drop("team_fields")


def team_library_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each team's known games, those that pass the score threshold, and how many of those remain to download."""
    downloaded_ids = get_downloaded_episode_ids(
        read_landed(spark, path(data_dir, "replay_files"))
    )
    return downloads.library_coverage(
        _episodes(spark, data_dir), downloaded_ids, downloads.DEFAULT_SCORE_FLOOR
    )


def team_score_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 150-bin histogram of mean game scores per team, to help choose the download score threshold."""
    games = materialize(
        downloads.games_by_team(_episodes(spark, data_dir)).select(
            "team_id", "mean_score"
        )
    )
    return grouped_histogram(games, "mean_score", "team_id", bins=150)


def opponent_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's opponent count and its hop distance from the lowest team ID in the opponent graph."""
    participants = opponents.seats(
        listings.explode_episodes(_listings(spark, data_dir)), "agents.team_id"
    )
    hops = opponents.hops_from(
        participants, participants.agg(F.min("team_id").alias("team_id"))
    )
    return (
        opponents.count_opponents(participants)
        .join(hops, "team_id", "left")
        .select("team_id", "hops", "n_opponents")
    )
