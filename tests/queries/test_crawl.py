from collections import Counter, defaultdict

import pytest

from tablesmith.queries import crawl
from tests.data import assert_rows
from tests.plain.crawl import (
    ReferenceCrawl,
    index_by_id,
    name_parts,
    compute_distances_and_degrees,
)


@pytest.fixture(scope="module")
def plain(data):
    return ReferenceCrawl(data)


def test_episode_priority_uses_latest_version(spark, data, plain):
    expected = [
        (ep.id, ep.mean or 0.0, len(ep.seats), ep.n_scored, len(plain.episodes[ep.id]))
        for ep in plain.latest
    ]
    assert_rows(crawl.episode_priority(spark, data.dir), expected, tolerance=0)


def test_team_priority_reports_first_and_last_rank(spark, data, plain):
    expected = [
        (key, versions[-1].name, versions[0].rank, versions[-1].rank, len(versions))
        for key, versions in plain.teams.items()
    ]
    assert_rows(crawl.team_priority(spark, data.dir), expected)


def test_ids_are_counted_once_per_listing(spark, data, plain):
    counts = Counter()
    for listing in plain.listings:
        teams = set(index_by_id(listing.teams)).union(
            *(episode.teams for episode in listing.episodes)
        )
        counts.update(
            [("team", key) for key in teams]
            + [("episode", key) for key in index_by_id(listing.episodes)]
        )
    assert_rows(
        crawl.discover_ids(spark, data.dir),
        [(*entry, n) for entry, n in counts.items()],
    )


def test_lookup_matches_on_episode_team_or_submission_id(spark, data, plain):
    lookups = {
        (row["entry_kind"], row["entry_id"])
        for row in data.rows("crawl_state")
        if row["entry_kind"] != "submission"
    }
    lookups |= {
        ("submission", parts[2])
        for parts in map(name_parts, data.rows("listing_files"))
        if parts[1] == "SUBMISSIONID"
    }
    expected = []
    for episode in plain.latest:
        episode_keys = {
            ("episode", episode.id),
            *(("team", key) for key in episode.teams),
            *(("submission", key) for key in episode.submissions),
        }
        expected += [
            (*lookup, episode.id, episode.mean) for lookup in episode_keys & lookups
        ]
    assert_rows(crawl.lookup_episodes(spark, data.dir), expected)


def test_merged_crawl_state_matches_reference(spark, data, plain):
    assert_rows(crawl.merge_crawl_state(spark, data.dir), plain.state())


def test_crawl_work_list_matches_reference(spark, data, plain):
    assert_rows(crawl.crawl_work_list(spark, data.dir), plain.queues(budget=10))


def test_download_plan_prioritizes_top_ranked_teams(spark, data, plain):
    assert_rows(
        crawl.replay_download_plan(spark, data.dir),
        plain.download_plan(total=300, quota=300),
    )


def test_sequential_plan_enforces_per_team_quota(spark, data, plain):
    assert_rows(
        crawl.sequential_quota_plan(spark, data.dir),
        plain.download_plan(total=300, quota=12),
    )


def test_appends_new_teams_only_from_listings_with_matching_schema(spark, data, plain):
    roster_fields, roster = set(), {}
    for listing in plain.listings:
        fields = set().union(*(team.fields for team in listing.teams))
        roster_fields = roster_fields or fields
        if fields == roster_fields:
            roster = {
                key: (key, t.name, t.rank, listing.file["file_id"])
                for key, t in index_by_id(listing.teams).items()
            } | roster
    ranked = sorted(
        roster.values(), key=lambda row: (row[2] is None, row[2] or 0, row[0])
    )
    assert_rows(
        crawl.append_new_teams(spark, data.dir),
        [(*row, position) for position, row in enumerate(ranked, 1)],
    )


def test_library_coverage_by_team(spark, data, plain):
    episodes_by_team, expected = defaultdict(list), []
    for episode in plain.latest:
        for team in episode.teams:
            episodes_by_team[team].append(episode)
    for team, episodes in episodes_by_team.items():
        high_scoring = [episode for episode in episodes if (episode.mean or 0) > 1000]
        remaining = [
            episode.mean for episode in high_scoring if episode.id not in plain.held
        ]
        expected.append(
            (
                team,
                len(episodes),
                len(high_scoring),
                len(remaining),
                max(remaining, default=None),
            )
        )
    assert_rows(crawl.team_library_coverage(spark, data.dir), expected)


def test_score_histograms_use_per_team_range(spark, data, plain):
    scores_by_team, expected = defaultdict(list), []
    for episode in plain.latest:
        for team in episode.teams if episode.n_scored else ():
            scores_by_team[team].append(episode.mean)
    for team, scores in scores_by_team.items():
        lo, hi = (
            (min(scores), max(scores))
            if min(scores) < max(scores)
            else (scores[0] - 0.5, scores[0] + 0.5)
        )
        counts = Counter(
            min(149, int(150 * (score - lo) / (hi - lo))) for score in scores
        )
        for bin_no, n in (dict.fromkeys(range(150), 0) | counts).items():
            expected.append(
                (
                    team,
                    bin_no,
                    lo + bin_no * (hi - lo) / 150,
                    lo + (bin_no + 1) * (hi - lo) / 150,
                    n,
                )
            )
    assert_rows(crawl.team_score_histograms(spark, data.dir), expected)


def test_opponent_reach_matches_breadth_first_search(spark, data, plain):
    lineups = [
        episode.teams for listing in plain.listings for episode in listing.episodes
    ]
    assert_rows(
        crawl.opponent_reach(spark, data.dir), compute_distances_and_degrees(lineups)
    )
