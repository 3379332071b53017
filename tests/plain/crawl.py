"""Reference implementation that parses crawler files sequentially using the standard library."""

import json
import math
import re
from collections import defaultdict
from dataclasses import dataclass

_ID = "(?P<id>[0-9]{1,18})"
_EPOCH = r"(?P<epoch>[0-9]{1,10}(\.[0-9]+)?)"
_FILE_NAME_PATTERNS = [
    ("listing", f"metadata_(?P<key>TEAMID|SUBMISSIONID|EPISODEID)_{_ID}_{_EPOCH}"),
    ("replay", f"replay_EPISODEID_{_ID}_{_EPOCH}"),
    ("replay", _ID),
    ("info", f"{_ID}_info"),
]


def name_parts(file: dict) -> tuple:
    """Parse the file name into (kind, key name, ID, epoch string)."""
    for kind, pattern in _FILE_NAME_PATTERNS:
        if match := re.fullmatch(pattern + r"\.json", file["file_path"].split("/")[-1]):
            parts = match.groupdict()
            return (
                kind,
                parts.get("key", "EPISODEID"),
                int(parts["id"]),
                parts.get("epoch"),
            )
    return "other", None, None, None


def parse_object(body):
    try:
        parsed = json.loads(body, parse_constant=int)
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def get(node, key: str, *types):
    value = node.get(key) if isinstance(node, dict) else None
    overflows_int64 = (
        types == (int,) and type(value) is int and not -(2**63) <= value < 2**63
    )
    return value if type(value) in types and not overflows_int64 else None


def sort_by_saved_at(files: list[dict]) -> list[dict]:
    return sorted(files, key=lambda file: (file["saved_at"], file["file_id"]))


def parse_replay(file: dict):
    kind, _, _, epoch = name_parts(file)
    document = parse_object(file["body"]) if kind == "replay" else None
    if epoch is None:
        return document
    replay = get(get(document, "result", dict), "replay", dict, str)
    return parse_object(replay) if isinstance(replay, str) else replay


def finite_or_none(value):
    return float(value) if value is not None and math.isfinite(value) else None


class Episode:
    def __init__(self, element):
        agents = get(element, "agents", list) or []
        self.element = element
        self.id = get(element, "id", int)
        self.scores = [get(agent, "updatedScore", int, float) for agent in agents]
        self.submissions = [
            get(get(agent, "submission", dict), "id", int) for agent in agents
        ]
        self.seats = [
            get(get(agent, "submission", dict), "teamId", int) for agent in agents
        ]
        self.teams = set(self.seats) - {None}
        self.n_scored, total = 0, 0.0
        for score in self.scores:
            if score is not None:
                self.n_scored = self.n_scored + 1
                total = total + score
        self.mean = total / self.n_scored if self.n_scored else None


class Team:
    def __init__(self, element):
        self.id = get(element, "id", int)
        self.rank = get(element, "publicLeaderboardRank", int)
        self.name = get(element, "teamName", str)
        self.fields = set(element) if isinstance(element, dict) else set()


@dataclass
class Listing:
    file: dict
    document: dict
    teams: list[Team]
    episodes: list[Episode]


def index_by_id(elements) -> dict:
    return {element.id: element for element in elements if element.id is not None}


class ReferenceCrawl:
    def __init__(self, data):
        self.data, self.listings = data, []
        self.teams = defaultdict(list)
        self.episodes = defaultdict(list)
        for file in sort_by_saved_at(data.rows("listing_files")):
            document = parse_object(file["body"])
            if (result := get(document, "result", dict)) is None:
                continue
            teams = [Team(element) for element in get(result, "teams", list) or []]
            episodes = [
                Episode(element) for element in get(result, "episodes", list) or []
            ]
            self.listings.append(Listing(file, document, teams, episodes))
            for versions, elements in ((self.teams, teams), (self.episodes, episodes)):
                for entry_id, element in index_by_id(elements).items():
                    versions[entry_id].append(element)
        self.latest = [versions[-1] for versions in self.episodes.values()]
        replay_files = [
            (name_parts(file), file["body"]) for file in data.rows("replay_files")
        ]
        self.held = {
            parts[2] for parts, body in replay_files if parts[0] == "replay" and body
        }

    def state(self, drop_visited: bool = True) -> list[tuple]:
        stored = {
            (row["entry_kind"], row["entry_id"]): row["priority"]
            for row in self.data.rows("crawl_state")
        }
        listed = {
            ("team", key): [team.rank for team in versions]
            for key, versions in self.teams.items()
        }
        listed |= {
            ("episode", key): [ep.mean or 0 for ep in versions]
            for key, versions in self.episodes.items()
        }
        requests = [name_parts(listing.file) for listing in self.listings]
        visited = {
            "episode": self.held | {key for kind, key in stored if kind == "fetched"},
            "team": {
                parts[2] for parts in requests if parts[1] == "TEAMID" and drop_visited
            },
        }
        rows = [("fetched", key, None, None) for key in visited["episode"]]
        for kind, key in stored.keys() | listed.keys():
            priorities = (
                [stored[kind, key]] if (kind, key) in stored else []
            ) + listed.get((kind, key), [])
            if kind in visited and key not in visited[kind]:
                rows.append(
                    (
                        kind,
                        key,
                        finite_or_none(priorities[0]),
                        finite_or_none(priorities[-1]),
                    )
                )
        return rows

    def queues(self, budget=None, drop_visited: bool = True) -> list[tuple]:
        pending = [row[:3] for row in self.state(drop_visited) if row[2] is not None]
        episodes = sorted(
            (row for row in pending if row[0] == "episode" and row[2] >= 1100),
            key=lambda r: (-r[2], r[1]),
        )
        teams = sorted(
            (row for row in pending if row[0] == "team" and row[2] <= 25),
            key=lambda r: (r[2], r[1]),
        )
        return [
            (*row, position)
            for queue in (episodes[:budget], teams)
            for position, row in enumerate(queue, 1)
        ]

    def download_plan(
        self, total: int, quota: int, leftovers_stay_open: bool = True
    ) -> list[tuple]:
        teams = sorted(
            (versions[0] for versions in self.teams.values()),
            key=lambda t: (t.rank is None, t.rank or 0, t.id),
        )
        candidates = [
            ep for ep in self.latest if (ep.mean or 0) > 1000 and ep.id not in self.held
        ]
        candidates.sort(key=lambda ep: (-ep.mean, ep.id))
        plan, claimed_ids = [], set()
        for team in teams:
            team_episodes = [
                ep
                for ep in candidates
                if team.id in ep.teams and ep.id not in claimed_ids
            ]
            plan += [
                (ep.id, team.id, team.rank, ep.mean) for ep in team_episodes[:quota]
            ]
            claimed_ids |= {
                ep.id
                for ep in (
                    team_episodes[:quota] if leftovers_stay_open else team_episodes
                )
            }
        return [(*row, position) for position, row in enumerate(plan[:total], 1)]


def compute_distances_and_degrees(lineups) -> list[tuple]:
    """Return (team ID, BFS distance from the lowest team ID, opponent count) for each team."""
    adjacency = defaultdict(set)
    for lineup in lineups:
        for team in lineup:
            adjacency[team] |= set(lineup) - {team}
    queue = sorted(adjacency)[:1]
    distances = dict.fromkeys(queue, 0)
    for team in queue:
        for opponent in adjacency[team] - distances.keys():
            distances[opponent] = distances[team] + 1
            queue.append(opponent)
    return [
        (team, distances.get(team), len(opponents))
        for team, opponents in adjacency.items()
    ]
