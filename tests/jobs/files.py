"""Helpers for writing landing files to disk and reading job output."""

import csv
import json
import os
from pathlib import Path

from tablesmith.sources.outputs import OutputFolder


def write_landing_files(
    folder: Path, files: dict, saved_at: int = 1_700_000_000
) -> str:
    """Write the files with modification times one second apart and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for offset, (name, body) in enumerate(files.items()):
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(body.encode() if isinstance(body, str) else body)
        os.utime(path, (saved_at + offset, saved_at + offset))
    return str(folder)


def make_listing(
    ranks: dict | None = None, scores: dict | None = None, **team_fields
) -> str:
    teams = [
        {"id": team_id, "publicLeaderboardRank": rank, **team_fields}
        for team_id, rank in (ranks or {}).items()
    ]
    episodes = [
        {"id": episode_id, "note": None, "agents": [{"updatedScore": score}]}
        for episode_id, score in (scores or {}).items()
    ]
    return json.dumps({"result": {"teams": teams, "episodes": episodes}})


def _parts(output: OutputFolder, name: str, partition: str, suffix: str) -> list[Path]:
    return sorted(
        Path(output.latest(name).removeprefix("file:"), partition).glob(
            f"part-*{suffix}"
        )
    )


def read_csv_rows(output: OutputFolder, name: str, partition: str = "") -> list[dict]:
    return [
        row
        for part in _parts(output, name, partition, ".csv")
        for row in csv.DictReader(part.read_text().splitlines())
    ]


def read_json_rows(output: OutputFolder, name: str, partition: str = "") -> list[dict]:
    return [
        json.loads(line)
        for part in _parts(output, name, partition, "")
        for line in part.read_text().splitlines()
    ]
