"""Edge-case rows to add to the test tables. All data, including the corrupt files, is synthetic."""

import io
import json
import math
import zipfile
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tablesmith.stays import (
    CATEGORICAL_COLUMNS,
    BINARY_COLUMNS,
    HOSPITAL,
    KEY,
    CONTINUOUS_COLUMNS,
    MODEL_FEATURES,
    TARGET,
)

EDGE_CASE_NUMBERS = [math.inf, -math.inf, math.nan, -0.0, 0.0, None]
EDGE_CASE_TEXTS = [
    "",
    " ",
    "UNK",
    "nan",
    "NA",
    "it's",
    "back\\slash",
    "${env:HOME}",
    "two words",
    "\U0001f600",
    "\uffee",
    None,
]
EDGE_CASE_FIELDS = [
    " 1 ",
    "+1",
    "1.",
    ".5",
    "1e0",
    "-0",
    "1d",
    "0x1p3",
    "1e999",
    "Infinity",
    "1\n",
    "\t1",
    "\u0661",
    "1_0",
    " ",
]
BASE_TIMESTAMP = datetime(2024, 4, 1, 12, tzinfo=UTC)

_CSV_HEADER = ",".join([KEY, *MODEL_FEATURES])
EDGE_CASE_EXPORTS = [
    f'\ufeff{_CSV_HEADER},gender,age\r\n1,70,1.0,0,3,6,95,25102,"F, ""x""\r\ny",1\r\n\r\n'
    '2,>89,yes,,NA,nan,null,2.5,5" tall,2',
    f"\n\n{_CSV_HEADER}\n+3,1,1,1,1,1,1,1\n 4 ,1,1,1,1,1,1,1\n5.0,1,1,1,1,1,1,1\n9223372036854775808,1,1,1,1,1,1,1\n6,1\n",
    f"{_CSV_HEADER}\n1,20,0,0,5,6,99,25102\n1,95,1,0,1,1,50,25102\n1,20,0,0,5,6,99,25102,extra\n",
    f"{_CSV_HEADER}\n"
    + "\n".join(
        f"{10 + i}" + f',"{field}"' * 7 for i, field in enumerate(EDGE_CASE_FIELDS)
    ),
    '"encounter_id",ethnicity,gender\n7,"a"b,""\n8,"",""""\n9,x,"never closed, \n10,y,z',
    f'encounter_id,ethnicity\n11,"{"long, " * 20_000}"\n',
    "age,weight\n50,80\n",
    "encounter_id\n12\n\n \n-13",
    "\r\n\n",
]

_TEAM = {"id": 1, "teamName": "first", "publicLeaderboardRank": 3}


def _make_agent(team_id, score=1200.5, submission_id=70):
    return {
        "updatedScore": score,
        "submission": {"id": submission_id, "teamId": team_id},
    }


def _make_listing(teams=None, episodes=None, **extra) -> str:
    return json.dumps({"result": {"teams": teams, "episodes": episodes}, **extra})


EDGE_CASE_LISTINGS = [
    _make_listing(
        [
            _TEAM,
            _TEAM | {"teamName": "zwéi \U0001f600", "publicLeaderboardRank": None},
            _TEAM | {"id": 2**62},
        ]
    ),
    _make_listing(
        [
            _TEAM | {"id": "5"},
            _TEAM | {"id": True},
            _TEAM | {"id": 2**70},
            _TEAM | {"id": 6, "teamName": 7},
            None,
            3,
        ]
    ),
    _make_listing(
        [{"id": 8, "other": 1}, {"ID": 9}],
        {"id": 10},
        note='{"deep": "{\\"deeper\\": [[], 1]}"}',
        empty={},
    ),
    _make_listing(
        "teams",
        [
            {
                "id": 11,
                "agents": [
                    _make_agent(1),
                    _make_agent(1, None),
                    None,
                    _make_agent(2, "9"),
                    {"submission": 4},
                ],
            },
            None,
        ],
    ),
    _make_listing(
        [],
        [
            {"id": 12, "agents": None},
            {"id": 12, "agents": [_make_agent(6, 1100)]},
            {"agents": [_make_agent(2), _make_agent(3)]},
        ],
    ),
    _make_listing(
        [],
        [
            {
                "id": 13 + i,
                "agents": [
                    _make_agent(team_id) for team_id in range(start, start + 12)
                ],
            }
            for i, start in enumerate([3, 9])
        ],
    ),
    _make_listing(
        [],
        [
            {"id": 15, "agents": [_make_agent(20), _make_agent(19), _make_agent(21)]},
            {"id": 16, "agents": [_make_agent(99)] * 2},
        ],
    ),
    '{"result": {"teams": 1}, "result": {"episodes": [{"id": 17, "id": 18, "agents": [{"updatedScore": 12e2}]}]}}',
    '{"result": {}, "n": 1, "flag": true, "text": "\\u0041", "list": [1, [2]]}',
    '\n {"n": 1.0, "flag": 1, "text": "A", "list": [1, [2, 3], 4], "result": {}}\t',
    _make_listing([_TEAM]) + " trailing",
    _make_listing([_TEAM]) + "]",
    _make_listing([_TEAM]) + "," + _make_listing(),
    "\ufeff" + _make_listing(),
    "{'result': {}}",
    '{"result": {"teams": [NaN]}}',
    '{"result": [], "success": false, "error": {"code": 1}}',
    '{"Result": {}, "success": "false"}',
    '{"result": "{}", "success": 0}',
    "[{}]",
    "null",
    " \t\r\n",
]

_REPLAY = {
    "steps": [[], None, 3],
    "rewards": [1, None, "2", 2.5, True, [1]],
    "note": None,
}
EDGE_CASE_REPLAYS = {
    "a/11.json": json.dumps(_REPLAY),
    "b/11.json": json.dumps(_REPLAY | {"steps": {}}),
    "replay_EPISODEID_12_5.json": json.dumps(
        {"result": {"replay": json.dumps(_REPLAY)}}
    ),
    "replay_EPISODEID_13_5.1234567.json": json.dumps({"result": {"replay": _REPLAY}}),
    "replay_EPISODEID_14_0.5.json": json.dumps(
        {"result": {"replay": json.dumps(_REPLAY) + "}"}}
    ),
    "replay_EPISODEID_19_5.json": json.dumps(
        {"result": {"replay": json.dumps(json.dumps(_REPLAY))}}
    ),
    "replay_EPISODEID_20_5.json": json.dumps(_REPLAY),
    "replay_EPISODEID_15_5.json": "",
    "007.json": json.dumps({"rewards": {"a": 1}}),
    "1234567890123456789.json": json.dumps(_REPLAY),
    "16.JSON": json.dumps(_REPLAY),
    "16.json\n": json.dumps(_REPLAY),
    "metadata_TEAMID_6_5.json": _make_listing(),
}


def zip_bytes(members: dict) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def feather_bytes(columns: dict) -> bytes:
    buffer, table = io.BytesIO(), pa.table(columns)
    with pa.ipc.new_file(buffer, table.schema) as writer:
        writer.write_table(table, max_chunksize=2)
    return buffer.getvalue()


def _make_binary_files() -> dict:
    archive = zip_bytes(
        {
            "../../up.CsV": EDGE_CASE_EXPORTS[0],
            "in.csv/": "",
            "notes.txt": EDGE_CASE_EXPORTS[1],
            "x.csv": b"\xff\xfe",
        }
    )
    feather_data = feather_bytes(
        {
            "gender": pa.array(["M", None, "nan"]).dictionary_encode(),
            "problem": ["an unknown column"] * 3,
            "age": pa.array([0.1, math.inf, math.nan], pa.float32()),
            KEY: [2**62 + 1, None, 3],
        }
    )
    return {
        "a.zip": archive,
        "cut.zip": archive[:-30],
        "a.ZIP": archive,
        "a.feather": feather_data,
        "cut.feather": feather_data[:-9],
    }


def _make_file_rows(bodies: dict) -> list[dict]:
    return [
        {
            "file_id": i,
            "file_path": f"odd/{name}",
            "saved_at": BASE_TIMESTAMP + timedelta(hours=i // 2),
            "body": body,
        }
        for i, (name, body) in enumerate(bodies.items())
    ]


def _inject_edge_cases(stays: list[dict], seed: int) -> list[dict]:
    """Inject edge-case values, assign a third of the stays to one hospital, and make one column high-cardinality."""
    rng = np.random.default_rng(seed)
    for columns, values in (
        (CONTINUOUS_COLUMNS, EDGE_CASE_NUMBERS),
        (CATEGORICAL_COLUMNS, EDGE_CASE_TEXTS),
        ((*BINARY_COLUMNS, TARGET), [2, -1, None]),
    ):
        for column in columns:
            for value in values:
                stays[rng.integers(len(stays))][column] = value
    for stay in stays[::3]:
        stay[HOSPITAL] = 2500
    for i, stay in enumerate(stays[:300]):
        stay["icu_stay_type"] = f"type {i % (100 + seed)}"
    # Both tables share these keys, and one hospital has only null weights.
    for stay, key in zip(stays, (-7, 0, 2**53 + 1, 2**53)):
        stay |= {KEY: key, "patient_id": key, HOSPITAL: 77, "weight": None}
    return stays


def write_with_edge_cases(source: Path, target: Path) -> None:
    listings = {
        f"metadata_TEAMID_1_{i}.json": body for i, body in enumerate(EDGE_CASE_LISTINGS)
    }
    listings |= {
        "metadata_SUBMISSIONID_70_1.json": None,
        "metadata_SUBMISSIONID_71_1.json": EDGE_CASE_LISTINGS[2],
    }
    listings |= {
        "stray.json": EDGE_CASE_LISTINGS[4],
        "5.json": EDGE_CASE_LISTINGS[0],
        "metadata_TEAMID_6_1.json": "cut {",
    }
    crawl_state = [
        (11, "episode", math.nan),
        (2**62, "team", math.inf),
        (13, "paused", 1500.0),
        (18, "fetched", 1.0),
    ]
    corrections = [(0, math.nan), (0, -1.0), (-7, math.inf), (5, 0.5)]
    extra_rows_by_table = {
        "csv_files": _make_file_rows(
            {f"{i}.csv": body for i, body in enumerate(EDGE_CASE_EXPORTS)}
        ),
        "packed_files": _make_file_rows(_make_binary_files()),
        "listing_files": _make_file_rows(listings),
        "replay_files": _make_file_rows(EDGE_CASE_REPLAYS),
        "crawl_state": [
            dict(zip(("entry_id", "entry_kind", "priority"), entry))
            for entry in crawl_state
        ],
        "risk_corrections": [
            {KEY: key, "issued_at": BASE_TIMESTAMP, "new_risk": risk}
            for key, risk in corrections
        ],
        "scoring_requests": [
            {
                "request_id": i,
                "sent_at": BASE_TIMESTAMP,
                **dict.fromkeys(MODEL_FEATURES, field),
            }
            for i, field in enumerate(EDGE_CASE_FIELDS)
        ],
        "column_dictionary": [
            {
                "variable_name": "age",
                "category": "Age",
                "unit_of_measure": "",
                "data_type": "string",
            },
        ],
        "saved_encoders": [],
        "saved_trees": [],
    }
    for name, extra_rows in extra_rows_by_table.items():
        table = pq.read_table(source / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(table.to_pylist() + extra_rows, table.schema),
            target / f"{name}.parquet",
        )
    for seed, name in enumerate(["encounters", "unlabeled_encounters"]):
        table = pq.read_table(source / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(
                _inject_edge_cases(table.to_pylist(), seed), table.schema
            ),
            target / f"{name}.parquet",
        )
