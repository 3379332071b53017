"""Tests for landing files that exceed the row size limit. All files, including the corrupt ones, are synthetic."""

import random

import pyarrow as pa
import pytest

from tablesmith.execution import setting
from tablesmith.roles import Roles
from tablesmith.sources import landed
from tablesmith.sources.archives import extract_archives
from tablesmith.sources.stage_files import read_stage_files
from tablesmith.stays import KEY, MODEL_FEATURES, STAY_ROLES
from tablesmith.streaming import arrivals
from tablesmith.streaming.scoring import score_inbox
from tests.data import assert_rows
from tests.jobs.files import write_landing_files
from tests.odd_rows import feather_bytes, zip_bytes
from tests.plain.model import ReferenceModel

ROW_BYTES = 500
ROLES = Roles.from_pairs(
    (name, STAY_ROLES.by_column[name]) for name in (KEY, "age", "gender")
)


def make_csv_export(start_key: int, n_stays: int = 100) -> str:
    rng = random.Random(start_key)
    records = (
        f'{key},{rng.random()},"é\n{key},""x"""\r\n'
        for key in range(start_key, start_key + n_stays)
    )
    return f"\ufeff{KEY},age,gender\n{''.join(records)}short\n"


@pytest.fixture
def archives(tmp_path) -> str:
    members = {f"site {n}/stays.csv": make_csv_export(100 * n) for n in range(4)} | {
        "small.csv": make_csv_export(900, 2)
    }
    members |= {
        "latin.csv": make_csv_export(1000).encode() + b"\xc3",
        "notes.txt": make_csv_export(2000),
    }
    corrupt_zip = bytearray(
        zip_bytes(
            {
                "sound.csv": make_csv_export(3000),
                "hurt.csv": make_csv_export(3100),
                "late.csv": make_csv_export(3200),
            }
        )
    )
    corrupt_zip[corrupt_zip.index(b"hurt.csv") + 200] ^= 0xFF
    valid_zip = zip_bytes(members)
    return write_landing_files(
        tmp_path / "in box",
        {
            "ä+%/all.zip": valid_zip,
            "damaged.zip": bytes(corrupt_zip),
            "cut.zip": valid_zip[:3000],
        },
    )


def test_large_archive_is_extracted_in_parallel(spark, archives, monkeypatch):
    monkeypatch.setattr(landed, "ROW_BYTES", ROW_BYTES)
    members_df, _ = extract_archives(spark, f"{archives}/ä+%/all.zip")
    rows = members_df.selectExpr(
        "spark_partition_id() AS task", "coalesce(octet_length(body), 0) AS n_bytes"
    ).collect()
    assert (
        len({row.task for row in rows}) > 2
        and max(row.n_bytes for row in rows) <= ROW_BYTES
    )


def test_large_stage_file_is_read_in_parallel_and_rejected_if_partly_corrupt(
    spark, tmp_path, monkeypatch
):
    genders = [["F", "M", None][key % 3] for key in range(61)]
    valid_bytes = feather_bytes(
        {"gender": pa.array(genders).dictionary_encode(), KEY: list(range(100, 161))}
    )
    corrupt_bytes = feather_bytes(
        {KEY: list(range(61)), "gender": [*genders[1:], "last"]}
    ).replace(b"last", b"\xffast")
    files = {
        "large.feather": valid_bytes,
        "hurt.feather": corrupt_bytes,
        "cut.feather": valid_bytes[:-9],
    }
    landing_dir = write_landing_files(
        tmp_path / "landing", files | {"small.feather": feather_bytes({KEY: [7]})}
    )
    monkeypatch.setattr(landed, "ROW_BYTES", 2 * ROW_BYTES)
    with setting(spark, "spark.sql.sources.binaryFile.maxLength", 2 * ROW_BYTES):
        df = read_stage_files(spark, landing_dir, ROLES)
    expected = [(0, 7, None), *zip(range(61), range(100, 161), genders)]
    assert_rows(df.filter("problem IS NULL").select("row_no", KEY, "gender"), expected)
    assert_rows(
        df.filter("problem IS NOT NULL").select("file_path"),
        [("hurt.feather",), ("cut.feather",)],
    )
    assert (
        df.filter(f"{KEY} >= 100").selectExpr("spark_partition_id()").distinct().count()
        > 2
    )


def test_score_inbox_handles_exports_above_row_size_limit(
    spark, small_data, tmp_path, output, monkeypatch
):
    features_by_key = {
        key: dict.fromkeys(MODEL_FEATURES, "1") | {"age": str(key)}
        for key in range(20, 90)
    }
    lines = [
        ",".join([KEY, *MODEL_FEATURES]),
        *(
            ",".join([str(key), *features.values()])
            for key, features in features_by_key.items()
        ),
    ]
    files = {
        "small.csv": "\n".join(lines[:3]),
        "site 1/large.csv": "\n".join([lines[0], *lines[3:]]),
    }
    monkeypatch.setattr(landed, "ROW_BYTES", ROW_BYTES)
    monkeypatch.setattr(arrivals, "MAX_FILE_BYTES", ROW_BYTES)
    scored_df = score_inbox(
        spark,
        write_landing_files(tmp_path / "inbox", files),
        small_data.dir,
        output.root,
    )
    expected = ReferenceModel.deployed(small_data).score(list(features_by_key.values()))
    assert_rows(scored_df.select(KEY, "probability"), zip(features_by_key, expected))
