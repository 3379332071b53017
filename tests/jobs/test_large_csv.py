"""Tests for reading large CSV files across many splits. All files, including the malformed ones, are synthetic."""

import math
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, substring_index

from tablesmith.execution import setting, create_local_df
from tablesmith.operators.tables import cast_by_role
from tablesmith.roles import Roles
from tablesmith.sources.csv_dialect import fields
from tablesmith.sources.large_csv import read_records
from tests.data import assert_rows
from tests.jobs.files import write_landing_files
from tests.plain import text

MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
FIELDS = [
    "",
    "1",
    "é",
    'a 3" nail',
    '""',
    '"a,b"',
    '"\n"',
    '"\r\n\n"',
    '"x\n1,""y"",3\n"',
    '""""',
    '"\n"","',
    '"a"b"',
]


def make_edge_case_csv(seed: int) -> str:
    rng = random.Random(seed)
    records = [",".join(rng.choices(FIELDS, k=rng.randint(1, 4))) for _ in range(300)]
    records[100] = '"' + "a line\n" * 200 + '",end'
    return (
        "\ufeff"
        + "".join(record + rng.choice(["\n", "\r\n", "\n\n"]) for record in records)
        + "last"
    )


@pytest.mark.parametrize(
    "split_bytes, lines_at_once", [(10**8, 10_000), (331, 10_000), (2000, 3)]
)
def test_records_and_record_numbers_are_independent_of_splits(
    spark, tmp_path, split_bytes, lines_at_once
):
    files = {
        "a.csv": make_edge_case_csv(0),
        "b.csv": make_edge_case_csv(1),
        "open.csv": 'h\n"never\nclosed',
        "blank.csv": "\n\r\n",
    }
    with setting(spark, MAX_PARTITION_BYTES_CONF, split_bytes):
        with setting(
            spark, "spark.sql.execution.arrow.maxRecordsPerBatch", lines_at_once
        ):
            records = read_records(spark, write_landing_files(tmp_path, files))
    actual = records.select(
        substring_index("file_path", "/", -1), "record_no", expr(fields("record"))
    )
    assert_rows(
        actual,
        [
            (name, *record)
            for name, body in files.items()
            for record in enumerate(text.lines(body))
        ],
    )
    assert records.rdd.getNumPartitions() > 2 * len(files["a.csv"]) // split_bytes


def test_continuous_column_is_parsed_once_and_overflow_becomes_null(spark):
    cases = {
        " 1.5e1 ": 15.0,
        "1e999": None,
        "-1e999": None,
        "1d": None,
        "NaN": None,
        "": None,
        ".5": 0.5,
    }
    raw_df = (
        create_local_df(spark, zip(cases, cases), "age string, written string")
        .repartition(2)
        .cache()
    )
    typed_df = cast_by_role(raw_df, Roles(continuous=("age",)), keep=["written"])
    assert {row.written: row.age for row in typed_df.collect()} == cases
    assert (
        typed_df._jdf.queryExecution().optimizedPlan().toString().count("try_cast") == 1
    )
