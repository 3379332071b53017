import io
import zipfile
from contextlib import suppress

import pyarrow as pa

from tablesmith.queries import ingest
from tablesmith.stays import (
    CATEGORICAL_COLUMNS,
    BINARY_COLUMNS,
    ID_COLUMNS,
    KEY,
    CONTINUOUS_COLUMNS,
    TARGET,
)
from tests.data import assert_rows
from tests.plain import text


def _get_binary_files(data, suffix):
    return [
        file
        for file in data.rows("packed_files")
        if file["file_path"].endswith(suffix) and file["body"]
    ]


def test_csv_ingest_parses_valid_records_into_typed_rows(spark, data):
    expected = [
        (file["file_id"], *text.parse_stay(record))
        for file in data.rows("csv_files")
        for record in text.parse_valid_records(file["body"])
    ]
    assert_rows(ingest.csv_ingest_typed(spark, data.dir), expected, tolerance=0)


def test_malformed_records_are_reported_with_reason(spark, data):
    expected = []
    for file in data.rows("csv_files"):
        header, *records = text.lines(file["body"]) or [[]]
        for record_no, fields in enumerate(records, 1):
            if len(fields) != len(header):
                reason = (
                    "too few fields" if len(fields) < len(header) else "too many fields"
                )
                expected.append((file["file_id"], record_no, reason))
            elif (
                KEY not in header
                or text.parse_integer(fields[header.index(KEY)]) is None
            ):
                expected.append((file["file_id"], record_no, "no integer key"))
    assert_rows(ingest.unsound_export_records(spark, data.dir).drop("record"), expected)


def test_archive_ingest_reads_csv_members(spark, data):
    expected = []
    for file in _get_binary_files(data, ".zip"):
        with suppress(zipfile.BadZipFile), zipfile.ZipFile(
            io.BytesIO(file["body"])
        ) as archive:
            for member in archive.infolist():
                if member.filename.lower().endswith(".csv"):
                    records = text.parse_valid_records(
                        archive.read(member).decode(errors="replace")
                    )
                    expected += [
                        (file["file_id"], member.filename, *text.parse_stay(record))
                        for record in records
                    ]
    assert_rows(ingest.archive_ingest(spark, data.dir), expected, tolerance=0)


def test_stage_files_are_unioned_by_column_name(spark, data):
    expected = []
    for file in _get_binary_files(data, ".feather"):
        with suppress(pa.ArrowInvalid):
            for row_no, row in enumerate(
                pa.ipc.open_file(file["body"]).read_all().to_pylist()
            ):
                numerics = [
                    text.number(row.get(column)) for column in CONTINUOUS_COLUMNS
                ]
                strings = [
                    list(map(row.get, columns))
                    for columns in (CATEGORICAL_COLUMNS, BINARY_COLUMNS)
                ]
                expected.append(
                    (
                        file["file_id"],
                        row_no,
                        *map(row.get, (*ID_COLUMNS, TARGET)),
                        numerics,
                        *strings,
                    )
                )
    assert_rows(ingest.stage_files_load(spark, data.dir), expected, tolerance=0)


def test_reconcile_schema_compares_header_and_dictionary_as_sets(spark, data):
    known_columns = {row["variable_name"] for row in data.rows("column_dictionary")}
    expected = []
    for file in data.rows("csv_files"):
        columns = set((text.lines(file["body"]) or [[]])[0])
        differences = (
            ",".join(sorted(unmatched))
            for unmatched in (columns - known_columns, known_columns - columns)
        )
        expected.append(
            (file["file_id"], len(columns), len(columns & known_columns), *differences)
        )
    assert_rows(ingest.reconcile_schema(spark, data.dir), expected)
