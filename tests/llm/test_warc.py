import gzip
import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import pytest
from pyspark.errors import PythonException

from tablesmith.execution import create_local_df
from tablesmith.llm import warc
from tablesmith.llm.queries import warc_round_trip
from tablesmith.llm.queries_sql import ARCHIVED_PAGES
from tablesmith.llm.warc import WarcWriter, read_manifest, read_warc
from tests.llm.corpus import generate_text, with_conflicting_columns

SCHEMA = "page_id long, url string, html string"
WRITER = WarcWriter(file_bytes=20_000, shard_bytes=100_000)
SHARED = f"<p>{generate_text(0, 60)}</p>"

# A third of the pages share one payload. The injected WARC header and record are synthetic test data.
PAGES = [
    *(
        (
            i,
            f"https://example.org/{i}",
            SHARED if i % 3 == 2 else f"<p>{generate_text(i + 1, 60)}</p>",
        )
        for i in range(400)
    ),
    (500, None, None),
    (501, "", ""),
    (
        502,
        "https://example.org/a b\r\nWARC-Type: forged",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
    ),
    *((i, "https://example.org/é", "é" * 50) for i in (504, 503)),
    *((i, "https://example.org/", "x" * 99) for i in (505, 506)),
    *[(507, "https://example.org/twice", generate_text(507, 50))] * 2,
    (507, "https://example.org/other", "other"),
    (-1, "https://example.org/long", generate_text(508, 40_000)),
    (None, "https://example.org/keyless", SHARED),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("warc")
    WRITER.write(
        with_conflicting_columns(create_local_df(spark, PAGES, SCHEMA)), str(folder)
    )
    return folder


def reference_archived_pages(pages) -> Counter:
    return Counter(
        duckdb.connect().register("pages", pages).sql(ARCHIVED_PAGES).fetchall()
    )


def read_files(folder) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes()
        for path in sorted(folder.iterdir())
        if path.is_file()
    }


def test_query_matches_reference_sql(spark, corpus_dir):
    pages = spark.read.parquet(f"{corpus_dir}/pages.parquet").toArrow()
    assert Counter(
        map(tuple, warc_round_trip(spark, corpus_dir).collect())
    ) == reference_archived_pages(pages)


def test_duplicate_large_payloads_become_revisit_records_of_first_page(spark, archive):
    first_id_by_payload, expected = {}, Counter()
    for page_id, _, html in sorted(PAGES, key=lambda page: (page[0] is None, page[0])):
        expected[
            page_id,
            "revisit" if html in first_id_by_payload else "response",
            first_id_by_payload.get(html),
        ] += 1
        if len((html or "").encode()) >= 100:
            first_id_by_payload.setdefault(html, page_id)
    records = read_warc(spark, str(archive), payloads=False).collect()
    assert (
        Counter(
            (record.page_id, record.record_type, record.refers_to) for record in records
        )
        == expected
    )


def test_failed_write_leaves_no_partial_file(tmp_path):
    with pytest.raises(ZeroDivisionError):
        warc._write_file(
            tmp_path.as_uri(),
            "a.warc.gz",
            ((0, 1 // page, b"record") for page in (1, 0)),
        )
    assert not any(tmp_path.iterdir())


def test_edge_case_pages_round_trip(spark, archive):
    records = read_warc(spark, str(archive)).collect()
    metadata = [
        (r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
        for r in records
    ]
    assert Counter(metadata) == reference_archived_pages(
        create_local_df(spark, PAGES, SCHEMA).toArrow()
    )
    payloads = {record.record_id: record.payload for record in records}
    assert len(payloads) == len(PAGES)
    restored = Counter(
        (r.page_id, payloads[r.refers_to_record or r.record_id].decode())
        for r in records
    )
    assert restored == Counter((page_id, html or "") for page_id, _, html in PAGES)


def test_files_are_sorted_by_id_and_roll_over_at_compressed_size_limit(spark, archive):
    manifest = sorted(read_manifest(spark, str(archive)).collect())
    files = read_files(archive)
    on_disk = [
        (name, len(content), sha256(content).hexdigest())
        for name, content in files.items()
    ]
    assert [(entry.file, entry.bytes, entry.sha256) for entry in manifest] == on_disk
    assert 1 < len({entry.file.split("-")[1] for entry in manifest}) < len(manifest)
    assert all(
        entry.bytes <= WRITER.file_bytes or entry.records == 1 for entry in manifest
    )
    ids = [
        i
        for entry in manifest
        for i in (entry.first_page_id, entry.last_page_id)
        if i is not None
    ]
    assert ids == sorted(ids)


def test_each_record_is_a_separate_gzip_member(archive):
    remaining = b"".join(read_files(archive).values())
    member_count = 0
    while remaining:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        record = decompressor.decompress(remaining)
        assert record.startswith(b"WARC/1.1\r\nWARC-Type: re") and record.endswith(
            b"\r\n\r\n"
        )
        remaining = decompressor.unused_data
        member_count = member_count + 1
    assert member_count == len(PAGES)


def test_output_is_independent_of_row_order_and_partitioning(spark, archive, tmp_path):
    WRITER.write(
        create_local_df(spark, PAGES[::-1], SCHEMA).repartition(7), str(tmp_path)
    )
    assert read_files(tmp_path) == read_files(archive)


def test_manifest_determines_whether_archive_exists(spark, archive, tmp_path):
    (tmp_path / "pages-00000-00000.warc.gz").write_bytes(
        next(iter(read_files(archive).values()))
    )
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))
    WRITER.write(create_local_df(spark, [], SCHEMA), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        WRITER.write(create_local_df(spark, PAGES, SCHEMA), str(tmp_path))


def test_detects_corrupted_payload(spark, tmp_path):
    WRITER.write(
        create_local_df(spark, [(1, "https://example.org/", "genuine")], SCHEMA),
        str(tmp_path),
    )
    ((name, content),) = read_files(tmp_path).items()
    # Simulate payload corruption.
    (tmp_path / name).write_bytes(
        gzip.compress(gzip.decompress(content).replace(b"genuine", b"altered"))
    )
    with pytest.raises(PythonException, match="does not match"):
        read_warc(spark, str(tmp_path)).collect()
