import textwrap
from collections import Counter, defaultdict
from hashlib import sha256
from pathlib import Path

import pytest

from tablesmith.llm.licence_texts import (
    ALL_RIGHTS_RESERVED,
    APACHE_HEADER,
    FULL_TEXTS,
    MIT,
    iter_licence_texts,
)
from tablesmith.llm.licences import (
    builtin_licences,
    canonical_digest,
    read_licences,
    scan_licences,
)
from tablesmith.llm.queries import licence_findings
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    evaluate_column,
    make_documents,
    make_documents_from_texts,
    uses_python_udf,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.llm.plain_licences import normalize_lines, find_licences

SYSTEM_LICENCES = Path("/usr/share/common-licenses")
NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
}


def test_query_finds_only_declared_licences(spark, corpus_dir):
    expected = {
        row["doc_id"]: " AND ".join(
            sorted(
                {NOTICES[line] for line in row["text"].split("\n") if line in NOTICES}
            )
        )
        for row in read_parquet_rows(corpus_dir, "documents")
    }
    findings = licence_findings(spark, corpus_dir)
    assert {row.doc_id: row.licences or "" for row in findings.collect()} == expected
    assert set(NOTICES.values()) <= set(expected.values()) and not uses_python_udf(
        findings
    )


def test_scan_matches_brute_force_reference(spark, corpus_dir):
    licences_by_text = defaultdict(set)
    for licence, licence_text in iter_licence_texts():
        licences_by_text["".join(normalize_lines(licence_text))].add(licence)
    header = textwrap.indent(
        f"A tool.\nCopyright 2020 A Firm\n\n{MIT}", " * ", lambda line: True
    )
    bsd_with_holder = FULL_TEXTS["BSD-2-Clause"].replace(
        "THE COPYRIGHT HOLDER", "A FIRM\nOF MAKER"
    )
    texts = [
        f"/*\n{header}\n */\nint x;",
        f"{bsd_with_holder}\n{FULL_TEXTS['Zlib']}\nReleased\nunder the\nISC License",
    ]
    texts += [row["text"] for row in read_parquet_rows(corpus_dir, "documents")]
    actual = sorted(
        scan_licences(
            make_documents_from_texts(spark, texts), builtin_licences(spark)
        ).collect()
    )
    assert [row.licences for row in actual[:2]] == [
        ["MIT"],
        ["BSD-2-Clause", "ISC", "Zlib"],
    ]
    for row, text in zip(actual, texts, strict=True):
        assert row.licences == find_licences(text, licences_by_text)
        assert row.digest == sha256("".join(normalize_lines(text)).encode()).hexdigest()


@pytest.mark.skipif(
    not SYSTEM_LICENCES.is_dir(), reason="needs the licence texts of a Debian system"
)
def test_system_licences_match_in_full_and_appendix_notices_are_ignored(spark):
    files = {
        "BSD": "BSD-3-Clause",
        "GPL-2": "GPL-2.0-only",
        "GPL-3": "GPL-3.0-only",
        "LGPL-2.1": "LGPL-2.1-only",
    }
    files |= {"LGPL-3": "LGPL-3.0-only"} | {
        name: name for name in ("Apache-2.0", "CC0-1.0", "MPL-2.0")
    }
    texts = [(SYSTEM_LICENCES / name).read_text() for name in files]
    bundled = [
        f"Our own part.\nLicense: Zlib\n\n{text}\nThanks to all." for text in texts
    ]
    actual = sorted(
        scan_licences(
            make_documents_from_texts(spark, texts + bundled), builtin_licences(spark)
        ).collect()
    )
    expected = [([licence], True) for licence in files.values()] + [
        ([licence, "Zlib"], False) for licence in files.values()
    ]
    assert [(row.licences, row.is_licence_text) for row in actual] == expected


def test_detects_licence_at_end_of_20mb_text(spark):
    text_expr = "repeat('some words that fill one line of it\\n', 560000 + int(id)) || 'License: MIT' AS text"
    actual = scan_licences(
        spark.range(1).selectExpr("id AS doc_id", text_expr), builtin_licences(spark)
    )
    assert [row.licences for row in actual.collect()] == [["MIT"]]


def test_equivalent_texts_have_same_canonical_digest(spark):
    texts = [
        "Copyright (c) 2020 Someone\r\nAll rights reserved.\r\n\r\n 1. You may SUB-LICENCE “this” & that.",
        " * © Someone Else\n * (a) you may sublicense 'this'\n * and that",
        "you may sublicense this and that\n(C) 1999 Another",
    ]
    assert (
        evaluate_column(spark, texts, canonical_digest("text"))
        == [sha256(b"youmaysublicensethisandthat").hexdigest()] * 3
    )


def test_matching_ignores_formatting_but_rejects_modified_wording(spark):
    # The copyright holders are fictional.
    bsd = (
        FULL_TEXTS["BSD-3-Clause"]
        .replace("HOLDER OR", "OWNER OR")
        .replace("1.", "*")
        .replace("2.", "(b)")
    )
    cases = [
        (
            f"MIT Licence\n\nCopyright 2001 A. Person\n\n{textwrap.fill(MIT.upper(), 20)}",
            ["MIT"],
            True,
        ),
        (
            f"Copyright (c) <year> <owner>\nAll rights reserved.\n\n{bsd}",
            ["BSD-3-Clause"],
            True,
        ),
        (
            f"# Copyright 2020 A Firm\n#\n{textwrap.indent(APACHE_HEADER, '# ')}\n#\nimport os",
            ["Apache-2.0"],
            False,
        ),
        (
            "Text.\n// SPDX-License-Identifier: ISC\nReleased under GPLv2 or later",
            ["GPL-2.0-or-later", "ISC"],
            False,
        ),
        (MIT.replace("without restriction", "with restriction"), [], False),
        (f"{MIT} Not for commercial use.", [], False),
        ("This is not released under the MIT License.", [], False),
    ]
    actual = scan_licences(
        make_documents_from_texts(spark, [text for text, *_ in cases]),
        builtin_licences(spark),
    ).collect()
    assert [(row.licences, row.is_licence_text) for row in sorted(actual)] == [
        case[1:] for case in cases
    ]


def test_scans_edge_case_rows_with_licences_from_directory(spark, tmp_path):
    # These licences are fictional.
    for name, text in {
        "Twin-1": "Do as\nyou like.",
        "Twin-2": "DO AS YOU LIKE",
        "Wordless": "---",
    }.items():
        (tmp_path / f"{name}.txt").write_text(text)
    licences = read_licences(spark, str(tmp_path))
    docs = with_conflicting_columns(
        make_documents(
            spark, [*EDGE_CASE_DOCUMENTS, (9101, "Do as you like!", None, None)]
        )
    )
    actual = Counter(
        (row.doc_id, *row.licences) for row in scan_licences(docs, licences).collect()
    )
    assert actual == Counter(
        [*(row[:1] for row in EDGE_CASE_DOCUMENTS), (9101, "Twin-1", "Twin-2")]
    )
    assert scan_licences(make_documents(spark, []), licences).collect() == []
