import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from tablesmith.execution import setting, create_local_df
from tablesmith.llm import components
from tablesmith.llm.components import connected_components
from tablesmith.llm.hamming_trie import find_near_duplicate_links
from tablesmith.llm.queries import simhash_groups
from tablesmith.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)


def reference_simhash(text) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_connected_components(nodes, links) -> dict:
    groups = {node: {node} for node in nodes}
    for src, dst in links:
        if groups[src] is not groups[dst]:
            groups |= dict.fromkeys(merged := groups[src] | groups[dst], merged)
    return groups


def find_near_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_groups(rows) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in rows]
    fingerprints = {value for _, value in doc_fingerprints}
    groups = find_connected_components(fingerprints, find_near_pairs(fingerprints, 4))
    return [
        (
            doc_id,
            value,
            min(
                (
                    i
                    for i, other in doc_fingerprints
                    if other in groups[value] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in doc_fingerprints
    ]


def test_query_matches_all_pairs_reference(spark, corpus_dir):
    expected = reference_groups(
        [
            (row["doc_id"], row["text"])
            for row in read_parquet_rows(corpus_dir, "documents")
        ]
    )
    assert len({value for _, value, _ in expected}) > len(
        {group_id for *_, group_id in expected}
    )
    actual = simhash_groups(spark, corpus_dir).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (i, f"{value:016x}", group_id) for i, value, group_id in expected
    )


def test_edge_case_rows_are_grouped_by_text(spark):
    actual = near_duplicate_groups(
        with_conflicting_columns(make_documents(spark, EDGE_CASE_DOCUMENTS))
    ).collect()
    assert Counter(
        (i, value % 2**64, group_id) for i, value, group_id in actual
    ) == Counter(reference_groups(EDGE_CASE_DOCUMENTS))


@pytest.mark.parametrize(
    "distance, paths_per_task", [(4, 50_000), (4, 150), (7, 50_000), (0, 50_000)]
)
def test_trie_join_components_match_all_pairs_reference(
    spark, distance, paths_per_task
):
    rng = random.Random(distance)

    def flip_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    bases = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(500))]
    neighbours = [flip_bits(base, distance + rng.randint(0, 1)) for base in bases]
    dense_cluster = [flip_bits(bases[2], rng.randint(2, 7)) for _ in range(600)]
    fingerprints = {
        (value + 2**63) % 2**64 - 2**63 for value in bases + neighbours + dense_cluster
    }
    df = create_local_df(
        spark,
        [(value,) for value in [*fingerprints, *fingerprints]],
        "fingerprint long",
    )
    links = find_near_duplicate_links(df, distance, paths_per_task).collect()
    assert find_connected_components(fingerprints, links) == find_connected_components(
        fingerprints, find_near_pairs(fingerprints, distance)
    )


def test_connected_components_are_independent_of_batch_size(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_AT_ONCE", 10)
    rng = random.Random(1)
    links = [
        *(rng.sample(range(400), 2) for _ in range(220)),
        *((900, node) for node in range(850, 950, 3)),
    ]
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7):
        actual = connected_components(
            create_local_df(spark, links, "node long, parent long")
        ).collect()
    groups = find_connected_components({node for link in links for node in link}, links)
    assert dict(actual) == {node: min(group) for node, group in groups.items()}


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(7, 3000)
    near_duplicates = [
        (3, text.upper(), "aa", "s"),
        (2, text + " one more", "aa", "s"),
        (None, text, "aa", "s"),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_DOCUMENTS, *near_duplicates])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_ids = [2, 9000, *range(9003, 9009), None, 9100, 9101, 9101]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        expected_ids
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []
