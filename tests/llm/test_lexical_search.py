import math
import re
import string
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tablesmith.execution import create_local_df
from tablesmith.llm import lexical_search, postings
from tablesmith.llm.lexical_search import LexicalIndex
from tablesmith.llm.postings import TopKCollector, Bm25, Shard, invert
from tablesmith.llm.queries import benchmark_matches
from tablesmith.llm.queries_sql import BENCHMARK_MATCHES
from tests.data import DataFolder, assert_matches_sql, assert_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"
CORPUS = [
    (
        7 * n % 900,
        generate_text(n % 600, 5 + n % 600 % 80) + " ka" * (n % 3 == 0),
        None,
        None,
    )
    for n in range(900)
]
QUERIES = [(n, generate_text(n, 1 + n)) for n in range(12)] + [
    (20, "ka KA ka"),
    (21, "unheard"),
    (22, "ka mi, to"),
]


def tokenize(text: str | None) -> list[str]:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowercased)


def reference_search(docs, queries, k: int) -> list[tuple]:
    doc_term_counts = [
        (doc_id, Counter(tokenize(text)))
        for doc_id, text, *_ in docs
        if doc_id is not None and tokenize(text)
    ]
    n_docs = len(doc_term_counts)
    n_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_frequencies = Counter(term for _, counts in doc_term_counts for term in counts)
    query_term_counts = defaultdict(Counter)
    hits = []
    for item_id, text in set(queries):
        query_term_counts[item_id].update(tokenize(text) if item_id is not None else [])

    def compute_bm25(query: Counter, counts: Counter) -> int:
        length_norm = 75 + 25 * counts.total() * n_docs // n_terms
        return sum(
            query[term]
            * math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_frequencies[term] + 1))
            )
            * (10**9 * counts[term] // (1000 * counts[term] + 12 * length_norm))
            for term in query.keys() & counts.keys()
        )

    for item_id, query in query_term_counts.items():
        ranked = sorted(
            (-compute_bm25(query, counts), doc_id) for doc_id, counts in doc_term_counts
        )[:k]
        hits += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranked, 1)
            if neg_score
        ]
    return hits


def test_benchmark_query_matches_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        benchmark_matches(spark, corpus_dir), DataFolder(corpus_dir), BENCHMARK_MATCHES
    )


@pytest.mark.parametrize(
    "long_share, shard_bytes, k", [(0.1, 1 << 20, 5), (0, 5000, 1), (1, 5000, 40)]
)
def test_ranking_matches_exhaustive_search_for_short_and_long_posting_lists(
    spark, monkeypatch, long_share, shard_bytes, k
):
    monkeypatch.setattr(postings, "LONG_LIST_SHARE", long_share)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 4000)
    index = LexicalIndex.build(make_documents(spark, CORPUS), shard_bytes=shard_bytes)
    assert_rows(
        index.search(create_local_df(spark, QUERIES, ITEM_SCHEMA), k),
        reference_search(CORPUS, QUERIES, k),
    )


def test_appended_indexes_match_full_corpus_search(spark, tmp_path):
    for batch in (CORPUS[:400], CORPUS[400:]):
        LexicalIndex.build(make_documents(spark, batch)).shards.write.parquet(
            f"{tmp_path}/index", "append"
        )
    hits_df = LexicalIndex(spark.read.parquet(f"{tmp_path}/index")).search(
        create_local_df(spark, QUERIES, ITEM_SCHEMA), 3
    )
    assert_rows(hits_df, reference_search(CORPUS, QUERIES, 3))


def test_search_prunes_documents_with_only_common_terms():
    texts = pa.array([b"common usual" + b" rare" * (i % 500 == 0) for i in range(5000)])
    shard = Shard(
        invert(pa.array(range(5000)), texts),
        pa.array([b"common", b"usual", b"rare"]),
        Bm25(),
        5000,
        10010,
    )
    shard.search({0: 10, 1: 10, 2: 6000}, collector := TopKCollector(3))
    assert (
        sorted(doc_id for doc_id, _ in collector.hits()) == [0, 500, 1000]
        and shard.n_scored == 10
    )


def test_search_handles_edge_case_documents_and_queries(spark):
    queries = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one"),
        (50, "again"),
        (50, "again"),
        (50, "One école"),
        (51, "ÉCOLE 34"),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, EDGE_CASE_DOCUMENTS))
    queries_df = create_local_df(spark, queries, ITEM_SCHEMA)
    index = LexicalIndex.build(docs_df, shard_bytes=1000)
    assert_rows(
        index.search(with_conflicting_columns(queries_df), 20),
        reference_search(EDGE_CASE_DOCUMENTS, queries, 20),
    )
    assert (
        index.search(queries_df.limit(0), 20).isEmpty()
        and index.search(queries_df.filter("item_id < 3"), 20).isEmpty()
    )
    assert LexicalIndex.build(docs_df.limit(0)).search(queries_df, 20).collect() == []
