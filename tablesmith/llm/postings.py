"""Per-shard inverted index with hybrid top-k query evaluation (Fontoura et al., 2011).

Short posting lists are scored term-at-a-time. Their accumulators then act as an extra posting list, with its own upper
bound, in a document-at-a-time traversal of the long lists that prunes documents unable to reach the top k (MaxScore).
"""

from __future__ import annotations

import heapq
import sys
from bisect import bisect_left
from collections.abc import Sequence
from functools import cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablesmith.operators.batches import as_lists

# A posting list counts as long if it contains more than this fraction of the shard's documents.
LONG_LIST_SHARE = 0.1

SHARD_SCHEMA = (
    "n_docs long, n_terms long, documents binary, lexicon binary, postings binary"
)

# Terms are runs of ASCII alphanumerics and non-ASCII characters. All other bytes map to 0.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
_END_OF_POSTINGS = sys.maxsize


class Bm25(NamedTuple):
    """BM25 scoring in 64-bit integers, so that scores and ties do not depend on summation order."""

    k1_tenths: int = 12
    b_percent: int = 25

    def weights(self, n_docs: int, doc_freqs: np.ndarray) -> np.ndarray:
        return np.floor(1000 * np.log((2 * n_docs + 2) / (2 * doc_freqs + 1))).astype(
            np.int64
        )

    def length_factors(
        self, lengths: Sequence[int], n_docs: int, n_terms: int
    ) -> np.ndarray:
        return np.array(
            [
                100 - self.b_percent + self.b_percent * length * n_docs // n_terms
                for length in lengths
            ]
        )

    def impacts(self, counts: np.ndarray, length_factors: np.ndarray) -> np.ndarray:
        return (
            1_000_000_000 * counts // (1000 * counts + self.k1_tenths * length_factors)
        )


def count_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize UTF-8 texts into a vocabulary and (term id, text index, count) arrays sorted by term id, then text."""
    normalized = np.frombuffer(
        b" ".join([b"", *texts.to_pylist(), b""]).translate(_NORMALIZATION_TABLE),
        np.uint8,
    )
    starts, stops = np.flatnonzero(np.diff(normalized != 0)).reshape(-1, 2).T
    buffers = map(
        pa.py_buffer,
        [
            np.append(0, np.cumsum(stops - starts)).astype(np.int32),
            normalized[normalized != 0],
        ],
    )
    terms = pa.Array.from_buffers(
        pa.binary(), len(starts), [None, *buffers]
    ).dictionary_encode()
    lengths = np.diff(
        np.searchsorted(starts, np.cumsum(pc.binary_length(texts).to_numpy() + 1)),
        prepend=0,
    )
    term_doc_keys = terms.indices.to_numpy().astype(np.int64) << 32 | np.arange(
        len(texts)
    ).repeat(lengths)
    term_doc_keys, counts = np.unique(term_doc_keys, return_counts=True)
    return terms.dictionary, term_doc_keys >> 32, term_doc_keys & 0xFFFFFFFF, counts


def _serialize_columns(**columns: pa.Array | np.ndarray) -> bytes:
    table = pa.table(columns)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack(cell: pa.BinaryScalar) -> pa.RecordBatch:
    """Deserialize one of a shard's three Arrow tables: documents, lexicon or postings."""
    return pa.ipc.open_stream(
        cell.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def invert(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """Build the inverted index of the documents as a single ``SHARD_SCHEMA`` row."""
    terms, term_ids, docs, counts = count_terms(texts)
    doc_freqs = np.bincount(term_ids)
    lengths = np.bincount(docs, counts, len(ids)).astype(np.int64)
    docs, counts = (
        as_lists(values.astype(np.int32), doc_freqs) for values in (docs, counts)
    )
    row = {
        "n_docs": np.count_nonzero(lengths),
        "n_terms": lengths.sum(),
        "documents": _serialize_columns(id=ids, length=lengths),
        "lexicon": _serialize_columns(term=terms, frequency=doc_freqs),
        "postings": _serialize_columns(docs=docs, counts=counts),
    }
    return pa.RecordBatch.from_pylist([row])


class TopKCollector:
    """Collects the top ``k`` documents by score, with ties to the smaller id. ``floor`` is the minimum to qualify."""

    def __init__(self, k: int) -> None:
        self.k, self.floor = k, 1
        self._heap: list[tuple[int, int]] = []

    def offer(self, score: int, doc_id: int) -> None:
        (heapq.heappush if len(self._heap) < self.k else heapq.heappushpop)(
            self._heap, (score, -doc_id)
        )
        if len(self._heap) == self.k:
            self.floor = max(self.floor, self._heap[0][0])

    def hits(self) -> list[tuple[int, int]]:
        return [(-negated_id, score) for score, negated_id in self._heap]


class _PostingCursor:
    """Cursor over a posting list terminated by ``_END_OF_POSTINGS``. ``bound`` is its maximum score contribution."""

    __slots__ = ("docs", "impacts", "weight", "bound", "at")

    def __init__(
        self, docs: list[int], impacts: list[int], max_impact: int, weight: int
    ) -> None:
        self.docs = docs
        self.impacts = impacts
        self.weight = weight
        self.bound = weight * max_impact
        self.at = 0

    def take(self, doc: int) -> int:
        """Advance past ``doc`` and return its score contribution, or 0 if it is not in the list."""
        self.at = bisect_left(self.docs, doc, self.at)
        if self.docs[self.at] != doc:
            return 0
        self.at += 1
        return self.weight * self.impacts[self.at - 1]


class Shard:
    """One shard's postings for the ``terms`` of a query block, with impacts computed from corpus-wide statistics."""

    def __init__(
        self,
        row: pa.RecordBatch,
        terms: pa.Array,
        bm25: Bm25,
        n_docs: int,
        n_terms: int,
    ) -> None:
        documents, lexicon, postings = (
            unpack(row[name][0]) for name in ("documents", "lexicon", "postings")
        )
        term_matches = pc.index_in(lexicon["term"], terms)
        term_ids, postings = term_matches.drop_null().to_pylist(), postings.filter(
            term_matches.is_valid()
        )
        docs, counts = (
            postings[name].flatten().to_numpy().astype(np.int64)
            for name in ("docs", "counts")
        )
        norms = bm25.length_factors(documents["length"].to_pylist(), n_docs, n_terms)
        offsets = postings["docs"].offsets.to_numpy()[1:-1]
        self._ids = documents["id"].to_pylist()
        self.n_scored = 0
        lists = dict(
            zip(
                term_ids,
                zip(
                    np.split(docs, offsets),
                    np.split(bm25.impacts(counts, norms[docs]), offsets),
                ),
            )
        )
        self._lists = lists
        self._walkable = cache(lambda term_id: _walkable(*lists[term_id]))

    def search(self, weights: dict[int, int], collector: TopKCollector) -> None:
        """Pass ``collector`` every document that can reach the top k, given the query's ``weights`` by term id."""
        partial_scores = np.zeros(len(self._ids), np.int64)
        cursors = []
        for term_id in weights.keys() & self._lists.keys():
            docs, impacts = self._lists[term_id]
            if len(docs) > LONG_LIST_SHARE * len(partial_scores):
                cursors.append(
                    _PostingCursor(*self._walkable(term_id), weights[term_id])
                )
            else:
                partial_scores[docs] += weights[term_id] * impacts
        # Long lists can only increase a score, so the k-th highest partial score is a safe initial threshold.
        if len(partial_scores) >= collector.k:
            collector.floor = max(
                collector.floor,
                int(np.partition(partial_scores, -collector.k)[-collector.k]),
            )
        candidates = np.flatnonzero(
            partial_scores
            >= max(collector.floor - sum(cursor.bound for cursor in cursors), 1)
        )
        if len(candidates):
            cursors.append(
                _PostingCursor(*_walkable(candidates, partial_scores[candidates]), 1)
            )
        self._walk(sorted(cursors, key=lambda cursor: cursor.bound), collector)

    def _walk(self, cursors: list[_PostingCursor], collector: TopKCollector) -> None:
        """Run MaxScore. Non-essential lists, whose bounds sum to below the threshold, only score others' candidates."""
        cumulative_bounds = list(accumulate(cursor.bound for cursor in cursors))
        while essential := cursors[
            (n_non_essential := bisect_left(cumulative_bounds, collector.floor)) :
        ]:
            doc = min([cursor.docs[cursor.at] for cursor in essential])
            if doc == _END_OF_POSTINGS:
                return
            score = sum([cursor.take(doc) for cursor in essential])
            while (
                n_non_essential
                and score + cumulative_bounds[n_non_essential - 1] >= collector.floor
            ):
                n_non_essential -= 1
                score += cursors[n_non_essential].take(doc)
            self.n_scored += 1
            if score >= collector.floor:
                collector.offer(score, self._ids[doc])


def _walkable(
    docs: np.ndarray, impacts: np.ndarray
) -> tuple[list[int], list[int], int]:
    return [*docs.tolist(), _END_OF_POSTINGS], impacts.tolist(), int(impacts.max())
