"""Executor-side steps of the sorted projection passes: hyperplane hashing, window scans and exact cosine similarity."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablesmith.llm.components import union_edges
from tablesmith.operators.batches import as_matrix, rows_as_lists

KEY_BITS = 32
SKETCH_WORDS = 4
SKETCH_BITS = SKETCH_WORDS * KEY_BITS
SKETCH_COLUMNS = tuple(f"sketch_{word}" for word in range(SKETCH_WORDS))

# Record kinds emitted by a window scan: a candidate pair, an oversized run, or an entry near a partition boundary.
PAIR, CROWD, SEAM = range(3)

# Sentinel for a pass in which the vector is not in an oversized run.
NO_RUN = 0


def _to_normalized_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack same-dimension vectors as L2-normalized rows. Power-of-two prescaling avoids overflow and underflow."""
    matrix = as_matrix(vectors, len(vectors[0]))
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_by_dimension(vectors: pa.Array) -> Iterator[np.ndarray]:
    dimensions = pc.list_value_length(vectors).to_numpy()
    return (
        np.flatnonzero(dimensions == dimension) for dimension in np.unique(dimensions)
    )


def random_hyperplane_hashes(vectors: pa.Array, n_words: int, seed: int) -> pa.Array:
    """Hash each vector to ``n_words`` 32-bit words, where each bit is its side of a random hyperplane."""
    hashes = np.empty((len(vectors), n_words), np.int32)
    for rows in _group_by_dimension(vectors):
        normalized = _to_normalized_matrix(vectors.take(rows))
        hyperplanes = np.random.default_rng(seed).standard_normal(
            (n_words * KEY_BITS, normalized.shape[1])
        )
        hashes[rows] = np.packbits(normalized @ hyperplanes.T > 0, axis=1).view(">i4")
    return rows_as_lists(hashes)


def cosines(left: pa.Array, right: pa.Array) -> pa.Array:
    """Compute the cosine similarity of each pair of same-dimension vectors in double precision."""
    similarities = np.empty(len(left))
    for rows in _group_by_dimension(left):
        similarities[rows] = np.einsum(
            "ij,ij->i",
            _to_normalized_matrix(left.take(rows)),
            _to_normalized_matrix(right.take(rows)),
        )
    return pa.array(similarities)


@dataclass(frozen=True)
class WindowScan:
    """Compares each entry of a sorted partition with the preceding ``window`` entries in the same ``lane``.

    A *run* is the entries of a lane whose keys share a ``run_bits``-bit prefix. It is *oversized* if it has more than
    ``window`` entries. A pair is a candidate if the Hamming distance between its sketches is at most ``max_distance``.
    """

    window: int
    run_bits: int
    max_distance: int

    def within_partitions(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Scan one partition, also emitting its first and last ``window`` entries for the cross-partition scan."""
        n_seen, lookback = 0, None
        for batch in batches:
            if n_seen < self.window:
                yield _tag_entries(batch[: self.window - n_seen], SEAM)
            n_seen += len(batch)
            lookback = yield from self._scan(lookback, batch, across_only=False)
        if n_seen > self.window:
            yield _tag_entries(lookback[max(0, 2 * self.window - n_seen) :], SEAM)

    def across_partitions(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Scan the boundary entries. Cross-partition neighbours are as close here as in the global sort order."""
        lookback = None
        for batch in batches:
            lookback = yield from self._scan(lookback, batch, across_only=True)

    def _scan(
        self, lookback: pa.RecordBatch | None, batch: pa.RecordBatch, across_only: bool
    ) -> Iterator:
        rows = (
            batch
            if lookback is None
            else pa.Table.from_batches([lookback, batch])
            .combine_chunks()
            .to_batches()[0]
        )
        lanes, keys, parts = (rows[name].to_numpy() for name in ("lane", "key", "part"))
        sketches = np.stack([rows[name].to_numpy() for name in SKETCH_COLUMNS]).view(
            np.uint32
        )
        prefixes = keys >> (KEY_BITS - self.run_bits)
        starts = np.flatnonzero(
            np.append(True, (lanes[1:] != lanes[:-1]) | (prefixes[1:] != prefixes[:-1]))
        )
        sizes = np.diff(starts, append=len(rows))
        yield _tag_entries(rows.take(starts[sizes > self.window]), CROWD)

        # Skip pairs within an oversized run; compare_tile handles them.
        oversized_offsets = (np.arange(len(rows)) - starts.repeat(sizes)) * (
            sizes > self.window
        ).repeat(sizes)
        pairs = [np.empty((2, 0), np.int64)]
        for lag in range(1, min(self.window, len(rows) - 1) + 1):
            first = max(lag, len(rows) - len(batch))
            curr = slice(first, None)
            prev = slice(first - lag, -lag)
            distances = np.bitwise_count(sketches[:, curr] ^ sketches[:, prev]).sum(
                axis=0, dtype=np.uint8
            )
            is_pair = (
                (lanes[curr] == lanes[prev])
                & (distances <= self.max_distance)
                & (oversized_offsets[curr] < lag)
            )
            matches = first + np.flatnonzero(
                is_pair & (parts[curr] != parts[prev]) if across_only else is_pair
            )
            pairs.append(np.stack([matches, matches - lag]))
        later, earlier = np.concatenate(pairs, axis=1)
        yield _tag_entries(rows.take(later), PAIR, rows["id"].take(earlier))
        return rows[max(0, len(rows) - self.window) :]


def _tag_entries(
    entries: pa.RecordBatch, kind: int, other_ids: pa.Array | None = None
) -> pa.RecordBatch:
    tagged = entries.append_column(
        "kind", pa.array(np.full(len(entries), kind, np.int32))
    )
    return tagged.append_column(
        "other", entries["id"] if other_ids is None else other_ids
    )


def compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare all pairs between two parts of an oversized run, or within one part.

    Returns each linked ``id`` with its ``n_links`` and union-find ``parent``. The parents preserve connectivity, so
    the task need not emit the pairs. A pair counts only in the first pass that puts both vectors in the same oversized
    run, and pairs within a clique are ignored.
    """
    tile = tile.sort_by("id").combine_chunks()
    ids, copies, parts, cliques = (
        tile[name].to_numpy() for name in ("id", "copies", "part", "clique")
    )
    left, right = (
        np.flatnonzero(parts == tile[side][0].as_py())
        for side in ("low_part", "high_part")
    )
    normalized = _to_normalized_matrix(tile["vector"])
    runs = pc.list_flatten(tile["runs"]).to_numpy().reshape(len(ids), -1)
    adjacency = (normalized[left] @ normalized[right].T >= threshold) & (
        cliques[left, None] != cliques[right]
    )
    for earlier_runs in runs.T[: tile["pass"][0].as_py()]:
        adjacency &= (earlier_runs[left, None] != earlier_runs[right]) | (
            earlier_runs[right] == NO_RUN
        )
    if np.array_equal(left, right):
        adjacency = np.triu(adjacency)
    n_links = np.zeros(len(ids), np.int64)
    n_links[left] += adjacency @ copies[right]
    n_links[right] += copies[left] @ adjacency
    rows, columns = np.nonzero(adjacency)
    parents = ids[union_edges(np.arange(len(ids)), left[rows], right[columns])]
    return pa.table({"id": ids, "n_links": n_links, "parent": parents}).filter(
        n_links > 0
    )
