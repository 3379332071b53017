"""Vectorized byte-pair encoding (BPE) merges over a batch of words, using an index of pair positions.

Every pair that has a merge rule is mapped to all its positions. Merges are applied in ascending rank order, each to
all its positions in one step, and the new pairs formed on either side are added to the index under their ranks.
"""

from __future__ import annotations

import heapq
from itertools import pairwise

import numpy as np

TOMBSTONE = -1


class MergeRules:
    """BPE merge rules as rows of (left, right, merged) token ids, in rank order."""

    def __init__(self, rules: np.ndarray) -> None:
        creation_ranks = np.full(rules.max(initial=0) + 1, -1)
        np.maximum.at(creation_ranks, rules[:, 2], np.arange(len(rules)))
        if (creation_ranks[rules[:, :2]] >= np.arange(len(rules))[:, None]).any():
            raise ValueError("Every token must be made before the merges that use it.")
        self.rules = rules
        # The sentinel pair sorts last and matches nothing, which keeps binary search results in bounds.
        pairs = np.append(rules[:, 0] << 32 | rules[:, 1], np.iinfo(np.int64).max)
        self._ranks = np.argsort(pairs)
        self._pairs = pairs[self._ranks]

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or -1 if it has no merge rule."""
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], -1)


class PairIndex:
    """Stores words as linked lists of symbols in one flat array, with pair positions indexed by merge rank.

    Deletion is lazy: a position invalidated by an earlier merge stays indexed and is skipped when its rank is popped.
    """

    POSITIONS_AT_ONCE = 1 << 18

    def __init__(
        self, symbols: np.ndarray, word_offsets: np.ndarray, rules: MergeRules
    ) -> None:
        # An extra sentinel slot with no symbol acts as the neighbour at both ends of every word.
        sentinel = len(symbols)
        self._rules = rules
        self._symbols = np.append(symbols, np.int32(TOMBSTONE))
        self._next = np.arange(1, sentinel + 2, dtype=np.int32)
        self._previous = np.arange(-1, sentinel, dtype=np.int32)
        self._next[word_offsets - 1] = self._previous[word_offsets] = sentinel
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        for start in range(0, sentinel, self.POSITIONS_AT_ONCE):
            self._enter(np.arange(start, min(start + self.POSITIONS_AT_ONCE, sentinel)))

    def merge_all(self) -> np.ndarray:
        """Apply all merges and return the symbols, each at its start position, with ``TOMBSTONE`` elsewhere."""
        while self._active_ranks:
            rank = heapq.heappop(self._active_ranks)
            left, right, merged = self._rules.rules[rank].tolist()
            positions = np.concatenate(self._positions.pop(rank))
            positions = positions[
                (self._symbols[positions] == left)
                & (self._symbols[self._next[positions]] == right)
            ]
            if len(positions):
                self._merge(
                    (
                        self._without_overlaps(np.unique(positions))
                        if left == right
                        else positions
                    ),
                    merged,
                )
        return self._symbols[:-1]

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in each run of a repeated symbol, keeping every other pair from the left."""
        indices = np.arange(len(positions))
        run_start = np.maximum.accumulate(
            np.where(self._next[np.roll(positions, 1)] == positions, 0, indices)
        )
        return positions[(indices - run_start) % 2 == 0]

    def _merge(self, positions: np.ndarray, merged: int) -> None:
        right_positions = self._next[positions]
        successors = self._next[right_positions]
        self._symbols[positions], self._symbols[right_positions] = merged, TOMBSTONE
        self._next[positions], self._previous[successors] = successors, positions
        self._enter(np.concatenate([self._previous[positions], positions]))

    def _enter(self, positions: np.ndarray) -> None:
        """Index the pairs starting at ``positions`` by merge rank."""
        ranks = self._rules.rank_of(
            self._symbols[positions], self._symbols[self._next[positions]]
        )
        entries = np.sort((ranks << 32 | positions)[ranks >= 0])
        if not len(entries):
            return
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, (start, stop) in zip(
            ranks[starts].tolist(), pairwise([*starts, len(positions)])
        ):
            if rank not in self._positions:
                heapq.heappush(self._active_ranks, rank)
            self._positions.setdefault(rank, []).append(positions[start:stop])
