"""A z-fast trie (Belazzougui, Boldi and Vigna, 2010) over the sequences of one shard.

The trie is compacted: a node represents the whole edge from its parent's depth down to its own. Its *handle* is its
prefix at the two-fattest depth of that edge, the one with the most trailing zero bits. With the handles in a hash
table, a binary search over depths finds where a sequence exits the trie, without a top-down traversal.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import blake2b
from itertools import repeat

import numpy as np

SYMBOL_BYTES = 16
ROOT, NO_NODE = 0, -1


def two_fattest(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the integer in ``(low, high]`` that is divisible by the largest power of two."""
    trailing_zeros = np.frexp(low ^ high)[1] - 1
    return high >> trailing_zeros << trailing_zeros


class Paths:
    """Sequences of fixed-width symbols, with a 128-bit hash of every prefix, including the empty prefix."""

    def __init__(self, sequences: Sequence[bytes]) -> None:
        hashes = bytearray()
        for sequence in sequences:
            hashes += (prefix := bytes(SYMBOL_BYTES))
            for offset in range(0, len(sequence), SYMBOL_BYTES):
                prefix = blake2b(
                    prefix + sequence[offset : offset + SYMBOL_BYTES],
                    digest_size=SYMBOL_BYTES,
                ).digest()
                hashes += prefix
        self._hashes = np.frombuffer(hashes, f"V{SYMBOL_BYTES}")
        self.lengths = np.array(
            [len(sequence) // SYMBOL_BYTES for sequence in sequences]
        )
        self.starts = np.cumsum(self.lengths + 1) - self.lengths - 1

    def prefix(self, path_ids: np.ndarray, depths: np.ndarray) -> np.ndarray:
        return self._hashes[self.starts[path_ids] + depths]

    def common_depth(
        self, path_ids: np.ndarray, other_ids: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix length of each pair of paths, capped at its limit."""
        low, high = np.zeros_like(limits), limits
        while (low < high).any():
            middle = (low + high + 1) // 2
            is_match = self.prefix(path_ids, middle) == self.prefix(other_ids, middle)
            low = np.where(is_match, middle, low)
            high = np.where(is_match, high, middle - 1)
        return low


def _lookup_nodes(table: dict[bytes, int], hashes: np.ndarray) -> np.ndarray:
    return np.fromiter(
        map(table.get, hashes.tolist(), repeat(NO_NODE)), np.int64, len(hashes)
    )


class ZFastTrie:
    """A compacted trie in which each node has a ``parent``, a ``depth`` and a ``witness`` (any path through it).

    ``end_of`` maps each path to its terminal node. Paths are inserted in shuffled batches of doubling size, so the
    upper levels of the trie already exist when a batch is inserted.
    """

    def __init__(self, paths: Paths) -> None:
        self.paths = paths
        self.end_of = np.full(len(paths.lengths), NO_NODE)
        self.parent, self.depth, self.witness = (
            np.zeros(1, np.int64) for _ in range(3)
        )
        self._by_handle: dict[bytes, int] = {}
        self._by_first_symbol: dict[bytes, int] = {}
        pending = np.random.default_rng(0).permutation(len(paths.lengths))
        batch_size = 1
        while len(pending):
            pending = np.concatenate(
                [self._insert(pending[:batch_size]), pending[batch_size:]]
            )
            batch_size = min(2 * batch_size, len(paths.lengths))

    def locate(self, batch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each path's exit node and the depth to which the path matches that node's edge."""
        lengths = self.paths.lengths[batch]
        nodes = np.full(len(batch), ROOT)
        high = lengths.copy()
        while len(active := np.flatnonzero(self.depth[nodes] < high)):
            probe_depths = two_fattest(self.depth[nodes[active]], high[active])
            matches = _lookup_nodes(
                self._by_handle, self.paths.prefix(batch[active], probe_depths)
            )
            nodes[active] = np.where(matches == NO_NODE, nodes[active], matches)
            high[active] = np.where(matches == NO_NODE, probe_depths - 1, high[active])
        # If a path diverges from an edge above its handle, the search only reaches the exit node's parent.
        longer = np.flatnonzero(self.depth[nodes] < lengths)
        children = _lookup_nodes(
            self._by_first_symbol,
            self.paths.prefix(batch[longer], self.depth[nodes[longer]] + 1),
        )
        nodes[longer] = np.where(children == NO_NODE, nodes[longer], children)
        return nodes, self.paths.common_depth(
            batch, self.witness[nodes], np.minimum(lengths, self.depth[nodes])
        )

    def fold_up(self, values: np.ndarray, combine: np.ufunc = np.add) -> np.ndarray:
        """Aggregate ``values`` over each node's subtree using ``combine``."""
        aggregates = values.copy()
        order = np.argsort(-self.depth)[:-1]
        for level in np.split(order, np.flatnonzero(np.diff(self.depth[order])) + 1):
            combine.at(aggregates, self.parent[level], aggregates[level])
        return aggregates

    def expand(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the node and depth of every position along these nodes' edges; the root appears once, at depth 0."""
        edge_lengths = np.maximum(self.depth[nodes] - self.depth[self.parent[nodes]], 1)
        offsets_from_end = (
            np.cumsum(edge_lengths).repeat(edge_lengths)
            - np.arange(edge_lengths.sum())
            - 1
        )
        return (
            nodes.repeat(edge_lengths),
            self.depth[nodes].repeat(edge_lengths) - offsets_from_end,
        )

    def _insert(self, batch: np.ndarray) -> np.ndarray:
        """Insert a batch of paths. If several would start the same new edge, insert one and return the rest."""
        nodes, depths = self.locate(batch)
        needs_split = depths < self.depth[nodes]
        nodes[needs_split] = self._split(nodes[needs_split], depths[needs_split])
        is_terminal = depths == self.paths.lengths[batch]
        self.end_of[batch[is_terminal]] = nodes[is_terminal]
        batch = batch[~is_terminal]
        nodes = nodes[~is_terminal]
        depths = depths[~is_terminal]
        _, unique_idx = np.unique(
            self.paths.prefix(batch, depths + 1), return_index=True
        )
        self.end_of[batch[unique_idx]] = self._add(
            nodes[unique_idx], self.paths.lengths[batch[unique_idx]], batch[unique_idx]
        )
        return np.delete(batch, unique_idx)

    def _split(self, nodes: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Split the nodes' edges at these depths, possibly more than once, and return the new node at each split."""
        stride = self.paths.lengths.max() + 1
        split_keys, inverse = np.unique(nodes * stride + depths, return_inverse=True)
        children, depths = np.divmod(split_keys, stride)
        is_first_split = np.diff(children, prepend=NO_NODE) != 0
        is_last_split = np.diff(children, append=NO_NODE) != 0
        prev_splits = len(self.parent) + np.arange(len(split_keys)) - 1
        new_nodes = self._add(
            np.where(is_first_split, self.parent[children], prev_splits),
            depths,
            self.witness[children],
        )
        self.parent[children[is_last_split]] = new_nodes[is_last_split]
        self._register(children[is_last_split])
        return new_nodes[inverse]

    def _add(
        self, parents: np.ndarray, depths: np.ndarray, witnesses: np.ndarray
    ) -> np.ndarray:
        new_nodes = len(self.parent) + np.arange(len(parents))
        self.parent, self.depth = np.append(self.parent, parents), np.append(
            self.depth, depths
        )
        self.witness = np.append(self.witness, witnesses)
        self._register(new_nodes)
        return new_nodes

    def _register(self, nodes: np.ndarray) -> None:
        """Index nodes in both lookup tables. One segment of a split edge inherits its handle, so no entry is stale."""
        parent_depths = self.depth[self.parent[nodes]]
        witnesses = self.witness[nodes]
        node_ids = nodes.tolist()
        handles = self.paths.prefix(
            witnesses, two_fattest(parent_depths, self.depth[nodes])
        )
        self._by_handle.update(zip(handles.tolist(), node_ids))
        self._by_first_symbol.update(
            zip(self.paths.prefix(witnesses, parent_depths + 1).tolist(), node_ids)
        )
