"""Per-shard hierarchical navigable small-world (HNSW) graph for inner-product search (Malkov and Yashunin, 2018).

Nodes are numbered by descending level, so each layer holds a prefix of the nodes and node 0 is the entry point. All
links are stored in one flat array, with a fixed-width row per node and layer, padded with -1. Searches and
insertions are batched so they can be vectorized with NumPy.
"""

from __future__ import annotations

import numpy as np

NO_NODE = -1
NODES_PER_BATCH = 256
EXPANSIONS_PER_STEP = 4
CANDIDATES_PER_ROUND = 4

# Nodes inserted in the same batch cannot find each other, so cap each batch at this fraction of the graph size.
BATCH_GROWTH_RATE = 1 / 8


def _top_k(
    nodes: np.ndarray, scores: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``count`` nodes in each row and their scores, sorted by descending score."""
    order = np.argsort(-scores, axis=1, kind="stable")[:, :count]
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(scores, order, 1)


class HnswGraph:
    """HNSW graph over ``vectors`` with ``degree`` links per node, or twice as many in the base layer.

    The vectors must be in random order. The graph is built using ``beam_width`` unless prebuilt ``links`` are given.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        degree: int,
        beam_width: int,
        links: np.ndarray | None = None,
    ) -> None:
        if degree < 2:
            raise ValueError("A node needs two links at least.")
        self._vectors = (vectors / np.abs(vectors).max()).astype(np.float32)
        shapes = [(len(vectors), 2 * degree)]
        while shapes[-1][0] >= 2 * degree:
            shapes.append((shapes[-1][0] // degree, degree))
        layer_ends = np.cumsum([num_nodes * width for num_nodes, width in shapes])
        self.links = (
            np.full(layer_ends[-1], NO_NODE, np.int32) if links is None else links
        )
        self._layers = [
            part.reshape(shape)
            for part, shape in zip(np.split(self.links, layer_ends[:-1]), shapes)
        ]
        inserted = 1 if links is None else len(vectors)
        while inserted < len(vectors):
            stop = min(
                len(vectors),
                inserted
                + min(NODES_PER_BATCH, max(1, int(inserted * BATCH_GROWTH_RATE))),
            )
            self._insert(np.arange(inserted, stop), max(beam_width, 2 * degree))
            inserted = stop

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return ``beam_width`` approximate nearest neighbours per query, padded with -1.

        Intended for batches of a few hundred queries.
        """
        queries = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(
            np.float32
        )
        nearest = np.zeros((len(queries), 1), np.int32)
        for layer in reversed(self._layers):
            nearest, _ = self._search_layer(
                layer, queries, nearest, beam_width if layer is self._layers[0] else 1
            )
        return nearest

    def _insert(self, nodes: np.ndarray, beam_width: int) -> None:
        entry_points = np.zeros((len(nodes), 1), np.int32)
        for layer in reversed(self._layers):
            new_nodes = nodes[nodes < len(layer)]
            nearest, scores = self._search_layer(
                layer,
                self._vectors[nodes],
                entry_points,
                beam_width if len(new_nodes) else 1,
            )
            entry_points = nearest[:, :1]
            if len(new_nodes):
                layer[new_nodes] = self._diverse(
                    nearest[: len(new_nodes)], scores[: len(new_nodes)], layer.shape[1]
                )
                self._link_back(layer, new_nodes)

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Compute the inner product of each query with its row of nodes, using -inf for padding."""
        return np.where(
            nodes == NO_NODE,
            -np.inf,
            (self._vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0],
        )

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search, keeping the top ``beam_width`` visited nodes until all have been expanded."""
        nodes = np.pad(
            entry_points, ((0, 0), (0, beam_width - 1)), constant_values=NO_NODE
        )
        scores = self._scores(queries, nodes)
        is_pending = nodes != NO_NODE
        # The last column is a sentinel for padding and is always marked as visited.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, NO_NODE] = visited[np.arange(len(queries)), entry_points[:, 0]] = (
            True
        )
        while len(active := np.flatnonzero(is_pending.any(axis=1))):
            candidates = []
            for _ in range(min(beam_width, EXPANSIONS_PER_STEP)):
                slot = is_pending[active].argmax(axis=1)
                is_pending[active, slot] = False
                neighbours = layer[nodes[active, slot]]
                candidates.append(
                    np.where(visited[active[:, None], neighbours], NO_NODE, neighbours)
                )
                visited[active[:, None], neighbours] = True
            candidates = -np.sort(-np.hstack(candidates), axis=1)
            candidates = candidates[:, : (candidates != NO_NODE).sum(axis=1).max()]
            # Pack the pending-expansion flag into the lowest bit so it stays with its node through the sort.
            packed = np.hstack(
                [
                    nodes[active] << 1 | is_pending[active],
                    candidates << 1 | (candidates != NO_NODE),
                ]
            )
            all_scores = np.hstack(
                [scores[active], self._scores(queries[active], candidates)]
            )
            packed, scores[active] = _top_k(packed, all_scores, beam_width)
            nodes[active], is_pending[active] = packed >> 1, packed & 1
        return nodes, scores

    def _diverse(
        self, candidates: np.ndarray, scores: np.ndarray, count: int
    ) -> np.ndarray:
        """Select diverse neighbours from candidates sorted by descending score.

        A candidate that is closer to a selected neighbour than to the node is reachable through that neighbour, so
        it is only used to fill remaining slots. This preserves links that lead out of a dense cluster.
        """
        vectors = self._vectors.take(candidates, axis=0)
        dominates = vectors @ vectors.transpose(0, 2, 1) >= scores[:, None, :]
        is_dominated = candidates == NO_NODE
        for rank in range(candidates.shape[1] - 1):
            is_dominated[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~is_dominated[:, rank, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(is_dominated, axis=1, kind="stable")[:, :count], 1
        )

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray) -> None:
        """Reselect links for the top half of each new node's neighbours, with the new node as a candidate."""
        width = layer.shape[1]
        targets = layer[new_nodes, : width // 2].ravel()
        sources = np.repeat(new_nodes, width // 2)
        order = np.argsort(targets, kind="stable")[
            np.count_nonzero(targets == NO_NODE) :
        ]
        targets, sources = targets[order], sources[order]
        rounds, columns = np.divmod(
            np.arange(len(targets)) - np.searchsorted(targets, targets),
            CANDIDATES_PER_ROUND,
        )
        for round_id in np.unique(rounds):
            nodes, rows = np.unique(targets[rounds == round_id], return_inverse=True)
            new_candidates = np.full(
                (len(nodes), CANDIDATES_PER_ROUND), NO_NODE, np.int32
            )
            new_candidates[rows, columns[rounds == round_id]] = sources[
                rounds == round_id
            ]
            for start in range(0, len(nodes), NODES_PER_BATCH):
                batch = nodes[start : start + NODES_PER_BATCH]
                candidates = np.hstack(
                    [layer[batch], new_candidates[start : start + NODES_PER_BATCH]]
                )
                ranked = _top_k(
                    candidates,
                    self._scores(self._vectors[batch], candidates),
                    candidates.shape[1],
                )
                layer[batch] = self._diverse(*ranked, width)
