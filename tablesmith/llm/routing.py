"""Clusters vectors into cells by direction, so that a query only probes some shards of a large index."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ITERATIONS = 8
SCORES_PER_BATCH = 1 << 22

# Probe enough cells to reach this nearest-neighbour recall on the calibration queries. Neighbours are further apart
# in a sample than in the full table, so the estimate is conservative.
TARGET_ROUTING_RECALL = 0.97
CALIBRATION_QUERIES = 256
CALIBRATION_NEIGHBOURS = 20


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class Router:
    """Assigns a vector to the nearest unit centroid in ``centres`` and routes a query to the ``probes`` nearest."""

    centres: np.ndarray
    probes: int

    @classmethod
    def fit(cls, sample: np.ndarray, n_cells: int) -> Router:
        """Fit spherical k-means on half of the distinct vectors and calibrate the probe count on the other half."""
        distinct = np.random.default_rng(0).permutation(np.unique(sample, axis=0))
        train = _l2_normalize(distinct[::2])
        held_out = distinct[1::2]
        router = cls(train[:n_cells], min(n_cells, len(train)))
        for _ in range(ITERATIONS):
            cell_sums = router.centres * 1e-6
            np.add.at(cell_sums, router.cells(train, 1)[:, 0], train)
            router = cls(_l2_normalize(cell_sums), router.probes)
        if len(held_out) <= CALIBRATION_NEIGHBOURS:
            return router
        scores = (
            _l2_normalize(held_out[:CALIBRATION_QUERIES])
            @ (held_out / np.abs(held_out).max()).T
        )
        np.fill_diagonal(scores, -np.inf)
        neighbour_cells = router.cells(held_out, 1)[
            np.argsort(-scores, axis=1)[:, :CALIBRATION_NEIGHBOURS], 0
        ]
        probe_ranks = np.take_along_axis(
            np.argsort(
                router.cells(held_out[:CALIBRATION_QUERIES], router.probes), axis=1
            ),
            neighbour_cells,
            1,
        )
        return cls(
            router.centres,
            int(np.quantile(probe_ranks, TARGET_ROUTING_RECALL, method="higher")) + 1,
        )

    def cells(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Return the indices of each vector's ``count`` nearest centroids, nearest first."""
        nearest_cells = []
        for batch in np.array_split(
            vectors, 1 + len(vectors) * len(self.centres) // SCORES_PER_BATCH
        ):
            scores = _l2_normalize(batch) @ self.centres.T
            order = (
                scores.argmax(axis=1)[:, None]
                if count == 1
                else np.argsort(-scores, axis=1)
            )
            nearest_cells.append(order[:, :count].astype(np.int32))
        return np.concatenate(nearest_cells)
