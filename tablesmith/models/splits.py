"""NumPy routines for growing a tree within a task: histogram construction and split finding.

A tree is an array of ``NODE_DTYPE`` with the root first. A row goes to ``left`` if its bin is at most ``cut``, and to
``left + 1`` otherwise. A leaf is its own left child and has ``cut == NO_CUT``, so further traversal is a no-op.
"""

from __future__ import annotations

import math

import numpy as np

from tablesmith.models.settings import Boosting

BINS = 32
NO_CUT = 255

# Small enough for temporary arrays to fit in the CPU cache.
CELLS_AT_ONCE = 1 << 15

# Each Hessian is at most 1, so one double can pack both the row count and the exact Hessian sum of a chunk this size.
ROWS_PER_CHUNK = 1 << 14
_ROW_COUNT_UNIT = 2.0 * ROWS_PER_CHUNK

NODE_DTYPE = np.dtype(
    [
        ("rows", "i8"),
        ("value", "f8"),
        ("feature", "i4"),
        ("left", "i4"),
        ("depth", "i4"),
        ("cut", "i4"),
    ]
)

# Keeps the Newton step finite when both the Hessian and the L2 penalty are zero.
_MIN_HESSIAN = 1e-6


def row_dtype(n_features: int) -> np.dtype:
    """Return the dtype used to serialize a row's gradient, Hessian and bins between tasks."""
    return np.dtype([("slopes", "V8"), ("bins", f"V{n_features}")])


def bin_edges(values: np.ndarray) -> np.ndarray:
    """Return midpoint thresholds that divide the values into at most ``BINS`` quantile bins.

    A very frequent value, such as an imputed one, has its weight capped at one bin.
    """
    distinct, counts = np.unique(values, return_counts=True)
    bin_ends = np.arange(len(distinct) - 1)
    if len(distinct) > BINS:
        cum_weights = np.minimum(counts, len(values) // BINS).cumsum()
        bin_ends = np.intersect1d(
            bin_ends,
            np.searchsorted(cum_weights, cum_weights[-1] * np.arange(1, BINS) / BINS),
        )
    return distinct[bin_ends] / 2 + distinct[bin_ends + 1] / 2


def leaves(count: int, start_index: int, depth: int | np.ndarray) -> np.ndarray:
    """Create ``count`` leaf nodes with consecutive indices from ``start_index``."""
    nodes = np.zeros(count, NODE_DTYPE)
    nodes["left"], nodes["cut"], nodes["depth"] = (
        start_index + np.arange(count),
        NO_CUT,
        depth,
    )
    return nodes


def splittable_nodes(
    tree: np.ndarray, start_index: int, settings: Boosting
) -> np.ndarray:
    """Return the indices of nodes, from ``start_index`` onward, whose depth and row count allow a split."""
    nodes = tree[start_index:]
    is_splittable = (nodes["depth"] < settings.max_depth) & (
        nodes["rows"] >= 2 * settings.min_leaf_rows
    )
    return start_index + np.flatnonzero(is_splittable)


def traverse_tree(tree: np.ndarray, bins: np.ndarray, depth: int) -> np.ndarray:
    """Return the index of the node each row reaches after ``depth`` levels."""
    if not depth:
        return np.zeros(len(bins), np.intp)
    feature = tree["feature"].astype(np.intp)
    left = tree["left"].astype(np.intp)
    cut = tree["cut"].astype(np.uint8)
    flat_bins = bins.ravel()
    row_offsets = np.arange(0, bins.size, bins.shape[1])
    node_ids = left[0] + (bins[:, feature[0]] > cut[0])
    for _ in range(depth - 1):
        flat_indices = feature.take(node_ids, mode="wrap")
        flat_indices += row_offsets
        goes_right = flat_bins.take(flat_indices, mode="wrap") > cut.take(
            node_ids, mode="wrap"
        )
        node_ids = left.take(node_ids, mode="wrap")
        node_ids += goes_right
    return node_ids


def find_leaf_indices(tree: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return the leaf index for each row."""
    return traverse_tree(tree, bins, tree["depth"].max())


def histograms(
    bins: np.ndarray,
    slopes: np.ndarray,
    slots: np.ndarray | None = None,
    n_slots: int = 1,
) -> np.ndarray:
    """Compute the row count, gradient sum and Hessian sum per node slot, feature and bin.

    All three are accumulated in one pass as a complex number: the real part holds the gradient, and the imaginary
    part packs the count (in multiples of ``_ROW_COUNT_UNIT``) with the Hessian.
    """
    n_features = bins.shape[1]
    hist = np.zeros((3, n_slots * n_features * BINS))
    feature_offsets = np.arange(0, n_features * BINS, BINS)[:, None]
    for chunk in (
        slice(start, start + ROWS_PER_CHUNK)
        for start in range(0, len(bins), ROWS_PER_CHUNK)
    ):
        columns = bins[chunk].T
        packed = np.zeros(hist.shape[1], complex)
        step = min(math.ceil(CELLS_AT_ONCE / 4 / columns.shape[1]), n_features)
        weights = np.tile(
            slopes[chunk].astype(np.float64, order="C").view(complex).ravel()
            + 1j * _ROW_COUNT_UNIT,
            step,
        )
        offsets = feature_offsets[:step] + (
            slots[chunk] * (n_features * BINS) if n_slots > 1 else 0
        )
        for first_feature in range(0, n_features, step):
            flat_indices = columns[first_feature : first_feature + step].astype(
                np.intp, order="C"
            )
            if offsets.size > 1 or n_slots > 1:
                flat_indices += offsets[: len(flat_indices)]
            np.add.at(
                packed[first_feature * BINS :],
                flat_indices.ravel(),
                weights[: flat_indices.size],
            )
        counts = np.floor(packed.imag / _ROW_COUNT_UNIT)
        hist[0] += counts
        hist[1] += packed.real
        hist[2] += packed.imag - counts * _ROW_COUNT_UNIT
    return hist.reshape(3, n_slots, n_features, BINS)


def _sides(
    nodes: np.ndarray, bins: np.ndarray, rows: np.ndarray, slots: np.ndarray
) -> np.ndarray:
    """Return the child slot for each row index: ``2 * slot`` if it goes left, ``2 * slot + 1`` if it goes right."""
    indices = nodes["feature"].astype(np.intp).take(slots, mode="wrap")
    indices += rows * bins.shape[1]
    return 2 * slots + (
        bins.ravel().take(indices, mode="wrap")
        > nodes["cut"].astype(np.uint8).take(slots, mode="wrap")
    )


class Branch:
    """A subtree grown from a single node, stored as a standalone tree."""

    def __init__(self, depth: int, settings: Boosting) -> None:
        self.nodes = leaves(1, 0, depth)
        self._settings = settings

    def split(self, node_ids: np.ndarray, hist: np.ndarray) -> np.ndarray:
        """Apply the highest-gain split to each node, breaking ties by lowest feature and bin index.

        There is no minimum gain: a node stays a leaf only if it has no valid split, or the best split gives both
        children the same gradient-to-Hessian ratio. Returns the split nodes' positions in ``node_ids``, in child order.
        """
        left_sums = hist.cumsum(axis=3)
        totals = left_sums[:, :, :1, -1:]
        right_sums = totals - left_sums
        scores = self._merit(left_sums) + self._merit(right_sums)
        scores[
            np.minimum(left_sums[0], right_sums[0]) < self._settings.min_leaf_rows
        ] = -1
        slots, (features, cuts) = np.arange(len(node_ids)), np.divmod(
            scores.reshape(len(node_ids), -1).argmax(1), BINS
        )
        left = left_sums[:, slots, features, cuts]
        right = right_sums[:, slots, features, cuts]
        slots = np.flatnonzero(
            (scores[slots, features, cuts] >= 0)
            & (left[1] * right[2] != right[1] * left[2])
        )

        parents = node_ids[slots]
        first_child = len(self.nodes)
        children = leaves(
            2 * len(slots), first_child, self.nodes["depth"][parents].repeat(2) + 1
        )
        self.nodes = np.concatenate([self.nodes, children])
        for field, values in (
            ("feature", features[slots]),
            ("cut", cuts[slots]),
            ("left", children["left"][::2]),
        ):
            self.nodes[field][parents] = values
        child_sums = np.stack([left[:, slots], right[:, slots]], axis=2)
        self._fill(node_ids, totals[:, :, 0, 0])
        self._fill(children["left"], child_sums.reshape(3, -1))
        return slots

    def finish(self, bins: np.ndarray, slopes: np.ndarray, hist: np.ndarray) -> None:
        """Grow all remaining levels from the subtree's rows and root histogram.

        Uses histogram subtraction: only the smaller child's histogram is built, and its sibling's is derived from the
        parent's. Nodes are batched with their row indices, so each row is visited once per level regardless of width.
        """
        n_features = bins.shape[1]
        batch_size = math.ceil(CELLS_AT_ONCE / (n_features * BINS))
        stack = [
            (
                np.zeros(1, np.intp),
                hist,
                np.arange(len(bins)),
                np.zeros(len(bins), np.intp),
            )
        ]
        while stack:
            (node_ids, hist, rows, slots), first_child = stack.pop(), len(self.nodes)
            parents = self.split(node_ids, hist)
            if not len(
                frontier := splittable_nodes(self.nodes, first_child, self._settings)
            ):
                continue
            child_slots, (pair, is_right) = _sides(
                self.nodes[node_ids], bins, rows, slots
            ), np.divmod(frontier - first_child, 2)
            smaller_side = (
                self.nodes["rows"][first_child:].reshape(-1, 2).argmin(axis=1)[pair]
            )
            parents = parents[pair]
            needs_scan = np.zeros(2 * len(node_ids), bool)
            needs_scan[2 * parents + smaller_side] = True
            scan_indices = np.flatnonzero(needs_scan.take(child_slots))
            scan_rows = rows.take(scan_indices)
            is_larger = is_right != smaller_side
            child_hist = histograms(
                bins.take(scan_rows, 0),
                slopes.take(scan_rows, 0),
                slots.take(scan_indices),
                len(node_ids),
            )
            child_hist = child_hist.take(parents, axis=1)
            child_hist[:, is_larger] = (
                hist[:, parents[is_larger]] - child_hist[:, is_larger]
            )
            for batch in (
                slice(start, start + batch_size)
                for start in range(0, len(frontier), batch_size)
            ):
                slot_by_child = np.full(2 * len(node_ids), -1)
                slot_by_child[2 * parents[batch] + is_right[batch]] = np.arange(
                    len(frontier[batch])
                )
                slots = slot_by_child.take(child_slots)
                selection = (
                    np.flatnonzero(slots >= 0)
                    if slot_by_child.min() < 0
                    else slice(None)
                )
                stack.append(
                    (
                        frontier[batch],
                        child_hist[:, batch],
                        rows[selection],
                        slots[selection],
                    )
                )

    def _curvature(self, sums: np.ndarray) -> np.ndarray:
        return sums[2] + max(self._settings.l2_penalty, _MIN_HESSIAN)

    def _merit(self, sums: np.ndarray) -> np.ndarray:
        return sums[1] * sums[1] / self._curvature(sums)

    def _fill(self, node_ids: np.ndarray, sums: np.ndarray) -> None:
        self.nodes["rows"][node_ids] = sums[0]
        self.nodes["value"][node_ids] = (
            -self._settings.learning_rate * sums[1] / self._curvature(sums)
        )


def attach_branches(tree: np.ndarray, branches: dict[int, np.ndarray]) -> np.ndarray:
    """Return a copy of the tree with each indexed leaf replaced by its subtree, appending nodes in dict order."""
    parts, n_nodes = [tree.copy()], len(tree)
    for leaf_index, branch in branches.items():
        reindexed = branch.copy()
        reindexed["left"] = np.where(
            branch["left"] == 0, leaf_index, branch["left"] + n_nodes - 1
        )
        parts[0][leaf_index] = reindexed[0]
        parts.append(reindexed[1:])
        n_nodes += len(reindexed) - 1
    return np.concatenate(parts)
