"""Exact Hamming-distance self-join of 64-bit fingerprints using binary tries.

The trie is traversed in node pairs, accumulating mismatched bits, and a pair is pruned once it exceeds the mismatch
budget. Pairs of large nodes are expanded with Spark joins; once a pair is small enough, it is processed to
completion in a single task.

Allowing the full budget at the root would prune nothing in the dense upper levels, so the budget grows with depth:
the bits are split into ``max_distance + 1`` blocks, and the first j blocks may contain j - 1 mismatches. By the
cycle lemma, every pair within the distance satisfies this constraint when its bits are rotated to start at some
block, so one trie per block finds all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    explode,
    expr,
    lit,
    shiftrightunsigned,
)

from tablesmith.execution import materialize
from tablesmith.llm.components import union_edges
from tablesmith.llm.pieces import iter_batch_slices
from tablesmith.operators.joins import lookup_join

BITS = 64
LEVELS_PER_JOIN = 4
PATHS_PER_TASK = 50_000
PAIRS_PER_BATCH = 1 << 16


def mismatch_budget(depth: int, max_distance: int) -> int:
    """Return the number of mismatches allowed in the first ``depth`` bits of two paths."""
    return max(0, (depth * (max_distance + 1) - 1) // BITS)


def find_near_duplicate_links(
    fingerprints: DataFrame, max_distance: int, paths_per_task: int = PATHS_PER_TASK
) -> DataFrame:
    """Return (``node``, ``parent``) edges that connect near-duplicate ``fingerprint`` values.

    The edges form the same connected components as all pairs within ``max_distance``. Tasks return spanning
    forests, so the edge count is linear in the size of a near-duplicate cluster.
    """
    if not 0 <= max_distance < BITS or paths_per_task < 2:
        raise ValueError(
            "The distance must be 0 to 63 bits, and a task must take two paths at least."
        )
    rotations = array(
        *(lit(block * BITS // (max_distance + 1)) for block in range(max_distance + 1))
    )
    exploded = materialize(fingerprints.select("fingerprint").distinct()).withColumn(
        "turn", explode(rotations)
    )
    paths = exploded.select("turn", _rotate_left("fingerprint", "turn").alias("path"))

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["paths"], paths_per_task):
                yield _link_pairs(batch[batch_slice], max_distance)

    pairs = reduce(
        DataFrame.union, _iter_task_sized_pairs(paths, max_distance, paths_per_task)
    )
    links = pairs.mapInArrow(link_partition, "turn int, node long, parent long")
    return links.select(
        *(
            _rotate_left(column, f"{BITS} - turn").alias(column)
            for column in ("node", "parent")
        )
    )


def _rotate_left(value: str, bits: str) -> Column:
    return expr(
        f"shiftleft({value}, {bits}) | shiftrightunsigned({value}, {BITS} - ({bits}))"
    )


def _iter_task_sized_pairs(
    paths: DataFrame, max_distance: int, paths_per_task: int
) -> Iterator[DataFrame]:
    """Expand node pairs top-down, yielding at each depth the pairs that fit in one task, with their paths."""
    depth = BITS // (max_distance + 1)
    paths = paths.withColumn("node", shiftrightunsigned("path", BITS - depth))
    # The first block allows no mismatches, so at this depth each node is paired only with itself.
    pairs = (
        paths.groupBy("turn", "node")
        .count()
        .selectExpr("turn", "node AS low", "node AS high", "count AS size")
    )
    while True:
        pairs = materialize(pairs.filter("size > 1"))
        is_large = col("size") > paths_per_task
        endpoints = pairs.withColumn(
            "node", explode(array_distinct(array("low", "high")))
        )
        grouped = paths.join(endpoints.filter(~is_large), ["turn", "node"]).groupBy(
            "turn", "low", "high"
        )
        yield grouped.agg(collect_list("path").alias("paths")).selectExpr(
            "turn", "low = high AS is_self", "paths"
        )
        if pairs.filter(is_large).count() == 0:
            return

        nodes_to_expand = endpoints.filter(is_large).select("turn", "node").distinct()
        paths = lookup_join(paths, nodes_to_expand, ["turn", "node"], "left_semi")
        depth = min(depth + LEVELS_PER_JOIN, BITS)
        child = shiftrightunsigned("path", BITS - depth)
        paths = materialize(
            paths.select(
                "turn", "path", col("node").alias("above"), child.alias("node")
            )
        )
        pairs = _expand_child_pairs(
            pairs.filter(is_large), paths, mismatch_budget(depth, max_distance)
        )


def _expand_child_pairs(pairs: DataFrame, paths: DataFrame, budget: int) -> DataFrame:
    """Return the descendant pairs, one node from each side, that are within the mismatch budget."""
    children = paths.groupBy("turn", "above", "node").count()
    for side in ("low", "high"):
        pairs = pairs.join(
            children.toDF("turn", side, f"{side}_child", f"{side}_size"), ["turn", side]
        )
    valid = pairs.filter(
        f"(low != high OR low_child <= high_child) AND bit_count(low_child ^ high_child) <= {budget}"
    )
    size_expr = "low_size + if(low_child = high_child, 0, high_size)"
    return valid.selectExpr(
        "turn", "low_child AS low", "high_child AS high", f"{size_expr} AS size"
    )


class _Tries:
    """Path-compressed tries over consecutive runs of sorted, distinct paths.

    Node i < n is the leaf for path i, and node n + i is the branch node between paths i and i + 1. A node covers
    paths ``first`` to ``last``, which share all but their lowest ``open_bits`` bits.
    """

    def __init__(self, paths: np.ndarray, run_lengths: np.ndarray) -> None:
        n = len(paths)
        diff_mask = paths ^ np.roll(paths, -1)
        for shift in (1, 2, 4, 8, 16, 32):
            diff_mask |= diff_mask >> shift
        self.open_bits = np.concatenate(
            [np.zeros(n, np.uint8), np.bitwise_count(diff_mask)]
        )
        self.first = np.tile(np.arange(n), 2)
        self.last = np.tile(np.arange(n), 2)
        self.children = np.full((2 * n, 2), -1)
        self._forks_by_height = self.open_bits[n:].astype(np.int64) << 32 | np.arange(
            n, 2 * n
        )

        run_ends = np.cumsum(run_lengths)
        nodes = self.roots = self._cover(run_ends - run_lengths, run_ends - 1)
        while len(branches := nodes[nodes >= n]):
            first = np.column_stack([self.first[branches], branches - n + 1]).ravel()
            last = np.column_stack([branches - n, self.last[branches]]).ravel()
            nodes = self._cover(first, last)
            self.children[branches] = nodes.reshape(-1, 2)

    def _cover(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Initialize and return the node covering each path range: its highest branch node, or its only leaf."""
        highest = np.maximum.reduceat(
            self._forks_by_height, np.column_stack([first, last]).ravel()
        )[::2]
        nodes = np.where(first == last, first, highest & 0xFFFFFFFF)
        self.first[nodes], self.last[nodes] = first, last
        return nodes

    def sole_groups(self, components: np.ndarray) -> np.ndarray:
        """Return each node's component ID, or a unique negative ID if its paths span multiple components."""
        run_ids = np.cumsum(components != np.roll(components, 1))
        return np.where(
            run_ids[self.first] == run_ids[self.last],
            components[self.first],
            ~np.arange(len(self.first)),
        )


def _link_pairs(pairs: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Traverse a batch of node pairs and link each path to the first path in its connected component."""
    lengths = pairs["paths"].value_lengths().to_numpy()
    pair_ids = np.repeat(np.arange(len(pairs)), lengths)
    paths = pairs["paths"].flatten().to_numpy().view(np.uint64)
    paths = paths[np.lexsort((paths, pair_ids))]
    tries = _Tries(paths, lengths)

    # A self-pair compares the two subtrees of every branch node; a pair of distinct nodes compares only the root's.
    is_start = (tries.children[:, 0] >= 0) & np.tile(
        pairs["is_self"].to_numpy(zero_copy_only=False)[pair_ids], 2
    )
    is_start[tries.roots] = True
    parents = paths[_walk(tries, paths, np.flatnonzero(is_start), max_distance)]
    links = {
        "turn": pairs["turn"].take(pair_ids),
        "node": paths.view(np.int64),
        "parent": parents.view(np.int64),
    }
    return pa.record_batch(links).filter(paths != parents)


def _walk(
    tries: _Tries, paths: np.ndarray, branches: np.ndarray, max_distance: int
) -> np.ndarray:
    """Traverse both subtrees of each branch node together and return each path's component ID.

    The traversal is depth-first to bound memory use. It visits lower branches first and skips pairs already in the
    same component, which avoids enumerating every pair in a near-duplicate cluster.
    """
    budget = np.array(
        [
            mismatch_budget(BITS - open_bits, max_distance)
            for open_bits in range(BITS + 1)
        ]
    )
    components = np.arange(len(paths))
    node_components = tries.sole_groups(components)
    stack = [
        tries.children[
            branches[np.argsort(tries.first[branches] - tries.last[branches])]
        ].T
    ]
    while stack:
        pairs = stack.pop()
        if pairs.shape[1] > PAIRS_PER_BATCH:
            stack += np.array_split(pairs, 2, axis=1)
            continue
        upper, lower = np.where(
            tries.open_bits[pairs[0]] >= tries.open_bits[pairs[1]], pairs, pairs[::-1]
        )
        open_bits = tries.open_bits[upper]
        mismatches = np.bitwise_count(
            (paths[tries.first[upper]] ^ paths[tries.first[lower]]) >> open_bits
        )
        is_candidate = (mismatches <= budget[open_bits]) & (
            node_components[upper] != node_components[lower]
        )
        if (is_match := is_candidate & (open_bits == 0)).any():
            components = union_edges(components, upper[is_match], lower[is_match])
            node_components = tries.sole_groups(components)
        if (to_expand := is_candidate & ~is_match).any():
            stack.append(
                np.stack(
                    [
                        tries.children[upper[to_expand]].ravel(),
                        np.repeat(lower[to_expand], 2),
                    ]
                )
            )
    return components
