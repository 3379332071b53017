"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tablesmith.execution import materialize
from tablesmith.llm.rows import salted_join

# Approximate number of edges that a task buffers in memory.
LINKS_AT_ONCE = 2_000_000


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges to a union-find forest, where ``roots`` maps each index to the smallest index in its component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _to_star_edges(parts: list[np.ndarray]) -> np.ndarray:
    """Return one edge from each non-root node to the smallest node reachable through the given edges."""
    nodes, endpoints = np.unique(np.concatenate(parts, axis=1), return_inverse=True)
    parents = nodes[union_edges(np.arange(len(nodes)), *endpoints.reshape(2, -1))]
    return np.stack([nodes, parents])[:, nodes != parents]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges into star edges, one chunk at a time. The input must be sorted by node.

    The last node's edge is carried over to the next chunk so that all parents of a node are merged.
    """
    parts = [np.empty((2, 0), np.int64)]
    n_buffered = 0
    for batch in batches:
        parts.append(np.stack([column.to_numpy() for column in batch.columns]))
        if (n_buffered := n_buffered + len(batch)) >= LINKS_AT_ONCE:
            star_edges = _to_star_edges(parts)
            is_last_node = star_edges[0] == batch["node"][-1].as_py()
            yield pa.record_batch(
                list(star_edges[:, ~is_last_node]), ["node", "parent"]
            )
            parts = [star_edges[:, is_last_node]]
            n_buffered = 0
    yield pa.record_batch(list(_to_star_edges(parts)), ["node", "parent"])


def connected_components(links: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its ``component``, identified by the component's smallest node.

    ``links`` is an edge list with long columns ``node`` and ``parent``; any number of edges may share a parent. Each
    iteration contracts bounded chunks of edges, then halves long chains by pointing every node at its grandparent
    (pointer jumping), until every component is a star. Each iteration is checkpointed.
    """
    while True:
        by_node = (
            links.select("node", "parent")
            .repartition("node")
            .sortWithinPartitions("node")
        )
        links = materialize(
            by_node.mapInArrow(_contract_edges, "node long, parent long")
        )
        candidates = links.union(links.select("parent", "parent")).groupBy("node")
        labels = materialize(
            candidates.agg(
                F.min("parent").alias("component"), F.max("parent").alias("rival")
            )
        )
        if labels.filter("component != rival").count() == 0:
            return labels.drop("rival")
        grandparents = labels.filter("component < node").select(
            col("node").alias("parent"), "component"
        )
        with_grandparents = salted_join(links, grandparents, "parent", spread_by="node")
        links = with_grandparents.select(
            "node", coalesce("component", "parent").alias("parent")
        )
