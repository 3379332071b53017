"""A common representation of boosted tree ensembles, so all models share one scorer and one explainer."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrow_udf,
    count_if,
    element_at,
    explode_outer,
    expr,
    lit,
)

from tablesmith.execution import repartition_for_compute, create_local_df
from tablesmith.functions import sql
from tablesmith.operators.batches import as_matrix, rows_as_lists

TABLE_SCHEMA = (
    "tree_no long, nodes array<struct<feature: string, threshold: double, left_child: int, right_child: int,"
    " leaf_value: double, cover: long, categories: array<double>>>"
)

# Bounds the expression depth when summing trees, regardless of ensemble size.
TREES_PER_PROJECTION = 100

# Models up to this size are compiled to SQL. Larger ones would take longer to plan than to run, so their nodes
# are sent to the tasks as arrays. Both paths sum the same leaf values in the same order.
MAX_COMPILED_NODES = 4000

# If the thresholds divide the feature space into more cells than this, rows rarely share a cell.
MAX_FOLDED_CELLS = 1 << 32


class Node(NamedTuple):
    """A tree node. Rows go left if the feature is at most ``threshold`` or, for categorical splits, in ``categories``.

    ``cover`` is the number of training rows at the node. Only imported models have categorical splits.
    """

    feature: str | None
    threshold: float | None
    left_child: int | None
    right_child: int | None
    leaf_value: float | None
    cover: int
    categories: list[float] | None = None

    @property
    def edges(self) -> list[float]:
        """The boundaries of the intervals within which this split's decision is constant."""
        if self.categories is None:
            return [self.threshold]
        return [edge for code in self.categories for edge in (code - 0.5, code)]


class Leaf(NamedTuple):
    """A leaf with the bounds ``(lower, upper]`` of each feature on its decision path.

    ``shares`` holds, per feature, the fraction of training rows that its splits send down this path. ``choices``
    holds the categorical conditions as (index in ``features``, category codes, whether the value must be in them).
    """

    value: float
    features: np.ndarray
    lower: np.ndarray
    upper: np.ndarray
    shares: np.ndarray
    choices: tuple[tuple[int, list[float], bool], ...]

    def admits(self, columns: np.ndarray) -> np.ndarray:
        """Return a mask of the values that satisfy this leaf's path conditions, given a features-by-rows matrix."""
        values = columns[self.features]
        mask = ~(values <= self.lower[:, None]) & (values <= self.upper[:, None])
        for index, codes, must_match in self.choices:
            mask[index] &= np.isin(values[index], codes) == must_match
        return mask


def _iter_leaves(
    nodes: Sequence[Node], feature_indices: dict[str, int]
) -> Iterator[Leaf]:
    stack = [(nodes[0], {}, ())]
    while stack:
        node, bounds, conditions = stack.pop()
        if node.feature is None:
            lower, upper, cover_fractions = (
                np.array(list(bounds.values())).reshape(-1, 3).T
            )
            yield Leaf(
                node.leaf_value,
                np.array(list(bounds), dtype=int),
                lower,
                upper,
                cover_fractions,
                conditions,
            )
            continue
        feature = feature_indices[node.feature]
        left = nodes[node.left_child]
        right = nodes[node.right_child]
        # NaN means "no lower bound", because x <= NaN is false for every x, including -inf.
        lower, upper, cover_fraction = bounds.get(feature, (math.nan, math.inf, 1.0))
        if node.categories is None:
            children = [
                (left, lower, min(upper, node.threshold)),
                (right, np.fmax(lower, node.threshold), upper),
            ]
        else:
            category_split = [*bounds, feature].index(feature), node.categories
            children = [
                (left, lower, upper, (*category_split, True)),
                (right, lower, upper, (*category_split, False)),
            ]
        for child, child_lower, child_upper, *condition in children:
            child_bounds = bounds | {
                feature: (
                    child_lower,
                    child_upper,
                    cover_fraction * child.cover / node.cover,
                )
            }
            stack.append((child, child_bounds, (*conditions, *condition)))


def _tree_to_sql(nodes: Sequence[Node], position: int = 0) -> str:
    node = nodes[position]
    if node.feature is None:
        return sql.literal(node.leaf_value)
    if node.categories is None:
        predicate = f"<= {sql.literal(node.threshold)}"
    else:
        predicate = f"IN ({', '.join(str(int(code)) for code in node.categories)})"
    left = _tree_to_sql(nodes, node.left_child)
    right = _tree_to_sql(nodes, node.right_child)
    return f"if({sql.quote(node.feature)} {predicate}, {left}, {right})"


class _FlatTree:
    """An array-backed tree for vectorized, level-by-level traversal. Each leaf is its own child."""

    def __init__(self, nodes: Sequence[Node], feature_indices: dict[str, int]) -> None:
        children = [
            (i, i) if node.feature is None else (node.right_child, node.left_child)
            for i, node in enumerate(nodes)
        ]
        self._feature = np.array(
            [feature_indices.get(node.feature, 0) for node in nodes], np.intp
        )
        self._threshold = np.array([node.threshold for node in nodes], float)
        self._children = np.array(children, np.intp).ravel()
        self._value = np.array([node.leaf_value for node in nodes], float)
        self._left_codes = [
            code * len(nodes) + i
            for i, node in enumerate(nodes)
            for code in node.categories or ()
        ]
        self.depth, frontier = 0, {0}
        while frontier := {
            child for i in frontier for child in children[i] if child != i
        }:
            self.depth += 1

    def leaf_values(self, rows: np.ndarray) -> np.ndarray:
        node_ids = np.zeros(len(rows), np.intp)
        flat_values = rows.ravel()
        offsets = np.arange(len(rows)) * rows.shape[1]
        for _ in range(self.depth):
            values = flat_values.take(offsets + self._feature.take(node_ids))
            thresholds = self._threshold.take(node_ids)
            goes_left = values <= thresholds
            if self._left_codes:
                goes_left |= np.isnan(thresholds) & np.isin(
                    values * len(self._value) + node_ids, self._left_codes
                )
            node_ids = self._children.take(2 * node_ids + goes_left)
        return self._value.take(node_ids)


@dataclass(frozen=True)
class TreeEnsemble:
    """Trees keyed by tree number in boosting order, each a list of nodes with the root first.

    A row's *margin* (log-odds) is the sum of its leaf values across all trees.
    """

    features: tuple[str, ...]
    trees: dict[int, list[Node]]

    @classmethod
    def from_table(cls, table: DataFrame, features: Sequence[str]) -> TreeEnsemble:
        """Load an ensemble from a ``TABLE_SCHEMA`` table. The collected size depends on hyperparameters, not data."""
        trees = {
            row["tree_no"]: [Node(**node.asDict()) for node in row["nodes"]]
            for row in sorted(table.collect(), key=lambda row: row["tree_no"])
        }
        if not trees:
            raise ValueError("The model has no trees.")
        unknown = {node.feature for nodes in trees.values() for node in nodes} - {
            None,
            *features,
        }
        if unknown:
            raise ValueError(
                f"The trees split on features without fitted state: {', '.join(sorted(unknown))}"
            )
        return cls(tuple(features), trees)

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (tree_no, [node._asdict() for node in nodes])
            for tree_no, nodes in self.trees.items()
        ]
        return create_local_df(spark, rows, TABLE_SCHEMA)

    def through(self, last_tree_no: int) -> TreeEnsemble:
        """Return the ensemble truncated after tree ``last_tree_no``."""
        return replace(
            self,
            trees={
                tree_no: nodes
                for tree_no, nodes in self.trees.items()
                if tree_no <= last_tree_no
            },
        )

    def without_unused_features(self) -> TreeEnsemble:
        """Return a copy with only the features used in splits, or just the first feature if none are used."""
        used_features = tuple(
            feature for feature, thresholds in self.thresholds.items() if thresholds
        )
        return replace(self, features=used_features or self.features[:1])

    @cached_property
    def leaves(self) -> list[Leaf]:
        return [
            leaf
            for nodes in self.trees.values()
            for leaf in _iter_leaves(nodes, self._positions)
        ]

    @cached_property
    def _positions(self) -> dict[str, int]:
        return {feature: position for position, feature in enumerate(self.features)}

    @property
    def _is_compiled(self) -> bool:
        return sum(map(len, self.trees.values())) <= MAX_COMPILED_NODES

    @property
    def base_value(self) -> float:
        """The mean margin of the training rows."""
        return math.fsum(leaf.value * leaf.shares.prod() for leaf in self.leaves)

    @cached_property
    def thresholds(self) -> dict[str, list[float]]:
        """The sorted split thresholds per feature; empty for unused features."""
        edges = {name: set() for name in self.features}
        for split in (
            node
            for nodes in self.trees.values()
            for node in nodes
            if node.feature is not None
        ):
            edges[split.feature].update(split.edges)
        return {name: sorted(feature_edges) for name, feature_edges in edges.items()}

    def running_margins(self) -> Column:
        """Return an array column of each encoded row's cumulative margin after each tree."""
        if not self._is_compiled:
            return self.walked_margins(running=True)
        leaf_values = expr(sql.array(map(_tree_to_sql, self.trees.values())))
        margins = aggregate(
            leaf_values,
            lit([0.0]),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )
        return F.slice(margins, 2, len(self.trees))

    def walked_margins(self, running: bool = False) -> Column:
        """Compute margins (cumulative if ``running``) in an Arrow UDF, so plan size is independent of model size."""
        trees = [_FlatTree(nodes, self._positions) for nodes in self.trees.values()]
        n_features = len(self.features)

        @arrow_udf("array<double>" if running else "double")
        def compute_margins(rows: pa.Array) -> pa.Array:
            matrix = as_matrix(rows, n_features)
            leaf_values = (tree.leaf_values(matrix) for tree in trees)
            return (
                rows_as_lists(np.cumsum(list(leaf_values), axis=0).T)
                if running
                else pa.array(sum(leaf_values))
            )

        return compute_margins(expr(sql.double_array(self.features)))

    def with_margin(self, encoded_df: DataFrame) -> DataFrame:
        """Add the ``margin`` of each encoded row, summed in boosting order.

        Whole-stage codegen would put all trees into one method, too large for the JVM to compile.
        The ``transform`` excludes the projection from it, so each tree gets its own small method, which
        runs about eight times faster. The ``explode`` stops predicate pushdown from duplicating the trees.
        """
        if not self._is_compiled:
            return encoded_df.withColumn(
                "margin", explode_outer(array(self.walked_margins()))
            )
        df = encoded_df.withColumn("margin", lit(0.0))
        for trees in batched(self.trees.values(), TREES_PER_PROJECTION):
            margin_expr = " + ".join(
                [
                    "transform(array(margin), so_far -> so_far)[0]",
                    *map(_tree_to_sql, trees),
                ]
            )
            df = df.withColumn("margin", expr(margin_expr)).withColumn(
                "margin", explode_outer(array("margin"))
            )
        return df

    def fold_alike(
        self,
        encoded_df: DataFrame,
        aggregates: Sequence[Column],
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Aggregate rows with identical split decisions, so expensive work runs once per group.

        Each feature is rounded up to the next threshold, which preserves every decision. The number of
        groups is bounded by the model, regardless of table size.
        """
        bucket_exprs = {}
        for feature, thresholds in self.thresholds.items():
            edges = map(sql.literal, [*thresholds, math.inf])
            when_clauses = " ".join(
                f"WHEN {sql.quote(feature)} <= {edge} THEN {edge}" for edge in edges
            )
            bucket_exprs[feature] = f"CASE {when_clauses} END"
        return (
            sql.assign(encoded_df, bucket_exprs)
            .groupBy(*by, *self.features)
            .agg(*aggregates)
        )

    def count_alike(
        self,
        encoded_df: DataFrame,
        conditions: Mapping[str, str],
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Return features with a count of matching rows per named condition, as input to expensive computations.

        Rows are only aggregated when that can save work. If the feature space has more than ``MAX_FOLDED_CELLS``
        cells, each row is returned with counts of 0 or 1, without a shuffle.
        """
        if (
            math.prod(len(thresholds) + 1 for thresholds in self.thresholds.values())
            > MAX_FOLDED_CELLS
        ):
            indicators = {
                name: f"bigint(({condition}) IS TRUE)"
                for name, condition in conditions.items()
            }
            return sql.select(encoded_df, indicators, [*by, *self.features])
        counts = [
            count_if(expr(condition)).alias(name)
            for name, condition in conditions.items()
        ]
        return repartition_for_compute(self.fold_alike(encoded_df, counts, by))
