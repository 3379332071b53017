"""Pairwise feature interaction strength in a tree ensemble, measured by the H statistic (Friedman and Popescu, 2008).

A row's partial dependence on a feature set is the mean margin over all rows with those features set to this
row's values. A naive implementation needs a self-join, but each leaf's contribution factors into the leaf value,
an indicator that this row satisfies the leaf's conditions on the set, and the fraction of rows that satisfy its
other conditions. One pass computes those fractions and a second aggregates the exact statistic over all rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc

from tablesmith.execution import materialize, repartition_for_compute, create_local_df
from tablesmith.functions import sql
from tablesmith.models.shapley import all_patterns, pattern_numbers
from tablesmith.models.trees import Leaf, TreeEnsemble
from tablesmith.operators.batches import as_matrix, sum_over_batches
from tablesmith.operators.ranking import report_rank

# Mean squares below this threshold are treated as floating-point noise.
NEGLIGIBLE_VARIANCE = 1e-18


def _centred_dependence(
    leaf: Leaf, fractions: np.ndarray, feature_sets: Sequence[tuple[int, ...]]
) -> np.ndarray:
    """Compute the leaf's centred partial dependence by pattern and feature set, given each pattern's row fraction."""
    patterns = all_patterns(len(leaf.features))
    contributions = []
    for feature_set in feature_sets:
        is_fixed = np.isin(leaf.features, feature_set)
        matches_fixed = patterns[is_fixed].all(axis=0)
        matches_rest = patterns[~is_fixed].all(axis=0)
        contributions.append(
            leaf.value
            * (fractions @ matches_rest)
            * (fractions @ ~matches_fixed - ~matches_fixed)
        )
    return np.column_stack(contributions)


def pair_interactions(
    encoded_df: DataFrame, trees: TreeEnsemble, features: Sequence[str] = ()
) -> DataFrame:
    """Compute the non-additive fraction of each feature pair's joint effect, using all features by default."""
    names = sorted(features or trees.features)
    pairs = list(combinations(range(len(names)), 2))
    positions = [trees.features.index(name) for name in names]
    feature_sets = [(position,) for position in positions] + [
        (positions[a], positions[b]) for a, b in pairs
    ]
    leaves = trees.leaves
    n_features = len(trees.features)
    end_offsets = np.cumsum([1 << len(leaf.features) for leaf in leaves])

    grouped = trees.fold_alike(encoded_df, [count("*").cast("double").alias("n_rows")])
    values_df = materialize(
        repartition_for_compute(
            grouped.selectExpr(
                f"{sql.double_array(trees.features)} AS values", "n_rows"
            )
        )
    )

    def iter_leaf_patterns(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        columns = np.ascontiguousarray(as_matrix(batch["values"], n_features).T)
        return (pattern_numbers(leaf.admits(columns)) for leaf in leaves)

    def count_patterns(batch: pa.RecordBatch) -> np.ndarray:
        weights = batch["n_rows"].to_numpy()
        leaf_patterns = zip(leaves, iter_leaf_patterns(batch))
        return np.concatenate(
            [
                np.bincount(ids, weights, 1 << len(leaf.features))
                for leaf, ids in leaf_patterns
            ]
        )

    counts = np.split(
        sum_over_batches(values_df, count_patterns, (end_offsets[-1],)),
        end_offsets[:-1],
    )
    n_rows = max(counts[0].sum(), 1)
    tables = [
        _centred_dependence(leaf, leaf_counts / n_rows, feature_sets)
        for leaf, leaf_counts in zip(leaves, counts)
    ]
    a_indices, b_indices = np.array(pairs).T

    def sum_squares(batch: pa.RecordBatch) -> np.ndarray:
        dependence = sum(
            table.take(ids, axis=0)
            for table, ids in zip(tables, iter_leaf_patterns(batch))
        )
        joint = dependence[:, len(names) :]
        non_additive = joint - dependence[:, a_indices] - dependence[:, b_indices]
        return batch["n_rows"].to_numpy() @ np.square([non_additive, joint])

    non_additive, joint = (
        sum_over_batches(values_df, sum_squares, (2, len(pairs))) / n_rows
    )
    strengths = [
        (
            names[a],
            names[b],
            (
                0.0
                if min(residual_var, joint_var) < NEGLIGIBLE_VARIANCE
                else residual_var / joint_var
            ),
        )
        for (a, b), residual_var, joint_var in zip(pairs, non_additive, joint)
    ]
    report = create_local_df(
        encoded_df.sparkSession,
        strengths,
        "feature_a string, feature_b string, strength double",
    )
    return report.withColumn(
        "place", report_rank(desc("strength"), "feature_a", "feature_b")
    )
