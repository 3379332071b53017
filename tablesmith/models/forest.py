"""A random forest that combines a few columns into a single probability feature."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame

from tablesmith.models.vectors import feature_vector, positive_probability, training_set


def forest_score(
    train_df: DataFrame,
    df: DataFrame,
    columns: Sequence[str],
    *,
    key: str,
    label: str,
    n_trees: int = 100,
    max_depth: int = 6,
    min_leaf_rows: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Fit a forest on columns with no missing values and add the probability of label 1 to ``df`` as ``score``."""
    forest = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf_rows,
        seed=seed,
    )
    vectors = training_set(train_df, columns, key=key, label=label)
    # Declaring both classes keeps the probability of 1 defined even if no training row has that label.
    model = forest.fit(
        vectors.withMetadata("label", {"ml_attr": {"type": "nominal", "num_vals": 2}})
    )
    return positive_probability(
        model, df.withColumn("features", feature_vector(columns)), "score"
    ).drop("features")
