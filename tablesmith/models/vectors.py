"""MLlib adapters: feature vectors and deterministically partitioned training sets."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tablesmith.execution import materialize
from tablesmith.functions import sql

# Tree learners run a Spark job for every level of every tree, so scheduling overhead would dominate with
# tiny partitions. The upper bound limits a cached partition to a few hundred megabytes.
MIN_CELLS_PER_PARTITION = 150_000
MAX_CELLS_PER_PARTITION = 20_000_000


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble numeric columns into a vector in the given order. They must have no missing values."""
    return array_to_vector(expr(sql.double_array(features)))


def positive_probability(
    model: ProbabilisticClassificationModel, df: DataFrame, output_column: str
) -> DataFrame:
    """Add a fitted classifier's positive-class probability to a DataFrame with a ``features`` column."""
    scored_df = model.transform(
        df, {model.probabilityCol: "_probabilities", model.predictionCol: ""}
    )
    return scored_df.select(
        *df.columns, vector_to_array("_probabilities")[1].alias(output_column)
    )


def _partition_count(n_cells: int) -> int:
    """Scale the partition count with the square root of ``n_cells``, then linearly at the maximum partition size."""
    return max(
        math.isqrt(n_cells // MIN_CELLS_PER_PARTITION),
        math.ceil(n_cells / MAX_CELLS_PER_PARTITION),
    )


def training_set(
    df: DataFrame,
    features: Sequence[str],
    *,
    key: str,
    label: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the ``features``, ``label`` and ``keep`` columns, checkpointed for iterative training.

    MLlib samples per partition, so partitioning and sort order are derived only from the data size and keys.
    This makes the fit independent of the input's storage layout and the cluster size.
    """
    extra_exprs = {column: sql.quote(column) for column in keep}
    if label:
        extra_exprs["label"] = f"double({sql.quote(label)})"
    n_cells = df.count() * len(features)
    if not n_cells:
        raise ValueError("There are no rows or no features to learn from.")
    keyed_df = sql.select(
        df,
        {"_key": sql.quote(key), "_values": sql.double_array(features), **extra_exprs},
    )
    partitioned_df = keyed_df.repartition(
        _partition_count(n_cells), "_key"
    ).sortWithinPartitions("_key")
    return materialize(
        partitioned_df.select(
            array_to_vector("_values").alias("features"), *extra_exprs
        )
    )
