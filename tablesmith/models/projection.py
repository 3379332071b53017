"""Principal component analysis (PCA) and k-means clustering in the component space."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession

from tablesmith.execution import create_local_df
from tablesmith.functions import sql
from tablesmith.functions.values import is_finite
from tablesmith.models.vectors import training_set
from tablesmith.operators.batches import as_matrix, sum_over_batches
from tablesmith.operators.moments import column_means


@dataclass(frozen=True)
class PrincipalComponents:
    """The means and principal components of unscaled columns. Missing values are imputed with the mean.

    MLlib's PCA does not impute missing values or centre the data it projects, and its component signs are arbitrary.
    Here each component's sign is chosen so that its largest-magnitude loading is positive.
    """

    columns: tuple[str, ...]
    means: np.ndarray
    directions: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], n_components: int
    ) -> PrincipalComponents:
        """Aggregate the scatter matrix over all rows in Spark, then decompose only that small matrix on the driver."""
        means = np.array(list(column_means(df, columns).values()))

        def compute_scatter(batch: pa.RecordBatch) -> np.ndarray:
            values = as_matrix(batch["values"], len(means))
            centred = np.where(np.isfinite(values), values - means, 0)
            return centred.T @ centred

        values_df = df.selectExpr(f"{sql.double_array(columns)} AS values")
        _, eigenvectors = np.linalg.eigh(
            sum_over_batches(values_df, compute_scatter, (len(columns), len(columns)))
        )
        components = eigenvectors.T[::-1][:n_components]
        largest_loadings = np.take_along_axis(
            components, np.abs(components).argmax(axis=1)[:, None], axis=1
        )
        return cls(tuple(columns), means, components * np.sign(largest_loadings))

    @classmethod
    def from_table(cls, table: DataFrame) -> PrincipalComponents:
        """Load the model from a table produced by :meth:`to_table`."""
        rows = sorted(
            table.select("position", "column_name", "mean", "loadings").collect()
        )
        _, columns, means, loadings = zip(*rows)
        return cls(columns, np.array(means), np.array(loadings).T)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per input column, with its mean and its loading on each component."""
        rows = zip(
            range(len(self.columns)),
            self.columns,
            self.means.tolist(),
            self.directions.T.tolist(),
        )
        return create_local_df(
            spark,
            rows,
            "position int, column_name string, mean double, loadings array<double>",
        )

    @property
    def names(self) -> list[str]:
        return [f"pc{i + 1}" for i in range(len(self.directions))]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the component scores as columns ``pc1``, ``pc2`` and so on."""
        values = zip(map(sql.quote, self.columns), self.means)
        centred = [
            f"if({is_finite(value)}, {value} - {sql.literal(mean)}, 0D)"
            for value, mean in values
        ]
        scores = {
            name: sql.total(
                [
                    f"{value} * {sql.literal(loading)}"
                    for value, loading in zip(centred, component)
                ]
            )
            for name, component in zip(self.names, self.directions)
        }
        return sql.assign(df, scores)


@dataclass(frozen=True)
class Clusters:
    """K-means centroids for columns with no missing values, numbered in ascending order of their first coordinate."""

    columns: tuple[str, ...]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, df: DataFrame, key: str, columns: Sequence[str], k: int, seed: int = 0
    ) -> Clusters:
        model = KMeans(k=k, seed=seed, maxIter=100).fit(
            training_set(df, columns, key=key)
        )
        return cls(
            tuple(columns), sorted(centre.tolist() for centre in model.clusterCenters())
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> Clusters:
        """Load the model from a table produced by :meth:`to_table`."""
        return cls(tuple(table.columns), sorted(map(list, table.collect())))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per centroid."""
        return create_local_df(
            spark,
            self.centres,
            ", ".join(f"{sql.quote(column)} double" for column in self.columns),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``cluster_id``, the index of the nearest centroid."""
        distances = (
            " + ".join(
                f"pow({sql.quote(column)} - {sql.literal(coord)}, 2)"
                for column, coord in zip(self.columns, centre)
            )
            for centre in self.centres
        )
        candidates = sql.array(
            f"named_struct('distance', {distance}, 'id', {i})"
            for i, distance in enumerate(distances)
        )
        return sql.assign(df, {"cluster_id": f"array_min({candidates}).id"})
