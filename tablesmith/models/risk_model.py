"""An end-to-end scoring pipeline: the feature recipe, the encoder, and the trees trained on their output."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tablesmith.execution import materialize
from tablesmith.functions import sql
from tablesmith.functions.values import logistic
from tablesmith.models.binned_rows import LOGISTIC
from tablesmith.models.boosting import IS_VALIDATION, keep_best_trees, train_validated
from tablesmith.models.recipe import FeatureRecipe
from tablesmith.models.settings import Boosting
from tablesmith.models.trees import TABLE_SCHEMA, TreeEnsemble
from tablesmith.operators.encoding import Scale, TableEncoder
from tablesmith.operators.tables import require_columns, union_with_tag
from tablesmith.operators.vocabulary import Vocabularies
from tablesmith.roles import Roles
from tablesmith.sources.fitted_state import encoder_to_tables, read_encoder_tables
from tablesmith.sources.outputs import OutputFolder, find_paths

MODEL = "model"

# A deployed model is delivered as these two tables.
DEPLOYED_ENCODERS = "saved_encoders.parquet"
DEPLOYED_TREES = "saved_trees.parquet"
_DEPLOYED_ENCODERS_SCHEMA = (
    "feature string, centre double, spread double, vocabulary array<string>"
)


def _read_deployed_encoder(spark: SparkSession, path: str) -> TableEncoder:
    """Load an encoder stored as one row per feature. An empty vocabulary means continuous, otherwise binary."""
    rows = sorted(spark.read.schema(_DEPLOYED_ENCODERS_SCHEMA).parquet(path).collect())
    scales = {
        row.feature: Scale(row.centre, row.spread) for row in rows if not row.vocabulary
    }
    codes = {
        row.feature: {
            token: row.vocabulary.index(token)
            for token in row.vocabulary
            if token is not None
        }
        for row in rows
        if row.vocabulary
    }
    roles = Roles(continuous=tuple(scales), binary=tuple(codes))
    return TableEncoder(roles, scales, Vocabularies.from_codes(spark, codes))


def encode_for_training(
    df: DataFrame, encoder: TableEncoder, recipe: FeatureRecipe, key: str, label: str
) -> DataFrame:
    """Encode the raw rows the encoder was fitted on, plus any validation rows, keeping the key and label."""
    passthrough_columns = [
        column for column in (key, label, IS_VALIDATION) if column in df.columns
    ]
    target = (
        f"if({IS_VALIDATION}, null, {sql.quote(label)})"
        if IS_VALIDATION in passthrough_columns
        else sql.quote(label)
    )
    features_df = sql.select(
        recipe.apply(df), {}, [*passthrough_columns, *encoder.roles.features]
    )
    encoded_df = encoder.transform_fitted(features_df, target, key)
    return materialize(encoded_df) if encoder.unordered else encoded_df


@dataclass(frozen=True)
class RiskModel:
    """A model that scores raw rows with typed or string columns, using the same plan for batch and streaming.

    Scoring only shuffles when a vocabulary is too large to broadcast.
    """

    encoder: TableEncoder
    trees: TreeEnsemble
    recipe: FeatureRecipe = FeatureRecipe()

    @classmethod
    def train(
        cls,
        train_df: DataFrame,
        features: Roles,
        *,
        key: str,
        label: str,
        validation: DataFrame | None = None,
        settings: Boosting = Boosting(),
        recipe: FeatureRecipe = FeatureRecipe(),
        loss: str = LOGISTIC,
    ) -> RiskModel:
        """Fit the encoder and the trees on the raw rows of ``train_df``.

        ``validation`` is only used for early stopping and to truncate the ensemble at the best iteration: highest
        AUC, or lowest loss for a regressor. With squared loss, ``margin`` is the predicted label.
        """
        encoder = TableEncoder.fit(
            recipe.apply(train_df), features, recipe.unordered, label
        ).steadied()
        df = (
            train_df
            if validation is None
            else union_with_tag({False: train_df, True: validation}, IS_VALIDATION)
        )
        encoded_df = encode_for_training(df, encoder, recipe, key, label)
        result = train_validated(
            encoded_df, features.features, [settings], key=key, label=label, loss=loss
        )
        if validation is None or loss != LOGISTIC:
            return cls(encoder, result.validated_trees(0), recipe)
        return cls(
            encoder,
            keep_best_trees(result.trees(0), encoded_df.filter(IS_VALIDATION), label),
            recipe,
        )

    def retrained(
        self, df: DataFrame, *, key: str, label: str, settings: Boosting
    ) -> RiskModel:
        """Return a model retrained on the raw rows of ``df``, with the same encoder and number of trees."""
        encoded_df = encode_for_training(df, self.encoder, self.recipe, key, label)
        settings = replace(settings, rounds=len(self.trees.trees))
        return replace(
            self,
            trees=train_validated(
                encoded_df, self.features, [settings], key=key, label=label
            ).trees(0),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RiskModel:
        """Load the latest version written by :meth:`save`, falling back to the deployed tables under ``path``."""
        folder = OutputFolder(spark, path)
        recipe = FeatureRecipe()
        if versions := folder.versions(MODEL):
            encoder = read_encoder_tables(spark, versions[-1])
            trees_path = f"{versions[-1]}/trees"
            if recipe_paths := find_paths(spark, f"{versions[-1]}/recipe"):
                recipe = FeatureRecipe.from_table(spark.read.parquet(*recipe_paths))
        else:
            missing = [
                name
                for name in (DEPLOYED_ENCODERS, DEPLOYED_TREES)
                if not find_paths(spark, folder.path(name))
            ]
            if missing:
                raise FileNotFoundError(
                    f"{path} holds no complete saved model and lacks {' and '.join(missing)}"
                )
            encoder = _read_deployed_encoder(spark, folder.path(DEPLOYED_ENCODERS))
            trees_path = folder.path(DEPLOYED_TREES)
        trees_df = spark.read.schema(TABLE_SCHEMA).parquet(trees_path)
        return cls(
            encoder, TreeEnsemble.from_table(trees_df, encoder.roles.features), recipe
        )

    def save(self, folder: OutputFolder) -> None:
        """Save the feature order, encoder state, recipe and trees as one version so they stay consistent."""
        tables = encoder_to_tables(folder.spark, self.encoder) | {
            "trees": self.trees.to_table(folder.spark)
        }
        if self.recipe != FeatureRecipe():
            tables["recipe"] = self.recipe.to_table(folder.spark)
        folder.write_bundle(MODEL, tables)

    @property
    def features(self) -> tuple[str, ...]:
        return self.trees.features

    @property
    def input_roles(self) -> Roles:
        return self.recipe.inputs(self.encoder.roles)

    @property
    def inputs(self) -> tuple[str, ...]:
        """The raw columns required for scoring."""
        return self.input_roles.features

    def encode(self, df: DataFrame) -> DataFrame:
        """Derive and encode the features, passing all other columns through."""
        require_columns(df, self.inputs, "model features")
        return self.encoder.transform(self.recipe.apply(df), mark_gaps=False)

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``margin`` and ``probability`` to encoded rows."""
        return self.trees.with_margin(encoded_df).withColumn(
            "probability", expr(logistic("margin"))
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Score raw rows by applying :meth:`encode`, then :meth:`predict`."""
        return self.predict(self.encode(df))
