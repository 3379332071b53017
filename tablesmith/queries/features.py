"""Feature engineering queries: derived columns, nearest-neighbour features and auxiliary model outputs."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.execution import materialize, new_scratch_dir, spread
from tablesmith.functions import sql
from tablesmith.functions.features import has_missing_pattern
from tablesmith.models.forest import forest_score
from tablesmith.models.projection import Clusters
from tablesmith.operators import metrics, neighbours
from tablesmith.operators.imputing import fill_missing
from tablesmith.operators.spearman import spearman
from tablesmith.plans import features
from tablesmith.plans.explore import project_stays
from tablesmith.queries.data_folder import (
    encounters,
    pack,
    path,
    stay_paths,
    unlabeled_encounters,
)
from tablesmith.stays import (
    CATEGORICAL_COLUMNS,
    BINARY_COLUMNS,
    ID_COLUMNS,
    KEY,
    LABELLED_SOURCE,
    TARGET,
    PRIOR_RISK,
    SENTINEL,
    labelled,
    union_sources,
)

LAB_PAIR = ("d1_glucose_min", "d1_platelets_min")
NEIGHBOUR_PAIRS = (
    LAB_PAIR,
    ("d1_bun_max", "d1_platelets_min"),
    ("pre_icu_los_days", PRIOR_RISK),
)
NEIGHBOUR_CANDIDATES = (
    "pre_icu_los_days",
    "d1_glucose_min",
    "d1_platelets_min",
    "d1_wbc_min",
    "d1_heartrate_max",
)

_CROSS_GROUPS = {
    "paired_categories": features.CATEGORY_PAIRS,
    "threed_categories": features.CATEGORY_TRIPLES,
    "paired_flags": features.FLAG_PAIRS,
}


def _with_sentinels(stays: DataFrame, columns: Iterable[str]) -> DataFrame:
    fill_values = dict.fromkeys(columns, SENTINEL)
    return fill_missing(stays.select(KEY, TARGET, *fill_values), fill_values)


def engineered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stay's body-mass index, weight class, validity flags and category roll-ups."""
    return features.engineer_features(encounters(spark, data_dir)).select(
        KEY, "height", "bmi", "weightclass", *features.INDICATORS
    )


def feature_recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full engineered and encoded feature table for labelled and unlabeled stays."""
    features_df = features.build_features(
        spark,
        *stay_paths(data_dir),
        new_scratch_dir(spark, "features"),
        compression="gzip",
    )
    derived_columns = ("weightclass", *features.INDICATORS)
    return pack(
        features_df,
        "source",
        *ID_COLUMNS,
        TARGET,
        "measures",
        "categories",
        "flags",
        *derived_columns,
        "measures_na",
    )


def null_pattern_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stays where both heart rate and temperature are missing, and those where only heart rate is missing."""
    patterns = {
        "both_missing": has_missing_pattern(
            missing=["d1_heartrate_min", "d1_temp_max"]
        ),
        "only_heartrate_missing": has_missing_pattern(
            missing=["d1_heartrate_min"], present=["d1_temp_max"]
        ),
    }
    return sql.select(encounters(spark, data_dir), patterns, keep=[KEY])


def cross_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build two- and three-way crosses of the categorical features and two-way crosses of the binary features."""
    stays = spread(
        encounters(spark, data_dir).select(KEY, *CATEGORICAL_COLUMNS, *BINARY_COLUMNS)
    )
    return sql.select(
        stays,
        {name: sql.array(group.values()) for name, group in _CROSS_GROUPS.items()},
        keep=[KEY],
    )


def cross_feature_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the unlabeled stays' categorical feature crosses with vocabularies fitted on the labelled table."""
    encoded = features.code_crosses(
        spark, *stay_paths(data_dir), new_scratch_dir(spark, "cross-codes")
    )
    return pack(encoded, KEY, "paired_categories", "threed_categories", **_CROSS_GROUPS)


def large_vocabulary_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode BMI and both diagnoses for all stays with vocabularies fitted on the labelled table."""
    return features.code_numbers(
        spark, *stay_paths(data_dir), new_scratch_dir(spark, "number-codes")
    )


def ordered_target_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode the 26 nominal columns by mean outcome and mean prior risk, excluding each stay's own values."""
    return features.code_by_targets(
        spark, *stay_paths(data_dir), new_scratch_dir(spark, "target-statistics")
    )


def forest_pair_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each stay's probability of death with a random forest using only minimum glucose and platelets."""
    stays = _with_sentinels(encounters(spark, data_dir), LAB_PAIR)
    all_stays = union_sources(
        spread(stays), _with_sentinels(unlabeled_encounters(spark, data_dir), LAB_PAIR)
    )
    return forest_score(
        labelled(stays), all_stays, LAB_PAIR, key=KEY, label=TARGET
    ).select("source", KEY, "score")


def knn_pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stay's k-NN vote from its five nearest labelled neighbours for three feature pairs."""
    columns = [column for pair in NEIGHBOUR_PAIRS for column in pair]
    stays = _with_sentinels(encounters(spark, data_dir), columns)
    return neighbours.neighbour_features(
        labelled(stays),
        union_sources(
            spread(stays),
            _with_sentinels(unlabeled_encounters(spark, data_dir), columns),
        ),
        neighbours.vote_names(NEIGHBOUR_PAIRS),
        key=KEY,
        label=TARGET,
        row_key=["source", KEY],
        own_id=f"if(source = '{LABELLED_SOURCE}', {KEY}, null)",
    )


def knn_feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman correlations between the k-NN votes for all pairs of five features to detect redundancy."""
    stays = spread(
        _with_sentinels(labelled(encounters(spark, data_dir)), NEIGHBOUR_CANDIDATES)
    )
    pairs = neighbours.vote_names(combinations(NEIGHBOUR_CANDIDATES, 2))
    votes = neighbours.neighbour_features(
        stays, stays, pairs, key=KEY, label=TARGET, row_key=[KEY], own_id=KEY
    )
    # Round so that votes differing only by floating-point noise get the same rank.
    rounded = materialize(
        sql.select(votes, {name: f"round({name}, 9)" for name in pairs})
    )
    return spearman(rounded, list(pairs)).toDF("feature_a", "feature_b", "correlation")


def knn_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the leave-one-out confusion matrix of the k-NN classifier on glucose and platelets."""
    stays = spread(_with_sentinels(labelled(encounters(spark, data_dir)), LAB_PAIR))
    votes = neighbours.neighbour_features(
        stays,
        stays,
        {"vote": LAB_PAIR},
        key=KEY,
        label=TARGET,
        row_key=[KEY, TARGET],
        own_id=KEY,
    )
    return metrics.confusion_matrix(
        metrics.count_labels_by_score(
            votes.withColumn("vote", F.round("vote", 9)), "vote", TARGET
        ),
        cut=0.5,
    )


def decision_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-NN classifier's predictions on a 200 by 200 grid of glucose and platelet values."""
    stays = _with_sentinels(labelled(encounters(spark, data_dir)), LAB_PAIR)
    return neighbours.decision_grid(stays, *LAB_PAIR, key=KEY, label=TARGET)


def pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each stay onto the first two principal components of all continuous features."""
    return project_stays(
        spark, path(data_dir, "encounters"), new_scratch_dir(spark, "components")
    )


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stay to one of three k-means clusters fitted on the first two principal components."""
    scores = pca_scores(spark, data_dir)
    return Clusters.fit(scores, KEY, ["pc1", "pc2"], k=3).transform(scores)
