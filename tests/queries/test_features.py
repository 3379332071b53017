from itertools import combinations

import numpy as np
import pandas as pd

from tablesmith.plans.features import INDICATORS
from tablesmith.queries import features, features_sql
from tablesmith.stays import (
    CATEGORICAL_COLUMNS,
    BINARY_COLUMNS,
    ID_COLUMNS,
    KEY,
    CONTINUOUS_COLUMNS,
    TARGET,
)
from tests.data import assert_array_column, assert_rows, to_sorted_pandas
from tests.plain import tables


def cross_features(stays: pd.DataFrame, columns, degree: int) -> pd.DataFrame:
    tokens = {
        column: np.array(
            [f"{token} " for token in tables.to_category_strings(stays[column])], object
        )
        for column in columns
    }
    crosses = {
        "+".join(combo): np.sum([tokens[c] for c in combo], axis=0)
        for combo in combinations(columns, degree)
    }
    return pd.DataFrame(crosses)


def reference_knn_votes(data, pair, query_df: pd.DataFrame, self_indices) -> list:
    points, queries = (
        stays[list(pair)].fillna(-999).to_numpy() for stays in (data.labelled, query_df)
    )
    return tables.compute_knn_votes(
        points, data.labelled[TARGET].to_numpy(), queries, self_indices
    )


def test_feature_recipe_encodes_engineered_features(spark, data):
    result = to_sorted_pandas(features.feature_recipe(spark, data.dir), "source", KEY)
    statements = [
        features_sql.ENGINEERED_FEATURES.replace("FROM encounters", f"FROM {t}")
        for t in data.both["source"].unique()
    ]
    engineered = pd.concat(
        [data.sql(statement).to_pandas().sort_values(KEY) for statement in statements],
        ignore_index=True,
    )
    has_values = data.both.drop(columns=["source", *ID_COLUMNS]).notna().any(axis=1)
    stays = pd.concat(
        [data.both.drop(columns=[KEY, "height", "bmi"]), engineered], axis=1
    )[has_values]
    fit_df = stays[stays["source"] == "encounters"]

    assert result[KEY].tolist() == stays[KEY].tolist()
    assert_array_column(
        result["measures"], tables.standardize(fit_df, stays, CONTINUOUS_COLUMNS)
    )
    assert_array_column(
        result["categories"], tables.ordinal_encode(fit_df, stays, CATEGORICAL_COLUMNS)
    )
    assert_array_column(
        result["flags"], tables.ordinal_encode(fit_df, stays, BINARY_COLUMNS)
    )
    assert_array_column(
        result["measures_na"],
        tables.ordinal_encode(fit_df.isna(), stays.isna(), CONTINUOUS_COLUMNS),
    )
    scalar_columns = [TARGET, "weightclass", *INDICATORS]
    np.testing.assert_array_equal(
        result[scalar_columns], tables.ordinal_encode(fit_df, stays, scalar_columns)
    )


def test_feature_crosses_concatenate_column_values(spark, data):
    result = to_sorted_pandas(features.cross_features(spark, data.dir), KEY)
    groups = {
        "paired_categories": (CATEGORICAL_COLUMNS, 2),
        "threed_categories": (CATEGORICAL_COLUMNS, 3),
        "paired_flags": (BINARY_COLUMNS, 2),
    }
    for name, (columns, degree) in groups.items():
        assert (
            np.stack(result[name])
            == cross_features(data.stays, columns, degree).to_numpy()
        ).all()


def test_feature_cross_encoding_is_fitted_on_labelled_table(spark, data):
    result = to_sorted_pandas(features.cross_feature_codes(spark, data.dir), KEY)
    for name, degree in (("paired_categories", 2), ("threed_categories", 3)):
        fit_df, transform_df = (
            cross_features(stays, CATEGORICAL_COLUMNS, degree)
            for stays in (data.stays, data.unlabeled)
        )
        assert_array_column(
            result[name], tables.ordinal_encode(fit_df, transform_df, fit_df.columns)
        )


def test_forest_is_calibrated_and_better_than_chance(spark, data):
    scores = to_sorted_pandas(
        features.forest_pair_score(spark, data.dir), "source", KEY
    )["score"]
    pairs = data.both[list(features.LAB_PAIR)].fillna(-999)
    assert scores.between(0, 1).all()
    assert scores.groupby([pairs[column] for column in pairs]).nunique().max() == 1
    is_labelled = (data.both["source"] == "encounters") & data.both[TARGET].isin([0, 1])
    assert abs(scores[is_labelled].mean() - data.labelled[TARGET].mean()) <= 0.02
    assert tables.auc(data.labelled[TARGET], scores[is_labelled]) >= 0.55


def test_knn_votes_match_brute_force_search(spark, data):
    stays = data.both
    self_indices = np.where(
        stays["source"] == "encounters",
        pd.Index(data.labelled[KEY]).get_indexer(stays[KEY]),
        -1,
    )
    expected = zip(
        stays["source"],
        stays[KEY],
        *(
            reference_knn_votes(data, pair, stays, self_indices)
            for pair in features.NEIGHBOUR_PAIRS
        ),
    )
    assert_rows(features.knn_pair_features(spark, data.dir), expected)


def test_knn_feature_correlation_matches_spearman(spark, data):
    pairs = combinations(features.NEIGHBOUR_CANDIDATES, 2)
    self_indices = np.arange(len(data.labelled))
    votes = pd.DataFrame(
        {
            f"tell_{x}_{y}": reference_knn_votes(
                data, (x, y), data.labelled, self_indices
            )
            for x, y in pairs
        }
    )
    matrix = votes.round(9).corr("spearman")
    expected = [(a, b, matrix.loc[a, b]) for a, b in combinations(sorted(matrix), 2)]
    assert_rows(
        features.knn_feature_correlation(spark, data.dir), expected, tolerance=1e-6
    )


def test_knn_confusion_matrix_uses_leave_one_out_predictions(spark, data):
    predicted = (
        np.round(
            reference_knn_votes(
                data, features.LAB_PAIR, data.labelled, np.arange(len(data.labelled))
            ),
            9,
        )
        > 0.5
    )
    actual = data.labelled[TARGET] == 1
    expected = [
        mask.sum()
        for mask in (
            actual & predicted,
            ~actual & predicted,
            actual & ~predicted,
            ~actual & ~predicted,
        )
    ]
    assert_rows(
        features.knn_confusion_matrix(spark, data.dir).select("tp", "fp", "fn", "tn"),
        [expected],
    )


def test_decision_grid_matches_brute_force_search(spark, data):
    imputed = data.labelled[list(features.LAB_PAIR)].fillna(-999)
    grid_indices = pd.DataFrame(
        np.indices((200, 200)).reshape(2, -1).T, columns=imputed.columns
    )
    grid = imputed.min() + grid_indices * (imputed.max() - imputed.min()) / 199
    scores = np.array(reference_knn_votes(data, features.LAB_PAIR, grid, None))
    expected = zip(
        *grid_indices.to_numpy().T,
        *grid.to_numpy().T,
        scores,
        (scores.round(9) > 0.5).astype(int),
    )
    assert_rows(features.decision_grid(spark, data.dir), expected)


def test_pca_scores_match_svd(spark, data):
    expected = zip(
        data.stays[KEY],
        *tables.compute_pca_scores(data.stays[list(CONTINUOUS_COLUMNS)], 2).T,
    )
    assert_rows(features.pca_scores(spark, data.dir), expected, tolerance=1e-6)


def test_kmeans_clusters_are_compact_and_ordered_by_first_component(spark, data):
    result = to_sorted_pandas(features.kmeans_clusters(spark, data.dir), KEY)
    points = result[["pc1", "pc2"]]
    clusters = result["cluster_id"].to_numpy()
    centroids = points.groupby(clusters).mean()
    assert (
        centroids.index.tolist() == [0, 1, 2]
        and centroids["pc1"].is_monotonic_increasing
    )
    assert tables.nearest_centroid_agreement(points.to_numpy(), clusters) >= 0.99
    assert (
        np.square(points.to_numpy() - centroids.to_numpy()[clusters]).sum()
        <= np.square(points.to_numpy()).sum() / 2
    )
