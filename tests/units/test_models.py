import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext

from tablesmith.models import trees
from tablesmith.models.boosting import keep_best_trees, train_validated
from tablesmith.models.forest import forest_score
from tablesmith.models.interactions import pair_interactions
from tablesmith.models.joint_training import UNVALIDATED_ROUNDS
from tablesmith.models.projection import Clusters, PrincipalComponents
from tablesmith.models.settings import Boosting
from tablesmith.models.trees import Node, TreeEnsemble
from tests.data import to_sorted_pandas, get_query_plan, collect_tuples
from tests.plain.model import ReferenceModel

FEATURES = ("a", "b", "c")
FAST_SETTINGS = Boosting(rounds=3, max_depth=4, min_leaf_rows=2)


def make_stump(feature: str, left_value: float, right_value: float) -> list[Node]:
    return [
        Node(feature, 0.0, 1, 2, None, 4),
        Node(None, None, None, None, left_value, 1),
        Node(None, None, None, None, right_value, 3),
    ]


@pytest.fixture(scope="module")
def rows(spark):
    values = pd.DataFrame(
        np.random.default_rng(0).normal(size=(300, 3)).round(1), columns=FEATURES
    )
    return spark.createDataFrame(
        values.assign(id=range(300), y=values.eval("a + a * b > 0.2").astype(int))
    ).cache()


def fit(df, settings: Boosting) -> TreeEnsemble:
    return train_validated(
        df, FEATURES, [settings], key="id", label="y"
    ).validated_trees(0)


@pytest.fixture(scope="module")
def ensemble(rows):
    return fit(rows, FAST_SETTINGS)


def test_reloaded_trees_match_reference_scores_across_multiple_projections(
    spark, rows, ensemble, monkeypatch
):
    monkeypatch.setattr(trees, "TREES_PER_PROJECTION", 2)
    result = to_sorted_pandas(
        TreeEnsemble.from_table(ensemble.to_table(spark), FEATURES).with_margin(rows),
        "id",
    )
    reference_model = ReferenceModel(
        [], ensemble.to_table(spark).toArrow().to_pylist(), FEATURES
    )
    np.testing.assert_allclose(
        result["margin"], reference_model.margin(result), atol=1e-12
    )


def test_fit_is_independent_of_input_partitioning(rows):
    settings = Boosting(rounds=2, row_share=0.5)
    input_dfs = (rows, rows.repartition(3, "c"))
    first, second = (fit(df, settings) for df in input_dfs)
    assert first == second


def test_fit_is_independent_of_cluster_size(spark, monkeypatch):
    feature_exprs = (
        f"xxhash64(id, '{name}') % 100000 / 1e5 AS {name}" for name in FEATURES
    )
    large_df = (
        spark.range(220_000)
        .selectExpr("id", *feature_exprs)
        .selectExpr("*", "int(a + b * c > 0.2) AS y")
    )
    models = []
    for cores in (2, 64):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        models.append(fit(large_df, Boosting(rounds=2, row_share=0.5)))
    assert models[0] == models[1]


def test_early_stopping_ends_training_before_max_rounds(rows):
    def count_trees(df):
        return len(fit(df, Boosting(max_depth=2)).trees)

    assert count_trees(rows.withColumn("y", rows["id"] % 2)) < count_trees(rows) < 100
    assert count_trees(rows.where("id = 0")) == UNVALIDATED_ROUNDS


def test_requested_rounds_are_all_trained_without_validation_rows(rows):
    assert (
        len(
            fit(
                rows.withColumn("y", rows["id"] % 2), Boosting(rounds=50, max_depth=1)
            ).trees
        )
        == 50
    )


def test_query_plan_size_is_bounded_for_large_models(rows):
    split_nodes = [
        Node(FEATURES[i % 3], 0.0, 2 * i + 1, 2 * i + 2, None, 2) for i in range(1023)
    ]
    tree = split_nodes + [Node(None, None, None, None, 0.5, 1)] * 1024
    scored_df = TreeEnsemble(FEATURES, dict.fromkeys(range(300), tree)).with_margin(
        rows
    )
    assert len(get_query_plan(scored_df)) < 5000 and set(
        collect_tuples(scored_df.select("margin"))
    ) == {(150.0,)}


def test_ensemble_is_truncated_at_best_validation_auc(rows):
    ensemble = TreeEnsemble(
        FEATURES,
        {
            3: make_stump("c", 0, 0),
            5: make_stump("a", -1, 1),
            6: make_stump("b", 0, 0),
            9: make_stump("a", 5, -5),
        },
    )
    assert list(keep_best_trees(ensemble, rows, "y").trees) == [3, 5]
    assert keep_best_trees(ensemble, rows.where("y = 1"), "y") == ensemble


def test_forest_without_positive_labels_scores_zero(rows):
    scored_df = forest_score(
        rows.where("y = 0"), rows, ["a", "b"], key="id", label="y", n_trees=2
    )
    assert set(collect_tuples(scored_df.select("score"))) == {(0.0,)}


def test_principal_components_and_centroids_round_trip_through_tables(spark, rows):
    components = PrincipalComponents.fit(rows, FEATURES, 2)
    clusters = Clusters(("pc1", "pc2"), [[-1.0, 0.5], [1.0, 0.0]])
    reloaded = PrincipalComponents.from_table(components.to_table(spark))
    assert collect_tuples(reloaded.transform(rows)) == collect_tuples(
        components.transform(rows)
    )
    assert Clusters.from_table(clusters.to_table(spark)) == clusters
