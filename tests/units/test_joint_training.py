from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tablesmith.execution import limit_arrow_batch_bytes
from tablesmith.models import binned_rows, joint_training, splits
from tablesmith.models.binned_rows import SQUARED
from tablesmith.models.joint_training import FitSpec, JointTraining
from tablesmith.models.settings import Boosting
from tests.data import to_sorted_pandas
from tests.plain import boosting, tables

FEATURES = ("a", "b", "c")
DEEP_SETTINGS = Boosting(
    rounds=3, max_depth=5, min_leaf_rows=15, l2_penalty=1, patience=0
)
SHALLOW_SETTINGS = Boosting(rounds=5, max_depth=1, learning_rate=0.7, patience=0)


@pytest.fixture(scope="module")
def plain():
    rng = np.random.default_rng(0)
    values = pd.DataFrame(rng.integers(0, 20, (3000, 3)) / 4, columns=FEATURES)
    amounts = 1e6 * (values.eval("a + b * c") + rng.normal(size=3000) * 3)
    return values.assign(id=range(3000), amount=amounts, y=(amounts > 9e6).astype(int))


@pytest.fixture(scope="module")
def rows(spark, plain):
    return spark.createDataFrame(plain).cache()


def train(df, fit_specs, label="y", **options) -> JointTraining:
    return JointTraining(
        df, fit_specs, key="id", label=label, fold=col("id") % 3, **options
    ).run()


def expected_margins(plain, fit_spec: FitSpec, label="y") -> np.ndarray:
    is_train = (plain["id"] % 3 != fit_spec.held_out).to_numpy()
    values = plain[list(fit_spec.columns)].to_numpy()
    labels = plain[label].to_numpy()
    return boosting.margins(
        values, labels, is_train, fit_spec.settings, is_regression=label != "y"
    )


def test_joint_training_matches_exhaustive_search_with_local_or_level_wise_growth(
    rows, plain, monkeypatch
):
    fit_specs = [
        FitSpec(DEEP_SETTINGS, FEATURES, 0),
        FitSpec(DEEP_SETTINGS, ("c", "a"), 1),
        FitSpec(SHALLOW_SETTINGS, FEATURES),
    ]
    local_run = train(rows, fit_specs)
    for module, name, value in [
        (binned_rows, "GATHERED_ROWS", 0),
        (binned_rows, "COLLECTED_BYTES", 0),
        (binned_rows, "BLOCK_BYTES", 30_000),
        (binned_rows, "BATCH_BYTES", 2000),
        (splits, "CELLS_AT_ONCE", 200),
        (joint_training, "PASSES_PER_CHECKPOINT", 4),
    ]:
        monkeypatch.setattr(module, name, value)
    level_wise_run = train(rows.repartition(5, "c"), fit_specs)
    assert (local_run.passes, level_wise_run.passes) == (
        2 * DEEP_SETTINGS.rounds,
        DEEP_SETTINGS.max_depth * DEEP_SETTINGS.rounds,
    )
    for model_index, fit_spec in enumerate(fit_specs):
        assert local_run.trees(model_index) == level_wise_run.trees(model_index)
        actual = to_sorted_pandas(local_run.trees(model_index).with_margin(rows), "id")[
            "margin"
        ]
        np.testing.assert_allclose(actual, expected_margins(plain, fit_spec), atol=1e-4)


def test_collected_and_shuffled_histograms_produce_same_trees(rows, monkeypatch):
    monkeypatch.setattr(binned_rows, "GATHERED_ROWS", 0)
    fit_specs = [FitSpec(replace(DEEP_SETTINGS, rounds=1, row_share=0.8), FEATURES, 0)]
    expected_trees = train(rows, fit_specs).trees(0)
    monkeypatch.setattr(binned_rows, "COLLECTED_BYTES", 0)
    assert expected_trees == train(rows, fit_specs).trees(0)


def test_assign_tasks_balances_skewed_node_costs():
    costs = np.random.default_rng(0).integers(1, 1000, 120)
    loads = np.bincount(binned_rows.assign_tasks(costs, 8), costs)
    assert len(loads) == 8 and loads.max() < 1.05 * loads.mean()
    assert binned_rows.assign_tasks(np.array([1, 9, 1, 9]), 2).tolist() == [1, 0, 0, 1]


def test_regressor_with_large_targets_matches_exhaustive_search(
    rows, plain, monkeypatch
):
    monkeypatch.setattr(splits, "CELLS_AT_ONCE", 200)
    fit_spec = FitSpec(DEEP_SETTINGS, FEATURES, 2)
    actual = to_sorted_pandas(
        train(rows, [fit_spec], "amount", loss=SQUARED).trees(0).with_margin(rows), "id"
    )["margin"]
    np.testing.assert_allclose(
        actual, expected_margins(plain, fit_spec, "amount"), atol=10
    )


def test_rows_held_out_from_all_fits_do_not_affect_trees(rows):
    modified_df = rows.selectExpr(
        "id",
        "if(id % 3 = 0, id / 7, a) AS a",
        "b",
        "c",
        "if(id % 3 = 0, 1 - y, y) AS y",
    )
    first, second = (
        train(df, [FitSpec(SHALLOW_SETTINGS, FEATURES, 0)]).trees(0)
        for df in (rows, modified_df)
    )
    assert first == second


def test_early_stopping_patience_tolerates_rounds_without_improvement(rows, plain):
    high_lr_settings = Boosting(
        max_depth=2, learning_rate=1.7, min_improvement=0, patience=1
    )
    run = train(
        rows,
        [
            FitSpec(replace(high_lr_settings, patience=patience), FEATURES, 0)
            for patience in (1, 4)
        ],
    )
    n_trees_low_patience, n_trees_high_patience = (
        len(run.validated_trees(model_index).trees) for model_index in (0, 1)
    )
    assert (
        n_trees_low_patience < n_trees_high_patience
        and len(run.trees(1).trees) == n_trees_high_patience + 4
    )


def test_frequent_value_occupies_single_bin():
    edges = splits.bin_edges(np.append(np.zeros(9000), np.arange(1.0, 1001)))
    assert (
        edges[0] == 0.5
        and 20 < len(edges) < splits.BINS
        and len(splits.bin_edges(np.ones(5))) == 0
    )


def test_histograms_sum_counts_and_derivatives_exactly():
    rng = np.random.default_rng(0)
    n_rows = 2 * splits.ROWS_PER_CHUNK + 1
    bins = np.column_stack(
        [np.zeros(n_rows), rng.integers(splits.BINS, size=n_rows)]
    ).astype(np.uint8)
    derivatives = (
        np.float32(
            [
                rng.integers(-(2**22), 2**22, n_rows),
                2**22 - rng.integers(2, size=n_rows),
            ]
        ).T
        / 2**22
    )
    for node_indices in (np.zeros(n_rows, int), np.arange(n_rows) % 3):
        expected = np.zeros((3, node_indices.max() + 1, 2, splits.BINS))
        for histogram, weights in zip(expected, (np.ones(n_rows), *derivatives.T)):
            np.add.at(
                histogram, (node_indices[:, None], [0, 1], bins), weights[:, None]
            )
        np.testing.assert_array_equal(
            splits.histograms(bins, derivatives, node_indices, node_indices.max() + 1),
            expected,
        )


def test_deep_branch_visits_each_row_once_per_level(monkeypatch):
    rng = np.random.default_rng(0)
    visit_counts = []
    original_sides = splits._sides
    bins = rng.integers(splits.BINS, size=(5000, 40), dtype=np.uint8)
    derivatives = np.float32([bins[:, :8].sum(axis=1) - 124.0, np.ones(5000)]).T
    monkeypatch.setattr(
        splits,
        "_sides",
        lambda *args: visit_counts.append(len(args[2])) or original_sides(*args),
    )
    branch = splits.Branch(0, Boosting(max_depth=10, min_leaf_rows=2))
    branch.finish(bins, derivatives, splits.histograms(bins, derivatives))
    leaf_indices, leaf_sizes = np.unique(
        splits.find_leaf_indices(branch.nodes, bins), return_counts=True
    )
    assert (
        len(leaf_indices) > 200
        and (branch.nodes["rows"][leaf_indices] == leaf_sizes).all()
        and sum(visit_counts) <= 9 * len(bins)
    )


def test_hyperparameter_search_builds_tree_in_two_passes_when_nodes_fit_in_a_task(
    rows, monkeypatch
):
    monkeypatch.setattr(binned_rows, "GATHERED_ROWS", 250)
    fit_specs = [
        FitSpec(
            replace(DEEP_SETTINGS, rounds=1, l2_penalty=penalty), FEATURES, penalty % 3
        )
        for penalty in range(9)
    ]
    local_run = train(rows, fit_specs)
    monkeypatch.setattr(binned_rows, "GATHERED_BYTES", 2000)
    low_memory_run = train(rows, fit_specs)
    assert local_run.passes == 2 < low_memory_run.passes
    assert all(
        local_run.trees(model_index) == low_memory_run.trees(model_index)
        for model_index in range(len(fit_specs))
    )


def test_block_size_is_bounded_and_each_arrow_batch_holds_one_block(spark, monkeypatch):
    for name in ("BLOCK_BYTES", "BATCH_BYTES"):
        monkeypatch.setattr(binned_rows, name, 21_000)
    df = spark.range(80_000).selectExpr(
        "id AS lot", "0 AS fold", "0D AS label", "array(double(id % 3)) AS values"
    )
    blocks_df = binned_rows.BinnedRows.pack(
        df, 80_000, [np.array([0.5, 1.0])], [0.0], SQUARED
    ).blocks
    blocks = [binned_rows._Block(*row) for row in blocks_df.collect()]
    assert sorted(np.concatenate([block.lots for block in blocks])) == list(
        range(80_000)
    )
    assert all(
        len(block.lots) <= 1000 and (block.bins[:, 0] == block.lots % 3).all()
        for block in blocks
    )
    assert blocks_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    batch_sizes_df = blocks_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n long",
    )
    with limit_arrow_batch_bytes(spark, binned_rows.BATCH_BYTES):
        assert {row.n for row in batch_sizes_df.collect()} == {1}


def test_passes_below_root_aggregate_at_most_half_the_rows(rows, monkeypatch):
    fit_specs = [
        FitSpec(
            replace(DEEP_SETTINGS, rounds=1, max_depth=4, min_leaf_rows=5), FEATURES
        )
    ]
    expected_trees = train(rows, fit_specs).trees(0)
    row_counts = []
    original_route = binned_rows._route

    def route_spy(requests, *sizes):
        routes, n_bytes = original_route(requests, *sizes)
        row_counts.append(requests[0].tree["rows"][routes[0].nodes].sum())
        return routes, n_bytes

    monkeypatch.setattr(binned_rows, "GATHERED_ROWS", 400)
    assert train(rows, fit_specs).trees(0) == expected_trees
    monkeypatch.setattr(binned_rows, "GATHERED_ROWS", 0)
    monkeypatch.setattr(binned_rows, "_route", route_spy)
    assert train(rows, fit_specs).trees(0) == expected_trees
    assert len(row_counts) == 4 and 0 < max(row_counts[1:]) <= 1500
