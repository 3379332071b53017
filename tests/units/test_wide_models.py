import math

import numpy as np
import pytest

from tablesmith.models import trees
from tablesmith.models.boosting import auc_by_tree
from tablesmith.models.trees import Node, TreeEnsemble
from tests.data import collect_tuples

FEATURES = tuple(f"x{i}" for i in range(34))


def make_leaf(value: float) -> Node:
    return Node(None, None, None, None, value, 5)


WIDE_ENSEMBLE = TreeEnsemble(
    FEATURES,
    {
        i: [Node(name, 0.5, 1, 2, None, 10), make_leaf(0.0), make_leaf(i + 1.0)]
        for i, name in enumerate(FEATURES)
    },
)


@pytest.fixture
def rows(spark):
    feature_exprs = (
        f"double(pmod(xxhash64(id % 50, '{name}'), 3)) AS {name}" for name in FEATURES
    )
    return spark.range(200).selectExpr("int(id % 3 = 0) AS y", *feature_exprs)


def test_auc_by_tree_skips_preaggregation_for_wide_models(rows, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(TreeEnsemble, "fold_alike", None)
        unaggregated_aucs = collect_tuples(auc_by_tree(rows, WIDE_ENSEMBLE, "y"))
    monkeypatch.setattr(trees, "MAX_FOLDED_CELLS", math.inf)
    assert sorted(collect_tuples(auc_by_tree(rows, WIDE_ENSEMBLE, "y"))) == sorted(
        unaggregated_aucs
    )


def test_tree_traversal_handles_leaves_at_different_depths():
    nodes = [
        Node("a", 0.0, 1, 2, None, 15),
        make_leaf(1.0),
        Node("b", None, 3, 4, None, 10, [7.0]),
        make_leaf(2.0),
        make_leaf(3.0),
    ]
    tree = trees._FlatTree(nodes, {"a": 0, "b": 1})
    values = tree.leaf_values(np.array([[0, 7], [1, 7], [1, 8], [math.nan, math.nan]]))
    assert tree.depth == 2 and values.tolist() == [1, 2, 3, 3]
