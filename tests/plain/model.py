"""Reference implementation of tree ensemble scoring and exact Shapley values."""

import math
from itertools import combinations

import numpy as np
import pandas as pd

from tablesmith.stays import MODEL_FEATURES
from tests.plain import text


def sigmoid(margin):
    return 1 / (1 + np.exp(-margin))


class ReferenceModel:
    def __init__(
        self, encoders: list[dict], trees: list[dict], features=MODEL_FEATURES
    ):
        self.features = features
        self.encoders = {row["feature"]: row for row in encoders}
        self.trees = {
            row["tree_no"]: row["nodes"]
            for row in sorted(trees, key=lambda row: row["tree_no"])
        }

    @classmethod
    def deployed(cls, data):
        return cls(data.rows("saved_encoders"), data.rows("saved_trees"))

    def _encode_value(self, feature: str, value):
        encoder = self.encoders[feature]
        if vocabulary := encoder["vocabulary"]:
            return vocabulary.index(
                text.parse_flag(value)
                if text.parse_flag(value) in vocabulary
                else "UNK"
            )
        return (
            0.0
            if text.number(value) is None
            else (text.number(value) - encoder["centre"]) / encoder["spread"]
        )

    def encode(self, rows) -> pd.DataFrame:
        rows = pd.DataFrame(rows, columns=self.features)
        return pd.DataFrame(
            {
                name: [self._encode_value(name, value) for value in rows[name]]
                for name in self.features
            }
        )

    def _expected(self, nodes: list[dict], node_index: int, columns: dict):
        node = nodes[node_index]
        if node["feature"] is None:
            return node["leaf_value"]
        left, right = (
            self._expected(nodes, node[side], columns)
            for side in ("left_child", "right_child")
        )
        if node["feature"] in columns and node.get("categories"):
            return np.where(
                np.isin(columns[node["feature"]], node["categories"]), left, right
            )
        if node["feature"] in columns:
            return np.where(columns[node["feature"]] <= node["threshold"], left, right)
        return (
            left * nodes[node["left_child"]]["cover"]
            + right * nodes[node["right_child"]]["cover"]
        ) / node["cover"]

    def margins_by_tree(self, encoded: pd.DataFrame, known=None) -> np.ndarray:
        """Return cumulative expected margins given only the ``known`` features, with shape (n_trees, n_rows)."""
        columns = {
            name: encoded[name].to_numpy()
            for name in (self.features if known is None else known)
        }
        outputs = [
            np.broadcast_to(self._expected(nodes, 0, columns), len(encoded))
            for nodes in self.trees.values()
        ]
        return np.cumsum(outputs, axis=0)

    def margin(self, encoded: pd.DataFrame, known=None) -> np.ndarray:
        return self.margins_by_tree(encoded, known)[-1].copy()

    def score(self, rows) -> np.ndarray:
        return sigmoid(self.margin(self.encode(rows)))

    def shapley(self, encoded: pd.DataFrame) -> pd.DataFrame:
        n = len(self.features)
        subsets = [
            frozenset(subset)
            for size in range(n + 1)
            for subset in combinations(self.features, size)
        ]
        margins = {subset: self.margin(encoded, subset) for subset in subsets}
        contributions = {
            name: sum(
                (margins[s | {name}] - margins[s]) / (n * math.comb(n - 1, len(s)))
                for s in subsets
                if name not in s
            )
            for name in self.features
        }
        return pd.DataFrame(contributions)
