"""Train multiple boosted models together so that they share passes over the data.

Each pass grows the current tree of every unfinished model by at least one level. Models with different depths and
round counts advance independently, so a hyperparameter search takes only as many passes as its longest fit.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, xxhash64

from tablesmith.functions import sql
from tablesmith.models.binned_rows import (
    LOGISTIC,
    BinnedRows,
    BranchResult,
    SplitRequest,
)
from tablesmith.models.settings import Boosting
from tablesmith.models.splits import (
    NO_CUT,
    NODE_DTYPE,
    bin_edges,
    attach_branches,
    leaves,
    splittable_nodes,
)
from tablesmith.models.trees import Node, TreeEnsemble
from tablesmith.operators.batches import as_matrix

# Approximate number of rows sampled by key hash for bin edges and initial margins. Trees train on the full data.
SAMPLE_ROWS = 10_000

# In every pass, tasks re-evaluate the trees finished since the last checkpoint.
PASSES_PER_CHECKPOINT = 12

# Default boosting rounds when the settings leave them unset: a maximum with early stopping, a fixed count without.
VALIDATED_ROUNDS = 1000
UNVALIDATED_ROUNDS = 20


@dataclass(frozen=True)
class FitSpec:
    """A model to train on the given columns, using fold ``held_out`` for validation and all other rows for training.

    If ``keeps_trees`` is false, the trees are discarded and only the held-out margins are available.
    """

    settings: Boosting
    columns: tuple[str, ...]
    held_out: int | None = None
    keeps_trees: bool = True


class _FitProgress:
    """The training state of a single model."""

    def __init__(
        self,
        model: int,
        fit: FitSpec,
        columns: Sequence[str],
        initial_margin: float,
        n_held_out: int,
    ) -> None:
        self.fit, self.first_margin = fit, initial_margin
        self.trees: list[np.ndarray] = []
        self.losses: list[float] = []
        self._n_held_out, self._last_gain = n_held_out, 0
        self._patience = fit.settings.patience if n_held_out else 0
        self._rounds = fit.settings.rounds or (
            VALIDATED_ROUNDS if self._patience else UNVALIDATED_ROUNDS
        )
        positions = np.array([columns.index(column) for column in fit.columns])
        self.request = SplitRequest(
            model,
            fit.settings,
            positions,
            fit.held_out,
            0,
            [],
            leaves(1, 0, 0),
            np.zeros(1, int),
        )

    @property
    def is_stalled(self) -> bool:
        return 0 < self._patience < len(self.losses) - self._last_gain

    @property
    def is_done(self) -> bool:
        return self.request.round_no == self._rounds or self.is_stalled

    def take(self, branches: Sequence[BranchResult]) -> None:
        """Attach the branches from a pass, and start the next tree if no node can be split further."""
        request = self.request
        if len(request.tree) == 1 and request.round_no and self._patience:
            self._note_loss(branches[0].loss / self._n_held_out)
            if self.is_stalled:
                return
        finished, unfinished = (
            {
                row.node: np.frombuffer(row.nodes, NODE_DTYPE)
                for row in branches
                if row.is_finished == is_finished
            }
            for is_finished in (True, False)
        )
        base_tree = attach_branches(request.tree, finished)
        tree = attach_branches(base_tree, unfinished)
        if len(open_nodes := splittable_nodes(tree, len(base_tree), request.settings)):
            parent_histograms = {
                int(tree["left"][row.node]): row.sums for row in branches if row.sums
            }
            self.request = request._replace(
                tree=tree, open_nodes=open_nodes, parent_sums=parent_histograms
            )
            return
        if self.fit.keeps_trees:
            self.trees.append(tree)
        next_request = request._replace(
            tree=leaves(1, 0, 0), open_nodes=np.zeros(1, int), parent_sums={}
        )
        self.request = next_request._replace(
            round_no=request.round_no + 1, unapplied=[*request.unapplied, tree]
        )

    def _note_loss(self, loss: float) -> None:
        self.losses.append(loss)
        if loss < self.losses[self._last_gain] * (
            1 - self.fit.settings.min_improvement
        ):
            self._last_gain = len(self.losses) - 1


def _as_nodes(
    tree: np.ndarray,
    features: Sequence[str],
    edges: Sequence[np.ndarray],
    values: np.ndarray,
) -> list[Node]:
    """Convert a tree's bin indices to thresholds and renumber its nodes breadth-first, regardless of growth order."""
    fields = list(
        zip(
            *(tree[name].tolist() for name in ("feature", "cut", "left", "rows")),
            values.tolist(),
        )
    )
    nodes, order = [], [0]
    for node_id in order:
        feature, cut, left, n_rows, value = fields[node_id]
        if cut == NO_CUT:
            nodes.append(Node(None, None, None, None, value, max(n_rows, 1)))
        else:
            nodes.append(
                Node(
                    features[feature],
                    float(edges[feature][cut]),
                    len(order),
                    len(order) + 1,
                    None,
                    n_rows,
                )
            )
            order += [left, left + 1]
    return nodes


class JointTraining:
    """Train multiple models on the same rows, for a 0/1 label or, with squared loss, a numeric label.

    Features must be numeric with no missing values, and ``key`` must be unique. ``fold`` assigns each row the fold ID
    that fits use to hold it out. Rows held out by every fit affect neither the trees nor the bin edges.
    """

    def __init__(
        self,
        df: DataFrame,
        fits: Sequence[FitSpec],
        *,
        key: str,
        label: str,
        fold: Column | None = None,
        loss: str = LOGISTIC,
    ) -> None:
        columns = list(dict.fromkeys(column for fit in fits for column in fit.columns))
        prepared_df = df.select(
            xxhash64(key).alias("lot"),
            (lit(0) if fold is None else fold).cast("int").alias("fold"),
            col(label).cast("double").alias("label"),
            expr(sql.double_array(columns)).alias("values"),
        )
        fold_sizes = dict(prepared_df.groupBy("fold").count().collect())
        training_folds = [
            fold_id
            for fold_id in fold_sizes
            if any(fit.held_out != fold_id for fit in fits)
        ]
        if not training_folds or not all(fit.columns for fit in fits):
            raise ValueError("There are no rows or no features to learn from.")

        sample_modulus = math.ceil(
            sum(map(fold_sizes.get, training_folds)) / SAMPLE_ROWS
        )
        sample = prepared_df.filter(
            col("fold").isin(training_folds) & (col("lot") % sample_modulus == 0)
        ).toArrow()
        self._edges = dict(
            zip(columns, map(bin_edges, as_matrix(sample["values"], len(columns)).T))
        )
        labels = sample["label"].to_numpy()
        folds = sample["fold"].to_numpy()
        # Scale labels by a power of two near their magnitude so that quantizing the residuals does not lose precision.
        self._unit = (
            1.0
            if loss == LOGISTIC
            else 2.0 ** (math.frexp(np.abs(labels).mean())[1] - 1)
        )
        self._progress = []
        for model, fit in enumerate(fits):
            initial_margin = _initial_margin(
                labels[folds != fit.held_out] / self._unit, loss
            )
            self._progress.append(
                _FitProgress(
                    model, fit, columns, initial_margin, fold_sizes.get(fit.held_out, 0)
                )
            )
        self._rows = BinnedRows.pack(
            prepared_df.withColumn("label", col("label") / self._unit),
            sum(fold_sizes.values()),
            list(self._edges.values()),
            [progress.first_margin for progress in self._progress],
            loss,
        )
        self.passes = 0

    def run(self) -> JointTraining:
        """Train all models to completion."""
        while active := [
            progress for progress in self._progress if not progress.is_done
        ]:
            if self.passes % PASSES_PER_CHECKPOINT == 0:
                self._store_margins()
            branches_by_model = defaultdict(list)
            for branch in self._rows.grow([progress.request for progress in active]):
                branches_by_model[branch.model].append(branch)
            for progress in active:
                progress.take(branches_by_model[progress.request.model])
            self.passes += 1
        return self

    def trees(self, model: int, features: Sequence[str] = ()) -> TreeEnsemble:
        """Return all of a model's trees, with its columns renamed to ``features`` if given.

        The first tree includes the initial margin.
        """
        progress, trees = self._progress[model], {}
        features = tuple(features or progress.fit.columns)
        edges = [self._edges[name] for name in progress.fit.columns]
        for tree_no, tree in enumerate(progress.trees):
            values = (
                tree["value"] + (0.0 if tree_no else progress.first_margin)
            ) * self._unit
            trees[tree_no] = _as_nodes(tree, features, edges, values)
        return TreeEnsemble(features, trees)

    def validated_trees(self, model: int) -> TreeEnsemble:
        """Return the trees up to the lowest validation loss if training stopped early, otherwise all trees."""
        progress = self._progress[model]
        trees = self.trees(model)
        return (
            trees.through(int(np.argmin(progress.losses)))
            if progress.is_stalled
            else trees
        )

    def held_out_margins(self) -> DataFrame:
        """For each ``model``, return the ``label`` and final ``margin`` of its held-out rows."""
        self._store_margins()
        margins = self._rows.margins_in(
            [progress.fit.held_out for progress in self._progress]
        )
        return margins.withColumns(
            {name: col(name) * self._unit for name in ("label", "margin")}
        )

    def _store_margins(self) -> None:
        if pending := [
            progress for progress in self._progress if progress.request.unapplied
        ]:
            self._rows = self._rows.apply([progress.request for progress in pending])
            for progress in pending:
                progress.request = progress.request._replace(unapplied=[])


def _initial_margin(labels: np.ndarray, loss: str) -> float:
    total = math.fsum(labels)
    return (
        math.log((total + 1) / (len(labels) - total + 1))
        if loss == LOGISTIC
        else total / max(len(labels), 1)
    )
