"""Hyperparameters for gradient-boosted trees."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters controlling tree growth and the number of boosting rounds.

    Training stops early after ``patience`` consecutive rounds without a relative improvement of ``min_improvement``
    on the best validation loss; a patience of 0 disables early stopping. Without validation data, all ``rounds`` are
    trained. Omit ``rounds`` to rely on early stopping alone.

    Each leaf value is a Newton step, regularized by ``l2_penalty`` and scaled by ``learning_rate``. Each tree is
    trained on a ``row_share`` fraction of the rows, sampled using ``seed``.
    """

    rounds: int | None = None
    max_depth: int = 3
    learning_rate: float = 0.4
    min_leaf_rows: int = 20
    l2_penalty: float = 3.0
    patience: int = 5
    min_improvement: float = 1e-3
    row_share: float = 1.0
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            min(
                self.max_depth,
                self.min_leaf_rows,
                1 if self.rounds is None else self.rounds,
            )
            < 1
        ):
            raise ValueError(
                "Boosting needs at least one round, one level and one row per leaf."
            )
        if (
            self.learning_rate <= 0
            or self.l2_penalty < 0
            or not 0 < self.row_share <= 1
        ):
            raise ValueError(
                "The learning rate must be positive, the penalty not negative, and the share at most 1."
            )
