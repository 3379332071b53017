"""Modelling roles of table columns: ids, target and feature types."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass


@dataclass(frozen=True)
class Roles:
    """Column names grouped by modelling role. The first id is the table's primary key."""

    ids: tuple[str, ...] = ()
    target: str | None = None
    continuous: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()
    binary: tuple[str, ...] = ()

    @classmethod
    def from_pairs(cls, pairs: Iterable[tuple[str, str]]) -> Roles:
        """Build roles from ``(column, role)`` pairs, such as the items of :attr:`by_column`."""
        columns_by_role = {
            role: [] for role in ("id", "target", "continuous", "categorical", "binary")
        }
        for column, role in pairs:
            columns_by_role[role].append(column)
        return cls(
            ids=tuple(columns_by_role["id"]),
            target=next(iter(columns_by_role["target"]), None),
            continuous=tuple(columns_by_role["continuous"]),
            categorical=tuple(columns_by_role["categorical"]),
            binary=tuple(columns_by_role["binary"]),
        )

    @property
    def key(self) -> str:
        return self.ids[0]

    @property
    def features(self) -> tuple[str, ...]:
        return self.continuous + self.categorical + self.binary

    @property
    def by_column(self) -> dict[str, str]:
        """Map each column to its role, in typed-table order: target, ids, continuous, categorical, binary."""
        return {
            **({self.target: "target"} if self.target else {}),
            **dict.fromkeys(self.ids, "id"),
            **dict.fromkeys(self.continuous, "continuous"),
            **dict.fromkeys(self.categorical, "categorical"),
            **dict.fromkeys(self.binary, "binary"),
        }

    def among(self, columns: Collection[str]) -> Roles:
        """Return the roles restricted to ``columns``."""
        return Roles.from_pairs(
            pair for pair in self.by_column.items() if pair[0] in columns
        )

    def choose_features(
        self, include: Collection[str] = (), exclude: Collection[str] = ()
    ) -> Roles:
        """Return the roles of the selected model features.

        An empty ``include`` selects all features, and ``exclude`` takes precedence. An id becomes a continuous
        feature only when explicitly included. The primary key and the target can never be features.
        """
        invalid_columns = sorted(set(include) - {*self.features, *self.ids[1:]})
        if invalid_columns:
            raise ValueError(f"Not usable as features: {', '.join(invalid_columns)}")
        selected_columns = set(include or self.features) - set(exclude)
        return Roles.from_pairs(
            (column, "continuous" if role == "id" else role)
            for column, role in self.by_column.items()
            if column in selected_columns
        )
