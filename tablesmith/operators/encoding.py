"""Imputation, scaling and categorical encoding of a table using state fitted on training data."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from tablesmith.execution import run_concurrently
from tablesmith.functions import sql
from tablesmith.functions.features import gap_mark
from tablesmith.functions.values import PARSERS_BY_ROLE
from tablesmith.operators.moments import column_moments
from tablesmith.operators.tables import require_columns, union_all
from tablesmith.operators.target_statistics import (
    TargetStatistics,
    pseudorandom_order,
    with_ordered_statistics,
)
from tablesmith.operators.vocabulary import Vocabularies, distinct_tokens
from tablesmith.roles import Roles

_STATISTICS = "_statistics"


class Scale(NamedTuple):
    """Scaling parameters for a continuous column: ``(x - centre) / spread``. ``centre`` is also the fill value."""

    centre: float
    spread: float


def _fit_vocabularies(
    df: DataFrame, categorical_roles: Mapping[str, str]
) -> Vocabularies:
    """Fit vocabularies, deduplicating in the native types so that only distinct values are cast to strings."""
    if not categorical_roles:
        return Vocabularies.from_codes(df.sparkSession, {})
    dtypes = dict(df.dtypes)
    column_groups = defaultdict(dict)
    for column, role in categorical_roles.items():
        column_groups[PARSERS_BY_ROLE[role], dtypes[column]][column] = sql.quote(column)
    tokens = [
        sql.assign(distinct_tokens(df, columns), {"value": parse("value", dtype)})
        for (parse, dtype), columns in column_groups.items()
    ]
    return Vocabularies.fit(union_all(tokens), list(categorical_roles))


def _value_expressions(df: DataFrame, roles: Roles) -> dict[str, str]:
    """Build SQL to parse each non-ID column of ``df`` by its role, from typed or string input."""
    dtypes = dict(df.dtypes)
    return {
        column: PARSERS_BY_ROLE[role](sql.quote(column), dtypes[column])
        for column, role in roles.by_column.items()
        if column in dtypes and role != "id"
    }


@dataclass(frozen=True)
class TableEncoder:
    """Fitted encoder that prepares rows for a model. Transforming never updates the fitted state.

    Continuous columns are standardised to ``(x - mean) / sd`` and missing values become exactly 0, which is
    equivalent to mean imputation before scaling. Categories, flags and the target are mapped to vocabulary
    codes, and unordered columns are target-encoded.
    """

    roles: Roles
    scales: dict[str, Scale]
    vocabularies: Vocabularies
    statistics: TargetStatistics | None = None

    @classmethod
    def fit(
        cls, df: DataFrame, roles: Roles, unordered: Sequence[str] = (), label: str = ""
    ) -> TableEncoder:
        """Fit the scales, the vocabularies and the target statistics for ``label``, in one aggregation each."""
        categorical_roles = {
            column: role
            for column, role in roles.by_column.items()
            if role not in ("id", "continuous")
        }
        require_columns(df, [*roles.continuous, *categorical_roles], "columns to fit")

        def fit_statistics() -> TargetStatistics:
            typed_df = sql.assign(df, _value_expressions(df, roles.among(unordered)))
            return TargetStatistics.fit(typed_df, unordered, sql.quote(label))

        moments, vocabularies, statistics = run_concurrently(
            df.sparkSession,
            [
                lambda: column_moments(
                    df,
                    [column for column in roles.continuous if column not in unordered],
                ),
                lambda: _fit_vocabularies(
                    df,
                    {
                        name: role
                        for name, role in categorical_roles.items()
                        if name not in unordered
                    },
                ),
                lambda: fit_statistics() if unordered else None,
            ],
        )
        scales = {
            column: Scale(stats.mean, stats.filled_deviation)
            for column, stats in moments.items()
        }
        return cls(roles, scales, vocabularies, statistics)

    @property
    def unordered(self) -> tuple[str, ...]:
        return self.statistics.columns if self.statistics else ()

    def steadied(self, digits: int = 9) -> TableEncoder:
        """Return a copy with scales rounded to ``digits`` significant digits to remove summation-order noise.

        A tree may split exactly on an observed value, in which case the last bit of a scale would decide the branch.
        """
        scales = {
            column: Scale(*(float(f"{x:.{digits}g}") for x in scale))
            for column, scale in self.scales.items()
        }
        return replace(self, scales=scales)

    def require_state(self, columns: Collection[str]) -> None:
        """Raise ``ValueError`` listing any columns with no fitted scale, vocabulary or target statistic."""
        unfitted = sorted(
            set(columns)
            - {*self.scales, *self.vocabularies.unknown_codes, *self.unordered}
        )
        if unfitted:
            raise ValueError(f"The fitted state has nothing for: {', '.join(unfitted)}")

    def transform(self, df: DataFrame, mark_gaps: bool = True) -> DataFrame:
        """Encode the fitted columns present in ``df``, whether typed or strings, and pass all others through.

        If ``mark_gaps`` is set, add a ``<column>_na`` missing indicator for each scaled column.
        """
        encoded = self.transform_ordered(df, mark_gaps)
        return (
            self._in_place(self.statistics.transform(encoded, _STATISTICS))
            if self.statistics
            else encoded
        )

    def transform_fitted(self, df: DataFrame, target_expr: str, key: str) -> DataFrame:
        """Like :meth:`transform`, but exclude each training row's own label from its statistics to avoid leakage.

        ``target_expr`` is SQL that evaluates to the label for training rows and to null for all others.
        """
        encoded = self.transform_ordered(df)
        if not self.statistics:
            return encoded
        return self._in_place(
            with_ordered_statistics(
                encoded,
                self.unordered,
                {_STATISTICS: target_expr},
                pseudorandom_order(key),
            )
        )

    def transform_ordered(self, df: DataFrame, mark_gaps: bool = False) -> DataFrame:
        """Apply scaling and vocabulary encoding only. Unordered columns are cast by role but not encoded."""
        value_exprs = _value_expressions(df, self.roles)
        self.require_state(value_exprs)
        numeric_exprs = {
            column: expr
            for column, expr in value_exprs.items()
            if column in self.scales
        }
        scaled_exprs = {
            column: self._scaled(column, expr) for column, expr in numeric_exprs.items()
        }
        if mark_gaps:
            scaled_exprs |= {
                gap_mark(column): f"{expr} IS NULL"
                for column, expr in numeric_exprs.items()
            }
        unordered_exprs = {
            column: expr
            for column, expr in value_exprs.items()
            if column in self.unordered
        }
        token_exprs = {
            column: expr
            for column, expr in value_exprs.items()
            if column not in numeric_exprs and column not in unordered_exprs
        }
        return sql.assign(
            self.vocabularies.encode(df, token_exprs), scaled_exprs | unordered_exprs
        )

    def restore(self, encoded: DataFrame, decimals: int = 9) -> DataFrame:
        """Invert the scaling of continuous columns. Values that were missing become the fitted mean.

        Rounding removes the floating-point error introduced by the round trip.
        """
        present_columns = set(encoded.columns)
        restored = {
            column: f"round({sql.quote(column)} * {sql.literal(spread)} + {sql.literal(centre)}, {decimals})"
            for column, (centre, spread) in self.scales.items()
            if column in present_columns
        }
        return sql.assign(encoded, restored)

    def _in_place(self, df: DataFrame) -> DataFrame:
        statistics = {
            column: f"{_STATISTICS}[{position}]"
            for position, column in enumerate(self.unordered)
        }
        return sql.assign(df, statistics).drop(_STATISTICS)

    def _scaled(self, column: str, expr: str) -> str:
        centre, spread = self.scales[column]
        return f"coalesce(({expr} - {sql.literal(centre)}) / {sql.literal(spread)}, 0D)"
