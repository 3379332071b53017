"""Feature derivation from raw columns. The recipe is saved with the model, so scoring only needs raw rows."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from tablesmith.execution import create_local_df
from tablesmith.functions import sql
from tablesmith.functions.features import CROSS_PREFIXES, cross_name, gap_mark
from tablesmith.functions.values import PARSERS_BY_ROLE
from tablesmith.roles import Roles

TABLE_SCHEMA = "marked array<string>, crosses array<array<string>>, flags array<string>, unordered array<string>"


def _members(
    joined_name: str, columns: Sequence[str], count: int
) -> tuple[str, ...] | None:
    """Split an underscore-joined name into ``count`` known column names, or return None if there is no match."""
    if count == 1:
        return (joined_name,) if joined_name in columns else None
    for column in columns:
        if joined_name.startswith(f"{column}_") and (
            rest := _members(joined_name[len(column) + 1 :], columns, count - 1)
        ):
            return column, *rest
    return None


@dataclass(frozen=True)
class FeatureRecipe:
    """Specification of a model's derived features.

    ``marked`` lists the continuous columns that get a missing-value indicator. ``crosses`` lists the source columns
    of each feature cross, and ``flags`` identifies the binary ones. ``unordered`` features are target-encoded
    instead of being represented by their ordinal codes or numeric values.
    """

    marked: tuple[str, ...] = ()
    crosses: tuple[tuple[str, ...], ...] = ()
    flags: tuple[str, ...] = ()
    unordered: tuple[str, ...] = ()

    @classmethod
    def for_names(
        cls, names: Collection[str], roles: Roles, unordered: Collection[str] = ()
    ) -> FeatureRecipe:
        """Build a recipe from names of the form ``<column>_na``, ``paired_<a>_<b>`` or ``threed_<a>_<b>_<c>``."""
        derived_names = [name for name in names if name not in roles.by_column]
        parsed_crosses = (
            _members(
                name.removeprefix(f"{prefix}_"), roles.categorical + roles.binary, count
            )
            for name in derived_names
            for count, prefix in CROSS_PREFIXES.items()
            if name.startswith(f"{prefix}_")
        )
        crosses = tuple(filter(None, parsed_crosses))
        indicator_sources = tuple(
            column for column in roles.continuous if gap_mark(column) in derived_names
        )
        binary_columns = tuple(
            column
            for column in roles.binary
            if any(column in cross for cross in crosses)
        )
        return cls(indicator_sources, crosses, binary_columns, tuple(unordered))

    @classmethod
    def from_table(cls, df: DataFrame) -> FeatureRecipe:
        indicator_sources, crosses, binary_columns, unordered = df.first()
        return cls(
            tuple(indicator_sources),
            tuple(map(tuple, crosses)),
            tuple(binary_columns),
            tuple(unordered),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        return create_local_df(spark, [astuple(self)], TABLE_SCHEMA)

    def extend(self, roles: Roles) -> Roles:
        """Return ``roles`` with the derived features added."""
        categorical = map(cross_name, self.crosses)
        binary = map(gap_mark, self.marked)
        return replace(
            roles,
            categorical=(*roles.categorical, *categorical),
            binary=(*roles.binary, *binary),
        )

    def inputs(self, features: Roles) -> Roles:
        """Return the roles of the raw columns needed to compute ``features``."""
        derived_names = self.extend(Roles()).features
        raw_roles = {
            column: role
            for column, role in features.by_column.items()
            if column not in derived_names
        }
        return Roles.from_pairs((raw_roles | self._member_roles()).items())

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the derived features. Source columns may be typed or unparsed strings."""
        if not self.marked and not self.crosses:
            return df
        dtypes = dict(df.dtypes)
        parse_exprs = {
            column: PARSERS_BY_ROLE[role](sql.quote(column), dtypes[column])
            for column, role in self._member_roles().items()
        }
        indicators = {
            gap_mark(column): f"{parse_exprs[column]} IS NULL" for column in self.marked
        }
        # Serialize as a JSON array so that distinct value combinations cannot collide.
        crosses = {
            cross_name(cross): f"to_json({sql.array(map(parse_exprs.get, cross))})"
            for cross in self.crosses
        }
        return sql.assign(df, indicators | crosses)

    def _member_roles(self) -> dict[str, str]:
        cross_roles = {
            column: "categorical" for cross in self.crosses for column in cross
        }
        return (
            dict.fromkeys(self.marked, "continuous")
            | cross_roles
            | dict.fromkeys(self.flags, "binary")
        )


def choose_features(
    roles: Roles,
    include: Collection[str],
    exclude: Collection[str] = (),
    unordered: Collection[str] = (),
) -> tuple[Roles, FeatureRecipe]:
    """Select raw or derived features with :meth:`Roles.choose_features` and return them with their recipe."""
    features = (
        FeatureRecipe.for_names(include, roles)
        .extend(roles)
        .choose_features(include, exclude)
    )
    target_encoded = [name for name in unordered if name not in exclude]
    if unselected := sorted(set(target_encoded) - set(features.features)):
        raise ValueError(
            f"Only chosen features can be unordered, not: {', '.join(unselected)}"
        )
    return features, FeatureRecipe.for_names(features.features, roles, target_encoded)
