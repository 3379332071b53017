"""Look up column roles, groups and units in the data dictionary.

The dictionary has ``variable_name``, ``category``, ``unit_of_measure`` and ``data_type``. It describes a
schema, so its size scales with the number of columns, not rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sort_array,
)

from tablesmith.functions import sql
from tablesmith.operators.cells import positions_to_names, unpivot_numeric
from tablesmith.roles import Roles

ROLES_BY_DATA_TYPE = {
    "integer": "continuous",
    "numeric": "continuous",
    "string": "categorical",
    "binary": "binary",
}


def derive_roles(
    dictionary: DataFrame, overrides: Mapping[str, str | None]
) -> DataFrame:
    """Derive each variable's ``column_role`` from its data type. Overrides take precedence; None drops the variable."""
    rules = [("variable_name", overrides), ("data_type", ROLES_BY_DATA_TYPE)]
    when_clauses = " ".join(
        f"WHEN {column} = {sql.literal(value)} THEN {sql.literal(role) if role else 'null'}"
        for column, roles in rules
        for value, role in roles.items()
    )
    return (
        dictionary.selectExpr("*", f"CASE {when_clauses} END AS column_role")
        .dropna(subset=["column_role"])
        .groupBy("variable_name", "column_role")
        .agg(bool_or(col("category").eqNullSafe("identifier")).alias("is_identifier"))
    )


def collect_roles(roles_df: DataFrame, key: str, target: str) -> Roles:
    """Collect the output of :func:`derive_roles` into :class:`Roles`, with each role's names in code point order.

    A variable marked as an identifier in any row is an id. Otherwise the precedence is continuous, categorical, binary.
    """
    precedence = ("id", "continuous", "categorical", "binary")
    roles = {}
    for name, role, is_identifier in sorted(
        roles_df.filter("column_role != 'target'").collect()
    ):
        roles[name] = min(
            "id" if is_identifier else role, roles.get(name, role), key=precedence.index
        )
    fixed_roles = {key: "id", target: "target"}
    return Roles.from_pairs((fixed_roles | roles | fixed_roles).items())


def find_variables(
    dictionary: DataFrame,
    *,
    categories: Sequence[str] = (),
    units: Sequence[str] = (),
    data_types: Sequence[str] = (),
) -> list[str]:
    """Return the sorted names of variables with a dictionary row that matches all non-empty filters."""
    for column, allowed_values in {
        "category": categories,
        "unit_of_measure": units,
        "data_type": data_types,
    }.items():
        if allowed_values:
            dictionary = dictionary.filter(col(column).isin(*allowed_values))
    return sorted(
        name for (name,) in dictionary.select("variable_name").distinct().collect()
    )


def column_groups(dictionary: DataFrame) -> DataFrame:
    """Map each ``column_name`` to a ``column_group``, using the first category in sort order if it has several."""
    return dictionary.groupBy(col("variable_name").alias("column_name")).agg(
        F.min("category").alias("column_group")
    )


def reconcile_names(
    df: DataFrame, names_column: str, dictionary: DataFrame
) -> DataFrame:
    """Replace the array column ``names_column`` with a set comparison against the dictionary's variable names."""
    expected = f"cast({sql.literal_array(find_variables(dictionary))} AS array<string>)"
    actual = sql.quote(names_column)
    comparison = {
        "n_columns": f"size(array_distinct({actual}))",
        "n_shared": f"size(array_intersect({actual}, {expected}))",
        "unknown_names": f"array_join(sort_array(array_except({actual}, {expected})), ',')",
        "absent_names": f"array_join(sort_array(array_except({expected}, {actual})), ',')",
    }
    return sql.assign(df, comparison).drop(names_column)


def ranges_by_unit(
    dictionary: DataFrame, df: DataFrame, numeric_columns: Sequence[str]
) -> DataFrame:
    """List the variables for each unit of measure, with the count, minimum and maximum of their values in ``df``."""
    stats = unpivot_numeric(df, numeric_columns).groupBy("position")
    stats = stats.agg(
        count("*").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi")
    )
    return (
        dictionary.select("unit_of_measure", "variable_name")
        .dropna()
        .distinct()
        .join(
            positions_to_names(stats, numeric_columns, "variable_name"),
            "variable_name",
            "left",
        )
        .groupBy("unit_of_measure")
        .agg(
            array_join(sort_array(collect_list("variable_name")), ",").alias(
                "variable_names"
            ),
            count("*").cast("int").alias("n_variables"),
            coalesce(F.sum("n"), lit(0)).alias("n_values"),
            F.min("lo").alias("min_value"),
            F.max("hi").alias("max_value"),
        )
    )
