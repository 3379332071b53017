"""Missing value imputation with constants or per-group statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tablesmith.execution import materialize, get_shuffle_partitions
from tablesmith.functions import sql
from tablesmith.functions.features import missing_indicators
from tablesmith.functions.values import finite_or_null, is_finite
from tablesmith.operators.cells import explode_with_position
from tablesmith.operators.joins import lookup_join
from tablesmith.operators.quantiles import count_near, exact_quantiles
from tablesmith.operators.tables import require_columns

SMALL_GROUP_ROWS = 20_000


def _fill_expressions(fill_exprs: Mapping[str, str], mark_gaps: bool) -> dict[str, str]:
    imputed_exprs = {
        column: f"if({is_finite(sql.quote(column))}, {sql.quote(column)}, {expr})"
        for column, expr in fill_exprs.items()
    }
    return (
        imputed_exprs | missing_indicators(fill_exprs) if mark_gaps else imputed_exprs
    )


def fill_missing(
    df: DataFrame, values: Mapping[str, float], mark_gaps: bool = False
) -> DataFrame:
    """Replace null and non-finite values with per-column constants, optionally adding ``<column>_na`` indicators."""
    return sql.assign(
        df,
        _fill_expressions(
            {column: sql.literal(value) for column, value in values.items()}, mark_gaps
        ),
    )


def _small_group_medians(df: DataFrame, group: str, n_columns: int) -> DataFrame:
    """Compute medians with a single shuffle, for groups small enough to fit in one task."""
    medians = sql.array(
        f"median({finite_or_null(f'values[{position}]')})"
        for position in range(n_columns)
    )
    n_partitions = get_shuffle_partitions(df.sparkSession)
    return (
        df.repartition(n_partitions, group)
        .groupBy(group)
        .agg(F.expr(medians).alias("fills"))
    )


def _with_overall_group(df: DataFrame, group: str) -> DataFrame:
    """Emit each row for both its own group and the null group, which represents the whole table."""
    group_key = sql.quote(group)
    return df.withColumn(
        group,
        F.expr(
            f"explode(if({group_key} IS NULL, array({group_key}), array({group_key}, null)))"
        ),
    )


def _pack_fills(fill_values: DataFrame, groups: DataFrame, n_columns: int) -> DataFrame:
    """Collect ``(position, fill)`` rows into a ``fills`` array per group, including ``groups`` with no rows."""
    by_position = "map_from_entries(collect_list(struct(position, fill)) FILTER (WHERE fill IS NOT NULL))"
    return (
        fill_values.unionByName(groups, allowMissingColumns=True)
        .groupBy(*groups.columns)
        .agg(F.expr(by_position).alias("fills"))
        .withColumn(
            "fills",
            F.expr(
                f"transform(sequence(0, {n_columns - 1}), position -> fills[position])"
            ),
        )
    )


@dataclass(frozen=True)
class GroupImputer:
    """Imputer with per-group fill values, stored as a DataFrame because they grow with the number of groups.

    The first column of ``table`` is the group key, followed by one column per imputed feature. The row with a
    null key holds the overall fill values. Save the table to reuse the fitted state.
    """

    table: DataFrame

    @classmethod
    def of_medians(
        cls, df: DataFrame, columns: Sequence[str], group: str
    ) -> GroupImputer:
        """Fit exact per-group medians, averaging the two middle values when the count is even.

        Groups of up to ``SMALL_GROUP_ROWS`` rows are each sorted in a single task. For larger groups and the
        whole table, a quantile sketch bounds each median and only the few values within those bounds are sorted.
        """
        group_sizes = materialize(df.dropna(subset=[group]).groupBy(group).count())
        large_groups = group_sizes.filter(col("count") > SMALL_GROUP_ROWS).select(group)
        packed = sql.select(df, {"values": sql.double_array(columns)}, keep=[group])
        packed = lookup_join(
            packed, large_groups.withColumn("large_group", col(group)), [group]
        )
        small_group_rows = packed.filter(
            col(group).isNotNull() & col("large_group").isNull()
        ).drop("large_group")

        group_keys = [group, "position"]
        values = explode_with_position(
            packed.select(col("large_group").alias(group), "values"), "values", [group]
        )
        counts = count_near(
            _with_overall_group(values.filter(is_finite("value")), group),
            group_keys,
            [0.5],
        )
        large_group_fills = _pack_fills(
            exact_quantiles(counts, group_keys, {"fill": 0.5}),
            large_groups,
            len(columns),
        )
        small_group_fills = _small_group_medians(small_group_rows, group, len(columns))
        return cls._from_arrays(
            large_group_fills.unionByName(small_group_fills), columns
        )

    @classmethod
    def of_means(
        cls, df: DataFrame, columns: Sequence[str], group: str
    ) -> GroupImputer:
        """Fit per-group means."""
        group_keys = [group, "position"]
        value = F.expr(finite_or_null("value"))
        sums = explode_with_position(df, sql.double_array(columns), [group]).groupBy(
            *group_keys
        )
        sums = sums.agg(F.sum(value).alias("total"), count(value).alias("n"))
        means = (
            _with_overall_group(sums, group)
            .groupBy(*group_keys)
            .agg(F.expr("try_divide(sum(total), sum(n))").alias("fill"))
        )
        ordered_fills = F.expr("sort_array(collect_list(struct(position, fill))).fill")
        return cls._from_arrays(
            means.groupBy(group).agg(ordered_fills.alias("fills")), columns
        )

    @classmethod
    def _from_arrays(
        cls, fill_values: DataFrame, columns: Sequence[str]
    ) -> GroupImputer:
        fill_exprs = {
            column: f"fills[{position}]" for position, column in enumerate(columns)
        }
        return cls(
            sql.select(
                materialize(fill_values), fill_exprs, keep=fill_values.columns[:1]
            )
        )

    def transform(self, df: DataFrame, fall_back: bool = False) -> DataFrame:
        """Impute missing values from each row's group and add ``<column>_na`` indicators.

        Rows with a null or unseen group use the overall fill values. If a known group has no fill value, the
        result is null unless ``fall_back`` is set, in which case the overall value is used.
        """
        require_columns(df, self.table.columns, "columns to fill")
        group, *columns = self.table.columns
        packed = sql.select(
            self.table, {"_fills": sql.column_array(columns)}, keep=[group]
        )
        overall_row = packed.filter(col(group).isNull()).first()
        overall_fills = overall_row["_fills"] if overall_row else [None] * len(columns)
        template = (
            "coalesce(_fills[{0}], {1})"
            if fall_back
            else "if(_fills IS NULL, {1}, _fills[{0}])"
        )
        fill_exprs = {
            column: template.format(i, sql.literal(overall_fills[i]))
            for i, column in enumerate(columns)
        }
        select_exprs = {
            column: sql.quote(column) for column in df.columns
        } | _fill_expressions(fill_exprs, mark_gaps=True)
        return sql.select(lookup_join(df, packed, [group]), select_exprs)
