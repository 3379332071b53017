"""Target encoding for nominal columns: the smoothed target mean of each category.

A statistic is ``(sum of targets + prior) / (rows + 1)``, so it is independent of the category label, and a
column of any cardinality yields one numeric column. To prevent target leakage, a training row uses only the
rows that precede it in a given order (Prokhorenkova et al., 2018). All other rows use every training row.

Values are compared exactly. All missing values in a column form one category, and -0.0 is treated as 0.0.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegralType,
    StructField,
    StructType,
)

from tablesmith.execution import materialize, materialize_with_metrics, create_local_df
from tablesmith.functions import sql
from tablesmith.functions.values import finite_or_null
from tablesmith.operators.batches import rows_as_lists
from tablesmith.operators.cells import explode_with_position, positions_to_names
from tablesmith.operators.joins import attach_by_value
from tablesmith.operators.key_ranges import KeyRanges
from tablesmith.operators.ranking import RANGES_PER_TASK, Order
from tablesmith.operators.tables import require_columns
from tablesmith.operators.vocabulary import INLINE_ENTRIES

PRIOR = 0.5

# Approximate number of cells (column values and statistics) per range. A task holds one range in memory at a time.
RANGE_CELLS = 1 << 21
MIN_RANGE_ROWS = 1000

_TOTALS_SCHEMA = "column_name string, value string, n_rows long, total double"
_SETTINGS_SCHEMA = "columns array<string>, prior double"


def pseudorandom_order(key: str) -> Order:
    """Return a pseudorandom row ordering that is deterministic across runs."""
    return [xxhash64(lit("statistics"), key), key]


def _tokens(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Build SQL that casts each column to a string prefixed with '=', reserving '' for missing values."""
    require_columns(df, columns, "unordered categories")
    dtypes = dict(df.dtypes)
    value_exprs = (
        (
            f"{finite_or_null(sql.quote(column))} + 0D"
            if dtypes[column] in ("float", "double")
            else sql.quote(column)
        )
        for column in columns
    )
    return [f"coalesce(concat('=', string({expr})), '')" for expr in value_exprs]


def _exact_sum_terms(df: DataFrame, target: str, name: str) -> dict[str, str]:
    """Build SQL for a row's count, followed by target components that sum exactly in any order.

    A non-integer target is split into a multiple of 2**-16 and a remainder rounded to 2**-44.
    Missing targets contribute zero to every term.
    """
    if isinstance(df.selectExpr(target).schema[0].dataType, IntegralType):
        return {
            f"{name}_n": f"int(({target}) IS NOT NULL)",
            f"{name}_whole": f"coalesce({target}, 0)",
        }
    finite_target = finite_or_null(f"double({target})")
    coarse = f"(rint({finite_target}) + rint(({finite_target} - rint({finite_target})) * {2**16}) / {2**16})"
    return {
        f"{name}_n": f"int({finite_target} IS NOT NULL)",
        f"{name}_coarse": f"coalesce({coarse}, 0D)",
        f"{name}_fine": f"coalesce(rint(({finite_target} - {coarse}) * {2**44}) / {2**44}, 0D)",
    }


def _smoothed_mean(count: str, parts: Sequence[str], prior: float) -> str:
    return f"({' + '.join(parts)} + {sql.literal(prior)}) / ({count} + 1)"


def _range_offsets(ranged_df: DataFrame, parts: Sequence[str]) -> DataFrame:
    """For each category in a range, compute its sums over the preceding ranges and over all ranges."""
    cells_df = explode_with_position(ranged_df, "tokens", ["range_no", *parts])
    subtotals_df = cells_df.groupBy("range_no", "position", "value").agg(
        *(F.sum(part).alias(part) for part in parts)
    )
    window_prefix = "PARTITION BY position, value ORDER BY range_no ROWS BETWEEN UNBOUNDED PRECEDING AND"
    offsets = {
        f"{part}_before": f"coalesce(sum({part}) OVER ({window_prefix} 1 PRECEDING), 0)"
        for part in parts
    }
    totals = {
        f"{part}_total": f"sum({part}) OVER ({window_prefix} UNBOUNDED FOLLOWING)"
        for part in parts
    }
    return sql.assign(subtotals_df, offsets | totals).drop(*parts)


def _range_statistics(
    rows: pa.Table,
    offsets: pa.Table,
    parts_by_target: Mapping[str, Sequence[str]],
    n_columns: int,
    prior: float,
) -> dict[str, np.ndarray]:
    """Compute the statistics for one range, as a matrix of shape (n_rows, n_columns) per target."""
    order = np.argsort(rows["place"].to_numpy())
    tokens = rows["tokens"].combine_chunks().flatten()
    terms = (
        rows.select([part for parts in parts_by_target.values() for part in parts])
        .take(order)
        .to_pandas()
    )
    statistics = {name: np.empty((len(rows), n_columns)) for name in parts_by_target}
    for position in range(n_columns):
        column_offsets = offsets.filter(pc.equal(offsets["position"], position))
        indices = pc.index_in(
            tokens.take(order * n_columns + position),
            column_offsets["value"].combine_chunks(),
        ).to_numpy()
        preceding_sums = terms.groupby(indices, sort=False).cumsum() - terms
        for name, parts in parts_by_target.items():
            count, *sums = (
                np.where(
                    terms[parts[0]].to_numpy() == 1,
                    column_offsets[f"{part}_before"].to_numpy().take(indices)
                    + preceding_sums[part].to_numpy(),
                    column_offsets[f"{part}_total"].to_numpy().take(indices),
                )
                for part in parts
            )
            statistics[name][order, position] = (sum(sums) + prior) / (count + 1)
    return statistics


def with_ordered_statistics(
    df: DataFrame,
    columns: Sequence[str],
    targets: Mapping[str, str],
    order: Order,
    prior: float = PRIOR,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the ``keep`` columns (all by default) plus an array of statistics per named target expression.

    Rows with a non-missing target are training rows. Each uses only the training rows that precede it in ``order``,
    which should end in a unique key. Other rows use all training rows.

    Rows are split into small ranges by that order and shuffled once for all columns and targets. Each range is
    cogrouped with its categories' sums from the other ranges, so a dominant category does not cause task skew.
    """
    keep = list(keep or df.columns)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    terms_by_target = {
        name: _exact_sum_terms(df, target, f"target_{i}")
        for i, (name, target) in enumerate(targets.items())
    }
    term_exprs = {
        part: expr for terms in terms_by_target.values() for part, expr in terms.items()
    }
    prepared_df = df.select(
        F.expr(f"struct({', '.join(map(sql.quote, keep))})").alias("kept"),
        struct(
            struct(*order).alias("given"), monotonically_increasing_id().alias("row")
        ).alias("key"),
        F.expr(sql.array(_tokens(df, columns))).cast("array<string>").alias("tokens"),
        *(F.expr(f"{expr} + 0L").alias(part) for part, expr in term_exprs.items()),
    )
    materialized_df, n_rows = materialize_with_metrics(prepared_df, "count(*)")
    n_cells = n_rows * (len(keep) + len(columns) * (1 + len(targets)))
    n_ranges = max(
        math.ceil(n_cells / RANGE_CELLS), min(parallelism, n_rows // MIN_RANGE_ROWS)
    )
    key_ranges = KeyRanges.of_even_weight(
        materialized_df, "key", lit(1), n_ranges, n_rows
    )
    ranged_df = materialized_df.withColumn("range_no", key_ranges.number("key"))

    n_tasks = max(
        min(parallelism, key_ranges.count), key_ranges.count // RANGES_PER_TASK
    )
    sorted_df = ranged_df.repartitionById(n_tasks, "range_no").sortWithinPartitions(
        "range_no", "key"
    )
    indexed_df = sorted_df.withColumn("place", monotonically_increasing_id()).drop(
        "key"
    )
    offsets_df = _range_offsets(ranged_df, list(term_exprs)).repartitionById(
        n_tasks, "range_no"
    )
    schema = StructType(
        [
            materialized_df.schema["kept"],
            *(StructField(name, ArrayType(DoubleType())) for name in targets),
        ]
    )
    arrow_schema = to_arrow_schema(schema)
    parts_by_target = {name: list(terms) for name, terms in terms_by_target.items()}

    def encode_range(rows: pa.Table, offsets: pa.Table) -> pa.Table:
        statistics = _range_statistics(
            rows, offsets, parts_by_target, len(columns), prior
        )
        return pa.table(
            [rows["kept"], *map(rows_as_lists, statistics.values())],
            schema=arrow_schema,
        )

    encoded_df = (
        indexed_df.groupBy("range_no")
        .cogroup(offsets_df.groupBy("range_no"))
        .applyInArrow(encode_range, schema)
    )
    return encoded_df.toDF("_kept", *targets).selectExpr(
        "_kept.*", *map(sql.quote, targets)
    )


@dataclass(frozen=True)
class TargetStatistics:
    """Fitted target encoder for new rows. ``totals`` has one row per column and value, and is kept as a DataFrame."""

    columns: tuple[str, ...]
    totals: DataFrame
    prior: float = PRIOR

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], target: str, prior: float = PRIOR
    ) -> TargetStatistics:
        """Compute the row count and target sum per category, ignoring rows with a missing target."""
        terms = _exact_sum_terms(df, target, "target")
        count, *parts = terms
        train_df = sql.select(
            df, terms | {"tokens": sql.array(_tokens(df, columns))}
        ).where(f"{count} = 1")
        total = F.expr(" + ".join(f"double(sum({part}))" for part in parts)).alias(
            "total"
        )
        totals_df = (
            explode_with_position(train_df, "tokens", parts)
            .groupBy("position", "value")
            .agg(F.count("*").alias("n_rows"), total)
        )
        return cls(
            tuple(columns), materialize(positions_to_names(totals_df, columns)), prior
        )

    @classmethod
    def read(cls, spark: SparkSession, bundle: str) -> TargetStatistics:
        """Load the fitted state from the :meth:`tables` saved in the ``bundle`` directory."""
        columns, prior = (
            spark.read.schema(_SETTINGS_SCHEMA)
            .parquet(f"{bundle}/target_settings")
            .first()
        )
        return cls(
            tuple(columns),
            spark.read.schema(_TOTALS_SCHEMA).parquet(f"{bundle}/target_totals"),
            prior,
        )

    def tables(self) -> dict[str, DataFrame]:
        settings_df = create_local_df(
            self.totals.sparkSession, [(self.columns, self.prior)], _SETTINGS_SCHEMA
        )
        return {"target_settings": settings_df, "target_totals": self.totals}

    def transform(self, df: DataFrame, name: str) -> DataFrame:
        """Encode rows not used in fitting, adding the array column ``name``. Unseen categories get the prior.

        Small vocabularies are inlined as map literals; larger ones are joined.
        """
        tokens = dict(zip(self.columns, _tokens(df, self.columns)))
        join_columns = [column for column in self.columns if column not in self._short]
        lookup_df = self._entries.withColumn(
            "column_name", concat(lit("_token_"), "column_name")
        )
        tokenized_df = sql.assign(
            df, {f"_token_{column}": tokens[column] for column in join_columns}
        )
        joined_df = attach_by_value(
            tokenized_df,
            lookup_df,
            {f"_token_{column}": f"_mean_{column}" for column in join_columns},
        )

        def build_lookup_expr(column: str) -> str:
            if column in join_columns:
                return sql.quote(f"_mean_{column}")
            map_args = ", ".join(
                sql.literal(item) for entry in self._short[column] for item in entry
            )
            return f"map({map_args})[{tokens[column]}]" if map_args else "null"

        statistics = sql.array(
            f"coalesce({build_lookup_expr(column)}, {sql.literal(self.prior)})"
            for column in self.columns
        )
        return sql.select(joined_df, {name: statistics}, keep=df.columns)

    @property
    def _entries(self) -> DataFrame:
        statistic = _smoothed_mean("n_rows", ["total"], self.prior)
        return sql.select(self.totals, {"payload": statistic}, ["column_name", "value"])

    @cached_property
    def _short(self) -> dict[str, list[tuple[str, float]]]:
        """The (value, statistic) pairs for each column with at most ``INLINE_ENTRIES`` distinct values."""
        cardinalities = dict(self.totals.groupBy("column_name").count().collect())
        entries = defaultdict(list)
        inline_columns = [
            column
            for column in self.columns
            if cardinalities.get(column, 0) <= INLINE_ENTRIES
        ]
        for column, value, statistic in self._entries.where(
            col("column_name").isin(inline_columns)
        ).collect():
            entries[column].append((value, statistic))
        return {column: entries[column] for column in inline_columns}
