"""Ordinal encoding for categorical columns of any cardinality."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from tablesmith.execution import materialize, create_local_df
from tablesmith.functions import sql
from tablesmith.functions.values import finite_or_null
from tablesmith.operators.cells import cells, positions_to_names
from tablesmith.operators.joins import attach_by_value
from tablesmith.operators.ranking import top_per_group, with_row_number

# Unknown token for each value type. Unseen values get its code, and it is sorted like any other value.
UNKNOWN = {"string": "UNK", "double": math.inf}

# Vocabularies up to this size are inlined as map literals; larger ones are joined from a lookup table.
INLINE_ENTRIES = 64


def number_token(column: str) -> str:
    """Build SQL to treat a number as a category. Missing values become NaN, sorted last after the unknown token."""
    return f"coalesce({finite_or_null(f'double({sql.quote(column)})')}, double('nan'))"


def distinct_tokens(df: DataFrame, tokens: Mapping[str, str]) -> DataFrame:
    """Return the distinct (``column_name``, ``value``) pairs for the named token expressions."""
    return positions_to_names(cells(df, tokens.values()).distinct(), list(tokens))


def _small_vocabularies(entries: Iterable[Row]) -> dict[str, dict]:
    """Given each column's first entries, return the vocabularies that are complete and small enough to inline."""
    codes = defaultdict(dict)
    for column, value, code in entries:
        codes[column][value] = code
    return {
        column: vocab
        for column, vocab in codes.items()
        if max(vocab.values()) < INLINE_ENTRIES
    }


@dataclass(frozen=True)
class Vocabularies:
    """Per-column mappings from each value to its code, the zero-based index in sorted order."""

    table: DataFrame
    inline: dict[str, dict]
    unknown_codes: dict[str, int]

    @classmethod
    def fit(cls, tokens: DataFrame, columns: Sequence[str]) -> Vocabularies:
        """Assign codes to the (``column_name``, ``value``) rows in ``tokens`` and to the unknown token."""
        spark = tokens.sparkSession
        dtype = dict(tokens.dtypes)["value"]
        schema = f"column_name string, value {dtype}"
        unknown_df = create_local_df(
            spark, [(column, UNKNOWN[dtype]) for column in columns], schema
        )
        entries_df = materialize(tokens.unionByName(unknown_df).distinct())
        order = ["value"]

        code_exprs = ("column_name", "value", "bigint(place - 1) AS code")
        first_entries_df = top_per_group(
            entries_df, ["column_name"], order, INLINE_ENTRIES + 1
        )
        inline_vocabs = _small_vocabularies(
            first_entries_df.selectExpr(*code_exprs).collect()
        )
        if len(inline_vocabs) == len(columns):
            return cls.from_codes(spark, inline_vocabs, dtype)
        codes_df = with_row_number(entries_df, order, ["column_name"]).selectExpr(
            *code_exprs
        )
        return cls.from_table(materialize(codes_df))

    @classmethod
    def from_codes(
        cls, spark: SparkSession, codes: dict[str, dict], dtype: str = "string"
    ) -> Vocabularies:
        """Build from a ``{column: {value: code}}`` mapping. Every column must include the unknown token."""
        rows = [
            (column, value, code)
            for column, vocab in codes.items()
            for value, code in vocab.items()
        ]
        table = create_local_df(
            spark, rows, f"column_name string, value {dtype}, code long"
        )
        return cls(
            table,
            codes,
            {column: vocab[UNKNOWN[dtype]] for column, vocab in codes.items()},
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> Vocabularies:
        """Build from a stored :attr:`table`, collecting only each column's first entries and unknown token."""
        unknown_token = UNKNOWN[dict(table.dtypes)["value"]]
        entries = table.filter(
            (col("code") <= INLINE_ENTRIES) | (col("value") == unknown_token)
        ).collect()
        unknown_codes = {
            column: code for column, value, code in entries if value == unknown_token
        }
        return cls(table, _small_vocabularies(entries), unknown_codes)

    def encode(
        self, df: DataFrame, tokens: Mapping[str, str], dtype: str = "int"
    ) -> DataFrame:
        """Set each named column to the code of its token expression."""
        unfitted_columns = sorted(set(tokens) - set(self.unknown_codes))
        if unfitted_columns:
            raise ValueError(
                f"No vocabulary was fitted for: {', '.join(unfitted_columns)}"
            )
        projection = {column: sql.quote(column) for column in df.columns}
        join_columns = {
            column: f"_code_of_{column}"
            for column in tokens
            if column not in self.inline
        }
        if join_columns:
            df = sql.assign(df, {column: tokens[column] for column in join_columns})
            df = attach_by_value(
                df, self.table.withColumnRenamed("code", "payload"), join_columns
            )
        for column, token in tokens.items():
            code = (
                sql.quote(join_columns[column])
                if column in join_columns
                else self._inline_code(column, token)
            )
            projection[column] = (
                f"cast(coalesce({code}, {self.unknown_codes[column]}) AS {dtype})"
            )
        return sql.select(df, projection)

    def _inline_code(self, column: str, token: str) -> str:
        map_args = ", ".join(
            f"{sql.literal(value)}, {code}"
            for value, code in self.inline[column].items()
        )
        return f"map({map_args})[{token}]"
