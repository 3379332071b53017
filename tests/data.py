"""Helpers for reading test tables without Spark and comparing results."""

import io
import math
from contextlib import redirect_stdout
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from tablesmith.stays import KEY, CONTINUOUS_COLUMNS, TARGET


@dataclass(frozen=True)
class DataFolder:
    dir: str

    def path(self, name: str) -> str:
        return f"{self.dir}/{name}.parquet"

    @cache
    def rows(self, name: str) -> list[dict]:
        return pq.read_table(self.path(name)).to_pylist()

    @cache
    def _stays(self, name: str) -> pd.DataFrame:
        pdf = pq.read_table(self.path(name)).to_pandas(
            integer_object_nulls=True, ignore_metadata=True
        )
        continuous = pdf[list(CONTINUOUS_COLUMNS)].replace([np.inf, -np.inf], np.nan)
        pdf = pd.concat([pdf.drop(columns=continuous.columns), continuous], axis=1)[
            pdf.columns
        ]
        return pdf.sort_values(KEY, ignore_index=True)

    @property
    def stays(self) -> pd.DataFrame:
        """The labelled table sorted by key, with missing or infinite continuous values as NaN."""
        return self._stays("encounters")

    @property
    def unlabeled(self) -> pd.DataFrame:
        return self._stays("unlabeled_encounters")

    @property
    def labelled(self) -> pd.DataFrame:
        return (
            self.stays[self.stays[TARGET].isin([0, 1])]
            .astype({TARGET: int})
            .reset_index(drop=True)
        )

    @property
    def both(self) -> pd.DataFrame:
        tables = {"encounters": self.stays, "unlabeled_encounters": self.unlabeled}
        object_dtypes = {
            column: object
            for column in self.stays.columns
            if column not in (KEY, *CONTINUOUS_COLUMNS)
        }
        combined = pd.concat(
            {name: table.astype(object_dtypes) for name, table in tables.items()},
            names=["source"],
        )
        return combined.copy().reset_index(level=0).reset_index(drop=True)

    @property
    def is_large(self) -> bool:
        """Whether there are enough stays to measure model accuracy reliably."""
        return len(self.stays) >= 5000

    def sql(self, query: str):
        with duckdb.connect() as connection:
            for path in Path(self.dir).glob("*.parquet"):
                connection.read_parquet(str(path)).create_view(path.stem)
            return connection.sql(query).to_arrow_table()


def collect_tuples(table) -> list[tuple]:
    """Collect the rows of a Spark DataFrame or an Arrow table as tuples."""
    table = table.toArrow() if hasattr(table, "toArrow") else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_sorted_pandas(df, *sort_columns: str) -> pd.DataFrame:
    return (
        df.toArrow()
        .to_pandas(integer_object_nulls=True)
        .sort_values(list(sort_columns), ignore_index=True)
    )


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def _normalize_value(value):
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(map(_normalize_value, value))
    value = value.item() if isinstance(value, np.generic) else value
    return None if isinstance(value, float) and math.isnan(value) else value


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that rounding errors cannot change which rows are compared."""
    float_keys = [
        (value is not None, value)
        for value in row
        if value is None or isinstance(value, float)
    ]
    return (
        repr(
            [
                value
                for value in row
                if value is not None and not isinstance(value, float)
            ]
        ),
        float_keys,
    )


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_rows(df, expected, tolerance: float = 1e-9) -> None:
    """Assert that the DataFrame has exactly the expected rows, in any order. An expected NaN matches null."""
    if isinstance(expected, pd.DataFrame):
        expected = expected.itertuples(index=False)
    actual = sorted(
        collect_tuples(df), key=lambda row: _row_sort_key(_normalize_value(row))
    )
    expected = sorted(
        (_normalize_value(tuple(row)) for row in expected), key=_row_sort_key
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"found {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, data: DataFolder, query: str) -> None:
    expected = data.sql(query)
    assert df.columns == expected.column_names
    assert_rows(df, collect_tuples(expected))


def assert_array_column(arrays: pd.Series, expected, tolerance: float = 1e-9) -> None:
    """Assert that an array column matches the expected matrix row by row, within ``tolerance``."""
    np.testing.assert_allclose(
        np.stack(arrays).astype(float),
        np.asarray(expected, float),
        tolerance,
        tolerance,
    )
