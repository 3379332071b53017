"""Deterministic range partitioning by key.

``repartitionByRange`` draws a different sample on every run. This module samples by key hash instead, so the same
rows produce the same ranges regardless of input partitioning or cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    collect_set,
    from_json,
    get,
    lit,
    pmod,
    sort_array,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

KEYS_PER_RANGE = 32
MAX_RANGES = 32_768


@dataclass(frozen=True)
class KeyRanges:
    """Sorted key ranges. ``starts`` is a constant array of the inclusive lower bounds of the ``count`` ranges."""

    starts: Column
    count: int

    @classmethod
    def of_even_weight(
        cls,
        df: DataFrame,
        key: str,
        weight: Column,
        n_ranges: int,
        total: int | None = None,
    ) -> KeyRanges:
        """Split the struct column ``key`` into about ``n_ranges`` ranges of similar weight, up to about ``MAX_RANGES``.

        Samples ``KEYS_PER_RANGE`` keys per range and collects one of them. An empty DataFrame yields one range.
        Passing the ``total`` weight avoids a scan and leaves the first range's lower bound null.
        """
        total, min_key = (
            df.agg(F.sum(weight), to_json(F.min(key))).first()
            if total is None
            else (total, None)
        )
        weight_per_key = max(
            1, (total or 0) // (KEYS_PER_RANGE * min(max(n_ranges, 1), MAX_RANGES))
        )
        sample = df.filter(pmod(xxhash64(key), lit(weight_per_key)) < weight)
        split_points = F.filter(
            sort_array(collect_set(key)),
            lambda _, i: (i > 0) & (i % KEYS_PER_RANGE == 0),
        )
        starts = [
            min_key or "null",
            *sample.agg(transform(split_points, lambda start: to_json(start))).first()[
                0
            ],
        ]
        return cls(
            from_json(lit(f"[{','.join(starts)}]"), ArrayType(df.schema[key].dataType)),
            len(starts),
        )

    def number(self, key: str) -> Column:
        """Return the zero-based index of the range containing ``key``, using binary search."""
        steps = array(
            *(lit(1 << bit) for bit in reversed(range(self.count.bit_length())))
        )

        def binary_search(key_value: Column) -> Column:
            def advance(index: Column, step: Column) -> Column:
                return when(
                    get(self.starts, index + step) <= key_value, index + step
                ).otherwise(index)

            return aggregate(steps, lit(0), advance)

        # Bind the key to a lambda variable so it is evaluated once per row rather than at every search step.
        return transform(array(key), binary_search)[0]
