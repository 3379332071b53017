"""Filters and deduplicates a wide table without shuffling the unaffected rows.

The keys of dropped or duplicated rows go into a size-bounded blocked Bloom filter, with all bits of a key in one word
(Putze et al., 2007). Rows that miss the filter stay in their partitions. Only rows that hit it are shuffled for an
exact join with their keep flags, so false positives cost time but never change the result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, expr, lit, pmod, xxhash64

from tablesmith.execution import materialize, materialize_with_metrics
from tablesmith.llm.rows import distinct_rows, row_as_struct

BITS_PER_KEY = 4
KEYS_PER_WORD = 4

# Caps the size of the broadcast Bloom filter. Each word is sent as a pair of longs.
MAX_WORDS = 1 << 21


def _bloom_filter_position(key: str, n_words: int) -> tuple[Column, Column]:
    bit_masks = expr(
        f"array({', '.join(f'shiftleft(1L, {bit})' for bit in range(64))})"
    )
    bits = (
        bit_masks[pmod(F.hash(key, lit(hash_index)), lit(64))]
        for hash_index in range(BITS_PER_KEY)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    return pmod(xxhash64(key), lit(n_words)).alias("word"), mask.alias("bits")


def deduplicate_and_filter(df: DataFrame, key: str, keep_flags: DataFrame) -> DataFrame:
    """Return one copy of each row whose ``stays`` flag is true, preserving all columns regardless of their names.

    ``keep_flags`` has one row per distinct row ``identity``, with its ``stays`` flag and occurrence count, ``repeats``.
    """
    affected, n_affected = materialize_with_metrics(
        keep_flags.filter("repeats > 1 OR NOT stays"), "count(*)"
    )
    n_words = min(n_affected // KEYS_PER_WORD + 1, MAX_WORDS)
    positions = affected.select(*_bloom_filter_position("identity.key", n_words))
    bloom_filter = broadcast(
        materialize(positions.groupBy("word").agg(bit_or("bits").alias("set_bits")))
    )

    probed = df.select(
        row_as_struct(df).alias("row"), *_bloom_filter_position(key, n_words)
    ).join(bloom_filter, "word", "left")
    is_hit = expr("(coalesce(set_bits, 0) & bits) = bits")
    candidates = distinct_rows(probed.filter(is_hit).select("row.*"), key)
    retained_candidates = candidates.join(
        affected.filter("NOT stays"), "identity", "left_anti"
    )
    return (
        probed.filter(~is_hit)
        .select("row")
        .union(retained_candidates.select("row"))
        .select("row.*")
    )
