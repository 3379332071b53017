"""Near-duplicate detection using SimHash (Charikar, 2002) and a trie-based self-join of the fingerprints."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    monotonically_increasing_id,
)

from tablesmith.execution import materialize, spread
from tablesmith.llm.components import connected_components
from tablesmith.llm.hamming_trie import BITS, find_near_duplicate_links
from tablesmith.llm.pieces import text_bytes
from tablesmith.llm.rows import row_identity, salted_join
from tablesmith.llm.thinning import deduplicate_and_filter

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
CHUNK_BYTES = 1 << 18

_SPACE_OR_END = re.compile(rb"\s|\Z")


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[list[bytes]]:
    """Yield a text's shingles chunk by chunk, to avoid holding all the words of a long text in memory."""
    words, start = [], 0
    while start < len(text):
        stop = _SPACE_OR_END.search(text, start + CHUNK_BYTES).end()
        if chunk_words := text[start:stop].lower().split():
            words = words[max(0, len(words) - shingle_words + 1) :] + chunk_words
            yield list(
                map(
                    b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
                )
            )
        start = stop
    if 0 < len(words) < shingle_words:
        yield [b" ".join(words)]


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))), np.uint8
        )
        bit_counts += (
            np.unpackbits(digests).reshape(-1, BITS).sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(shingles)
    return 2 * bit_counts > n_shingles


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash as a long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z is lowercased; repeated shingles count each time. A text with fewer
    than ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint zero.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        bits = np.array(
            [_majority_bits(text.as_py(), shingle_words) for text in texts], bool
        )
        return pa.array(np.packbits(bits).view(">i8").astype(np.int64))

    return compute_fingerprints(text_bytes(text))


def near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near duplicates, returning ``key``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the smallest key in the
    connected component. Texts are read once, in full, and never shuffled; fingerprints are deduplicated for the join.

    Null and empty texts are linked through fingerprint zero. Rows with duplicate keys are each grouped by their own
    text. A row with a null key is linked like any other; its ``component_id`` is null only if every key in its group
    is null. Empty input produces an empty result.
    """
    texts = spread(docs.select(col(key).alias("id"), col(text).alias("text")))
    row_id = monotonically_increasing_id().alias("row")
    fingerprints = materialize(
        texts.select("id", simhash("text", shingle_words).alias("fingerprint"), row_id)
    )
    labels = connected_components(
        find_near_duplicate_links(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    labelled = salted_join(fingerprints, labels, "fingerprint", spread_by="row")
    members = materialize(
        labelled.withColumn("component", coalesce("component", "fingerprint"))
    )
    component_ids = members.groupBy("component").agg(F.min("id").alias("component_id"))
    grouped = salted_join(members, component_ids, "component", spread_by="row")
    return grouped.select(col("id").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by :func:`near_duplicate_groups`.

    The row with the smallest key is kept. Null keys sort last, and ties are broken by a hash of the row.
    Column names are preserved, even if they collide with this operator's internal columns.
    """
    keyed_docs = docs.select(
        row_identity(docs, key).alias("identity"), col(text).alias("text")
    )
    groups = near_duplicate_groups(
        keyed_docs, "identity", "text", shingle_words, max_distance
    )
    keep_flags = groups.groupBy(
        "identity", expr("identity = component_id").alias("stays")
    )
    return deduplicate_and_filter(
        docs, key, keep_flags.agg(count("*").alias("repeats"))
    )
