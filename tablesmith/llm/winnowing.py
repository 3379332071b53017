"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), using only Spark SQL functions.

A rolling hash is computed for every k-gram of tokens, and the minimum of each window of consecutive hashes is selected,
with ties going to the rightmost. Two texts that share a passage of ``k + window - 1`` tokens are guaranteed to share a
selected hash within it, and that hash's positions locate the passage in each text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_union,
    concat,
    element_at,
    flatten,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tablesmith.llm.rows import bind, text_or_empty

# Chinese and Japanese are written without spaces, so each of their characters counts as a word.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}&&[^\x{2E80}-\x{9FFF}]]+|\p{L}"
CHARACTER_PATTERN = r"[\p{L}\p{M}\p{N}]"

# Appending to an array copies it, so the rolling hash is computed over short runs that are then concatenated.
NGRAMS_PER_RUN = 16


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))


@dataclass(frozen=True)
class Winnowing:
    """Computes winnowing fingerprints. ``token`` is the token regex; case and text between tokens are ignored."""

    k: int = 5
    window: int = 6
    token: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if not 1 <= self.k < 64 or self.window < 2:
            raise ValueError(
                "A k-gram has 1 to 63 tokens, and a window two hashes at least."
            )

    @property
    def guarantee(self) -> int:
        """The minimum length, in tokens, at which a shared passage is guaranteed to be detected."""
        return self.k + self.window - 1

    def gram_hashes(self, text: Column | str) -> Column:
        """Return the 64-bit cyclic polynomial hash of every k-gram, in text order.

        A text with fewer than k tokens yields one hash. If no tokens match, the whole text is used as a single token.
        Null is treated as empty.
        """
        matches = regexp_extract_all(lower(text_or_empty(text)), lit(self.token), 0)
        tokens = bind(
            matches,
            lambda tokens: when(size(tokens) > 0, tokens).otherwise(
                array(text_or_empty(text))
            ),
        )
        return bind(transform(tokens, lambda token: xxhash64(token)), self._roll)

    def _roll(self, token_hashes: Column) -> Column:
        last_index = size(token_hashes) - 1

        def add_token(ngram_hash: Column, position: Column) -> Column:
            return _rotate_left(ngram_hash, 1).bitwiseXOR(token_hashes[position])

        def append_next_hash(hashes: Column, position: Column) -> Column:
            next_hash = add_token(element_at(hashes, -1), position).bitwiseXOR(
                _rotate_left(token_hashes[position - self.k], self.k)
            )
            return concat(hashes, array(next_hash))

        def hash_run(start: Column) -> Column:
            end = least(start + (self.k - 1), last_index)
            initial = array(
                aggregate(sequence(start, end), lit(0).cast("long"), add_token)
            )
            next_positions = sequence(
                end + 1, least(end + (NGRAMS_PER_RUN - 1), last_index)
            )
            return when(end == last_index, initial).otherwise(
                aggregate(next_positions, initial, append_next_hash)
            )

        starts = sequence(
            lit(0), greatest(size(token_hashes) - self.k, lit(0)), lit(NGRAMS_PER_RUN)
        )
        return flatten(transform(starts, hash_run))

    def fingerprint(self, text: Column | str) -> Column:
        """Return the whole text's selected (``position``, ``hash``) pairs, ordered by zero-based token position.

        A text with fewer k-grams than the window size is treated as one window, so every text yields at least one
        pair, even if null or empty. Runtime is linear in the length of the text.
        """

        def winnow(ngrams: Column) -> Column:
            def get_window_min(start: Column) -> Column:
                return least(
                    *(get(ngrams, start + offset) for offset in range(self.window))
                )

            return transform(
                sequence(lit(0), greatest(size(ngrams) - self.window, lit(0))),
                get_window_min,
            )

        def deduplicate(minima: Column) -> Column:
            return F.filter(
                minima,
                lambda entry, i: ~entry["back"].eqNullSafe(get(minima, i - 1)["back"]),
            )

        # Negate the position so that ties between equal hashes go to the rightmost one.
        ngrams = transform(
            self.gram_hashes(text),
            lambda ngram_hash, i: struct(ngram_hash.alias("hash"), (-i).alias("back")),
        )
        minima = bind(bind(ngrams, winnow), deduplicate)
        return transform(
            minima,
            lambda entry: struct(
                (-entry["back"]).alias("position"), entry["hash"].alias("hash")
            ),
        )

    def marks(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Explode fingerprints into (``key``, ``position``, ``hash``) rows. Join on the hash to find shared passages.

        Rows are processed independently, without a shuffle, so null and duplicate keys pass through.
        """
        return docs.select(key, inline_outer(self.fingerprint(text)))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' distinct hashes, from 0 to 1."""
    hashes = left["hash"], right["hash"]
    return size(array_intersect(*hashes)) / size(array_union(*hashes))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated ``position:hash`` items, with the hashes in hexadecimal."""
    items = transform(
        fingerprint,
        lambda entry: concat(entry["position"], lit(":"), F.hex(entry["hash"])),
    )
    return lower(array_join(items, " "))
