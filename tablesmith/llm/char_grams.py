"""Character n-gram features over full texts, used by the toxicity and language models.

Letters are lowercased. Characters other than letters and combining marks are replaced with spaces, unless the caller
asks to keep them. An n-gram never spans words, but may include a word's leading or trailing space.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

PIECE_BYTES = 1 << 17
FEATURE_BITS = 45

_SPACE = ord(" ")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class NgramCounts(NamedTuple):
    """Sparse feature counts per text, sorted by text index and then by feature."""

    text: np.ndarray
    feature: np.ndarray
    times: np.ndarray

    def offsets(self, n_texts: int) -> np.ndarray:
        """Return the start offset of each text's entries, followed by the final end offset."""
        return np.searchsorted(self.text, np.arange(n_texts + 1))


def top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Return the high-order bits of n-gram hashes, which are the best mixed."""
    return (hashes >> (64 - bits)).view(np.int64)


def count_ngrams(
    texts: Sequence[str],
    orders: range,
    feature_fn: Callable[[int, np.ndarray], np.ndarray],
    keep_chars: str = "",
) -> NgramCounts:
    """Count the n-grams in a batch of texts, processing ``PIECE_BYTES`` characters at a time.

    ``feature_fn(n, hashes)`` maps n-grams to feature ids that fit in ``FEATURE_BITS`` bits, or to -1 to skip them.
    """
    joined = f" {' '.join(texts)} "
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    partials = []
    for start in range(0, len(joined) - 1, PIECE_BYTES):
        text_keys = np.repeat(
            np.arange(len(texts)) << FEATURE_BITS,
            np.diff(offsets.clip(start, start + PIECE_BYTES)),
        )
        chars = _normalize_code_points(
            joined[start : start + PIECE_BYTES + orders[-1]], keep_chars
        )
        ngrams = [
            text_keys[pos] | feature_fn(n, hashes)
            for n, pos, hashes in _grams(chars, len(text_keys), orders)
        ]
        partials.append(
            np.unique(
                np.concatenate([keys[keys >= 0] for keys in ngrams]), return_counts=True
            )
        )
        if len(partials) > 1 and sum(len(keys) for keys, _ in partials[1:]) >= len(
            partials[0][0]
        ):
            partials = [_merge_counts(partials)]
    keys, counts = _merge_counts(partials) if len(partials) > 1 else partials[0]
    return NgramCounts(keys >> FEATURE_BITS, keys & ((1 << FEATURE_BITS) - 1), counts)


def _merge_counts(
    partials: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partials))
    keys, inverse = np.unique(keys, return_inverse=True)
    return keys, np.bincount(inverse, counts).astype(np.int64)


def _normalize_code_points(text: str, keep_chars: str) -> np.ndarray:
    """Return lowercased code points, replacing everything except letters, marks and ``keep_chars`` with spaces."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)
    lookup = np.bincount(code_points).view(np.uint64)
    seen = np.flatnonzero(lookup)
    lookup[seen] = [
        (
            ord(c.lower()[0])
            if c in keep_chars or unicodedata.category(c)[0] in "LM"
            else _SPACE
        )
        for c in map(chr, seen)
    ]
    return lookup[code_points]


def _grams(
    chars: np.ndarray, n_starts: int, orders: range
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(n, positions, hashes)`` for each order, covering the n-grams that start before ``n_starts``."""
    is_letter = chars != _SPACE
    if 1 in orders:
        positions = np.flatnonzero(is_letter[:n_starts])
        yield 1, positions, chars[positions] * _MULTIPLIER
    positions = np.flatnonzero(is_letter[:n_starts] | is_letter[1 : n_starts + 1])
    hashes = chars[positions] * _MULTIPLIER
    for n in range(2, orders[-1] + 1):
        next_chars = chars[n - 1 :][positions]
        hashes = (hashes ^ (hashes >> 29) ^ next_chars) * _MULTIPLIER
        if n in orders:
            yield n, positions, hashes
        extendable = np.flatnonzero(next_chars != _SPACE)
        positions = positions[extendable]
        hashes = hashes[extendable]
