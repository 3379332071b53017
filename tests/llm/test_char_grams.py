from collections import Counter
from itertools import pairwise

import pytest
import regex

from tablesmith.llm import char_grams
from tablesmith.llm.char_grams import FEATURE_BITS, count_ngrams, top_bits
from tests.llm.corpus import generate_text

TEXTS = [
    "",
    "A",
    "Aaa, aaa!",
    "?? 12",
    "",
    "Straße ÉTÉ e\u0301 中文",
    "z" * 100,
    generate_text(0, 200),
    "",
]


def reference_ngrams(text, orders) -> Counter:
    words = (f" {word} " for word in regex.findall(r"[\p{L}\p{M}]+", text.lower()))
    ngrams = (
        word[start : start + n]
        for word in words
        for n in orders
        for start in range(len(word) - n + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


@pytest.mark.parametrize("stretch", [1, 7, 1 << 17])
@pytest.mark.parametrize("orders", [range(1, 5), range(3, 9)])
def test_ngram_counts_are_independent_of_chunk_size(monkeypatch, stretch, orders):
    monkeypatch.setattr(char_grams, "PIECE_BYTES", stretch)
    result = count_ngrams(
        TEXTS, orders, lambda order, hashes: top_bits(hashes, FEATURE_BITS)
    )
    counts = [
        sorted(result.times[start:stop])
        for start, stop in pairwise(result.offsets(len(TEXTS)))
    ]
    assert counts == [sorted(reference_ngrams(text, orders).values()) for text in TEXTS]
    assert len(set(result.feature)) == len(reference_ngrams(" ".join(TEXTS), orders))
