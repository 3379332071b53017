"""Pre-tokenization: split text into the words that a byte-level BPE tokenizer encodes independently."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

# The split pattern implied by "use_regex" in a byte-level tokenizer file.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

WORD_END_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": WORD_END_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]
BYTE_LEVEL_STEPS = [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]

# In UTF-8, a whitespace character starts with either a byte <= 0x20 or one of these lead bytes.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_FIRST_COMBINING_MARK = chr(0x300)


def get_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based value offsets of a binary array, which must not contain nulls."""
    values = values.cast(pa.binary())
    offsets = np.frombuffer(
        values.buffers()[1], np.int32, len(values) + 1, 4 * values.offset
    )
    return (
        np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_into_chunks(texts: pa.Array) -> pa.ListArray:
    """Split each text (zero-copy) before every space whose next byte cannot start a whitespace character.

    Words and normalization steps never span these boundaries, so identical chunks produce identical tokens.
    """
    data, offsets = get_byte_buffers(texts)
    is_non_space = np.arange(256) > ord(" ")
    is_non_space[list(_UNICODE_SPACE_LEAD_BYTES)] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & is_non_space[data[1:]]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(bounds, offsets).astype(np.int32), chunks
    )


def _normalize_steps(step: dict | None) -> list[dict]:
    if step is None:
        return []
    if step["type"] == "Sequence":
        return [
            leaf
            for child in step.get("normalizers", step.get("pretokenizers"))
            for leaf in _normalize_steps(child)
        ]
    return [{name: value for name, value in step.items() if name != "trim_offsets"}]


class PreTokenizer:
    """Handles special tokens, normalization and word splitting for ``WORD_END_STEPS`` or ``BYTE_LEVEL_STEPS``.

    Latin letters, digits and symbols are stable across Unicode versions, so they are split with a regex. Other
    characters vary by version and are delegated to the ``tokenizers`` library, which defines the file format.
    """

    def __init__(self, settings: dict) -> None:
        steps = _normalize_steps(settings["normalizer"]) + _normalize_steps(
            settings["pre_tokenizer"]
        )
        added = settings["added_tokens"]
        has_options = any(
            token[name]
            for token in added
            for name in ("single_word", "lstrip", "rstrip", "normalized")
        )
        if (
            steps not in (WORD_END_STEPS, BYTE_LEVEL_STEPS)
            or has_options
            or any(" " in t["content"] for t in added)
        ):
            raise ValueError(
                "The tokenizer file splits its words in a way that is not supported."
            )
        self._lowers = steps == WORD_END_STEPS
        self._words = regex.compile(
            WORD_END_PATTERN if self._lowers else BYTE_LEVEL_PATTERN
        )
        longest_first = sorted(
            (token["content"] for token in added), key=len, reverse=True
        )
        self._specials = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        empty_vocab_settings = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._unicode_steps = Tokenizer.from_str(
            json.dumps(settings | empty_vocab_settings)
        )

    def words(self, chunk: bytes) -> list[str]:
        """Split a chunk into normalized words. Each special token is returned unchanged as a separate word."""
        first, *rest = self._specials.split(chunk.decode(errors="replace"))
        words = self._plain_words(first)
        for i in range(0, len(rest), 2):
            words += [rest[i], *self._plain_words(rest[i + 1])]
        return words

    def _plain_words(self, text: str) -> list[str]:
        if text.isascii() or max(text) < _FIRST_COMBINING_MARK:
            return self._words.findall(text.lower() if self._lowers else text)
        if self._lowers:
            text = self._unicode_steps.normalizer.normalize_str(text)
        return [
            text[start:stop]
            for _, (start, stop) in self._unicode_steps.pre_tokenizer.pre_tokenize_str(
                text
            )
        ]
