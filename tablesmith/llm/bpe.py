"""BPE encoding and decoding that matches the output of the ``tokenizers`` library.

Each task processes its partition in slices of ``PIECE_BYTES``. BPE merges are applied to all distinct words in a
slice at once using a pair occurrence index, and the ids are then copied to each occurrence of the word. Tokenization
requires no shuffle.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, make_valid_utf8
from pyspark.sql.types import StructType

from tablesmith.execution import spread
from tablesmith.llm.bpe_words import PreTokenizer, get_byte_buffers, split_into_chunks
from tablesmith.llm.pair_index import TOMBSTONE, MergeRules, PairIndex
from tablesmith.llm.pieces import iter_batch_slices, text_bytes

PIECE_BYTES = 6 << 20
CHUNKS_PER_BATCH = 10_000


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: visible Latin-1 maps to itself, the rest to U+0100 onward."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


def _concat_lists_by_group(parts: pa.ListArray, groups: pa.ListArray) -> pa.ListArray:
    """Concatenate consecutive lists in ``parts``, using the offsets of ``groups`` as boundaries."""
    return pa.ListArray.from_arrays(parts.offsets.take(groups.offsets), parts.values)


class BpeTokenizer:
    """A byte-level BPE tokenizer with an optional end-of-word suffix, loaded from a ``tokenizers`` JSON file.

    Special tokens in the input are recognised but never added, and texts are neither truncated nor padded.
    The file is read only on the driver.

    Rows are processed independently: null and duplicate keys are preserved, and an empty input produces an empty
    output. Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. A text larger than
    ``PIECE_BYTES`` is processed in its own slice.
    """

    def __init__(self, path: str | Path) -> None:
        config = json.loads(Path(path).read_bytes())
        model = config["model"]
        decoder = (config["decoder"] or {}).get("type")
        has_options = any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        if model["type"] != "BPE" or has_options or decoder not in (None, "ByteLevel"):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        vocab = model["vocab"]
        alphabet = _bytes_to_unicode()
        suffix = model.get("end_of_word_suffix") or ""
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]

        self._splitter = PreTokenizer(config)
        self._specials = special_tokens
        self._rules = MergeRules(np.array(rules, np.int64).reshape(-1, 3))
        self._byte_ids = np.array(
            [vocab[character] for character in alphabet], np.int32
        )
        self._last_byte_ids = np.array(
            [vocab[character + suffix] for character in alphabet], np.int32
        )

        # If no decoder is configured, decoding joins the raw vocabulary tokens with spaces.
        byte_map = {character: byte for byte, character in enumerate(alphabet)}
        id_to_bytes = {
            i: bytes(map(byte_map.get, token)) if decoder else token.encode()
            for token, i in vocab.items()
        }
        id_to_bytes |= {i: token.encode() for token, i in special_tokens.items()}
        self._spellings = pa.array(
            [id_to_bytes[i] for i in range(len(id_to_bytes))], pa.binary()
        )
        self._separator = b"" if decoder else b" "

    def encode(
        self, docs: DataFrame, key: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``key`` and the token ``ids`` of each text, without truncation."""
        return _map_arrow_batches(
            docs,
            key,
            text_bytes(text_col),
            lambda texts: [self._encode(texts)],
            "ids array<int>",
        )

    def decode(self, df: DataFrame, key: str = "doc_id", ids: str = "ids") -> DataFrame:
        """Return ``key`` and the ``decoded`` text. Null lists count as empty; null and unknown ids are skipped."""
        valid_ids = F.filter(
            coalesce(ids, array()), lambda i: i.between(0, len(self._spellings) - 1)
        )
        decoded_df = _map_arrow_batches(
            df,
            key,
            valid_ids.cast("array<int>"),
            lambda id_lists: [self._decode(id_lists)],
            "decoded binary",
        )
        return _cast_decoded_to_string(decoded_df)

    def encode_and_decode(
        self, docs: DataFrame, key: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``key``, the token ``ids`` and the ``decoded`` text, computed in a single Python pass."""

        def round_trip(texts: pa.Array) -> list[pa.Array]:
            ids = self._encode(texts)
            return [ids, self._decode(ids)]

        return _cast_decoded_to_string(
            _map_arrow_batches(
                docs,
                key,
                text_bytes(text_col),
                round_trip,
                "ids array<int>, decoded binary",
            )
        )

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        text_chunks = split_into_chunks(texts)
        chunks = text_chunks.values.dictionary_encode()
        chunk_words = self._split(chunks.dictionary)
        words = chunk_words.values.dictionary_encode()
        chunk_ids = _concat_lists_by_group(
            self._merge(words.dictionary).take(words.indices), chunk_words
        )
        return _concat_lists_by_group(chunk_ids.take(chunks.indices), text_chunks)

    def _split(self, chunks: pa.Array) -> pa.ListArray:
        batches = batched(
            map(self._splitter.words, chunks.to_numpy(zero_copy_only=False)),
            CHUNKS_PER_BATCH,
        )
        list_type = pa.list_(pa.string())
        return pa.chunked_array(
            [pa.array(batch, list_type) for batch in batches], list_type
        ).combine_chunks()

    def _merge(self, words: pa.Array) -> pa.ListArray:
        data, offsets = get_byte_buffers(words)
        symbols = self._byte_ids[data]
        symbols[offsets[1:] - 1] = self._last_byte_ids[data[offsets[1:] - 1]]
        for token, token_id in self._specials.items():
            if (word_index := words.index(token).as_py()) >= 0:
                symbols[offsets[word_index] : offsets[word_index + 1]] = TOMBSTONE
                symbols[offsets[word_index]] = token_id
        merged = PairIndex(symbols, offsets, self._rules).merge_all()
        positions = np.flatnonzero(merged != TOMBSTONE)
        return pa.ListArray.from_arrays(
            np.searchsorted(positions, offsets).astype(np.int32), merged[positions]
        )

    def _decode(self, ids: pa.ListArray) -> pa.Array:
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._spellings.take(ids.flatten())),
            self._separator,
        )


def _map_arrow_batches(
    df: DataFrame,
    key: str,
    value: Column,
    transform: Callable[[pa.Array], list[pa.Array]],
    columns: str,
) -> DataFrame:
    schema = StructType([df.schema[key], *StructType.fromDDL(columns)])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch["value"], PIECE_BYTES):
                yield pa.record_batch(
                    [batch["key"][row_slice], *transform(batch["value"][row_slice])],
                    schema.names,
                )

    return spread(df.select(col(key).alias("key"), value.alias("value"))).mapInArrow(
        process_partition, schema
    )


def _cast_decoded_to_string(df: DataFrame) -> DataFrame:
    return df.withColumn("decoded", make_valid_utf8(col("decoded").cast("string")))
