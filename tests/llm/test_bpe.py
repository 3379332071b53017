import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablesmith.execution import create_local_df
from tablesmith.llm import bpe
from tablesmith.llm.bpe import BpeTokenizer, get_tokenizer_path
from tablesmith.llm.pair_index import MergeRules
from tablesmith.llm.queries import TOKENIZER, bpe_round_trip
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    read_parquet_rows,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = (
    *"aaeEsSt!!.1 '\n\t  \x1c\x85\xa0\xad²İßΣ\u0301\u0323\u180e\u2003\u3000\u1112\u1161中😀\U00031350",
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "</w>", "'ll", "the"),
)


@pytest.fixture(scope="module")
def tokenizer():
    return BpeTokenizer(get_tokenizer_path(TOKENIZER))


def reference_tokenize(name, texts) -> list[tuple]:
    hf_tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    encoded = (
        hf_tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    )
    return [
        (tuple(ids), hf_tokenizer.decode(ids, skip_special_tokens=False))
        for ids in encoded
    ]


def test_bpe_round_trip_matches_huggingface(spark, corpus_dir):
    rows = read_parquet_rows(corpus_dir, "documents")
    expected = [
        (
            row["doc_id"],
            len(ids),
            *(
                sha256(text.encode()).hexdigest()
                for text in (" ".join(map(str, ids)), decoded)
            ),
        )
        for row, (ids, decoded) in zip(
            rows, reference_tokenize(TOKENIZER, [row["text"] for row in rows])
        )
    ]
    assert sorted(bpe_round_trip(spark, corpus_dir).collect()) == sorted(expected)


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_texts_match_huggingface_across_chunks(spark, name, monkeypatch):
    monkeypatch.setattr(bpe, "PIECE_BYTES", 5000)
    rng = random.Random(0)
    fuzzed_rows = [
        (i, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 30))), None, None)
        for i in range(3000)
    ]
    rows = [*EDGE_CASE_DOCUMENTS, *fuzzed_rows]
    result_df = BpeTokenizer(get_tokenizer_path(name)).encode_and_decode(
        with_conflicting_columns(make_documents(spark, rows))
    )
    expected = [
        (row[0], *tokenized)
        for row, tokenized in zip(
            rows, reference_tokenize(name, [row[1] for row in rows])
        )
    ]
    assert Counter(
        (i, tuple(ids), text) for i, ids, text in result_df.collect()
    ) == Counter(expected)


def test_byte_level_round_trip_is_lossless(spark):
    byte_tokenizer = BpeTokenizer(get_tokenizer_path("byte_bpe_50k.json"))
    actual = byte_tokenizer.decode(
        byte_tokenizer.encode(make_documents(spark, EDGE_CASE_DOCUMENTS))
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    )


def test_decoding_skips_null_and_unknown_ids(spark, tokenizer):
    token_ids_df = create_local_df(
        spark,
        [(1, None), (2, [320, None, -1, 2**40, 321])],
        "doc_id long, ids array<long>",
    )
    assert sorted(tokenizer.decode(token_ids_df).collect()) == [
        (1, ""),
        (2, "a</w> b</w>"),
    ]


def test_encoding_empty_input_returns_no_rows(spark, tokenizer):
    assert tokenizer.encode(make_documents(spark, [])).collect() == []


def test_merge_rules_reject_forward_token_references():
    with pytest.raises(ValueError):
        MergeRules(np.array([(3, 0, 2), (0, 1, 3)]))
