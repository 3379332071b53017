import random
from functools import reduce

import pytest
import regex
import xxhash
from pyspark.sql.functions import element_at, expr, lit

from tablesmith.llm.queries import document_fingerprints
from tablesmith.llm.winnowing import (
    CHARACTER_PATTERN,
    Winnowing,
    format_fingerprint,
    jaccard_similarity,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    evaluate_column,
    make_documents,
    generate_text,
    uses_python_udf,
    read_parquet_rows,
    with_conflicting_columns,
)


def reference_fingerprints(text, k, window, token_pattern) -> list[tuple[int, int]]:
    tokens = regex.findall(token_pattern, (text or "").lower()) or [text or ""]
    token_hashes = [xxhash.xxh64_intdigest(token.encode(), 42) for token in tokens]
    kgrams = (
        token_hashes[start : start + k]
        for start in range(max(1, len(token_hashes) - k + 1))
    )
    unsigned_hashes = (
        reduce(
            lambda acc, token_hash: (acc << 1 | acc >> 63) % 2**64 ^ token_hash, kgram
        )
        for kgram in kgrams
    )
    hashes = [(value + 2**63) % 2**64 - 2**63 for value in unsigned_hashes]
    windows = (
        range(len(hashes))[start : start + window]
        for start in range(max(1, len(hashes) - window + 1))
    )
    return [
        (pos, hashes[pos])
        for pos in sorted(
            {min(reversed(positions), key=hashes.__getitem__) for positions in windows}
        )
    ]


@pytest.mark.parametrize(
    "winnowing, token",
    [
        (Winnowing(), r"\p{Han}|[\p{L}\p{M}\p{N}]+"),
        (Winnowing(3, 4, CHARACTER_PATTERN), CHARACTER_PATTERN),
    ],
    ids=["words", "characters"],
)
def test_fingerprints_match_brute_force_reference(spark, winnowing, token):
    texts = [
        *(generate_text(num_words, num_words) for num_words in range(70)),
        *EDGE_CASE_TEXTS[: 6 if token == CHARACTER_PATTERN else None],
    ]
    actual = evaluate_column(spark, texts, winnowing.fingerprint("text"))
    assert actual == [
        reference_fingerprints(text, winnowing.k, winnowing.window, token)
        for text in texts
    ]


def test_query_fingerprints_full_text_of_each_document(spark, corpus_dir):
    expected = []
    for row in read_parquet_rows(corpus_dir, "documents"):
        fingerprints = reference_fingerprints(
            row["text"], Winnowing.k, Winnowing.window, r"\p{Han}|[\p{L}\p{M}\p{N}]+"
        )
        expected.append(
            (
                row["doc_id"],
                " ".join(
                    f"{position}:{value % 2**64:x}" for position, value in fingerprints
                ),
            )
        )
    actual = document_fingerprints(spark, corpus_dir)
    assert sorted(actual.collect()) == sorted(expected) and not uses_python_udf(actual)


def test_fingerprints_cover_end_of_20mb_text(spark):
    text = expr("repeat('seventeen different words follow another ', 500000 + int(id))")
    ((last_fingerprint,),) = (
        spark.range(1).select(element_at(Winnowing().fingerprint(text), -1)).collect()
    )
    assert last_fingerprint.position >= 2_500_000 - Winnowing().guarantee


def test_ties_select_rightmost_hash(spark):
    (fingerprints,) = evaluate_column(
        spark, ["a " * 9], Winnowing(k=2, window=4).fingerprint("text")
    )
    assert [fp.position for fp in fingerprints] == [3, 4, 5, 6, 7]


def test_locates_all_shared_passages_at_guarantee_threshold(spark):
    winnowing, rng = Winnowing(), random.Random(0)
    passages = [
        generate_text(seed, winnowing.guarantee, "bb")
        for seed in range(50)
        for _ in range(2)
    ]
    offsets = [rng.randint(0, 40) for _ in passages]
    texts = [
        f"{generate_text(i, offsets[i])} {passage}, {generate_text(-i, 15)}"
        for i, passage in enumerate(passages)
    ]
    actual = evaluate_column(spark, texts, winnowing.fingerprint("text"))
    aligned = [
        {(fp.position - offset, fp.hash) for fp in fingerprints}
        for fingerprints, offset in zip(actual, offsets)
    ]
    assert all(left & right for left, right in zip(aligned[::2], aligned[1::2]))


def test_jaccard_similarity_reflects_text_overlap(spark):
    first, second, third = (generate_text(seed, 600) for seed in range(3))
    texts = [f"{first}\n{second}!".upper(), f"{first} {third}", third, None]
    base = Winnowing().fingerprint(lit(f"{first} {second}"))
    actual = evaluate_column(
        spark, texts, jaccard_similarity(base, Winnowing().fingerprint("text"))
    )
    assert actual == [1, pytest.approx(1 / 3, abs=0.05), 0, 0]


def test_null_is_treated_as_empty_text(spark):
    null, empty, punctuation = evaluate_column(
        spark, [None, "", "?!"], format_fingerprint(Winnowing().fingerprint("text"))
    )
    assert null == empty != punctuation


def test_marks_preserves_edge_case_rows_without_python_udf(spark):
    fingerprints_df = Winnowing().marks(
        with_conflicting_columns(
            make_documents(spark, EDGE_CASE_DOCUMENTS).repartition(2)
        )
    )
    assert fingerprints_df.columns == [
        "doc_id",
        "position",
        "hash",
    ] and not uses_python_udf(fingerprints_df)
    assert {
        row.doc_id for row in fingerprints_df.select("doc_id").distinct().collect()
    } == {row[0] for row in EDGE_CASE_DOCUMENTS}
    assert Winnowing().marks(make_documents(spark, [])).collect() == []
