"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablesmith.execution import create_local_df
from tablesmith.llm.conversations import WORD, PrefixTrie, number_turns
from tablesmith.llm.queries import conversation_trie
from tablesmith.llm.queries_sql import CONVERSATION_TRIE
from tablesmith.llm.zfast import SYMBOL_BYTES, Paths, ZFastTrie, two_fattest
from tests.data import DataFolder, assert_matches_sql, assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_sequences(rows) -> dict[int, tuple]:
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {
        conv_id: tuple(turn[2:] for turn in sorted(conv_turns))
        for conv_id, conv_turns in turns.items()
        if conv_id is not None
    }


def reference_trie(sequences: dict[int, tuple]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(sequences.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
            children[turns[:depth]].update(turns[depth : depth + 1])
    leaf_counts = defaultdict(int)
    words_saved = defaultdict(int)
    nodes = []
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        conv_ids, parent = ids_by_prefix[prefix], (
            ids_by_prefix[prefix[:-1]][0] if prefix else None
        )
        leaf_counts[prefix] += not children[prefix]
        words_saved[prefix] += (
            (len(conv_ids) - 1) * len(re.findall(WORD, prefix[-1][1])) if prefix else 0
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(sequences[conv_id]) == len(prefix)
        )
        counts = (
            len(conv_ids),
            len(children[prefix]),
            leaf_counts[prefix],
            words_saved[prefix],
        )
        nodes.append(
            (
                conv_ids[0],
                len(prefix),
                parent,
                *counts,
                sha256(terminal_ids.encode()).hexdigest(),
            )
        )
        if prefix:
            leaf_counts[prefix[:-1]] += leaf_counts[prefix]
            words_saved[prefix[:-1]] += words_saved[prefix]
    return nodes


def build_trie(turns_df):
    return PrefixTrie.build(number_turns(turns_df)).with_end_digests()


def test_conversation_trie_matches_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        conversation_trie(spark, corpus_dir), DataFolder(corpus_dir), CONVERSATION_TRIE
    )


def test_two_fattest_returns_number_with_most_trailing_zeros():
    low, high = np.array([(low, high) for high in range(70) for low in range(high)]).T
    expected = [
        max(range(start + 1, end + 1), key=lambda number: number & -number)
        for start, end in zip(low, high)
    ]
    assert two_fattest(low, high).tolist() == expected


@settings(max_examples=200, deadline=None)
@given(
    st.sets(
        st.lists(st.sampled_from([0, 0, 0, 0, 1, 2]), max_size=24).map(tuple),
        min_size=1,
        max_size=40,
    )
)
def test_compacted_trie_contains_only_root_terminal_and_branching_nodes(words):
    words = sorted(words)
    trie = ZFastTrie(
        Paths(
            [
                b"".join(bytes([symbol]) * SYMBOL_BYTES for symbol in word)
                for word in words
            ]
        )
    )
    next_symbols = defaultdict(set)
    for word in words:
        for depth, symbol in enumerate(word):
            next_symbols[word[:depth]].add(symbol)
    prefixes = [
        words[word_index][:depth] for word_index, depth in zip(trie.witness, trie.depth)
    ]
    assert sorted(prefixes) == sorted(
        {
            (),
            *words,
            *(prefix for prefix in next_symbols if len(next_symbols[prefix]) > 1),
        }
    )
    for prefix, parent in zip(prefixes[1:], trie.parent[1:]):
        assert prefixes[parent] == max(
            (
                candidate
                for candidate in prefixes
                if candidate == prefix[:-1][: len(candidate)]
            ),
            key=len,
        )
    nodes, depths = trie.locate(np.arange(len(words)))
    assert [prefixes[node] for node in trie.end_of] == words
    assert nodes.tolist() == trie.end_of.tolist() and depths.tolist() == list(
        map(len, words)
    )


def test_trie_handles_edge_case_turns(spark):
    rows = [
        (conv_id, turn, "user", text)
        for conv_id in (1, 2)
        for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (None, 0, "user", "lost"),
        (3, None, None, None),
        (3, -5, "user", "b"),
        (4, 0, "", ""),
        (4, 0, "", ""),
    ]
    rows += [(5, 1, "user", text) for text in "dbca"] + [
        (6, turn, "user", text) for turn, text in enumerate("abcd")
    ]
    rows += [
        (7, 0, "a", "bc"),
        (8, 0, "ab", "c"),
        (2**63 - 1, 0, "a", "bc"),
        (9, None, "b", "x"),
        (9, None, "a", "y"),
    ]
    turns_df = with_conflicting_columns(
        create_local_df(spark, rows, TURN_SCHEMA)
    ).selectExpr("*", "1 AS turns", "2 AS path")
    assert_rows(build_trie(turns_df), reference_trie(reference_sequences(rows)))
    assert build_trie(turns_df.limit(0)).collect() == []
