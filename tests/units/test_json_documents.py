"""Check JSON profiling, diffing and splitting against reference implementations, using synthetic valid and malformed documents."""

import json
import random
import re
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from tablesmith.execution import create_local_df
from tablesmith.functions import json_text, json_walks
from tablesmith.operators import json_documents
from tablesmith.operators.json_documents import (
    LEVELS_PER_PASS,
    diff_documents,
    shape_profile,
)
from tablesmith.queries import documents
from tablesmith.sources import crawl_files
from tests.data import assert_rows, get_query_plan
from tests.queries.test_documents import diff_json, walk_json_structure

SCALARS = [
    None,
    True,
    False,
    0,
    1,
    1.0,
    -0.0,
    2.5,
    10**30,
    "",
    "1",
    "true",
    "é😀",
    "{",
    "[1]",
]
VALUES = st.recursive(
    st.sampled_from(SCALARS) | st.text('[]{}",:\\\n a'),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text('a}"'), children, max_size=3),
)


def make_random_object(rng: random.Random, depth: int = 3) -> dict:
    def make_value(depth: int):
        kind = rng.random() if depth else 1
        if kind < 0.45:
            return (
                make_random_object(rng, depth - 1)
                if kind < 0.35
                else json.dumps(make_random_object(rng, depth - 1))
            )
        return (
            [make_value(depth - 1) for _ in range(rng.randrange(4))]
            if kind < 0.75
            else rng.choice(SCALARS)
        )

    return {
        key: make_value(depth)
        for key in rng.sample(["a", "b", "a.b", "a[0]", ""], rng.randrange(6))
    }


def make_nested_object(leaf, depth: int) -> dict:
    return {"a": [make_nested_object(leaf, depth - 1), 1]} if depth else leaf


def reference_profile(texts) -> list[tuple]:
    node_counts = Counter(
        node
        for text in texts
        for node in {entry[:2] for entry in walk_json_structure(json.loads(text))}
    )
    return [(*node, count) for node, count in node_counts.items()]


def reference_diffs(pairs) -> list[tuple]:
    return [
        (pair_id, *entry)
        for pair_id, old, new in pairs
        for entry in diff_json(json.loads(old), json.loads(new))
    ]


def test_spark_parsable_documents_are_traversed_to_any_depth_without_python_udfs(spark):
    rng = random.Random(0)
    nested_objects = [
        make_nested_object(leaf, LEVELS_PER_PASS + 2)
        for leaf in (1, json.dumps({"held": json.dumps({"again": []})}))
    ]
    objects = [*(make_random_object(rng) for _ in range(300)), *nested_objects]
    texts = [json.dumps(obj, indent=rng.choice([None, 1])) for obj in objects]
    rows = [("e", text) for text in [*texts, None, "", "[{}]", '{"cut', "7"]]
    profile_df = shape_profile(
        create_local_df(spark, rows, "endpoint string, body string"), "endpoint"
    )
    assert_rows(
        profile_df.select("json_path", "node_kind", "n_files"), reference_profile(texts)
    )
    pairs = [
        (pair_id, *pair)
        for pair_id, pair in enumerate(
            [*zip(texts, texts[1:]), *zip(texts[:50], texts)]
        )
    ]
    diff_df = diff_documents(
        create_local_df(spark, pairs, "pair int, old string, new string"), "old", "new"
    )
    assert_rows(diff_df, reference_diffs(pairs))
    assert not re.search(
        "Python|Arrow", get_query_plan(profile_df) + get_query_plan(diff_df)
    )


def test_profile_and_diff_include_documents_that_spark_rejects_or_would_alter(spark):
    duplicate_key_json = '{"a": 1, "a": [true], "b": 2}'
    lone_surrogates = [r'{"a": "\ud800"}', r'{"a": "\udc00"}']
    texts = [
        duplicate_key_json,
        duplicate_key_json,
        json.dumps({"a": duplicate_key_json}),
        '{"a": "{no}"}',
        *lone_surrogates,
        "{}",
    ]
    df = create_local_df(
        spark,
        [("e", text) for text in [*texts, "{no}"]],
        "endpoint string, body string",
    )
    assert_rows(
        shape_profile(df, "endpoint").select("json_path", "node_kind", "n_files"),
        reference_profile(texts),
    )
    pairs = [
        (pair_id, *pair)
        for pair_id, pair in enumerate(zip(texts, [*texts[1:], '{"a": 1}']))
    ]
    diff_df = diff_documents(
        create_local_df(spark, pairs, "pair int, old string, new string"), "old", "new"
    )
    assert_rows(diff_df, reference_diffs(pairs))


def test_queries_skip_python_fallback_for_typical_files(spark, small_data, monkeypatch):
    monkeypatch.setattr(json_documents, "_walk_refused", None)
    monkeypatch.setattr(crawl_files, "_second_opinion", None)
    assert all(
        query(spark, small_data.dir).count()
        for query in (documents.json_diff, documents.json_shape_profile)
    )


@given(VALUES, st.sampled_from([None, 0, 2]))
def test_extracted_json_fragments_parse_to_original_values(value, indent):
    text = f" {json.dumps(value, indent=indent, ensure_ascii=False)}\r\n"
    assert [json.loads(item) for item in json_text.items(text)] == (
        value if isinstance(value, list) else []
    )
    parsed_members = {
        key: json.loads(member) for key, member in json_text.members(text).items()
    }
    assert parsed_members == (value if isinstance(value, dict) else {})
    assert (
        json.loads(line := json_text.on_one_line(text)) == value
        and len(line.splitlines()) == 1
    )
    assert json_walks.skeleton(text) == [] or isinstance(value, dict)
