"""The second JSON parser. The damaged texts are made up for these tests."""

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablesmith.functions import deep_json
from tablesmith.functions.deep_json import parse_deep, within_parser_limits

SCRAPS = [
    "[",
    "]",
    "{",
    "}",
    ",",
    ":",
    '"',
    '"a"',
    '"]\\""',
    "1",
    "-",
    "null",
    "NaN",
    " ",
    "[[",
    "]]",
    '{"a":',
]
DOCUMENTS = st.recursive(
    st.none() | st.integers(0, 9) | st.text('[]{}"\\a'),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.text("a]"), inner, max_size=3),
)


def outcome(parse, text):
    try:
        return parse(text)
    except ValueError:
        return "refused"


@given(
    DOCUMENTS.map(json.dumps)
    | st.lists(st.sampled_from(SCRAPS), max_size=8).map("".join)
)
def test_parsing_in_layers_agrees_with_parsing_at_once(text):
    expected = outcome(lambda whole: json.loads(whole, parse_constant=int), f"[{text}]")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(deep_json, "LAYER_DEPTH", 2)
        assert outcome(lambda whole: parse_deep(whole, float), f"[{text}]") == expected


def test_what_is_too_deep_is_kept_as_its_text_but_still_checked():
    node = json.loads(within_parser_limits('{"a":' * 20_000 + "1" + "}" * 20_000))
    for _ in range(deep_json.LAYER_DEPTH - 1):
        node = node["a"]
    assert node.count("{") == 20_000 - deep_json.LAYER_DEPTH + 1
    assert within_parser_limits('{"a":' * 20_000 + "1," + "}" * 20_000) is None
