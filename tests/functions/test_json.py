import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lodgemart.functions.json import (
    entries,
    first_entry,
    parse_json_array,
    parse_json_object,
    json_scalar,
    member_scalar,
    parse_nested_object,
    scalar,
)
from tests.support.compare import evaluate

# The malformed documents in this file are synthetic test data.
MALFORMED_JSON = [
    '{"a": 1',
    '{"a": 1} x',
    '{"a": 1}{"a": 2}',
    '{"a": 1},{"end":"end"}',
    '{"a": 1}]',
    '{"a": 1,}',
    "{'a': 1}",
    "{a: 1}",
    '{"a": 1, 2: 3}',
    '{"a": 01}',
    '{"a": 1.}',
    '{"a": +1}',
    '{"a": NaN}',
    '{"a": True}',
    '{"a": "\\x"}',
    '{"a": "line\nbreak"}',
    "",
]


def test_json_scalar_preserves_literal_text(spark):
    expected = {
        '{"a": "text"}': "text",
        '{"a": ""}': "",
        '{"a": 1.50}': "1.50",
        '{"a": -1E+3}': "-1E+3",
        '{"a": 123456789012345678901234567890}': "123456789012345678901234567890",
        '{"a": false}': "false",
        '{"a": "{}"}': "{}",
        '{"a": "null"}': "null",
        '{"a": "=x"}': "=x",
        '{"\\u0061": "q\\"\\u00e9\\\\"}': 'q"é\\',
        ' \n{ "a" :\t7 } ': "7",
    }
    assert evaluate(spark, json_scalar("value", "a"), expected) == list(
        expected.values()
    )


def test_json_scalar_returns_null_for_containers_nulls_and_missing_keys(spark):
    documents = [
        '{"a": {}}',
        '{"a": [1]}',
        '{"a": null}',
        '{"A": 1}',
        '{"b": {"a": 1}}',
        "7",
        None,
    ]
    assert set(evaluate(spark, json_scalar("value", "a"), documents)) == {None}


def test_parse_json_object_returns_null_for_malformed_json(spark):
    assert evaluate(spark, parse_json_object("value"), MALFORMED_JSON) == [None] * len(
        MALFORMED_JSON
    )


def test_json_scalar_uses_first_occurrence_of_duplicate_key(spark):
    documents = ['{"a": 1, "a": 2}', '{"a": null, "a": 2}', '{"a": [], "a": 2}']
    assert evaluate(spark, json_scalar("value", "a"), documents) == ["1", None, None]


def test_json_scalar_tries_keys_in_order_and_accepts_empty_string(spark):
    documents = [
        '{"en-us": "b", "pt-br": "a"}',
        '{"pt-br": {}, "en-us": "b"}',
        '{"pt-br": ""}',
    ]
    assert evaluate(spark, json_scalar("value", "pt-br", "en-us"), documents) == [
        "a",
        "b",
        "",
    ]


def test_first_entry_returns_index_zero_of_arrays_and_objects(spark):
    documents = [
        '[{"id": 77}, {"id": 1}]',
        '{"1": {"id": 1}, "0": {"id": 78}}',
        "[]",
        '["{}"]',
    ]
    first_id = member_scalar(parse_nested_object(first_entry("value")), "id")
    assert evaluate(spark, first_id, documents) == ["77", "78", None, None]


def test_entries_of_arrays_and_objects(spark):
    documents = ['["a", 3, null, [4]]', '{"x": "a", "y": 3, "x": "b"}', '"a"']
    actual = evaluate(spark, F.transform(entries("value"), scalar), documents)
    assert actual == [["a", "3", None, None], ["a", "3"], None]


def test_long_documents_are_fully_parsed(spark):
    document = json.dumps({"padding": 'x"\\' * 100_000, "a": "last"})
    assert evaluate(spark, json_scalar("value", "a"), [document, document[:-1]]) == [
        "last",
        None,
    ]


JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(-1e30, 1e30)
    | st.text('a1"\\:,{]é='),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text("a0"), children, max_size=3),
    max_leaves=6,
)


@st.composite
def damaged_arrays(draw):
    text = json.dumps(
        draw(st.lists(JSON_VALUES, max_size=4)), ensure_ascii=draw(st.booleans())
    )
    position = draw(st.integers(0, len(text)))
    insertion = draw(
        st.sampled_from(["", "", '"', ",", ":", "]", "}", "0", "-", "e", "\\", " "])
    )
    return text[:position] + insertion + text[position + draw(st.integers(0, 1)) :]


def parse_scalars_with_stdlib(text):
    try:
        parsed = json.loads(text, parse_int=str, parse_float=str)
    except ValueError:
        return None
    if not isinstance(parsed, list):
        return None
    stringified = [
        json.dumps(item) if isinstance(item, bool) else item for item in parsed
    ]
    return [item if isinstance(item, str) else None for item in stringified]


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(st.lists(damaged_arrays(), min_size=20, max_size=20))
def test_parse_json_array_matches_stdlib(spark, documents):
    actual = evaluate(spark, F.transform(parse_json_array("value"), scalar), documents)
    assert actual == [parse_scalars_with_stdlib(text) for text in documents]
