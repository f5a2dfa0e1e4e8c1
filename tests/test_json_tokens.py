"""Tests that the strict JSON parser matches Python's parser on both its fast path and its general path."""

import json

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, struct, when

from tickloom.functions.json_tokens import (
    json_tokens,
    extract_number_token,
    decode_string_token,
)

KEYS = ("a", "b")

# Synthetic inputs covering valid and invalid cases for each parsing rule.
EDGE_CASE_TEXTS = [
    '{"a":1,"b":"x"}',
    '{"a": -1.5e+3, "b": null}',
    '{"a":1,"a":2}',
    '{"a":"1","b":true}',
    '{"a":"x,y}","b":"q\\"\\u00e9\\n"}',
    '{"a":"b","c":"a"}',
    '{"xa":1,"A":2}',
    '{"c":{"a":1},"b":[{"a":2}]}',
    '{"a":{"k":1,"k":2},"b":2}',
    '{"c":"\\"a\\":1"}',
    '{"\\u0061":1}',
    '{"a" : 1 , "b" :\t" x " }',
    ' \n{"a":1}\r\n',
    '{"a":123456789012345678901234567890123456789012345,\n"b":0.1234567890123456789}',
    '{"a":1e999}',
    '{"a":-1e999,"b":"Infinity","c":[]}',
    "{}",
    '{"a":1}{"a":2}',
    '{"a":1},{"a":2}',
    '{"a":1},{"seal":true}]',
    '{"a":"1|", "b":"|", "c":[]}',
    '{"a":"x:1}',
    '{"a":1:2}',
    "{1:2}",
    '{"a":1} x',
    '{"a":1}]',
    '{"a":1}\n}',
    '{"a":1,}',
    '{"a":01}',
    '{"a":1.}',
    '{"a":NaN}',
    '{"a":"tab\there"}',
    "{'a':1}",
    "{a:1}",
    '[{"a":1}]',
    '"{\\"a\\":1}"',
    '﻿{"a":1}',
    "null",
    "",
]


def parse_with_python(text: str):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        document = json.loads(text, parse_constant=reject_constant, parse_int=float)
    except ValueError:
        return None
    if not isinstance(document, dict):
        return None
    values = [document.get(key) for key in KEYS]
    return [
        (
            key in document,
            value if isinstance(value, float) else None,
            value if isinstance(value, str) else None,
        )
        for key, value in zip(KEYS, values)
    ]


def assert_matches_python_parser(spark, texts: list[str]) -> None:
    tokens = col("tokens")
    field_structs = (
        struct(
            tokens[key].isNotNull().alias("present"),
            extract_number_token(tokens[key]).cast("double").alias("number"),
            decode_string_token(tokens[key]).alias("text"),
        )
        for key in KEYS
    )
    parsed_df = (
        spark.createDataFrame([(text,) for text in texts], "text string")
        .withColumn("tokens", json_tokens("text", KEYS))
        .select("text", when(tokens.isNotNull(), array(*field_structs)))
    )
    for text, fields in parsed_df.collect():
        assert (fields and list(map(tuple, fields))) == parse_with_python(text), text


def test_edge_cases_match_python_parser(spark):
    assert_matches_python_parser(spark, EDGE_CASE_TEXTS)


@st.composite
def nearly_json(draw) -> str:
    """Generate a JSON object string, often with one character inserted, replaced or removed."""
    alphabet = 'ab1 .e-,:"{}[]\\é'
    scalars = (
        st.none()
        | st.booleans()
        | st.integers()
        | st.floats(-1e20, 1e20)
        | st.text(alphabet, max_size=4)
    )
    values = (
        scalars
        | st.lists(scalars, max_size=2)
        | st.dictionaries(st.sampled_from(KEYS), scalars)
    )
    document = draw(
        st.dictionaries(st.sampled_from([*KEYS, "c", "aa"]), values, min_size=1)
    )
    text = json.dumps(
        document,
        ensure_ascii=False,
        separators=draw(st.sampled_from([(",", ":"), (", ", ": ")])),
    )
    position = draw(st.integers(0, len(text)))
    return (
        text[:position]
        + draw(st.text(alphabet, max_size=1))
        + text[position + draw(st.integers(0, 1)) :]
    )


# Skip shrinking: it would run hundreds of Spark jobs, and the assertion already reports the failing input.
@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(nearly_json(), min_size=60, max_size=60))
def test_fuzzed_inputs_match_python_parser(spark, texts):
    assert_matches_python_parser(spark, texts)
