"""Strict JSON parsing and serialization.

A *token* is the JSON text of one value, such as ``12.5``, ``"12.5"`` or ``null``. Unlike a typed ``from_json``,
tokens distinguish a missing key from a null value, and a number from a quoted number.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    length,
    lit,
    ltrim,
    map_entries,
    map_from_entries,
    regexp_replace,
    size,
    struct,
    substr,
    substring,
    substring_index,
    to_json,
    transform,
    try_parse_json,
    when,
)

from tickloom.functions.checks import is_finite

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
_STRING_CONTENT = r'(?:[^"\\]++|\\.?)*+'

# Match a flat, single-line object with no escapes, commas or closing braces in its strings. This covers most feed data.
_PLAIN_STRING = r'"[^"\\,}\x00-\x1f]*+"'
_PLAIN_MEMBER = rf"{_PLAIN_STRING}: ?+(?:{_NUMBER}|{_PLAIN_STRING}|null|true|false)"
_PLAIN_OBJECT = rf"^\{{{_PLAIN_MEMBER}(?:, ?+{_PLAIN_MEMBER})*+\}}\z"


# Cached because building this expression takes hundreds of JVM calls.
@cache
def json_tokens(column: str, keys: tuple[str, ...]) -> Column:
    """Extract the tokens for the given top-level keys into a struct, with null for missing keys.

    The struct itself is null unless ``column`` is a single valid JSON object. Duplicate keys use the last
    value. Plain flat objects are split on commas, which is much faster than parsing them.
    """
    text = col(column)

    def extract_plain_token(key: str) -> Column:
        key_prefix = f'"{key}":'
        token = substring_index(substring_index(text, key_prefix, -1), ",", 1)
        return when(
            text.contains(key_prefix), ltrim(substring_index(token, "}", 1))
        ).alias(key)

    def select_keys(members: Column) -> Column:
        return when(
            members.isNotNull(), struct(*(members[key].alias(key) for key in keys))
        )

    parsed = _evaluate_once(parse_json_members(text), select_keys)
    return when(
        text.rlike(_PLAIN_OBJECT), struct(*map(extract_plain_token, keys))
    ).otherwise(parsed)


def parse_json_members(text: Column) -> Column:
    """Map each top-level key to its last token, or return null if ``text`` is not a single valid JSON object.

    This works around two ``from_json`` limitations. It returns the same string for ``"12"`` and ``12``, so they are
    first marked as ``"|12"`` and ``"12|"``. It also ignores content after the first value, so the text is wrapped
    in an array and followed by a sentinel object, whose unmarked key cannot occur in the marked input.
    """
    marked = regexp_replace(
        text, rf'(?s)"({_STRING_CONTENT})"?|(?<=:)[ \t\r\n]*+({_NUMBER})', '"$2|$1"'
    )
    has_braces = text.rlike(r"(?s)^\s*+\{.*\}\s*+\z")
    with_sentinel = when(has_braces, concat(lit("["), marked, lit(',{"seal":true}]')))

    def unwrap_if_valid(items: Column) -> Column:
        return when(
            get(items, 1)["seal"].isNotNull(),
            _strip_markers(map_entries(get(items, 0))),
        )

    return _evaluate_once(
        from_json(with_sentinel, "array<map<string, string>>", _STANDARD_JSON),
        unwrap_if_valid,
    )


def normalise_json_shape(text: Column) -> Column:
    """Replace string values and digit sequences in plain objects with ``1``, preserving keys and value types."""
    value_pattern = r'(?<=")[^",}]++(?="[,}])|\d++(?=[-+.eE\d]*+[,}])'
    return when(
        text.rlike(_PLAIN_OBJECT), regexp_replace(text, value_pattern, "1")
    ).otherwise(text)


def _strip_markers(members: Column) -> Column:
    """Remove the type markers from parsed entries and return a map of keys to tokens."""

    def is_last_occurrence(member: Column, index: Column) -> Column:
        return ~array_contains(
            F.slice(members["key"], index + 2, size(members)), member["key"]
        )

    def unmark_member(member: Column) -> Column:
        value = coalesce(member["value"], lit("null"))
        marked_token = when(
            value.startswith("|") | value.endswith("|"), encode_string_token(value)
        ).otherwise(value)
        token = regexp_replace(
            marked_token, rf'(")\|({_STRING_CONTENT}")|"({_NUMBER})\|"', "$1$2$3"
        )
        return struct(substr(member["key"], lit(2)), token)

    has_duplicate_keys = size(array_distinct(members["key"])) < size(members)
    deduplicated = when(
        has_duplicate_keys, F.filter(members, is_last_occurrence)
    ).otherwise(members)
    return map_from_entries(transform(deduplicated, unmark_member))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return transform(array(value), func)[0]


def token_kind(token: Column) -> Column:
    """Classify a token as text, boolean, array, object, integer or number (with a fraction or exponent), or null."""
    return (
        when(token == "null", None)
        .when(token.startswith('"'), "text")
        .when(token.isin("true", "false"), "boolean")
        .when(token.startswith("["), "array")
        .when(token.startswith("{"), "object")
        .when(token.rlike("[.eE]"), "number")
        .otherwise("integer")
    )


def extract_number_token(token: Column) -> Column:
    """Return the token if it is a JSON number, otherwise null."""
    first_char = substring(token, 1, 1)
    return when(first_char.between("0", "9") | (first_char == "-"), token)


def decode_string_token(token: Column) -> Column:
    """Return the unescaped content of a JSON string token, or null for other token types."""
    content = when(
        token.contains("\\"), try_parse_json(token).cast("string")
    ).otherwise(_strip_delimiters(token))
    return when(token.startswith('"'), content)


def encode_string_token(text: Column) -> Column:
    """Encode a string as a quoted and escaped JSON token."""
    return _strip_delimiters(to_json(array(text)))


def encode_number_token(number: Column) -> Column:
    """Encode a number as a token, with no fraction for integers. NaN and infinity are invalid JSON and return null."""
    integer = number.try_cast("bigint")
    return when(integer == number, integer.cast("string")).when(
        is_finite(number), number.cast("string")
    )


def build_json_object(**tokens: Column) -> Column:
    """Build a JSON object string from the given tokens, writing nulls explicitly."""
    members = (
        concat(lit(f'"{key}":'), coalesce(token, lit("null")))
        for key, token in tokens.items()
    )
    return concat(lit("{"), concat_ws(",", *members), lit("}"))


def _strip_delimiters(text: Column) -> Column:
    return substring(text, 2, length(text) - 2)
