"""Shared column expressions for document text."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    decode,
    encode,
    is_valid_utf8,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    translate,
    when,
)


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name), lit(""))


def decodable_text(col_name: str = "text") -> Column:
    """Like :func:`text_or_empty`, but replace invalid UTF-8 bytes with U+FFFD so that Python can decode the text."""
    return make_valid_utf8(text_or_empty(col_name))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, so that the result is independent of locale and Unicode version."""

    def translate_to_lower(column: Column) -> Column:
        return translate(column, string.ascii_uppercase, string.ascii_lowercase)

    # Latin-1 maps every byte to a character, so invalid UTF-8 bytes round-trip unchanged.
    bytewise_lower = encode(
        translate_to_lower(decode(text.cast("binary"), "ISO-8859-1")), "ISO-8859-1"
    ).cast("string")
    # Fast path: on pure ASCII, F.lower is equivalent and many times faster.
    is_ascii = octet_length(text) == length(text)
    return (
        when(~is_valid_utf8(text), bytewise_lower)
        .when(is_ascii, lower(text))
        .otherwise(translate_to_lower(text))
    )
