"""Language-agnostic, document-level text statistics used for quality scoring."""

import operator
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# The ASCII character class that each statistic counts, as a fraction of the text's bytes.
_CHARACTER_SHARES = {
    "lower_share": string.ascii_lowercase,
    "upper_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "space_share": string.whitespace,
    "stop_share": ".?",
    "pause_share": ",;:",
    "exclamation_share": "!",
    "symbol_share": "#$%&*+=@\\^_`|~",
    "bracket_share": "<>[]{}",
}

STATISTICS = (
    "n_words",
    "mean_word_bytes",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "words_per_line",
    "distinct_line_share",
    "finished_line_share",
    "compression_ratio",
    "non_ascii_share",
    *_CHARACTER_SHARES,
)

_MEMBERSHIP = np.array(
    [
        [byte > 127, *(chr(byte) in chars for chars in _CHARACTER_SHARES.values())]
        for byte in range(256)
    ],
    float,
)


def text_statistics(text: Column) -> Column:
    """Return a struct with one double field per name in ``STATISTICS``. All fields are zero for null or empty text."""

    @arrow_udf(", ".join(f"{name} double" for name in STATISTICS))
    def statistics_udf(texts: pa.Array) -> pa.Array:
        stats = np.array(
            [_compute_statistics(text.as_py() or b"") for text in texts]
        ).reshape(-1, len(STATISTICS))
        return pa.StructArray.from_arrays(
            list(np.ascontiguousarray(stats.T)), STATISTICS
        )

    return statistics_udf(text.cast("binary"))


def _compute_statistics(text: bytes) -> list[float]:
    if not text:
        return [0.0] * len(STATISTICS)
    words = text.lower().split()
    word_counts = Counter(words)
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    return [
        len(words),
        len(text) / n_words,
        len(word_counts) / n_words,
        max(word_counts.values(), default=0) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        len(words) / n_lines,
        len(set(lines)) / n_lines,
        sum(line.endswith((b".", b"?", b'"')) for line in lines) / n_lines,
        len(zlib.compress(text, 1)) / len(text),
        *(
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            @ _MEMBERSHIP
            / len(text)
        ),
    ]
