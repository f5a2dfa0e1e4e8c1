"""Detects credentials in text using three regex patterns and a conditional random field (CRF).

The patterns produce reliable, auditable spans. The CRF assigns each token a BIO (begin, inside, outside) tag to catch
secrets that the patterns miss. Scanning is a single pass over the full texts and requires no shuffle.
Invalid UTF-8 bytes are replaced with U+FFFD, both when scanning and in the output.
"""

import re
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, make_valid_utf8

from tickloom.llm.batches import split_by_bytes
from tickloom.llm.crf import BEGIN, INSIDE, OUTSIDE, ChainCrf, fit_crf
from tickloom.llm.sampling import bounded_sample, uniform_hash
from tickloom.llm.secret_examples import Example, generate_secret_examples
from tickloom.llm.secret_features import Tokens
from tickloom.llm.text import decodable_text

KINDS = ("assign", "access", "hex", "crf")

TRAINING_EXAMPLES = 4000
MAX_PASSAGES = 400
PASSAGE_CHARS = 1000

# Patterns for an assignment to a credential-like name, a cloud access key ID, and a long hex string.
_ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS = r"AKIA[A-Z0-9]{16,}"
_HEX = r"[0-9a-f]{24,}"
_MIN_ASSIGNED_CHARS = 6

_BYTES_AT_ONCE = 2**20


class Span(NamedTuple):
    """A detected secret, as zero-based code point offsets ``[start, end)``. An ``assign`` span includes the name."""

    kind: str
    start: int
    end: int


def train_secret_tagger(
    docs: DataFrame,
    examples: int = TRAINING_EXAMPLES,
    max_passages: int = MAX_PASSAGES,
    seed: int = 0,
    passage_chars: int = PASSAGE_CHARS,
) -> ChainCrf:
    """Train the CRF on synthetic secrets injected into passages from at most ``max_passages`` sampled documents.

    Each passage is up to ``passage_chars`` characters from anywhere in a document. The passages provide
    corpus-specific negative examples, but training also works without any.
    """
    return fit_secret_tagger(
        generate_secret_examples(
            sample_benign_passages(docs, max_passages, passage_chars, seed),
            examples,
            seed,
        )
    )


def sample_benign_passages(
    docs: DataFrame,
    max_passages: int = MAX_PASSAGES,
    passage_chars: int = PASSAGE_CHARS,
    seed: int = 0,
) -> list[str]:
    """Return one passage per sampled document, at an offset in the full text derived from a hash of its ID.

    Passages that overlap a pattern match are dropped. Matching uses the full text, as a truncated secret may not match.
    """
    if passage_chars < 1:
        raise ValueError("passage_chars must be at least 1")

    def extract_passage(text: str, offset_fraction: float) -> str | None:
        start = int(offset_fraction * max(len(text) - passage_chars + 1, 0))
        end = start + passage_chars
        return (
            None
            if any(
                span.start < end and start < span.end
                for span in find_pattern_spans(text)
            )
            else text[start:end]
        )

    @arrow_udf("string")
    def passage_udf(texts: pa.Array, fractions: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_passage(text.as_py(), fraction.as_py())
                for text, fraction in zip(texts, fractions)
            ],
            pa.string(),
        )

    offset_fraction = uniform_hash(lit("offset"), lit(seed), "doc_id")
    passages = docs.select(
        "doc_id", passage_udf(decodable_text(), offset_fraction).alias("passage")
    )
    return [
        row.passage
        for row in bounded_sample(passages, max_passages, seed).collect()
        if row.passage is not None
    ]


def fit_secret_tagger(examples: Sequence[Example]) -> ChainCrf:
    """Fit the CRF on texts with labeled secret spans."""
    tokens = Tokens([text.encode() for text, _ in examples])
    tags = np.full(len(tokens.starts), OUTSIDE)
    for offset, (text, spans) in zip(tokens.text_starts, examples):
        for span in spans:
            start, stop = (
                bisect_right(tokens.starts, offset + len(text[:char_idx].encode()) - 1)
                for char_idx in span
            )
            tags[start:stop] = np.where(np.arange(start, stop) == start, BEGIN, INSIDE)
    return fit_crf(list(tokens.features()), tags, tokens.per_text)


def find_secrets(docs: DataFrame, tagger: ChainCrf) -> DataFrame:
    """Return ``doc_id`` and the detected ``spans`` for each input row.

    Spans are sorted by start offset, then by ``KINDS`` order, and spans of different kinds may overlap.
    Null or empty text yields no spans.
    """

    @arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def scan_udf(texts: pa.Array) -> pa.Array:
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        chunk_results = (
            scan_texts(texts[chunk].to_pylist(), tagger)
            for chunk in split_by_bytes(texts, _BYTES_AT_ONCE)
        )
        return pa.array(
            [spans for result in chunk_results for spans in result], pa.list_(span_type)
        )

    return docs.select("doc_id", scan_udf(decodable_text()).alias("spans"))


def redact_secrets(
    docs: DataFrame, tagger: ChainCrf, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret in ``docs`` with ``mask``. Overlapping spans share one mask, and null text stays null."""

    @arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        results = []
        for chunk in split_by_bytes(texts, _BYTES_AT_ONCE):
            originals = texts[chunk].to_pylist()
            spans_by_text = scan_texts([text or "" for text in originals], tagger)
            results += [
                _mask_spans(text, spans, mask) if spans else text
                for text, spans in zip(originals, spans_by_text)
            ]
        return pa.array(results, pa.string())

    return docs.withColumn("text", redact_udf(make_valid_utf8("text")))


def scan_texts(texts: Sequence[str], tagger: ChainCrf) -> list[list[Span]]:
    """Return each text's pattern spans, plus any CRF spans not contained in a pattern span."""
    return [
        _merge_spans(find_pattern_spans(text), crf_spans)
        for text, crf_spans in zip(texts, find_tagged_spans(texts, tagger))
    ]


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each pattern."""
    assignments = (
        match
        for match in re.finditer(_ASSIGN, text, re.ASCII)
        if len(match[1]) >= _MIN_ASSIGNED_CHARS
    )
    matches_by_kind = zip(
        KINDS, (assignments, re.finditer(_ACCESS, text), re.finditer(_HEX, text))
    )
    return _sort_spans(
        [
            Span(kind, *match.span())
            for kind, matches in matches_by_kind
            for match in matches
        ]
    )


def find_tagged_spans(texts: Sequence[str], tagger: ChainCrf) -> list[list[Span]]:
    """Return the spans of consecutive tokens that Viterbi decoding tags as a secret in each text."""
    tokens = Tokens([text.encode() for text in texts])
    tags = tagger.decode(
        tagger.scores(values for values, _ in tokens.features()), tokens.text_no
    )
    secret_indices = np.flatnonzero(tags != OUTSIDE)
    text_indices = tokens.text_no[secret_indices]
    is_start = (
        (tags[secret_indices] == BEGIN)
        | (np.diff(secret_indices, prepend=-2) > 1)
        | (np.diff(text_indices, prepend=-1) != 0)
    )

    continuation_offsets = np.flatnonzero(
        np.frombuffer(tokens.data, np.uint8) >> 6 == 0b10
    )
    byte_offsets = (
        tokens.text_starts[text_indices[is_start]],
        tokens.starts[secret_indices[is_start]],
        tokens.ends[secret_indices[np.roll(is_start, -1)]],
    )
    text_starts, starts, ends = (
        offset - np.searchsorted(continuation_offsets, offset)
        for offset in byte_offsets
    )
    spans_by_text = [[] for _ in texts]
    for text_idx, start, end in zip(
        text_indices[is_start], starts - text_starts, ends - text_starts
    ):
        spans_by_text[text_idx].append(Span("crf", int(start), int(end)))
    return spans_by_text


def _sort_spans(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _merge_spans(pattern_spans: list[Span], crf_spans: list[Span]) -> list[Span]:
    starts = [span.start for span in pattern_spans]
    max_ends = list(accumulate((span.end for span in pattern_spans), max, initial=0))
    return _sort_spans(
        pattern_spans
        + [
            span
            for span in crf_spans
            if span.end > max_ends[bisect_right(starts, span.start)]
        ]
    )


def _mask_spans(text: str, spans: Sequence[Span], mask: str) -> str:
    pieces, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            pieces += [text[cursor : span.start], mask]
        cursor = max(cursor, span.end)
    return "".join([*pieces, text[cursor:]])
