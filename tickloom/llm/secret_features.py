"""Tokenise texts and extract features from each token's shape, neighbours and file type.

A token is a run of letters, digits and non-ASCII characters. A *gap* is the run of separators between two tokens.
All texts in a batch are concatenated into one byte buffer, so each feature takes only a few array operations.
"""

import string
from collections.abc import Iterator, Sequence

import numpy as np

from tickloom.llm.batches import start_offsets, segment_sums

# Each byte belongs to one character class. A token or gap is summarised by a bitmask of the classes it contains.
_TOKEN_CLASSES = (
    string.digits.encode(),
    b"abcdef",
    string.ascii_lowercase[6:].encode(),
    b"ABCDEF",
    string.ascii_uppercase[6:].encode(),
    bytes(range(128, 256)),
)
_SEPARATOR_CLASSES = (b" \t", b"\r\n", b"=", b":", b"\"'`", b"_-", b".", b"+/", b"@")
_DIGIT, _NON_ASCII = 0b1, 0b100000
_SPACE, _NEWLINE, _ASSIGNMENT = 0b1, 0b10, 0b1100

_LENGTH_LIMITS = (2, 4, 6, 9, 13, 17, 24)
_MAX_SWITCHES = 7
_WORD_BITS = 16

_NUM_SHAPES = 2 ** len(_TOKEN_CLASSES) * (len(_LENGTH_LIMITS) + 1)
_NUM_SWITCH_PATTERNS = (_MAX_SWITCHES + 1) * (len(_LENGTH_LIMITS) + 1)
_NUM_SEPARATOR_PATTERNS = 2 ** (len(_SEPARATOR_CLASSES) + 1)
_NUM_FILE_TYPES = 8


def _build_byte_table(classes: Sequence[bytes], default: int) -> np.ndarray:
    table = np.full(256, default, np.uint16)
    for bit, members in enumerate(classes):
        table[list(members)] = 1 << bit
    return table


_CLASS_BITS = _build_byte_table(
    _TOKEN_CLASSES + _SEPARATOR_CLASSES, 1 << len(_TOKEN_CLASSES + _SEPARATOR_CLASSES)
)
_CASES = _build_byte_table(
    [string.digits.encode(), string.ascii_uppercase.encode()], 0
).astype(np.uint8)
_LENGTH_BUCKETS = np.searchsorted(
    _LENGTH_LIMITS, np.arange(_LENGTH_LIMITS[-1] + 1), side="right"
).astype(np.int32)
_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class Tokens:
    """A tokenised batch of texts. ``starts`` and ``ends`` are byte offsets into ``data``."""

    def __init__(self, texts: Sequence[bytes]):
        self.data = b"\n" + b"\n".join(texts) + b"\n" * 8
        sizes = np.array([len(text) + 1 for text in texts], np.int64)
        self.text_starts = start_offsets(sizes) + 1
        self._bytes = np.frombuffer(self.data, np.uint8)
        byte_classes = _CLASS_BITS[self._bytes]
        boundaries = np.flatnonzero(
            np.diff(byte_classes < 1 << len(_TOKEN_CLASSES), prepend=True)
        )
        self.starts = boundaries[1::2]
        self.ends = boundaries[2::2]
        self.per_text = np.diff(
            np.searchsorted(self.starts, self.text_starts), append=len(self.starts)
        )
        self.text_no = np.repeat(np.arange(len(texts), dtype=np.int32), self.per_text)

        class_masks = np.bitwise_or.reduceat(byte_classes, boundaries)
        self._classes = class_masks[1::2]
        # Treat text boundaries as newlines so that features do not depend on adjacent texts in the batch.
        self._gap_after = self._neighbour(
            class_masks[:-1:2] >> len(_TOKEN_CLASSES), 1, _NEWLINE
        )

    def features(self) -> Iterator[tuple[np.ndarray, int]]:
        """Yield the per-token values and the cardinality of each categorical feature."""
        length_bucket = _LENGTH_BUCKETS[
            np.minimum(self.ends - self.starts, _LENGTH_LIMITS[-1])
        ]
        switch_counts = self._switches()
        shape = self._classes * (len(_LENGTH_LIMITS) + 1) + length_bucket
        switch_pattern = switch_counts * (len(_LENGTH_LIMITS) + 1) + length_bucket
        word_hash = np.where(
            (switch_counts <= 1) & (self._classes & _DIGIT == 0), self._word_hashes(), 0
        )

        for values, cardinality, offsets in (
            (shape, _NUM_SHAPES, (-1, 0, 1)),
            (switch_pattern, _NUM_SWITCH_PATTERNS, (-1, 0, 1, 2)),
            (word_hash, 2**_WORD_BITS, (-2, -1, 0, 1)),
        ):
            for offset in offsets:
                yield self._neighbour(values, offset, 0), cardinality
        gaps = [
            self._neighbour(self._gap_after, offset, _NEWLINE) for offset in (-2, -1, 0)
        ]
        for gap in gaps:
            yield gap, _NUM_SEPARATOR_PATTERNS
        yield sum(
            (gap & (_SPACE | _NEWLINE) > 0) << bit for bit, gap in enumerate(gaps)
        ), 2 ** len(gaps)
        yield self._file_kinds()[self.text_no] * (
            _MAX_SWITCHES + 1
        ) + switch_counts, _NUM_FILE_TYPES * (_MAX_SWITCHES + 1)

    def _neighbour(
        self, values: np.ndarray, offset: int, fill_value: int
    ) -> np.ndarray:
        """Return the value of the token at relative position ``offset``, or ``fill_value`` beyond the text boundary."""
        if offset == 0:
            return values
        target = slice(None, -abs(offset))
        source = slice(abs(offset), None)
        if offset < 0:
            target, source = source, target
        shifted = np.full_like(values, fill_value)
        shifted[target] = np.where(
            self.text_no[target] == self.text_no[source], values[source], fill_value
        )
        return shifted

    def _switches(self) -> np.ndarray:
        """Count digit/uppercase/lowercase transitions per token. These are common in random strings but rare in words."""
        cumulative_switches = np.cumsum(
            np.diff(_CASES[self._bytes], prepend=np.uint8(0)) != 0, dtype=np.int32
        )
        switch_counts = np.minimum(
            cumulative_switches[self.ends - 1] - cumulative_switches[self.starts],
            _MAX_SWITCHES,
        )
        # Case is unknown for non-ASCII letters, and they indicate a natural-language word anyway.
        return np.where(self._classes & _NON_ASCII, 0, switch_counts)

    def _word_hashes(self) -> np.ndarray:
        """Return a case-insensitive multiplicative hash of each token's first eight bytes."""
        prefixes = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))[
            self.starts
        ]
        lowercased = (prefixes | np.uint64(0x2020202020202020)) & _PREFIX_MASKS[
            np.minimum(self.ends - self.starts, 8)
        ]
        return (
            lowercased * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _WORD_BITS)
        ).astype(np.int32)

    def _file_kinds(self) -> np.ndarray:
        """Return three bit flags per text that separate code and config from prose: many assignments, short lines, many numbers."""
        indicators = (
            self._gap_after & _ASSIGNMENT,
            self._gap_after & _NEWLINE,
            self._classes & _DIGIT,
        )
        return sum(
            (8 * segment_sums(indicator > 0, self.per_text) > self.per_text) << bit
            for bit, indicator in enumerate(indicators)
        )
