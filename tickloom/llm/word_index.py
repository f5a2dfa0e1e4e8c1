"""Word lookups against a fixed vocabulary that is reused across batches.

Arrow's built-in lookup rehashes the whole vocabulary on every call, which dominates the cost for large vocabularies.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.batches import hash_slots

_SLOTS_PER_WORD = 4
_WORD_BATCH_SIZE = 2**14

# A key is a fixed-width word prefix padded with 0xFF. UTF-8 never uses that byte, so shorter words have unique keys.
_KEY_BYTES = 16
_PADDING_BY_LENGTH = np.triu(
    np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)
).view(np.uint64)


class WordIndex:
    """A hash table of distinct ``words``. Lookups are fastest when the most frequent words come first.

    On a collision, the first word keeps the slot. The rest, and words too long for a unique key, fall back to Arrow.
    """

    def __init__(self, words: pa.Array):
        self._slot_bits = (_SLOTS_PER_WORD * len(words)).bit_length()
        keys = _keys(words)
        is_short = pc.binary_length(words).to_numpy() < _KEY_BYTES
        self._by_slot = np.full(2**self._slot_bits, len(words), np.int32)
        slots = hash_slots(self._slot_bits, *keys.T)
        indices = np.arange(len(words), dtype=np.int32)
        np.minimum.at(self._by_slot, slots[is_short], indices[is_short])
        self._by_slot[self._by_slot == len(words)] = -1
        self._keys = np.vstack([keys, _PADDING_BY_LENGTH[0]])

        fallback_indices = np.flatnonzero(self._by_slot[slots] != indices)
        self._other_words = words.take(fallback_indices)
        self._other_places = np.append(fallback_indices, -1)

    def find(self, words: pa.Array) -> np.ndarray:
        """Return each word's vocabulary index, or -1 if it is not found."""
        indices = np.empty(len(words), np.int32)
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch_slice = slice(start, start + _WORD_BATCH_SIZE)
            keys = _keys(words[batch_slice])
            candidates = self._by_slot.take(hash_slots(self._slot_bits, *keys.T))
            keys ^= self._keys.take(candidates, 0)
            indices[batch_slice] = np.where(keys[:, 0] | keys[:, 1], -1, candidates)
        misses = np.flatnonzero(indices < 0)
        fallback_matches = pc.index_in(
            words.take(misses), self._other_words.cast(words.type)
        )
        indices[misses] = self._other_places[fallback_matches.fill_null(-1).to_numpy()]
        return indices


def hash_to_slots(bits: int, words: pa.Array) -> np.ndarray:
    """Hash each word to one of ``2**bits`` slots, using only its prefix and length."""
    return hash_slots(
        bits, *_keys(words).T, pc.binary_length(words).to_numpy().astype(np.int64)
    )


def _keys(words: pa.Array) -> np.ndarray:
    """Return each word's key as a row of two uint64 values."""
    words = words.cast(pa.string())
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int32, words.offset + len(words) + 1)[
        words.offset :
    ].astype(np.intp)
    padded = data[offsets[0] : offsets[-1]].to_pybytes() + bytes(_KEY_BYTES)
    byte_windows = np.ndarray(
        len(padded) - _KEY_BYTES + 1, f"V{_KEY_BYTES}", padded, strides=1
    )
    keys = byte_windows[offsets[:-1] - offsets[0]].view(np.uint64).reshape(-1, 2)
    keys |= _PADDING_BY_LENGTH.take(np.diff(offsets), 0, mode="clip")
    return keys
