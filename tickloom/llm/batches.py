"""Helpers for NumPy kernels that process batches of variable-length texts."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def split_by_bytes(texts: pa.Array, batch_bytes: int) -> Iterator[slice]:
    """Yield slices of ``texts`` of about ``batch_bytes`` to bound a kernel's memory use. A text is never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    batch_ids = (np.cumsum(sizes) - sizes) // batch_bytes
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(texts)]
    ):
        yield slice(int(start), int(stop))


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence after concatenation."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each pair of start and length."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of ``values`` with the given ``lengths``. Empty segments sum to zero."""
    totals = np.zeros(len(lengths), np.result_type(values, np.int64))
    non_empty = lengths > 0
    totals[non_empty] = np.add.reduceat(
        values, start_offsets(lengths)[non_empty], dtype=totals.dtype
    )
    return totals


def hash_slots(bits: int, *keys: np.ndarray) -> np.ndarray:
    """Map rows of one or more 64-bit ``keys`` to ``2**bits`` slots using Fibonacci hashing."""
    hashes = keys[0].view(np.uint64) * _HASH_FACTOR
    for key in keys[1:]:
        hashes = (hashes ^ hashes >> 32 ^ key.view(np.uint64)) * _HASH_FACTOR
    return (hashes >> (64 - bits)).view(np.int64)
