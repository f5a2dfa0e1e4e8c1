"""Link 64-bit fingerprints within a Hamming distance using the pigeonring principle.

The bits are split into ``m`` segments arranged in a ring. If two fingerprints differ in at most ``d`` bits, there
is a segment from which *every* chain of ``l`` consecutive segments differs in at most ``l * d / m`` bits (Qin and
Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search", 2018). Short chains, which must match
exactly, form the shuffle key. Longer chains prune a bucket's candidates before the full distance is computed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    element_at,
    explode,
    lit,
    map_from_arrays,
    posexplode,
)

from tickloom.llm.joins import salted_join, find_duplicate_keys, apply_bloom_filter
from tickloom.plans.workspace import materialize_parquet

MAX_BUCKET_SIZE = 512

_FINGERPRINT_BITS = 64
_BUCKET_KEY = ("start", "mask", "masked")


@dataclass(frozen=True)
class Ring:
    """Segment masks and per-chain distance thresholds for a maximum Hamming distance."""

    max_distance: int

    def __post_init__(self) -> None:
        if not 0 < self.segments <= _FINGERPRINT_BITS:
            raise ValueError("max_distance must lie from 0 to 31")

    @property
    def segments(self) -> int:
        """The smallest segment count at which two-segment chains must match exactly, giving near-maximal key length."""
        return 2 * self.max_distance + 1

    def budget(self, length: int) -> int:
        return length * self.max_distance // self.segments

    def chain_mask(self, start: int, length: int) -> int:
        """Return the bitmask covering ``length`` consecutive segments from ``start``."""
        return sum(
            1 << bit
            for bit in range(_FINGERPRINT_BITS)
            if (bit * self.segments // _FINGERPRINT_BITS - start) % self.segments
            < length
        )

    def key_masks(self) -> list[int]:
        """Return the mask of the longest exact-match chain for each start segment."""
        length = max(
            length for length in range(1, self.segments + 1) if self.budget(length) == 0
        )
        return [self.chain_mask(start, length) for start in range(self.segments)]

    def checks(self) -> list[tuple[np.ndarray, int]]:
        """Return (masks by start, threshold) for each chain length with a nonzero threshold, ending with the full ring."""
        starts = range(self.segments)
        lengths = [
            length for length in range(1, self.segments + 1) if self.budget(length)
        ]
        return [
            (
                np.array([self.chain_mask(s, n) for s in starts], np.uint64),
                self.budget(n),
            )
            for n in lengths
        ]

    def finer_masks(self, mask: int) -> list[int]:
        """Return extensions of ``mask`` such that near-duplicates matching on ``mask`` match on at least one."""
        unmasked_bits = [bit for bit in range(_FINGERPRINT_BITS) if not mask >> bit & 1]
        num_parts = self.max_distance + 1
        return [
            mask | sum(1 << bit for bit in unmasked_bits[part::num_parts])
            for part in range(num_parts)
        ]


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges from ``node`` to a smaller ``root`` with the same connected components as all near-duplicate pairs.

    Buckets larger than ``max_bucket_size`` are split on additional bits until they are small enough, without
    losing any pairs. Each task reduces its pairs to a spanning forest, so the edge count is linear in the input.
    """
    ring = Ring(max_distance)
    masks = ring.key_masks()
    entries = fingerprints.select(
        "fingerprint", posexplode(_to_long_array(masks)).alias("start", "mask")
    )
    # A bucket above this limit has more than max_distance unmasked bits, so splitting it makes progress.
    within_size_limit = col("group_size") <= max(max_bucket_size, 2**max_distance)
    small_bucket_dfs = []
    while True:
        entries = entries.withColumn(
            "masked", col("fingerprint").bitwiseAND(col("mask"))
        )
        bucket_sizes = find_duplicate_keys(entries, _BUCKET_KEY)
        entries = materialize_parquet(
            salted_join(
                apply_bloom_filter(entries, bucket_sizes, _BUCKET_KEY),
                bucket_sizes,
                _BUCKET_KEY,
                "fingerprint",
            ),
            "buckets",
        )
        small_bucket_dfs.append(entries.filter(within_size_limit))
        if bucket_sizes.filter(~within_size_limit).isEmpty():
            break
        refined_masks = {mask: ring.finer_masks(mask) for mask in masks}
        mask_lookup = map_from_arrays(
            _to_long_array(list(refined_masks)),
            array(*map(_to_long_array, refined_masks.values())),
        )
        refined_mask_col = explode(element_at(mask_lookup, col("mask"))).alias("mask")
        entries = entries.filter(~within_size_limit).select(
            "fingerprint", "start", refined_mask_col
        )
        masks = [mask for child_masks in refined_masks.values() for mask in child_masks]

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        checks = ring.checks()
        for batch in batches:
            yield _find_bucket_edges(batch, checks)

    buckets = (
        reduce(DataFrame.union, small_bucket_dfs)
        .groupBy(*_BUCKET_KEY)
        .agg(collect_set("fingerprint").alias("members"))
    )
    return buckets.select("start", "members").mapInArrow(
        find_partition_edges, "node long, root long"
    )


def _to_long_array(masks: list[int]) -> Column:
    return lit(np.array(masks, np.uint64).view(np.int64).tolist()).cast("array<long>")


def _find_bucket_edges(
    buckets: pa.RecordBatch, checks: list[tuple[np.ndarray, int]]
) -> pa.RecordBatch:
    """Return spanning edges by comparing members ``lag`` positions apart, vectorised across all buckets."""
    bucket_sizes = buckets["members"].value_lengths().to_numpy()
    members = buckets["members"].flatten().to_numpy()
    start_segments = np.repeat(buckets["start"].to_numpy(), bucket_sizes)
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    nodes, node_indices = np.unique(members, return_inverse=True)
    parents = np.arange(len(nodes))

    active_indices = np.arange(len(members))
    for lag in range(1, bucket_sizes.max(initial=0)):
        active_indices = candidates = active_indices[
            active_indices + lag < bucket_ends[active_indices]
        ]
        for masks, threshold in checks:
            diff_bits = (members[candidates] ^ members[candidates + lag]).view(
                np.uint64
            )
            candidates = candidates[
                np.bitwise_count(diff_bits & masks[start_segments[candidates]])
                <= threshold
            ]
        _union(parents, node_indices[candidates], node_indices[candidates + lag])

    roots = nodes[_find(parents, np.arange(len(nodes)))]
    return pa.record_batch({"node": nodes[roots < nodes], "root": roots[roots < nodes]})


def _find(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while ((ancestors := parents[roots]) != roots).any():
        parents[nodes] = roots = ancestors
    return roots


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find(parents, left)
        right = _find(parents, right)
        is_disjoint = left != right
        left, right = (
            np.maximum(left, right)[is_disjoint],
            np.minimum(left, right)[is_disjoint],
        )
        # Only one write per root takes effect; the next iteration retries the others.
        parents[left] = right
