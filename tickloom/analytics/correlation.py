"""Pairwise correlation and clustering of symbols by daily return.

Every qualifying pair must be found, but a self-join on date would shuffle one row per pair and day. Instead,
each symbol's returns are shuffled as a single array. Symbols are hashed into blocks, and a task processes a
*tile* of two blocks. One matrix product gives an upper bound on all correlations in the tile, which prunes most
pairs; the rest are computed exactly. Only qualifying pairs are emitted as rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tickloom.functions.checks import TOLERANCE
from tickloom.operators.daily import daily_returns, daily_series
from tickloom.plans.components import connected_components
from tickloom.plans.workspace import materialize

_PAIRS_SCHEMA = (
    "symbol_a string, symbol_b string, common_days bigint, correlation double"
)

# Larger blocks reduce replication of each series. This limit bounds a tile's memory usage.
_MAX_BLOCK_RETURNS = 2_000_000

# Number of symbols compared at a time within a tile. Bounds the memory used by pairwise results.
_CHUNK_SIZE = 128

# Safety margin on the upper bound, well above any float32 rounding error.
_BOUND_MARGIN = 1e-2


@dataclass(frozen=True)
class EdgeCriteria:
    """Thresholds for an edge between two symbols. Both must have non-constant returns over their common days."""

    min_correlation: float = 0.7
    min_common_days: int = 60


def linked_pairs(
    closes: DataFrame,
    rule: EdgeCriteria = EdgeCriteria(),
    block_symbols: int | None = None,
) -> DataFrame:
    """Return each qualifying pair (``symbol_a < symbol_b``) with its Pearson correlation over the common days."""

    def find_tile_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches).sort_by("symbol")
        symbols = tile["symbol"].combine_chunks()
        for a, b, common_days, correlation in _find_tile_edges(tile, rule):
            symbol_columns = {
                "symbol_a": symbols.take(np.minimum(a, b)),
                "symbol_b": symbols.take(np.maximum(a, b)),
            }
            yield pa.record_batch(
                {
                    **symbol_columns,
                    "common_days": common_days,
                    "correlation": correlation,
                }
            )

    return _group_into_tiles(closes, rule, block_symbols).applyInArrow(
        find_tile_pairs, _PAIRS_SCHEMA
    )


def linked_clusters(
    closes: DataFrame,
    rule: EdgeCriteria = EdgeCriteria(),
    block_symbols: int | None = None,
) -> DataFrame:
    """Label each symbol with the smallest symbol and size of its connected component in the correlation graph.

    Each tile emits at most one edge per symbol, so even a large, fully connected component produces few rows.
    """
    closes = materialize(closes)
    tiles = _group_into_tiles(closes, rule, block_symbols)
    roots = connected_components(
        tiles.applyInArrow(
            lambda tile: _build_tile_spanning_forest(tile, rule),
            "node string, root string",
        )
    )
    cluster_sizes = roots.groupBy(col("root").alias("cluster_symbol")).agg(
        (count("*") + 1).alias("cluster_size")
    )
    return (
        closes.select("symbol")
        .distinct()
        .join(roots, col("symbol") == col("node"), "left")
        .select("symbol", coalesce("root", "symbol").alias("cluster_symbol"))
        .join(cluster_sizes, "cluster_symbol", "left")
        .select(
            "symbol",
            "cluster_symbol",
            coalesce("cluster_size", lit(1)).alias("cluster_size"),
        )
    )


def _group_into_tiles(
    closes: DataFrame, rule: EdgeCriteria, block_symbols: int | None
) -> GroupedData:
    series = daily_series(daily_returns(closes), "daily_return")
    series = materialize(series.filter(size("date") >= rule.min_common_days))
    num_symbols, max_days = series.agg(count("*"), F.max(size("date"))).first()
    num_cores = series.sparkSession.sparkContext.defaultParallelism
    if block_symbols is None:
        size_for_one_tile_per_core = num_symbols / math.sqrt(2 * num_cores)
        block_symbols = max(
            1, min(size_for_one_tile_per_core, _MAX_BLOCK_RETURNS / (max_days or 1))
        )
    num_blocks = max(1, math.ceil(num_symbols / block_symbols))
    # Tiles are small but compute-intensive, so set the partition count explicitly rather than by data size.
    num_partitions = min(num_blocks**2, max(4 * num_cores, num_blocks**2 // 20))
    return (
        series.withColumn("block", pmod(xxhash64("symbol"), lit(num_blocks)))
        .withColumn("partner", explode(sequence(lit(0), lit(num_blocks - 1))))
        .withColumns(
            {
                "left_block": least("block", "partner"),
                "right_block": greatest("block", "partner"),
            }
        )
        .repartition(num_partitions, "left_block", "right_block")
        .groupBy("left_block", "right_block")
    )


def _build_return_matrix(tile: pa.Table) -> np.ndarray:
    """Build a symbol-by-day matrix of returns, centred on each symbol's median. Missing returns are NaN."""
    dates, columns = np.unique(
        pc.list_flatten(tile["date"]).to_numpy(), return_inverse=True
    )
    rows = np.repeat(
        np.arange(len(tile)), pc.list_value_length(tile["date"]).to_numpy()
    )
    matrix = np.full((len(tile), len(dates)), np.nan)
    matrix[rows, columns] = pc.list_flatten(tile["daily_return"]).to_numpy()
    return matrix - np.nanmedian(matrix, axis=1, keepdims=True)


def _find_tile_edges(
    tile: pa.Table, rule: EdgeCriteria
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield arrays of both row indices, common day counts and correlations for the tile's qualifying pairs."""
    matrix = _build_return_matrix(tile)
    block_ids = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(block_ids == tile[side][0].as_py())
        for side in ("left_block", "right_block")
    )
    # The bound is loose for short series, so chunk them together to keep pruning effective in the other chunks.
    left = left[np.argsort(np.isnan(matrix[left]).sum(axis=1))]
    terms = _compute_bound_terms(matrix, rule)
    left_terms = np.hstack(terms)
    right_terms = np.hstack(terms[::-1])[right].T

    for chunk in np.array_split(left, len(left) // _CHUNK_SIZE + 1):
        is_candidate = (
            left_terms[chunk] @ right_terms >= rule.min_correlation - _BOUND_MARGIN
        )
        rows = chunk[is_candidate.any(axis=1)]
        columns = right[is_candidate.any(axis=0)]
        row_idx, column_idx, common_days, correlation = _find_exact_edges(
            matrix[rows], matrix[columns], rule
        )
        a, b = rows[row_idx], columns[column_idx]
        dedup_mask = (block_ids[a] != block_ids[b]) | (a < b)
        yield a[dedup_mask], b[dedup_mask], common_days[dedup_mask], correlation[
            dedup_mask
        ]


def _compute_bound_terms(matrix: np.ndarray, rule: EdgeCriteria) -> list[np.ndarray]:
    """Compute the per-symbol terms of the upper bound used to prune pairs.

    If a pair can qualify, the dot product of one symbol's terms and the other's reversed terms meets the threshold.

    Without gaps, the correlation is the dot product of the two centred unit vectors. Let ``lost`` be the fraction
    of one vector's sum of squares that falls in the other's gaps, and ``r`` the ratio of those gaps to common days.
    Centring on the common days then shifts the product by at most ``r * lost / 2`` per vector, and a vector's
    squared norm decreases by at most ``(1 + r) * lost``. The first and last terms compensate for both effects.
    """
    gaps = np.isnan(matrix)
    centred = np.where(gaps, 0.0, matrix - np.nanmean(matrix, axis=1, keepdims=True))
    unit_vectors = centred / np.maximum(
        np.linalg.norm(centred, axis=1, keepdims=True), np.finfo(float).tiny
    )
    r = gaps.sum(axis=1, keepdims=True) / rule.min_common_days
    gap_correction = max(rule.min_correlation, 0) * (1 + r) + r / 2
    return [
        term.astype(np.float32)
        for term in (unit_vectors**2, unit_vectors, gap_correction * gaps)
    ]


def _find_exact_edges(
    left: np.ndarray, right: np.ndarray, rule: EdgeCriteria
) -> tuple[np.ndarray, ...]:
    """Return the left and right row indices, common day count and exact correlation of each qualifying pair."""
    x_present = (~np.isnan(left)).astype(float)
    y_present = (~np.isnan(right)).astype(float).T
    x, y = np.nan_to_num(left), np.nan_to_num(right).T
    common_days = x_present @ y_present
    sum_x, sum_y = x @ y_present, x_present @ y
    sum_sq_x = x**2 @ y_present
    sum_sq_y = x_present @ y**2
    with np.errstate(all="ignore"):
        m2_x = sum_sq_x - sum_x**2 / common_days
        m2_y = sum_sq_y - sum_y**2 / common_days
        comoment = x @ y - sum_x * sum_y / common_days
        # Detect catastrophic cancellation: the centred sum of squares is tiny relative to the raw sum of squares.
        is_unstable = (m2_x < 1e-4 * sum_sq_x) | (m2_y < 1e-4 * sum_sq_y)
        has_min_days = common_days >= rule.min_common_days
        recompute_idx = np.nonzero(is_unstable & has_min_days)
        m2_x[recompute_idx], m2_y[recompute_idx], comoment[recompute_idx] = (
            _compute_centred_moments(left[recompute_idx[0]], right[recompute_idx[1]])
        )
        correlation = np.minimum(comoment / np.sqrt(m2_x * m2_y), 1.0)
    has_variance = np.minimum(m2_x, m2_y) >= TOLERANCE**2 * (common_days - 1)
    edge_idx = np.nonzero(
        has_min_days & has_variance & (correlation >= rule.min_correlation)
    )
    return *edge_idx, common_days[edge_idx].astype(np.int64), correlation[edge_idx]


def _compute_centred_moments(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute both sums of squares and the co-moment of each row pair, after centring on their common days."""
    missing = np.isnan(x) | np.isnan(y)
    x, y = (np.where(missing, np.nan, values) for values in (x, y))
    x, y = (values - np.nanmean(values, axis=1, keepdims=True) for values in (x, y))
    return np.nansum([x * x, y * y, x * y], axis=2)


def _build_tile_spanning_forest(tile: pa.Table, rule: EdgeCriteria) -> pa.Table:
    """Map each non-root symbol to the smallest symbol in its connected component within the tile."""
    tile = tile.sort_by("symbol")
    root = np.arange(len(tile))
    for a, b, _, _ in _find_tile_edges(tile, rule):
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
    non_root_idx = np.flatnonzero(root != np.arange(len(tile)))
    return pa.table(
        {
            "node": tile["symbol"].take(non_root_idx),
            "root": tile["symbol"].take(root[non_root_idx]),
        }
    )
