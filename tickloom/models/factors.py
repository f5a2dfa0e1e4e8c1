"""Principal component analysis (PCA) of daily returns.

The number of symbols is unbounded, but the number of days is small, so the eigendecomposition uses the day-by-day
Gram matrix. Each task computes a partial matrix from its symbols' returns, only their sum is collected to the driver,
and each symbol's loadings are then projected from its own returns.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    broadcast,
    col,
    count,
    inline,
    max_by,
    posexplode,
    signum,
    stddev_samp,
    unix_date,
)

from tickloom.functions.checks import TOLERANCE
from tickloom.operators.daily import daily_series
from tickloom.plans.workspace import materialize

# Components with a lower explained variance ratio are floating-point noise.
_MIN_VARIANCE_RATIO = 1e-12

# Number of symbols a task converts to a dense matrix at a time.
_CHUNK_SIZE = 1024


def principal_factors(
    returns: DataFrame, num_factors: int = 3, min_returns: int = 60
) -> DataFrame:
    """Return each symbol's ``loading`` on the leading factors of the standardised returns, with missing days as 0.

    Each factor's sign is chosen so that its largest loading by magnitude is positive.
    """
    daily_return = col("daily_return")
    symbol_window = Window.partitionBy("symbol")
    standardised = (
        returns.withColumns(
            {
                "centred": daily_return - avg(daily_return).over(symbol_window),
                "deviation": stddev_samp(daily_return).over(symbol_window),
                "returns": count("*").over(symbol_window),
            }
        )
        .filter((col("returns") >= min_returns) & (col("deviation") >= TOLERANCE))
        .select(
            "symbol",
            unix_date("date").alias("date"),
            (col("centred") / col("deviation")).alias("score"),
        )
    )
    series = materialize(daily_series(standardised, "score"))

    daily_squares = (
        series.select(inline(arrays_zip("date", "score")))
        .groupBy("date")
        .agg(F.sum(col("score") ** 2).alias("squares"))
        .collect()
    )
    days = np.sort([row.date for row in daily_squares])
    total_squares = sum(row.squares for row in daily_squares)
    eigvals, eigvecs = np.linalg.eigh(_day_gram_matrix(series, days))
    eigvals = eigvals[::-1][:num_factors]
    eigvecs = eigvecs[:, ::-1][:, :num_factors]
    nonzero = eigvals > _MIN_VARIANCE_RATIO * total_squares
    weights = eigvecs[:, nonzero] / np.sqrt(eigvals[nonzero])
    variance_ratios = eigvals[nonzero] / total_squares

    def compute_loadings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for symbols, scores in _iter_dense_chunks(batches, days):
            for factor, loadings in enumerate((scores @ weights).T):
                yield pa.record_batch(
                    {
                        "symbol": symbols,
                        "factor_no": np.full(len(symbols), factor + 1, np.int32),
                        "loading": np.ascontiguousarray(loadings),
                        "variance_share": np.full(
                            len(symbols), variance_ratios[factor]
                        ),
                    }
                )

    raw_loadings = materialize(
        series.mapInArrow(
            compute_loadings,
            "symbol string, factor_no int, loading double, variance_share double",
        )
    )
    # One row per factor, so it is small enough to broadcast.
    signs = raw_loadings.groupBy("factor_no").agg(
        signum(max_by("loading", F.abs("loading"))).alias("sign")
    )
    return raw_loadings.join(broadcast(signs), "factor_no").select(
        "symbol",
        "factor_no",
        (col("loading") * col("sign")).alias("loading"),
        "variance_share",
    )


def _day_gram_matrix(series: DataFrame, days: np.ndarray) -> np.ndarray:
    """Compute the Gram matrix: for each pair of days, the product of their scores summed over all symbols."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros((len(days), len(days)))
        for _, scores in _iter_dense_chunks(batches, days):
            products += scores.T @ scores
        for day_index, row in enumerate(products):
            yield pa.record_batch(
                {"day_no": [day_index], "products": [row[: day_index + 1]]}
            )

    # The matrix is symmetric, and the eigendecomposition reads only its lower triangle.
    entries = (
        series.mapInArrow(compute_partial_gram, "day_no bigint, products array<double>")
        .select("day_no", posexplode("products").alias("other_no", "product"))
        .groupBy("day_no", "other_no")
        .sum("product")
    )
    row_indices, col_indices, sums = (
        column.to_numpy() for column in entries.toArrow().columns
    )
    matrix = np.zeros((len(days), len(days)))
    matrix[row_indices, col_indices] = sums
    return matrix


def _iter_dense_chunks(
    batches: Iterator[pa.RecordBatch], days: np.ndarray
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield chunks of symbols with their scores as a dense matrix that has one column for each of ``days``."""
    for batch in batches:
        for start in range(0, len(batch), _CHUNK_SIZE):
            chunk = batch.slice(start, _CHUNK_SIZE)
            row_indices = np.repeat(
                np.arange(len(chunk)), chunk["date"].value_lengths().to_numpy()
            )
            scores = np.zeros((len(chunk), len(days)))
            scores[row_indices, np.searchsorted(days, chunk["date"].flatten())] = chunk[
                "score"
            ].flatten()
            yield chunk["symbol"], scores
