"""Per-symbol GARCH(1,1) model of returns, fitted by maximum likelihood."""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from tickloom.operators.daily import daily_series

_FIT_COLUMNS = ("omega", "alpha", "beta", "log_likelihood", "next_variance")

_GRID_STEPS = 20
_REFINEMENTS = 12
_MAX_PERSISTENCE = 0.9999

# Returns with a smaller mean square are floating-point noise around a constant price.
_MIN_VARIANCE = 1e-12

# Number of symbols fitted at once, small enough for their candidate parameters to stay in the CPU cache.
_CHUNK_SIZE = 128


def fit_garch(returns: DataFrame, min_returns: int = 60) -> DataFrame:
    """Fit ``next variance = omega + alpha * return**2 + beta * variance``, initialised to the mean squared return.

    The likelihood of a short series often has several local maxima, so a grid search finds the best region before a
    pattern search refines it.
    """
    series = daily_series(returns, "daily_return").select("symbol", "daily_return")
    schema = ", ".join(
        [
            "symbol string",
            "return_count bigint",
            *(f"{name} double" for name in _FIT_COLUMNS),
        ]
    )
    return series.filter(size("daily_return") >= min_returns).mapInArrow(
        _fit_batches, schema
    )


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _CHUNK_SIZE):
            symbols, series = batch.slice(start, _CHUNK_SIZE).columns
            counts = series.value_lengths().to_numpy().astype(np.int64)
            squares = np.zeros((len(counts), counts.max()))
            squares[np.arange(counts.max()) < counts[:, None]] = (
                series.flatten().to_numpy() ** 2
            )
            is_varying = squares.sum(axis=1) / counts > _MIN_VARIANCE
            fitted = dict(
                zip(_FIT_COLUMNS, _fit(squares[is_varying], counts[is_varying]))
            )
            yield pa.record_batch(
                {
                    "symbol": symbols.filter(is_varying),
                    "return_count": counts[is_varying],
                    **fitted,
                }
            )


def _fit(squares: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Maximise the likelihood over ``(alpha, beta, level)``, where level is log(long-run / sample variance)."""
    symbol_indices = np.arange(len(counts))
    mean_square = (squares.sum(axis=1) / counts)[:, None]

    def evaluate(candidates: np.ndarray) -> tuple[np.ndarray, ...]:
        alpha, beta, level = (
            np.ascontiguousarray(param) for param in np.moveaxis(candidates, -1, 0)
        )
        omega = mean_square * np.exp(level) * (1 - alpha - beta)
        return (
            omega,
            alpha,
            beta,
            *_run_recursion(squares, counts, mean_square, omega, alpha, beta),
        )

    grid = [
        (a, b, 0)
        for a, b in product(range(_GRID_STEPS), repeat=2)
        if a + b < _GRID_STEPS
    ]
    candidates = np.tile(np.array(grid) / _GRID_STEPS, (len(counts), 1, 1))
    best = candidates[symbol_indices, evaluate(candidates)[3].argmax(axis=1)]

    # The first offset is zero, so the likelihood never decreases and ties keep the current parameters.
    offsets = np.array(list(product((0, -1, 1), repeat=3))) * (
        0.5 / _GRID_STEPS,
        0.5 / _GRID_STEPS,
        0.2,
    )
    step_size = np.ones(len(counts))
    for _ in range(_REFINEMENTS):
        candidates = best[:, None] + step_size[:, None, None] * offsets
        candidates[..., :2] = candidates[..., :2].clip(min=0)
        is_feasible = (
            candidates[..., :2].sum(axis=-1, keepdims=True) <= _MAX_PERSISTENCE
        )
        candidates = np.where(is_feasible, candidates, best[:, None])
        best_index = evaluate(candidates)[3].argmax(axis=1)
        best = candidates[symbol_indices, best_index]
        step_size[best_index == 0] /= 2
    return tuple(result[:, 0] for result in evaluate(best[:, None]))


def _run_recursion(
    squares: np.ndarray,
    counts: np.ndarray,
    initial: np.ndarray,
    omega: np.ndarray,
    alpha: np.ndarray,
    beta: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood and final variance for each symbol (row) and candidate parameter set (column)."""
    variance = initial * np.ones_like(omega)
    deviance = np.zeros_like(omega)
    for day in range(squares.shape[1]):
        square = squares[:, day, None]
        has_return = (day < counts)[:, None]
        np.add(
            deviance,
            np.log(variance) + square / variance,
            out=deviance,
            where=has_return,
        )
        np.add(omega + alpha * square, beta * variance, out=variance, where=has_return)
    return -deviance / 2, variance
