"""Column validation predicates, written as plain comparisons to allow Parquet predicate pushdown."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

# Added to thresholds so that floating-point error cannot trigger a signal.
TOLERANCE = 1e-9


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def is_finite(column: Column | str) -> Column:
    """Check that a value is finite. Spark orders NaN above infinity, so the upper bound excludes it too."""
    value = as_column(column)
    return (value > -math.inf) & (value < math.inf)


def is_price(column: Column | str) -> Column:
    """Check that a value is finite and positive."""
    value = as_column(column)
    return (value > 0) & (value < math.inf)


def is_volume(column: Column | str) -> Column:
    """Check that a value is finite and non-negative."""
    value = as_column(column)
    return (value >= 0) & (value < math.inf)


def has_symbol() -> Column:
    """Check that ``symbol`` is neither null nor empty."""
    return col("symbol").isNotNull() & (col("symbol") != "")


def has_valid_key() -> Column:
    """Check that a tick or bar has both a symbol and an event timestamp. The result is never null."""
    return has_symbol() & col("event_timestamp").isNotNull()


def deviates(price: Column | str, baseline: Column | str, threshold: float) -> Column:
    """Check whether the absolute relative deviation of ``price`` from ``baseline`` exceeds ``threshold``."""
    return F.abs(try_divide(price, baseline) - 1) > threshold + TOLERANCE
