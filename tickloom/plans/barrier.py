"""Optimizer barriers that stop predicate pushdown from duplicating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct


def with_columns_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but downstream filters read the new columns instead of recomputing them.

    Catalyst pushes a filter below a projection by inlining the projected expression into every condition,
    which would parse each message several times. It does not push through a generator.
    """
    passthrough_columns = [name for name in df.columns if name not in columns]
    computed = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(*passthrough_columns, inline(array(computed)))


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows, with predicate pushdown blocked on every column by :func:`with_columns_barrier`."""
    return with_columns_barrier(df, **{name: col(name) for name in df.columns})
