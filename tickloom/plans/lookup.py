"""Skew-aware join against a lookup table with one row per join key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    explode,
    lit,
    sequence,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from tickloom.plans.slicing import Slicer

# Limits a broadcast to about 80 MB, assuming eight bytes per value.
MAX_BROADCAST_VALUES = 10_000_000


def join_lookup(df: DataFrame, table: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Left-join ``table`` on ``key``. Sizing ``table`` triggers an action, so it should be materialized first.

    A small table is broadcast. Otherwise a hot key's rows are split into slices by ``spread_by``, and only that key's
    lookup row is replicated to each slice.
    """
    if _count_values(table) <= MAX_BROADCAST_VALUES:
        return df.join(broadcast(table), key, "left")

    slicer = Slicer.fit(df, [key], [spread_by])
    padded_lookup = table.withColumn(
        spread_by, lit(None).cast(df.schema[spread_by].dataType)
    )
    slice_ids = explode(sequence(lit(0), "last_slice")).alias("slice")
    replicated_lookup = slicer.assign(padded_lookup).select(*table.columns, slice_ids)
    return (
        slicer.assign(df)
        .join(replicated_lookup, [key, "slice"], "left")
        .drop("slice", "last_slice")
    )


def _count_values(table: DataFrame) -> int:
    """Count the values in ``table``, including each struct field and each element of an array column."""
    array_fields = (
        field for field in table.schema if isinstance(field.dataType, ArrayType)
    )
    value_counts = (
        zeroifnull(array_size(field.name))
        * _count_leaf_fields(field.dataType.elementType)
        for field in array_fields
    )
    return (
        table.agg(
            F.sum(sum(value_counts, lit(_count_leaf_fields(table.schema))))
        ).first()[0]
        or 0
    )


def _count_leaf_fields(kind: DataType) -> int:
    return (
        sum(_count_leaf_fields(field.dataType) for field in kind)
        if isinstance(kind, StructType)
        else 1
    )
