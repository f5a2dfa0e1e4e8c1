"""Detect hot keys: keys with too many rows to shuffle to a single task without pre-aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, xxhash64

from tickloom.plans.slicing import ROWS_PER_TASK

CROWDED_ROWS = ROWS_PER_TASK // 5

# Caps the hot key list regardless of table size; if exceeded, only the most frequent keys are kept.
MAX_CROWDED_KEYS = 4096

_SAMPLES_PER_CROWD = 32


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a non-null predicate matching the ``keys`` with more than about :data:`CROWDED_ROWS` rows in ``df``.

    Counts are estimated by sampling a scan of the key columns, so only use it to choose between equivalent plans.
    If there are no hot keys it is a literal false, and Spark prunes the branch that it guards.
    """
    key_hash = xxhash64(*keys)
    counts = (
        df.sample(_SAMPLES_PER_CROWD / CROWDED_ROWS, seed=0)
        .groupBy(key_hash.alias("key"))
        .count()
    )
    hot_keys = (
        counts.filter(col("count") > _SAMPLES_PER_CROWD)
        .orderBy(desc("count"))
        .take(MAX_CROWDED_KEYS)
    )
    return key_hash.isin([row["key"] for row in hot_keys]) if hot_keys else lit(False)
