"""Deterministic sampling by id hash, for training samples and held-out folds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, lit, shiftrightunsigned, xxhash64


def uniform_hash(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2**53


def bounded_sample(df: DataFrame, limit: int, seed: int = 0) -> DataFrame:
    """Sample at most ``limit`` rows by a seeded hash of ``doc_id``.

    Rows are prefiltered to a small multiple of ``limit``, since each task would otherwise send ``limit`` rows.
    """
    sample_hash = uniform_hash(lit(seed), "doc_id")
    return (
        df.filter(sample_hash * df.count() < 2 * limit + 100)
        .orderBy(sample_hash, *df.columns)
        .limit(limit)
    )


def in_fold(id_column: str, num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold``. Null ids are in no fold."""
    return (crc32(col(id_column).cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )
