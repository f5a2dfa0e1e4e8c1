"""Joins and lookups that handle skewed keys.

Both broadcasts in this module are bounded in size by a constant, regardless of the size of the input tables.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from tickloom.plans.workspace import materialize_parquet

# Bloom filter size in bits. The filter is broadcast as at most SIEVE_BITS / 64 pairs of longs.
SIEVE_BITS = 2**26

# Only groups with more than 1 / MAX_SALTED_GROUPS of the rows are salted, which caps the number of salted groups.
MAX_SALTED_GROUPS = 100_000
ROWS_PER_SALT = 128


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Materialize the ``keys`` that occur in more than one row, with their ``group_size`` and any ``agg_exprs``."""
    groups = df.groupBy(*keys).agg(count("*").alias("group_size"), *agg_exprs)
    return materialize_parquet(groups.filter(col("group_size") > 1), "groups")


def with_bloom_filter_flag(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is true for all rows whose ``keys`` are in ``lookup_df``, plus some false positives.

    Uses a single-hash Bloom filter, so ``df`` is not shuffled. The false positive rate grows with the number of
    lookup keys. Callers must follow up with an exact match, so false positives affect only its run time.
    """
    bit_index = pmod(xxhash64(*keys), lit(SIEVE_BITS))
    word_index = shiftright(bit_index, 6)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bitmap = lookup_df.groupBy(word_index.alias("sieve_word")).agg(
        bit_or(bit_mask).alias("sieve_bits")
    )
    might_contain = coalesce(col("sieve_bits").bitwiseAND(bit_mask) != 0, lit(False))
    probed = df.join(broadcast(bitmap), word_index == col("sieve_word"), "left")
    return probed.withColumn(flag_col, might_contain).drop(*bitmap.columns)


def apply_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows flagged by :func:`with_bloom_filter_flag`."""
    return (
        with_bloom_filter_flag(df, lookup_df, keys, "passes")
        .filter("passes")
        .drop("passes")
    )


def salted_join(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    hashed: bool = False,
) -> DataFrame:
    """Join ``df`` to ``groups``, a materialized table with one row per group and a ``group_size`` column.

    Rows with a skewed key are salted by the hash of ``spread_by``, and the matching group row is replicated for
    each salt. If ``hashed`` is set, use a shuffle hash join with ``groups`` as the build side to avoid a sort.
    """
    group_size = col("group_size")
    key_hash = xxhash64(*keys)
    max_salts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_rows = groups.agg(F.sum(group_size)).first()[0] or 0
    skewed_keys = (
        groups.filter(group_size > max(ROWS_PER_SALT, total_rows // MAX_SALTED_GROUPS))
        .groupBy(key_hash.alias("large_key"))
        .agg(
            least(ceil(F.max(group_size) / ROWS_PER_SALT), lit(max_salts)).alias(
                "salts"
            )
        )
    )

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.join(
            broadcast(skewed_keys), key_hash == col("large_key"), "left"
        )
        return with_salt_counts.withColumn("salt", salt).drop(*skewed_keys.columns)

    n_salts = coalesce("salts", lit(1))
    salted = with_salt(df, pmod(xxhash64(spread_by), n_salts))
    replicated = with_salt(groups, explode(sequence(lit(0), n_salts - 1)))
    return salted.join(
        replicated.hint("shuffle_hash") if hashed else replicated, [*keys, "salt"], how
    ).drop("salt")
