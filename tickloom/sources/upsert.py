"""Idempotent upserts into a plain partitioned Parquet table.

An upsert rewrites only the affected partitions. Merged rows are first staged in a hidden write-ahead journal
inside the table, then written over those partitions. This lets the next run complete an interrupted upsert, and
prevents a retried batch, such as one replayed after a stream restart, from being merged twice. Concurrent
writers are not supported.
"""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.plans.workspace import cached
from tickloom.sources.folders import Folder, batched_listing

_JOURNAL_PATH = "_journal/rows"
_PENDING_MARKER_PREFIX = "_pending-"
_APPLIED_MARKER_PREFIX = "_applied-"

# Spark's placeholder for a null partition value in directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def upsert(
    updates_df: DataFrame,
    path: str,
    schema: StructType | str,
    partition_col: str,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    change_id: str,
) -> list:
    """Overwrite affected partitions with ``merge_fn(existing_df, updates_df)`` and return their partition values.

    ``partition_col`` must be a low-cardinality date or integer column, such as a hash bucket. ``change_id`` is used
    in a marker file name; if it matches the ID of the latest upsert, the table is left unchanged.
    """
    spark = updates_df.sparkSession
    Folder(spark, path).create()
    journal = Folder(spark, f"{path}/{_JOURNAL_PATH}")
    _apply_journal(spark, path, schema, partition_col)

    with cached(updates_df), batched_listing(spark):
        affected_partitions = [
            row[0] for row in updates_df.select(partition_col).distinct().collect()
        ]
        if not affected_partitions or journal.holds(_APPLIED_MARKER_PREFIX + change_id):
            return affected_partitions
        existing_df = read_partitions(
            spark, path, schema, partition_col, affected_partitions
        )
        merged_df = merge_fn(existing_df, updates_df).hint("rebalance", partition_col)
        merged_df.write.mode("overwrite").parquet(f"{path}/{_JOURNAL_PATH}")

    journal.touch(_PENDING_MARKER_PREFIX + change_id)
    _apply_journal(spark, path, schema, partition_col)
    return affected_partitions


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    partition_col: str,
    values: Collection[date | int | None],
) -> DataFrame:
    """Read the partitions where ``partition_col`` is in ``values``. Unlike a filter, this lists no other files."""
    if any(value is not None and type(value) not in (date, int) for value in values):
        raise TypeError(f"{partition_col} must hold dates or whole numbers")
    glob_values = ",".join(
        _NULL_PARTITION if value is None else str(value) for value in values
    )
    dir_names = Folder(spark, path).names(f"{partition_col}={{{glob_values}}}")
    with batched_listing(spark):
        return (
            spark.read.schema(schema)
            .option("basePath", path)
            .parquet(*(f"{path}/{name}" for name in dir_names))
        )


def _apply_journal(
    spark: SparkSession, path: str, schema: StructType | str, partition_col: str
) -> None:
    journal = Folder(spark, f"{path}/{_JOURNAL_PATH}")
    for marker in journal.names(f"{_PENDING_MARKER_PREFIX}*"):
        staged_df = spark.read.schema(schema).parquet(f"{path}/{_JOURNAL_PATH}")
        writer = staged_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(partition_col).parquet(path)
        journal.rename(
            marker, _APPLIED_MARKER_PREFIX + marker.removeprefix(_PENDING_MARKER_PREFIX)
        )
