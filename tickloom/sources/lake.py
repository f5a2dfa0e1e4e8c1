"""Readers and writers for the lake tables: bronze bars, silver daily bars and the moving averages CSV."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, octet_length, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.operators.daily import sort_daily_bars
from tickloom.sources.folders import batched_listing, parallel_writes
from tickloom.sources.stream_sinks import start_append_stream

# Escape quotes by doubling them and preserve whitespace so that symbols round-trip unchanged.
AVERAGES_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read only the columns in ``schema`` from a Parquet table, in schema order, including partition columns."""
    parsed_schema = StructType.fromDDL(schema)
    with batched_listing(spark):
        return (
            spark.read.schema(parsed_schema).parquet(path).select(*parsed_schema.names)
        )


def write_partitioned(
    rows: DataFrame, path: str, column: str, mode: str, order: Sequence[str] = ()
) -> None:
    """Write a Parquet table partitioned by ``column``, with each file sorted by ``order``.

    Rebalancing writes a small partition as one file instead of one per task, and splits skewed partitions across tasks.
    """
    _write_partitioned(
        rows.hint("rebalance", column).sortWithinPartitions(column, *order),
        path,
        column,
        mode,
    )


def _write_partitioned(rows: DataFrame, path: str, column: str, mode: str) -> None:
    with parallel_writes(rows.sparkSession):
        rows.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy(
            column
        ).parquet(path)


def prepare_symbol_partitions(rows: DataFrame) -> DataFrame:
    """Prepare rows for a table partitioned by symbol.

    A malformed line can produce a symbol that is not a valid partition directory name, which would fail the whole
    write. Such symbols are moved to the ``unfiled_symbol`` column and their rows go to the null partition.
    """
    symbol = col("symbol")
    # Directory names are limited to 255 bytes. The "symbol=" prefix uses 7 and each escaped character uses 3.
    has_valid_length = (octet_length(symbol) <= 248 // 3) | symbol.rlike(
        r"^[\w .-]{0,248}\z"
    )
    is_valid = (
        has_valid_length
        & ~symbol.isin("", "__HIVE_DEFAULT_PARTITION__")
        & ~symbol.contains("\0")
    )
    return rows.withColumns(
        {"symbol": when(is_valid, symbol), "unfiled_symbol": when(~is_valid, symbol)}
    )


def read_symbol_table(
    spark: SparkSession, path: str, schema: str, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Read a table partitioned by symbol, restoring any symbols stored in ``unfiled_symbol``.

    Pass ``symbols`` to enable partition pruning; filtering the result afterwards scans every partition.
    """
    rows = read_table(spark, path, f"{schema}, unfiled_symbol string")
    raw_symbol = coalesce("symbol", "unfiled_symbol")
    if symbols is not None:
        rows = rows.filter(
            col("symbol").isNull() | col("symbol").isin(*symbols)
        ).filter(raw_symbol.isin(*symbols))
    return rows.withColumn("symbol", raw_symbol).drop("unfiled_symbol")


def write_bronze(bars: DataFrame, path: str) -> None:
    """Append bars to the bronze table without deduplication, so bars loaded twice are stored twice."""
    write_partitioned(
        prepare_symbol_partitions(bars),
        path,
        "symbol",
        mode="append",
        order=["event_timestamp"],
    )


def read_bronze(
    spark: SparkSession, path: str, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Read the bronze table, optionally pruned to the partitions for ``symbols``."""
    return read_symbol_table(spark, path, schemas.BRONZE_SCHEMA, symbols)


def read_stored_bars(spark: SparkSession, path: str) -> DataFrame:
    """Read a bronze table or bar archive. ``volume`` is null where it is not stored."""
    return read_symbol_table(spark, path, schemas.STORED_BARS_SCHEMA)


def write_silver(daily_bars: DataFrame, path: str) -> None:
    """Overwrite the entire silver table, even if the session uses dynamic partition overwrite."""
    _write_partitioned(
        sort_daily_bars(prepare_symbol_partitions(daily_bars)),
        path,
        "symbol",
        "overwrite",
    )


def read_silver(
    spark: SparkSession, path: str, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Read the silver table, optionally pruned to the partitions for ``symbols``. Row order is not preserved."""
    return read_symbol_table(spark, path, schemas.SILVER_SCHEMA, symbols)


def write_averages_csv(
    averages: DataFrame,
    path: str,
    checkpoint: str | None = None,
    every: str | None = None,
) -> StreamingQuery | None:
    """Write moving averages as CSV. Batch writes overwrite the directory; streaming writes append each window once."""
    if averages.isStreaming:
        return start_append_stream(
            averages, "csv", checkpoint, every, path=path, **AVERAGES_CSV_OPTIONS
        )
    averages.write.mode("overwrite").options(**AVERAGES_CSV_OPTIONS).csv(path)
    return None


def read_averages_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV output of any moving average job."""
    with batched_listing(spark):
        averages = (
            spark.read.schema(schemas.AVERAGES_SCHEMA)
            .options(multiLine="true", **AVERAGES_CSV_OPTIONS)
            .csv(path)
        )
    return averages.select(
        "symbol", "window_start", "window_end", "avg_price", "tick_count"
    )
