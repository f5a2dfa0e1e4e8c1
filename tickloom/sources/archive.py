"""Readers for the archive, a directory with one Parquet table ``<name>.parquet`` per recorded dataset."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)

from tickloom import schemas
from tickloom.sources.file_streams import create_file_stream_reader

TABLE_SCHEMAS = {
    "quote_responses": schemas.QUOTES_SCHEMA,
    "tick_messages": schemas.MESSAGES_SCHEMA,
    "csv_bar_lines": schemas.FILE_LINES_SCHEMA,
    "json_bar_lines": schemas.FILE_LINES_SCHEMA,
    "tick_history": schemas.ARCHIVED_TICKS_SCHEMA,
    "bar_history": schemas.STORED_BARS_SCHEMA,
}


def table_path(archive: str, table: str) -> str:
    return f"{archive}/{table}.parquet"


def table_glob(archive: str, table: str) -> str:
    """Return the table path as a glob. Streaming reads reject a single-file path but accept a glob matching it."""
    return f"{archive}/{{{table}.parquet}}"


def load(spark: SparkSession, archive: str, table: str) -> DataFrame:
    """Read a table listed in :data:`TABLE_SCHEMAS` as a batch DataFrame."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(archive, table))


def stream(spark: SparkSession, archive: str, table: str) -> DataFrame:
    """Stream a table directly from the archive, with no ordering guarantee."""
    return create_file_stream_reader(spark, "parquet", TABLE_SCHEMAS[table]).load(
        table_glob(archive, table)
    )


def compute_time_boundaries(df: DataFrame, time_col: str, num_ranges: int) -> list[int]:
    """Return sorted epoch-microsecond boundaries that split ``df`` into up to ``num_ranges`` similar-sized ranges."""
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    boundaries = (
        df.select(
            percentile_approx(unix_micros(time_col), quantiles, 50 * num_ranges)
        ).first()[0]
        if quantiles
        else None
    )
    return sorted(set(boundaries or ()))


def split_by_landing_time(lines: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Split archived file lines by landing time into at most ``num_batches`` batches with similar row counts."""
    for lower_bound, upper_bound in pairwise(
        [None, *compute_time_boundaries(lines, "landed_at", num_batches), None]
    ):
        batch_df = lines
        if lower_bound is not None:
            batch_df = batch_df.filter(
                col("landed_at") > timestamp_micros(lit(lower_bound))
            )
        if upper_bound is not None:
            batch_df = batch_df.filter(
                col("landed_at") <= timestamp_micros(lit(upper_bound))
            )
        yield batch_df
