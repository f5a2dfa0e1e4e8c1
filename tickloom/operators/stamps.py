"""Timestamp and date columns added to ticks and bars during ingestion into the data lake."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.types import NumericType, TimestampType

from tickloom.functions.times import (
    to_aware_datetime,
    from_epoch_seconds,
    parse_timestamp,
    utc_date,
)


def with_event_time(df: DataFrame, column: str = "timestamp") -> DataFrame:
    """Add ``event_timestamp`` from a timestamp, string or epoch seconds. Unparseable rows are kept with a null."""
    data_type = df.schema[column].dataType
    if isinstance(data_type, TimestampType):
        event_time = col(column)
    elif isinstance(data_type, NumericType):
        event_time = from_epoch_seconds(column)
    else:
        event_time = parse_timestamp(col(column).cast("string"))
    return df.withColumn("event_timestamp", event_time)


def with_ingestion_time(df: DataFrame, load_time: datetime | None = None) -> DataFrame:
    """Add the same ``ingestion_timestamp`` to every row: ``load_time`` (UTC if naive), or the current time."""
    return df.withColumn(
        "ingestion_timestamp",
        current_timestamp() if load_time is None else lit(to_aware_datetime(load_time)),
    )


def with_trade_date(df: DataFrame) -> DataFrame:
    """Add ``date``, the UTC date of ``event_timestamp``."""
    return df.withColumn("date", utc_date("event_timestamp"))
