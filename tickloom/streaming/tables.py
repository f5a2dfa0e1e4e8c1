"""Streaming jobs that update tables incrementally, regardless of how late the input arrives.

The table itself is the state: each micro-batch is aggregated by key and merged into the stored aggregates of
the affected partitions. No watermark is needed and no state accumulates in memory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas
from tickloom.functions.times import (
    Duration,
    bucket_number,
    bucket_start,
    is_epoch_seconds,
    micros,
    shift_timestamp,
    utc_date,
)
from tickloom.operators.averages import (
    DEFAULT_SLIDE,
    DEFAULT_WINDOW,
    PRICE_TOTALS,
    pane_totals,
    window_averages,
)
from tickloom.operators.stamps import (
    with_event_time,
    with_ingestion_time,
    with_trade_date,
)
from tickloom.operators.ticks import (
    DEFAULT_LATENESS,
    decode_ticks,
    validate_messages,
    is_future,
    is_late,
    non_future_ticks,
)
from tickloom.plans.workspace import cached
from tickloom.sources.folders import parallel_writes
from tickloom.sources.lake import AVERAGES_CSV_OPTIONS, prepare_symbol_partitions
from tickloom.sources.stream_sinks import BatchId, start_foreach_batch, start_stream
from tickloom.sources.totals import AggregateTable
from tickloom.sources.upsert import read_partitions

LIVE_SILVER_SCHEMA = (
    f"{schemas.SILVER_SCHEMA}, bar_count bigint, last_landed_at timestamp"
)
LATEST_PRICES_SCHEMA = "symbol string, price double, timestamp double, arrived_at timestamp, tick_count bigint"
TOPIC_HEALTH_SCHEMA = (
    "partition_no bigint, window_start timestamp, messages bigint, value_bytes bigint, "
    "malformed bigint, untimed bigint, future bigint, late bigint, on_time bigint"
)


def _to_indicator(condition: Column | bool) -> Column:
    return lit(condition).cast("bigint")


def run_incremental_bronze(
    raw_bars: DataFrame, target: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append each new CSV file (see ``sources.raw_files.stream_bars_csv``) to a bronze table exactly once.

    Readers only see files listed in the file sink's metadata log, so batch loads must use a different directory.
    """
    bars = with_ingestion_time(with_event_time(raw_bars)).drop("timestamp", "landed_at")
    writer = (
        prepare_symbol_partitions(bars)
        .hint("rebalance", "symbol")
        .writeStream.partitionBy("symbol")
    )
    with parallel_writes(bars.sparkSession):
        return start_stream(
            writer.format("parquet").option("path", target), checkpoint, every
        )


def run_silver_upsert(
    bars: DataFrame, target: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert daily aggregates into silver as JSON files land (see ``sources.raw_files.stream_typed_json_bars``).

    The table is partitioned by date because a new file covers nearly every symbol, but only a day or two.
    """
    increments = with_trade_date(bars).select(
        "date",
        "symbol",
        col("high").alias("daily_high"),
        col("low").alias("daily_low"),
        col("close").alias("close_sum"),
        col("volume").alias("volume_sum"),
        _to_indicator(col("close").isNotNull()).alias("close_count"),
        _to_indicator(col("volume").isNotNull()).alias("volume_count"),
        _to_indicator(True).alias("bar_count"),
        col("landed_at").alias("last_landed_at"),
    )
    sum_aggregations = dict.fromkeys(
        ["close_sum", "volume_sum", "close_count", "volume_count", "bar_count"], F.sum
    )
    avg_columns = {
        f"daily_{name}": try_divide(f"{name}_sum", f"{name}_count")
        for name in ("close", "volume")
    }
    aggregations = {
        **sum_aggregations,
        "daily_high": F.max,
        "daily_low": F.min,
        "last_landed_at": F.max,
    }
    table = AggregateTable(
        target, ["date", "symbol"], aggregations, lambda df: df.withColumns(avg_columns)
    )
    return table.follow(increments, checkpoint, every)


def run_latest_prices(
    messages: DataFrame,
    target: str,
    checkpoint: str,
    every: str | None = None,
    buckets: int = 8,
) -> StreamingQuery:
    """Upsert each symbol's latest price by event time, so that a late tick never overwrites a newer one.

    ``buckets`` is the number of partitions, and must stay the same for the life of the table.
    """
    increments = non_future_ticks(messages).select(
        pmod(xxhash64("symbol"), lit(buckets)).alias("bucket"),
        "symbol",
        struct("timestamp", "arrived_at", "partition_no", "log_offset", "price").alias(
            "newest"
        ),
        _to_indicator(True).alias("tick_count"),
    )
    latest_tick_columns = {
        name: col("newest")[name] for name in ("price", "timestamp", "arrived_at")
    }
    aggregations = {"newest": F.max, "tick_count": F.sum}
    table = AggregateTable(
        target,
        ["bucket", "symbol"],
        aggregations,
        lambda df: df.withColumns(latest_tick_columns),
    )
    return table.follow(increments, checkpoint, every)


def run_topic_health(
    messages: DataFrame,
    target: str,
    checkpoint: str,
    every: str | None = None,
    span: Duration = "5 minutes",
    lateness: Duration = DEFAULT_LATENESS,
) -> StreamingQuery:
    """Count messages (total and by status) and bytes per topic partition and arrival window of length ``span``."""
    status = (
        when(col("reason").isNotNull(), "malformed")
        .when(col("timestamp").isNull(), "untimed")
        .when(is_future(), "future")
        .when(is_late(lateness), "late")
        .otherwise("on_time")
    )
    metrics = {
        "messages": _to_indicator(True),
        "value_bytes": zeroifnull(octet_length("value")).cast("bigint"),
        **{
            name: _to_indicator(status == name)
            for name in ("malformed", "untimed", "future", "late", "on_time")
        },
    }
    window_start = bucket_start("arrived_at", span)
    increments = validate_messages(messages).withColumns(
        {"date": utc_date(window_start), "window_start": window_start, **metrics}
    )
    keys = ["date", "window_start", "partition_no"]
    table = AggregateTable(target, keys, dict.fromkeys(metrics, F.sum))
    return table.follow(increments.select(*keys, *metrics), checkpoint, every)


def run_revised_moving_average(
    messages: DataFrame,
    target: str,
    checkpoint: str,
    every: str | None = None,
    window: Duration = DEFAULT_WINDOW,
    slide: Duration = DEFAULT_SLIDE,
) -> StreamingQuery:
    """Maintain a CSV table of moving averages over all ticks, recomputing windows when late ticks arrive.

    Pane totals are stored in the checkpoint directory. Both they and the CSV are partitioned by epoch hour, and
    a micro-batch overwrites only the hours in which a window containing one of its ticks can start.
    """
    ticks = decode_ticks(messages).filter(
        is_epoch_seconds("timestamp") & (col("timestamp") > 0)
    )
    pane_keys = ["hour", "symbol", "event_timestamp"]
    pane_table = AggregateTable(
        f"{checkpoint}/panes", pane_keys, dict.fromkeys(PRICE_TOTALS, F.sum)
    )
    first_hour = bucket_number(
        shift_timestamp("event_timestamp", 1 - micros(window)), "1 hour"
    )
    hour_offsets = range(micros(window) // micros("1 hour") + 2)

    def update_averages(batch_df: DataFrame, batch_id: BatchId) -> None:
        increments = pane_totals(batch_df, window, slide).withColumn(
            "hour", bucket_number("event_timestamp", "1 hour")
        )
        with cached(increments):
            pane_table.add(increments, batch_id)
            affected_hours = [
                row[0]
                for row in increments.select(explode(sequence(first_hour, "hour")))
                .distinct()
                .collect()
            ]
        hours_to_read = {
            hour + offset for hour in affected_hours for offset in hour_offsets
        }
        stored_panes = read_partitions(
            batch_df.sparkSession,
            pane_table.path,
            increments.schema,
            "hour",
            hours_to_read,
        )
        averages = (
            window_averages(stored_panes, window, slide)
            .withColumn("hour", bucket_number("window_start", "1 hour"))
            .filter(col("hour").isin(affected_hours))
            .hint("rebalance", "hour")
        )
        writer = averages.write.mode("overwrite").options(
            partitionOverwriteMode="dynamic", **AVERAGES_CSV_OPTIONS
        )
        with parallel_writes(batch_df.sparkSession):
            writer.partitionBy("hour").csv(target)

    return start_foreach_batch(
        with_event_time(ticks), update_averages, [target], checkpoint, every
    )
