"""Streaming jobs that keep event-time state in Spark and evict it by watermark.

They process only on-time ticks (see ``operators.ticks.on_time_ticks``) and delay the watermark by the same
``lateness``. As long as messages are read in arrival order, no on-time tick falls behind the watermark. If
a consumer may read one topic partition ahead of another, ``read_skew`` adds to the watermark delay. If
that is not enough, awaiting the query raises ``watermarks.TicksDroppedError``.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    current_timestamp,
    max_by,
    min_by,
    session_window,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import Duration, to_interval_string, micros
from tickloom.operators.averages import DEFAULT_SLIDE, DEFAULT_WINDOW, moving_average
from tickloom.operators.ticks import DEFAULT_LATENESS, on_time_ticks, usable_ticks
from tickloom.plans.workspace import session_settings
from tickloom.sources.lake import write_averages_csv
from tickloom.sources.stream_sinks import (
    BatchId,
    start_append_stream,
    start_foreach_batch,
    write_batch,
)
from tickloom.streaming.watermarks import start_stateful_query

CANDLES_SCHEMA = "symbol string, event_timestamp timestamp, open double, high double, low double, close double, tick_count bigint"
SESSIONS_SCHEMA = "symbol string, first_tick timestamp, last_tick timestamp, tick_count bigint, avg_price double"
DISTINCT_TICKS_SCHEMA = "symbol string, price double, timestamp double"

NO_SKEW = "0 seconds"

# Sessions are shuffled by symbol alone, so merge ticks into partial sessions in each partition before the shuffle.
_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}

# Session boundaries have microsecond precision, but watermarks advance in milliseconds, so the session query
# scales event time by this factor. Its progress reports also show the scaled timestamps.
_TIME_SCALE_FACTOR = 1000


def _sum_durations(*durations: Duration) -> timedelta:
    return timedelta(microseconds=sum(map(micros, durations)))


def _get_watermarked_ticks(
    messages: DataFrame, lateness: Duration, extra_delay: Duration
) -> DataFrame:
    ticks = usable_ticks(on_time_ticks(messages, lateness))
    return ticks.withWatermark(
        "event_timestamp", to_interval_string(_sum_durations(lateness, extra_delay))
    )


def _append_parquet(
    df: DataFrame, target: str, checkpoint: str, every: str | None
) -> StreamingQuery:
    return start_stateful_query(
        df.sparkSession,
        lambda: start_append_stream(df, "parquet", checkpoint, every, path=target),
    )


def run_moving_average(
    messages: DataFrame,
    target: str,
    checkpoint: str,
    every: str | None = None,
    window: Duration = DEFAULT_WINDOW,
    slide: Duration = DEFAULT_SLIDE,
    lateness: Duration = DEFAULT_LATENESS,
    read_skew: Duration = NO_SKEW,
) -> StreamingQuery:
    """Append each symbol's moving average price to a CSV directory as each window is finalized."""
    averages = moving_average(
        on_time_ticks(messages, lateness),
        window,
        slide,
        _sum_durations(lateness, read_skew),
    )
    return start_stateful_query(
        messages.sparkSession,
        lambda: write_averages_csv(averages, target, checkpoint, every),
    )


def run_candles(
    messages: DataFrame,
    target: str,
    checkpoint: str,
    every: str | None = None,
    length: Duration = "1 minute",
    lateness: Duration = DEFAULT_LATENESS,
    read_skew: Duration = NO_SKEW,
) -> StreamingQuery:
    """Append finalized OHLC bars. Timestamp ties are broken by arrival time, partition and offset."""
    sort_key = struct("timestamp", "arrived_at", "partition_no", "log_offset")
    candles = (
        _get_watermarked_ticks(messages, lateness, read_skew)
        .groupBy("symbol", F.window("event_timestamp", to_interval_string(length)))
        .agg(
            min_by("price", sort_key).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            max_by("price", sort_key).alias("close"),
            count("*").alias("tick_count"),
        )
        .withColumn("event_timestamp", col("window.start"))
        .drop("window")
    )
    return _append_parquet(candles, target, checkpoint, every)


def run_feed_sessions(
    messages: DataFrame,
    target: str,
    checkpoint: str,
    every: str | None = None,
    max_gap: Duration = "2 minutes",
    lateness: Duration = DEFAULT_LATENESS,
    read_skew: Duration = NO_SKEW,
) -> StreamingQuery:
    """Append each symbol's finalized session windows, in which consecutive ticks are at most ``max_gap`` apart.

    A tick delayed by exactly ``lateness`` is still on time, so the watermark delay includes an extra microsecond.
    """
    sessions = (
        usable_ticks(on_time_ticks(messages, lateness))
        .withColumn(
            "fine_clock",
            timestamp_micros(unix_micros("event_timestamp") * _TIME_SCALE_FACTOR),
        )
        .withWatermark(
            "fine_clock",
            to_interval_string(
                _sum_durations(lateness, read_skew, "1 microsecond")
                * _TIME_SCALE_FACTOR
            ),
        )
        .groupBy(
            "symbol",
            session_window(
                "fine_clock",
                to_interval_string(_sum_durations(max_gap) * _TIME_SCALE_FACTOR),
            ),
        )
        .agg(
            F.min("event_timestamp").alias("first_tick"),
            F.max("event_timestamp").alias("last_tick"),
            count("*").alias("tick_count"),
            avg("price").alias("avg_price"),
        )
        .drop("session_window")
    )
    with session_settings(messages.sparkSession, _LOCAL_SESSION_MERGE_CONF):
        return _append_parquet(sessions, target, checkpoint, every)


def run_tick_deduplication(
    messages: DataFrame,
    target: str,
    checkpoint: str,
    every: str | None = None,
    lateness: Duration = DEFAULT_LATENESS,
    read_skew: Duration = NO_SKEW,
) -> StreamingQuery:
    """Deduplicate ticks on ``symbol, price, timestamp``, appending each in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a stale quote to one task. Partial aggregation combines
    duplicates before the shuffle; a tick is new if it was first and last seen in the same micro-batch.
    """
    # A tick exactly on the watermark would be dropped, so delay the watermark by an extra second.
    ticks = _get_watermarked_ticks(
        messages, lateness, _sum_durations(read_skew, "1 second")
    )
    distinct_ticks = (
        ticks.withColumn("batch_time", current_timestamp())
        .groupBy("symbol", "price", "timestamp", "event_timestamp")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )

    def append_new_ticks(batch_df: DataFrame, batch_id: BatchId) -> None:
        write_batch(
            batch_df.filter("is_new").select("symbol", "price", "timestamp"),
            target,
            batch_id,
        )

    return start_stateful_query(
        messages.sparkSession,
        lambda: start_foreach_batch(
            distinct_ticks, append_new_ticks, [target], checkpoint, every, mode="update"
        ),
    )
