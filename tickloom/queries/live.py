"""Queries that run the streaming jobs over the entire recorded topic."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.day_change import close_versions
from tickloom.operators.raw_bars import json_bars
from tickloom.plans.workspace import (
    new_workspace,
    session_settings,
    materialize_parquet,
)
from tickloom.queries import sql
from tickloom.sources.archive import load, stream
from tickloom.sources.lake import read_averages_csv, read_table
from tickloom.sources.replay import replay_topic
from tickloom.sources.topic import read_messages
from tickloom.streaming import alerts, enrichment, tables, windows
from tickloom.streaming.transport import run_tick_publisher


def _run_stream_job(
    spark: SparkSession,
    archive: str,
    job: Callable[[DataFrame, str, str], StreamingQuery],
    in_order: bool,
) -> tuple[str, str]:
    """Run ``job`` over the entire topic and return its output and checkpoint paths."""
    work_dir = new_workspace(spark, "stream")
    output_path = f"{work_dir}/target"
    checkpoint = f"{work_dir}/checkpoint"
    # Use one shuffle partition per core: batches are sized by core count, and state store partitions
    # cannot be coalesced at runtime.
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)},
    ):
        if in_order:
            replay_topic(
                load(spark, archive, "tick_messages"),
                lambda messages: job(messages, output_path, checkpoint),
            )
        else:
            job(
                stream(spark, archive, "tick_messages"), output_path, checkpoint
            ).awaitTermination()
    return output_path, checkpoint


def moving_average_stream(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each symbol's five-minute moving average price, appending to CSV as the windows close."""
    output_path, _ = _run_stream_job(
        spark, archive, windows.run_moving_average, in_order=True
    )
    return read_averages_csv(spark, output_path)


MOVING_AVERAGE_STREAM_SQL = f"""
WITH {sql.ON_TIME_TICKS}
FROM ({sql.sliding_averages("timely")})
WHERE window_end <= (SELECT max(event_timestamp) FROM timely) - INTERVAL 10 MINUTE"""


def quotes_to_moving_average(spark: SparkSession, archive: str) -> DataFrame:
    """Run the streaming pipeline end to end: publish quotes, consume them and write moving averages to CSV."""
    work_dir = new_workspace(spark, "live-flow")
    topic_options = {"path": f"{work_dir}/topic"}
    output_path = f"{work_dir}/averages"
    quotes = stream(spark, archive, "quote_responses")
    run_tick_publisher(
        quotes, "text", topic_options, f"{work_dir}/publisher"
    ).awaitTermination()
    messages = read_messages(spark, "text", topic_options)
    tables.run_revised_moving_average(
        messages, output_path, f"{work_dir}/consumer"
    ).awaitTermination()
    return read_averages_csv(spark, output_path)


QUOTES_TO_MOVING_AVERAGE_SQL = f"""
WITH {sql.POLLS},
consumed AS (
    SELECT *, {sql.from_epoch_seconds("timestamp")} AS event_timestamp
    FROM published WHERE timestamp > 0 AND timestamp < 1e10)
{sql.sliding_averages("consumed")}"""


def tick_dedup_stream(spark: SparkSession, archive: str) -> DataFrame:
    """Deduplicate the tick stream, dropping repeated polls and redelivered messages."""
    output_path, _ = _run_stream_job(
        spark, archive, windows.run_tick_deduplication, in_order=True
    )
    return read_table(spark, output_path, windows.DISTINCT_TICKS_SCHEMA)


TICK_DEDUP_STREAM_SQL = (
    f"WITH {sql.ON_TIME_TICKS} SELECT DISTINCT symbol, price, timestamp FROM priced"
)


def minute_candles_stream(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate the tick stream into one-minute OHLC bars."""
    output_path, _ = _run_stream_job(spark, archive, windows.run_candles, in_order=True)
    return read_table(spark, output_path, windows.CANDLES_SCHEMA)


MINUTE_CANDLES_STREAM_SQL = f"""
WITH {sql.ON_TIME_TICKS},
candles AS (
    SELECT symbol, date_trunc('minute', event_timestamp) AS event_timestamp,
           first(price ORDER BY timestamp, arrived_at, partition_no, log_offset) AS open,
           max(price) AS high, min(price) AS low,
           last(price ORDER BY timestamp, arrived_at, partition_no, log_offset) AS close, count(*) AS tick_count
    FROM priced GROUP BY 1, 2)
FROM candles WHERE event_timestamp <= (SELECT max(event_timestamp) FROM priced) - INTERVAL 11 MINUTE"""


def feed_sessions_stream(spark: SparkSession, archive: str) -> DataFrame:
    """Group each symbol's ticks into session windows. Gaps between sessions indicate feed outages."""
    output_path, _ = _run_stream_job(
        spark, archive, windows.run_feed_sessions, in_order=True
    )
    return read_table(spark, output_path, windows.SESSIONS_SCHEMA)


FEED_SESSIONS_STREAM_SQL = f"""
WITH {sql.ON_TIME_TICKS},
marked AS (
    SELECT *, event_timestamp - INTERVAL 2 MINUTE > lag(event_timestamp) OVER ticks AS after_gap
    FROM priced WINDOW ticks AS (PARTITION BY symbol ORDER BY event_timestamp)),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY symbol ORDER BY event_timestamp) AS gaps FROM marked)
SELECT symbol, min(event_timestamp) AS first_tick, max(event_timestamp) AS last_tick, count(*) AS tick_count,
       avg(price) AS avg_price
FROM numbered GROUP BY symbol, gaps
HAVING last_tick < (SELECT max(event_timestamp) FROM priced) - INTERVAL 12 MINUTE"""


def average_deviation_alerts_stream(spark: SparkSession, archive: str) -> DataFrame:
    """Find ticks that deviate by more than 1% from their symbol's preceding five-minute average."""
    output_path, checkpoint = _run_stream_job(
        spark, archive, alerts.run_deviation_alerts, in_order=True
    )
    alerts.flush_pending_alerts(spark, output_path, checkpoint)
    return read_table(spark, output_path, alerts.ALERTS_SCHEMA)


AVERAGE_DEVIATION_ALERTS_STREAM_SQL = f"""
WITH {sql.ON_TIME_TICKS}
SELECT partition_no, log_offset, symbol, price, window_end, avg_price
FROM (SELECT *, date_trunc('minute', event_timestamp) AS window_end FROM priced)
JOIN ({sql.sliding_averages("priced")}) USING (symbol, window_end)
WHERE abs(price / avg_price - 1) > 0.01 + 1e-9"""


def latest_price_stream(spark: SparkSession, archive: str) -> DataFrame:
    """Maintain a table of the latest price per symbol for dashboards."""
    output_path, _ = _run_stream_job(
        spark, archive, tables.run_latest_prices, in_order=False
    )
    return read_table(spark, output_path, tables.LATEST_PRICES_SCHEMA)


LATEST_PRICE_STREAM_SQL = f"""
WITH {sql.MESSAGES}
SELECT symbol, price, timestamp, arrived_at, count(*) OVER (PARTITION BY symbol) AS tick_count
FROM decoded WHERE symbol <> '' AND isfinite(price) AND price > 0 AND timestamp > 0 AND timestamp <= arrival
QUALIFY row_number() OVER (
    PARTITION BY symbol ORDER BY timestamp DESC, arrived_at DESC, partition_no DESC, log_offset DESC) = 1"""


def live_day_change_stream(spark: SparkSession, archive: str) -> DataFrame:
    """Enrich each tick with its change from the previous daily close, as of the tick's arrival time."""
    versioned_closes = materialize_parquet(
        close_versions(json_bars(load(spark, archive, "json_bar_lines"))), "closes"
    )

    def start_query(
        messages: DataFrame, output_path: str, checkpoint: str
    ) -> StreamingQuery:
        return enrichment.run_day_changes(
            messages, lambda: versioned_closes, output_path, checkpoint
        )

    output_path, _ = _run_stream_job(spark, archive, start_query, in_order=False)
    return read_table(spark, output_path, enrichment.DAY_CHANGES_SCHEMA)


LIVE_DAY_CHANGE_STREAM_SQL = f"""
WITH {sql.MESSAGES}, {sql.JSON_BARS},
landings AS (
    SELECT symbol, event_timestamp::DATE AS date, landed_at, sum(close) AS close_sum, count(*) AS bars
    FROM json_bars WHERE isfinite(close) AND close > 0 GROUP BY ALL),
known AS (
    SELECT partition_no, log_offset, ticks.symbol, price, date AS previous_date,
           sum(close_sum) / sum(bars) AS previous_close
    FROM decoded AS ticks
    LEFT JOIN landings
           ON landings.symbol = ticks.symbol AND landed_at <= arrived_at AND epoch(date) + 86400 <= timestamp
    WHERE ticks.symbol <> '' AND isfinite(price) AND price > 0 AND timestamp > 0 AND timestamp <= arrival
    GROUP BY ALL)
SELECT *, price / previous_close - 1 AS day_change
FROM known QUALIFY row_number() OVER (PARTITION BY partition_no, log_offset ORDER BY previous_date DESC) = 1"""


def topic_health_stream(spark: SparkSession, archive: str) -> DataFrame:
    """Report throughput and malformed, late and future-dated messages per topic partition and five-minute window."""
    output_path, _ = _run_stream_job(
        spark, archive, tables.run_topic_health, in_order=False
    )
    return read_table(spark, output_path, tables.TOPIC_HEALTH_SCHEMA)


TOPIC_HEALTH_STREAM_SQL = f"""
WITH {sql.MESSAGES}
SELECT partition_no, time_bucket(INTERVAL 5 MINUTE, arrived_at) AS window_start, count(*) AS messages,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes, count(reason) AS malformed,
       count(*) FILTER (reason IS NULL AND timestamp IS NULL) AS untimed,
       count(*) FILTER (reason IS NULL AND timestamp > arrival) AS future,
       count(*) FILTER (reason IS NULL AND timestamp < earliest) AS late,
       count(*) FILTER (reason IS NULL AND timestamp BETWEEN earliest AND arrival) AS on_time
FROM messages GROUP BY ALL"""
