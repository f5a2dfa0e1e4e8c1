"""Individual steps of the bronze, silver and tick pipelines, for inspecting intermediate results."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.operators import averages, daily, quotes, raw_bars, stamps, ticks
from tickloom.plans.workspace import new_workspace
from tickloom.queries import sql
from tickloom.sources import lake, raw_files, topic
from tickloom.sources.archive import load, table_glob
from tickloom.sources.stream_sinks import start_append_stream


def read_bars_csv(spark: SparkSession, archive: str) -> DataFrame:
    """Read the raw CSV files as the bronze job does, leaving the timestamp as a string."""
    raw_dir = new_workspace(spark, "raw")
    raw_files.restore_raw_files(
        load(spark, archive, "csv_bar_lines"), raw_dir, headed=True
    )
    return raw_files.read_bars_csv(spark, raw_dir)


READ_BARS_CSV_SQL = f"WITH {sql.CSV_BARS} SELECT symbol, time_text AS timestamp, open, high, low, close FROM csv_bars"


def read_bars_json(spark: SparkSession, archive: str) -> DataFrame:
    """Read the raw JSON files as the silver job does."""
    raw_dir = new_workspace(spark, "raw")
    raw_files.restore_raw_files(load(spark, archive, "json_bar_lines"), raw_dir)
    return raw_files.read_typed_json_bars(spark, raw_dir)


READ_BARS_JSON_SQL = f"WITH {sql.JSON_BARS} SELECT symbol, event_timestamp, high, low, close, volume FROM json_bars"


def with_event_time(spark: SparkSession, archive: str) -> DataFrame:
    """Return each CSV bar's raw timestamp string and its parsed event timestamp."""
    lines = load(spark, archive, "csv_bar_lines").filter(raw_bars.is_csv_bar())
    return stamps.with_event_time(
        raw_bars.with_csv_fields(lines).select("file_id", "line_no", "timestamp")
    )


WITH_EVENT_TIME_SQL = f"""
WITH {sql.CSV_BARS} SELECT file_id, line_no, time_text AS timestamp, event_timestamp FROM csv_bars"""


def with_ingestion_time(
    spark: SparkSession,
    archive: str,
    at: datetime = datetime(2024, 5, 15, tzinfo=timezone.utc),
) -> DataFrame:
    """Add the ingestion timestamp ``at`` to every CSV bar."""
    bars = raw_bars.csv_bars(load(spark, archive, "csv_bar_lines"))
    return stamps.with_ingestion_time(
        bars.select("symbol", *schemas.PRICES, "event_timestamp"), at
    )


WITH_INGESTION_TIME_SQL = f"""
WITH {sql.CSV_BARS}
SELECT symbol, open, high, low, close, event_timestamp, TIMESTAMP '2024-05-15' AS ingestion_timestamp FROM csv_bars"""


def write_bronze(spark: SparkSession, archive: str) -> DataFrame:
    """Write the bar history to a bronze table partitioned by symbol and read it back."""
    output_path = new_workspace(spark, "bronze")
    lake.write_bronze(load(spark, archive, "bar_history"), output_path)
    return lake.read_stored_bars(spark, output_path)


WRITE_BRONZE_SQL = f"WITH {sql.BARS} SELECT * FROM all_bars"


def with_trade_date(spark: SparkSession, archive: str) -> DataFrame:
    """Add the UTC trade date, used as a silver grouping key, to each JSON bar."""
    bars = raw_bars.json_bars(load(spark, archive, "json_bar_lines"))
    return stamps.with_trade_date(
        bars.select("file_id", "line_no", "symbol", "event_timestamp")
    )


WITH_TRADE_DATE_SQL = f"""
WITH {sql.JSON_BARS} SELECT file_id, line_no, symbol, event_timestamp, event_timestamp::DATE AS date FROM json_bars"""


def daily_bars(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate the bar history into daily silver rows without writing a table."""
    return daily.daily_bars(load(spark, archive, "bar_history"))


DAILY_BARS_SQL = f"""
WITH {sql.BARS}
SELECT nullif(symbol, '') AS symbol, event_timestamp::DATE AS date, {sql.SILVER_MEASURES}
FROM all_bars GROUP BY 1, 2"""


def sort_daily_bars(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate the JSON bars into daily silver rows, sorted in write order (symbol, date)."""
    return daily.sort_daily_bars(
        daily.daily_bars(raw_bars.json_bars(load(spark, archive, "json_bar_lines")))
    )


SORT_DAILY_BARS_SQL = f"""
WITH {sql.JSON_BARS}
SELECT symbol, event_timestamp::DATE AS date, {sql.SILVER_MEASURES}
FROM json_bars GROUP BY ALL ORDER BY symbol NULLS FIRST, date NULLS FIRST"""


def write_silver(spark: SparkSession, archive: str) -> DataFrame:
    """Write daily aggregates of the bar history to a silver table partitioned by symbol and read it back."""
    output_path = new_workspace(spark, "silver")
    lake.write_silver(daily_bars(spark, archive), output_path)
    return lake.read_silver(spark, output_path)


WRITE_SILVER_SQL = DAILY_BARS_SQL


def valid_quotes(spark: SparkSession, archive: str) -> DataFrame:
    """Return the quote service responses that are valid for publishing."""
    return quotes.valid_quotes(load(spark, archive, "quote_responses"))


VALID_QUOTES_SQL = (
    f"WITH {sql.POLLS} SELECT poll_id, symbol, polled_at, payload FROM published"
)


def quotes_to_ticks(spark: SparkSession, archive: str) -> DataFrame:
    """Convert each valid quote response to a tick."""
    return quotes.quotes_to_ticks(load(spark, archive, "quote_responses")).drop("value")


QUOTES_TO_TICKS_SQL = f"WITH {sql.POLLS} SELECT poll_id, symbol, polled_at, price, timestamp FROM published"


def first_ticks(spark: SparkSession, archive: str, limit: int = 100) -> DataFrame:
    """Return the first ``limit`` ticks that the publisher would send, by poll order."""
    return quotes.first_ticks(quotes_to_ticks(spark, archive), limit, quotes.POLL_ORDER)


FIRST_TICKS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY polled_at, poll_id)::INT AS tick_no
FROM ({QUOTES_TO_TICKS_SQL}) QUALIFY tick_no <= 100"""


def encode_ticks(spark: SparkSession, archive: str) -> DataFrame:
    """Encode each archived tick as a topic message."""
    return ticks.encode_archived_ticks(load(spark, archive, "tick_history"))


def write_messages(spark: SparkSession, archive: str) -> DataFrame:
    """Republish the topic's well-formed ticks to a new topic in canonical form, then read and decode them."""
    topic_options = {"path": new_workspace(spark, "topic")}
    topic.write_messages(
        ticks.encode_ticks(decode_ticks(spark, archive)), "text", topic_options
    )
    messages = topic.read_messages(spark, "text", topic_options, streaming=False)
    return ticks.decode_ticks(messages).select("symbol", "price", "timestamp")


WRITE_MESSAGES_SQL = f"WITH {sql.MESSAGES} SELECT symbol, price, timestamp FROM decoded"


def read_messages(spark: SparkSession, archive: str) -> DataFrame:
    """Consume the topic from the earliest offset, write the raw messages to Parquet and read them back."""
    work_dir = new_workspace(spark, "recording")
    messages = topic.read_messages(
        spark, "parquet", {"path": table_glob(archive, "tick_messages")}
    )
    start_append_stream(
        messages,
        "parquet",
        f"{work_dir}/checkpoint",
        every=None,
        path=f"{work_dir}/messages",
    ).awaitTermination()
    return lake.read_table(spark, f"{work_dir}/messages", schemas.MESSAGES_SCHEMA)


READ_MESSAGES_SQL = f"SELECT partition_no, log_offset, {sql.utc('arrived_at')} AS arrived_at, value FROM tick_messages"


def decode_ticks(spark: SparkSession, archive: str) -> DataFrame:
    """Decode the topic's well-formed messages into ticks, keeping partition, offset and arrival time."""
    decoded = ticks.decode_ticks(load(spark, archive, "tick_messages"))
    return decoded.select(
        "partition_no", "log_offset", "arrived_at", "symbol", "price", "timestamp"
    )


DECODE_TICKS_SQL = f"""
WITH {sql.MESSAGES} SELECT partition_no, log_offset, arrived_at, symbol, price, timestamp FROM decoded"""


def moving_average(spark: SparkSession, archive: str) -> DataFrame:
    """Compute moving averages of the topic's on-time ticks in batch mode, including windows that are still open."""
    return averages.moving_average(
        ticks.on_time_ticks(load(spark, archive, "tick_messages"))
    )


MOVING_AVERAGE_SQL = f"WITH {sql.ON_TIME_TICKS} {sql.sliding_averages('timely')}"


def write_averages_csv(spark: SparkSession, archive: str) -> DataFrame:
    """Write the topic's moving averages to CSV and read them back."""
    output_path = new_workspace(spark, "averages")
    lake.write_averages_csv(moving_average(spark, archive), output_path)
    return lake.read_averages_csv(spark, output_path)


WRITE_AVERAGES_CSV_SQL = MOVING_AVERAGE_SQL
