"""Queries that publish and consume ticks, using a directory in place of a Kafka topic."""

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.jobs.ticks import run_bounded_publisher, run_republish
from tickloom.operators import ticks
from tickloom.plans.workspace import new_workspace
from tickloom.queries import sql
from tickloom.sources.archive import load, stream
from tickloom.sources.lake import read_table
from tickloom.sources.topic import read_messages
from tickloom.streaming.transport import run_tick_consumer, run_tick_publisher


def tick_publish_stream(spark: SparkSession, archive: str) -> DataFrame:
    """Publish polled quotes as a stream of tick messages and return the decoded messages."""
    workspace = new_workspace(spark, "publish")
    topic_options = {"path": f"{workspace}/topic"}
    quotes = stream(spark, archive, "quote_responses")
    run_tick_publisher(
        quotes, "text", topic_options, f"{workspace}/checkpoint"
    ).awaitTermination()
    published = read_messages(spark, "text", topic_options, streaming=False)
    return ticks.decode_ticks(published).select("symbol", "price", "timestamp")


TICK_PUBLISH_STREAM_SQL = (
    f"WITH {sql.POLLS} SELECT symbol, price, timestamp FROM published"
)


def first_ticks_publish(spark: SparkSession, archive: str, limit: int = 5) -> DataFrame:
    """Publish the first ``limit`` ticks per symbol as a smoke test of the publisher."""
    topic_options = {"path": new_workspace(spark, "first-ticks")}
    published = run_bounded_publisher(
        load(spark, archive, "quote_responses"), limit, "text", topic_options
    )
    return published.select("poll_id", "symbol", "tick_no", "price", "timestamp")


FIRST_TICKS_PUBLISH_SQL = f"""
WITH {sql.POLLS}
SELECT poll_id, symbol, row_number() OVER (PARTITION BY symbol ORDER BY polled_at, poll_id)::INT AS tick_no,
       price, timestamp
FROM published QUALIFY tick_no <= 5"""


def tick_history_republish(spark: SparkSession, archive: str) -> DataFrame:
    """Republish the tick archive to a topic and decode the messages back into ticks."""
    topic_options = {"path": new_workspace(spark, "republish")}
    run_republish(load(spark, archive, "tick_history"), "text", topic_options)
    return ticks.decode_archived_ticks(
        read_messages(spark, "text", topic_options, streaming=False)
    )


TICK_HISTORY_REPUBLISH_SQL = f"""
WITH {sql.TICKS}
SELECT symbol, CASE WHEN isfinite(price) THEN price END AS price, event_timestamp FROM all_ticks"""


def tick_consume_stream(spark: SparkSession, archive: str) -> DataFrame:
    """Consume the topic from the earliest offset into a tick table, quarantining malformed messages."""
    workspace = new_workspace(spark, "consume")
    messages = stream(spark, archive, "tick_messages")
    run_tick_consumer(
        messages,
        f"{workspace}/ticks",
        f"{workspace}/malformed",
        f"{workspace}/checkpoint",
    ).awaitTermination()
    return read_table(spark, f"{workspace}/ticks", schemas.DECODED_TICKS_SCHEMA)


TICK_CONSUME_STREAM_SQL = f"""
WITH {sql.MESSAGES} SELECT partition_no, log_offset, symbol, price, timestamp FROM decoded"""


def malformed_messages(spark: SparkSession, archive: str) -> DataFrame:
    """Return undecodable messages with their raw bytes and failure reason, so they can be repaired."""
    return ticks.malformed_messages(
        load(spark, archive, "tick_messages").select(
            "partition_no", "log_offset", "value"
        )
    )


MALFORMED_MESSAGES_SQL = f"""
WITH {sql.MESSAGES} SELECT partition_no, log_offset, value, reason FROM messages WHERE reason IS NOT NULL"""
