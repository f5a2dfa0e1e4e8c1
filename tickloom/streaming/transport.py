"""Jobs that publish ticks to the topic and consume them from it."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.quotes import quotes_to_ticks
from tickloom.operators.ticks import validate_messages
from tickloom.plans.workspace import cached
from tickloom.sources.stream_sinks import BatchId, start_foreach_batch, write_batch
from tickloom.sources.topic import write_messages


def run_tick_publisher(
    quotes: DataFrame,
    format: str,
    options: Mapping[str, str],
    checkpoint: str | None = None,
    every: str | None = None,
) -> StreamingQuery | None:
    """Publish one message per valid response and skip the rest. ``quotes`` may be a streaming or batch DataFrame."""
    return write_messages(quotes_to_ticks(quotes), format, options, checkpoint, every)


def run_tick_consumer(
    messages: DataFrame,
    ticks_target: str,
    malformed_target: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Write decoded ticks to one table, and malformed messages with their raw payloads to a dead-letter table."""

    def route_messages(batch_df: DataFrame, batch_id: BatchId) -> None:
        position_columns = ("partition_no", "log_offset")
        is_valid = col("reason").isNull()
        with cached(
            batch_df.withColumn("value", when(~is_valid, col("value")))
        ) as validated_df:
            ticks = validated_df.filter(is_valid).select(
                *position_columns, "symbol", "price", "timestamp"
            )
            write_batch(ticks, ticks_target, batch_id)
            write_batch(
                validated_df.filter(~is_valid).select(
                    *position_columns, "value", "reason"
                ),
                malformed_target,
                batch_id,
            )

    return start_foreach_batch(
        validate_messages(messages),
        route_messages,
        [ticks_target, malformed_target],
        checkpoint,
        every,
    )
