"""Alerts for ticks that deviate from their symbol's trailing moving average.

A tick can be finalized only when no on-time tick can still change that average. A stream-stream join would never
emit the last minutes when the stream ends, and would skew a high-volume symbol's ticks into one state partition.
Instead, each micro-batch buffers the ticks that are still needed in a small table in the checkpoint directory.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.checks import deviates
from tickloom.functions.times import Duration, bucket_start, micros, shift_timestamp
from tickloom.operators.averages import DEFAULT_SLIDE, DEFAULT_WINDOW, moving_average
from tickloom.operators.ticks import DEFAULT_LATENESS, on_time_ticks, usable_ticks
from tickloom.plans.workspace import cached
from tickloom.sources.folders import Folder
from tickloom.sources.lake import read_table
from tickloom.sources.stream_sinks import BatchId, start_foreach_batch, write_batch
from tickloom.streaming.watermarks import TicksDroppedError

_TICK_SCHEMA = "partition_no bigint, log_offset bigint, symbol string, price double, window_end timestamp"
_BUFFERED_TICKS_SCHEMA = f"{_TICK_SCHEMA}, settled boolean, horizon timestamp, stream string, batch_no bigint"
ALERTS_SCHEMA = f"{_TICK_SCHEMA}, avg_price double"

_END_OF_STREAM_MARKER = "_ended"


@dataclass(frozen=True)
class AlertRule:
    """Alert when a tick deviates by more than ``threshold`` from the latest moving average ending at or before it."""

    threshold: float = 0.01
    window: Duration = DEFAULT_WINDOW
    slide: Duration = DEFAULT_SLIDE
    lateness: Duration = DEFAULT_LATENESS
    read_skew: Duration = "0 seconds"

    def __post_init__(self):
        if micros(self.window) % micros(self.slide):
            raise ValueError("the window must be a whole number of slides")


def run_deviation_alerts(
    messages: DataFrame,
    target: str,
    checkpoint: str,
    every: str | None = None,
    rule: AlertRule = AlertRule(),
) -> StreamingQuery:
    """Append each alert as soon as it is final, so alerts are never retracted.

    The stream fails if an on-time tick is read after its window was finalized; use ``read_skew`` to allow for this.
    """
    window_end = col("window_end")
    buffer_path = f"{checkpoint}/held"
    if Folder(messages.sparkSession, buffer_path).holds(_END_OF_STREAM_MARKER):
        raise ValueError(
            f"the stream of {checkpoint} was ended by flushing its pending alerts, and cannot resume"
        )
    ticks = usable_ticks(on_time_ticks(messages, rule.lateness)).select(
        "partition_no",
        "log_offset",
        "symbol",
        "price",
        bucket_start("event_timestamp", rule.slide).alias("window_end"),
        lit(False).alias("settled"),
        lit(None).cast("timestamp").alias("horizon"),
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        # Alternate between two directories so that a retried batch can still read the previous batch's buffer.
        previous_path, current_path = (
            f"{buffer_path}/turn={batch_no % 2}"
            for batch_no in (batch_id.number - 1, batch_id.number)
        )
        if batch_id.number > 0:
            batch_df = batch_df.unionByName(
                read_table(
                    batch_df.sparkSession, previous_path, _BUFFERED_TICKS_SCHEMA
                ).select(*batch_df.columns)
            )
        with cached(batch_df):
            watermark = _compute_watermark(batch_df, batch_id, rule)
            write_batch(
                _detect_alerts(batch_df.filter(window_end <= watermark), rule),
                target,
                batch_id,
            )

            batch_metadata = {
                "stream": lit(batch_id.stream),
                "batch_no": lit(batch_id.number).cast("bigint"),
            }
            buffer_df = batch_df.filter(
                window_end >= shift_timestamp(watermark, -micros(rule.window))
            )
            buffer_df = buffer_df.withColumns(
                {
                    "settled": window_end <= watermark,
                    "horizon": watermark,
                    **batch_metadata,
                }
            )
            buffer_df.write.mode("overwrite").parquet(current_path)

    return start_foreach_batch(
        ticks, process_batch, [target, buffer_path], checkpoint, every
    )


def flush_pending_alerts(
    spark: SparkSession, target: str, checkpoint: str, rule: AlertRule = AlertRule()
) -> None:
    """At the end of the stream, evaluate the pending ticks against the current averages.

    Later ticks could invalidate these alerts, so the stream cannot be resumed afterwards. Flushing is idempotent.
    """
    Folder(spark, f"{checkpoint}/held").touch(_END_OF_STREAM_MARKER)
    buffer_df = read_table(spark, f"{checkpoint}/held", _BUFFERED_TICKS_SCHEMA)
    stream_id, last_batch_no = buffer_df.agg(F.max("stream"), F.max("batch_no")).first()
    if last_batch_no is not None:
        write_batch(
            _detect_alerts(buffer_df.filter(col("batch_no") == last_batch_no), rule),
            target,
            BatchId(stream_id, last_batch_no + 1),
        )


def _compute_watermark(ticks: DataFrame, batch_id: BatchId, rule: AlertRule) -> Column:
    """Return the latest ``window_end`` no on-time tick can still affect. Buffered ticks carry the previous watermark."""
    candidate_watermark = bucket_start(
        shift_timestamp(
            F.max("window_end"), -micros(rule.lateness) - micros(rule.read_skew)
        ),
        rule.slide,
    )
    previous_watermark = F.max("horizon")
    min_new_window_end = F.min(when(col("horizon").isNull(), col("window_end")))
    watermark_micros, is_behind_watermark = ticks.agg(
        unix_micros(greatest(candidate_watermark, previous_watermark)),
        min_new_window_end < previous_watermark,
    ).first()
    if is_behind_watermark:
        raise TicksDroppedError(batch_id.number)
    return timestamp_micros(lit(watermark_micros or 0))


def _detect_alerts(ticks: DataFrame, rule: AlertRule) -> DataFrame:
    averages = moving_average(
        ticks.withColumnRenamed("window_end", "event_timestamp"),
        rule.window,
        rule.slide,
    )
    return (
        ticks.filter(~col("settled"))
        .join(averages, ["symbol", "window_end"])
        .filter(deviates("price", "avg_price", rule.threshold))
        .select(
            "partition_no", "log_offset", "symbol", "price", "window_end", "avg_price"
        )
    )
