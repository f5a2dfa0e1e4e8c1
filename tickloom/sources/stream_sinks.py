"""Helpers for starting streaming queries and writing micro-batches idempotently."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.sources.folders import Folder


class BatchId(NamedTuple):
    """A micro-batch identifier that is stable across retries and unique across queries with different checkpoints."""

    stream: str
    number: int

    def __str__(self) -> str:
        return f"{self.stream}-{self.number}"


def start_stream(
    writer: DataStreamWriter, checkpoint: str | None, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every``. Without an interval, process the available data and stop."""
    if not checkpoint:
        raise ValueError("a stream needs a checkpoint folder to resume from")
    configured_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return configured_writer.start(checkpointLocation=checkpoint)


def start_append_stream(
    df: DataFrame,
    format: str,
    checkpoint: str | None,
    every: str | None,
    **options: str,
) -> StreamingQuery:
    """Start a query that appends to a built-in Spark sink, which tracks its own progress."""
    return start_stream(
        df.writeStream.format(format).options(**options), checkpoint, every
    )


def start_foreach_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, BatchId], object],
    target_paths: list[str],
    checkpoint: str,
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler`` per micro-batch. Targets are created first so they are readable at once."""

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        handler(
            batch_df,
            BatchId(
                batch_df.sparkSession.sparkContext.getLocalProperty(
                    "sql.streaming.queryId"
                ),
                epoch_id,
            ),
        )

    for target_path in target_paths:
        Folder(df.sparkSession, target_path).create()
    return start_stream(
        df.writeStream.outputMode(mode).foreachBatch(process_batch), checkpoint, every
    )


def write_batch(df: DataFrame, target_path: str, batch_id: BatchId) -> None:
    """Write a micro-batch to its own partition of ``target_path``, which only a retry of that batch overwrites."""
    df.write.mode("overwrite").parquet(f"{target_path}/batch={batch_id}")
