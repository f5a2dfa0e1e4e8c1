"""Enriches live ticks with the previous close from the daily bars."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickloom.operators.day_change import (
    candidate_closes,
    with_day_change,
    with_symbol_day,
)
from tickloom.operators.ticks import non_future_ticks
from tickloom.plans.workspace import cached
from tickloom.sources.stream_sinks import BatchId, start_foreach_batch, write_batch

DAY_CHANGES_SCHEMA = (
    "partition_no bigint, log_offset bigint, symbol string, price double, "
    "previous_date date, previous_close double, day_change double"
)


def run_day_changes(
    messages: DataFrame,
    read_close_versions: Callable[[], DataFrame],
    target: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append every priced tick, regardless of lateness, with its change from the previous daily close.

    ``read_close_versions`` returns the output of ``operators.day_change.close_versions``. It is called for each
    micro-batch, so that a running stream picks up bars that have landed since it started.
    """

    def enrich_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df), cached(
            candidate_closes(batch_df, read_close_versions())
        ) as candidates:
            day_changes = with_day_change(batch_df, candidates)
            write_batch(
                day_changes.select(*StructType.fromDDL(DAY_CHANGES_SCHEMA).names),
                target,
                batch_id,
            )

    return start_foreach_batch(
        with_symbol_day(non_future_ticks(messages)),
        enrich_batch,
        [target],
        checkpoint,
        every,
    )
