"""Data-quality checks for publishing polled quotes to the topic."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    lit,
    row_number,
    timestamp_seconds,
    when,
)

from tickloom.functions.checks import has_symbol
from tickloom.functions.times import is_epoch_seconds, utc_date
from tickloom.operators.quotes import POLL_ORDER, validate_quotes, quotes_to_ticks
from tickloom.operators.ticks import decode_ticks
from tickloom.plans.slicing import Slicer

_SKIP_REASONS = ("no_answer", "not_object", "missing_key")


def skipped_quotes(quotes: DataFrame, slice_rows: int | None = None) -> DataFrame:
    """Report poll counts, skips by reason and the longest run of skipped polls per symbol and day.

    Each slice is aggregated to its longest, leading and trailing runs. A second pass over these summaries
    finds the runs that cross slice boundaries.
    """
    slicer = Slicer.fit(quotes, ["symbol"], POLL_ORDER, slice_rows)
    polls = validate_quotes(slicer.assign(quotes))
    slice_window = Window.partitionBy("symbol", "date", "slice").orderBy(*POLL_ORDER)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    reason = col("skip_reason")
    poll_no = col("poll_no")
    published_poll_no = when(reason.isNull(), poll_no)
    slice_stats = (
        slicer.deal(polls.withColumn("date", utc_date("polled_at")), "date")
        .withColumn("poll_no", row_number().over(slice_window))
        .withColumn(
            "run",
            poll_no - coalesce(F.max(published_poll_no).over(running_window), lit(0)),
        )
        .groupBy("symbol", "date", "slice")
        .agg(
            count("*").alias("polls"),
            *(count_if(reason == name).alias(name) for name in _SKIP_REASONS),
            count(published_poll_no).alias("published"),
            F.max("run").alias("inner_run"),
            coalesce(F.min(published_poll_no) - 1, count("*")).alias("opening_run"),
            F.max(published_poll_no).alias("last_published"),
        )
    )

    prior_slices = (
        Window.partitionBy("symbol", "date")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = col("polls_before")
    prior_run_length = offset - coalesce(
        F.max(offset + col("last_published")).over(prior_slices), lit(0)
    )
    return (
        slice_stats.withColumn(
            "polls_before", coalesce(F.sum("polls").over(prior_slices), lit(0))
        )
        .withColumn("run", greatest("inner_run", prior_run_length + col("opening_run")))
        .groupBy("symbol", "date")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("polls", *_SKIP_REASONS, "published")
            ),
            F.max("run").alias("longest_skip_run"),
        )
    )


def audit_delivery(quotes: DataFrame, messages: DataFrame) -> DataFrame:
    """Count distinct matched, missing and unexpected ticks, plus duplicate deliveries, per symbol and day.

    Polled and delivered ticks are counted in one aggregation, avoiding the fan-out duplicates would cause in a join.
    """
    tick_key = ("symbol", "price", "timestamp")
    combined_ticks = (
        quotes_to_ticks(quotes)
        .select(*tick_key, lit(True).alias("polled"))
        .unionByName(
            decode_ticks(messages).select(*tick_key, lit(False).alias("polled"))
        )
        .filter(has_symbol() & col("price").isNotNull() & is_epoch_seconds("timestamp"))
    )
    expected = col("expected")
    delivered = col("delivered")
    return (
        combined_ticks.groupBy(*tick_key)
        .agg(
            count_if("polled").alias("expected"),
            count_if(~col("polled")).alias("delivered"),
        )
        .groupBy(
            "symbol", utc_date(timestamp_seconds(floor("timestamp"))).alias("date")
        )
        .agg(
            count_if((expected > 0) & (delivered > 0)).alias("matched"),
            count_if(delivered == 0).alias("missing"),
            count_if(expected == 0).alias("unexpected"),
            F.sum(
                when(
                    (expected > 0) & (delivered > expected), delivered - expected
                ).otherwise(0)
            ).alias("surplus_copies"),
        )
    )
