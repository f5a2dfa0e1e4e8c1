"""As-of join of ticks to bars."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_first,
    explode,
    lag,
    last,
    lead,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tickloom.functions.checks import is_finite, has_valid_key, is_price
from tickloom.functions.times import Duration, micros, shift_timestamp, utc_date
from tickloom.operators.revisions import current_bars
from tickloom.operators.ticks import TICK_ORDER
from tickloom.plans.slicing import Slicer
from tickloom.plans.workspace import materialize

# Maximum number of gaps between ticks to skip when scanning bars, longest first.
_MAX_SKIPPED_GAPS = 32


def attach_latest_bar(
    ticks: DataFrame,
    bars: DataFrame,
    tolerance: Duration = "24 hours",
    slice_rows: int | None = None,
) -> DataFrame:
    """Left-join each tick to the latest bar of its symbol that started at most ``tolerance`` before it.

    A range join would match each tick with every bar within the tolerance. Instead, both are unioned into one sorted
    timeline and the last bar is forward-filled. A skewed symbol's timeline is split into slices, each seeded with
    the last bar before it.
    """
    ticks = ticks.select("symbol", *TICK_ORDER, "price")
    bars = bars.filter(
        has_valid_key() & is_price("close") & build_time_range_filter(ticks, tolerance)
    )
    # A null tick_id sorts bars before ticks with the same timestamp.
    null_id = lit(None).cast("bigint").alias("tick_id")
    bar = struct(
        col("event_timestamp").alias("bar_timestamp"), col("close").alias("bar_close")
    )
    bar_rows = materialize(
        current_bars(bars, ["close"]).select(
            "symbol", "event_timestamp", null_id, bar.alias("bar")
        )
    )

    slicer = Slicer.fit(
        ticks.drop("price").unionByName(bar_rows.drop("bar")),
        ["symbol"],
        TICK_ORDER,
        slice_rows,
    )
    bar_rows = slicer.assign(bar_rows)
    timeline = slicer.assign(ticks).unionByName(bar_rows, allowMissingColumns=True)
    if slicer.cuts is not None:
        timeline = timeline.unionByName(
            _carry_in_bars(bar_rows), allowMissingColumns=True
        )

    fill_window = (
        Window.partitionBy("symbol", "slice")
        .orderBy(*TICK_ORDER)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest = col("latest")
    matched_bar = when(
        latest["bar_timestamp"]
        >= shift_timestamp("event_timestamp", -micros(tolerance)),
        latest,
    )
    return (
        slicer.deal(timeline)
        .withColumn("latest", last("bar", ignorenulls=True).over(fill_window))
        .filter(col("bar").isNull())
        .select(
            "tick_id",
            "symbol",
            matched_bar["bar_timestamp"].alias("bar_timestamp"),
            matched_bar["bar_close"].alias("bar_close"),
            when(is_finite("price"), col("price") / matched_bar["bar_close"]).alias(
                "price_ratio"
            ),
        )
    )


def _carry_in_bars(bar_rows: DataFrame) -> DataFrame:
    """Return a seed row per slice with the last bar from earlier slices. It has no timestamp, so it sorts first."""
    next_slice_with_bars = lead("slice").over(
        Window.partitionBy("symbol").orderBy("slice")
    )
    return (
        bar_rows.filter(col("slice") < col("last_slice"))
        .groupBy("symbol", "slice", "last_slice")
        .agg(F.max("bar").alias("bar"))
        .withColumn("reach", coalesce(next_slice_with_bars, "last_slice"))
        .select(
            "symbol", explode(sequence(col("slice") + 1, "reach")).alias("slice"), "bar"
        )
    )


def build_time_range_filter(ticks: DataFrame, tolerance: Duration) -> Column:
    """Build a predicate on ``event_timestamp`` that keeps every bar a tick could match.

    Bars usually have a much longer history than ticks. The predicate uses simple ranges so that it can be pushed down
    to the scan. Excluding the longest gaps keeps it selective even when a few ticks have outlier dates.
    """
    event_micros = unix_micros("event_timestamp")
    days = ticks.filter(event_micros.isNotNull()).groupBy(utc_date("event_timestamp"))
    days = days.agg(
        F.min(event_micros).alias("first"), F.max(event_micros).alias("last")
    )
    # These unpartitioned windows see only one row per day. The unbounded gap before the first day ranks as longest.
    gaps = days.select(
        lag("last").over(Window.orderBy("first")).alias("after"),
        col("first").alias("before"),
        F.max("last").over(Window.partitionBy()).alias("end"),
    )
    top_gaps = gaps.orderBy(
        desc_nulls_first(col("before").cast("double") - col("after"))
    ).take(_MAX_SKIPPED_GAPS)

    def to_timestamp(epoch_micros: int) -> Column:
        return timestamp_micros(lit(max(epoch_micros, -(2**63))))

    event_time = col("event_timestamp")
    predicate = event_time <= to_timestamp(top_gaps[0].end) if top_gaps else lit(False)
    for gap_start, gap_end, _ in top_gaps:
        lookback_start = gap_end - micros(tolerance)
        if gap_start is None:
            predicate &= event_time >= to_timestamp(lookback_start)
        elif gap_start < lookback_start:
            predicate &= (event_time <= to_timestamp(gap_start)) | (
                event_time >= to_timestamp(lookback_start)
            )
    return predicate
