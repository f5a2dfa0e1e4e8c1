"""Moving and time-weighted averages of tick prices."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from tickloom.functions.checks import TOLERANCE, has_valid_key
from tickloom.functions.times import (
    Duration,
    bucket_start,
    floor_to,
    to_interval_string,
    micros,
    shift_timestamp,
)
from tickloom.operators.ticks import (
    DEFAULT_LATENESS,
    TICK_ORDER,
    usable_ticks,
    with_finite_prices,
)
from tickloom.plans.slicing import Slicer

DEFAULT_WINDOW = "5 minutes"
DEFAULT_SLIDE = "1 minute"

# Additive partial aggregates for a set of ticks: the sum and count of non-null prices, and the total tick count.
PRICE_TOTALS = ("price_sum", "price_count", "tick_count")


def _sum_price_totals() -> list[Column]:
    return [F.sum(name).alias(name) for name in PRICE_TOTALS]


def price_totals(ticks: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert each tick that has a symbol and timestamp to a row of :data:`PRICE_TOTALS`."""
    price = col("price")
    return ticks.filter(has_valid_key()).select(
        "symbol",
        "event_timestamp",
        *extra_columns,
        price.alias("price_sum"),
        price.isNotNull().cast("bigint").alias("price_count"),
        lit(1).cast("bigint").alias("tick_count"),
    )


def pane_start(window: Duration, slide: Duration) -> Column:
    """Return the start of a tick's pane: the longest interval whose ticks all fall in the same sliding windows."""
    return bucket_start(
        "event_timestamp",
        timedelta(microseconds=math.gcd(micros(window), micros(slide))),
    )


def pane_totals(
    ticks: DataFrame, window: Duration, slide: Duration, *keys: str
) -> DataFrame:
    """Aggregate a batch of ticks into :data:`PRICE_TOTALS` by symbol, pane and any additional ``keys``."""
    pane = pane_start(window, slide).alias("event_timestamp")
    return (
        price_totals(ticks, *keys)
        .groupBy("symbol", pane, *keys)
        .agg(*_sum_price_totals())
    )


def window_averages(totals: DataFrame, window: Duration, slide: Duration) -> DataFrame:
    """Aggregate rows of :data:`PRICE_TOTALS` into an average price and tick count per symbol and sliding window."""
    sliding_window = F.window(
        "event_timestamp", to_interval_string(window), to_interval_string(slide)
    )
    return (
        totals.groupBy("symbol", sliding_window)
        .agg(*_sum_price_totals())
        .select(
            "symbol",
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            try_divide("price_sum", "price_count").alias("avg_price"),
            "tick_count",
        )
    )


def moving_average(
    ticks: DataFrame,
    window: Duration = DEFAULT_WINDOW,
    slide: Duration = DEFAULT_SLIDE,
    watermark: Duration = DEFAULT_LATENESS,
) -> DataFrame:
    """Compute each symbol's mean price over epoch-aligned sliding windows (start inclusive, end exclusive).

    A streaming query emits a window once event time has passed its end by ``watermark``. A batch query pre-aggregates
    by pane, so that only the pane totals, rather than every tick, are replicated across overlapping windows.
    """
    if ticks.isStreaming:
        totals = price_totals(ticks).withWatermark(
            "event_timestamp", to_interval_string(watermark)
        )
    else:
        totals = pane_totals(ticks, window, slide)
    return window_averages(totals, window, slide)


def windows_with_late_ticks(
    ticks: DataFrame,
    window: Duration = DEFAULT_WINDOW,
    slide: Duration = DEFAULT_SLIDE,
    lateness: Duration = DEFAULT_LATENESS,
) -> DataFrame:
    """Return the sliding windows whose average is changed by ticks arriving more than ``lateness`` after event time.

    ``live_price`` is the streaming job's average, which excludes late ticks, and ``final_price`` includes them. As in
    the streaming job, both exclude ticks whose event time is after their arrival time.
    """
    event_time = col("event_timestamp")
    valid_ticks = with_finite_prices(ticks.filter(event_time <= col("arrived_at")))
    flagged_ticks = valid_ticks.withColumn(
        "is_late", event_time < shift_timestamp("arrived_at", -micros(lateness))
    )
    panes = pane_totals(flagged_ticks, window, slide, "is_late")

    live = col("live_price")
    final = col("final_price")
    is_changed = coalesce(
        F.abs(final - live) > TOLERANCE * greatest(F.abs(live), lit(1)),
        final.isNotNull(),
    )

    def sum_on_time(name: str) -> Column:
        return F.sum(when(~col("is_late"), col(name)).otherwise(0))

    return (
        panes.groupBy(
            "symbol",
            F.window(
                "event_timestamp", to_interval_string(window), to_interval_string(slide)
            ),
        )
        .agg(
            F.sum("tick_count").alias("tick_count"),
            (F.sum("tick_count") - sum_on_time("tick_count")).alias("late_count"),
            try_divide(sum_on_time("price_sum"), sum_on_time("price_count")).alias(
                "live_price"
            ),
            try_divide(F.sum("price_sum"), F.sum("price_count")).alias("final_price"),
        )
        .filter(is_changed)
        .withColumn("window_start", col("window.start"))
        .select(
            "symbol",
            "window_start",
            "tick_count",
            "late_count",
            "live_price",
            "final_price",
        )
    )


def time_weighted_price(
    ticks: DataFrame, max_hold: Duration = "5 minutes", slice_rows: int | None = None
) -> DataFrame:
    """Compute each symbol's hourly time-weighted average price (TWAP).

    Each price is weighted by the time until the next tick, capped at ``max_hold``. Ticks are pre-aggregated by symbol,
    slice and hour. Only a group's last price depends on the next group, so that lookahead runs on one row per group.
    """
    hour_micros = micros("1 hour")
    max_hold_micros = micros(max_hold)
    event_micros = unix_micros("event_timestamp")
    price = col("price")
    keys = ["symbol", "slice", "own_hour"]
    duration = least(zeroifnull("gap"), lit(max_hold_micros))
    slicer = Slicer.fit(ticks, ["symbol"], TICK_ORDER, slice_rows)
    ticks = slicer.assign(usable_ticks(ticks)).withColumn(
        "own_hour", floor_to(event_micros, hour_micros)
    )
    partial_totals = (
        slicer.deal(ticks, "own_hour")
        .withColumn(
            "gap",
            lead(event_micros).over(Window.partitionBy(*keys).orderBy(*TICK_ORDER))
            - event_micros,
        )
        .groupBy(*keys)
        .agg(
            F.sum(duration).alias("held"),
            F.sum(duration * price).alias("weighted"),
            F.min(event_micros).alias("first_at"),
            F.max(event_micros).alias("last_at"),
            F.max(when(col("gap").isNull(), price)).alias("last_price"),
        )
    )

    last_at = col("last_at")
    hold_end = col("until")
    hour_start = col("hour")
    next_tick_at = lead("first_at").over(
        Window.partitionBy("symbol").orderBy("slice", "own_hour")
    )
    hours_spanned = sequence(
        "own_hour", greatest(last_at, hold_end - 1), lit(hour_micros)
    )
    intervals = partial_totals.withColumn(
        "until", least(next_tick_at, last_at + max_hold_micros)
    )
    intervals = intervals.withColumn("hour", explode(hours_spanned))

    is_tick_hour = (hour_start == col("own_hour")).cast("int")
    last_duration = least(hold_end, hour_start + hour_micros) - greatest(
        last_at, hour_start
    )
    total_duration = F.sum(is_tick_hour * col("held") + last_duration)
    weighted_sum = F.sum(
        is_tick_hour * col("weighted") + last_duration * col("last_price")
    )
    return intervals.groupBy(
        "symbol", timestamp_micros(hour_start).alias("hour_start")
    ).agg(
        (total_duration / micros("1 second")).alias("held_seconds"),
        (weighted_sum / total_duration).alias("twap"),
    )
