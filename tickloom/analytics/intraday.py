"""Intraday analytics on individual ticks and bars."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    floor,
    format_string,
    from_utc_timestamp,
    inline,
    lag,
    lit,
    log,
    max_by,
    min_by,
    pmod,
    sqrt,
    struct,
    trunc,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from tickloom.functions.checks import has_valid_key, is_price, is_volume
from tickloom.functions.times import Duration, bucket_start, floor_to, micros, utc_date
from tickloom.operators.revisions import current_bars
from tickloom.operators.stamps import with_trade_date
from tickloom.operators.ticks import TICK_ORDER, usable_ticks
from tickloom.plans.crowding import detect_hot_keys
from tickloom.plans.slicing import Slicer, with_carried_totals
from tickloom.schemas import PRICES


def compute_realized_volatility(
    ticks: DataFrame, sampling_interval: Duration = "5 minutes"
) -> DataFrame:
    """Compute the root sum of squared log returns per symbol and day, using the last price in each time bucket."""
    previous_price = lag("price").over(
        Window.partitionBy("symbol", "date").orderBy("bucket")
    )
    log_return = col("log_return")
    return (
        usable_ticks(ticks)
        .groupBy(
            "symbol", bucket_start("event_timestamp", sampling_interval).alias("bucket")
        )
        .agg(max_by("price", struct(*TICK_ORDER)).alias("price"))
        .withColumn("date", utc_date("bucket"))
        .withColumn("log_return", log(col("price") / previous_price))
        .groupBy("symbol", "date")
        .agg(
            count(log_return).alias("return_count"),
            sqrt(F.sum(log_return * log_return)).alias("realized_volatility"),
        )
    )


def downsample_for_chart(
    ticks: DataFrame, bucket_size: Duration = "15 minutes"
) -> DataFrame:
    """Downsample for a line chart (M4), keeping the first, last, lowest and highest tick per symbol and bucket."""
    tick = struct(*TICK_ORDER, "price")
    aggregates = {
        "first": F.min(tick),
        "last": F.max(tick),
        "low": min_by(tick, struct("price", *TICK_ORDER)),
        "high": min_by(tick, struct(-col("price"), *TICK_ORDER)),
    }
    return (
        usable_ticks(ticks)
        .groupBy("symbol", bucket_start("event_timestamp", bucket_size))
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .select("symbol", *aggregates, inline(array_distinct(array(*aggregates))))
        .select(
            "tick_id",
            "symbol",
            "event_timestamp",
            "price",
            *(
                (col(name)["tick_id"] == col("tick_id")).alias(f"is_{name}")
                for name in aggregates
            ),
        )
    )


def _candle_aggregates(time_col: str) -> list[Column]:
    """Return the OHLCV aggregate expressions.

    Unlike ``min_by``, ``min`` over a struct aggregates sorted rows directly, without an additional hash table.
    """
    return [
        F.min(struct(time_col, "open"))["open"].alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max(struct(time_col, "close"))["close"].alias("close"),
        F.sum("volume").alias("volume"),
    ]


def _aggregate_candles_by_day(valid_bars: DataFrame) -> DataFrame:
    return (
        current_bars(valid_bars, key=["symbol", "date", "event_timestamp"])
        .groupBy("symbol", "date")
        .agg(*_candle_aggregates("event_timestamp"), count("*").alias("bar_count"))
    )


def build_daily_candles(bars: DataFrame, condition: Column | bool = True) -> DataFrame:
    """Build daily OHLCV candles from the latest version of each bar with valid prices. Invalid volume counts as 0.

    Deduplication and aggregation share one shuffle by symbol and date. Only hot keys need a second shuffle: they are
    partially aggregated first, then distributed across tasks by bar. To exclude bars, pass a ``condition``:
    filtering beforehand would add the filter columns to the scan that detects hot keys.
    """
    dated_bars = with_trade_date(bars.filter(has_valid_key()))
    is_hot_key = detect_hot_keys(dated_bars, ["symbol", "date"])
    valid_bars = dated_bars.filter(reduce(and_, map(is_price, PRICES)) & condition)
    valid_bars = valid_bars.withColumn(
        "volume", when(is_volume("volume"), col("volume")).otherwise(0.0)
    )
    non_skewed_bars = valid_bars.filter(~is_hot_key).repartition("symbol", "date")
    return _aggregate_candles_by_day(non_skewed_bars).union(
        _aggregate_candles_by_day(valid_bars.filter(is_hot_key))
    )


def build_calendar_candles(bars: DataFrame) -> DataFrame:
    """Build daily candles and roll them up into weekly and monthly candles without rescanning the bars.

    Daily candles are repartitioned by symbol before being exploded into their three periods. Each symbol has at
    most one row per calendar day, which bounds the skew.
    """
    period_starts = {
        "day": col("date"),
        "week": trunc("date", "week"),
        "month": trunc("date", "month"),
    }
    periods = (
        struct(lit(name).alias("period"), start.alias("period_start"))
        for name, start in period_starts.items()
    )
    return (
        build_daily_candles(bars)
        .repartition("symbol")
        .select("*", inline(array(*periods)))
        .groupBy("symbol", "period", "period_start")
        .agg(*_candle_aggregates("date"), F.sum("bar_count").alias("bar_count"))
    )


def _get_traded_bars(bars: DataFrame, *extra_cols: str) -> DataFrame:
    return current_bars(
        bars.filter(is_price("close") & is_volume("volume")),
        ["close", "volume", *extra_cols],
    )


def vwap_through_day(bars: DataFrame, slice_rows: int | None = None) -> DataFrame:
    """Compute the cumulative intraday volume and volume-weighted average close (VWAP) at each bar.

    Running sums are computed per slice, then offset by the totals of the same day's preceding slices.
    """
    slicer = Slicer.fit(bars, ["symbol"], ["event_timestamp"], slice_rows)
    bars = slicer.assign(bars)
    day_keys = ["symbol", "date"]
    measures = {
        "day_volume": col("volume"),
        "day_turnover": col("close") * col("volume"),
    }
    running_window = (
        Window.partitionBy(*day_keys, "slice")
        .orderBy("event_timestamp")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = slicer.deal(with_trade_date(_get_traded_bars(bars, "slice")), "date")
    totals = totals.withColumns(
        {name: F.sum(value).over(running_window) for name, value in measures.items()}
    )
    if slicer.cuts is not None:
        multi_slice_bars = with_trade_date(
            _get_traded_bars(bars.filter(col("last_slice") > 0), "slice")
        )
        offset_aggregates = {
            f"earlier_{name}": (F.sum, value) for name, value in measures.items()
        }
        totals = with_carried_totals(
            totals, multi_slice_bars, day_keys, offset_aggregates
        )
        totals = totals.withColumns(
            {name: col(name) + zeroifnull(f"earlier_{name}") for name in measures}
        )
    vwap = try_divide("day_turnover", "day_volume")
    return totals.select(
        "symbol", "event_timestamp", "close", "day_volume", vwap.alias("vwap")
    )


def compute_volume_profile(
    bars: DataFrame,
    timezone: str = "America/New_York",
    slot_size: Duration = "30 minutes",
) -> DataFrame:
    """Compute each symbol's volume distribution by time-of-day slot in the exchange's time zone, across all days."""
    time_of_day = pmod(
        unix_micros(from_utc_timestamp("event_timestamp", timezone)),
        lit(micros("1 day")),
    )
    minute_of_day = (col("slot_start") / micros("1 minute")).cast("int")
    total_volume = col("total_volume")
    return (
        _get_traded_bars(bars)
        .groupBy("symbol", floor_to(time_of_day, micros(slot_size)).alias("slot_start"))
        .agg(count("*").alias("bar_count"), F.sum("volume").alias("total_volume"))
        .select(
            "symbol",
            format_string(
                "%02d:%02d", floor(minute_of_day / 60), minute_of_day % 60
            ).alias("slot"),
            "bar_count",
            total_volume,
            try_divide(
                total_volume, F.sum(total_volume).over(Window.partitionBy("symbol"))
            ).alias("volume_share"),
        )
    )
