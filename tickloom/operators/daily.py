"""Daily series: the silver aggregation, and the cleaned closes, returns and ranges used as analytics inputs.

Each starts with an aggregation that benefits from map-side combining and leaves at most one row per symbol and
calendar day, regardless of skew. Windows partitioned by symbol are only applied after that step.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    lag,
    lead,
    lit,
    nullif,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
)

from tickloom.functions.checks import is_finite, has_valid_key, is_price
from tickloom.functions.times import is_epoch_seconds
from tickloom.operators.stamps import with_event_time, with_trade_date
from tickloom.operators.ticks import decode_ticks, usable_ticks
from tickloom.plans.workspace import materialize


def daily_bars(bars: DataFrame) -> DataFrame:
    """Aggregate bars to silver: mean close, max high, min low and mean volume per symbol and UTC date.

    Close and volume are intentionally averaged; use ``analytics.intraday.build_daily_candles`` for standard candles.
    No rows are filtered out, so bars with a missing symbol (null or empty) or timestamp form their own groups.
    """
    return (
        with_trade_date(bars)
        .groupBy(nullif("symbol", lit("")).alias("symbol"), "date")
        .agg(
            avg("close").alias("daily_close"),
            F.max("high").alias("daily_high"),
            F.min("low").alias("daily_low"),
            avg("volume").alias("daily_volume"),
        )
    )


def sort_daily_bars(daily_df: DataFrame) -> DataFrame:
    """Order by symbol, then date, nulls first."""
    return daily_df.orderBy("symbol", "date")


def daily_bars_from_ticks(archived_ticks: DataFrame, messages: DataFrame) -> DataFrame:
    """Deduplicate ticks from the archive and the topic, then aggregate them into silver-style daily bars."""
    tick_columns = ("symbol", "event_timestamp", "price")
    live_ticks = with_event_time(
        decode_ticks(messages).filter(is_epoch_seconds("timestamp"))
    )
    deduplicated = usable_ticks(
        archived_ticks.select(*tick_columns).unionByName(
            live_ticks.select(*tick_columns)
        )
    ).distinct()
    return (
        with_trade_date(deduplicated)
        .groupBy("symbol", "date")
        .agg(
            avg("price").alias("daily_close"),
            F.max("price").alias("daily_high"),
            F.min("price").alias("daily_low"),
            count("*").alias("tick_count"),
        )
    )


def symbol_date_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by date."""
    return Window.partitionBy("symbol").orderBy("date")


def rolling_window(days: int) -> WindowSpec:
    """Return a window over a symbol's last ``days`` daily rows, including the current row."""
    return symbol_date_window().rowsBetween(1 - days, Window.currentRow)


def expanding_window() -> WindowSpec:
    """Return a window over all of a symbol's daily rows up to and including the current row."""
    return symbol_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def daily_closes(bars: DataFrame) -> DataFrame:
    """Return ``symbol, date, daily_close``, averaging each day's finite, positive closes."""
    valid_bars = with_trade_date(bars.filter(has_valid_key() & is_price("close")))
    return valid_bars.groupBy("symbol", "date").agg(avg("close").alias("daily_close"))


def with_daily_return(closes: DataFrame) -> DataFrame:
    """Add ``daily_return`` relative to the symbol's previous close, regardless of gaps; null on its first date."""
    return closes.withColumn(
        "daily_return",
        col("daily_close") / lag("daily_close").over(symbol_date_window()) - 1,
    )


def daily_returns(closes: DataFrame) -> DataFrame:
    """Add ``daily_return`` to the daily closes and drop rows where it is null."""
    return with_daily_return(closes).filter(col("daily_return").isNotNull())


def daily_series(daily_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per symbol, with ``date`` and ``columns`` collected into arrays sorted by date."""
    sorted_days = sort_array(collect_list(struct("date", *columns)))
    array_columns = (col("days")[name].alias(name) for name in ("date", *columns))
    return (
        daily_df.groupBy("symbol")
        .agg(sorted_days.alias("days"))
        .select("symbol", *array_columns)
    )


def daily_ranges(bars: DataFrame) -> DataFrame:
    """Return ``symbol, date, daily_high, daily_low`` from bars with a finite range and ``high >= low > 0``."""
    valid_bars = bars.filter(
        has_valid_key()
        & is_price("low")
        & is_finite("high")
        & (col("high") >= col("low"))
    )
    return (
        with_trade_date(valid_bars)
        .groupBy("symbol", "date")
        .agg(F.max("high").alias("daily_high"), F.min("low").alias("daily_low"))
    )


def fill_daily_gaps(closes: DataFrame) -> DataFrame:
    """Forward-fill each symbol's close over missing trading days between its first and last date.

    A trading day is a date on which any symbol has a close. ``source_date`` is the date the close was observed, and
    ``days_stale`` is its age in trading days.
    """
    closes = materialize(closes)
    # At most one row per calendar day, so a single-partition window and a broadcast are safe at any data volume.
    calendar = broadcast(
        closes.select("date")
        .distinct()
        .withColumn("day_no", row_number().over(Window.orderBy("date")))
    )
    source_day = col("day_no")
    last_day = coalesce(lead(source_day).over(symbol_date_window()) - 1, source_day)
    return (
        closes.join(calendar, "date")
        .withColumn("last_day", last_day)
        .select(
            "symbol",
            "daily_close",
            col("date").alias("source_date"),
            posexplode(sequence(source_day, "last_day")).alias("days_stale", "day_no"),
        )
        .join(calendar, "day_no")
        .select("symbol", "date", "daily_close", "source_date", "days_stale")
    )
