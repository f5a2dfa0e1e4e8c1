"""The per-symbol scorecard that the scheduled analytics job publishes."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lag,
    least,
    lit,
    max_by,
    min_by,
    stddev_samp,
    timestamp_seconds,
)

from tickloom.analytics.indicators import TRADING_DAYS_PER_YEAR
from tickloom.analytics.intraday import build_daily_candles
from tickloom.analytics.splits import with_splits
from tickloom.operators.daily import (
    expanding_window,
    rolling_window,
    symbol_date_window,
)
from tickloom.schemas import PRICES

# An open or close outside its bar's low-high range by more than this factor is a bad print.
_RANGE_TOLERANCE_FACTOR = 1.1


def build_symbol_scorecard(bars: DataFrame, trend_days: int = 20) -> DataFrame:
    """Compute coverage, performance, risk and liquidity metrics for each symbol.

    Metrics use daily OHLC candles built from the latest version of each bar, so duplicate and superseded rows
    do not distort them. Bars with a bad print or a non-positive epoch timestamp are excluded, and prices and volumes
    are split-adjusted. ``trend`` is the last close's relative deviation from its ``trend_days`` moving average.
    """
    close = col("close")
    daily_return = col("daily_return")
    has_valid_time = col("event_timestamp") > timestamp_seconds(lit(0))
    candles = with_splits(
        build_daily_candles(
            bars, has_valid_time & _is_in_range("open") & _is_in_range("close")
        )
    )
    split_factor = col("shares_today")
    adjusted_cols = {name: col(name) / split_factor for name in PRICES} | {
        "volume": col("volume") * split_factor
    }
    daily_metrics = candles.withColumns(adjusted_cols).withColumns(
        {
            "daily_return": close / lag(close).over(symbol_date_window()) - 1,
            "drawdown": 1 - close / F.max(close).over(expanding_window()),
            "trend": close / avg(close).over(rolling_window(trend_days)) - 1,
        }
    )
    return daily_metrics.groupBy("symbol").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count("*").alias("trading_days"),
        F.sum("bar_count").alias("bar_count"),
        max_by(close, "date").alias("last_close"),
        F.max("high").alias("highest_high"),
        F.min("low").alias("lowest_low"),
        (max_by(close, "date") / min_by("open", "date") - 1).alias("total_return"),
        F.max(daily_return).alias("best_day_return"),
        F.min(daily_return).alias("worst_day_return"),
        (stddev_samp(daily_return) * math.sqrt(TRADING_DAYS_PER_YEAR)).alias(
            "annual_volatility"
        ),
        F.max("drawdown").alias("max_drawdown"),
        max_by("trend", "date").alias("trend"),
        avg("volume").alias("avg_daily_volume"),
        count("split_ratio").alias("split_count"),
    )


def _is_in_range(price_col: str) -> Column:
    return col(price_col).between(
        least("low", "high") / _RANGE_TOLERANCE_FACTOR,
        greatest("low", "high") * _RANGE_TOLERANCE_FACTOR,
    )
