"""Technical indicators on daily series (see ``operators.daily``). Days without bars are skipped, not filled."""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    greatest,
    inline,
    lag,
    lit,
    row_number,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
    zip_with,
)

from tickloom.functions.checks import TOLERANCE, has_valid_key, is_volume
from tickloom.functions.smoothing import exponential_moving_average
from tickloom.operators.daily import (
    daily_series,
    rolling_window,
    symbol_date_window,
    with_daily_return,
)
from tickloom.operators.stamps import with_trade_date

TRADING_DAYS_PER_YEAR = 252


def _rolling_aggregate(aggregate: Column, days: int) -> Column:
    """Apply ``aggregate`` over the trailing ``days`` rows. Returns null until the window is full."""
    return when(
        row_number().over(symbol_date_window()) >= days,
        aggregate.over(rolling_window(days)),
    )


def _lagged_rolling_aggregate(aggregate: Column, days: int) -> Column:
    """Apply ``aggregate`` over the ``days`` rows preceding the current row. Returns null until the window is full."""
    return when(
        row_number().over(symbol_date_window()) > days,
        aggregate.over(symbol_date_window().rowsBetween(-days, -1)),
    )


def _is_bullish(fast_col: str, slow_col: str) -> Column:
    return col(fast_col) / col(slow_col) > 1 + TOLERANCE


def compute_rolling_volatility(closes: DataFrame, days: int = 20) -> DataFrame:
    """Add daily returns and ``volatility_<days>``, their annualised rolling standard deviation."""
    window = rolling_window(days)
    volatility = stddev_samp("daily_return").over(window) * math.sqrt(
        TRADING_DAYS_PER_YEAR
    )
    is_window_full = count("daily_return").over(window) == days
    return with_daily_return(closes).withColumn(
        f"volatility_{days}", when(is_window_full, volatility)
    )


def compute_bollinger_bands(
    closes: DataFrame, days: int = 20, num_std: float = 2.0
) -> DataFrame:
    """Compute the moving average ``average_<days>`` with bands at +/- ``num_std`` population standard deviations."""
    average = col(f"average_{days}")
    band_offset = num_std * col("deviation")
    return (
        closes.withColumns(
            {
                f"average_{days}": _rolling_aggregate(avg("daily_close"), days),
                "deviation": stddev_pop("daily_close").over(rolling_window(days)),
            }
        )
        .filter(average.isNotNull())
        .withColumns(
            {"upper_band": average + band_offset, "lower_band": average - band_offset}
        )
        .drop("deviation")
    )


def detect_crossovers(
    closes: DataFrame, fast_days: int = 5, slow_days: int = 20
) -> DataFrame:
    """Find days when the fast moving average crosses above the slow one (``up``) or stops exceeding it (``down``)."""
    is_bullish = _is_bullish("fast_avg", "slow_avg")
    return (
        closes.withColumns(
            {
                "fast_avg": _rolling_aggregate(avg("daily_close"), fast_days),
                "slow_avg": _rolling_aggregate(avg("daily_close"), slow_days),
            }
        )
        .withColumn("crossed", is_bullish != lag(is_bullish).over(symbol_date_window()))
        .filter("crossed")
        .select(
            "symbol",
            "date",
            when(is_bullish, "up").otherwise("down").alias("signal"),
            "fast_avg",
            "slow_avg",
        )
    )


def backtest_crossovers(
    closes: DataFrame,
    fast_days: Sequence[int] = (3, 5, 10),
    slow_days: Sequence[int] = (20, 30, 50),
) -> DataFrame:
    """Backtest going long while the fast moving average is above the slow one, for each pair of window lengths.

    Each signal applies from its own close to the next, which avoids look-ahead bias. Transaction costs are
    ignored. The whole parameter grid is evaluated in one pass over the closes.
    """
    strategies = {
        f"long_{fast}_{slow}": (fast, slow)
        for fast, slow in product(fast_days, slow_days)
    }
    averages = {
        f"average_{days}": _rolling_aggregate(avg("daily_close"), days)
        for days in (*fast_days, *slow_days)
    }
    signals = {
        signal_col: _is_bullish(f"average_{fast}", f"average_{slow}").eqNullSafe(True)
        for signal_col, (fast, slow) in strategies.items()
    }
    positions = (
        struct(
            lit(fast).alias("fast_days"),
            lit(slow).alias("slow_days"),
            lag(signal_col, 1, False).over(symbol_date_window()).alias("held"),
            lag(signal_col, 2, False).over(symbol_date_window()).alias("held_before"),
        )
        for signal_col, (fast, slow) in strategies.items()
    )
    gross_return = col("daily_close") / lag("daily_close").over(symbol_date_window())
    is_held = col("held")
    return (
        closes.withColumns(averages)
        .withColumns(signals)
        .select("symbol", gross_return.alias("ratio"), array(*positions).alias("steps"))
        .select("symbol", "ratio", inline("steps"))
        .groupBy("symbol", "fast_days", "slow_days")
        .agg(
            F.product(when(is_held, col("ratio")).otherwise(1.0)).alias("growth"),
            count_if(is_held).alias("steps_held"),
            count_if(is_held & ~col("held_before")).alias("entries"),
            count("*").alias("closes"),
        )
        .filter(col("closes") > col("slow_days"))
        .drop("closes")
    )


def detect_breakouts(daily_ranges: DataFrame, days: int = 20) -> DataFrame:
    """Find days whose high or low is outside the price range of the preceding ``days`` rows."""
    is_up = col("daily_high") > col("prior_high")
    is_down = col("daily_low") < col("prior_low")
    direction = when(is_up & is_down, "both").when(is_up, "up").otherwise("down")
    return (
        daily_ranges.withColumns(
            {
                "prior_high": _lagged_rolling_aggregate(F.max("daily_high"), days),
                "prior_low": _lagged_rolling_aggregate(F.min("daily_low"), days),
            }
        )
        .filter(is_up | is_down)
        .withColumn("direction", direction)
        .select(
            "symbol",
            "date",
            "direction",
            "daily_high",
            "daily_low",
            "prior_high",
            "prior_low",
        )
    )


def detect_volume_spikes(
    bars: DataFrame, days: int = 20, multiplier: float = 3.0
) -> DataFrame:
    """Find days whose mean volume per bar exceeds ``multiplier`` times its average over the preceding ``days`` days."""
    return (
        with_trade_date(bars.filter(has_valid_key() & is_volume("volume")))
        .groupBy("symbol", "date")
        .agg(avg("volume").alias("daily_volume"))
        .withColumn("baseline", _lagged_rolling_aggregate(avg("daily_volume"), days))
        .withColumn("volume_ratio", try_divide("daily_volume", "baseline"))
        .filter(col("volume_ratio") > multiplier + TOLERANCE)
    )


def compute_macd(
    closes: DataFrame, fast_days: int = 12, slow_days: int = 26, signal_days: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs (``ema_<days>``), their difference (``macd``) and its EMA (``signal_line``)."""
    fast_col = f"ema_{fast_days}"
    slow_col = f"ema_{slow_days}"

    def compute_ema(series_col: str, days: int) -> Column:
        return exponential_moving_average(series_col, 2 / (days + 1))

    return (
        daily_series(closes, "daily_close")
        .withColumns(
            {
                fast_col: compute_ema("daily_close", fast_days),
                slow_col: compute_ema("daily_close", slow_days),
            }
        )
        .withColumn(
            "macd",
            zip_with(
                fast_col, slow_col, lambda fast_ema, slow_ema: fast_ema - slow_ema
            ),
        )
        .withColumn("signal_line", compute_ema("macd", signal_days))
        .select(
            "symbol",
            inline(arrays_zip("date", fast_col, slow_col, "macd", "signal_line")),
        )
    )


def compute_rsi(closes: DataFrame, days: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index, starting at the ``days``-th price change. Flat prices give 50."""
    change = col("daily_close") - lag("daily_close").over(symbol_date_window())
    change_no = col("change_no")

    def clip_and_seed(delta: Column) -> Column:
        """Clip negative values to zero and seed the first row with the simple average of the initial window."""
        clipped = greatest(delta, lit(0.0))
        return when(
            change_no == days, avg(clipped).over(rolling_window(days))
        ).otherwise(clipped)

    gains_and_losses = (
        closes.withColumns(
            {"change": change, "change_no": row_number().over(symbol_date_window()) - 1}
        )
        .withColumns(
            {
                "gain": clip_and_seed(col("change")),
                "loss": clip_and_seed(-col("change")),
            }
        )
        .filter(change_no >= days)
    )
    total = col("avg_gain") + col("avg_loss")
    return (
        daily_series(gains_and_losses, "gain", "loss")
        .withColumns(
            {
                f"avg_{side}": exponential_moving_average(side, 1 / days)
                for side in ("gain", "loss")
            }
        )
        .select("symbol", inline(arrays_zip("date", "avg_gain", "avg_loss")))
        .withColumn(
            "rsi",
            when(total < TOLERANCE, 50.0).otherwise(100 * col("avg_gain") / total),
        )
    )
