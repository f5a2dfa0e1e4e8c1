"""Stock split detection. The feeds do not report splits, which would otherwise look like large losses or gains."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    desc,
    greatest,
    lag,
    lit,
    product,
    rint,
    try_divide,
    when,
)

from tickloom.functions.checks import deviates
from tickloom.operators.daily import symbol_date_window

# Common non-integer split ratios: 4-for-3, 3-for-2 and 5-for-2.
FRACTIONAL_RATIOS = (4 / 3, 3 / 2, 5 / 2)

# Maximum gap in days between consecutive trading sessions: a weekend plus a holiday.
_LONG_WEEKEND_DAYS = 4


def with_splits(
    candles: DataFrame, tolerance: float = 0.05, fractional_tolerance: float = 0.02
) -> DataFrame:
    """Add ``split_ratio`` and ``shares_today``, the cumulative factor of all later splits, to daily candles.

    ``split_ratio`` is 3 on the first day after a 3-for-1 split, 0.2 after a 1-for-5, and null without a split. The
    overnight price ratio or its inverse must be within ``tolerance`` of an integer. Real moves of about a third do
    happen, so fractional ratios require a tighter tolerance and consecutive sessions. The ratio of the previous open
    to the current close must also roughly match, so a single bad print cannot trigger a false positive.
    """
    overnight_ratio = col("jump")
    two_day_ratio = col("level_change")

    def match_split_ratio(factor: Column | float, rel_tol: float) -> Column:
        ratio = when(overnight_ratio >= 1, factor).otherwise(1 / factor)
        is_match = ~deviates(overnight_ratio, ratio, rel_tol) & ~deviates(
            two_day_ratio, ratio, 4 * rel_tol
        )
        return when((ratio != 1) & is_match, ratio)

    int_factor = rint(greatest(overnight_ratio, try_divide(lit(1), overnight_ratio)))
    is_next_session = (
        datediff("date", lag("date").over(symbol_date_window())) <= _LONG_WEEKEND_DAYS
    )
    fractional_ratio = coalesce(
        *(
            match_split_ratio(factor, fractional_tolerance)
            for factor in FRACTIONAL_RATIOS
        )
    )
    future_window = (
        Window.partitionBy("symbol")
        .orderBy(desc("date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        candles.withColumn(
            "jump", lag("close").over(symbol_date_window()) / col("open")
        )
        .withColumn(
            "level_change", lag("open").over(symbol_date_window()) / col("close")
        )
        .withColumn(
            "split_ratio",
            coalesce(
                match_split_ratio(int_factor, tolerance),
                when(is_next_session, fractional_ratio),
            ),
        )
        .withColumn(
            "shares_today",
            coalesce(product("split_ratio").over(future_window), lit(1.0)),
        )
        .drop("jump", "level_change")
    )


def adjust_for_splits(candles: DataFrame) -> DataFrame:
    """Return raw and split-adjusted daily closes, along with the split ratios detected by :func:`with_splits`."""
    adjusted_close = (col("close") / col("shares_today")).alias("adjusted_close")
    return with_splits(candles).select(
        "symbol", "date", "close", "split_ratio", adjusted_close
    )
