"""Historical risk metrics per symbol, computed from daily series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, least, row_number, when

from tickloom.functions.checks import TOLERANCE
from tickloom.operators.daily import expanding_window

# Drawdowns below this threshold are floating-point noise in the daily means.
_MIN_DRAWDOWN = 1e-8


def compute_tail_risk(
    returns: DataFrame, tail_percent: int = 5, min_returns: int = 20
) -> DataFrame:
    """Compute one-day value at risk (``var_95`` for a 5 percent tail) and expected shortfall. Losses are positive.

    The tail is the worst ``tail_percent`` of a symbol's returns, rounded up to whole days.
    """
    rank_window = Window.partitionBy("symbol").orderBy("daily_return")
    symbol_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        returns.withColumns(
            {
                "place": row_number().over(rank_window),
                "return_count": count("*").over(symbol_window),
            }
        )
        .filter((col("place") - 1) * 100 < col("return_count") * tail_percent)
        .filter(col("return_count") >= min_returns)
        .groupBy("symbol", "return_count")
        .agg(
            (0 - F.max("daily_return")).alias(f"var_{100 - tail_percent}"),
            (0 - least(avg("daily_return"), F.max("daily_return"))).alias(
                "expected_shortfall"
            ),
        )
    )


def compute_max_drawdowns(closes: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery dates."""
    symbol_window = Window.partitionBy("symbol")
    date = col("date")
    drawdown = col("drawdown")
    max_drawdown = col("worst")
    trough_date = col("trough")
    is_trough = (max_drawdown >= _MIN_DRAWDOWN) & (drawdown >= max_drawdown - TOLERANCE)
    is_peak = drawdown < TOLERANCE
    return (
        closes.withColumn(
            "drawdown",
            1 - col("daily_close") / F.max("daily_close").over(expanding_window()),
        )
        .withColumn("worst", F.max(drawdown).over(symbol_window))
        .withColumn("trough", F.min(when(is_trough, date)).over(symbol_window))
        .groupBy("symbol")
        .agg(
            F.max(when(trough_date.isNotNull(), max_drawdown).otherwise(0.0)).alias(
                "max_drawdown"
            ),
            F.max(when(is_peak & (date < trough_date), date)).alias("peak_date"),
            F.max(trough_date).alias("trough_date"),
            F.min(when(is_peak & (date > trough_date), date)).alias("recovery_date"),
        )
    )
