"""Market-wide analytics based on daily returns (see ``operators.daily.daily_returns``)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    covar_samp,
    desc,
    product,
    row_number,
    stddev_samp,
    try_divide,
    var_samp,
    when,
)

from tickloom.functions.checks import TOLERANCE
from tickloom.plans.workspace import materialize


def rank_top_movers(returns: DataFrame, places: int = 10) -> DataFrame:
    """Rank each day's top gainers and losers. Returns are compared to nine decimals, with ties broken by symbol.

    Each task keeps only its local top ``places`` rows per date and side before the shuffle.
    """
    rounded_return = F.round("daily_return", 9)
    rank_window = Window.partitionBy("date", "side").orderBy(
        desc(F.abs(rounded_return)), "symbol"
    )
    return (
        returns.filter(rounded_return != 0)
        .withColumn("side", when(rounded_return > 0, "gainer").otherwise("loser"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select("date", "side", "place", "symbol", "daily_close", "daily_return")
    )


def compute_equal_weight_index(
    returns: DataFrame, base_level: float = 100.0
) -> DataFrame:
    """Compute daily market breadth (advancers, decliners, unchanged), mean return and compounded index level.

    The compounding runs in a single partition, over one row per calendar day.
    """
    daily_return = col("daily_return")
    running_window = Window.orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        returns.groupBy("date")
        .agg(
            count_if(daily_return > TOLERANCE).alias("advancers"),
            count_if(daily_return < -TOLERANCE).alias("decliners"),
            count_if(F.abs(daily_return) <= TOLERANCE).alias("unchanged"),
            avg(daily_return).alias("market_return"),
        )
        .withColumn(
            "index_level",
            base_level * product(1 + col("market_return")).over(running_window),
        )
    )


def compute_betas(returns: DataFrame, min_returns: int = 30) -> DataFrame:
    """Fit an OLS regression of each symbol's returns on the equal-weight market return.

    Beta, alpha and R-squared are null if the market return is constant. R-squared is also null if the symbol's is.
    """
    returns = materialize(returns.select("symbol", "date", "daily_return"))
    # Small enough to broadcast: at most one row per calendar day.
    market = broadcast(
        returns.groupBy("date").agg(avg("daily_return").alias("market_return"))
    )
    symbol_return = col("daily_return")
    market_return = col("market_return")
    covariance = covar_samp(symbol_return, market_return)
    beta = when(
        stddev_samp(market_return) >= TOLERANCE,
        try_divide(covariance, var_samp(market_return)),
    )
    r_squared = when(
        stddev_samp(symbol_return) >= TOLERANCE,
        try_divide(beta * covariance, var_samp(symbol_return)),
    )
    return (
        returns.join(market, "date")
        .groupBy("symbol")
        .agg(
            count("*").alias("return_count"),
            beta.alias("beta"),
            (avg(symbol_return) - beta * avg(market_return)).alias("alpha"),
            r_squared.alias("r_squared"),
        )
        .filter(col("return_count") >= min_returns)
    )
