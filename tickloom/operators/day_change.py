"""Point-in-time price change of each tick against the previous daily close, as of the tick's arrival.

Bars can arrive late or be corrected. Using only the bars that had landed by then keeps recomputation deterministic.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    count,
    date_from_unix_date,
    floor,
    greatest,
    struct,
)

from tickloom.functions.checks import has_valid_key, is_price
from tickloom.operators.stamps import with_trade_date
from tickloom.plans.lookup import join_lookup

_SECONDS_PER_DAY = 86_400


def close_versions(bars: DataFrame) -> DataFrame:
    """Return the cumulative mean ``close`` per symbol and ``date`` as of each ``landed_at`` that added bars to it."""
    cumulative_window = Window.partitionBy("symbol", "date").orderBy("landed_at")
    mean_close = F.sum("close_sum").over(cumulative_window) / F.sum("bars").over(
        cumulative_window
    )
    return (
        with_trade_date(bars.filter(has_valid_key() & is_price("close")))
        .groupBy("symbol", "date", "landed_at")
        .agg(F.sum("close").alias("close_sum"), count("*").alias("bars"))
        .select("symbol", "date", "landed_at", mean_close.alias("close"))
    )


def with_symbol_day(ticks: DataFrame) -> DataFrame:
    """Add the ``symbol_day`` join key, a struct of a decoded tick's symbol and UTC date."""
    date = date_from_unix_date(floor(col("timestamp") / _SECONDS_PER_DAY).cast("int"))
    return ticks.withColumn("symbol_day", struct("symbol", date.alias("date")))


def candidate_closes(ticks: DataFrame, versions: DataFrame) -> DataFrame:
    """For each ``symbol_day``, collect the few close versions its ticks could match into ``candidates``.

    These are the latest previous close as of the first tick's arrival, and each version that supersedes it up to
    the last tick's arrival.
    """
    arrivals = ticks.groupBy("symbol_day").agg(
        F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last")
    )
    landed_at = col("landed_at")
    key = col("symbol_day")
    join_condition = (
        (col("symbol") == key["symbol"])
        & (col("date") < key["date"])
        & (landed_at <= col("last"))
    )
    return (
        arrivals.join(versions, join_condition)
        .groupBy("symbol_day", greatest(landed_at, "first").alias("known_from"))
        .agg(F.max(struct("date", landed_at, "close")).alias("best"))
        .withColumn(
            "best",
            F.max("best").over(Window.partitionBy("symbol_day").orderBy("known_from")),
        )
        .groupBy("symbol_day")
        .agg(collect_set("best").alias("candidates"))
    )


def with_day_change(ticks: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add ``previous_date``, ``previous_close`` and ``day_change``, all null if no earlier close had landed yet."""
    available_versions = F.filter(
        "candidates", lambda version: version["landed_at"] <= col("arrived_at")
    )
    previous = col("previous")
    return (
        join_lookup(ticks, candidates, "symbol_day", spread_by="log_offset")
        .withColumn("previous", array_max(available_versions))
        .select(
            *ticks.columns,
            previous["date"].alias("previous_date"),
            previous["close"].alias("previous_close"),
            (col("price") / previous["close"] - 1).alias("day_change"),
        )
    )
