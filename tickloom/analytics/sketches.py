"""Approximate tick archive statistics using mergeable sketches, which scan once and avoid shuffling raw ticks."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    percentile_approx,
    unix_micros,
    xxhash64,
)

from tickloom.functions.times import Duration, bucket_start, micros, utc_date
from tickloom.operators.stamps import with_trade_date
from tickloom.operators.ticks import DEFAULT_LATENESS, usable_ticks

# This KLL sketch size keeps the rank error below 0.02% with 99% confidence.
_DELAY_SKETCH_SIZE = 2**14

# With 2**14 HyperLogLog buckets, the standard error is 0.8%.
_DISTINCT_SKETCH_BITS = 14


def estimate_daily_price_quantiles(
    ticks: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Return observed prices within ``rank_error`` of the 5th, 50th and 95th percentiles per symbol and day."""
    probabilities = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    quantiles = percentile_approx(
        "price", list(probabilities.values()), math.ceil(1 / rank_error)
    )
    return (
        with_trade_date(usable_ticks(ticks))
        .groupBy("symbol", "date")
        .agg(
            count("*").alias("tick_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(probabilities)),
        )
    )


def estimate_hourly_arrival_delay(
    ticks: DataFrame, lateness: Duration = DEFAULT_LATENESS
) -> DataFrame:
    """Estimate delay quantiles and count ticks delayed by more than ``lateness`` for each arrival hour.

    The sketch stores integers, so even extreme delays caused by bad timestamps keep microsecond precision.
    """
    probabilities = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
    delay = unix_micros("arrived_at") - unix_micros("event_timestamp")
    sketch = kll_sketch_agg_bigint(delay, _DELAY_SKETCH_SIZE)
    return (
        ticks.filter(col("event_timestamp").isNotNull())
        .groupBy(bucket_start("arrived_at", "1 hour").alias("hour_start"))
        .agg(
            count("*").alias("tick_count"),
            count_if(delay > micros(lateness)).alias("late_count"),
            *(
                kll_sketch_get_quantile_bigint(sketch, lit(p)).alias(name)
                for name, p in probabilities.items()
            ),
        )
    )


def estimate_distinct_tick_counts(ticks: DataFrame) -> DataFrame:
    """Count rows and estimate distinct symbols and ticks per arrival date, plus a grand total with a null date.

    The grand total merges the daily sketches, so the ticks are aggregated only once.
    """
    distinct_keys = {
        "distinct_symbols": col("symbol"),
        "distinct_ticks": xxhash64("symbol", "event_timestamp", "price"),
    }
    return (
        usable_ticks(ticks)
        .groupBy(utc_date("arrived_at").alias("date"))
        .agg(
            count("*").alias("row_count"),
            *(
                hll_sketch_agg(key, _DISTINCT_SKETCH_BITS).alias(name)
                for name, key in distinct_keys.items()
            ),
        )
        .rollup("date")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in distinct_keys
            ),
        )
    )


def find_frequent_prices(ticks: DataFrame, support: float = 0.02) -> DataFrame:
    """Find all prices with a relative frequency of at least ``support`` per symbol, and none below half of that.

    The frequent-items sketch is sized to keep the frequency error below ``support / 5``. The filter threshold is
    midway between the two bounds.
    """
    threshold = 0.75 * support
    top_k = call_function(
        "approx_top_k",
        col("price"),
        lit(math.ceil(2 / support)),
        lit(math.ceil(15 / support)),
    )
    return (
        usable_ticks(ticks)
        .groupBy("symbol")
        .agg(top_k.alias("top"), count("*").alias("symbol_ticks"))
        .select("symbol", inline("top").alias("price", "approx_count"), "symbol_ticks")
        .filter(col("approx_count") >= threshold * col("symbol_ticks"))
    )
