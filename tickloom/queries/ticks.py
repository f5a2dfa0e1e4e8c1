"""Analytics queries on the tick archive."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickloom.analytics import intraday, sketches
from tickloom.analytics.price_moves import price_moves
from tickloom.jobs.retention import (
    MINUTE_SUMMARIES,
    archive_ticks,
    read_tick_archive,
    run_retention,
)
from tickloom.jobs.ticks import run_average_backfill
from tickloom.operators import averages
from tickloom.operators.asof import attach_latest_bar
from tickloom.operators.trailing import trailing_average
from tickloom.plans.workspace import new_workspace
from tickloom.queries import sql
from tickloom.sources.archive import load
from tickloom.sources.lake import read_averages_csv, read_table

RETENTION_CUTOFFS = (datetime(2024, 3, 26, 14), datetime(2024, 3, 28))


def _load_ticks(spark: SparkSession, archive: str) -> DataFrame:
    return load(spark, archive, "tick_history")


def moving_average_backfill(spark: SparkSession, archive: str) -> DataFrame:
    """Backfill five-minute sliding averages to CSV from the full archive, including late ticks."""
    output_path = new_workspace(spark, "backfill")
    run_average_backfill(_load_ticks(spark, archive), output_path)
    return read_averages_csv(spark, output_path)


MOVING_AVERAGE_BACKFILL_SQL = f"WITH {sql.TICKS} {sql.sliding_averages('all_ticks')}"


def late_tick_impact(spark: SparkSession, archive: str) -> DataFrame:
    """Return the sliding averages changed by late ticks, to help decide whether to run a backfill."""
    return averages.windows_with_late_ticks(_load_ticks(spark, archive))


LATE_TICK_IMPACT_SQL = f"""
WITH {sql.TICKS},
arrived AS (FROM all_ticks WHERE event_timestamp <= arrived_at),
timely AS (FROM arrived WHERE event_timestamp >= arrived_at - INTERVAL 10 MINUTE)
SELECT symbol, window_start, final.tick_count, final.tick_count - coalesce(live.tick_count, 0) AS late_count,
       live.avg_price AS live_price, final.avg_price AS final_price
FROM ({sql.sliding_averages("arrived")}) AS final
LEFT JOIN ({sql.sliding_averages("timely")}) AS live USING (symbol, window_start)
WHERE coalesce(abs(final_price - live_price) > 1e-9 * greatest(abs(live_price), 1), final_price IS NOT NULL)"""


def tick_archive_retention(
    spark: SparkSession, archive: str, cutoffs: Sequence[datetime] = RETENTION_CUTOFFS
) -> DataFrame:
    """Apply each retention cutoff to a copy of the archive and return the remaining ticks and minute summaries."""
    workspace = new_workspace(spark, "retention")
    archive_ticks(_load_ticks(spark, archive), f"{workspace}/ticks")
    for cutoff in cutoffs:
        run_retention(spark, f"{workspace}/ticks", f"{workspace}/minutes", cutoff)

    ticks = read_tick_archive(spark, f"{workspace}/ticks")
    minute_summaries = read_table(
        spark, f"{workspace}/minutes", MINUTE_SUMMARIES
    ).withColumn("tier", lit("minute"))
    return (
        ticks.withColumns({"tier": lit("tick"), "tick_count": lit(1)})
        .unionByName(minute_summaries, allowMissingColumns=True)
        .select(
            "tier",
            "tick_id",
            "symbol",
            "event_timestamp",
            "price",
            "low",
            "high",
            "tick_count",
        )
    )


TICK_ARCHIVE_RETENTION_SQL = f"""
WITH {sql.TICKS}
SELECT 'tick' AS tier, tick_id, symbol, event_timestamp, price, NULL::DOUBLE AS low, NULL::DOUBLE AS high,
       1::BIGINT AS tick_count
FROM all_ticks WHERE arrived_at >= TIMESTAMP '2024-03-28'
UNION ALL
SELECT 'minute', NULL, symbol, date_trunc('minute', event_timestamp), avg(price), min(price), max(price), count(*)
FROM ticks WHERE arrived_at < TIMESTAMP '2024-03-28' GROUP BY 3, 4"""


def trailing_average_per_tick(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the symbol's average, low and high price over the five-minute window ending at each tick."""
    return trailing_average(_load_ticks(spark, archive))


TRAILING_AVERAGE_PER_TICK_SQL = f"""
WITH {sql.TICKS}
SELECT tick_id, symbol, event_timestamp, count(*) OVER span AS tick_count, avg(price) OVER span AS avg_price,
       min(price) OVER span AS low_price, max(price) OVER span AS high_price
FROM ticks
WINDOW span AS (PARTITION BY symbol ORDER BY epoch_us(event_timestamp) RANGE 299999999 PRECEDING)"""


def time_weighted_price(spark: SparkSession, archive: str) -> DataFrame:
    """Compute hourly time-weighted average prices (TWAP), avoiding bias from uneven polling and duplicate ticks."""
    return averages.time_weighted_price(_load_ticks(spark, archive))


TIME_WEIGHTED_PRICE_SQL = f"""
WITH {sql.TICKS},
holds AS (
    SELECT *, least(lead(event_timestamp) OVER (PARTITION BY symbol ORDER BY event_timestamp, tick_id),
                    event_timestamp + INTERVAL 5 MINUTE) AS until
    FROM ticks),
pieces AS (
    SELECT *, epoch_us(least(until, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(event_timestamp, hour_start))
              AS held
    FROM (SELECT *, date_trunc('hour', event_timestamp) + to_hours(unnest([0, 1])) AS hour_start FROM holds))
SELECT symbol, hour_start, sum(held) / 1e6 AS held_seconds, sum(held * price) / sum(held) AS twap
FROM pieces WHERE held > 0 GROUP BY ALL"""


def realized_volatility(spark: SparkSession, archive: str) -> DataFrame:
    """Compute daily realized volatility per symbol from five-minute prices."""
    return intraday.compute_realized_volatility(_load_ticks(spark, archive))


REALIZED_VOLATILITY_SQL = f"""
WITH {sql.TICKS},
buckets AS (
    SELECT symbol, time_bucket(INTERVAL 5 MINUTE, event_timestamp) AS bucket,
           last(price ORDER BY event_timestamp, tick_id) AS price
    FROM ticks GROUP BY ALL),
changes AS (
    SELECT *, ln(price / lag(price) OVER (PARTITION BY symbol, bucket::DATE ORDER BY bucket)) AS change FROM buckets)
SELECT symbol, bucket::DATE AS date, count(change) AS return_count, sqrt(sum(change * change)) AS realized_volatility
FROM changes GROUP BY ALL"""


def chart_points(spark: SparkSession, archive: str) -> DataFrame:
    """Downsample ticks for charting, preserving peaks and troughs."""
    return intraday.downsample_for_chart(_load_ticks(spark, archive))


CHART_POINTS_SQL = f"""
WITH {sql.TICKS}
SELECT tick_id, symbol, event_timestamp, price,
       row_number() OVER (bucket ORDER BY event_timestamp, tick_id) = 1 AS is_first,
       row_number() OVER (bucket ORDER BY event_timestamp DESC, tick_id DESC) = 1 AS is_last,
       row_number() OVER (bucket ORDER BY price, event_timestamp, tick_id) = 1 AS is_low,
       row_number() OVER (bucket ORDER BY price DESC, event_timestamp, tick_id) = 1 AS is_high
FROM ticks WINDOW bucket AS (PARTITION BY symbol, time_bucket(INTERVAL 15 MINUTE, event_timestamp))
QUALIFY is_first OR is_last OR is_low OR is_high"""


def tick_bar_asof(spark: SparkSession, archive: str) -> DataFrame:
    """As-of join each tick to the latest stored bar for its symbol, to reconcile the two feeds."""
    return attach_latest_bar(
        _load_ticks(spark, archive), load(spark, archive, "bar_history")
    )


TICK_BAR_ASOF_SQL = f"""
WITH {sql.TICKS}, {sql.BARS},
matched AS (
    SELECT tick_id, t.symbol, price, b.event_timestamp AS began, b.close,
           b.event_timestamp >= t.event_timestamp - INTERVAL 24 HOUR AS in_reach
    FROM all_ticks AS t
    ASOF LEFT JOIN (FROM bars WHERE isfinite(close) AND close > 0 QUALIFY {sql.IS_CURRENT_VERSION}) AS b
        ON t.symbol = b.symbol AND t.event_timestamp >= b.event_timestamp)
SELECT tick_id, symbol, if(in_reach, began, NULL) AS bar_timestamp, if(in_reach, close, NULL) AS bar_close,
       if(in_reach AND isfinite(price), price / close, NULL) AS price_ratio
FROM matched"""


def price_move_events(spark: SparkSession, archive: str) -> DataFrame:
    """Return an event each time a symbol's price has moved 0.5% since its previous event."""
    return price_moves(_load_ticks(spark, archive))


def price_quantiles_approx(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate daily median and tail price quantiles, which are robust to outliers."""
    return sketches.estimate_daily_price_quantiles(_load_ticks(spark, archive))


def arrival_delay_approx(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate tick arrival delay per hour, to help tune streaming watermarks."""
    return sketches.estimate_hourly_arrival_delay(_load_ticks(spark, archive))


def distinct_ticks_approx(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate distinct symbol and tick counts per day and overall, to measure duplication."""
    return sketches.estimate_distinct_tick_counts(_load_ticks(spark, archive))


def frequent_price_levels_approx(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate the most frequently quoted price levels for each symbol."""
    return sketches.find_frequent_prices(_load_ticks(spark, archive))
