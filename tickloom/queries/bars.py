"""Maintenance and intraday analytics queries for the stored bars."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import intraday
from tickloom.analytics.splits import adjust_for_splits
from tickloom.jobs.maintenance import (
    COMPACTED_BARS_SCHEMA,
    create_current_bars,
    run_compaction,
    run_corrections_merge,
)
from tickloom.jobs.reporting import run_analytics
from tickloom.operators import revisions
from tickloom.plans.workspace import new_workspace
from tickloom.queries import sql
from tickloom.sources.archive import load, table_path
from tickloom.sources.lake import read_symbol_table


def _load_bars(spark: SparkSession, archive: str) -> DataFrame:
    return load(spark, archive, "bar_history")


def bar_corrections_merge(spark: SparkSession, archive: str) -> DataFrame:
    """Upsert the delivered CSV bars into the stored bars, updating corrected prices and inserting new bars."""
    target_path = new_workspace(spark, "current-bars")
    create_current_bars(_load_bars(spark, archive), target_path)
    return run_corrections_merge(load(spark, archive, "csv_bar_lines"), target_path)


BAR_CORRECTIONS_MERGE_SQL = f"""
WITH {sql.BARS}, {sql.CSV_BARS},
target AS (
    SELECT *, struct_pack(open, high, low, close) AS stored FROM bars QUALIFY {sql.IS_CURRENT_VERSION}),
source AS (
    SELECT symbol, event_timestamp,
           last(struct_pack(open, high, low, close) ORDER BY landed_at, file_id, line_no) AS delivered
    FROM csv_bars WHERE symbol <> '' AND event_timestamp IS NOT NULL GROUP BY ALL)
SELECT symbol, event_timestamp, unnest(coalesce(delivered, stored)), volume,
       CASE WHEN stored IS NULL THEN 'inserted'
            WHEN coalesce(delivered, stored) IS DISTINCT FROM stored THEN 'updated' ELSE 'kept' END AS action
FROM target FULL JOIN source USING (symbol, event_timestamp)"""


def bar_history_compaction(spark: SparkSession, archive: str) -> DataFrame:
    """Compact the append-only bar history to the current version of each bar."""
    workspace = new_workspace(spark, "compaction")
    run_compaction(
        spark,
        table_path(archive, "bar_history"),
        f"{workspace}/bars",
        f"{workspace}/keyless",
    )
    return read_symbol_table(spark, f"{workspace}/bars", COMPACTED_BARS_SCHEMA)


BAR_HISTORY_COMPACTION_SQL = f"""
WITH {sql.BARS}
SELECT symbol, event_timestamp, open, high, low, close, volume, ingestion_timestamp,
       count(*) OVER (PARTITION BY symbol, event_timestamp) AS stored_rows
FROM bars QUALIFY {sql.IS_CURRENT_VERSION}"""


def bar_revision_history(spark: SparkSession, archive: str) -> DataFrame:
    """Return every version of each bar's close with its validity interval (SCD Type 2)."""
    return revisions.revision_history(_load_bars(spark, archive))


BAR_REVISION_HISTORY_SQL = f"""
WITH {sql.BARS},
changes AS (
    SELECT symbol, event_timestamp, ingestion_timestamp AS valid_from, max(close) AS reported
    FROM bars WHERE isfinite(close) GROUP BY 1, 2, 3
    QUALIFY reported IS DISTINCT FROM lag(reported) OVER (PARTITION BY symbol, event_timestamp ORDER BY valid_from))
SELECT symbol, event_timestamp, (row_number() OVER versions)::INT AS version_no, reported AS close, valid_from,
       lead(valid_from) OVER versions AS valid_to
FROM changes WINDOW versions AS (PARTITION BY symbol, event_timestamp ORDER BY valid_from)"""


def silver_restatements(spark: SparkSession, archive: str) -> DataFrame:
    """Find daily closes restated by late-arriving bars, corrections or reruns after their first load."""
    return revisions.restated_closes(_load_bars(spark, archive))


SILVER_RESTATEMENTS_SQL = f"""
WITH {sql.BARS},
marked AS (
    SELECT *, ingestion_timestamp = min(ingestion_timestamp) OVER (PARTITION BY symbol, date) AS came_first
    FROM bars WHERE isfinite(close))
SELECT symbol, date, min(ingestion_timestamp) AS first_load, max(ingestion_timestamp) AS last_load,
       count(*) FILTER (came_first) AS first_count, avg(close) FILTER (came_first) AS first_close,
       count(*) AS final_count, avg(close) AS final_close
FROM marked GROUP BY ALL HAVING count(DISTINCT ingestion_timestamp) > 1"""


def bar_load_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Count new, corrected and repeated bars per load to detect duplicate loads."""
    return revisions.audit_loads(_load_bars(spark, archive))


BAR_LOAD_AUDIT_SQL = f"""
WITH {sql.BARS},
versions AS (
    SELECT ingestion_timestamp, (open, high, low, close, volume) AS version,
           lag(version) OVER (PARTITION BY symbol, event_timestamp ORDER BY ingestion_timestamp) AS before
    FROM (FROM bars QUALIFY row_number() OVER (
        PARTITION BY symbol, event_timestamp, ingestion_timestamp ORDER BY {sql.TIE_BREAK_ORDER}) = 1)),
effects AS (
    SELECT ingestion_timestamp, count(*) AS bars, count(before) AS known,
           count(*) FILTER (version IS NOT DISTINCT FROM before) AS same
    FROM versions GROUP BY ALL),
loads AS (
    SELECT ingestion_timestamp, count(*) AS row_count, count(event_timestamp) FILTER (symbol <> '') AS keyed
    FROM all_bars GROUP BY ALL)
SELECT ingestion_timestamp, row_count, coalesce(bars - known, 0) AS new_bars,
       coalesce(known - same, 0) AS corrected_bars, coalesce(same, 0) AS repeated_bars,
       coalesce(keyed - bars, 0) AS surplus_rows, row_count - keyed AS keyless_rows
FROM loads LEFT JOIN effects USING (ingestion_timestamp)"""


def period_candles(spark: SparkSession, archive: str) -> DataFrame:
    """Build standard daily, weekly and monthly OHLCV candles from the first open, last close and total volume."""
    return intraday.build_calendar_candles(_load_bars(spark, archive))


def _candles_sql(condition: str = "true") -> str:
    return f"""
WITH {sql.BARS},
kept AS (
    FROM (SELECT * REPLACE (if(isfinite(volume) AND volume >= 0, volume, 0) AS volume) FROM bars)
    WHERE isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
      AND least(open, high, low, close) > 0 AND {condition}
    QUALIFY {sql.IS_CURRENT_VERSION})
SELECT symbol, period, date_trunc(period, date)::DATE AS period_start, arg_min(open, event_timestamp) AS open,
       max(high) AS high, min(low) AS low, arg_max(close, event_timestamp) AS close, sum(volume) AS volume,
       count(*) AS bar_count
FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM kept) GROUP BY 1, 2, 3"""


PERIOD_CANDLES_SQL = _candles_sql()


def submitted_analytics_job(spark: SparkSession, archive: str) -> DataFrame:
    """Run the scheduled scorecard job and return each symbol's coverage, performance, risk and liquidity."""
    target_path = new_workspace(spark, "scorecard")
    run_analytics(spark, table_path(archive, "bar_history"), target_path)
    return spark.read.parquet(target_path)


def _split_candles_sql(condition: str = "true") -> str:
    def build_ratio_sql(factor: str, tolerance: float) -> str:
        ratio = f"if(jump >= 1, {factor}, 1 / ({factor}))"
        jump_matches = f"abs(jump / {ratio} - 1) <= {tolerance} + 1e-9"
        level_matches = f"abs(level_change / {ratio} - 1) <= {4 * tolerance} + 1e-9"
        return f"if({ratio} <> 1 AND {jump_matches} AND {level_matches}, {ratio}, NULL)"

    ratios = [build_ratio_sql("round(greatest(jump, 1 / jump))", 0.05)]
    ratios += [
        f"if(pause <= 4, {build_ratio_sql(factor, 0.02)}, NULL)"
        for factor in ("4/3", "3/2", "5/2")
    ]
    return f"""
jumps AS (
    SELECT *, lag(close) OVER days / open AS jump, lag(open) OVER days / close AS level_change,
           date - lag(date) OVER days AS pause
    FROM (SELECT *, period_start AS date FROM ({_candles_sql(condition)}) WHERE period = 'day') WINDOW {sql.SYMBOL_DATE_WINDOW}),
split_candles AS (
    SELECT *, coalesce(product(split_ratio) OVER (days ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS shares
    FROM (SELECT *, coalesce({", ".join(ratios)}) AS split_ratio FROM jumps) WINDOW {sql.SYMBOL_DATE_WINDOW})"""


_IS_CREDIBLE = """epoch(event_timestamp) > 0
      AND least(open, close) >= least(low, high) / 1.1 AND greatest(open, close) <= greatest(low, high) * 1.1"""

SUBMITTED_ANALYTICS_JOB_SQL = f"""
WITH {_split_candles_sql(_IS_CREDIBLE)},
candles AS (
    SELECT symbol, date, open / shares AS open, high / shares AS high, low / shares AS low, close / shares AS close,
           volume * shares AS volume, bar_count, split_ratio
    FROM split_candles),
measured AS (
    SELECT *, close / lag(close) OVER days - 1 AS change, 1 - close / max(close) OVER days AS fall,
           close / avg(close) OVER (days ROWS 19 PRECEDING) - 1 AS above_average
    FROM candles WINDOW {sql.SYMBOL_DATE_WINDOW})
SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS trading_days,
       sum(bar_count)::BIGINT AS bar_count, arg_max(close, date) AS last_close, max(high) AS highest_high,
       min(low) AS lowest_low, arg_max(close, date) / arg_min(open, date) - 1 AS total_return,
       max(change) AS best_day_return, min(change) AS worst_day_return,
       stddev_samp(change) * sqrt(252) AS annual_volatility, max(fall) AS max_drawdown,
       arg_max(above_average, date) AS trend, avg(volume) AS avg_daily_volume, count(split_ratio) AS split_count
FROM measured GROUP BY symbol"""


def split_adjusted_closes(spark: SparkSession, archive: str) -> DataFrame:
    """Return daily closes with detected stock split ratios and split-adjusted prices."""
    return adjust_for_splits(intraday.build_daily_candles(_load_bars(spark, archive)))


SPLIT_ADJUSTED_CLOSES_SQL = f"""
WITH {_split_candles_sql()}
SELECT symbol, date, close, split_ratio, close / shares AS adjusted_close FROM split_candles"""


def running_vwap(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each symbol's cumulative intraday volume-weighted average price (VWAP) at every bar."""
    return intraday.vwap_through_day(_load_bars(spark, archive))


_TRADED = f"""{sql.BARS},
traded AS (
    FROM bars WHERE isfinite(close) AND close > 0 AND isfinite(volume) AND volume >= 0
    QUALIFY row_number() OVER (
        PARTITION BY symbol, event_timestamp ORDER BY ingestion_timestamp DESC, close DESC, volume DESC) = 1)"""

RUNNING_VWAP_SQL = f"""
WITH {_TRADED}
SELECT symbol, event_timestamp, close, sum(volume) OVER so_far AS day_volume,
       sum(close * volume) OVER so_far / nullif(day_volume, 0) AS vwap
FROM traded WINDOW so_far AS (PARTITION BY symbol, date ORDER BY event_timestamp)"""


def intraday_volume_profile(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each symbol's volume distribution over 30-minute buckets in the exchange's time zone."""
    return intraday.compute_volume_profile(_load_bars(spark, archive))


INTRADAY_VOLUME_PROFILE_SQL = f"""
WITH {_TRADED},
slots AS (
    SELECT symbol, strftime(time_bucket(INTERVAL 30 MINUTE, clock), '%H:%M') AS slot, count(*) AS bar_count,
           sum(volume) AS total_volume
    FROM (SELECT *, timezone('America/New_York', timezone('UTC', event_timestamp)) AS clock FROM traded)
    GROUP BY ALL)
SELECT *, total_volume / nullif(sum(total_volume) OVER (PARTITION BY symbol), 0) AS volume_share FROM slots"""
