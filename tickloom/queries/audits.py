"""Data-quality reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickloom.jobs.maintenance import run_csv_validation
from tickloom.plans.workspace import new_workspace
from tickloom.quality import bar_feeds, publishing, tick_archive
from tickloom.queries import sql
from tickloom.sources.archive import load
from tickloom.sources.lake import read_table


def skipped_quote_report(spark: SparkSession, archive: str) -> DataFrame:
    """Report skipped polls per symbol and day, with counts by reason and the longest consecutive run."""
    return publishing.skipped_quotes(load(spark, archive, "quote_responses"))


SKIPPED_QUOTE_REPORT_SQL = f"""
WITH {sql.POLLS},
numbered AS (
    SELECT *, polled_at::DATE AS date, count(*) FILTER (outcome = 'published') OVER (
        PARTITION BY symbol, polled_at::DATE ORDER BY polled_at, poll_id) AS sent
    FROM polls),
runs AS (
    SELECT *, count(*) FILTER (outcome <> 'published') OVER (PARTITION BY symbol, date, sent) AS run FROM numbered)
SELECT symbol, date, count(*) AS polls, count(*) FILTER (outcome = 'no_answer') AS no_answer,
       count(*) FILTER (outcome = 'not_object') AS not_object,
       count(*) FILTER (outcome = 'missing_key') AS missing_key,
       count(*) FILTER (outcome = 'published') AS published, max(run) AS longest_skip_run
FROM runs GROUP BY ALL"""


def publish_delivery_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Reconcile polled ticks with topic messages to find lost or duplicate deliveries."""
    return publishing.audit_delivery(
        load(spark, archive, "quote_responses"), load(spark, archive, "tick_messages")
    )


PUBLISH_DELIVERY_AUDIT_SQL = f"""
WITH {sql.POLLS}, {sql.MESSAGES}
SELECT symbol, make_timestamp(floor(timestamp)::BIGINT * 1000000)::DATE AS date,
       count(expected + delivered) AS matched, count(*) - count(delivered) AS missing,
       count(*) - count(expected) AS unexpected, sum(greatest(delivered - expected, 0))::BIGINT AS surplus_copies
FROM (SELECT symbol, price, timestamp, count(*) AS expected FROM published GROUP BY ALL)
FULL JOIN (SELECT symbol, price, timestamp, count(*) AS delivered FROM decoded GROUP BY ALL)
    USING (symbol, price, timestamp)
WHERE symbol <> '' AND price IS NOT NULL AND timestamp >= 0 AND timestamp < 1e10
GROUP BY ALL"""


def json_bar_schema(spark: SparkSession, archive: str) -> DataFrame:
    """Profile the JSON feed's schema to detect mixed types and new fields."""
    return bar_feeds.profile_json_fields(load(spark, archive, "json_bar_lines"))


JSON_BAR_SCHEMA_SQL = f"""
WITH {sql.JSON_BARS},
members AS (
    SELECT member.key AS field, nullif(member.type, 'NULL') AS kind, landed_at
    FROM json_docs, LATERAL json_each(doc) AS member
    QUALIFY row_number() OVER (PARTITION BY file_id, line_no, member.key ORDER BY member.id DESC) = 1)
SELECT field,
       CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'integer'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'number'
            WHEN min(kind) = max(kind) AND min(kind) <> 'VARCHAR' THEN lower(min(kind))
            ELSE 'text' END AS inferred_type,
       count(*) AS line_count, count(*) - count(kind) AS null_count,
       count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS number_count,
       count(*) FILTER (kind = 'VARCHAR') AS text_count, min(landed_at) AS first_landed_at
FROM members GROUP BY field"""


def csv_bar_validation(spark: SparkSession, archive: str) -> DataFrame:
    """Validate the CSV bars, quarantine the rejected ones, and return the status of every bar."""
    workspace = new_workspace(spark, "validation")
    base_schema = "file_id bigint, line_no bigint, symbol string"
    run_csv_validation(
        load(spark, archive, "csv_bar_lines"),
        f"{workspace}/accepted",
        f"{workspace}/quarantine",
    )
    accepted_df = read_table(spark, f"{workspace}/accepted", base_schema).withColumn(
        "status", lit("ok")
    )
    return accepted_df.union(
        read_table(spark, f"{workspace}/quarantine", f"{base_schema}, status string")
    )


CSV_BAR_VALIDATION_SQL = f"""
WITH {sql.CSV_BARS}
SELECT file_id, line_no, symbol,
       CASE WHEN symbol IS NULL THEN 'no_symbol'
            WHEN event_timestamp IS NULL THEN 'bad_time'
            WHEN (isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)) IS NOT TRUE
                THEN 'missing_price'
            WHEN least(open, high, low, close) <= 0 THEN 'not_positive'
            WHEN low > open OR low > close OR high < open OR high < close THEN 'bad_range'
            WHEN row_number() OVER copies > 1 THEN 'repeated'
            ELSE 'ok' END AS status
FROM csv_bars
WINDOW copies AS (PARTITION BY symbol, event_timestamp, open, high, low, close ORDER BY landed_at, file_id, line_no)"""


def raw_file_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Summarise each raw bar file, counting incomplete bars and flagging duplicate files."""
    return bar_feeds.audit_files(
        load(spark, archive, "csv_bar_lines"), load(spark, archive, "json_bar_lines")
    )


RAW_FILE_AUDIT_SQL = f"""
WITH {sql.CSV_BARS}, {sql.JSON_BARS},
files AS (
    SELECT feed, file_id, count(*) AS line_count, list((line_no, line) ORDER BY line_no) AS content
    FROM (SELECT 'csv' AS feed, * FROM csv_bar_lines UNION ALL SELECT 'json', * FROM json_bar_lines) GROUP BY ALL),
totals AS (
    SELECT feed, file_id, count(*) AS bars, min(event_timestamp) AS first_event, max(event_timestamp) AS last_event,
           count(*) FILTER (symbol IS NULL OR event_timestamp IS NULL OR close IS NULL) AS incomplete
    FROM (SELECT 'csv' AS feed, * FROM csv_bars UNION ALL BY NAME SELECT 'json' AS feed, * FROM json_bars)
    GROUP BY ALL)
SELECT feed, file_id, line_count, coalesce(bars, 0) AS bar_count, coalesce(incomplete, 0) AS incomplete_count,
       first_event, last_event, nullif(min(file_id) OVER (PARTITION BY feed, content), file_id) AS copy_of
FROM files LEFT JOIN totals USING (feed, file_id)"""


def bar_feed_reconciliation(spark: SparkSession, archive: str) -> DataFrame:
    """Reconcile the CSV and JSON feeds to find missing and conflicting bars."""
    return bar_feeds.reconcile_feeds(
        load(spark, archive, "csv_bar_lines"), load(spark, archive, "json_bar_lines")
    )


_LAST_DELIVERED = """WHERE symbol IS NOT NULL AND event_timestamp IS NOT NULL QUALIFY row_number() OVER (
    PARTITION BY symbol, event_timestamp ORDER BY landed_at DESC, file_id DESC, line_no DESC) = 1"""

BAR_FEED_RECONCILIATION_SQL = f"""
WITH {sql.CSV_BARS}, {sql.JSON_BARS},
paired AS (
    SELECT symbol, event_timestamp::DATE AS date, c.file_id IS NOT NULL AS in_csv, j.file_id IS NOT NULL AS in_json,
           (c.high, c.low, c.close) IS NOT DISTINCT FROM (j.high, j.low, j.close) AS same,
           abs(c.close - j.close) AS gap
    FROM (FROM csv_bars {_LAST_DELIVERED}) AS c
    FULL JOIN (FROM json_bars {_LAST_DELIVERED}) AS j USING (symbol, event_timestamp))
SELECT symbol, date, count(*) FILTER (in_csv AND in_json AND same) AS agreeing,
       count(*) FILTER (in_csv AND in_json AND NOT same) AS differing,
       count(*) FILTER (NOT in_json) AS csv_only, count(*) FILTER (NOT in_csv) AS json_only,
       max(gap) AS max_close_gap
FROM paired GROUP BY ALL"""


def stale_quote_runs(spark: SparkSession, archive: str) -> DataFrame:
    """Find runs of consecutive ticks that repeat the same stale quote."""
    return tick_archive.frozen_quote_runs(load(spark, archive, "tick_history"))


STALE_QUOTE_RUNS_SQL = f"""
WITH {sql.TICKS},
islands AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY arrived_at, tick_id)
            - row_number() OVER (PARTITION BY symbol, price, event_timestamp ORDER BY arrived_at, tick_id) AS island
    FROM ticks)
SELECT first(tick_id ORDER BY arrived_at, tick_id) AS first_tick_id, symbol, price, event_timestamp,
       count(*) AS tick_count, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM islands GROUP BY symbol, price, event_timestamp, island HAVING count(*) >= 5"""


def tick_outliers(spark: SparkSession, archive: str) -> DataFrame:
    """Find bad prints: ticks priced far from the median of their neighbours."""
    return tick_archive.bad_prints(load(spark, archive, "tick_history"))


TICK_OUTLIERS_SQL = f"""
WITH {sql.TICKS}
SELECT tick_id, symbol, event_timestamp, price, median(price) OVER around AS neighbour_median
FROM ticks
WINDOW around AS (PARTITION BY symbol, event_timestamp::DATE ORDER BY event_timestamp, tick_id
                  ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING EXCLUDE CURRENT ROW)
QUALIFY count(*) OVER around >= 4 AND abs(price / neighbour_median - 1) > 0.05 + 1e-9"""


def symbol_spellings(spark: SparkSession, archive: str) -> DataFrame:
    """List each symbol with its row counts to identify spelling variants of the same instrument."""
    return tick_archive.find_symbol_variants(
        load(spark, archive, "tick_history"), load(spark, archive, "bar_history")
    )


SYMBOL_SPELLINGS_SQL = """
WITH counted AS (
    SELECT symbol,
           translate(trim(symbol, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS plain_form,
           count(*) FILTER (is_tick) AS tick_rows, count(*) FILTER (NOT is_tick) AS bar_rows
    FROM (SELECT symbol, true AS is_tick FROM tick_history UNION ALL SELECT symbol, false FROM bar_history)
    GROUP BY symbol)
SELECT *, first_value(symbol) OVER (PARTITION BY plain_form ORDER BY tick_rows + bar_rows DESC, symbol)
          AS main_spelling
FROM counted WHERE plain_form <> ''"""
