"""Queries that build the bronze and silver layers from the archived raw files."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas
from tickloom.jobs.layers import (
    run_bronze,
    run_bronze_to_silver,
    run_consolidation,
    run_inferred_ingest,
    run_silver,
)
from tickloom.jobs.ticks import run_ticks_to_silver
from tickloom.operators.inference import summarise_fields
from tickloom.plans.workspace import new_workspace
from tickloom.queries import sql
from tickloom.sources.archive import split_by_landing_time, load
from tickloom.sources.folders import batched_listing, scratch_folder
from tickloom.sources.lake import (
    read_bronze,
    read_silver,
    read_symbol_table,
    read_table,
    write_bronze,
)
from tickloom.sources.raw_files import (
    restore_raw_files,
    stream_bars_csv,
    stream_typed_json_bars,
)
from tickloom.streaming.tables import (
    LIVE_SILVER_SCHEMA,
    run_incremental_bronze,
    run_silver_upsert,
)

MID_APRIL = datetime(2024, 4, 15, tzinfo=timezone.utc)
MID_MAY = datetime(2024, 5, 15, tzinfo=timezone.utc)


@contextmanager
def _raw_folder(spark: SparkSession, archive: str, feed: str) -> Iterator[str]:
    """Yield a temporary directory containing all raw files of the ``csv`` or ``json`` feed."""
    with scratch_folder(spark, "raw") as raw_dir:
        restore_raw_files(
            load(spark, archive, f"{feed}_bar_lines"), raw_dir, headed=feed == "csv"
        )
        yield raw_dir


def bronze_ingest(spark: SparkSession, archive: str) -> DataFrame:
    """Ingest the raw CSV files into a new bronze table."""
    output_path = new_workspace(spark, "bronze")
    with _raw_folder(spark, archive, "csv") as raw_dir:
        run_bronze(spark, raw_dir, output_path)
    return read_bronze(spark, output_path)


def bronze_append_rerun(
    spark: SparkSession,
    archive: str,
    first_run: datetime = MID_APRIL,
    second_run: datetime = MID_MAY,
) -> DataFrame:
    """Append a raw directory to bronze twice, adding files between runs, and count the rows per symbol and run."""
    work_dir = new_workspace(spark, "bronze-rerun")
    lines = load(spark, archive, "csv_bar_lines")
    before_first_run = col("landed_at") < lit(first_run)
    for landing_filter, ingestion_time in (
        (before_first_run, first_run),
        (~before_first_run, second_run),
    ):
        restore_raw_files(lines.filter(landing_filter), f"{work_dir}/raw", headed=True)
        run_bronze(spark, f"{work_dir}/raw", f"{work_dir}/bronze", ingestion_time)
    return (
        read_bronze(spark, f"{work_dir}/bronze")
        .groupBy("symbol", "ingestion_timestamp")
        .agg(
            count("*").alias("bar_count"),
            count_if(col("event_timestamp").isNull()).alias("untimed_count"),
            F.min("event_timestamp").alias("first_event"),
            F.max("event_timestamp").alias("last_event"),
        )
    )


BRONZE_APPEND_RERUN_SQL = f"""
WITH {sql.CSV_BARS},
loaded AS (
    SELECT *, TIMESTAMP '2024-04-15' AS ingestion_timestamp FROM csv_bars WHERE landed_at < TIMESTAMP '2024-04-15'
    UNION ALL SELECT *, TIMESTAMP '2024-05-15' FROM csv_bars)
SELECT symbol, ingestion_timestamp, count(*) AS bar_count, count(*) - count(event_timestamp) AS untimed_count,
       min(event_timestamp) AS first_event, max(event_timestamp) AS last_event
FROM loaded GROUP BY ALL"""


def silver_daily_build(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate the raw JSON files into a new silver table of daily bars."""
    output_path = new_workspace(spark, "silver")
    with _raw_folder(spark, archive, "json") as raw_dir:
        run_silver(spark, raw_dir, output_path)
    return read_silver(spark, output_path)


SILVER_DAILY_BUILD_SQL = f"""
WITH {sql.JSON_BARS}
SELECT symbol, event_timestamp::DATE AS date, {sql.SILVER_MEASURES} FROM json_bars GROUP BY ALL"""


def silver_overwrite_rerun(
    spark: SparkSession, archive: str, retained_from: datetime = MID_APRIL
) -> DataFrame:
    """Build silver from all raw files, then overwrite it using only the files within the retention period."""
    work_dir = new_workspace(spark, "silver-rerun")
    lines = load(spark, archive, "json_bar_lines")
    for subdir, run_lines in (
        ("all", lines),
        ("retained", lines.filter(col("landed_at") >= lit(retained_from))),
    ):
        restore_raw_files(run_lines, f"{work_dir}/{subdir}")
        run_silver(spark, f"{work_dir}/{subdir}", f"{work_dir}/silver")
    return read_silver(spark, f"{work_dir}/silver")


SILVER_OVERWRITE_RERUN_SQL = f"""
WITH {sql.JSON_BARS}
SELECT symbol, event_timestamp::DATE AS date, {sql.SILVER_MEASURES}
FROM json_bars WHERE landed_at >= TIMESTAMP '2024-04-15' GROUP BY ALL"""


def bronze_to_silver(spark: SparkSession, archive: str) -> DataFrame:
    """Append the raw CSV files to the bar history in bronze, then rebuild silver from the full table."""
    work_dir = new_workspace(spark, "bronze-to-silver")
    write_bronze(load(spark, archive, "bar_history"), f"{work_dir}/bronze")
    with _raw_folder(spark, archive, "csv") as raw_dir:
        run_bronze_to_silver(spark, raw_dir, f"{work_dir}/bronze", f"{work_dir}/silver")
    return read_silver(spark, f"{work_dir}/silver")


BRONZE_TO_SILVER_SQL = f"""
WITH {sql.BARS}, {sql.CSV_BARS}
SELECT nullif(symbol, '') AS symbol, event_timestamp::DATE AS date, {sql.SILVER_MEASURES}
FROM (FROM all_bars UNION ALL BY NAME FROM csv_bars) GROUP BY 1, 2"""


def json_inferred_ingest(spark: SparkSession, archive: str) -> DataFrame:
    """Ingest the raw JSON files with schema inference and summarise each inferred field per symbol."""
    output_path = new_workspace(spark, "inferred")
    with _raw_folder(spark, archive, "json") as raw_dir:
        run_inferred_ingest(spark, raw_dir, output_path)
    return summarise_fields(spark.read.parquet(output_path))


def consolidated_bars_build(spark: SparkSession, archive: str) -> DataFrame:
    """Merge both feeds into one table of OHLCV bars, taking open from the CSV feed and volume from the JSON feed."""
    output_path = new_workspace(spark, "consolidated")
    with _raw_folder(spark, archive, "csv") as csv_dir, _raw_folder(
        spark, archive, "json"
    ) as json_dir:
        run_consolidation(spark, csv_dir, json_dir, output_path)
    return read_symbol_table(spark, output_path, schemas.CONSOLIDATED_BARS_SCHEMA)


_LAST_SOUND_DELIVERY = """
    WHERE symbol <> '' AND event_timestamp IS NOT NULL AND isfinite(high) AND 0 < low AND close BETWEEN low AND high
    QUALIFY row_number() OVER (
        PARTITION BY symbol, event_timestamp ORDER BY landed_at DESC, file_id DESC, line_no DESC) = 1"""

CONSOLIDATED_BARS_BUILD_SQL = f"""
WITH {sql.CSV_BARS}, {sql.JSON_BARS},
c AS (FROM csv_bars {_LAST_SOUND_DELIVERY}),
j AS (FROM json_bars {_LAST_SOUND_DELIVERY}),
paired AS (
    SELECT symbol, event_timestamp, c.open AS csv_open, j.volume AS json_volume,
           j.close IS NULL OR coalesce(c.landed_at >= j.landed_at, false) AS csv_wins,
           unnest(if(csv_wins, struct_pack(c.high, c.low, c.close), struct_pack(j.high, j.low, j.close))),
           (c.close IS NOT NULL)::INT + (j.close IS NOT NULL)::INT AS feed_count
    FROM c FULL JOIN j USING (symbol, event_timestamp))
SELECT symbol, event_timestamp, if(csv_open BETWEEN low AND high, csv_open, NULL) AS open, high, low, close,
       if(isfinite(json_volume) AND json_volume >= 0, json_volume, NULL) AS volume,
       if(csv_wins, 'csv', 'json') AS price_feed, feed_count
FROM paired"""


def _replay_in_batches(
    lines: DataFrame,
    raw: str,
    headed: bool,
    waves: int,
    start: Callable[[], StreamingQuery],
) -> None:
    """Restore the raw files in batches ordered by landing time, running the stream to completion after each batch."""
    with batched_listing(lines.sparkSession):
        for batch in split_by_landing_time(lines, waves):
            restore_raw_files(batch, raw, headed)
            start().awaitTermination()


def bronze_incremental_stream(
    spark: SparkSession, archive: str, waves: int = 2
) -> DataFrame:
    """Ingest each raw CSV file exactly once as it lands, restarting the stream for each batch of files."""
    work_dir = new_workspace(spark, "bronze-stream")
    lines = load(spark, archive, "csv_bar_lines")
    raw_bars = stream_bars_csv(spark, f"{work_dir}/raw")
    start_query = partial(
        run_incremental_bronze, raw_bars, f"{work_dir}/bronze", f"{work_dir}/checkpoint"
    )
    _replay_in_batches(
        lines, f"{work_dir}/raw", headed=True, waves=waves, start=start_query
    )
    return read_symbol_table(
        spark, f"{work_dir}/bronze", f"file_id bigint, {schemas.BRONZE_SCHEMA}"
    )


def silver_upsert_stream(
    spark: SparkSession, archive: str, waves: int = 3
) -> DataFrame:
    """Upsert into silver as raw JSON files land, restarting the stream for each batch of files."""
    work_dir = new_workspace(spark, "silver-stream")
    lines = load(spark, archive, "json_bar_lines")
    bars = stream_typed_json_bars(spark, f"{work_dir}/raw")
    start_query = partial(
        run_silver_upsert, bars, f"{work_dir}/silver", f"{work_dir}/checkpoint"
    )
    _replay_in_batches(
        lines, f"{work_dir}/raw", headed=False, waves=waves, start=start_query
    )
    return read_table(spark, f"{work_dir}/silver", LIVE_SILVER_SCHEMA)


SILVER_UPSERT_STREAM_SQL = f"""
WITH {sql.JSON_BARS}
SELECT symbol, event_timestamp::DATE AS date, {sql.SILVER_MEASURES},
       count(*) AS bar_count, max(landed_at) AS last_landed_at
FROM json_bars GROUP BY ALL"""


def ticks_to_silver(spark: SparkSession, archive: str) -> DataFrame:
    """Deduplicate ticks from the archive and the topic, then aggregate them into silver-style daily rows."""
    output_path = new_workspace(spark, "tick-silver")
    run_ticks_to_silver(
        load(spark, archive, "tick_history"),
        load(spark, archive, "tick_messages"),
        output_path,
    )
    return read_table(
        spark, output_path, f"{schemas.DAILY_PRICES_SCHEMA}, tick_count bigint"
    )


TICKS_TO_SILVER_SQL = f"""
WITH {sql.TICKS}, {sql.MESSAGES},
seen AS (
    SELECT symbol, event_timestamp, price FROM ticks
    UNION
    SELECT symbol, {sql.from_epoch_seconds("timestamp")}, price FROM decoded
    WHERE symbol <> '' AND isfinite(price) AND price > 0 AND timestamp >= 0 AND timestamp < 1e10)
SELECT symbol, event_timestamp::DATE AS date, avg(price) AS daily_close, max(price) AS daily_high,
       min(price) AS daily_low, count(*) AS tick_count
FROM seen GROUP BY ALL"""
