"""Maintenance jobs for stored bars: pre-load validation, correction upserts and compaction."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tickloom import schemas
from tickloom.functions.checks import has_valid_key
from tickloom.operators.raw_bars import csv_bars
from tickloom.operators.revisions import (
    apply_corrections,
    current_bars,
    last_delivered_bars,
)
from tickloom.operators.stamps import with_trade_date
from tickloom.quality.bar_feeds import accepted_bars, rejected_bars
from tickloom.sources.folders import validate_disjoint_paths
from tickloom.sources.lake import (
    prepare_symbol_partitions,
    read_stored_bars,
    read_table,
    write_partitioned,
)
from tickloom.sources.upsert import upsert

COMPACTED_BARS_SCHEMA = f"{schemas.STORED_BARS_SCHEMA}, stored_rows bigint"

# One row per bar. ``changed_by`` and ``last_action`` record the ID and action of the last merge that changed it.
_CURRENT_BARS_SCHEMA = (
    f"{schemas.BARS_SCHEMA}, last_action string, changed_by string, date date"
)


def run_csv_validation(
    csv_lines: DataFrame,
    accepted_target: str,
    quarantine_target: str,
    mode: str = "errorifexists",
) -> None:
    """Write valid CSV bars to a typed table and quarantine the rest with their source line and status."""
    accepted_bars(csv_lines).write.parquet(accepted_target, mode)
    accepted_keys = read_table(
        csv_lines.sparkSession, accepted_target, "file_id bigint, line_no bigint"
    )
    rejected_bars(csv_lines, accepted_keys).write.parquet(quarantine_target, mode)


def run_compaction(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine_target: str,
    mode: str = "errorifexists",
) -> None:
    """Write the latest version of each bar to ``target``, and rows with a missing key to ``quarantine_target``.

    The source is never modified, so an interrupted run loses no data. Point readers to the target afterwards.
    """
    validate_disjoint_paths(spark, source, target, quarantine_target)
    stored_bars = read_stored_bars(spark, source)
    write_partitioned(
        prepare_symbol_partitions(current_bars(stored_bars)),
        target,
        "symbol",
        mode,
        order=["event_timestamp"],
    )
    stored_bars.filter(~has_valid_key()).write.parquet(quarantine_target, mode)


def create_current_bars(stored_bars: DataFrame, table: str) -> None:
    """Initialize the target table for correction merges with the latest version of each stored bar.

    The table is partitioned by date because an incoming batch covers nearly every symbol but only a few days.
    """
    bars = current_bars(stored_bars).drop("ingestion_timestamp", "stored_rows")
    write_partitioned(with_trade_date(bars), table, "date", mode="errorifexists")


def run_corrections_merge(csv_lines: DataFrame, table: str) -> DataFrame:
    """Upsert the CSV bars into ``table`` and return the table with this merge's ``action`` for each bar.

    The merge is idempotent, and rerunning it with the same input completes an interrupted run.
    """
    merge_id = uuid.uuid4().hex

    def merge(stored_bars: DataFrame, incoming_bars: DataFrame) -> DataFrame:
        is_changed = col("action") != "kept"
        merged = apply_corrections(stored_bars, incoming_bars).withColumns(
            {
                "last_action": when(is_changed, col("action")).otherwise(
                    col("last_action")
                ),
                "changed_by": when(is_changed, merge_id).otherwise(col("changed_by")),
            }
        )
        return with_trade_date(merged).drop("action")

    upsert(
        with_trade_date(last_delivered_bars(csv_bars(csv_lines))),
        table,
        _CURRENT_BARS_SCHEMA,
        "date",
        merge,
        merge_id,
    )
    action = when(col("changed_by") == merge_id, col("last_action")).otherwise("kept")
    merged = read_table(csv_lines.sparkSession, table, _CURRENT_BARS_SCHEMA)
    return merged.withColumn("action", action).drop("last_action", "changed_by", "date")
