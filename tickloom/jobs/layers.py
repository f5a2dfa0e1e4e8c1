"""Batch jobs that load the bronze layer and build the silver layer."""

from datetime import datetime

from pyspark.sql import SparkSession

from tickloom.operators.consolidation import consolidate_bars
from tickloom.operators.daily import daily_bars
from tickloom.operators.stamps import with_event_time, with_ingestion_time
from tickloom.sources.folders import validate_disjoint_paths
from tickloom.sources.lake import (
    prepare_symbol_partitions,
    read_stored_bars,
    write_bronze,
    write_partitioned,
    write_silver,
)
from tickloom.sources.raw_files import (
    read_bars_csv,
    read_bars_json,
    read_typed_json_bars,
)


def run_bronze(
    spark: SparkSession,
    source: str,
    target: str,
    ingestion_time: datetime | None = None,
) -> None:
    """Append all bars from the raw ``*.csv`` files to the bronze table with an ingestion timestamp."""
    bars = with_event_time(read_bars_csv(spark, source)).drop("timestamp")
    write_bronze(with_ingestion_time(bars, ingestion_time), target)


def run_silver(spark: SparkSession, source: str, target: str) -> None:
    """Overwrite the silver table with daily aggregates of the raw ``*.json`` files."""
    validate_disjoint_paths(spark, source, target)
    write_silver(daily_bars(read_typed_json_bars(spark, source)), target)


def run_bronze_to_silver(
    spark: SparkSession,
    source: str,
    bronze_path: str,
    silver_path: str,
    ingestion_time: datetime | None = None,
) -> None:
    """Load the raw files into bronze and, only if that succeeds, rebuild silver from the full bronze table."""
    validate_disjoint_paths(spark, source, bronze_path, silver_path)
    run_bronze(spark, source, bronze_path, ingestion_time)
    write_silver(daily_bars(read_stored_bars(spark, bronze_path)), silver_path)


def run_inferred_ingest(
    spark: SparkSession, source: str, target: str, mode: str = "errorifexists"
) -> None:
    """Ingest all records from the raw ``*.json`` files, inferring the schema so that new fields are preserved."""
    validate_disjoint_paths(spark, source, target)
    read_bars_json(spark, source).write.parquet(target, mode)


def run_consolidation(
    spark: SparkSession, csv_source: str, json_source: str, target: str
) -> None:
    """Overwrite ``target`` with consolidated bars from the CSV and JSON feeds, which may share a source directory."""
    for source in (csv_source, json_source):
        validate_disjoint_paths(spark, source, target)
    csv_bars = with_event_time(read_bars_csv(spark, csv_source, with_order=True))
    bars = consolidate_bars(
        csv_bars, read_typed_json_bars(spark, json_source, with_order=True)
    )
    write_partitioned(
        prepare_symbol_partitions(bars),
        target,
        "symbol",
        "overwrite",
        order=["event_timestamp"],
    )
