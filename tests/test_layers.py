"""Tests for the bronze and silver jobs, using plain files in a raw directory."""

import json
import os
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.building import at
from tests.comparing import assert_matches_sql, assert_rows, run_sql
from tickloom import schemas
from tickloom.jobs.layers import (
    run_bronze,
    run_bronze_to_silver,
    run_consolidation,
    run_silver,
)
from tickloom.operators.raw_bars import csv_bars
from tickloom.plans.workspace import session_settings
from tickloom.queries import layers, sql, steps
from tickloom.sources import raw_files
from tickloom.sources.archive import load
from tickloom.sources.lake import read_bronze, read_silver, read_symbol_table
from tickloom.streaming.tables import run_incremental_bronze

HEADER = "symbol,timestamp,open,high,low,close"


def write_raw_file(directory: Path, file_name: str, *lines: str) -> str:
    directory.mkdir(exist_ok=True)
    (directory / file_name).write_text("\n".join(lines) + "\n")
    return str(directory)


def make_json_bar(symbol, timestamp, close=1, high=1, low=1, volume=1) -> str:
    return json.dumps(
        dict(
            symbol=symbol,
            timestamp=timestamp,
            high=high,
            low=low,
            close=close,
            volume=volume,
        )
    )


def test_bronze_maps_columns_by_position_and_keeps_malformed_rows(spark, tmp_path):
    # The malformed lines are synthetic.
    lines = [
        "0700,2024-01-01 10:00:00,1,2,3,4",
        "B,junk,x,3,2,1",
        "",
        "C,2024-01-01",
        ",2024-01-01,1,2,3,4,999",
    ]
    raw_dir = write_raw_file(
        tmp_path / "raw", "a.csv", "symbol,timestamp,close,low,high,open", *lines
    )
    write_raw_file(
        tmp_path / "raw", "b.csv.tmp", HEADER, "UNFINISHED,2024-01-01,1,1,1,1"
    )
    run_bronze(spark, raw_dir, str(tmp_path / "bronze"), at("2024-02-01"))
    expected = [
        ("0700", 1.0, 2.0, 3.0, 4.0, at("2024-01-01 10:00")),
        ("B", None, 3.0, 2.0, 1.0, None),
        ("C", None, None, None, None, at("2024-01-01")),
        (None, 1.0, 2.0, 3.0, 4.0, at("2024-01-01")),
    ]
    assert_rows(
        read_bronze(spark, str(tmp_path / "bronze")),
        [(*row, at("2024-02-01")) for row in expected],
    )
    assert (tmp_path / "bronze" / "symbol=0700").is_dir()


def test_bronze_rerun_appends_without_modifying_existing_files(spark, tmp_path):
    raw_dir = write_raw_file(tmp_path / "raw", "a.csv", HEADER, "A,2024-01-01,1,1,1,1")
    bronze_dir = tmp_path / "bronze"
    run_bronze(spark, raw_dir, str(bronze_dir))
    original_files = {
        file: file.read_bytes() for file in bronze_dir.glob("*/*.parquet")
    }
    run_bronze(spark, raw_dir, str(bronze_dir))
    assert (
        read_bronze(spark, str(bronze_dir))
        .select("ingestion_timestamp")
        .distinct()
        .count()
        == 2
    )
    assert original_files and all(
        file.read_bytes() == content for file, content in original_files.items()
    )


def test_preserves_symbols_that_are_invalid_partition_names(spark, tmp_path):
    symbols = [
        "junk " * 200,
        "/" * 83,
        "/" * 82,
        "L" * 248,
        "A\0",
        "__HIVE_DEFAULT_PARTITION__",
        "..",
        "A",
    ]
    bronze_dir = str(tmp_path / "bronze")
    silver_dir = str(tmp_path / "silver")
    run_bronze_to_silver(
        spark,
        write_raw_file(tmp_path / "raw", "a.csv", HEADER, *symbols),
        bronze_dir,
        silver_dir,
    )
    for table_df in (read_bronze(spark, bronze_dir), read_silver(spark, silver_dir)):
        assert sorted(row.symbol for row in table_df.collect()) == sorted(symbols)
    assert sorted(
        row.symbol for row in read_bronze(spark, bronze_dir, ["A", "A\0"]).collect()
    ) == ["A", "A\0"]


def test_batch_stream_and_archive_parse_malformed_csv_consistently(spark, tmp_path):
    # The malformed lines are synthetic.
    expected_by_line = {
        "WIDE,2024-01-01,1,2,3,4" + ",x" * 200_000: ("WIDE", 4.0),
        '"Q,""1""",2024-01-01,1,2,3,"4"' + ',""' * 200_000: ('Q,"1"', 4.0),
        '"OPEN' + "," * 200_000: ('"OPEN', None),
        "\x1a": ("\x1a", None),
        "\0\0\0": ("\0\0\0", None),
        "\r": ("\r", None),
        "C\rR,2024-01-01,1,2,3,5": ("C\rR", 5.0),
    }
    archive_rows = [
        (1, i, "a.csv", at("2024-01-02"), line)
        for i, line in enumerate(["", *expected_by_line, " "], 1)
    ]
    lines_df = spark.createDataFrame(archive_rows, schemas.FILE_LINES_SCHEMA)
    raw_dir = str(tmp_path / "raw")
    raw_files.restore_raw_files(lines_df, raw_dir, headed=True)
    run_bronze(spark, raw_dir, str(tmp_path / "batch"))
    stream_df = raw_files.stream_bars_csv(spark, raw_dir)
    run_incremental_bronze(
        stream_df, str(tmp_path / "stream"), str(tmp_path / "checkpoint")
    ).awaitTermination()
    for bars_df in (
        csv_bars(lines_df),
        *(read_bronze(spark, str(tmp_path / table)) for table in ("batch", "stream")),
    ):
        assert_rows(bars_df.select("symbol", "close"), expected_by_line.values())


def test_skips_only_first_line_of_each_file_across_input_splits(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        raw_dir = write_raw_file(
            tmp_path / "raw",
            name,
            *(f"{name},2024-01-01,1,1,1,{number}\r" for number in range(300)),
            "\r",
        )
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "2000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(
        spark, {**small_split_conf, "spark.sql.files.openCostInBytes": "1"}
    ):
        closes = (
            raw_files.read_bars_csv(spark, raw_dir).select("symbol", "close").collect()
        )
    assert_rows(
        closes,
        [
            (name, float(number))
            for name in ("a.csv", "b.csv")
            for number in range(1, 300)
        ],
    )


def test_embedded_carriage_return_does_not_split_json_line(spark, tmp_path):
    raw_dir = write_raw_file(tmp_path / "raw", "a.json", '{"symbol":"A",\r"close":2}\r')
    assert_rows(
        raw_files.read_typed_json_bars(spark, raw_dir).select("symbol", "close"),
        [("A", 2.0)],
    )


def test_bronze_and_silver_parse_timestamp_variants_consistently(spark, tmp_path):
    timestamps = [
        "2024-04-02 01:05",
        "2024-4-2 1:5:0",
        " 2024-04-02 01:05:00 ",
        "2024-04-01 21:05:00 America/New_York",
    ]
    raw_dir = write_raw_file(
        tmp_path / "raw",
        "a.csv",
        HEADER,
        *(f"A,{timestamp}" for timestamp in timestamps),
    )
    write_raw_file(
        tmp_path / "raw",
        "a.json",
        *(make_json_bar("A", timestamp) for timestamp in timestamps),
    )
    run_bronze(spark, raw_dir, str(tmp_path / "bronze"))
    for bars_df in (
        read_bronze(spark, str(tmp_path / "bronze")),
        raw_files.read_typed_json_bars(spark, raw_dir),
    ):
        assert_rows(bars_df.select("event_timestamp"), [(at("2024-04-02 01:05"),)] * 4)


def test_silver_averages_close_and_volume(spark, tmp_path):
    timestamp = "2024-01-01T10:00:00"
    bars = [
        make_json_bar("A", timestamp, 10, 12, 9, 100),
        make_json_bar("A", 1704103200, 20, 21, 8, 300),
    ]
    raw_dir = write_raw_file(
        tmp_path / "raw",
        "a.json",
        *bars,
        make_json_bar("A", timestamp, "n/a", None, None, None),
        "cut off {",
    )
    run_silver(spark, raw_dir, str(tmp_path / "silver"))
    expected = [("A", date(2024, 1, 1), 15.0, 21.0, 8.0, 200.0), (None,) * 6]
    assert_rows(read_silver(spark, str(tmp_path / "silver")), expected)


def test_silver_overwrites_all_partitions_and_sorts_each_file_by_date(spark, tmp_path):
    silver_dir = tmp_path / "silver"
    days = [f"2024-01-{day * 11 % 31 + 1:02d}" for day in range(31)]
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        for name, symbols in (("old", "AGONE"), ("new", "AB")):
            lines = [
                make_json_bar(symbol, day)
                for day in (*days, None)
                for symbol in symbols
            ]
            run_silver(
                spark,
                write_raw_file(tmp_path / name, "a.json", *lines),
                str(silver_dir),
            )
    assert sorted(
        partition_dir.name for partition_dir in silver_dir.glob("symbol=*")
    ) == ["symbol=A", "symbol=B"]
    for file in silver_dir.glob("*/*.parquet"):
        dates = [
            day or date.min for day in pq.ParquetFile(file).read()["date"].to_pylist()
        ]
        assert dates == sorted(dates)


def test_silver_is_unchanged_when_bronze_load_fails(spark, tmp_path):
    raw_dir = write_raw_file(tmp_path / "raw", "a.csv", HEADER, "A,2024-01-01,1,2,1,2")
    bronze_dir = str(tmp_path / "bronze")
    silver_dir = str(tmp_path / "silver")
    run_bronze_to_silver(spark, raw_dir, bronze_dir, silver_dir)
    with pytest.raises(FileNotFoundError):
        run_bronze_to_silver(
            spark, str(tmp_path / "mistyped"), str(tmp_path / "other"), silver_dir
        )
    assert_rows(
        read_silver(spark, silver_dir), [("A", date(2024, 1, 1), 2.0, 2.0, 1.0, None)]
    )


def test_silver_rejects_target_overlapping_source(spark, tmp_path):
    raw_dir = write_raw_file(
        tmp_path / "raw", "a.json", make_json_bar("A", "2024-01-01")
    )
    with pytest.raises(ValueError, match="separate"):
        run_silver(spark, raw_dir, f"file:{tmp_path}")
    assert (tmp_path / "raw" / "a.json").exists()


def test_raw_directory_without_input_files_produces_empty_tables(spark, tmp_path):
    raw_dir = write_raw_file(tmp_path / "raw", "a.csv.tmp", HEADER)
    run_bronze(spark, raw_dir, str(tmp_path / "bronze"))
    run_silver(spark, raw_dir, str(tmp_path / "silver"))
    assert read_bronze(spark, str(tmp_path / "bronze")).isEmpty()
    assert read_silver(spark, str(tmp_path / "silver")).isEmpty()


def test_json_reader_supports_inferred_and_explicit_schemas(spark, tmp_path):
    raw_dir = write_raw_file(
        tmp_path / "raw", "a.json", '{"symbol": "A", "volume": 5, "trades": 2}'
    )
    assert dict(raw_files.read_bars_json(spark, raw_dir).dtypes)["trades"] == "bigint"
    assert_rows(
        raw_files.read_bars_json(spark, raw_dir, "volume double, close double"),
        [(5.0, None)],
    )


def test_restore_splits_large_files_without_losing_or_adding_bars(
    spark, awkward_archive, tmp_path
):
    lines_df = load(spark, awkward_archive, "csv_bar_lines")
    raw_files.restore_raw_files(lines_df, str(tmp_path), headed=True, lines_per_part=20)
    assert (
        max(len(file.read_bytes().splitlines()) for file in tmp_path.glob("*/part-*"))
        == 21
    )
    assert_matches_sql(
        raw_files.read_bars_csv(spark, str(tmp_path)),
        awkward_archive,
        steps.READ_BARS_CSV_SQL,
    )


@pytest.mark.parametrize(
    "query, loads", [(layers.bronze_ingest, 1), (layers.bronze_incremental_stream, 2)]
)
def test_bronze_contains_every_archived_bar(spark, any_archive, query, loads):
    bronze_df = query(spark, any_archive)
    bars_df = bronze_df.drop("ingestion_timestamp")
    assert_matches_sql(
        bars_df,
        any_archive,
        f"WITH {sql.CSV_BARS} SELECT {', '.join(bars_df.columns)} FROM csv_bars",
    )
    assert bronze_df.filter(col("ingestion_timestamp").isNull()).isEmpty()
    assert bronze_df.select("ingestion_timestamp").distinct().count() == loads


def test_daily_bars_are_sorted_with_nulls_first(spark, awkward_archive):
    expected = run_sql(awkward_archive, steps.SORT_DAILY_BARS_SQL).fetchall()
    assert [
        row[:2] for row in steps.sort_daily_bars(spark, awkward_archive).collect()
    ] == [row[:2] for row in expected]


def test_consolidation_uses_latest_feed_prices_and_overwrites_table(spark, tmp_path):
    day = "2024-01-01"
    raw_dir = tmp_path / "raw"
    target_dir = str(tmp_path / "bars")
    run_consolidation(
        spark,
        *[write_raw_file(tmp_path / "old", "a.json", make_json_bar("GONE", day))] * 2,
        target_dir,
    )

    write_raw_file(
        raw_dir,
        "a.csv",
        HEADER,
        f"BOTH,{day},5,9,4,6",
        *(f"CSV,{day},2,3,1,{close}" for close in (2, 3, 9)),
    )
    write_raw_file(
        raw_dir,
        "a.json",
        make_json_bar("BOTH", 1704067200, 7, 8, 6, 100),
        make_json_bar("JSON", day, 2, 3, 1, -5),
    )
    os.utime(raw_dir / "a.csv", (0, 1000))
    run_consolidation(spark, str(raw_dir), str(raw_dir), target_dir)
    expected = [
        ("BOTH", at(day), None, 8.0, 6.0, 7.0, 100.0, "json", 2),
        ("CSV", at(day), 2.0, 3.0, 1.0, 3.0, None, "csv", 1),
        ("JSON", at(day), None, 3.0, 1.0, 2.0, None, "json", 1),
    ]
    assert_rows(
        read_symbol_table(spark, target_dir, schemas.CONSOLIDATED_BARS_SCHEMA), expected
    )
