"""Tests that retention never loses or double-counts ticks, even when a run is interrupted."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import timestamp_seconds

from tests.building import at
from tests.comparing import assert_rows
from tickloom import schemas
from tickloom.jobs import retention
from tickloom.sources.folders import Folder
from tickloom.sources.lake import read_table

MINUTE = at("2024-03-01 10:00")

TICKS = [
    (1, "A", 10.0, at("2024-03-01 10:00:05"), at("2024-03-01 10:00:06")),
    (2, "A", 20.0, at("2024-03-01 10:00:59"), at("2024-03-02 08:00")),
    (3, "A", 60.0, MINUTE, at("2024-03-02 12:00")),
    (4, "A", -1.0, MINUTE, at("2024-03-01 11:00")),
    (5, None, 1.0, None, at("2024-03-03")),
]


@pytest.fixture
def tables(spark, tmp_path) -> tuple[str, str]:
    retention.archive_ticks(
        spark.createDataFrame(TICKS, schemas.ARCHIVED_TICKS_SCHEMA),
        str(tmp_path / "ticks"),
    )
    return str(tmp_path / "ticks"), str(tmp_path / "minutes")


def read_file_rows(file: Path) -> list[dict]:
    return pq.ParquetFile(file).read(["tick_id"]).to_pylist()


def assert_state(spark, tables, tick_ids: list[int], summary: tuple) -> None:
    assert_rows(
        retention.read_tick_archive(spark, tables[0])[["tick_id"]],
        [(tick_id,) for tick_id in tick_ids],
    )
    ids_on_disk = [
        row["tick_id"]
        for file in Path(tables[0]).rglob("*.parquet")
        for row in read_file_rows(file)
    ]
    assert sorted(ids_on_disk) == tick_ids
    assert_rows(
        read_table(spark, tables[1], retention.MINUTE_SUMMARIES),
        [("A", MINUTE, *summary)],
    )


def test_retention_is_idempotent_and_updates_summaries_incrementally(spark, tables):
    for _ in range(2):
        retention.run_retention(spark, *tables, at("2024-03-02 12:00"))
        assert_state(spark, tables, [3, 5], (15.0, 10.0, 20.0, 2))
    retention.run_retention(spark, *tables, at("2024-03-03 01:00"))
    assert_state(spark, tables, [], (30.0, 10.0, 60.0, 3))


@pytest.mark.parametrize("finished_steps", [0, 1, 2, 3])
def test_next_run_completes_interrupted_run(spark, tables, monkeypatch, finished_steps):
    """Each step commits by renaming a marker, so a failed rename interrupts the run after that step's writes."""
    original_rename = Folder.rename
    allowed_renames = iter(range(finished_steps))

    def rename_or_fail(folder: Folder, *names: str) -> None:
        if next(allowed_renames, None) is None:
            raise OSError("stopped")
        original_rename(folder, *names)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "rename", rename_or_fail)
        retention.run_retention(spark, *tables, at("2024-03-02 12:00"))
    retention.run_retention(spark, *tables, at("2024-03-02 13:00"))
    assert_state(spark, tables, [5], (30.0, 10.0, 60.0, 3))


def test_partial_write_failure_does_not_lose_retained_ticks(spark, tables, monkeypatch):
    original_write = retention.write_partitioned

    def fail_after_partial_write(df, *args) -> None:
        original_write(df.filter("tick_id = 3"), *args)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(retention, "write_partitioned", fail_after_partial_write)
        retention.run_retention(spark, *tables, at("2024-03-02 12:00"))
    assert_rows(
        retention.read_tick_archive(spark, tables[0])[["tick_id"]], [(3,), (5,)]
    )
    retention.run_retention(spark, *tables, at("2024-03-02 12:00"))
    assert_state(spark, tables, [3, 5], (15.0, 10.0, 20.0, 2))


def test_backfilled_ticks_older_than_previous_cutoff_are_retained_until_summarised(
    spark, tables
):
    def list_first_day_groups() -> list[str]:
        return [
            partition_dir.parent.name
            for partition_dir in Path(tables[0]).glob("*/arrival_date=2024-03-01")
        ]

    retention.run_retention(spark, *tables, at("2024-03-02 12:00"))
    retention.archive_ticks(
        spark.createDataFrame(
            [(6, "A", 3.0, MINUTE, MINUTE)], schemas.ARCHIVED_TICKS_SCHEMA
        ),
        tables[0],
    )
    assert_state(spark, tables, [3, 5, 6], (15.0, 10.0, 20.0, 2))
    assert list_first_day_groups() == ["next_run=1"]

    retention.run_retention(spark, *tables, at("2024-03-02"))
    assert_state(spark, tables, [3, 5], (11.0, 3.0, 20.0, 3))
    assert list_first_day_groups() == []


def test_fully_expired_partition_is_not_rescanned_after_summarising(
    spark, tables, monkeypatch
):
    original_summarise = retention._summarise

    def summarise_then_corrupt_first_day(*args) -> None:
        original_summarise(*args)
        (file,) = Path(tables[0]).glob("*/arrival_date=2024-03-01/*.parquet")
        # Deliberately corrupt the file so that any later scan of it fails.
        file.write_text("not Parquet")

    monkeypatch.setattr(retention, "_summarise", summarise_then_corrupt_first_day)
    retention.run_retention(spark, *tables, at("2024-03-02 12:00"))
    assert_state(spark, tables, [3, 5], (15.0, 10.0, 20.0, 2))


def test_midnight_cutoff_prunes_cutoff_date_partition_from_summary_scan(
    spark, tables, monkeypatch, capsys
):
    monkeypatch.setattr(
        retention, "_summarise", lambda ticks_df, *_: ticks_df.explain("formatted")
    )
    retention.run_retention(spark, *tables, at("2024-03-02"))
    assert re.search(
        r"PartitionFilters: .*arrival_date#\d+ <= 2024-03-01", capsys.readouterr().out
    )


def test_group_without_expired_ticks_is_not_rewritten(spark, tables):
    original_files = set(Path(tables[0]).rglob("*.parquet"))
    for cutoff in ("2024-02-29 23:00", "2024-03-01", "2024-03-01 10:00:06"):
        retention.run_retention(spark, *tables, at(cutoff))
    assert set(Path(tables[0]).rglob("*.parquet")) == original_files


def test_duplicates_are_counted_and_null_or_far_future_arrivals_never_expire(
    spark, tmp_path
):
    tables = str(tmp_path / "ticks"), str(tmp_path / "minutes")
    # Epoch seconds: null, after the year 9999, before the year 1, in the year 702, and just before 1970.
    arrivals = [None, 10**12, -(10**11), -4 * 10**10, -1]
    rows = [
        (tick_id, "A", 2.0, MINUTE, arrival) for tick_id, arrival in enumerate(arrivals)
    ] * 2
    ticks_df = spark.createDataFrame(
        rows,
        schemas.ARCHIVED_TICKS_SCHEMA.replace(
            "arrived_at timestamp", "arrived_at bigint"
        ),
    )
    retention.archive_ticks(
        ticks_df.withColumn("arrived_at", timestamp_seconds("arrived_at")), tables[0]
    )

    retention.run_retention(spark, *tables, at("1950-01-01"))
    assert_state(spark, tables, [0, 0, 1, 1, 4, 4], (2.0, 2.0, 2.0, 4))
    retention.run_retention(spark, *tables, at("1970-01-01"))
    assert_state(spark, tables, [0, 0, 1, 1], (2.0, 2.0, 2.0, 6))


def test_empty_archive_stays_empty(spark, tmp_path):
    archive = str(tmp_path / "ticks")
    retention.archive_ticks(
        spark.createDataFrame([], schemas.ARCHIVED_TICKS_SCHEMA), archive
    )
    retention.run_retention(spark, archive, str(tmp_path / "minutes"), at("2030-01-01"))
    assert retention.read_tick_archive(spark, archive).isEmpty()


def test_rejects_table_without_archive_partition_layout(spark, tmp_path):
    spark.createDataFrame(TICKS, schemas.ARCHIVED_TICKS_SCHEMA).write.parquet(
        str(tmp_path / "flat")
    )
    with pytest.raises(ValueError, match="not a tick archive"):
        retention.run_retention(
            spark, str(tmp_path / "flat"), str(tmp_path / "minutes"), at("2030-01-01")
        )
