"""Tests for the validation, compaction and corrections merge jobs."""

import pyarrow.parquet as pq
import pytest

from tests.building import at
from tests.comparing import assert_rows
from tickloom import schemas
from tickloom.jobs import maintenance
from tickloom.quality.bar_feeds import profile_json_fields
from tickloom.sources.archive import load, table_path
from tickloom.sources.folders import Folder
from tickloom.sources.lake import read_table

MERGED_BARS = [
    ("A", at("2024-01-01"), 1.0, 1.0, 1.0, 1.0, 9.0),
    ("A", at("2024-01-02"), 1.0, 1.0, None, 2.0, 9.0),
    ("B", at("2024-01-02"), 1.0, 1.0, 1.0, 1.0, 9.0),
    ("C", at("2024-01-03"), 3.0, 3.0, 3.0, 3.0, None),
]


def make_file_lines_df(spark, file_name: str, *lines: str):
    rows = [
        (1, line_number, file_name, at("2024-02-01"), line)
        for line_number, line in enumerate(lines, 1)
    ]
    return spark.createDataFrame(rows, schemas.FILE_LINES_SCHEMA)


@pytest.fixture
def corrections(spark):
    return make_file_lines_df(
        spark,
        "a.csv",
        "header",
        "A,2024-01-02,5,5,5,5",
        "A,2024-01-02,1,1,,2",
        "C,2024-01-03,3,3,3,3",
    )


@pytest.fixture
def table(spark, tmp_path):
    rows = [
        (symbol, timestamp, 1.0, 1.0, 1.0, 1.0, 9.0, at("2024-01-05"))
        for symbol, timestamp, *_ in MERGED_BARS[:3]
    ]
    maintenance.create_current_bars(
        spark.createDataFrame(rows, schemas.STORED_BARS_SCHEMA), str(tmp_path / "bars")
    )
    return tmp_path / "bars"


def test_merge_is_idempotent_and_does_not_rewrite_unaffected_partitions(
    table, corrections
):
    original_mtimes = {
        file: file.stat().st_mtime_ns for file in table.glob("*2024-01-01/*.parquet")
    }
    for actions in (["kept", "updated", "kept", "inserted"], ["kept"] * 4):
        merged_df = maintenance.run_corrections_merge(corrections, str(table))
        assert_rows(
            merged_df, [(*row, action) for row, action in zip(MERGED_BARS, actions)]
        )
    assert original_mtimes and all(
        file.stat().st_mtime_ns == mtime for file, mtime in original_mtimes.items()
    )


def test_merge_recovers_from_interrupted_partition_swap_without_data_loss(
    table, corrections, monkeypatch
):
    def simulate_crash(*_):
        # Simulate a failure during the swap that leaves the date partition corrupt.
        for file in table.glob("*2024-01-02/*.parquet"):
            file.write_bytes(b"")
        raise OSError("stopped")

    with monkeypatch.context() as patcher, pytest.raises(OSError, match="stopped"):
        patcher.setattr(Folder, "rename", simulate_crash)
        maintenance.run_corrections_merge(corrections, str(table))
    assert_rows(
        maintenance.run_corrections_merge(corrections, str(table)).drop("action"),
        MERGED_BARS,
    )


def test_compaction_accounts_for_all_rows_and_writes_one_sorted_file_per_symbol(
    spark, awkward_archive, tmp_path
):
    target_dir = tmp_path / "bars"
    keyless_dir = str(tmp_path / "keyless")
    maintenance.run_compaction(
        spark, table_path(awkward_archive, "bar_history"), str(target_dir), keyless_dir
    )
    compacted_rows = read_table(
        spark, str(target_dir), maintenance.COMPACTED_BARS_SCHEMA
    ).collect()
    total_rows = (
        sum(row.stored_rows for row in compacted_rows)
        + spark.read.parquet(keyless_dir).count()
    )
    assert total_rows == load(spark, awkward_archive, "bar_history").count()
    for partition_dir in target_dir.glob("symbol=*"):
        (file,) = partition_dir.glob("*.parquet")
        timestamps = pq.ParquetFile(file).read()["event_timestamp"].to_pylist()
        assert timestamps == sorted(timestamps)


@pytest.mark.parametrize(
    "target, keyless",
    [("lake/bars/", "x"), ("lake", "x"), ("x", "lake/bars/in"), ("x", "x")],
)
def test_compaction_rejects_overlapping_paths(spark, tmp_path, target, keyless):
    with pytest.raises(ValueError, match="separate"):
        maintenance.run_compaction(
            spark,
            f"{tmp_path}/lake/bars",
            f"{tmp_path}/{target}",
            f"{tmp_path}/{keyless}",
        )


def test_validation_parses_valid_bars_and_quarantines_invalid_lines(spark, tmp_path):
    # One synthetic line per rejection reason.
    reason_by_line = {
        "A,2024-01-01T00:00:00Z,2.0,3,1,2": "repeated",
        ",2024-01-01,2,3,1,2": "no_symbol",
        "A,soon,2,3,1,2": "bad_time",
        "A,2024-01-01,2,NaN,1,2": "missing_price",
        "A,2024-01-01,2,3,0,2": "not_positive",
        "A,2024-01-01,2,3,1,4": "bad_range",
    }
    accepted_dir = str(tmp_path / "accepted")
    quarantine_dir = str(tmp_path / "quarantine")
    lines_df = make_file_lines_df(
        spark, "a.csv", "header", "A,2024-01-01,2,3,1,2", *reason_by_line
    )
    maintenance.run_csv_validation(lines_df, accepted_dir, quarantine_dir)
    assert_rows(
        spark.read.parquet(accepted_dir),
        [(1, 2, "A", at("2024-01-01"), 2.0, 3.0, 1.0, 2.0)],
    )
    assert (
        dict(spark.read.parquet(quarantine_dir).select("line", "status").collect())
        == reason_by_line
    )


def test_type_inference_uses_number_format_and_last_value_of_duplicate_key(spark):
    lines = [
        '{"whole": 1, "point": 1.0, "power": 1e30, "twice": "x", "twice": 2, "void": null, "mixed": [1]}',
        '{"whole": 1'
        + "0" * 50
        + ', "point": 2, "mixed": {}, "": true, "nested": {"k": 1, "k": 2}}',
        '{"whole": -1' + "0" * 25 + "}",
    ]
    profile_df = profile_json_fields(make_file_lines_df(spark, "a.json", *lines))
    assert_rows(
        profile_df.select("field", "inferred_type", "line_count"),
        [
            ("whole", "integer", 3),
            ("point", "number", 2),
            ("power", "number", 1),
            ("twice", "integer", 1),
            ("void", "text", 1),
            ("mixed", "text", 2),
            ("", "boolean", 1),
            ("nested", "object", 1),
        ],
    )
