"""Assertion helpers that compare results regardless of row order and within a floating-point tolerance."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "BLOB": "binary"}


def run_sql(archive_dir: str, query: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(archive_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection.execute(query)


def assert_matches_sql(actual_df: DataFrame, archive_dir: str, query: str) -> None:
    expected = run_sql(archive_dir, query)
    expected_dtypes = [
        (name, _SPARK_TYPES.get(str(dtype), str(dtype).lower()))
        for name, dtype, *_ in expected.description
    ]
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"{actual_df.dtypes} is not {expected_dtypes}"
    assert_rows(actual_df, expected.fetchall())


def assert_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"{actual_row} is not {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_keys = [
            repr(value) if not isinstance(value, float) else "" for value in row
        ]
        float_keys = [
            (1, 0.0) if math.isnan(value) else (0, value)
            for value in row
            if isinstance(value, float)
        ]
        return exact_keys, float_keys

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
