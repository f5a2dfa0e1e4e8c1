"""Test that hot keys are pre-aggregated before the shuffle and that results do not depend on which keys are hot."""

import math
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tests.building import at
from tests.comparing import assert_matches_sql, assert_rows
from tickloom import schemas
from tickloom.analytics.intraday import build_calendar_candles, build_daily_candles
from tickloom.operators.revisions import revision_history
from tickloom.plans import crowding
from tickloom.queries.catalog import QUERIES, get_sql

TEN = at("2024-03-01 10:00")
ELEVEN = at("2024-03-01 11:00")
LOAD_TIMES = [at(f"2024-03-0{day}") for day in (2, 3, 4)]


def set_skew_threshold(monkeypatch, threshold: int) -> None:
    """Lower the hot-key threshold for small tables and count every row instead of sampling."""
    monkeypatch.setattr(crowding, "CROWDED_ROWS", threshold)
    monkeypatch.setattr(crowding, "_SAMPLES_PER_CROWD", threshold)


@pytest.fixture(
    params=[1, 4, 1000], ids=["all crowded", "some crowded", "none crowded"]
)
def odd_bars(spark, monkeypatch, request) -> DataFrame:
    """Synthetic bars, each duplicated, with intentionally missing keys, null load times and invalid numeric values."""
    set_skew_threshold(monkeypatch, request.param)
    rows = [
        ("A", TEN, 9.0, 1.0, None),
        ("A", TEN, 8.0, 1.0, None),
        ("A", TEN, 5.0, 1.0, LOAD_TIMES[0]),
        ("A", TEN, 4.0, 1.0, LOAD_TIMES[0]),
        ("A", TEN, 5.0, 1.0, LOAD_TIMES[1]),
        ("A", TEN, 9.0, 2.0, LOAD_TIMES[2]),
        ("A", TEN, 5.0, 7.0, LOAD_TIMES[2]),
        ("A", ELEVEN, 3.0, None, LOAD_TIMES[0]),
        ("A", ELEVEN, math.nan, 1.0, LOAD_TIMES[1]),
        ("A", ELEVEN, None, 1.0, LOAD_TIMES[2]),
        ("a", TEN, 2.0, -1.0, None),
        ("A", None, 1.0, 1.0, LOAD_TIMES[0]),
        ("", TEN, 1.0, 1.0, LOAD_TIMES[0]),
        (None, TEN, 1.0, 1.0, LOAD_TIMES[0]),
    ]
    bars = [
        (symbol, event_time, *[price] * 4, volume, load_time)
        for symbol, event_time, price, volume, load_time in rows
    ]
    return spark.createDataFrame(bars * 2, schemas.STORED_BARS_SCHEMA)


def test_detects_most_frequent_hot_keys_including_null(spark, monkeypatch):
    id_col = col("id")
    df = spark.range(1_000_000).select(
        when(id_col < 300_000, -1).when(id_col >= 900_000, id_col).alias("key")
    )

    def get_hot_keys() -> DataFrame:
        return df.filter(crowding.detect_hot_keys(df, ["key"])).distinct()

    assert_rows(get_hot_keys(), [(-1,), (None,)])
    monkeypatch.setattr(crowding, "MAX_CROWDED_KEYS", 1)
    assert_rows(get_hot_keys(), [(None,)])


@pytest.mark.parametrize(
    "name",
    [
        "period_candles",
        "split_adjusted_closes",
        "submitted_analytics_job",
        "bar_revision_history",
    ],
)
def test_query_with_hot_keys_matches_reference_sql(
    spark, any_archive, monkeypatch, name
):
    set_skew_threshold(monkeypatch, 2)
    assert_matches_sql(QUERIES[name](spark, any_archive), any_archive, get_sql(name))


def test_only_skewed_days_are_partitioned_by_timestamp(spark, monkeypatch, capsys):
    bars = spark.createDataFrame(
        [("A", TEN, *[1.0] * 5, LOAD_TIMES[0])] * 3, schemas.STORED_BARS_SCHEMA
    )
    for threshold, expect_timestamp_shuffle in ((2, True), (3, False)):
        set_skew_threshold(monkeypatch, threshold)
        build_daily_candles(bars).explain()
        shuffles = [
            line for line in capsys.readouterr().out.splitlines() if "Exchange" in line
        ]
        assert (
            any("event_timestamp" in shuffle for shuffle in shuffles)
            == expect_timestamp_shuffle
        )


def test_candles_handle_edge_case_bars(odd_bars):
    period_starts = {
        "day": date(2024, 3, 1),
        "week": date(2024, 2, 26),
        "month": date(2024, 3, 1),
    }
    candles = {"A": (9.0, 9.0, 3.0, 3.0, 2.0, 2), "a": (2.0, 2.0, 2.0, 2.0, 0.0, 1)}
    expected = [
        (symbol, *period, *candle)
        for symbol, candle in candles.items()
        for period in period_starts.items()
    ]
    assert_rows(build_calendar_candles(odd_bars), expected)
    assert_rows(build_calendar_candles(odd_bars.limit(0)), [])


def test_revision_history_pre_aggregates_only_hot_keys(spark, monkeypatch, capsys):
    bars = spark.createDataFrame(
        [("A", TEN, *[1.0] * 5, LOAD_TIMES[0])] * 3, schemas.STORED_BARS_SCHEMA
    )
    for threshold, expect_partial_agg in ((2, True), (3, False)):
        set_skew_threshold(monkeypatch, threshold)
        revision_history(bars).explain()
        assert ("partial_max" in capsys.readouterr().out) == expect_partial_agg


def test_revision_history_handles_edge_case_bars(odd_bars):
    expected = [
        ("A", TEN, 1, 9.0, None, LOAD_TIMES[0]),
        ("A", TEN, 2, 5.0, LOAD_TIMES[0], LOAD_TIMES[2]),
        ("A", TEN, 3, 9.0, LOAD_TIMES[2], None),
        ("A", ELEVEN, 1, 3.0, LOAD_TIMES[0], None),
        ("a", TEN, 1, 2.0, None, None),
    ]
    assert_rows(revision_history(odd_bars), expected)
    assert_rows(revision_history(odd_bars.limit(0)), [])
