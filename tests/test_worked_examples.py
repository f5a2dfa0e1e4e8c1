"""Test queries on small synthetic datasets against hand-calculated results."""

import math
from datetime import date, timedelta

import pytest

from tests.building import at, to_epoch_seconds, encode_tick, write_archive
from tests.comparing import assert_rows
from tickloom.queries.catalog import QUERIES

LOADED_AT = at("2024-06-01")


@pytest.fixture
def ask(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](
        spark, write_archive(tmp_path / name, **tables)
    )


def make_flat_bar(
    symbol: str, timestamp, price: float, volume: float = 100.0, loaded=LOADED_AT
) -> tuple:
    return symbol, timestamp, price, price, price, price, volume, loaded


def make_daily_bars(**closes_by_symbol: list[float | None]) -> list[tuple]:
    """Build one bar per symbol and day, starting on Monday, 1 January 2024. A close of None skips that day."""
    return [
        make_flat_bar(symbol, at("2024-01-01 15:00") + timedelta(day), float(close))
        for symbol, closes in closes_by_symbol.items()
        for day, close in enumerate(closes)
        if close is not None
    ]


def compound_returns(returns: list[float]) -> list[float]:
    return [
        100 * math.prod(1 + daily_return for daily_return in returns[:day])
        for day in range(len(returns) + 1)
    ]


def test_scorecard_adjusts_for_splits_and_bad_prints_but_not_crashes(ask):
    bars = make_daily_bars(
        THREE_FOR_ONE=[90, 90, 30, 30],
        ONE_FOR_FIVE=[10, 10, 50, 50],
        THREE_FOR_TWO=[90, 90, 60, 60],
        TENFOLD=[20, 20, 20, 20],
        CRASH=[100, 100, 58, 58],
        DRIFT_DURING_PAUSE=[90, *[None] * 30, 60],
    )
    bars.append(
        ("TENFOLD", at("2024-01-02 16:00"), 20.0, 20.0, 20.0, 200.0, 100.0, LOADED_AT)
    )
    bars.append(make_flat_bar("TENFOLD", at("1970-01-01"), 33.0))
    scorecard = ask("submitted_analytics_job", bar_history=bars)
    assert_rows(
        scorecard.select(
            "symbol",
            "total_return",
            "max_drawdown",
            "highest_high",
            "avg_daily_volume",
            "split_count",
        ),
        [
            ("THREE_FOR_ONE", 0.0, 0.0, 30.0, 200.0, 1),
            ("ONE_FOR_FIVE", 0.0, 0.0, 50.0, 60.0, 1),
            ("THREE_FOR_TWO", 0.0, 0.0, 60.0, 125.0, 1),
            ("TENFOLD", 0.0, 0.0, 20.0, 100.0, 0),
            ("CRASH", -0.42, 0.42, 100.0, 100.0, 0),
            ("DRIFT_DURING_PAUSE", -1 / 3, 1 / 3, 90.0, 100.0, 0),
        ],
    )


def test_late_tick_impact_matches_live_average_and_reports_only_changed_windows(ask):
    event_time = at("2024-05-01 10:00:30")
    ticks = [
        ("A", 10.0, event_time),
        ("A", 40.0, at("2024-05-01 11:00")),
        ("A", 999.0, at("2024-05-01 10:00")),
        ("UNCHANGED", 5.0, event_time),
        ("UNCHANGED", 5.0, at("2024-05-01 11:00")),
    ]
    archived = [
        (i, symbol, price, event_time, arrived_at)
        for i, (symbol, price, arrived_at) in enumerate(ticks)
    ]
    messages = [
        (0, i, arrived_at, encode_tick(symbol, price, to_epoch_seconds(event_time)))
        for i, symbol, price, _, arrived_at in archived
    ]

    impact = ask("late_tick_impact", tick_history=archived)
    window_starts = [
        at("2024-05-01 10:00") - timedelta(minutes=offset) for offset in range(5)
    ]
    assert_rows(impact, [("A", start, 2, 1, 10.0, 25.0) for start in window_starts])
    live_averages = ask("moving_average", tick_messages=messages).filter("symbol = 'A'")
    assert_rows(
        impact.select("window_start", "live_price"),
        live_averages.select("window_start", "avg_price"),
    )


def test_load_audit_classifies_new_corrected_unchanged_duplicate_and_null_key_rows(ask):
    first_load = at("2024-02-01")
    second_load = at("2024-02-02")
    noon = at("2024-01-01 12:00")
    loads = {
        first_load: [("A", 1.0), ("B", 1.0)],
        second_load: [("A", 1.0), ("A", 1.0), ("B", 2.0), ("C", 1.0), (None, 1.0)],
    }
    bars = [
        make_flat_bar(symbol, noon, close, loaded=loaded_at)
        for loaded_at, rows in loads.items()
        for symbol, close in rows
    ]
    assert_rows(
        ask("bar_load_audit", bar_history=bars),
        [(first_load, 2, 2, 0, 0, 0, 0), (second_load, 5, 1, 1, 1, 1, 1)],
    )


def test_market_beta_regresses_against_equal_weight_market(ask):
    """The market return is (1 + 3 + 0) / 3 times the return of SINGLE."""
    returns = [0.01, -0.02] * 15
    bars = make_daily_bars(
        SINGLE=compound_returns(returns),
        TRIPLE=compound_returns([3 * r for r in returns]),
        STILL=[7] * 31,
    )
    expected = [
        ("SINGLE", 30, 0.75, 0.0, 1.0),
        ("TRIPLE", 30, 2.25, 0.0, 1.0),
        ("STILL", 30, 0.0, 0.0, None),
    ]
    assert_rows(ask("market_beta", bar_history=bars), expected)


def test_value_at_risk_uses_worst_two_of_twenty_one_returns(ask):
    bars = make_daily_bars(
        A=compound_returns([0.01] * 18 + [-0.1, -0.02, -0.04]), TOO_SHORT=[1] * 20
    )
    assert_rows(ask("value_at_risk", bar_history=bars), [("A", 21, 0.04, 0.07)])


def test_gap_fill_forward_fills_only_trading_days(ask):
    filled = ask(
        "daily_gap_fill",
        bar_history=make_daily_bars(
            A=[1, None, None, None, 5], B=[None, 2, None, 4, None, 6]
        ),
    )
    expected = [(1, 1.0, 1, 0), (2, 1.0, 1, 1), (4, 1.0, 1, 2), (5, 5.0, 5, 0)]
    assert_rows(
        filled.filter("symbol = 'A'").drop("symbol"),
        [
            (date(2024, 1, day), close, date(2024, 1, source_day), stale_days)
            for day, close, source_day, stale_days in expected
        ],
    )


def test_asof_join_matches_corrected_bar_within_one_day_inclusive(ask):
    start = at("2024-01-01 10:00")
    bars = [
        make_flat_bar("A", start, 10.0),
        make_flat_bar("A", start, 8.0, loaded=at("2024-06-02")),
    ]
    epsilon = timedelta(microseconds=1)
    timestamps = [
        start - epsilon,
        start,
        start + timedelta(1),
        start + timedelta(1) + epsilon,
    ]
    ticks = [
        (tick_id, "A", 4.0, timestamp, timestamp)
        for tick_id, timestamp in enumerate(timestamps)
    ]
    expected = [
        (0, None, None, None),
        (1, start, 8.0, 0.5),
        (2, start, 8.0, 0.5),
        (3, None, None, None),
    ]
    assert_rows(
        ask("tick_bar_asof", bar_history=bars, tick_history=ticks).drop("symbol"),
        expected,
    )


def test_week_spanning_two_months_produces_one_weekly_and_two_monthly_candles(ask):
    bars = [
        ("A", at("2024-01-31 10:00"), 10.0, 12.0, 9.0, 11.0, 5.0, LOADED_AT),
        ("A", at("2024-01-31 11:00"), 11.0, 15.0, 11.0, 14.0, None, LOADED_AT),
        ("A", at("2024-02-01 10:00"), 13.0, 13.0, 7.0, 8.0, 2.0, LOADED_AT),
    ]
    january = (10.0, 15.0, 9.0, 14.0, 5.0, 2)
    february = (13.0, 13.0, 7.0, 8.0, 2.0, 1)
    expected = [
        ("day", date(2024, 1, 31), *january),
        ("day", date(2024, 2, 1), *february),
        ("week", date(2024, 1, 29), 10.0, 15.0, 7.0, 8.0, 7.0, 3),
        ("month", date(2024, 1, 1), *january),
        ("month", date(2024, 2, 1), *february),
    ]
    assert_rows(ask("period_candles", bar_history=bars + bars).drop("symbol"), expected)


def test_day_change_uses_only_bars_ingested_by_tick_arrival(ask):
    bar_arrivals = [
        ("04-26", 50, "04-27"),
        ("04-30", 100, "05-01 10:00"),
        ("04-30", 300, "05-01 11:00"),
        ("05-01", 1, "05-01"),
    ]
    lines = [
        (
            i,
            1,
            "a.json",
            at(f"2024-{arrived_at}"),
            f'{{"symbol":"A","timestamp":"2024-{day}","close":{close}}}',
        )
        for i, (day, close, arrived_at) in enumerate(bar_arrivals)
    ]
    tick_arrivals = [
        ("A", "09:59:59"),
        ("A", "10:00"),
        ("A", "11:00"),
        ("NEW", "11:00"),
    ]
    messages = [
        (
            0,
            i,
            at(f"2024-05-01 {arrival_time}"),
            encode_tick(symbol, 100, to_epoch_seconds(at("2024-05-01 09:00"))),
        )
        for i, (symbol, arrival_time) in enumerate(tick_arrivals)
    ]
    changes = ask(
        "live_day_change_stream", json_bar_lines=lines, tick_messages=messages
    )
    friday = date(2024, 4, 26)
    tuesday = date(2024, 4, 30)
    expected = [
        (0, friday, 50.0, 1.0),
        (1, tuesday, 100.0, 0.0),
        (2, tuesday, 200.0, -0.5),
        (3, None, None, None),
    ]
    assert_rows(changes.drop("partition_no", "symbol", "price"), expected)
