"""Tests for daily analytics with non-default parameters, using series small enough to verify by hand."""

from datetime import date, timedelta

import pandas as pd

from tests.comparing import assert_rows
from tickloom.analytics import indicators, market, risk
from tickloom.analytics.splits import adjust_for_splits
from tickloom.operators.daily import daily_returns


def day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(offset)


def make_closes_df(spark, **series: list[float]):
    rows = [
        (symbol, day(i), float(close))
        for symbol, closes in series.items()
        for i, close in enumerate(closes)
    ]
    return spark.createDataFrame(rows, "symbol string, date date, daily_close double")


def test_macd_matches_pandas_for_different_series_lengths(spark):
    series = {"LONG": [10, 12, 9, 15, 14, 20], "ONE": [5], "SHORT": [3, 1]}
    expected = []
    for symbol, closes in series.items():
        fast, slow = (
            pd.Series(closes).ewm(span=span, adjust=False).mean() for span in (2, 4)
        )
        signal = (fast - slow).ewm(span=3, adjust=False).mean()
        expected += [
            (symbol, day(i), *row)
            for i, row in enumerate(zip(fast, slow, fast - slow, signal))
        ]
    assert_rows(
        indicators.compute_macd(make_closes_df(spark, **series), 2, 4, 3), expected
    )


def test_rsi_for_rising_flat_and_mixed_prices(spark):
    rsi_df = indicators.compute_rsi(
        make_closes_df(spark, UP=[1, 2, 4], STILL=[7, 7, 7], MIX=[5, 8, 7, 7]), days=2
    )
    assert_rows(
        rsi_df.select("symbol", "rsi"),
        [("UP", 100.0), ("STILL", 50.0), ("MIX", 75.0), ("MIX", 75.0)],
    )


def test_backtest_counts_only_returns_after_signal(spark):
    result_df = indicators.backtest_crossovers(
        make_closes_df(spark, A=[1, 2, 6, 3, 9, 18], YOUNG=[1, 2]), [1], [2]
    )
    assert_rows(result_df, [("A", 1, 2, 3 * 0.5 * 2, 3, 2)])


def test_max_drawdown_picks_earliest_tie_and_is_zero_for_rising_prices(spark):
    drawdowns_df = risk.compute_max_drawdowns(
        make_closes_df(spark, A=[4, 4, 2, 4, 8, 4], DOWN=[2, 1], UP=[1, 2])
    )
    expected = [
        ("A", 0.5, day(1), day(2), day(3)),
        ("DOWN", 0.5, day(0), day(1), None),
        ("UP", 0.0, None, None, None),
    ]
    assert_rows(drawdowns_df, expected)


def test_top_movers_break_ties_by_symbol(spark):
    returns_df = daily_returns(
        make_closes_df(
            spark, b=[1, 1.1], B=[3, 3.3], C=[7, 7.7], STILL=[1, 1 + 1e-12], Z=[2, 1]
        )
    )
    movers_df = market.rank_top_movers(returns_df, places=2).select(
        "side", "place", "symbol"
    )
    assert_rows(movers_df, [("gainer", 1, "B"), ("gainer", 2, "C"), ("loser", 1, "Z")])


def test_split_detection_ignores_crashes_and_bad_prints(spark):
    opens_and_closes = {
        "SPLITS": [(90, 90), (30, 30), (150, 150)],
        "CRASH": [(100, 100), (60, 60)],
        "BAD_PRINT": [(10, 100), (10, 10)],
    }
    rows = [
        (symbol, day(i), float(open_price), float(close_price))
        for symbol, candles in opens_and_closes.items()
        for i, (open_price, close_price) in enumerate(candles)
    ]
    adjusted_df = adjust_for_splits(
        spark.createDataFrame(
            rows, "symbol string, date date, open double, close double"
        )
    )
    changed_df = adjusted_df.where(
        "split_ratio IS NOT NULL OR adjusted_close != close"
    ).drop("date", "close")
    assert_rows(
        changed_df,
        [("SPLITS", None, 150.0), ("SPLITS", 3.0, 150.0), ("SPLITS", 0.2, 150.0)],
    )
