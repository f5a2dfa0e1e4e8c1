"""Tests that approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, when

from tests.building import at
from tests.comparing import run_sql
from tickloom.analytics import sketches
from tickloom.queries import sql, ticks


def query_exact_results(archive: str, select_sql: str) -> list[tuple]:
    return run_sql(archive, f"WITH {sql.TICKS} {select_sql}").fetchall()


def assert_near_rank(
    sorted_values: list, estimate, quantile: float, rank_error: float
) -> None:
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = rank_error * len(sorted_values) + 1
    assert min_rank <= max_rank, f"{estimate} does not occur"
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


def test_price_quantiles(spark, any_archive):
    exact_rows = query_exact_results(
        any_archive,
        "SELECT (symbol, event_timestamp::DATE), list_sort(list(price)) FROM ticks GROUP BY 1",
    )
    estimates = {
        (row.symbol, row.date): row
        for row in ticks.price_quantiles_approx(spark, any_archive).collect()
    }
    assert len(estimates) == len(exact_rows)
    for key, prices in exact_rows:
        assert estimates[key].tick_count == len(prices)
        for column, quantile in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            assert_near_rank(prices, estimates[key][column], quantile, 0.01)


def test_arrival_delays(spark, any_archive):
    exact_rows = query_exact_results(
        any_archive,
        """SELECT date_trunc('hour', arrived_at), list_sort(list(epoch_us(arrived_at) - epoch_us(event_timestamp)))
        FROM all_ticks WHERE event_timestamp IS NOT NULL GROUP BY 1""",
    )
    estimates = {
        row.hour_start: row
        for row in ticks.arrival_delay_approx(spark, any_archive).collect()
    }
    assert len(estimates) == len(exact_rows)
    for hour, delays in exact_rows:
        assert (estimates[hour].tick_count, estimates[hour].late_count) == (
            len(delays),
            sum(d > 600e6 for d in delays),
        )
        for column, quantile in (("p50_us", 0.5), ("p95_us", 0.95), ("p99_us", 0.99)):
            assert_near_rank(delays, estimates[hour][column], quantile, 0.001)


def test_distinct_counts(spark, any_archive):
    exact_rows = query_exact_results(
        any_archive,
        """SELECT arrived_at::DATE AS date, count(*), count(DISTINCT symbol),
        count(DISTINCT (symbol, event_timestamp, price)) FROM ticks GROUP BY ROLLUP (date)""",
    )
    estimates = {
        row.date: row
        for row in ticks.distinct_ticks_approx(spark, any_archive).collect()
    }
    assert len(estimates) == len(exact_rows)
    for day, row_count, *distinct_counts in exact_rows:
        assert estimates[day].row_count == row_count
        for estimate, exact in zip(
            (estimates[day].distinct_symbols, estimates[day].distinct_ticks),
            distinct_counts,
        ):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_frequent_prices(spark, any_archive):
    exact_counts = Counter(
        query_exact_results(any_archive, "SELECT symbol, price FROM ticks")
    )
    symbol_totals = Counter(symbol for symbol, _ in exact_counts.elements())
    estimates = {
        (row.symbol, row.price): row
        for row in ticks.frequent_price_levels_approx(spark, any_archive).collect()
    }
    assert {
        key
        for key, count in exact_counts.items()
        if count * 50 >= symbol_totals[key[0]]
    } <= set(estimates)
    for key, row in estimates.items():
        assert row.symbol_ticks == symbol_totals[row.symbol] <= exact_counts[key] * 100
        assert abs(row.approx_count - exact_counts[key]) <= 0.01 * row.symbol_ticks


def test_error_bounds_hold_when_input_exceeds_sketch_capacity(spark):
    """Use a million distinct ticks for one symbol, with one price in exactly 2% of rows and another in just under 1%."""
    row_count = 1_000_000
    row_id = col("id")
    base_delay_us = 2**55
    arrival = lit(at("2024-05-01"))
    df = spark.range(row_count).select(
        lit("A").alias("symbol"),
        when(row_id % 50 == 0, 0.25)
        .when(row_id % 102 == 1, 0.5)
        .otherwise(row_id + 1.0)
        .alias("price"),
        timestamp_micros(unix_micros(arrival) - base_delay_us - row_id).alias(
            "event_timestamp"
        ),
        arrival.alias("arrived_at"),
    )
    (frequent_row,) = sketches.find_frequent_prices(df).collect()
    assert (
        frequent_row.price == 0.25
        and abs(frequent_row.approx_count - 0.02 * row_count) <= 0.01 * row_count
    )
    assert (
        abs(
            sketches.estimate_hourly_arrival_delay(df).first().p99_us
            - base_delay_us
            - 0.99 * row_count
        )
        <= 0.001 * row_count
    )
    assert (
        abs(
            sketches.estimate_distinct_tick_counts(df).first().distinct_ticks
            - row_count
        )
        <= 0.05 * row_count
    )
    median = sketches.estimate_daily_price_quantiles(df).first().p50
    assert (
        abs(df.filter(col("price") <= median).count() - 0.5 * row_count)
        <= 0.01 * row_count
    )
