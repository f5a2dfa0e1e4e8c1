"""Tests that operators that slice skewed symbols return the same results regardless of slice boundaries."""

import random
import re
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lag,
    lit,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from tests.building import at
from tests.comparing import assert_matches_sql, assert_rows, run_sql
from tickloom.analytics.intraday import vwap_through_day
from tickloom.analytics.price_moves import price_moves
from tickloom.operators.asof import attach_latest_bar
from tickloom.operators.averages import time_weighted_price
from tickloom.operators.trailing import trailing_average
from tickloom.plans import lookup, slicing
from tickloom.plans.ranking import with_global_rank
from tickloom.plans.slicing import Slicer
from tickloom.plans.workspace import session_settings
from tickloom.quality.publishing import skipped_quotes
from tickloom.quality.tick_archive import bad_prints, frozen_quote_runs
from tickloom.queries import sql
from tickloom.queries.catalog import get_sql
from tickloom.sources.archive import load

SLICED_QUERIES = {
    "skipped_quote_report": (skipped_quotes, ["quote_responses"]),
    "stale_quote_runs": (frozen_quote_runs, ["tick_history"]),
    "tick_outliers": (bad_prints, ["tick_history"]),
    "tick_bar_asof": (attach_latest_bar, ["tick_history", "bar_history"]),
    "trailing_average_per_tick": (trailing_average, ["tick_history"]),
    "time_weighted_price": (time_weighted_price, ["tick_history"]),
    "running_vwap": (vwap_through_day, ["bar_history"]),
}


@pytest.mark.parametrize("slice_rows", [3, 60])
@pytest.mark.parametrize("name", SLICED_QUERIES)
def test_results_match_sql_across_slice_boundaries(
    spark, awkward_archive, name, slice_rows
):
    operator, table_names = SLICED_QUERIES[name]
    result_df = operator(
        *(load(spark, awkward_archive, table) for table in table_names),
        slice_rows=slice_rows,
    )
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, awkward_archive, get_sql(name))


@pytest.mark.parametrize("ticks", [10_000, 60_000])
def test_trailing_average_rows_per_task_stay_bounded_as_input_grows(
    spark, monkeypatch, ticks
):
    monkeypatch.setattr(slicing, "ROWS_PER_TASK", 2000, raising=False)
    monkeypatch.setattr(slicing, "MIN_SLICE_ROWS", 200)
    tick_id = col("id")
    is_hot_key = col("id") % 3 == 0
    df = spark.range(ticks).select(
        tick_id.alias("tick_id"),
        when(is_hot_key, "BUSY")
        .otherwise((tick_id % 20).cast("string"))
        .alias("symbol"),
        timestamp_seconds(when(is_hot_key, 0).otherwise(tick_id)).alias(
            "event_timestamp"
        ),
        lit(1.0).alias("price"),
    )
    rows_per_task = [
        row["count"]
        for row in trailing_average(df).groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == ticks
    assert max(rows_per_task) < 2000


def test_hot_key_with_identical_timestamps_is_sliced_evenly_and_in_order(spark):
    row_id = col("id")
    key = when(row_id % 3 > 0, row_id % 1000)
    df = spark.range(90_000).select(key.alias("key"), lit(0).alias("time"), row_id)
    sliced_df = Slicer.fit(df, ["key"], ["time", "id"], slice_rows=1000).assign(df)
    assert (
        sliced_df.groupBy("key", "slice").count().agg(F.max("count")).first()[0] < 2000
    )
    assert sliced_df.count() == 90_000
    slice_delta = col("slice") - lag("slice").over(
        Window.partitionBy("key").orderBy("id")
    )
    assert (
        sliced_df.select(slice_delta.alias("step")).agg(F.min("step")).first()[0] == 0
    )
    assert (
        sliced_df.filter(col("key").isNotNull()).agg(F.max("last_slice")).first()[0]
        == 0
    )


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_broadcast_and_sliced_lookup_joins_return_same_rows(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_VALUES", broadcast_limit)
    df = spark.range(300_000).withColumn("key", when(col("id") >= 10, col("id") % 2))
    lookup_df = spark.createDataFrame(
        [(0, "found"), (5, "unused")], "key bigint, label string"
    )
    counts_df = (
        lookup.join_lookup(df, lookup_df, "key", spread_by="id")
        .groupBy("key", "label")
        .count()
    )
    assert_rows(
        counts_df, [(0, "found", 149_995), (1, None, 149_995), (None, None, 10)]
    )


def test_global_ranks_are_consecutive_across_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = with_global_rank(spark.range(5000), [desc("id")], "rank")
    assert_rows(ranked_df, [(row_id, 5000 - row_id) for row_id in range(5000)])


def find_moves_sequentially(ordered_ticks: list[tuple]) -> list[tuple]:
    events = []
    for symbol, ticks in groupby(ordered_ticks, key=lambda tick: tick[0]):
        anchor_price, event_no = None, 0
        for _, tick_id, event_time, price in ticks:
            if anchor_price is None or abs(price / anchor_price - 1) > 0.005 + 1e-9:
                event_no += 1
                direction = (
                    0 if anchor_price is None else 1 if price > anchor_price else -1
                )
                events.append((symbol, event_no, tick_id, event_time, price, direction))
                anchor_price = price
    return events


@pytest.mark.parametrize("slice_rows", [None, 25])
def test_price_moves_match_sequential_reference(spark, any_archive, slice_rows):
    ordered_ticks_sql = f"WITH {sql.TICKS} SELECT symbol, tick_id, event_timestamp, price FROM ticks ORDER BY 1, 3, 2"
    moves_df = price_moves(
        load(spark, any_archive, "tick_history"), slice_rows=slice_rows
    )
    assert_rows(
        moves_df,
        find_moves_sequentially(run_sql(any_archive, ordered_ticks_sql).fetchall()),
    )


@pytest.mark.parametrize("slice_rows", [None, 25])
@pytest.mark.parametrize("name", [*SLICED_QUERIES, "price_move_events"])
def test_more_partitions_preserve_shuffle_count_and_results(
    spark, awkward_archive, monkeypatch, capsys, name, slice_rows
):
    def get_shuffle_partition_counts(df: DataFrame) -> list[int]:
        df.explain()
        return [
            int(count)
            for count in re.findall(
                r"Exchange hashpartitioning.*, (\d+)\), ", capsys.readouterr().out
            )
        ]

    operator, table_names = SLICED_QUERIES.get(name, (price_moves, ["tick_history"]))
    input_dfs = [load(spark, awkward_archive, table) for table in table_names]
    baseline_df = operator(*input_dfs, slice_rows=slice_rows)
    monkeypatch.setattr(slicing, "ROWS_PER_TASK", input_dfs[0].count() // 10)
    repartitioned_df = operator(*input_dfs, slice_rows=slice_rows)
    before = get_shuffle_partition_counts(baseline_df)
    after = get_shuffle_partition_counts(repartitioned_df)
    assert len(after) == len(before) and max(after) >= 10 > max(before)
    assert_rows(repartitioned_df, baseline_df.collect())


def test_price_moves_propagate_anchor_price_across_flat_and_drifting_slices(spark):
    rng = random.Random(5)
    prices_by_symbol = {
        "CREEP": [100 * 1.00003**step for step in range(1500)],
        "EDGE": [rng.choice([100.0, 100.5, 99.5, 100.2]) for _ in range(1500)],
        "QUIET": [100 + rng.uniform(-0.2, 0.2) + (step > 1400) for step in range(1500)],
    }
    ticks = [
        (symbol, step, at("2024-05-01") + timedelta(seconds=step // 400), price)
        for symbol, prices in prices_by_symbol.items()
        for step, price in enumerate(prices)
    ]
    df = spark.createDataFrame(
        ticks, "symbol string, tick_id bigint, event_timestamp timestamp, price double"
    )
    assert_rows(price_moves(df, slice_rows=100), find_moves_sequentially(ticks))
