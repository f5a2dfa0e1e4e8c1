"""Data-quality checks for archived ticks: stale quotes, price outliers and symbol spelling variants."""

import string

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    col,
    count_if,
    desc,
    first,
    floor,
    get,
    lag,
    last,
    lead,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    translate,
    trim,
    when,
)

from tickloom.functions.checks import deviates
from tickloom.operators.stamps import with_trade_date
from tickloom.operators.ticks import TICK_ORDER, usable_ticks
from tickloom.plans.slicing import Slicer

_ARRIVAL_ORDER = ("arrived_at", "tick_id")


def frozen_quote_runs(
    ticks: DataFrame, min_ticks: int = 5, slice_rows: int | None = None
) -> DataFrame:
    """Find runs of at least ``min_ticks`` consecutive arrivals of a symbol with the same price and event time.

    Runs are computed within slices. Those that touch a slice boundary are kept regardless of length, then
    merged with their continuations in adjacent slices.
    """
    slicer = Slicer.fit(ticks, ["symbol"], _ARRIVAL_ORDER, slice_rows)
    ticks = slicer.deal(slicer.assign(usable_ticks(ticks)))
    slice_window = Window.partitionBy("symbol", "slice").orderBy(*_ARRIVAL_ORDER)
    quote = struct("price", "event_timestamp")
    # Null when the slice has no previous or next tick, respectively.
    same_before = col("same_before")
    same_after = col("same_after")
    is_run_start = ~same_before.eqNullSafe(True)
    is_run_end = ~same_after.eqNullSafe(True)
    is_singleton = same_before.eqNullSafe(False) & same_after.eqNullSafe(False)
    run_end = struct("position", "arrived_at", "same_after")
    run_segments = (
        ticks.withColumns(
            {
                "position": row_number().over(slice_window),
                "same_before": lag(quote).over(slice_window) == quote,
                "same_after": lead(quote).over(slice_window) == quote,
            }
        )
        .filter((is_run_start | is_run_end) & ~(is_singleton & (min_ticks > 1)))
        .withColumn(
            "end", when(is_run_end, run_end).otherwise(lead(run_end).over(slice_window))
        )
        .filter(is_run_start)
        .withColumns(
            {
                "ticks": col("end.position") - col("position") + 1,
                "at_edge": same_before.isNull() | col("end.same_after").isNull(),
            }
        )
        .filter(col("at_edge") | (col("ticks") >= min_ticks))
    )

    # A symbol's boundary segments share one window partition (null lane). Complete runs stay partitioned by slice.
    merge_window = Window.partitionBy("symbol", "lane").orderBy(*_ARRIVAL_ORDER)
    is_continuation = same_before.isNull() & lag(quote).over(merge_window).eqNullSafe(
        quote
    )
    return (
        run_segments.withColumn("lane", when(~col("at_edge"), col("slice")))
        .withColumn("opening_id", when(~is_continuation, col("tick_id")))
        .withColumn(
            "first_tick_id", last("opening_id", ignorenulls=True).over(merge_window)
        )
        .groupBy("first_tick_id", "symbol", "lane", "price", "event_timestamp")
        .agg(
            F.sum("ticks").alias("tick_count"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("end.arrived_at").alias("last_arrival"),
        )
        .filter(col("tick_count") >= min_ticks)
        .drop("lane")
    )


def bad_prints(
    ticks: DataFrame,
    reach: int = 10,
    min_neighbours: int = 4,
    threshold: float = 0.05,
    slice_rows: int | None = None,
) -> DataFrame:
    """Find ticks that deviate by over ``threshold`` from the median of the ``reach`` same-day ticks on either side.

    Most ticks have all their neighbours in the same slice. A second window over the first and last ``2 * reach``
    ticks of every slice supplies all neighbours for the ticks within ``reach`` of a boundary.
    """
    slicer = Slicer.fit(ticks, ["symbol"], TICK_ORDER, slice_rows)
    ticks = slicer.assign(usable_ticks(ticks))
    slice_window = Window.partitionBy("symbol", "date", "slice").orderBy(*TICK_ORDER)
    merge_window = Window.partitionBy("symbol", "date", "lane").orderBy(*TICK_ORDER)

    def get_neighbours(window: WindowSpec) -> Column:
        return array(
            *(
                lag("price", offset).over(window)
                for offset in range(-reach, reach + 1)
                if offset
            )
        )

    def near_edge(n: int) -> Column:
        is_truncated = (
            lag("price", n).over(slice_window).isNull()
            | lag("price", -n).over(slice_window).isNull()
        )
        return (col("last_slice") > 0) & is_truncated

    # The median lies between the min and max, so skip computing it for ticks within the threshold of both.
    neighbours = col("neighbours")
    min_price = array_min(neighbours)
    max_price = array_max(neighbours)
    is_candidate = deviates("price", min_price, threshold) | deviates(
        "price", max_price, threshold
    )
    count = size(neighbours)
    median = (
        get(neighbours, floor((count - 1) / 2)) + get(neighbours, floor(count / 2))
    ) / 2
    return (
        slicer.deal(with_trade_date(ticks), "date")
        .withColumns(
            {
                "neighbours": get_neighbours(slice_window),
                "cut_off": near_edge(reach),
                "at_edge": near_edge(2 * reach),
            }
        )
        .filter(col("at_edge") | is_candidate)
        .withColumn("lane", when(~col("at_edge"), col("slice")))
        .withColumn(
            "neighbours",
            when(col("cut_off"), get_neighbours(merge_window)).otherwise(neighbours),
        )
        .withColumn("neighbours", sort_array(array_compact(neighbours)))
        .filter(count >= min_neighbours)
        .select(
            "tick_id",
            "symbol",
            "event_timestamp",
            "price",
            median.alias("neighbour_median"),
        )
        .filter(deviates("price", "neighbour_median", threshold))
    )


def find_symbol_variants(ticks: DataFrame, bars: DataFrame) -> DataFrame:
    """List each symbol spelling with its row counts and the most frequent spelling of the same normalised symbol.

    Normalisation trims spaces and uppercases ASCII letters. Leading zeros and non-ASCII letters are significant.
    """
    symbols = ticks.select("symbol", lit(True).alias("is_tick")).union(
        bars.select("symbol", lit(False))
    )
    normalised_symbol = translate(
        trim("symbol"), string.ascii_lowercase, string.ascii_uppercase
    )
    by_frequency = Window.partitionBy("plain_form").orderBy(
        desc(col("tick_rows") + col("bar_rows")), "symbol"
    )
    return (
        symbols.groupBy("symbol")
        .agg(
            count_if("is_tick").alias("tick_rows"),
            count_if(~col("is_tick")).alias("bar_rows"),
        )
        .select(
            "symbol", normalised_symbol.alias("plain_form"), "tick_rows", "bar_rows"
        )
        .filter(trim("symbol") != "")
        .withColumn("main_spelling", first("symbol").over(by_frequency))
    )
