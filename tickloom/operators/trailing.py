"""Count, mean and range of a symbol's prices over a trailing time window ending at each tick.

A range frame would rescan the window for every tick. Instead, time is bucketed into blocks of length ``span``, so each
window is the *head* of one block plus the *tail* of the previous one. Each tick emits two *events*: one at its event
time, and an expiry one ``span`` later. Within a block, a forward running aggregate of tick events gives the head, and
a backward running aggregate of expiry events gives the tail.

Blocks already distribute a hot symbol across tasks. A block that is still too large is split into slices, and each
slice adds in the totals of the others. Events on a slice boundary are computed entirely from those totals, so rows
sharing a hot timestamp can be salted across partitions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from tickloom.functions.times import Duration, floor_to, micros
from tickloom.operators.averages import DEFAULT_WINDOW
from tickloom.operators.ticks import usable_ticks
from tickloom.plans.slicing import Slicer

_BLOCK_KEY = ("symbol", "block")
_AGGREGATES = {"ticks": F.sum, "total": F.sum, "low": F.min, "high": F.max}


def trailing_average(
    ticks: DataFrame, span: Duration = DEFAULT_WINDOW, slice_rows: int | None = None
) -> DataFrame:
    """Return price statistics over ``(t - span, t]`` for each valid tick at time ``t``, including all ties at ``t``."""
    is_expiry = col("is_expiry")
    on_boundary = col("on_cut")
    events = (
        usable_ticks(ticks)
        .withColumn("is_expiry", explode(array(lit(False), lit(True))))
        .withColumn(
            "at",
            unix_micros("event_timestamp") + when(is_expiry, micros(span)).otherwise(0),
        )
        .withColumn("block", floor_to(col("at"), micros(span)))
    )
    slicer = Slicer.fit(events, _BLOCK_KEY, ["at"], slice_rows, total=2 * ticks.count())
    events = slicer.assign(events, mark_cuts=True)

    # Using the hash as the first partition key also lets Spark sort by prefix instead of comparing whole rows.
    salt = when(on_boundary, col("tick_id"))
    slice_window = Window.partitionBy("group_hash", *_BLOCK_KEY, "slice")
    head_window = slice_window.orderBy("at")
    tail_window = slice_window.orderBy(desc("at"), is_expiry).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    windowed = slicer.deal(
        events.withColumn("group_hash", F.hash(*_BLOCK_KEY, salt)), "group_hash"
    ).withColumns(
        {
            name: agg.over(head_window)
            for name, agg in _conditional_aggregates(
                "head", ~is_expiry & ~on_boundary
            ).items()
        }
        | {
            name: agg.over(tail_window)
            for name, agg in _conditional_aggregates(
                "tail", is_expiry & ~on_boundary
            ).items()
        }
    )
    prefixes = ["head", "tail"]
    if slicer.cuts is not None:
        # Safe to broadcast: at most three rows per slice boundary.
        windowed = windowed.join(
            broadcast(_cross_slice_totals(events)),
            [*_BLOCK_KEY, "slice", "on_cut"],
            "left",
        )
        prefixes += ["earlier", "later"]

    count, price_sum = (
        sum(zeroifnull(f"{prefix}_{name}") for prefix in prefixes)
        for name in ("ticks", "total")
    )
    return windowed.filter(~is_expiry).select(
        "tick_id",
        "symbol",
        timestamp_micros("at").alias("event_timestamp"),
        count.alias("tick_count"),
        (price_sum / count).alias("avg_price"),
        least(*(f"{prefix}_low" for prefix in prefixes)).alias("low_price"),
        greatest(*(f"{prefix}_high" for prefix in prefixes)).alias("high_price"),
    )


def _conditional_aggregates(prefix: str, condition: Column) -> dict[str, Column]:
    values = {name: lit(1) if name == "ticks" else col("price") for name in _AGGREGATES}
    return {
        f"{prefix}_{name}": agg_fn(when(condition, values[name]))
        for name, agg_fn in _AGGREGATES.items()
    }


def _cross_slice_totals(events: DataFrame) -> DataFrame:
    """For each boundary and slice of a split block, aggregate the preceding tick events and following expiry events."""
    is_expiry = col("is_expiry")
    aggregates = _conditional_aggregates(
        "earlier", ~is_expiry
    ) | _conditional_aggregates("later", is_expiry)
    slice_totals = (
        events.filter(col("last_slice") > 0)
        .groupBy(*_BLOCK_KEY, "slice", "on_cut")
        .agg(*(agg.alias(name) for name, agg in aggregates.items()))
    )
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("slice", desc("on_cut"))
    preceding, cumulative = (
        block_window.rowsBetween(Window.unboundedPreceding, end)
        for end in (-1, Window.currentRow)
    )
    following = (
        Window.partitionBy(*_BLOCK_KEY)
        .orderBy(desc("slice"), "on_cut")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_totals = {}
    for name, agg_fn in _AGGREGATES.items():
        earlier = f"earlier_{name}"
        later = f"later_{name}"
        running_totals[earlier] = when(
            col("on_cut"), agg_fn(earlier).over(cumulative)
        ).otherwise(agg_fn(earlier).over(preceding))
        running_totals[later] = agg_fn(later).over(following)
    return slice_totals.withColumns(running_totals)
