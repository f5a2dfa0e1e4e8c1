"""Range partitioning of long ordered series into slices of bounded size.

A window partitioned by symbol sends a hot symbol's whole history to one task, and fixed time buckets are skewed
when many rows share a timestamp. A :class:`Slicer` samples its boundaries (cut points) instead, so slices stay
small for any distribution. Operators run within ``(key, slice)`` and then merge results across boundaries using
a few rows per slice. Their results do not depend on the choice of boundaries.

A task sorts all of its slices at once, so small slices alone do not bound its memory. Slices are therefore
repartitioned across a number of tasks that scales with the row count.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from tickloom.plans.barrier import with_columns_barrier
from tickloom.plans.workspace import materialize

# Upper bound on the average rows per task, even if the session has few shuffle partitions.
ROWS_PER_TASK = 500_000

# Lower bound on the default slice size, which is otherwise half the average rows per task.
MIN_SLICE_ROWS = 50_000

# Bounds the size of the sample and the broadcast cut points. At this limit, the slice size increases instead.
MAX_SLICES = 2**18

_SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class Slicer:
    """Range partitioner holding the cut points for keys that exceed the target slice size.

    ``tasks`` is None if all rows fit in one task, in which case Spark chooses the partition count.
    """

    keys: Sequence[str]
    order: Sequence[str]
    tasks: int | None = None
    cuts: DataFrame | None = None
    most_cuts: int = 0

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        slice_rows: int | None = None,
        total: int | None = None,
    ) -> "Slicer":
        """Compute cut points that give about ``slice_rows`` rows per slice.

        ``df`` is counted and sampled, so pass a plain table scan where possible: a table's cut points also work
        for any filtered or deduplicated subset. Pass an estimated row count as ``total`` to skip the count.
        """
        total = df.count() if total is None else total
        shuffle_partitions = int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        tasks = (
            max(shuffle_partitions, math.ceil(total / ROWS_PER_TASK))
            if total > ROWS_PER_TASK
            else None
        )
        if slice_rows is None:
            slice_rows = max(
                total // (2 * (tasks or shuffle_partitions)), MIN_SLICE_ROWS
            )
        slice_rows = max(slice_rows, math.ceil(total / MAX_SLICES))
        if total <= slice_rows:
            return cls(keys, order, tasks)

        stride = min(_SAMPLES_PER_SLICE, slice_rows)
        cuts = materialize(
            df.select(*keys, struct(*order).alias("position"))
            .sample(stride / slice_rows, seed=0)
            .withColumn(
                "sample_no",
                row_number().over(Window.partitionBy(*keys).orderBy("position")),
            )
            .filter(col("sample_no") % stride == 0)
            .groupBy(*(col(key).alias(f"cut_{key}") for key in keys))
            .agg(sort_array(collect_set("position")).alias("cut_points"))
        )
        max_cuts = cuts.agg(F.max(size("cut_points"))).first()[0]
        return (
            cls(keys, order, tasks, cuts, max_cuts)
            if max_cuts
            else cls(keys, order, tasks)
        )

    def assign(self, df: DataFrame, mark_cuts: bool = False) -> DataFrame:
        """Add ``slice``, the zero-based slice index in each key's sort order, and the key's ``last_slice``.

        Rows with equal sort values share a slice, and a slice may be empty. ``mark_cuts`` adds ``on_cut``, which
        is true for rows exactly on a cut point. This includes any heavily repeated sort value.
        """
        if self.cuts is None:
            flag_columns = {"on_cut": lit(False)} if mark_cuts else {}
            return df.withColumns(
                {"slice": lit(0), "last_slice": lit(0), **flag_columns}
            )

        join_condition = [col(key).eqNullSafe(col(f"cut_{key}")) for key in self.keys]
        # Safe to broadcast: there are at most about MAX_SLICES cut points in total, regardless of row count.
        sliced_df = df.join(broadcast(self.cuts), join_condition, "left").withColumns(
            {"slice": lit(0), "last_slice": coalesce(array_size("cut_points"), lit(0))}
        )
        # Binary search for the number of cut points at or before the row, unrolled to allow code generation.
        # Each step needs an optimizer barrier, or filter pushdown would inline the steps into an exponential plan.
        for power in reversed(range(self.most_cuts.bit_length())):
            candidate = col("slice") + 2**power
            reached_cut = get("cut_points", candidate - 1) <= struct(*self.order)
            sliced_df = with_columns_barrier(
                sliced_df, slice=when(reached_cut, candidate).otherwise(col("slice"))
            )
        if mark_cuts:
            lower_bound = get("cut_points", col("slice") - 1)
            sliced_df = sliced_df.withColumn(
                "on_cut", lower_bound.eqNullSafe(struct(*self.order))
            )
        return sliced_df.drop(*self.cuts.columns)

    def deal(self, sliced_df: DataFrame, *extra_keys: str) -> DataFrame:
        """Repartition by key, slice and ``extra_keys``, so windows and aggregations on them need no further shuffle."""
        if self.tasks is None:
            return sliced_df
        # Without cuts the slice is a constant. Spark drops it from a window's keys, and would then shuffle again.
        slice_keys = [] if self.cuts is None else ["slice"]
        return sliced_df.repartition(self.tasks, *self.keys, *extra_keys, *slice_keys)


def with_carried_totals(
    sliced_df: DataFrame,
    source: DataFrame,
    series_keys: Sequence[str],
    aggregations: Mapping[str, tuple[Callable[[Column], Column], Column]],
) -> DataFrame:
    """Add cumulative aggregates over all preceding slices of each series. They are null in the first slice.

    ``aggregations`` maps each new column to a function (sum, min or max) and the ``source`` expression to aggregate.
    The aggregates are small enough to broadcast, since there is at most one row per slice boundary in a series.
    """
    prior_slices = (
        Window.partitionBy(*series_keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_totals = (
        source.groupBy(*series_keys, "slice")
        .agg(
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in aggregations.items()
            )
        )
        .withColumns(
            {
                name: agg_func(col(name)).over(prior_slices)
                for name, (agg_func, _) in aggregations.items()
            }
        )
        .filter(coalesce(*aggregations).isNotNull())
    )
    return sliced_df.join(broadcast(prior_totals), [*series_keys, "slice"], "left")
