"""Detect price-move events: ticks whose price differs by a set fraction from the previous event's, the *anchor*.

Each event depends on the previous one, so a naive approach processes a symbol's whole history in one task.
However, for any initial anchor, the first event in a slice of that history is one of its running highs or lows,
and it determines the rest of the slice. This allows three steps, of which only the small second one is sequential:

1. compute each slice's outcome for every candidate first event;
2. scan the outcomes in order to resolve each slice's initial state (anchor and event count);
3. emit each slice's events from its initial state.

Symbols that fit in a single slice need only the last step.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_micros, unix_micros

from tickloom.functions.checks import TOLERANCE
from tickloom.operators.ticks import TICK_ORDER, usable_ticks
from tickloom.plans.slicing import Slicer

_OUTCOMES_SCHEMA = "symbol string, slice int, position bigint, price double, last_anchor double, events bigint"
_INITIAL_STATES_SCHEMA = "symbol string, slice int, anchor double, events_before bigint"
_EVENTS_SCHEMA = "symbol string, event_no bigint, tick_id bigint, event_timestamp bigint, price double, direction int"

_BLOCK_SIZE = 256


def price_moves(
    ticks: DataFrame, share: float = 0.005, slice_rows: int | None = None
) -> DataFrame:
    """Return each symbol's first tick and every tick whose relative move since the previous event exceeds ``share``."""
    limit = share + TOLERANCE
    slicer = Slicer.fit(ticks, ["symbol"], TICK_ORDER, slice_rows)
    ticks = slicer.assign(usable_ticks(ticks).select("symbol", *TICK_ORDER, "price"))
    # Pass timestamps to Python as epoch microseconds so that Arrow cannot attach the session time zone.
    ticks = ticks.withColumn("event_timestamp", unix_micros("event_timestamp"))

    slices = slicer.deal(ticks.drop("last_slice")).groupBy("symbol", "slice")
    if slicer.cuts is None:
        events = slices.applyInArrow(
            lambda slice_ticks: _find_slice_events(slice_ticks, limit), _EVENTS_SCHEMA
        )
    else:
        initial_states = (
            ticks.filter(col("last_slice") > 0)
            .groupBy("symbol", "slice")
            .applyInArrow(
                lambda slice_ticks: _compute_slice_outcomes(slice_ticks, limit),
                _OUTCOMES_SCHEMA,
            )
            .repartition("symbol")
            .sortWithinPartitions("symbol", "slice", "position")
            .mapInArrow(
                lambda outcomes: _resolve_initial_states(outcomes, limit),
                _INITIAL_STATES_SCHEMA,
            )
        )

        def find_events(slice_ticks: pa.Table, initial_state: pa.Table) -> pa.Table:
            state = (
                initial_state[name][0].as_py()
                for name in ("anchor", "events_before")
                if len(initial_state)
            )
            return _find_slice_events(slice_ticks, limit, *state)

        events = slices.cogroup(initial_states.groupBy("symbol", "slice")).applyInArrow(
            find_events, _EVENTS_SCHEMA
        )
    return events.withColumn("event_timestamp", timestamp_micros("event_timestamp"))


def _sort_ticks(ticks: pa.Table) -> pa.Table:
    return ticks.sort_by([(column, "ascending") for column in TICK_ORDER])


class _MoveFinder:
    """Find successive events, skipping blocks whose min and max prices are both within the limit of the anchor."""

    def __init__(self, prices: np.ndarray, limit: float):
        self._prices, self._limit = prices, limit
        starts = np.arange(0, len(prices), _BLOCK_SIZE)
        self._extremes = np.column_stack(
            [np.minimum.reduceat(prices, starts), np.maximum.reduceat(prices, starts)]
        )

    def first_move(self, anchor: float, start: int = 0) -> int | None:
        """Return the first position at or after ``start`` whose move from ``anchor`` exceeds the limit, or None."""
        if (
            offset := self._first_far(self._prices[start : start + _BLOCK_SIZE], anchor)
        ) is not None:
            return start + offset
        next_block = start // _BLOCK_SIZE + 1
        extreme_idx = self._first_far(self._extremes[next_block:].ravel(), anchor)
        return (
            None
            if extreme_idx is None
            else self.first_move(anchor, (next_block + extreme_idx // 2) * _BLOCK_SIZE)
        )

    def events_from(self, position: int | None) -> Iterator[int]:
        """Yield the given event position, then the positions of all subsequent events."""
        while position is not None:
            yield position
            position = self.first_move(self._prices[position], position + 1)

    def _first_far(self, prices: np.ndarray, anchor: float) -> int | None:
        (move_positions,) = (np.abs(prices / anchor - 1) > self._limit).nonzero()
        return int(move_positions[0]) if len(move_positions) else None


def _find_first_event_candidates(prices: np.ndarray, limit: float) -> np.ndarray:
    """Flag new running highs and lows until the range is so wide that any anchor would have triggered an event."""
    high = np.maximum.accumulate(prices)[:-1]
    low = np.minimum.accumulate(prices)[:-1]
    range_within_limit = high * (1 - limit) <= low * (1 + limit + TOLERANCE)
    return np.concatenate(
        [[True], range_within_limit & ((prices[1:] > high) | (prices[1:] < low))]
    )


def _compute_slice_outcomes(ticks: pa.Table, limit: float) -> pa.Table:
    """Compute the slice's final anchor and event count for each candidate first event.

    Candidates that trigger an event on the same tick share all later events, so outcomes are memoized by position.
    """
    ticks = _sort_ticks(ticks)
    prices = ticks["price"].to_numpy()
    positions = np.flatnonzero(_find_first_event_candidates(prices, limit))
    finder = _MoveFinder(prices, limit)

    outcomes: dict[int, tuple[float, int]] = {}
    for candidate in positions.tolist():
        new_events = []
        for position in finder.events_from(candidate):
            if position in outcomes:
                break
            new_events.append(position)
        last_anchor, event_count = outcomes.get(position, (prices[position], 0))
        for count, event in enumerate(reversed(new_events), event_count + 1):
            outcomes[event] = (last_anchor, count)

    last_anchors, event_counts = zip(
        *(outcomes[position] for position in positions.tolist())
    )
    return (
        ticks.select(["symbol", "slice", "price"])
        .take(positions)
        .append_column("position", pa.array(positions))
        .append_column("last_anchor", pa.array(last_anchors))
        .append_column("events", pa.array(event_counts))
    )


def _resolve_initial_states(
    outcomes: Iterator[pa.RecordBatch], limit: float
) -> Iterator[pa.RecordBatch]:
    """Scan sorted outcomes and yield each slice's initial anchor and preceding event count.

    In each slice, the first candidate whose move from the anchor exceeds ``limit`` determines the next state.
    """
    schema = pa.schema(
        {
            "symbol": pa.string(),
            "slice": pa.int32(),
            "anchor": pa.float64(),
            "events_before": pa.int64(),
        }
    )
    symbol = None
    anchor = None
    event_count = 0
    is_resolved = False
    for batch in outcomes:
        states = []
        for row in batch.to_pylist():
            if row["symbol"] != symbol:
                symbol = row["symbol"]
                anchor = None
                event_count = 0
            if row["position"] == 0:
                states.append(
                    {
                        "symbol": symbol,
                        "slice": row["slice"],
                        "anchor": anchor,
                        "events_before": event_count,
                    }
                )
                is_resolved = False
            if not is_resolved and (
                anchor is None or abs(row["price"] / anchor - 1) > limit
            ):
                anchor = row["last_anchor"]
                event_count = event_count + row["events"]
                is_resolved = True
        yield pa.RecordBatch.from_pylist(states, schema)


def _find_slice_events(
    ticks: pa.Table, limit: float, anchor: float | None = None, events_before: int = 0
) -> pa.Table:
    ticks = _sort_ticks(ticks.select(["symbol", *TICK_ORDER, "price"]))
    prices = ticks["price"].to_numpy()
    finder = _MoveFinder(prices, limit)
    positions = list(
        finder.events_from(0 if anchor is None else finder.first_move(anchor))
    )
    directions = np.sign(
        np.diff(prices[positions], prepend=prices[0] if anchor is None else anchor)
    ).astype(np.int32)
    return (
        ticks.take(pa.array(positions, pa.int64()))
        .append_column(
            "event_no", pa.array(events_before + 1 + np.arange(len(positions)))
        )
        .append_column("direction", pa.array(directions, pa.int32()))
    )
