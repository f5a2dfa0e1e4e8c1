"""Batch jobs on polled quotes and archived ticks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tickloom.functions.times import Duration
from tickloom.operators.averages import DEFAULT_SLIDE, DEFAULT_WINDOW, moving_average
from tickloom.operators.daily import daily_bars_from_ticks
from tickloom.operators.quotes import POLL_ORDER, first_ticks, quotes_to_ticks
from tickloom.operators.ticks import encode_archived_ticks, with_finite_prices
from tickloom.plans.workspace import materialize
from tickloom.sources.lake import write_averages_csv, write_partitioned
from tickloom.sources.topic import write_messages


def run_bounded_publisher(
    quotes: DataFrame, limit: int, format: str, options: Mapping[str, str]
) -> DataFrame:
    """Publish and return the first ``limit`` ticks per symbol. Skipped responses do not count towards the limit."""
    ticks = materialize(
        first_ticks(quotes_to_ticks(quotes), limit, POLL_ORDER, per=["symbol"])
    )
    write_messages(ticks, format, options)
    return ticks


def run_republish(
    archived_ticks: DataFrame, format: str, options: Mapping[str, str]
) -> None:
    """Replay archived ticks to a topic."""
    write_messages(encode_archived_ticks(archived_ticks), format, options)


def run_average_backfill(
    archived_ticks: DataFrame,
    target: str,
    window: Duration = DEFAULT_WINDOW,
    slide: Duration = DEFAULT_SLIDE,
) -> None:
    """Overwrite ``target`` with moving averages over the whole archive, including late-arriving ticks."""
    write_averages_csv(
        moving_average(with_finite_prices(archived_ticks), window, slide), target
    )


def run_ticks_to_silver(
    archived_ticks: DataFrame, messages: DataFrame, target: str
) -> None:
    """Overwrite ``target`` with daily bars built from the deduplicated ticks of the archive and the topic."""
    write_partitioned(
        daily_bars_from_ticks(archived_ticks, messages),
        target,
        "date",
        "overwrite",
        order=["symbol"],
    )
