"""Registry for looking up queries and their SQL equivalents by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.queries import (
    audits,
    bars,
    daily,
    layers,
    live,
    models,
    steps,
    ticks,
    topic,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (layers, topic, live, audits, ticks, bars, daily, models, steps)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_description(name: str) -> str:
    return inspect.getdoc(QUERIES[name]).splitlines()[0]


def get_sql(name: str) -> str | None:
    """Return the query's equivalent DuckDB SQL statement, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
