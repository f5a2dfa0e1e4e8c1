"""Time expressions based on epoch microseconds, independent of the session time zone."""

from datetime import datetime, timedelta, timezone

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    lit,
    nullif,
    pmod,
    regexp_extract,
    timestamp_micros,
    unix_micros,
    when,
)

from tickloom.functions.checks import as_column

Duration = str | timedelta

MICROS_PER_SECOND = 1_000_000

# Exclusive upper bound for epoch seconds. Feeds exceed it when they mistakenly send milliseconds.
EPOCH_SECONDS_LIMIT = 1e10

# Spark stores timestamps as 64-bit microsecond counts.
_REPRESENTABLE_SECONDS = 9 * 10**12

_DATE = r"(?!0000)\d{4}-\d\d?-\d\d?"
_MINUTE = r"\d\d?:\d\d?"
_SECOND = r":\d\d?(?:\.\d+)?"
_ZONE = r"[+-]\d\d?(?::?\d\d)?|[A-Za-z][\w/:+-]*+"
_TIMESTAMP_PATTERN = (
    rf"^\s*+({_DATE})(?:(?:T| ++)({_MINUTE})({_SECOND})?)?\s*+({_ZONE})?\s*+\z"
)


def micros(duration: Duration) -> int:
    """Convert a duration such as ``"5 minutes"`` to microseconds."""
    return pd.Timedelta(duration) // pd.Timedelta(microseconds=1)


def to_interval_string(duration: Duration) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{micros(duration)} microseconds"


def to_aware_datetime(dt: datetime) -> datetime:
    """Interpret a naive datetime as UTC. Python and Spark would otherwise use the system time zone."""
    return dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def shift_timestamp(timestamp: Column | str, offset_micros: int) -> Column:
    return timestamp_micros(unix_micros(timestamp) + offset_micros)


def floor_to(number: Column, step: int) -> Column:
    """Round ``number`` down to a multiple of ``step``."""
    return number - pmod(number, lit(step))


def bucket_start(timestamp: Column | str, duration: Duration) -> Column:
    """Return the start of the epoch-aligned bucket of the given duration that contains ``timestamp``."""
    return timestamp_micros(floor_to(unix_micros(timestamp), micros(duration)))


def bucket_number(timestamp: Column | str, duration: Duration) -> Column:
    """Return the index of the epoch-aligned bucket that contains ``timestamp``, negative before the epoch."""
    return call_function(
        "div", floor_to(unix_micros(timestamp), micros(duration)), lit(micros(duration))
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the date in UTC, unlike ``to_date``, which uses the session time zone."""
    return date_from_unix_date(bucket_number(timestamp, "1 day").cast("int"))


def epoch_seconds(timestamp: Column | str) -> Column:
    """Return epoch seconds as the nearest double, matching the value parsed from JSON for the same time."""
    return unix_micros(timestamp) / MICROS_PER_SECOND


def exact_epoch_seconds(timestamp: Column | str) -> Column:
    """Return epoch seconds as a decimal, preserving microsecond precision for any year."""
    microsecond = lit("0.000001").cast("decimal(6,6)")
    return (unix_micros(timestamp).cast("decimal(19,0)") * microsecond).cast(
        "decimal(19,6)"
    )


def is_epoch_seconds(column: Column | str) -> Column:
    """Check that a value is in the plausible range for epoch seconds."""
    value = as_column(column)
    return (value >= 0) & (value < EPOCH_SECONDS_LIMIT)


def from_epoch_seconds(column: Column | str) -> Column:
    """Convert epoch seconds to the nearest timestamp, or null if the value is out of range."""
    seconds = as_column(column)
    whole_seconds = floor(seconds).cast("bigint")
    fraction_micros = floor((seconds - whole_seconds) * MICROS_PER_SECOND + 0.5)
    return when(
        seconds.between(-_REPRESENTABLE_SECONDS, _REPRESENTABLE_SECONDS),
        timestamp_micros(whole_seconds * MICROS_PER_SECOND + fraction_micros),
    )


def parse_timestamp(column: Column | str) -> Column:
    """Parse a year-first date or datetime, assuming UTC if it has no offset or zone. Invalid input returns null.

    Seconds and leading zeros are optional, and surrounding whitespace is ignored. Ambiguous local times resolve to
    the earlier instant. The format is validated first because Spark's cast also accepts invalid bar timestamps:
    it reads ``171440`` as a year and ``10:00:00`` as a time on the current day.
    """
    text = as_column(column)

    def extract(group: int, default: str | None) -> Column:
        return coalesce(
            nullif(regexp_extract(text, _TIMESTAMP_PATTERN, group), lit("")),
            lit(default),
        )

    # The first two branches are fast paths that skip regex extraction for common formats.
    with_zone = (
        when(text.rlike(rf"^{_DATE}[T ]{_MINUTE}{_SECOND}\z"), concat(text, lit("Z")))
        .when(text.rlike(rf"^{_DATE}[T ]{_MINUTE}{_SECOND}(?:{_ZONE})\z"), text)
        .otherwise(
            concat(
                extract(1, None),
                lit("T"),
                extract(2, "0:0"),
                extract(3, ":0"),
                extract(4, "Z"),
            )
        )
    )
    return with_zone.try_cast("timestamp")
