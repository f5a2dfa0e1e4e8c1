"""Convert quote service responses (``symbol``, ``payload``) into ticks.

A payload is valid if it is a JSON object with the keys ``c`` (price) and ``t`` (epoch seconds). Values are
not validated here: zero and null prices pass through, and each consumer applies its own filters.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number, when

from tickloom.functions.json_tokens import json_tokens, extract_number_token
from tickloom.operators.ticks import tick_message
from tickloom.plans.barrier import with_columns_barrier

POLL_ORDER = ("polled_at", "poll_id")

_WINDOW_GROUP_LIMIT_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"

_VALIDATION_COLUMNS = ("skip_reason", "price_token", "time_token")


def validate_quotes(quotes: DataFrame) -> DataFrame:
    """Add ``skip_reason`` (null for a valid response) and the JSON tokens for price and time."""
    payload = col("payload")
    tokens = col("tokens")
    reason = (
        when(payload.isNull() | (payload == ""), "no_answer")
        .when(tokens.isNull(), "not_object")
        .when(tokens["c"].isNull() | tokens["t"].isNull(), "missing_key")
    )
    parsed = quotes.withColumn("tokens", json_tokens("payload", ("c", "t")))
    validated = with_columns_barrier(
        parsed, skip_reason=reason, price_token=tokens["c"], time_token=tokens["t"]
    )
    return validated.drop("tokens")


def valid_quotes(quotes: DataFrame) -> DataFrame:
    """Return the valid responses, unchanged."""
    return (
        validate_quotes(quotes)
        .filter(col("skip_reason").isNull())
        .drop(*_VALIDATION_COLUMNS)
    )


def quotes_to_ticks(quotes: DataFrame) -> DataFrame:
    """Replace each valid payload with ``price``, ``timestamp`` and the message to publish, ``value``.

    The message preserves both values as the service sent them; the columns are null for non-numeric values.
    """
    price_token = col("price_token")
    time_token = col("time_token")
    valid_responses = validate_quotes(quotes).filter(col("skip_reason").isNull())
    return valid_responses.withColumns(
        {
            "price": extract_number_token(price_token).cast("double"),
            "timestamp": extract_number_token(time_token).cast("double"),
            "value": tick_message(col("symbol"), price_token, time_token),
        }
    ).drop("payload", *_VALIDATION_COLUMNS)


def first_ticks(
    ticks: DataFrame, n: int, order_by: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` ticks, overall or grouped by the ``per`` columns, numbered in ``tick_no``.

    Each task applies the limit before the shuffle, so a hot symbol adds no cost. For groups, Spark only does this up
    to the window group limit threshold. That is read at execution time, so it is raised to ``n`` for the session.
    """
    conf = ticks.sparkSession.conf
    if not per:
        ticks = ticks.orderBy(*order_by).limit(n)
    elif int(conf.get(_WINDOW_GROUP_LIMIT_KEY)) < n:
        conf.set(_WINDOW_GROUP_LIMIT_KEY, str(n))
    tick_no = row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return ticks.withColumn("tick_no", tick_no).filter(col("tick_no") <= n)
