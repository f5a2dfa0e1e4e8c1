"""Tick messages: UTF-8 JSON objects with the keys ``symbol``, ``price`` and ``timestamp`` (epoch seconds)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_validate_utf8, when

from tickloom.functions.checks import has_symbol, is_finite, has_valid_key, is_price
from tickloom.functions.json_tokens import (
    build_json_object,
    json_tokens,
    encode_number_token,
    encode_string_token,
    extract_number_token,
    decode_string_token,
)
from tickloom.functions.times import (
    Duration,
    epoch_seconds,
    exact_epoch_seconds,
    micros,
    shift_timestamp,
)
from tickloom.operators.stamps import with_event_time
from tickloom.plans.barrier import with_columns_barrier

# Sort order of archived ticks within a symbol.
TICK_ORDER = ("event_timestamp", "tick_id")

# Maximum delay between a tick's event time and its arrival on the topic for it to be included in live results.
DEFAULT_LATENESS = "10 minutes"


def tick_message(symbol: Column, price_token: Column, time_token: Column) -> Column:
    """Build a binary tick message from a symbol and the JSON tokens for its price and time."""
    return build_json_object(
        symbol=encode_string_token(symbol), price=price_token, timestamp=time_token
    ).cast("binary")


def encode_ticks(ticks: DataFrame) -> DataFrame:
    """Encode each ``symbol, price, timestamp`` row as a message (``value``). A NaN or infinite price becomes null."""
    value = tick_message(
        col("symbol"),
        encode_number_token(col("price")),
        encode_number_token(col("timestamp")),
    )
    return ticks.select(value.alias("value"))


def encode_archived_ticks(archived_ticks: DataFrame) -> DataFrame:
    """Encode each archived tick as a message, writing ``event_timestamp`` with microsecond precision."""
    return encode_ticks(
        archived_ticks.withColumn("timestamp", exact_epoch_seconds("event_timestamp"))
    )


def validate_messages(messages: DataFrame, time_type: str = "double") -> DataFrame:
    """Add ``symbol``, ``price``, ``timestamp`` and ``reason``, which is null for a well-formed message.

    A message is well-formed if it has all three keys, regardless of their values. Values of the wrong type become null.
    """
    text, tokens = col("text"), col("tokens")
    symbol_token = tokens["symbol"]
    price_token = tokens["price"]
    time_token = tokens["timestamp"]
    reason = (
        when(col("value").isNull(), "null_value")
        .when(text.isNull(), "bad_utf8")
        .when(tokens.isNull(), "not_object")
        .when(
            symbol_token.isNull() | price_token.isNull() | time_token.isNull(),
            "missing_key",
        )
    )
    parsed = messages.withColumn("text", try_validate_utf8(col("value").cast("string")))
    parsed = parsed.withColumn(
        "tokens", json_tokens("text", ("symbol", "price", "timestamp"))
    )
    return with_columns_barrier(
        parsed,
        symbol=decode_string_token(symbol_token),
        price=extract_number_token(price_token).cast("double"),
        timestamp=extract_number_token(time_token).try_cast(time_type),
        reason=reason,
    ).drop("text", "tokens")


def decode_ticks(messages: DataFrame, time_type: str = "double") -> DataFrame:
    """Return the well-formed messages, with ``value`` decoded into ``symbol``, ``price`` and ``timestamp``."""
    return (
        validate_messages(messages, time_type)
        .filter(col("reason").isNull())
        .drop("value", "reason")
    )


def decode_archived_ticks(messages: DataFrame) -> DataFrame:
    """Decode messages back into archived ticks; the inverse of :func:`encode_archived_ticks`."""
    ticks = with_event_time(decode_ticks(messages, time_type="decimal(19,6)"))
    return ticks.select("symbol", "price", "event_timestamp")


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Return the messages rejected by :func:`decode_ticks`, with their original bytes and the ``reason``."""
    return (
        validate_messages(messages)
        .filter(col("reason").isNotNull())
        .select(*messages.columns, "reason")
    )


def is_future() -> Column:
    """True for a decoded tick whose event time is after its arrival time."""
    return col("timestamp") > epoch_seconds("arrived_at")


def is_late(lateness: Duration) -> Column:
    """True for a decoded tick that arrived more than ``lateness`` after its event time."""
    return col("timestamp") < epoch_seconds(
        shift_timestamp("arrived_at", -micros(lateness))
    )


def on_time_ticks(
    messages: DataFrame, lateness: Duration = DEFAULT_LATENESS
) -> DataFrame:
    """Return ticks that have a symbol and are neither late nor future-dated, with ``event_timestamp`` added.

    Each message is checked against its own arrival time rather than the stream's progress. The result is therefore
    independent of batch boundaries, and one outlier timestamp cannot advance a watermark past all other ticks.
    """
    return with_event_time(
        decode_ticks(messages).filter(has_symbol() & ~is_future() & ~is_late(lateness))
    )


def non_future_ticks(messages: DataFrame) -> DataFrame:
    """Return ticks with a symbol, a valid price and a positive timestamp no later than arrival. Late ticks are kept."""
    return decode_ticks(messages).filter(
        has_symbol() & is_price("price") & (col("timestamp") > 0) & ~is_future()
    )


def with_finite_prices(ticks: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with null, so those ticks are counted but excluded from averages."""
    return ticks.withColumn("price", when(is_finite("price"), col("price")))


def usable_ticks(ticks: DataFrame) -> DataFrame:
    """Return ticks with a symbol, an event time and a finite, positive price."""
    return ticks.filter(has_valid_key() & is_price("price"))
