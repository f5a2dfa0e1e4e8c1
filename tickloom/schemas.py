"""Schemas of the stored datasets.

Tables are always read with an explicit schema. Schema inference would require an extra scan and would parse a
symbol partition value such as ``0700`` as the integer 700.
"""

PRICES = ("open", "high", "low", "close")

QUOTES_SCHEMA = "poll_id bigint, symbol string, polled_at timestamp, payload string"

MESSAGES_SCHEMA = (
    "partition_no bigint, log_offset bigint, arrived_at timestamp, value binary"
)

FILE_LINES_SCHEMA = (
    "file_id bigint, line_no bigint, file_name string, landed_at timestamp, line string"
)

ARCHIVED_TICKS_SCHEMA = "tick_id bigint, symbol string, price double, event_timestamp timestamp, arrived_at timestamp"

DECODED_TICKS_SCHEMA = "partition_no bigint, log_offset bigint, symbol string, price double, timestamp double"

MALFORMED_MESSAGES_SCHEMA = (
    "partition_no bigint, log_offset bigint, value binary, reason string"
)

BRONZE_SCHEMA = (
    "symbol string, open double, high double, low double, close double, "
    "event_timestamp timestamp, ingestion_timestamp timestamp"
)

BARS_SCHEMA = (
    "symbol string, event_timestamp timestamp, open double, high double, low double, close double, "
    "volume double"
)

STORED_BARS_SCHEMA = f"{BARS_SCHEMA}, ingestion_timestamp timestamp"

CONSOLIDATED_BARS_SCHEMA = f"{BARS_SCHEMA}, price_feed string, feed_count int"

DAILY_PRICES_SCHEMA = (
    "symbol string, date date, daily_close double, daily_high double, daily_low double"
)

SILVER_SCHEMA = f"{DAILY_PRICES_SCHEMA}, daily_volume double"

AVERAGES_SCHEMA = "symbol string, window_start timestamp, window_end timestamp, avg_price double, tick_count bigint"
