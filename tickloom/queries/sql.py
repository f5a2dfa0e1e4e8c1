"""DuckDB SQL fragments shared across queries. All timestamps are timezone-naive UTC."""


def utc(timestamp_expr: str) -> str:
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def from_epoch_seconds(seconds: str) -> str:
    whole_seconds = f"floor({seconds})"
    return f"make_timestamp({whole_seconds}::BIGINT * 1000000 + round(({seconds} - {whole_seconds}) * 1e6)::BIGINT)"


def parse_timestamp(text: str) -> str:
    iso_pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    return rf"""CASE
        WHEN regexp_full_match({text}, '{iso_pattern}(Z|[+-]\d\d:\d\d)') THEN {utc(f"try_cast({text} AS TIMESTAMPTZ)")}
        WHEN regexp_full_match({text}, '{iso_pattern}|\d{{4}}-\d\d-\d\d') THEN try_cast({text} AS TIMESTAMP) END"""


def json_object(text: str) -> str:
    """Build an expression that returns ``text`` if it is a valid JSON object, and NULL otherwise.

    ``json_number`` and ``json_text`` expect the result to be aliased as ``doc``.
    """
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text} END END"


def json_number(key: str) -> str:
    is_number = f"json_type(doc, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN (doc ->> '$.{key}')::DOUBLE END"


def json_text(key: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{key}') = 'VARCHAR' THEN doc ->> '$.{key}' END"


def _parse_csv_number(position: int) -> str:
    pattern = r"\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Inf)\s*"
    return f"CASE WHEN regexp_full_match(fields[{position}], '{pattern}') THEN fields[{position}]::DOUBLE END"


def sliding_averages(ticks_table: str) -> str:
    return f"""
    SELECT symbol, date_trunc('minute', event_timestamp) - to_minutes(back) AS window_start,
           window_start + INTERVAL 5 MINUTE AS window_end,
           avg(price) FILTER (isfinite(price)) AS avg_price, count(*) AS tick_count
    FROM (SELECT *, unnest(range(5)) AS back FROM {ticks_table})
    WHERE symbol <> '' AND event_timestamp IS NOT NULL
    GROUP BY symbol, window_start"""


SILVER_MEASURES = """avg(close) AS daily_close, max(high) AS daily_high, min(low) AS daily_low,
       avg(volume) AS daily_volume"""

CSV_BARS = f"""
csv_fields AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')) AS fields
    FROM csv_bar_lines
    WHERE file_name LIKE '%.csv' AND line_no <> 1 AND trim(line, ' ' || chr(9)) <> ''),
csv_bars AS (
    SELECT file_id, line_no, {utc("landed_at")} AS landed_at, fields[1] AS symbol, fields[2] AS time_text,
           {parse_timestamp("fields[2]")} AS event_timestamp, {_parse_csv_number(3)} AS open, {_parse_csv_number(4)} AS high,
           {_parse_csv_number(5)} AS low, {_parse_csv_number(6)} AS close
    FROM csv_fields)"""

JSON_BARS = f"""
json_docs AS (
    SELECT file_id, line_no, {utc("landed_at")} AS landed_at, {json_object("line")} AS doc
    FROM json_bar_lines WHERE file_name LIKE '%.json' AND trim(line, ' ' || chr(9)) <> ''),
json_bars AS (
    SELECT file_id, line_no, landed_at, nullif({json_text("symbol")}, '') AS symbol,
           CASE WHEN seconds >= 0 AND seconds < 1e10 THEN {from_epoch_seconds("seconds")}
                ELSE {parse_timestamp("words")} END AS event_timestamp,
           {json_number("high")} AS high, {json_number("low")} AS low, {json_number("close")} AS close,
           {json_number("volume")} AS volume
    FROM (SELECT *, {json_number("timestamp")} AS seconds, {json_text("timestamp")} AS words FROM json_docs))"""

POLLS = f"""
polls AS (
    SELECT poll_id, symbol, {utc("polled_at")} AS polled_at, payload,
           {json_number("c")} AS price, {json_number("t")} AS timestamp,
           CASE WHEN coalesce(payload, '') = '' THEN 'no_answer' WHEN doc IS NULL THEN 'not_object'
                WHEN NOT list_has_all(json_keys(doc), ['c', 't']) THEN 'missing_key'
                ELSE 'published' END AS outcome
    FROM (SELECT *, {json_object("payload")} AS doc FROM quote_responses)),
published AS (SELECT * FROM polls WHERE outcome = 'published')"""

MESSAGES = f"""
messages AS (
    SELECT partition_no, log_offset, {utc("arrived_at")} AS arrived_at, value,
           epoch_us(arrived_at) / 1e6 AS arrival, (epoch_us(arrived_at) - 600000000) / 1e6 AS earliest,
           {json_text("symbol")} AS symbol, {json_number("price")} AS price,
           {json_number("timestamp")} AS timestamp,
           CASE WHEN value IS NULL THEN 'null_value' WHEN text IS NULL THEN 'bad_utf8'
                WHEN doc IS NULL THEN 'not_object'
                WHEN NOT list_has_all(json_keys(doc), ['symbol', 'price', 'timestamp']) THEN 'missing_key'
           END AS reason
    FROM (SELECT *, {json_object("text")} AS doc FROM (SELECT *, try(decode(value)) AS text FROM tick_messages))),
decoded AS (SELECT * FROM messages WHERE reason IS NULL)"""

ON_TIME_TICKS = f"""{MESSAGES},
timely AS (
    SELECT *, {from_epoch_seconds("timestamp")} AS event_timestamp
    FROM decoded WHERE symbol <> '' AND timestamp BETWEEN earliest AND arrival),
priced AS (SELECT * FROM timely WHERE isfinite(price) AND price > 0)"""

TICKS = f"""
all_ticks AS (
    SELECT tick_id, symbol, price, {utc("event_timestamp")} AS event_timestamp, {utc("arrived_at")} AS arrived_at
    FROM tick_history),
ticks AS (
    SELECT * FROM all_ticks WHERE symbol <> '' AND event_timestamp IS NOT NULL AND isfinite(price) AND price > 0)"""

BARS = f"""
all_bars AS (
    SELECT * REPLACE ({utc("event_timestamp")} AS event_timestamp, {utc("ingestion_timestamp")} AS ingestion_timestamp)
    FROM bar_history),
bars AS (
    SELECT *, event_timestamp::DATE AS date FROM all_bars WHERE symbol <> '' AND event_timestamp IS NOT NULL)"""

TIE_BREAK_ORDER = ", ".join(
    f"{column} DESC NULLS LAST" for column in ("close", "high", "low", "open", "volume")
)

IS_CURRENT_VERSION = f"""row_number() OVER (
    PARTITION BY symbol, event_timestamp ORDER BY ingestion_timestamp DESC, {TIE_BREAK_ORDER}) = 1"""

SYMBOL_DATE_WINDOW = "days AS (PARTITION BY symbol ORDER BY date)"

CLOSES = f"""{BARS},
closes AS (
    SELECT symbol, date, avg(close) AS daily_close, row_number() OVER days AS day_no,
           avg(close) / lag(avg(close)) OVER days - 1 AS daily_return
    FROM bars WHERE isfinite(close) AND close > 0 GROUP BY symbol, date WINDOW {SYMBOL_DATE_WINDOW}),
returns AS (SELECT * FROM closes WHERE day_no > 1)"""
