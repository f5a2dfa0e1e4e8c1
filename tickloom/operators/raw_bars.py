"""Parse lines from the CSV and JSON feeds into typed bars. Invalid values become null; no bar is dropped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    when,
    zip_with,
)

from tickloom.functions.json_tokens import (
    json_tokens,
    extract_number_token,
    decode_string_token,
)
from tickloom.functions.times import (
    from_epoch_seconds,
    is_epoch_seconds,
    parse_timestamp,
)
from tickloom.plans.barrier import with_columns_barrier
from tickloom.schemas import PRICES

# CSV bar fields in column order, and the numeric fields of a JSON bar.
CSV_FIELDS = ("symbol", "timestamp", *PRICES)
JSON_MEASURES = ("high", "low", "close", "volume")

# Validate the number format before casting, because the cast also accepts "4d" or "0x1p3".
_CSV_NUMBER_PATTERN = (
    r"^\s*+(?:[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|NaN|-?Inf)\s*+\z"
)

# A field and its trailing comma. Quoting must enclose the whole field, and inner quotes are escaped by doubling.
_CSV_FIELD_PATTERN = r'(?:"((?:[^"]++|"")*+)"|([^,]*+)),'

# The order in which archived lines were delivered.
DELIVERY_ORDER = ("landed_at", "file_id", "line_no")


def is_non_blank(line: Column) -> Column:
    return line.rlike(r"[^ \t]")


def is_csv_bar() -> Column:
    """True for an archived line that is loaded as a CSV bar: a non-blank, non-header line of a ``.csv`` file."""
    return (
        col("file_name").endswith(".csv")
        & (col("line_no") != 1)
        & is_non_blank(col("line"))
    )


def is_json_bar() -> Column:
    """True for an archived line that is loaded as a JSON bar: a non-blank line of a ``.json`` file."""
    return col("file_name").endswith(".json") & is_non_blank(col("line"))


def with_csv_fields(lines: DataFrame) -> DataFrame:
    """Add the first six fields of ``line`` as strings, null where empty or missing. Extra fields are not parsed."""
    line, field_count = col("line"), len(CSV_FIELDS)
    prefix = regexp_extract(
        concat(line, lit(",")), f"^(?:{_CSV_FIELD_PATTERN}){{1,{field_count}}}", 0
    )
    quoted, unquoted = (
        regexp_extract_all(prefix, lit(_CSV_FIELD_PATTERN), group) for group in (1, 2)
    )
    unescaped = zip_with(
        quoted,
        unquoted,
        lambda escaped, plain: concat(replace(escaped, lit('""'), lit('"')), plain),
    )
    parsed = lines.withColumn(
        "fields",
        when(line.contains('"'), unescaped).otherwise(
            split(line, ",", field_count + 1)
        ),
    )
    fields = {
        name: nullif(get("fields", index), lit(""))
        for index, name in enumerate(CSV_FIELDS)
    }
    return parsed.withColumns(fields).drop("fields")


def _parse_csv_number(text: Column) -> Column:
    return when(text.rlike(_CSV_NUMBER_PATTERN), text).try_cast("double")


def _parse_csv_prices() -> dict[str, Column]:
    return {price: _parse_csv_number(col(price)) for price in PRICES}


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank CSV ``line`` into a bar, leaving ``timestamp`` as a string."""
    return with_csv_fields(lines.filter(is_non_blank(col("line")))).withColumns(
        _parse_csv_prices()
    )


def with_csv_bar(lines: DataFrame) -> DataFrame:
    """Add ``symbol``, ``event_timestamp`` and the four prices parsed from ``line``."""
    typed_columns = {
        "symbol": col("symbol"),
        "event_timestamp": parse_timestamp("timestamp"),
        **_parse_csv_prices(),
    }
    return with_columns_barrier(with_csv_fields(lines), **typed_columns).drop(
        "timestamp"
    )


def with_json_bar(lines: DataFrame) -> DataFrame:
    """Add ``symbol``, ``event_timestamp``, ``high``, ``low``, ``close`` and ``volume`` parsed from ``line``.

    The timestamp may be a string or epoch seconds. A line that is not a JSON object yields all nulls.
    """
    tokens = col("tokens")
    seconds = col("time_number")
    parsed = lines.withColumn(
        "tokens", json_tokens("line", ("symbol", "timestamp", *JSON_MEASURES))
    )
    parsed = parsed.withColumns(
        {
            "symbol": decode_string_token(tokens["symbol"]),
            "time_text": decode_string_token(tokens["timestamp"]),
            "time_number": extract_number_token(tokens["timestamp"]).cast("double"),
        }
    )
    timestamp_from_epoch = when(is_epoch_seconds(seconds), from_epoch_seconds(seconds))
    return with_columns_barrier(
        parsed,
        symbol=nullif("symbol", lit("")),
        event_timestamp=timestamp_from_epoch.otherwise(parse_timestamp("time_text")),
        **{
            measure: extract_number_token(tokens[measure]).cast("double")
            for measure in JSON_MEASURES
        },
    ).drop("tokens", "time_text", "time_number")


def parse_json_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank JSON ``line`` into a bar."""
    return with_json_bar(lines.filter(is_non_blank(col("line"))))


def csv_bars(archived_lines: DataFrame) -> DataFrame:
    """Parse bars from archived CSV lines, keeping the source file, line number and raw text."""
    return with_csv_bar(archived_lines.filter(is_csv_bar()))


def json_bars(archived_lines: DataFrame) -> DataFrame:
    """Parse bars from archived JSON lines, keeping the source file, line number and raw text."""
    return with_json_bar(archived_lines.filter(is_json_bar()))
