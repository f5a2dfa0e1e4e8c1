"""Data-quality checks on the archived raw lines of the CSV and JSON bar feeds."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    every,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tickloom.functions.checks import is_finite, has_valid_key
from tickloom.functions.json_tokens import (
    parse_json_members,
    normalise_json_shape,
    token_kind,
)
from tickloom.operators.raw_bars import (
    DELIVERY_ORDER,
    csv_bars,
    is_csv_bar,
    is_json_bar,
    json_bars,
    with_csv_bar,
    with_json_bar,
)
from tickloom.operators.revisions import BAR_KEY
from tickloom.operators.stamps import with_trade_date
from tickloom.plans.workspace import materialize
from tickloom.schemas import PRICES


def _rejection_reason() -> Column:
    """Return the first row-level validation failure for a CSV bar, or null if it is valid."""
    has_all_prices = reduce(
        and_, (col(price).isNotNull() & is_finite(price) for price in PRICES)
    )
    outside_range = (col("low") > least("open", "close")) | (
        col("high") < greatest("open", "close")
    )
    return (
        when(col("symbol").isNull(), "no_symbol")
        .when(col("event_timestamp").isNull(), "bad_time")
        .when(~has_all_prices, "missing_price")
        .when(least(*PRICES) <= 0, "not_positive")
        .when(outside_range, "bad_range")
    )


def accepted_bars(csv_lines: DataFrame) -> DataFrame:
    """Return valid, deduplicated CSV bars, each with the ``file_id`` and ``line_no`` of its first delivery."""
    return (
        csv_bars(csv_lines)
        .filter(_rejection_reason().isNull())
        .groupBy(*BAR_KEY, *PRICES)
        .agg(F.min(struct(*DELIVERY_ORDER)).alias("first"))
        .select("first.file_id", "first.line_no", *BAR_KEY, *PRICES)
    )


def rejected_bars(csv_lines: DataFrame, accepted_df: DataFrame) -> DataFrame:
    """Return the CSV bars not in ``accepted_df``, with their raw ``line`` and the rejection reason as ``status``.

    The anti join is keyed on file and line number, which avoids skew even if one bar is heavily duplicated.
    """
    rejected_lines = csv_lines.filter(is_csv_bar()).join(
        accepted_df, ["file_id", "line_no"], "left_anti"
    )
    status = coalesce(_rejection_reason(), lit("repeated"))
    return with_csv_bar(rejected_lines).select(
        "file_id", "line_no", "symbol", status.alias("status"), "line"
    )


def audit_files(csv_lines: DataFrame, json_lines: DataFrame) -> DataFrame:
    """Report each file's line, bar and incomplete bar counts, its time range, and the file it duplicates, if any.

    Files are compared by a 128-bit fingerprint of their numbered lines. Partial fingerprints can be merged in
    any order, so no task has to collect a whole file.
    """
    file_stats = materialize(
        _aggregate_file_stats("csv", with_csv_bar(csv_lines), is_csv_bar()).unionByName(
            _aggregate_file_stats("json", with_json_bar(json_lines), is_json_bar())
        )
    )
    content_keys = ["feed", "line_count", "fingerprint"]
    duplicate_groups = (
        file_stats.groupBy(*content_keys)
        .agg(F.min("file_id").alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return file_stats.join(duplicate_groups, content_keys, "left").select(
        "feed",
        "file_id",
        "line_count",
        "bar_count",
        "incomplete_count",
        "first_event",
        "last_event",
        when(col("original") < col("file_id"), col("original")).alias("copy_of"),
    )


def _aggregate_file_stats(
    feed: str, parsed_lines: DataFrame, is_bar: Column
) -> DataFrame:
    event_time = when(is_bar, col("event_timestamp"))
    fingerprint_parts = (
        bit_xor(xxhash64(lit(seed), "line_no", "line")) for seed in (1, 2)
    )
    return parsed_lines.groupBy(lit(feed).alias("feed"), "file_id").agg(
        count("*").alias("line_count"),
        count_if(is_bar).alias("bar_count"),
        count_if(is_bar & (~has_valid_key() | col("close").isNull())).alias(
            "incomplete_count"
        ),
        F.min(event_time).alias("first_event"),
        F.max(event_time).alias("last_event"),
        array(*fingerprint_parts).alias("fingerprint"),
    )


def reconcile_feeds(csv_lines: DataFrame, json_lines: DataFrame) -> DataFrame:
    """Count matching, mismatched and single-feed bars per symbol and day, using each feed's latest delivery.

    A single aggregation over the union of both feeds selects and pairs the latest deliveries, avoiding a join.
    """
    delivery = struct(*DELIVERY_ORDER, struct("high", "low", "close").alias("prices"))
    combined_bars = (
        csv_bars(csv_lines)
        .select(*BAR_KEY, delivery.alias("csv"))
        .unionByName(
            json_bars(json_lines).select(*BAR_KEY, delivery.alias("json")),
            allowMissingColumns=True,
        )
    )
    latest_bars = (
        combined_bars.filter(has_valid_key())
        .groupBy(*BAR_KEY)
        .agg(*(F.max(feed)["prices"].alias(feed) for feed in ("csv", "json")))
    )
    csv_prices = col("csv")
    json_prices = col("json")
    return (
        with_trade_date(latest_bars)
        .groupBy("symbol", "date")
        .agg(
            count_if(csv_prices == json_prices).alias("agreeing"),
            count_if(csv_prices != json_prices).alias("differing"),
            count_if(json_prices.isNull()).alias("csv_only"),
            count_if(csv_prices.isNull()).alias("json_only"),
            F.max(F.abs(csv_prices["close"] - json_prices["close"])).alias(
                "max_close_gap"
            ),
        )
    )


def profile_json_fields(json_lines: DataFrame) -> DataFrame:
    """Profile each top-level JSON field: its inferred type, counts by value type, and when it first appeared.

    Lines are grouped by shape first, so each distinct shape is parsed only once.
    """
    kind = col("kind")
    type_counts = (
        json_lines.filter(is_json_bar())
        .groupBy(normalise_json_shape(col("line")).alias("shape"))
        .agg(count("*").alias("lines"), F.min("landed_at").alias("landed_at"))
        .select(
            "lines",
            "landed_at",
            explode(parse_json_members(col("shape"))).alias("field", "token"),
        )
        .groupBy("field", token_kind(col("token")).alias("kind"))
        .agg(F.sum("lines").alias("lines"), F.min("landed_at").alias("landed_at"))
    )

    def count_lines_if(condition: Column) -> Column:
        return F.sum(when(condition, col("lines")).otherwise(0))

    is_numeric = kind.isin("integer", "number")
    inferred_type = (
        when(count(kind) == 1, F.max(kind))
        .when(every(is_numeric), "number")
        .otherwise("text")
    )
    return type_counts.groupBy("field").agg(
        inferred_type.alias("inferred_type"),
        F.sum("lines").alias("line_count"),
        count_lines_if(kind.isNull()).alias("null_count"),
        count_lines_if(is_numeric).alias("number_count"),
        count_lines_if(kind == "text").alias("text_count"),
        F.min("landed_at").alias("first_landed_at"),
    )
