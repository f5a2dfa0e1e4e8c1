"""Tests for quote publishing, message encoding and sliding-window averages, using hand-computed expected results."""

import json
import math

import pytest

from tests.building import EDGE_CASE_SYMBOLS, at, encode_tick
from tests.comparing import assert_rows
from tickloom import schemas
from tickloom.jobs.ticks import run_average_backfill, run_bounded_publisher
from tickloom.operators import ticks
from tickloom.operators.averages import moving_average, time_weighted_price
from tickloom.operators.quotes import quotes_to_ticks
from tickloom.sources.lake import read_averages_csv
from tickloom.sources.topic import from_kafka_records, read_messages, write_messages
from tickloom.streaming.transport import run_tick_publisher

ARCHIVED_SCHEMA = "symbol string, price double, event_timestamp timestamp"


def read_published_messages(topic_dir) -> list[dict]:
    return [
        json.loads(line)
        for file in topic_dir.glob("part-*")
        for line in file.read_bytes().splitlines()
    ]


def test_publisher_converts_quotes_to_ticks_and_skips_invalid_payloads(spark, tmp_path):
    payloads = ['{"c": 87.25, "d": 1, "t": 1714400000}', '{"c": 1.0}', "junk", None]
    quotes_df = spark.createDataFrame(
        [("ACME", payload) for payload in payloads], "symbol string, payload string"
    )
    run_tick_publisher(quotes_df, "text", {"path": str(tmp_path)})
    assert read_published_messages(tmp_path) == [
        {"symbol": "ACME", "price": 87.25, "timestamp": 1714400000}
    ]


def test_publisher_preserves_raw_values(spark):
    quotes_df = spark.createDataFrame(
        [(None, '{"c": "9.5",\n "t": null}')], "symbol string, payload string"
    )
    tick = quotes_to_ticks(quotes_df).first()
    assert json.loads(tick.value) == {"symbol": None, "price": "9.5", "timestamp": None}
    assert (tick.price, tick.timestamp) == (None, None)


def test_bounded_publisher_returns_exactly_the_published_ticks(spark, tmp_path):
    payloads = ["timeout", *(json.dumps({"c": price, "t": 5}) for price in (1, 2, 3))]
    polls = [
        (poll_id, "ACME", at("2024-05-01"), payload)
        for poll_id, payload in enumerate(payloads)
    ]
    published_df = run_bounded_publisher(
        spark.createDataFrame(polls, schemas.QUOTES_SCHEMA),
        2,
        "text",
        {"path": str(tmp_path)},
    )
    assert_rows(published_df.select("poll_id", "tick_no"), [(1, 1), (2, 2)])
    assert sorted(
        message["price"] for message in read_published_messages(tmp_path)
    ) == [1, 2]


def test_every_message_is_either_decoded_or_reported_as_malformed(spark):
    # Synthetic malformed payloads, mapped to their expected rejection reasons.
    malformed_cases = {
        None: "null_value",
        b"\xffA": "bad_utf8",
        b"[1]": "not_object",
        b'{"symbol":"A"}': "missing_key",
    }
    valid_payloads = [encode_tick("A", 1, 1600000000.25), encode_tick(5, "1.5", None)]
    messages_df = spark.createDataFrame(
        [(value,) for value in (*malformed_cases, *valid_payloads)], "value binary"
    )
    assert dict(ticks.malformed_messages(messages_df).collect()) == malformed_cases
    assert_rows(
        ticks.decode_ticks(messages_df), [("A", 1.0, 1600000000.25), (None, None, None)]
    )


def test_ticks_round_trip_through_topic(spark, tmp_path):
    symbols = [*EDGE_CASE_SYMBOLS, "a\r\nb\x00", "x,y}"]
    prices = [
        0.1 + 0.2,
        5e-324,
        1.7e308,
        -2.0,
        2.0**63,
        0.0,
        None,
        math.nan,
        -math.inf,
        1e22,
        150.0,
        1e-7,
    ]
    timestamps = [
        at("9999-12-30 23:59:59.999999"),
        at("1969-12-31 23:59:59.000001"),
        at("2024-01-01"),
        None,
    ] * 3
    rows = list(zip(symbols, prices, timestamps, strict=True))
    topic_options = {"path": str(tmp_path)}
    write_messages(
        ticks.encode_archived_ticks(spark.createDataFrame(rows, ARCHIVED_SCHEMA)),
        "text",
        topic_options,
    )
    decoded_df = ticks.decode_archived_ticks(
        read_messages(spark, "text", topic_options, streaming=False)
    )
    expected_rows = [
        (s, price if price is not None and math.isfinite(price) else None, t)
        for s, price, t in rows
    ]
    assert set(map(tuple, decoded_df.collect())) == set(expected_rows)
    assert all(
        list(message) == ["symbol", "price", "timestamp"]
        for message in read_published_messages(tmp_path)
    )


def test_kafka_records_are_converted_to_message_schema(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records_df = spark.createDataFrame(
        [(None, b"x", "ticks", 1, 7, at("2024-05-01"))], kafka_schema
    )
    assert (
        from_kafka_records(records_df).dtypes
        == spark.createDataFrame([], schemas.MESSAGES_SCHEMA).dtypes
    )
    assert_rows(from_kafka_records(records_df), [(1, 7, at("2024-05-01"), b"x")])


def test_rejects_unsupported_topic_format(spark):
    with pytest.raises(ValueError, match="format"):
        read_messages(spark, "orc", {})


def test_sliding_windows_include_start_and_exclude_end(spark):
    averages_df = moving_average(
        spark.createDataFrame([("A", 2.0, at("2024-05-01 10:05"))], ARCHIVED_SCHEMA)
    )
    assert sorted(row.window_start.minute for row in averages_df.collect()) == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_window_duration_need_not_be_multiple_of_slide(spark):
    rows = [
        ("A", float(minute), at(f"2024-05-01 10:0{minute}:30")) for minute in range(4)
    ]
    averages_df = moving_average(
        spark.createDataFrame(rows, ARCHIVED_SCHEMA),
        window="3 minutes",
        slide="2 minutes",
    )
    assert {
        row.window_start.minute: row.avg_price for row in averages_df.collect()
    } == {58: 0.0, 0: 1.0, 2: 2.5}


def test_backfill_overwrites_csv_and_preserves_symbols(spark, tmp_path):
    symbols = [
        *filter(None, EDGE_CASE_SYMBOLS),
        "a\r\nb",
        "c\rd",
        "#note",
        " ",
        "symbol",
        '""',
        "\tx",
    ]
    target = str(tmp_path / "averages")
    for batch in (["STALE"], symbols):
        run_average_backfill(
            spark.createDataFrame(
                [(s, None, at("2024-05-01")) for s in batch], ARCHIVED_SCHEMA
            ),
            target,
        )
    output_df = read_averages_csv(spark, target).select("symbol", "avg_price")
    assert_rows(output_df, [(symbol, None) for symbol in symbols] * 5)


def test_twap_splits_hold_duration_across_hour_boundaries(spark):
    rows = [
        (1, "A", 10.0, at("2024-05-01 10:30")),
        (2, "A", 20.0, at("2024-05-01 12:15")),
    ]
    twap_df = time_weighted_price(
        spark.createDataFrame(rows, f"tick_id bigint, {ARCHIVED_SCHEMA}"),
        max_hold="2 hours",
    )
    assert_rows(
        [
            (row.hour_start.hour, row.held_seconds, row.twap)
            for row in twap_df.collect()
        ],
        [
            (10, 1800.0, 10.0),
            (11, 3600.0, 10.0),
            (12, 3600.0, 17.5),
            (13, 3600.0, 20.0),
            (14, 900.0, 20.0),
        ],
    )


def test_nested_values_are_published_unchanged(spark):
    nested = {"bid": [1, 2.5, "3|"], "note": '|a": 4', "size": -7e-3}
    quotes_df = spark.createDataFrame(
        [("A", json.dumps({"c": nested, "t": True}))], "symbol string, payload string"
    )
    assert json.loads(quotes_to_ticks(quotes_df).first().value) == {
        "symbol": "A",
        "price": nested,
        "timestamp": True,
    }
