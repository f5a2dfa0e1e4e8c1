from datetime import date, datetime, timezone

import pytest

from tests.building import at
from tickloom.operators.stamps import (
    with_event_time,
    with_ingestion_time,
    with_trade_date,
)

TIMESTAMP_STRING_CASES = {
    "2024-01-01": at("2024-01-01"),
    "2024-01-01 10:00:00": at("2024-01-01 10:00"),
    "2024-01-01T10:00:00.25Z": at("2024-01-01 10:00:00.25"),
    "2024-01-01T23:30:00-05:00": at("2024-01-02 04:30"),
    "2024-03-10 02:30:00": at("2024-03-10 02:30"),
    "2024-01-01 09:30": at("2024-01-01 09:30"),
    "2024-4-1 9:5:7": at("2024-04-01 09:05:07"),
    " 2024-4-1\t": at("2024-04-01"),
    " 2024-04-01T09:05:07.5 ": at("2024-04-01 09:05:07.5"),
    "2024-04-01 09:05+0530": at("2024-04-01 03:35"),
    "2024-04-01 09:05 UTC": at("2024-04-01 09:05"),
    "2024-04-01 05:05:07 America/New_York": at("2024-04-01 09:05:07"),
    "2023-11-05 01:30:00 America/New_York": at("2023-11-05 05:30"),
    **dict.fromkeys(
        [
            "2024-04-01 09:05 Nowhere/Land",
            "2024-04-01 09:05:07 PM",
            "2024-04-01 09",
            "2024-04-01 9:60",
        ]
    ),
    **dict.fromkeys(["2024-02-30", "0000-01-01", "2024-01-01 24:00:00"]),
    **dict.fromkeys(["01/02/2024", "1600000000", "2024", "10:00:00", "", None]),
}

EPOCH_SECONDS_CASES = {
    1600000000.25: at("2020-09-13 12:26:40.25"),
    1714571831.184: at("2024-05-01 13:57:11.184"),
    -0.5: at("1969-12-31 23:59:59.5"),
    **dict.fromkeys([1e300, float("inf"), None]),
}


@pytest.mark.parametrize(
    "data_type, cases",
    [("string", TIMESTAMP_STRING_CASES), ("double", EPOCH_SECONDS_CASES)],
)
def test_event_time_is_parsed_or_null_if_invalid(spark, data_type, cases):
    df = spark.createDataFrame([(value,) for value in cases], f"timestamp {data_type}")
    assert dict(with_event_time(df).collect()) == cases


def test_trade_date_is_the_utc_date(spark):
    cases = {
        at("2024-01-01 23:59:59.999999"): date(2024, 1, 1),
        at("1969-12-31 23:59:59"): date(1969, 12, 31),
    }
    df = spark.createDataFrame(
        [(timestamp,) for timestamp in cases], "event_timestamp timestamp"
    )
    assert dict(with_trade_date(df).collect()) == cases


def test_all_rows_share_current_timestamp_as_ingestion_time(spark):
    start_time = datetime.now(timezone.utc).replace(tzinfo=None)
    (ingestion_time,) = {
        row.ingestion_timestamp
        for row in with_ingestion_time(spark.range(1000)).collect()
    }
    assert (
        start_time <= ingestion_time <= datetime.now(timezone.utc).replace(tzinfo=None)
    )
