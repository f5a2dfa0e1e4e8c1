"""Builders for small test datasets. All data is synthetic, including the deliberately corrupted values."""

import json
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TIME = pa.timestamp("us", "UTC")
_TEXT = pa.string()
_WHOLE = pa.int64()
_REAL = pa.float64()
_FILE_LINE_COLUMNS = {
    "file_id": _WHOLE,
    "line_no": _WHOLE,
    "file_name": _TEXT,
    "landed_at": _TIME,
    "line": _TEXT,
}

TABLE_SCHEMAS = {
    "quote_responses": {
        "poll_id": _WHOLE,
        "symbol": _TEXT,
        "polled_at": _TIME,
        "payload": _TEXT,
    },
    "tick_messages": {
        "partition_no": _WHOLE,
        "log_offset": _WHOLE,
        "arrived_at": _TIME,
        "value": pa.binary(),
    },
    "csv_bar_lines": _FILE_LINE_COLUMNS,
    "json_bar_lines": _FILE_LINE_COLUMNS,
    "tick_history": {
        "tick_id": _WHOLE,
        "symbol": _TEXT,
        "price": _REAL,
        "event_timestamp": _TIME,
        "arrived_at": _TIME,
    },
    "bar_history": {
        "symbol": _TEXT,
        "event_timestamp": _TIME,
        **dict.fromkeys(("open", "high", "low", "close", "volume"), _REAL),
        "ingestion_timestamp": _TIME,
    },
}

EDGE_CASE_SYMBOLS = [
    "hot",
    " HOT",
    "HOT ",
    "0700",
    "A/B:C=D%20",
    'say "hi", \\',
    "株\U0001f600",
    "株￮",
    "",
    None,
]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, 0.0, -3.5]

_EPOCH = datetime(1970, 1, 1)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def to_epoch_seconds(timestamp: datetime) -> float:
    return timestamp.replace(tzinfo=timezone.utc).timestamp()


def encode_tick(symbol, price, timestamp) -> bytes:
    return json.dumps(
        {"symbol": symbol, "price": price, "timestamp": timestamp}
    ).encode()


def write_table(path: Path, table: str, rows: list[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(TABLE_SCHEMAS[table])
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_archive(archive_dir: Path, **tables: list[tuple]) -> str:
    """Write an archive with the given rows and return its path. Unspecified tables are written empty."""
    for table in TABLE_SCHEMAS:
        write_table(archive_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(archive_dir)


def _random_symbol(rng: random.Random) -> str | None:
    return (
        rng.choice(EDGE_CASE_SYMBOLS)
        if rng.random() < 0.25
        else rng.choice(["HOT", "HOT", "HOT", "CALM"])
    )


def _maybe_edge_case(
    rng: random.Random, default, edge_cases: list, probability: float = 0.05
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def generate_quotes(rng: random.Random) -> list[tuple]:
    invalid_payloads = [
        None,
        "",
        " ",
        "[]",
        "{}",
        '{"c":1',
        "{'c':1,'t':2}",
        '{"C":1,"T":2}',
        '{"q":{"c":1,"t":2}}',
    ]
    invalid_payloads.append('{"c":1,"t":2} trailing')
    rows, in_outage = [], False
    for poll_id in rng.sample(range(1000), 500):
        polled_at = at("2024-05-01 23:40") + timedelta(seconds=len(rows) // 3 * 15)
        in_outage = rng.random() < (0.9 if in_outage else 0.06)
        timestamp = _maybe_edge_case(
            rng,
            to_epoch_seconds(polled_at),
            [None, "1", 0, -5, 1e10, 1e13, to_epoch_seconds(polled_at) - 86400.5],
            0.15,
        )
        quote = {
            "c": _maybe_edge_case(
                rng, 100 + rng.randrange(4), [None, "9", 0, -1.5, True, [1]], 0.15
            ),
            "t": timestamp,
        }
        payload = (
            rng.choice(invalid_payloads)
            if in_outage
            else json.dumps(quote, indent=_maybe_edge_case(rng, None, [1]))
        )
        rows.append((poll_id, _random_symbol(rng), polled_at, payload))
    return rows


def generate_messages(rng: random.Random) -> list[tuple]:
    """Generate tick messages in arrival order, with coarse timestamps to produce many ties and boundary values."""
    invalid_payloads = [
        None,
        b"",
        b"ping",
        b"[1]",
        b"null",
        b'{"symbol":"A"}',
        b'{"symbol":"\xff","price":1,"timestamp":1}',
    ]
    invalid_payloads += [
        b"{'symbol':'A','price':1,'timestamp':1}",
        encode_tick("A", 1, 1) * 2,
    ]
    rows, arrived_at = [], at("2024-05-01 23:30")
    for offset in range(700):
        arrived_at += timedelta(
            seconds=_maybe_edge_case(rng, rng.choice([0, 0, 0, 15]), [120, 135], 0.03)
        )
        delay = _maybe_edge_case(
            rng,
            rng.choice([0, 0, 15]),
            [-0.001, 0.25, 0.000001, 300, 600, 600, 600.001, 9000],
            0.3,
        )
        timestamp = _maybe_edge_case(
            rng,
            round(to_epoch_seconds(arrived_at) - delay, 6),
            [None, "soon", 0, to_epoch_seconds(arrived_at) * 1000, 1e300],
        )
        price = _maybe_edge_case(
            rng, 100 + rng.randrange(4), [None, "100", 0, -2, 100.5, False], 0.12
        )
        value = _maybe_edge_case(
            rng,
            encode_tick(
                _maybe_edge_case(rng, _random_symbol(rng), [7, "two\nlines"]),
                price,
                timestamp,
            ),
            invalid_payloads,
        )
        rows.append((rng.randrange(3), offset, arrived_at, value))
    return rows


def _random_timestamp_string(rng: random.Random) -> str:
    timestamp = at("2024-03-27 12:00") + timedelta(hours=12 * rng.randrange(5))
    variants = [
        f"{timestamp}",
        f"{timestamp:%Y-%m-%dT%H:%M:%S}.000Z",
        f"{timestamp + timedelta(hours=5.5)}+05:30",
    ]
    edge_cases = [
        "",
        "n/a",
        "2024-02-30",
        "1711540800",
        "171154",
        "12:00:00",
        "2024-03-28",
        f"{timestamp}.5-13:00",
    ]
    return _maybe_edge_case(rng, rng.choice(variants), edge_cases, 0.2)


def _random_csv_line(rng: random.Random) -> str:
    symbol = _random_symbol(rng) or ""
    edge_cases = ["", "x", "4d", "NaN", "Inf", "-Inf", "0", "-1", "1.2e1", '"11"', "50"]
    prices = [
        _maybe_edge_case(rng, price, edge_cases)
        for price in ("10", "12.0", "9", rng.choice(["10", "11"]))
    ]
    quoted = '"' + symbol.replace('"', '""') + '"'
    fields = [
        quoted if '"' in symbol or rng.random() < 0.2 else symbol,
        _random_timestamp_string(rng),
        *prices,
        '"extra, field"',
    ]
    line = ",".join(fields[: _maybe_edge_case(rng, 6, [1, 3, 7])])
    return _maybe_edge_case(
        rng, line, ["", " \t", ",,,,,", "symbol,timestamp,open,high,low,close"]
    )


def _random_json_line(rng: random.Random) -> str:
    timestamp = _maybe_edge_case(
        rng,
        _random_timestamp_string(rng),
        [1711540800, 1711540800.5, 1711540800000, -1, 0, None],
        0.2,
    )
    bar = {
        "symbol": _random_symbol(rng),
        "timestamp": timestamp,
        "high": 12.0,
        "low": 9,
        "close": rng.choice([10, 11]),
    }
    bar |= {
        "volume": rng.randrange(2**40),
        **_maybe_edge_case(
            rng, {}, [{"ok": True}, {"tags": [1]}, {"of": {"close": 1}}]
        ),
    }
    bar = {
        key: _maybe_edge_case(rng, value, [None, "7", 7], 0.02)
        for key, value in bar.items()
        if rng.random() > 0.02
    }
    line = json.dumps(bar, ensure_ascii=rng.random() < 0.5)
    return _maybe_edge_case(
        rng, line, ["", "\t", "interrupted", f"[{line}]", line[:-9], line + line]
    )


def generate_file_lines(rng: random.Random, extension: str) -> list[tuple]:
    make_line = _random_csv_line if extension == "csv" else _random_json_line
    first_lines = [
        "symbol,timestamp,close,low,high,open",
        "",
        make_line(rng),
        '"unclosed',
    ]
    files = [
        [first_line, *(make_line(rng) for _ in range(70))] for first_line in first_lines
    ]
    files += [files[0], files[0], files[1][::-1], files[2], files[3][:1]]
    rows = []
    for file_id, lines in enumerate(files):
        file_name = f"_day {file_id % 3} [a].{extension}" + (
            ".tmp" if file_id == 7 else ""
        )
        landed_at = at("2024-04-13") + timedelta(days=(file_id * 3) % 5)
        rows += [
            (file_id, line_no, file_name, landed_at, line)
            for line_no, line in enumerate(lines, 2 if file_id == 5 else 1)
        ]
    return rows


def generate_ticks(rng: random.Random) -> list[tuple]:
    rows = []
    current_time = at("2024-03-27 23:00")
    base_price = 100.0
    while len(rows) < 1500:
        current_time += timedelta(
            seconds=_maybe_edge_case(
                rng, rng.choice([0, 10, 20]), [0.000001, 300, 4000], 0.03
            )
        )
        base_price = round(base_price * rng.uniform(0.997, 1.003), 1)
        symbol = _random_symbol(rng)
        price = _maybe_edge_case(
            rng, base_price, [*EDGE_CASE_NUMBERS, base_price * 100, base_price * 1.06]
        )
        event_time = _maybe_edge_case(
            rng,
            current_time,
            [
                None,
                _EPOCH,
                _EPOCH - timedelta(seconds=61),
                current_time - timedelta(minutes=5),
            ],
        )
        for copy_index in range(_maybe_edge_case(rng, 1, [2, 4, 5, 6, 90], 0.08)):
            rows.append(
                (
                    symbol,
                    price,
                    event_time,
                    current_time + timedelta(milliseconds=copy_index // 2),
                )
            )
    return [
        (tick_id, *row)
        for tick_id, row in zip(rng.sample(range(-500, 5000), len(rows)), rows)
    ]


def generate_bars(rng: random.Random) -> list[tuple]:
    """Generate OHLCV bars that track one of two market factors, with gaps, a late start and one constant-price symbol."""
    days = [at("2023-12-25") + timedelta(days=offset) for offset in range(95)]
    market_returns = [[rng.gauss(0, 0.02) for _ in days] for _ in range(2)]
    rows = []
    for symbol_index, symbol in enumerate(["HOT", "CALM", "FLAT", *EDGE_CASE_SYMBOLS]):
        price = 10.0 * (symbol_index + 1)
        for day, market_return in zip(
            days[50:] if symbol == "hot" else days, market_returns[symbol_index % 2]
        ):
            price *= 1 if symbol == "FLAT" else 1 + market_return + rng.gauss(0, 0.008)
            for hour in _maybe_edge_case(
                rng, [0, 12, 14.5, 23.99] if symbol == "HOT" else [12], [[]], 0.04
            ):
                event_time = _maybe_edge_case(
                    rng, day + timedelta(hours=hour), [None, _EPOCH], 0.002
                )
                volume = (
                    None
                    if symbol == "CALM"
                    else (
                        0.0
                        if symbol == "FLAT"
                        else _maybe_edge_case(rng, 100.0, [900.0])
                    )
                )
                ohlcv = [
                    price,
                    price * rng.uniform(1, 1.03),
                    price * rng.uniform(0.97, 1),
                    price,
                    volume,
                ]
                for _ in range(_maybe_edge_case(rng, 1, [2, 4], 0.2)):
                    version = [
                        _maybe_edge_case(rng, value, [*EDGE_CASE_NUMBERS, price], 0.03)
                        for value in ohlcv
                    ]
                    rows.append(
                        (
                            symbol,
                            event_time,
                            *version,
                            day + timedelta(days=rng.choice([1, 1, 2, 3])),
                        )
                    )
    return rows + rows[:20]


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every archive table, skewed towards one symbol and with many ties and assorted invalid values."""
    rng = random.Random(seed)
    return {
        "quote_responses": generate_quotes(rng),
        "tick_messages": generate_messages(rng),
        "csv_bar_lines": generate_file_lines(rng, "csv"),
        "json_bar_lines": generate_file_lines(rng, "json"),
        "tick_history": generate_ticks(rng),
        "bar_history": generate_bars(rng),
    }
