"""Tests for JSON ingestion with schema inference, using Python's JSON parser as the reference."""

import json
from collections import defaultdict
from decimal import Decimal
from statistics import fmean

from tests.comparing import assert_rows, run_sql
from tickloom.jobs.layers import run_inferred_ingest
from tickloom.operators.inference import summarise_fields
from tickloom.queries.layers import json_inferred_ingest

STORED_TYPES = {
    (int,): "integer",
    (float,): "number",
    (float, int): "number",
    (bool,): "boolean",
    (list,): "array",
}


def parsed(line: str) -> dict:
    try:
        value = json.loads(line, parse_constant=int)
    except ValueError:
        value = None
    return value if isinstance(value, dict) else {"_corrupt_record": line}


def summarise_objects(
    objects: list[tuple[str | None, dict]], prefix: str = ""
) -> list[tuple]:
    rows = []
    for key in {key for _, record in objects for key in record}:
        symbol_values = [
            (symbol, record[key])
            for symbol, record in objects
            if record.get(key) is not None
        ]
        value_types = tuple(
            sorted({type(value) for _, value in symbol_values}, key=str)
        )
        if value_types == (dict,):
            rows += summarise_objects(symbol_values, f"{prefix}{key}.")
            continue
        stored_type = STORED_TYPES.get(value_types, "text")
        values_by_symbol = defaultdict(list)
        for symbol, value in symbol_values:
            values_by_symbol[symbol].append(value)
        for symbol, values in values_by_symbol.items():
            mean = fmean(values) if stored_type in ("integer", "number") else None
            rows.append((symbol, prefix + key, stored_type, len(values), mean))
    return rows


def expected_summary(lines: list[str]) -> list[tuple]:
    def stringify_symbol(symbol) -> str | None:
        return (
            symbol if symbol is None or isinstance(symbol, str) else json.dumps(symbol)
        )

    return summarise_objects(
        [
            (stringify_symbol(record.get("symbol")), record)
            for record in map(parsed, lines)
        ]
    )


def test_stores_every_archived_field_with_inferred_type(spark, any_archive):
    query = "SELECT line FROM json_bar_lines WHERE file_name LIKE '%.json' AND trim(line, ' \t') <> ''"
    lines = [line for (line,) in run_sql(any_archive, query).fetchall()]
    assert_rows(json_inferred_ingest(spark, any_archive), expected_summary(lines))


def test_preserves_nested_mixed_type_and_case_conflicting_fields(spark, tmp_path):
    # The malformed lines are synthetic.
    lines = [
        '{"symbol":"A","Symbol":true,"a":{"b":{"c":1},"d":"x"},"big":12345678901234567890,"mixed":1.50,"tags":[1,"t"]}',
        '{"symbol":"","a":null,"big":1,"mixed":{"k":"v"},"":2e0,"unset":null}',
        '{"mixed":"text","a":{"b":{"c":3}}}',
        "{'symbol':'quoted'}",
        '{"symbol":"A"} trailing',
    ]
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "a.json").write_text("\n".join([*lines, " "]))
    run_inferred_ingest(spark, str(tmp_path / "raw"), str(tmp_path / "table"))

    table_df = spark.read.parquet(str(tmp_path / "table"))
    assert_rows(summarise_fields(table_df), expected_summary(lines))
    assert [
        tuple(row)
        for row in table_df.select(
            "`a.b.c`", "big", "mixed", "tags", "_corrupt_record"
        ).collect()
    ] == [
        (1, Decimal(12345678901234567890), "1.50", ["1", "t"], None),
        (None, Decimal(1), '{"k":"v"}', None, None),
        (3, None, "text", None, None),
        (None, None, None, None, lines[3]),
        (None, None, None, None, lines[4]),
    ]
