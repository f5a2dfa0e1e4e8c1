"""Test that each CLI command dispatches to its job with the correct arguments."""

import shutil
from pathlib import Path

import pytest

from tickloom import cli
from tickloom.sources.archive import TABLE_SCHEMAS

# Table-name placeholders are input paths; {out} is the output path, which must contain data afterwards.
COMMANDS = [
    "restore {csv_bar_lines} {work}/raw --headed; bronze {work}/raw {out} --at 2024-06-01",
    "restore {csv_bar_lines} {work}/raw --headed; bronze-to-silver {work}/raw {work}/bronze {out}",
    "restore {csv_bar_lines} {work}/raw --headed; follow-bronze {work}/raw {out} --checkpoint {work}/c",
    "restore {json_bar_lines} {work}/raw; silver {work}/raw {out}",
    "restore {json_bar_lines} {work}/raw; follow-silver {work}/raw {out} --checkpoint {work}/c",
    "restore {json_bar_lines} {work}/raw; ingest-json {work}/raw {out}",
    "restore {json_bar_lines} {work}/raw; consolidate {work}/raw {work}/raw {out}",
    "restore {json_bar_lines} {work}/raw; day-change parquet:{tick_messages} {work}/raw {out} --checkpoint {work}/c",
    "archive-ticks {tick_history} {work}/ticks; expire {work}/ticks {out} --cutoff 2024-03-25",
    "compact {bar_history} {work}/bars {work}/keyless; analytics {work}/bars {out}",
    "create-current {bar_history} {out}; merge {csv_bar_lines} {out}",
    "validate {csv_bar_lines} {work}/accepted {out}",
    "backfill {tick_history} {out}",
    "republish {tick_history} text:{work}/topic; ticks-to-silver {tick_history} text:{work}/topic {out}",
    "publish-first {quote_responses} text:{work}/t; revised-average text:{work}/t {out} --checkpoint {work}/c",
    "publish {quote_responses} text:{out} --checkpoint {work}/c",
    "consume parquet:{tick_messages} {out} {work}/bad --checkpoint {work}/c --option maxFilesPerTrigger=1",
    "moving-average parquet:{tick_messages} {out} --checkpoint {work}/c --window 10min --read-skew 1min",
    *(
        job + " parquet:{tick_messages} {out} --checkpoint {work}/c"
        for job in (
            "deviation-alerts",
            "candles",
            "sessions",
            "deduplicate",
            "latest-prices",
            "topic-health",
        )
    ),
    "query top_movers {archive} --output {out}",
]


@pytest.fixture(scope="module")
def inputs(tiny_archive, tmp_path_factory) -> dict[str, Path]:
    """Copy each table into its own directory, as streaming file sources require."""
    table_dirs = {table: tmp_path_factory.mktemp(table) for table in TABLE_SCHEMAS}
    for table, table_dir in table_dirs.items():
        shutil.copy(f"{tiny_archive}/{table}.parquet", table_dir)
    return {**table_dirs, "archive": Path(tiny_archive)}


@pytest.mark.parametrize(
    "commands", COMMANDS, ids=lambda commands: commands.split("; ")[-1].split()[0]
)
def test_command_writes_output(spark, inputs, tmp_path, monkeypatch, commands):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    for command in commands.split("; "):
        cli.main(
            [
                arg.format(work=tmp_path, out=tmp_path / "out", **inputs)
                for arg in command.split()
            ]
        )
    assert any(file.stat().st_size for file in (tmp_path / "out").rglob("part-*"))


def test_parses_kafka_address_into_connector_options():
    assert cli.parse_topic(
        "kafka:a:9092,b:9092/ticks", ["kafka.client.id=x=y"], "subscribe"
    ) == (
        "kafka",
        {
            "kafka.bootstrap.servers": "a:9092,b:9092",
            "subscribe": "ticks",
            "kafka.client.id": "x=y",
        },
    )


@pytest.mark.parametrize("address", ["/just/a/path", "kafka:no-topic", "text:"])
def test_rejects_malformed_topic_address(address):
    with pytest.raises(SystemExit):
        cli.parse_topic(address, [], "topic")
