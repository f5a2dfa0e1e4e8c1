"""Command-line interface: ``python -m tickloom <command> ...``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas
from tickloom.jobs import layers, maintenance, reporting, retention, ticks
from tickloom.operators.day_change import close_versions
from tickloom.queries.catalog import QUERIES, get_description
from tickloom.session import build_session
from tickloom.sources import raw_files
from tickloom.sources.file_streams import create_file_stream_reader
from tickloom.sources.folders import (
    batched_listing,
    validate_disjoint_paths,
    temporary_workspaces,
)
from tickloom.sources.lake import read_stored_bars
from tickloom.sources.topic import read_messages
from tickloom.streaming import alerts, enrichment, tables, transport, windows

_TOPIC_FORMS = "kafka:<brokers>/<topic>, text:<folder> or (to read) parquet:<folder>"

# Help text for each positional argument.
_PATHS = {
    "raw": "folder into which bar files are delivered",
    "csv_raw": "folder into which CSV bar files are delivered",
    "json_raw": "folder into which JSON bar files are delivered",
    "bronze": "bronze table",
    "silver": "silver table",
    "bars": "Parquet table of stored bars",
    "lines": "Parquet table of archived file lines",
    "ticks": "Parquet table of archived ticks",
    "tick_archive": "tick archive that archive-ticks fills",
    "summaries": "table of minute summaries",
    "quotes": "folder of Parquet files with polled quotes",
    "topic": _TOPIC_FORMS,
    "table": "table of current bars",
    "target": "folder for the result",
    "set_aside": "folder for the rows that cannot be used",
}

_MODE = {
    "choices": ["errorifexists", "overwrite"],
    "default": "errorifexists",
    "help": "if a target exists",
}

# Help text for streaming duration options. Each command exposes only those that its job accepts.
_DURATIONS = {
    "window": "length of an average",
    "slide": "time between the starts of two windows",
    "length": "length of a bar",
    "span": "length of a counting period",
    "max_gap": "longest pause within a session",
    "lateness": "how long after its own time a tick may arrive",
    "read_skew": "how far one topic partition may be read ahead of another",
}

_parser = argparse.ArgumentParser(
    prog="tickloom", description="Market-data jobs on Spark."
)
_parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
_commands = _parser.add_subparsers(required=True, metavar="command")


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser.parse_args(argv)
    spark = build_session(args.master)
    with batched_listing(spark):
        result = args.run(spark, args)
        if isinstance(result, StreamingQuery):
            result.awaitTermination()


def _add_command(
    name: str, run: Callable, summary: str, paths: Sequence[str], stream: bool
):
    command = _commands.add_parser(name, help=summary, description=summary)
    command.set_defaults(run=run)
    for path in paths:
        command.add_argument(path, help=_PATHS[path])
    if "topic" in paths:
        command.add_argument(
            "--option",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="topic option",
        )
    if stream:
        command.add_argument(
            "--checkpoint", required=True, help="folder from which the stream resumes"
        )
        command.add_argument(
            "--every",
            help='keep running with this batch interval, such as "10 seconds"',
        )
    return command


def _command(*paths: str, stream: bool = False, **flags: dict):
    """Register a function as a subcommand, with its docstring as help text and ``flags`` as extra options."""

    def register(run: Callable) -> Callable:
        command = _add_command(
            run.__name__.replace("_", "-"), run, inspect.getdoc(run), paths, stream
        )
        for flag, settings in flags.items():
            command.add_argument(f"--{flag.replace('_', '-')}", **settings)
        return run

    return register


def parse_topic(
    address: str, extra_options: Sequence[str], topic_option: str
) -> tuple[str, dict[str, str]]:
    """Parse a topic address into a format and options. Kafka uses different topic options for reads and writes."""
    format, _, location = address.partition(":")
    brokers, _, topic = location.rpartition("/")
    if (
        format not in ("kafka", "text", "parquet")
        or not location
        or (format == "kafka" and not brokers)
    ):
        _parser.error(f"a topic is {_TOPIC_FORMS}")
    options = (
        {"kafka.bootstrap.servers": brokers, topic_option: topic}
        if format == "kafka"
        else {"path": location}
    )
    return format, options | dict(
        option.partition("=")[::2] for option in extra_options
    )


def _parse_sink(args) -> tuple[str, dict[str, str]]:
    return parse_topic(args.topic, args.option, "topic")


def _read_topic(spark: SparkSession, args, streaming: bool = True) -> DataFrame:
    return read_messages(
        spark, *parse_topic(args.topic, args.option, "subscribe"), streaming=streaming
    )


@_command(
    "raw",
    "bronze",
    at={
        "type": datetime.fromisoformat,
        "help": "ingestion time instead of the present",
    },
)
def bronze(spark, args):
    """append the raw CSV files to the bronze table"""
    layers.run_bronze(spark, args.raw, args.bronze, args.at)


@_command("raw", "silver")
def silver(spark, args):
    """rebuild the silver table from the raw JSON files"""
    layers.run_silver(spark, args.raw, args.silver)


@_command("raw", "bronze", "silver")
def bronze_to_silver(spark, args):
    """append the raw CSV files to bronze, then rebuild silver from bronze"""
    layers.run_bronze_to_silver(spark, args.raw, args.bronze, args.silver)


@_command("raw", "target", mode=_MODE)
def ingest_json(spark, args):
    """store the raw JSON files with every field that they have, under inferred types"""
    layers.run_inferred_ingest(spark, args.raw, args.target, args.mode)


@_command("csv_raw", "json_raw", "target")
def consolidate(spark, args):
    """rebuild the table of complete bars from both feeds"""
    layers.run_consolidation(spark, args.csv_raw, args.json_raw, args.target)


@_command("bars", "target", mode=_MODE)
def analytics(spark, args):
    """write every symbol's scorecard"""
    reporting.run_analytics(spark, args.bars, args.target, args.mode)


@_command("bars", "target", "set_aside", mode=_MODE)
def compact(spark, args):
    """copy the current version of each stored bar"""
    maintenance.run_compaction(spark, args.bars, args.target, args.set_aside, args.mode)


@_command("lines", "target", "set_aside", mode=_MODE)
def validate(spark, args):
    """accept sound CSV bars and quarantine the others"""
    validate_disjoint_paths(spark, args.lines, args.target, args.set_aside)
    maintenance.run_csv_validation(
        spark.read.parquet(args.lines), args.target, args.set_aside, args.mode
    )


@_command("bars", "table")
def create_current(spark, args):
    """start the table that corrections are merged into"""
    maintenance.create_current_bars(read_stored_bars(spark, args.bars), args.table)


@_command("lines", "table")
def merge(spark, args):
    """merge delivered CSV bars into the table of current bars"""
    maintenance.run_corrections_merge(spark.read.parquet(args.lines), args.table)


@_command(
    "lines",
    "raw",
    headed={"action": "store_true", "help": "line 1 is a header, as in the CSV feed"},
)
def restore(spark, args):
    """put archived deliveries back into a raw folder"""
    raw_files.restore_raw_files(spark.read.parquet(args.lines), args.raw, args.headed)


@_command("ticks", "target")
def backfill(spark, args):
    """recompute the sliding averages of the tick archive as CSV"""
    validate_disjoint_paths(spark, args.ticks, args.target)
    ticks.run_average_backfill(spark.read.parquet(args.ticks), args.target)


@_command("ticks", "tick_archive")
def archive_ticks(spark, args):
    """append ticks to an archive from which they can expire"""
    validate_disjoint_paths(spark, args.ticks, args.tick_archive)
    retention.archive_ticks(spark.read.parquet(args.ticks), args.tick_archive)


@_command(
    "tick_archive",
    "summaries",
    cutoff={
        "type": datetime.fromisoformat,
        "required": True,
        "help": "ticks that arrived earlier expire (UTC)",
    },
)
def expire(spark, args):
    """fold old ticks into minute summaries and delete them from the archive"""
    retention.run_retention(spark, args.tick_archive, args.summaries, args.cutoff)


@_command("ticks", "topic")
def republish(spark, args):
    """refill a topic from the tick archive"""
    ticks.run_republish(spark.read.parquet(args.ticks), *_parse_sink(args))


@_command("ticks", "topic", "target")
def ticks_to_silver(spark, args):
    """build daily rows from the tick archive and the topic"""
    validate_disjoint_paths(spark, args.ticks, args.target)
    ticks.run_ticks_to_silver(
        spark.read.parquet(args.ticks),
        _read_topic(spark, args, streaming=False),
        args.target,
    )


@_command(
    "quotes", "topic", limit={"type": int, "default": 5, "help": "ticks per symbol"}
)
def publish_first(spark, args):
    """publish only the first ticks of each symbol"""
    ticks.run_bounded_publisher(
        spark.read.parquet(args.quotes), args.limit, *_parse_sink(args)
    )


@_command("quotes", "topic", stream=True)
def publish(spark, args):
    """stream: publish polled quotes as tick messages"""
    quotes = create_file_stream_reader(spark, "parquet", schemas.QUOTES_SCHEMA).load(
        args.quotes
    )
    return transport.run_tick_publisher(
        quotes, *_parse_sink(args), args.checkpoint, args.every
    )


@_command("topic", "target", "set_aside", stream=True)
def consume(spark, args):
    """stream: store decoded ticks, and malformed messages apart"""
    return transport.run_tick_consumer(
        _read_topic(spark, args),
        args.target,
        args.set_aside,
        args.checkpoint,
        args.every,
    )


@_command("raw", "bronze", stream=True)
def follow_bronze(spark, args):
    """stream: load each new CSV file into bronze exactly once"""
    raw_bars = raw_files.stream_bars_csv(spark, args.raw)
    return tables.run_incremental_bronze(
        raw_bars, args.bronze, args.checkpoint, args.every
    )


@_command("raw", "silver", stream=True)
def follow_silver(spark, args):
    """stream: keep silver current as JSON files land"""
    bars = raw_files.stream_typed_json_bars(spark, args.raw)
    return tables.run_silver_upsert(bars, args.silver, args.checkpoint, args.every)


@_command("topic", "json_raw", "target", stream=True)
def day_change(spark, args):
    """stream: give each tick its change against the previous daily close"""

    def read_close_versions() -> DataFrame:
        bars = raw_files.read_typed_json_bars(spark, args.json_raw, with_order=True)
        return close_versions(bars.withColumn("landed_at", col("delivered.landed_at")))

    return enrichment.run_day_changes(
        _read_topic(spark, args),
        read_close_versions,
        args.target,
        args.checkpoint,
        args.every,
    )


_ALERT_DURATIONS = {
    key: {
        "default": getattr(alerts.AlertRule, key),
        "help": f"{_DURATIONS[key]} (%(default)s)",
    }
    for key in ("window", "slide", "lateness", "read_skew")
}


@_command(
    "topic",
    "target",
    stream=True,
    threshold={
        "type": float,
        "default": alerts.AlertRule.threshold,
        "help": "share by which a tick must stray",
    },
    final={
        "action": "store_true",
        "help": "no more ticks will come: settle the last minutes, and never resume",
    },
    **_ALERT_DURATIONS,
)
def deviation_alerts(spark, args):
    """stream: alert on ticks that stray from their recent average"""
    rule = alerts.AlertRule(
        args.threshold, **{key: getattr(args, key) for key in _ALERT_DURATIONS}
    )
    query = alerts.run_deviation_alerts(
        _read_topic(spark, args), args.target, args.checkpoint, args.every, rule
    )
    query.awaitTermination()
    if args.final:
        alerts.flush_pending_alerts(spark, args.target, args.checkpoint, rule)


def _add_topic_job(name: str, job: Callable, summary: str) -> None:
    durations = {
        key: param.default
        for key, param in inspect.signature(job).parameters.items()
        if key in _DURATIONS
    }

    def run(spark, args):
        duration_kwargs = {key: getattr(args, key) for key in durations}
        return job(
            _read_topic(spark, args),
            args.target,
            args.checkpoint,
            args.every,
            **duration_kwargs,
        )

    command = _add_command(
        name, run, f"stream: {summary}", ("topic", "target"), stream=True
    )
    for key, default in durations.items():
        command.add_argument(
            f"--{key.replace('_', '-')}",
            default=default,
            help=f"{_DURATIONS[key]} ({default})",
        )


_add_topic_job(
    "moving-average",
    windows.run_moving_average,
    "append finished sliding averages to CSV",
)
_add_topic_job(
    "revised-average",
    tables.run_revised_moving_average,
    "keep sliding averages that late ticks revise",
)
_add_topic_job("candles", windows.run_candles, "append one-minute bars")
_add_topic_job(
    "sessions", windows.run_feed_sessions, "append stretches of uninterrupted ticks"
)
_add_topic_job(
    "deduplicate", windows.run_tick_deduplication, "append each distinct tick once"
)
_add_topic_job(
    "latest-prices", tables.run_latest_prices, "keep each symbol's current price"
)
_add_topic_job(
    "topic-health",
    tables.run_topic_health,
    "keep counts of malformed, late and timely messages",
)


def _run_query(spark, args):
    with temporary_workspaces(spark):
        result = QUERIES[args.name](spark, args.archive)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(truncate=False)


def _add_queries() -> None:
    subparsers = _add_command(
        "query", _run_query, "run a named query on an archive", (), stream=False
    ).add_subparsers(dest="name", required=True, metavar="name")
    for name in QUERIES:
        query_parser = subparsers.add_parser(
            name, help=get_description(name), description=get_description(name)
        )
        query_parser.add_argument(
            "archive", help="folder that holds the archived tables"
        )
        query_parser.add_argument(
            "--output",
            help="new folder for the whole result as Parquet; else the top is shown",
        )


_add_queries()
