"""Tests that streaming output is unaffected by micro-batch boundaries, restarts and replayed batches."""

import os
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    at,
    generate_tables,
    to_epoch_seconds,
    encode_tick,
    write_archive,
    write_table,
)
from tests.comparing import assert_matches_sql, assert_rows
from tickloom import cli, schemas
from tickloom.plans.workspace import session_settings
from tickloom.queries.catalog import QUERIES, get_sql
from tickloom.sources import raw_files
from tickloom.sources.archive import load, stream
from tickloom.sources.lake import read_averages_csv, read_bronze, read_table
from tickloom.sources.replay import replay_topic
from tickloom.sources.topic import read_messages
from tickloom.streaming import alerts, tables, windows
from tickloom.streaming.transport import run_tick_consumer, run_tick_publisher
from tickloom.streaming.watermarks import TicksDroppedError

ROWS = generate_tables(seed=1)

TOPIC_JOBS = {
    "moving_average_stream": (windows.run_moving_average, None),
    "tick_dedup_stream": (
        windows.run_tick_deduplication,
        windows.DISTINCT_TICKS_SCHEMA,
    ),
    "minute_candles_stream": (windows.run_candles, windows.CANDLES_SCHEMA),
    "feed_sessions_stream": (windows.run_feed_sessions, windows.SESSIONS_SCHEMA),
    "average_deviation_alerts_stream": (
        alerts.run_deviation_alerts,
        alerts.ALERTS_SCHEMA,
    ),
    "latest_price_stream": (tables.run_latest_prices, tables.LATEST_PRICES_SCHEMA),
    "topic_health_stream": (tables.run_topic_health, tables.TOPIC_HEALTH_SCHEMA),
}


def delete_last_commit(checkpoint: Path) -> None:
    """Simulate a crash between writing and committing the last batch, so that it is replayed on restart."""
    last_commit = max(
        checkpoint.glob("commits/[0-9]*"), key=lambda file: int(file.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def run_incrementally(
    table: str, source_dir: Path, run_job, *checkpoints: Path
) -> None:
    """Write the table's rows in three parts and run the job after each. The second run replays a batch."""
    rows = ROWS[table]
    for part in range(3):
        write_table(
            source_dir / f"{part}.parquet",
            table,
            rows[len(rows) * part // 3 : len(rows) * (part + 1) // 3],
        )
        run_job(part)
        if part == 0:
            for checkpoint in checkpoints:
                delete_last_commit(checkpoint)


@pytest.mark.parametrize("name", TOPIC_JOBS)
def test_topic_jobs_recover_from_restarts(spark, awkward_archive, tmp_path, name):
    job, schema = TOPIC_JOBS[name]
    topic = tmp_path / "topic"
    target = str(tmp_path / "target")
    checkpoint = tmp_path / "checkpoint"

    def run_job(part: int) -> None:
        # On the first run, disable the no-data batch that follows a watermark update so the replayed batch has data.
        with session_settings(
            spark, {"spark.sql.streaming.noDataMicroBatches.enabled": str(part > 0)}
        ):
            job(
                read_messages(spark, "parquet", {"path": str(topic)}),
                target,
                str(checkpoint),
            ).awaitTermination()

    run_incrementally("tick_messages", topic, run_job, checkpoint)
    if job is alerts.run_deviation_alerts:
        alerts.flush_pending_alerts(spark, target, str(checkpoint))
    output_df = (
        read_table(spark, target, schema)
        if schema
        else read_averages_csv(spark, target)
    )
    assert not output_df.isEmpty()
    assert_matches_sql(output_df, awkward_archive, get_sql(name))


@pytest.mark.parametrize(
    "name", ["minute_candles_stream", "average_deviation_alerts_stream"]
)
def test_read_skew_tolerates_lagging_partition(spark, tmp_path, name):
    job, schema = TOPIC_JOBS[name]
    topic = tmp_path / "topic"
    target = str(tmp_path / "target")
    checkpoint = str(tmp_path / "checkpoint")
    ticks_in_read_order = [
        (0, "10:01", 100),
        (0, "10:30", 100),
        (0, "10:30", 100),
        (1, "10:00", 50),
        (0, "12:00", 100),
    ]
    for offset, (partition, time_of_day, price) in enumerate(ticks_in_read_order):
        timestamp = at(f"2024-05-01 {time_of_day}")
        file = topic / f"{offset}.parquet"
        write_table(
            file,
            "tick_messages",
            [
                (
                    partition,
                    offset,
                    timestamp,
                    encode_tick("A", price, to_epoch_seconds(timestamp)),
                )
            ],
        )
        os.utime(file, (0, 1000 + offset))

    messages_df = read_messages(
        spark, "parquet", {"path": str(topic), "maxFilesPerTrigger": "1"}
    )
    if job is alerts.run_deviation_alerts:
        job(
            messages_df, target, checkpoint, rule=alerts.AlertRule(read_skew="1 hour")
        ).awaitTermination()
        assert_rows(
            read_table(spark, target, schema).select("log_offset", "avg_price"),
            [(0, 50.0)],
        )
    else:
        job(messages_df, target, checkpoint, read_skew="1 hour").awaitTermination()
        assert_rows(
            read_table(spark, target, schema).select("close"),
            [(50.0,), (100.0,), (100.0,)],
        )


def test_consumer_writes_each_message_exactly_once_to_ticks_or_malformed_table(
    spark, awkward_archive, tmp_path
):
    topic = tmp_path / "topic"
    checkpoint = tmp_path / "checkpoint"
    ticks_path = str(tmp_path / "ticks")
    malformed_path = str(tmp_path / "malformed")

    def run_job(_) -> None:
        messages_df = read_messages(spark, "parquet", {"path": str(topic)})
        run_tick_consumer(
            messages_df, ticks_path, malformed_path, str(checkpoint)
        ).awaitTermination()

    run_incrementally("tick_messages", topic, run_job, checkpoint)
    for path, schema, query_name in (
        (ticks_path, schemas.DECODED_TICKS_SCHEMA, "tick_consume_stream"),
        (malformed_path, schemas.MALFORMED_MESSAGES_SCHEMA, "malformed_messages"),
    ):
        assert_matches_sql(
            read_table(spark, path, schema), awkward_archive, get_sql(query_name)
        )


def test_stream_with_new_checkpoint_does_not_overwrite_earlier_batches(spark, tmp_path):
    ticks_path = str(tmp_path / "ticks")
    malformed_path = str(tmp_path / "malformed")
    for name in ("OLD", "NEW"):
        write_table(
            tmp_path / name / "a.parquet",
            "tick_messages",
            [(0, 0, at("2024-05-01"), encode_tick(name, 1, 1))],
        )
        messages_df = read_messages(spark, "parquet", {"path": str(tmp_path / name)})
        run_tick_consumer(
            messages_df,
            ticks_path,
            malformed_path,
            str(tmp_path / f"{name}-checkpoint"),
        ).awaitTermination()
    assert_rows(read_table(spark, ticks_path, "symbol string"), [("OLD",), ("NEW",)])


def test_publisher_and_consumer_resume_and_late_ticks_update_averages(
    spark, awkward_archive, tmp_path
):
    landing_dir = tmp_path / "quotes"
    topic_options = {"path": str(tmp_path / "topic")}
    target = str(tmp_path / "averages")
    publisher_checkpoint = tmp_path / "publisher"
    consumer_checkpoint = tmp_path / "consumer"

    def run_pipeline(_) -> None:
        quotes_df = spark.readStream.schema(schemas.QUOTES_SCHEMA).parquet(
            str(landing_dir)
        )
        run_tick_publisher(
            quotes_df, "text", topic_options, str(publisher_checkpoint)
        ).awaitTermination()
        messages_df = read_messages(spark, "text", topic_options)
        tables.run_revised_moving_average(
            messages_df, target, str(consumer_checkpoint)
        ).awaitTermination()

    run_incrementally(
        "quote_responses",
        landing_dir,
        run_pipeline,
        publisher_checkpoint,
        consumer_checkpoint,
    )
    assert_matches_sql(
        read_averages_csv(spark, target),
        awkward_archive,
        get_sql("quotes_to_moving_average"),
    )


def test_bronze_stream_loads_each_file_once(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    bronze_path = str(tmp_path / "bronze")
    checkpoint = tmp_path / "checkpoint"
    raw_dir.mkdir()
    for filename, expected_count in (("a.csv", 1), ("b.csv.tmp", 1), ("b.csv", 2)):
        (raw_dir / filename).write_text("header\nA,2024-01-01,1,1,1,1\n")
        raw_bars_df = raw_files.stream_bars_csv(spark, str(raw_dir))
        tables.run_incremental_bronze(
            raw_bars_df, bronze_path, str(checkpoint)
        ).awaitTermination()
        assert read_bronze(spark, bronze_path).count() == expected_count
        delete_last_commit(checkpoint)
    assert read_table(spark, bronze_path, "file_id bigint").distinct().count() == 2


def test_silver_stream_rewrites_only_affected_partitions_without_double_counting(
    spark, tmp_path
):
    raw_dir = tmp_path / "raw"
    silver_path = tmp_path / "silver"
    checkpoint = tmp_path / "checkpoint"
    raw_dir.mkdir()

    def ingest_file(filename: str, landed_at: str, *bars: tuple[str, int]) -> None:
        (raw_dir / filename).write_text(
            "".join(
                f'{{"symbol":"A","timestamp":"{day}","close":{c}}}\n' for day, c in bars
            )
        )
        os.utime(raw_dir / filename, (0, to_epoch_seconds(at(landed_at))))
        bars_df = raw_files.stream_typed_json_bars(spark, str(raw_dir))
        tables.run_silver_upsert(
            bars_df, str(silver_path), str(checkpoint)
        ).awaitTermination()

    ingest_file(
        "a.json", "2024-03-01", ("2024-01-01", 1), ("2024-02-01", 2), ("unknown", 3)
    )
    unaffected_files = set(silver_path.glob("*2024-01-01/*.parquet"))
    delete_last_commit(checkpoint)
    ingest_file("b.json", "2024-03-02", ("2024-02-01", 6), ("unknown", 5))
    ingest_file("copied_with_its_old_date.json", "2023-01-01", ("2024-02-01", 10))

    output_df = read_table(spark, str(silver_path), tables.LIVE_SILVER_SCHEMA).select(
        "daily_close", "bar_count", "last_landed_at"
    )
    assert_rows(
        output_df,
        [
            (1.0, 1, at("2024-03-01")),
            (6.0, 3, at("2024-03-02")),
            (4.0, 2, at("2024-03-02")),
        ],
    )
    assert unaffected_files and unaffected_files == set(
        silver_path.glob("*2024-01-01/*.parquet")
    )


def test_running_stream_processes_new_messages(spark, tmp_path):
    topic = tmp_path / "topic"
    target = str(tmp_path / "prices")
    topic.mkdir()
    messages_df = read_messages(spark, "parquet", {"path": str(topic)})
    query = tables.run_latest_prices(
        messages_df, target, str(tmp_path / "checkpoint"), every="100 milliseconds"
    )
    now = at("2024-05-01 10:00")
    try:
        for offset, (price, delay_seconds, expected_price) in enumerate(
            [(10, 5, 10), (99, 60, 10), (12, 0, 12)]
        ):
            message = (
                0,
                offset,
                now,
                encode_tick("A", price, to_epoch_seconds(now) - delay_seconds),
            )
            write_table(topic / "_upload", "tick_messages", [message])
            (topic / "_upload").rename(topic / f"{offset}.parquet")
            query.processAllAvailable()
            assert_rows(
                read_table(spark, target, "price double, tick_count bigint"),
                [(float(expected_price), offset + 1)],
            )
    finally:
        query.stop()


@pytest.mark.parametrize("fraction", [0, 0.0005])
def test_session_closes_twelve_minutes_and_one_microsecond_after_last_tick(
    spark, tmp_path, fraction
):
    start = to_epoch_seconds(at("2024-05-01 10:00")) + fraction
    messages = [
        (0, 0, at("2024-05-01 10:03"), encode_tick("DONE", 1, start)),
        (0, 1, at("2024-05-01 10:03"), encode_tick("DONE", 3, start + 120)),
        (0, 2, at("2024-05-01 10:03"), encode_tick("OPEN", 1, start + 120.000001)),
        (0, 3, at("2024-05-01 10:15"), encode_tick("LAST", 1, start + 840.000001)),
    ]
    sessions_df = QUERIES["feed_sessions_stream"](
        spark, write_archive(tmp_path, tick_messages=messages)
    )
    assert_rows(
        sessions_df.select("symbol", "tick_count", "avg_price"), [("DONE", 2, 2.0)]
    )


def make_message(
    offset: int, symbol: str, price: float, event_time: str, arrival: str | None = None
) -> tuple:
    epoch_seconds = to_epoch_seconds(at(f"2024-05-01 {event_time}"))
    return (
        0,
        offset,
        at(f"2024-05-01 {arrival or event_time}"),
        encode_tick(symbol, price, epoch_seconds),
    )


def make_batched_stream(spark, topic: Path, *batches: list[tuple]):
    for batch_id, batch in enumerate(batches):
        write_table(topic / f"{batch_id}.parquet", "tick_messages", batch)
        os.utime(topic / f"{batch_id}.parquet", (0, 1000 + batch_id))
    return read_messages(
        spark, "parquet", {"path": str(topic), "maxFilesPerTrigger": "1"}
    )


def test_replay_preserves_arrival_order_regardless_of_file_mtime(
    spark, awkward_archive, tmp_path
):
    batches, shared_dir = [], tmp_path / "shared"

    def record_arrival_times(batch_df, _) -> None:
        batches.append([row.arrived_at for row in batch_df.collect()])

    def start_query(messages_df):
        for file in shared_dir.rglob("part-*"):
            os.utime(file, (0, 1000))
        writer = messages_df.writeStream.foreachBatch(record_arrival_times)
        return writer.trigger(availableNow=True).start(
            checkpointLocation=str(tmp_path / "checkpoint")
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("tickloom.plans.workspace.shared_root", lambda _: str(shared_dir))
        replay_topic(
            load(spark, awkward_archive, "tick_messages"),
            start_query,
            span_messages=200,
        )
    assert len(batches) == 4 and max(map(len, batches)) <= 200
    assert [arrived_at for batch in batches for arrived_at in sorted(batch)] == [
        row[2] for row in ROWS["tick_messages"]
    ]
    assert list(shared_dir.iterdir()) == []


def test_deduplication_state_stays_bounded_during_replay(spark, tmp_path):
    timestamps = [
        at("2024-05-01") + timedelta(seconds=30 * offset) for offset in range(600)
    ]
    messages = [
        (0, offset, ts, encode_tick("A", 1, to_epoch_seconds(ts)))
        for offset, ts in enumerate(timestamps)
    ]
    target, queries = str(tmp_path / "target"), []

    def start_query(messages_df):
        queries.append(
            windows.run_tick_deduplication(
                messages_df, target, str(tmp_path / "checkpoint")
            )
        )
        return queries[-1]

    replay_topic(
        spark.createDataFrame(messages, schemas.MESSAGES_SCHEMA),
        start_query,
        span_messages=100,
    )
    state_row_counts = [
        progress.stateOperators[0].numRowsTotal
        for query in queries
        for progress in query.recentProgress
    ]
    assert len(queries) == 6 and max(state_row_counts) < 130
    assert read_table(spark, target, windows.DISTINCT_TICKS_SCHEMA).count() == 600


@pytest.mark.parametrize("source", ["text", "parquet", "archive", "publish"])
def test_file_with_year_old_mtime_is_read_exactly_once_after_restart(
    spark, tmp_path, monkeypatch, source
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    source_dir = tmp_path / "tick_messages.parquet"
    target = str(tmp_path / "out")
    checkpoint = str(tmp_path / "state")
    source_dir.mkdir()

    def write_source_file(symbol: str, modified_at: str) -> None:
        if source == "text":
            (source_dir / symbol).write_bytes(encode_tick(symbol, 1, 1))
        elif source == "publish":
            write_table(
                source_dir / symbol,
                "quote_responses",
                [(1, symbol, at(modified_at), '{"c":1,"t":1}')],
            )
        else:
            write_table(
                source_dir / symbol,
                "tick_messages",
                [make_message(0, symbol, 1, "10:00")],
            )
        os.utime(source_dir / symbol, (0, to_epoch_seconds(at(modified_at))))

    def run_job() -> None:
        if source == "publish":
            return cli.main(
                [
                    "publish",
                    str(source_dir),
                    f"text:{target}",
                    "--checkpoint",
                    checkpoint,
                ]
            )
        if source == "archive":
            messages_df = stream(spark, str(tmp_path), "tick_messages")
        else:
            messages_df = read_messages(spark, source, {"path": str(source_dir)})
        run_tick_consumer(
            messages_df, target, str(tmp_path / "malformed"), checkpoint
        ).awaitTermination()

    write_source_file("FIRST", "2024-05-01")
    run_job()
    write_source_file("SECOND", "2024-05-02")
    write_source_file("RESTORED", "2023-05-01")
    run_job()
    run_job()
    output_df = (
        spark.read.json(target) if source == "publish" else spark.read.parquet(target)
    )
    assert_rows(output_df.select("symbol"), [("FIRST",), ("SECOND",), ("RESTORED",)])


@pytest.mark.parametrize("name", list(TOPIC_JOBS)[:5])
def test_on_time_tick_behind_watermark_raises_error(spark, tmp_path, name):
    newer_message = make_message(0, "A", 1, "10:30")
    older_message = make_message(1, "A", 1, "10:00")
    messages_df = make_batched_stream(
        spark, tmp_path / "topic", [newer_message], [newer_message], [older_message]
    )
    with pytest.raises(
        (TicksDroppedError, StreamingQueryException), match="greater read_skew"
    ):
        TOPIC_JOBS[name][0](
            messages_df, str(tmp_path / "target"), str(tmp_path / "checkpoint")
        ).awaitTermination()


@pytest.mark.parametrize("cuts", [(), (2,), (1, 2)])
def test_tick_exactly_ten_minutes_late_extends_session_regardless_of_batch_boundaries(
    spark, tmp_path, cuts
):
    rows = [
        make_message(0, "A", 1, "10:00"),
        make_message(1, "B", 1, "10:12"),
        make_message(2, "A", 3, "10:02", arrival="10:12"),
    ]
    rows.append(make_message(3, "B", 1, "11:00"))
    topic = tmp_path / "topic"
    target = str(tmp_path / "target")
    for start, stop in zip((0, *cuts), (*cuts, None)):
        write_table(topic / f"{start}.parquet", "tick_messages", rows[start:stop])
        messages_df = read_messages(spark, "parquet", {"path": str(topic)})
        windows.run_feed_sessions(
            messages_df, target, str(tmp_path / "checkpoint")
        ).awaitTermination()
    assert_rows(
        read_table(spark, target, "symbol string, tick_count bigint"),
        [("A", 2), ("B", 1)],
    )


def test_scheduled_runs_never_retract_alerts_and_final_run_prevents_resume(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    topic = tmp_path / "topic"
    target = str(tmp_path / "alerts")

    def run_and_get_alert_offsets(rows: list[tuple], *flags: str) -> list[int]:
        write_table(topic / f"{rows[0][1]}.parquet", "tick_messages", rows)
        cli.main(
            [
                "deviation-alerts",
                f"parquet:{topic}",
                target,
                "--checkpoint",
                str(tmp_path / "state"),
                *flags,
            ]
        )
        return sorted(
            row.log_offset
            for row in read_table(spark, target, alerts.ALERTS_SCHEMA).collect()
        )

    # Tick 1 initially exceeds the deviation threshold, but is within it once late tick 2 raises the average.
    assert (
        run_and_get_alert_offsets(
            [make_message(0, "A", 100, "10:00"), make_message(1, "A", 110, "10:01")]
        )
        == []
    )
    final_batch = [
        make_message(2, "A", 120, "10:00:30", arrival="10:02"),
        make_message(3, "A", 200, "10:03"),
    ]
    assert run_and_get_alert_offsets(final_batch, "--final") == [3]
    with pytest.raises(ValueError, match="cannot resume"):
        run_and_get_alert_offsets([make_message(4, "A", 500, "10:02", arrival="10:04")])


def test_late_tick_rewrites_only_affected_hour_partitions(spark, tmp_path):
    topic = tmp_path / "topic"
    target = tmp_path / "averages"
    checkpoint = tmp_path / "checkpoint"

    def run_and_list_files(filename: str, *event_times: str) -> set[Path]:
        write_table(
            topic / filename,
            "tick_messages",
            [make_message(0, "A", 1, time, arrival="23:00") for time in event_times],
        )
        messages_df = read_messages(spark, "parquet", {"path": str(topic)})
        tables.run_revised_moving_average(
            messages_df, str(target), str(checkpoint)
        ).awaitTermination()
        return {*target.glob("hour=*/part-*"), *checkpoint.glob("panes/hour=*/part-*")}

    def get_hour_partitions(files: set[Path]) -> set[tuple[str, int]]:
        return {
            (file.parents[1].name, int(file.parent.name.removeprefix("hour=")) % 24)
            for file in files
        }

    initial_files = run_and_list_files("a", "09:30", "10:30", "11:30", "12:30")
    updated_files = run_and_list_files("b", "10:20")
    assert get_hour_partitions(initial_files ^ updated_files) == {
        ("averages", 10),
        ("panes", 10),
    }
    assert get_hour_partitions(updated_files ^ run_and_list_files("c", "12:01")) == {
        ("averages", 11),
        ("averages", 12),
        ("panes", 12),
    }
    assert read_averages_csv(spark, str(target)).count() == 30
