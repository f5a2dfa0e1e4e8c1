"""Retention job that bounds the size of the tick archive by rolling up expired ticks into minute summaries.

A run records its cutoff in a hidden marker file, merges the expired ticks into the summaries, and then overwrites the
archive with the retained ticks, staging them in a hidden journal first. Every step is idempotent, and each run first
completes any interrupted run, so a failure at any point neither loses nor double-counts ticks. The archive supports
only one writer at a time.
"""

import uuid
from datetime import date, datetime, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros

from tickloom import schemas
from tickloom.functions.times import to_aware_datetime, bucket_start, utc_date
from tickloom.operators.ticks import usable_ticks
from tickloom.sources.folders import Folder, validate_disjoint_paths
from tickloom.sources.lake import read_table, write_partitioned
from tickloom.sources.totals import AggregateTable

MINUTE_SUMMARIES = "symbol string, event_timestamp timestamp, price double, low double, high double, tick_count bigint"

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_OPEN = "_expiring_"
_SUMMARISED = "_expired_"
_CLOSED = "_deleted_"
_JOURNAL = "_journal/rows"
_PENDING = "_pending-"
_APPLIED = "_applied-"


class _RetentionRun(NamedTuple):
    """A retention run. Ticks are partitioned by the next run number, so a run never affects ticks appended after it."""

    number: int
    cutoff_micros: int
    token: str

    def __str__(self) -> str:
        return "_".join(map(str, self))

    @property
    def cutoff(self) -> datetime:
        return _EPOCH + timedelta(microseconds=self.cutoff_micros)

    def expires(self) -> Column:
        last_day = utc_date(timestamp_micros(lit(self.cutoff_micros - 1)))
        partition_filter = (col("next_run") <= self.number) & (
            col("arrival_date") <= last_day
        )
        return partition_filter & (col("arrived_at") < self.cutoff)

    def spares(self) -> Column:
        """Return a filter for the ticks to retain in an affected partition. The date check prunes earlier days."""
        day = col("arrival_date")
        arrival = col("arrived_at")
        return (day.isNull() | (day >= self.cutoff.date())) & (
            arrival.isNull() | (arrival >= self.cutoff)
        )


def archive_ticks(ticks: DataFrame, archive: str) -> None:
    """Append ticks to the archive, partitioned by arrival date."""
    next_run = sum(
        len(_list_runs(ticks.sparkSession, archive, state))
        for state in (_OPEN, _SUMMARISED, _CLOSED)
    )
    dated_ticks = ticks.withColumn("arrival_date", utc_date("arrived_at"))
    write_partitioned(
        dated_ticks, f"{archive}/next_run={next_run}", "arrival_date", "append"
    )


def read_tick_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Read the archived ticks that no retention run has deleted."""
    ticks = _read_stored_ticks(spark, archive)
    for partition in _list_pending_partitions(spark, archive):
        # A run was interrupted while overwriting this partition, so only the journal is guaranteed to be complete.
        ticks = ticks.filter(col("next_run") != partition).union(
            _read_stored_ticks(spark, f"{archive}/{_JOURNAL}")
        )
    return ticks.drop("next_run", "arrival_date")


def run_retention(
    spark: SparkSession, archive: str, summaries: str, cutoff: datetime
) -> None:
    """Delete the ticks that arrived before ``cutoff``, after merging the usable ones into the minute summaries."""
    validate_disjoint_paths(spark, archive, summaries)
    folder = Folder(spark, archive)
    if not folder.exists() or any(
        not name.startswith("next_run=") for name in folder.names("[!_.]*")
    ):
        raise ValueError(f"{archive} is not a tick archive that archive_ticks wrote")

    def finish_open_run() -> None:
        _delete_summarised_ticks(spark, archive)
        for run in _list_runs(spark, archive, _OPEN):
            _summarise(
                _read_stored_ticks(spark, archive).filter(run.expires()),
                summaries,
                str(run),
            )
            folder.rename(f"{_OPEN}{run}", f"{_SUMMARISED}{run}")
            _delete_summarised_ticks(spark, archive)

    finish_open_run()
    cutoff_micros = (to_aware_datetime(cutoff) - _EPOCH) // timedelta(microseconds=1)
    folder.touch(
        f"{_OPEN}{_RetentionRun(len(_list_runs(spark, archive, _CLOSED)), cutoff_micros, uuid.uuid4().hex)}"
    )
    finish_open_run()


def _list_runs(spark: SparkSession, archive: str, state: str) -> list[_RetentionRun]:
    markers = (
        name.removeprefix(state).split("_")
        for name in Folder(spark, archive).names(f"{state}*")
    )
    return sorted(
        _RetentionRun(int(number), int(cutoff), token)
        for number, cutoff, token in markers
    )


def _read_stored_ticks(spark: SparkSession, path: str) -> DataFrame:
    return read_table(
        spark, path, f"{schemas.ARCHIVED_TICKS_SCHEMA}, next_run int, arrival_date date"
    )


def _list_pending_partitions(spark: SparkSession, archive: str) -> list[int]:
    return [
        int(name.removeprefix(_PENDING))
        for name in Folder(spark, f"{archive}/{_JOURNAL}").names(f"{_PENDING}*")
    ]


def _find_partitions_with_expired_ticks(
    spark: SparkSession, archive: str, run: _RetentionRun
) -> list[int]:
    """Find partitions with expired ticks by directory name, scanning only those that start on the cutoff date."""
    cutoff_day = f"arrival_date={run.cutoff.date()}"
    expired = []
    to_scan = []
    for name in Folder(spark, archive).names("next_run=*"):
        partition = int(name.removeprefix("next_run="))
        # Ticks whose arrival time is null or after the year 9999 never expire.
        days = Folder(spark, f"{archive}/{name}").names("arrival_date=[!_+]*")
        if partition > run.number or not days:
            continue
        if min(days) < cutoff_day:
            expired.append(partition)
        elif min(days) == cutoff_day:
            to_scan.append(partition)
    if to_scan:
        ticks = _read_stored_ticks(spark, archive).filter(
            col("next_run").isin(to_scan) & run.expires()
        )
        expired += [
            partition for (partition,) in ticks.select("next_run").distinct().collect()
        ]
    return expired


def _delete_summarised_ticks(spark: SparkSession, archive: str) -> None:
    """For each summarised run, rewrite the partitions that contain expired ticks and mark the run as closed."""
    journal = f"{archive}/{_JOURNAL}"
    for run in _list_runs(spark, archive, _SUMMARISED):
        _apply_journal(spark, archive)
        for partition in _find_partitions_with_expired_ticks(spark, archive, run):
            ticks = _read_stored_ticks(spark, archive).filter(
                col("next_run") == partition
            )
            ticks.filter(run.spares()).write.mode("overwrite").parquet(journal)
            Folder(spark, journal).touch(f"{_PENDING}{partition}")
            _apply_journal(spark, archive)
        if Folder(spark, journal).holds(f"{_APPLIED}*"):
            # Truncate the journal so that the retained ticks are not stored twice.
            _read_stored_ticks(spark, archive).limit(0).write.mode("overwrite").parquet(
                journal
            )
        Folder(spark, archive).rename(f"{_SUMMARISED}{run}", f"{_CLOSED}{run}")


def _apply_journal(spark: SparkSession, archive: str) -> None:
    journal = f"{archive}/{_JOURNAL}"
    for partition in _list_pending_partitions(spark, archive):
        retained_ticks = _read_stored_ticks(spark, journal).drop("next_run")
        write_partitioned(
            retained_ticks,
            f"{archive}/next_run={partition}",
            "arrival_date",
            "overwrite",
        )
        Folder(spark, journal).rename(
            f"{_PENDING}{partition}", f"{_APPLIED}{partition}"
        )


def _summarise(ticks: DataFrame, summaries: str, change_id: str) -> None:
    partial_aggregates = usable_ticks(ticks).select(
        utc_date("event_timestamp").alias("date"),
        "symbol",
        bucket_start("event_timestamp", "1 minute").alias("event_timestamp"),
        *(col("price").alias(name) for name in ("price_sum", "low", "high")),
        lit(1).cast("bigint").alias("tick_count"),
    )
    table = AggregateTable(
        summaries,
        ["date", "symbol", "event_timestamp"],
        {"price_sum": F.sum, "low": F.min, "high": F.max, "tick_count": F.sum},
        lambda df: df.withColumn("price", col("price_sum") / col("tick_count")),
    )
    table.add(partial_aggregates, change_id)
