"""Replay recorded messages in arrival order, as required by jobs that use a watermark."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas
from tickloom.plans.workspace import session_settings
from tickloom.sources.archive import compute_time_boundaries
from tickloom.sources.file_streams import create_file_stream_reader
from tickloom.sources.folders import Folder, scratch_folder

_MESSAGES_PER_CORE = 2_000_000

_NO_DATA_BATCHES_CONF_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"

# Files within a time span are unordered, so they must all be read in the same micro-batch.
_SINGLE_BATCH_OPTIONS = {"maxFilesPerTrigger": str(2**31 - 1)}


def replay_topic(
    messages: DataFrame,
    start_query: Callable[[DataFrame], StreamingQuery],
    span_messages: int | None = None,
) -> None:
    """Replay ``messages`` through a job in consecutive arrival-time spans of up to roughly ``span_messages`` rows.

    Messages are partitioned by span once, without a shuffle. ``start_query`` is called per span and must resume from
    the same checkpoint. Ordering does not depend on file modification times, so it also holds on object stores.
    """
    spark = messages.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    num_messages = messages.count()
    num_spans = max(
        2, math.ceil(num_messages / (span_messages or _MESSAGES_PER_CORE * num_cores))
    )
    boundaries = lit(compute_time_boundaries(messages, "arrived_at", num_spans)).cast(
        "array<bigint>"
    )
    span_col = size(
        F.filter(boundaries, lambda boundary: boundary < unix_micros("arrived_at"))
    )

    with scratch_folder(spark, "replay") as temp_dir:
        writer = messages.withColumn("span", span_col).write.option(
            "maxRecordsPerFile", num_messages // (num_spans * num_cores) + 1
        )
        writer.mode("append").partitionBy("span").parquet(temp_dir)
        span_ids = sorted(
            int(name.removeprefix("span="))
            for name in Folder(spark, temp_dir).names("span=*")
        ) or [0]
        for span_id in span_ids:
            # The next span's batch emits results finalized by the watermark, so only the last needs a no-data batch.
            with session_settings(
                spark, {_NO_DATA_BATCHES_CONF_KEY: str(span_id == span_ids[-1])}
            ):
                reader = create_file_stream_reader(
                    spark, "parquet", schemas.MESSAGES_SCHEMA, _SINGLE_BATCH_OPTIONS
                )
                start_query(
                    reader.load(f"{temp_dir}/span={span_id}/part-*")
                ).awaitTermination()
