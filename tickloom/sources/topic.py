"""Read and write unkeyed messages on the tick topic, backed by Kafka or a directory.

``format`` is one of

* ``kafka``: requires Spark's Kafka connector, with the brokers and topic set in ``options``;
* ``text``: a directory (``options["path"]``) of files with one message per line;
* ``parquet``: a directory of recorded messages with their partitions, offsets and arrival times; read-only.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas
from tickloom.sources.file_streams import create_file_stream_reader
from tickloom.sources.stream_sinks import start_append_stream

_FILE_SCHEMAS = {"parquet": schemas.MESSAGES_SCHEMA, "text": "value string"}

_BATCH_OFFSETS_PER_CORE = 2_000_000


def read_messages(
    spark: SparkSession, format: str, options: Mapping[str, str], streaming: bool = True
) -> DataFrame:
    """Read a topic from the earliest offset as ``partition_no, log_offset, arrived_at, value``.

    In ``text`` format, the partition and offset are null and the arrival time is the file modification time. The
    micro-batch size limit scales with the cluster unless overridden in ``options``.
    """
    if format == "kafka":
        defaults = {"startingOffsets": "earliest"}
        if streaming:
            defaults["maxOffsetsPerTrigger"] = str(
                _BATCH_OFFSETS_PER_CORE * spark.sparkContext.defaultParallelism
            )
        reader = (spark.readStream if streaming else spark.read).format(format)
        return from_kafka_records(reader.options(**defaults).options(**options).load())
    if format not in _FILE_SCHEMAS:
        raise ValueError(f"cannot read a topic in format {format!r}")

    if streaming:
        records = create_file_stream_reader(
            spark, format, _FILE_SCHEMAS[format], options
        ).load()
    else:
        records = (
            spark.read.format(format)
            .schema(_FILE_SCHEMAS[format])
            .options(**options)
            .load()
        )
    if format == "parquet":
        return records
    null_bigint = lit(None).cast("bigint")
    return records.select(
        null_bigint.alias("partition_no"),
        null_bigint.alias("log_offset"),
        col("_metadata.file_modification_time").alias("arrived_at"),
        col("value").cast("binary"),
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Rename and cast Kafka source columns to match this library's message schema."""
    return records.select(
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("log_offset"),
        col("timestamp").alias("arrived_at"),
        "value",
    )


def write_messages(
    messages: DataFrame,
    format: str,
    options: Mapping[str, str],
    checkpoint: str | None = None,
    every: str | None = None,
) -> StreamingQuery | None:
    """Publish the ``value`` column. Batch writes block until every message has been delivered.

    Across restarts, streaming writes are exactly-once to a directory and at-least-once to Kafka.
    """
    value_types = {"kafka": "binary", "text": "string"}
    if format not in value_types:
        raise ValueError(f"cannot publish to a topic in format {format!r}")
    values = messages.select(col("value").cast(value_types[format]))
    if values.isStreaming:
        return start_append_stream(values, format, checkpoint, every, **options)
    values.write.format(format).options(**options).mode("append").save()
    return None
