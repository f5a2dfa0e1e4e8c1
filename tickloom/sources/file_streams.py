"""Shared reader configuration for all streaming file sources in this library."""

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# Scale the micro-batch size with the cluster to keep the input per task constant.
_BATCH_BYTES_PER_CORE = 256 * 2**20

# By default, Spark silently skips new files modified over a week before the latest file, such as restored copies.
_MAX_FILE_AGE = "36500d"


def create_file_stream_reader(
    spark: SparkSession,
    format: str,
    schema: str,
    options: Mapping[str, str] | None = None,
) -> DataStreamReader:
    """Create a stream reader that reads each file once, regardless of age, in size-limited micro-batches."""
    options = options or {}
    reader = (
        spark.readStream.format(format)
        .schema(schema)
        .option("maxFileAge", _MAX_FILE_AGE)
    )
    if "maxfilespertrigger" not in map(str.lower, options):
        reader = reader.option(
            "maxBytesPerTrigger",
            _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    return reader.options(**options)
