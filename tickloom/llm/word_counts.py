"""Exact word counts for a corpus.

Most distinct words in a batch also occur in many other batches, so emitting a row per word would cost Spark more than
the counting itself. Instead, per-batch counts are shuffled as packed rows and pre-aggregated in Arrow before the final
aggregation in Spark.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, spark_partition_id

from tickloom.llm.batches import split_by_bytes
from tickloom.llm.subwords import split_words
from tickloom.llm.word_index import hash_to_slots

_BYTES_AT_ONCE = 6 * 2**20

# A packed row holds one batch's words for one hash bucket. Each shuffle group covers a fixed number of input
# partitions, so group size does not grow with the corpus, even if a bucket is skewed.
_BUCKET_BITS = 8
_PARTITIONS_PER_GROUP = 64


def count_words(texts: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``word`` that :func:`split_words` finds in ``text``, which must be non-null."""
    packed_counts = texts.select("text").mapInArrow(
        _pack_counts, "bucket long, words string, counts array<long>"
    )
    shuffled = (
        packed_counts.withColumn(
            "group", floor(spark_partition_id() / _PARTITIONS_PER_GROUP)
        )
        .repartition("bucket", "group")
        .sortWithinPartitions("bucket")
    )
    partial_counts = shuffled.mapInArrow(
        _merge_packed_counts, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _pack_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in split_by_bytes(batch["text"], _BYTES_AT_ONCE)
    ):
        words, counts = pc.value_counts(split_words(chunk["text"])[0]).flatten()
        slots = hash_to_slots(_BUCKET_BITS, words)
        order = np.argsort(slots.astype(np.uint16), kind="stable")
        bucket_sizes = np.bincount(slots)
        buckets = np.flatnonzero(bucket_sizes)
        offsets = np.append(0, np.cumsum(bucket_sizes[buckets])).astype(np.int32)
        words, counts = (
            pa.ListArray.from_arrays(offsets, column.take(order))
            for column in (words, counts)
        )
        yield pa.record_batch(
            {"bucket": buckets, "words": pc.binary_join(words, " "), "counts": counts}
        )


def _merge_packed_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in split_by_bytes(batch["words"], _BYTES_AT_ONCE)
    ):
        encoded = pc.dictionary_encode(
            pc.ascii_split_whitespace(chunk["words"]).flatten()
        )
        totals = np.zeros(len(encoded.dictionary), np.int64)
        np.add.at(
            totals, encoded.indices.to_numpy(), chunk["counts"].flatten().to_numpy()
        )
        yield pa.record_batch({"word": encoded.dictionary, "count": totals})
