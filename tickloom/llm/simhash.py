"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, 2002).

Text is ASCII-lowercased and split on ASCII whitespace. Shingles are n-grams of ``shingle_words`` words, including
repeats; a shorter text forms a single shingle. A fingerprint bit is set if it is set in more than half of the
shingles' XXH64 hashes. Null and blank texts have fingerprint zero, so they are duplicates of each other.

Texts are read once and never shuffled. Fingerprints are deduplicated before the search, so a group of exact
duplicates costs no more than one document.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count

from tickloom.llm.documents import DOCUMENT_KEY, drop_marked_duplicates, text_hash
from tickloom.llm.joins import salted_join, find_duplicate_keys
from tickloom.llm.pigeonring import MAX_BUCKET_SIZE, find_spanning_edges
from tickloom.llm.text import text_or_empty
from tickloom.plans.components import connected_components
from tickloom.plans.workspace import materialize_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_VOTE_BATCH_SIZE = 2**15


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of a non-null text column as a signed long."""

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return fingerprint_udf(text.cast("binary"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within a Hamming distance of ``max_distance`` are connected. ``component_id`` is the minimum
    ``doc_id`` in the connected component, and is null only if every ID in the component is null.
    """
    fingerprints = docs.select(
        "doc_id",
        text_hash(),
        simhash(text_or_empty(), shingle_words).alias("fingerprint"),
    )
    components = with_components(
        materialize_parquet(fingerprints, "fingerprints"), max_distance
    )
    return components.select(*DOCUMENT_KEY, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs``, keeping one copy of the row with the minimum ``doc_id`` in each connected component.

    If different texts share that ID, all of them are kept.
    """
    components = find_near_duplicates(docs, shingle_words, max_distance)
    return drop_marked_duplicates(
        docs,
        components.withColumn("kept", col("doc_id").eqNullSafe(col("component_id"))),
    )


def with_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame with ``doc_id`` and ``fingerprint`` columns."""
    distinct = materialize_parquet(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("n_docs")
        ),
        "distinct",
    )
    roots = connected_components(
        find_spanning_edges(distinct, max_distance, max_bucket_size)
    )
    members = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = materialize_parquet(
        members.withColumn("root", coalesce("root", "fingerprint")), "members"
    )

    components = find_duplicate_keys(
        members, ["root"], F.min("first_id").alias("least_id")
    )
    labels = (
        salted_join(members, components, ["root"], "fingerprint", "left")
        .filter(col("group_size").isNotNull() | (col("n_docs") > 1))
        .select(
            "fingerprint",
            col("n_docs").alias("group_size"),
            coalesce("least_id", "first_id").alias("least_id"),
        )
    )
    labeled = salted_join(
        fingerprints,
        materialize_parquet(labels, "labels"),
        ["fingerprint"],
        "doc_id",
        "left",
    )
    return labeled.select(
        *fingerprints.columns, coalesce("least_id", "doc_id").alias("component_id")
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])
