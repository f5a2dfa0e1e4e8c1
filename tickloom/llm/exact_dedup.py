"""Multi-stage exact deduplication using only DataFrame functions.

Texts are grouped by length, then by prefix hash. Only candidates that match another text on both are normalised
and hashed in full. Candidates are selected during the scan, so no text is shuffled.

Texts are duplicates if they are identical after ASCII lower-casing; null is treated as empty. The largest
``doc_id`` in each group is kept, and a null id ranks below any other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tickloom.llm.documents import drop_marked_duplicates, text_hash
from tickloom.llm.joins import (
    salted_join,
    find_duplicate_keys,
    apply_bloom_filter,
    with_bloom_filter_flag,
)
from tickloom.llm.text import ascii_lower, text_or_empty
from tickloom.plans.workspace import materialize_parquet

PREFIX_CHARS = 128

_OUTLINE = ("length", "prefix_hash")


def normalised_sha256() -> Column:
    """Return the SHA-256 hex digest of the normalised ``text`` column."""
    return sha2(ascii_lower(text_or_empty()), 256)


def find_exact_duplicates(
    docs: DataFrame, *passthrough_cols: Column, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``passthrough_cols`` for each input row.

    Every copy of a repeated row counts towards ``group_size`` and gets the same result.
    """
    fingerprinted = docs.select(
        "doc_id",
        "text",
        struct("doc_id", *passthrough_cols).alias("carried"),
        octet_length(text_or_empty()).alias("length"),
        xxhash64(ascii_lower(substring(text_or_empty(), 1, prefix_chars))).alias(
            "prefix_hash"
        ),
    )
    fingerprints = materialize_parquet(fingerprinted.select(*_OUTLINE), "outlines")
    same_length = find_duplicate_keys(fingerprints, ["length"])
    same_prefix = find_duplicate_keys(
        apply_bloom_filter(fingerprints, same_length, ["length"]), _OUTLINE
    )

    flagged = with_bloom_filter_flag(fingerprinted, same_prefix, _OUTLINE, "survives")
    digest = when(col("survives"), unhex(normalised_sha256()))
    hashed = materialize_parquet(
        flagged.select("doc_id", "carried", digest.alias("digest")), "digests"
    )
    candidates = hashed.filter(col("digest").isNotNull())
    same_text = find_duplicate_keys(
        candidates, ["digest"], F.max("doc_id").alias("keep_id")
    )

    grouped = salted_join(candidates, same_text, ["digest"], "doc_id", "left")
    keep_id = coalesce("keep_id", "doc_id")
    return grouped.unionByName(
        hashed.filter(col("digest").isNull()), allowMissingColumns=True
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        *(
            col("carried")[name].alias(name)
            for name in hashed.schema["carried"].dataType.names[1:]
        ),
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Keep exactly one row per group of duplicate texts, even if that row is itself repeated in ``docs``."""
    marked = find_exact_duplicates(docs, text_hash(), prefix_chars=prefix_chars)
    return drop_marked_duplicates(docs, marked.filter(col("group_size") > 1))
