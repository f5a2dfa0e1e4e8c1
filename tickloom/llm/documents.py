"""Helpers for joining results computed on narrow tables back to the full documents.

Documents are keyed by ``doc_id`` and the hash of their text, so a null or reused id never causes the result for
one text to be applied to another.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, col, count, struct, xxhash64

from tickloom.llm.joins import with_bloom_filter_flag
from tickloom.plans.workspace import materialize_parquet

DOCUMENT_KEY = ("doc_id", "text_hash")


def text_hash() -> Column:
    return xxhash64("text").alias("text_hash")


def row_struct() -> Column:
    """Pack all columns into a struct named ``row`` to avoid column name collisions."""
    return struct("*").alias("row")


def join_documents(docs: DataFrame, table: DataFrame, how: str) -> DataFrame:
    """Join ``docs`` to a materialized ``table`` on ``DOCUMENT_KEY``.

    The table grows with the corpus, so it is never broadcast. A shuffle hash join avoids sorting the texts.
    """
    table = table.hint("shuffle_hash")
    join_condition = docs["doc_id"].eqNullSafe(table["doc_id"]) & (
        xxhash64(docs["text"]) == table["text_hash"]
    )
    return docs.join(table, join_condition, how).drop(
        table["doc_id"], table["text_hash"]
    )


def drop_documents(docs: DataFrame, drop_keys: DataFrame) -> DataFrame:
    """Drop the documents in the materialized table ``drop_keys``. Rows ruled out by a Bloom filter skip the shuffle."""
    flagged = with_bloom_filter_flag(
        docs.select("doc_id", text_hash(), row_struct()),
        drop_keys,
        DOCUMENT_KEY,
        "suspect",
    )
    unmatched, candidates = (
        flagged.filter(col("suspect") == value).select("row.*")
        for value in (False, True)
    )
    return unmatched.union(join_documents(candidates, drop_keys, "left_anti"))


def drop_marked_duplicates(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop the rows that ``decisions`` marks as not ``kept``, and deduplicate the rest on id and text."""
    doc_decisions = decisions.groupBy(*DOCUMENT_KEY).agg(
        bool_and("kept").alias("kept"), count("*").alias("n_rows")
    )
    duplicate_keys = materialize_parquet(
        doc_decisions.filter(~col("kept") | (col("n_rows") > 1)), "copies"
    )
    unique_docs = drop_documents(docs, duplicate_keys)
    keys_to_dedup = duplicate_keys.filter("kept")
    if keys_to_dedup.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_documents(docs, keys_to_dedup, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )
