"""Removes exact and near-duplicate lines using only DataFrame functions.

Two lines within edit distance ``k`` become equal after deleting at most ``k`` characters from each. Each line emits
its deletion variants as hashed join keys, and the edit distance of each candidate match is then verified (Bocek
et al., "Fast Similarity Search in Large Dictionaries", 2007).

A corpus has one single-deletion variant per character, and almost none of them match. Candidates are therefore
pruned from coarse to fine: a whole block (the *core*) is deleted first, and character deletions within it are
enumerated only if another line matches everything outside it (the *context*). This pruning loses no matches.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    floor,
    get,
    greatest,
    levenshtein,
    lit,
    overlay,
    posexplode,
    sequence,
    size,
    split,
    sqrt,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tickloom.llm.documents import DOCUMENT_KEY, join_documents, text_hash
from tickloom.llm.joins import salted_join, find_duplicate_keys, apply_bloom_filter
from tickloom.plans.workspace import materialize_parquet

MAX_EDITS = 1
MIN_NEAR_CHARS = 10

# A line's text is identified by two independent hashes, 96 bits in total.
_LINE_KEY = ("line_hash", "line_check")

# Block boundaries use the length rounded down to a multiple of this, so lengths that differ by one usually share them.
_LENGTH_STEP = 8

# Each block requires a pass over its whole core, so longer cores are first split into chunks of this size.
_LARGE_CORE_THRESHOLD = 2**15


def deduplicate_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_near_chars: int = MIN_NEAR_CHARS
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, the original ``n_lines`` and ``n_removed`` for each input row.

    A line is removed if any earlier line, ordered by ``doc_id`` (nulls first) and then position, is within
    Levenshtein distance ``max_edits``. Leading and trailing spaces, tabs and carriage returns are ignored. Lines
    shorter than ``min_near_chars`` must match exactly, since one edit can make them a different word. Blank lines
    are kept, null text stays null and has zero lines, and repeated rows are treated as one document.

    With ``max_edits > 1``, a line of n characters emits about n ** max_edits variants, which is practical only for
    short lines.
    """
    texts = docs.select("doc_id", "text")
    removals = _find_lines_to_remove(texts, max_edits, min_near_chars)
    removed_line_nos = coalesce("gone", array())
    joined = join_documents(texts, removals, "left").select(
        "doc_id", split("text", "\n").alias("lines"), "gone"
    )
    return joined.select(
        "doc_id",
        _join_remaining_lines(col("lines"), removed_line_nos).alias("text"),
        coalesce(array_size("lines"), lit(0)).cast("long").alias("n_lines"),
        size(removed_line_nos).cast("long").alias("n_removed"),
    )


def remove_duplicate_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_near_chars: int = MIN_NEAR_CHARS
) -> DataFrame:
    """Return ``docs`` with ``text`` deduplicated as in :func:`deduplicate_lines`. All other columns are unchanged."""
    removals = _find_lines_to_remove(docs, max_edits, min_near_chars)
    removed_line_nos = removals["gone"]
    # Wrap the lines in a single-element array so that the text is split once instead of once per line.
    remaining = transform(
        array(split("text", "\n")),
        lambda lines: _join_remaining_lines(lines, removed_line_nos),
    )[0]
    cleaned = when(removed_line_nos.isNull(), col("text")).otherwise(remaining)
    return (
        join_documents(docs, removals, "left")
        .withColumn("text", cleaned)
        .drop(removed_line_nos)
    )


def find_duplicate_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_near_chars: int = MIN_NEAR_CHARS
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and zero-based ``line_no`` of the lines :func:`deduplicate_lines` removes."""
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    lines = (
        docs.select("doc_id", text_hash(), "text")
        .select(
            *DOCUMENT_KEY,
            posexplode(transform(split("text", "\n"), _trim_line)).alias(
                "line_no", "line"
            )
        )
        .filter(col("line") != "")
        .select(
            struct(*DOCUMENT_KEY, "line_no").alias("place"),
            "line",
            xxhash64("line").alias("line_hash"),
        )
    )
    duplicates = _find_exact_duplicates(lines)
    if max_edits:
        duplicates = duplicates.union(
            _find_near_duplicates(
                lines.filter(F.length("line") >= min_near_chars), max_edits
            )
        )
    return duplicates.select("place.*")


def _find_lines_to_remove(
    docs: DataFrame, max_edits: int, min_near_chars: int
) -> DataFrame:
    """Materialize the line numbers to remove, as column ``gone``, for each document with duplicate lines."""
    duplicates = find_duplicate_lines(docs, max_edits, min_near_chars)
    return materialize_parquet(
        duplicates.groupBy(*DOCUMENT_KEY).agg(collect_set("line_no").alias("gone")),
        "removals",
    )


def _join_remaining_lines(lines: Column, removed_line_nos: Column) -> Column:
    remaining_line_nos = array_except(
        sequence(lit(0), array_size(lines) - 1), removed_line_nos
    )
    return array_join(
        transform(remaining_line_nos, lambda line_no: get(lines, line_no)), "\n"
    )


def _trim_line(line: Column) -> Column:
    # Trimming a set of characters decodes the whole line, so only trim the lines that need it.
    needs_trim = lit(False)
    for char in " \t\r":
        needs_trim = needs_trim | line.startswith(char) | line.endswith(char)
    return when(needs_trim, btrim(line, lit(" \t\r"))).otherwise(line)


def _find_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Return the position (``place``) of every occurrence of a line after the first."""
    hashed = materialize_parquet(
        lines.select("place", "line_hash", F.hash("line").alias("line_check")), "lines"
    )
    duplicate_keys = find_duplicate_keys(
        hashed, _LINE_KEY, F.min("place").alias("first_place")
    )
    occurrences = salted_join(
        apply_bloom_filter(hashed, duplicate_keys, _LINE_KEY),
        duplicate_keys,
        _LINE_KEY,
        "place",
    )
    return occurrences.filter(col("place") > col("first_place")).select("place")


def _find_near_duplicates(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the first position (``place``) of each distinct line within ``max_edits`` of an earlier line."""
    cores = lines.select(
        "place",
        "line_hash",
        lit(0).cast("long").alias("context"),
        col("line").alias("core"),
    )
    if max_edits == 1:
        cores = _filter_shared_contexts(_delete_block(cores, lambda length: lit(2)))
        if not cores.filter(F.length("core") > 2 * _LARGE_CORE_THRESHOLD).isEmpty():
            cores = _filter_shared_contexts(
                _delete_block(
                    cores, lambda length: floor(length / _LARGE_CORE_THRESHOLD) + 1
                )
            )
        cores = _filter_shared_contexts(
            _delete_block(cores, lambda length: floor(sqrt(length)) + 1)
        )
    else:
        cores = _keep_first_occurrences(cores)
    variants = _filter_shared_contexts(_delete_characters(cores, max_edits))

    # Lines that produce the same variant from the same deletion positions are equivalent for matching. Using the
    # earliest as their representative avoids an all-pairs comparison within each bucket.
    earliest = (
        variants.groupBy("context", "gaps")
        .agg(F.min(struct("place", "core")).alias("other"))
        .drop("gaps")
    )
    is_near_duplicate = levenshtein("core", "other.core", max_edits) >= 0
    matches = variants.join(earliest, "context").filter(
        (col("other.place") < col("place")) & is_near_duplicate
    )
    return matches.select("place").distinct()


def _delete_block(
    cores: DataFrame, count_blocks: Callable[[Column], Column]
) -> DataFrame:
    """Split each core into blocks and emit each block as a new core, hashing the remainder into the context.

    If two texts are one edit apart and the longer has n characters, their common prefix and suffix cover n - 1.
    Both compute block boundaries from that length, rounded down, so they match outside the block with the edit.
    """

    def round_down(length: Column) -> Column:
        return floor(greatest(length, lit(0)) / _LENGTH_STEP) * _LENGTH_STEP

    core = col("core")
    length = col("length")
    span = col("span")
    block = col("block")
    n_blocks = count_blocks(span)
    prefix_len = floor(block * span / n_blocks).cast("int")
    suffix_len = (span - floor((block + 1) * span / n_blocks)).cast("int")
    context = xxhash64(
        "context",
        span,
        block,
        substring(core, 1, prefix_len),
        substring(core, length - suffix_len + 1, suffix_len),
    )
    return (
        cores.withColumn("length", F.length(core))
        .withColumn(
            "span",
            explode(
                sequence(round_down(length - 1), round_down(length), lit(_LENGTH_STEP))
            ),
        )
        .withColumn("block", explode(sequence(lit(0), n_blocks - 1)))
        .withColumns(
            {
                "context": context,
                "core": substring(
                    core, prefix_len + 1, length - prefix_len - suffix_len
                ),
            }
        )
        .select(*cores.columns)
    )


def _delete_characters(cores: DataFrame, max_edits: int) -> DataFrame:
    """Emit each variant with up to ``max_edits`` deletions, hashed into the context, with their positions in ``gaps``."""
    variant = col("variant")
    delete_pos = col("gap")
    variants = cores.withColumns(
        {"variant": col("core"), "gap": lit(0), "gaps": lit("")}
    )
    for _ in range(max_edits):
        # Position 0 means no deletion. Positions are non-decreasing, so each set of deletions is generated once.
        shortened = when(
            delete_pos > 0, overlay(variant, lit(""), delete_pos, 1)
        ).otherwise(variant)
        variants = (
            variants.filter(delete_pos <= F.length(variant))
            .withColumn("gap", explode(sequence(delete_pos, F.length(variant))))
            .withColumns(
                {"variant": shortened, "gaps": concat_ws(",", "gaps", delete_pos)}
            )
        )
    return variants.withColumn("context", xxhash64("context", variant)).select(
        *cores.columns, "gaps"
    )


def _filter_shared_contexts(cores: DataFrame) -> DataFrame:
    """Materialize the cores that share a context with a different line, keeping each line's first occurrence."""
    contexts = cores.groupBy("context").agg(
        count("*").alias("group_size"),
        (F.min("line_hash") < F.max("line_hash")).alias("mixed"),
    )
    shared = materialize_parquet(contexts.filter("mixed").drop("mixed"), "contexts")
    candidates = _keep_first_occurrences(apply_bloom_filter(cores, shared, ["context"]))
    return materialize_parquet(
        salted_join(candidates, shared, ["context"], "line_hash").select(
            *cores.columns
        ),
        "cores",
    )


def _keep_first_occurrences(cores: DataFrame) -> DataFrame:
    return cores.groupBy(*cores.drop("place").columns).agg(
        F.min("place").alias("place")
    )
