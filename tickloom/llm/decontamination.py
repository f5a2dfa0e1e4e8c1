"""Detect and remove benchmark text in training documents, using only built-in DataFrame functions.

Words are runs of digits, letters and non-ASCII characters, with A to Z lower-cased. A *window* is an n-gram of
``window_words`` words from a benchmark item, or the whole item if it is shorter. Window hashes are broadcast and
probed at every document position during the scan, and each hash match is verified against the actual words.
Only matches and one row per document are shuffled.

Null text has no words. An item with a null id still produces matches, but is omitted from ``item_ids``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tickloom.llm.documents import (
    DOCUMENT_KEY,
    drop_documents,
    join_documents,
    text_hash,
)
from tickloom.llm.joins import salted_join, with_bloom_filter_flag
from tickloom.llm.text import ascii_lower, text_or_empty
from tickloom.plans.barrier import with_columns_barrier
from tickloom.plans.workspace import materialize_parquet

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
MAX_BROADCAST_BYTES = 64 * 2**20

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

# Caps the size of the broadcast lookup table that maps a first word to its possible window lengths.
_PREFIX_BUCKETS = 2**18


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each distinct ``window`` of the items (``item_id``, ``text``) with ``window_hash`` and ``item_ids``."""
    items = with_columns_barrier(
        benchmark.select("item_id", "text"), words=_words()
    ).filter(size("words") > 0)
    last_start = greatest(size("words") - window_words + 1, lit(1))
    return (
        items.select(
            "item_id", "words", explode(sequence(lit(1), last_start)).alias("start")
        )
        .groupBy(F.slice("words", "start", window_words).alias("window"))
        .agg(collect_set("item_id").alias("item_ids"))
        .withColumn("window_hash", xxhash64("window"))
    )


def build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return a contamination report with one row per distinct document.

    ``n_hit`` counts how many of the ``n_words`` are covered by a matching window. ``spans`` lists their zero-based
    word positions (``end`` exclusive), and ``item_ids`` the matching benchmark items. A document is ``contaminated``
    if it has matches and they cover at least ``min_hit_percent`` of its words.
    """
    windows = materialize_parquet(
        build_benchmark_windows(benchmark, window_words), "windows"
    )
    is_match = col("candidate") == col("window")
    covered_positions = sequence("start", col("start") + size("window") - 1)
    matches_by_doc = (
        _join_benchmark_windows(
            _find_candidates(docs, windows), windows, max_broadcast_bytes
        )
        .filter(is_match | (col("start") == 0))
        .withColumns(
            {
                "covered": when(is_match, covered_positions),
                "ids": when(is_match, col("item_ids")),
            }
        )
        .groupBy(*DOCUMENT_KEY, "n_words")
        .agg(
            _sorted_union(collect_list("covered")).alias("hit_words"),
            _sorted_union(collect_set("ids")).alias("item_ids"),
        )
    )
    n_hit = size("hit_words").cast("long")
    return matches_by_doc.select(
        *DOCUMENT_KEY,
        "n_words",
        n_hit.alias("n_hit"),
        _positions_to_spans(col("hit_words")).alias("spans"),
        "item_ids",
        ((n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop contaminated documents. Duplicate rows are either all kept or all dropped."""
    report = build_contamination_report(docs, benchmark, window_words, min_hit_percent)
    return drop_documents(
        docs,
        materialize_parquet(
            report.filter("contaminated").select(*DOCUMENT_KEY), "contaminated"
        ),
    )


def remove_benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every matched word and its trailing separators from ``text``, leaving everything else unchanged."""
    report = build_contamination_report(docs, benchmark, window_words)
    spans_by_doc = materialize_parquet(
        report.filter(col("n_hit") > 0).select(*DOCUMENT_KEY, "spans"), "spans"
    )
    spans = spans_by_doc["spans"]
    cleaned_text = when(spans.isNull(), col("text")).otherwise(
        _remove_spans(col("text"), spans)
    )
    return (
        join_documents(docs, spans_by_doc, "left")
        .withColumn("text", cleaned_text)
        .drop(spans)
    )


def _words() -> Column:
    return regexp_extract_all(
        ascii_lower(text_or_empty()), lit(r"[a-z0-9\x80-\x{10FFFF}]+"), 0
    )


def _find_candidates(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the n-grams that match a window's length and first-word hash bucket. Position 0 always has a row."""

    def prefix_bucket(word: Column) -> Column:
        return pmod(xxhash64(word), lit(_PREFIX_BUCKETS)).alias("opener")

    prefixes = windows.groupBy(prefix_bucket(col("window")[0])).agg(
        collect_set(size("window")).alias("lengths")
    )
    return (
        docs.select("doc_id", text_hash(), _words().alias("words"))
        .select("*", posexplode_outer("words").alias("start", "word"))
        .select(
            *DOCUMENT_KEY,
            "words",
            coalesce("start", lit(0)).alias("start"),
            prefix_bucket(col("word")),
        )
        .join(broadcast(prefixes), "opener", "left")
        .filter(col("lengths").isNotNull() | (col("start") == 0))
        .withColumn("length", explode_outer("lengths"))
        .select(
            *DOCUMENT_KEY,
            "start",
            size("words").cast("long").alias("n_words"),
            F.slice("words", col("start") + 1, col("length")).alias("candidate"),
        )
        .withColumn("window_hash", xxhash64("candidate"))
    )


def _join_benchmark_windows(
    candidates: DataFrame, windows: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    """Left-join the candidates to the benchmark windows on ``window_hash``.

    If the benchmark is too large to broadcast, prefilter the candidates with a fixed-size Bloom filter. A salted
    join then handles skew, since one window may appear in a large fraction of the documents.
    """
    row_bytes = octet_length(array_join("window", "")) + 16 * (
        size("window") + size("item_ids") + 4
    )
    if (windows.agg(F.sum(row_bytes)).first()[0] or 0) <= max_broadcast_bytes:
        return candidates.join(broadcast(windows), "window_hash", "left")

    flagged = with_bloom_filter_flag(candidates, windows, ["window_hash"], "likely")
    filtered = materialize_parquet(
        flagged.filter(col("likely") | (col("start") == 0)), "candidates"
    )
    sizes = (
        filtered.groupBy("window_hash")
        .agg(count("*").alias("group_size"))
        .join(windows, "window_hash", "left")
    )
    groups = materialize_parquet(
        sizes.filter(col("window").isNotNull() | (col("group_size") > 1)), "groups"
    )
    return salted_join(filtered, groups, ["window_hash"], "doc_id", "left")


def _sorted_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(arrays)))


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted positions into contiguous ``[start, end)`` spans."""
    starts = F.filter(
        positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return zip_with(
        starts,
        ends,
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def drop_span_tokens(tokens: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(tokens))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(tokens, start + 1, end - start)
            )
        )

    tokens = regexp_extract_all(text, lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0)
    # Wrap the tokens in a one-element array so that the regex is evaluated once instead of once per span.
    remaining = transform(array(tokens), drop_span_tokens)[0]
    return concat(
        regexp_extract(text, f"^[{_SEPARATORS}]*", 0), array_join(remaining, "")
    )
