"""Queries that apply the corpus operators to a directory of Parquet tables, some with equivalent DuckDB SQL.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    format_string,
    sha2,
    size,
    sort_array,
    transform,
)

from tickloom.llm.decontamination import build_contamination_report
from tickloom.llm.exact_dedup import find_exact_duplicates, normalised_sha256
from tickloom.llm.language_model import score_texts, train_language_model
from tickloom.llm.line_dedup import deduplicate_lines
from tickloom.llm.mixing import build_mixing_plan
from tickloom.llm.quality import fit_quality_model, score_quality
from tickloom.llm.sampling import in_fold
from tickloom.llm.secret_scan import find_secrets, train_secret_tagger
from tickloom.llm.simhash import find_near_duplicates
from tickloom.llm.site_templates import extract_main_text

_LOWERED_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{table_name}.parquet")


def read_training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the labels, excluding the one fold in five held out to evaluate the quality classifier."""
    return read_table(spark, corpus_dir, "labels").filter(~in_fold("doc_id", 5, 0))


def simhash_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    fingerprint = format_string("%016x", "fingerprint").alias("fingerprint")
    return find_near_duplicates(read_table(spark, corpus_dir, "documents")).select(
        "doc_id", fingerprint, "component_id"
    )


def deduplicated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove from each document any line within edit distance 1 of an earlier line in the corpus."""
    return deduplicate_lines(read_table(spark, corpus_dir, "documents"))


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label, if any, was held out of training."""
    docs = read_table(spark, corpus_dir, "documents")
    scored = score_quality(
        docs, fit_quality_model(docs, read_training_labels(spark, corpus_dir))
    )
    return scored.select(
        "doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score", "predicted"
    )


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    docs, benchmark = (
        read_table(spark, corpus_dir, table_name)
        for table_name in ("documents", "benchmark")
    )
    report = build_contamination_report(docs, benchmark)
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_OVERLAP_SQL = rf"""
WITH items AS (
    SELECT item_id, regexp_extract_all({_LOWERED_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM benchmark
), texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERED_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), windows AS (
    SELECT item_id, least(len(words), 13) AS n,
           unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))]) AS phrase
    FROM items WHERE len(words) > 0
), positions AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM texts
), ahead AS (
    SELECT doc_id, i, list(word) OVER onward AS words
    FROM positions WINDOW onward AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), phrases AS (
    SELECT doc_id, i, array_to_string(words[1:n], ' ') AS phrase FROM ahead, (SELECT DISTINCT n FROM windows)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(i, i + n)) AS hit FROM phrases JOIN windows USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""


def exact_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text digest and the id retained from its exact-duplicate group."""
    return find_exact_duplicates(
        read_table(spark, corpus_dir, "documents"),
        normalised_sha256().alias("text_sha256"),
    )


EXACT_COPY_GROUPS_SQL = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
       sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERED_SQL} AS lowered FROM documents)
WINDOW same AS (PARTITION BY lowered)
"""


def source_mixture(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return per-document probabilities and outcomes for a 50% token sample upweighting rare sources, languages and topics."""
    return build_mixing_plan(read_table(spark, corpus_dir, "documents")).drop(
        "text_hash"
    )


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model and a baseline, both trained on six of seven folds."""
    docs = read_table(spark, corpus_dir, "documents")
    is_held_out = in_fold("doc_id", 7, 2)
    scored = score_texts(docs, train_language_model(docs.filter(~is_held_out)))
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), *scored.drop("doc_id").columns
    )


def secret_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, with counts and a digest of the pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    docs = read_table(spark, corpus_dir, "documents")
    pattern_kinds = ("assign", "access", "hex")
    return find_secrets(docs, train_secret_tagger(docs)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each page's main content as plain text, with the site template removed."""
    return extract_main_text(read_table(spark, corpus_dir, "pages"))
