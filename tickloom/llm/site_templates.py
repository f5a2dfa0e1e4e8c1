"""Extracts the main text of web pages by removing site template boilerplate.

Every element subtree is hashed, Spark counts the distinct pages per host that contain each hash, and recurring
subtrees are removed (Gibson et al., "The Volume and Evolution of Web Page Templates", 2005). Non-recurring
boilerplate, such as reader comments or that of a single-page site, is then removed using markup heuristics.

Only hashes are aggregated, and pages are never grouped by host, so large sites do not cause task skew. Pages are
joined to their templates in a single shuffle, as compressed text with the markup stripped.
"""

import json
import zlib
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    collect_set,
    count_distinct,
    explode,
    length,
    lit,
    lower,
    regexp_extract,
    when,
    xxhash64,
    zeroifnull,
)

from tickloom.llm.joins import salted_join, find_duplicate_keys, apply_bloom_filter
from tickloom.llm.page_layout import PageDraft, Page
from tickloom.llm.text import decodable_text
from tickloom.plans.workspace import materialize_parquet

_HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]+)"


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for classifying a subtree as part of a site template.

    A subtree outside the main content must appear on at least ``min_pages`` pages of its host. One inside it must also
    appear on at least ``min_content_share`` of the host's pages, or meet both thresholds among those with the same
    layout (the tag path to the content). Pages with identical main text count once, so that a heavily duplicated
    article is not mistaken for a template. If ``use_markup`` is false, only recurring subtrees are removed.
    """

    min_pages: int = 3
    min_content_share: float = 0.8
    use_markup: bool = True

    def __post_init__(self) -> None:
        if self.min_pages < 2:
            raise ValueError("min_pages must be at least 2")


def extract_main_text(
    pages: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Return the main ``text`` and its ``n_chars`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    Text blocks stay in document order, with character references decoded and whitespace collapsed to single spaces.
    ``n_recurring`` counts the page's subtrees that recur on its host. Null or textless HTML yields an empty string.
    Pages whose URL is null or has no host belong to no site and are cleaned using markup heuristics only.
    """
    host = lower(regexp_extract("url", _HOST_PATTERN, 1))
    keyed_pages = pages.select(
        "page_id",
        "url",
        decodable_text("html").alias("html"),
        when(host != "", xxhash64(host)).alias("site"),
        xxhash64("page_id", "url", "html").alias("page_key"),
    )
    outlines = keyed_pages.filter(col("site").isNotNull()).select(
        "page_key", "site", _extract_outline(rule).alias("outline")
    )
    templates = _find_page_templates(
        materialize_parquet(
            outlines.select("page_key", "site", "outline.*"), "outlines"
        ),
        rule,
    )

    n_recurring = zeroifnull(array_size("recurring")).cast("long").alias("n_recurring")
    drafts = keyed_pages.select(
        "page_id", "url", "page_key", _packed_draft(rule).alias("draft")
    )
    joined = drafts.join(
        materialize_parquet(templates, "templates").hint("shuffle_hash"),
        "page_key",
        "left",
    )
    texts = joined.withColumn("text", _main_text())
    return texts.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        n_recurring,
    )


def _find_page_templates(outlines: DataFrame, rule: TemplateRule) -> DataFrame:
    """Return the ``recurring`` subtree digests for each ``page_key``, and the subset that is ``site_wide``.

    Subtrees that meet the thresholds within a layout are treated as site-wide on pages with that layout.
    """
    n_pages = count_distinct("edition")
    subtrees = outlines.select(
        "page_key", "site", "layout", "edition", explode("digests").alias("digest")
    )
    # Digests are seeded with the site, so grouping by digest gives per-host counts.
    repeated = apply_bloom_filter(
        subtrees, find_duplicate_keys(subtrees, ["digest"]), ["digest"]
    )
    counts = find_duplicate_keys(repeated, ["site", "digest"], n_pages.alias("n_pages"))
    counts = counts.filter(col("n_pages") >= rule.min_pages).withColumnRenamed(
        "group_size", "occurrences"
    )

    has_multiple_layouts = (F.min("layout") < F.max("layout")).alias("is_varied")
    sites = find_duplicate_keys(
        outlines, ["site"], n_pages.alias("site_pages"), has_multiple_layouts
    )
    recurring = salted_join(counts, sites, ["site"], "digest").select(
        "digest",
        col("occurrences").alias("group_size"),
        (col("n_pages") / col("site_pages") >= rule.min_content_share).alias(
            "is_site_wide"
        ),
    )
    matches = salted_join(
        repeated.select("page_key", "digest"),
        materialize_parquet(recurring, "recurring"),
        ["digest"],
        "page_key",
    )
    # Skip single-layout sites, where per-layout counts would equal the per-site counts.
    multi_layout_sites = sites.filter("is_varied")
    if not multi_layout_sites.isEmpty():
        layout_matches = _find_layout_templates(
            apply_bloom_filter(outlines, multi_layout_sites, ["site"]),
            apply_bloom_filter(repeated, multi_layout_sites, ["site"]),
            rule,
        )
        matches = matches.unionByName(
            layout_matches.withColumn("is_site_wide", lit(True)),
            allowMissingColumns=True,
        )
    return matches.groupBy("page_key").agg(
        collect_set("digest").alias("recurring"),
        collect_set(when(col("is_site_wide"), col("digest"))).alias("site_wide"),
    )


def _find_layout_templates(
    outlines: DataFrame, subtrees: DataFrame, rule: TemplateRule
) -> DataFrame:
    """Return ``page_key`` and ``digest`` for the ``subtrees`` that meet both thresholds within their page's layout."""
    n_pages = count_distinct("edition")
    keys = ["layout", "digest"]
    # Layout hashes are also seeded with the site.
    layouts = find_duplicate_keys(outlines, ["layout"], n_pages.alias("layout_pages"))
    counts = find_duplicate_keys(subtrees, keys, n_pages.alias("n_pages"))
    counts = counts.filter(col("n_pages") >= rule.min_pages).withColumnRenamed(
        "group_size", "occurrences"
    )
    counts_with_totals = salted_join(counts, layouts, ["layout"], "digest")
    templates = counts_with_totals.filter(
        col("n_pages") / col("layout_pages") >= rule.min_content_share
    )
    templates = materialize_parquet(
        templates.select(*keys, col("occurrences").alias("group_size")), "prevailing"
    )
    candidates = apply_bloom_filter(subtrees.select("page_key", *keys), templates, keys)
    return salted_join(candidates, templates, keys, "page_key").select(
        "page_key", "digest"
    )


def _parse_page(html: pa.Scalar, site: pa.Scalar, rule: TemplateRule) -> Page:
    return Page(html.as_py(), (site.as_py() or 0) % 2**64, rule.use_markup)


def _extract_outline(rule: TemplateRule) -> Column:
    """Return a struct of a page's main text hash (``edition``), ``layout`` hash and subtree ``digests``."""

    @arrow_udf("edition long, layout long, digests array<long>")
    def outline_udf(htmls: pa.Array, sites: pa.Array) -> pa.Array:
        text_hashes, layouts, digests = [], [], []
        for html, site in zip(htmls, sites):
            page = _parse_page(html, site, rule)
            text_hashes.append(
                xxhash.xxh64_intdigest(page.draft().text().encode()) >> 1
            )
            layouts.append(page.layout >> 1)
            digests.append(list({element.digest for element in page.elements}))
        fields = (
            pa.array(text_hashes, pa.int64()),
            pa.array(layouts, pa.int64()),
            pa.array(digests, pa.list_(pa.int64())),
        )
        return pa.StructArray.from_arrays(fields, ["edition", "layout", "digests"])

    return outline_udf("html", "site")


def _packed_draft(rule: TemplateRule) -> Column:
    @arrow_udf("binary")
    def serialize_udf(htmls: pa.Array, sites: pa.Array) -> pa.Array:
        drafts = (
            _parse_page(html, site, rule).draft() for html, site in zip(htmls, sites)
        )
        encoded = (json.dumps(draft, ensure_ascii=False).encode() for draft in drafts)
        return pa.array(map(zlib.compress, encoded), pa.binary())

    return serialize_udf("html", "site")


def _main_text() -> Column:
    @arrow_udf("string")
    def main_text_udf(
        drafts: pa.Array, recurring: pa.Array, site_wide: pa.Array
    ) -> pa.Array:
        texts = []
        for compressed, *digest_lists in zip(drafts, recurring, site_wide):
            draft = PageDraft(*json.loads(zlib.decompress(compressed.as_py())))
            texts.append(
                draft.text(*(set(digests.as_py() or ()) for digests in digest_lists))
            )
        return pa.array(texts, pa.string())

    return main_text_udf("draft", "recurring", "site_wide")
