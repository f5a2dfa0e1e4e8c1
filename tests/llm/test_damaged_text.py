"""Tests for invalid UTF-8, which occurs in web crawls and passes through Parquet. The malformed texts are synthetic."""

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import generate_text
from tickloom.llm import cli
from tickloom.llm.text import ascii_lower
from tickloom.plans.workspace import materialize_parquet

MALFORMED_BYTES = [
    b"\xff\xfe",
    b"caf\xc3",
    b"\xed\xa0\x80",
    b"\x80\x80",
    b"\x00\x1a",
    b"\xf0\x9f\x98",
]
MALFORMED_TEXTS = [
    text
    for seed, bad_bytes in enumerate(MALFORMED_BYTES)
    for text in (
        bad_bytes,
        b"User: %b %b\nAssistant: %b"
        % (bad_bytes, generate_text(seed, 20).encode(), bad_bytes),
    )
]


@pytest.fixture(scope="module")
def damaged(spark):
    text = col("raw").cast("string")
    doc_id = col("doc_id")
    raw_df = spark.createDataFrame(
        list(enumerate(MALFORMED_TEXTS)), "doc_id long, raw binary"
    ).coalesce(1)
    metadata = {
        "url": lit("http://a.example/"),
        "source": lit("web"),
        "lang": lit("en"),
    }
    return materialize_parquet(
        raw_df.withColumns(
            {"text": text, "html": text, "page_id": doc_id, **metadata}
        ).drop("raw")
    )


def make_benchmark_df(docs):
    return docs.select(col("doc_id").alias("item_id"), "text").filter("item_id = 1")


@pytest.mark.parametrize(
    "run",
    [
        cli.extract_html,
        cli.format_chats,
        cli.dedup_exact,
        cli.dedup_near,
        cli.dedup_lines,
        cli.redact_secrets,
        pytest.param(
            lambda docs: cli.filter_quality(
                docs, docs.selectExpr("doc_id", "1 AS quality")
            ),
            id="quality",
        ),
        pytest.param(
            lambda docs: cli.cut_benchmark(docs, make_benchmark_df(docs)),
            id="cut_benchmark",
        ),
        pytest.param(lambda docs: cli.score(docs, docs), id="score"),
        pytest.param(
            lambda docs: cli.mix(docs, token_share=1, topic_column="lang"), id="mix"
        ),
    ],
)
def test_jobs_handle_malformed_text_without_dropping_rows(damaged, run):
    assert materialize_parquet(run(damaged)).count() == len(MALFORMED_TEXTS)


def test_ascii_lower_preserves_malformed_bytes(damaged):
    lowercased_df = damaged.orderBy("doc_id").select(
        ascii_lower(col("text")).cast("binary")
    )
    assert [bytes(text) for (text,) in lowercased_df.collect()] == [
        text.lower() for text in MALFORMED_TEXTS
    ]
