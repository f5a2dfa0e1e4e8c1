from pyspark.sql.functions import col, lit, raise_error, when

from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    collect_ids_and_texts,
    fetch_sql_rows,
)
from tickloom.llm import exact_dedup, joins, queries
from tickloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates

SHARED_PREFIX = "x" * 200


def test_duplicate_groups_match_reference_sql(spark, archive):
    assert_rows(
        queries.exact_duplicate_groups(spark, archive),
        fetch_sql_rows(archive, queries.EXACT_COPY_GROUPS_SQL),
    )


def test_saturated_bloom_filter_does_not_change_results(
    spark, tiny_archive, monkeypatch
):
    monkeypatch.setattr(joins, "SIEVE_BITS", 64)
    assert_rows(
        queries.exact_duplicate_groups(spark, tiny_archive),
        fetch_sql_rows(tiny_archive, queries.EXACT_COPY_GROUPS_SQL),
    )


def test_ignores_only_ascii_case_and_compares_beyond_prefix(spark):
    texts = [
        "Éa",
        "ÉA",
        "éa",
        SHARED_PREFIX + "a",
        SHARED_PREFIX + "b",
        SHARED_PREFIX.upper() + "A",
    ]
    expected = [
        (0, 1, 2, False),
        (1, 1, 2, True),
        (2, 2, 1, True),
        (3, 5, 2, False),
        (4, 4, 1, True),
        (5, 5, 2, True),
    ]
    assert_rows(
        find_exact_duplicates(make_documents_df(spark, enumerate(texts))), expected
    )


def test_skips_full_hash_for_unique_length_or_prefix(spark, monkeypatch):
    digest = when(col("text") == "twin", exact_dedup.normalised_sha256()).otherwise(
        raise_error(lit("hashed"))
    )
    monkeypatch.setattr(exact_dedup, "normalised_sha256", lambda: digest)
    groups_df = find_exact_duplicates(
        make_documents_df(spark, enumerate(["twin", "twin", "four", "longer"]))
    )
    assert_rows(groups_df.select("doc_id", "keep_id"), [(0, 1), (1, 1), (2, 2), (3, 3)])


def test_edge_case_rows(odd_docs):
    duplicate_rows = [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (4, 4, 3, True),
        (4, 4, 3, True),
        (None, 4, 3, False),
    ]
    unique_rows = [(doc_id, doc_id, 1, True) for doc_id in (3, 5, 5, None, -8, 9, 10)]
    assert_rows(find_exact_duplicates(odd_docs), duplicate_rows + unique_rows)
    assert_rows(
        collect_ids_and_texts(drop_exact_duplicates(odd_docs)),
        set(EDGE_CASE_ROWS) - {EDGE_CASE_ROWS[0], EDGE_CASE_ROWS[8]},
    )


def test_empty_input(no_docs):
    assert (
        find_exact_duplicates(no_docs).collect()
        == collect_ids_and_texts(drop_exact_duplicates(no_docs))
        == []
    )
