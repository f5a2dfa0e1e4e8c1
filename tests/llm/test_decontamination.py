import pytest

from tests.comparing import assert_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    collect_ids_and_texts,
    generate_text,
    fetch_sql_rows,
)
from tickloom.llm import queries
from tickloom.llm.decontamination import (
    build_contamination_report,
    drop_contaminated,
    remove_benchmark_spans,
)

BENCHMARK_WORDS = generate_text(100, 15).split()


def make_benchmark_df(spark, *items: tuple):
    return spark.createDataFrame(list(items), "item_id long, text string")


def test_overlap_matches_reference_sql(spark, archive):
    expected = fetch_sql_rows(archive, queries.BENCHMARK_OVERLAP_SQL)
    assert any(row[-1] for row in expected)
    assert_rows(queries.benchmark_overlap(spark, archive), expected)


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**20])
def test_broadcast_and_shuffle_joins_find_same_matches(spark, max_broadcast_bytes):
    benchmark_df = make_benchmark_df(
        spark,
        (1, " ".join(BENCHMARK_WORDS)),
        (2, "Où? X"),
        (3, "où x"),
        (4, "..."),
        (5, None),
        (None, "solo"),
    )
    cases = {
        "-".join(BENCHMARK_WORDS).upper(): (15, 15, [1], True),
        " ".join(BENCHMARK_WORDS[:12]): (12, 0, [], False),
        " ".join([*BENCHMARK_WORDS[1:14], "0", *BENCHMARK_WORDS[2:]]): (
            27,
            26,
            [1],
            True,
        ),
        "où_x" + " 0" * 38: (40, 2, [2, 3], True),
        "0 " * 39 + "où x": (41, 2, [2, 3], False),
        "OÙ x où": (3, 0, [], False),
        "solo": (1, 1, [], True),
        None: (0, 0, [], False),
    }
    report_df = build_contamination_report(
        make_documents_df(spark, enumerate(cases)),
        benchmark_df,
        max_broadcast_bytes=max_broadcast_bytes,
    )
    assert_rows(
        report_df.drop("text_hash", "spans"),
        [(doc_id, *row) for doc_id, row in enumerate(cases.values())],
    )


def test_skewed_ngram_uses_salted_join(spark, plan_of):
    rows = [
        (i, "Dear reader, the red fox ran" if i % 3 == 0 else f"Dear reader, red {i}")
        for i in range(3000)
    ]
    report_df = build_contamination_report(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, (1, "red fox")),
        max_broadcast_bytes=0,
    )
    assert "salt" in plan_of(report_df)
    assert_rows(
        report_df.select("doc_id", "n_hit"),
        [(i, 0 if i % 3 else 2) for i in range(3000)],
    )


def test_span_removal_preserves_remaining_text(spark):
    cases = {
        "  Keep, RED fox! Née red-fox\nred fox End.": "  Keep, Née End.",
        "red fox": "",
        "Red, no fox": "Red, no fox",
    }
    cleaned_df = remove_benchmark_spans(
        make_documents_df(spark, enumerate(cases)),
        make_benchmark_df(spark, (1, "red fox")),
    )
    assert_rows(cleaned_df.select("doc_id", "text"), enumerate(cases.values()))


def test_plan_uses_broadcast_join_without_python_udfs(spark, tiny_archive, plan_of):
    plan = plan_of(queries.benchmark_overlap(spark, tiny_archive))
    assert (
        "BroadcastHashJoin [window_hash" in plan
        and "SortMergeJoin" not in plan
        and "Python" not in plan
    )


def test_edge_case_rows(spark, odd_docs):
    benchmark_df = make_benchmark_df(
        spark, (1, EDGE_CASE_ROWS[3][1]), (2, EDGE_CASE_ROWS[5][1]), (3, LONG_TEXT)
    )
    clean_rows = [EDGE_CASE_ROWS[i] for i in (0, 1, 2, 6, 7, 9)]
    assert_rows(
        collect_ids_and_texts(drop_contaminated(odd_docs, benchmark_df)), clean_rows
    )
    stripped_rows = collect_ids_and_texts(
        remove_benchmark_spans(odd_docs, benchmark_df)
    )
    assert_rows(
        [row for row in stripped_rows if row[0] != 10],
        clean_rows + [(doc_id, "") for doc_id in (4, 4, 5, None, 9)],
    )


def test_empty_documents_or_benchmark(spark, no_docs, odd_docs):
    assert (
        collect_ids_and_texts(
            drop_contaminated(no_docs, make_benchmark_df(spark, (1, "a")))
        )
        == []
    )
    assert_rows(
        collect_ids_and_texts(drop_contaminated(odd_docs, make_benchmark_df(spark))),
        EDGE_CASE_ROWS,
    )
