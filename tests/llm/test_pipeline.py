import shutil

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents_df,
    make_documents_table,
    collect_ids_and_texts,
    fetch_sql_rows,
    read_table_rows,
    with_conflicting_columns,
)
from tickloom.llm.queries import BENCHMARK_OVERLAP_SQL
from tickloom.plans.workspace import materialize_parquet, workspaces_inside

JUNK = -1
EXACT_COPY = -2
NEAR_COPY = 10**9
LEAK = 10**9 + 1


@pytest.fixture(scope="module")
def survivors(spark, archive) -> list[list[tuple]]:
    """The input rows and each stage's output, with edge cases and one synthetic row per filter added to the input."""
    texts = dict(read_table_rows(archive, "documents", "doc_id", "text"))
    clean_texts = [
        texts[doc_id]
        for doc_id, quality in read_table_rows(archive, "labels", "doc_id", "quality")
        if quality
    ]
    first, second, third = [
        text for text in clean_texts if text.isascii() and 1500 < len(text) < 2500
    ][:3]
    benchmark_text = max(
        (text for (text,) in read_table_rows(archive, "benchmark", "text")), key=len
    )
    injected = {
        JUNK: "BUY!! NOW!! " * 100,
        EXACT_COPY: first[0].lower() + first[1:],
        NEAR_COPY: second.replace(" ", "  ", 1),
        LEAK: f"{third[:800]} {benchmark_text}",
    }
    snapshots = [
        [
            *texts.items(),
            *injected.items(),
            *((doc_id and doc_id + 10**6, text) for doc_id, text in EDGE_CASE_ROWS),
        ]
    ]
    docs = with_conflicting_columns(make_documents_df(spark, snapshots[0]))
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize_parquet(stage(spark, docs, archive))
        snapshots.append(collect_ids_and_texts(docs))
    return snapshots


def test_each_stage_drops_its_injected_row_without_modifying_others(survivors):
    for before, after, doc_id in zip(
        survivors, survivors[1:], (JUNK, EXACT_COPY, NEAR_COPY, LEAK)
    ):
        assert (
            set(after) < set(before)
            and doc_id in dict(before)
            and doc_id not in dict(after)
        )
    assert (
        set(survivors[-1]) < set(survivors[-2])
        and 0.4 < len(survivors[-1]) / len(survivors[-2]) < 0.65
    )


def test_filters_keep_clean_documents(archive, survivors):
    clean_ids = {
        doc_id
        for doc_id, quality in read_table_rows(archive, "labels", "doc_id", "quality")
        if quality
    }
    assert len(clean_ids - dict(survivors[1]).keys()) <= len(clean_ids) / 100
    contaminated_ids = {
        row[0] for row in fetch_sql_rows(archive, BENCHMARK_OVERLAP_SQL) if row[-1]
    } | {LEAK}
    assert dict(survivors[4]).keys() == dict(survivors[3]).keys() - contaminated_ids


def test_run_cleans_up_intermediate_outputs(spark, tiny_archive, tmp_path):
    with workspaces_inside(str(tmp_path)):
        result = corpus_pipeline.run(spark, tiny_archive)
    assert [folder.name.partition("-")[0] for folder in tmp_path.iterdir()] == [
        "source_mixing"
    ]
    output_rows = {row[:2] for row in result.collect()}
    assert output_rows and output_rows < set(
        read_table_rows(tiny_archive, "documents", "doc_id", "text")
    )


def test_empty_corpus_passes_through_all_stages(spark, tiny_archive, tmp_path):
    pq.write_table(make_documents_table([]), tmp_path / "documents.parquet")
    for table in ("labels", "benchmark"):
        shutil.copy(f"{tiny_archive}/{table}.parquet", tmp_path)
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (result.columns, result.count()) == (DOCUMENTS_SCHEMA.names, 0)
