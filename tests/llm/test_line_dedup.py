import random

import duckdb
import pyarrow as pa
import pytest

from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    collect_ids_and_texts,
    generate_text,
    read_table_rows,
)
from tickloom.llm import queries
from tickloom.llm.line_dedup import deduplicate_lines, remove_duplicate_lines


def deduplicate_brute_force(
    rows: list[tuple[int, str]], max_edits: int = 1
) -> list[tuple]:
    """Deduplicate lines by computing the edit distance for every pair of sufficiently similar length."""
    line_records = [
        (doc_id, line_no, line.strip(" \t\r"))
        for doc_id, text in sorted(rows)
        for line_no, line in enumerate(text.split("\n"))
    ]
    # DuckDB measures edit distance in bytes, so first map each character to a unique single byte.
    char_codes = {
        ord(character): code
        for code, character in enumerate(
            set("".join(line for *_, line in line_records)), 1
        )
    }
    assert len(char_codes) < 128
    connection = duckdb.connect()
    connection.register(
        "lines",
        pa.table(
            {
                "n": range(len(line_records)),
                "line": [record[2].translate(char_codes) for record in line_records],
            }
        ),
    )
    duplicates = connection.execute(
        f"""SELECT DISTINCT a.n FROM lines a, lines b WHERE b.n < a.n AND a.line <> '' AND CASE
            WHEN least(len(a.line), len(b.line)) < 10 THEN a.line = b.line
            WHEN abs(len(a.line) - len(b.line)) > {max_edits} THEN false
            ELSE levenshtein(a.line, b.line) <= {max_edits} END"""
    )
    duplicate_keys = {line_records[n][:2] for (n,) in duplicates.fetchall()}
    results = []
    for doc_id, text in rows:
        lines = text.split("\n")
        retained_lines = [
            line
            for line_no, line in enumerate(lines)
            if (doc_id, line_no) not in duplicate_keys
        ]
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


def apply_random_edits(line: str, rng: random.Random) -> str:
    for _ in range(rng.randint(0, 3)):
        position = rng.choice(
            [0, len(line), rng.randint(0, len(line)), rng.randint(0, len(line))]
        )
        line = (
            line[:position]
            + rng.choice(["", "a", "é", "\U0001f600"])
            + line[position + rng.randint(0, 1) :]
        )
    return line


def test_corpus_deduplication_matches_brute_force(spark, tiny_archive):
    expected = deduplicate_brute_force(
        read_table_rows(tiny_archive, "documents", "doc_id", "text")
    )
    assert_rows(queries.deduplicated_lines(spark, tiny_archive), expected)


@pytest.mark.parametrize("max_edits, longest", [(0, 20), (1, 70), (2, 18)])
def test_random_edits_at_every_length_match_brute_force(spark, max_edits, longest):
    rng = random.Random(max_edits)
    originals = ["".join(rng.choices("abc ", k=length)) for length in range(longest)]
    rows = [
        (
            doc_id,
            "\n".join(apply_random_edits(rng.choice(originals), rng) for _ in range(8)),
        )
        for doc_id in range(2 * longest)
    ]
    assert_rows(
        deduplicate_lines(make_documents_df(spark, rows), max_edits),
        deduplicate_brute_force(rows, max_edits),
    )


def test_detects_single_edit_at_every_position(spark):
    pairs = []
    for length in (16, 17, 63, 64, 65):
        for position in range(length):
            for replacement, num_deleted in (("", 1), ("#", 1), ("#", 0)):
                line = generate_text(len(pairs), 40).replace(" ", "_")[:length]
                pairs.append(
                    (
                        line,
                        line[:position] + replacement + line[position + num_deleted :],
                    )
                )
    deduped_df = deduplicate_lines(
        make_documents_df(spark, enumerate(map("\n".join, pairs)))
    )
    assert_rows(
        deduped_df,
        [(doc_id, original, 2, 1) for doc_id, (original, _) in enumerate(pairs)],
    )


def test_boilerplate_lines_in_every_document_are_kept_once(spark):
    rows = [
        (i, f"{generate_text(i, 5)}\nvisitor number {i:04d} today\nAll rights reserved")
        for i in range(3000)
    ]
    removal_counts_df = (
        deduplicate_lines(make_documents_df(spark, rows)).groupBy("n_removed").count()
    )
    assert_rows(removal_counts_df, [(0, 1), (2, 2999)])


def test_edge_case_rows(odd_docs):
    overrides = {1: (None, 0, 0), 3: (" \t\n", 2, 0), 4: ("", 1, 1), 10: ("", 1, 1)}
    expected = [
        (doc_id, *overrides.get(doc_id, (text, 1, 0)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(deduplicate_lines(odd_docs), expected)
    assert_rows(
        collect_ids_and_texts(remove_duplicate_lines(odd_docs)),
        [row[:2] for row in expected],
    )


def test_empty_input(no_docs):
    assert (
        deduplicate_lines(no_docs).collect()
        == collect_ids_and_texts(remove_duplicate_lines(no_docs))
        == []
    )
