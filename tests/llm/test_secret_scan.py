"""All credentials in this file are fake test data."""

import hashlib
import re

import pytest

from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    collect_ids_and_texts,
    read_table_rows,
)
from tickloom.llm import queries, secret_scan
from tickloom.llm.secret_examples import generate_secret_examples
from tickloom.llm.secret_scan import (
    find_secrets,
    sample_benign_passages,
    find_pattern_spans,
    redact_secrets,
    scan_texts,
    find_tagged_spans,
    train_secret_tagger,
)

# Secret kind -> (regex, capture group to check, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
RANDOM_KEY = "Zq8Lm2Xv9TbR4kWy7NcE1uHd6PsG3jAf"


def find_reference_matches(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark, tiny_archive):
    return train_secret_tagger(queries.read_table(spark, tiny_archive, "documents"))


def test_corpus_scan_reports_all_pattern_spans_with_few_false_positives(spark, archive):
    texts = dict(read_table_rows(archive, "documents", "doc_id", "text"))
    rows = queries.secret_spans(spark, archive).collect()
    assert len(rows) == len(texts) and any(row.n_assign for row in rows)
    for row in rows:
        expected = [
            f"{kind}:{start}:{end}"
            for kind, start, end in find_reference_matches(texts[row.doc_id])
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in expected) for kind in PATTERNS
        )
        assert [
            span for span in row.spans.split(",") if span and not span.startswith("crf")
        ] == expected
    assert sum("crf" in row.spans for row in rows) <= len(rows) / 200


@pytest.mark.parametrize(
    "text",
    [
        "token=short secret: 'secret=abcdef'",
        "token=token: abcdefg",
        '\U0001f600é {"API_KEY"  :  "' + "ab" * 12 + '"}',
        "ſecret=abcdefg toKen=abcdefg passwd\t=abcdefg",
        "AKIA" + "X" * 15 + " xAKIAAKIA" + "7" * 12,
        "f" * 23 + "-" + "F" * 24 + "0" * 24,
    ],
)
def test_pattern_boundary_cases(text):
    assert find_pattern_spans(text) == find_reference_matches(text)


def test_detects_held_out_secrets_with_exact_offsets(archive, tagger):
    passages = [
        text
        for (text,) in read_table_rows(archive, "documents", "text")[-200:]
        if not find_pattern_spans(text)
    ]
    examples = generate_secret_examples(passages, 1500, seed=99)
    expected = {
        (i, *span) for i, example in enumerate(examples) for span in example.spans
    }
    tagged_spans = find_tagged_spans([example.text for example in examples], tagger)
    predicted = {
        (i, span.start, span.end)
        for i, spans in enumerate(tagged_spans)
        for span in spans
    }
    assert len(predicted & expected) > 0.9 * max(len(predicted), len(expected))


def test_tagger_uses_token_shape_context_and_code_point_offsets(tagger):
    cases = {
        f"née \U0001f600 sent {RANDOM_KEY} to us": [RANDOM_KEY],
        "host = db1\npwd = Tr0ub4dor77\nport = 5432": ["Tr0ub4dor77"],
        "user = robin77\nmail robin.7@mail.example.com on 2024-01-02T03:04:05Z, card 4000123412341234": [],
    }
    for text, spans in zip(cases, scan_texts(list(cases), tagger)):
        assert [text[span.start : span.end] for span in spans] == cases[text]
        assert scan_texts([text], tagger) == [spans]


def test_redaction_merges_overlapping_spans(spark, tagger):
    docs = make_documents_df(spark, [(1, f"é token={'a1' * 16} and {RANDOM_KEY} too")])
    assert redact_secrets(docs, tagger).first().text == "é [SECRET] and [SECRET] too"


def test_edge_case_rows(odd_docs):
    tagger = train_secret_tagger(odd_docs, examples=1000)
    assert_rows(
        find_secrets(odd_docs, tagger), [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS]
    )
    assert_rows(collect_ids_and_texts(redact_secrets(odd_docs, tagger)), EDGE_CASE_ROWS)


def test_empty_input(no_docs):
    assert (
        find_secrets(no_docs, train_secret_tagger(no_docs, examples=100)).collect()
        == []
    )


def test_training_samples_passages_throughout_documents(spark, monkeypatch):
    text = "".join(f"depth{section} " * 200 for section in range(10))
    monkeypatch.setattr(
        secret_scan,
        "fit_secret_tagger",
        lambda examples: " ".join(text for text, _ in examples),
    )
    training_text = train_secret_tagger(
        make_documents_df(spark, enumerate([text] * 200))
    )
    assert set(text.split()) <= set(training_text.split())


def test_benign_passages_exclude_partial_secrets(spark):
    text = f"{'~ ' * 30}password={RANDOM_KEY}{' ~' * 30}"
    passages = sample_benign_passages(
        make_documents_df(spark, enumerate([text] * 200)), passage_chars=20
    )
    assert set(passages) == {"~ " * 10, " ~" * 10}
