"""Test word lookup and word counts against dict-based reference implementations."""

from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpus import make_documents_df
from tickloom.llm import word_counts
from tickloom.llm.word_index import WordIndex

# Synthetic words that differ only in length, a trailing byte or a control character.
SIMILAR_WORDS = [
    stem * length + suffix
    for stem in "aé語"
    for length in range(1, 20)
    for suffix in ("", "b", "\x00", "\x1f\xa0")
]


@pytest.mark.parametrize(
    "listed",
    [[], ["a"], SIMILAR_WORDS[::3], [*SIMILAR_WORDS, *map(str, range(0, 40_000, 2))]],
)
@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
def test_lookup_finds_exactly_the_indexed_words(listed, kind):
    index = WordIndex(pa.array(listed, kind))
    word_ids = {word: i for i, word in enumerate(listed)}
    words = ["", *SIMILAR_WORDS, *map(str, range(40_000)), *SIMILAR_WORDS]
    assert index.find(pa.array(["skipped", *words], kind)[1:]).tolist() == [
        word_ids.get(word, -1) for word in words
    ]
    assert index.find(pa.array([], kind)).tolist() == []


def test_counts_are_exact_across_batches_and_partition_groups(spark, monkeypatch):
    monkeypatch.setattr(word_counts, "_BYTES_AT_ONCE", 500)
    monkeypatch.setattr(word_counts, "_PARTITIONS_PER_GROUP", 2)
    texts = [
        "",
        " \t\n" * 400,
        "The\x0bTHE\rthe",
        *(" ".join(SIMILAR_WORDS[::step]) for step in range(1, 30)),
    ]
    counts = word_counts.count_words(
        make_documents_df(spark, enumerate(texts)).repartition(5)
    ).collect()
    expected = Counter(
        word.decode() for text in texts for word in text.encode().lower().split()
    )
    assert sorted(map(tuple, counts)) == sorted(expected.items())


def test_blank_texts_have_no_words(spark):
    assert (
        word_counts.count_words(
            make_documents_df(spark, [(1, ""), (2, " \n")])
        ).collect()
        == []
    )
