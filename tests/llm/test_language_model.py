import math
import tracemalloc
import zlib
from collections import Counter
from itertools import pairwise
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, read_table_rows
from tickloom.llm import language_model, queries
from tickloom.llm.adam import Adam
from tickloom.llm.attention import (
    BOUNDARY,
    PADDING,
    Architecture,
    AttentionModel,
    BigramIndex,
)
from tickloom.llm.language_model import score_texts, train_language_model
from tickloom.llm.subwords import Lexicon, Tokenizer, read_ranks

SMALL_ARCHITECTURE = Architecture(
    context=6, stride=4, key_width=2, open_classes=4, paired_classes=2
)
END_TOKEN = None


def make_small_network(
    vocab_size: int, weights: np.ndarray | None = None
) -> AttentionModel:
    return AttentionModel(
        SMALL_ARCHITECTURE,
        BigramIndex(vocab_size, np.array([1, 1, 2]), np.array([1, 2, 1])),
        weights,
    )


def compute_baseline_scores(rows: list[tuple], train_rows: list[tuple]) -> list[tuple]:
    def tokenize(text: str | None) -> list:
        return [*(text or "").encode().lower().split(), END_TOKEN]

    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    total, results = counts.total(), []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        score = math.fsum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        results.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), total, score)
        )
    return results


@pytest.fixture(scope="module")
def corpus_scores(spark, archive):
    return queries.language_model_scores(spark, archive).toPandas()


def test_unigram_baseline_matches_reference_implementation(archive, corpus_scores):
    rows = read_table_rows(archive, "documents", "doc_id", "text")
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    assert set(corpus_scores.doc_id[~corpus_scores.held_out]) == {
        doc_id for doc_id, _ in train_rows
    }
    actual = corpus_scores[
        ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]
    ]
    assert_rows(
        actual.itertuples(index=False),
        compute_baseline_scores(rows, train_rows),
        tolerance=1e-8,
    )


def test_model_outperforms_subword_unigrams_on_held_out_data(archive, corpus_scores):
    held_out = corpus_scores[corpus_scores.held_out]
    texts = dict(read_table_rows(archive, "documents", "doc_id", "text"))
    words = [
        word.decode()
        for doc_id in held_out.doc_id
        for word in texts[doc_id].encode().lower().split()
    ]
    _, counts = np.unique(
        Tokenizer(read_ranks()).encode(pa.array(words))[0], return_counts=True
    )
    best_unigram_score = (counts * np.log10(counts / counts.sum())).sum()
    assert counts.sum() + len(held_out) == held_out.n_subwords.sum()
    assert held_out.score.sum() > 0.85 * best_unigram_score


def test_model_outperforms_word_baseline_on_held_out_data(spark, data_root):
    held_out = (
        queries.language_model_scores(spark, f"{data_root}/sf0.1")
        .where("held_out")
        .toPandas()
    )
    assert held_out.score.sum() > 0.97 * held_out.base_score.sum()


def test_bigrams_are_counted_within_words_only():
    words = pa.array(["abc", "c", "ab"])
    lexicon = Lexicon(
        words, np.array([5, 9, 2]), np.array([1, 2, 3, 3, 1, 2]), np.array([3, 1, 2])
    )
    assert list(zip(*lexicon.frequent_pairs(10))) == [(1, 2, 7), (2, 3, 5)]
    assert list(zip(*lexicon.frequent_pairs(1))) == [(1, 2, 7)]


def test_out_of_lexicon_words_contribute_subwords_and_bigrams(spark):
    words = ["the", "the", "zebrafish", "quixotic", "語言模型" * 5]
    model = train_language_model(
        make_documents_df(spark, [(1, " ".join(words))]), max_lexicon_words=1
    )
    ranks, model_ids, bigrams, lexicon_words, *_ = model.vocabulary.value
    encoded_words = [
        Tokenizer(ranks).encode(pa.array([word]))[0] for word in set(words)
    ]
    assert lexicon_words.to_pylist() == ["the"]
    assert (np.bincount(model_ids)[model_ids[np.concatenate(encoded_words)]] == 1).all()
    assert set(zip(*bigrams)) == {
        bigram for subwords in encoded_words for bigram in pairwise(model_ids[subwords])
    }


def test_averaged_model_learns_dependency_requiring_attention(spark):
    """The third word of each phrase repeats the first, so it cannot be predicted from the previous word alone."""
    rng = np.random.default_rng(0)
    texts = [
        " ".join(f"{pet} and {pet} ." for pet in rng.choice(["cat", "dog", "fox"], 150))
        for _ in range(800)
    ]
    model = train_language_model(
        make_documents_df(spark, enumerate(texts)).repartition(4)
    )
    scores_df = score_texts(
        make_documents_df(
            spark, enumerate(["cat and cat . " * 20, "cat and dog . " * 20])
        ),
        model,
    )
    match_score, mismatch_score = (
        row.score for row in scores_df.orderBy("doc_id").collect()
    )
    assert match_score > mismatch_score + 20


@pytest.mark.parametrize(
    "architecture",
    [SMALL_ARCHITECTURE, Architecture(), Architecture(context=5, stride=1)],
)
def test_sliding_windows_score_each_token_once_and_respect_document_boundaries(
    architecture,
):
    lengths = np.array([0, 1, 3, 4, 11, 12, 13, 50, 0])
    sequences = np.split(np.arange(1, lengths.sum() + 1), np.cumsum(lengths)[:-1])
    windows, counts = architecture.windows(np.concatenate(sequences), lengths)
    for tokens, doc_windows in zip(
        sequences, np.split(windows, np.cumsum(counts)[:-1])
    ):
        targets = doc_windows[:, -architecture.stride :].ravel()
        assert targets[targets != PADDING].tolist() == [*tokens, BOUNDARY]
        assert set(doc_windows.ravel()) <= {*tokens, BOUNDARY, PADDING}


def test_probabilities_are_normalised_and_causal():
    """Probabilities over all continuations sum to one only if no position attends to its target token."""
    continuations = (
        np.indices((3,) * SMALL_ARCHITECTURE.stride)
        .reshape(SMALL_ARCHITECTURE.stride, -1)
        .T
    )
    windows = np.hstack([np.tile([1, 2, 1], (len(continuations), 1)), continuations])
    assert (
        10 ** make_small_network(3).log10_probabilities(windows)
    ).sum() == pytest.approx(1, abs=1e-5)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    windows, _ = SMALL_ARCHITECTURE.windows(rng.integers(1, 5, 23), np.array([9, 14]))
    weights = 3 * make_small_network(5).weights

    def log_likelihood(perturbed_weights: np.ndarray) -> float:
        return make_small_network(5, perturbed_weights).log10_probabilities(
            windows
        ).sum() * math.log(10)

    numerical_gradient = [
        (log_likelihood(weights + step) - log_likelihood(weights - step)) / 0.02
        for step in 0.01 * np.eye(len(weights))
    ]
    assert make_small_network(5, weights).gradient(windows) == pytest.approx(
        numerical_gradient, abs=2e-3
    )


def test_subwords_round_trip_for_known_and_unknown_words():
    ranks = read_ranks()
    tokenizer = Tokenizer(ranks)
    pieces_by_rank = {rank: piece for piece, rank in ranks.items()}
    known_words = pa.array(["the", "naïve"])
    lexicon = Lexicon(known_words, np.array([2, 1]), *tokenizer.encode(known_words))
    encoded = lexicon.encode(
        pa.array([" The naïve\n  <|endoftext|> ", "", "É" * 300]), tokenizer
    )
    detokenized = [
        b"".join(map(pieces_by_rank.get, ids))
        for ids in np.split(encoded.subwords, np.cumsum(encoded.subwords_per_text))
    ]
    assert [text.decode() for text in detokenized[:-1]] == [
        " the naïve   <|endoftext|>",
        "",
        " " + "É" * 300,
    ]


def test_repeated_rare_word_is_tokenized_once():
    tokenizer = Tokenizer(read_ranks())
    known_words = pa.array(["absent", "the"])
    lexicon = Lexicon(known_words, np.array([1, 2]), *tokenizer.encode(known_words))
    tokenizer_spy = Mock(wraps=tokenizer)
    words = ["zebrafish", "the", "quixotic", "zebrafish"]
    encoded = lexicon.encode(pa.array([" ".join(words)] * 50), tokenizer_spy)
    assert [
        call.args[0].to_pylist() for call in tokenizer_spy.encode.call_args_list
    ] == [["zebrafish", "quixotic"]]
    assert (
        encoded.subwords.tolist() == tokenizer.encode(pa.array(words * 50))[0].tolist()
    )
    assert encoded.entries.tolist() == [-1, 1, -1, -1] * 50
    assert encoded.rare_words.to_pylist() == ["zebrafish", "quixotic", "zebrafish"] * 50


def test_bigram_lookup_is_exact_despite_hash_collisions():
    vocab_size = 600
    first_ids, second_ids = np.random.default_rng(2).integers(0, vocab_size, (2, 5000))
    is_indexed = np.zeros((vocab_size, vocab_size), bool)
    is_indexed[first_ids, second_ids] = is_indexed[:, BOUNDARY] = True
    expected = np.where(
        is_indexed, is_indexed.cumsum().reshape(vocab_size, vocab_size) - 1, -1
    )
    assert np.array_equal(
        BigramIndex(vocab_size, first_ids, second_ids).find(
            *np.indices((vocab_size, vocab_size))
        ),
        expected,
    )


def test_adam_step_updates_all_weights_without_full_copy():
    gradient = np.random.default_rng(3).normal(size=1_000_003).astype(np.float32)
    weights = np.zeros_like(gradient)
    lr_scales = np.linspace(0.1, 1, len(gradient), dtype=np.float32)
    optimiser = Adam(weights, lr_scales)
    tracemalloc.start()
    try:
        optimiser.ascend(gradient, 0.05)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < weights.nbytes / 2
    np.testing.assert_allclose(
        weights, 0.05 * lr_scales * gradient / np.sqrt(gradient**2 + 1e-4), rtol=1e-5
    )


def test_small_partitions_train_one_replica_per_core_and_cover_all_texts(
    spark, monkeypatch
):
    num_cores = spark.sparkContext.defaultParallelism
    mock_train_phase = Mock(side_effect=lambda model, texts, rate: model)
    monkeypatch.setattr(language_model, "_train_phase", mock_train_phase)
    docs = spark.range(600, numPartitions=3 * num_cores).selectExpr(
        "id AS doc_id", "concat('text ', id) AS text"
    )
    train_language_model(docs)
    phase_dfs = [call.args[1] for call in mock_train_phase.call_args_list]
    assert [df.rdd.getNumPartitions() for df in phase_dfs] == [num_cores] * 3
    assert Counter(row.text for df in phase_dfs for row in df.collect()) == {
        f"text {n}": 1 for n in range(600)
    }

    monkeypatch.setattr(language_model, "_WORDS_PER_TASK", 1)
    train_language_model(docs)
    assert mock_train_phase.call_args.args[1].rdd.getNumPartitions() == 3 * num_cores


def test_rare_word_count_lookup_uses_shuffled_hash_join(spark, plan_of):
    docs = make_documents_df(spark, [(1, "the the zebrafish"), (2, "quixotic")])
    plan = plan_of(score_texts(docs, train_language_model(docs, max_lexicon_words=1)))
    assert "ShuffledHashJoin [word" in plan


def test_edge_case_rows_with_mostly_out_of_lexicon_words(odd_docs):
    scores = score_texts(
        odd_docs, train_language_model(odd_docs, max_lexicon_words=500)
    ).collect()
    assert_rows(
        [row[:5] for row in scores],
        compute_baseline_scores(EDGE_CASE_ROWS, EDGE_CASE_ROWS),
        tolerance=1e-6,
    )
    assert all(-math.inf < row.score < 0 for row in scores)
    assert [row.score for row in scores if row.doc_id in (1, 2, 3)] == pytest.approx(
        [max(r.score for r in scores)] * 3
    )


def test_empty_training_and_scoring_input(spark, no_docs):
    model = train_language_model(no_docs)
    assert score_texts(no_docs, model).collect() == []
    (row,) = score_texts(make_documents_df(spark, [(1, "a b")]), model).collect()
    assert row[:5] == (1, 3, 0, 0, 0.0) and -math.inf < row.score < 0
