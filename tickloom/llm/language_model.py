"""Scores documents with a self-attention language model trained on the corpus itself.

Training runs for one epoch over all tokens, with the documents split across a few phases. In each phase, all tasks
start from the same weights and run Adam on their own partition, and Spark averages the results (federated
averaging, McMahan et al., 2017). Failed tasks are simply retried, and no text is shuffled.

A word unigram model with exact counts and add-one smoothing provides a baseline score. Null text is treated as
empty, and empty text consists of only the end token. Every copy of a repeated row is counted and scored. Invalid
UTF-8 bytes are decoded as U+FFFD.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from tickloom.llm.adam import Adam
from tickloom.llm.attention import BOUNDARY, Architecture, AttentionModel, BigramIndex
from tickloom.llm.batches import split_by_bytes, segment_sums
from tickloom.llm.joins import salted_join
from tickloom.llm.sampling import uniform_hash
from tickloom.llm.subwords import EncodedTexts, Lexicon, Tokenizer, read_ranks
from tickloom.llm.text import decodable_text
from tickloom.llm.word_counts import count_words
from tickloom.llm.word_index import WordIndex
from tickloom.plans.workspace import session_settings, materialize_parquet

# Limits on the number and length of words in the broadcast lexicon. All other words are looked up with a join
# and encoded on the fly. The lexicon's contents do not affect the model.
MAX_LEXICON_WORDS = 500_000
_MAX_LEXICON_WORD_BYTES = 40

# (fraction of documents, learning rate) for each phase. Short early phases align the latent classes across tasks
# before they train independently for longer.
_PHASES = ((0.03, 0.05), (0.12, 0.04), (0.85, 0.025))
_WINDOWS_PER_STEP = (32, 8192)

# Each task has a fixed overhead: it builds a model replica, starts with the smallest batches, each of which updates
# all weights, and shuffles its replica. Partitions are therefore coalesced up to this many words, as long as all
# cores stay busy.
_WORDS_PER_TASK = 2**24

# Subwords not seen in training share this id and split its probability equally.
_OTHER = BOUNDARY + 1

# Sentinel in the ``second`` column of the subword counts that marks a row as a unigram count.
_ALONE = -1

_BYTES_AT_ONCE = 6 * 2**20
_WEIGHTS_PER_ROW = 32

# Arrow batches are copied off-heap several times on the way to Python, and coalesced partitions fill them to the limit.
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * _BYTES_AT_ONCE)}


@dataclass(frozen=True)
class LanguageModel:
    """Model weights, vocabulary and training corpus statistics.

    ``vocabulary`` holds the BPE ranks, each subword's model id, the subword bigrams and the lexicon's fields.
    ``rare_counts`` holds the ``count`` of each ``word`` that is not in the lexicon.
    """

    architecture: Architecture
    vocabulary: Broadcast
    weights: np.ndarray
    rare_counts: DataFrame
    train_texts: int
    train_tokens: int
    distinct_tokens: int
    steps: int = 0


def train_language_model(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    architecture: Architecture = Architecture(),
    max_lexicon_words: int = MAX_LEXICON_WORDS,
) -> LanguageModel:
    """Compute word counts and train a model on ``docs``. If ``docs`` is empty, the weights stay randomly initialised."""
    texts = docs.select("doc_id", decodable_text().alias("text"))
    with session_settings(docs.sparkSession, _SMALL_BATCHES):
        word_counts = materialize_parquet(count_words(texts), "word-counts")
    n_distinct_words, n_words = word_counts.agg(
        count("*"), coalesce(F.sum("count"), lit(0))
    ).first()
    n_texts = texts.count()

    ranks = read_ranks(vocabulary_path)
    tokenizer = Tokenizer(ranks)
    is_frequent = _is_frequent(word_counts, max_lexicon_words)
    sorted_word_counts = (
        word_counts.filter(is_frequent).toArrow().sort_by([("count", "descending")])
    )
    frequent_words, counts = (
        column.combine_chunks() for column in sorted_word_counts.columns
    )
    lexicon = Lexicon(
        frequent_words, counts.to_numpy(), *tokenizer.encode(frequent_words)
    )
    frequencies, (first_ranks, second_ranks, pair_counts) = _compute_subword_statistics(
        word_counts, ranks, architecture.max_pairs
    )
    is_known = frequencies > 0
    model_ids = (_OTHER + np.cumsum(is_known) * is_known).astype(np.int32)

    pairs = model_ids[first_ranks], model_ids[second_ranks]
    network = _init_network(
        architecture, np.array([n_texts, 0, *frequencies[is_known]]), pairs, pair_counts
    )

    vocabulary = docs.sparkSession.sparkContext.broadcast(
        (ranks, model_ids, pairs, *lexicon)
    )
    totals = (n_texts, n_words + n_texts, n_distinct_words + (n_texts > 0))
    model = LanguageModel(
        architecture,
        vocabulary,
        network.weights,
        word_counts.filter(~is_frequent),
        *totals,
    )
    phase = sum(
        (uniform_hash("doc_id") >= float(cutoff)).cast("int")
        for cutoff in np.cumsum([share for share, _ in _PHASES[:-1]])
    )
    for phase_index, (share, learning_rate) in enumerate(_PHASES):
        n_partitions = max(
            docs.sparkSession.sparkContext.defaultParallelism,
            round(share * n_words / _WORDS_PER_TASK),
        )
        model = _train_phase(
            model,
            texts.filter(phase == phase_index).select("text").coalesce(n_partitions),
            learning_rate,
        )
    return model


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per input row, where ``score`` is the log10 probability of the text's ``n_subwords`` subwords.

    The baseline uses ``n_tokens`` tokens (the words plus an end token), of which ``n_known`` were seen in training.
    ``base_score`` is the sum of ``log10((count + 1) / (train_tokens + distinct_tokens + 1))`` over all tokens.
    """
    architecture = model.architecture
    vocabulary = model.vocabulary
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for worker, batch in _with_worker(batches, architecture, vocabulary, weights):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **worker.score(batch["text"])}
            )

    columns = "n_words long, n_known long, log_counts double, rare_words array<string>, n_subwords long, score double"
    texts = docs.select(col("doc_id").cast("long"), decodable_text().alias("text"))
    scored = texts.mapInArrow(score_partition, f"doc_id long, {columns}")
    with session_settings(docs.sparkSession, _SMALL_BATCHES):
        scored = materialize_parquet(
            scored.withColumn("row_no", monotonically_increasing_id()), "scores"
        )

    rare_words = scored.select("row_no", explode("rare_words").alias("word"))
    rare_counts = model.rare_counts.withColumnRenamed("count", "group_size")
    rare_stats = (
        salted_join(rare_words, rare_counts, ["word"], "row_no", hashed=True)
        .groupBy("row_no")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("group_size") + 1)).alias("rare_log_counts"),
        )
    )
    n_tokens = col("n_words") + 1
    log_counts = (
        col("log_counts")
        + zeroifnull("rare_log_counts")
        + float(np.log10(model.train_texts + 1))
    )
    return scored.join(rare_stats, "row_no", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (col("n_known") + zeroifnull("rare_known") + int(model.train_texts > 0)).alias(
            "n_known"
        ),
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        (
            log_counts
            - n_tokens * float(np.log10(model.train_tokens + model.distinct_tokens + 1))
        ).alias("base_score"),
        "score",
        "n_subwords",
    )


class _Worker:
    """A per-task model replica and its tokenizer."""

    def __init__(
        self, architecture: Architecture, vocabulary: Broadcast, weights: np.ndarray
    ):
        self._model_ids, self._tokenizer, self._lexicon, self._index, bigram_index = (
            _get_lookup_tables(vocabulary)
        )
        self._log_counts = np.append(np.log10(self._lexicon.counts + 1), 0)
        self.network = AttentionModel(architecture, bigram_index, weights)
        self.optimiser = Adam(self.network.weights, self.network.paces)
        self.windows_seen = 0

    def _windows(self, encoded: EncodedTexts) -> tuple[np.ndarray, np.ndarray]:
        return self.network.architecture.windows(
            self._model_ids.take(encoded.subwords), encoded.subwords_per_text
        )

    def learn(self, texts: pa.Array, learning_rate: float, prior_steps: int) -> None:
        """Train on all windows of ``texts`` in random order. The batch size grows with the total step count."""
        windows, _ = self._windows(
            self._lexicon.encode(texts, self._tokenizer, self._index)
        )
        remaining_indices = np.random.default_rng(self.windows_seen).permutation(
            len(windows)
        )
        self.windows_seen += len(windows)
        while len(remaining_indices):
            batch_size = np.clip(
                (prior_steps + self.optimiser.steps) ** 2 // 300, *_WINDOWS_PER_STEP
            )
            self.optimiser.ascend(
                self.network.gradient(windows.take(remaining_indices[:batch_size], 0)),
                learning_rate,
            )
            remaining_indices = remaining_indices[batch_size:]

    def score(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        encoded = self._lexicon.encode(texts, self._tokenizer, self._index)
        windows, windows_per_text = self._windows(encoded)
        is_unknown = self._model_ids == _OTHER
        unknown_penalty = segment_sums(
            is_unknown.take(encoded.subwords), encoded.subwords_per_text
        ) * np.log10(max(is_unknown.sum(), 1))

        n_known = segment_sums(encoded.entries >= 0, encoded.words_per_text)
        rare_offsets = np.append(0, np.cumsum(encoded.words_per_text - n_known)).astype(
            np.int32
        )
        return {
            "n_words": encoded.words_per_text,
            "n_known": n_known,
            "log_counts": segment_sums(
                self._log_counts.take(encoded.entries), encoded.words_per_text
            ),
            "rare_words": pa.ListArray.from_arrays(rare_offsets, encoded.rare_words),
            "n_subwords": encoded.subwords_per_text + 1,
            "score": segment_sums(
                self.network.log10_probabilities(windows), windows_per_text
            )
            - unknown_penalty,
        }


def _get_lookup_tables(
    vocabulary: Broadcast,
) -> tuple[np.ndarray, Tokenizer, Lexicon, WordIndex, BigramIndex]:
    """Return read-only lookup tables, cached on the broadcast so they are built once per process and freed with it."""
    if not hasattr(vocabulary, "lookups"):
        ranks, model_ids, pairs, *lexicon_fields = vocabulary.value
        lexicon = Lexicon(*lexicon_fields)
        bigram_index = BigramIndex(int(model_ids.max()) + 1, *pairs)
        vocabulary.lookups = (
            model_ids,
            Tokenizer(ranks),
            lexicon,
            WordIndex(lexicon.words),
            bigram_index,
        )
    return vocabulary.lookups


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk]
        for batch in batches
        for chunk in split_by_bytes(batch["text"], _BYTES_AT_ONCE)
    )


def _with_worker(
    batches: Iterator[pa.RecordBatch],
    architecture: Architecture,
    vocabulary: Broadcast,
    weights: Broadcast,
) -> Iterator[tuple[_Worker, pa.RecordBatch]]:
    """Yield each batch with the task's worker, which is created lazily so that empty partitions skip it."""
    worker = None
    for batch in _split_batches(batches):
        worker = worker or _Worker(architecture, vocabulary, weights.value)
        yield worker, batch


def _compute_subword_statistics(
    word_counts: DataFrame, ranks: dict[bytes, int], max_pairs: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each subword's count, and the first, second and count columns of the most frequent within-word bigrams."""
    broadcast_ranks = word_counts.sparkSession.sparkContext.broadcast(ranks)

    def count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in (
            full_batch[chunk]
            for full_batch in batches
            for chunk in split_by_bytes(full_batch["word"], _BYTES_AT_ONCE)
        ):
            tokenizer = tokenizer or Tokenizer(broadcast_ranks.value)
            lexicon = Lexicon(
                batch["word"],
                batch["count"].to_numpy(),
                *tokenizer.encode(batch["word"]),
            )
            totals = np.bincount(
                lexicon.subwords, np.repeat(lexicon.counts, lexicon.subwords_per_word)
            )
            seen = np.flatnonzero(totals)
            for columns in (
                (seen, np.full(len(seen), _ALONE), totals[seen]),
                lexicon.frequent_pairs(None),
            ):
                yield pa.record_batch(
                    [column.astype(np.int64) for column in columns],
                    ["first", "second", "count"],
                )

    partial_counts = word_counts.mapInArrow(
        count_subwords, "first long, second long, count long"
    )
    counts = materialize_parquet(
        partial_counts.groupBy("first", "second").agg(F.sum("count").alias("count")),
        "subword-counts",
    )
    broadcast_ranks.destroy()
    unigrams = counts.filter(col("second") == _ALONE).toArrow()
    bigrams = (
        counts.filter(col("second") != _ALONE)
        .orderBy(desc("count"), "first", "second")
        .limit(max_pairs)
    )
    frequencies = np.bincount(
        unigrams["first"].to_numpy(),
        unigrams["count"].to_numpy(),
        max(ranks.values()) + 1,
    )
    return frequencies, [column.to_numpy() for column in bigrams.toArrow().columns]


def _is_frequent(word_counts: DataFrame, limit: int) -> Column:
    """Return a predicate for short words above the lowest count threshold that selects at most ``limit`` words."""
    is_short = octet_length("word") <= _MAX_LEXICON_WORD_BYTES
    histogram = word_counts.filter(is_short).groupBy("count").agg(count("*"))
    counts, n_words = (
        column.to_numpy()
        for column in histogram.orderBy(desc("count")).limit(limit + 1).toArrow()
    )
    return is_short & (
        col("count") > int(counts[np.cumsum(n_words) > limit].max(initial=0))
    )


def _init_network(
    architecture: Architecture,
    id_counts: np.ndarray,
    pairs: tuple[np.ndarray, np.ndarray],
    pair_counts: np.ndarray,
) -> AttentionModel:
    """Randomly initialise a network, biasing its latent classes towards the observed unigram and bigram frequencies."""
    bigram_index = BigramIndex(len(id_counts), *pairs)
    network = AttentionModel(architecture, bigram_index)
    bigram_counts = np.bincount(
        bigram_index.find(*pairs), pair_counts, len(bigram_index)
    )
    for table, counts in (
        (network.tables.emission, id_counts),
        (network.tables.succession, bigram_counts),
    ):
        log_counts = np.log1p(counts)
        table += (log_counts - log_counts.max() / 2)[:, None]
    return network


def _train_phase(
    model: LanguageModel, texts: DataFrame, learning_rate: float
) -> LanguageModel:
    """Train one replica per partition and average them, weighted by the number of windows each one processed."""
    architecture = model.architecture
    vocabulary = model.vocabulary
    prior_steps = model.steps
    weights = texts.sparkSession.sparkContext.broadcast(model.weights)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = None
        for worker, batch in _with_worker(batches, architecture, vocabulary, weights):
            worker.learn(batch["text"], learning_rate, prior_steps)
        if worker is not None:
            yield _vector_to_rows(
                np.append(np.float32(worker.optimiser.steps), worker.network.weights),
                worker.windows_seen,
            )

    with session_settings(texts.sparkSession, _SMALL_BATCHES):
        mean = _weighted_mean(
            texts.mapInArrow(
                train_partition, "row_no long, share long, values array<float>"
            )
        )
    weights.destroy()
    if not len(mean):
        return model
    return replace(
        model,
        steps=prior_steps + int(mean[0]),
        weights=mean[1 : 1 + len(model.weights)],
    )


def _vector_to_rows(vector: np.ndarray, share: int) -> pa.RecordBatch:
    """Split a vector into fixed-size rows with weight ``share``, so that averaging can run in parallel."""
    padded = np.pad(vector, (0, -len(vector) % _WEIGHTS_PER_ROW))
    values = pa.ListArray.from_arrays(
        np.arange(0, len(padded) + 1, _WEIGHTS_PER_ROW, dtype=np.int32), padded
    )
    return pa.record_batch(
        {
            "row_no": np.arange(len(values)),
            "share": np.full(len(values), share),
            "values": values,
        }
    )


def _weighted_mean(df: DataFrame) -> np.ndarray:
    share = col("share").cast("double")
    means = (
        F.sum(col("values")[i] * share) / F.sum(share) for i in range(_WEIGHTS_PER_ROW)
    )
    table = (
        df.groupBy("row_no")
        .agg(array(*means).alias("values"))
        .toArrow()
        .sort_by("row_no")
    )
    return table["values"].combine_chunks().flatten().to_numpy().astype(np.float32)
