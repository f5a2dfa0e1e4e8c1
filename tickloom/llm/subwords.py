"""Tokenizes text into subword IDs using a public byte-level BPE vocabulary.

Each word is encoded independently with a leading space. This allows the encodings of frequent words to be
precomputed and looked up, so only rare words go through the tokenizer.
"""

import base64
import os
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from tickloom.llm.batches import concat_ranges, start_offsets, segment_sums
from tickloom.llm.word_index import WordIndex

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# BPE merging is quadratic in piece length, so very long words are split into multiple pieces.
_PIECE_PATTERN = r" ?[^ ]{1,100}"


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read BPE ranks from a ``.tiktoken`` file, by default ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "pass the path of a .tiktoken vocabulary, or set TOKENIZER_DIR"
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    entries = (line.rpartition(b" ") for line in Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, _, rank in entries}


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """ASCII-lowercase ``texts`` and split them on ASCII whitespace.

    Returns the flattened words and the word count per text. ``texts`` must not contain nulls.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return words if is_word.all() else words.filter(is_word), segment_sums(
        is_word, word_lists.value_lengths().to_numpy()
    )


class Tokenizer:
    def __init__(self, ranks: dict[bytes, int]):
        self._encoding = tiktoken.Encoding(
            "words", pat_str=_PIECE_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._opens_word = np.zeros(self._encoding.n_vocab, bool)
        self._opens_word[
            [rank for token, rank in ranks.items() if token.startswith(b" ")]
        ] = True

    def __len__(self) -> int:
        return len(self._opens_word)

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened subword IDs of ``words`` and the subword count per word."""
        padded_words = pa.concat_arrays([pa.array([""]), words.cast(pa.string())])
        joined_text = pc.binary_join(
            pa.ListArray.from_arrays([0, len(padded_words)], padded_words), " "
        )[0].as_py()
        subwords = self._encoding.encode_to_numpy(
            joined_text, disallowed_special=()
        ).astype(np.int32)
        return subwords, np.diff(
            np.flatnonzero(self._opens_word[subwords]), append=len(subwords)
        ).astype(np.int32)


class EncodedTexts(NamedTuple):
    """A tokenized batch. ``entries`` holds each word's lexicon index, or -1 for words in ``rare_words``."""

    subwords: np.ndarray
    subwords_per_text: np.ndarray
    words_per_text: np.ndarray
    entries: np.ndarray
    rare_words: pa.Array


class Lexicon(NamedTuple):
    """The most frequent ``words``, with their ``counts`` and flattened ``subwords``."""

    words: pa.Array
    counts: np.ndarray
    subwords: np.ndarray
    subwords_per_word: np.ndarray

    def frequent_pairs(
        self, limit: int | None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the left IDs, right IDs and counts of the ``limit`` most frequent within-word subword bigrams."""
        right_indices = concat_ranges(
            start_offsets(self.subwords_per_word) + 1, self.subwords_per_word - 1
        )
        keys = (
            self.subwords[right_indices - 1].astype(np.int64) * 2**32
            + self.subwords[right_indices]
        )
        keys, pair_indices = np.unique(keys, return_inverse=True)
        counts = np.bincount(
            pair_indices, np.repeat(self.counts, self.subwords_per_word - 1)
        )
        top_indices = np.argsort(-counts, kind="stable")[:limit]
        return *np.divmod(keys[top_indices], 2**32), counts[top_indices]

    def encode(
        self, texts: pa.Array, tokenizer: Tokenizer, index: WordIndex | None = None
    ) -> EncodedTexts:
        """Encode ``texts``, tokenizing each distinct out-of-lexicon word only once.

        Pass a prebuilt ``index`` of ``words`` to avoid rebuilding it on every call.
        """
        words, words_per_text = split_words(texts)
        lexicon_indices = (index or WordIndex(self.words)).find(words)
        rare_indices = np.flatnonzero(lexicon_indices < 0)
        rare_words = words.take(rare_indices)
        dict_encoded = pc.dictionary_encode(rare_words)
        rare_subwords, rare_lengths = tokenizer.encode(dict_encoded.dictionary)

        word_ids = lexicon_indices.astype(np.intp)
        word_ids[rare_indices] = len(self.words) + dict_encoded.indices.to_numpy()
        all_lengths = np.concatenate([self.subwords_per_word, rare_lengths])
        starts = start_offsets(all_lengths).take(word_ids)
        lengths = all_lengths.take(word_ids)
        subwords = np.concatenate([self.subwords, rare_subwords]).take(
            concat_ranges(starts, lengths)
        )
        return EncodedTexts(
            subwords,
            segment_sums(lengths, words_per_text),
            words_per_text,
            lexicon_indices,
            rare_words,
        )
