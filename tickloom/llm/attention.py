"""A one-layer causal self-attention language model in NumPy, small enough to train on a whole corpus.

With one layer, a token's query, key, value and residual depend only on that token, so they are learnt as lookup tables
instead of as projections of an embedding. Attention uses a causal mask and a learnt relative position bias. Its output
weights a mixture of softmaxes (Yang et al., "Breaking the Softmax Bottleneck", 2018). An *open* class is a
distribution over the whole vocabulary. A *paired* class has one distribution per token, over that token's few
successors in the bigram index, which lets the model spell words. Probabilities therefore sum to exactly one, while the
cost per token is independent of the vocabulary size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tickloom.llm.batches import hash_slots, concat_ranges, start_offsets

# Special token ids. BOUNDARY starts and ends every text; PADDING follows the end and is never scored.
BOUNDARY = 0
PADDING = -1

_LOGIT_LIMIT = 16
_WINDOW_BATCH_SIZE = 4096

# Keep the hash table's load factor low so that most bigrams do not collide.
_SLOTS_PER_PAIR = 4

# Attention is initialised with small content weights and a recency bias, and uses a reduced learning rate. At the full
# rate it converges on arbitrary tokens before the classes have specialised, and rarely recovers.
_CONTENT_LR_SCALE = 0.15
_DISTANCE_LR_SCALE = 0.35
_DISTANCE_SLOPE = -0.25


@dataclass(frozen=True)
class Architecture:
    """Model hyperparameters.

    A window has ``context`` input tokens and scores the next token for the last ``stride``; the rest is overlap.
    The paired classes have weights for up to ``max_pairs`` bigrams. The open classes score all other bigrams.
    """

    context: int = 16
    stride: int = 12
    key_width: int = 8
    open_classes: int = 8
    paired_classes: int = 4
    max_pairs: int = 2**15

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.context:
            raise ValueError("stride must lie from 1 to context")
        if any(
            width <= 0 or width % 2
            for width in (self.key_width, self.open_classes, self.paired_classes)
        ):
            raise ValueError(
                "key_width and the numbers of classes must be positive and even"
            )

    def windows(
        self, ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split texts of the given ``lengths`` into windows of ``context + 1`` ids, and count the windows per text.

        Every id, and one closing ``BOUNDARY`` per text, is in the last ``stride`` positions of exactly one window.
        """
        overlap = self.context + 1 - self.stride
        counts = lengths // self.stride + 1
        strides = counts + -(-overlap // self.stride)
        offsets = start_offsets(strides)
        stream = np.full(
            strides.sum() * self.stride + self.context + 1, PADDING, np.int32
        )
        stream[offsets[:, None] * self.stride + np.arange(overlap)] = BOUNDARY
        stream[concat_ranges(offsets * self.stride + overlap, lengths)] = ids
        stream[offsets * self.stride + overlap + lengths] = BOUNDARY
        return (
            sliding_window_view(stream, self.context + 1)[
                concat_ranges(offsets, counts) * self.stride
            ],
            counts,
        )


class BigramIndex:
    """Index of the given bigrams, plus ``(id, BOUNDARY)`` for all ``size`` ids so that every token has a successor."""

    def __init__(self, size: int, firsts: np.ndarray, seconds: np.ndarray):
        self.size = size
        keys = np.append(
            self._keys(firsts, seconds), self._keys(np.arange(size), BOUNDARY)
        )
        self._listed = np.unique(keys)
        self._per_id = np.bincount(self._listed // size)
        self._starts = start_offsets(self._per_id)

        self._slot_bits = (_SLOTS_PER_PAIR * len(self)).bit_length()
        slots = hash_slots(self._slot_bits, self._listed)
        self._shares_slot = np.bincount(slots)[slots] > 1
        self._by_slot = np.full(
            2**self._slot_bits,
            self._shares_slot.argmin(),
            np.min_scalar_type(len(self)),
        )
        occupied_slots, first_indices = np.unique(
            hash_slots(self._slot_bits, keys), return_index=True
        )
        self._by_slot[occupied_slots] = self._listed.searchsorted(keys[first_indices])

    def __len__(self) -> int:
        return len(self._listed)

    def find(self, firsts: np.ndarray, seconds: np.ndarray) -> np.ndarray:
        """Return the index of each bigram, or -1 if it is not found.

        A hash slot stores the first bigram that maps to it; collisions fall back to binary search.
        """
        keys = self._keys(firsts, seconds).ravel()
        indices = self._by_slot.take(hash_slots(self._slot_bits, keys)).astype(np.intp)
        is_found = self._listed.take(indices) == keys
        (collisions,) = (self._shares_slot.take(indices) & ~is_found).nonzero()
        indices[collisions] = self._listed.searchsorted(keys[collisions])
        is_found[collisions] = (
            self._listed.take(indices[collisions], mode="clip") == keys[collisions]
        )
        return ((indices + 1) * is_found - 1).reshape(firsts.shape)

    def rival_sums(self, table: np.ndarray) -> np.ndarray:
        """For each bigram, sum the rows of all bigrams with the same first token."""
        return np.repeat(np.add.reduceat(table, self._starts), self._per_id, axis=0)

    def _keys(self, firsts: np.ndarray, seconds: np.ndarray | int) -> np.ndarray:
        return firsts.astype(np.int64, copy=False) * self.size + seconds


class ParameterTables(NamedTuple):
    """Named views into a flat vector of weights or gradients."""

    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    residual: np.ndarray
    emission: np.ndarray
    succession: np.ndarray
    distance: np.ndarray


class _WindowIds(NamedTuple):
    """The context (``seen``), query (``current``), target (``following``) and bigram (``pairs``) ids of each window."""

    seen: np.ndarray
    current: np.ndarray
    following: np.ndarray
    pairs: np.ndarray


class _ClassProbabilities(NamedTuple):
    """Probabilities with one column per class. The first row of ``paired`` is all zeros, for unindexed bigrams."""

    open: np.ndarray
    paired: np.ndarray


class _Activations(NamedTuple):
    """Forward-pass outputs. ``mixture`` and ``joint`` are unnormalised; the probability is the ratio of their sums."""

    queries: np.ndarray
    keys: np.ndarray
    values: np.ndarray
    attention: np.ndarray
    mixture: np.ndarray
    mixture_sum: np.ndarray
    joint: np.ndarray
    joint_sum: np.ndarray


class AttentionModel:
    """Model over the tokens and bigrams of ``successors``, randomly initialised unless flat ``weights`` are given."""

    def __init__(
        self,
        architecture: Architecture,
        successors: BigramIndex,
        weights: np.ndarray | None = None,
    ):
        self.architecture = architecture
        self.successors = successors
        n_classes = architecture.open_classes + architecture.paired_classes
        widths = (
            [architecture.key_width] * 2 + [n_classes] * 2 + [architecture.open_classes]
        )
        self._shapes = [(successors.size, width) for width in widths]
        self._shapes += [
            (len(successors), architecture.paired_classes),
            (architecture.context,),
        ]
        self._ends = np.cumsum([np.prod(shape) for shape in self._shapes])
        self.paces = np.ones(self._ends[-1], np.float32)
        scales = self._split(self.paces)
        scales.query[:], scales.key[:], scales.distance[:] = (
            _CONTENT_LR_SCALE,
            _CONTENT_LR_SCALE,
            _DISTANCE_LR_SCALE,
        )
        if weights is None:
            weights = (
                np.random.default_rng(0).normal(0, 0.3, self._ends[-1]) * self.paces
            )
            self._split(weights).distance[:] = _DISTANCE_SLOPE * np.arange(
                architecture.context
            )
        self.weights = weights.astype(np.float32)
        self.tables = self._split(self.weights)

        distances = np.arange(architecture.context)[
            -architecture.stride :, None
        ] - np.arange(architecture.context)
        self._causal_mask = (distances >= 0).astype(np.float32)
        self._distances = np.maximum(distances, 0)

    def log10_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the total log10 probability of the scored tokens in each window."""
        class_probs = self._classes()
        totals = [np.empty(0)]
        for batch in self._in_parts(windows):
            state = self._forward(batch, class_probs)
            log_probs = np.log10(state.joint_sum / state.mixture_sum) * (
                batch.following != PADDING
            )
            totals.append(_row_sums(log_probs.astype(np.float64)))
        return np.concatenate(totals)

    def gradient(self, windows: np.ndarray) -> np.ndarray:
        """Return the gradient of the natural log-likelihood of all scored tokens, in the same layout as ``weights``."""
        class_probs = self._classes()
        flat = np.zeros_like(self.weights)
        gradients = self._split(flat)
        for batch in self._in_parts(windows):
            self._backward(batch, self._forward(batch, class_probs), gradients)
        gradients.emission[:] -= class_probs.open * _column_sums(gradients.emission)
        gradients.succession[:] -= class_probs.paired[1:] * self.successors.rival_sums(
            gradients.succession
        )
        return flat

    def _split(self, flat: np.ndarray) -> ParameterTables:
        return ParameterTables(
            *(
                part.reshape(shape)
                for part, shape in zip(np.split(flat, self._ends), self._shapes)
            )
        )

    def _in_parts(self, windows: np.ndarray) -> Iterator[_WindowIds]:
        stride = self.architecture.stride
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            batch = windows[start : start + _WINDOW_BATCH_SIZE]
            columns = (batch[:, :-1], batch[:, -stride - 1 : -1], batch[:, -stride:])
            context_ids, query_ids, target_ids = (
                ids.astype(np.intp) for ids in columns
            )
            yield _WindowIds(
                context_ids,
                query_ids,
                target_ids,
                self.successors.find(query_ids, target_ids),
            )

    def _classes(self) -> _ClassProbabilities:
        emission = _softmax_numerators(self.tables.emission.copy())
        paired = np.vstack(
            [np.zeros_like(self.tables.succession[:1]), self.tables.succession]
        )
        bigram_probs = _softmax_numerators(paired[1:])
        bigram_probs /= self.successors.rival_sums(bigram_probs)
        return _ClassProbabilities(emission / _column_sums(emission), paired)

    def _forward(self, batch: _WindowIds, probs: _ClassProbabilities) -> _Activations:
        tables = self.tables
        context_ids, query_ids, target_ids, bigram_ids = batch
        queries = _gather_rows(tables.query, query_ids)
        keys = _gather_rows(tables.key, context_ids)
        logits = queries @ keys.mT
        logits += tables.distance[self._distances]
        attention = _softmax_numerators(logits)
        attention *= self._causal_mask
        attention *= _repeat_along_rows(1 / _row_sums(attention), attention)

        values = _gather_rows(tables.value, context_ids)
        hidden = attention @ values
        hidden += _gather_rows(tables.residual, query_ids)
        mixture = _softmax_numerators(hidden)
        joint = _concat_columns(
            _gather_rows(probs.open, target_ids),
            _gather_rows(probs.paired, bigram_ids + 1),
        )
        joint *= mixture
        return _Activations(
            queries,
            keys,
            values,
            attention,
            mixture,
            _row_sums(mixture),
            joint,
            _row_sums(joint),
        )

    def _backward(
        self, batch: _WindowIds, state: _Activations, gradients: ParameterTables
    ) -> None:
        """Accumulate the batch's gradients into ``gradients``. Overwrites arrays in ``state``."""
        context_ids, query_ids, target_ids, bigram_ids = batch
        posterior = state.joint
        prior = state.mixture
        is_scored = target_ids != PADDING
        posterior *= _repeat_along_rows(is_scored / state.joint_sum, posterior)
        prior *= _repeat_along_rows(is_scored / state.mixture_sum, prior)
        d_hidden = np.subtract(posterior, prior, out=prior)
        _scatter_add_rows(
            gradients.emission,
            target_ids,
            posterior[..., : self.architecture.open_classes],
        )
        _scatter_add_rows(
            gradients.succession,
            bigram_ids,
            posterior[..., self.architecture.open_classes :],
        )
        _scatter_add_rows(gradients.residual, query_ids, d_hidden)
        _scatter_add_rows(gradients.value, context_ids, state.attention.mT @ d_hidden)

        d_logits = d_hidden @ state.values.mT
        d_logits -= _repeat_along_rows(
            np.einsum("...i,...i->...", d_logits, state.attention), d_logits
        )
        d_logits *= state.attention
        _scatter_add_rows(gradients.query, query_ids, d_logits @ state.keys)
        _scatter_add_rows(gradients.key, context_ids, d_logits.mT @ state.queries)
        np.add.at(
            gradients.distance, self._distances.ravel(), d_logits.sum(axis=0).ravel()
        )


def _scatter_add_rows(table: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
    """Apply ``table[ids] += rows``, accumulating duplicate ids. NumPy is fastest by column, two floats at a time."""
    ids = ids.ravel()
    for column, updates in zip(
        table.view(np.complex64).T, rows.reshape(len(ids), -1).view(np.complex64).T
    ):
        np.add.at(column, ids, updates)


def _concat_columns(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Concatenate along the last axis. Copying each row as one item is several times faster for such a short axis."""
    left_rows, right_rows = (
        array.view(f"V{array.shape[-1] * array.itemsize}") for array in (left, right)
    )
    joined = np.empty(
        left_rows.shape, [("left", left_rows.dtype), ("right", right_rows.dtype)]
    )
    joined["left"], joined["right"] = left_rows, right_rows
    return joined.view(left.dtype)


def _repeat_along_rows(values: np.ndarray, array: np.ndarray) -> np.ndarray:
    """Repeat one value along each row of ``array``, which is faster than broadcasting over such a short axis."""
    return values.repeat(array.shape[-1]).reshape(array.shape)


def _gather_rows(table: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Look up rows by id. ``PADDING`` wraps to the last row, which does not affect scores or gradients."""
    return table.take(ids, 0, mode="wrap")


def _row_sums(array: np.ndarray) -> np.ndarray:
    """Sum over the last axis. A dot product with ones is several times faster than ``sum`` for such a short axis."""
    width = array.shape[-1]
    return (array.reshape(-1, width) @ np.ones(width, array.dtype)).reshape(
        array.shape[:-1]
    )


def _column_sums(table: np.ndarray) -> np.ndarray:
    """Return the column sums, repeated for each row because broadcasting such a short row is slow."""
    return np.einsum("ij->j", table)[None].repeat(len(table), axis=0)


def _softmax_numerators(logits: np.ndarray) -> np.ndarray:
    """Clip and exponentiate ``logits`` in place to get the softmax numerators."""
    return np.exp(logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits), out=logits)
