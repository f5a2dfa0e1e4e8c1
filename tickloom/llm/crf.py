"""A linear-chain conditional random field over begin, inside and outside (BIO) tags (Lafferty et al., 2001)."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from tickloom.llm.adam import Adam
from tickloom.llm.batches import start_offsets
from tickloom.llm.viterbi import viterbi_decode, positions_by_step

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with one table of tag weights per feature and a ``transitions[from, to]`` matrix.

    Every sequence is implicitly padded with an ``OUTSIDE`` tag at both ends.
    """

    tables: Sequence[np.ndarray]
    transitions: np.ndarray

    def scores(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Return the emission score for each token and tag."""
        return sum(
            table.take(values, 0)
            for table, values in zip(self.tables, features, strict=True)
        )

    def decode(self, scores: np.ndarray, sequence_ids: np.ndarray) -> np.ndarray:
        """Return the tags of the highest-scoring path for each sequence.

        If a token's ``OUTSIDE`` margin exceeds the maximum gain from transitions, every best path tags it
        ``OUTSIDE``. Running Viterbi only on the spans between such tokens therefore gives the same result.
        """
        trans = self.transitions
        max_gain = (trans - trans[:, [OUTSIDE]]).max(axis=0) + (
            trans - trans[OUTSIDE]
        ).max(axis=1)
        upper_bound = np.maximum(
            scores[:, BEGIN] + max_gain[BEGIN], scores[:, INSIDE] + max_gain[INSIDE]
        )
        candidates = np.flatnonzero(upper_bound >= scores[:, OUTSIDE])
        is_span_start = (np.diff(candidates, prepend=-2) > 1) | (
            np.diff(sequence_ids[candidates], prepend=-1) != 0
        )
        lengths = np.diff(np.flatnonzero(is_span_start), append=len(candidates))
        tags = np.full(len(scores), OUTSIDE, np.int8)
        tags[candidates] = viterbi_decode(
            scores[candidates], lengths, trans[OUTSIDE], trans, trans[:, OUTSIDE]
        )
        return tags


def fit_crf(
    features: Sequence[tuple[np.ndarray, int]],
    tags: np.ndarray,
    lengths: np.ndarray,
    steps: int = 80,
    l2_penalty: float = 0.3,
) -> ChainCrf:
    """Maximise the L2-regularised log-likelihood of ``tags``. Each feature is a ``(values, cardinality)`` pair."""
    columns = [values for values, _ in features]
    # Train weights only for observed feature values; all other weights stay zero.
    unique_values, encoded = zip(
        *(np.unique(values, return_inverse=True) for values in columns)
    )
    weights = np.zeros((sum(map(len, unique_values)) + len(TAGS), len(TAGS)))
    *tables, transitions = np.split(
        weights, np.cumsum([len(values) for values in unique_values])
    )
    model = ChainCrf(tables, transitions)
    optimiser = Adam(weights)

    lengths = lengths[lengths > 0]
    observed_tags = np.eye(len(TAGS))[tags]
    observed_transitions = _count_transitions(tags, lengths)
    for step in range(steps):
        expected_tags, expected_transitions = forward_backward(
            model.scores(encoded), lengths, transitions
        )
        tag_grads = np.ascontiguousarray((observed_tags - expected_tags).T)
        feature_grads = [
            np.column_stack([np.bincount(values, grad) for grad in tag_grads])
            for values in encoded
        ]
        gradient = (
            np.vstack([*feature_grads, observed_transitions - expected_transitions])
            - l2_penalty * weights
        )
        optimiser.ascend(gradient, 0.5 * (1 - step / steps))

    full_tables = [
        np.zeros((cardinality, len(TAGS)), np.float32) for _, cardinality in features
    ]
    for full_table, values, table in zip(full_tables, unique_values, tables):
        full_table[values] = table
    return ChainCrf(full_tables, transitions.copy())


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token tag marginals and expected transition counts with the forward-backward algorithm."""
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    first_rows, *later_steps = positions_by_step(lengths)
    last_rows = np.cumsum(lengths) - 1

    alpha = np.empty_like(exp_scores)
    beta = np.empty_like(exp_scores)
    alpha[first_rows] = np.eye(len(TAGS))[OUTSIDE]
    for rows in later_steps:
        alpha[rows] = _normalise_rows(
            alpha[rows - 1] @ exp_transitions * exp_scores[rows - 1]
        )
    beta[last_rows] = exp_transitions[:, OUTSIDE]
    for rows in reversed(later_steps):
        beta[rows - 1] = _normalise_rows(
            (exp_scores[rows] * beta[rows]) @ exp_transitions.T
        )

    forward = alpha @ exp_transitions
    backward = exp_scores * beta
    backward /= (forward * backward).sum(axis=1, keepdims=True)
    marginals = forward * backward
    counts = exp_transitions * (alpha.T @ backward)
    counts[:, OUTSIDE] += marginals[last_rows].sum(axis=0)
    return marginals, counts


def _count_transitions(tags: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    padded = np.append(np.insert(tags, start_offsets(lengths), OUTSIDE), OUTSIDE)
    return np.bincount(
        padded[:-1] * len(TAGS) + padded[1:], minlength=len(TAGS) ** 2
    ).reshape(len(TAGS), -1)


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
