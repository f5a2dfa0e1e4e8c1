"""Batched Viterbi decoding of variable-length sequences."""

import numpy as np

from tickloom.llm.batches import start_offsets


def positions_by_step(lengths: np.ndarray) -> list[np.ndarray]:
    """Return the row indices at each time step for concatenated sequences with the given ``lengths``.

    Sequences are ordered longest first, so those active at a step are a prefix of those active at the previous step.
    """
    starts = start_offsets(lengths)[np.argsort(-lengths, kind="stable")]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))
    return [starts[:count] + step for step, count in enumerate(active_counts[:-1])]


def viterbi_decode(
    scores: np.ndarray,
    lengths: np.ndarray,
    start_scores: np.ndarray,
    transitions: np.ndarray,
    end_scores: np.ndarray,
) -> np.ndarray:
    """Return the state of each row of ``scores`` on the highest-scoring path through its sequence.

    A path's score is the sum of its emission ``scores``, its ``transitions[from, to]``, and the ``start_scores`` and
    ``end_scores`` of its first and last states. Ties are broken by the lowest state index.
    """
    steps = positions_by_step(lengths)
    best_scores = scores.astype(np.float64)
    backpointers = np.zeros(scores.shape, np.int8)
    for rows in steps[:1]:
        best_scores[rows] += start_scores
    for rows in steps[1:]:
        candidate_scores = best_scores[rows - 1, :, None] + transitions
        backpointers[rows] = candidate_scores.argmax(axis=1)
        best_scores[rows] += candidate_scores.max(axis=1)

    # This argmax is only valid for the last row of each sequence; backtracking overwrites the rest.
    states = (best_scores + end_scores).argmax(axis=1)
    for rows in reversed(steps[1:]):
        states[rows - 1] = backpointers[rows, states[rows]]
    return states
