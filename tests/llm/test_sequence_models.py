"""Test Viterbi and forward-backward against brute-force enumeration of all paths."""

from itertools import pairwise, product

import numpy as np
import pytest

from tickloom.llm.crf import OUTSIDE, ChainCrf, forward_backward
from tickloom.llm.viterbi import viterbi_decode

LENGTHS = np.array([3, 1, 6, 2, 6])


def score_all_paths(
    emissions: np.ndarray, transitions: np.ndarray
) -> dict[tuple, float]:
    return {
        path: emissions[range(len(path)), path].sum()
        + sum(transitions[pair] for pair in pairwise((OUTSIDE, *path, OUTSIDE)))
        for path in product(range(3), repeat=len(emissions))
    }


@pytest.fixture(params=range(5))
def chains(request) -> tuple[np.ndarray, np.ndarray, list[dict]]:
    rng = np.random.default_rng(request.param)
    emissions = rng.normal(0, 3, (LENGTHS.sum(), 3))
    transitions = rng.normal(0, 1, (3, 3))
    return (
        emissions,
        transitions,
        [
            score_all_paths(seq, transitions)
            for seq in np.split(emissions, np.cumsum(LENGTHS)[:-1])
        ],
    )


def test_viterbi_finds_best_paths_with_and_without_pruning(chains):
    emissions, transitions, all_path_scores = chains
    expected = [
        tag
        for path_scores in all_path_scores
        for tag in max(path_scores, key=path_scores.get)
    ]
    lengths_with_empty = np.insert(LENGTHS, [0, 2, 5], 0)
    assert (
        viterbi_decode(
            emissions,
            lengths_with_empty,
            transitions[OUTSIDE],
            transitions,
            transitions[:, OUTSIDE],
        ).tolist()
        == expected
    )
    assert (
        ChainCrf([], transitions)
        .decode(emissions, np.repeat(range(len(LENGTHS)), LENGTHS))
        .tolist()
        == expected
    )


def test_forward_backward_returns_exact_expectations(chains):
    emissions, transitions, all_path_scores = chains
    marginals = []
    transition_counts = np.zeros((3, 3))
    for path_scores in all_path_scores:
        weights = np.exp(list(path_scores.values()))
        path_probs = dict(zip(path_scores, weights / weights.sum()))
        marginals.append(
            sum(prob * np.eye(3)[list(path)] for path, prob in path_probs.items())
        )
        for path, prob in path_probs.items():
            np.add.at(transition_counts, ((OUTSIDE, *path), (*path, OUTSIDE)), prob)
    actual_marginals, actual_counts = forward_backward(emissions, LENGTHS, transitions)
    assert actual_marginals == pytest.approx(
        np.vstack(marginals)
    ) and actual_counts == pytest.approx(transition_counts)
