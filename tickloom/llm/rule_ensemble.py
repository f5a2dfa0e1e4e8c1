"""A sparse ensemble of conjunctive rules (Friedman and Popescu, "Predictive Learning via Rule Ensembles", 2008).

Candidate rules are the root-to-node paths of shallow boosted trees. Lasso logistic regression selects a small
subset, which is compiled into a single Spark column expression.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

_THRESHOLDS_PER_FEATURE = 63
_MIN_LEAF_ROWS = 3
_SHRINKAGE = 0.3


class Condition(NamedTuple):
    feature: str
    above: bool
    cut: float

    def holds(self, features):
        """Evaluate the condition on either a mapping of NumPy arrays or a struct column."""
        return (
            features[self.feature] > self.cut
            if self.above
            else features[self.feature] <= self.cut
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.cut:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log-odds are the ``intercept`` plus the weights of all matching ``rules``."""

    intercept: float
    rules: Sequence[tuple[Rule, float]] = ()

    def probability(self, features: Column) -> Column:
        """Build the predicted probability expression from a struct column of features."""
        terms = (
            when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.rules
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def __str__(self) -> str:
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.rules
        )
        return "\n".join([f"{self.intercept:+.2f} always", *lines])


def fit_rule_ensemble(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    num_trees: int = 60,
    max_depth: int = 3,
    penalty: float = 0.04,
) -> RuleEnsemble:
    """Fit an ensemble to 0/1 ``labels``. If either class is missing, it predicts the smoothed positive rate.

    The L1 regularisation strength is ``penalty / sqrt(len(labels))``, which scales with the gradient noise.
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    rules = (
        _deduplicate_rules(
            _generate_candidate_rules(features, labels, prior, num_trees, max_depth),
            features,
        )
        if len(set(labels)) > 1
        else []
    )
    if not rules:
        return RuleEnsemble(prior)
    design_matrix = np.array(
        [_evaluate_rule(rule, features) for rule in rules], np.float32
    ).T
    # A small extra penalty per condition favours the simplest of several nearly equivalent rules.
    l1_penalties = (
        penalty
        / np.sqrt(len(labels))
        * np.array([1 + 0.1 * len(rule) for rule in rules])
    )
    intercept, weights = fit_lasso_logistic(design_matrix, labels, l1_penalties)
    selected_indices = sorted(
        np.flatnonzero(weights), key=lambda index: -abs(weights[index])
    )
    return RuleEnsemble(
        intercept, [(rules[index], float(weights[index])) for index in selected_indices]
    )


def fit_lasso_logistic(
    design_matrix: np.ndarray, labels: np.ndarray, l1_penalties: np.ndarray
) -> tuple[float, np.ndarray]:
    """Minimise mean log loss plus ``l1_penalties @ abs(weights)`` by coordinate descent on the Newton approximation."""
    intercept = 0.0
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(25):
        predicted = _sigmoid(
            intercept + design_matrix @ weights.astype(design_matrix.dtype)
        )
        residuals = ((labels - predicted) / len(labels)).astype(design_matrix.dtype)
        hessians = (np.maximum(predicted * (1 - predicted), 1e-3) / len(labels)).astype(
            design_matrix.dtype
        )
        # Centre the columns so that coordinate descent can ignore the intercept.
        means = hessians @ design_matrix / hessians.sum()
        centred = design_matrix - means
        gram = centred.T @ (centred * hessians[:, None])
        weight_delta = (
            _coordinate_descent(
                gram.astype(float),
                (residuals @ centred).astype(float),
                weights,
                l1_penalties,
            )
            - weights
        )
        intercept_delta = float(residuals.sum() / hessians.sum() - means @ weight_delta)
        intercept = intercept + intercept_delta
        weights = weights + weight_delta
        if max(abs(intercept_delta), np.abs(weight_delta).max()) < 1e-3:
            break
    return intercept, weights


def _coordinate_descent(
    gram: np.ndarray,
    neg_gradient: np.ndarray,
    weights: np.ndarray,
    l1_penalties: np.ndarray,
) -> np.ndarray:
    weights = weights.copy()
    for _ in range(100):
        previous_weights = weights.copy()
        for index in np.flatnonzero(
            (weights != 0) | (np.abs(neg_gradient) > l1_penalties)
        ):
            correlation = neg_gradient[index] + gram[index, index] * weights[index]
            new_weight = (
                np.sign(correlation)
                * max(abs(correlation) - l1_penalties[index], 0)
                / gram[index, index]
            )
            neg_gradient -= gram[index] * (new_weight - weights[index])
            weights[index] = new_weight
        if np.abs(weights - previous_weights).max() < 1e-4:
            break
    return weights


def _evaluate_rule(rule: Rule, features):
    return reduce(and_, (condition.holds(features) for condition in rule))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _deduplicate_rules(
    rules: Iterator[Rule], features: dict[str, np.ndarray]
) -> list[Rule]:
    """Keep the shortest rule for each distinct split of the rows."""
    rules_by_split = {}
    for rule in sorted(rules, key=len):
        matches = _evaluate_rule(rule, features)
        rules_by_split.setdefault(np.packbits(matches ^ matches[0]).tobytes(), rule)
    return list(rules_by_split.values())


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values, at evenly spaced ranks and at each interval's widest gap."""
    distinct_values = np.unique(values)
    rank_intervals = np.array_split(
        np.arange(len(distinct_values) - 1), _THRESHOLDS_PER_FEATURE
    )
    gaps = np.diff(distinct_values)
    ranks = np.unique(
        [
            (interval[0], interval[gaps[interval].argmax()])
            for interval in rank_intervals
            if len(interval)
        ]
    ).astype(int)
    return (distinct_values[ranks] + distinct_values[ranks + 1]) / 2


def _generate_candidate_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    num_trees: int,
    max_depth: int,
) -> Iterator[Rule]:
    """Grow gradient-boosted trees with row and feature subsampling, and yield every root-to-node path as a rule."""
    rng = np.random.default_rng(0)
    thresholds = {
        name: _candidate_thresholds(values) for name, values in features.items()
    }
    bins = {
        name: np.searchsorted(thresholds[name], values)
        for name, values in features.items()
    }
    log_odds = np.full(len(labels), prior)
    for _ in range(num_trees):
        predicted = _sigmoid(log_odds)
        residuals = labels - predicted
        hessians = predicted * (1 - predicted)
        sampled_thresholds = {
            name: thresholds[name]
            for name in features
            if len(thresholds[name]) and rng.random() < 0.6
        }
        sample_mask = rng.random(len(labels)) < 0.7
        nodes = [((), np.ones(len(labels), bool))]
        while nodes:
            path, node_mask = nodes.pop()
            row_indices = np.flatnonzero(node_mask & sample_mask)
            split = (
                _find_best_split(
                    sampled_thresholds, bins, row_indices, residuals, hessians
                )
                if len(path) < max_depth
                else None
            )
            if split is None:
                log_odds[node_mask] += (
                    _SHRINKAGE
                    * residuals[row_indices].sum()
                    / (hessians[row_indices].sum() + 1)
                )
                continue
            for condition in (split, split._replace(above=True)):
                yield (*path, condition)
                nodes.append(
                    ((*path, condition), node_mask & condition.holds(features))
                )


def _find_best_split(
    thresholds: dict[str, np.ndarray],
    bins: dict[str, np.ndarray],
    row_indices: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> Condition | None:
    best_split, best_gain = None, 1e-6
    histogram_weights = (None, residuals[row_indices], hessians[row_indices])
    for name, split_points in thresholds.items():
        cumulative = np.cumsum(
            [
                np.bincount(bins[name][row_indices], weights, len(split_points) + 1)
                for weights in histogram_weights
            ],
            axis=1,
        )
        total, left = cumulative[:, -1:], cumulative[:, :-1]
        right = total - left
        gains = sum(
            sign * stats[1] ** 2 / (stats[2] + 1)
            for sign, stats in ((1, left), (1, right), (-1, total))
        )
        gains[np.minimum(left[0], right[0]) < _MIN_LEAF_ROWS] = 0
        if gains.max() > best_gain:
            best_split = Condition(name, False, float(split_points[gains.argmax()]))
            best_gain = gains.max()
    return best_split
