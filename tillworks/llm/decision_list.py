"""Ordered threshold rules, learned by sequential covering with reduced-error pruning.

Implements IREP (Fürnkranz and Widmer, ICML 1994) with the pruning metric from RIPPER (Cohen, 1995).
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.llm.thresholds import find_candidate_splits

MAX_RULES = 16
MAX_CONDITIONS = 4
MIN_PRECISION = 0.8
MIN_SUPPORT = 3
# Stop after this many consecutive grow/prune splits fail to produce an acceptable rule.
MAX_ATTEMPTS = 3

Features = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features | Column) -> np.ndarray | Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


class Rule(NamedTuple):
    conditions: tuple[Condition, ...]

    def covers(self, features: Features | Column) -> np.ndarray | Column:
        """Evaluate the rule against feature arrays or a struct column of features."""
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(rules: Sequence[Rule], features: Column) -> Column:
    """Build a CASE expression that returns the text of the first matching rule, or null if none match."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.covers(features), str(rule))
    return case_expr


def learn_rules(
    features: Features,
    labels: np.ndarray,
    min_precision: float = MIN_PRECISION,
    seed: int = 0,
) -> list[Rule]:
    """Learn rules that cover the positive rows. Return no rules unless both classes are present.

    Each rule is grown on two thirds of the uncovered rows and pruned on the rest. It is accepted
    if it reaches ``min_precision`` on both sets, and the rows it covers are excluded from later rounds.
    """
    rng = np.random.default_rng(seed)
    uncovered = np.ones(len(labels), bool)
    rules, failures = [], 0
    while len(rules) < MAX_RULES and failures < MAX_ATTEMPTS:
        held_out = rng.random(len(labels)) < 1 / 3
        split_masks = uncovered & ~held_out, uncovered & held_out
        failures += 1
        if conditions := _grow_rule(features, labels, split_masks[0]):
            rule = _prune_rule(conditions, features, labels, split_masks[1])
            covered = rule.covers(features) & uncovered
            covered_labels = [labels[covered & mask] for mask in split_masks]
            if covered.sum() >= MIN_SUPPORT and all(
                len(y) and y.mean() >= min_precision for y in covered_labels
            ):
                rules.append(rule)
                uncovered, failures = uncovered & ~covered, 0
    return rules


def _grow_rule(
    features: Features, labels: np.ndarray, mask: np.ndarray
) -> list[Condition]:
    """Greedily add the condition with the highest information gain until no negative rows are covered."""
    conditions = []
    while len(conditions) < MAX_CONDITIONS and 0 < labels[mask].sum() < mask.sum():
        candidates = [
            split
            for name in features
            for split in _find_best_splits(name, features[name][mask], labels[mask])
        ]
        gain, condition = max(
            candidates, key=lambda candidate: candidate[0], default=(0, None)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        mask = mask & condition.holds(features)
    return conditions


def _find_best_splits(
    feature: str, values: np.ndarray, labels: np.ndarray
) -> Iterator[tuple[float, Condition]]:
    """Yield the highest FOIL gain and its condition for each comparison direction."""
    splits = find_candidate_splits(values, labels)
    if not len(splits.thresholds):
        return
    counts = {
        False: (splits.positives, splits.rows),
        True: (labels.sum() - splits.positives, len(values) - splits.rows),
    }
    for above, (num_positives, num_rows) in counts.items():
        gains = num_positives * np.log2(
            np.maximum(num_positives, 1) / num_rows / labels.mean()
        )
        yield gains.max(), Condition(
            feature, above, float(splits.thresholds[gains.argmax()])
        )


def _prune_rule(
    conditions: list[Condition],
    features: Features,
    labels: np.ndarray,
    mask: np.ndarray,
) -> Rule:
    """Drop trailing conditions that do not improve smoothed precision on the held-out rows."""

    def smoothed_precision(rule: Rule) -> float:
        covered_labels = labels[mask & rule.covers(features)]
        return (covered_labels.sum() + 1) / (len(covered_labels) + 2)

    return max(
        (Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)),
        key=smoothed_precision,
    )
