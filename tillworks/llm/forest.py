"""A random forest (Breiman, 2001), fitted on a bounded sample and evaluated as a single SQL expression."""

import math
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from tillworks.llm.thresholds import find_candidate_splits

NUM_TREES = 24
MAX_DEPTH = 10
MIN_ROWS_TO_SPLIT = 6


class Split(NamedTuple):
    """An internal tree node. Leaves are floats holding the fraction of positive rows."""

    feature: str
    threshold: float
    below: "Split | float"
    above: "Split | float"


class Forest(NamedTuple):
    trees: tuple[Split | float, ...]

    def sql(self, features_col: str) -> str:
        """Return SQL for the mean tree prediction, reading features from the struct column ``features_col``."""

        def to_sql(node: Split | float) -> str:
            if not isinstance(node, Split):
                return f"{node!r}D"
            return f"IF({features_col}.{node.feature} <= {node.threshold!r}D, {to_sql(node.below)}, {to_sql(node.above)})"

        return f"({' + '.join(map(to_sql, self.trees))}) / {len(self.trees)}"


def fit_forest(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    num_trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = 0,
) -> Forest:
    """Fit each tree on a bootstrap sample, considering a random subset of features at each node."""
    if not 0 < labels.sum() < len(labels):
        raise ValueError("a forest needs examples of both classes")
    rng = np.random.default_rng(seed)
    feature_names = list(features)

    def grow_tree(rows: np.ndarray, depth: int) -> Split | float:
        node_labels = labels[rows]
        candidates = []
        if (
            depth < max_depth
            and len(rows) >= MIN_ROWS_TO_SPLIT
            and 0 < node_labels.sum() < len(rows)
        ):
            non_constant = [
                name
                for name in rng.permutation(feature_names).tolist()
                if np.ptp(features[name][rows])
            ]
            sampled_features = non_constant[
                : math.ceil(math.sqrt(len(feature_names))) + 1
            ]
            candidates = [
                (*_find_best_split(features[name][rows], node_labels), name)
                for name in sampled_features
            ]
        if not candidates:
            return float(node_labels.mean())
        _, threshold, name = min(candidates)
        below = features[name][rows] <= threshold
        return Split(
            name,
            threshold,
            grow_tree(rows[below], depth + 1),
            grow_tree(rows[~below], depth + 1),
        )

    return Forest(
        tuple(
            grow_tree(rng.integers(len(labels), size=len(labels)), 0)
            for _ in range(num_trees)
        )
    )


def _find_best_split(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the lowest Gini impurity of any split and the threshold that achieves it."""
    splits = find_candidate_splits(values, labels)
    counts = (splits.positives, splits.rows), (
        labels.sum() - splits.positives,
        len(values) - splits.rows,
    )
    impurity = sum(
        num_positives * (1 - num_positives / num_rows)
        for num_positives, num_rows in counts
    )
    return float(impurity.min()), float(splits.thresholds[impurity.argmin()])
