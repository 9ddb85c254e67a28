"""Single-feature threshold search, shared by rules and decision trees."""

from typing import NamedTuple

import numpy as np


class CandidateSplits(NamedTuple):
    """All binary splits of a feature, with the total and positive row counts below each threshold."""

    thresholds: np.ndarray
    rows: np.ndarray
    positives: np.ndarray


def find_candidate_splits(values: np.ndarray, labels: np.ndarray) -> CandidateSplits:
    """Return candidate splits at the midpoints between consecutive distinct values."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    split_indices = np.flatnonzero(values[1:] > values[:-1])
    thresholds = (values[split_indices] + values[split_indices + 1]) / 2
    return CandidateSplits(
        thresholds, split_indices + 1, np.cumsum(labels[order])[split_indices]
    )
