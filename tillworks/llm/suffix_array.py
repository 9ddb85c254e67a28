"""Suffix array construction by prefix doubling (Manber and Myers, 1993) and repeated n-gram detection."""

import numpy as np

from tillworks.llm.arrays import run_offsets


def build_suffix_array(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's longest common prefix (LCP) length with its predecessor.

    The last token must be a unique sentinel. Each doubling round sorts only the suffixes that are still tied.
    """
    n_tokens = len(tokens)
    suffixes = np.arange(n_tokens)
    rank = np.zeros(n_tokens, np.int32)
    tied = np.arange(n_tokens)
    keys = tokens
    levels = []
    while tied.size:
        key_order = np.argsort(keys)
        suffixes[tied] = starts = suffixes[tied[key_order]]
        group_offsets = run_offsets(keys[key_order])
        sizes = np.diff(group_offsets)
        rank[starts] = np.repeat(tied[group_offsets[:-1]], sizes)
        still_tied = np.flatnonzero(np.repeat(sizes > 1, sizes))
        tied = tied[still_tied]
        starts = starts[still_tied]
        span = 1 << len(levels)
        keys = rank[starts].astype(np.int64) * n_tokens + rank[starts + span]
        levels.append((span, rank.copy(), tied[tied > 0].astype(np.int32)))

    lcp = np.zeros(n_tokens, np.int64)
    for span, rank, indices in reversed(levels):
        matched = lcp[indices]
        lcp[indices] = matched + span * (
            rank[suffixes[indices - 1] + matched] == rank[suffixes[indices] + matched]
        )
    return suffixes, lcp


def count_pages_per_ngram(
    tokens: np.ndarray, page_ids: np.ndarray, length: int
) -> np.ndarray:
    """Count the distinct pages that contain the n-gram of ``length`` tokens starting at each position."""
    suffixes, lcp = build_suffix_array(tokens)
    matches_previous = np.append(lcp >= length, False)
    indices = np.flatnonzero(matches_previous[:-1] | matches_previous[1:])
    ngram_ids = np.cumsum(~matches_previous[indices]) - 1
    starts = suffixes[indices]
    occurrences = np.sort(ngram_ids << 32 | page_ids[starts])
    page_counts = np.ones(len(page_ids), np.int64)
    page_counts[starts] = np.bincount(occurrences[run_offsets(occurrences)[:-1]] >> 32)[
        ngram_ids
    ]
    return page_counts


def coverage_mask(starts: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions covered by a span of ``length`` tokens from any marked start."""
    covered = starts.copy()
    for offset in range(1, length):
        covered[offset:] |= starts[:-offset]
    return covered
