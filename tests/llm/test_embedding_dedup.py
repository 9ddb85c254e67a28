from collections import Counter

import numpy as np
import pytest

from tests.llm.samples import brute_force_components, table, with_conflicting_columns
from tillworks.llm.embedding_dedup import HashFamily, find_near_duplicate_vectors

INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [1.0, float("inf")],
]


def brute_force_dedup(rows):
    def normalize(vector):
        values = np.array(vector or [0], np.float32).astype(float)
        return (
            values / np.linalg.norm(values)
            if np.isfinite(values).all() and values.any()
            else np.array([])
        )

    unit_vectors = [normalize(vector) for _, vector, _ in rows]

    def is_near_duplicate(i, j):
        comparable = (
            rows[i][2] is not None
            and rows[i][2] == rows[j][2]
            and len(unit_vectors[i]) == len(unit_vectors[j])
        )
        return bool(comparable and unit_vectors[i] @ unit_vectors[j] >= 0.98)

    ids = [id_ for id_, *_ in rows]
    degrees = [
        sum(is_near_duplicate(i, j) for j in range(len(rows)) if j != i)
        for i in range(len(rows))
    ]
    return [
        (id_, n, group, id_ == group)
        for id_, n, group in zip(
            ids, degrees, brute_force_components(ids, is_near_duplicate)
        )
    ]


@pytest.mark.parametrize("slice_size", [256, 7])
def test_degrees_and_groups_match_brute_force(sliced_spark, slice_size):
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((30, 24))
    clustered = centroids[
        np.minimum(rng.geometric(0.25, 150), 29)
    ] + 0.13 * rng.standard_normal((150, 24))
    vectors = [
        *clustered.tolist(),
        *[centroids[0].tolist()] * 6,
        *INVALID_EMBEDDINGS,
        *INVALID_EMBEDDINGS,
        [3e38, 3e38],
        None,
        [1.0, 1.0],
    ]
    rows = [(id_, vector, id_ % 2) for id_, vector in enumerate(vectors)]
    rows += [
        rows[0],
        (None, rows[1][1], 1),
        (500, rows[0][1], None),
        (501, rows[0][1], None),
    ]
    embeddings_df = with_conflicting_columns(table(sliced_spark, "embeddings", rows))
    actual = find_near_duplicate_vectors(
        embeddings_df, recall=0.999999, slice_size=slice_size
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(brute_force_dedup(rows))


@pytest.mark.parametrize("count", [1_000, 10**10])
def test_recall_at_threshold_holds_across_corpus_sizes(count):
    basis, _ = np.linalg.qr(np.random.default_rng(2).standard_normal((2000, 64, 2)))
    family = HashFamily.tuned(count, 0.98, 0.999, seed=0)
    query_buckets, similar_buckets, unrelated_buckets = (
        family.buckets(basis @ [c, np.sqrt(1 - c * c)]) for c in (1, 0.98, 0)
    )
    assert (query_buckets == similar_buckets).any(axis=1).mean() > 0.995
    assert (query_buckets == unrelated_buckets).mean() <= 2 / count


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_vectors(table(spark, "embeddings", [])).collect() == []
