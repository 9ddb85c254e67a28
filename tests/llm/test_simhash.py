import random
import re
from collections import Counter

import pytest
import xxhash

from tests.llm.samples import (
    documents,
    brute_force_components,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillworks.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicates,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


@pytest.fixture(scope="module")
def corpus():
    originals = [generate_text(seed, 1500) for seed in range(4)]
    near_duplicates = [
        f"{text} {generate_text(seed, 3)}" for text in originals for seed in range(4)
    ]
    return [
        *enumerate([*near_duplicates, *originals, originals[0].upper()]),
        *make_edge_case_documents(),
    ]


def expected_groups(corpus):
    rows = list(dict.fromkeys(corpus))
    ids = [id_ for id_, _ in rows]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    return list(
        zip(
            ids,
            fingerprints,
            brute_force_components(
                ids,
                lambda i, j: hamming_distance(fingerprints[i], fingerprints[j]) <= 2,
            ),
        )
    )


def test_groups_match_brute_force(sliced_spark, corpus):
    actual = find_near_duplicates(
        with_conflicting_columns(documents(sliced_spark, corpus))
    ).collect()
    expected = expected_groups(corpus)
    assert Counter(
        (id_, fingerprint % 2**64, group) for id_, fingerprint, group in actual
    ) == Counter(expected)
    assert len({group for *_, group in expected}) < len(
        {fingerprint for _, fingerprint, _ in expected}
    )


def test_keeps_one_complete_row_per_group(spark, corpus):
    docs_df = with_conflicting_columns(documents(spark, corpus))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        {group for *_, group in expected_groups(corpus)}
    )


@pytest.mark.parametrize(
    ("max_distance", "shard_size"), [(2, 512), (2, 2), (3, 4), (1, 2)]
)
def test_index_preserves_connected_components_when_shards_are_split(
    spark, max_distance, shard_size
):
    rng = random.Random(max_distance)
    fingerprints = set()
    for _ in range(40):
        fingerprint = rng.getrandbits(64)
        for _ in range(12):
            fingerprint ^= sum(
                1 << bit
                for bit in rng.sample(range(64), rng.randint(1, max_distance + 1))
            )
            fingerprints.add(fingerprint - 2**63)
    fingerprints = sorted(fingerprints)
    fingerprints_df = table(spark, "fingerprint bigint", zip(fingerprints))
    edges = {
        frozenset(edge)
        for edge in find_near_duplicate_edges(
            fingerprints_df, max_distance, shard_size
        ).collect()
    }
    assert brute_force_components(
        fingerprints, lambda i, j: {fingerprints[i], fingerprints[j]} in edges
    ) == brute_force_components(
        fingerprints,
        lambda i, j: hamming_distance(fingerprints[i], fingerprints[j]) <= max_distance,
    )


def test_dense_group_edge_count_is_proportional_to_group_size(spark):
    fingerprints_df = spark.range(2**11).toDF("fingerprint")
    n_near_duplicate_pairs = 2**11 * (11 + 55) // 2
    assert (
        find_near_duplicate_edges(fingerprints_df).distinct().count()
        < n_near_duplicate_pairs / 4
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
