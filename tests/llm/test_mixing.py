from collections import Counter, defaultdict
from itertools import cycle

import pytest

from tests.llm.samples import generate_text, table, with_conflicting_columns
from tillworks.llm.mixing import apply_mix, plan_mix

SOURCES = ["a", "Z", "a", "c", "é", "a", None, "", "a", "b"]
BLOCK = 16


def reference_targets(sizes):
    """Allocate the word budget by weight, capping sources at their limit and redistributing the remainder."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(targets.values())
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in targets
        )
        allocations = {
            source: remaining_budget * w / uncapped_weight
            for source, w in weights.items()
            if source not in targets
        }
        if not (
            capped := {
                source: 2 * sizes[source]
                for source in allocations
                if allocations[source] > 2 * sizes[source]
            }
        ):
            return targets | allocations
        targets |= capped


@pytest.fixture(scope="module")
def rows():
    regular_rows = [
        (id_, generate_text(id_, 5 + id_ % 70), "en", SOURCES[id_ % 10], 0)
        for id_ in range(200)
    ]
    edge_case_rows = [
        (300, None, None, "a", None),
        (301, " ", "en", "wordless", 1),
        (None, "no id", "en", "b", 5),
    ]
    return [*regular_rows, *edge_case_rows, (302, generate_text(1, 3000), "en", "Z", 0)]


@pytest.fixture(scope="module")
def docs(sliced_spark, rows):
    return with_conflicting_columns(table(sliced_spark, "documents", [*rows, rows[0]]))


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(docs, block_words=BLOCK)


@pytest.fixture(scope="module")
def usage(mix):
    return mix.usage().collect()


def test_each_source_meets_its_target(rows, usage):
    sizes, sampled_words = Counter(), Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += len((text or "").split())
    targets = reference_targets(sizes)
    assert Counter(row.document.doc_id for row in usage) == Counter(
        id_ for id_, *_ in rows
    )
    for row in usage:
        source = row.document.source
        sampled_words[source] += row.taken
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= row.taken <= 2 * row.size
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5001)


def test_every_schedule_prefix_approximates_source_weights(mix):
    chunks_by_slot = defaultdict(list)
    for chunk in mix.pieces.orderBy("slot", "offset").collect():
        assert chunk.offset == sum(
            previous.length for previous in chunks_by_slot[chunk.slot]
        )
        chunks_by_slot[chunk.slot].append(chunk)
    slot_sources = [chunks[0].document.source for chunks in chunks_by_slot.values()]
    totals = Counter(slot_sources)
    running_counts = Counter()
    assert sum(
        sum(chunk.length for chunk in chunks) != BLOCK
        for chunks in chunks_by_slot.values()
    ) <= len(totals)
    for prefix_len, slot_source in enumerate(slot_sources, 1):
        running_counts[slot_source] += 1
        assert all(
            abs(running_counts[source] - prefix_len * total / len(slot_sources)) < 5
            for source, total in totals.items()
        )


def test_mix_is_independent_of_partitioning(spark, rows, usage):
    repartitioned_mix = plan_mix(
        table(spark, "documents", rows[::-1], partitions=5), block_words=BLOCK
    )
    assert Counter(repartitioned_mix.usage().collect()) == Counter(usage)


def test_whole_rows_are_repeated_as_planned(docs, mix, usage):
    mixed_df = apply_mix(docs, mix)
    repeat_counts = Counter(
        {
            row.document.doc_id: int(row.taken / row.size + 0.5)
            for row in usage
            if row.size
        }
    )
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == repeat_counts
    assert set(repeat_counts.values()) == {0, 1, 2}


def test_empty_input_returns_empty_mix(spark):
    assert plan_mix(table(spark, "documents", [])).usage().collect() == []
