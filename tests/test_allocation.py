import json
from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import RATES, frame
from tests.by_hand import ReferenceJobs, group_rows
from tests.compare import assert_same_rows, collect_rows, table_rows
from tillworks.operators import allocation, kernels
from tillworks.operators.allocation import allocate
from tillworks.operators.rates import fixed_rates
from tillworks.operators.settlement import settle, settle_relational
from tillworks.plans.inputs import read_rates
from tillworks.sources.tables import read_table

CLAIM_COLUMNS = ["seq", "id", "need", "take", "supply"]


def allocate_sequentially(claims, already_taken=()):
    taken, failures = Counter(dict(already_taken)), []
    for seq, lines in sorted(group_rows(claims, lambda claim: claim[0]).items()):
        demand = Counter()
        for _, commodity, need, _, _ in lines:
            demand[commodity] += need
        shortages = [
            (commodity, supply is None)
            for _, commodity, _, _, supply in lines
            if supply is None or demand[commodity] > supply - taken[commodity]
        ]
        if shortages:
            failures.append((seq, *min(shortages)))
        for _, commodity, _, take, _ in [] if shortages else lines:
            taken[commodity] += take
    return failures


def as_table(rows, names):
    return pa.table(
        [pa.array(column, pa.int64()) for column in zip(*rows)], names=list(names)
    )


def run_allocation(spark, claims, block_claims):
    return collect_rows(
        allocate(spark.createDataFrame(as_table(claims, CLAIM_COLUMNS)), block_claims)
    )


def random_claims(rng, orders, commodities):
    """Generate claims with duplicate and unknown ids, check-only orders, and supply that changes over time."""
    supply = {commodity: rng.randrange(-1, 25) for commodity in range(1, commodities)}
    for seq in range(orders):
        supply[rng.randrange(1, commodities)] += rng.choice([0, 0, 0, 3, -2])
        consumes_stock = rng.random() < 0.9
        for _ in range(rng.randint(1, 4)):
            commodity, need = rng.randrange(commodities), rng.randrange(5)
            yield seq, commodity, need, need * consumes_stock, supply.get(commodity)


@pytest.fixture
def passes(monkeypatch):
    """Record the number of input claims for each parallel pass."""
    sizes = []
    original_sweep_blocks = allocation._sweep_blocks

    def sweep_blocks_spy(claims, size, block_claims):
        sizes.append(size)
        return original_sweep_blocks(claims, size, block_claims)

    monkeypatch.setattr(allocation, "_sweep_blocks", sweep_blocks_spy)
    return sizes


@settings(max_examples=300, deadline=None, database=None)
@given(st.integers(), st.dictionaries(st.integers(1, 5), st.integers(1, 12)))
def test_sweep_only_resolves_orders_independent_of_earlier_blocks(seed, limits):
    rng = Random(seed)
    claims = sorted(
        random_claims(rng, orders=20, commodities=6), key=lambda claim: claim[:2]
    )
    rows = [
        (0, None, None, commodity, None, limit, None)
        for commodity, limit in limits.items()
    ]
    block = as_table(
        rows + [(0, 0, *claim) for claim in claims], kernels.SWEEP_INPUT_COLUMNS
    )
    results = [
        row for batch in kernels.sweep(block.to_batches(7)) for row in table_rows(batch)
    ]

    unresolved = {row[2] for row in results if row[-1] == kernels.OPEN}
    failures = [
        (row[2], row[3], row[6] is None) for row in results if row[-1] == kernels.FAILED
    ]
    already_taken = {
        commodity: rng.randint(0, limit) for commodity, limit in limits.items()
    }
    assert failures == [
        row
        for row in allocate_sequentially(claims, already_taken)
        if row[0] not in unresolved
    ]
    assert limits or not unresolved


def test_sweep_streams_output_before_reading_entire_block():
    read_offsets = []

    def generate_batches():
        for start in range(0, 400_000, 10_000):
            read_offsets.append(start)
            claims = [(0, 0, seq, 1, 1, 1, 5) for seq in range(start, start + 10_000)]
            yield from as_table(claims, kernels.SWEEP_INPUT_COLUMNS).to_batches()

    assert next(kernels.sweep(generate_batches()))["seq"][0].as_py() == 5
    assert len(read_offsets) <= 10


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.integers(),
    st.dictionaries(st.integers(1, 5), st.integers(1, 12)),
    st.integers(1, 12),
)
def test_sweep_preserves_allocated_and_unresolved_state_across_chunks(
    seed, limits, chunk_size
):
    rng = Random(seed)
    claims = sorted(
        random_claims(rng, orders=30, commodities=6), key=lambda claim: claim[:2]
    )
    blocks = [
        [claim for claim in claims if (claim[0] >= 10) == is_second]
        for is_second in (False, True)
    ]
    rows = [(0, 0, *claim) for claim in blocks[0]]
    rows += [
        (1, None, None, commodity, None, limit, None)
        for commodity, limit in limits.items()
    ]
    rows += [(1, 0, *claim) for claim in blocks[1]]
    batches = as_table(rows, kernels.SWEEP_INPUT_COLUMNS).to_batches(7)
    results = [
        row for batch in kernels.sweep(batches, chunk_size) for row in table_rows(batch)
    ]

    unresolved = {row[2] for row in results if row[-1] == kernels.OPEN}
    failures = [
        (row[2], row[3], row[6] is None) for row in results if row[-1] == kernels.FAILED
    ]
    already_taken = {
        commodity: rng.randint(0, limit) for commodity, limit in limits.items()
    }
    expected = allocate_sequentially(blocks[0]) + allocate_sequentially(
        blocks[1], already_taken
    )
    assert failures == [row for row in expected if row[0] not in unresolved]
    assert limits or not unresolved
    unfulfilled = unresolved | {seq for seq, _, _ in failures} | {None}
    expected_taken = Counter()
    for block, _, seq, commodity, _, take, _ in rows:
        expected_taken[block, commodity] += 0 if seq in unfulfilled else take
    assert (
        Counter(
            {(row[0], row[3]): row[5] for row in results if row[-1] == kernels.TAKEN}
        )
        == expected_taken
    )


@pytest.mark.parametrize("block_claims", [150, 100_000])
def test_matches_sequential_allocation_for_any_block_size(spark, passes, block_claims):
    claims = list(random_claims(Random(1), orders=600, commodities=90))
    assert_same_rows(
        run_allocation(spark, claims, block_claims), allocate_sequentially(claims)
    )
    assert len(passes) > 1 if block_claims < len(claims) else not passes


def test_sums_duplicate_claims_in_large_orders(spark):
    claims = [
        claim
        for claim in random_claims(Random(2), orders=90, commodities=20)
        if claim[0] % 30
    ]
    claims += [(30, 100, 1, 1, 500)] * 499 + [(60, 100, 1, 1, 500)] * 2
    claims += [(61, 100, 1, 1, 500), (90, 100, 1, 1, 500), (91, 100, 1, 1, 500)]
    expected = allocate_sequentially(claims)
    assert {30, 60} & {seq for seq, _, _ in expected} == {60}
    assert_same_rows(run_allocation(spark, claims, 400), expected)


def test_preaggregates_all_orders_larger_than_a_block(spark, passes):
    orders_df = spark.range(40).selectExpr("id AS seq", "'RMB' AS initiator")
    lines_df = spark.range(40 * 3000).selectExpr(
        "id % 40 AS seq", "id div 40 % 2 AS id", "1 AS number"
    )
    catalog_df = frame(
        spark, "commodity", [(0, 1, "RMB", 1500 * 35), (1, 1, "RMB", 10**6)]
    )
    settled = settle_relational(
        orders_df,
        lines_df,
        catalog_df,
        fixed_rates(json.loads(RATES)),
        block_claims=100,
    )
    assert dict(collect_rows(settled.outcomes().select("seq", "paid"))) == {
        seq: 3000 * (seq < 35) for seq in range(40)
    }
    assert not passes


def test_parallel_settlement_of_full_queue_matches_sequential_reference(
    spark, data_root, passes
):
    session = spark.newSession()
    reference = ReferenceJobs(f"{data_root}/sf0.01")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    orders_df, catalog_df = (
        read_table(session, reference.data_dir, name)
        for name in ("queued_orders", "commodity")
    )
    outcomes_df = settle(
        orders_df,
        catalog_df,
        read_rates(session, reference.data_dir),
        block_claims=1200,
    ).outcomes()
    assert_same_rows(
        collect_rows(outcomes_df.select("seq", "outcome", "reason", "paid")),
        reference.settle_orders(),
    )
    assert passes


def test_skips_sweep_without_contention(spark):
    failures_df = allocate(
        spark.createDataFrame(
            as_table([(1, 1, 2, 2, 5), (2, 1, 3, 3, 5)], CLAIM_COLUMNS)
        )
    )
    assert "MapInArrow" not in failures_df._jdf.queryExecution().analyzed().toString()
    assert not collect_rows(failures_df)


def test_hot_commodity_allocation_is_fully_vectorized():
    claims = [(0, 0, seq, 1, 1 + seq % 3, 1 + seq % 3, 1000) for seq in range(20_000)]
    _, remaining = kernels._allocate_vectorized(
        as_table(claims, kernels.SWEEP_INPUT_COLUMNS)
    )
    assert len(remaining) == 0


def test_allocates_hot_commodity_in_fifo_order(spark):
    claims = [(seq, 1, 1, 1, 1000) for seq in range(20_000)]
    rejected = [seq for seq, _, _ in run_allocation(spark, claims, 3000)]
    assert sorted(rejected) == list(range(1000, 20_000))


def test_fully_resolves_dependency_chain_longer_than_a_block(spark):
    claims = [
        (seq, commodity, 1, 1, 1) for seq in range(200) for commodity in (seq, seq + 1)
    ]
    assert sorted(seq for seq, _, _ in run_allocation(spark, claims, 150)) == list(
        range(1, 200, 2)
    )


def test_regroups_interleaved_dependency_chains_to_limit_passes(spark, passes):
    claims = [
        (position * 50 + chain, chain * 1000 + commodity_offset, 1, 1, 1)
        for chain in range(50)
        for position in range(100)
        for commodity_offset in (position, position + 1)
    ]
    assert_same_rows(run_allocation(spark, claims, 1000), allocate_sequentially(claims))
    assert len(passes) <= 5
