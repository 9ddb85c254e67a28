"""Lock-free, first-come, first-served, all-or-nothing inventory allocation.

The result matches processing orders sequentially. A running sum is not enough, because rejected orders
consume no stock and multi-line orders create dependencies between commodities. Instead:

1. Filter out commodities with enough stock for all demand, which removes most lines.
2. Range-partition the contested claims into blocks of consecutive orders, so that a hot commodity is
   spread across all blocks. Give each block an upper bound on what earlier blocks could consume.
3. Sweep all blocks in parallel. An order is decided if its outcome is the same whether earlier
   undecided orders consume everything or nothing.
4. Deduct the allocated stock and repeat for the undecided orders.

The first block has no predecessors and is always fully decided, which guarantees termination. Slow
convergence means that dependency chains span blocks. Orders in different connected components are
independent, so they are then regrouped into one lane per component to colocate each chain in one block.
"""

from functools import reduce
from itertools import count
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.components import commodity_components
from tillworks.operators.grouping import aggregate_by
from tillworks.operators.kernels import (
    FAILED,
    OPEN,
    SWEEP_INPUT_COLUMNS,
    SWEEP_OUTPUT_COLUMNS,
    TAKEN,
    sweep,
)
from tillworks.operators.skew import lookup
from tillworks.scratch import checkpoint, materialize, materialize_with_metric

CLAIMS_PER_BLOCK = 1_000_000
# Once there is one block per core, block size grows by up to this factor before more blocks are added.
BLOCK_GROWTH_FACTOR = 4
# An iteration has stalled if more than this fraction of its claims remain undecided.
STALL_RATIO = 0.8
# Broadcast up to this many contested commodity ids so that claims can be filtered without a shuffle.
MAX_BROADCAST_CONTESTED = 1_000_000


def allocate(claims: DataFrame, block_claims: int = CLAIMS_PER_BLOCK) -> DataFrame:
    """Return the orders that cannot be fulfilled. ``claims`` should be materialized.

    In each claim, order ``seq`` requires ``need`` units of commodity ``id``. ``take`` is the quantity
    it consumes: ``need``, or 0 for an availability check. ``supply`` is the stock visible to the order
    before any allocation. It may differ between orders, and is null for a commodity not in the catalog.

    Returns ``seq``, ``failed_id`` (the lowest commodity id with insufficient stock) and ``unlisted``
    (whether that commodity is missing from the catalog). All other orders can be fulfilled.
    """
    undecided = claims.selectExpr("0L AS lane", "seq", "id", "need", "take", "supply")
    results, previous_size, next_regroup = [], None, 2
    for iteration in count():
        contested, size = _filter_contested_claims(undecided)
        if not size:
            # No remaining claim can fail. Spark prunes this empty branch from the plan.
            results.append(
                contested.limit(0).selectExpr("*", "0L AS block", "0L AS state")
            )
            break
        if size <= block_claims:
            # The remaining claims are known to fit in a single block.
            results.append(
                _sweep(contested.repartition(1).selectExpr("*", "0 AS block"))
            )
            break
        if iteration >= next_regroup and size > STALL_RATIO * previous_size:
            contested = _assign_component_lanes(contested)
            next_regroup = 2 * iteration
        sweep_result, has_undecided = _sweep_blocks(contested, size, block_claims)
        results.append(sweep_result)
        if not has_undecided:
            break
        undecided = _get_undecided_claims(sweep_result)
        previous_size = size
    return (
        reduce(DataFrame.unionByName, results)
        .filter(f"state = {FAILED}")
        .selectExpr("seq", "id AS failed_id", "supply IS NULL AS unlisted")
    )


def _filter_contested_claims(claims: DataFrame) -> tuple[DataFrame, int]:
    """Return the claims that are unsatisfiable or compete for a scarce commodity, and their count."""
    claims = claims.selectExpr("*", "(need <= supply) IS NOT TRUE AS hopeless")
    demand_stats = aggregate_by(
        claims,
        ["id"],
        scarce="sum(IF(hopeless, 0, need)) > min(IF(hopeless, NULL, supply))",
        all_claims="count(1)",
        hopeless_claims="count_if(hopeless)",
    ).filter("scarce OR hopeless_claims > 0")
    metric_expr = "struct(count(1), sum(IF(scarce, all_claims, hopeless_claims)))"
    demand_stats, (num_commodities, size) = materialize_with_metric(
        demand_stats, metric_expr
    )
    ids = demand_stats.select("id", "scarce")
    can_broadcast = num_commodities <= MAX_BROADCAST_CONTESTED
    flagged_claims = (
        claims.join(F.broadcast(ids), "id")
        if can_broadcast
        else lookup(claims, ids, "id", "seq")
    )
    return (
        flagged_claims.filter("scarce OR hopeless").drop("scarce", "hopeless"),
        size or 0,
    )


def _assign_component_lanes(claims: DataFrame) -> DataFrame:
    claims = materialize(claims.drop("lane"))
    return claims.join(commodity_components(claims), "id", "left").selectExpr(
        *claims.columns, "coalesce(component, id) AS lane"
    )


def _sweep_blocks(
    claims: DataFrame, size: int, block_claims: int
) -> tuple[DataFrame, bool]:
    """Sweep all blocks in parallel and return the result and whether any order is still undecided."""
    num_cores = claims.sparkSession.sparkContext.defaultParallelism
    max_blocks = ceil(size / block_claims)
    num_blocks = max(min(max_blocks, num_cores), ceil(max_blocks / BLOCK_GROWTH_FACTOR))
    # Range partitioning scans its input an extra time, so checkpoint to avoid filtering all lines again.
    partitioned = checkpoint(claims).repartitionByRange(num_blocks, "lane", "seq")
    blocks = checkpoint(partitioned.selectExpr("*", "spark_partition_id() AS block"))
    upper_bounds = _sum_preceding_blocks(
        blocks, "IF(need <= supply, take, 0)"
    ).withColumnRenamed("earlier", "take")
    sweep_input = blocks.unionByName(upper_bounds, allowMissingColumns=True)
    sweep_result = _sweep(sweep_input.repartitionById(num_blocks, "block"))
    return materialize_with_metric(
        sweep_result, f"bool_or(state = {OPEN})", store=checkpoint
    )


def _sweep(blocks: DataFrame) -> DataFrame:
    """Run the sweep kernel on blocks of claims. A block must not span partitions."""
    schema = ", ".join(f"{name} bigint" for name in SWEEP_OUTPUT_COLUMNS)
    sorted_claims = blocks.selectExpr(*SWEEP_INPUT_COLUMNS).sortWithinPartitions(
        "block", "lane", "seq", "id"
    )
    return sorted_claims.mapInArrow(sweep, schema)


def _get_undecided_claims(sweep_result: DataFrame) -> DataFrame:
    """Return the undecided claims, deducting stock allocated in earlier blocks from their supply."""
    allocated = _sum_preceding_blocks(sweep_result, f"IF(state = {TAKEN}, take, 0)")
    return materialize(
        sweep_result.filter(f"state = {OPEN}")
        .join(allocated, ["id", "block"], "left")
        .selectExpr(
            "lane",
            "seq",
            "id",
            "need",
            "take",
            "supply - coalesce(earlier, 0) AS supply",
        )
    )


def _sum_preceding_blocks(claims: DataFrame, units: str) -> DataFrame:
    """Sum ``units`` over preceding blocks as ``earlier``, per commodity and block, keeping positive totals."""
    return (
        aggregate_by(claims, ["id", "block"], units=f"sum({units})")
        .selectExpr(
            "id",
            "block",
            "sum(units) OVER (PARTITION BY id ORDER BY block) - units AS earlier",
        )
        .filter("earlier > 0")
    )
