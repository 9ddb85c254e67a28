"""Arrow kernels for the two sequential steps Spark cannot express. Each runs in a task, over a bounded block."""

import math
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TAKEN, FAILED, OPEN = 1, 2, 3
SWEEP_INPUT_COLUMNS = ("block", "lane", "seq", "id", "need", "take", "supply")
SWEEP_OUTPUT_COLUMNS = (*SWEEP_INPUT_COLUMNS, "state")
ROWS_PER_BATCH = 50_000
CLAIMS_PER_CHUNK = 50_000
# This many vectorized iterations cost less than allocating a chunk sequentially.
BULK_STEP_BUDGET = 24
# Past that budget, continue only while the last two iterations left less than this fraction of their claims open.
BULK_PROGRESS_RATIO = 0.9


def sweep(
    batches: Iterable[pa.RecordBatch], stretch_claims: int = CLAIMS_PER_CHUNK
) -> Iterator[pa.RecordBatch]:
    """Allocate stock to blocks of claims, sorted by block, order and commodity.

    Rows with a null ``seq`` come first in a block and give an upper bound on earlier blocks' allocations.
    The output contains the first `FAILED` claim of each rejected order, the `OPEN` claims of orders
    whose outcome depends on earlier blocks, and the total units `TAKEN` per commodity.

    Each block is streamed in chunks of about ``stretch_claims`` rows. Only two running totals per
    commodity are kept between chunks, so a task never needs a whole block in memory.
    """
    for block_id, chunks in groupby(
        _iter_chunks(batches, stretch_claims), lambda chunk: chunk["block"][0].as_py()
    ):
        allocation = _AllocationState()
        for chunk in chunks:
            yield from _allocate_chunk(block_id, chunk, allocation).sort_by(
                "seq"
            ).to_batches(ROWS_PER_BATCH)
        sold_indices = np.flatnonzero(allocation.taken)
        totals = _build_block_summary_rows(
            block_id,
            allocation.ids[sold_indices],
            take=allocation.taken[sold_indices],
            state=np.full(len(sold_indices), TAKEN),
        )
        yield from totals.to_batches(ROWS_PER_BATCH)


class _AllocationState:
    """Running totals of allocated (``taken``) and pending (``in_doubt``) units for each of the sorted ``ids``."""

    def __init__(self):
        self.ids, self.taken, self.in_doubt = np.zeros((3, 0), np.int64)

    def places_of(self, ids: np.ndarray) -> np.ndarray:
        """Return the array indices of sorted, distinct ``ids``, inserting new ones with zero totals."""
        indices = self.ids.searchsorted(ids)
        is_new = (
            self.ids.take(indices, mode="clip") != ids
            if len(self.ids)
            else np.ones(len(ids), bool)
        )
        if is_new.any():
            self.ids = np.insert(self.ids, indices[is_new], ids[is_new])
            self.taken, self.in_doubt = (
                np.insert(totals, indices[is_new], 0)
                for totals in (self.taken, self.in_doubt)
            )
        return indices + np.cumsum(is_new) - is_new


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    """Yield tables of about ``chunk_size`` rows that never span blocks or split an order."""
    schema = pa.schema(dict.fromkeys(SWEEP_INPUT_COLUMNS, pa.int64()))

    def split_by_block(table: pa.Table) -> Iterator[pa.Table]:
        starts, _ = _find_key_runs(table["block"].to_numpy())
        return (table[start:end] for start, end in pairwise([*starts, len(table)]))

    buffer, rows_until_flush = [], chunk_size
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            buffer.append(batch.slice(start, chunk_size).cast(schema))
            if (rows_until_flush := rows_until_flush - len(buffer[-1])) <= 0:
                table = pa.Table.from_batches(buffer).combine_chunks()
                # Keep the last order buffered, since it may continue in the next batch.
                last_seq = table["seq"][-1]
                end = (
                    pc.index(table["seq"], last_seq).as_py()
                    if last_seq.is_valid
                    else len(table)
                )
                yield from split_by_block(table[:end])
                buffer = table[end:].to_batches()
                rows_until_flush = max(chunk_size, len(table) - end)
    yield from split_by_block(pa.Table.from_batches(buffer, schema))


def _allocate_chunk(
    block_id: int, chunk: pa.Table, allocation: _AllocationState
) -> pa.Table:
    """Allocate the next chunk of complete orders, update ``allocation`` and return the `FAILED` and `OPEN` claims."""
    ids, inverse = np.unique(chunk["id"].to_numpy(), return_inverse=True)
    indices = allocation.places_of(ids)

    def add_units(totals: np.ndarray, table: pa.Table) -> None:
        np.add.at(
            totals,
            indices[ids.searchsorted(table["id"].to_numpy())],
            table["take"].to_numpy(),
        )

    add_units(allocation.in_doubt, chunk.filter(chunk["seq"].is_null()))
    remaining = pc.subtract(chunk["supply"], allocation.taken[indices][inverse])
    claims = chunk.set_column(
        SWEEP_INPUT_COLUMNS.index("supply"), "supply", remaining
    ).filter(chunk["seq"].is_valid())
    pending_indices = indices[allocation.in_doubt[indices] > 0]
    upper_bounds = _build_block_summary_rows(
        block_id,
        allocation.ids[pending_indices],
        take=allocation.in_doubt[pending_indices],
    )
    if not claims:
        return upper_bounds[:0]
    vectorized_result, unresolved = _allocate_vectorized(
        pa.concat_tables([upper_bounds.select(SWEEP_INPUT_COLUMNS), claims])
    )
    sequential_batches = _to_batches(
        _allocate_sequentially(block_id, _to_rows(unresolved.to_batches())),
        SWEEP_OUTPUT_COLUMNS,
    )
    result = pa.concat_tables(
        [
            vectorized_result,
            pa.Table.from_batches(sequential_batches, vectorized_result.schema),
        ]
    )
    state = result["state"].to_numpy()
    add_units(allocation.taken, result.select(["id", "take"]).filter(state == TAKEN))
    add_units(allocation.in_doubt, result.select(["id", "take"]).filter(state == OPEN))
    return result.filter(state != TAKEN)


def _build_block_summary_rows(
    block_id: int, ids: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Build one block-level row per commodity, with `SWEEP_OUTPUT_COLUMNS` and no associated order."""
    null_columns = dict.fromkeys(SWEEP_OUTPUT_COLUMNS, pa.nulls(len(ids), pa.int64()))
    return pa.table(
        null_columns | {"block": np.full(len(ids), block_id), "id": ids} | columns
    )


def _allocate_vectorized(chunk: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Resolve orders using prefix sums. Return the results and the unresolved rows with their remaining supply.

    An order is accepted if it fits even when all earlier orders are allocated. It is rejected if its first
    uncertain claim does not fit even when no pending order is allocated. If an iteration makes no progress,
    the remaining claims depend on earlier blocks: they stay `OPEN` in the results and the second table is empty.
    """
    upper_bounds = chunk.filter(chunk["seq"].is_null())
    claims = _merge_claims(chunk.filter(chunk["seq"].is_valid()))
    seq, commodity, need, take = (
        claims[name].to_numpy().copy() for name in ("seq", "id", "need", "take")
    )
    remaining = claims["supply"].fill_null(-1).to_numpy().copy()
    is_unlisted = claims["supply"].is_null().to_numpy()
    pending = (
        upper_bounds["take"]
        .take(pc.index_in(claims["id"], upper_bounds["id"].combine_chunks()))
        .fill_null(0)
        .to_numpy()
    )
    state = np.full(len(seq), OPEN)
    open_indices, by_commodity, open_counts = (
        np.arange(len(seq)),
        np.argsort(commodity, kind="stable"),
        [math.inf] * 2,
    )

    def sum_preceding(units: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sum of ``units`` over each commodity's open claims."""
        prefix_sums = np.cumsum(units[by_commodity]) - units[by_commodity]
        run_starts, run_index = _find_key_runs(commodity[by_commodity])
        result = np.zeros(len(seq), np.int64)
        result[by_commodity] = prefix_sums - prefix_sums[run_starts][run_index]
        return result

    while 0 < len(open_indices) < open_counts[-1] and (
        len(open_counts) < BULK_STEP_BUDGET
        or len(open_indices) < BULK_PROGRESS_RATIO * open_counts[-2]
    ):
        open_counts.append(len(open_indices))
        order_starts, order_index = _find_key_runs(seq[open_indices])
        has_shortage = (need > remaining)[open_indices]
        first_shortage = np.minimum.reduceat(
            np.where(has_shortage, open_indices, len(seq)), order_starts
        )[order_index]
        take[open_indices] *= first_shortage == len(seq)
        is_uncertain = (need > remaining - pending - sum_preceding(take))[open_indices]
        first_uncertain = np.minimum.reduceat(
            np.where(is_uncertain, open_indices, len(seq)), order_starts
        )[order_index]
        is_accepted = first_uncertain == len(seq)
        is_first_failure = (first_uncertain == open_indices) & has_shortage
        is_rejected = np.logical_or.reduceat(is_first_failure, order_starts)[
            order_index
        ]
        state[open_indices] = np.select(
            [
                is_accepted,
                is_first_failure,
                is_rejected | (open_indices > first_shortage),
            ],
            [TAKEN, FAILED, 0],
            OPEN,
        )
        remaining -= sum_preceding(take * (state == TAKEN))
        open_indices, by_commodity = (
            open_indices[state[open_indices] == OPEN],
            by_commodity[state[by_commodity] == OPEN],
        )

    columns = [*claims.columns[:5], take, pa.array(remaining, mask=is_unlisted), state]
    labeled_claims = pa.table(columns, names=SWEEP_OUTPUT_COLUMNS)
    allocated = labeled_claims.filter(state == TAKEN).group_by(
        ["block", "id", "state"], use_threads=False
    )
    allocated = allocated.aggregate([("take", "sum")]).rename_columns(
        {"take_sum": "take"}
    )
    resolved = pa.concat_tables(
        [labeled_claims.filter(state == FAILED), allocated], promote_options="default"
    )
    if len(open_indices) in (0, open_counts[-1]):
        return (
            pa.concat_tables([resolved, labeled_claims.filter(state == OPEN)]),
            upper_bounds[:0],
        )
    return resolved, pa.concat_tables(
        [upper_bounds, labeled_claims.filter(state == OPEN).select(SWEEP_INPUT_COLUMNS)]
    )


def _merge_claims(claims: pa.Table) -> pa.Table:
    """Sum the claims for each order and commodity."""
    starts, _ = _find_key_runs(claims["seq"].to_numpy(), claims["id"].to_numpy())
    totals = {
        name: np.add.reduceat(claims[name].to_numpy(), starts)
        for name in ("need", "take")
    }
    return pa.table(
        {name: claims[name].take(starts) for name in SWEEP_INPUT_COLUMNS} | totals
    )


def _find_key_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each run of equal keys, and the run index of each row."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_run_start), np.cumsum(is_run_start) - 1


def _allocate_sequentially(block_id: int, rows: Iterable[tuple]) -> Iterator[tuple]:
    """Allocate one order at a time, as a fallback for chains in which each order depends on the previous one."""
    allocated = defaultdict(int)
    pending = defaultdict(int)
    for (lane, seq), order_rows in groupby(rows, itemgetter(1, 2)):
        if seq is None:
            pending.update(
                (commodity, take) for *_, commodity, _, take, _ in order_rows
            )
            continue
        claims, is_certain, has_shortage = [], True, False
        for *_, commodity, need, take, supply in order_rows:
            remaining = None if supply is None else supply - allocated[commodity]
            claims.append((commodity, need, take, remaining))
            if has_shortage := remaining is None or need > remaining:
                break
            is_certain = is_certain and need <= remaining - pending[commodity]
        if not is_certain:
            # An order with a shortage is allocated nothing, but stays open until its first failing claim is known.
            for commodity, need, take, remaining in claims:
                pending[commodity] += 0 if has_shortage else take
                yield block_id, lane, seq, commodity, need, (
                    0 if has_shortage else take
                ), remaining, OPEN
        elif has_shortage:
            yield block_id, lane, seq, commodity, need, 0, remaining, FAILED
        else:
            for commodity, _, take, _ in claims:
                allocated[commodity] += take
    for commodity, units in allocated.items():
        yield block_id, None, None, commodity, None, units, None, TAKEN


def union_find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node in an edge list with the root of its connected component."""
    parent = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for src, dst in _to_rows(batches):
        parent[find_root(src)] = find_root(dst)
    return _to_batches(
        ((node, find_root(node)) for node in parent), ("node", "component")
    )


def _to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(
            *(
                (column if column.null_count else column.to_numpy()).tolist()
                for column in batch.columns
            )
        )


def _to_batches(
    rows: Iterable[tuple], column_names: tuple[str, ...]
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, ROWS_PER_BATCH):
        yield pa.record_batch(
            [pa.array(column, pa.int64()) for column in zip(*chunk)], names=column_names
        )
