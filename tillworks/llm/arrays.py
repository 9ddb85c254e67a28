"""NumPy and Arrow helpers for the work inside tasks.

Ragged data is held as one flat array and its ``bounds``: item ``i`` is ``flat[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """The item to which each flat position belongs."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal values."""
    edges = np.ones(len(values) + 1, bool)
    edges[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(edges)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of many ranges, end to end."""
    bounds = lengths_to_offsets(lengths)
    positions = np.repeat(starts - bounds[:-1], lengths)
    positions += np.arange(bounds[-1])
    return positions


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each item, which is 0 for an empty one."""
    totals = np.zeros(len(bounds) - 1, np.result_type(values, np.int64))
    filled = bounds[1:] > bounds[:-1]
    totals[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=totals.dtype)
    return totals


def blocks(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices, each of which weighs under ``limit`` without its last item."""
    return starmap(
        slice, pairwise(run_offsets(lengths_to_offsets(weights)[:-1] // limit).tolist())
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that working memory follows ``limit`` or the longest ``text``."""
    for batch in batches:
        for rows in blocks(pc.binary_length(batch["text"]).to_numpy(), limit):
            yield batch[rows]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries without nulls, and their bounds."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The raw bytes of each item, without a copy."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * flat.itemsize),
        pa.py_buffer(flat),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def make_byte_class(members: Iterable[int]) -> bytes:
    """A table for `in_class`."""
    chosen = set(members)
    return bytes(byte in chosen for byte in range(256))


def in_byte_class(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), bool)


class Fragments(NamedTuple):
    """Texts cut into short strings, so that work on a string is done once however often it occurs."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Given a value for each distinct fragment, the sum over each text."""
        return segment_sums(values.take(self.codes), self.bounds)


def split_texts(
    texts: pa.Array, cuts_before: Callable[[np.ndarray], np.ndarray]
) -> Fragments:
    """Cut texts before the UTF-8 bytes that ``cuts_before`` marks. No byte is dropped."""
    data, bounds = flatten_bytes(texts)
    marks = np.append(cuts_before(data), True)
    marks[bounds] = True
    cuts = np.flatnonzero(marks)
    encoded = to_binary_array(data, cuts).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    return Fragments(
        encoded.dictionary.cast(pa.large_string()), codes, np.searchsorted(cuts, bounds)
    )
