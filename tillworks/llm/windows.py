"""Count, across shards, how many pages of a host contain each token window (n-gram).

Each shard counts its own pages with a suffix array and emits one count per distinct window, keyed by a
64-bit hash. The counts are grouped by hash range and summed, and each shard gets the totals back in its
original window order. No sampling is used, and repeated text such as a footer costs one entry per window
per shard, regardless of how many pages contain it.
"""

from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tillworks.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
    run_offsets,
)
from tillworks.llm.html_blocks import Block
from tillworks.llm.suffix_array import count_pages_per_ngram

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Words of up to this many bytes use vectorized hashing, eight bytes at a time.
SHORT_WORD_BYTES = 32
SHARD_COUNTS_SCHEMA = "shard bigint, hash_range int, hashes binary, counts binary"


class PageTextBatch(NamedTuple):
    """A batch of pages concatenated into ``text``, with one line per block.

    ``slots`` and ``words`` hold each block's slot and word count. ``blocks`` and ``hosts`` hold each
    page's block count and host hash.
    """

    text: bytes
    slots: np.ndarray
    words: np.ndarray
    blocks: np.ndarray
    hosts: np.ndarray


class TokenStream(NamedTuple):
    """Concatenated ``tokens``, each token's ``page`` index, and the ``lengths`` of all blocks and page sentinels."""

    tokens: np.ndarray
    page: np.ndarray
    lengths: np.ndarray
    hosts: np.ndarray


def build_page_text_batch(
    pages: Sequence[list[Block]], hosts: Sequence[str]
) -> PageTextBatch:
    blocks = list(chain.from_iterable(pages))
    return PageTextBatch(
        "\n".join(block.text for block in blocks).encode(),
        np.array([block.element.slot for block in blocks], np.uint64),
        np.array([block.words for block in blocks], np.int32),
        np.array([len(page) for page in pages], np.int32),
        np.array([xxhash.xxh64_intdigest(host.encode()) for host in hosts], np.uint64),
    )


def build_token_stream(batch: PageTextBatch, window_size: int) -> TokenStream:
    """Tokenize each block as its slot followed by its word hashes.

    Blocks shorter than a window are repeated to fill one, so exact duplicates of them still match.
    """
    text, slots, word_counts, block_counts, hosts = batch
    block_tokens = np.insert(
        _hash_words(text), lengths_to_offsets(word_counts)[:-1], slots
    )
    sizes = word_counts + 1
    repeats = -(-window_size // sizes)
    page_ends = lengths_to_offsets(block_counts)[1:]
    page_ids = np.arange(len(block_counts))
    tokens = block_tokens[
        concat_ranges(
            np.repeat(lengths_to_offsets(sizes)[:-1], repeats),
            np.repeat(sizes, repeats),
        )
    ]
    sentinel_offsets = lengths_to_offsets(repeats * sizes)[page_ends]
    token_page_ids = np.repeat(page_ids, np.diff(sentinel_offsets, prepend=0) + 1)
    # A unique sentinel per page stops matches from crossing pages. XOR with the host hash scopes tokens to a host.
    tokens = np.insert(tokens, sentinel_offsets, page_ids + 1) ^ hosts[token_page_ids]
    return TokenStream(
        tokens, token_page_ids, np.insert(repeats * sizes, page_ends, 1), hosts
    )


def count_pages(stream: TokenStream, window_size: int) -> np.ndarray:
    """Return the stream's page count for each window, followed by the page count for each page's host."""
    window_counts = count_pages_per_ngram(stream.tokens, stream.page, window_size)[
        _window_starts(stream, window_size)
    ]
    _, host_indices, host_counts = np.unique(
        stream.hosts, return_inverse=True, return_counts=True
    )
    return np.concatenate([window_counts, host_counts[host_indices]]).astype(np.uint32)


def encode_shard_counts(
    shard: int,
    stream: TokenStream,
    window_size: int,
    counts: np.ndarray,
    wanted: range,
    num_ranges: int,
) -> pa.RecordBatch:
    """Encode a shard's `count_pages` output as `SHARD_COUNTS_SCHEMA` rows.

    The hash space is split into ``num_ranges`` ranges, and only those in ``wanted`` are emitted.
    """
    hashes = _hash_windows_and_hosts(stream, window_size)
    hash_range = ((hashes >> 32) * num_ranges >> 32).astype(np.int32)
    indices = np.flatnonzero((hash_range >= wanted.start) & (hash_range < wanted.stop))
    indices = indices[np.argsort(hashes[indices])]
    indices = indices[run_offsets(hashes[indices])[:-1]]
    offsets = run_offsets(hash_range[indices])
    binary_columns = (
        to_binary_array(values[indices], offsets).cast(pa.binary())
        for values in (hashes, counts)
    )
    columns = [
        np.full(len(offsets) - 1, shard),
        hash_range[indices[offsets[:-1]]],
        *binary_columns,
    ]
    return pa.record_batch(columns, names=["shard", "hash_range", "hashes", "counts"])


def aggregate_shard_counts(shard_counts: DataFrame) -> DataFrame:
    """For each `SHARD_COUNTS_SCHEMA` row, return the ``counts`` of its hashes summed across all shards."""

    def sum_counts_by_hash(group: pa.Table) -> pa.Table:
        hashes, offsets = flatten_bytes(group["hashes"].combine_chunks())
        counts, _ = flatten_bytes(group["counts"].combine_chunks())
        _, hash_indices = np.unique(hashes.view(np.uint64), return_inverse=True)
        totals = np.bincount(hash_indices, counts.view(np.uint32)).astype(np.uint32)
        global_counts = to_binary_array(totals[hash_indices], offsets // 8).cast(
            pa.binary()
        )
        return group.select(["shard", "hash_range"]).append_column(
            "counts", global_counts
        )

    return shard_counts.groupBy("hash_range").applyInArrow(
        sum_counts_by_hash, "shard bigint, hash_range int, counts binary"
    )


def decode_global_counts(
    stream: TokenStream, window_size: int, global_counts: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the global page counts for the window at each token position and for each page's host.

    ``global_counts`` must contain the aggregated rows for all of the shard's hash ranges.
    """
    counts_by_hash = np.frombuffer(
        b"".join(global_counts.sort_by("hash_range")["counts"].to_pylist()), np.uint32
    )
    totals = counts_by_hash[
        np.unique(_hash_windows_and_hosts(stream, window_size), return_inverse=True)[1]
    ]
    starts = _window_starts(stream, window_size)
    window_counts = np.ones(len(stream.page), np.uint32)
    window_counts[starts] = totals[: len(starts)]
    return window_counts, totals[len(starts) :]


def _hash_words(text: bytes) -> np.ndarray:
    """Hash each word in ``text``. Words must be delimited by a single space or newline."""
    data = np.frombuffer(text + b" " if text else b"", np.uint8)
    ends = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    sizes = np.diff(ends, prepend=-1) - 1
    uint64_at_offset = np.ndarray(len(text), "<u8", text + bytes(8), strides=(1,))

    def mix_chunk(
        state: np.ndarray, ends: np.ndarray, remaining: np.ndarray
    ) -> np.ndarray:
        state ^= uint64_at_offset[ends - remaining] << (
            8 * np.maximum(8 - remaining, 0)
        ).view(np.uint64)
        for shift in (32, 29):
            state ^= state >> shift
            state *= HASH_MULTIPLIER
        return state ^ state >> 32

    hashes = mix_chunk(sizes.view(np.uint64) * HASH_MULTIPLIER, ends, sizes)
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, SHORT_WORD_BYTES, 8):
        remaining = sizes[pending] - offset
        hashes[pending] = mix_chunk(hashes[pending], ends[pending], remaining)
        pending = pending[remaining > 8]
    for word_index, end, size in zip(
        pending.tolist(), ends[pending].tolist(), sizes[pending].tolist()
    ):
        hashes[word_index] = xxhash.xxh3_64_intdigest(text[end - size : end])
    return hashes


def _window_starts(stream: TokenStream, window_size: int) -> np.ndarray:
    """Return the start offset of each window that ends before its page's sentinel token."""
    return np.flatnonzero(stream.page[:-window_size] == stream.page[window_size:])


def _hash_windows_and_hosts(stream: TokenStream, window_size: int) -> np.ndarray:
    """Return the hash of each window, followed by the hash of each page's host."""
    hashes = np.zeros(max(len(stream.tokens) - window_size, 0), np.uint64)
    for offset in range(window_size):
        hashes ^= hashes >> 29
        hashes *= HASH_MULTIPLIER
        hashes += stream.tokens[offset : offset + len(hashes)]
    return np.concatenate([hashes[_window_starts(stream, window_size)], stream.hosts])
