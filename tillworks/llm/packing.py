"""Pack documents into training sequences so that similar documents share a context window.

A random projection maps each document's bag of tokens to a low-dimensional point. Documents are
range-sorted by that point's Hilbert curve index, concatenated, and split every ``sequence_tokens``
tokens. Only the final sequence needs padding.

Texts are tokenized once. The sort and its running total operate on narrow rows, and equal keys are
distributed by id, so a large group of duplicates does not cause partition skew.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillworks.llm.arrays import (
    SLICE_BYTES,
    to_binary_array,
    blocks,
    lengths_to_offsets,
    flatten_bytes,
    parent_indices,
    concat_ranges,
    segment_sums,
    slice_text_batches,
)
from tillworks.llm.encoding import get_encoder
from tillworks.llm.hilbert import hilbert_keys
from tillworks.llm.tables import select_id_and_text
from tillworks.operators.running import with_preceding_aggregates
from tillworks.scratch import materialize

SEQUENCE_TOKENS = 1024
SEPARATOR_ID = 0
DIMENSIONS = 6
HILBERT_BITS = 10
PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, lap bigint, curve_key bigint"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    sequence_tokens: int = SEQUENCE_TOKENS,
    separator_id: int = SEPARATOR_ID,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document segment: ``length`` tokens from ``start``, at ``offset`` in ``sequence_id``.

    Each document is encoded as its token ids plus a separator, ``doc_tokens`` in total. ``ids`` holds a
    segment's token ids as little-endian uint32. Null or empty text yields only the separator, and long
    text spans multiple sequences. Every input row is packed, even if its id is null. Duplicate rows are
    deferred to the next pass over the curve (``lap``) to keep copies apart. Ties on the curve are broken
    by id and then content hash, so the output is deterministic. Other columns are ignored.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    vocab_size = (
        max(separator_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    )
    id_type = np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")
    directions = np.random.default_rng(seed).integers(
        -127, 128, (DIMENSIONS, vocab_size), np.int8
    )
    tokenize = partial(
        _tokenize,
        definition=definition,
        directions=directions,
        separator=id_type.type(separator_id),
    )
    tokenized = materialize(
        select_id_and_text(docs)
        .mapInArrow(
            tokenize, "doc_id bigint, doc_tokens bigint, curve_key bigint, ids binary"
        )
        .selectExpr(
            "*", "xxhash64(ids) AS content", "monotonically_increasing_id() AS row"
        )
    )
    duplicate_ranks = with_preceding_aggregates(
        tokenized.drop("ids"), ["doc_id", "content"], ["row"], lap=(F.sum, "1L")
    )
    sort_keys = ["lap", "curve_key", "doc_id", "content"]
    offsets = with_preceding_aggregates(
        duplicate_ranks.fillna(0, ["lap"]), [], sort_keys, place=(F.sum, "doc_tokens")
    )
    docs_with_offsets = tokenized.join(
        offsets.selectExpr("row", "lap", "coalesce(place, 0) AS place"), "row"
    )
    return docs_with_offsets.mapInArrow(
        partial(
            _split_at_sequence_boundaries,
            id_type=id_type,
            sequence_tokens=sequence_tokens,
        ),
        PIECE_SCHEMA,
    )


def assemble_sequences(
    segments: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return each ``sequence_id`` with its ``ids``, and the ``doc_ids`` and ``lengths`` of its segments in order.

    A short sequence is padded to ``sequence_tokens``, unless its length is a power of two.
    """
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = segments.groupBy("sequence_id").agg(
        sorted_segments.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    padded_length = F.expr(
        f"int(IF(bit_count(n_tokens) = 1, n_tokens, {sequence_tokens}))"
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(
            concatenated_ids, 4 * padded_length, F.lit(pad_id.to_bytes(4, "little"))
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _tokenize(
    batches: Iterable[pa.RecordBatch],
    definition: str,
    directions: np.ndarray,
    separator: np.unsignedinteger,
) -> Iterator[pa.RecordBatch]:
    encoder = get_encoder(definition)
    for batch in slice_text_batches(batches):
        fragments, encodings = encoder.encode(batch["text"])
        lengths = encodings.value_lengths().to_numpy()
        flat_ids, encoding_offsets = encodings.flatten().to_numpy(), lengths_to_offsets(
            lengths
        )
        points = np.column_stack(
            [
                fragments.totals(segment_sums(axis[flat_ids], encoding_offsets))
                for axis in directions
            ]
        )
        encoded_fragments = to_binary_array(
            flat_ids.astype(separator.dtype), encoding_offsets
        ).take(fragments.codes)
        token_counts = fragments.totals(lengths)
        ids = np.insert(
            flatten_bytes(encoded_fragments)[0].view(separator.dtype),
            np.cumsum(token_counts),
            separator,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "doc_tokens": token_counts + 1,
                "curve_key": _compute_hilbert_keys(points),
                "ids": to_binary_array(ids, lengths_to_offsets(token_counts + 1)).cast(
                    pa.binary()
                ),
            }
        )


def _compute_hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Compute Hilbert keys from L2-normalized points, so similar documents sort together regardless of length."""
    unit_vectors = points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)
    return hilbert_keys(
        np.minimum(
            (unit_vectors + 1) * 2 ** (HILBERT_BITS - 1), 2**HILBERT_BITS - 1
        ).astype(np.int64),
        HILBERT_BITS,
    )


def _split_at_sequence_boundaries(
    batches: Iterable[pa.RecordBatch], id_type: np.dtype, sequence_tokens: int
) -> Iterator[pa.RecordBatch]:
    for input_batch in batches:
        for row_slice in blocks(input_batch["doc_tokens"].to_numpy(), SLICE_BYTES // 4):
            batch = input_batch[row_slice]
            doc_starts = batch["place"].to_numpy()
            doc_ends = doc_starts + batch["doc_tokens"].to_numpy()
            segment_counts = (
                (doc_ends - 1) // sequence_tokens - doc_starts // sequence_tokens + 1
            )
            doc_indices = parent_indices(lengths_to_offsets(segment_counts))
            sequence_ids = concat_ranges(doc_starts // sequence_tokens, segment_counts)
            segment_starts = np.maximum(
                doc_starts[doc_indices], sequence_ids * sequence_tokens
            )
            lengths = (
                np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * sequence_tokens)
                - segment_starts
            )
            ids = flatten_bytes(batch["ids"])[0].view(id_type).astype("<u4")
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": segment_starts - doc_starts[doc_indices],
                    "length": lengths,
                    "ids": to_binary_array(ids, lengths_to_offsets(lengths)).cast(
                        pa.binary()
                    ),
                    "doc_tokens": batch["doc_tokens"].take(doc_indices),
                    "sequence_id": sequence_ids,
                    "offset": segment_starts % sequence_tokens,
                    "lap": batch["lap"].take(doc_indices),
                    "curve_key": batch["curve_key"].take(doc_indices),
                }
            )
