"""Near-duplicate detection using SimHash (Charikar, STOC 2002) and an inverted index of fingerprint bytes.

Fingerprints within Hamming distance ``d`` share at least ``8 - d`` of their 8 bytes. Each fingerprint
is indexed by its (position, byte) terms, and the exact distance is computed only for candidate pairs
that share at least that many terms.

A single global index would have only 2,048 posting lists and visit one in 32 pairs. It is therefore
sharded by *anchors*: combinations of ``4 - d`` two-byte blocks, at least one of which must match for
any near-duplicate pair. Oversized shards are split on all combinations of additional bytes, up to the
``8 - d`` that must match. No such pair is missed, and no shard exceeds ``max(shard_size, 256 ** d)``.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import (
    blocks,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from tillworks.llm.expressions import text_or_empty, join_document_rows
from tillworks.llm.links import compute_spanning_forest, with_connected_components
from tillworks.operators.skew import lookup
from tillworks.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
SHARD_SIZE = 512
POSTINGS_PER_BLOCK = 1 << 20


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance`` (0 to 3). Null and
    blank texts get fingerprint 0 and are matched normally. Rows are deduplicated by id and text.
    ``component_id`` is null only if all ids in the component are. Full texts are hashed; other columns are ignored.
    """
    return _cluster_documents(docs, shingle_words, max_distance, shard_size).selectExpr(
        "document.doc_id", "node AS fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row per `find_near_duplicates` component: the one with the smallest id."""
    clusters_df = _cluster_documents(docs, shingle_words, max_distance, SHARD_SIZE)
    representatives_df = clusters_df.filter("document = leader").select("document")
    return join_document_rows(representatives_df, docs, _document_key()).select("row.*")


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each ``document`` with its ``fingerprint``: the bits set in over half of its shingles' XXH64 hashes.

    ASCII letters are lowercased and repeated shingles count every time. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return docs.select(
        _document_key(), simhash(text_or_empty().cast("binary")).alias("fingerprint")
    ).distinct()


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return ``fingerprint`` edges ``(one, other)`` that yield the same components as all near-duplicate pairs."""
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be 0 to 3")
    anchors = [
        [2 * block + offset for block in anchor_blocks for offset in (0, 1)]
        for anchor_blocks in combinations(range(4), 4 - max_distance)
    ]
    indexed = [
        [position for position in range(8) if position not in anchor]
        for anchor in anchors
    ]
    layouts = [
        F.struct(
            _bit_mask(anchor).alias("mask"),
            F.array(
                *(
                    _bit_mask([*anchor, *extra])
                    for extra in combinations(remaining, max_distance)
                )
            ).alias("finer"),
        )
        for anchor, remaining in zip(anchors, indexed)
    ]
    entries_df = (
        fingerprints.select("fingerprint")
        .distinct()
        .select(
            "fingerprint", F.explode(F.lit(list(range(len(anchors))))).alias("anchor")
        )
    )
    layout = F.array(*layouts)[F.col("anchor")]
    entries_df = entries_df.withColumn(
        "shard", F.xxhash64("anchor", layout.mask.bitwiseAND(F.col("fingerprint")))
    )
    oversized_shards_df = materialize(
        entries_df.groupBy("shard").count().filter(F.col("count") > shard_size)
    )
    masks = F.when(F.col("count").isNull(), F.array(layout.mask)).otherwise(
        layout.finer
    )
    shards_df = (
        lookup(entries_df, oversized_shards_df, "shard", "fingerprint", "left")
        .select("fingerprint", "anchor", F.explode(masks).alias("mask"))
        .groupBy("anchor", "mask", F.expr("fingerprint & mask"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter("size(members) > 1")
    )
    search = partial(
        _search_shards, indexed=np.array(indexed, np.int64), max_distance=max_distance
    )
    return shards_df.select("anchor", "members").mapInArrow(
        search, "one bigint, other bigint"
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    fingerprints_df = materialize(compute_fingerprints(docs, shingle_words))
    members_df = fingerprints_df.withColumnRenamed("fingerprint", "node")
    nodes_df = members_df.groupBy("node").agg(F.min("document").alias("first"))
    components_df = with_connected_components(
        nodes_df, find_near_duplicate_edges(fingerprints_df, max_distance, shard_size)
    )
    return lookup(members_df, components_df, "node", "document")


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def _document_key() -> Column:
    """Build a key that distinguishes documents with duplicate or null ids and sorts by id, nulls last."""
    return F.expr(
        "struct(isnull(doc_id) AS unnamed, doc_id, xxhash64(text) AS text_hash) AS document"
    )


def _bit_mask(positions: Iterable[int]) -> Column:
    selected = set(positions)
    mask_bytes = bytes(0xFF * (position in selected) for position in range(8))
    return F.lit(int.from_bytes(mask_bytes, "little", signed=True)).cast("long")


def _search_shards(
    batches: Iterable[pa.RecordBatch], indexed: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        for rows in blocks(sizes, POSTINGS_PER_BLOCK // 8):
            fingerprints = batch["members"][rows].flatten().to_numpy()
            shard_ids = parent_indices(lengths_to_offsets(sizes[rows]))
            positions = indexed[batch["anchor"][rows].to_numpy()[shard_ids]]
            terms = (
                shard_ids[:, None] << 11
                | positions << 8
                | fingerprints[:, None] >> 8 * positions & 0xFF
            )
            # The anchor bytes already match; at most `max_distance` of the remaining bytes may differ.
            for left, right in _find_overlapping_pairs(
                terms, terms.shape[1] - max_distance
            ):
                is_match = (
                    np.bitwise_count(
                        (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                    )
                    <= max_distance
                )
                edges = compute_spanning_forest(
                    fingerprints[left[is_match]], fingerprints[right[is_match]]
                )
                yield pa.record_batch(list(edges), names=["one", "other"])


def _find_overlapping_pairs(
    terms: np.ndarray, min_overlap: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded blocks of row pairs that share at least ``min_overlap`` terms, using an inverted index."""
    n_rows, terms_per_row = terms.shape
    postings = np.argsort(terms, axis=None, kind="stable")
    list_offsets = run_offsets(terms.ravel()[postings])
    # For each term of a row, find the start and length of the rest of its posting list.
    tail_starts = np.argsort(postings).reshape(terms.shape) + 1
    tail_lengths = (
        list_offsets[parent_indices(list_offsets) + 1][tail_starts - 1] - tail_starts
    )
    candidate_counts = tail_lengths.sum(axis=1)
    for rows in blocks(candidate_counts, POSTINGS_PER_BLOCK):
        left = np.repeat(np.arange(rows.start, rows.stop), candidate_counts[rows])
        right = (
            postings[
                concat_ranges(tail_starts[rows].ravel(), tail_lengths[rows].ravel())
            ]
            // terms_per_row
        )
        pairs, overlaps = np.unique(left * n_rows + right, return_counts=True)
        yield np.divmod(pairs[overlaps >= min_overlap], n_rows)
