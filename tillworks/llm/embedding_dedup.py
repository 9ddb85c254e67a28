"""Near-duplicate vector detection with p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, SoCG 2004).

For unit vectors, cosine similarity ``c`` corresponds to distance ``sqrt(2 - 2c)``. Each hash table buckets
vectors by several quantised Gaussian projections, and exact similarity is computed only within a bucket.

Exact duplicates are merged first. Large buckets are split into slices, and each pair of slices forms a
tile of bounded size. Tiles emit node degrees and a spanning forest instead of the full edge list.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import blocks
from tillworks.llm.links import compute_spanning_forest, with_connected_components
from tillworks.operators.skew import lookup
from tillworks.scratch import materialize, materialize_with_metric

MIN_COSINE = 0.98
RECALL = 0.999
SLICE_SIZE = 1024
# Quantisation width, as a multiple of the maximum distance between near-duplicates.
BUCKET_WIDTH = 6


class HashFamily(NamedTuple):
    width: float
    projections: int
    tables: int
    seed: int

    @classmethod
    def tuned(
        cls, num_vectors: int, min_cosine: float, recall: float, seed: int
    ) -> "HashFamily":
        """Choose enough projections that a bucket holds about one unrelated vector out of ``num_vectors``,
        and enough tables that a pair at exactly ``min_cosine`` collides with probability ``recall``.
        """
        max_distance = max(math.sqrt(2 - 2 * min_cosine), 1e-3)
        width = BUCKET_WIDTH * max_distance
        projections = math.ceil(
            math.log(max(num_vectors, 2))
            / -math.log(collision_probability(math.sqrt(2), width))
        )
        miss_probability = 1 - collision_probability(max_distance, width) ** projections
        return cls(
            width,
            projections,
            math.ceil(math.log(1 - recall) / math.log(miss_probability)),
            seed,
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each unit vector in each hash table."""
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        directions = rng.standard_normal(
            (unit_vectors.shape[1], self.tables * self.projections)
        )
        shifts = rng.uniform(0, self.width, self.tables * self.projections)
        bins = np.floor((unit_vectors @ directions + shifts) / self.width).astype(
            np.int64
        )
        hash_coefficients = rng.integers(-(2**63), 2**63, self.projections)
        return bins.reshape(-1, self.tables, self.projections) @ hash_coefficients


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that two points ``distance`` apart collide under one quantised projection."""
    ratio = width / distance
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (
        1 - math.exp(-(ratio**2) / 2)
    )


def find_near_duplicate_vectors(
    vectors_df: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    slice_size: int = SLICE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and a ``kept`` flag for each ``(vec_id, embedding, label)`` row.

    Two vectors are linked if they share a label and dimension and their double-precision cosine similarity is at
    least ``min_cosine``. ``component_id`` is the smallest id in the connected component, and that vector is kept.

    Rows with a null label, or a vector that is null, empty, all zeros or has a null or non-finite element,
    are never linked. Every input row is returned, and duplicate rows link to each other. A null id is used
    as ``component_id`` only if the component has no other id. Other columns are ignored.
    """
    is_valid = (
        "label IS NOT NULL AND exists(embedding, x -> x != 0) "
        "AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    # Identify exact duplicates by a 128-bit content hash.
    content_hash = "struct(xxhash64(1, label, embedding) AS high, xxhash64(2, label, embedding) AS low)"
    keyed_df = vectors_df.selectExpr(
        "vec_id",
        "label",
        "embedding",
        f"IF({is_valid}, {content_hash}, NULL) AS content",
    )
    distinct_df, num_distinct = materialize_with_metric(
        keyed_df.filter("content IS NOT NULL")
        .groupBy("content", "label")
        .agg(
            F.first("embedding").alias("vector"),
            F.min("vec_id").alias("first"),
            F.count("*").alias("copies"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    family = HashFamily.tuned(num_distinct, min_cosine, recall, seed)
    matches_df = materialize(
        _build_tiles(distinct_df, family, slice_size).mapInArrow(
            partial(_compare_tiles, min_cosine=min_cosine),
            "node bigint, links bigint, other bigint",
        )
    )
    degrees_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
    nodes_df = distinct_df.join(degrees_df, "node", "left").selectExpr(
        "content", "node", "first", "copies - 1 + coalesce(links, 0) AS n_links"
    )
    components_df = with_connected_components(
        nodes_df,
        matches_df.filter("other IS NOT NULL").selectExpr("node AS one", "other"),
    )
    return lookup(
        keyed_df.select("vec_id", "content"), components_df, "content", "vec_id", "left"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(leader, vec_id) AS component_id",
        "vec_id <=> coalesce(leader, vec_id) AS kept",
    )


def _build_tiles(
    distinct_df: DataFrame, family: HashFamily, slice_size: int
) -> DataFrame:
    """Return one row per pair of slices for every bucket with more than one vector."""

    @F.arrow_udf("array<bigint>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        keys = np.empty((len(vectors), family.tables), np.int64)
        for length in np.unique(lengths):
            indices = np.flatnonzero(lengths == length)
            for chunk in np.array_split(indices, math.ceil(len(indices) / 2048)):
                keys[chunk] = family.buckets(_normalize_vectors(vectors.take(chunk)))
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * family.tables, keys.ravel()
        )

    hashed_df = materialize(
        distinct_df.select(
            "node", "label", "copies", "vector", hash_vectors("vector").alias("keys")
        )
    )
    postings_df = hashed_df.selectExpr(
        "node", "label", "size(vector) AS length", "posexplode(keys) AS (table, key)"
    )
    postings_df = postings_df.selectExpr(
        "node", "struct(label, length, table, key) AS bucket"
    )
    candidate_buckets_df = materialize(
        postings_df.groupBy("bucket").count().filter("count > 1")
    )
    tile_members_df = (
        lookup(postings_df, candidate_buckets_df, "bucket", "node")
        .join(hashed_df.drop("label"), "node")
        .selectExpr("*", f"ceil(count / {slice_size}) AS slices")
        .selectExpr(
            "*",
            "pmod(xxhash64(node), slices) AS own",
            "explode(sequence(0, slices - 1)) AS facing",
        )
    )
    return (
        tile_members_df.groupBy(
            "bucket",
            F.least("own", "facing").alias("low"),
            F.greatest("own", "facing").alias("high"),
        )
        .agg(
            F.collect_list(F.struct("node", "own", "copies", "vector", "keys")).alias(
                "members"
            )
        )
        .select("bucket.table", "low", "high", "members")
    )


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Scale vectors of equal dimension to unit L2 norm, avoiding overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compare_tiles(
    batches: Iterable[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Yield batches of partial node degrees (``links``) and spanning forest edges (``node``, ``other``)."""
    for batch in batches:
        for chunk in blocks(
            batch["members"].value_lengths().to_numpy().astype(np.int64) ** 2, 1 << 21
        ):
            tiles = zip(
                *(batch[name][chunk].to_pylist() for name in ("table", "low", "high")),
                batch["members"][chunk],
            )
            src, dst, src_copies, dst_copies = np.hstack(
                [_find_new_edges(*tile, min_cosine) for tile in tiles]
            )
            nodes, node_indices = np.unique(
                np.concatenate([src, dst]), return_inverse=True
            )
            degrees = np.bincount(
                node_indices, np.concatenate([dst_copies, src_copies])
            ).astype(np.int64)
            yield pa.record_batch(
                {
                    "node": nodes,
                    "links": degrees,
                    "other": pa.nulls(len(nodes), pa.int64()),
                }
            )
            nodes, roots = compute_spanning_forest(src, dst)
            yield pa.record_batch(
                {"node": nodes, "links": np.zeros_like(nodes), "other": roots}
            )


def _find_new_edges(
    table_index: int,
    low_slice: int,
    high_slice: int,
    members: pa.ListScalar,
    min_cosine: float,
) -> np.ndarray:
    """Return both endpoints and their duplicate counts for each edge not found by an earlier hash table."""
    nodes, slice_ids, copies, vectors, keys = members.values.flatten()
    nodes = nodes.to_numpy()
    slice_ids = slice_ids.to_numpy()
    copies = copies.to_numpy()
    unit_vectors = _normalize_vectors(vectors)
    earlier_keys = keys.flatten().to_numpy().reshape(len(nodes), -1)[:, :table_index]
    left = np.flatnonzero(slice_ids == low_slice)
    right = np.flatnonzero(slice_ids == high_slice)
    adjacency = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
    for key_chunk in np.array_split(
        earlier_keys, 1 + adjacency.size * table_index // 2**22, axis=1
    ):
        adjacency &= (key_chunk[left, None] != key_chunk[right]).all(axis=2)
    rows, columns = np.nonzero(
        np.triu(adjacency, 1) if low_slice == high_slice else adjacency
    )
    src, dst = left[rows], right[columns]
    return np.stack([nodes[src], nodes[dst], copies[src], copies[dst]])
