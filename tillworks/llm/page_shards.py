"""Store parsed pages in compressed, size-bounded shards, so that HTML is read once and never shuffled."""

import pickle
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from math import ceil
from typing import Any

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.html_blocks import Block, Element, parse_blocks
from tillworks.llm.rows import chunk_by_weight, map_rows
from tillworks.llm.windows import (
    SHARD_COUNTS_SCHEMA,
    PageTextBatch,
    aggregate_shard_counts,
    count_pages,
    encode_shard_counts,
    build_token_stream,
    build_page_text_batch,
)
from tillworks.scratch import materialize_and_clean_up

SHARD_SCHEMA = (
    "tokens bigint, names binary, wording binary, markup binary, counts binary"
)
# Window hashes take over three times the space of the shards, so they are aggregated in multiple passes.
SHUFFLE_PASSES = 4
# Approximate maximum number of windows per hash range.
RANGE_WINDOWS = 2_000_000
COMPRESSION_LEVEL = 5


def build_shards(pages: DataFrame, min_tokens: int, shard_bytes: int) -> DataFrame:
    """Parse the pages within each partition into `SHARD_SCHEMA` rows, each with a ``shard`` id.

    Materialize the result before reading it more than once.
    """

    def shard_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for shard in chunk_by_weight(
            rows, lambda row: len(row["html"]) + 64, shard_bytes
        ):
            parsed = [parse_blocks(row["html"]) for row in shard]
            text_batch = build_page_text_batch(parsed, [row["host"] for row in shard])
            stream = build_token_stream(text_batch, min_tokens)
            page_keys = [(row["page_id"], row["url"]) for row in shard]
            fields = (
                page_keys,
                tuple(text_batch),
                list(map(_flatten_page, parsed)),
                count_pages(stream, min_tokens),
            )
            yield len(stream.tokens), *map(_serialize, fields)

    shards = map_rows(pages.sortWithinPartitions("host"), shard_partition, SHARD_SCHEMA)
    return shards.withColumn("shard", F.monotonically_increasing_id())


def aggregate_host_counts(shards: DataFrame, min_tokens: int) -> DataFrame:
    """Aggregate the materialized shards' ``counts`` by host, cleaning up shuffle data between passes."""
    spark = shards.sparkSession
    total_tokens = shards.agg(F.sum("tokens")).first()[0] or 0
    ranges_per_pass = max(
        spark.sparkContext.defaultParallelism,
        ceil(total_tokens / SHUFFLE_PASSES / RANGE_WINDOWS),
    )

    def emit_shard_counts(
        batches: Iterable[pa.RecordBatch], hash_ranges: range
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_id, serialized_text, serialized_counts in zip(*batch.columns):
                stream = build_token_stream(
                    PageTextBatch(*deserialize(serialized_text.as_py())), min_tokens
                )
                local_counts = deserialize(serialized_counts.as_py())
                yield encode_shard_counts(
                    shard_id.as_py(),
                    stream,
                    min_tokens,
                    local_counts,
                    hash_ranges,
                    SHUFFLE_PASSES * ranges_per_pass,
                )

    def aggregate_pass(first_range: int) -> DataFrame:
        map_fn = partial(
            emit_shard_counts,
            hash_ranges=range(first_range, first_range + ranges_per_pass),
        )
        shard_counts = shards.select("shard", "wording", "counts").mapInArrow(
            map_fn, SHARD_COUNTS_SCHEMA
        )
        return aggregate_shard_counts(
            shard_counts.repartitionById(ranges_per_pass, "hash_range")
        )

    pass_results = (
        materialize_and_clean_up(
            spark, partial(aggregate_pass, pass_index * ranges_per_pass)
        )
        for pass_index in range(SHUFFLE_PASSES)
    )
    return reduce(DataFrame.union, pass_results)


def deserialize_shard(shard: dict) -> tuple[PageTextBatch, list[list[Block]]]:
    """Deserialize a shard into its text batch and the blocks of each page."""
    text_batch = PageTextBatch(*deserialize(shard["wording"]))
    lines = zip(text_batch.text.decode().split("\n"), text_batch.words.tolist())
    pages = []
    for nodes, block_refs in deserialize(shard["markup"]):
        elements = [None]
        for (
            tag,
            parent_id,
            path_hash,
            is_boilerplate,
            container_id,
            article_id,
        ) in nodes:
            elements.append(
                element := Element(tag, elements[parent_id], path_hash, is_boilerplate)
            )
            element.box, element.article = elements[container_id], elements[article_id]
        pages.append(
            [
                Block(*next(lines), link_density, elements[element_id])
                for link_density, element_id in block_refs
            ]
        )
    return text_batch, pages


def deserialize(data: bytes) -> Any:
    return pickle.loads(zstandard.decompress(data))


def _serialize(value: Any) -> bytes:
    return zstandard.compress(pickle.dumps(value), COMPRESSION_LEVEL)


def _flatten_page(page: list[Block]) -> tuple[list[tuple], list[tuple]]:
    """Flatten a page into its blocks' enclosing elements, parents first, and each block's link density and element id."""
    element_ids, nodes = {None: 0}, []
    for block in page:
        path, element = [], block.element
        while element not in element_ids:
            path.append(element)
            element = element.parent
        for node in reversed(path):
            element_ids[node] = len(element_ids)
            parent_id = element_ids[node.parent]
            container_id = element_ids[node.box]
            article_id = element_ids[node.article]
            nodes.append(
                (
                    node.tag,
                    parent_id,
                    node.slot,
                    node.furniture,
                    container_id,
                    article_id,
                )
            )
    return nodes, [(block.linked, element_ids[block.element]) for block in page]
