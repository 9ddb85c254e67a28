"""Row-wise partition processing for formats that are parsed or written one record at a time."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.llm.arrays import SLICE_BYTES

ROWS_PER_BATCH = 64


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to the rows of each partition, using Arrow batches of bounded size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for start in range(0, len(batch), ROWS_PER_BATCH)
            for row in batch.slice(start, ROWS_PER_BATCH).to_pylist()
        )
        for chunk in chunk_by_weight(
            func(input_rows), _estimate_row_bytes, SLICE_BYTES
        ):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def make_table_builder(schema: str) -> Callable[[Iterable[tuple]], pa.Table]:
    """Return a function that converts rows to an Arrow table and is safe to call on executors."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda rows: pa.table(
        list(zip(*rows)) or [[]] * len(arrow_schema), schema=arrow_schema
    )


def chunk_by_weight(
    items: Iterable, weight_fn: Callable[..., int], limit: int
) -> Iterator[list]:
    """Yield consecutive chunks, ending each with the item that brings its weight to ``limit`` or above."""
    chunk, weight = [], 0
    for item in items:
        chunk.append(item)
        if (weight := weight + weight_fn(item)) >= limit:
            yield chunk
            chunk, weight = [], 0
    if chunk:
        yield chunk


def _estimate_row_bytes(row: tuple) -> int:
    return sum(
        64 + len(value) if isinstance(value, str | bytes) else 32 for value in row
    )
