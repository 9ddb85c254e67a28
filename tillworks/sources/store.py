"""Parquet tables with atomic multi-table commits, so a batch is either fully visible or not at all.

Each write attempt goes to new folders and then publishes a small commit file that lists the active
folders. Readers use the latest commit and never see a failed attempt. Files are never overwritten
or deleted, and a batch writes only the rows it changes.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cached_property, reduce
from itertools import pairwise
from operator import or_
from typing import Any, TypedDict

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.operators.grouping import aggregate_by
from tillworks.operators.skew import fits_broadcast
from tillworks.scratch import materialize, materialize_with_metric, new_scratch_path
from tillworks.sources.files import Folder

# Compact a table's newest parts when there are at least this many and none exceeds half their total size.
COMPACT_AFTER = 8
BROADCAST_BYTES = 4 * 2**20
# Merging this many bytes of a table costs about as much as collecting the keys of one batch row.
BYTES_PER_BATCH_ROW = 16
# Maximum number of keys pushed down to the Parquet reader, which skips files and pages without them.
PUSHED_KEYS = 1000
# The reader recurses once per key in an IN list, so keys are split into several short lists.
KEYS_PER_LIST = 100
# A key lookup reads one page per sorted part regardless of part size, so keyed tables use small pages.
PAGE_ROWS = 512
MAX_UPDATE_ATTEMPTS = 5


@dataclass(frozen=True, eq=False)
class Table:
    """Definition of a stored table. Without a ``key``, the table is append-only.

    With a ``key``, rows are upserted, unless ``merge`` specifies SQL aggregates that combine the old and
    new rows. Each write to a ``snapshot`` table replaces all earlier rows. Compaction clusters rows by
    ``order_by``, falling back to the key, so that filters on those columns skip most of the table.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    merge: Mapping[str, str] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    order_by: tuple[str, ...] = ()
    snapshot: bool = False

    @cached_property
    def row_type(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def merged(self, df: DataFrame) -> DataFrame:
        """Aggregate to one row per key using the ``merge`` expressions."""
        return aggregate_by(df, self.key, **self.merge)

    def clustered(self, df: DataFrame) -> DataFrame:
        """Range-partition and sort the rows, using a single partition if the data is known to be small."""
        sort_columns = self.order_by or self.key
        if fits_broadcast(df):
            df = df.coalesce(1)
        elif sort_columns:
            df = df.repartitionByRange(*sort_columns)
        return df.sortWithinPartitions(*sort_columns) if sort_columns else df

    def current(self, stored_df: DataFrame) -> DataFrame:
        """Merge rows from multiple commits into the table's current state."""
        columns = self.row_type.names
        if self.key:
            latest_aggs = {
                name: f"max_by({name}, _version)"
                for name in columns
                if name not in self.key
            }
            stored_df = aggregate_by(stored_df, self.key, **(self.merge or latest_aggs))
        return stored_df.selectExpr(*columns)


class TablePart(TypedDict):
    """Metadata for one folder of a table's data files."""

    folder: str
    bytes: int
    partition_by: list[str]


class Store:
    """The tables under one folder, as of the latest commit at the time the store was opened.

    A reader keeps that consistent snapshot; a writer's snapshot advances with its own commits. ``state``
    holds a few small values, such as counters, that are committed atomically with the rows.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, path or new_scratch_path(spark, "store"))
        self.version = 0
        self.refresh()

    def refresh(self) -> None:
        """Load the latest commit, including one made by another writer."""
        self.version = self._latest_version()
        commit = (
            json.loads(self.folder.read_text(_commit_path(self.version)))
            if self.version
            else {}
        )
        self.state: dict[str, Any] = commit.get("state", {})
        self._parts: dict[str, list[TablePart]] = commit.get("parts", {})

    @property
    def checkpoint(self) -> str:
        """Checkpoint location of the streaming query that writes to this store."""
        return f"{self.folder.path}/_progress"

    def read(self, table: Table) -> DataFrame:
        return self._read_parts(table, self._parts.get(table.name, []))

    def read_by(self, table: Table, column: str, bytes_per_task: int) -> DataFrame:
        """Read a keyed table, repartitioned by key ``column`` so each task merges about ``bytes_per_task`` of files."""
        parts = self._parts.get(table.name, [])
        num_tasks = max(
            self.spark.sparkContext.defaultParallelism,
            sum(p["bytes"] for p in parts) // bytes_per_task,
        )
        return table.current(self._scan(table, parts).repartition(num_tasks, column))

    def lookup(
        self, table: Table, keys_df: DataFrame, batch_row_count: int = 0
    ) -> DataFrame:
        """Return a superset of the rows matching ``keys_df``, ready to join with a batch.

        A table of at most `BROADCAST_BYTES` is broadcast in full. A larger one is filtered to the keys
        before its rows are merged, so that a small batch does not shuffle a large table. Filtering is
        skipped when ``batch_row_count`` is so high that scanning the keys costs more than merging the table.
        """
        parts = self._parts.get(table.name, [])
        table_bytes = sum(part["bytes"] for part in parts)
        if table_bytes <= BROADCAST_BYTES:
            return F.broadcast(self._read_parts(table, parts))
        if table_bytes <= BYTES_PER_BATCH_ROW * batch_row_count:
            return materialize(self._read_parts(table, parts))
        filter_column = keys_df.columns[-1]
        stats_expr = f"struct(count(1), min({filter_column}), max({filter_column}))"
        distinct_keys_df, (key_count, min_key, max_key) = materialize_with_metric(
            keys_df.distinct(), stats_expr
        )
        df = self._scan(table, parts).filter(
            F.col(filter_column).between(min_key, max_key)
        )
        if key_count <= PUSHED_KEYS:
            df = df.filter(_build_in_predicate(filter_column, distinct_keys_df))
        return materialize(
            table.current(df.join(distinct_keys_df, keys_df.columns, "left_semi"))
        )

    def commit(self, outputs: Mapping[Table, DataFrame], **state: Any) -> None:
        """Write all outputs concurrently, then publish them and the new ``state`` atomically.

        Fails with no visible changes if another writer has committed in the meantime.
        """
        in_job_group = inheritable_thread_target(self.spark)
        with ThreadPoolExecutor() as pool:
            futures = {
                table.name: pool.submit(in_job_group(self._add_part), table, df)
                for table, df in outputs.items()
            }
        parts = self._parts | {
            name: future.result() for name, future in futures.items()
        }
        state = self.state | state
        commit = json.dumps({"state": state, "parts": parts})
        self.folder.publish_text(_commit_path(self.version + 1), commit)
        self.version, self.state, self._parts = self.version + 1, state, parts

    def update(self, transaction: Callable[[], None]) -> None:
        """Run a read-and-commit transaction against the latest version, retrying on write conflicts."""
        for attempts_left in reversed(range(MAX_UPDATE_ATTEMPTS)):
            if self.folder.exists(_commit_path(self.version + 1)):
                self.refresh()
            try:
                return transaction()
            except FileExistsError:
                if not attempts_left:
                    raise

    def write_part(self, table: Table, df: DataFrame) -> TablePart:
        """Write rows to a new, uncommitted folder and return its metadata."""
        folder = f"{table.name}/{self.version + 1:08d}-{uuid.uuid4().hex[:12]}"
        output_df = df.to(table.row_type)
        if table.key and not table.merge:
            output_df = output_df.selectExpr("*", f"{self.version + 1}L AS _version")
        if table.partition_by:
            output_df = output_df.hint("rebalance", *table.partition_by)
        options = {"parquet.page.row.count.limit": PAGE_ROWS} if table.key else {}
        output_df.write.options(**options).partitionBy(*table.partition_by).parquet(
            f"{self.folder.path}/{folder}"
        )
        return {
            "folder": folder,
            "bytes": self.folder.size(folder),
            "partition_by": list(table.partition_by),
        }

    def _add_part(self, table: Table, df: DataFrame) -> list[TablePart]:
        parts = [
            *([] if table.snapshot else self._parts.get(table.name, [])),
            self.write_part(table, df),
        ]
        if count := count_parts_to_compact([part["bytes"] for part in parts]):
            compacted_df = table.clustered(self._read_parts(table, parts[-count:]))
            return [*parts[:-count], self.write_part(table, compacted_df)]
        return parts

    def _read_parts(self, table: Table, parts: list[TablePart]) -> DataFrame:
        df = self._scan(table, parts)
        return (
            table.current(df)
            if len(parts) > 1
            else df.selectExpr(*table.row_type.names)
        )

    def _scan(self, table: Table, parts: list[TablePart]) -> DataFrame:
        """Read all parts as a single relation.

        Spark's partition discovery supports only one root, so partition values are parsed from file paths.
        Filters on them still prune whole files.
        """
        reader = self.spark.read.schema(f"{table.schema}, _version bigint").option(
            "recursiveFileLookup", True
        )
        df = reader.parquet(*(f"{self.folder.path}/{part['folder']}" for part in parts))
        for name, part_count in Counter(
            name for part in parts for name in part["partition_by"]
        ).items():
            path_value = F.regexp_extract(
                "_metadata.file_path", f".*/{name}=([^/]*)/", 1
            )
            value = path_value.try_cast(table.row_type[name].dataType)
            df = df.withColumn(
                name, value if part_count == len(parts) else F.coalesce(name, value)
            )
        return df

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions have no gaps, so no listing is needed."""
        version, step = self.version, 1
        while step:
            if self.folder.exists(_commit_path(version + step)):
                version, step = version + step, 2 * step
            else:
                step //= 2
        return version


def count_parts_to_compact(sizes: list[int]) -> int:
    """Return how many of the newest parts to compact. Their total size must be at least twice the largest.

    This keeps both the number of active parts and write amplification logarithmic in the table size.
    """
    counts = range(len(sizes), COMPACT_AFTER - 1, -1)
    return next(
        (count for count in counts if 2 * max(sizes[-count:]) <= sum(sizes[-count:])), 0
    )


def _build_in_predicate(column: str, keys_df: DataFrame) -> Column:
    """Build an ``OR`` of short ``IN`` lists. Keys stay in the JVM, as each Python literal costs a millisecond."""
    values = keys_df.coalesce(1).agg(F.collect_set(column))._jdf.first().getList(0)
    chunk_bounds = pairwise([*range(0, len(values), KEYS_PER_LIST), len(values)])
    predicates = (
        Column(F.col(column)._jc.isInCollection(values.subList(*bounds)))
        for bounds in chunk_bounds
    )
    return reduce(or_, predicates, F.lit(False))


def _commit_path(version: int) -> str:
    return f"_commits/{version:08d}.json"
