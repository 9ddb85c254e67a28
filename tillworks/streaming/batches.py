"""Triggers and ``foreachBatch`` helpers that commit each micro-batch to a store."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, nullcontext
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillworks.scratch import scratch_scope
from tillworks.sources.store import Store, Table

Trigger = Mapping[str, Any]

TRIGGER_EVERY_3_SECONDS: Trigger = {"processingTime": "3 seconds"}
TRIGGER_NO_DELAY: Trigger = {"processingTime": "0 seconds"}
TRIGGER_AVAILABLE_NOW: Trigger = {"availableNow": True}

SMALL_BATCH_ROWS = 5_000
SMALL_BATCH_SETTINGS = {
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.adaptive.enabled": "false",
    # Spark shuffles a single partition that it estimates to be large, and its estimates multiply at each join.
    "spark.sql.maxSinglePartitionBytes": str(2**63 - 1),
}


@contextmanager
def fetched_once(batch: DataFrame) -> Iterator[None]:
    """Cache a batch for the duration of the block, so that its source is read only once."""
    # Compression costs more than it saves for a short-lived cache that is read only a few times.
    with _override_conf(
        batch.sparkSession, {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
    ):
        batch.persist()
    try:
        yield
    finally:
        batch.unpersist()


@contextmanager
def planned_for_its_size(batch: DataFrame) -> Iterator[DataFrame]:
    """Count the batch and, if small, coalesce it to one partition to group, sort and join without a shuffle.

    A micro-batch has its own session, so these settings affect no other query. They do not change results.
    """
    settings = SMALL_BATCH_SETTINGS if batch.count() <= SMALL_BATCH_ROWS else {}
    with _override_conf(batch.sparkSession, settings):
        yield batch.coalesce(1) if settings else batch


def for_each_batch(
    stream_df: DataFrame,
    store: Store,
    trigger: Trigger,
    process_batch: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Start a query that checkpoints its progress in the store after ``process_batch`` returns."""
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", store.checkpoint)
        .trigger(**trigger)
        .start()
    )


def commit_each_batch(
    stream_df: DataFrame,
    store: Store,
    trigger: Trigger,
    build_outputs: Callable[[DataFrame], Mapping[Table, DataFrame]],
    rereads: bool = False,
) -> StreamingQuery:
    """Start a query that commits each batch's outputs exactly once, even if Spark redelivers the batch.

    Set ``rereads`` to cache the batch if the outputs read it more than once.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        last_committed_id = store.state.get("batch_id", -1)
        if batch_id < last_committed_id:
            raise RuntimeError(f"{store.checkpoint} is older than the tables beside it")
        if batch_id > last_committed_id:
            with scratch_scope(store.spark), (
                fetched_once(batch) if rereads else nullcontext()
            ):
                store.commit(build_outputs(batch), batch_id=batch_id)
        else:
            # Spark only commits the state of its stateful operators when the batch is fully consumed.
            batch.write.format("noop").mode("append").save()

    return for_each_batch(stream_df, store, trigger, process_batch)


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
