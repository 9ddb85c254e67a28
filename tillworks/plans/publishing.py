"""Publish stored orders to a file-based topic that the settlement stream can consume."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators.grouping import aggregate_by
from tillworks.operators.running import slice_by_counter, with_preceding_aggregates
from tillworks.plans.inputs import read_queue
from tillworks.scratch import new_scratch_path
from tillworks.sources.files import Folder
from tillworks.sources.tables import SCHEMAS

NUM_PARTITIONS = 24
PAYLOAD_SQL = """to_json(named_struct(
    'user_id', user_id, 'initiator', initiator, 'time', order_time,
    'items', CAST(order_items AS array<struct<id: string, number: int>>)))"""


def publish(
    orders: DataFrame, topic_dir: str, partitions: int = NUM_PARTITIONS
) -> DataFrame:
    """Append orders whose ``seq`` is not yet in the topic, and return the full topic.

    Messages are hash-partitioned by request id, or by ``seq`` if they have none. Each partition's offsets
    are contiguous and follow ``seq`` order. A run's messages are committed atomically with a single rename.
    """
    spark = orders.sparkSession
    topic = Folder(orders.sparkSession, topic_dir)
    # Readers skip directories whose names begin with an underscore.
    staging_dir = f"_drafts/{uuid.uuid4().hex}"
    topic.make_folder("_drafts")

    def read_messages(path: str) -> DataFrame:
        return spark.read.schema(f"seq bigint, {SCHEMAS['raw_orders']}").parquet(
            path, recursiveFileLookup=True
        )

    published = read_messages(topic.path)
    partition_sizes = dict(
        aggregate_by(published, ["msg_partition"], size="count(1)").collect()
    )
    new_messages = orders.join(published, "seq", "left_anti").selectExpr(
        "seq",
        "rid",
        f"{PAYLOAD_SQL} AS payload",
        f"int(pmod(IF(rid IS NULL, xxhash64(seq), xxhash64(rid)), {partitions})) AS msg_partition",
        "arrival_ts",
    )
    indexed = with_preceding_aggregates(
        new_messages,
        ["msg_partition"],
        ["seq"],
        slice_by_counter("seq"),
        msg_offset=(F.sum, "1L"),
    )
    base_offset_expr = f"array({', '.join(f'{partition_sizes.get(partition, 0)}L' for partition in range(partitions))})[msg_partition]"
    offset = F.expr(f"{base_offset_expr} + coalesce(msg_offset, 0)")
    indexed.withColumn("msg_offset", offset).write.parquet(
        f"{topic.path}/{staging_dir}"
    )
    if not read_messages(f"{topic.path}/{staging_dir}").isEmpty():
        # Concurrent runs that read the same topic state target the same name, so only one can commit.
        topic.rename(staging_dir, f"from-{sum(partition_sizes.values()):015d}")
    return read_messages(topic.path)


def publish_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every queued order, valid or not, as a keyed JSON message, and return the topic."""
    return publish(
        read_queue(spark, data_dir), output_dir or new_scratch_path(spark, "topic")
    )
