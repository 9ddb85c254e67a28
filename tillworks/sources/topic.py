"""Message topics: read orders from Kafka or a file stream, and write replies to Kafka."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillworks.sources.tables import SCHEMAS

CONNECTOR = "kafka"


def subscribe(
    spark: SparkSession, brokers: str, topic: str, **options: str
) -> DataFrame:
    """Stream a Kafka topic from its latest offset, or resume from the query's checkpoint.

    Requires Spark's Kafka connector. ``options``, such as ``maxOffsetsPerTrigger``, are passed to it.
    """
    defaults = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": "latest",
    }
    return to_order_messages(
        spark.readStream.format(CONNECTOR).options(**defaults | options).load()
    )


def to_order_messages(records_df: DataFrame) -> DataFrame:
    """Map Kafka records to the ``raw_orders`` schema. The record key is the request id."""
    return records_df.selectExpr(
        "string(key) AS rid",
        "string(value) AS payload",
        "partition AS msg_partition",
        "offset AS msg_offset",
        "timestamp AS arrival_ts",
    )


def send_to_topic(replies_df: DataFrame, brokers: str, topic: str) -> None:
    """Publish replies to a Kafka topic, keyed by request id."""
    records_df = replies_df.selectExpr("rid AS key", "reply AS value")
    writer = records_df.write.format(CONNECTOR).option(
        "kafka.bootstrap.servers", brokers
    )
    writer.save(mode="append", topic=topic)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str | StructType = SCHEMAS["raw_orders"],
    **options: str
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder or its subfolders."""
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **options)
        .parquet(path)
    )
