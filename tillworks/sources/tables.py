"""Input table schemas, and helpers for reading and writing plain Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillworks.scratch import new_scratch_path

SCHEMAS = {
    "raw_orders": (
        "rid string, payload string, msg_partition int, msg_offset bigint, arrival_ts timestamp"
    ),
    "queued_orders": (
        "seq bigint, rid string, arrival_ts timestamp, user_id string, initiator string, "
        "order_time bigint, order_items array<struct<id: bigint, number: int>>"
    ),
    "commodity": "id bigint, price decimal(12,2), currency string, inventory bigint",
    "commodity_changes": (
        "change_id bigint, commodity_id bigint, changed_ts timestamp, added bigint, "
        "price decimal(12,2), currency string"
    ),
    "rate_docs": "valid_from timestamp, doc string",
    "past_results": "id string, user_id string, initiator string, success int, paid decimal(20,2)",
    "opening_totals": "initiator string, total string",
    "reply_slots": "rid string, opened_ts timestamp, reply string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a Parquet file or a folder of Parquet files."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def repartition_across_cores(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a single-file input across all cores, since it is often one row group read by one task."""
    if len(df._jdf.inputFiles()) != 1:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, unique_key)


def write_table(
    df: DataFrame, output_dir: str | None, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new table and read it back. An existing table is never overwritten.

    Without ``output_dir``, the table is written to a new folder in the shared checkpoint folder.
    """
    spark = df.sparkSession
    path = table_path(output_dir or new_scratch_path(spark, "output"), name)
    if partition_by:
        df.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(
            path
        )
    else:
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path).selectExpr(*df.columns)
