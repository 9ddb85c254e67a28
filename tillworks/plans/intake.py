"""Ingestion jobs for the raw order topic, upstream of any stock check."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.items import sort_items, total_units
from tillworks.operators.decoding import decode
from tillworks.operators.grouping import aggregate_by
from tillworks.operators.rates import with_rates
from tillworks.operators.sequencing import (
    MESSAGE_KEY,
    sequence_messages,
    with_partition_history,
)
from tillworks.plans.inputs import read_messages, read_rates
from tillworks.scratch import checkpoint
from tillworks.sources.tables import read_table, write_table


def sequence_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a global processing order to all messages, preserving the order within each partition."""
    return sequence_messages(
        read_messages(spark, data_dir).select(*MESSAGE_KEY, "arrival_ts")
    ).select(*MESSAGE_KEY, "service_ts", "seq")


def decode_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid messages to ``typed_orders``, and return each message's order size or validation error."""
    decoded = checkpoint(decode(read_messages(spark, data_dir)).drop("payload"))
    write_table(
        decoded.filter("fault IS NULL").drop("fault"), output_dir, "typed_orders"
    )
    return decoded.withColumn("units", total_units()).selectExpr(
        *MESSAGE_KEY,
        "fault AS reason",
        "user_id",
        "initiator",
        "order_time",
        "array_size(order_items) AS line_count",
        "units",
    )


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid messages into lines, with their stock check position and the order's demand per commodity."""
    return (
        decode(read_messages(spark, data_dir))
        .select(*MESSAGE_KEY, F.posexplode(sort_items()).alias("check_pos", "line"))
        .selectExpr(
            *MESSAGE_KEY,
            "line.pos",
            "line.id",
            "line.number",
            "check_pos",
            "sum(line.number) OVER (PARTITION BY msg_partition, msg_offset, line.id) AS demand",
        )
    )


def route_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route messages that fail regardless of stock to ``quarantine``, and the rest to ``passing``.

    Returns the quarantined messages. An invalid payer currency is not a final error, because
    settlement rejects the order instead if one of its lines fails the stock check.
    """
    messages = read_messages(spark, data_dir)
    routed = checkpoint(
        with_rates(decode(messages), read_rates(spark, data_dir)).selectExpr(
            *messages.columns,
            """CASE WHEN fault IS NOT NULL THEN fault
                    WHEN payer_rate IS NULL THEN 'no_rates'
                    WHEN payer_rate = 0 THEN 'bad_initiator' END AS reason""",
        )
    )
    write_table(routed.filter("reason IS NULL").drop("reason"), output_dir, "passing")
    quarantine = routed.filter("reason IS NOT NULL").selectExpr(
        *MESSAGE_KEY,
        "rid",
        "payload",
        "reason",
        "reason != 'bad_initiator' AS is_final",
    )
    return write_table(quarantine, output_dir, "quarantine")


def partition_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic partition's next offset, redeliveries, offset gaps and late messages."""
    messages = aggregate_by(
        read_table(spark, data_dir, "raw_orders"),
        [*MESSAGE_KEY, "arrival_ts"],
        copies="count(1)",
    )
    lateness_expr = "unix_micros(clock_before) - unix_micros(arrival_ts)"
    return aggregate_by(
        with_partition_history(messages),
        ["msg_partition"],
        first_offset="min(msg_offset)",
        next_offset="max(msg_offset) + 1",
        messages="count(1)",
        redelivered="sum(copies - 1)",
        gaps="count_if(msg_offset > previous_offset + 1)",
        late="count_if(arrival_ts < clock_before)",
        max_late_ms=f"greatest(max({lateness_expr}), 0) div 1000",
    )


def unmatched_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unanswered reply slots with no matching message, and messages with no reply slot."""
    requests = aggregate_by(
        read_messages(spark, data_dir).filter("rid IS NOT NULL"),
        ["rid"],
        messages="count(1)",
        first_ts="min(arrival_ts)",
    )
    return (
        requests.join(read_table(spark, data_dir, "reply_slots"), "rid", "full")
        .filter("opened_ts IS NULL OR messages IS NULL AND reply IS NULL")
        .selectExpr(
            "rid",
            "IF(messages IS NULL, 'never_sent', 'no_slot') AS problem",
            "coalesce(messages, 0) AS messages",
            "coalesce(first_ts, opened_ts) AS since_ts",
        )
    )
