"""User-level settlement reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.items import total_units
from tillworks.operators.grouping import aggregate_by
from tillworks.operators.ledger import build_ledger_rows
from tillworks.operators.running import with_preceding_aggregates
from tillworks.operators.skew import lookup
from tillworks.plans.inputs import settle_queue
from tillworks.scratch import checkpoint, materialize
from tillworks.sources.tables import read_table


def user_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize past ledger results, newly settled orders and the total paid per user and currency."""
    past_results = (
        read_table(spark, data_dir, "past_results")
        .distinct()
        .selectExpr("*", "false AS new")
    )
    new_results = build_ledger_rows(
        settle_queue(spark, data_dir).outcomes(), "true AS new"
    )
    return aggregate_by(
        past_results.unionByName(new_results, allowMissingColumns=True),
        ["user_id", "initiator"],
        past_accepted="count_if(success = 1 AND NOT new)",
        past_paid="sum(IF(success = 1 AND NOT new, paid, 0BD))",
        new_accepted="count_if(success = 1 AND new)",
        new_paid="sum(IF(success = 1 AND new, paid, 0BD))",
        rejected="count_if(success != 1)",
        total_paid="sum(IF(success = 1, paid, 0BD))",
    )


def double_charged_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate charges from retried requests that were accepted more than once."""
    charges = checkpoint(
        settle_queue(spark, data_dir)
        .outcomes()
        .filter("outcome = 'accepted' AND rid != ''")
        .select("seq", "rid", "user_id", "initiator", "paid", "order_items")
    )
    retried_requests = aggregate_by(
        charges, ["rid", "user_id"], first_seq="min(seq)", attempts="count(1)"
    ).filter("attempts > 1")
    payload_sql = "struct(initiator, sort_array(order_items))"
    original_requests = materialize(
        retried_requests.join(
            charges.selectExpr("seq AS first_seq", f"{payload_sql} AS original"),
            "first_seq",
        )
    )
    return (
        charges.join(original_requests, ["rid", "user_id"])
        .filter("seq > first_seq")
        .withColumns(
            {"units": total_units(), "same_order": F.expr(f"{payload_sql} = original")}
        )
        .select(
            "seq",
            "rid",
            "user_id",
            "first_seq",
            "initiator",
            "paid",
            "units",
            "same_order",
        )
    )


def reorders_after_rejection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each rejected order to the user's next accepted order, with the wait time and item overlap."""
    outcomes = checkpoint(
        settle_queue(spark, data_dir)
        .outcomes()
        .filter("outcome != 'error'")
        .selectExpr("seq", "user_id", "outcome = 'accepted' AS accepted")
    )
    outcomes_with_next = with_preceding_aggregates(
        outcomes,
        ["user_id"],
        [F.desc("seq")],
        next_seq=(F.min, "IF(accepted, seq, NULL)"),
        later_rejections=(F.sum, "IF(accepted, 0, 1)"),
    ).fillna(0, ["later_rejections"])
    order_details = read_table(spark, data_dir, "queued_orders").selectExpr(
        "seq", "unix_millis(arrival_ts) AS arrival_ms", "order_items.id AS ids"
    )
    orders = checkpoint(outcomes_with_next.join(order_details, "seq"))
    accepted_orders = orders.filter("accepted").selectExpr(
        "seq AS next_seq", "struct(later_rejections, arrival_ms, ids) AS next"
    )
    return lookup(
        orders.filter("NOT accepted"), accepted_orders, "next_seq", "seq", "left"
    ).selectExpr(
        "seq",
        "user_id",
        "next_seq",
        "later_rejections - coalesce(next.later_rejections, 0) AS further_rejections",
        "next.arrival_ms - arrival_ms AS wait_ms",
        "array_size(array_intersect(ids, next.ids)) AS shared_ids",
    )
