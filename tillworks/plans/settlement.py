"""Batch settlement jobs for order queues, relational tables, message backlogs and incremental daily runs."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.clock import DAY, MICROS_PER_SECOND, midnight_micros, utc_day
from tillworks.functions.items import format_order, total_units
from tillworks.operators.books import (
    REPLIES,
    RESULTS,
    STOCK,
    beyond,
    post_messages,
    queue_messages,
    settle_batch,
)
from tillworks.operators.catalog import compute_net_restock
from tillworks.operators.decoding import decode
from tillworks.operators.grouping import aggregate_by
from tillworks.operators.rates import Rates
from tillworks.operators.sequencing import sequence_messages, with_service_period
from tillworks.operators.settlement import settle, settle_relational
from tillworks.operators.stock import find_first_failures
from tillworks.plans.inputs import (
    open_books_from_tables,
    read_messages,
    read_rates,
    settle_queue,
)
from tillworks.scratch import checkpoint, scratch_scope
from tillworks.sources.arrivals import arrivals
from tillworks.sources.store import Store, Table
from tillworks.sources.tables import read_table, write_table

OUTCOME_COUNTS = {
    "accepted": "count_if(outcome = 'accepted')",
    "rejected": "count_if(outcome = 'rejected')",
    "errors": "count_if(outcome = 'error')",
}

RESULTS_BY_DAY = replace(RESULTS, partition_by=("day",))
DAY_CLOSINGS = Table(
    "day_closings",
    "day date, accepted bigint, rejected bigint, errors bigint, units_sold bigint, "
    "closing_units bigint, last_result_id bigint",
)


def settle_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle the queue in FIFO order with no partial fills, charging in each payer's currency."""
    return (
        settle_queue(spark, data_dir)
        .outcomes()
        .select("seq", "outcome", "reason", "paid")
    )


def collect_from_relational_orders(
    orders: DataFrame, lines: DataFrame, catalog: DataFrame, rates: Rates
) -> DataFrame:
    """Settle orders from relational tables, and return outcome counts and the total paid per currency."""
    return aggregate_by(
        settle_relational(orders, lines, catalog, rates)
        .outcomes()
        .filter("initiator IS NOT NULL"),
        ["initiator"],
        **OUTCOME_COUNTS,
        total="coalesce(sum(paid), 0BD)",
    )


def settle_order_backlog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Settle the raw message backlog into the store at ``output_dir``, and return all replies.

    Results, stock, totals, replies and errors are committed atomically. A rerun settles only
    messages added since the previous run.
    """
    books = open_books_from_tables(Store(spark, output_dir), data_dir)
    post_messages(
        books, read_table(spark, data_dir, "raw_orders"), read_rates(spark, data_dir)
    )
    return books.read(REPLIES).drop("service_ts")


def settle_through(
    spark: SparkSession, data_dir: str, state_dir: str, last_day: date
) -> DataFrame:
    """Run one incremental batch that settles all open days up to and including ``last_day``.

    Messages are assigned to days by service time; a message that arrives after its day was closed is
    posted to the first open day. The scan skips committed offsets, except in files added since the
    last run, which may contain late messages. Returns all daily closings to date.
    """
    books = open_books_from_tables(Store(spark, state_dir), data_dir)
    cutoff_micros = midnight_micros(last_day) + DAY * MICROS_PER_SECOND
    if "open_from" in books.state and cutoff_micros <= books.state["open_from"]:
        return books.read(DAY_CLOSINGS)
    topic = read_table(spark, data_dir, "raw_orders")
    new_offset_filter = beyond(books.state["offsets"])
    with scratch_scope(spark):
        unsettled, processed_files = topic.filter(new_offset_filter), {}
        if new_files := arrivals(topic, books):
            late_messages = new_files.rows.filter(f"NOT {new_offset_filter}")
            unsettled = unsettled.union(late_messages)
            # Don't mark the files as processed while they contain a late message that is not due yet.
            processed_files = (
                new_files.receipt
                if late_messages.filter(
                    f"unix_micros(arrival_ts) >= {cutoff_micros}"
                ).isEmpty()
                else {}
            )
        due_messages = with_service_period(unsettled, [cutoff_micros]).filter(
            "period = 0"
        )
        if queue := queue_messages(due_messages, books, read_rates(spark, data_dir)):
            batch, outputs = settle_batch(books, queue)
            outputs[RESULTS_BY_DAY] = outputs.pop(RESULTS)
            outputs[DAY_CLOSINGS] = _build_daily_closings(
                batch.messages, books, queue.progress["last_result_id"]
            )
            books.commit(
                outputs | processed_files,
                **batch.progress | {"open_from": cutoff_micros},
            )
    return books.read(DAY_CLOSINGS)


def settle_daily_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 3
) -> DataFrame:
    """Backfill the full topic in successive `settle_through` runs, and return the daily closings."""
    store = Store(spark, output_dir)
    days = read_table(spark, data_dir, "raw_orders").select(
        utc_day("arrival_ts").alias("day")
    )
    min_day, max_day = days.selectExpr("min(day)", "max(day)").collect()[0]
    closings = store.read(DAY_CLOSINGS)
    if min_day is not None:
        for last_day in sorted(
            {min_day + (max_day - min_day) * run // runs for run in range(1, runs + 1)}
        ):
            closings = settle_through(spark, data_dir, store.folder.path, last_day)
    return closings


def audit_trail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an audit record for each request, with its parsed order, outcome and any rejection reason."""
    queue = checkpoint(
        decode(sequence_messages(read_messages(spark, data_dir))).drop("payload")
    )
    settlement = settle(
        queue, read_table(spark, data_dir, "commodity"), read_rates(spark, data_dir)
    )
    audit_records = (
        settlement.outcomes()
        .join(find_first_failures(settlement), "seq", "left")
        .withColumn("order_text", F.when(F.col("fault").isNull(), format_order()))
        .selectExpr(
            "seq",
            "rid",
            "outcome",
            "reason",
            "failed_id",
            "number AS required",
            "stock_seen AS stock_left",
            "zero_rate AND outcome = 'accepted' AS zero_rate",
            "order_text",
        )
    )
    return write_table(audit_records, output_dir, "audit_trail")


def restate_after_restock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun settlement with all restocks and write-offs applied to opening stock, and return changed outcomes.

    Extra stock can also cause a rejection, when an earlier order now succeeds and consumes the units.
    """
    original = settle_queue(spark, data_dir)
    restocked = original.with_added_stock(
        compute_net_restock(read_table(spark, data_dir, "commodity_changes"))
    )
    restated = restocked.outcomes().selectExpr(
        "seq", "outcome AS new_outcome", "paid AS new_paid"
    )
    return (
        original.outcomes()
        .join(restated, "seq")
        .filter("outcome != new_outcome")
        .selectExpr(
            "seq",
            "user_id",
            "initiator",
            "outcome AS old_outcome",
            "new_outcome",
            "CAST(coalesce(new_paid, 0BD) - coalesce(paid, 0BD) AS decimal(20,2)) AS paid_change",
        )
    )


def _build_daily_closings(
    messages: DataFrame, books: Store, last_result_id: int
) -> DataFrame:
    daily_totals = aggregate_by(
        messages.withColumn("units", total_units()),
        ["day"],
        **OUTCOME_COUNTS,
        units_sold="sum(IF(outcome = 'accepted', units, 0))",
    )
    opening_units = books.read(STOCK).selectExpr("coalesce(sum(inventory), 0)").scalar()
    # These unpartitioned windows are cheap because there is only one row per day.
    return daily_totals.withColumn("opening_units", opening_units).selectExpr(
        "*",
        "opening_units - sum(units_sold) OVER (ORDER BY day) AS closing_units",
        f"{last_result_id} + sum(accepted + rejected) OVER (ORDER BY day) AS last_result_id",
    )
