"""Corrections to settled books: reprocessing quarantined messages and posting external refunds."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.clock import midnight_micros, utc_day
from tillworks.operators.books import (
    ERROR_REPLY,
    ERRORS,
    REPLIES,
    RESULTS,
    STOCK,
    TOTALS,
    ledger_position,
    post_messages,
    postings,
    remaining_stock,
)
from tillworks.operators.decoding import decode
from tillworks.operators.ledger import add_payments
from tillworks.operators.rates import next_usable_versions, existing_rates, with_rates
from tillworks.operators.running import (
    slice_by_counter,
    number_rows,
    with_preceding_aggregates,
)
from tillworks.operators.settlement import settle
from tillworks.operators.skew import lookup
from tillworks.plans.inputs import open_books_from_tables, read_rates
from tillworks.plans.ledger import find_replayed_results
from tillworks.scratch import materialize, materialize_with_metric, scratch_scope
from tillworks.sources.store import Store, Table
from tillworks.sources.tables import read_table
from tillworks.streaming.batches import TRIGGER_NO_DELAY
from tillworks.streaming.replay import Replay, create_empty_store, run_replay
from tillworks.streaming.settlement import start_settlement

REDRIVEN = Table(
    "redriven",
    "seq bigint, rid string, valid_from timestamp, outcome string, reason string, paid decimal(20,2), reply string",
    key=("seq",),
)
REMAINING_ERRORS = replace(ERRORS, snapshot=True)
REFUND_DAY = date(2025, 3, 17)


def redrive(books: Store, rate_versions: DataFrame) -> DataFrame:
    """Reprocess messages quarantined for missing rates, using the first complete rate version after each.

    Messages are settled in their original order against the remaining stock and assigned the next result ids.
    Those that still have no rates stay in quarantine, so reruns are idempotent. Returns the latest outcome
    of every message retried so far.
    """
    no_rates_filter = "reason = 'no_rates'"
    quarantined_orders = decode(
        books.read(ERRORS).filter(no_rates_filter).drop("reason")
    )
    with scratch_scope(books.spark):
        orders, rate_match_count = materialize_with_metric(
            with_rates(
                quarantined_orders, next_usable_versions(rate_versions)
            ).withColumn("valid_from", F.col("usable_from")),
            "count(rates)",
        )
        if (
            rate_match_count
            or not orders.join(books.read(REDRIVEN), "seq", "left_anti").isEmpty()
        ):
            stock = books.lookup(
                STOCK, orders.selectExpr("explode(order_items.id) AS id")
            )
            position = ledger_position(books)
            messages, result_count = _build_numbered_results(
                settle(orders, stock, existing_rates()).outcomes(),
                position["last_result_id"],
            )
            position["last_result_id"] += result_count
            outputs = postings(messages, books) | {
                STOCK: remaining_stock(messages, stock),
                REDRIVEN: messages,
            }
            outputs[REPLIES] = messages.filter("valid_from IS NOT NULL")
            outputs[REMAINING_ERRORS] = (
                books.read(ERRORS)
                .filter(f"NOT {no_rates_filter}")
                .union(outputs.pop(ERRORS).to(ERRORS.row_type))
            )
            books.commit(outputs, **position)
    return books.read(REDRIVEN)


def redrive_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Settle the backlog, then `redrive` the messages quarantined during an exchange-rate outage."""
    books = open_books_from_tables(Store(spark, output_dir), data_dir)
    rate_versions = read_rates(spark, data_dir)
    post_messages(books, read_table(spark, data_dir, "raw_orders"), rate_versions)
    return redrive(books, rate_versions)


def post_refunds(books: Store, charges: DataFrame, day: date) -> None:
    """Refund ``(id, user_id, initiator, paid)`` charges under the next result ids and deduct them from the totals.

    Safe to run while a stream writes to the same books: on a commit conflict, the later writer retries.
    """

    def commit_refunds() -> None:
        last_id = ledger_position(books)["last_result_id"]
        refunds = numbered_charges.selectExpr(
            f"place + {last_id} AS id",
            "user_id",
            "initiator",
            "1 AS success",
            "-paid AS paid",
            f"DATE '{day}' AS day",
        )
        books.commit(
            {RESULTS: refunds, TOTALS: add_payments(books.read(TOTALS), refunds)}
        )

    with scratch_scope(books.spark):
        numbered_charges, charge_count = number_rows(
            charges, ["id", "user_id", "initiator", "paid"], "place"
        )
        if charge_count:
            books.update(commit_refunds)


def settle_with_shared_books(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refund_day: date = REFUND_DAY,
) -> DataFrame:
    """Settle the replayed topic while another writer refunds replayed charges, and return the new ledger rows.

    Refunds are posted at the start of ``refund_day``. Each row includes its currency's closing total.
    """
    books = open_books_from_tables(create_empty_store(spark, output_dir), data_dir)

    def post_external_refunds() -> None:
        post_refunds(
            Store(spark, books.folder.path),
            find_replayed_results(spark, data_dir),
            refund_day,
        )

    raw_orders = read_table(spark, data_dir, "raw_orders")
    replay = Replay.with_interlude(
        raw_orders, midnight_micros(refund_day), post_external_refunds
    )
    run_replay(
        start_settlement(
            replay.stream, books, partial(read_rates, spark, data_dir), TRIGGER_NO_DELAY
        ),
        replay,
    )
    books.refresh()
    totals = materialize(
        books.read(TOTALS).selectExpr("initiator", "total AS closing_total")
    )
    return lookup(books.read(RESULTS), totals, "initiator", "id", "left").selectExpr(
        "id",
        "seq",
        "user_id",
        "initiator",
        "success",
        "paid",
        "coalesce(closing_total, 0BD) AS closing_total",
    )


def _build_numbered_results(outcomes: DataFrame, last_id: int) -> tuple[DataFrame, int]:
    """Assign sequential ids to non-error outcomes, and return all rows with the number of ids assigned.

    Results are timestamped with the ``valid_from`` of their rates.
    """
    materialized_outcomes, result_count = materialize_with_metric(
        outcomes, "count_if(outcome != 'error')"
    )
    outcomes_with_counts = with_preceding_aggregates(
        materialized_outcomes,
        [],
        ["seq"],
        slice_by_counter("seq"),
        earlier=(F.sum, "int(outcome != 'error')"),
    )
    numbered_results = outcomes_with_counts.withColumn(
        "day", utc_day("valid_from")
    ).selectExpr(
        "*",
        f"IF(outcome = 'error', NULL, coalesce(earlier, 0) + {last_id + 1}) AS id",
        f"coalesce(string(id), '{ERROR_REPLY}') AS reply",
        "valid_from AS service_ts",
    )
    return numbered_results, result_count
