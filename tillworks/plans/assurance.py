"""Reconciliation and consistency checks for the books."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators.books import (
    ERROR_REPLY,
    ERRORS,
    REPLIES,
    RESULTS,
    STOCK,
    TOTALS,
    post_messages,
)
from tillworks.operators.decoding import decode
from tillworks.operators.grouping import aggregate_by
from tillworks.operators.ledger import last_result_id, opening_balances
from tillworks.operators.running import slice_by_counter, with_preceding_aggregates
from tillworks.operators.sequencing import MESSAGE_KEY
from tillworks.plans.corrections import REDRIVEN
from tillworks.plans.inputs import (
    open_books_from_tables,
    read_messages,
    read_rates,
    settle_queue,
)
from tillworks.sources.store import Store
from tillworks.sources.tables import read_table


def run_consistency_checks(books: Store, data_dir: str) -> DataFrame:
    """Reconcile the books against each other and their inputs, and count the violations of each ``rule``.

    Assumes that all of ``raw_orders`` has been settled and that the catalog had no external changes.
    """
    spark = books.spark
    messages = read_messages(spark, data_dir)
    results = books.read(RESULTS)
    redriven = books.read(REDRIVEN)
    superseded = redriven.filter("valid_from IS NOT NULL").selectExpr(
        "seq", "'no_rates' AS reason"
    )
    replies = books.read(REPLIES).join(superseded, ["seq", "reason"], "left_anti")
    expected_replies = (
        results.filter("seq IS NOT NULL")
        .selectExpr("seq", "string(id) AS reply")
        .union(books.read(ERRORS).selectExpr("seq", f"'{ERROR_REPLY}'"))
    )
    results_with_previous = with_preceding_aggregates(
        results, [], ["id"], slice_by_counter("id"), previous=(F.max, "id")
    )
    max_past_id = last_result_id(read_table(spark, data_dir, "past_results"))
    opening_totals = opening_balances(read_table(spark, data_dir, "opening_totals"))
    accepted_orders = decode(
        messages.join(replies.filter("outcome = 'accepted'"), MESSAGE_KEY, "left_semi")
    )
    checks = {
        "one_reply_per_message": _check_balanced(
            messages.selectExpr(*MESSAGE_KEY, "1"),
            replies.selectExpr(*MESSAGE_KEY, "-1"),
        ),
        "reply_names_result_or_error": _check_balanced(
            expected_replies.selectExpr("*", "1"),
            replies.selectExpr("seq", "reply", "-1"),
        ),
        "result_ids_consecutive": results_with_previous.selectExpr(
            f"id = coalesce(previous, {max_past_id}) + 1 AS holds"
        ),
        "totals_equal_payments": _check_balanced(
            opening_totals.select("initiator", "opening"),
            results.filter("success = 1").select("initiator", "paid"),
            books.read(TOTALS).selectExpr("initiator", "-total"),
        ),
        "stock_equals_opening_less_sales": _check_balanced(
            read_table(spark, data_dir, "commodity").select("id", "inventory"),
            accepted_orders.selectExpr("inline(order_items)").selectExpr(
                "id", "-number"
            ),
            books.read(STOCK).selectExpr("id", "-inventory"),
        ),
    }
    summaries = (
        check_df.selectExpr(
            f"'{rule}' AS rule", "count(1) AS checked", "count_if(NOT holds) AS broken"
        )
        for rule, check_df in checks.items()
    )
    return reduce(DataFrame.union, summaries)


def verify_books(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the books from the stored messages, then validate them with `run_consistency_checks`."""
    books = open_books_from_tables(Store(spark, output_dir), data_dir)
    post_messages(
        books, read_table(spark, data_dir, "raw_orders"), read_rates(spark, data_dir)
    )
    return run_consistency_checks(books, data_dir)


def single_precision_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the payments that would differ by a cent or more with 32-bit floats, and the size of the error.

    This explains discrepancies when reconciling these books against a ledger that uses floats.
    Lines are summed in stock check order because floating-point addition is not associative.
    """
    settlement = settle_queue(spark, data_dir)
    terms_sql = "sort_array(collect_list(struct(id, pos, float(number) * float(price) * float(rate) AS x)))"
    float_totals = aggregate_by(
        settlement.sold_lines(),
        ["seq"],
        total=f"aggregate({terms_sql}, float(0), (total, term) -> total + term.x)",
    )
    return (
        settlement.outcomes()
        .join(float_totals, "seq")
        .selectExpr(
            "seq",
            "initiator",
            "paid",
            "double(float(try_divide(total, float(payer_rate)))) AS float_paid",
            "CAST(float_paid AS decimal(21,2)) - paid AS drift",
        )
        .filter("drift != 0")
    )


def _check_balanced(*entries: DataFrame) -> DataFrame:
    """Union the entries and check that the last column sums to zero, grouped by all other columns."""
    all_entries = reduce(DataFrame.union, entries)
    group_keys = all_entries.columns[:-1]
    return aggregate_by(
        all_entries.toDF(*group_keys, "amount"),
        group_keys,
        holds="coalesce(sum(amount), 0) = 0",
    )
