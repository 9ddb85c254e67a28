"""Jobs that update and audit the result ledger and the currency totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.parsing import parse_result_id
from tillworks.operators.books import TOTALS
from tillworks.operators.grouping import aggregate_by
from tillworks.operators.ledger import (
    add_payments,
    assign_result_ids,
    last_result_id,
    opening_balances,
    build_ledger_rows,
    stored_totals,
    with_running_total,
)
from tillworks.operators.running import with_preceding_aggregates
from tillworks.plans.inputs import settle_queue
from tillworks.scratch import checkpoint, materialize
from tillworks.sources.store import Store, Table
from tillworks.sources.tables import SCHEMAS, read_table

LEDGER = Table("ledger", f"{SCHEMAS['past_results']}, seq bigint")

# A replayed batch writes a duplicate ledger entry within this many ids of the original.
REPLAY_LOOKBACK = 50
AUDIT_SAMPLE_POINTS = 200


def append_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the queue's results to the stored ledger, continuing its id sequence, and return the ledger.

    Orders whose ``seq`` is already in the ledger are skipped, so the job is idempotent.
    """
    store = Store(spark, output_dir)
    if not store.version:
        store.commit({LEDGER: read_table(spark, data_dir, "past_results")})
    ledger = store.read(LEDGER)
    results = build_ledger_rows(settle_queue(spark, data_dir).outcomes())
    new_results = results.join(ledger.filter("seq IS NOT NULL"), "seq", "left_anti")
    results_with_ids, new_count = assign_result_ids(new_results, last_result_id(ledger))
    if new_count:
        store.commit({LEDGER: results_with_ids})
    return store.read(LEDGER)


def currency_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each currency's opening total, accepted order count and total after settling the queue."""
    balances = opening_balances(read_table(spark, data_dir, "opening_totals"))
    return add_payments(
        balances, build_ledger_rows(settle_queue(spark, data_dir).outcomes())
    )


def running_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each currency's running total after every accepted order, and store the closing totals.

    A new totals table is seeded with the opening totals as is. Currencies with no payments are left unchanged.
    """
    payments = build_ledger_rows(settle_queue(spark, data_dir).outcomes()).filter(
        "success = 1"
    )
    opening = read_table(spark, data_dir, "opening_totals")
    history = with_running_total(
        payments.select("seq", "initiator", "paid"), opening_balances(opening)
    )
    store = Store(spark, output_dir)
    if not store.version:
        seed = stored_totals(opening).selectExpr(
            "initiator", "stored AS opening", "0L AS accepted", "stored AS total"
        )
        store.commit({TOTALS: seed})
    # Closing totals are plain sums, so this write avoids evaluating the window function.
    closing = add_payments(
        opening_balances(opening),
        history.selectExpr("initiator", "paid", "1 AS success"),
    )
    store.commit({TOTALS: closing.filter("accepted > 0")})
    return history


def audit_result_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ledger's id range, gaps, duplicate ids and non-numeric ids.

    A duplicate id is a ``repeat`` if its rows are identical, and a ``clash`` if they differ.
    """
    entries = aggregate_by(
        read_table(spark, data_dir, "past_results").withColumn(
            "id", parse_result_id(F.col("id"))
        ),
        ["id", "user_id", "initiator", "success", "paid"],
        copies="count(1)",
    )
    id_counts = checkpoint(
        aggregate_by(entries, ["id"], row_count="sum(copies)", variants="count(1)")
    )
    numeric_ids = id_counts.filter("id IS NOT NULL")
    gaps = (
        with_preceding_aggregates(
            numeric_ids.select("id"), [], ["id"], previous=(F.max, "id")
        )
        .filter("id > previous + 1")
        .selectExpr("'gap'", "previous + 1", "id - 1", "0L")
    )
    duplicate_ids = numeric_ids.filter("row_count > 1").selectExpr(
        "IF(variants = 1, 'repeat', 'clash')",
        "id AS first_id",
        "id AS last_id",
        "row_count",
    )
    summary = aggregate_by(
        id_counts,
        [],
        lowest="coalesce(min(id), 0)",
        highest="coalesce(max(id), 0)",
        numeric="coalesce(sum(row_count) FILTER (WHERE id IS NOT NULL), 0)",
        others="coalesce(sum(row_count) FILTER (WHERE id IS NULL), 0)",
    ).selectExpr(
        "stack(2, 'range', lowest, highest, numeric, 'not_numeric', 0L, 0L, others)"
    )
    return (
        gaps.union(duplicate_ids)
        .union(summary)
        .toDF("finding", "first_id", "last_id", "row_count")
    )


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored totals against the ledger to find drift and payments with no matching total."""
    ledger_totals = aggregate_by(
        read_table(spark, data_dir, "past_results").filter("success = 1").distinct(),
        ["initiator"],
        accepted="count(1)",
        booked="sum(paid)",
    )
    opening_totals = stored_totals(read_table(spark, data_dir, "opening_totals"))
    return (
        ledger_totals.join(
            opening_totals.selectExpr("*", "true AS kept"), "initiator", "full"
        )
        .fillna(0, ["accepted", "booked"])
        .selectExpr(
            "initiator",
            "accepted",
            "booked",
            "stored",
            "CAST(stored - booked AS decimal(32,2)) AS difference",
            """CASE WHEN kept IS NULL THEN 'no_total'
                    WHEN stored IS NULL THEN 'unreadable'
                    WHEN stored = booked THEN 'equal'
                    ELSE 'differs' END AS status""",
        )
    )


def find_replayed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely batch replays: charges with the same user, currency and amount within `REPLAY_LOOKBACK` ids.

    Charges are bucketed by id range to avoid skew from high-volume users. A charge near the end
    of a bucket is also copied to the next one, to catch duplicates across the boundary.
    """
    bucket_size = 64 * REPLAY_LOOKBACK
    return (
        read_table(spark, data_dir, "past_results")
        .withColumn("id", parse_result_id(F.col("id")))
        .filter("success = 1 AND paid > 0 AND id IS NOT NULL")
        .drop("success")
        .distinct()
        .selectExpr(
            "*",
            f"explode(sequence(id div {bucket_size}, (id + {REPLAY_LOOKBACK}) div {bucket_size})) AS id_range",
        )
        .selectExpr(
            "*",
            "lag(id) OVER (PARTITION BY user_id, initiator, paid, id_range ORDER BY id) AS earlier_id",
        )
        .filter(
            f"id div {bucket_size} = id_range AND id - earlier_id <= {REPLAY_LOOKBACK}"
        )
        .drop("id_range")
    )


def sample_results_for_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic monetary-unit sample of `AUDIT_SAMPLE_POINTS` evenly spaced points per currency.

    A charge's ``hits`` is the number of sample points within its interval of the cumulative sum.
    """
    charges = checkpoint(
        read_table(spark, data_dir, "past_results")
        .filter("success = 1 AND paid > 0")
        .select("initiator", "id", "user_id", "paid")
        .distinct()
    )
    totals = materialize(aggregate_by(charges, ["initiator"], total="sum(paid)"))

    def count_points_up_to(amount_expr: str) -> str:
        return f"(({amount_expr}) * {2 * AUDIT_SAMPLE_POINTS} + total) div (2 * total)"

    return (
        with_preceding_aggregates(
            charges, ["initiator"], ["id", "user_id", "paid"], earlier=(F.sum, "paid")
        )
        .selectExpr(
            "*",
            "CAST(coalesce(earlier, 0BD) + paid AS decimal(30,2)) AS cumulative_paid",
        )
        .join(totals, "initiator")
        .selectExpr(
            *charges.columns,
            "cumulative_paid",
            f"int({count_points_up_to('cumulative_paid')} - {count_points_up_to('cumulative_paid - paid')}) AS hits",
        )
        .filter("hits > 0")
    )
