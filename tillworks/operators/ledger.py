"""Build the result ledger and the payment totals for each currency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.parsing import parse_decimal, parse_result_id
from tillworks.operators.grouping import aggregate_by
from tillworks.operators.running import number_rows, with_preceding_aggregates

TOTAL_TYPE = "decimal(30,2)"


def last_result_id(ledger: DataFrame) -> int:
    """Return the highest numeric id in the ledger, compared numerically, or 0 if there is none."""
    return ledger.agg(F.max(parse_result_id(F.col("id")))).collect()[0][0] or 0


def build_ledger_rows(outcomes: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Build one ledger row per accepted or rejected order, excluding errors."""
    return outcomes.filter("outcome != 'error'").selectExpr(
        *passthrough_cols,
        "user_id",
        "initiator",
        "int(outcome = 'accepted') AS success",
        "paid",
        "seq",
    )


def assign_result_ids(results: DataFrame, last_id: int) -> tuple[DataFrame, int]:
    """Assign consecutive ids in ``seq`` order, starting at ``last_id + 1``. Return the rows and their count."""
    numbered, row_count = number_rows(results, ["seq"], "id")
    return numbered.withColumn("id", F.col("id") + last_id), row_count


def stored_totals(totals: DataFrame) -> DataFrame:
    """Parse the string totals into a decimal ``stored`` column, which is null for invalid numbers."""
    return totals.select(
        "initiator", parse_decimal(F.col("total"), TOTAL_TYPE).alias("stored")
    )


def opening_balances(totals: DataFrame) -> DataFrame:
    """Return each currency's ``total`` before any payment. An unparseable ``opening`` defaults to 0."""
    return stored_totals(totals).selectExpr(
        "initiator",
        "coalesce(stored, 0BD) AS opening",
        "0L AS accepted",
        "opening AS total",
    )


def add_payments(totals: DataFrame, results: DataFrame) -> DataFrame:
    """Add accepted results to the ``accepted`` count and the ``total`` of their currency code."""
    payments = results.filter("success = 1").selectExpr(
        "initiator", "1L AS accepted", "paid AS total"
    )
    return aggregate_by(
        payments.unionByName(totals, allowMissingColumns=True),
        ["initiator"],
        opening="coalesce(max(opening), 0BD)",
        accepted="sum(accepted)",
        total=f"CAST(sum(total) AS {TOTAL_TYPE})",
    )


def with_running_total(payments: DataFrame, balances: DataFrame) -> DataFrame:
    """Add each currency's running ``total`` after every payment, starting from `opening_balances`."""
    return (
        with_preceding_aggregates(
            payments, ["initiator"], ["seq"], earlier=(F.sum, "paid")
        )
        .join(balances, "initiator", "left")
        .selectExpr(
            *payments.columns,
            f"CAST(coalesce(opening, 0BD) + coalesce(earlier, 0BD) + paid AS {TOTAL_TYPE}) AS total",
        )
    )
