"""Approximate aggregations using mergeable sketches, where exact results would shuffle every row."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.clock import utc_day
from tillworks.functions.money import reporting_currency
from tillworks.operators.grouping import aggregate_by
from tillworks.operators.lines import explode_order_lines
from tillworks.plans.inputs import read_valid_orders
from tillworks.scratch import materialize
from tillworks.sources.tables import read_table, write_table

# 2^13 HLL registers give a standard error near 1%. At low cardinality the sketch stays a short, exact list.
# User ids are hashed first because the sketch ignores empty strings.
USER_SKETCH_SQL = "hll_sketch_agg(xxhash64(user_id), 13)"

PERCENTILES = (5, 25, 50, 75, 95, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_buyers_per_commodity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who ordered each commodity."""
    return aggregate_by(
        explode_order_lines(read_valid_orders(spark, data_dir), "user_id"),
        ["id"],
        line_count="count(1)",
        buyers=f"hll_sketch_estimate({USER_SKETCH_SQL})",
    )


def approx_weekly_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an HLL sketch per day and currency, then merge them to estimate rolling seven-day distinct users."""
    orders = read_table(spark, data_dir, "queued_orders").withColumns(
        {"day": utc_day("arrival_ts"), "currency": reporting_currency("initiator")}
    )
    daily_sketches = aggregate_by(
        orders, ["day", "currency"], orders="count(1)", users=USER_SKETCH_SQL
    )
    windowed_sketches = write_table(
        daily_sketches, output_dir, "daily_users"
    ).selectExpr(
        "currency",
        "orders",
        "users",
        "posexplode(sequence(day, day + 6)) AS (age, day)",
    )
    window_totals = aggregate_by(
        windowed_sketches,
        ["day", "currency"],
        orders_7d="sum(orders)",
        users_7d="hll_sketch_estimate(hll_union_agg(users))",
        traded="min(age) = 0",
    )
    return window_totals.filter("traded").drop("traded")


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the amounts paid in each currency.

    The sketch uses doubles, which cannot represent every amount exactly, so each estimate is joined
    back to an actual payment to recover its decimal value.
    """
    payments = read_table(spark, data_dir, "past_results").filter("success = 1")
    fractions_sql = ", ".join(f"{percentile / 100}D" for percentile in PERCENTILES)
    stack_args_sql = ", ".join(
        f"{percentile}, estimates[{i}]" for i, percentile in enumerate(PERCENTILES)
    )
    quantiles = aggregate_by(
        payments.distinct(),
        ["initiator"],
        payments="count(1)",
        estimates=f"approx_percentile(double(paid), array({fractions_sql}), {QUANTILE_ACCURACY})",
    ).selectExpr(
        "initiator",
        "payments",
        f"stack({len(PERCENTILES)}, {stack_args_sql}) AS (percentile, estimate)",
    )
    return aggregate_by(
        payments.selectExpr("*", "double(paid) AS estimate").join(
            materialize(quantiles), ["initiator", "estimate"]
        ),
        ["initiator", "percentile", "payments"],
        amount="min(paid)",
    )
