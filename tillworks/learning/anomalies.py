"""Anomaly detection: flag orders that deviate from the user's baseline for manual review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.money import RATE_CODES, lookup_rate
from tillworks.operators.grouping import aggregate_by
from tillworks.operators.lines import enrich_lines, aggregate_order_demand
from tillworks.operators.pricing import value_lines
from tillworks.operators.skew import lookup
from tillworks.plans.inputs import read_rates, read_valid_orders
from tillworks.scratch import checkpoint, materialize
from tillworks.sources.tables import read_table

# Number of pseudo-observations of the global average added to each user's baseline.
PRIOR_OBSERVATIONS = 10
# Variance added for uncertainty in the global average, divided by the total observation count.
PRIOR_UNCERTAINTY = 10
# Floor on the log-scale standard deviation, so consistent users are not flagged for small deviations.
MIN_STDDEV = 0.25

# Maps each flag to the SQL condition that raises it. The surprise columns are z-scores.
ANOMALY_RULES = {
    "mistyped_quantity": "quantity_surprise >= 5",
    "hoarding": "hoarding_surprise >= 3",
    "free_lines": "free_surprise >= 3",
    "overspending": "spending_surprise >= 3.5",
}
# A line is a hoarding candidate if it requests at least this fraction of the stock and can be fulfilled.
HOARDED_SHARE = 0.5


def flag_unusual_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that match any of the `ANOMALY_RULES`, with their highest z-score.

    Quantities are compared with the user's other lines in the queue, and the order value with the
    user's payment history in the ledger. Payments are converted to common units at each currency's
    average rate, so that an order in a rarely used currency is checked like any other.
    """
    demand_df = aggregate_order_demand(
        read_valid_orders(spark, data_dir), "user_id", "initiator", "arrival_ts"
    )
    enriched_df = enrich_lines(
        demand_df.withColumnRenamed("demand", "number"),
        read_table(spark, data_dir, "commodity"),
    )
    lines_df = checkpoint(
        value_lines(enriched_df, read_rates(spark, data_dir)).selectExpr(
            "*", "log1p(number) AS x"
        )
    )
    # Exclude lines that exceed supply from the baseline, as they would mask the user's next typo.
    within_supply = "(number <= supply) IS TRUE"
    orders_df = aggregate_by(
        with_z_score(lines_df, lines_df.filter(within_supply), observed=within_supply),
        ["seq"],
        user_id="first(user_id)",
        units="sum(number)",
        quantity_surprise="max(surprise)",
        hoarding_surprise=f"max(IF(number BETWEEN {HOARDED_SHARE} * supply AND supply, surprise, 0))",
        free_surprise="max(IF(common_amount = 0, surprise, 0))",
        x="log1p(sum(double(common_amount)))",
    )
    avg_rates_sql = ", ".join(f"avg(rates.{code}) AS {code}" for code in RATE_CODES)
    payments_df = (
        read_table(spark, data_dir, "past_results")
        .filter("success = 1 AND paid > 0")
        .distinct()
        .withColumn(
            "rates",
            read_rates(spark, data_dir).selectExpr(f"struct({avg_rates_sql})").scalar(),
        )
        .select(
            "user_id",
            F.log1p(F.col("paid").cast("double") * lookup_rate("initiator")).alias("x"),
        )
        .filter("x > 0")
    )
    flags_sql = ", ".join(
        f"IF({condition}, '{flag}', NULL)" for flag, condition in ANOMALY_RULES.items()
    )
    return (
        with_z_score(materialize(orders_df), payments_df)
        .withColumnRenamed("surprise", "spending_surprise")
        .selectExpr(
            "seq",
            "user_id",
            "units",
            f"concat_ws(',', {flags_sql}) AS flags",
            "round(greatest(quantity_surprise, spending_surprise), 3) AS surprise",
        )
        .filter("flags != ''")
    )


def with_z_score(
    df: DataFrame, observations_df: DataFrame, observed: str = "false"
) -> DataFrame:
    """Add a ``surprise`` column with the z-score of each row's ``x`` against its user's baseline.

    Baselines shrink toward the global mean and variance for users with little history. Rows matching
    the SQL condition ``observed`` also appear in ``observations_df`` and use a leave-one-out baseline.
    """
    moments = {"seen": "count(1)", "linear": "sum(x)", "square": "sum(x * x)"}
    user_stats_df = materialize(aggregate_by(observations_df, ["user_id"], **moments))
    prior_sql = f"struct(sum(linear) / sum(seen) AS linear, (sum(square) + {PRIOR_UNCERTAINTY}) / sum(seen) AS square)"
    with_prior_df = lookup(df, user_stats_df, "user_id", "seq", "left").withColumn(
        "prior", user_stats_df.selectExpr(prior_sql).scalar()
    )

    def smooth_moment(moment: str, row_term: str) -> str:
        leave_one_out_sum = f"coalesce({moment}, 0) - int({observed}) * {row_term}"
        count = f"coalesce(seen, 0) - int({observed}) + {PRIOR_OBSERVATIONS}"
        return (
            f"({leave_one_out_sum} + {PRIOR_OBSERVATIONS} * prior.{moment}) / ({count})"
        )

    mean = smooth_moment("linear", "x")
    mean_square = smooth_moment("square", "x * x")
    stddev = f"sqrt(greatest({mean_square} - pow({mean}, 2), {MIN_STDDEV**2}))"
    return with_prior_df.selectExpr(*df.columns, f"(x - {mean}) / {stddev} AS surprise")
