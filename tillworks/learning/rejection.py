"""Predict an order's rejection probability, so that the buyer can be warned before it is queued."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.clock import DAY, MICROS_PER_SECOND, midnight_micros
from tillworks.learning.cutoff import DEFAULT_CUTOFF, arrived_before
from tillworks.operators.grouping import aggregate_by
from tillworks.operators.settlement import Settlement
from tillworks.operators.stock import get_checked_lines
from tillworks.plans.inputs import settle_queue
from tillworks.scratch import checkpoint, materialize, materialize_with_metric

FEATURES = ["out_of_stock", "depletion", "log_depletion"]


def build_stock_features(settlement: Settlement, cutoff: date) -> DataFrame:
    """Compute point-in-time `FEATURES` for each order, as of the start of its week.

    Weeks count back from the cutoff, and all later orders use stock levels as of the cutoff. This gives
    training and scoring the same prediction horizon and avoids label leakage. ``depletion`` is the
    fraction of a commodity's known stock that this order plus the expected demand would consume.
    """
    week_offset_sql = f"(unix_micros(arrival_ts) - {midnight_micros(cutoff)}) / {7 * DAY * MICROS_PER_SECOND}"
    lines_df = get_checked_lines(settlement).selectExpr(
        "*",
        f"least(floor({week_offset_sql}), 0) AS week",
        f"{week_offset_sql} - week AS weeks_ahead",
    )
    prior_weeks_window = "OVER (PARTITION BY id ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    sales_history_df = materialize(
        aggregate_by(lines_df, ["id", "week"], sold="sum(taken)").selectExpr(
            "id",
            "week",
            f"coalesce(sum(sold) {prior_weeks_window}, 0) AS sold_before",
            f"coalesce(week - min(IF(sold > 0, week, NULL)) {prior_weeks_window}, 1) AS weeks_on_sale",
        )
    )
    line_features_df = lines_df.join(sales_history_df, ["id", "week"]).selectExpr(
        "seq",
        "(number <= supply - sold_before) IS NOT TRUE AS short",
        """least((number + weeks_ahead * sold_before / weeks_on_sale)
                 / (greatest(supply - sold_before, 0) + 0.5D), 2) AS share""",
    )
    return aggregate_by(
        line_features_df,
        ["seq"],
        out_of_stock="double(bool_or(short))",
        depletion="round(max(share), 3)",
    ).selectExpr("*", "log1p(100 * depletion) AS log_depletion")


def predict_rejection(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Fit a logistic regression on pre-cutoff orders and return scores and outcomes for later orders."""
    settlement = settle_queue(spark, data_dir)
    examples_df, training_size = materialize_with_metric(
        settlement.outcomes()
        .filter("outcome != 'error'")
        .selectExpr(
            "seq",
            "outcome = 'rejected' AS rejected",
            f"{arrived_before(cutoff)} AS training",
        )
        .join(build_stock_features(settlement, cutoff), "seq", "left")
        .fillna(0, FEATURES),
        "count_if(training)",
    )
    holdout_df = examples_df.filter("NOT training")
    if not training_size:
        return holdout_df.selectExpr("seq", "rejected", "0.5D AS score")
    # There are only a few thousand distinct feature vectors, so train on those, weighted by order count.
    weighted_df = aggregate_by(
        examples_df.filter("training"),
        [*FEATURES, F.expr("int(rejected) AS label")],
        n="count(1)",
    )
    training_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        checkpoint(weighted_df)
    )
    estimator = LogisticRegression(
        family="binomial", weightCol="n", regParam=1e-4, maxIter=20, tol=1e-4
    )
    model = estimator.fit(training_df)
    # Score with a column expression, which supports codegen and needs no feature vectors.
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(FEATURES, model.coefficients)
    )
    log_odds = sum(terms, F.lit(model.intercept))
    return holdout_df.select(
        "seq", "rejected", F.round(1 / (1 + F.exp(-log_odds)), 8).alias("score")
    )
