"""Forecast daily order counts per commodity for the coming week."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.clock import utc_day
from tillworks.learning.cutoff import DEFAULT_CUTOFF, arrived_before
from tillworks.operators.grouping import aggregate_by
from tillworks.plans.inputs import read_valid_orders
from tillworks.scratch import materialize
from tillworks.sources.tables import read_table

DAYS_PER_WEEK = 7
# Exponential decay factor: the weight of each week relative to the following week.
WEEKLY_DECAY = 0.85
# Bounds on the damped trend factor, which carries forward half of last week's growth.
GROWTH_LIMITS = (0.9, 1.1)


def forecast_demand(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return a top-down forecast for the week starting at the cutoff, with the ``actual`` counts.

    Most commodities have sales too sparse to estimate their own seasonality. Weekday seasonality and
    trend are estimated on total demand, which is then allocated by each commodity's recent share.
    """
    catalog_df = read_table(spark, data_dir, "commodity").select("id")
    requests_df = (
        read_valid_orders(spark, data_dir)
        .filter(arrived_before(cutoff + timedelta(days=DAYS_PER_WEEK)))
        .withColumn("ahead", F.datediff(utc_day("arrival_ts"), F.lit(cutoff)))
        .selectExpr("ahead", "explode(array_distinct(order_items.id)) AS id")
    )
    counts_df = materialize(
        aggregate_by(requests_df, ["id", "ahead"], orders="count(1)")
        .join(catalog_df, "id")
        .selectExpr(
            "*",
            f"IF(ahead < 0, orders * pow({WEEKLY_DECAY}, (-1 - ahead) div {DAYS_PER_WEEK}), 0) AS weight",
        )
    )
    factors_sql = ", ".join(
        f"{factor}D"
        for factor in _forecast_orders_per_weight(counts_df.filter("ahead < 0"))
    )
    actuals_sql = ", ".join(
        f"sum(IF(ahead = {day}, orders, 0))" for day in range(DAYS_PER_WEEK)
    )
    commodities_df = aggregate_by(
        counts_df, ["id"], weight="sum(weight)", actuals=f"array({actuals_sql})"
    )
    return (
        catalog_df.join(commodities_df, "id", "left")
        .selectExpr("*", f"posexplode(array({factors_sql})) AS (ahead, per_weight)")
        .selectExpr(
            "id",
            f"DATE '{cutoff}' + ahead AS day",
            "coalesce(actuals[ahead], 0) AS actual",
            "round(coalesce(weight, 0) * per_weight, 6) AS forecast",
        )
    )


def _forecast_orders_per_weight(history_df: DataFrame) -> np.ndarray:
    """Return the total demand forecast for each day ahead, divided by the total historical weight."""
    weekday_sums_sql = ", ".join(
        f"sum(IF(pmod(ahead, {DAYS_PER_WEEK}) = {day}, weight, 0))"
        for day in range(DAYS_PER_WEEK)
    )
    totals = aggregate_by(
        history_df,
        [],
        # Use a percentile so that a few bad timestamps cannot pad the history with empty weeks.
        days="-floor(percentile(ahead, 0.01, orders))",
        by_weekday=f"array({weekday_sums_sql})",
        last_week=f"sum(IF(ahead >= -{DAYS_PER_WEEK}, orders, 0))",
        last_fortnight=f"sum(IF(ahead >= -{2 * DAYS_PER_WEEK}, orders, 0))",
    ).collect()[0]
    if totals.days is None or not sum(totals.by_weekday):
        return np.zeros(DAYS_PER_WEEK)
    weights = np.array(totals.by_weekday)
    weekday_counts = (totals.days + np.arange(DAYS_PER_WEEK)) // DAYS_PER_WEEK
    exposure = (1 - WEEKLY_DECAY**weekday_counts) / (1 - WEEKLY_DECAY)
    average = np.full(DAYS_PER_WEEK, weights.sum() / exposure.sum())
    level = np.divide(weights, exposure, out=average, where=weekday_counts > 0)
    prior_week_orders = totals.last_fortnight - totals.last_week
    if totals.days >= 2 * DAYS_PER_WEEK and prior_week_orders:
        level *= np.clip((totals.last_week / prior_week_orders) ** 0.5, *GROWTH_LIMITS)
    return level / weights.sum()
