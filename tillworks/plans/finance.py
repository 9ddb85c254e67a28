"""Financial reports on settled and lost revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.clock import utc_day
from tillworks.functions.money import (
    CURRENCY_TO_RATE_CODE,
    common_units,
    rate_code,
    lookup_rate,
    reporting_currency,
)
from tillworks.operators.grouping import top_n_per_group, aggregate_by
from tillworks.operators.running import with_preceding_aggregates
from tillworks.plans.inputs import read_rates, settle_queue
from tillworks.plans.settlement import OUTCOME_COUNTS
from tillworks.scratch import materialize
from tillworks.sources.tables import read_table

TOP_SELLER_COUNT = 10
# Cumulative revenue share cutoffs for classes A and B.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def settlement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outcomes, buyers and receipts by day and currency, with subtotals labeled ``all``."""
    outcomes = settle_queue(spark, data_dir).outcomes()
    user_totals = aggregate_by(
        outcomes.withColumns(
            {"date": utc_day("arrival_ts"), "code": reporting_currency("initiator")}
        ),
        ["date", "code", "user_id"],
        **OUTCOME_COUNTS,
        paid="coalesce(sum(paid), 0BD)",
    )
    sum_exprs = [F.sum(name).alias(name) for name in (*OUTCOME_COUNTS, "paid")]
    cube_totals = user_totals.cube("date", "code").agg(
        *sum_exprs, F.expr("count(DISTINCT IF(accepted > 0, user_id, NULL)) AS buyers")
    )
    # A cube over empty input has no grand total, so always union in a row of zeros.
    zero_row = spark.range(1).selectExpr(
        *(f"0L AS {name}" for name in (*OUTCOME_COUNTS, "buyers"))
    )
    return (
        cube_totals.unionByName(zero_row, allowMissingColumns=True)
        .groupBy("date", "code")
        .agg(*sum_exprs, F.sum("buyers").alias("buyers"))
        .selectExpr(
            "coalesce(string(date), 'all') AS day",
            "coalesce(code, 'all') AS currency",
            *OUTCOME_COUNTS,
            "buyers",
            "CAST(IF(code IS NULL, NULL, paid) AS decimal(30,2)) AS paid",
            "try_divide(accepted, accepted + rejected) AS acceptance_rate",
        )
    )


def lost_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the full value of each rejected order to the commodity that blocked it."""
    settlement = settle_queue(spark, data_dir)
    losses = aggregate_by(
        settlement.lines.join(settlement.rejections, "seq"),
        ["seq", "failed_id", "unlisted"],
        lost="coalesce(sum(common_amount), 0BD)",
        own="coalesce(sum(common_amount) FILTER (WHERE id = failed_id), 0BD)",
    )
    return aggregate_by(
        losses.join(
            read_table(spark, data_dir, "queued_orders").select("seq", "user_id"), "seq"
        ),
        [F.expr("failed_id AS id"), F.expr("NOT unlisted AS listed")],
        orders="count(1)",
        users="count(DISTINCT user_id)",
        lost_common="sum(lost)",
        own_common="sum(own)",
    )


def currency_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily sales by payer currency and price currency, both gross and net of the reverse flow."""
    sold_lines = settle_queue(spark, data_dir).sold_lines()
    pair_columns = {
        "payer_currency": rate_code("initiator"),
        "price_currency": rate_code("currency"),
    }
    pair_totals = aggregate_by(
        sold_lines.withColumns({"day": utc_day("arrival_ts"), **pair_columns}).filter(
            "price_currency IS NOT NULL"
        ),
        ["day", *pair_columns],
        line_count="count(1)",
        priced_amount="CAST(sum(number * price) AS decimal(30,2))",
        common_amount="sum(common_amount)",
    )
    flows = materialize(pair_totals)
    reverse_flows = flows.select(
        "day", "price_currency", "payer_currency", "common_amount"
    )
    return flows.join(
        reverse_flows.toDF("day", *pair_columns, "returned"),
        ["day", *pair_columns],
        "left",
    ).select(
        *flows.columns,
        (common_units("common_amount") - common_units("returned")).alias("net_common"),
    )


def revalue_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalue cumulative receipts at each new rate version, with the gain over their booked value."""
    receipts = aggregate_by(
        settle_queue(spark, data_dir).outcomes().filter("outcome = 'accepted'"),
        ["valid_from", "initiator"],
        received="sum(paid)",
        booked="sum(paid * payer_rate)",
    )
    # An order is only revalued by rate versions after the one it settled at. The window has one row per version.
    window_sql = (
        "OVER (PARTITION BY initiator ORDER BY valid_from "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return (
        read_rates(spark, data_dir)
        .filter("rates IS NOT NULL")
        .withColumn("initiator", F.explode(F.lit(list(CURRENCY_TO_RATE_CODE))))
        .withColumn("rate", lookup_rate("initiator"))
        .join(receipts, ["valid_from", "initiator"], "left")
        .selectExpr(
            "valid_from",
            "initiator",
            "rate",
            f"CAST(coalesce(sum(received) {window_sql}, 0BD) AS decimal(30,2)) AS held",
            f"coalesce(sum(booked) {window_sql}, 0BD) AS booked_common",
        )
        .withColumn(
            "gain_common",
            common_units("CAST(held AS decimal(25,2)) * rate")
            - common_units("booked_common"),
        )
    )


def top_commodities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's top sellers by revenue in common units, with their previous day's rank.

    Only the top sellers are ranked. The previous rank is computed by counting higher-ranked
    commodities, which avoids sorting a day's entire catalog in a single task.
    """
    revenue = materialize(
        aggregate_by(
            settle_queue(spark, data_dir)
            .sold_lines()
            .withColumn("day", utc_day("arrival_ts")),
            ["day", "id"],
            units="sum(number)",
            revenue_common="sum(common_amount)",
        ).filter("revenue_common > 0")
    )
    top_sellers = materialize(
        top_n_per_group(revenue, "day", "revenue_common DESC, id", TOP_SELLER_COUNT)
    )
    # Both broadcasts contain at most TOP_SELLER_COUNT rows per day.
    previous_day_revenue = revenue.join(
        F.broadcast(top_sellers.selectExpr("day - 1 AS day", "id")), ["day", "id"]
    ).selectExpr("day", "id AS leader", "revenue_common AS to_beat")
    previous_ranks = aggregate_by(
        revenue.join(F.broadcast(previous_day_revenue), "day"),
        [F.expr("day + 1 AS day"), F.expr("leader AS id")],
        previous_rank="count_if(revenue_common > to_beat OR revenue_common = to_beat AND id <= leader)",
    )
    return top_sellers.join(previous_ranks, ["day", "id"], "left").select(
        "day", "rank", "id", "units", "revenue_common", "previous_rank"
    )


def revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify commodities by cumulative share of revenue (ABC analysis).

    A commodity that crosses a cutoff stays in the higher class.
    """
    sales = settle_queue(spark, data_dir).sold_lines().select("id", "common_amount")
    catalog_items = read_table(spark, data_dir, "commodity").selectExpr(
        "id", "0BD AS common_amount"
    )
    revenue = materialize(
        aggregate_by(
            sales.union(catalog_items), ["id"], revenue_common="sum(common_amount)"
        )
    )
    ranked_revenue = with_preceding_aggregates(
        revenue,
        [],
        [F.desc("revenue_common"), "id"],
        better=(F.sum, "1"),
        above=(F.sum, "revenue_common"),
    )
    # Reserve four digits of precision so that multiplying by a percentage does not reduce the scale.
    total_revenue = revenue.selectExpr(
        "CAST(sum(revenue_common) AS decimal(34,8))"
    ).scalar()
    scaled_preceding_sql = "CAST(coalesce(above, 0BD) AS decimal(34,8)) * 100BD"
    return ranked_revenue.withColumns(
        {
            "total": total_revenue,
            "cumulative_common": common_units("above") + common_units("revenue_common"),
        }
    ).selectExpr(
        "id",
        "revenue_common",
        "coalesce(better, 0) + 1 AS rank",
        "cumulative_common",
        f"""CASE WHEN {scaled_preceding_sql} < total * {CLASS_A_PERCENT}BD THEN 'A'
                 WHEN {scaled_preceding_sql} < total * {CLASS_B_PERCENT}BD THEN 'B'
                 ELSE 'C' END AS revenue_class""",
    )
