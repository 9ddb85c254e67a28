"""Inventory jobs: stock allocation, shortages, snapshots and replenishment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.clock import utc_day
from tillworks.operators.allocation import allocate
from tillworks.operators.catalog import enrich_lines_live, compute_net_restock
from tillworks.operators.components import commodity_components
from tillworks.operators.decoding import decode
from tillworks.operators.grouping import aggregate_by
from tillworks.operators.lines import (
    check_opening_stock,
    enrich_lines,
    aggregate_order_demand,
    explode_order_lines,
)
from tillworks.operators.rates import with_rates
from tillworks.operators.running import with_preceding_aggregates
from tillworks.operators.sequencing import sequence_messages
from tillworks.operators.settlement import settle_lines
from tillworks.operators.skew import lookup
from tillworks.operators.stock import (
    find_blocking_ids,
    get_checked_lines,
    compute_closing_stock,
    find_first_failures,
    find_stockout_periods,
    with_remaining_stock,
    with_available_stock,
)
from tillworks.plans.inputs import (
    read_messages,
    read_rates,
    read_valid_orders,
    settle_queue,
)
from tillworks.scratch import checkpoint, materialize
from tillworks.sources.tables import read_table, write_table


def check_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each order in isolation, to separate unfulfillable orders from those that fail only under contention."""
    orders = read_valid_orders(spark, data_dir)
    demand = enrich_lines(
        aggregate_order_demand(orders), read_table(spark, data_dir, "commodity")
    )
    return (
        orders.select("seq")
        .join(check_opening_stock(demand), "seq", "left")
        .fillna(0)
        .fillna(True)
    )


def allocate_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which valid orders are allocated stock, ignoring payment."""
    orders = read_valid_orders(spark, data_dir)
    lines = enrich_lines(
        explode_order_lines(orders), read_table(spark, data_dir, "commodity")
    )
    stock_requests = checkpoint(lines.select("seq", "id", "number", "supply"))
    rejections = allocate(
        stock_requests.selectExpr("*", "number AS need", "number AS take")
    )
    return orders.join(rejections, "seq", "left").selectExpr(
        "seq", "failed_id IS NULL AS accepted"
    )


def stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available stock and allocated quantity for each checked order line."""
    lines = get_checked_lines(settle_queue(spark, data_dir))
    running_stock = with_remaining_stock(
        lines.select("seq", "pos", "id", "number", "supply", "taken")
    )
    return with_available_stock(running_stock).selectExpr(
        "seq",
        "pos",
        "id",
        "number",
        "stock_seen",
        "(number <= stock_seen) IS TRUE AS fits",
        "taken",
    )


def first_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected order's first failing line, with the required quantity and remaining stock."""
    return find_first_failures(settle_queue(spark, data_dir)).selectExpr(
        "seq",
        "pos",
        "id",
        "IF(stock_seen IS NULL, 'unknown_item', 'insufficient_stock') AS reason",
        "number AS required",
        "stock_seen AS stock_left",
    )


def closing_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the next ``commodity`` snapshot, and return closing stock with the order that depleted it, if any."""
    sold_lines = settle_queue(spark, data_dir).sold_lines()
    closing_stock = materialize(
        compute_closing_stock(read_table(spark, data_dir, "commodity"), sold_lines)
    )
    snapshot = closing_stock.selectExpr(
        "id", "price", "currency", "closing AS inventory"
    )
    write_table(snapshot, output_dir, "commodity")
    return closing_stock.drop("price", "currency")


def daily_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write closing stock and days of cover per commodity and trading day."""
    day = utc_day("arrival_ts").alias("day")
    trading_days = (
        read_table(spark, data_dir, "queued_orders").agg(F.collect_set(day)).scalar()
    )
    date_spine = (
        read_table(spark, data_dir, "commodity")
        .withColumn("days", trading_days)
        .selectExpr(
            "id",
            "explode(days) AS day",
            "0 AS number",
            "coalesce(inventory, 0) AS supply",
        )
    )
    sold_lines = (
        settle_queue(spark, data_dir).sold_lines().select("id", day, "number", "supply")
    )
    daily_sales = aggregate_by(
        date_spine.unionByName(sold_lines),
        ["id", "day"],
        units_sold="sum(number)",
        opening="max(supply)",
    )
    window_spec = "PARTITION BY id ORDER BY unix_date(day)"
    snapshots = daily_sales.selectExpr(
        "id",
        "day",
        "units_sold",
        f"opening - sum(units_sold) OVER ({window_spec}) AS closing",
        f"sum(units_sold) OVER ({window_spec} RANGE 6 PRECEDING) AS units_7d",
    ).selectExpr("*", "try_divide(7 * double(closing), units_7d) AS cover_days")
    return write_table(snapshots, output_dir, "daily_inventory", partition_by=["day"])


def stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each commodity's stockout periods from sales and restocks, and count the orders rejected in each."""
    catalog = read_table(spark, data_dir, "commodity")
    changes = materialize(
        read_table(spark, data_dir, "commodity_changes").dropDuplicates(["change_id"])
    )
    orders = decode(sequence_messages(read_messages(spark, data_dir))).drop("payload")
    lines = enrich_lines_live(
        checkpoint(
            explode_order_lines(orders, "arrival_ts", "service_ts", "initiator")
        ),
        catalog,
        changes,
    )
    checked_lines = get_checked_lines(
        settle_lines(orders, lines, read_rates(spark, data_dir))
    ).filter("number > 0")
    rejections = (
        checked_lines.filter("failed_id IS NOT NULL")
        .select("seq", "id", "service_ts")
        .distinct()
    )
    return find_stockout_periods(
        catalog.selectExpr(
            "id",
            "timestamp(NULL) AS at",
            "coalesce(inventory, 0) AS added",
            "0L AS rejected",
        )
        .union(
            changes.selectExpr("commodity_id", "changed_ts", "coalesce(added, 0)", "0L")
        )
        .union(
            checked_lines.filter("taken > 0").selectExpr(
                "id", "service_ts", "-taken", "0L"
            )
        )
        .union(rejections.selectExpr("id", "service_ts", "NULL", "1L"))
    )


def restock_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum restock required to fulfill every payable order, and when it is needed."""
    orders = with_rates(read_valid_orders(spark, data_dir), read_rates(spark, data_dir))
    lines = checkpoint(
        enrich_lines(
            explode_order_lines(orders.filter("payer_rate != 0"), "arrival_ts"),
            read_table(spark, data_dir, "commodity"),
        ).drop("price", "currency")
    )
    payable_lines = lines.join(lines.filter("supply IS NULL"), "seq", "left_anti")
    shortages = materialize(
        aggregate_by(payable_lines, ["id", "supply"], demand="sum(number)").filter(
            "demand > supply"
        )
    )
    running_demand = with_preceding_aggregates(
        payable_lines.join(shortages, "id", "left_semi"),
        ["id"],
        ["seq", "pos"],
        earlier=(F.sum, "number"),
    )
    return aggregate_by(
        running_demand.selectExpr(
            "*", "IF(coalesce(earlier, 0) + number > supply, seq, NULL) AS short_seq"
        ),
        ["id"],
        demand="sum(number)",
        needed="sum(number) - max(supply)",
        first_short_seq="min(short_seq)",
        needed_by="min_by(arrival_ts, short_seq)",
    )


def release_backorders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which orders rejected for insufficient stock can be fulfilled after restocking.

    Accepted orders keep their allocations. Backorders are retried in their original sequence against
    the stock remaining after all restocks and write-offs.
    """
    settlement = settle_queue(spark, data_dir)
    movements = compute_net_restock(
        read_table(spark, data_dir, "commodity_changes")
    ).union(settlement.sold_lines().selectExpr("id", "-number"))
    backorder_lines = checkpoint(
        settlement.lines.filter("payer_rate != 0")
        .join(settlement.rejections.filter("NOT unlisted"), "seq", "left_semi")
        .join(
            materialize(aggregate_by(movements, ["id"], moved="sum(added)")),
            "id",
            "left",
        )
        .selectExpr(
            "seq",
            "id",
            "number",
            "supply + coalesce(moved, 0) AS supply",
            "common_amount",
        )
    )
    rejections = allocate(
        backorder_lines.selectExpr("*", "number AS need", "number AS take")
    )
    return (
        aggregate_by(backorder_lines, ["seq"], common_total="sum(common_amount)")
        .join(rejections, "seq", "left")
        .selectExpr(
            "seq",
            "failed_id IS NULL AS released",
            "failed_id AS waits_for",
            "common_total",
        )
    )


def displaced_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each order rejected for insufficient stock, find the accepted order that displaced it.

    A commodity's sales and rejections share one sort key, ``level``: remaining stock for a sale, and
    required stock for a rejection. The displacing order is the earliest sale with a lower level.
    """
    settlement = settle_queue(spark, data_dir)
    demand = checkpoint(
        aggregate_by(
            get_checked_lines(settlement).filter(
                "supply IS NOT NULL AND (taken > 0 OR id = failed_id)"
            ),
            ["seq", "id", "arrival_ts", "supply"],
            demand="sum(number)",
            won="bool_or(taken > 0)",
        ).join(find_blocking_ids(settlement), "id", "left_semi")
    )
    sales = with_preceding_aggregates(
        demand.filter("won"), ["id"], ["seq"], gone=(F.sum, "demand")
    ).selectExpr(*demand.columns, "supply - coalesce(gone, 0) - demand AS level")
    stock_levels = sales.unionByName(
        demand.filter("NOT won").selectExpr("*", "demand AS level")
    )
    displaced = (
        with_preceding_aggregates(
            stock_levels,
            ["id"],
            ["level", "won", "seq"],
            first_sale=(F.min, "IF(won, struct(seq, arrival_ts), NULL)"),
        )
        .filter("NOT won")
        .selectExpr("*", "IF(demand <= supply, first_sale, NULL) AS winner")
        .selectExpr(
            "seq",
            "id",
            "demand",
            "winner.seq AS winner_seq",
            "unix_millis(arrival_ts) - unix_millis(winner.arrival_ts) AS missed_by_ms",
        )
    )
    orders = read_table(spark, data_dir, "queued_orders")
    buyers = orders.selectExpr("seq AS winner_seq", "user_id AS winner_user_id")
    return lookup(materialize(displaced), buyers, "winner_seq", "seq", "left").select(
        "seq", "id", "demand", "winner_seq", "winner_user_id", "missed_by_ms"
    )


def contention_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group oversubscribed commodities linked by shared orders, so each group can be restocked independently."""
    demand = aggregate_order_demand(read_valid_orders(spark, data_dir))
    enriched_demand = checkpoint(
        enrich_lines(demand, read_table(spark, data_dir, "commodity")).drop(
            "price", "currency"
        )
    )
    unfulfillable = enriched_demand.filter("(demand <= supply) IS NOT TRUE")
    eligible_demand = enriched_demand.filter("demand > 0").join(
        unfulfillable, "seq", "left_anti"
    )
    shortages = materialize(
        aggregate_by(eligible_demand, ["id", "supply"], demand="sum(demand)").filter(
            "demand > supply"
        )
    )
    contended_lines = checkpoint(
        eligible_demand.join(shortages, "id", "left_semi").select("seq", "id")
    )
    # Count each order once, under its lowest oversubscribed commodity id.
    order_counts = aggregate_by(
        aggregate_by(contended_lines, ["seq"], id="min(id)"), ["id"], orders="count(1)"
    )
    members = materialize(
        shortages.join(commodity_components(contended_lines), "id", "left")
        .join(order_counts, "id", "left")
        .selectExpr("id", "coalesce(component, id) AS component", "orders")
    )
    groups = aggregate_by(
        members,
        ["component"],
        group_id="min(id)",
        group_size="count(1)",
        group_orders="sum(orders)",
    )
    return members.join(materialize(groups), "component").drop("component", "orders")
