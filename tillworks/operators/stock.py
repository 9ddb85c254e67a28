"""Stock levels, shortages and stockouts derived from a settlement."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.grouping import aggregate_by
from tillworks.operators.running import with_preceding_aggregates
from tillworks.operators.settlement import Settlement
from tillworks.scratch import materialize


def get_checked_lines(settlement: Settlement) -> DataFrame:
    """Return every stock-checked line with its allocated units (``taken``) and its order's ``failed_id``."""
    return settlement.lines.join(settlement.rejections, "seq", "left").selectExpr(
        *settlement.lines.columns,
        "failed_id",
        "IF(failed_id IS NULL AND pays, number, 0) AS taken",
    )


def with_remaining_stock(lines: DataFrame) -> DataFrame:
    """Add ``stock_left``: the commodity's supply minus the units ``taken`` by all preceding lines."""
    return with_preceding_aggregates(
        lines, ["id"], ["seq", "pos"], gone=(F.sum, "taken")
    ).selectExpr(*lines.columns, "supply - coalesce(gone, 0) AS stock_left")


def with_available_stock(lines: DataFrame) -> DataFrame:
    """Add ``stock_seen``: ``stock_left`` minus units temporarily reserved by earlier lines of the same order."""
    window_sql = "OVER (PARTITION BY seq, id ORDER BY pos ROWS UNBOUNDED PRECEDING)"
    reserved_sql = f"sum(number - taken) {window_sql} - (number - taken)"
    return lines.selectExpr("*", f"stock_left - ({reserved_sql}) AS stock_seen")


def filter_understocked_lines(lines: DataFrame) -> DataFrame:
    """Keep lines whose item is not in the catalog or whose quantity strictly exceeds the available stock."""
    return lines.filter("stock_seen IS NULL OR number > stock_seen")


def find_blocking_ids(settlement: Settlement) -> DataFrame:
    """Return the distinct commodity ids that caused an order's first stock check failure."""
    return materialize(settlement.rejections.selectExpr("failed_id AS id").distinct())


def find_first_failures(settlement: Settlement) -> DataFrame:
    """Return the first failing line of each rejected order, with its available stock (``stock_seen``)."""
    relevant_lines = (
        get_checked_lines(settlement)
        .filter("taken > 0 OR id = failed_id")
        .select("seq", "pos", "id", "number", "supply", "taken")
        .join(find_blocking_ids(settlement), "id", "left_semi")
    )
    return aggregate_by(
        filter_understocked_lines(
            with_available_stock(
                with_remaining_stock(relevant_lines).filter("taken = 0")
            )
        ),
        ["seq", "id"],
        pos="min(pos)",
        number="min_by(number, pos)",
        stock_seen="min_by(stock_seen, pos)",
    )


def compute_closing_stock(catalog: DataFrame, sold_lines: DataFrame) -> DataFrame:
    """Return the catalog with ``opening``, ``units_sold``, ``closing`` and the order that depleted the stock."""
    sales = aggregate_by(
        sold_lines.filter("number > 0"),
        ["id"],
        units="sum(number)",
        orders="count(DISTINCT seq)",
        last_seq="max(seq)",
        last_ts="max_by(arrival_ts, seq)",
    )
    return catalog.join(sales, "id", "left").selectExpr(
        "id",
        "price",
        "currency",
        "coalesce(inventory, 0) AS opening",
        "coalesce(units, 0) AS units_sold",
        "coalesce(inventory, 0) - coalesce(units, 0) AS closing",
        "coalesce(orders, 0) AS accepted_orders",
        "IF(units = inventory, last_seq, NULL) AS sold_out_seq",
        "IF(units = inventory, last_ts, NULL) AS sold_out_ts",
    )


def find_stockout_periods(events: DataFrame) -> DataFrame:
    """Return each contiguous stockout ``period`` per ``id``, with the number of orders ``rejected`` during it.

    Each event records units ``added`` or orders rejected at timestamp ``at``, which is null for opening stock.
    A commodity exists from its first event with a non-null ``added``. Events with the same timestamp are merged.
    """
    merged_events = aggregate_by(
        events, ["id", "at"], added="sum(added)", rejected="sum(rejected)"
    )
    stock_levels = with_preceding_aggregates(
        merged_events, ["id"], ["at"], before=(F.sum, "added")
    ).selectExpr(
        "*",
        "coalesce(before + added, before, added) <= 0 AS is_out",
        "(before <= 0) IS TRUE AS was_out",
    )
    period_start_sql = "int(NOT was_out)"
    stockout_events = with_preceding_aggregates(
        stock_levels.filter("is_out OR was_out"),
        ["id"],
        ["at"],
        begun=(F.sum, period_start_sql),
    )
    return aggregate_by(
        stockout_events,
        ["id", F.expr(f"int(coalesce(begun, 0) + {period_start_sql}) AS period")],
        out_from="min(IF(was_out, NULL, at))",
        out_to="min(IF(is_out, NULL, at))",
        rejected="sum(IF(is_out, rejected, 0))",
    )
