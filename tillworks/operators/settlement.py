"""Settlement of a queue of orders against a catalog and exchange rates."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.items import get_item_error
from tillworks.functions.money import convert_currency
from tillworks.operators.allocation import CLAIMS_PER_BLOCK, allocate
from tillworks.operators.grouping import aggregate_by
from tillworks.operators.lines import enrich_lines, explode_order_lines
from tillworks.operators.pricing import value_lines
from tillworks.operators.rates import Rates, with_rates
from tillworks.operators.running import SLICE_COLUMN, repartition_by_slice
from tillworks.operators.skew import lookup
from tillworks.scratch import checkpoint, materialize, materialize_with_metric

# Exclusive upper bound for amounts that fit the ledger's decimal(20,2).
PAID_LIMIT = 10**18
# Columns needed by line-level reports, but not for allocation or order outcomes.
LINE_DETAIL_COLUMNS = ("pos", "arrival_ts", "initiator", "price", "currency")


@dataclass(frozen=True)
class Settlement:
    """The result of settling an order queue.

    Attributes:
        orders: The orders, including their ``fault`` and ``payer_rate``.
        lines: Priced lines of every order that reached the stock check. ``pays`` indicates whether
            the order is charged if it passes.
        allocation: The ``seq`` and ``failed_id`` of orders that failed the stock check.
        oversized: Number of orders whose payment would overflow the ledger's decimal type.
    """

    orders: DataFrame
    lines: DataFrame
    allocation: DataFrame
    oversized: int

    @cached_property
    def rejections(self) -> DataFrame:
        """The ``allocation``, materialized for use in joins."""
        return materialize(self.allocation)

    def sold_lines(self) -> DataFrame:
        """Return the lines of accepted orders."""
        return self.lines.filter("pays").join(self.rejections, "seq", "left_anti")

    def with_added_stock(self, adjustments: DataFrame) -> "Settlement":
        """Rerun the allocation after increasing each adjusted ``id``'s supply by its ``added`` units."""
        joined_lines = lookup(self.lines, materialize(adjustments), "id", "seq", "left")
        return _settle_priced_orders(
            self.orders,
            joined_lines.withColumn(
                "supply", F.expr("supply + coalesce(added, 0)")
            ).drop("added"),
        )

    def outcomes(self, sort_key_source: DataFrame | None = None) -> DataFrame:
        """Return the orders with ``outcome``, ``reason`` and ``paid`` columns.

        An order is ``accepted`` and charged, ``rejected`` for insufficient stock (``paid`` is 0), or an
        ``error`` (``paid`` is null). Stock is checked before the payment is computed, so an order
        that fails both is rejected. Also adds ``failed_id`` and a ``zero_rate`` flag, set if any line
        has a rate of zero.

        If ``seq`` comes from `with_sort_key`, pass its materialized rows as ``sort_key_source``. Orders and
        lines are then co-partitioned with `repartition_by_slice`, so `with_running_counters` can reuse
        the same shuffle and sort.
        """
        orders, join_keys = self.orders, ["seq"]
        check_inputs = self.lines.selectExpr(
            "seq", "common_amount", "pays", "rate = 0 AS zero_rate"
        ).unionByName(self.allocation, allowMissingColumns=True)
        if sort_key_source is not None:
            orders = repartition_by_slice(orders, sort_key_source, "seq")
            check_inputs = repartition_by_slice(check_inputs, sort_key_source, "seq")
            join_keys = [SLICE_COLUMN, "seq"]
        order_checks = aggregate_by(
            check_inputs,
            join_keys,
            common_total="try_sum(common_amount)",
            pays="bool_and(pays)",
            zero_rate="bool_or(zero_rate)",
            failed_id="max(failed_id)",
            unlisted="bool_or(unlisted)",
        )
        reason_sql = """CASE WHEN fault IS NOT NULL THEN fault
                         WHEN payer_rate IS NULL THEN 'no_rates'
                         WHEN unlisted THEN 'unknown_item'
                         WHEN failed_id IS NOT NULL THEN 'insufficient_stock'
                         WHEN payer_rate = 0 THEN 'bad_initiator'
                         WHEN NOT pays THEN 'bad_amount' END"""
        amount_due = convert_currency("coalesce(common_total, 0BD)", "payer_rate")
        return (
            orders.join(order_checks, join_keys, "left")
            .withColumns({"reason": F.expr(reason_sql), "due": amount_due})
            .selectExpr(
                *self.orders.columns,
                """CASE WHEN reason IS NULL THEN 'accepted'
                        WHEN failed_id IS NOT NULL THEN 'rejected'
                        ELSE 'error' END AS outcome""",
                "reason",
                """CAST(CASE WHEN reason IS NULL THEN due WHEN failed_id IS NOT NULL THEN 0 END
                        AS decimal(20,2)) AS paid""",
                "failed_id",
                "zero_rate IS TRUE AS zero_rate",
            )
        )


def settle(
    orders: DataFrame,
    catalog: DataFrame,
    rate_versions: Rates,
    block_claims: int = CLAIMS_PER_BLOCK,
    itemized: bool = True,
) -> Settlement:
    """Settle orders in ascending ``seq`` order, using the rates in effect when each arrived.

    Orders require a unique ``seq``, plus ``arrival_ts``, ``initiator`` (the payer's currency) and
    ``order_items``. They may include a decoding ``fault`` and pre-joined rates (see `existing_rates`); other
    columns pass through. ``block_claims`` only affects how allocation is split across tasks. If ``itemized`` is
    false, lines are checkpointed without `LINE_DETAIL_COLUMNS`, which makes every later scan cheaper.
    """
    if "fault" not in orders.columns:
        orders = orders.withColumn("fault", get_item_error())
    passthrough_columns = [
        name for name in ("arrival_ts", "initiator", "rates") if name in orders.columns
    ]
    lines = explode_order_lines(orders.filter("fault IS NULL"), *passthrough_columns)
    return settle_lines(
        orders, enrich_lines(lines, catalog), rate_versions, block_claims, itemized
    )


def settle_relational(
    orders: DataFrame,
    lines: DataFrame,
    catalog: DataFrame,
    rate_versions: Rates,
    block_claims: int = CLAIMS_PER_BLOCK,
) -> Settlement:
    """Like `settle`, for orders whose lines ``(seq, id, number)`` are in a separate table.

    The number of lines per order is unbounded, so they are never collected into an array. They are read
    once and summed by order and commodity, with partial aggregation before the shuffle.
    """
    demand, invalid_count = materialize_with_metric(
        aggregate_by(
            lines,
            ["seq", "id"],
            number="IF(bool_and((number >= 0) IS TRUE), sum(number), NULL)",
        ),
        "count_if(id IS NULL OR number IS NULL)",
        store=checkpoint,
    )
    if invalid_count:
        fault_sql = "IF(bool_or(id IS NULL), 'bad_item_id', 'bad_quantity')"
        faults = aggregate_by(
            demand.filter("id IS NULL OR number IS NULL"), ["seq"], fault=fault_sql
        )
        validated_orders = materialize(orders.join(faults, "seq", "left"))
    else:
        validated_orders = orders.withColumn("fault", F.expr("string(NULL)"))
    valid_lines = lookup(
        demand, validated_orders.filter("fault IS NULL").drop("fault"), "seq", "id"
    )
    return settle_lines(
        validated_orders,
        enrich_lines(valid_lines, catalog),
        rate_versions,
        block_claims,
    )


def settle_lines(
    orders: DataFrame,
    lines: DataFrame,
    rate_versions: Rates,
    block_claims: int = CLAIMS_PER_BLOCK,
    itemized: bool = True,
) -> Settlement:
    """Like `settle`, given the enriched lines of the orders that have no ``fault``."""
    if "payer_rate" not in orders.columns:
        orders = with_rates(orders, rate_versions)
    priced_lines = value_lines(lines, rate_versions).filter("payer_rate IS NOT NULL")
    return _settle_priced_orders(
        orders.drop("rates"), priced_lines.drop("rates"), block_claims, itemized
    )


def _settle_priced_orders(
    orders: DataFrame,
    priced_lines: DataFrame,
    block_claims: int = CLAIMS_PER_BLOCK,
    itemized: bool = True,
) -> Settlement:
    """Allocate stock to priced lines. Unpayable orders are still checked, but consume no stock."""
    lines, payment_upper_bound = materialize_with_metric(
        priced_lines.withColumn("pays", F.expr("payer_rate != 0")),
        "sum(IF(pays AND number <= supply, abs(double(number) * price * rate / payer_rate), 0))",
        store=lambda df: checkpoint(df if itemized else df.drop(*LINE_DETAIL_COLUMNS)),
    )
    overflow_count = 0
    # A single order can only overflow if the total of all sellable lines approaches the limit.
    if (payment_upper_bound or 0) > PAID_LIMIT / 2:
        overflowing_orders, overflow_count = materialize_with_metric(
            _find_overflowing_orders(lines)
        )
        flagged_lines = lookup(lines, overflowing_orders, "seq", "id", "left")
        lines = checkpoint(
            flagged_lines.withColumn("pays", F.expr("pays AND oversized IS NULL")).drop(
                "oversized"
            )
        )
    claims = lines.selectExpr("*", "number AS need", "IF(pays, number, 0) AS take")
    return Settlement(orders, lines, allocate(claims, block_claims), overflow_count)


def _find_overflowing_orders(lines: DataFrame) -> DataFrame:
    total_sql = "IF(count(common_amount) = count(1), try_sum(common_amount), NULL)"
    order_totals = aggregate_by(
        lines.filter("pays AND rate != 0"), ["seq", "payer_rate"], total=total_sql
    )
    amounts_due = order_totals.withColumn(
        "due", convert_currency("total", "payer_rate")
    )
    return amounts_due.filter(f"due IS NULL OR abs(due) >= {PAID_LIMIT}").selectExpr(
        "seq", "true AS oversized"
    )
