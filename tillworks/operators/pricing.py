"""Price order lines in common units and quote orders in the payer's currency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import convert_currency, lookup_rate
from tillworks.operators.grouping import aggregate_by
from tillworks.operators.lines import enrich_lines, explode_order_lines
from tillworks.operators.rates import Rates, with_rates


def value_lines(lines: DataFrame, rates: Rates) -> DataFrame:
    """Add ``rate``, ``payer_rate`` and the exact ``common_amount`` to enriched lines.

    A commodity priced in an unknown currency has rate 0, so its amount is 0. A commodity missing from
    the catalog has a null price, rate and amount.
    """
    return (
        with_rates(lines, rates)
        .withColumn(
            "rate", F.when(F.expr("price IS NOT NULL"), lookup_rate("currency"))
        )
        .selectExpr(
            *lines.columns,
            "payer_rate",
            "rate",
            "try_cast(number * price AS decimal(25,2)) * rate AS common_amount",
        )
    )


def quote(orders: DataFrame, catalog: DataFrame, rates: Rates) -> DataFrame:
    """Add ``status``, ``common_total`` and ``quote`` to valid orders, regardless of available stock.

    ``seq`` is used only as a unique order key here, and may be of any type.
    """
    lines = enrich_lines(
        explode_order_lines(orders, "arrival_ts", "initiator"), catalog
    )
    order_totals = aggregate_by(
        value_lines(lines, rates),
        ["seq"],
        _total="sum(common_amount)",
        _unlisted="bool_or(supply IS NULL)",
    )
    return (
        with_rates(orders, rates)
        .join(order_totals, "seq", "left")
        .selectExpr(
            *orders.columns,
            "payer_rate",
            """CASE WHEN payer_rate IS NULL THEN 'no_rates'
                    WHEN _unlisted THEN 'unknown_item'
                    WHEN payer_rate = 0 THEN 'bad_initiator'
                    ELSE 'ok' END AS status""",
            "IF(payer_rate IS NULL, NULL, coalesce(_total, 0BD)) AS common_total",
        )
        .withColumn(
            "quote",
            F.when(
                F.expr("status = 'ok'"), convert_currency("common_total", "payer_rate")
            ),
        )
    )
