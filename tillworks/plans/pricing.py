"""Jobs that price orders, regardless of stock availability."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.money import RATE_CODES
from tillworks.operators.catalog import enrich_lines_asof, build_price_history
from tillworks.operators.grouping import aggregate_by
from tillworks.operators.lines import enrich_lines, explode_order_lines
from tillworks.operators.pricing import quote, value_lines
from tillworks.operators.rates import with_rates
from tillworks.plans.inputs import read_rates, read_valid_orders
from tillworks.scratch import checkpoint
from tillworks.sources.tables import read_table

# The largest epoch millisecond value that fits in a Spark timestamp.
MAX_MILLIS = (2**63 - 1) // 1000


def decode_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each rate document to one row per currency, keeping incomplete documents with null rates."""
    stack_args = ", ".join(f"'{code}', rates.{code}" for code in RATE_CODES)
    return read_rates(spark, data_dir).selectExpr(
        "valid_from",
        f"stack({len(RATE_CODES)}, {stack_args}) AS (currency, rate)",
        "rates IS NOT NULL AS complete",
    )


def rates_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each order's rate document and payer rate as of its arrival time."""
    orders = read_table(spark, data_dir, "queued_orders")
    return with_rates(orders, read_rates(spark, data_dir)).select(
        "seq", "valid_from", "payer_rate"
    )


def price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each order line in common currency units, using the opening catalog."""
    lines = explode_order_lines(
        read_valid_orders(spark, data_dir), "arrival_ts", "initiator"
    )
    enriched = enrich_lines(lines, read_table(spark, data_dir, "commodity"))
    return value_lines(enriched, read_rates(spark, data_dir)).select(
        "seq", "pos", "id", "number", "price", "currency", "rate", "common_amount"
    )


def price_lines_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each order line using the catalog as of the order's arrival time."""
    price_history = build_price_history(
        read_table(spark, data_dir, "commodity"),
        read_table(spark, data_dir, "commodity_changes"),
    )
    lines = explode_order_lines(
        read_valid_orders(spark, data_dir), "arrival_ts", "initiator"
    )
    enriched = enrich_lines_asof(
        lines, price_history.withColumn("price", F.expr("coalesce(price, 0BD)"))
    )
    return value_lines(enriched, read_rates(spark, data_dir)).select(
        "seq", "pos", "id", "version", "price", "currency", "common_amount"
    )


def quote_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total each valid order in common currency units and convert it to the payer's currency."""
    quotes = quote(
        read_valid_orders(spark, data_dir),
        read_table(spark, data_dir, "commodity"),
        read_rates(spark, data_dir),
    )
    return quotes.select("seq", "status", "common_total", "quote")


def rate_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose quote changed between the sender's timestamp and the arrival time."""
    rates = read_rates(spark, data_dir)
    sent_ts = F.expr(
        f"timestamp_millis(least(greatest(order_time, -{MAX_MILLIS}), {MAX_MILLIS}))"
    )
    orders = read_valid_orders(spark, data_dir).withColumn("sent_ts", sent_ts)
    orders_at_arrival = with_rates(orders, rates).selectExpr(
        *orders.columns, "valid_from AS arrival_doc"
    )
    # Only quote an order twice if its send and arrival times map to different rate documents.
    quote_inputs = checkpoint(
        with_rates(orders_at_arrival, rates, at="sent_ts")
        .filter("valid_from != arrival_doc")
        .selectExpr(
            "initiator",
            "order_items",
            """stack(2, named_struct('order', seq, 'sent', true), sent_ts,
                        named_struct('order', seq, 'sent', false), arrival_ts) AS (seq, arrival_ts)""",
        )
    )
    quote_pairs = aggregate_by(
        quote(quote_inputs, read_table(spark, data_dir, "commodity"), rates),
        [F.col("seq.order").alias("seq"), "initiator"],
        sent_quote="max(quote) FILTER (WHERE seq.sent)",
        arrival_quote="max(quote) FILTER (WHERE NOT seq.sent)",
    )
    return quote_pairs.filter("sent_quote != arrival_quote").selectExpr(
        "*", "CAST(arrival_quote - sent_quote AS decimal(30,2)) AS slippage"
    )
