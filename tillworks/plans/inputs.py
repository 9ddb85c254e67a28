"""Shared input loaders for jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.books import open_books
from tillworks.operators.lines import filter_valid_orders
from tillworks.operators.rates import build_rate_history
from tillworks.operators.sequencing import deduplicate_messages
from tillworks.operators.settlement import Settlement, settle
from tillworks.sources.store import Store
from tillworks.sources.tables import read_table, repartition_across_cores


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the order topic's messages."""
    return deduplicate_messages(read_table(spark, data_dir, "raw_orders"))


def read_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all queued orders, including invalid ones."""
    return repartition_across_cores(read_table(spark, data_dir, "queued_orders"), "seq")


def read_valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the queued orders whose lines pass validation."""
    return filter_valid_orders(read_queue(spark, data_dir))


def read_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode the versions of the exchange-rate document."""
    return build_rate_history(read_table(spark, data_dir, "rate_docs"))


def settle_queue(spark: SparkSession, data_dir: str) -> Settlement:
    """Settle the queued orders against the opening catalog."""
    catalog = read_table(spark, data_dir, "commodity")
    return settle(read_queue(spark, data_dir), catalog, read_rates(spark, data_dir))


def open_books_from_tables(store: Store, data_dir: str) -> Store:
    """Initialize the books from the input tables, or resume from the store's existing state."""
    table_names = ("commodity", "past_results", "opening_totals")
    return open_books(
        store, *(read_table(store.spark, data_dir, name) for name in table_names)
    )
