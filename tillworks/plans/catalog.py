"""Jobs that load the catalog, build its change history and find missing items."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.catalog import (
    flag_issues,
    build_price_history,
    require_unique_ids,
)
from tillworks.operators.grouping import aggregate_by
from tillworks.operators.lines import aggregate_order_demand, find_unmatched_lines
from tillworks.plans.inputs import read_valid_orders
from tillworks.sources.tables import read_table, write_table


def load_commodity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the catalog and write it as ``opening_catalog``, with data quality issues flagged per row."""
    catalog = require_unique_ids(read_table(spark, data_dir, "commodity"))
    return write_table(flag_issues(catalog), output_dir, "opening_catalog")


def commodity_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each commodity's price and currency history with validity intervals (SCD Type 2)."""
    versions = build_price_history(
        read_table(spark, data_dir, "commodity"),
        read_table(spark, data_dir, "commodity_changes"),
    )
    end_times = versions.selectExpr(
        "id", "version - 1 AS version", "valid_from AS valid_to"
    )
    history = versions.join(end_times, ["id", "version"], "left").select(
        "id", "version", "valid_from", "valid_to", "price", "currency"
    )
    return write_table(history, output_dir, "commodity_history")


def unknown_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ordered ids missing from the catalog; ``sole_orders`` counts orders with no other missing id."""
    demand = aggregate_order_demand(read_valid_orders(spark, data_dir), "user_id")
    unmatched_lines = find_unmatched_lines(
        demand, read_table(spark, data_dir, "commodity")
    )
    return aggregate_by(
        unmatched_lines.selectExpr(
            "*", "count(1) OVER (PARTITION BY seq) AS missing_ids"
        ),
        ["id"],
        orders="count(1)",
        users="count(DISTINCT user_id)",
        units="sum(demand)",
        sole_orders="count_if(missing_ids = 1)",
        first_seq="min(seq)",
        last_seq="max(seq)",
    )
