"""Market basket reports on commodities that are ordered together and so tend to sell out together."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.baskets import (
    find_top_cooccurring_items,
    find_frequent_itemsets,
    build_baskets,
)
from tillworks.plans.inputs import read_valid_orders
from tillworks.sources.tables import read_table


def ordered_together(
    spark: SparkSession, data_dir: str, partners: int = 5, min_orders: int = 2
) -> DataFrame:
    """Find the top co-occurring items for each commodity, with their confidence and lift."""
    orders = read_valid_orders(spark, data_dir)
    baskets = build_baskets(
        orders, read_table(spark, data_dir, "commodity"), min_orders, partners
    )
    return (
        find_top_cooccurring_items(baskets, min_orders, partners)
        .join(baskets.items, "id")
        .join(
            baskets.items.selectExpr("id AS other_id", "orders AS other_orders"),
            "other_id",
        )
        .withColumn("all_orders", orders.selectExpr("count(1)").scalar())
        .selectExpr(
            "id",
            "rank",
            "other_id",
            "together",
            "together / orders AS confidence",
            "together / orders * all_orders / other_orders AS lift",
        )
    )


def frequent_baskets(
    spark: SparkSession, data_dir: str, max_size: int = 4, min_orders: int = 10
) -> DataFrame:
    """Find frequent itemsets, each with the minimum inventory among its items."""
    baskets = build_baskets(
        read_valid_orders(spark, data_dir),
        read_table(spark, data_dir, "commodity"),
        min_orders,
    )
    return find_frequent_itemsets(baskets, min_orders, max_size).selectExpr(
        "array_join(CAST(sort_array(items.id) AS array<string>), ',') AS ids",
        "size(items) AS size",
        "orders",
        "array_min(items.inventory) AS min_inventory",
    )
