"""Flatten orders into lines and enrich them from the catalog."""

from pyspark.sql import DataFrame

from tillworks.functions.items import get_item_error
from tillworks.operators.grouping import aggregate_by
from tillworks.operators.skew import lookup


def filter_valid_orders(orders: DataFrame) -> DataFrame:
    """Keep orders in which every line has an id and a non-negative quantity."""
    return orders.filter(get_item_error().isNull())


def explode_order_lines(orders: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per order line, with ``seq``, ``pos``, ``id``, ``number`` and ``passthrough_cols``."""
    return orders.selectExpr(
        "seq", *passthrough_cols, "posexplode(order_items) AS (pos, item)"
    ).selectExpr("seq", "pos", "item.id", "item.number", *passthrough_cols)


def aggregate_order_demand(orders: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per order and commodity ``id``, with the total quantity as ``demand``.

    To avoid a shuffle, item arrays with duplicate ids are sorted and each run of equal ids is summed.
    """
    has_duplicates_sql = "size(array_distinct(order_items.id)) < size(order_items)"
    run_starts_sql = "filter(sequence(0, size(items) - 1), i -> items[i].id IS DISTINCT FROM get(items, i - 1).id)"
    run_items_sql = (
        "slice(items, start + 1, coalesce(get(starts, k + 1), size(items)) - start)"
    )
    quantity_sql = (
        f"aggregate({run_items_sql}, 0L, (units, item) -> units + item.number)"
    )
    merged_items_sql = f"transform(starts, (start, k) -> struct(items[start].id AS id, {quantity_sql} AS number))"
    return (
        orders.selectExpr(
            "*", f"IF({has_duplicates_sql}, sort_array(order_items), NULL) AS items"
        )
        .selectExpr("*", f"{run_starts_sql} AS starts")
        .selectExpr(
            "seq",
            *passthrough_cols,
            f"inline(coalesce({merged_items_sql}, order_items)) AS (id, demand)",
        )
    )


def enrich_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``price``, ``currency`` and ``supply`` (the opening stock) from the catalog.

    A null price or inventory defaults to 0, so ``supply`` is null only for ids missing from the catalog.
    """
    catalog_entries = catalog.selectExpr(
        "id",
        "coalesce(price, 0BD) AS price",
        "currency",
        "coalesce(inventory, 0) AS supply",
    )
    return lookup(lines, catalog_entries, "id", "seq", "left")


def find_unmatched_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the lines whose commodity is missing from the catalog."""
    return lines.join(catalog, "id", "left_anti")


def check_opening_stock(enriched_demand: DataFrame) -> DataFrame:
    """Check each order independently against the opening stock, given enriched `aggregate_order_demand` output."""
    return aggregate_by(
        enriched_demand,
        ["seq"],
        commodities="int(count(1))",
        unknown_ids="int(count_if(supply IS NULL))",
        short_ids="int(count_if(demand > supply))",
        missing_units="sum(IF(demand > supply, demand - supply, 0))",
        fits="bool_and((demand <= supply) IS TRUE)",
    )
