"""Column expressions over an order's nested ``order_items``."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def get_item_error() -> Column:
    """Return the validation error code for the order's line items, or null if they are valid.

    Nulls sort first, so checking the first sorted element is enough. Unlike a higher-order function,
    this supports codegen. ``array_contains`` returns false only for arrays without nulls, which
    lets valid orders skip the sort.
    """
    return F.expr(
        """CASE WHEN order_items IS NULL OR size(order_items) = 0 THEN NULL
                WHEN NOT array_contains(order_items.id, -1) AND NOT array_contains(order_items.number, -1)
                     AND array_min(order_items.number) >= 0 THEN NULL
                WHEN get(sort_array(order_items.id), 0) IS NULL THEN 'bad_item_id'
                WHEN (get(sort_array(order_items.number), 0) >= 0) IS NOT TRUE THEN 'bad_quantity' END"""
    )


def sort_items() -> Column:
    """Sort line items into stock check order: by id, then by original position (``pos``)."""
    return F.expr(
        "sort_array(transform(order_items, (item, pos) -> "
        "named_struct('id', item.id, 'pos', pos, 'number', item.number)))"
    )


def total_units() -> Column:
    """Sum the requested quantity across all line items."""
    return F.expr("aggregate(order_items, 0L, (units, item) -> units + item.number)")


def format_order() -> Column:
    """Format the order as the single-line string that operators search for in the audit trail."""
    # Format strings for a single line item and for the whole order.
    line_format = "{ id: %s, number: %s }"
    order_format = "{ user_id: %s, initiator: %s, time: %s, items: [%s] }"
    formatted_lines = F.transform(
        sort_items(), lambda item: F.format_string(line_format, item.id, item.number)
    )
    return F.format_string(
        order_format,
        "user_id",
        "initiator",
        "order_time",
        F.array_join(formatted_lines, ", "),
    )
