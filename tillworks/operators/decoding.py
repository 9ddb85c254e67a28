"""Decode JSON order messages into typed, nested order columns."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.items import get_item_error
from tillworks.functions.parsing import (
    JSON_SENTINEL,
    is_json_object,
    evaluate_once,
    parse_integer,
    wrap_with_sentinel,
)

# Producers send both quoted and unquoted numbers, so every leaf field is first parsed as a string.
RAW_ORDER_SCHEMA = "user_id string, initiator string, time string, items array<struct<id: string, number: string>>"
ORDER_ITEMS_TYPE = "array<struct<id: bigint, number: int>>"


def decode(messages: DataFrame) -> DataFrame:
    """Parse each payload and add ``user_id``, ``initiator``, ``order_time``, ``order_items`` and ``fault``.

    Invalid messages are retained with null order columns and the first applicable error in ``fault``:
    ``malformed``, ``missing_field``, ``bad_item_id`` or ``bad_quantity``.
    """
    # Operate on whole arrays: a higher-order function over the items would disable whole-stage codegen.
    ids = F.col("_sent.items.id")
    quantities = F.col("_sent.items.number")
    typed_columns = {
        "user_id": F.col("_sent.user_id"),
        "initiator": F.col("_sent.initiator"),
        "order_time": parse_integer(F.col("_sent.time")),
        "order_items": F.col("_sent.items").try_cast(ORDER_ITEMS_TYPE),
    }
    is_fully_parsed = F.expr(f"get(_parsed, 1).user_id <=> '{JSON_SENTINEL}'")
    has_missing_field = F.expr(
        "_sent.user_id IS NULL OR _sent.initiator IS NULL OR order_time IS NULL OR _sent.items IS NULL"
    )
    provisional_fault = (
        F.when(~is_fully_parsed | has_missing_field, "missing_field")
        .when(_has_only_integer_chars(F.concat(ids, quantities)), F.col("_item_fault"))
        .when(
            F.get(F.sort_array(F.concat(ids, quantities)), 0).isNull(), "missing_field"
        )
        .when(
            ~_has_only_integer_chars(ids) | F.expr("_item_fault = 'bad_item_id'"),
            "bad_item_id",
        )
        .otherwise("bad_quantity")
    )
    # Re-parse a payload only if the first parse was incomplete or a required field is missing.
    is_malformed = F.expr("fault <=> 'missing_field'") & ~is_json_object("payload")
    parsed = F.from_json(
        F.expr(wrap_with_sentinel("payload", json.dumps({"user_id": JSON_SENTINEL}))),
        f"array<struct<{RAW_ORDER_SCHEMA}>>",
    )
    order_fields_sql = ", ".join(
        f"IF(fault IS NULL, {name}, NULL) AS {name}" for name in typed_columns
    )
    return (
        messages.withColumn("_parsed", evaluate_once(parsed))
        .withColumn("_sent", F.get("_parsed", 0))
        .withColumns(typed_columns)
        .withColumn("_item_fault", get_item_error())
        .withColumn("fault", provisional_fault)
        .withColumn(
            "fault", F.when(is_malformed, "malformed").otherwise(F.col("fault"))
        )
        # The generator blocks predicate pushdown, which would duplicate the parsing in each downstream filter.
        .selectExpr(
            *messages.columns, f"inline(array(struct(fault, {order_fields_sql})))"
        )
    )


def _has_only_integer_chars(strings: Column) -> Column:
    """Check that all strings are non-null with only digits and minus signs, so a cast accepts only integers."""
    return ~F.array_join(strings, "", "null").rlike("[^0-9-]")
