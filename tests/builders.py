"""Helpers that build small input tables for tests. All users, orders and amounts are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
TIME = pa.timestamp("us", "UTC")
PRICE = pa.decimal128(12, 2)
ITEMS = pa.list_(pa.struct({"id": LONG, "number": INT}))

COLUMNS = {
    "raw_orders": dict(
        rid=TEXT, payload=TEXT, msg_partition=INT, msg_offset=LONG, arrival_ts=TIME
    ),
    "queued_orders": dict(
        seq=LONG,
        rid=TEXT,
        arrival_ts=TIME,
        user_id=TEXT,
        initiator=TEXT,
        order_time=LONG,
        order_items=ITEMS,
    ),
    "commodity": dict(id=LONG, price=PRICE, currency=TEXT, inventory=LONG),
    "commodity_changes": dict(
        change_id=LONG,
        commodity_id=LONG,
        changed_ts=TIME,
        added=LONG,
        price=PRICE,
        currency=TEXT,
    ),
    "rate_docs": dict(valid_from=TIME, doc=TEXT),
    "past_results": dict(
        id=TEXT, user_id=TEXT, initiator=TEXT, success=INT, paid=pa.decimal128(20, 2)
    ),
    "opening_totals": dict(initiator=TEXT, total=TEXT),
    "reply_slots": dict(rid=TEXT, opened_ts=TIME, reply=TEXT),
}

START = datetime(2025, 3, 18, tzinfo=UTC)
RATES = '{"RMB":"2.0","USD":"12.0","JPY":"0.15","EUR":"9.0"}'


def timestamp_at(**offset):
    return START + timedelta(**offset)


def payload(user_id, initiator, items, time=0):
    line_items = [
        {"id": str(commodity_id), "number": quantity}
        for commodity_id, quantity in items
    ]
    return json.dumps(
        {"user_id": user_id, "initiator": initiator, "time": time, "items": line_items}
    )


def arrow_table(name, rows):
    columns = COLUMNS[name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def frame(spark, name, rows):
    return spark.createDataFrame(arrow_table(name, rows))


def write_tables(folder, **tables):
    """Write every input table to ``folder`` as Parquet. Omitted tables are written with no rows."""
    folder.mkdir(exist_ok=True)
    for name in COLUMNS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


# Hand-calculated scenario: each order lists its currency, line items, expected status and expected payment.
CATALOG = [
    (1, Decimal("10.00"), "USD", 5),
    (2, Decimal("100.00"), "RMB", 3),
    (3, Decimal("1000.00"), "JPY", 10),
    (10, Decimal("4.00"), "EUR", 1),
    (11, Decimal("6.00"), "CNY", 4),
    (12, Decimal("5.00"), "GBP", 2),
]
SCENARIO = [
    ("RMB", [(1, 2), (2, 1)], "accepted", Decimal("220.00")),
    ("USD", [(10, 2), (1, 3)], "rejected", 0),
    ("EUR", [(1, 3)], "accepted", Decimal("40.00")),
    ("USD", [(3, 6), (3, 6)], "rejected", 0),
    ("CNY", [(3, 4), (3, 1)], "accepted", Decimal("375.00")),
    ("JPY", [], "accepted", 0),
    ("USD", [(2, 1), (99, 1)], "rejected", 0),
    ("USD", [(10, 5), (2, 9)], "rejected", 0),
    ("GBP", [(11, 1)], "error", None),
    ("GBP", [(11, 9)], "rejected", 0),
    ("USD", [(12, 1), (11, 4)], "accepted", Decimal("4.00")),
    ("JPY", [(10, 1), (1, 0)], "accepted", Decimal("240.00")),
    ("EUR", [(2, 1)], "accepted", Decimal("22.22")),
]
SCENARIO_REPLIES = "1 2 3 4 5 6 7 8 -1 9 10 11 12".split()
SCENARIO_STOCK = {1: 0, 2: 1, 3: 5, 10: 0, 11: 0, 12: 1}
SCENARIO_TOTALS = {
    "CNY": 375,
    "EUR": Decimal("62.22"),
    "JPY": 240,
    "RMB": 220,
    "USD": 4,
}


def make_message(offset, initiator, items):
    return (
        f"r{offset}",
        payload(f"u{offset}", initiator, items),
        0,
        offset,
        timestamp_at(seconds=offset),
    )


SCENARIO_MESSAGES = [
    make_message(offset, *order[:2]) for offset, order in enumerate(SCENARIO, 1)
]


def write_scenario(folder, **tables):
    default_tables = {
        "raw_orders": SCENARIO_MESSAGES,
        "commodity": CATALOG,
        "rate_docs": [(START, RATES)],
    }
    return write_tables(folder, **default_tables | tables)
