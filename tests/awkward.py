"""A small shop dataset dense in edge cases: ties, nulls, duplicates, extreme values and low stock.

All data is synthetic, including the intentionally malformed payloads and documents.
"""

from datetime import timedelta
from decimal import Decimal
from random import Random

from tests.builders import RATES, timestamp_at, payload, write_tables

USERS = ["ann", "ann", "ann", "Ann", "ann ", "", "bo", "gäst", "gäst", "Ａ", "📦"]
PAYMENT_CURRENCIES = ["RMB", "RMB", "CNY", "USD", "USD", "JPY", "EUR", "EUR", "usd", ""]
COMMODITY_IDS = [*range(1, 31), -4, 0, 2**62]
UNKNOWN_COMMODITY_IDS = [-9, 77, 78]

MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "{}",
    "[]",
    '{"user_id":"ann","initiator":"RMB","time":1,"items":[{"id":"1","number":1}',
    '{"user_id":"ann","initiator":"RMB","time":1,"items":[]} trailing',
    '{"user_id":"ann","initiator":"RMB","time":1.0,"items":[]}',
    '{"user_id":"ann","initiator":"RMB","time":1,"items":[null]}',
    '{"user_id":"ann","initiator":"RMB","time":1,"items":{"id":1,"number":1}}',
    '{"user_id":"ann","initiator":"RMB","time":1,"items":[{"id":"x","number":-1}]}',
    '{"user_id":"ann","initiator":"RMB","time":1,"items":[{"id":1,"number":2147483648}]}',
    '{"items":[{"number":"2","id":"007"}],"time":"-5","initiator":"JPY","user_id":12,"x":{"y":[]}}',
]
RATE_DOCS = [
    RATES,
    '{"RMB":1.3728,"USD":9.6439,"JPY":6.8444e-2,"EUR":"10.6974","CNY":"5"}',
    '{"RMB":" 1.4000005 ","USD":"0","JPY":"0.070001","EUR":"1.07E+1"}',
    '{"RMB":"1.4","USD":"10","JPY":"0.07","EUR":"10,7"}',
    '{"RMB":"1.333333","USD":"999999.999999","JPY":"0.000001","EUR":"7.777777"}',
    None,
    RATES,
]


def write_edge_case_tables(folder, seed=7):
    rng = Random(seed)
    choice = rng.choice

    def random_timestamp(progress):
        """Generate a timestamp on a coarse grid so that ties and exact boundary values are common."""
        half_hours = int(progress * 480) + choice([0, 0, 0, 0, 1, -1, -60, 12])
        return timestamp_at(
            minutes=30 * half_hours,
            microseconds=choice([0, 0, 0, 1, 2_999_999, 3_000_000]),
        )

    def random_price():
        base_price = Decimal(rng.randrange(1, 99_999)) / 100
        return choice([base_price] * 8 + [None, Decimal(0), -base_price])

    def random_items():
        keys = [
            choice(COMMODITY_IDS[:5] * 9 + COMMODITY_IDS * 2 + UNKNOWN_COMMODITY_IDS)
            for _ in range(choice([0, 1, 1, 2, 2, 3, 5]))
        ]
        if rng.random() < 0.04:
            keys = rng.sample(COMMODITY_IDS, 27)
        return [(key, choice([0, 1, 1, 1, 2, 3, 7] * 12 + [2**31 - 1])) for key in keys]

    def random_rid(index):
        return choice(
            [f"r{index}"] * 5 + [f"r{index - 1}", f"R{index}", None, "", "undefined"]
        )

    queued_orders, raw_orders, offsets = [], [], {0: 2**40 - 30, 1: 0, 5: 16_370}
    for index in range(400):
        arrival_ts = random_timestamp(index / 400)
        line_items = random_items()
        line_items += choice([[]] * 40 + [[None], [(None, 1)], [(1, None)], [(1, -1)]])
        order_time = int(arrival_ts.timestamp() * 1000) + choice(
            [0, -1, -90_000_000, 90_000_000]
        )
        order_time = choice([order_time] * 9 + [0, 2**63 - 1, -(2**63)])
        queued_orders.append(
            (
                index**3 - 50,
                random_rid(index),
                arrival_ts,
                choice(USERS),
                choice(PAYMENT_CURRENCIES),
                order_time,
                line_items,
            )
        )

        partition = choice([0, 0, 1, 5])
        offsets[partition] += choice([1, 1, 1, 2, 70])
        body = choice(
            [
                payload(
                    choice(USERS),
                    choice(PAYMENT_CURRENCIES),
                    random_items(),
                    order_time,
                )
            ]
            * 80
            + MALFORMED_PAYLOADS
        )
        raw_orders += [
            (random_rid(index), body, partition, offsets[partition], arrival_ts)
        ] * choice([1] * 6 + [2, 5])

    changes = []
    for change_id in range(-3, 120):
        update_values = (
            choice([None, 0, 4, 30, -12]),
            choice([None, random_price()]),
            choice([None] * 4 + ["USD", "KRW"]),
        )
        change = (
            change_id * 3,
            choice(COMMODITY_IDS[:3] * 6 + COMMODITY_IDS + [77]),
            random_timestamp(rng.random()),
            *update_values,
        )
        correction = (change_id * 3 + 1, *change[1:3], None, random_price(), None)
        changes += choice([[change]] * 4 + [[change, change], [change, correction]])

    past_results = []
    for number in range(3150, 3300):
        result_id = choice(
            [str(number)] * 9 + [f"00{number}", str(number - 1), "fix-1", "9" * 19, "٣"]
        )
        paid = Decimal(choice(["5.00", "5.00", "0.00", "-3.10", "12.34", "90000.01"]))
        result_row = (
            result_id,
            choice(USERS),
            choice(PAYMENT_CURRENCIES),
            choice([1, 1, 1, 0]),
            paid,
        )
        past_results += [result_row] * choice([1] * 8 + [0, 2])

    delays = [
        timedelta(seconds=seconds) for seconds in (0, 1, 50, -50, 50.000001, 9000)
    ]
    opened_ts_by_rid = {
        row[0]: row[4] - choice(delays)
        for row in raw_orders
        if row[0] is not None and choice([0, 1, 1, 1])
    }
    opened_ts_by_rid |= {f"unsent{index}": random_timestamp(0.5) for index in range(9)}

    tables = {
        "queued_orders": queued_orders,
        "raw_orders": raw_orders,
        "commodity": [
            (key, random_price(), choice([*PAYMENT_CURRENCIES, None]), stock)
            for key, stock in zip(
                COMMODITY_IDS, [2**40, 60, 90, 900, 40, None, 0, -2, *range(1, 50, 2)]
            )
        ],
        "commodity_changes": changes,
        "rate_docs": [
            (timestamp_at(hours=3 + 28 * cycle + hour), doc)
            for cycle in range(8)
            for hour, doc in zip([0, 7, 14, 18, 19, 24, 24.5], RATE_DOCS)
            if cycle == 5 or "999999" not in (doc or "")
        ],
        "past_results": past_results,
        "opening_totals": list(
            zip(
                ["RMB", "USD", "JPY", "EUR", "usd", "CHF", "GBP"],
                [" 3.5743756E7 ", "0.005", "1e28", "12,5", "", None, "-0.0"],
            )
        ),
        "reply_slots": [
            (rid, opened_ts, choice([None] * 6 + ["-1", "17"]))
            for rid, opened_ts in opened_ts_by_rid.items()
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return write_tables(folder, **tables)
