"""Tests for parsing orders, exchange rates and numbers. All payloads, including malformed ones, are synthetic."""

from decimal import Decimal
from fractions import Fraction
from random import Random

from pyspark.sql import functions as F

from tests.builders import RATES, START, timestamp_at, frame, payload
from tests.by_hand import round_half_up
from tests.compare import assert_same_rows, collect_rows
from tillworks.functions.money import convert_currency
from tillworks.functions.parsing import parse_decimal
from tillworks.operators.decoding import decode
from tillworks.operators.rates import HOURLY_BUCKETS, build_rate_history, with_rates
from tillworks.sources.topic import to_order_messages


def make_order_payload(time="1", commodity='"7"', number="2", extra=""):
    line = f'{{"id":{commodity},"number":{number}}}'
    return f'{{"user_id":"u","initiator":"RMB","time":{time},"items":[{line}]{extra}}}'


PAYLOADS_BY_ERROR = {
    None: [
        make_order_payload(),
        make_order_payload(time='"-1"', commodity="7", number='"2"'),
        make_order_payload(commodity=f'"{7:030}"'),
        make_order_payload(commodity=r'"7"', extra=',"client":{"items":5},"note":"}]"'),
        f" \n{make_order_payload()}\r\n",
    ],
    "malformed": [
        None,
        "",
        "{bad",
        "7",
        f"[{make_order_payload()}]",
        make_order_payload()[:-1],
        make_order_payload() + "}",
        make_order_payload() + "]",
        make_order_payload() * 2,
        f"{make_order_payload()},{make_order_payload()}",
        f"{make_order_payload()},{make_order_payload()}]",
        f"{make_order_payload()},0] junk",
        make_order_payload(extra=',"note":[1,}'),
    ],
    "missing_field": [
        "{}",
        make_order_payload().replace("user_id", "User_id"),
        make_order_payload(time="1.0"),
        make_order_payload(time='"1 "'),
        make_order_payload(time=str(2**63)),
        make_order_payload(number="null"),
        make_order_payload().replace("[", "[3,"),
        make_order_payload().replace("[", "").replace("]", ""),
    ],
    "bad_item_id": [
        make_order_payload(commodity=text, number="-1")
        for text in (
            '""',
            '"+7"',
            '" 7"',
            r'"7\n"',
            "7.0",
            "7e0",
            '"７"',
            "true",
            "[7]",
            2**63,
        )
    ],
    "bad_quantity": [
        make_order_payload(number=text) for text in ("-1", "2.0", '"two"', 2**31, "{}")
    ],
}


def test_decode_reports_first_applicable_error(spark):
    cases = [
        (text, error)
        for error, payloads in PAYLOADS_BY_ERROR.items()
        for text in payloads
    ]
    decoded_df = decode(
        spark.createDataFrame([(text,) for text, _ in cases], "payload string")
    )
    assert_same_rows(collect_rows(decoded_df.select("payload", "fault")), cases)
    lines_df = decoded_df.selectExpr("inline(order_items)")
    assert collect_rows(lines_df) == [(7, 2)] * len(PAYLOADS_BY_ERROR[None])


def test_filter_does_not_reparse_payload(spark):
    decoded_df = decode(spark.range(1).selectExpr("string(id) AS payload"))
    plan = (
        decoded_df.filter("fault IS NULL AND user_id = 'u'")
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    assert plan.toString().count("from_json(") == 1


def test_items_are_cast_without_higher_order_functions(spark):
    decoded_df = decode(spark.range(1).selectExpr("string(id) AS payload"))
    assert (
        "lambdafunction"
        not in decoded_df._jdf.queryExecution().optimizedPlan().toString()
    )


def test_error_precedence_is_independent_of_line_order(spark):
    errors_by_items = {
        (("-1", "-0"), ("007", str(2**31 - 1))): None,
        (("1", str(2**31)), ("2", "1")): "bad_quantity",
        (("1", "1"), ("2", "+1")): "bad_quantity",
        (("1", "-2"), ("2", "1")): "bad_quantity",
        (("1", "x"), ("1-2", "1")): "bad_item_id",
        (("1", "-"), ("-", "1")): "bad_item_id",
        (("x", "1"), ("2", None)): "missing_field",
    }
    cases = [
        (payload("u", "RMB", items), error) for items, error in errors_by_items.items()
    ]
    decoded_df = decode(
        spark.createDataFrame([(text,) for text, _ in cases], "payload string")
    )
    assert_same_rows(collect_rows(decoded_df.select("payload", "fault")), cases)
    assert collect_rows(decoded_df.selectExpr("inline(order_items)")) == [
        (-1, 0),
        (7, 2**31 - 1),
    ]


def test_converts_kafka_records_to_order_messages(spark):
    records_df = spark.createDataFrame(
        [
            ("clé".encode(), b"{}", "orders", 3, 9, START),
            (None, None, "orders", 3, 10, START),
        ],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    assert collect_rows(to_order_messages(records_df)) == [
        ("clé", "{}", 3, 9, START),
        (None, None, 3, 10, START),
    ]


def test_rates_parse_to_exact_decimals_or_null(spark):
    cases = {
        '"1.2345675"': Decimal("1.234568"),
        "1.00000049999999999999": Decimal("1.000000"),
        '" 2E-3 "': Decimal("0.002"),
        "0": 0,
        '"0e50"': 0,
        '"1e-999999999"': 0,
        '"999999.9999995"': None,
        '"1e999999999"': None,
        '"10,7"': None,
        '"NaN"': None,
        "null": None,
        "[1]": None,
    }
    docs = [
        (timestamp_at(hours=i), RATES.replace('"2.0"', text))
        for i, text in enumerate(cases)
    ]
    rate_history_df = build_rate_history(frame(spark, "rate_docs", docs)).orderBy(
        "valid_from"
    )
    assert collect_rows(rate_history_df.select("rates.RMB", "rates.USD")) == [
        (rate, None if rate is None else 12) for rate in cases.values()
    ]


def test_rate_document_with_trailing_content_yields_null_rates(spark):
    docs = [
        (timestamp_at(hours=i), RATES + suffix)
        for i, suffix in enumerate([",1]", "]", ',"x"] more', " x"])
    ]
    assert (
        collect_rows(
            build_rate_history(frame(spark, "rate_docs", docs)).select("rates")
        )
        == [(None,)] * 4
    )


def test_rates_remain_valid_until_next_document_regardless_of_gap(spark):
    start_times = [
        timestamp_at(days=-30_000),
        timestamp_at(),
        timestamp_at(microseconds=1),
        timestamp_at(hours=HOURLY_BUCKETS),
        timestamp_at(days=4000),
    ]
    arrival_times = [
        start + (timestamp_at(microseconds=offset) - START)
        for start in start_times
        for offset in (-1, 0, 10**15)
    ]
    orders_df = spark.createDataFrame(
        [(ts, "RMB") for ts in arrival_times], "arrival_ts timestamp, initiator string"
    )
    rate_history_df = build_rate_history(
        frame(spark, "rate_docs", [(start, RATES) for start in start_times])
    )
    assert_same_rows(
        collect_rows(
            with_rates(orders_df, rate_history_df).select("arrival_ts", "valid_from")
        ),
        [
            (ts, max((start for start in start_times if start <= ts), default=None))
            for ts in arrival_times
        ],
    )


def test_currency_conversion_rounds_half_up_once(spark):
    rng, cases = Random(5), []
    for _ in range(300):
        unscaled_rate = rng.choice([2, 6, rng.randrange(1, 10**12)])
        midpoint = (2 * rng.randrange(-(10**12), 10**12) + 1) * unscaled_rate // 2
        cases += [
            (Decimal(f"{midpoint + offset}e-8"), Decimal(f"{unscaled_rate}e-6"))
            for offset in (-1, 0, 1)
        ]
    amounts_df = spark.createDataFrame(
        cases, "amount decimal(38,8), rate decimal(12,6)"
    )
    assert [
        converted
        for (converted,) in collect_rows(
            amounts_df.select(convert_currency("amount", "rate"))
        )
    ] == [round_half_up(Fraction(amount) / Fraction(rate), 2) for amount, rate in cases]


def test_parse_decimal_handles_varied_numeric_formats(spark):
    cases = {
        "3.5E7": 35_000_000,
        " -0.005 ": Decimal("-0.01"),
        "5.": 5,
        "1e28": None,
        "5f": None,
    }
    input_df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert (
        dict(
            collect_rows(
                input_df.select("text", parse_decimal(F.col("text"), "decimal(30,2)"))
            )
        )
        == cases
    )
