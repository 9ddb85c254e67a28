"""Settlement tests against a manually calculated scenario, covering relational input and late data."""

import json
from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    CATALOG,
    RATES,
    SCENARIO,
    SCENARIO_TOTALS,
    START,
    timestamp_at,
    frame,
    make_message,
    write_scenario,
)
from tests.compare import assert_same_rows, collect_rows
from tillworks.operators.rates import fixed_rates, build_rate_history
from tillworks.plans.settlement import collect_from_relational_orders, settle_through
from tillworks.sources.tables import read_table


@pytest.fixture
def rates(spark):
    return build_rate_history(frame(spark, "rate_docs", [(START, RATES)]))


@pytest.fixture
def batch(spark):
    return partial(frame, spark, "raw_orders")


def test_relational_settlement_matches_nested_settlement(spark):
    invalid_orders = [("RMB", [(2, 1), (None, 1)]), ("RMB", [(2, 1), (2, -1)])]
    queue = list(enumerate(invalid_orders + SCENARIO))
    orders_df = spark.createDataFrame(
        [(seq, order[0]) for seq, order in queue], "seq bigint, initiator string"
    )
    lines = [(seq, *item) for seq, order in queue for item in order[1]] + [(-1, 1, 5)]
    report_df = collect_from_relational_orders(
        orders_df,
        spark.createDataFrame(lines, "seq bigint, id bigint, number int"),
        frame(spark, "commodity", CATALOG),
        fixed_rates(json.loads(RATES)),
    )
    rows_by_currency = {row[0]: row[1:] for row in collect_rows(report_df)}
    assert {
        currency: row[-1] for currency, row in rows_by_currency.items()
    } == SCENARIO_TOTALS | {"GBP": 0}
    assert (rows_by_currency["RMB"][:3], rows_by_currency["GBP"][:3]) == (
        (1, 0, 2),
        (0, 1, 1),
    )


def test_late_message_is_settled_on_first_open_day(spark, tmp_path):
    on_time_message = make_message(2, "USD", [(1, 1)])
    late_message = make_message(1, "USD", [(1, 2)])
    for day, messages in (
        (18, [on_time_message]),
        (19, [on_time_message, late_message]),
    ):
        data_dir = write_scenario(tmp_path / f"in{day}", raw_orders=messages)
        closings_df = settle_through(spark, data_dir, str(tmp_path), date(2025, 3, day))
    assert_same_rows(
        collect_rows(
            closings_df.selectExpr(
                "day(day)", "units_sold", "closing_units", "last_result_id"
            )
        ),
        [(18, 1, 24, 1), (19, 2, 22, 2)],
    )
