"""Tests for ML models and approximate jobs, using datasets large enough to measure accuracy."""

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests import quality
from tests.builders import RATES, START, timestamp_at, write_tables
from tests.by_hand import ReferenceJobs
from tests.compare import assert_same_rows, collect_rows
from tillworks.jobs import discover_jobs
from tillworks.learning.anomalies import flag_unusual_orders


@pytest.fixture(scope="module")
def shop(data_root):
    return ReferenceJobs(f"{data_root}/sf0.01")


@pytest.fixture(scope="module")
def other_future(shop, tmp_path_factory):
    """Copy the dataset, dropping every second order in the holdout period, and return its path."""
    data_dir = tmp_path_factory.mktemp("other-future")
    last_train_seq = max(
        order.seq for order in shop.queue if order.day < quality.CUTOFF
    )
    for name in ("queued_orders", "commodity", "rate_docs"):
        table = pq.read_table(f"{shop.data_dir}/{name}.parquet")
        if name == "queued_orders":
            seq = pc.field("seq")
            table = table.filter(
                (seq <= last_train_seq) | (pc.bit_wise_and(seq, 1) == 0)
            )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_flags_overspending_in_currency_without_payment_history(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        commodity=[(1, 5, "RMB", 99), (2, 90_000, "RMB", 99)],
        rate_docs=[(START, RATES)],
        past_results=[(str(n), "u", "RMB", 1, 3 + n % 5) for n in range(20)],
        queued_orders=[(key, None, START, "u", "JPY", 0, [(key, 1)]) for key in (1, 2)],
    )
    assert collect_rows(
        flag_unusual_orders(spark, data_dir).select("seq", "flags")
    ) == [(2, "overspending")]


def test_segments_have_low_within_cluster_variance(spark, shop):
    segments_df = discover_jobs()["segment_users"](spark, shop.data_dir)
    assert quality.segment_users(shop, collect_rows(segments_df)) is not None


@pytest.mark.parametrize(
    "name",
    ["approx_buyers_per_commodity", "approx_weekly_users", "approx_hot_commodities"],
)
def test_sketches_stay_within_error_bounds_at_high_cardinality(spark, tmp_path, name):
    orders = [
        (
            n,
            None,
            timestamp_at(seconds=20 * n),
            f"u{n % 25_000}",
            "RMB",
            0,
            [(n, 1), (-(n % 400) // 3 % -120, 1)],
        )
        for n in range(40_000)
    ]
    data_dir = write_tables(tmp_path, queued_orders=orders)
    rows = collect_rows(discover_jobs()[name](spark, data_dir))
    assert rows
    getattr(quality, name)(ReferenceJobs(data_dir), rows)


def test_flags_injected_anomalies_but_not_regular_bulk_buyer(spark, tmp_path):
    catalog = [
        (1, 1, "RMB", 10**7),
        (2, 1, "RMB", 15),
        (3, 1, "GBP", 10**7),
        (4, 9000, "RMB", 99),
    ]
    normal_orders = [(f"u{n % 4}", [(1, 1 + n % 3)]) for n in range(800)] + [
        ("bulk", [(1, 200)])
    ] * 20
    anomalies = {
        "mistyped_quantity,overspending": ("u0", [(1, 2222)]),
        "hoarding": ("u1", [(2, 12)]),
        "free_lines": ("u2", [(3, 12)]),
        "overspending": ("u3", [(4, 1)]),
    }
    data_dir = write_tables(
        tmp_path,
        commodity=catalog,
        rate_docs=[(START, RATES)],
        past_results=[
            (str(n), user, "RMB", 1, items[0][1] * (1 + n % 5))
            for n, (user, items) in enumerate(normal_orders)
        ],
        queued_orders=[
            (n, None, START, user, "RMB", 0, items)
            for n, (user, items) in enumerate([*anomalies.values(), *normal_orders])
        ],
    )
    flagged_df = flag_unusual_orders(spark, data_dir).select("seq", "flags")
    assert_same_rows(collect_rows(flagged_df), enumerate(anomalies))
