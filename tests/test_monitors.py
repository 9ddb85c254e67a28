"""Test that streaming monitors avoid data loss and double counting when a batch fails or is redelivered."""

import pytest

from tests.by_hand import ReferenceJobs
from tests.compare import assert_same_rows, collect_rows
from tillworks.sources import store as store_module
from tillworks.sources.store import Store
from tillworks.sources.tables import read_table
from tillworks.streaming import demand_monitors, topic_monitors
from tillworks.streaming.batches import TRIGGER_NO_DELAY
from tillworks.streaming.replay import Replay, run_replay

MONITORS = {
    "stream_first_requests": (
        "raw_orders",
        topic_monitors.start_request_tracking,
        topic_monitors.current_requests,
    ),
    "stream_user_sessions": (
        "queued_orders",
        demand_monitors.start_session_tracking,
        demand_monitors.current_sessions,
    ),
}


@pytest.mark.parametrize("step", [1, -1], ids=["slots first", "messages first"])
def test_timeouts_are_independent_of_stream_arrival_order(
    spark, awkward_dir, tmp_path, monkeypatch, step
):
    monkeypatch.setattr(store_module, "BROADCAST_BYTES", 0)
    input_dfs = (
        read_table(spark, awkward_dir, name) for name in ("reply_slots", "raw_orders")
    )
    slots, messages = (Replay(df.selectExpr("*", "0 AS period")) for df in input_dfs)
    store = Store(spark, str(tmp_path))
    for replay in (slots, messages)[::step]:
        query = topic_monitors.start_timeout_monitor(
            slots.stream, messages.stream, store, TRIGGER_NO_DELAY
        )
        run_replay(query, replay)
    expected = ReferenceJobs(awkward_dir).stream_request_timeouts()
    assert_same_rows(
        collect_rows(topic_monitors.read_current_timeouts(store)), expected
    )


def test_demand_window_parallelism_scales_with_pane_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(demand_monitors, "PANE_BYTES_PER_TASK", 4096)
    panes_df = spark.range(40_000).selectExpr(
        "timestamp_seconds(id % 2 * 21600) AS start",
        "xxhash64(id div 2) AS id",
        "1L AS orders",
        "2L AS units",
    )
    store = Store(spark, str(tmp_path))
    store.commit({demand_monitors.DEMAND_PANES: panes_df})
    windows_df = demand_monitors.read_current_demand(store).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [
        size for _, size in collect_rows(windows_df.groupBy("task").count())
    ]
    assert sum(partition_sizes) == 5 * 20_000
    assert max(partition_sizes) < 4000
