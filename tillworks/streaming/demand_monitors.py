"""Streaming jobs that monitor demand from decoded orders, before stock is allocated.

None uses a watermark, because late orders must still be counted.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.clock import HOUR, MICROS_PER_SECOND, MINUTE
from tillworks.operators.grouping import aggregate_by
from tillworks.operators.lines import (
    aggregate_order_demand,
    explode_order_lines,
    filter_valid_orders,
)
from tillworks.operators.running import with_preceding_aggregates
from tillworks.scratch import checkpoint, materialize_with_metric
from tillworks.sources.store import Store, Table
from tillworks.sources.tables import read_table
from tillworks.streaming.batches import (
    TRIGGER_EVERY_3_SECONDS,
    Trigger,
    commit_each_batch,
)
from tillworks.streaming.replay import Replay, create_empty_store, replay_with_restart

DEMAND_WINDOW, DEMAND_SLIDE = 24 * HOUR, 6 * HOUR
# A pane takes a few bytes on disk, but a few hundred in task memory once expanded into its windows.
PANE_BYTES_PER_TASK = 2 * 2**20
SESSION_GAP_MINUTES = 30
# With this many counters, an estimate is off by at most about 0.02% of all lines.
MAX_TRACKED_ITEMS = 10_000
MIN_HOT_SHARE = 0.003

STATE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

DEMAND_PANES = Table(
    "demand_panes",
    "start timestamp, id bigint, orders bigint, units bigint, largest_demand bigint",
    key=("start", "id"),
)
ACTIVITY = Table(
    "user_activity",
    "user_id string, start timestamp, session_start timestamp, session_end timestamp, "
    "orders bigint, line_count bigint, first_seq bigint",
    key=("user_id", "start"),
)
REQUESTED = Table(
    "requested",
    "id bigint, requested bigint",
    key=("id",),
    merge={"requested": "sum(requested)"},
)
ALERTS = Table(
    "alerts",
    "id bigint, alert string, seq bigint, arrival_ts timestamp, requested bigint",
)
LINE_SKETCH = Table(
    "line_sketch",
    "counters int, total_lines bigint, sketch struct<sketch: binary, maxItemsTracked: int, "
    "itemDataType: bigint, itemDataTypeDDL: string>",
    key=("counters",),
    merge={
        "total_lines": "sum(total_lines)",
        "sketch": f"approx_top_k_combine(sketch, {MAX_TRACKED_ITEMS})",
    },
)


def start_demand_monitor(
    orders: DataFrame, store: Store, trigger: Trigger = TRIGGER_EVERY_3_SECONDS
) -> StreamingQuery:
    """Aggregate commodity demand into tumbling panes of `DEMAND_SLIDE`, so an order updates one row, not four."""
    panes_df = aggregate_by(
        aggregate_order_demand(filter_valid_orders(orders), "arrival_ts"),
        [F.window("arrival_ts", f"{DEMAND_SLIDE} seconds"), "id"],
        orders="count(1)",
        units="sum(demand)",
        largest_demand="max(demand)",
    )
    return _upsert_windows(panes_df, DEMAND_PANES, store, trigger)


def read_current_demand(store: Store) -> DataFrame:
    """Roll up the stored panes into sliding-window demand per commodity.

    A commodity has at most four panes a day regardless of order volume, so panes are partitioned by commodity
    and exploded into windows only after that shuffle. Spark's ``window`` would shuffle the exploded rows again.
    """
    slide_us = DEMAND_SLIDE * MICROS_PER_SECOND
    start_exprs = (
        f"timestamp_micros(unix_micros(start) - {n * slide_us}L)"
        for n in range(DEMAND_WINDOW // DEMAND_SLIDE)
    )
    panes_df = store.read_by(DEMAND_PANES, "id", PANE_BYTES_PER_TASK)
    return aggregate_by(
        panes_df.selectExpr(
            "*", f"explode(array({', '.join(start_exprs)})) AS window_start"
        ),
        ["window_start", "id"],
        orders="sum(orders)",
        units="sum(units)",
        largest_demand="max(largest_demand)",
    )


def stream_commodity_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the queue through `start_demand_monitor`, and return the demand in each window."""
    return read_current_demand(
        _replay_queue(start_demand_monitor, spark, data_dir, output_dir)
    )


def start_session_tracking(
    orders: DataFrame, store: Store, trigger: Trigger = TRIGGER_EVERY_3_SECONDS
) -> StreamingQuery:
    """Aggregate each user's orders into panes as long as the session gap, so no pane spans two sessions.

    This spreads a high-volume user across many tasks and leaves at most 48 rows per user per day to merge.
    """
    panes_df = aggregate_by(
        orders,
        ["user_id", F.window("arrival_ts", f"{SESSION_GAP_MINUTES} minutes")],
        session_start="min(arrival_ts)",
        session_end="max(arrival_ts)",
        orders="count(1)",
        line_count="sum(size(order_items))",
        first_seq="min(seq)",
    )
    return _upsert_windows(panes_df, ACTIVITY, store, trigger)


def current_sessions(store: Store) -> DataFrame:
    """Sessionize each user's orders, starting a new session after a gap longer than `SESSION_GAP_MINUTES`."""
    user_window = "OVER (PARTITION BY user_id ORDER BY start)"
    gap_expr = (
        f"unix_micros(session_start) - unix_micros(lag(session_end) {user_window})"
    )
    max_gap_us = SESSION_GAP_MINUTES * MINUTE * MICROS_PER_SECOND
    panes_df = (
        store.read(ACTIVITY)
        .selectExpr("*", f"{gap_expr} AS pause")
        .selectExpr("*", f"count_if(pause > {max_gap_us}) {user_window} AS session")
    )
    return aggregate_by(
        panes_df,
        ["user_id", "session"],
        session_start="min(session_start)",
        session_end="max(session_end)",
        orders="sum(orders)",
        line_count="sum(line_count)",
        first_seq="min(first_seq)",
    ).drop("session")


def stream_user_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the queue through `start_session_tracking`, and return the sessions."""
    return current_sessions(
        _replay_queue(start_session_tracking, spark, data_dir, output_dir)
    )


def start_oversold_alerts(
    orders: DataFrame,
    store: Store,
    catalog: DataFrame,
    trigger: Trigger = TRIGGER_EVERY_3_SECONDS,
) -> StreamingQuery:
    """Alert once when cumulative demand reaches 80% of a commodity's stock, and once when it exceeds the stock.

    Orders must arrive in ascending ``seq`` order. Only commodities that cross a threshold within a batch
    have their orders sorted, to find the order that triggered the alert.
    """
    # The maximum units that can be requested without triggering each alert.
    thresholds_df = catalog.selectExpr(
        "id",
        "greatest(inventory - inventory div 5 - 1, 0) AS low",
        "greatest(inventory, 0) AS oversold",
    )

    def build_outputs(batch_df: DataFrame) -> dict[Table, DataFrame]:
        demand_df = checkpoint(
            aggregate_order_demand(filter_valid_orders(batch_df), "arrival_ts").filter(
                "demand > 0"
            )
        )
        batch_totals_df = aggregate_by(demand_df, ["id"], requested="sum(demand)")
        breaches_df, breach_count = materialize_with_metric(
            batch_totals_df.join(thresholds_df, "id")
            .join(
                store.lookup(REQUESTED, demand_df.select("id")).toDF("id", "before"),
                "id",
                "left",
            )
            .fillna(0, ["before"])
            .filter("""low - before BETWEEN 0 AND requested - 1
                   OR oversold - before BETWEEN 0 AND requested - 1""")
            .drop("requested")
        )
        if not breach_count:
            return {REQUESTED: batch_totals_df}
        alerts_df = (
            with_preceding_aggregates(
                demand_df.join(breaches_df, "id"),
                ["id"],
                ["seq"],
                earlier=(F.sum, "demand"),
            )
            .selectExpr(
                "*",
                "before + coalesce(earlier, 0) + demand AS requested",
                "stack(2, 'low', low, 'oversold', oversold) AS (alert, quiet_up_to)",
            )
            .filter("requested - demand <= quiet_up_to AND quiet_up_to < requested")
        )
        return {REQUESTED: batch_totals_df, ALERTS: alerts_df}

    return commit_each_batch(orders, store, trigger, build_outputs)


def stream_oversold_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the queue in order through `start_oversold_alerts`, and return the alerts."""
    start = partial(
        start_oversold_alerts, catalog=read_table(spark, data_dir, "commodity")
    )
    return _replay_queue(
        start, spark, data_dir, output_dir, Replay.in_queue_order
    ).read(ALERTS)


def start_hot_commodities(
    orders: DataFrame, store: Store, trigger: Trigger = TRIGGER_EVERY_3_SECONDS
) -> StreamingQuery:
    """Count order lines in a frequent-items sketch, whose size is independent of id cardinality."""

    def build_outputs(batch_df: DataFrame) -> dict[Table, DataFrame]:
        sketch_df = aggregate_by(
            explode_order_lines(filter_valid_orders(batch_df)),
            [F.lit(MAX_TRACKED_ITEMS).alias("counters")],
            total_lines="count(1)",
            sketch=f"approx_top_k_accumulate(id, {MAX_TRACKED_ITEMS})",
        )
        return {LINE_SKETCH: sketch_df}

    return commit_each_batch(orders, store, trigger, build_outputs)


def read_current_hot_commodities(store: Store) -> DataFrame:
    """Return the commodities estimated to account for at least `MIN_HOT_SHARE` of all order lines."""
    top_k_expr = f"approx_top_k_estimate(sketch, {round(2 / MIN_HOT_SHARE)})"
    return (
        store.read(LINE_SKETCH)
        .selectExpr(f"inline({top_k_expr}) AS (id, line_estimate)", "total_lines")
        .filter(f"line_estimate >= {MIN_HOT_SHARE} * total_lines")
    )


def approx_hot_commodities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the queue through `start_hot_commodities`, and return the hot commodities."""
    return read_current_hot_commodities(
        _replay_queue(start_hot_commodities, spark, data_dir, output_dir)
    )


def _upsert_windows(
    windowed_df: DataFrame, table: Table, store: Store, trigger: Trigger
) -> StreamingQuery:
    """Upsert the updates from a windowed streaming aggregation into a table."""
    updates_df = windowed_df.selectExpr("*", "window.start")
    with _use_rocksdb_state_store(updates_df.sparkSession):
        return commit_each_batch(
            updates_df, store, trigger, lambda batch_df: {table: batch_df}
        )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in the block, unless a provider is already configured.

    State that is never evicted would outgrow the heap, where Spark keeps it by default.
    """
    if spark.conf.get(STATE_PROVIDER_SETTING, None):
        yield
        return
    spark.conf.set(STATE_PROVIDER_SETTING, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(STATE_PROVIDER_SETTING)


def _replay_queue(
    start: Callable[..., StreamingQuery],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    replay_of: Callable[[DataFrame], Replay] = Replay.in_any_order,
) -> Store:
    store = create_empty_store(spark, output_dir)
    replay = replay_of(read_table(spark, data_dir, "queued_orders"))
    return replay_with_restart(start, store, replay)
